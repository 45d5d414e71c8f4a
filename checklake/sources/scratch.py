"""Working folders in the shared location that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from checklake.functions.fields import identifier


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that is accessible to all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{prefix}_{uuid4().hex[:16]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing the DataFrame to a scratch folder that survives executor loss."""
    return write_table(df, new_scratch_folder(df.sparkSession, prefix))


def write_table(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    if partition_by:
        # AQE coalesces small partitions and splits skewed ones, so a high-volume day is
        # written by many tasks and a low-volume day does not produce many small files.
        df.hint("rebalance", partition_by).write.parquet(
            location, partitionBy=partition_by
        )
    else:
        df.write.parquet(location)
    written_df = df.sparkSession.read.schema(df.schema).parquet(location)
    return written_df.selectExpr(*map(identifier, df.columns))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="checklake-"))
    return sc.getCheckpointDir()
