"""Helpers for reading file streams and processing their micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from checklake.session import clone_session

MicroBatchHandler = Callable[[DataFrame, int], None]

MAX_BYTES_PER_TRIGGER = 256 * 2**30

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    spark_conf: dict[str, str] | None = None,
) -> DataStreamReader:
    """Create a recursive file stream reader in a cloned session with `spark_conf` applied."""
    # Spark would otherwise launch one task per file in a micro-batch just to look up its size.
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    session = clone_session(
        spark, {_LISTING_PARALLELISM_KEY: listing_parallelism} | (spark_conf or {})
    )
    return session.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER,
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        maxFileAge="36500d",
    )


def start(
    stream_df: DataFrame,
    batch_handler: MicroBatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Process available data and stop, or keep running at `trigger_interval` (e.g. "5 minutes").

    On restart, Spark retries the unfinished micro-batch with the same id and files. Every handler
    in this package is idempotent, which gives exactly-once semantics.
    """
    writer = stream_df.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", checkpoint_dir
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    return writer.trigger(availableNow=True).start()
