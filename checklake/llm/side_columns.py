"""Add a few columns to a large materialized table without shuffling it.

Row ids are assigned at write time, so each file is sorted by row id. The new values are partitioned
into blocks by row id range, so a task only reads the blocks for the rows it scans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checklake.llm.skew import unused_name
from checklake.sources import files
from checklake.sources.scratch import materialize, new_scratch_folder
from checklake.workers import ship_library

# Each task caches one block of values in memory at a time.
BLOCK_ROWS = 1 << 18


def materialize_with_row_ids(df: DataFrame, number: str, label: str) -> DataFrame:
    """Materialize `df` with a unique row id in the column named by `number`."""
    return materialize(df.withColumn(number, F.monotonically_increasing_id()), label)


def attach_columns(
    base_df: DataFrame, values_df: DataFrame, number: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add the columns of `values_df` to `base_df`, the output of `materialize_with_row_ids`.

    `number` names the row id column. `values_df` must have one row per row id, and its other
    columns should be numbers or short strings. If Arrow cannot access the scratch folder's
    filesystem, this falls back to a Spark join with the same result.
    """
    spark = base_df.sparkSession
    folder = files.qualify_path(spark, new_scratch_folder(spark, "side_columns"))
    if not files.arrow_reaches(folder.rpartition("/")[0]):
        return base_df.join(values_df, number).select(
            *base_df.columns, *values_df.drop(number).columns
        )
    ship_library(spark)
    block_col = unused_name("block")
    lookup_col = unused_name("found")
    value_schema = values_df.drop(number).schema
    blocks = values_df.withColumn(block_col, F.expr(f"{number} DIV {block_rows}"))
    blocks.repartition(block_col).write.parquet(folder, partitionBy=block_col)

    def look_up_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_block = lru_cache(1)(partial(_read_block, number))
        for row_ids in (batch.to_numpy() for batch in batches if len(batch)):
            for run in np.split(
                row_ids, np.flatnonzero(np.diff(row_ids // block_rows)) + 1
            ):
                block_row_ids, block_values = read_block(
                    f"{folder}/{block_col}={run[0] // block_rows}"
                )
                indices = np.searchsorted(block_row_ids, run)
                if not np.array_equal(block_row_ids.take(indices, mode="clip"), run):
                    raise LookupError(
                        f"Some rows from {run[0]} to {run[-1]} have no values"
                    )
                yield block_values.take(indices)

    joined_df = base_df.withColumn(
        lookup_col, F.arrow_udf(look_up_values, value_schema)(number)
    )
    return joined_df.withColumns(
        {name: F.col(lookup_col)[name] for name in value_schema.names}
    ).drop(lookup_col)


def _read_block(number: str, folder: str) -> tuple[np.ndarray, pa.Array]:
    file_system, path = files.arrow_location(folder)
    file_paths = (
        entry.path for entry in file_system.get_file_info(fs.FileSelector(path))
    )
    parts = (
        pq.ParquetFile(p, filesystem=file_system)
        for p in file_paths
        if p.endswith(".parquet")
    )
    table = pa.concat_tables(part.read(use_threads=False) for part in parts).sort_by(
        number
    )
    return (
        table[number].to_numpy(),
        table.drop_columns(number).to_struct_array().combine_chunks(),
    )
