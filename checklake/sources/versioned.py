"""Copy-on-write upserts on plain Parquet: new files are written alongside old ones, then committed.

A table's files are sorted by a key, and each commit records every file's key range. A change
rewrites only the files whose range contains one of its keys, then writes a small commit file that
lists the files of every table. Readers see the previous version until that file exists, so an
interrupted change has no effect and is safe to retry. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.session import run_concurrently
from checklake.sources import files

ROWS_PER_FILE = 500_000
# Files under a quarter full are compacted by the next change once their count exceeds this limit.
MAX_SMALL_FILES = 8


@dataclass(frozen=True)
class KeyedTableSpec:
    """A table's name, DDL schema and sort key, which must be a non-null integer column.

    With a key that increases over time, such as an id, daily changes touch only the last few files.
    For a low-cardinality key, such as a day, set `apart` to partition the files by key.
    """

    name: str
    ddl: str
    key: str
    apart: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).names


class StoredFile(NamedTuple):
    path: str
    first: int
    last: int
    n_rows: int


class RewriteRegion(NamedTuple):
    """The files of a table that a change rewrites, and the estimated number of incoming rows."""

    table: KeyedTableSpec
    files: Sequence[StoredFile] = ()
    n_incoming: int = 0


class RegionChange(NamedTuple):
    """A region and the rows that replace its contents."""

    region: RewriteRegion
    rows: DataFrame


class VersionedStore:
    """Tables committed atomically, read as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        commits = files.list_names(spark, f"{self.location}/commits")
        self.version = max(map(int, commits), default=0)
        self._state = {"last_trigger": -1, "tables": {}}
        if self.version:
            self._state = json.loads(
                files.read_text_file(spark, self._commit_file(self.version))
            )

    def has_applied(self, trigger_id: int) -> bool:
        """Return whether a micro-batch was already committed, as can happen after a restart."""
        return trigger_id <= self._state["last_trigger"]

    def whole(self, table: KeyedTableSpec) -> RewriteRegion:
        return RewriteRegion(
            table, [StoredFile(*f) for f in self._state["tables"].get(table.name, [])]
        )

    def region(self, table: KeyedTableSpec, rows: DataFrame) -> RewriteRegion:
        """Select the files that may contain a key from `rows`, plus any due for compaction."""
        data_files = self.whole(table).files
        boundaries = sorted(
            {f.first for f in data_files} | {f.last + 1 for f in data_files} - {2**63}
        )
        bucket_counts = dict(
            rows.groupBy(_bucket_index(boundaries, table.key)).count().collect()
        )
        nonempty_buckets = sorted(bucket_counts)

        def is_affected(file: StoredFile) -> bool:
            first_bucket = bisect_right(boundaries, file.first)
            last_bucket = bisect_right(boundaries, file.last)
            return bisect_left(nonempty_buckets, first_bucket) < bisect_right(
                nonempty_buckets, last_bucket
            )

        return self._with_small_files(table, is_affected, sum(bucket_counts.values()))

    def region_from(
        self, table: KeyedTableSpec, key: int, n_incoming: int
    ) -> RewriteRegion:
        """Select the files that may contain keys >= `key`, plus any due for compaction."""
        return self._with_small_files(table, lambda file: file.last >= key, n_incoming)

    def read(self, part: KeyedTableSpec | RewriteRegion) -> DataFrame:
        """Read a full table or a single region of it."""
        table, data_files, _ = (
            part if isinstance(part, RewriteRegion) else self.whole(part)
        )
        paths = (f"{self.location}/{table.name}/{file.path}" for file in data_files)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def commit(self, *changes: RegionChange, trigger_id: int | None = None) -> None:
        """Apply all changes atomically. Fails if another writer committed since the store was opened."""
        write_id = f"{self.version + 1}-{uuid4().hex[:12]}"
        written_files = run_concurrently(
            self.spark, lambda change: self._write(change, write_id), changes
        )
        tables = dict(self._state["tables"])
        for (region, _), added_files in zip(changes, written_files, strict=True):
            unchanged_files = set(self.whole(region.table).files) - set(region.files)
            tables[region.table.name] = sorted([*unchanged_files, *added_files])
        last_trigger = self._state["last_trigger"] if trigger_id is None else trigger_id
        state = {"last_trigger": last_trigger, "tables": tables}
        files.create_text_file(
            self.spark, self._commit_file(self.version + 1), json.dumps(state)
        )
        self.version, self._state = self.version + 1, state

    def superseded_files(self) -> list[str]:
        """List files not referenced by the current version, for a retention job to expire."""
        superseded = []
        for table_name, data_files in self._state["tables"].items():
            folder, active_paths = f"{self.location}/{table_name}", {
                file[0] for file in data_files
            }
            for write_id in files.list_names(self.spark, folder):
                if int(write_id.split("-")[0]) <= self.version:
                    file_names = files.list_names(self.spark, f"{folder}/{write_id}")
                    paths = (f"{write_id}/{file}" for file in file_names)
                    superseded += [
                        f"{folder}/{path}" for path in paths if path not in active_paths
                    ]
        return superseded

    def _with_small_files(
        self,
        table: KeyedTableSpec,
        is_affected: Callable[[StoredFile], bool],
        n_incoming: int,
    ) -> RewriteRegion:
        data_files = self.whole(table).files
        small_files = {file for file in data_files if file.n_rows < ROWS_PER_FILE / 4}
        files_to_compact = (
            small_files
            if len(small_files) > MAX_SMALL_FILES and not table.apart
            else ()
        )
        return RewriteRegion(
            table,
            [f for f in data_files if f in files_to_compact or is_affected(f)],
            n_incoming,
        )

    def _write(self, change: RegionChange, write_id: str) -> list[StoredFile]:
        table, replaced_files, n_incoming = change.region
        folder = f"{self.location}/{table.name}/{write_id}"
        estimated_rows = n_incoming + sum(file.n_rows for file in replaced_files)
        df = change.rows.select(*table.columns)
        if table.apart:
            df.withColumn("key", F.col(table.key)).hint(
                "rebalance", "key"
            ).write.parquet(folder, partitionBy="key")
            key_counts_df = (
                self.spark.read.schema(table.ddl)
                .parquet(folder)
                .groupBy(table.key)
                .count()
            )
            return [
                StoredFile(f"{write_id}/key={key}", key, key, n)
                for key, n in key_counts_df.collect()
            ]
        partitioned_df = df.repartitionByRange(
            max(math.ceil(estimated_rows / ROWS_PER_FILE), 1), table.key
        )
        writer = partitioned_df.sortWithinPartitions(table.key).write
        writer.option("maxRecordsPerFile", 2 * ROWS_PER_FILE).parquet(folder)
        by_file = (
            self.spark.read.schema(table.ddl)
            .parquet(folder)
            .groupBy("_metadata.file_name")
        )
        file_stats = by_file.agg(
            F.min(table.key), F.max(table.key), F.count("*")
        ).collect()
        return [
            StoredFile(f"{write_id}/{file_name}", *stats)
            for file_name, *stats in file_stats
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/commits/{version:010d}"


def _bucket_index(boundaries: list[int], key: str) -> Column:
    """Count the sorted `boundaries` that are less than or equal to the key, using binary search."""
    boundaries_col = F.from_json(F.lit(json.dumps(boundaries)), "array<bigint>")
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundaries_col, acc + step - 1) <= F.col(key), acc + step
        ).otherwise(acc),
    ).alias("edges_passed")
