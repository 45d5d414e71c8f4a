"""The Raw layer: JSON files as delivered by the ERP, in any subfolder layout."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.operators import json_documents
from checklake.operators.json_documents import resolve_case_collisions
from checklake.operators.lookup import join_lookup_table
from checklake.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from checklake.operators.stamping import KNOWN_FIELD_NAMES
from checklake.session import (
    CASE_SENSITIVE_SETTINGS,
    ALLOW_DUPLICATE_KEYS_SETTINGS,
    get_cached_session,
    create_report_df,
    clone_session,
)
from checklake.sources import files
from checklake.sources.scratch import materialize
from checklake.workers import ship_library

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Spark's default open cost of 4 MB limits a task to about 30 files, however small they are.
# Lowering it packs partitions by actual size, up to `spark.sql.files.maxPartitionBytes`.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(32 * 2**10)}
# Maximum number of empty files to stat on the driver instead of launching a Spark job.
MAX_DRIVER_LOOKUPS = 32
# Number of consecutive blocks of a file written by one task (about 2 MB).
BLOCKS_PER_SLICE = 64

_ARRIVAL_DATE_PATTERN = "/arrival_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_BYTE_ORDER_MARK = "X'EFBBBF'"


def read_json_documents(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read the JSON files under `path` as one row per document, failing on any unreadable file.

    Uses Spark's built-in reader, which reads each multi-line file in a single task; use
    `scan_documents` to split large files. Pass `multiline=False` for JSON Lines, or only the first
    line is read. Passing `schema` skips schema inference but drops any fields it does not include.
    As in Bronze, field names that differ only in case are disambiguated by adding an underscore to
    all but one.
    """
    options = {"multiLine": multiline, "mode": "FAILFAST", "recursiveFileLookup": True}
    if schema is None:
        schema = (
            clone_session(spark, CASE_SENSITIVE_SETTINGS)
            .read.json(path, **options)
            .schema
        )
    resolved_schema = resolve_case_collisions(schema, KNOWN_FIELD_NAMES)
    if resolved_schema.simpleString() == schema.simpleString():
        return spark.read.json(path, schema, **options)
    documents_df = clone_session(spark, CASE_SENSITIVE_SETTINGS).read.json(
        path, schema, **options
    )
    return documents_df.select(
        F.struct("*").cast(resolved_schema).alias("document")
    ).select("document.*")


def write_json_lines(documents_df: DataFrame, location: str) -> None:
    """Write documents as splittable JSON Lines files, preserving null fields."""
    documents_df.write.json(location, ignoreNullFields=False)


class RawFileListing(NamedTuple):
    """A listing of raw files with summary statistics.

    Holds the file count, the oldest modification time in microseconds, the total size and the
    total size of the large files. `by_ranges` is true if Arrow supports the filesystem, which
    allows large files to be read in byte ranges.
    """

    files: DataFrame
    by_ranges: bool
    n_files: int
    oldest: int | None
    n_bytes: int
    large_bytes: int

    @classmethod
    def of(cls, files_df: DataFrame, by_ranges: bool) -> RawFileListing:
        """Build a listing from file metadata, without opening the files."""
        stats_df = files_df.selectExpr(
            "count(*)",
            "min(unix_micros(modified_at))",
            "coalesce(sum(n_bytes), 0)",
            f"coalesce(sum(if(n_bytes > {json_documents.MAX_WHOLE_BYTES}, n_bytes, 0)), 0)",
        )
        return cls(files_df, by_ranges, *stats_df.first())

    def plus(self, other: RawFileListing) -> RawFileListing:
        """Union with another listing from the same filesystem, reusing the computed statistics."""
        return self._replace(
            files=self.files.unionByName(other.files),
            n_files=self.n_files + other.n_files,
            oldest=min(
                (listing.oldest for listing in (self, other) if listing.n_files),
                default=None,
            ),
            n_bytes=self.n_bytes + other.n_bytes,
            large_bytes=self.large_bytes + other.large_bytes,
        )


def read_raw_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Return one row per file under `folders`. Files are opened only if a query uses `body`.

    Spark skips zero-byte files; use `list_raw_files` to include them. It also skips names that
    start with an underscore or a dot, so those prefixes can be used for in-progress uploads.
    """
    patterns = list(map(files.escaped, folders))
    # Include the parser settings too, so the DataFrame need not move to another session later.
    reader = get_cached_session(
        spark, SMALL_FILE_SETTINGS | ALLOW_DUPLICATE_KEYS_SETTINGS
    ).read
    binary_files_df = reader.load(
        patterns, "binaryFile", FILE_SCHEMA, recursiveFileLookup=True
    )
    # Filters on this column are pushed down to Spark's file index, before any file is opened.
    return describe_files(binary_files_df, "xxhash64(_metadata.file_path) AS address")


def list_raw_files(spark: SparkSession, *folders: str) -> RawFileListing:
    """Like `read_raw_files`, but include zero-byte files. All folders must share a filesystem."""
    by_ranges = files.arrow_reaches(files.qualify_path(spark, folders[0]))
    listing = RawFileListing.of(read_raw_files(spark, *folders), by_ranges)
    # Spark's file index does include empty files. Convert it to a Dataset without leaving the JVM.
    input_files = listing.files._jdf.inputFiles()
    if len(input_files) == listing.n_files:
        return listing
    uris_dataset = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    empty_df = empty_files(DataFrame(uris_dataset.toDF(), spark), listing.files)
    hashed_df = empty_df.withColumn("address", F.xxhash64("path"))
    return listing.plus(RawFileListing.of(hashed_df, by_ranges))


def empty_files(uris_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Return the zero-byte files in `uris_df`, given that `scanned_df` lists all non-empty ones."""
    spark = uris_df.sparkSession
    stat_schema = "path string, length bigint, millis bigint"
    path_expr = "regexp_replace(url_decode(replace(address, '+', '%2B')), '^file:/+', 'file:/') AS path"
    unscanned_df = (
        uris_df.toDF("address").selectExpr(path_expr).join(scanned_df, "path", "anti")
    )
    rows = unscanned_df.take(MAX_DRIVER_LOOKUPS + 1)
    if len(rows) > MAX_DRIVER_LOOKUPS and files.arrow_reaches(rows[0].path):
        ship_library(spark)
        repartitioned_df = unscanned_df.repartition(
            spark.sparkContext.defaultParallelism
        )
        stats_df = materialize(
            repartitioned_df.mapInArrow(_stat_files, stat_schema), "empty_files"
        )
    else:
        rows = (
            rows if len(rows) <= MAX_DRIVER_LOOKUPS else unscanned_df.toLocalIterator()
        )
        stat_rows = ((path, *files.size_and_time(spark, path)) for (path,) in rows)
        stats_df = create_report_df(spark, stat_rows, stat_schema)
    empty_df = stats_df.where("length = 0").selectExpr(
        "path",
        "timestamp_millis(millis) AS modificationTime",
        "length",
        "X'' AS content",
    )
    return describe_files(empty_df)


def _stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        locations = map(files.arrow_location, batch["path"].to_pylist())
        file_infos = [filesystem.get_file_info(path) for filesystem, path in locations]
        sizes = pa.array([info.size for info in file_infos], pa.int64())
        mtimes_ms = pa.array(
            [(info.mtime_ns or 0) // 10**6 for info in file_infos], pa.int64()
        )
        yield batch.append_column("length", sizes).append_column("millis", mtimes_ms)


def parse_folder_date(name: str) -> date | None:
    """The day that a folder `arrival_date=yyyy-MM-dd` is named for."""
    with suppress(ValueError):
        return datetime.strptime(name, "arrival_date=%Y-%m-%d").date()
    return None


def describe_files(binary_files_df: DataFrame, *more: str) -> DataFrame:
    """Project `binaryFile` rows to `path`, `modified_at`, `arrival_date`, `n_bytes` and `body`.

    The arrival date comes from an `arrival_date=yyyy-MM-dd` folder in the file's path, falling
    back to its modification date in UTC.
    """
    mtime_date_expr = (
        "date_from_unix_date(int(unix_seconds(modificationTime) div 86400))"
    )
    body_expr = (
        f"if(startswith(content, {_BYTE_ORDER_MARK}), substring(content, 4), content)"
    )
    return binary_files_df.selectExpr(
        "path",
        "modificationTime AS modified_at",
        f"coalesce(try_cast(regexp_extract(path, '{_ARRIVAL_DATE_PATTERN}') AS DATE), {mtime_date_expr}) "
        "AS arrival_date",
        "length AS n_bytes",
        f"CAST({body_expr} AS STRING) AS body",
        *more,
    )


def restore_raw_files(
    deliveries_df: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Turn logged deliveries back into one file each, by default under `arrival_date=<day>`."""
    subfolder = _arrival_date_folder("arrived_at") if subfolder is None else subfolder
    _write_files(deliveries_df.select(subfolder, "file_id", "body"), folder)


def restore_block_files(blocks_df: DataFrame, folder: str) -> None:
    """Reassemble files from logged blocks, partitioned by each file's latest block arrival date.

    On a shared mount, tasks write blocks in parallel at their byte offsets. Other filesystems allow
    only one writer per file, so a single task streams each file. Task retries are idempotent
    because they write the same bytes.
    """
    spark = blocks_df.sparkSession
    sort_keys = ["block_no", "block_id"]
    arrivals_df = blocks_df.groupBy("file_id").agg(
        _arrival_date_folder("max(arrived_at)").alias("subfolder")
    )
    joined_df = join_lookup_table(
        blocks_df, materialize(arrivals_df, "arrivals"), ["file_id"], "block_id"
    )
    files.ensure_folders_exist(spark, folder)
    if (root := files.mounted_path(spark, folder)) is None:
        sorted_df = joined_df.repartition("file_id").sortWithinPartitions(
            "file_id", *sort_keys
        )
        _write_files(sorted_df.select("subfolder", "file_id", "text"), folder)
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for (subfolder, file_id), file_rows in groupby(rows, itemgetter(0, 1)):
            path = Path(f"{root}/{subfolder}/file_id={file_id}.json")
            path.parent.mkdir(exist_ok=True)
            path.touch()
            with path.open("r+b") as file:
                for *_, offset, text in file_rows:
                    file.seek(offset.as_py())
                    file.write(text.as_buffer() or b"")
        return iter(())

    sliced_df = joined_df.withColumn(
        SLICE_COLUMN, F.expr(f"block_no div {BLOCKS_PER_SLICE}")
    )
    offsets_df = with_running_aggregates(
        sliced_df,
        ["file_id"],
        sort_keys,
        start=RunningAggregate("sum", "octet_length(text)"),
    )
    output_df = offsets_df.selectExpr(
        "subfolder", "file_id", "start", "binary(text) AS text"
    )
    output_df.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def _arrival_date_folder(timestamp_expr: str) -> Column:
    return F.expr(f"concat('arrival_date=', date({timestamp_expr}))")


def _write_files(contents_df: DataFrame, folder: str) -> None:
    """Write (subfolder, file ID, text) rows, concatenating consecutive rows of an ID into one file.

    Spark's writers generate their own file names and cannot write empty files, so tasks write
    through Arrow instead, to any filesystem it supports. A retried task overwrites the same paths.
    """
    ship_library(contents_df.sparkSession)
    files.ensure_folders_exist(contents_df.sparkSession, folder)
    folder_uri = files.qualify_path(contents_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), created_folders = files.arrow_location(folder_uri), set()
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for (subfolder, file_id), file_rows in groupby(rows, itemgetter(0, 1)):
            if subfolder not in created_folders:
                filesystem.create_dir(f"{root}/{subfolder}")
                created_folders.add(subfolder)
            with filesystem.open_output_stream(
                f"{root}/{subfolder}/file_id={file_id}.json"
            ) as file:
                for *_, text in file_rows:
                    file.write(text.as_buffer() or b"")
        return iter(())

    renamed_df = contents_df.toDF("subfolder", "file_id", "text")
    output_df = renamed_df.withColumn("text", F.col("text").cast("binary"))
    output_df.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def restored_file_id(path_column: str) -> Column:
    """Extract the original delivery's `file_id` from a restored file's path."""
    return F.expr(
        f"bigint(regexp_extract({path_column}, '.*/file_id=(-?[0-9]+)')) AS file_id"
    )
