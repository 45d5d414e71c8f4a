"""Parse raw files of any size, distributing large files across multiple tasks.

A large file is scanned twice in byte ranges. The first pass computes how each range changes the
in-string state and nesting depth, and window functions propagate both across ranges. The second
pass finds the structural tokens where documents and checks begin. These tokens, a few bytes per
check, define splits that tasks read directly from the file, so the JSON is never shuffled or
funneled through a single task.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from checklake.operators import json_cuts, json_documents, stamping
from checklake.operators.aggregates import summarize
from checklake.operators.json_cuts import (
    StructuralToken,
    JsonSplit,
    RangeReader,
    ParserState,
)
from checklake.operators.json_documents import (
    EMPTY,
    MALFORMED,
    READABLE,
    coalesce_small_files,
    parse_files,
)
from checklake.operators.lookup import join_file_listing
from checklake.session import persisted_in_own_session
from checklake.sources import files
from checklake.sources.raw import RawFileListing
from checklake.workers import ship_library

_FILE_METADATA_COLUMNS = ("path", "modified_at", "arrival_date", "n_bytes")
_FILE_COLUMN_DDL = "file struct<path: string, modified_at: timestamp, arrival_date: date, n_bytes: bigint>"
_SUMMARY_SCHEMA = (
    "start long, lead int, n_quotes long, rise_from_outside long, rise_from_string long"
)
_MARK_SCHEMA = (
    "start long, number int, place long, symbol string, n_whole int, commas array<long>"
)
_PIECE_SCHEMA = "docs_before int, checks_before int, spans array<array<long>>, checks_span array<long>"
_TEXT_SCHEMA = "docs_before int, checks_before int, body binary, checks array<binary>"
_ROWS_PER_BATCH = 256


class ParsedFiles(NamedTuple):
    """One row per file with its `status` and `n_docs`, plus the `documents` of readable files.

    A file's documents may span several rows of `pieces`, with offsets given by `docs_before`
    and `checks_before`. The partitions of `pieces` are already sized for writing.
    """

    files: DataFrame
    pieces: DataFrame


@contextmanager
def parse_raw_files(listing: RawFileListing) -> Iterator[ParsedFiles]:
    """Parse the files and persist the result for the duration of the context.

    One malformed split makes the whole file unreadable. A large file that does not support range
    reads is split within a single task, with the same result.
    """
    if not (listing.large_bytes and listing.by_ranges):
        whole_files_df = parse_files(listing.files, any_large=listing.large_bytes > 0)
        with persisted_in_own_session(whole_files_df):
            yield ParsedFiles(
                whole_files_df, coalesce_small_files(whole_files_df, listing.n_bytes)
            )
        return
    is_large = F.col("n_bytes") > json_documents.MAX_WHOLE_BYTES
    whole_files_df = parse_files(listing.files.where(~is_large), any_large=False)
    raw_splits_df = split_files(listing.files.where(is_large), listing.large_bytes)
    splits_df = json_documents.parse_chunks(raw_splits_df)
    with persisted_in_own_session(whole_files_df), persisted_in_own_session(splits_df):
        file_status_df = summarize(
            splits_df,
            _FILE_METADATA_COLUMNS,
            status=f"""CASE
                WHEN bool_and(status = '{READABLE}') THEN '{READABLE}'
                WHEN bool_and(status = '{EMPTY}') THEN '{EMPTY}' ELSE '{MALFORMED}'
            END""",
            n_docs=f"if(bool_and(status = '{READABLE}'), max(docs_before + n_docs), NULL)",
        )
        readable_df = file_status_df.where("n_docs IS NOT NULL").select(
            *stamping.FILE_KEY_COLUMNS
        )
        small_files_df = coalesce_small_files(
            whole_files_df, listing.n_bytes - listing.large_bytes
        )
        yield ParsedFiles(
            whole_files_df.select(file_status_df.columns).union(file_status_df),
            small_files_df.select(splits_df.columns).unionByName(
                join_file_listing(splits_df, readable_df, listing.n_files)
            ),
        )


def split_files(large_files_df: DataFrame, total_bytes: int) -> DataFrame:
    """Split files totaling `total_bytes` into rows with `body` and `checks` as raw bytes."""
    ship_library(large_files_df.sparkSession)
    range_size = json_documents.RANGE_BYTES
    parallelism = large_files_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(-(-total_bytes // range_size), parallelism),
        total_bytes // json_documents.RANGED_JSON_BYTES_PER_TASK,
    )
    ranges_df = large_files_df.selectExpr(
        f"struct({', '.join(_FILE_METADATA_COLUMNS)}) AS file",
        f"explode(sequence(0L, n_bytes - 1, {range_size})) AS start",
    )
    summaries_df = _map_per_file(
        ranges_df.repartition(n_tasks),
        partial(_summarize_ranges, range_size),
        _SUMMARY_SCHEMA,
    )

    file_window = "PARTITION BY file ORDER BY start"
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    states_df = summaries_df.selectExpr(
        "*",
        f"first(lead, true) OVER ({file_window}) AS root",
        f"coalesce(sum(n_quotes) {over_preceding}, 0) % 2 = 1 AS in_string",
    ).selectExpr(
        "*",
        f"coalesce(sum(if(in_string, rise_from_string, rise_from_outside)) {over_preceding}, 0) depth",
    )
    tokens_df = _map_per_file(
        states_df.repartition(n_tasks),
        partial(_find_structural_marks, range_size),
        _MARK_SCHEMA,
    )
    sorted_tokens_df = tokens_df.repartition("file").sortWithinPartitions(
        "file", "start", "number"
    )
    split_plan_df = _map_per_file(
        sorted_tokens_df,
        partial(_plan_file_pieces, stamping.SECTION_CHECKS),
        _PIECE_SCHEMA,
    )
    read_splits = partial(_read_pieces, json_documents.MAX_WHOLE_BYTES)
    raw_splits_df = _map_per_file(
        split_plan_df.repartition(n_tasks), read_splits, _TEXT_SCHEMA, rows_per_batch=1
    )
    return raw_splits_df.select("file.*", *raw_splits_df.columns[1:])


def _map_per_file(
    rows: DataFrame,
    func: Callable[[RangeReader, Iterable[dict]], Iterable[tuple]],
    output_ddl: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Stream consecutive rows with the same `file` through `func`, with a reader for that file."""
    schema = StructType.fromDDL(f"{_FILE_COLUMN_DDL}, {output_ddl}")
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for file, file_rows in groupby(input_rows, itemgetter("file")):
            with _open_range_reader(file["path"], file["n_bytes"]) as read:
                output_rows = ((file, *row) for row in func(read, file_rows))
                while batch_rows := list(islice(output_rows, rows_per_batch)):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(batch_rows, row_type)
                    )

    return rows.mapInArrow(process_partition, schema)


@contextmanager
def _open_range_reader(path: str, n_bytes: int) -> Iterator[RangeReader]:
    """Open a byte-range reader that replaces a UTF-8 byte order mark with whitespace."""
    filesystem, fs_path = files.arrow_location(path)
    with filesystem.open_input_file(fs_path) as file:
        if file.size() != n_bytes:
            raise OSError(f"{path} has changed since it was listed")
        bom = codecs.BOM_UTF8
        bom_length = len(bom) if file.read_at(len(bom), 0) == bom else 0

        def read(start: int, end: int) -> bytes:
            data = file.read_at(min(end, n_bytes) - start, start)
            return (
                data[bom_length - start :].rjust(len(data))
                if start < bom_length
                else data
            )

        yield read


def _summarize_ranges(
    size: int, read: RangeReader, ranges: Iterable[dict]
) -> Iterator[tuple]:
    for start in map(itemgetter("start"), ranges):
        yield start, *json_cuts.summarize_range(read, start, start + size)


def _find_structural_marks(
    size: int, read: RangeReader, ranges: Iterable[dict]
) -> Iterator[tuple]:
    for start, *state in map(itemgetter("start", *ParserState._fields), ranges):
        # Emit a row for every range, so blank and non-blank files are distinguishable without tokens.
        yield start, 0, start, None if state[0] is None else json_cuts.ONWARD, 0, []
        if state[0] is not None:
            tokens = json_cuts.scan_structural_tokens(
                read, start, start + size, ParserState(*state)
            )
            yield from (
                (start, number, *token) for number, token in enumerate(tokens, start=1)
            )


def _plan_file_pieces(
    checks_per_section: int, _: RangeReader, rows: Iterable[dict]
) -> Iterator[tuple]:
    tokens = (
        StructuralToken(*map(row.get, StructuralToken._fields))
        for row in rows
        if row["symbol"]
    )
    if next(tokens, None) is None:
        yield JsonSplit(0, 0, [[0, 0]])
    else:
        yield from json_cuts.plan_splits(tokens, checks_per_section)


def _read_pieces(
    max_bytes: int, read: RangeReader, rows: Iterable[dict]
) -> Iterator[tuple]:
    for split in (JsonSplit(*map(row.get, JsonSplit._fields)) for row in rows):
        yield *split[:2], *json_cuts.read_split(read, split, max_bytes)
