"""Remove lines shared by many documents, such as menus, footers and cookie notices.

Only line hashes are sorted. They are range-partitioned by hash and document, so even a line that
occurs in a third of the corpus is spread over many tasks. Each task streams through its partition
in hash, document and position order. The result is one run-length encoded bitmap per document,
small enough to be stored alongside the corpus and applied at read time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checklake.llm.batches import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
)
from checklake.llm.skew import unused_name
from checklake.sources.scratch import materialize

MIN_DOCUMENTS = 10
# Limit on the combined count of bitmaps and runs. A hash table of this size takes about 25 MB.
MAX_BROADCAST_RUNS = 250_000

LINE_HASH_COLUMNS = ("high", "low")
DOCUMENT_KEY_COLUMNS = ("rank", "row_key")
OCCURRENCE_COLUMNS = (*LINE_HASH_COLUMNS, *DOCUMENT_KEY_COLUMNS, "position")
DECISION_SCHEMA = (
    "high long, low long, rank long, row_key long, position int, at_border boolean"
)
_LINE_HASHES_SCHEMA = (
    "struct<n_lines: int, high: array<long>, low: array<long>, position: array<int>>"
)


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Materialize one row per document: `doc_id`, `row_key`, `n_lines`, `n_dropped` and `keep`.

    Texts are split on line feeds; a null or empty text counts as one empty line. Each line is
    normalized by trimming ASCII whitespace and lowercasing A-Z, then compared by its 128-bit hash.
    If a non-empty normalized line occurs in at least `min_documents` documents, all its occurrences
    are dropped. `keep_first` retains the first one, ordered by `doc_id` (nulls last) and position.

    The `keep` bitmap lists the runs of retained lines, each as a zero-based `start` and a `length`.
    Rows with the same id and text count as one document; `row_key` distinguishes rows that share
    only an id, including a null id. Empty input yields no bitmaps. Other columns are ignored.
    """
    if min_documents < 1:
        raise ValueError(f"A line is in at least one document; got {min_documents}")
    line_hashes = apply_text_udf(_hash_lines, _LINE_HASHES_SCHEMA, F.col("text")).alias(
        "lines"
    )
    hashed = documents.select("doc_id", _row_key().alias("row_key"), line_hashes)
    hashed = materialize(hashed.select("doc_id", "row_key", "lines.*"), "line_hashes")
    ranked = hashed.withColumn(
        "rank", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    )
    occurrences = ranked.select(
        *DOCUMENT_KEY_COLUMNS, F.inline(F.arrays_zip(*LINE_HASH_COLUMNS, "position"))
    )
    dropped = _find_dropped_occurrences(
        occurrences.select(*OCCURRENCE_COLUMNS), min_documents, keep_first
    )
    dropped_by_document = (
        ranked.select(*DOCUMENT_KEY_COLUMNS, "doc_id", "n_lines")
        .unionByName(
            dropped.select(*DOCUMENT_KEY_COLUMNS, "position"), allowMissingColumns=True
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("gaps"),
        )
    )
    keep_runs_sql = """zip_with(
        concat(array(-1), gaps), concat(gaps, array(n_lines)),
        (before, after) -> named_struct('start', before + 1, 'length', after - before - 1)
    )"""
    bitmaps = dropped_by_document.selectExpr(
        "doc_id",
        "row_key",
        "bigint(n_lines) AS n_lines",
        "bigint(size(gaps)) AS n_dropped",
        f"filter({keep_runs_sql}, run -> run.length > 0) AS keep",
    )
    return materialize(bitmaps, "keep_bitmaps")


def apply_bitmaps(
    documents: DataFrame,
    bitmaps: DataFrame,
    max_broadcast_runs: int = MAX_BROADCAST_RUNS,
) -> DataFrame:
    """Remove the dropped lines from each row's `text`, and add `n_lines` and `n_dropped`.

    The text is unchanged if it is null or has no bitmap, and empty if all its lines are dropped.
    Other columns are preserved, but existing `n_lines` and `n_dropped` columns are overwritten.
    Bitmaps that drop at least one line are broadcast if they fit within `max_broadcast_runs`;
    otherwise a shuffle hash join shuffles the texts once, without a sort.
    """
    doc_id_col, row_key_col, keep_col, n_dropped_col = map(
        unused_name, ("id", "row", "keep", "n_dropped")
    )
    bitmaps_with_drops = bitmaps.where("n_dropped > 0").select(
        "doc_id", "row_key", "keep", "n_dropped"
    )
    n_runs = bitmaps_with_drops.agg(F.sum(F.size("keep") + 1)).first()[0] or 0
    join_strategy = "broadcast" if n_runs <= max_broadcast_runs else "shuffle_hash"
    join_condition = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
        _row_key() == F.col(row_key_col)
    )
    renamed_bitmaps = bitmaps_with_drops.toDF(
        doc_id_col, row_key_col, keep_col, n_dropped_col
    )
    joined = documents.join(renamed_bitmaps.hint(join_strategy), join_condition, "left")

    def concat_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            keep_col, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    text = F.col("text")
    # Bind the lines to a lambda variable so Spark does not split the text again for every run.
    filtered_text = F.transform(F.array(F.split(text, "\n")), concat_kept_lines)[0]
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    updated_columns = {
        "text": F.when(F.isnull(keep_col), text).otherwise(filtered_text),
        "n_lines": (F.coalesce(n_newlines, F.lit(0)) + 1).cast("long"),
        "n_dropped": F.coalesce(n_dropped_col, F.lit(0)),
    }
    return joined.withColumns(updated_columns).drop(
        doc_id_col, row_key_col, keep_col, n_dropped_col
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("doc_id"), "text")


def _find_dropped_occurrences(
    occurrences: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the line occurrences to drop.

    The first and last line hash of a range partition may also occur in adjacent partitions. For
    these hashes, the partition's first `min_documents` documents are resolved in a small second
    pass. Any further documents are already past the threshold, so the line is dropped from them.
    """

    def flag_partitions(partitioned: DataFrame, has_borders: bool) -> DataFrame:
        flag_batches = partial(
            _flag_duplicates_in_batches, min_documents, keep_first, has_borders
        )
        return partitioned.sortWithinPartitions(*OCCURRENCE_COLUMNS).mapInArrow(
            flag_batches, DECISION_SCHEMA
        )

    range_partitioned = occurrences.repartitionByRange(
        *LINE_HASH_COLUMNS, *DOCUMENT_KEY_COLUMNS
    )
    decisions = materialize(
        flag_partitions(range_partitioned, has_borders=True), "line_verdicts"
    )
    border_rows = (
        decisions.where("at_border").drop("at_border").repartition(*LINE_HASH_COLUMNS)
    )
    return decisions.where("NOT at_border").unionByName(
        flag_partitions(border_rows, has_borders=False)
    )


def _flag_duplicates_in_batches(
    min_documents: int,
    keep_first: bool,
    has_borders: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop, and those at a partition border that need a second pass.

    Only the current line's first `min_documents` documents are buffered between batches.
    """
    buffered, at_partition_start = None, has_borders
    for batch in filter(len, batches):
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        rows = rows.filter(_group_start_mask(rows, OCCURRENCE_COLUMNS))
        line_index, within_threshold, should_drop = _flag_duplicates(
            rows, min_documents, keep_first
        )
        is_pending = within_threshold & (line_index == line_index[-1])
        at_border = within_threshold & (line_index == 0) & at_partition_start
        decisions = rows.append_column("at_border", pa.array(at_border))
        yield decisions.filter((should_drop | at_border) & ~is_pending)
        buffered = rows.filter(is_pending)
        at_partition_start = at_partition_start and line_index[-1] == 0
    if buffered is not None:
        _, _, should_drop = _flag_duplicates(buffered, min_documents, keep_first)
        decisions = buffered.append_column(
            "at_border", pa.repeat(has_borders, len(buffered))
        )
        yield decisions.filter(should_drop | has_borders)


def _flag_duplicates(
    rows: pa.RecordBatch, min_documents: int, keep_first: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flag duplicates among sorted line occurrences.

    Return, for each row, the index of its distinct line, whether it belongs to that line's first
    `min_documents` documents, and whether it should be dropped.
    """
    is_first = _group_start_mask(rows, LINE_HASH_COLUMNS)
    is_new_document = _group_start_mask(
        rows, (*LINE_HASH_COLUMNS, *DOCUMENT_KEY_COLUMNS)
    )
    line_index = np.cumsum(is_first) - 1
    document_index = np.cumsum(is_new_document)
    within_threshold = (
        document_index - document_index[is_first][line_index] < min_documents
    )
    is_frequent = np.bincount(line_index[is_new_document]) >= min_documents
    return (
        line_index,
        within_threshold,
        is_frequent[line_index] & ~(is_first & keep_first),
    )


def _group_start_mask(rows: pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any of `columns`."""
    is_group_start = np.arange(len(rows)) == 0
    for values in (rows[name].to_numpy() for name in columns):
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start


def _hash_lines(texts: TextBuffer) -> pa.Array:
    newline_positions = np.flatnonzero(texts.data == ord("\n"))
    n_lines = np.diff(np.searchsorted(newline_positions, texts.bounds)) + 1
    joined = np.insert(texts.data, texts.bounds[1:-1], ord("\n")).tobytes()
    keys = list(map(bytes.strip, joined.lower().split(b"\n")))
    non_empty_indices = np.flatnonzero(np.fromiter(map(len, keys), np.int64, len(keys)))
    digests = b"".join(map(xxhash.xxh3_128_digest, filter(None, keys)))
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T

    line_offsets = sizes_to_offsets(n_lines)
    hash_offsets = np.searchsorted(non_empty_indices, line_offsets)
    positions = (
        non_empty_indices - line_offsets[offsets_to_segment_ids(hash_offsets)]
    ).astype(np.int32)
    list_arrays = (
        to_list_array(values, hash_offsets) for values in (high, low, positions)
    )
    field_names = ["n_lines", *LINE_HASH_COLUMNS, "position"]
    return pa.StructArray.from_arrays(
        [pa.array(n_lines, pa.int32()), *list_arrays], field_names
    )
