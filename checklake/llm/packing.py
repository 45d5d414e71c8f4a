"""Pack documents into training sequences using best-fit vector bin packing.

Each sequence is a bin with three capacities: tokens, documents and attention cost. With
intra-document attention, that cost is the sum of the squared lengths of the sequence's pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checklake.llm import tokenizing
from checklake.llm.batches import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_bounded_slices,
)
from checklake.llm.side_columns import materialize_with_row_ids, attach_columns
from checklake.llm.skew import unused_name
from checklake.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from checklake.workers import ship_library

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"
)
PIECES_PER_GROUP = 16_384
PIECE_KEY_COLUMNS = ("doc_id", "piece", "length", "ids_crc32")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the rule for choosing among the sequences that can fit a piece.

    `attention` defaults to the cost of one full-length piece. Residual capacities are normalized
    by their limits and weighted by `weights`. "residual_norm" minimizes the squared norm of the
    residual after placement; "dot_product" minimizes the dot product of the piece's demand and the
    current residual. By default, documents have half the weight of tokens, and attention a quarter.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.5, 0.25)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(
                f"Capacities must be positive and the rule a known one: {self}"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def split_into_pieces(
    documents: DataFrame, vocabulary: bytes, end_id: int, size: int
) -> DataFrame:
    """Tokenize `text`, append `end_id`, and split the result into pieces of at most `size` tokens.

    `start` is the piece's token offset in its document, and `ids_crc32` is the CRC-32 of its ids as
    unsigned little-endian 32-bit integers. A null or empty text yields one piece with the end id.
    Rows with a null or duplicate `doc_id` are processed like any other. Other columns are ignored.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    return texts.mapInArrow(
        partial(_tokenize_and_split, vocabulary, end_id, size), PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Rows are hash-partitioned into groups of about `group_pieces`, and each group is packed longest
    first. For typical lengths, this adds less than one sequence per group compared with packing
    globally, and token ids are never shuffled. Ties go to the earliest sequence.

    The hash covers whichever `PIECE_KEY_COLUMNS` are present, so the result does not depend on the
    input partitioning. Rows with duplicate keys are numbered and spread across the groups like any
    others. A null length counts as 0, and a length that fits no sequence raises an error. Other
    columns are preserved, but existing `sequence_id` and `offset` columns are replaced.
    """
    ship_library(pieces.sparkSession)
    row_id_col = unused_name("row")
    materialized = materialize_with_row_ids(
        pieces.drop("sequence_id", "offset"), row_id_col, "pieces"
    )
    n_groups = max(math.ceil(materialized.count() / group_pieces), 1)
    keyed = materialized.select(
        F.col(row_id_col).alias("row"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.xxhash64(
            *(name for name in PIECE_KEY_COLUMNS if name in materialized.columns)
        ).alias("key"),
        F.lit(1).alias("one"),
        F.expr(f"{row_id_col} DIV {PIECES_PER_GROUP}").alias(SLICE_COLUMN),
    )
    numbered = with_running_aggregates(
        keyed, ["key"], ["row"], copy=RunningAggregate("sum", "one")
    )
    lengths = numbered.select("row", "length", F.xxhash64("key", "copy").alias("lot"))
    lengths = lengths.withColumn("group", F.pmod("lot", F.lit(n_groups)))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("lot", "ascending")])
        sequence_indices, offsets = best_fit(group["length"].to_numpy(), config)
        sequence_ids = sequence_indices * n_groups + group["group"][0].as_py()
        return pa.table(
            {row_id_col: group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Groups are small but CPU-intensive, so Spark must not coalesce partitions based on size.
    grouped = lengths.repartition(n_groups, "group").groupBy("group")
    placements = grouped.applyInArrow(
        pack_group, f"{row_id_col} long, sequence_id long, offset long"
    )
    return attach_columns(materialized, placements, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "flatten(pieces.ids) AS ids",
        )
    )


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in input order and return the sequence index and offset of each."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= config.longest_piece:
        raise ValueError(
            f"A piece must have between 0 and {config.longest_piece} tokens"
        )
    limits = np.array(config.limits)
    scale = np.array(config.weights) / limits.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_indices = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(free_capacity[0, :n_open] >= demand[0])
        residuals = free_capacity[:, candidates] - demand[:, None]
        if config.rule == "residual_norm":
            cost = scale @ np.square(residuals, dtype=float)
        else:
            cost = (scale * demand) @ free_capacity[:, candidates]
        cost[(residuals[1] < 0) | (residuals[2] < 0)] = np.inf
        if len(candidates) and cost[best := cost.argmin()] < np.inf:
            chosen = candidates[best]
        else:
            chosen, n_open = n_open, n_open + 1
        sequence_indices[piece], offsets[piece] = (
            chosen,
            config.tokens - free_capacity[0, chosen],
        )
        free_capacity[:, chosen] -= demand
    return sequence_indices, offsets


def _tokenize_and_split(
    vocabulary: bytes, end_id: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        for row_slice in iter_bounded_slices(texts.bounds, tokenizing.SLICE_BYTES):
            ids, doc_bounds = tokenizing.encoder_for(vocabulary).encode(
                texts.rows(row_slice), end_id
            )
            first_piece_indices = sizes_to_offsets(-(-np.diff(doc_bounds) // size))
            doc_indices = offsets_to_segment_ids(first_piece_indices)
            piece_numbers = (
                np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
            )
            piece_bounds = np.append(
                doc_bounds[doc_indices] + piece_numbers * size, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_numbers.astype(np.int32),
                    "start": piece_numbers * size,
                    "length": np.diff(piece_bounds),
                    "ids": to_list_array(ids, piece_bounds),
                    "ids_crc32": tokenizing.ids_crc32(ids, piece_bounds),
                }
            )
