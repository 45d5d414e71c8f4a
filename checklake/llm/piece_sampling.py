"""Sample and decode SentencePiece segmentations for subword regularization (Kudo 2018).

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths
that reach each position. Backward sampling then starts from the end and draws each piece by its
fraction of that sum, so a path is sampled with probability proportional to its weight.

The lattice splits into independent chunks between any two bytes that are never adjacent in a piece,
so the forward pass runs once per distinct chunk. Every random draw is a hash of the row key, the
seed and the position in the text, so partitioning and task retries do not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from checklake.llm.batches import (
    UTF8_START_MASK,
    GOLDEN_GAMMA,
    SLICE_BYTES,
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    mix64,
    offsets_to_segment_ids,
    apply_text_udf,
    iter_bounded_slices,
)
from checklake.workers import ship_library

SPACE_MARK = "▁"
ALPHA = 0.5
DRAW_BITS = 30
# Flattens the head of the Zipf distribution used to convert BPE ranks to probabilities.
PIECE_RANK_OFFSET = 10


class PieceModel(NamedTuple):
    """A vocabulary as a byte trie: transition `trie[i] = node * 256 + byte` leads to node `i + 1`."""

    spellings: TextBuffer
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    trie: np.ndarray
    piece_at_node: np.ndarray
    joins: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, model_proto: bytes) -> PieceModel:
        """Load a model from the contents of a `.model` file with byte fallback enabled.

        Unigram models provide their own probabilities. BPE scores are only ranks, so BPE pieces are
        assigned Zipf probabilities. The model's normalizer is not applied because it is lossy.
        """
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(int(piece)) for piece in byte_pieces):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        bytes_by_id = {
            p: model.id_to_piece(p).replace(SPACE_MARK, " ").encode()
            for p in normal_ids
        }

        scores = np.array([model.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.arange(len(normal_ids)) + PIECE_RANK_OFFSET)
            scores -= np.logaddexp.reduce(scores)
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[normal_ids] = scores

        transitions: dict[int, int] = {}
        piece_by_node = {}
        joinable_pairs = np.zeros((256, 256), bool)
        joinable_pairs[:, ~UTF8_START_MASK] = True
        for piece, encoded in bytes_by_id.items():
            node = 0
            for byte in encoded:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_by_node[node] = piece
            joinable_pairs[list(encoded[:-1]), list(encoded[1:])] = True
        bytes_by_id |= {
            int(piece): bytes([byte]) for byte, piece in enumerate(byte_pieces)
        }
        return cls(
            TextBuffer.of(pa.array([bytes_by_id.get(piece, b"") for piece in ids])),
            log_probabilities,
            byte_pieces,
            np.array(list(transitions)),
            np.array(
                [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)]
            ),
            joinable_pairs,
            model.encode("a", out_type=str)[0].startswith(SPACE_MARK),
        )


def sample_pieces(
    documents: DataFrame, model: PieceModel, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Sample a segmentation of each row's `text` and return `doc_id`, `ids` and `lossless`.

    A path's weight is its probability raised to the power `alpha`: 0 samples uniformly, and large
    values favor the most likely path. Use a different `seed` for each epoch. `lossless` is true if
    the ids decode back to the text, byte for byte. Out-of-vocabulary characters use byte fallback.

    A null text yields null `ids`, and an empty text yields an empty array. Rows with the same
    `doc_id` and text get the same sample, and a null `doc_id` is treated like any other key. Other
    columns are ignored.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    sampled = apply_text_udf(
        partial(_encode, model, alpha),
        "ids array<int>, lossless boolean",
        F.col("text"),
        key,
    )
    return documents.select(
        "doc_id", F.isnotnull("text").alias("has_text"), sampled.alias("sampled")
    ).selectExpr("doc_id", "IF(has_text, sampled.ids, NULL) AS ids", "sampled.lossless")


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text. A null array yields null; control ids and null ids are skipped.

    An out-of-vocabulary id raises an error, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ship_library(SparkSession.active())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                from_list_array(batch)[1], SLICE_BYTES
            ):
                yield _decode(
                    model, *from_list_array(batch[row_slice])
                ).to_arrow().cast(pa.binary())

    decoded = F.arrow_udf(decode, "binary")(F.array_compact(ids))
    return F.when(ids.isNotNull(), F.make_valid_utf8(decoded.cast("string")))


class _Lattice(NamedTuple):
    """Lattice edges grouped by end position; `first_edge` indexes the first edge ending at a byte.

    An edge is selected if the random draw is below its threshold but not below the previous edge's.
    """

    first_edge: np.ndarray
    pieces: np.ndarray
    sizes: np.ndarray
    thresholds: np.ndarray


def _find_lattice_edges(
    model: PieceModel, chunks: TextBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, size and piece id of every piece match within a chunk, longest first."""
    is_char_start = UTF8_START_MASK.take(chunks.data)
    is_char_start[chunks.bounds[:-1]] = True
    char_bounds = np.append(np.flatnonzero(is_char_start), len(chunks.data))
    starts = char_bounds[:-1]
    char_sizes = np.diff(char_bounds)
    remaining_bytes = (
        chunks.bounds[1:][offsets_to_segment_ids(chunks.bounds)[starts]] - starts
    )
    transitions = pd.Index(model.trie)
    edges_by_size = []
    has_piece = np.zeros(len(starts), bool)
    active = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    size = 0
    while len(active):
        nodes = (
            transitions.get_indexer(nodes * 256 + chunks.data[starts[active] + size])
            + 1
        )
        size += 1
        pieces = model.piece_at_node[nodes]
        matches = active[pieces >= 0]
        edges_by_size.append(
            (starts[matches], np.full(len(matches), size), pieces[pieces >= 0])
        )
        has_piece[matches[char_sizes[matches] == size]] = True
        can_extend = (nodes > 0) & (remaining_bytes[active] > size)
        active = active[can_extend]
        nodes = nodes[can_extend]
    fallback_starts = np.flatnonzero(np.repeat(~has_piece, char_sizes))
    fallback_edges = (
        fallback_starts,
        np.ones_like(fallback_starts),
        model.byte_pieces[chunks.data[fallback_starts]],
    )
    return tuple(
        map(np.concatenate, zip(*reversed(edges_by_size), fallback_edges, strict=True))
    )


def _forward_filter(model: PieceModel, alpha: float, chunks: TextBuffer) -> _Lattice:
    starts, sizes, pieces = _find_lattice_edges(model, chunks)
    # Vectorize across chunks by processing one byte offset (depth) at a time.
    depth = (
        np.arange(len(chunks.data))
        - chunks.bounds[offsets_to_segment_ids(chunks.bounds)]
    )
    edge_ends = starts + sizes - 1
    order = np.argsort(depth[edge_ends] * len(depth) + edge_ends, kind="stable")
    starts, sizes, pieces, edge_ends = (
        starts[order],
        sizes[order],
        pieces[order],
        edge_ends[order],
    )
    group_offsets = np.append(
        np.flatnonzero(np.diff(edge_ends, prepend=-1)), len(edge_ends)
    )
    group_ends = edge_ends[group_offsets[:-1]]
    depth_offsets = np.append(
        np.flatnonzero(np.diff(depth[group_ends], prepend=-1)), len(group_ends)
    )

    # Log of the total weight of the paths ending at each byte. The extra last entry is the empty path.
    forward_scores = np.zeros(len(chunks.data) + 1)
    predecessors = np.where(depth[starts] > 0, starts - 1, -1)
    log_weights = alpha * model.log_probabilities[pieces]
    for first, end in zip(
        depth_offsets[:-1].tolist(), depth_offsets[1:].tolist(), strict=True
    ):
        edges = slice(group_offsets[first], group_offsets[end])
        log_weights[edges] += forward_scores[predecessors[edges]]
        local_offsets = group_offsets[first:end] - edges.start
        forward_scores[group_ends[first:end]] = np.logaddexp.reduceat(
            log_weights[edges], local_offsets
        )

    # Use fixed-point integers so the thresholds do not depend on the other rows in the batch.
    cumulative_probs = sizes_to_offsets(
        (np.exp(log_weights - forward_scores[edge_ends]) * 2**DRAW_BITS).astype(
            np.int64
        )
    )
    thresholds = cumulative_probs[1:] - np.repeat(
        cumulative_probs[group_offsets[:-1]], np.diff(group_offsets)
    )
    thresholds[group_offsets[1:] - 1] = 2**DRAW_BITS
    first_edge = np.zeros(len(chunks.data), np.int32)
    first_edge[group_ends] = group_offsets[:-1]
    return _Lattice(
        first_edge, *(a.astype(np.int32) for a in (pieces, sizes, thresholds))
    )


def _sample_segmentations(
    model: PieceModel, alpha: float, texts: TextBuffer, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if model.leading_space:
        is_non_empty = np.diff(texts.bounds) > 0
        prefixed_data = np.insert(texts.data, texts.bounds[:-1][is_non_empty], ord(" "))
        texts = TextBuffer(prefixed_data, texts.bounds + sizes_to_offsets(is_non_empty))
    chunks, text_chunk_offsets = texts.cut(model.joins)
    distinct_chunks, inverse_indices = chunks.distinct()
    lattice = _forward_filter(model, alpha, distinct_chunks)

    starts = chunks.bounds[:-1]
    positions = chunks.bounds[1:] - 1
    lattice_shifts = distinct_chunks.bounds[inverse_indices] - starts
    rng_seeds = (
        mix64(keys.view(np.uint64)) - texts.bounds[:-1].view(np.uint64) * GOLDEN_GAMMA
    )
    rng_seeds = rng_seeds[offsets_to_segment_ids(text_chunk_offsets)]
    piece_ending_at = np.full(len(texts.data), -1, np.int32)
    while len(positions):
        draws = mix64(
            rng_seeds + positions.view(np.uint64) * GOLDEN_GAMMA
        ) >> np.uint64(64 - DRAW_BITS)
        draws = draws.astype(np.int32)
        edges = lattice.first_edge[positions + lattice_shifts]
        unresolved = np.flatnonzero(draws >= lattice.thresholds[edges])
        while len(unresolved):
            edges[unresolved] += 1
            unresolved = unresolved[
                draws[unresolved] >= lattice.thresholds[edges[unresolved]]
            ]
        piece_ending_at[positions] = lattice.pieces[edges]
        positions = positions - lattice.sizes[edges]
        active = np.flatnonzero(positions >= starts)
        starts = starts[active]
        positions = positions[active]
        lattice_shifts = lattice_shifts[active]
        rng_seeds = rng_seeds[active]
    piece_ends = np.flatnonzero(piece_ending_at >= 0)
    return piece_ending_at[piece_ends], np.searchsorted(piece_ends, texts.bounds)


def _decode(model: PieceModel, ids: np.ndarray, bounds: np.ndarray) -> TextBuffer:
    decoded_pieces = TextBuffer.of(model.spellings.to_arrow().take(ids))
    texts = TextBuffer(decoded_pieces.data, decoded_pieces.bounds[bounds])
    if not model.leading_space:
        return texts
    has_leading_space = np.diff(texts.bounds) > 0
    has_leading_space[has_leading_space] = texts.data[
        texts.bounds[:-1][has_leading_space]
    ] == ord(" ")
    return TextBuffer(
        np.delete(texts.data, texts.bounds[:-1][has_leading_space]),
        texts.bounds - sizes_to_offsets(has_leading_space),
    )


def _encode(
    model: PieceModel, alpha: float, texts: TextBuffer, keys: pa.Array
) -> pa.Array:
    ids, bounds = _sample_segmentations(model, alpha, texts, keys.to_numpy())
    lossless = pc.equal(_decode(model, ids, bounds).to_arrow(), texts.to_arrow())
    return pa.StructArray.from_arrays(
        [to_list_array(ids, bounds), lossless], ["ids", "lossless"]
    )
