"""Quality filters based on the fraction of a text covered by repeated n-grams and lines.

The metrics and default thresholds follow Rae et al. 2021, "Scaling Language Models", table A1. Each
text is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checklake.llm.batches import (
    UTF8_START_MASK,
    GOLDEN_GAMMA,
    TextSpans,
    TextBuffer,
    sizes_to_offsets,
    build_byte_mask,
    mix64,
    offsets_to_segment_ids,
    apply_text_udf,
)
from checklake.llm.skew import unused_name

SYMBOLS, LINE_BREAK = build_byte_mask(b"#*$%&|<>"), build_byte_mask(b"\n")
TOP_SIZES = range(2, 5)
DUPLICATE_SIZES = range(5, 11)
BASE_SIZE = 3
COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MAX_REPETITION_RATIOS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}
METRICS_SCHEMA = ", ".join(
    [
        *(f"{n} long" for n in COUNT_FIELDS),
        *(f"{n} double" for n in MAX_REPETITION_RATIOS),
    ]
)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. A text fails the base rules if it is too short or has too many repeated words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_shares: Mapping[str, float] = field(default_factory=MAX_REPETITION_RATIOS.copy)

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def keeps(self, metrics: Column) -> Column:
        ratio_checks = (
            metrics[name] <= threshold for name, threshold in self.max_shares.items()
        )
        return reduce(and_, ratio_checks, ~self.base_failed(metrics))


def compute_repetition_metrics(text: Column) -> Column:
    """Return a struct of repetition counts and ratios. Words are split on ASCII whitespace.

    * `word_chars`: code points in words. `n_symbols`: occurrences of any of `#*$%&|<>`.
    * `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words covered by a repeated 3-gram, including its first occurrence.
    * `dup_line_share`, `dup_line_char_share`: duplicate lines as a fraction of non-blank lines, and
      their characters as a fraction of `word_chars`.
    * `top_<n>gram_char_share`: the fraction of `word_chars` covered by the most frequent n-gram, if
      it repeats. Ties go to the n-gram that covers the most characters.
    * `dup_<n>gram_char_share`: the fraction covered by duplicate n-grams, excluding their first
      occurrences. Characters in overlapping n-grams are counted once.

    All metrics are 0 for a null or empty text.
    """
    return apply_text_udf(_compute_metrics, METRICS_SCHEMA, text)


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return `doc_id`, the repetition metrics of `text`, `base_failed` and `kept` for every row.

    Duplicate rows and null ids get no special handling, and other columns are ignored. A null or
    empty text counts as too short. A ratio equal to its threshold passes.
    """
    metrics = F.col("measures")
    return documents.select(
        "doc_id", compute_repetition_metrics(F.col("text")).alias("measures")
    ).select(
        "doc_id",
        *(metrics[name].alias(name) for name in COUNT_FIELDS),
        rules.base_failed(metrics).alias("base_failed"),
        rules.keeps(metrics).alias("kept"),
        *(metrics[name].alias(name) for name in MAX_REPETITION_RATIOS),
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, with all their original columns."""
    metrics_col = unused_name("measures")
    metrics_df = documents.withColumn(
        metrics_col, compute_repetition_metrics(F.col("text"))
    )
    return metrics_df.where(rules.keeps(F.col(metrics_col))).drop(metrics_col)


def _compute_metrics(texts: TextBuffer) -> pa.Array:
    words = texts.spans()
    vocabulary, word_ids = words.content.distinct()
    char_offsets = sizes_to_offsets(vocabulary.count_bytes(UTF8_START_MASK)[word_ids])
    text_ids = offsets_to_segment_ids(words.bounds)
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[word_indices], weights, texts.count).astype(
            np.int64
        )

    def compute_char_ratio(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered_chars = sum_per_text(starts, char_offsets[ends] - char_offsets[starts])
        return covered_chars / np.maximum(word_chars, 1)

    starts, ends, is_duplicate = _find_duplicate_lines(texts, words)
    n_dup_lines = sum_per_text(starts[is_duplicate])
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": texts.count_bytes(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": n_dup_lines / np.maximum(sum_per_text(starts), 1),
        "dup_line_char_share": compute_char_ratio(
            starts[is_duplicate], ends[is_duplicate]
        ),
    }
    for size, starts, ngram_ids in _find_repeated_ngrams(
        word_ids, words.bounds, text_ids
    ):
        if size == BASE_SIZE:
            metrics["n_repeat_words"] = sum_per_text(
                starts, _non_overlapping_ends(starts, size) - starts
            )
        if size in TOP_SIZES:
            top_chars = _top_ngram_char_counts(
                starts, ngram_ids, size, char_offsets, text_ids, texts.count
            )
            metrics[f"top_{size}gram_char_share"] = top_chars / np.maximum(
                word_chars, 1
            )
        else:
            dup_starts = starts[_duplicate_mask(ngram_ids)]
            metrics[f"dup_{size}gram_char_share"] = compute_char_ratio(
                dup_starts, _non_overlapping_ends(dup_starts, size)
            )
    names = [*COUNT_FIELDS, *MAX_REPETITION_RATIOS]
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name]) for name in names], names
    )


def _find_repeated_ngrams(
    word_ids: np.ndarray, bounds: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size with the start positions and ids of n-grams repeated within a text.

    Uses a rolling hash, seeded with the text id, that extends the hash of the first n - 1 words. An
    n-gram can only repeat if its prefix does, so most candidates are pruned early.
    """
    word_hashes = mix64(word_ids.astype(np.uint64) + GOLDEN_GAMMA)
    starts = np.arange(len(word_ids))
    hashes = mix64(~text_ids.astype(np.uint64)) * GOLDEN_GAMMA + word_hashes
    for size in (*TOP_SIZES, *DUPLICATE_SIZES):
        in_bounds = starts + size <= bounds[text_ids[starts] + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + size - 1]
        ngram_ids = pd.factorize(hashes)[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield size, starts, ngram_ids[is_repeated]


def _duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each code. Codes must be assigned in first-seen order."""
    return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]


def _non_overlapping_ends(starts: np.ndarray, size: int) -> np.ndarray:
    """Return the ends of sorted windows, each clipped to the next window's start to avoid overlap."""
    ends = starts + size
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _top_ngram_char_counts(
    starts: np.ndarray,
    ngram_ids: np.ndarray,
    size: int,
    char_offsets: np.ndarray,
    text_ids: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Count the characters covered by each text's most frequent repeated n-gram."""
    counts = np.bincount(ngram_ids)[ngram_ids]
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_ids[starts], counts)
    top_indices = np.flatnonzero(counts == max_counts[text_ids[starts]])
    top_indices = top_indices[np.argsort(ngram_ids[top_indices], kind="stable")]
    starts = starts[top_indices]
    ngram_ids = ngram_ids[top_indices]
    ends = starts + size
    ends[:-1] = np.where(
        ngram_ids[:-1] == ngram_ids[1:], np.minimum(ends[:-1], starts[1:]), ends[:-1]
    )
    covered_chars = np.bincount(ngram_ids, char_offsets[ends] - char_offsets[starts])
    top_chars = np.zeros(n_texts)
    np.maximum.at(top_chars, text_ids[starts], covered_chars[ngram_ids])
    return top_chars


def _find_duplicate_lines(
    texts: TextBuffer, words: TextSpans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices and a duplicate flag for each non-blank line."""
    lines = texts.spans(LINE_BREAK)
    starts, ends = np.searchsorted(words.starts, [lines.starts, lines.ends])
    keys = (
        offsets_to_segment_ids(lines.bounds) * lines.content.count
        + lines.content.distinct()[1]
    )
    has_words = ends > starts
    return (
        starts[has_words],
        ends[has_words],
        _duplicate_mask(pd.factorize(keys[has_words])[0]),
    )
