"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kołcz et al. 2004).

The lexicon contains the corpus's mid-frequency terms. A text's signature is the hash of its sorted,
distinct lexicon terms, so it ignores word order, repetition, stop words and typos. Changing a single
term still changes the signature, so a fingerprint holds one signature for each of many random subsets
of the lexicon. Sampling fractions range from 1 to 1/1024: signatures of smaller subsets tolerate
larger edits, and the range provides sufficiently small subsets for texts of any length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checklake.llm.batches import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    SMALL_BATCH_CONF,
    TextBuffer,
    to_list_array,
    build_byte_mask,
    from_list_array,
    mix64,
    offsets_to_segment_ids,
    apply_text_udf,
    iter_bounded_slices,
)
from checklake.llm.skew import salted_left_join, unused_name
from checklake.session import under_settings
from checklake.sources.scratch import materialize
from checklake.workers import ship_library

SEPARATOR_MASK = build_byte_mask((string.whitespace + string.punctuation).encode())
# IDF = ln(document count / document frequency). Keep terms found in 1/20 to 1/20,000 of documents.
IDF_RANGE = (math.log(20), math.log(20_000))
SUBSET_FRACTIONS = np.geomspace(1, 1 / 1024, 64)
SUBSET_SALTS = np.arange(len(SUBSET_FRACTIONS), dtype=np.uint64) * GOLDEN_GAMMA
SIGNATURE_DIGITS = 8
NUM_COMPARED_SIGNATURES = 16
# 32 MB at 8 bytes per term.
MAX_BROADCAST_TERMS = 4_000_000
MAX_BUFFERED_TERMS = 500_000
TERM_HASH_SEED = 42


class Lexicon(NamedTuple):
    """A materialized table of `term` hashes (matching Spark's `xxhash64`) and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    documents: DataFrame,
    idf_range: tuple[float, float] = IDF_RANGE,
    min_documents: int = 2,
) -> Lexicon:
    """Build a lexicon of the `text` terms whose IDF is within `idf_range`, inclusive.

    Text is tokenized on ASCII whitespace and punctuation, and ASCII letters are lowercased. Every row
    counts as a document, including duplicate, null and empty ones. The upper IDF bound caps the
    lexicon at e^idf times the average number of terms per document, regardless of corpus size.

    A term is only dropped as too common if its document frequency exceeds both `min_documents` and
    the square root of the document count, so that small corpora still produce a lexicon.
    """
    ship_library(documents.sparkSession)
    n_documents = documents.count()
    texts = documents.select(F.col("text").cast("string").cast("binary"))
    frequencies = (
        texts.mapInArrow(_count_document_frequencies, "term long, n long")
        .groupBy("term")
        .sum("n")
    )
    idf = F.log(F.lit(n_documents) / F.col("n"))
    min_frequency = min(min_documents, n_documents)
    too_common = (idf < idf_range[0]) & (
        F.col("n") > max(min_frequency, math.isqrt(n_documents))
    )
    too_rare = (idf > idf_range[1]) | (F.col("n") < min_frequency)
    filtered_df = frequencies.toDF("term", "n").where(~too_common & ~too_rare)
    terms = materialize(filtered_df.select("term"), "lexicon")
    return Lexicon(terms, terms.count())


def with_fingerprints(
    df: DataFrame,
    lexicon: Lexicon,
    columns: dict[str, str],
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add hex fingerprint columns, where `columns` maps each output column to its input text column.

    The full text is read, but only its lexicon terms are used, with no minimum count. A subset with
    none of the text's terms gets a zero signature, so a text without lexicon terms (including null or
    empty text) has an all-zero fingerprint and should not be treated as a duplicate. All rows and
    columns are preserved, except that an existing column with an output name is overwritten. A lexicon
    larger than `max_broadcast_terms` is joined instead of broadcast, with the same result.
    """
    if lexicon.size > max_broadcast_terms:
        for output_col, text_col in columns.items():
            df = _with_fingerprint_via_join(df, lexicon, output_col, text_col)
        return df
    # Use a single UDF for all columns, since each additional UDF would need its own Python worker.
    fingerprint_fn = partial(
        _fingerprint_columns, np.sort(lexicon.terms.toArrow()["term"].to_numpy())
    )
    texts = (
        F.col(text_col).cast("string").cast("binary") for text_col in columns.values()
    )
    fingerprints_col = unused_name("fingerprints")
    with under_settings(df, SMALL_BATCH_CONF) as batched_df:
        new_columns = {
            output_col: F.col(fingerprints_col)[i]
            for i, output_col in enumerate(columns)
        }
        fingerprinted_df = batched_df.withColumn(
            fingerprints_col, apply_text_udf(fingerprint_fn, "array<string>", *texts)
        )
        return fingerprinted_df.withColumns(new_columns).drop(fingerprints_col)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures among the smallest subsets with a term of either text.

    These subsets contain about one term from the two texts, so the result approximates the Jaccard
    similarity of their lexicon terms. Two texts without terms score 1; a null fingerprint gives null.
    """
    pattern = F.lit(f".{{{SIGNATURE_DIGITS}}}")
    empty_signature = "0" * SIGNATURE_DIGITS
    signatures = (
        F.regexp_extract_all(fingerprint, pattern, 0) for fingerprint in (left, right)
    )
    matches = F.zip_with(
        *signatures,
        lambda a, b: F.when((a != empty_signature) | (b != empty_signature), a == b),
    )
    smallest_subset_matches = F.slice(
        F.reverse(F.array_compact(matches)), 1, NUM_COMPARED_SIGNATURES
    )
    return F.aggregate(
        smallest_subset_matches,
        F.array(F.lit(0), F.lit(0)),
        lambda acc, is_match: F.array(acc[0] + is_match.cast("int"), acc[1] + 1),
        lambda acc: F.coalesce(F.try_divide(acc[0], acc[1]), F.lit(1.0)),
    )


def _extract_terms(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted term hashes, each text's distinct terms as indices into them, and row offsets."""
    words = texts.lower_ascii().spans(SEPARATOR_MASK)
    vocabulary, word_ids = words.content.distinct()
    digests = map(
        xxhash.xxh64_intdigest,
        vocabulary.to_arrow().to_pylist(),
        repeat(TERM_HASH_SEED),
    )
    hashes = np.fromiter(digests, np.uint64, vocabulary.count).view(np.int64)
    hashes, ranks = np.unique(hashes, return_inverse=True)
    keys = np.sort(offsets_to_segment_ids(words.bounds) << 32 | ranks[word_ids])
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return (
        hashes,
        keys & 0xFFFFFFFF,
        np.searchsorted(keys, np.arange(texts.count + 1) << 32),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, pre-aggregated within the task using a bounded buffer."""
    buffer: list[pa.Table] = []

    def flush_buffer() -> list[pa.RecordBatch]:
        by_term = pa.concat_tables(buffer).group_by("term", use_threads=False)
        totals = by_term.aggregate([("n", "sum")])
        buffer.clear()
        return (
            totals.select(["term", "n_sum"]).rename_columns(["term", "n"]).to_batches()
        )

    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        for row_slice in iter_bounded_slices(texts.bounds, SLICE_BYTES):
            hashes, term_ids, _ = _extract_terms(texts.rows(row_slice))
            buffer.append(pa.table({"term": hashes, "n": np.bincount(term_ids)}))
            if sum(map(len, buffer)) > MAX_BUFFERED_TERMS:
                yield from flush_buffer()
    if buffer:
        yield from flush_buffer()


def _fingerprint_columns(
    lexicon: np.ndarray, first: TextBuffer, *others: pa.Array
) -> pa.Array:
    columns = [
        [
            fingerprint
            for row_slice in iter_bounded_slices(texts.bounds, SLICE_BYTES)
            for fingerprint in _fingerprint_texts(lexicon, texts.rows(row_slice))
        ]
        for texts in (first, *map(TextBuffer.of, others))
    ]
    return pa.array(list(zip(*columns, strict=True)), pa.list_(pa.string()))


def _fingerprint_texts(lexicon: np.ndarray, texts: TextBuffer) -> list[str]:
    hashes, term_ids, offsets = _extract_terms(texts)
    in_lexicon = np.searchsorted(lexicon, hashes, "right") > np.searchsorted(
        lexicon, hashes
    )
    matched_indices = np.flatnonzero(in_lexicon[term_ids])
    return _compute_fingerprints(
        hashes[term_ids[matched_indices]], np.searchsorted(matched_indices, offsets)
    )


def _compute_fingerprints(lexicon_terms: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Compute each text's fingerprint from its sorted, distinct lexicon terms."""
    term_ids, hashes = pd.factorize(lexicon_terms.view(np.uint64))
    signatures = np.zeros((len(offsets) - 1, len(SUBSET_FRACTIONS)), ">u4")
    for subset_index, (fraction, salt) in enumerate(
        zip(SUBSET_FRACTIONS, SUBSET_SALTS, strict=True)
    ):
        in_subset = mix64(hashes + salt) >> np.uint64(32) < np.uint64(fraction * 2**32)
        sampled_indices = np.flatnonzero(in_subset.take(term_ids))
        hash_bytes = hashes[term_ids[sampled_indices]].astype("<u8").tobytes()
        byte_offsets = 8 * np.searchsorted(sampled_indices, offsets)
        nonempty_rows = np.flatnonzero(np.diff(byte_offsets))
        byte_slices = map(
            slice,
            byte_offsets[nonempty_rows].tolist(),
            byte_offsets[nonempty_rows + 1].tolist(),
        )
        digests = map(xxhash.xxh32_intdigest, map(hash_bytes.__getitem__, byte_slices))
        # Set the lowest bit so that a non-empty subset never gets the zero signature of an empty one.
        signatures[nonempty_rows, subset_index] = np.fromiter(digests, np.uint32) | 1
    return [row.tobytes().hex() for row in signatures]


def _extract_term_lists(texts: TextBuffer) -> pa.Array:
    hashes, term_ids, offsets = _extract_terms(texts)
    return to_list_array(hashes[term_ids], offsets)


def _fingerprint_term_lists(terms: pa.Array) -> pa.Array:
    return pa.array(_compute_fingerprints(*from_list_array(terms)), pa.string())


def _with_fingerprint_via_join(
    df: DataFrame, lexicon: Lexicon, output_col: str, text_col: str
) -> DataFrame:
    """Add a fingerprint by exploding each distinct text's terms, joining the lexicon and regrouping."""
    key_col, row_id_col, fingerprint_col = map(
        unused_name, ("text", "row", "fingerprint")
    )
    key_columns = {
        key_col: F.sha2(F.col(text_col).cast("binary"), 256),
        row_id_col: F.monotonically_increasing_id(),
    }
    keyed_df = materialize(df.withColumns(key_columns), "texts")
    exploded_term = F.explode(
        apply_text_udf(_extract_term_lists, "array<long>", F.col(text_col))
    ).alias("term")
    terms_df = (
        keyed_df.select(key_col, text_col)
        .dropDuplicates([key_col])
        .select(key_col, exploded_term)
    )
    lexicon_df = lexicon.terms.withColumn("known", F.lit(True))
    matched_df = salted_left_join(
        materialize(terms_df, "terms"), lexicon_df, "term", key_col
    ).where("known")
    term_lists_df = matched_df.groupBy(key_col).agg(
        F.sort_array(F.collect_list("term")).alias("terms")
    )
    fingerprint = F.arrow_udf(_fingerprint_term_lists, "string")("terms")
    fingerprints_df = term_lists_df.select(key_col, fingerprint.alias(fingerprint_col))
    empty_fingerprint = F.lit("0" * SIGNATURE_DIGITS * len(SUBSET_FRACTIONS))
    joined_df = salted_left_join(keyed_df, fingerprints_df, key_col, row_id_col)
    return joined_df.withColumn(
        output_col, F.coalesce(fingerprint_col, empty_fingerprint)
    ).drop(key_col, row_id_col, fingerprint_col)
