from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from checklake.llm import imatch
from checklake.llm.batches import mix64
from checklake.llm.imatch import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from checklake.session import create_report_df
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text

IDF_RANGE = (math.log(4), math.log(100))
ROWS = [*edge_case_rows(), *((100 + i, generate_text(i, 300)) for i in range(60))]


def term_hashes(text: str | None) -> set[int]:
    separators = re.escape((string.whitespace + string.punctuation).encode())
    words = re.findall(b"[^" + separators + b"]+", (text or "").encode().lower())
    return {
        (xxhash.xxh64_intdigest(word, 42) + 2**63) % 2**64 - 2**63 for word in words
    }


def reference_fingerprint(text: str | None, lexicon: set[int]) -> str:
    hashes = np.array(sorted(term_hashes(text) & lexicon), np.int64).view(np.uint64)
    signatures = []
    for fraction, salt in zip(
        imatch.SUBSET_FRACTIONS, imatch.SUBSET_SALTS, strict=True
    ):
        subset = hashes[mix64(hashes + salt) >> np.uint64(32) < int(fraction * 2**32)]
        signatures.append(
            xxhash.xxh32_intdigest(subset.tobytes()) | 1 if len(subset) else 0
        )
    return "".join(f"{signature:08x}" for signature in signatures)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, ROWS), IDF_RANGE)


@pytest.fixture(scope="module")
def band_terms() -> set[int]:
    doc_freqs = Counter(term for _, text in ROWS for term in term_hashes(text))
    idf = {term: math.log(len(ROWS) / n) for term, n in doc_freqs.items() if n >= 2}
    return {term for term in idf if IDF_RANGE[0] <= idf[term] <= IDF_RANGE[1]}


def test_lexicon_contains_terms_within_idf_range(lexicon, band_terms):
    assert {row.term for row in lexicon.terms.collect()} == band_terms
    assert lexicon.size == len(band_terms) > 100


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_fingerprints_match_reference(spark, lexicon, band_terms, max_broadcast):
    df = documents(spark, ROWS)
    fingerprinted_df = with_fingerprints(
        df, lexicon, {"fingerprint": "text"}, max_broadcast
    )
    assert sorted(fingerprinted_df.columns) == sorted(df.columns)
    expected = [
        (doc_id, reference_fingerprint(text, band_terms)) for doc_id, text in ROWS
    ]
    assert_same_rows(fingerprinted_df.select("doc_id", "fingerprint"), expected)


def test_similarity_decreases_with_larger_edits(spark, lexicon):
    text = generate_text(0, 300)
    other = generate_text(1, 300)
    reordered = " ".join(reversed(text.split())) + " unheardof"
    edited = text[:1500] + other[:600]
    pairs = [(text, reordered), (text, edited), (text, other), (None, ""), (text, "")]
    df = create_report_df(spark, pairs, "a string, b string")
    fingerprinted_df = with_fingerprints(df, lexicon, {"a": "a", "b": "b"})
    scores = [
        row[0]
        for row in fingerprinted_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert scores[0] == 1 > scores[1] > scores[2] and scores[3:] == [1, 0]


@pytest.mark.parametrize("n_terms", [1, 4, 5])
def test_excludes_stop_words_even_with_small_vocabulary(spark, n_terms):
    shared_text = " ".join(f"term{n}" for n in range(n_terms))
    rows = [
        (0, f"the of {shared_text}"),
        (1, f"{shared_text} and a"),
        *((9, "the of and a"),) * 8,
    ]
    df = documents(spark, rows)
    small_lexicon = build_lexicon(df)
    actual = with_fingerprints(
        df.where("doc_id < 2"), small_lexicon, {"print": "text"}
    ).collect()
    assert small_lexicon.size == n_terms
    assert (
        actual[0].print
        == actual[1].print
        == reference_fingerprint(shared_text, term_hashes(shared_text))
    )


def test_empty_input_returns_empty_lexicon(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert empty_lexicon.size == 0
    assert (
        with_fingerprints(
            documents(spark, []), empty_lexicon, {"print": "text"}
        ).collect()
        == []
    )
    (row,) = with_fingerprints(
        documents(spark, [(1, "a b")]), empty_lexicon, {"print": "text"}
    ).collect()
    assert row.print == reference_fingerprint("a b", set())
