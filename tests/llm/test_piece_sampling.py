from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from checklake.llm import piece_sampling, queries
from checklake.llm.batches import TextBuffer
from checklake.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from checklake.llm.tokenizing import read_vocabulary
from checklake.session import create_report_df
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows

MODEL_DEFINITION = read_vocabulary(queries.PIECE_MODEL_FILE)
MODEL = PieceModel.load(MODEL_DEFINITION)
LIBRARY = SentencePieceProcessor(model_proto=MODEL_DEFINITION)


def sample_segmentations(
    texts: list, alpha: float = 0.5, first_key: int = 0
) -> list[tuple[int, ...]]:
    keys = np.arange(len(texts)) + first_key
    ids, offsets = piece_sampling._sample_segmentations(
        MODEL, alpha, TextBuffer.of(pa.array(texts)), keys
    )
    return [tuple(piece_ids.tolist()) for piece_ids in np.split(ids, offsets[1:-1])]


def all_segmentations(text: str) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        piece_id = LIBRARY.piece_to_id(text[:end])
        if not LIBRARY.is_unknown(piece_id):
            yield from ((piece_id, *rest) for rest in all_segmentations(text[end:]))


def log_probability(path: tuple[int, ...]) -> float:
    return MODEL.log_probabilities[list(path)].sum()


@pytest.mark.parametrize("alpha", [0.0, 0.1, 0.5])
def test_segmentations_are_sampled_in_proportion_to_weight(alpha):
    paths = list(all_segmentations("▁there▁é."))
    weights = [math.exp(alpha * log_probability(path)) for path in paths]
    counts = Counter(sample_segmentations(["there é."] * 20_000, alpha))
    assert set(counts) <= set(paths) and len(paths) > 20
    for path, weight in zip(paths, weights, strict=True):
        expected = 20_000 * weight / sum(weights)
        assert abs(counts[path] - expected) < 5 * math.sqrt(expected) + 2


def test_large_alpha_returns_viterbi_path():
    best_path = max(all_segmentations("▁unhappily"), key=log_probability)
    assert set(sample_segmentations(["unhappily"] * 50, alpha=500)) == {best_path}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁a\n梦🙂"), min_size=1, max_size=4))
def test_samples_decode_with_sentencepiece_and_are_independent_of_batching(texts):
    batched = sample_segmentations(texts)
    assert [LIBRARY.decode(list(ids)) for ids in batched] == texts
    assert batched == [
        sample_segmentations([text], first_key=key)[0] for key, text in enumerate(texts)
    ]


def test_samples_megabyte_long_word_without_truncation():
    long_word = "a" * 2**20
    (ids,) = sample_segmentations([long_word])
    assert LIBRARY.decode(list(ids)) == long_word and len(set(ids[-1000:])) > 1


def test_invalid_utf8_is_encoded_losslessly():
    invalid_utf8 = TextBuffer.of(pa.array([b"a\x80\x80b\xff", b"\xbf", b"\xe6\x9d"]))
    encoded = piece_sampling._encode(MODEL, 0.5, invalid_utf8, pa.array([1, 2, 3]))
    assert encoded.field("lossless").to_pylist() == [True] * 3


def test_edge_case_rows_round_trip_and_samples_vary_only_with_seed(spark):
    pieces_df = sample_pieces(documents(spark, edge_case_rows()), MODEL)
    decoded_df = pieces_df.select(
        "doc_id", decode_pieces(F.col("ids"), MODEL), "lossless"
    )
    assert_same_rows(decoded_df, [(*row, True) for row in edge_case_rows()])
    baseline = sorted(map(str, pieces_df.collect()))
    for partitions, seed in ((5, 0), (2, 1)):
        resampled_df = sample_pieces(
            documents(spark, edge_case_rows(), partitions), MODEL, seed=seed
        )
        assert (sorted(map(str, resampled_df.collect())) == baseline) == (seed == 0)


def test_decoding_skips_control_and_null_ids(spark):
    rows = [([1, *LIBRARY.encode("hi"), None, 2],), ([LIBRARY.piece_to_id("<0xFF>")],)]
    ids_df = create_report_df(spark, rows, "ids array<int>")
    assert_same_rows(
        ids_df.select(decode_pieces(F.col("ids"), MODEL)), [("hi",), ("�",)]
    )
    assert sample_pieces(documents(spark, []), MODEL).collect() == []
