"""Tests for the subword classifier. The garbled texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from checklake.llm import classifier, queries
from checklake.llm.batches import TextBuffer
from checklake.llm.classifier import (
    ClassifierConfig,
    filter_predicted_positive,
    score_documents,
    train_classifier,
)
from checklake.session import create_report_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, generate_text

SMALL_SETTINGS = ClassifierConfig(max_examples=150, bucket_bits=14)


def mix_hash(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value %= 2**64
        value = (value ^ value >> shift) * factor
    return value


def chained(values) -> int:
    return reduce(lambda acc, value: (acc * 0x9E3779B97F4A7C15 + value) % 2**64, values)


@cache
def hashes_of_word(word: str) -> list[int]:
    """Return the word's hash followed by the hashes of its character 2- to 4-grams."""
    char_hashes = [
        mix_hash(int.from_bytes(char.encode(), "little")) for char in f" {word} "
    ]
    ngrams = (
        char_hashes[i : i + n]
        for n in (2, 3, 4)
        for i in range(len(char_hashes) - n + 1)
    )
    return [
        sum(mix_hash(char_hash + pos) for pos, char_hash in enumerate(char_hashes)),
        *map(chained, ngrams),
    ]


def reference_features(text: str | None) -> dict[int, float]:
    word_hashes = list(map(hashes_of_word, re.findall(r"[^ \t-\r]+", text or "")))
    bigrams = [chained([left[0], right[0]]) for left, right in pairwise(word_hashes)]
    repeat_markers = [1] * (len(bigrams) - len(set(bigrams)))
    hashes = [
        *(value for word in word_hashes for value in word),
        *set(bigrams),
        *repeat_markers,
    ]
    counts = Counter(
        mix_hash(value) >> 64 - SMALL_SETTINGS.bucket_bits for value in hashes
    )
    return {bucket: count / len(hashes) for bucket, count in counts.items()}


def reference_score(model: classifier.Classifier, features: dict[int, float]) -> float:
    mean_embedding = sum(
        (freq * model.vectors[b] for b, freq in features.items()), np.zeros(8)
    )
    negative_logit, positive_logit = mean_embedding @ model.weights + model.bias
    return 1 / (1 + math.exp(negative_logit - positive_logit))


def make_labels_df(spark, rows):
    return create_report_df(spark, rows, "doc_id long, label int")


def sample_text(doc_id: int) -> str:
    text = generate_text(doc_id, 60)
    return text if doc_id % 2 else text.replace(" ", "$$ ")


@pytest.fixture(scope="module")
def examples() -> list[tuple[int, str]]:
    return [(doc_id, sample_text(doc_id)) for doc_id in range(100, 300)]


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_case_labels = [
        (None, 1),
        (100, 1),
        (101, None),
        (102, 7),
        (-2, 0),
        (-1, 0),
        (2**62, 1),
        (999, 1),
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in examples] + edge_case_labels
    )
    return train_classifier(
        documents(spark, examples + edge_case_rows()), labels_df, SMALL_SETTINGS
    )


def test_classifies_unseen_texts(spark, model):
    df = documents(spark, [(doc_id, sample_text(doc_id)) for doc_id in range(500, 540)])
    assert all(
        row.predicted == row.doc_id % 2 for row in score_documents(df, model).collect()
    )
    positive_df = filter_predicted_positive(df, model)
    assert positive_df.columns == df.columns
    assert sorted(row.doc_id for row in positive_df.collect()) == list(
        range(501, 540, 2)
    )


def test_hashed_features_match_reference():
    batch_features = classifier._count_buckets(
        SMALL_SETTINGS, TextBuffer.of(pa.array(EDGE_CASE_TEXTS))
    ).to_pylist()
    for text, actual in zip(EDGE_CASE_TEXTS, batch_features, strict=True):
        assert dict(zip(*actual.values(), strict=True)) == pytest.approx(
            reference_features(text)
        )


def test_scores_match_softmax_of_mean_embedding(spark, model):
    scores = sorted(
        score_documents(documents(spark, enumerate(EDGE_CASE_TEXTS)), model).collect()
    )
    expected = [
        reference_score(model, reference_features(text)) for text in EDGE_CASE_TEXTS
    ]
    assert [row.score for row in scores] == pytest.approx(expected, abs=1e-4)


def test_sgd_step_matches_numerical_gradient_of_log_loss():
    features = reference_features("to be to be é")
    example = (
        1,
        np.array(list(features)),
        np.array(list(features.values()), np.float32),
    )
    before, after = (
        classifier._descend([example], replace(SMALL_SETTINGS, epochs=n), 2)
        for n in (1, 2)
    )

    def numerical_gradient(name: str, index: tuple) -> float:
        losses = []
        for epsilon in (1e-6, -1e-6):
            perturbed = getattr(before, name).astype(float)
            perturbed[index] += epsilon
            losses.append(
                -math.log(
                    reference_score(before._replace(**{name: perturbed}), features)
                )
            )
        return (losses[0] - losses[1]) / 2e-6

    learning_rate = SMALL_SETTINGS.learning_rate / 2
    active_indices = [
        (bucket, dimension) for bucket in features for dimension in range(8)
    ]
    for name, indices, step_size in (
        (
            "vectors",
            active_indices,
            learning_rate / sum(freq**2 for freq in features.values()),
        ),
        ("weights", np.ndindex(8, 2), learning_rate / 8),
        ("bias", np.ndindex(2), learning_rate / 8),
    ):
        delta = getattr(before, name) - getattr(after, name)
        assert delta.any()
        for index in indices:
            assert delta[index] == pytest.approx(
                step_size * numerical_gradient(name, index), rel=1e-3, abs=1e-7
            )


def test_features_include_word_and_character_ngrams():
    text = TextBuffer.of(pa.array(["é東 é東x"]))
    features = classifier._extract_features(
        ClassifierConfig(character_ngrams=(3,)), text
    )
    first, second = (
        set(features.subword_buckets[features.subword_words == w]) for w in (0, 1)
    )
    assert (
        len(first),
        len(second),
        len(first & second),
        len(features.pair_buckets),
    ) == (3, 4, 1, 1)


def test_training_does_not_depend_on_partitioning(spark, examples):
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in examples])
    single_partition, multi_partition = (
        train_classifier(documents(spark, examples, n), labels_df, SMALL_SETTINGS)
        for n in (1, 5)
    )
    assert np.array_equal(single_partition.vectors, multi_partition.vectors)


def test_drops_longest_examples_when_sample_exceeds_byte_limit(spark, examples):
    short_rows = examples[:40]
    long_rows = [(doc_id, generate_text(doc_id, 5000)) for doc_id in (1, 2)]
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in short_rows + long_rows]
    )
    capped_config = replace(
        SMALL_SETTINGS, max_text_bytes=sum(len(text.encode()) for _, text in short_rows)
    )
    capped_model = train_classifier(
        documents(spark, short_rows + long_rows), labels_df, capped_config
    )
    short_only_model = train_classifier(
        documents(spark, short_rows), labels_df, SMALL_SETTINGS
    )
    full_model = train_classifier(
        documents(spark, short_rows + long_rows), labels_df, SMALL_SETTINGS
    )
    assert np.array_equal(capped_model.vectors, short_only_model.vectors)
    assert not np.array_equal(capped_model.vectors, full_model.vectors)


def test_empty_training_set_scores_every_row_one_half(spark):
    untrained_model = train_classifier(
        documents(spark, []), make_labels_df(spark, []), SMALL_SETTINGS
    )
    scores = score_documents(
        documents(spark, edge_case_rows()), untrained_model
    ).collect()
    assert [(row.score, row.predicted) for row in scores] == [(0.5, 1)] * len(
        edge_case_rows()
    )
    assert score_documents(documents(spark, []), untrained_model).collect() == []


def test_predicts_held_out_quality_labels(spark, typical_dir):
    scores_df = queries.quality_scores(spark, typical_dir).where("held_out")
    rows = scores_df.join(
        queries.read_table(spark, typical_dir, "labels"), "doc_id"
    ).collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.85
        )
