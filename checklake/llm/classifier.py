"""A text classifier on hashed subword embeddings (Joulin et al. 2017, "Bag of Tricks").

A text's words, word bigrams and character n-grams are hashed into buckets. Each bucket has a
learned embedding, a text is represented by the mean of its buckets' embeddings, and a softmax layer
maps that to class probabilities. Training runs stochastic gradient descent in NumPy on a bounded
sample; scoring is a single pass over all texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checklake.llm.batches import (
    UTF8_START_MASK,
    GOLDEN_GAMMA,
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    mix64,
    offsets_to_segment_ids,
    ranges,
    apply_text_udf,
)
from checklake.llm.skew import unused_name

# The features of a text slice use about 100 times as much memory as the text itself.
SLICE_BYTES = 512 << 10
REPEATED_PAIR = np.uint64(1)


@dataclass(frozen=True)
class ClassifierConfig:
    """Hyperparameters and size limits for the training sample, which is collected to the driver.

    The sample has at most `max_examples` rows and `max_text_bytes` of text in total. A feature
    takes 8 bytes, and each n-gram size adds about one feature per byte of text, or fewer if
    n-grams repeat.
    """

    max_examples: int = 5000
    max_text_bytes: int = 32 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    character_ngrams: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    learning_rate: float = 0.2
    seed: int = 0


class HashedFeatures(NamedTuple):
    """Feature buckets for a batch of texts. Subword buckets are computed once per distinct word."""

    word_ids: np.ndarray
    word_texts: np.ndarray
    subword_buckets: np.ndarray
    subword_words: np.ndarray
    pair_buckets: np.ndarray
    pair_texts: np.ndarray


class Classifier(NamedTuple):
    """A trained model. Its size is determined by `settings` and is independent of the corpus."""

    settings: ClassifierConfig
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: Column) -> Column:
        """Return the probability of each class. Null or empty texts are scored by the bias alone."""
        # Averaging is linear, so each bucket's embedding can be projected to class logits up front.
        logits = np.ascontiguousarray((self.vectors @ self.weights).T)
        predict = partial(_predict, self.settings, logits, self.bias)
        return apply_text_udf(predict, "array<double>", text, slice_bytes=SLICE_BYTES)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: ClassifierConfig = ClassifierConfig(),
    n_classes: int = 2,
) -> Classifier:
    """Train a classifier to predict the zero-based `label` of each `doc_id` from its `text`.

    The sample consists of the labeled documents with the smallest id hashes, so it does not depend
    on partitioning. If it exceeds `max_text_bytes`, the longest texts are dropped; none is
    truncated. Null ids and out-of-range labels are ignored. For duplicate ids, the lowest label and
    the text with the smallest hash are used. With no training examples, all classes are equally
    likely. Other columns are ignored.
    """
    valid_labels_df = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").between(0, n_classes - 1)
    )
    sort_keys = (F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
    n_bytes = F.coalesce(F.max(F.octet_length("text")), F.lit(0)).alias("n_bytes")
    sample_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(documents.groupBy("doc_id").agg(n_bytes), "doc_id")
        .orderBy(*sort_keys)
        .limit(config.max_examples)
        .withColumn(
            "n_bytes", F.sum("n_bytes").over(Window.orderBy("n_bytes", *sort_keys))
        )
        .where(F.col("n_bytes") <= config.max_text_bytes)
    )
    features = apply_text_udf(
        partial(_count_buckets, config),
        "buckets array<int>, shares array<float>",
        F.col("text"),
        slice_bytes=SLICE_BYTES,
    )
    examples_df = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .select("doc_id", "label", features.alias("features"))
        .select("doc_id", "label", "features.*")
    )
    return _descend(
        list(_sort_examples_by_id(examples_df.toArrow())), config, n_classes
    )


def score_documents(
    documents: DataFrame, model: Classifier, label: int = 1
) -> DataFrame:
    """Return `doc_id`, `score` (the probability of `label`) and `predicted` for every row.

    `predicted` is 1 if the score is at least 0.5. Texts are scored in full, and null is treated as
    empty. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    scored_df = documents.select(
        "doc_id", model.probabilities(F.col("text"))[label].alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_predicted_positive(
    documents: DataFrame, model: Classifier, label: int = 1
) -> DataFrame:
    """Return the rows for which `score_documents` predicts 1, preserving all columns."""
    score_col_name = unused_name("score")
    scored_df = documents.withColumn(
        score_col_name, model.probabilities(F.col("text"))[label]
    )
    return scored_df.where(F.col(score_col_name) >= 0.5).drop(score_col_name)


def _extract_features(config: ClassifierConfig, texts: TextBuffer) -> HashedFeatures:
    words = texts.spans()
    vocabulary, word_ids = words.content.distinct()
    # Pad each word with a space on both sides, so that n-grams capture word boundaries.
    pad_positions = np.stack(
        [vocabulary.bounds[:-1], vocabulary.bounds[1:]], axis=1
    ).ravel()
    padded = np.insert(vocabulary.data, pad_positions, ord(" "))
    char_starts = np.flatnonzero(UTF8_START_MASK.take(padded))
    word_offsets = np.searchsorted(
        char_starts, vocabulary.bounds + 2 * np.arange(vocabulary.count + 1)
    )
    byte_positions = np.arange(len(padded)) - np.repeat(
        char_starts, np.diff(char_starts, append=len(padded))
    )
    shifted_bytes = padded.astype(np.uint64) << (8 * (byte_positions & 7)).astype(
        np.uint64
    )
    char_hashes = mix64(np.add.reduceat(shifted_bytes, char_starts))
    char_word_ids = offsets_to_segment_ids(word_offsets)
    char_positions = np.arange(len(char_hashes)) - word_offsets[char_word_ids]
    word_hashes = np.add.reduceat(
        mix64(char_hashes + char_positions.astype(np.uint64)), word_offsets[:-1]
    )

    subword_hashes = [word_hashes]
    subword_word_ids = [np.arange(vocabulary.count)]
    ngram_hashes = char_hashes
    for size in range(1, max(config.character_ngrams, default=0) + 1):
        if size > 1:
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + char_hashes[size - 1 :]
        if size in config.character_ngrams:
            ngram_starts = np.flatnonzero(
                char_word_ids[: len(ngram_hashes)] == char_word_ids[size - 1 :]
            )
            subword_hashes.append(ngram_hashes[ngram_starts])
            subword_word_ids.append(char_word_ids[ngram_starts])

    word_text_ids = offsets_to_segment_ids(words.bounds)
    bigram_starts = np.flatnonzero(word_text_ids[:-1] == word_text_ids[1:])
    bigram_hashes = (
        word_hashes[word_ids[bigram_starts]] * GOLDEN_GAMMA
        + word_hashes[word_ids[bigram_starts + 1]]
    )
    bigram_text_ids = word_text_ids[bigram_starts]
    # Averaging hides repetition, so repeats of a bigram within a text map to one shared feature.
    bigram_hashes[
        pd.Index(bigram_hashes ^ mix64(bigram_text_ids.astype(np.uint64))).duplicated()
    ] = REPEATED_PAIR

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) >> np.uint64(64 - config.bucket_bits)).view(np.int64)

    subwords = to_buckets(np.concatenate(subword_hashes)), np.concatenate(
        subword_word_ids
    )
    return HashedFeatures(
        word_ids, word_text_ids, *subwords, to_buckets(bigram_hashes), bigram_text_ids
    )


def _count_buckets(config: ClassifierConfig, texts: TextBuffer) -> pa.Array:
    """Return each text's distinct buckets and their relative frequencies."""
    features = _extract_features(config, texts)
    buckets_by_word = features.subword_buckets[
        np.argsort(features.subword_words, kind="stable")
    ]
    offsets = sizes_to_offsets(np.bincount(features.subword_words))
    # Expand each word once per text and weight it by its count, to limit memory use on long texts.
    text_word_keys, word_counts = np.unique(
        features.word_texts << 32 | features.word_ids, return_counts=True
    )
    word_ids = text_word_keys & 0xFFFFFFFF
    sizes = np.diff(offsets)[word_ids]
    buckets = np.concatenate(
        [buckets_by_word[ranges(offsets[word_ids], sizes)], features.pair_buckets]
    )
    text_ids = np.concatenate(
        [np.repeat(text_word_keys >> 32, sizes), features.pair_texts]
    )
    weights = np.concatenate(
        [np.repeat(word_counts, sizes), np.ones_like(features.pair_texts)]
    )
    keys, key_indices = np.unique(
        text_ids << config.bucket_bits | buckets, return_inverse=True
    )
    key_text_ids = keys >> config.bucket_bits
    frequencies = (
        np.bincount(key_indices, weights) / np.bincount(text_ids, weights)[key_text_ids]
    )
    offsets = np.searchsorted(key_text_ids, np.arange(texts.count + 1))
    columns = (keys % (1 << config.bucket_bits)).astype(np.int32), frequencies.astype(
        np.float32
    )
    return pa.StructArray.from_arrays(
        [to_list_array(c, offsets) for c in columns], ["buckets", "shares"]
    )


def _predict(
    config: ClassifierConfig, logits: np.ndarray, bias: np.ndarray, texts: TextBuffer
) -> pa.Array:
    features = _extract_features(config, texts)

    def sum_per_text(
        subword_values: np.ndarray | None, bigram_values: np.ndarray | None
    ) -> np.ndarray:
        word_values = np.bincount(features.subword_words, subword_values)[
            features.word_ids
        ]
        total = np.bincount(features.word_texts, word_values, texts.count)
        return total + np.bincount(features.pair_texts, bigram_values, texts.count)

    sums = [
        sum_per_text(row[features.subword_buckets], row[features.pair_buckets])
        for row in logits
    ]
    mean_logits = (
        np.stack(sums, axis=1) / np.maximum(sum_per_text(None, None), 1)[:, None]
    )
    return to_list_array(
        _softmax(mean_logits + bias).ravel(), len(bias) * np.arange(texts.count + 1)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sort_examples_by_id(
    examples: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    rows = []
    for batch in examples.to_batches():
        (buckets, offsets), (frequencies, _) = from_list_array(
            batch["buckets"]
        ), from_list_array(batch["shares"])
        columns = batch["doc_id"].to_pylist(), batch["label"].to_pylist()
        rows += zip(
            *columns,
            np.split(buckets, offsets[1:-1]),
            np.split(frequencies, offsets[1:-1]),
        )
    return (row[1:] for row in sorted(rows, key=lambda row: row[0]))


def _descend(
    examples: list[tuple[int, np.ndarray, np.ndarray]],
    config: ClassifierConfig,
    n_classes: int,
) -> Classifier:
    """Run per-example SGD in shuffled order, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, n_classes))
    weights = weights.astype(np.float32)
    bias = np.zeros(n_classes, np.float32)
    order = [i for _ in range(config.epochs) for i in rng.permutation(len(examples))]
    for step, example_index in enumerate(order):
        label, buckets, frequencies = examples[example_index]
        learning_rate = config.learning_rate * (1 - step / len(order))
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ weights + bias)
        error[label] -= 1
        if len(buckets):
            # Scale the update so that the step in the mean embedding is independent of text length.
            embeddings[buckets] = bucket_embeddings - np.outer(
                frequencies * (learning_rate / (frequencies @ frequencies)),
                weights @ error,
            )
        weights -= learning_rate / config.dimensions * np.outer(mean_embedding, error)
        bias -= learning_rate / config.dimensions * error
    return Classifier(config, embeddings, weights, bias)
