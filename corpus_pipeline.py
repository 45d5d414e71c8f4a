"""Four-stage pipeline that turns a table of documents into packed training sequences.

Each stage consumes the previous stage's output. The first three preserve all input columns,
including extra ones. Null and empty texts fail the length rule, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checklake.llm import classifier, packing, queries, repetition, simhash
from checklake.llm.batches import with_small_batches
from checklake.sources.scratch import materialize


def keep_good_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the `labels` table in `sf_dir`.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    docs_df = with_small_batches(docs_df)
    return classifier.filter_predicted_positive(
        docs_df, queries.train_quality_model(docs_df, sf_dir)
    )


def keep_unrepetitive(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, shorter than 50 words, or dominated by repeated n-grams or lines."""
    return repetition.drop_repetitive(with_small_batches(docs_df))


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null, empty and blank texts share a fingerprint, so they are deduplicated to a single row.
    """
    return simhash.drop_near_duplicates(
        with_small_batches(docs_df), shingle_words=4, max_distance=4
    )


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset`.

    Only documents longer than a sequence are split. Null or empty text yields one chunk containing
    only the EOS token, and duplicate rows are each packed. Use `packing.assemble_sequences` to get
    one row per sequence.
    """
    return packing.pack_pieces(
        queries.build_training_pieces(with_small_batches(docs_df)),
        queries.PACKING_CONFIG,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_unrepetitive),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs_df = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir), name)
    return docs_df
