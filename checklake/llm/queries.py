"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains the Parquet tables `documents`, `labels`, `pages`, `conversations` and
`embeddings`.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.llm import (
    centroids,
    chats,
    classifier,
    licenses,
    line_dedup,
    packing,
    piece_sampling,
    record_files,
    repetition,
    simhash,
    vector_codes,
    warc,
)
from checklake.llm.captures import assemble_captures
from checklake.llm.skew import salted_left_join
from checklake.llm.tokenizing import read_vocabulary
from checklake.operators.lookup import join_lookup_table
from checklake.sources.scratch import materialize, new_scratch_folder

RECORD_TOKENIZER = "byte_bpe_50k.json"
RECORD_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_CONFIG = packing.PackingConfig(tokens=2048)

# DuckDB equivalent of `deduplicated_lines`.
LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the metadata of each capture.

    A revisit record inherits the payload size and digest of the response it refers to.
    """
    output_dir = new_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    captures = assemble_captures(warc.read_records(spark, output_dir, payloads=False))
    metadata_text = F.get("metadata", 0).payload.cast("string")
    page_id = F.regexp_extract(metadata_text, r"page-id: (-?\d+)", 1).try_cast("long")
    response_fields = ("record_type", "target_uri", "payload_bytes", "payload_digest")
    pages = captures.select(
        "capture_id",
        page_id.alias("page_id"),
        *(f"response.{name}" for name in response_fields),
        F.col("response.refers_to").alias("original"),
        F.size("requests").alias("n_requests"),
    )
    pages = materialize(pages, "captures")
    originals = pages.where("record_type = 'response'").selectExpr(
        "capture_id AS original",
        "struct(page_id, payload_bytes, payload_digest) AS referred",
    )
    return salted_left_join(pages, originals, "original", "capture_id").selectExpr(
        "page_id",
        "coalesce(referred.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(referred.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "referred.page_id AS refers_to",
        "target_uri",
        "n_requests",
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Write each document's token ids as binary records, then read back the record metadata."""
    output_dir = new_scratch_folder(spark, "token_records")
    vocabulary = read_vocabulary(RECORD_TOKENIZER, tokenizers)
    documents = read_table(spark, data_dir, "documents")
    record_files.write_token_records(documents, vocabulary, output_dir, RECORD_END_ID)
    return record_files.read_token_records(spark, output_dir).drop("ids")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return repetition.evaluate_repetition(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(documents: DataFrame, data_dir: str) -> classifier.Classifier:
    """Train a classifier to predict `labels.quality`, excluding the held-out documents."""
    labels = read_table(documents.sparkSession, data_dir, "labels").where(
        ~is_held_out()
    )
    return classifier.train_classifier(
        documents, labels.selectExpr("doc_id", "quality AS label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    documents = read_table(spark, data_dir, "documents")
    scores = classifier.score_documents(
        documents, train_quality_model(documents, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return a sampled segmentation of each document and whether it decodes losslessly."""
    model = piece_sampling.PieceModel.load(
        read_vocabulary(PIECE_MODEL_FILE, tokenizers)
    )
    return piece_sampling.sample_pieces(read_table(spark, data_dir, "documents"), model)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer one."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def build_training_pieces(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit in a training sequence."""
    vocabulary = read_vocabulary(PACKING_TOKENIZER, tokenizers)
    return packing.split_into_pieces(
        documents, vocabulary, PACKING_END_ID, PACKING_CONFIG.longest_piece
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"), tokenizers)
    return packing.pack_pieces(pieces.drop("ids"), PACKING_CONFIG)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).drop(
        "detections"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid vector to one of eight clusters, with its distance and cluster inertias."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clustering = centroids.fit_centroids(embeddings)
    inertias = F.lit(clustering.inertias).cast("array<long>")
    digests = F.lit(list(map(_sha256_digest, clustering.centroids))).cast(
        "array<string>"
    )
    return centroids.assign_clusters(embeddings, clustering).select(
        "vec_id",
        "cluster",
        "distance",
        F.get(inertias, "cluster").alias("cluster_inertia"),
        F.lit(sum(clustering.inertias)).cast("long").alias("inertia"),
        F.get(digests, "cluster").alias("centroid_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a hash of each result."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    digest_sql = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_lines", "n_dropped", digest_sql)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite vector to a four-byte code, with its error and its label's total error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(embeddings)
    encoded = vector_codes.encode_vectors(embeddings, codebooks)
    codes = materialize(encoded.select("vec_id", "label", "code", "error"), "codes")
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_lookup_table(
        codes, materialize(label_errors, "label_errors"), ["label"], "vec_id"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(_sha256_digest(codebooks.entries)).alias("codebooks_sha256"),
    )


def _sha256_digest(integers: np.ndarray) -> str:
    return sha256(",".join(map(str, integers.ravel().tolist())).encode()).hexdigest()
