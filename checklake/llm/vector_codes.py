"""Product quantization (Jégou et al. 2011): encode a vector as one codebook index per subvector.

Training deduplicates and counts the subvectors, sorts them globally and materializes them in packed
blocks, so each block is a contiguous range of one large trie and a duplicate subvector is searched
only once. Each iteration scans the blocks and shuffles only partial sums. Encoding builds a trie
per batch and needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checklake.llm import vectors
from checklake.llm.part_tries import Trie
from checklake.llm.skew import get_shuffle_partitions, unused_name
from checklake.sources.scratch import materialize
from checklake.workers import ship_library

MAX_CODEBOOK_SIZE = 256
SUBVECTORS_PER_BLOCK = 8192
BLOCK_SCHEMA = "position int, parts binary, weights binary"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of 1 / `scale`.

    `entries` is indexed by subvector position, centroid index and component.
    """

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def train_codebooks(
    embeddings: DataFrame,
    n_subvectors: int = 4,
    n_centroids: int = MAX_CODEBOOK_SIZE,
    max_iterations: int = 4,
    scale: int = vectors.QUANTIZATION_SCALE,
) -> Codebooks:
    """Train one k-means codebook for each of the `n_subvectors` equal slices of `embedding`.

    Null vectors and vectors with a null or non-finite component are dropped, and components are
    quantized to floor(scale * x). If dimensions differ, only the most common one divisible by
    `n_subvectors` is used, with ties going to the largest. Duplicate rows count each time, and
    other columns are ignored.

    Centroids are initialized from the vectors with the smallest `vec_id`, with null ids last and
    ties broken by the vector. Each iteration updates a centroid to the floored mean of its assigned
    subvectors, or leaves it unchanged if it has none. With fewer vectors than `n_centroids` there
    is one centroid per vector, so an empty input gives empty codebooks.
    """
    if n_subvectors < 1 or not 1 <= n_centroids <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"A code has at least one part, and a part 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    finite_df = embeddings.where(vectors.is_finite(F.col("embedding"))).select(
        "vec_id", "embedding"
    )
    width = _most_common_dimension(finite_df, n_subvectors) // n_subvectors
    if not width:
        return Codebooks(np.zeros((n_subvectors, 0, 0), np.int64), scale)
    valid_df = finite_df.where(F.size("embedding") == n_subvectors * width)
    vector = vectors.quantize(F.col("embedding"), scale).alias("vector")
    seed_df = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_centroids)
        .select(vector)
    )
    seeds = np.array([row.vector for row in seed_df.collect()], np.int64)
    centroids = seeds.reshape(-1, n_subvectors, width).swapaxes(0, 1)

    blocks = _count_distinct_subvectors(valid_df.select(vector), n_subvectors, width)
    for _ in range(max_iterations):
        partial_sums = blocks.mapInArrow(
            partial(_sum_by_nearest_entry, centroids), vectors.PARTIAL_SUMS_SCHEMA
        )
        sums = vectors.merge_partial_sums(
            partial_sums, (n_subvectors, len(seeds), width + 1)
        )
        new_centroids = vectors.update_centroids(
            centroids, sums[..., :-1], sums[..., -1]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return Codebooks(centroids, scale)


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Keep rows with a finite `embedding` and add `code` (a byte per subvector) and squared `error`.

    Ties between centroids go to the lower index. A vector whose dimension does not match the
    codebooks gets a null code and error. Raises if an error overflows 64 bits. Existing `code` and
    `error` columns are overwritten; all other columns are preserved.
    """
    vector = F.col("embedding")
    temp_col = unused_name("encoded")
    return_type = "struct<code: binary, error: long>"
    encoded = F.lit(None).cast(return_type)
    if codebooks.dimensions:
        ship_library(embeddings.sparkSession)

        def encode_batch(batch: pa.Array) -> pa.Array:
            return _encode(
                codebooks.entries, vectors.to_matrix(batch, codebooks.dimensions)
            )

        dimension_matches = F.size(vector) == codebooks.dimensions
        placeholder = F.array_repeat(F.lit(0).cast("long"), codebooks.dimensions)
        quantized = F.when(
            dimension_matches, vectors.quantize(vector, codebooks.scale)
        ).otherwise(placeholder)
        encoded = F.when(
            dimension_matches, F.arrow_udf(encode_batch, return_type)(quantized)
        )
    finite_df = embeddings.where(vectors.is_finite(vector))
    output_cols = {name: F.col(temp_col)[name] for name in ("code", "error")}
    return (
        finite_df.withColumn(temp_col, encoded).withColumns(output_cols).drop(temp_col)
    )


def decode(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, in the embeddings' units. A null code returns null."""
    codebooks_json = json.dumps((codebooks.entries / codebooks.scale).tolist())
    codebooks_col = F.from_json(F.lit(codebooks_json), "array<array<array<double>>>")

    def get_centroid(codebook: Column, position: Column) -> Column:
        return F.get(
            codebook,
            F.conv(F.hex(F.substring(code, position + 1, 1)), 16, 10).cast("int"),
        )

    return F.flatten(F.transform(codebooks_col, get_centroid))


def _most_common_dimension(df: DataFrame, n_subvectors: int) -> int:
    length_counts = df.groupBy(F.size("embedding").alias("length")).count()
    valid_lengths = length_counts.where(f"length > 0 AND length % {n_subvectors} = 0")
    most_common = valid_lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common.length if most_common else 0


def _count_distinct_subvectors(
    df: DataFrame, n_subvectors: int, width: int
) -> DataFrame:
    """Materialize each position's sorted distinct subvectors and their counts as `BLOCK_SCHEMA` rows."""
    ship_library(df.sparkSession)
    subvectors = F.array(
        *(F.slice("vector", i * width + 1, width) for i in range(n_subvectors))
    )
    exploded_df = df.select(F.posexplode(subvectors).alias("position", "part"))
    counts_df = exploded_df.groupBy("position", "part").agg(
        F.count("*").alias("weight")
    )
    # Subvectors are small but expensive to process, so Spark must not coalesce partitions by size.
    partitioned_df = counts_df.repartitionByRange(
        get_shuffle_partitions(df), "position", "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions("position", "part")
    return materialize(
        sorted_df.mapInArrow(partial(_pack_blocks, width), BLOCK_SCHEMA), "parts"
    )


def _pack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subvectors = vectors.to_matrix(batch["part"], width)
        weights = batch["weight"].to_numpy()
        runs = np.unique(
            batch["position"].to_numpy(), return_index=True, return_counts=True
        )
        for position, run_start, run_length in zip(*runs, strict=True):
            for start in range(run_start, run_start + run_length, SUBVECTORS_PER_BLOCK):
                block = slice(
                    start, min(start + SUBVECTORS_PER_BLOCK, run_start + run_length)
                )
                yield pa.record_batch(
                    {
                        "position": pa.array([position], pa.int32()),
                        "parts": [vectors.pack(subvectors[block])],
                        "weights": [vectors.pack(weights[block])],
                    }
                )


def _sum_by_nearest_entry(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's weighted subvector sum, followed by the total weight, per centroid."""
    n_subvectors, n_centroids, width = centroids.shape
    sums = np.zeros((n_subvectors, n_centroids, width + 1), object)
    for batch in batches:
        for position, *packed in zip(*batch.columns, strict=True):
            subvectors, weights = map(vectors.unpack, packed)
            assignments, _ = Trie.grow(subvectors).nearest(centroids[position.as_py()])
            dtype = vectors.smallest_int_dtype(
                (vectors.max_abs(subvectors) + 1) * vectors.max_abs(weights)
            )
            terms = np.column_stack(
                [subvectors * weights[:, None].astype(dtype), weights]
            )
            sums[position.as_py()] += vectors.sum_by_group(
                assignments, terms, n_centroids
            )
    yield vectors.to_partial_sums_batch(sums)


def _encode(centroids: np.ndarray, matrix: np.ndarray) -> pa.Array:
    codes = np.empty((len(matrix), len(centroids)), np.uint8)
    errors = np.zeros(len(matrix), object)
    for position, subvectors in enumerate(np.hsplit(matrix, len(centroids))):
        order = np.lexsort(subvectors.T[::-1])
        codes[order, position], distances = Trie.grow(subvectors[order]).nearest(
            centroids[position]
        )
        errors[order] += distances
    packed_codes = pa.Array.from_buffers(
        pa.binary(len(centroids)), len(matrix), [None, pa.py_buffer(codes)]
    )
    columns = [packed_codes.cast(pa.binary()), pa.array(errors.astype(np.int64))]
    return pa.StructArray.from_arrays(columns, ["code", "error"])
