"""K-means on integer vectors, using partial distance search over Walsh-Hadamard coefficients.

The transform uses only addition and subtraction, and scales every squared distance by the
dimension. The squared differences of the leading coefficients therefore give an exact lower bound,
which can prune a centroid before its finer coefficients are compared.

Vectors are transformed once and materialized in packed blocks. Each iteration scans those blocks
once and shuffles only the per-task partial sums, so losing an executor costs part of one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checklake.llm import vectors
from checklake.llm.skew import unused_name
from checklake.sources.scratch import materialize
from checklake.workers import ship_library

BLOCK_VECTORS = 4096
# Number of (vector, centroid) pairs searched per block.
BLOCK_PAIRS = 32_768
PRUNING_STAGES = 8


@dataclass(frozen=True)
class Clustering:
    """Integer `centroids`, with each cluster's size and inertia (sum of squared distances)."""

    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]
    scale: int


def fit_centroids(
    embeddings: DataFrame,
    n_clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
    dimensions: int = 64,
    scale: int = vectors.QUANTIZATION_SCALE,
) -> Clustering:
    """Fit k-means on every `embedding` with exactly `dimensions` components, all non-null and finite.

    Components are quantized to floor(scale * x). The initial centroids are the vectors with the
    smallest SHA-256 of "<seed>:<vec_id>"; null ids sort last, and ties are broken by vector. Each
    iteration assigns all vectors and updates each centroid to the floor of its cluster's mean;
    empty clusters keep their centroid. Duplicate rows are all counted. With fewer vectors than
    clusters, each vector becomes a centroid, so an empty table yields none. Other columns are
    ignored.
    """
    if dimensions.bit_count() != 1:
        raise ValueError(
            f"The transform needs a power of two as dimension; got {dimensions}"
        )
    ship_library(embeddings.sparkSession)
    valid_df = _filter_valid_embeddings(embeddings, dimensions).select(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias(
            "lot"
        ),
        "embedding",
    )
    vector = vectors.quantize(F.col("embedding"), scale).alias("vector")
    initial_df = (
        valid_df.orderBy(F.asc_nulls_last("lot"), "embedding")
        .limit(n_clusters)
        .select(vector)
    )
    centroids = np.array(
        [row.vector for row in initial_df.collect()], np.int64
    ).reshape(-1, dimensions)
    if not len(centroids):
        return Clustering(centroids, [], [], scale)

    blocks_df = valid_df.select(vector).mapInArrow(
        partial(_transform_blocks, dimensions), "block binary"
    )
    blocks_df = materialize(blocks_df, "coefficients")
    for rounds_left in range(rounds, -1, -1):
        partial_sums_df = blocks_df.mapInArrow(
            partial(_sum_clusters, transform(centroids)), vectors.PARTIAL_SUMS_SCHEMA
        )
        sums = vectors.merge_partial_sums(
            partial_sums_df, (len(centroids), dimensions + 2)
        )
        sizes, inertias = sums[:, -2], sums[:, -1]
        # The transform is linear and is its own inverse, up to a factor of `dimensions`.
        new_centroids = vectors.update_centroids(
            centroids, transform(sums[:, :-2]) // dimensions, sizes
        )
        if not rounds_left or np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return Clustering(centroids, sizes.tolist(), inertias.tolist(), scale)


def assign_clusters(embeddings: DataFrame, clustering: Clustering) -> DataFrame:
    """Add the nearest `cluster` and its squared `distance` to each row with a valid embedding.

    Rows are filtered as in `fit_centroids`. Ties go to the lowest cluster index; if there are no
    centroids, both columns are null. Raises if a distance overflows 64 bits. Existing columns with
    these two names are overwritten, and all others are preserved. Requires no shuffle.
    """
    valid_df = _filter_valid_embeddings(embeddings, clustering.centroids.shape[1])
    nearest_col_name = unused_name("nearest")
    return_type = "struct<cluster: int, distance: long>"
    nearest = F.lit(None).cast(return_type)
    if len(clustering.centroids):
        ship_library(embeddings.sparkSession)
        centroids = transform(clustering.centroids)

        def assign(batch: pa.Array) -> pa.Array:
            points = transform(vectors.to_matrix(batch, centroids.shape[1]))
            clusters, distances = find_nearest_centroids(points, centroids)
            columns = [
                pa.array(clusters, pa.int32()),
                pa.array(distances.astype(np.int64)),
            ]
            return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

        vector = vectors.quantize(F.col("embedding"), clustering.scale)
        nearest = F.arrow_udf(assign, return_type)(vector)
    output_columns = {
        name: F.col(nearest_col_name)[name] for name in ("cluster", "distance")
    }
    return (
        valid_df.withColumn(nearest_col_name, nearest)
        .withColumns(output_columns)
        .drop(nearest_col_name)
    )


def transform(rows: np.ndarray) -> np.ndarray:
    """Return the exact, unnormalized Walsh-Hadamard coefficients of each row, coarse to fine."""
    width = rows.shape[1]
    columns = rows.T.astype(
        vectors.smallest_int_dtype(vectors.max_abs(rows) * width), order="C"
    )
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, columns.size >> (level + 1))
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return np.ascontiguousarray(columns[_sequency_order(width)].T)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance in the original space.

    Both `points` and `centroids` must already be transformed.
    """
    width = points.shape[1]
    dtype = vectors.smallest_int_dtype(
        width * (2 * vectors.max_abs(points, centroids)) ** 2
    )
    points, centroids = points.astype(dtype), centroids.astype(dtype)
    clusters = np.empty(len(points), np.int32)
    distances = np.empty(len(points), dtype)
    block_size = max(BLOCK_PAIRS // len(centroids), 1)
    for block in (
        slice(start, start + block_size) for start in range(0, len(points), block_size)
    ):
        block_distances = compute_pruned_distances(points[block], centroids)
        clusters[block], distances[block] = block_distances.argmin(
            axis=1
        ), block_distances.min(axis=1)
    return clusters, distances >> (width.bit_length() - 1)


def compute_pruned_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the point-to-centroid squared distances, with partial sums for pruned pairs.

    The full distance to the nearest centroid at the coarsest stage serves as an upper bound. Any
    other centroid is pruned once its partial sum strictly exceeds that bound, so every centroid
    that could be nearest or tied gets its exact distance.
    """
    stage_offsets = np.unique(
        np.linspace(0, points.shape[1], PRUNING_STAGES + 1).astype(int)
    )
    coarse_stage, *finer_stages = (slice(*stage) for stage in pairwise(stage_offsets))
    distances = _squared_norms(
        points[:, None, coarse_stage] - centroids[None, :, coarse_stage]
    )
    row_indices = np.arange(len(points))
    coarse_nearest = distances.argmin(axis=1)
    upper_bounds = distances[row_indices, coarse_nearest] = _squared_norms(
        points - centroids[coarse_nearest]
    )
    is_candidate = distances <= upper_bounds[:, None]
    is_candidate[row_indices, coarse_nearest] = False
    point_ids, centroid_ids = np.nonzero(is_candidate)
    for stage in finer_stages:
        partial_sums = distances[point_ids, centroid_ids] + _squared_norms(
            points[point_ids, stage] - centroids[centroid_ids, stage]
        )
        distances[point_ids, centroid_ids] = partial_sums
        within_bound = partial_sums <= upper_bounds[point_ids]
        point_ids = point_ids[within_bound]
        centroid_ids = centroid_ids[within_bound]
    return distances


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


@cache
def _sequency_order(width: int) -> np.ndarray:
    """Return the row indices of the Hadamard matrix, sorted by number of sign changes."""
    indices = np.arange(width)
    is_negative = np.bitwise_count(indices[:, None] & indices) & 1
    return np.argsort(np.count_nonzero(np.diff(is_negative), axis=1))


def _filter_valid_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    vector = F.col("embedding")
    return embeddings.where((F.size(vector) == dimensions) & vectors.is_finite(vector))


def _transform_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = vectors.to_matrix(batch["vector"], width)
        for start in range(0, len(rows), BLOCK_VECTORS):
            block = vectors.pack(transform(rows[start : start + BLOCK_VECTORS]))
            yield pa.record_batch({"block": [block]})


def _sum_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's per-cluster coefficient sums, followed by the count and inertia."""
    sums = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    for batch in batches:
        for points in map(vectors.unpack, batch["block"]):
            clusters, distances = find_nearest_centroids(points, centroids)
            terms = np.column_stack([points, np.ones(len(points), np.int8), distances])
            sums += vectors.sum_by_group(clusters, terms, len(centroids))
    yield vectors.to_partial_sums_batch(sums)
