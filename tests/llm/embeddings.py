"""Small synthetic embedding tables for tests."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.session import create_report_df

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "cluster distance code error vector lot part position weight salt label_error".split()


def edge_case_rows(n_normal: int, width: int = 64) -> list[tuple]:
    """Return clustered vectors plus duplicates, duplicate and null ids, and non-finite vectors."""
    rng = random.Random(n_normal)
    centroids = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(5)]
    normal_rows = [
        (3 * i - 20, [x + rng.gauss(0, 0.2) for x in centroids[i % 5]], i % 3 or None)
        for i in range(n_normal)
    ]
    duplicate_vector_rows = [
        (1000 + i, normal_rows[0][1], 1) for i in range(n_normal // 2)
    ]
    bad_id_rows = [
        normal_rows[1],
        (normal_rows[2][0], [0.0] * width, 2),
        (None, [-1e-9] * width, None),
    ]
    invalid_vectors = [
        [bad_value, *centroids[0][1:]]
        for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        *normal_rows,
        *duplicate_vector_rows,
        *bad_id_rows,
        *((-99 + i, v, 1) for i, v in enumerate([None, *invalid_vectors])),
    ]


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    df = create_report_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]
    }
    return df.repartition(n_partitions).withColumns(extra_columns)


def quantize_finite_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Keep the rows with finite vectors and quantize those vectors to integers."""
    return [
        (vec_id, [math.floor(1024 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def nearest(
    point: Sequence[int], centroids: Sequence[Sequence[int]]
) -> tuple[int, int]:
    """Return the nearest centroid's squared distance and index, breaking ties by lowest index."""
    distances = (
        sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centroids
    )
    return min((distance, index) for index, distance in enumerate(distances))


def reference_k_means(
    points: list[list[int]], centroids: list[list[int]], n_iterations: int
) -> list[list[int]]:
    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        centroids = [
            (
                [sum(column) // len(members) for column in zip(*members, strict=True)]
                if members
                else centroid
            )
            for centroid, members in zip(centroids, clusters, strict=True)
        ]
    return centroids


def digest(integers: Iterable[int]) -> str:
    return sha256(",".join(map(str, integers)).encode()).hexdigest()
