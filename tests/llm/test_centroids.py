from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from checklake.llm.centroids import (
    compute_pruned_distances,
    assign_clusters,
    fit_centroids,
    find_nearest_centroids,
    transform,
)
from checklake.llm.queries import clustered_vectors
from tests.compare import assert_same_rows, to_tuples
from tests.conftest import export_path
from tests.llm.embeddings import (
    digest,
    make_embeddings_df,
    quantize_finite_rows,
    reference_k_means,
    nearest,
    edge_case_rows,
)


def expected_clusters(rows) -> list[tuple]:
    def sampling_key(row: tuple) -> tuple:
        return row[0] is None, sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]

    valid_rows = [row for row in quantize_finite_rows(rows) if len(row[1]) == 64]
    points = [vector for _, vector, _ in valid_rows]
    centroids = reference_k_means(
        points,
        [vector for _, vector, _ in sorted(valid_rows, key=sampling_key)[:8]],
        10,
    )
    assignments = [nearest(point, centroids) for point in points]
    inertias = Counter()
    for distance, cluster in assignments:
        inertias[cluster] += distance
    return [
        (
            row[0],
            cluster,
            distance,
            inertias[cluster],
            inertias.total(),
            digest(centroids[cluster]),
        )
        for row, (distance, cluster) in zip(valid_rows, assignments, strict=True)
    ]


def test_transform_is_sequency_ordered_and_invertible():
    basis = transform(np.eye(64, dtype=np.int64)).T
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(64))
    vectors = np.random.default_rng(0).integers(-(2**61), 2**61, (5, 64))
    assert (transform(transform(vectors)) // 64).tolist() == vectors.tolist()


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 8, 64]),
    st.sampled_from([0, 1, 600, 2**40]),
)
def test_nearest_centroid_search_matches_brute_force(seed, dimensions, max_abs_value):
    vectors = np.random.default_rng(seed).integers(
        -max_abs_value, max_abs_value + 1, (40, dimensions)
    )
    points, centroids = vectors[:31], vectors[31:]
    clusters, distances = find_nearest_centroids(
        transform(points), transform(centroids)
    )
    expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
    assert list(zip(distances.tolist(), clusters.tolist(), strict=True)) == expected


def test_prunes_farther_centroids_and_fully_evaluates_ties():
    centroids = np.zeros((3, 64), np.int64)
    centroids[0, [0, 63]], centroids[1, 63], centroids[2, [0, 63]] = (3, 4), 5, (6, 100)
    assert compute_pruned_distances(
        np.zeros((1, 64), np.int64), centroids
    ).tolist() == [[25, 25, 36]]


@pytest.mark.parametrize("n_plain", [3, 90])
def test_clustering_matches_reference_on_edge_cases(spark, tmp_path, n_plain):
    rows = [
        *edge_case_rows(n_plain),
        (7, [0.5] * 63, 1),
        (8, [], 1),
        (9, [7e4, -7e4] * 32, 1),
    ]
    make_embeddings_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(clustered_vectors(spark, str(tmp_path)), expected_clusters(rows))


def test_clustering_matches_reference_on_full_table(spark):
    data_dir = export_path("sf0.001")
    rows = to_tuples(pq.read_table(f"{data_dir}/embeddings.parquet"))
    assert_same_rows(clustered_vectors(spark, data_dir), expected_clusters(rows))


def test_assignment_preserves_columns_and_matches_fitted_cluster_sizes(spark):
    df = make_embeddings_df(spark, edge_case_rows(30, width=8))
    clustering = fit_centroids(df, n_clusters=3, rounds=1, dimensions=8)
    assigned_df = assign_clusters(df, clustering)
    assert sorted(assigned_df.columns) == sorted(df.columns)
    clusters = [row.cluster for row in assigned_df.collect()]
    assert list(map(clusters.count, range(3))) == clustering.sizes
    with pytest.raises(ValueError, match="power of two"):
        fit_centroids(df, dimensions=48)


def test_empty_input_yields_no_centroids(spark, tmp_path):
    make_embeddings_df(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert clustered_vectors(spark, str(tmp_path)).collect() == []
    empty_clustering = fit_centroids(make_embeddings_df(spark, [(1, None, 1)]))
    assigned_df = assign_clusters(
        make_embeddings_df(spark, [(1, [0.0] * 64, 1)]), empty_clustering
    )
    assert_same_rows(assigned_df.select("cluster", "distance"), [(None, None)])
