from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from checklake.llm import components, simhash
from checklake.llm.bk_trees import BKForest
from checklake.llm.components import connected_components
from checklake.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    build_shard_trees,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from checklake.session import create_report_df
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def component_roots(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_pairs(values) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= 4
    ]


def flip_bits(rng: random.Random, value: int, n_bits: int, among: int = 64) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 8))
def test_bk_forest_radius_search_matches_brute_force(seed, radius):
    rng = random.Random(seed)
    bit_counts = [rng.choices([1, 3, 6, 63, 64], k=n) for n in (60, 1, 9)]
    tree_values = [
        {flip_bits(rng, 0, n_bits) for n_bits in counts} for counts in bit_counts
    ]
    values = np.array([value for group in tree_values for value in group], np.uint64)
    forest = BKForest.grow(values, np.cumsum([0, *map(len, tree_values)]))
    tree_ids = np.arange(len(values)) % 3
    actual = [
        (int(probe), int(forest.nodes[node]))
        for block in forest.search(values, tree_ids, radius)
        for probe, node in zip(*block, strict=True)
    ]
    expected = [
        (probe, node)
        for probe, value in enumerate(values.tolist())
        for node in tree_values[probe % 3]
        if (value ^ node).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "n_masks"), [(0, 5), (10**7, 15), (10**10, 35), (10**13, 70)]
)
def test_near_duplicates_share_a_bucket_at_every_corpus_size(size, n_masks):
    masks = bucket_masks(size, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for diff_bits in (flip_bits(rng, 0, 4) for _ in range(3000)):
        assert any(diff_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 400, 10**6])
def test_skewed_buckets_are_searched_across_shards(spark, max_broadcast_nodes):
    rng = random.Random(1)
    values = {
        flip_bits(rng, 0, rng.randint(0, 12), among=24) - 2**62 for _ in range(300)
    }
    df = create_report_df(spark, [(value,) for value in values], "fingerprint long")
    edges = find_near_duplicate_edges(df, 4, 4, max_broadcast_nodes).collect()
    assert component_roots(values, edges) == component_roots(
        values, near_duplicate_pairs(values)
    )


def test_uniform_fingerprints_use_broadcast_join_on_deep_trees(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(63) for _ in range(1500)]
    values += [
        flip_bits(rng, value, rng.randint(1, 6), among=63) for value in values[:500]
    ]
    df = create_report_df(spark, [(value,) for value in values], "fingerprint long")
    for tree in build_shard_trees(df, 4, simhash.SHARD_SIZE).collect():
        assert len(tree.nodes) > 500 and sum(map(bool, tree.edges)) > 100
    edges_df = find_near_duplicate_edges(df)
    assert component_roots(values, edges_df.collect()) == component_roots(
        values, near_duplicate_pairs(values)
    )
    executed_plan = edges_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in executed_plan.split("Initial Plan")[0]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_removes_duplicates_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_ROWS", max_broadcast)
    df = documents(
        spark, [(n, generate_text(n % 3, 50)) for n in (0, 1, 2, 3, 4, 4, 8)]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (1,), (2,)])


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 300)), (5, 5)]
    components_df = connected_components(
        create_report_df(spark, edges, "node long, root long")
    )
    expected = component_roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edge_case_groups_match_all_pairs_comparison(spark):
    base_text = generate_text(7, 3000)
    near_duplicates = [
        (
            100 + i,
            base_text.upper() if i == 0 else f"{base_text} {generate_text(i, 6 * i)}",
        )
        for i in range(12)
    ]
    rows = [*edge_case_rows(), *near_duplicates, (None, base_text)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = component_roots(fingerprints, near_duplicate_pairs(set(fingerprints)))
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    min_doc_ids = {
        group: min(
            (i for i, fp in doc_fingerprints if roots[fp] == group and i is not None),
            default=None,
        )
        for group in roots.values()
    }
    assert max(list(roots.values()).count(group) for group in min_doc_ids) > 2

    df = documents(spark, rows)
    expected = [(i, f"{fp:016x}", min_doc_ids[roots[fp]]) for i, fp in doc_fingerprints]
    assert_same_rows(find_near_duplicate_groups(df), expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "root"),
        [(i, "extra") for i in min_doc_ids.values()],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
