"""Near-duplicate removal with SimHash, using BK-trees for Hamming distance search.

A BK-tree alone prunes poorly on unrelated fingerprints, so they are first bucketed by blocks of
bits (Manku et al. 2007), such that any near-duplicate pair shares at least one bucket. Buckets are
grouped into shards of about a thousand fingerprints, with one tree per shard, or several for an
oversized shard. Every fingerprint probes the trees of its shards, so the result is exact at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checklake.llm.batches import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    offsets_to_segment_ids,
    ranges,
    apply_text_udf,
)
from checklake.llm.bk_trees import FINGERPRINT_BITS, BKForest
from checklake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from checklake.llm.skew import (
    salted_left_join,
    get_shuffle_partitions,
    split_groups,
    unused_name,
)
from checklake.sources.scratch import materialize
from checklake.workers import ship_library

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
SHARD_SIZE = 1024
# Above this mean bucket size, use more blocks, and therefore more buckets per fingerprint.
MEAN_BUCKET_SIZE = 128
MAX_EXTRA_BLOCKS = 4
# 16 bytes per node, 8 MB in total.
MAX_BROADCAST_NODES = 500_000
# 16 bytes per row, about 25 MB as a hash table.
MAX_BROADCAST_ROWS = 400_000
TREE_SCHEMA = "shard long, part int, nodes array<long>, edges array<long>"
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle, including
    duplicates, is joined with spaces and hashed with XXH64; a fingerprint bit is set if it is set in
    more than half of the hashes. A text with fewer than `shingle_words` words forms a single
    shingle. A null or blank text has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint` and `component_id` for every row.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is
    the smallest `doc_id` in the connected component. Null and empty texts have fingerprint 0 and
    are matched like any others. Duplicate rows are preserved. Rows with a null id still form edges
    but sort last, so `component_id` is null only if every id in the group is null. Other columns
    are ignored.
    """
    fingerprints, representatives = _find_groups(
        documents, shingle_words, max_distance, shard_size
    )
    representatives = representatives.select("fingerprint", "component_id")
    return salted_left_join(
        fingerprints, representatives, "fingerprint", "row_hash"
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. If several rows share that id, only one is kept. All null and empty
    texts belong to one group. If few enough rows are dropped, their keys are broadcast to avoid
    shuffling the text.
    """
    fingerprints, representatives = _find_groups(
        documents, shingle_words, max_distance, SHARD_SIZE
    )
    join_keys = {
        unused_name("id"): F.xxhash64("doc_id"),
        unused_name("row"): _row_hash(),
    }
    keep_keys = (
        representatives.where("leads")
        .select(F.xxhash64("component_id"), "row_hash")
        .toDF(*join_keys)
    )
    keep_keys = materialize(keep_keys, "staying")
    keyed_df = documents.withColumns(join_keys)
    if (n_to_drop := fingerprints.count() - keep_keys.count()) <= MAX_BROADCAST_ROWS:
        all_keys = fingerprints.select(F.xxhash64("doc_id"), "row_hash").toDF(
            *join_keys
        )
        drop_keys = materialize(
            all_keys.join(keep_keys, list(join_keys), "anti"), "going"
        )
        # Exact duplicates of a kept row share its keys, so they need dropDuplicates, not an anti join.
        if drop_keys.count() == n_to_drop:
            return keyed_df.join(F.broadcast(drop_keys), list(join_keys), "anti").drop(
                *join_keys
            )
    return (
        keyed_df.join(keep_keys, list(join_keys), "left_semi")
        .dropDuplicates(list(join_keys))
        .drop(*join_keys)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges that give the same connected components as all near-duplicate pairs would.

    `fingerprints` must be materialized and have distinct `fingerprint` values. Trees are broadcast
    for as many shards as fit within `max_broadcast_nodes`; the rest are matched to their probes
    with a shuffle hash join. Each task reduces the pairs it finds to one edge per fingerprint.
    """
    trees = build_shard_trees(fingerprints, max_distance, shard_size)
    probed_part = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    probes = trees.select("shard", probed_part, F.col("nodes").alias("probes"))
    is_broadcast = F.col("shard") < _count_broadcastable_shards(
        trees, shard_size, max_broadcast_nodes
    )

    def repartition_probes(df: DataFrame) -> DataFrame:
        # Searches are small in bytes but CPU-heavy, so Spark must not coalesce partitions by size.
        return df.repartition(get_shuffle_partitions(df), F.xxhash64("probes", "part"))

    broadcast_df = repartition_probes(probes.where(is_broadcast)).join(
        F.broadcast(trees.where(is_broadcast)), ["shard", "part"]
    )
    shuffled_df = repartition_probes(
        probes.where(~is_broadcast).join(trees.hint("shuffle_hash"), ["shard", "part"])
    )
    return broadcast_df.unionByName(shuffled_df).mapInArrow(
        partial(_search_trees, max_distance), EDGE_SCHEMA
    )


def build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build and materialize BK-trees of about `shard_size` nodes, as `TREE_SCHEMA` rows.

    Every near-duplicate pair of fingerprints shares at least one shard.
    """
    ship_library(fingerprints.sparkSession)
    n_fingerprints = fingerprints.count()
    masks = bucket_masks(n_fingerprints, max_distance)
    n_shards = F.lit(max(n_fingerprints * len(masks) // shard_size, 1))
    buckets = (F.xxhash64(F.lit(m), F.col("fingerprint").bitwiseAND(m)) for m in masks)
    shards = F.array_distinct(
        F.array(*(F.pmod(bucket, n_shards) for bucket in buckets))
    )
    sharded_df = fingerprints.select("fingerprint", F.explode(shards).alias("shard"))
    members = (
        split_groups(sharded_df, "shard", "fingerprint", 2 * shard_size)
        .groupBy("shard", "part")
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return materialize(members.mapInArrow(_build_trees, TREE_SCHEMA), "trees")


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any near-duplicate pair is equal under at least one mask.

    With the bits split into `max_distance + k` blocks, such a pair matches on at least `k` blocks.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - MAX_EXTRA_BLOCKS:
        raise ValueError(
            f"The distance must be between 0 and {FINGERPRINT_BITS - MAX_EXTRA_BLOCKS} bits"
        )
    for n_matching in range(1, MAX_EXTRA_BLOCKS + 1):
        n_blocks = max_distance + n_matching
        if n_fingerprints <= MEAN_BUCKET_SIZE * 2 ** (
            FINGERPRINT_BITS * n_matching / n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(i, FINGERPRINT_BITS, n_blocks))
        for i in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _count_broadcastable_shards(
    trees: DataFrame, shard_size: int, max_nodes: int
) -> int:
    """Count the leading shards whose combined node count fits within `max_nodes`."""
    n_candidates = max_nodes // shard_size
    shard_sizes = (
        trees.where(F.col("shard") < n_candidates)
        .groupBy("shard")
        .agg(F.sum(F.size("nodes")))
    )
    for shard, n_nodes in sorted(shard_sizes.collect()):
        if (max_nodes := max_nodes - n_nodes) < 0:
            return shard
    return n_candidates


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the representative row of each fingerprint's group."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = documents.select(
        "doc_id", _row_hash().alias("row_hash"), fingerprint
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash", "fingerprint"
    )
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_df = materialize(distinct_df, "distinct")

    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, shard_size)
    )
    groups = distinct_df.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    groups = materialize(
        groups.withColumn("root", F.coalesce("root", "fingerprint")), "groups"
    )
    representatives = groups.groupBy("root").agg(F.min("first").alias("leader"))
    return fingerprints, salted_left_join(
        groups.drop("first"), representatives, "root", "fingerprint"
    ).selectExpr(
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.row_hash",
        "leader.fingerprint = fingerprint AS leads",
    )


def _compute_fingerprints(shingle_words: int, texts: TextBuffer) -> pa.Array:
    words = texts.lower_ascii().spans()
    joined_words = np.insert(
        words.content.data, words.content.bounds[1:], ord(" ")
    ).tobytes()
    word_starts = words.content.bounds + np.arange(len(words.content.bounds))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_ids = offsets_to_segment_ids(sizes_to_offsets(n_shingles))
    shingle_starts = ranges(words.bounds[:-1], n_shingles)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[text_ids + 1]
    )
    byte_slices = map(
        slice,
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_ends] - 1),
    )
    digests = map(
        xxhash.xxh64_intdigest, map(joined_words.__getitem__, byte_slices), repeat(SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(shingle_starts))

    fingerprints = np.empty((texts.count, 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(text_ids * 256 + byte_values, minlength=texts.count * 256)
        majority_bits = (
            2 * (counts.reshape(-1, 256) @ BYTE_TO_BITS) > n_shingles[:, None]
        )
        fingerprints[:, byte_index] = np.packbits(
            majority_bits, axis=1, bitorder="little"
        )[:, 0]
    return pa.array(fingerprints.view("<i8")[:, 0])


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, bounds = from_list_array(batch["members"])
        forest = BKForest.grow(members.view(np.uint64), bounds)
        yield (
            batch.drop_columns("members")
            .append_column("nodes", to_list_array(forest.nodes.view(np.int64), bounds))
            .append_column("edges", to_list_array(forest.edges.view(np.int64), bounds))
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes, probe_bounds = from_list_array(batch["probes"])
        (nodes, bounds), (edges, _) = from_list_array(batch["nodes"]), from_list_array(
            batch["edges"]
        )
        forest = BKForest(nodes.view(np.uint64), edges.view(np.uint64), bounds)
        for probe_indices, node_indices in forest.search(
            probes.view(np.uint64), offsets_to_segment_ids(probe_bounds), radius
        ):
            left = probes[probe_indices]
            right = nodes[node_indices]
            is_distinct = left != right
            yield pa.record_batch(
                list(contract_to_stars(left[is_distinct], right[is_distinct])),
                ["node", "root"],
            )
