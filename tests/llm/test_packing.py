from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from checklake.llm import queries
from checklake.llm.packing import (
    PackingConfig,
    best_fit,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from checklake.llm.tokenizing import read_vocabulary
from checklake.session import create_report_df
from tests.llm.corpus import documents, edge_case_rows

VOCABULARY = read_vocabulary(queries.PACKING_TOKENIZER)


def reference_packing(lengths: list[int], config: PackingConfig) -> list[int]:
    bins, assignments = [], []
    for length in lengths:
        demand = (length, 1, length**2)

        def cost(bin_index: int, demand=demand) -> float:
            terms = zip(
                config.weights, bins[bin_index], demand, config.limits, strict=True
            )
            if config.rule == "dot_product":
                return sum(
                    w * free * required / limit**2 for w, free, required, limit in terms
                )
            return sum(
                w * ((free - required) / limit) ** 2
                for w, free, required, limit in terms
            )

        feasible_bins = [
            n for n, free in enumerate(bins) if all(np.subtract(free, demand) >= 0)
        ]
        assignments.append(min(feasible_bins, key=cost, default=len(bins)))
        bins += [config.limits] * (not feasible_bins)
        bins[assignments[-1]] = np.subtract(bins[assignments[-1]], demand)
    return assignments


def assert_contiguous(rows, max_tokens: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == np.cumsum([0, *lengths])[:-1].tolist()
            and sum(lengths) <= max_tokens
        )
    return len(sequences)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_best_fit_matches_reference_under_all_three_limits(lengths, rule):
    config = PackingConfig(32, 4, 256, (1.0, 0.5, 0.25), rule)
    sequence_ids, _ = best_fit(np.array(lengths, np.int64), config)
    assert sequence_ids.tolist() == reference_packing(lengths, config)


def test_production_weights_change_assignments_with_minimal_padding():
    samples = np.random.default_rng(0).lognormal(5.5, 1.2, 5000)
    lengths = np.sort(np.clip(samples, 1, 2048).astype(np.int64))[::-1]
    sequence_ids, _ = best_fit(lengths, queries.PACKING_CONFIG)
    baseline_ids, _ = best_fit(lengths, PackingConfig(weights=(1.0, 0.0, 0.0)))
    assert np.count_nonzero(sequence_ids != baseline_ids) > 100
    assert sequence_ids.max() + 1 <= 1.01 * lengths.sum() / 2048


def test_rejects_oversized_piece_and_unknown_rule():
    with pytest.raises(ValueError, match="between 0 and 10"):
        best_fit(np.array([11]), PackingConfig(16, attention=100))
    with pytest.raises(ValueError):
        PackingConfig(rule="first_fit")


def test_edge_case_documents_are_split_and_packed_losslessly(spark):
    tokenizer = Tokenizer.from_buffer(VOCABULARY)
    expected = []
    for doc_id, text in edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, s // 512, s, ids[s : s + 512]) for s in range(0, len(ids), 512)
        ]
    pieces_df = split_into_pieces(
        documents(spark, edge_case_rows()), VOCABULARY, 0, 512
    )
    packed_df = pack_pieces(pieces_df, PackingConfig(512))
    rows = packed_df.collect()
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()

    actual = [(row.doc_id, row.piece, row.start, row.ids) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in rows)
    assert assert_contiguous(rows, 512) == math.ceil(
        sum(row.length for row in rows) / 512
    )
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        for r in rows
    )


def test_sequence_count_is_near_optimal_with_multiple_groups(spark):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6, 1, 6000)
        .astype(int)
        .clip(1, 2048)
        .tolist()
    )
    rows = [(length, "old", "old", "mine") for length in [*lengths, None]]
    pieces_df = create_report_df(
        spark, rows, "length int, sequence_id string, offset string, row string"
    )
    packed_rows = pack_pieces(pieces_df, group_pieces=1500).collect()
    assert [row.row for row in packed_rows] == ["mine"] * len(rows)
    assert assert_contiguous(packed_rows, 2048) <= 1.01 * sum(lengths) / 2048


def test_packing_is_partition_independent_and_spreads_duplicates_across_groups(spark):
    lengths = np.random.default_rng(1).integers(1, 2049, 600).tolist()
    rows = [*enumerate(lengths), *[(None, 700)] * 400]
    pieces_df = create_report_df(spark, rows, "doc_id long, length int")
    single_partition, multi_partition = (
        pack_pieces(pieces_df.repartition(n), group_pieces=250).collect()
        for n in (1, 7)
    )
    assert sorted(single_partition, key=str) == sorted(
        multi_partition, key=str
    ) and len(single_partition) == len(rows)
    assert_contiguous(single_partition, 2048)
    assert {row.sequence_id % 4 for row in single_partition if row.doc_id is None} == {
        0,
        1,
        2,
        3,
    }


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), VOCABULARY, 0, 2048)
        ).collect()
        == []
    )
