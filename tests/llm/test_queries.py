"""Check that queries with production settings cover every key in their source tables."""

from __future__ import annotations

import pytest

from checklake.llm import queries
from tests.conftest import export_path


@pytest.mark.parametrize(
    ("query", "table", "key", "holds"),
    [
        (queries.token_records, "documents", "doc_id", "start >= 0 AND n_tokens > 0"),
        (
            queries.repetition_verdicts,
            "documents",
            "doc_id",
            "NOT (base_failed AND kept)",
        ),
        (queries.sampled_pieces, "documents", "doc_id", "lossless"),
        (queries.packed_pieces, "documents", "doc_id", "offset + length <= 2048"),
        (
            queries.license_labels,
            "documents",
            "doc_id",
            "(n_base = 0) = (base_labels = '')",
        ),
        (
            queries.formatted_chats,
            "conversations",
            "conv_id",
            "size(trained_spans) <= n_turns",
        ),
    ],
)
def test_query_covers_all_source_keys_and_satisfies_invariant(
    spark, query, table, key, holds
):
    data_dir = export_path("sf0.001")
    actual = query(spark, data_dir).selectExpr(key, holds).collect()
    source_rows = queries.read_table(spark, data_dir, table).select(key).collect()
    assert set(actual) == {(row[key], True) for row in source_rows}
