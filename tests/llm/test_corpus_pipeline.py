"""End-to-end tests for the corpus pipeline. The garbled and repetitive texts are synthetic."""

from __future__ import annotations

import corpus_pipeline
from checklake.session import create_report_df
from checklake.sources.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 200)) for n in range(100, 160)]
    garbled = [(n, generate_text(n, 200).replace(" ", "## ")) for n in range(200, 240)]
    repetitive = [
        (300, generate_text(300, 150) + "\n" + "\n".join([generate_text(301, 5)] * 6))
    ]
    duplicates = [(400, clean[0][1]), (401, clean[1][1].replace(" ", "  ")), clean[2]]
    labels = [(n, int(n < 200), 0) for n, _ in clean + garbled] + [
        (None, 1, 0),
        (40, None, None),
    ]
    create_report_df(spark, labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    df = input_df = documents(
        spark, clean + garbled + repetitive + duplicates + edge_case_rows()
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        df = materialize(stage(spark, df, str(tmp_path)), name)
        ids_by_stage.append([row.doc_id for row in df.select("doc_id").collect()])

    def ids_in_range(ids: list, first: int, last: int) -> list[int]:
        return sorted(n for n in ids if n is not None and first <= n <= last)

    assert [ids_in_range(ids, 200, 401) for ids in ids_by_stage[:3]] == [
        [300, 400, 401],
        [400, 401],
        [],
    ]
    assert ids_in_range(ids_by_stage[2], 100, 199) == list(range(100, 160))
    assert (
        sorted(ids_by_stage[2]) == sorted(set(ids_by_stage[3]))
        and -2 not in ids_by_stage[2]
        and 2**62 not in ids_by_stage[2]
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_report_df(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
