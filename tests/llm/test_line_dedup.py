"""Test line deduplication against a pure-Python reference. The notices and footers are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from checklake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from checklake.llm.queries import LINE_DEDUP_SQL, deduplicated_lines
from checklake.session import clone_session
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import export_path
from tests.llm.corpus import documents, edge_case_rows, generate_text

SHARED_LINES = [
    "Accept cookies",
    " accept COOKIES\r",
    "ÉTÉ",
    "été",
    "\xa0home",
    "\v\fhome\t",
    "",
    " ",
]


def make_corpus() -> list[tuple]:
    rng = random.Random(0)

    def make_page(n: int) -> str:
        rare_lines = [f"note {rng.randrange(30)}" for _ in range(4)]
        lines = [
            *rng.choices(SHARED_LINES, k=3),
            *rare_lines,
            generate_text(n, 5),
            "Footer",
        ]
        return "\n".join(rng.sample(lines, len(lines)))

    pages = [(100 + n, make_page(n)) for n in range(70)]
    threshold_docs = [
        (300 + n, "in ten\nin nine\nin nine" if n else "in ten") for n in range(10)
    ]
    long_doc = (400, "footer\nown\n" * 300)
    return [
        *edge_case_rows(),
        *pages,
        *threshold_docs,
        long_doc,
        pages[0],
        (None, "footer"),
        (101, "footer"),
    ]


def reference_line_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.strip(" \t\n\v\f\r").encode().lower()

    occurrences_by_line = defaultdict(list)
    for doc_id, text in set(rows):
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[normalize(line)].append(
                (doc_id is None, doc_id, text, position)
            )
    dropped = {
        occurrence[1:]
        for line, occurrences in occurrences_by_line.items()
        if line and len({occurrence[:3] for occurrence in occurrences}) >= min_documents
        for occurrence in sorted(occurrences)[keep_first:]
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for n, line in enumerate(lines) if (doc_id, text, n) not in dropped
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "n_ranges", "batch_rows", "max_broadcast"),
    [
        (10, False, 1, 9999, 9999),
        (10, False, 61, 7, 0),
        (2, True, 23, 3, 0),
        (1, True, 2, 50, 0),
    ],
)
def test_dedup_matches_reference_across_partition_counts_and_batch_sizes(
    spark, min_documents, keep_first, n_ranges, batch_rows, max_broadcast
):
    spark_conf = {
        "spark.sql.shuffle.partitions": str(n_ranges),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    df = documents(clone_session(spark, spark_conf), make_corpus())
    deduped_df = apply_bitmaps(
        df, build_keep_bitmaps(df, min_documents, keep_first), max_broadcast
    )
    assert deduped_df.columns == [*df.columns, "n_lines", "n_dropped"]
    expected = reference_line_dedup(make_corpus(), min_documents, keep_first)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_bitmaps_are_run_length_encoded_and_omit_text(spark):
    rows = [(1, "a\n" * 200_000 + "menu\nb"), (2, "menu"), (3, None)]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows), min_documents=2).drop(
        "row_key"
    )
    assert sorted(bitmaps_df.collect()) == [
        (1, 200_002, 1, [(0, 200_000), (200_001, 1)]),
        (2, 1, 1, []),
        (3, 1, 0, [(0, 1)]),
    ]


def test_full_table_matches_reference_sql(spark):
    data_dir = export_path("sf0.01")
    assert_matches_sql(deduplicated_lines(spark, data_dir), LINE_DEDUP_SQL, data_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert deduplicated_lines(spark, str(tmp_path)).collect() == []
