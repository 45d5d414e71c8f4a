"""Tests for splitting large files into chunks. The edge-case and malformed JSON is synthetic."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from checklake.functions.batch_keys import batch_key
from checklake.lake import Lake
from checklake.operators import json_documents, stamping
from checklake.operators.json_cuts import split_json_text
from checklake.plans import replay
from checklake.plans.expected import CHECKS_FROM_CHAIN_FILES
from checklake.plans.keyed import KEYED_TABLES
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import load_batch
from checklake.plans.previews import preview_bronze
from checklake.plans.schemaless import shred_nested_lists
from checklake.quality import raw_files
from checklake.quality.batches import batch_key_calendar
from checklake.quality.inventory import describe_documents
from checklake.session import create_report_df
from checklake.sources import files, raw
from checklake.sources.documents import Documents
from checklake.sources.raw import list_raw_files
from checklake.sources.raw_documents import scan_documents
from checklake.sources.raw_ranges import parse_raw_files
from tests.by_hand import Delivery
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import DAY, check, document, write_raw_file, write_export

BATCH_KEY = batch_key(DAY)
JSON_KEYS = ['"guestChecks"'] * 4 + [
    r'"guestChec\u006Bs"',
    '"guestchecks"',
    '"page"',
    '"locRef"',
]
JSON_SCALARS = [
    *(
        "null",
        "true",
        "3",
        "-0.0",
        "12.0",
        "1e2",
        "9007199254740993.0",
        '"12"',
        '""',
        '"寿司"',
    ),
    *(
        '"guestChecks"',
        r'"\\"',
        r'"\\\""',
        r'"\"guestChecks\":["',
        '"}],[{:"',
        r'"\u0022]"',
    ),
]
# Includes an ID that a double cannot represent exactly, and top-level field names that also
# appear in a check with a different type.
EDGE_CASE_JSON = """{"guestChecks": [
    {"guestCheckId": 9007199254740993.0, "page": "x", "promo": "free", "locRef": "own"}, null,
    {"guestCheckId": 2, "tblName": "]},\\\\", "taxes": [{"taxNum": 1}], "chkTtl": -0.0}
], "locRef": "ALL", "page": 3, "promo": [{"n": 1}]}"""


def generate_json(rng: random.Random, damaged: bool = False) -> str:
    def join_with_whitespace(parts: list[str]) -> str:
        return ",".join(
            rng.choice(["", " ", "\r\n\t"]) + p + " " * (len(p) % 2) for p in parts
        )

    def generate_value(depth: int, kinds: str = "so[[") -> str:
        kind = rng.choice(kinds if depth else "s")
        size = rng.choice([0, 1, 2, 3, 5])
        if kind == "o":
            members = [
                f"{rng.choice(JSON_KEYS)} :{generate_value(depth - 1)}"
                for _ in range(size)
            ]
            return "{" + join_with_whitespace(members) + "}"
        if kind == "[":
            return (
                "["
                + join_with_whitespace(
                    [generate_value(depth - 1, "oos[") for _ in range(size)]
                )
                + " ]"
            )
        return rng.choice(JSON_SCALARS)

    documents = [generate_value(4, "o") for _ in range(rng.randrange(6))]
    text = (
        f" [{join_with_whitespace(documents)}]"
        if rng.random() < 0.5
        else generate_value(4, "o")
    )
    if damaged:
        offset = rng.randrange(len(text))
        replacement = rng.choice(["", *'",:[]{}\\ x'])
        text = text[:offset] + replacement + text[offset + rng.randrange(2) :]
    return text + rng.choice(["", "\n", ' {"guestChecks": [1, 2]}', '"],'])


@pytest.fixture
def cut_everything(monkeypatch):
    def set_split_thresholds(range_bytes: int = 61, max_whole_bytes: int = 0) -> None:
        monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", max_whole_bytes)
        monkeypatch.setattr(json_documents, "RANGE_BYTES", range_bytes)

    return set_split_thresholds


def make_landed_lake(spark, bodies: list[str]) -> Lake:
    lake = Lake.scratch(spark, tables=KEYED_TABLES)
    for index, body in enumerate(bodies):
        os.utime(write_raw_file(lake.raw, f"{index:03} %.json", body), (1e9, 1e9))
    land_raw_files(lake, lake.raw, DAY)
    return lake


def snapshot_lake(lake: Lake) -> tuple:
    bronze_df = (
        lake.bronze.read(BATCH_KEY)
        .drop("source_file")
        .orderBy("doc_id", "checks_before")
    )
    ledger_df = lake.ledger.read().orderBy("path").drop("path", "n_bytes")
    return (
        bronze_df.dtypes,
        bronze_df.selectExpr("to_json(struct(*))").collect(),
        ledger_df.collect(),
    )


@settings(deadline=None, max_examples=600)
@given(
    st.integers(0, 10**9),
    st.booleans(),
    st.sampled_from([7, 64, 300, 10**6]),
    st.booleans(),
)
def test_chunks_reassemble_to_original_documents(
    seed, damaged, range_bytes, split_checks
):
    text = generate_json(random.Random(seed), damaged)
    documents = []
    try:
        for body, check_chunks in split_json_text(
            text.encode(), range_bytes, 0 if split_checks else 10**6
        ):
            value = json.loads(body)
            documents += value if isinstance(value, list) else [value]
            if check_chunks is not None:
                documents[-1]["guestChecks"] += [
                    record for chunk in check_chunks for record in json.loads(chunk)
                ]
    except (ValueError, TypeError):
        documents = [None]
    is_readable = all(isinstance(doc, dict) for doc in documents)
    assert (documents if is_readable else None) == Delivery(0, DAY, text).documents


def test_range_can_start_at_any_byte_offset():
    ((envelope, check_chunks),) = split_json_text(EDGE_CASE_JSON.encode(), 1, 0)
    assert json.loads(envelope) == json.loads(EDGE_CASE_JSON) | {"guestChecks": []}
    assert [json.loads(chunk)[0] for chunk in check_chunks] == json.loads(
        EDGE_CASE_JSON
    )["guestChecks"]


def test_ingestion_is_independent_of_split_thresholds(
    spark, monkeypatch, cut_everything
):
    monkeypatch.setattr(stamping, "SECTION_CHECKS", 2)
    rng = random.Random(0)
    bodies = [generate_json(rng, damaged=index % 3 == 0) for index in range(90)]
    bodies += [
        EDGE_CASE_JSON,
        "\ufeff" + EDGE_CASE_JSON,
        " " * 200,
        " " * 200 + "<html>",
        "[ ]",
        "[{},]",
        EDGE_CASE_JSON[:-1],
    ]
    baseline = snapshot_lake(make_landed_lake(spark, bodies))
    assert {row.status for row in baseline[2]} == {"readable", "malformed", "empty"}
    for range_bytes, max_whole_bytes in ((23, 0), (400, 300)):
        cut_everything(range_bytes, max_whole_bytes)
        assert snapshot_lake(make_landed_lake(spark, bodies)) == baseline
    monkeypatch.setattr(files, "arrow_reaches", lambda _: False)
    assert snapshot_lake(make_landed_lake(spark, bodies)) == baseline


def test_whitespace_padding_does_not_change_bronze_or_silver(spark):
    other_body = json.dumps(document(check(5)))
    unpadded_lake, padded_lake = (
        make_landed_lake(
            spark, [EDGE_CASE_JSON.replace("null", "null" + " " * padding), other_body]
        )
        for padding in (0, json_documents.MAX_WHOLE_BYTES)
    )
    assert snapshot_lake(padded_lake) == snapshot_lake(unpadded_lake)
    assert {("page", "bigint"), ("promo", "array<struct<n:bigint>>")} < set(
        snapshot_lake(padded_lake)[0]
    )
    load_batch(padded_lake, BATCH_KEY)
    checks_df = padded_lake.silver.read("guest_checks").select(
        "locRef", "check_pos", "guestCheckId"
    )
    expected = [("ALL", 1, 2**53 + 1), ("ALL", 2, None), ("ALL", 3, 2), ("A", 1, 5)]
    assert_same_rows(checks_df, expected)


@pytest.mark.parametrize(
    "audit",
    [
        raw_files.raw_file_validation,
        raw_files.json_schema_inference,
        shred_nested_lists,
    ],
)
def test_audit_results_are_unchanged_by_splitting(
    spark, tmp_path, cut_everything, audit
):
    rng = random.Random(1)
    n_generated = 0 if audit is shred_nested_lists else 30
    bodies = [
        EDGE_CASE_JSON,
        *(generate_json(rng, index % 3 == 0) for index in range(n_generated)),
    ]
    arrived_at = datetime(2025, 3, 3)
    records = [
        {"file_id": n, "arrived_at": arrived_at, "body": body}
        for n, body in enumerate(bodies)
    ]
    export_dir = write_export(tmp_path, raw_files=records)
    unsplit_rows = to_tuples(audit(spark, export_dir).toArrow())
    cut_everything()
    assert_same_rows(audit(spark, export_dir), unsplit_rows)


def test_document_parsed_across_partitions_is_read_as_one(
    spark, monkeypatch, cut_everything
):
    monkeypatch.setattr(stamping, "SECTION_CHECKS", 4)
    cut_everything(range_bytes=1000)
    lake = make_landed_lake(
        spark, [json.dumps(document(*(check(n, tblName="7") for n in range(1, 51))))]
    )
    with parse_raw_files(list_raw_files(spark, lake.raw)) as parsed:
        partition_counts = (
            parsed.pieces.groupBy(F.spark_partition_id()).count().collect()
        )
    assert len(partition_counts) > 1 and lake.bronze.read(BATCH_KEY).count() == 13

    checks_df = (
        lake.bronze.documents()
        .flatten(KEYED_TABLES[0])
        .select("check_pos", "guestCheckId")
    )
    assert_same_rows(checks_df, [(n, n) for n in range(1, 51)])
    summary_df = describe_documents(lake.bronze.documents())
    for df in (summary_df, replay.json_lines_round_trip(spark, lake.root)):
        assert_same_rows(df.select("locRef", "n_checks", "n_lines"), [("A", 50, 50)])
    assert batch_key_calendar(spark, lake.root).first().n_docs == 1
    assert preview_bronze(lake.bronze, BATCH_KEY).count() == 1


def test_folder_is_validated_and_scanned_in_chunks(
    spark, tmp_path, monkeypatch, cut_everything
):
    monkeypatch.setattr(stamping, "SECTION_CHECKS", 2)
    cut_everything()
    type_mismatch_doc = document(*map(check, range(4)), check(gstCnt=2.5))
    bodies = {
        "ok": EDGE_CASE_JSON,
        "misfit": type_mismatch_doc,
        "malformed": EDGE_CASE_JSON[:-1],
        "no_checks": [{}, {}],
    }
    for status, body in (bodies | {"empty": ""}).items():
        write_raw_file(tmp_path, status, body)
    results = raw_files.validate_raw_folder(spark, str(tmp_path)).collect()
    assert all(row.path.endswith(f"/{row.status}") for row in results)
    assert sorted(row[3:] for row in results) == [
        (0, 0),
        (0, 0),
        (1, 3),
        (1, 5),
        (2, 0),
    ]
    summary_df = describe_documents(Documents.of(scan_documents(spark, str(tmp_path))))
    assert sorted(row.n_checks for row in summary_df.collect()) == [0, 0, 3, 5]


def test_split_chain_files_match_reference_sql(
    spark, typical_dir, monkeypatch, cut_everything
):
    monkeypatch.setattr(stamping, "SECTION_CHECKS", 50)
    cut_everything(range_bytes=100_003, max_whole_bytes=200_000)
    checks_df = replay.raw_large_file_landing(spark, typical_dir)
    assert_matches_sql(checks_df, CHECKS_FROM_CHAIN_FILES, typical_dir)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_blocks_restore_to_same_file_on_any_filesystem(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(raw, "BLOCKS_PER_SLICE", 3)
    if not is_mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    blocks = ["寿司", "", "a\r\n", "é"] * 10
    rows = [
        (n, 7, DAY + timedelta(n == 5), n // 2, text) for n, text in enumerate(blocks)
    ]
    schema = "block_id long, file_id long, arrived_at date, block_no int, text string"
    raw.restore_block_files(
        create_report_df(spark, rows[::-1], schema), str(tmp_path / "a b")
    )
    restored_file = tmp_path / f"a b/arrival_date={DAY + timedelta(1)}/file_id=7.json"
    assert restored_file.read_bytes() == "".join(blocks).encode()
