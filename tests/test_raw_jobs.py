"""Test the raw JSON jobs against a pure-Python reference implementation on the same deliveries."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from checklake.operators import json_documents
from checklake.plans import replay, steps
from checklake.plans.schemaless import shred_nested_lists, write_flat_tables
from checklake.quality import raw_files
from checklake.schemas import DOUBLE, ITEM_FIELDS
from checklake.sources.dataset import read_deliveries
from checklake.streaming.replay import stream_raw_ingest_once
from tests import by_hand, samples
from tests.by_hand import get_array, get_field
from tests.compare import assert_same_rows, to_tuples


def _document_summary(document: dict) -> tuple:
    objects = by_hand.json_values_by_table([document])
    checks = objects["guest_checks"]
    n_tipped = sum(get_field(check, "tipTtl") is not None for check in checks)
    counts = (
        len(checks),
        len(objects["taxes"]),
        len(objects["detail_lines"]),
        n_tipped,
    )
    return document.get("locRef"), document.get("curUTC"), *counts


def _expected_status(delivery: by_hand.Delivery) -> str:
    if not (delivery.body or "").strip(" \t\r\n"):
        return "empty"
    return "malformed" if delivery.documents is None else "readable"


def test_bronze_contains_all_documents_from_readable_files(spark, data_dir):
    expected = [
        (d.key, d.day, *_document_summary(doc))
        for d, _, doc in by_hand.documents(data_dir)
    ]
    assert_same_rows(replay.raw_to_bronze(spark, data_dir), expected)


def test_standalone_scan_returns_all_documents(spark, data_dir):
    expected = [_document_summary(doc) for _, _, doc in by_hand.documents(data_dir)]
    assert_same_rows(steps.scan_json_documents(spark, data_dir), expected)


def test_scan_skips_unreadable_files(spark, tmp_path):
    # The truncated and blank bodies are synthetic test data.
    docs = [samples.document(None, samples.check(taxes=None)), {"status": 429}, {}]
    bodies = [
        json.dumps(docs[0], indent=1),
        json.dumps(docs[1:]),
        '{"cut": ',
        "[]",
        " ",
        None,
    ]
    arrived_at = datetime(2025, 3, 3)
    rows = [
        {"file_id": n, "arrived_at": arrived_at, "body": body}
        for n, body in enumerate(bodies)
    ]
    export_dir = samples.write_export(tmp_path, raw_files=rows)
    assert_same_rows(
        steps.scan_json_documents(spark, export_dir), map(_document_summary, docs)
    )


def test_each_file_is_consumed_once_by_its_daily_batch(spark, awkward_dir):
    expected = [
        (
            d.file_id,
            d.key,
            _expected_status(d),
            None if d.documents is None else len(d.documents),
        )
        for d in by_hand.deliveries(awkward_dir)
    ]
    assert_same_rows(steps.consumed_files(spark, awkward_dir), expected)


def test_stream_ingests_each_document_exactly_once(spark, data_dir):
    expected = [
        (delivery.file_id, position, delivery.day, *_document_summary(doc)[:3])
        for delivery, position, doc in by_hand.documents(data_dir)
    ]
    assert_same_rows(stream_raw_ingest_once(spark, data_dir), expected)


def test_daily_load_appends_batch_and_publishes_full_history(spark, data_dir):
    silver_counts = Counter()
    serving_counts = Counter()
    expected = []
    for batch_key, docs in by_hand.documents_by_day(data_dir).items():
        stopped = by_hand.has_misfit(docs)
        for table, objects in by_hand.json_values_by_table(docs).items():
            if not stopped:
                silver_counts[table] += len(objects)
                serving_counts[table] += silver_counts[table]
            status = "stopped" if stopped else "done"
            expected.append(
                (batch_key, table, status, silver_counts[table], serving_counts[table])
            )
    assert_same_rows(replay.daily_load_end_to_end(spark, data_dir), expected)


def test_menu_items_are_published_as_strings(spark, data_dir):
    def to_string(value, dtype) -> str | None:
        return (
            None if value is None else str(float(value) if dtype == DOUBLE else value)
        )

    expected = [
        [
            *(
                to_string(get_field(item, name), dtype)
                for name, dtype in ITEM_FIELDS.items()
            ),
            *[None] * 4,
        ]
        for docs in by_hand.documents_by_day(data_dir).values()
        if not by_hand.has_misfit(docs)
        for item in by_hand.json_values_by_table(docs)["menu_items"]
    ]
    assert_same_rows(replay.raw_to_serving_menu_items(spark, data_dir), expected)


def test_files_are_validated_independently_and_invalid_files_are_quarantined(
    spark, data_dir, tmp_path
):
    expected, expected_quarantine = [], []
    for delivery in by_hand.deliveries(data_dir):
        docs = delivery.documents or []
        status = _expected_status(delivery)
        n_checks = len(by_hand.json_values_by_table(docs)["guest_checks"])
        if status == "readable":
            status = (
                "no_checks"
                if not n_checks
                else "misfit" if by_hand.has_misfit(docs) else "ok"
            )
        n_bytes = len((delivery.body or "").encode())
        expected.append((delivery.file_id, status, n_bytes, len(docs), n_checks))
        if status in ("empty", "malformed", "misfit"):
            expected_quarantine.append((delivery.file_id, status, delivery.body))

    output_path = str(tmp_path / "verdicts")
    assert_same_rows(
        raw_files.raw_file_validation(spark, data_dir, output_path), expected
    )
    if expected_quarantine:
        quarantine_df = spark.read.parquet(f"{output_path}/quarantined=true")
        assert_same_rows(
            quarantine_df.select("file_id", "status", "body"), expected_quarantine
        )


def test_inferred_types_cover_all_values_in_each_batch(spark, data_dir):
    values_by_field = defaultdict(list)
    for delivery, _, doc in by_hand.documents(data_dir):
        for path, value in by_hand.walk(doc):
            if path:
                values_by_field[delivery.key, ".".join(path)].append(value)

    def infer_type(values: list) -> str:
        values = [v for v in values if v is not None and not isinstance(v, list)]
        types = {type(value) for value in values}
        if types == {int} and all(-(2**63) <= value < 2**63 for value in values):
            return "bigint"
        if types and types <= {int, float}:
            return "double"
        return (
            "boolean" if types == {bool} else "struct" if types == {dict} else "string"
        )

    expected = [
        (
            *field_key,
            any(isinstance(value, list) for value in values),
            infer_type(values),
        )
        for field_key, values in values_by_field.items()
    ]
    assert_same_rows(raw_files.json_schema_inference(spark, data_dir), expected)


def test_schema_drift_counts_undeclared_and_missing_keys(spark, data_dir):
    levels = {
        "guest_checks": ("check", {"taxes", "detailLines"}),
        "taxes": ("tax", set()),
        "detail_lines": ("line", {"menuItem"}),
        "menu_items": ("item", set()),
    }
    counts = Counter()
    for batch_key, docs in by_hand.documents_by_day(data_dir).items():
        for table, objects in by_hand.json_values_by_table(docs).items():
            level, nested = levels[table]
            declared = set(by_hand.TABLE_FIELDS[table]) | nested
            for keys in (set(value) for value in objects if isinstance(value, dict)):
                counts.update(
                    (batch_key, level, name, "undeclared") for name in keys - declared
                )
                counts.update(
                    (batch_key, level, name, "missing") for name in declared - keys
                )
    expected = [(*drift_key, n) for drift_key, n in counts.items()]
    assert_same_rows(raw_files.raw_schema_drift(spark, data_dir), expected)


def test_shredding_creates_one_table_per_array_path(spark, data_dir):
    docs = [doc for _, _, doc in by_hand.documents(data_dir)]
    arrays_by_path = defaultdict(list)
    for doc in docs:
        for path, value in by_hand.walk(doc):
            if isinstance(value, list):
                arrays_by_path[path].append(value)

    def get_parent_path(path: tuple) -> str:
        ancestors = [path[:n] for n in range(len(path)) if path[:n] in arrays_by_path]
        return ".".join(ancestors[-1]) if ancestors else "$"

    expected = [("$", None, len(docs), None)] + [
        (
            ".".join(path),
            get_parent_path(path),
            sum(map(len, arrays)),
            sum(map(bool, arrays)),
        )
        for path, arrays in arrays_by_path.items()
    ]
    assert_same_rows(shred_nested_lists(spark, data_dir), expected)


def test_shredded_rows_join_to_parents_and_preserve_scalars(
    spark, awkward_dir, tmp_path
):
    written = write_flat_tables(
        read_deliveries(spark, awkward_dir), str(tmp_path / "tables")
    )
    tables = {table.path: table.rows for table in written}
    checks = tables["guestChecks"].selectExpr("row_key AS parent_key", "guestCheckId")
    lines = tables["guestChecks.detailLines"].join(checks, "parent_key")
    expected = [
        (
            check["guestCheckId"],
            position,
            get_field(get_field(line, "menuItem"), "miNum"),
        )
        for _, _, doc in by_hand.documents(awkward_dir)
        for check in get_array(doc, "guestChecks")
        for position, line in enumerate(get_array(check, "detailLines"), start=1)
    ]
    assert_same_rows(
        lines.select("guestCheckId", "position", "menuItem_miNum"), expected
    )
    assert_same_rows(tables["guestChecks.extra.list"].select("value"), [(1.0,), (2.5,)])
    warnings = tables["paging.warnings"].select("position", "value", "code")
    assert_same_rows(warnings, [(1, None, 1), (2, "slow", None)])


def test_same_path_under_object_and_array_maps_to_one_table(spark, tmp_path):
    bodies = ['{"a": {"b": [1, 2]}}', '{"a": [{"b": ["x"]}]}']
    rows = [{"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)]
    tables = shred_nested_lists(spark, samples.write_export(tmp_path, raw_files=rows))
    assert_same_rows(
        tables, [("$", None, 2, None), ("a", "$", 1, 1), ("a.b", "a", 3, 2)]
    )


@pytest.mark.parametrize(
    "audit",
    [
        raw_files.raw_file_validation,
        raw_files.json_schema_inference,
        raw_files.raw_schema_drift,
        shred_nested_lists,
    ],
)
def test_audit_results_match_for_large_and_small_file_parsing(
    spark, awkward_dir, monkeypatch, audit
):
    expected = to_tuples(audit(spark, awkward_dir).toArrow())
    monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", 0)
    assert_same_rows(audit(spark, awkward_dir), expected)
