"""Tests for streaming queries across triggers, restarts and failures."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from checklake.lake import BY_TRIGGER, QUARANTINE, Lake
from checklake.operators import json_documents
from checklake.operators.flatten import flatten
from checklake.operators.versions import build_versions_table
from checklake.quality.inventory import count_rows_per_day
from checklake.schemas import DATED_TABLES
from checklake.session import create_report_df
from checklake.sources import versioned
from checklake.sources.bronze import Bronze
from checklake.sources.catalog import CatalogTables
from checklake.sql_fragments import unnest_ctes
from checklake.streaming.ingest import read_unreadable_files, watch_bronze, watch_raw
from checklake.streaming.live_tables import (
    CurrentChecks,
    HourlySales,
    StoreInactivityAlerts,
)
from checklake.streaming.replay import stream_drop_resent_checks
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.samples import (
    DAY,
    make_bronze_df,
    check,
    document,
    write_raw_file,
    file_mtimes,
    make_bronze_rows,
    to_local_path,
)

TODAYS_FOLDER = f"arrival_date={DAY}"


@pytest.fixture
def streamed(spark) -> Lake:
    return Lake.scratch(spark, partition=BY_TRIGGER, tables=DATED_TABLES)


def apply(table, trigger_id: int, *documents) -> None:
    df = make_bronze_df(
        table.spark, make_bronze_rows(*documents, first_id=100 * trigger_id)
    )
    table.apply(flatten(df, table.source), trigger_id)


def test_later_triggers_append_to_partition_and_idle_triggers_write_nothing(streamed):
    write_raw_file(streamed.raw, f"{TODAYS_FOLDER}/a/checks.json", document(check(1)))
    watch_raw(streamed).awaitTermination()
    old_copy = write_raw_file(
        streamed.raw, f"{TODAYS_FOLDER}/b/checks.json", document(check(1))
    )
    os.utime(old_copy, (1e9, 1e9))
    write_raw_file(
        streamed.raw, f"{TODAYS_FOLDER}/cut.json", '{"made up": "and cut off'
    )
    watch_raw(streamed).awaitTermination()
    mtimes_before = file_mtimes(streamed.bronze.location)
    watch_raw(streamed).awaitTermination()

    assert file_mtimes(streamed.bronze.location) == mtimes_before
    ids = [row.doc_id for row in streamed.bronze.read("20250303").collect()]
    assert len(set(ids)) == len(ids) == 2
    assert [row.status for row in read_unreadable_files(streamed).collect()] == [
        "malformed"
    ]
    assert len(file_mtimes(streamed.raw)) == 3


def test_landed_files_are_archived_on_request(streamed, tmp_path):
    for name in ("one.json", "two.json"):
        write_raw_file(streamed.raw, f"{TODAYS_FOLDER}/{name}", document())
        watch_raw(streamed, archive=str(tmp_path / "archive")).awaitTermination()
    assert streamed.bronze.read("20250303").count() == 2
    assert "one.json" in [path.name for path in file_mtimes(tmp_path / "archive")]
    assert not (to_local_path(streamed.raw) / TODAYS_FOLDER / "one.json").exists()


def test_trigger_interrupted_between_tables_is_retried_without_duplicates(
    streamed, monkeypatch
):
    original_replace = CatalogTables.replace

    def failing_replace(tables, name, rows, value):
        if name == "detail_lines":
            raise OSError("storage unreachable")
        original_replace(tables, name, rows, value)

    def ingest_file(name: str, *checks) -> None:
        write_raw_file(streamed.raw, f"{TODAYS_FOLDER}/{name}", document(*checks))
        watch_raw(streamed).awaitTermination()

    ingest_file("one.json", check(1, gstCnt=2.0))
    watch_bronze(streamed).awaitTermination()
    ingest_file("two.json", check(2, gstCnt="n/a"), check(3))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CatalogTables, "replace", failing_replace)
        watch_bronze(streamed).awaitTermination()
    assert streamed.silver.read("taxes").count() == 3
    assert streamed.silver.read("detail_lines").count() == 1
    watch_bronze(streamed).awaitTermination()

    child_counts = [(DAY, table.name, 3, 0) for table in streamed.tables[1:]]
    assert_same_rows(
        count_rows_per_day(streamed), [(DAY, "guest_checks", 2, 1), *child_counts]
    )
    assert "n/a" in streamed.silver.read(QUARANTINE).first().original_values
    assert_same_rows(
        streamed.silver.read("guest_checks").select("gstCnt"), [(2,), (None,)]
    )


def test_silver_loads_document_once_when_landing_is_retried(streamed, monkeypatch):
    original_add_trigger = Bronze.add_trigger

    def add_trigger_then_fail(bronze, documents, trigger_id):
        original_add_trigger(bronze, documents, trigger_id)
        raise OSError("lost before the checkpoint")

    write_raw_file(streamed.raw, f"{TODAYS_FOLDER}/one.json", document(check()))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Bronze, "add_trigger", add_trigger_then_fail)
        watch_raw(streamed).awaitTermination()
    for start_query in (watch_bronze, watch_raw, watch_bronze):
        start_query(streamed).awaitTermination()
    assert streamed.silver.read("guest_checks").count() == 1


def test_replayed_trigger_is_not_double_counted(spark, tmp_path):
    table = CurrentChecks(spark, str(tmp_path))
    newer_check = check(lastUpdatedUTC="2025-03-09T00:00:00", chkTtl=None)
    for trigger_id, version in ((0, newer_check), (1, check()), (1, check())):
        apply(table, trigger_id, document(version))
    assert table.read().select("chkTtl", "n_received").collect() == [(None, 2)]


def test_correction_retracts_previous_version_from_hourly_sales(spark, tmp_path):
    table = HourlySales(spark, str(tmp_path))
    apply(table, 0, document(check(clsdUTC="2025-01-05T12:30:00")))
    correction = check(
        lastUpdatedUTC="2025-04-01T00:00:00", clsdUTC="2025-03-09T02:10:00", chkTtl=4.0
    )
    apply(table, 1, document(correction, locRef="B"))
    assert table.read().collect() == [("B", datetime(2025, 3, 9, 2), 1, 4)]
    apply(
        table, 2, document(check(lastUpdatedUTC="2025-04-02T00:00:00", clsdFlag=False))
    )
    assert table.read().isEmpty()


def test_late_response_splits_then_retracts_inactivity_alert(spark, tmp_path):
    def gap_hours_after(trigger_id: int, *times: str) -> list[int]:
        apply(
            table,
            trigger_id,
            *(document(curUTC=f"2025-03-{time}:00:00") for time in times),
        )
        return sorted(row.silent_seconds // 3600 for row in table.read().collect())

    table = StoreInactivityAlerts(spark, str(tmp_path))
    assert gap_hours_after(0, "01T00", "05T00") == [96]
    assert gap_hours_after(1, "03T00") == [48, 48]
    assert gap_hours_after(2, "02T02", "04T03") == [27]


def test_old_inactivity_gaps_are_rewritten_only_for_equally_old_responses(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 4)
    table = StoreInactivityAlerts(spark, str(tmp_path))
    start = datetime(2025, 1, 1)

    def files_after(trigger_id: int, *responses: tuple[str, int]) -> set:
        rows = [
            (store, (start + timedelta(days)).isoformat()) for store, days in responses
        ]
        table.apply(
            create_report_df(spark, rows, "locRef string, curUTC string"), trigger_id
        )
        return set(table.open().whole(table.silences).files)

    initial_files = files_after(0, ("b", 0), *(("a", day) for day in range(0, 40, 2)))
    updated_files = files_after(1, ("a", 41), ("b", 41))
    assert len(initial_files) > 3 and len(initial_files - updated_files) == 1
    assert files_after(2) == updated_files and table.open().has_applied(2)
    files_after(3, ("a", 11), ("b", 20))
    gap_days_df = table.read().selectExpr("locRef", "silent_seconds DIV 86400")
    assert_same_rows(gap_days_df, [("a", 2)] * 18 + [("a", 3), ("b", 20), ("b", 21)])


def test_each_check_version_is_emitted_once(spark, data_dir):
    emitted_rows = to_tuples(stream_drop_resent_checks(spark, data_dir).toArrow())
    columns = "c.guestCheckId, c.lastUpdatedUTC, doc_id, locRef, c.clsdFlag, c.chkTtl"
    sql = f"WITH {unnest_ctes()} SELECT {columns} FROM checks WHERE c.guestCheckId IS NOT NULL"
    source_rows = to_tuples(run_sql(sql, data_dir))

    assert_same_rows(
        [row[:2] for row in emitted_rows], {row[:2] for row in source_rows}
    )
    assert set(map(repr, emitted_rows)) <= set(map(repr, source_rows))


def test_invalid_element_does_not_discard_array_and_empty_files_are_reported(
    streamed, monkeypatch
):
    write_raw_file(
        streamed.raw,
        f"{TODAYS_FOLDER}/one.json",
        {"guestChecks": [1, {"guestCheckId": 2}]},
    )
    write_raw_file(streamed.raw, f"{TODAYS_FOLDER}/no bytes.json", "")
    watch_raw(streamed).awaitTermination()
    monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", 0)
    write_raw_file(
        streamed.raw, f"{TODAYS_FOLDER}/large.json", document(check(3), check(4))
    )
    watch_raw(streamed).awaitTermination()

    checks_df = (
        streamed.bronze.documents()
        .flatten(build_versions_table())
        .select("doc_id", "guestCheckId")
    )
    assert_same_rows(checks_df, [(0, None), (0, 2), (1, 3), (1, 4)])
    (report,) = read_unreadable_files(streamed).collect()
    assert (os.path.basename(report.path), report.status) == ("no bytes.json", "empty")
