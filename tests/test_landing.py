"""Tests for raw-to-Bronze ingestion. The truncated and blank files are synthetic."""

from __future__ import annotations

import json
import os
from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from checklake.functions.batch_keys import batch_key
from checklake.lake import Lake
from checklake.operators import json_documents, lookup
from checklake.operators.stamping import KNOWN_FIELD_NAMES
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import load_batch
from checklake.quality.inventory import describe_documents
from checklake.reports.sales import daily_store_sales
from checklake.session import (
    ALLOW_DUPLICATE_KEYS_SETTINGS,
    create_report_df,
    clone_session,
)
from checklake.sources import raw
from checklake.sources.bronze import Bronze
from checklake.sources.documents import Documents
from checklake.sources.raw import read_json_documents
from checklake.sources.raw_documents import infer_document_schema
from tests.compare import assert_same_rows, to_tuples
from tests.samples import (
    DAY,
    make_bronze_df,
    check,
    document,
    write_raw_file,
    file_mtimes,
    item,
    make_bronze_rows,
    line,
)

KEY, NEXT_DAY = batch_key(DAY), DAY + timedelta(1)


def bronze_store_ids(lake, day=DAY) -> list[str]:
    return sorted(row.locRef for row in lake.bronze.read(batch_key(day)).collect())


def test_snapshot_preserves_nested_and_undeclared_fields(lake):
    write_raw_file(
        lake.raw, "a/one.json", document(check(tipTtl=2.5), paging={"more": False})
    )
    write_raw_file(lake.raw, "b/two.json", [document(locRef="B"), document(locRef="C")])
    report = land_raw_files(lake, batch_date=DAY)

    assert (report.n_files, report.n_documents, report.n_unreadable) == (2, 3, 0)
    assert lake.spark.catalog.databaseExists(lake.bronze_database)
    rows = {row.locRef: row for row in lake.bronze.read(KEY).collect()}
    assert rows["A"].guestChecks[0].tipTtl == 2.5
    assert rows["A"].guestChecks[0].detailLines[0].guestCheckLineItemId == 2**40
    assert rows["A"].paging.more is False
    assert (rows["C"].doc_pos, rows["C"].ingestion_date) == (2, DAY)
    assert len({row.doc_id for row in rows.values()}) == 3


def test_schema_matches_spark_json_inference(lake):
    write_raw_file(
        lake.raw, "one.json", document(check(gstCnt=2, ocNum=None, flags=[], dscTtl=1))
    )
    write_raw_file(lake.raw, "two.json", document(check(gstCnt="n/a", dscTtl=-2.5)))
    land_raw_files(lake, batch_date=DAY)
    inferred_df = read_json_documents(lake.spark, lake.raw)
    assert (
        lake.bronze.read(KEY).select(inferred_df.columns).dtypes == inferred_df.dtypes
    )
    assert infer_document_schema(lake.spark, lake.raw) == inferred_df.schema


def test_batch_date_defaults_to_today(lake):
    write_raw_file(lake.raw, "one.json", document())
    assert land_raw_files(lake).batch_key == batch_key(date.today())


def test_unreadable_files_stay_in_raw_and_are_reported(lake):
    write_raw_file(lake.raw, "good.json", "\ufeff" + json.dumps(document()))
    truncated_file = write_raw_file(
        lake.raw, "cut.json", json.dumps(document(check()))[:-9]
    )
    write_raw_file(lake.raw, "blank.json", " \n")
    write_raw_file(lake.raw, "no bytes + 100%.json", "")

    assert land_raw_files(lake, batch_date=DAY).n_unreadable == 3
    assert land_raw_files(lake, batch_date=NEXT_DAY).n_files == 0
    statuses = {
        os.path.basename(r.path): r.status for r in lake.ledger.unreadable().collect()
    }
    assert statuses == {
        "cut.json": "malformed",
        "blank.json": "empty",
        "no bytes + 100%.json": "empty",
    }
    assert bronze_store_ids(lake) == ["A"] and truncated_file.exists()


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_processed_file_is_not_reingested(lake, monkeypatch, max_broadcast):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_FILES", max_broadcast)
    write_raw_file(lake.raw, "one.json", document())
    land_raw_files(lake, batch_date=DAY)
    mtimes_before = file_mtimes(lake.bronze.folder(KEY))

    assert land_raw_files(lake, batch_date=DAY).n_files == 0
    late_file = write_raw_file(lake.raw, "two.json", document(locRef="B"))
    os.utime(late_file, (1e9, 1e9))
    land_raw_files(lake, batch_date=NEXT_DAY)

    assert (bronze_store_ids(lake), bronze_store_ids(lake, NEXT_DAY)) == (["A"], ["B"])
    assert file_mtimes(lake.bronze.folder(KEY)) == mtimes_before
    doc_ids = [lake.bronze.read(key).first().doc_id for key in lake.bronze.batch_keys()]
    assert doc_ids == sorted(doc_ids)


def test_reused_file_name_is_ingested_each_day(lake):
    for day, store_id in ((DAY, "A"), (NEXT_DAY, "B")):
        write_raw_file(lake.raw, "erp.json", document(locRef=store_id))
        land_raw_files(lake, batch_date=day)
    assert (bronze_store_ids(lake), bronze_store_ids(lake, NEXT_DAY)) == (["A"], ["B"])


def test_second_delivery_appends_with_higher_ids_and_wins_ties(spark, lake):
    path = write_raw_file(
        lake.raw, "one.json", document(check(1, chkTtl=10.0, promo=[{"n": 1}]))
    )
    land_raw_files(lake, batch_date=DAY)
    mtimes_before = file_mtimes(lake.bronze.folder(KEY))

    path.write_text(
        json.dumps(document(check(1, chkTtl=20.0, promo="none"), note="x" * 9000))
    )
    assert land_raw_files(lake, batch_date=DAY).landing_no == 2
    assert mtimes_before.items() < file_mtimes(lake.bronze.folder(KEY)).items()
    rows = lake.bronze.read(KEY).orderBy("doc_id").collect()
    assert [(row.doc_id - rows[0].doc_id, row.landing_no) for row in rows] == [
        (0, 1),
        (1, 2),
    ]
    assert daily_store_sales(spark, lake.root).first().net_sales == 20


def test_replace_rebuilds_batch_and_allows_later_appends(lake):
    path = write_raw_file(lake.raw, "one.json", document())
    write_raw_file(lake.raw, "two.json", document(locRef="B"))
    land_raw_files(lake, batch_date=DAY)
    path.write_text(json.dumps(document(locRef="C")))
    land_raw_files(lake, lake.raw, DAY, replace=True)
    assert bronze_store_ids(lake) == ["B", "C"]
    write_raw_file(lake.raw, "three.json", document(locRef="D"))
    land_raw_files(lake, batch_date=DAY)
    assert bronze_store_ids(lake) == ["B", "C", "D"]


@pytest.mark.parametrize(("task_size", "max_broadcast"), [("1k", 0), ("1g", 10)])
def test_ids_follow_arrival_order_for_any_partition_size(
    spark, monkeypatch, task_size, max_broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_FILES", max_broadcast)
    settings = {"spark.sql.files.maxPartitionBytes": task_size}
    lake = Lake.scratch(clone_session(spark, settings))
    arrivals = [("c", 5, 1), ("a", 4000, 3), ("b", 4000, 2), ("d", 70, 0), ("e", 71, 1)]
    for name, mtime, n_docs in arrivals:
        content = [
            document(locRef=f"{name}{n}", note="x" * 900 * n_docs)
            for n in range(n_docs)
        ]
        os.utime(write_raw_file(lake.raw, f"{name}.json", content), (mtime, mtime))
    land_raw_files(lake, batch_date=DAY)
    rows = lake.bronze.read(KEY).orderBy("doc_id").collect()
    assert [row.locRef for row in rows] == ["c0", "e0", "a0", "a1", "a2", "b0", "b1"]
    assert [row.doc_id for row in rows] == [
        (DAY.toordinal() << 40) + n for n in range(7)
    ]


def test_file_over_variant_size_limit_is_fully_ingested(lake):
    checks = [check(check_id, tblName="x" * 100_000) for check_id in range(1400)]
    assert (
        write_raw_file(lake.raw, "chain.json", document(*checks)).stat().st_size > 140e6
    )
    assert land_raw_files(lake, batch_date=DAY).n_unreadable == 0
    (summary,) = describe_documents(lake.bronze.documents()).collect()
    assert (summary.locRef, summary.n_checks, summary.n_lines) == ("A", 1400, 1400)


def test_split_and_unsplit_documents_produce_same_rows(spark, monkeypatch):
    extras = {
        "page": 3,
        "code": "12",
        "looks": '{"a": 1}',
        "paging": {"more": [1.5]},
        "none": None,
    }
    bodies = [
        document(check(1), None, check(2, Taxes=1), **extras),
        [{}, document()],
        "[1]",
        '{"a": ',
    ]
    bronze_dfs = []
    for max_whole_bytes in (json_documents.MAX_WHOLE_BYTES, 0):
        monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", max_whole_bytes)
        lake = Lake.scratch(spark)
        for index, body in enumerate(bodies):
            write_raw_file(lake.raw, f"{index}.json", body)
        assert land_raw_files(lake, batch_date=DAY).n_unreadable == 2
        bronze_dfs.append(lake.bronze.read(KEY).drop("source_file").orderBy("doc_id"))
    unsplit_df, split_df = bronze_dfs
    assert (
        unsplit_df.dtypes == split_df.dtypes
        and unsplit_df.collect() == split_df.collect()
    )


def test_case_variants_of_declared_fields_do_not_affect_other_files(spark, lake):
    variants = {
        to_case(name): 1
        for name in KNOWN_FIELD_NAMES
        for to_case in (str.lower, str.upper)
    }
    variants = {
        name: value for name, value in variants.items() if name not in KNOWN_FIELD_NAMES
    }
    miscased_check = variants | {
        "taxes": [variants],
        "detailLines": [variants | {"menuItem": variants}],
    }
    baseline_lake = Lake.scratch(spark)
    for target_lake in (baseline_lake, lake):
        write_raw_file(
            target_lake.raw, "good.json", document(check(tipTtl=1.0, tblName="7"))
        )
    write_raw_file(lake.raw, "stray.json", variants | {"guestChecks": [miscased_check]})
    for target_lake in (baseline_lake, lake):
        land_raw_files(target_lake, batch_date=DAY)

    for table in lake.tables:
        expected = to_tuples(baseline_lake.bronze.documents().flatten(table).toArrow())
        null_row = (None,) * len(table.columns)
        assert_same_rows(lake.bronze.documents().flatten(table), [*expected, null_row])
    raw_df = read_json_documents(spark, lake.raw).selectExpr(
        "*", "date(NULL) AS ingestion_date"
    )
    for documents in (lake.bronze.documents(), Documents.of(raw_df)):
        summary_df = describe_documents(documents).select(
            "locRef", "n_lines", "n_tipped"
        )
        assert_same_rows(summary_df, [("A", 1, 1), (None, 1, 0)])


def test_mixed_type_values_are_ingested_losslessly(lake):
    for name, check_id, amount in (("a", 2**53 + 1, 5e-05), ("b", 12.0, "1.5")):
        lines = [line(menuItem=item(inclTax=amount))]
        write_raw_file(
            lake.raw, f"{name}.json", document(check(check_id, detailLines=lines))
        )
    land_raw_files(lake, batch_date=DAY)
    load_batch(lake, KEY)
    assert_same_rows(
        lake.silver.read("guest_checks").select("guestCheckId"), [(2**53 + 1,), (12,)]
    )
    assert_same_rows(
        lake.silver.read("menu_items").select("inclTax"), [(5e-05,), (1.5,)]
    )


@pytest.mark.parametrize("max_whole_bytes", [0, 10**6])
def test_negative_zero_is_preserved_without_altering_strings(
    lake, monkeypatch, max_whole_bytes
):
    monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", max_whole_bytes)
    label = 'a\\": -0.0, "-0.0'
    write_raw_file(
        lake.raw, "one.json", document(check(tblName=label, subTtl=-0.05, chkTtl=-0.0))
    )
    land_raw_files(lake, batch_date=DAY)
    (actual,) = lake.bronze.read(KEY).first().guestChecks
    assert (actual.tblName, actual.subTtl, repr(actual.chkTtl)) == (
        label,
        -0.05,
        "-0.0",
    )


def test_duplicate_json_keys_are_read_without_changing_session_config(spark):
    strict_conf = dict.fromkeys(ALLOW_DUPLICATE_KEYS_SETTINGS, "false")
    lake = Lake.scratch(clone_session(spark, strict_conf))
    write_raw_file(lake.raw, "one.json", '{"locRef": "first", "locRef": "last"}')
    land_raw_files(lake, batch_date=DAY)
    assert bronze_store_ids(lake) == ["last"]
    assert {name: lake.spark.conf.get(name) for name in strict_conf} == strict_conf


def test_files_are_marked_processed_only_after_snapshot_is_written(lake, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left")

    write_raw_file(lake.raw, "one.json", document())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Bronze, "add_landing", raise_disk_full)
        land_raw_files(lake, batch_date=DAY)
    assert lake.ledger.read().count() == 0
    assert land_raw_files(lake, batch_date=DAY).n_documents == 1


def test_fields_that_differ_only_in_case_are_all_kept(lake):
    write_raw_file(
        lake.raw, "one.json", {"label": {"tblname": "low"}, "doc_id": "the ERP's"}
    )
    write_raw_file(lake.raw, "two.json", {"label": {"tblName": "declared"}})
    land_raw_files(lake, batch_date=DAY)
    rows = (
        lake.bronze.read(KEY)
        .select("label.tblName", "label.tblname_", "doc_id_")
        .collect()
    )
    assert set(rows) == {(None, "low", "the ERP's"), ("declared", None, None)}


def test_replacing_snapshots_does_not_rewrite_other_days(lake):
    two_day_rows = [
        *make_bronze_rows(document()),
        *make_bronze_rows(document(), day=NEXT_DAY, first_id=2),
    ]
    lake.bronze.replace_each(make_bronze_df(lake.spark, two_day_rows))
    mtimes_before = file_mtimes(lake.bronze.folder(KEY))
    correction_df = make_bronze_df(
        lake.spark, make_bronze_rows(document(locRef="B"), day=NEXT_DAY)
    )

    lake.bronze.replace_each(correction_df)
    lake.bronze.replace(batch_key(NEXT_DAY), correction_df)
    assert bronze_store_ids(lake, NEXT_DAY) == ["B"]
    assert file_mtimes(lake.bronze.folder(KEY)) == mtimes_before


def test_restored_files_keep_arrival_date_and_file_id(spark, tmp_path):
    rows = [(DAY, -1, "寿司\r\n{}"), (NEXT_DAY, 2**40, None)]
    bodies_df = create_report_df(
        spark, rows, "arrived_at date, file_id bigint, body string"
    )
    raw.restore_raw_files(bodies_df, str(tmp_path / "raw files"))
    files_df = raw.list_raw_files(spark, str(tmp_path / "raw files")).files
    restored_df = files_df.select("arrival_date", raw.restored_file_id("path"), "body")
    assert_same_rows(restored_df, [(DAY, -1, "寿司\r\n{}"), (NEXT_DAY, 2**40, "")])


def test_json_reader_accepts_json_lines_and_rejects_truncated_file(spark, tmp_path):
    write_raw_file(tmp_path, "lines/all.json", '{"n": 1}\n{"n": 2}\n')
    assert (
        read_json_documents(spark, str(tmp_path / "lines"), multiline=False).count()
        == 2
    )
    write_raw_file(tmp_path, "cut/one.json", '{"n": ')
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        read_json_documents(spark, str(tmp_path / "cut")).collect()
