"""Tests for quarantine releases, migrations and refreshes. Invalid values and fixes are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from checklake.lake import QUARANTINE, Lake
from checklake.plans import release
from checklake.plans.landing import land_raw_files
from checklake.plans.migration import (
    TableChange,
    migrate_silver,
    silver_schema_migration,
)
from checklake.plans.quarantine import load_with_quarantine
from checklake.plans.restatement import SALES, read_log, refresh_sales
from checklake.reports.sales import daily_store_sales
from checklake.reports.star import (
    CHECK_FIELDS,
    build_star_schema,
    validate_foreign_keys,
)
from checklake.schemas import BIGINT, DOUBLE, GUEST_CHECKS, INT, TAXES
from checklake.sources.catalog import CatalogTables
from checklake.sources.dataset import (
    DRIFTED,
    open_bronze,
    read_bronze,
    read_check_versions,
)
from checklake.sources.ledger import StageProgress
from checklake.sources.versioned import VersionedStore
from tests import outages
from tests.compare import assert_same_rows, to_tuples
from tests.samples import (
    DAY,
    check,
    document,
    write_raw_file,
    make_bronze_rows,
    line,
    tax,
    write_export,
)

FIRST = date(2025, 4, 14)
SECOND = date(2025, 4, 15)
FIX_COLUMNS = (
    "fix_id",
    "fixed_on",
    "table_name",
    "doc_id",
    "check_pos",
    "child_pos",
    "column_name",
)


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    two_errors_check = check(
        1, gstCnt="n/a", dscTtl=2.5, ocNum="-007.00", subTtl=float("inf")
    )
    invalid_tax_check = check(2, dscTtl=2e9, taxes=[None, tax(taxRate=7.5)])
    fixes = [
        (5, FIRST, "guest_checks", 1, 1, 0, "gstCnt", "3.0"),
        (4, FIRST, "guest_checks", 1, 1, 0, "gstCnt", "9"),
        (6, FIRST, "guest_checks", 1, 1, 0, "chkTtl", "0"),
        (7, FIRST, "guest_checks", 1, 3, 0, "gstCnt", "2"),
        (1, SECOND, "guest_checks", 1, 1, 0, "dscTtl", None),
        (2, SECOND, "guest_checks", 1, 3, 0, "gstCnt", "5"),
        (8, FIRST, "taxes", 1, 2, 2, "taxRate", "1e1"),
        (9, SECOND, "taxes", 1, 2, 2, "taxrate", "7"),
        (3, SECOND, "taxes", None, 2, 2, "taxRate", "7"),
    ]
    new_schema_doc = document(
        check(4, chkNum=2**40, dscTtl=-0.5, gstCnt="2+1", TblName="x", tipTtl=1.5)
    )
    return write_export(
        tmp_path_factory.mktemp("upkeep"),
        bronze_drifted=[
            *make_bronze_rows(
                document(two_errors_check, invalid_tax_check, check(3, gstCnt=""))
            ),
            *make_bronze_rows(new_schema_doc, day=DAY + timedelta(1), first_id=2),
            *make_bronze_rows(
                document(check(5, detailLines=[line(wsNum=2**40)])),
                day=FIRST,
                first_id=3,
            ),
        ],
        quarantine_fixes=[
            dict(zip((*FIX_COLUMNS, "new_value"), fix, strict=True)) for fix in fixes
        ],
        silver_guest_checks=[
            {"guestCheckId": 9, "gstCnt": -4, "dscTtl": -3, "tblName": "old"},
            {},
        ],
    )


def test_rows_are_released_on_the_day_their_last_invalid_value_is_fixed(spark, export):
    outcomes_df = (
        release.quarantine_release(spark, export).where("doc_id = 1").drop("doc_id")
    )
    assert_same_rows(
        outcomes_df,
        [
            ("guest_checks", 1, 0, "gstCnt", SECOND, 3.0),
            ("guest_checks", 1, 0, "dscTtl", SECOND, None),
            ("guest_checks", 3, 0, "gstCnt", FIRST, 2.0),
            ("taxes", 2, 2, "taxRate", None, None),
        ],
    )


def test_interrupted_release_resumes_without_duplicates(
    spark, export, monkeypatch, caplog
):
    original_replace = CatalogTables.replace

    def failing_replace(tables, name, rows, value):
        if name == release.CORRECTED and value == str(SECOND):
            raise OSError("storage unreachable")
        original_replace(tables, name, rows, value)

    lake = Lake.scratch(
        spark, partition=release.BY_STEP, tables=release.TABLES_WITH_ROW_KEYS
    )
    load_with_quarantine(lake, read_bronze(spark, export, DRIFTED), release.LOAD)
    fixes_df = spark.read.parquet(f"{export}/quarantine_fixes.parquet")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CatalogTables, "replace", failing_replace)
        release.release_rows(lake, fixes_df)
    for _ in range(2):
        release.release_rows(lake, fixes_df)

    checks_df = lake.silver.read("guest_checks").where("doc_id = 1")
    assert_same_rows(
        checks_df.select("guestCheckId", "dscTtl", "ocNum", "subTtl", "chkTtl"),
        [
            (1, None, -7, float("inf"), 11.0),
            (2, 2 * 10**9, None, None, 11.0),
            (3, None, None, None, 11.0),
        ],
    )
    assert release.read_pending_rows(lake).where("doc_id = 1").first().fixes == {
        "taxRate": "1e1"
    }

    assert "came after" not in caplog.text
    with_late_fix_df = fixes_df.union(
        fixes_df.where("fix_id = 8").withColumn("fix_id", F.lit(10))
    )
    release.release_rows(lake, with_late_fix_df)
    assert "1 fixes came after" in caplog.text
    assert_same_rows(
        release.find_late_fixes(lake, with_late_fix_df).select("fix_id"), [(10,)]
    )


def test_daily_release_stores_only_corrected_rows_and_is_ignored_until_committed(
    spark, export
):
    lake = Lake.scratch(
        spark, partition=release.BY_STEP, tables=release.TABLES_WITH_ROW_KEYS
    )
    load_with_quarantine(lake, read_bronze(spark, export, DRIFTED), release.LOAD)
    fixes_df = spark.read.parquet(f"{export}/quarantine_fixes.parquet")
    commit_failure = outages.failing(
        StageProgress, "mark", lambda *args: SECOND.toordinal() in args
    )
    with commit_failure, pytest.raises(OSError):
        release.release_rows(lake, fixes_df)

    corrected_df = lake.silver.read(release.CORRECTED).selectExpr(
        "date(step)", "check_pos", "is_bad"
    )
    assert_same_rows(
        corrected_df,
        [(FIRST, 1, True), (FIRST, 2, True), (FIRST, 3, False), (SECOND, 1, False)],
    )
    pending = {
        (r.doc_id, r.check_pos): r.fixes
        for r in release.read_pending_rows(lake).collect()
    }
    assert pending == {
        (1, 1): {"gstCnt": "3.0"},
        (1, 2): {"taxRate": "1e1"},
        (2, 1): {},
        (3, 1): {},
    }
    assert lake.silver.partitions(QUARANTINE) == [release.LOAD]


def test_migrated_history_and_new_batches_read_as_one_table(spark, export):
    checks_df = silver_schema_migration(spark, export)
    assert checks_df.columns == [*GUEST_CHECKS.column_names, "tipTtl"]
    assert_same_rows(
        checks_df.select(
            "guestCheckId", "chkNum", "gstCnt", "dscTtl", "tblName", "tipTtl"
        ),
        [
            (9, None, "-4", -3.0, "old", None),
            (None,) * 6,
            (1, None, "n/a", 2.5, None, None),
            (2, None, None, 2e9, None, None),
            (3, None, "", None, None, None),
            (4, 2**40, "2+1", -0.5, "x", 1.5),
        ],
    )


def test_migration_rejects_lossy_casts_and_is_idempotent(spark, plain_lake):
    for invalid_types in (
        {"chkTtl": INT},
        {"guestCheckId": DOUBLE},
        {"unknown": BIGINT},
    ):
        with pytest.raises(ValueError):
            migrate_silver(
                plain_lake, {"guest_checks": TableChange(retyped=invalid_types)}
            )
    plain_lake.declare_silver()
    plain_lake.silver.append(
        "taxes", spark.createDataFrame([tax(taxRate=7)], TAXES.schema)
    )
    for _ in range(2):
        migrate_silver(plain_lake, {"taxes": TableChange(retyped={"taxRate": DOUBLE})})
    assert_same_rows(plain_lake.silver.read("taxes").select("taxRate"), [(7.0,)])


def test_refresh_rewrites_only_changed_days_and_is_idempotent(spark, tmp_path):
    redated_check = check(
        1, opnBusDt="2025-03-01", lastUpdatedUTC="2025-03-04T00:00:00"
    )
    documents = make_bronze_rows(document(check(1), check(2, opnBusDt="2025-02-01")))
    documents += make_bronze_rows(
        document(redated_check), day=DAY + timedelta(1), first_id=2
    )
    bronze = open_bronze(spark, write_export(tmp_path, bronze_docs=documents))
    store = VersionedStore(spark, str(tmp_path / "store"))
    refresh_sales(store, bronze, last=DAY)
    files_before = set(store.whole(SALES).files)
    for _ in range(2):
        refresh_sales(store, bronze)
    assert (
        len(files_before) == 2
        and len(files_before & set(store.whole(SALES).files)) == 1
    )
    assert sorted(row[3:5] for row in to_tuples(read_log(store).toArrow())) == [
        (0, 1)
    ] * 3 + [(1, 0)]


def test_second_delivery_and_backfilled_day_are_restated(spark, lake, tmp_path):
    for index, (day_offset, total) in enumerate([(0, 10), (0, 20), (1, 5), (-1, 100)]):
        write_raw_file(
            lake.raw, f"{index}/erp.json", document(check(index, chkTtl=total))
        )
        land_raw_files(lake, f"{lake.raw}/{index}", DAY + timedelta(day_offset))
        store = VersionedStore(spark, str(tmp_path))
        refresh_sales(store, lake.bronze)

    (report_row,) = daily_store_sales(spark, lake.root).collect()
    (stored_row,) = store.read(SALES).collect()
    assert (
        (stored_row.n, stored_row.total / 100)
        == (report_row.n_checks, report_row.net_sales)
        == (4, 135)
    )
    log_rows = sorted((row[0], *row[3:]) for row in read_log(store).collect())
    assert log_rows == [(DAY, 0, 2, 0, 30), (DAY + timedelta(1), 2, 4, 30, 135)]


def test_discount_without_positive_line_is_reported_as_unallocated(spark, tmp_path):
    checks = check(1, dscTtl=-1, detailLines=[line(aggTtl=-2.0)]), check(2, dscTtl=-1)
    export = write_export(tmp_path, bronze_docs=make_bronze_rows(document(*checks)))
    star = build_star_schema(
        read_check_versions(spark, export, *CHECK_FIELDS), str(tmp_path / "gold")
    )
    assert [(row.guestCheckId, row.discount) for row in star.unallocated.collect()] == [
        (1, -1)
    ]
    assert {row.miNum for row in star.dimensions["item"].collect()} == {7, None}

    item_dim = star.dimensions["item"]
    for invalid_dim, n_rows in (
        (item_dim.where("miNum IS NULL"), 0),
        (item_dim.union(item_dim), 2),
    ):
        with pytest.raises(RuntimeError, match=f"{n_rows} rows in the item dimension"):
            validate_foreign_keys(
                star._replace(dimensions=star.dimensions | {"item": invalid_dim})
            )
