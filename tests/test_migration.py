"""Tests for schema migrations across sessions, the CLI, reports and the serving layer."""

from __future__ import annotations

from datetime import timedelta

import pytest

from checklake.cli import LAYOUTS, main
from checklake.functions.batch_keys import batch_key
from checklake.jobs import JOBS
from checklake.lake import BY_BATCH, Lake
from checklake.plans.daily import StageFailed, run_daily_load
from checklake.plans.keyed import KEYED_TABLES
from checklake.plans.migration import ERP_UPGRADE, TableChange, migrate_silver
from checklake.plans.publishing import publish_backlog, read_serving
from checklake.schemas import DOUBLE, GUEST_CHECKS, SILVER_TABLES
from checklake.session import run_concurrently
from checklake.sources.jdbc import embedded_database_url
from checklake.sources.schema_history import SchemaHistory
from tests.compare import assert_same_rows
from tests.outages import failing
from tests.samples import DAY, check, document, write_raw_file, file_mtimes, line

NEXT_DAY = DAY + timedelta(1)
UPGRADED_CHECK = check(
    2, gstCnt="2+1", dscTtl=-0.5, tipTtl=1.5, TblName="new", tblName="stray"
)
UPGRADED_CHECK["detailLines"] = [line(aggQty=0.5)]


def load_first_day(lake: Lake) -> Lake:
    write_raw_file(
        lake.raw, "1/erp.json", document(check(1, gstCnt=4, dscTtl=-3, tblName="old"))
    )
    run_daily_load(lake, batch_date=DAY)
    write_raw_file(lake.raw, "2/erp.json", document(UPGRADED_CHECK))
    return lake


@pytest.mark.parametrize(("layout", "in_database"), [(None, False), (BY_BATCH, True)])
def test_new_session_loads_and_publishes_migrated_tables(
    spark, tmp_path, layout, in_database
):
    url = embedded_database_url(spark, str(tmp_path / "db")) if in_database else None
    original_lake = load_first_day(
        Lake.scratch(spark, partition=layout, serving_url=url)
    )
    mtimes_before = file_mtimes(original_lake.silver.location) | file_mtimes(
        f"{original_lake.root}/serving"
    )
    migrate_silver(original_lake, ERP_UPGRADE)

    lake = Lake(
        spark.newSession(),
        original_lake.root,
        f"{original_lake.name}_new",
        layout,
        serving_url=url,
    )
    run_daily_load(lake, batch_date=NEXT_DAY)
    changed_columns = ("gstCnt", "dscTtl", "tblName", "tipTtl")
    silver_df = lake.silver.read("guest_checks").select(*changed_columns)
    assert_same_rows(silver_df, [("4", -3.0, "old", None), ("2+1", -0.5, "new", 1.5)])
    serving_df = read_serving(lake.serving, "guest_checks")
    assert serving_df.columns == [*GUEST_CHECKS.column_names, "tipTtl"]
    republished_rows = [] if layout else [("4", "-3.0", "old", None)]
    expected = [
        ("4", "-3", "old", None),
        ("2+1", "-0.5", "new", "1.5"),
        *republished_rows,
    ]
    assert_same_rows(serving_df.select(*changed_columns), expected)

    mtimes_after = file_mtimes(lake.root)
    assert mtimes_before.items() < mtimes_after.items()
    assert lake.silver.folder("menu_items") == f"{lake.root}/silver/menu_items"
    migrate_silver(lake, ERP_UPGRADE).declare_serving()
    assert publish_backlog(lake) == [] and file_mtimes(lake.root) == mtimes_after
    assert (
        lake.history.numbers() == [1, 2]
        and lake.history.read(1).tables == SILVER_TABLES
    )


def test_existing_session_and_reports_pick_up_cli_migrations(spark, lake, capsys):
    load_first_day(lake)
    lake_args = ["--lake", lake.root, "--name", f"{lake.name}_other"]
    changes = "--retype guest_checks.gstCnt=string --retype guest_checks.dscTtl=double"
    assert (
        main(
            [
                "migrate",
                *lake_args,
                *changes.split(),
                "--add",
                "guest_checks.tipTtl=double",
            ]
        )
        == 0
    )
    changes = (
        "--retype detail_lines.aggQty=double --fill-from guest_checks.tblName=TblName"
    )
    assert main(["migrate", *lake_args, *changes.split()]) == 0
    assert main(["migrate", *lake_args, "--retype", "guest_checks.chkTtl=int"]) == 1

    run_daily_load(lake, batch_date=NEXT_DAY)
    assert lake.schema_version == 3
    assert (
        main(
            [
                "sql",
                "SELECT sum(tipTtl) * 9 FROM temp_guest_checks",
                "--data",
                lake.root,
            ]
        )
        == 0
    )
    assert (
        main(
            ["preview", "guest_checks", "--lake", lake.root, "--name", f"{lake.name}_3"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("13.5", "tipTtl", "2+1"))

    report_names = (
        *(
            "sales_rollup",
            "typed_guest_checks",
            "guest_checks_upsert",
            "silver_catalog_setup",
        ),
        *(
            "employee_sales",
            "silver_column_profile",
            "clock_pair_audit",
            "silver_to_serving",
        ),
    )
    rollup_rows, typed_rows, upserted_rows, *other_results = run_concurrently(
        spark, lambda name: JOBS[name](spark, lake.root).collect(), report_names
    )
    assert {(row.n_checks, row.n_guests, row.discounts) for row in rollup_rows} == {
        (2, 4, -3.5)
    }
    assert (
        {row.tipTtl for row in typed_rows}
        == {row.tipTtl for row in upserted_rows}
        == {None, 1.5}
    )
    assert all(other_results)


def test_old_schema_stays_active_until_migration_is_recorded(spark, lake):
    load_first_day(lake)
    with failing(
        SchemaHistory, "record", lambda _, version: version.number > 1
    ), pytest.raises(OSError):
        migrate_silver(lake, ERP_UPGRADE)
    reopened_lake = Lake(spark, lake.root, lake.name)
    assert reopened_lake.tables == SILVER_TABLES
    assert_same_rows(reopened_lake.silver.read("guest_checks").select("gstCnt"), [(4,)])
    migrate_silver(reopened_lake, ERP_UPGRADE)
    assert_same_rows(
        reopened_lake.silver.read("guest_checks").select("gstCnt"), [("4",)]
    )


def test_migration_preserves_batches_loaded_through_another_catalog(spark, lake):
    load_first_day(lake)
    write_raw_file(lake.raw, "2/erp.json", document(check(2, gstCnt=5)))
    run_daily_load(Lake(spark, lake.root, f"{lake.name}_other"), batch_date=NEXT_DAY)
    migrate_silver(lake, ERP_UPGRADE)
    assert_same_rows(
        lake.silver.read("guest_checks").select("gstCnt"), [("4",), ("5",)]
    )


@pytest.mark.parametrize("layout", ["by-batch", "by-delivery", "plain"])
def test_rejected_batch_is_retried_once_after_each_migration(spark, layout, capsys):
    lake = Lake.scratch(spark, partition=LAYOUTS[layout])
    delivery_name = f"{batch_key(DAY)}-1"
    write_raw_file(lake.raw, "1/erp.json", document(UPGRADED_CHECK))
    with pytest.raises(StageFailed, match="gstCnt"):
        run_daily_load(lake, batch_date=DAY)

    migrate_silver(lake, {"guest_checks": ERP_UPGRADE["guest_checks"]})
    failure_counts = [
        len(run_daily_load(lake, batch_date=NEXT_DAY).failures) for _ in range(2)
    ]
    assert failure_counts == [1, 0]
    assert main(["status", "--lake", lake.root, "--layout", layout]) == 1
    assert (
        f"{delivery_name}  rejected for detail_lines.aggQty\n"
        in capsys.readouterr().out
    )

    migrate_silver(lake, ERP_UPGRADE)
    run = run_daily_load(lake, batch_date=NEXT_DAY)
    assert (run.loaded, run.published, run.left_open) == (
        [delivery_name],
        [delivery_name],
        [],
    )
    assert_same_rows(
        read_serving(lake.serving, "detail_lines").select("aggQty"), [("0.5",)]
    )


def test_added_column_source_path_matches_table_nesting_level():
    change = TableChange(added={"extra": DOUBLE})
    for tables in (SILVER_TABLES, KEYED_TABLES):
        assert [change.apply(table).columns[-1].source for table in tables] == [
            "guestChecks.extra",
            "guestChecks.taxes.extra",
            "guestChecks.detailLines.extra",
            "guestChecks.detailLines.menuItem.extra",
        ]
    with pytest.raises(ValueError, match="TblName"):
        TableChange(added={"TblName": DOUBLE}).apply(GUEST_CHECKS)
