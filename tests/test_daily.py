"""End-to-end tests for the daily job: failures, recovery, reruns and the CLI."""

from __future__ import annotations

from datetime import timedelta

import pytest

from checklake.cli import main
from checklake.plans.daily import StageFailed, run_daily_load
from checklake.quality.inventory import compare_layers, count_rows
from checklake.reports.sales import daily_store_sales
from tests.compare import assert_same_rows
from tests.outages import lines_unreachable
from tests.samples import DAY, check, document, write_raw_file, file_mtimes

NEXT_DAY = DAY + timedelta(1)


def count_checks(lake) -> tuple[int, int]:
    layers = {"silver": lake.silver, "serving": lake.serving}
    counts = count_rows(
        {name: layer.read("guest_checks") for name, layer in layers.items()}
    )
    return counts["silver"], counts["serving"]


def test_plain_lake_loads_each_delivery_once_and_appends_full_history_to_serving(
    plain_lake,
):
    write_raw_file(plain_lake.raw, "one.json", document(check(1)))
    run_daily_load(plain_lake, batch_date=DAY)
    run_daily_load(plain_lake, batch_date=DAY)
    assert count_checks(plain_lake) == (1, 1)

    write_raw_file(plain_lake.raw, "two.json", document(check(2)))
    run_daily_load(plain_lake, batch_date=DAY)
    assert count_checks(plain_lake) == (2, 3)


def test_type_mismatch_fails_run_after_bronze(lake):
    write_raw_file(lake.raw, "one.json", document(check(1)))
    run_daily_load(lake, batch_date=DAY)
    write_raw_file(lake.raw, "two.json", document(check(2, gstCnt=2.5)))
    with pytest.raises(StageFailed, match="guest_checks.gstCnt") as exc_info:
        run_daily_load(lake, batch_date=NEXT_DAY)

    assert exc_info.value.stage == "silver"
    assert len(lake.bronze.batch_keys()) == 2
    assert count_checks(lake) == (1, 1)


@pytest.mark.parametrize("stage", ["silver", "serving"])
def test_rerun_recovers_from_partial_write_without_raw_files(lake, stage):
    raw_file = write_raw_file(lake.raw, "one.json", document(check(1), check(2)))
    with lines_unreachable(stage), pytest.raises(StageFailed) as exc_info:
        run_daily_load(lake, batch_date=DAY)
    assert exc_info.value.stage == stage
    assert getattr(lake, stage).read("guest_checks").count() == 2

    raw_file.unlink()
    run_daily_load(lake, batch_date=DAY)
    assert_same_rows(
        compare_layers(lake), [(table.name, 2, 2, 1) for table in lake.tables]
    )

    mtimes_before_rerun = file_mtimes(lake.root)
    run_daily_load(lake, batch_date=DAY)
    assert file_mtimes(lake.root) == mtimes_before_rerun


def test_reports_handle_schema_drift_between_batches(spark, lake):
    write_raw_file(
        lake.raw,
        "one.json",
        document(check(1, chkTtl=10, gstCnt=2), check(2, chkTtl=1)),
    )
    run_daily_load(lake, batch_date=DAY)
    write_raw_file(
        lake.raw, "two.json", document(check(2, chkTtl=2.5, gstCnt="3", taxes=[]))
    )
    run_daily_load(lake, batch_date=NEXT_DAY)

    (row,) = daily_store_sales(spark, lake.root).collect()
    assert (row.n_checks, row.n_guests, row.net_sales, row.tax_collected) == (
        2,
        5,
        12.5,
        1,
    )


def test_cli_loads_previews_and_reports_failures(spark, lake, capsys, tmp_path):
    lake_args = ["--lake", lake.root, "--name", lake.name]
    write_raw_file(lake.raw, "one.json", document(check(4711)))
    write_raw_file(lake.raw, "blank.json", " ")
    assert main(["daily-load", *lake_args, "--date", str(DAY)]) == 0
    assert (
        main(
            ["preview", "guest_checks", "--lake", lake.root, "--name", f"{lake.name}_2"]
        )
        == 0
    )
    assert main(["preview", "tips", *lake_args]) == 1
    assert main(["unreadable", *lake_args]) == 0
    assert (
        main(["sql", "SELECT max(taxNum) * 101 FROM temp_taxes", "--data", lake.root])
        == 0
    )
    assert main(["jobs"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("4711", "True", "blank.json", "1111", "hourly_demand")
    )

    output_path = str(tmp_path / "report")
    assert (
        main(["run", "sales_rollup", "--data", lake.root, "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 4

    write_raw_file(lake.raw, "two.json", document(check(chkNum=0.5)))
    assert main(["check-raw", lake.raw]) == 0
    assert "misfit" in capsys.readouterr().out
    assert main(["land", *lake_args, "--date", str(NEXT_DAY)]) == 0
    assert main(["load", *lake_args, "--date", str(NEXT_DAY)]) == 1
    assert main(["backfill", *lake_args]) == 1
    assert main(["publish", *lake_args, "--date", str(DAY)]) == 0
    assert count_checks(lake) == (1, 1)
