"""Tests for loading each delivery independently. The truncated files are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from checklake.cli import main
from checklake.lake import BY_DELIVERY, Lake
from checklake.plans.daily import StageFailed, run_daily_load
from checklake.plans.deliveries import daily_load_incremental, same_day_second_delivery
from tests.compare import assert_same_rows
from tests.samples import (
    DAY,
    check,
    document,
    write_raw_file,
    file_mtimes,
    write_export,
)


def make_delivery_rows(*files: tuple[str, object]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "folder": "store",
            "file_name": "erp.json",
            "arrived_at": datetime.fromisoformat(f"2025-04-{arrival_time}"),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for file_id, (arrival_time, body) in enumerate(files)
    ]


def test_same_day_deliveries_are_isolated(spark):
    lake = Lake.scratch(spark, partition=BY_DELIVERY)
    write_raw_file(lake.raw, "one.json", document(check(1)))
    run_daily_load(lake, batch_date=DAY)
    initial_mtimes = file_mtimes(lake.root)
    write_raw_file(lake.raw, "two.json", document(check(2, gstCnt=2.5)))
    with pytest.raises(StageFailed, match="gstCnt"):
        run_daily_load(lake, batch_date=DAY)
    write_raw_file(lake.raw, "three.json", document(check(3)))
    run_daily_load(lake, batch_date=DAY)

    final_mtimes = file_mtimes(lake.root)
    assert {
        (p, t) for p, t in initial_mtimes.items() if p.suffix == ".parquet"
    } < final_mtimes.items()
    assert_same_rows(
        lake.serving.read("guest_checks").select("guestCheckId"), [("1",), ("3",)]
    )
    run_daily_load(lake, batch_date=DAY)
    assert file_mtimes(lake.root) == final_mtimes

    cli_args = [
        "--lake",
        lake.root,
        "--name",
        lake.name,
        "--layout",
        "by-delivery",
        "--date",
    ]
    assert (
        main(["publish", *cli_args, str(DAY)])
        == main(["preview-bronze", *cli_args, str(DAY)])
        == 0
    )
    assert main(["preview-bronze", *cli_args, "1999-01-01"]) == 1
    assert lake.serving.partitions("taxes") == ["20250303-1", "20250303-3"]


def test_second_deliveries_are_reported_separately(spark, tmp_path):
    late_document = document(
        check(2**53 + 1, TblName="x", promo="a"), check(12.0, tblName="7"), locref=1
    )
    export_dir = write_export(
        tmp_path,
        raw_files=make_delivery_rows(
            ("14 10:00", document(check(1, chkNum=0.5, promo=[1])))
        ),
        raw_second_files=make_delivery_rows(
            ("14 09:00", [late_document, {}]), ("14 11:00", ""), ("15 00:00", "{")
        ),
    )
    assert_same_rows(
        same_day_second_delivery(spark, export_dir),
        [
            ("20250414", 1, "stopped", 1, 0, 0, 0, 0, None),
            ("20250414", 2, "done", 2, 2, 2, 2, 1, 2**53 + 1),
            ("20250415", 2, "done", 0, 0, 0, 0, 0, None),
        ],
    )


def test_incremental_load_reads_files_that_arrived_before_cutoff(spark, tmp_path):
    doc = document(check(1), None)
    files = [
        ("14 08:59:59", doc),
        ("14 09:00", doc),
        ("15 08:00", None),
        ("15 08:00", "[]"),
    ]
    assert_same_rows(
        daily_load_incremental(
            spark, write_export(tmp_path, raw_files=make_delivery_rows(*files))
        ),
        [("20250414", "done", 1, 0, 1, 2, 1), ("20250415", "done", 3, 2, 1, 2, 1)],
    )


def test_empty_input_returns_no_runs(spark, empty_dir):
    assert daily_load_incremental(spark, empty_dir).isEmpty()
    assert same_day_second_delivery(spark, empty_dir).isEmpty()
