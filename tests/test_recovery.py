"""Tests for runs that fail at each step and for recovery by later runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

import pytest

from checklake.cli import main
from checklake.functions.batch_keys import batch_key
from checklake.lake import BY_BATCH, BY_DELIVERY, QUARANTINE, Lake
from checklake.plans import loading
from checklake.plans.backlog import list_pending_deliveries
from checklake.plans.daily import StageFailed, run_daily_load
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import BatchRejected, backfill, load_batch
from checklake.plans.quarantine import validate_row_counts, load_with_quarantine
from checklake.quality.inventory import count_rows
from checklake.sources.bronze import Bronze
from checklake.sources.documents import Documents
from checklake.sources.ledger import FileLedger, StageProgress
from checklake.sources.staging import StagingArea
from tests.compare import assert_same_rows
from tests.outages import failing, lines_unreachable
from tests.samples import (
    DAY,
    make_bronze_df,
    check,
    document,
    write_raw_file,
    file_mtimes,
    make_bronze_rows,
)

DAYS = [DAY + timedelta(n) for n in range(4)]
BATCH_KEYS = list(map(batch_key, DAYS))
FAILURE_POINTS = {
    "before the receipt": lambda: failing(FileLedger, "record"),
    "after the receipt": lambda: failing(Bronze, "reveal"),
    "while staging": lambda: failing(
        StagingArea, "write", lambda _, table, *args: table == "taxes"
    ),
    "between Silver tables": lambda: lines_unreachable("silver"),
    "before Silver's mark": lambda: failing(
        StageProgress, "mark", lambda *args: "silver" in args
    ),
    "between serving tables": lambda: lines_unreachable("serving"),
    "before serving's mark": lambda: failing(
        StageProgress, "mark", lambda *args: "serving" in args
    ),
}


def write_daily_file(lake: Lake, day: int, **fields) -> None:
    write_raw_file(lake.raw, f"{day}/erp.json", document(check(day, **fields)))


def sizes(lake: Lake, layer) -> set[int]:
    return set(
        count_rows(
            {table.name: layer.read(table.name) for table in lake.tables}
        ).values()
    )


@contextmanager
def counted_jobs(spark) -> Iterator[list[int]]:
    job_group, job_ids = uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield job_ids
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


@pytest.mark.parametrize("outage", FAILURE_POINTS)
def test_unpartitioned_tables_load_exactly_once_after_any_failure(plain_lake, outage):
    write_daily_file(plain_lake, 0)
    with FAILURE_POINTS[outage](), pytest.raises(StageFailed, match="unreachable"):
        run_daily_load(plain_lake, batch_date=DAYS[0])

    lake = Lake(
        plain_lake.spark, plain_lake.root, f"{plain_lake.name}_again", partition=None
    )
    assert run_daily_load(lake, batch_date=DAYS[1]).left_open == []
    assert sizes(lake, lake.silver) == sizes(lake, lake.serving) == {1}
    (key,) = lake.bronze.batch_keys()
    assert (
        key == BATCH_KEYS[outage == "before the receipt"]
        and lake.bronze.read(key).count() == 1
    )
    tax_files = file_mtimes(lake.silver.folder("taxes"))
    assert [path.name[:9] for path in tax_files if path.suffix == ".parquet"] == [
        f"{key}-"
    ]


@pytest.mark.parametrize("layout", [BY_BATCH, BY_DELIVERY])
def test_run_completes_pending_batches_despite_rejected_batch(spark, layout, capsys):
    lake = Lake.scratch(spark, partition=layout)
    for day, outage in enumerate(
        ["while staging", "while staging", "between serving tables"]
    ):
        write_daily_file(lake, day, gstCnt=2 if day else 2.5)
        with FAILURE_POINTS[outage](), pytest.raises(StageFailed) as exc_info:
            run_daily_load(lake, batch_date=DAYS[day])
    pending = [
        (BATCH_KEYS[0], 1, "rejected"),
        *((key, 1, "unpublished") for key in BATCH_KEYS[1:3]),
    ]
    assert (exc_info.value.stage, exc_info.value.run.left_open) == ("serving", pending)

    write_daily_file(lake, 3)
    run = run_daily_load(lake, batch_date=DAYS[3])
    assert (run.loaded, run.published) == (
        [f"{BATCH_KEYS[3]}-1"],
        [f"{key}-1" for key in BATCH_KEYS[1:]],
    )
    assert run.left_open == pending[:1] and sizes(lake, lake.serving) == {3}
    serving_df = lake.serving.read("guest_checks").selectExpr(
        "guestCheckId", f"left({layout}, 8)"
    )
    assert_same_rows(serving_df, [(str(day), BATCH_KEYS[day]) for day in (1, 2, 3)])

    layout_name = layout.removesuffix("_key")
    assert main(["status", "--lake", lake.root, "--layout", f"by-{layout_name}"]) == 1
    assert f"{BATCH_KEYS[0]}-1  rejected" in capsys.readouterr().out


@pytest.mark.parametrize("outage", ["while staging", "between Silver tables"])
def test_retrying_interrupted_quarantine_load_is_idempotent(spark, plain_lake, outage):
    rows = make_bronze_rows(document(check(1), check(2, chkNum=2**40)))
    documents = Documents.of(make_bronze_df(spark, rows))
    with FAILURE_POINTS[outage](), pytest.raises(OSError, match="unreachable"):
        load_with_quarantine(plain_lake, documents, load_id=BATCH_KEYS[0])

    lake = Lake(spark, plain_lake.root, f"{plain_lake.name}_again", partition=None)
    loading.recover_interrupted_writes(lake)
    for _ in range(2):
        load_with_quarantine(lake, documents, load_id=BATCH_KEYS[0])
    validate_row_counts(lake, documents)
    assert_same_rows(lake.silver.read("guest_checks").select("guestCheckId"), [(1,)])
    assert_same_rows(lake.silver.read(QUARANTINE).select("check_pos"), [(2,)])


def test_backfilled_batches_are_published_without_reloading(plain_lake, monkeypatch):
    monkeypatch.setattr(loading, "BATCHES_PER_COMMIT", 2)
    for day in range(3):
        write_daily_file(plain_lake, day)
        land_raw_files(plain_lake, batch_date=DAYS[day])
    assert [load.n_rows["taxes"] for load in backfill(plain_lake)] == [1, 1, 1]
    assert run_daily_load(plain_lake, batch_date=DAYS[3]).loaded == []
    assert (
        sizes(plain_lake, plain_lake.silver)
        == sizes(plain_lake, plain_lake.serving)
        == {3}
    )


def test_load_scans_once_per_table_and_rejected_batch_leaves_no_files(
    spark, plain_lake
):
    for day, guest_count in enumerate([2, 2.5]):
        write_daily_file(plain_lake, day, gstCnt=guest_count)
        land_raw_files(plain_lake, batch_date=DAYS[day])
    with counted_jobs(spark) as job_ids:
        load_batch(plain_lake, BATCH_KEYS[0])
    assert len(job_ids) == 4

    mtimes_before = file_mtimes(plain_lake.silver.location)
    with pytest.raises(BatchRejected):
        load_batch(plain_lake, BATCH_KEYS[1])
    assert file_mtimes(plain_lake.silver.location) == mtimes_before
    assert list_pending_deliveries(plain_lake, "rejected") == [
        (BATCH_KEYS[1], 1, "rejected")
    ]


def test_opening_bronze_runs_no_spark_job_for_any_write_method(spark, lake):
    write_daily_file(lake, 0, promo=[1])
    land_raw_files(lake, batch_date=DAYS[0])
    daily_dfs = [
        make_bronze_df(spark, make_bronze_rows(document(check()), day=day))
        for day in DAYS
    ]
    lake.bronze.replace(BATCH_KEYS[1], daily_dfs[1])
    lake.bronze.replace_each(daily_dfs[2].drop("locRef"))
    lake.bronze.replace_each(daily_dfs[2])
    lake.bronze.add_trigger(daily_dfs[3], 0)
    with counted_jobs(spark) as job_ids:
        documents = lake.bronze.documents()
    assert job_ids == [] and len(documents.schemas) == 4
    for folder, schema in documents.schemas.items():
        assert schema == spark.read.parquet(folder, recursiveFileLookup=True).schema


def test_batch_loaded_by_another_catalog_is_fully_published(spark, lake):
    write_daily_file(lake, 0)
    run_daily_load(lake, batch_date=DAYS[0])
    other_lake = Lake(spark, lake.root, f"{lake.name}_other")
    write_daily_file(other_lake, 1)
    land_raw_files(other_lake, batch_date=DAYS[1])
    load_batch(other_lake, BATCH_KEYS[1])

    assert run_daily_load(lake, batch_date=DAYS[2]).published == [f"{BATCH_KEYS[1]}-1"]
    assert sizes(lake, lake.silver) == sizes(lake, lake.serving) == {2}


@pytest.mark.parametrize("second_delivery", [False, True])
def test_retrying_interrupted_unpartitioned_load_adds_no_duplicates(
    plain_lake, second_delivery
):
    write_daily_file(plain_lake, 0)
    land_raw_files(plain_lake, batch_date=DAYS[0])
    with FAILURE_POINTS["between Silver tables"](), pytest.raises(OSError):
        load_batch(plain_lake, BATCH_KEYS[0])
    if second_delivery:
        write_daily_file(plain_lake, 1)
        land_raw_files(plain_lake, batch_date=DAYS[0])

    load_batch(plain_lake, BATCH_KEYS[0])
    assert sizes(plain_lake, plain_lake.silver) == {1 + second_delivery}


@pytest.mark.parametrize("layout", [None, BY_BATCH])
def test_backfill_resumes_after_last_commit(spark, layout, monkeypatch):
    monkeypatch.setattr(loading, "BATCHES_PER_COMMIT", 2)
    lake = Lake.scratch(spark, partition=layout)
    for key, day in zip(BATCH_KEYS, DAYS, strict=True):
        lake.bronze.replace(
            key, make_bronze_df(spark, make_bronze_rows(document(check()), day=day))
        )
    with failing(
        StagingArea, "commit", lambda _, parts: BATCH_KEYS[2] in parts
    ), pytest.raises(OSError):
        backfill(lake)

    assert [load.batch_key for load in backfill(lake, resume=True)] == BATCH_KEYS[2:]
    assert backfill(lake, resume=True) == [] and sizes(lake, lake.silver) == {4}


def test_landing_failure_does_not_block_earlier_batches(lake):
    write_daily_file(lake, 0)
    land_raw_files(lake, batch_date=DAYS[0])
    write_daily_file(lake, 1)
    with FAILURE_POINTS["before the receipt"](), pytest.raises(StageFailed) as exc_info:
        run_daily_load(lake, batch_date=DAYS[1])
    assert (exc_info.value.stage, exc_info.value.run.published) == (
        "bronze",
        [f"{BATCH_KEYS[0]}-1"],
    )
    assert sizes(lake, lake.serving) == {1}
