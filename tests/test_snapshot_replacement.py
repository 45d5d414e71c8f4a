"""Tests for replacing a daily Bronze snapshot when the current or previous run fails partway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from checklake.functions.batch_keys import batch_key
from checklake.lake import Lake
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import recover_interrupted_writes
from checklake.plans.restatement import refresh_sales
from checklake.sources.bronze import Bronze
from checklake.sources.ledger import FileLedger
from checklake.sources.versioned import VersionedStore
from tests.outages import failing
from tests.samples import (
    DAY,
    make_bronze_df,
    document,
    write_raw_file,
    make_bronze_rows,
)

BATCH_KEY = batch_key(DAY)


def land_snapshot(
    lake: Lake, store_id: str, filename: str = "erp.json", replace: bool = False
) -> None:
    write_raw_file(lake.raw, filename, document(locRef=store_id))
    land_raw_files(lake, lake.raw, DAY, replace)


def bronze_store_ids(lake: Lake) -> list[str]:
    recover_interrupted_writes(lake)
    return sorted(
        row.locRef for row in lake.bronze.documents().only(["locRef"]).collect()
    )


@pytest.mark.parametrize("step", [(FileLedger, "record"), (Bronze, "reveal")])
def test_interrupted_landing_is_not_recovered_after_snapshot_replacement(lake, step):
    with failing(*step), pytest.raises(OSError):
        land_snapshot(lake, "wrong")
    land_snapshot(lake, "corrected", replace=True)
    assert bronze_store_ids(lake) == ["corrected"]


def test_replacement_without_ledger_entry_has_no_effect(lake):
    land_snapshot(lake, "wrong")
    with failing(FileLedger, "record"), pytest.raises(OSError):
        land_snapshot(lake, "corrected", replace=True)
    assert bronze_store_ids(lake) == ["wrong"]


def test_replacement_with_ledger_entry_is_applied_before_next_delivery(lake):
    land_snapshot(lake, "wrong")
    with failing(Bronze, "reveal"), pytest.raises(OSError):
        land_snapshot(lake, "corrected", replace=True)
    land_snapshot(lake, "later", "second.json")
    assert bronze_store_ids(lake) == ["corrected", "later"]


def test_replace_preserves_snapshot_on_failure_and_archives_it_on_success(spark, lake):
    lake.bronze.replace(
        BATCH_KEY, make_bronze_df(spark, make_bronze_rows(document(locRef="old")))
    )
    snapshot_df = lake.bronze.read(BATCH_KEY)
    failing_df = snapshot_df.withColumn(
        "locRef", F.raise_error("made up").cast("string")
    )
    with pytest.raises(Exception, match="made up"):
        lake.bronze.replace(BATCH_KEY, failing_df)
    assert bronze_store_ids(lake) == ["old"]

    lake.bronze.replace(BATCH_KEY, snapshot_df.withColumn("locRef", F.upper("locRef")))
    assert bronze_store_ids(lake) == ["OLD"]
    assert (
        spark.read.parquet(f"{lake.bronze.location}/_replaced/*").first().locRef
        == "old"
    )


def test_refresh_sales_raises_after_each_snapshot_replacement(spark, lake):
    land_snapshot(lake, "wrong")
    for store_id in ("better", "right"):
        sales = VersionedStore(spark, f"{lake.root}/sales_before_{store_id}")
        refresh_sales(sales, lake.bronze)
        land_snapshot(lake, store_id, replace=True)
        with pytest.raises(ValueError, match=BATCH_KEY):
            refresh_sales(sales, lake.bronze)
