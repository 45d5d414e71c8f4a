"""Tests for Bronze-to-Silver loading: full batches, backfills, corrections and quarantine."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from checklake.functions.batch_keys import batch_key
from checklake.lake import BY_BATCH, QUARANTINE, Lake
from checklake.plans.keyed import KEYED_TABLES
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import BatchRejected, backfill, load_batch, load_batches
from checklake.plans.quarantine import validate_row_counts, load_with_quarantine
from checklake.quality.inventory import count_rows, count_rows_per_batch
from checklake.schemas import TAXES
from checklake.sources.catalog import get_database_session
from tests.compare import assert_same_rows
from tests.samples import (
    DAY,
    check,
    document,
    write_raw_file,
    file_mtimes,
    item,
    line,
    tax,
)

BATCH_KEY = batch_key(DAY)


def land_documents(lake, *documents, days_later=0, file_name="erp.json") -> str:
    day = DAY + timedelta(days_later)
    write_raw_file(f"{lake.raw}/{day}", file_name, list(documents))
    return land_raw_files(lake, f"{lake.raw}/{day}", day, replace=True).batch_key


def sizes(lake) -> list[int]:
    return list(
        count_rows({t.name: lake.silver.read(t.name) for t in lake.tables}).values()
    )


def test_tables_match_declared_schema_and_reload_appends(plain_lake):
    lines = [line(), line(), line(menuItem=item(discount=5)), line(menuItem=None)]
    land_documents(
        plain_lake,
        document(check(subTtl=12, tip=1, detailLines=lines), check(taxes=None)),
    )
    result = load_batch(plain_lake, BATCH_KEY)

    assert result.n_rows == {
        "guest_checks": 2,
        "taxes": 1,
        "detail_lines": 5,
        "menu_items": 5,
    }
    for table in plain_lake.tables:
        assert plain_lake.silver.read(table.name).schema == table.schema
    assert_same_rows(
        plain_lake.silver.read("guest_checks").select("subTtl"), [(12.0,), (None,)]
    )
    items_df = plain_lake.silver.read("menu_items").select("miNum", "discount")
    assert_same_rows(items_df, [*[(7, None)] * 4, (None, None)])

    load_batch(plain_lake, BATCH_KEY)
    assert sizes(plain_lake) == [4, 2, 10, 10]


def test_loads_batch_without_taxes_or_menu_items(plain_lake):
    land_documents(plain_lake, document(check(taxes=[], detailLines=[{"lineNum": 1}])))
    load_batch(plain_lake, BATCH_KEY)
    assert sizes(plain_lake) == [1, 0, 1, 1]


def test_string_in_array_field_does_not_drop_other_rows(plain_lake):
    land_documents(
        plain_lake, document(check(taxes=[tax(taxRate=7)]), check(taxes="none"))
    )
    load_batch(plain_lake, BATCH_KEY)
    assert plain_lake.silver.read("taxes").collect() == [(11, 11.0, 1.0, 7, 1)]


@pytest.mark.parametrize(
    ("fault", "bad_check"),
    [
        ("guest_checks.dscTtl", check(dscTtl=-2.5)),
        ("taxes.taxNum", check(taxes=[tax(taxNum=3_000_000_000)])),
        ("menu_items.miNum", check(detailLines=[line(menuItem=item(miNum="n/a"))])),
    ],
)
def test_single_type_mismatch_rejects_batch_for_all_tables(
    plain_lake, fault, bad_check
):
    land_documents(plain_lake, document(check(), bad_check))
    with pytest.raises(BatchRejected, match=fault):
        load_batch(plain_lake, BATCH_KEY)
    assert sizes(plain_lake) == [0, 0, 0, 0]


def test_backfill_handles_schema_drift_gaps_and_rejected_batches(plain_lake):
    for days_later, guest_count in {0: 1, 1: 2.0, 3: 2.5, 4: "4", 9: 5}.items():
        land_documents(
            plain_lake, document(check(gstCnt=guest_count)), days_later=days_later
        )
    results = backfill(plain_lake, DAY, DAY + timedelta(5))

    assert [result.faults for result in results] == [
        [],
        [],
        ["guest_checks.gstCnt"],
        [],
    ]
    assert_same_rows(
        plain_lake.silver.read("guest_checks").select("gstCnt"), [(1,), (2,), (4,)]
    )
    assert backfill(plain_lake, DAY + timedelta(5), DAY + timedelta(8)) == []


@pytest.mark.parametrize("with_other_day", [False, True])
def test_correction_overwrites_batch_partition_in_all_tables(lake, with_other_day):
    keys = [
        land_documents(lake, document(check(1), check(2)), days_later=n)
        for n in range(3)
    ]
    backfill(lake)
    mtimes_before = file_mtimes(f"{lake.silver.folder('taxes')}/batch_key={keys[2]}")

    land_documents(lake, document(check(1, taxes=[])))
    for _ in range(2):
        load_batches(lake, keys[:2] if with_other_day else keys[:1])

    corrected_counts = [
        (keys[0], name, 1) for name in ("guest_checks", "detail_lines", "menu_items")
    ]
    unchanged_counts = [
        (key, table.name, 2) for key in keys[1:] for table in lake.tables
    ]
    assert_same_rows(count_rows_per_batch(lake), corrected_counts + unchanged_counts)
    assert (
        file_mtimes(f"{lake.silver.folder('taxes')}/batch_key={keys[2]}")
        == mtimes_before
    )


def test_new_catalog_discovers_existing_partitions(spark, lake):
    land_documents(lake, document(check()))
    load_batch(lake, BATCH_KEY)
    mtimes_before = file_mtimes(lake.silver.location)

    reopened_lake = Lake(spark, lake.root, name=f"{lake.name}_again")
    reopened_lake.declare()
    reopened_lake.declare()
    silver_session = get_database_session(spark, reopened_lake.silver.database)
    assert silver_session.sql("SELECT batch_key, taxNum FROM taxes").collect() == [
        (BATCH_KEY, 11)
    ]
    assert spark.catalog.currentDatabase() == "default"
    assert file_mtimes(lake.silver.location) == mtimes_before


def test_declare_rejects_database_owned_by_another_lake(spark, lake, tmp_path):
    lake.declare()
    with pytest.raises(ValueError, match="belongs to"):
        Lake(spark, str(tmp_path), name=lake.name).declare()


@pytest.mark.parametrize(("written", "opened"), [(BY_BATCH, None), (None, BY_BATCH)])
def test_declare_rejects_mismatched_partition_layout(spark, written, opened):
    lake = Lake.scratch(spark, partition=written)
    land_documents(lake, document(check()))
    load_batch(lake, BATCH_KEY)
    Lake(spark, lake.root, f"{lake.name}_same", written).declare()
    with pytest.raises(ValueError, match="another layout"):
        Lake(spark, lake.root, f"{lake.name}_other", opened).declare()


def test_lake_path_can_contain_spaces(spark, lake, tmp_path):
    lake_with_spaces = Lake(
        spark, str(tmp_path / "it's my lake"), name=f"{lake.name}_spaced"
    )
    land_documents(lake_with_spaces, document(check()))
    backfill(lake_with_spaces)
    backfill(lake_with_spaces)
    assert sizes(lake_with_spaces) == [1, 1, 1, 1]


def test_keyed_tables_include_parent_keys(spark):
    lake = Lake.scratch(spark, tables=KEYED_TABLES)
    land_documents(lake, document(check(41, chkNum=2**31)))
    load_batch(lake, BATCH_KEY)
    for table in lake.tables:
        keys_df = lake.silver.read(table.name).select(
            "locRef", "ingestion_date", "guestCheckId"
        )
        assert keys_df.collect() == [("A", DAY, 41)]
    assert lake.silver.read("menu_items").first().guestCheckLineItemId == 2**40


def test_quarantine_preserves_invalid_values_and_loads_related_rows(lake):
    bad_line = line(aggQty=0.5, wsNum="n/a")
    land_documents(
        lake, document(check(1, dscTtl=-2.5), check(2, detailLines=[None, bad_line]))
    )
    documents = lake.bronze.documents()
    for _ in range(2):
        load_with_quarantine(lake, documents, BATCH_KEY)
    validate_row_counts(lake, documents, BATCH_KEY)

    assert sizes(lake) == [1, 2, 2, 3]
    line_row, check_row = lake.silver.read(QUARANTINE).orderBy("table_name").collect()
    assert (check_row.check_pos, check_row.child_pos, check_row.bad_columns) == (
        1,
        0,
        ["dscTtl"],
    )
    assert (line_row.check_pos, line_row.child_pos) == (2, 2)
    assert line_row.bad_columns == ["wsNum", "aggQty"]
    assert (
        json.loads(line_row.original_values).items()
        >= {"aggQty": 0.5, "wsNum": "n/a"}.items()
    )

    lake.silver.replace("taxes", documents.flatten(TAXES).limit(0), BATCH_KEY)
    with pytest.raises(RuntimeError, match="'taxes': 2"):
        validate_row_counts(lake, documents, BATCH_KEY)
