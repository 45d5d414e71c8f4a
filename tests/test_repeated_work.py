"""Tests that inputs are not read or parsed redundantly. The edge-case JSON is synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession

from checklake.functions.text import cast_columns_to_string
from checklake.lake import Lake
from checklake.operators import json_documents
from checklake.plans import landing
from checklake.plans.daily import run_daily_load
from checklake.plans.landing import land_raw_files
from checklake.plans.replay import open_serving_database
from checklake.quality.inventory import compare_layers, describe_documents
from checklake.session import (
    ALLOW_DUPLICATE_KEYS_SETTINGS,
    persisted,
    run_concurrently,
    clone_session,
)
from checklake.sources.bronze import Bronze
from checklake.sources.ledger import FileLedger
from checklake.sources.raw import RawFileListing, list_raw_files
from tests.compare import assert_same_rows
from tests.samples import DAY, check, document, write_raw_file
from tests.test_task_sizes import plan_node_paths, spy_on

DUPLICATE_KEYS_JSON = (
    '{"locRef": "first", "locRef": "last", "guestChecks": [null, {"taxes": [null]}]}'
)


def sources(df: DataFrame) -> set[str]:
    """Return the relation node types in the DataFrame's optimized plan."""
    return {path[-1] for path in plan_node_paths(df) if path[-1].endswith("Relation")}


def active_session(spark: SparkSession):
    return spark._jsparkSession.getActiveSession().get()


@pytest.fixture
def strict(spark) -> Iterator[SparkSession]:
    """Yield an active session that rejects duplicate keys (Spark's default) and has cached data."""
    session = clone_session(
        spark, dict.fromkeys(ALLOW_DUPLICATE_KEYS_SETTINGS, "false")
    )
    spark._jsparkSession.setActiveSession(session._jsparkSession)
    with persisted(session.range(1)):
        yield session
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


@pytest.mark.parametrize("max_whole_bytes", [200, 10**6])
def test_files_are_parsed_once_regardless_of_caller_settings(
    strict, monkeypatch, max_whole_bytes
):
    monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", max_whole_bytes)
    spy_targets = [
        (landing, "discover_shape"),
        (Bronze, "add_landing"),
        (FileLedger, "record"),
    ]
    relation_types = [
        spy_on(monkeypatch, target, name, sources) for target, name in spy_targets
    ]
    lake = Lake.scratch(strict)
    days = [DAY, DAY + timedelta(days=1)]
    bodies = [
        json.dumps(document(check(1), check(1))),
        DUPLICATE_KEYS_JSON,
        DUPLICATE_KEYS_JSON[:-1],
        " ",
    ]
    for day in days:
        for index, body in enumerate(bodies):
            write_raw_file(lake.raw, f"{day}/{index}.json", body)
    lake.declare_bronze()
    n_cached = strict.sparkContext._jsc.getPersistentRDDs().size()
    results = run_concurrently(
        strict, lambda day: land_raw_files(lake, f"{lake.raw}/{day}", day), days
    )

    assert relation_types == [[{"InMemoryRelation"}] * 2] * 3
    assert strict.sparkContext._jsc.getPersistentRDDs().size() <= n_cached
    assert [(result.n_files, result.n_unreadable) for result in results] == [(4, 2)] * 2
    summary_df = describe_documents(lake.bronze.documents()).select(
        "locRef", "n_checks"
    )
    assert_same_rows(summary_df, [("A", 2), ("last", 2)] * 2)


def test_landing_keeps_caller_session_active(strict):
    lake = Lake.scratch(strict)
    write_raw_file(lake.raw, "store.json", DUPLICATE_KEYS_JSON)
    land_raw_files(lake, lake.raw, DAY)
    assert active_session(strict) == strict._jsparkSession


@pytest.mark.parametrize(
    "bodies",
    [
        ["", "{}", "{}", DUPLICATE_KEYS_JSON],
        [DUPLICATE_KEYS_JSON, "", " ", ""],
        ["", ""],
    ],
)
def test_empty_files_are_added_to_listing_without_rescan(lake, monkeypatch, bodies):
    monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", 10)
    for index, body in enumerate(bodies):
        os.utime(write_raw_file(lake.raw, f"{index}.json", body), (1e9, 1e9 + index))
    relation_types = spy_on(monkeypatch, RawFileListing, "of", sources)
    listing = list_raw_files(lake.spark, lake.raw)

    assert relation_types == [{"LogicalRelation"}, {"LocalRelation"}]
    assert (listing.n_files, listing.oldest) == (len(bodies), 10**15)
    assert listing[1:] == RawFileListing.of(listing.files, listing.by_ranges)[1:]


def test_compare_layers_counts_rows_from_parquet_footers(spark, lake):
    original_conf = spark.conf.getAll
    table_names = [table.name for table in lake.tables]
    lake.declare_silver()
    lake.declare_serving()
    assert_same_rows(compare_layers(lake), [(name, 0, 0, 0) for name in table_names])

    for index, checks in enumerate(
        [[{"guestCheckId": 1}] * 2 + [None], [], [{"taxes": [None]}]]
    ):
        write_raw_file(lake.raw, f"{index}.json", {"guestChecks": checks})
        run_daily_load(lake, lake.raw, DAY + timedelta(days=index))
    empty_df = cast_columns_to_string(lake.silver.read("guest_checks").limit(0))
    lake.serving.replace("guest_checks", empty_df, "20250303")
    comparison_df = compare_layers(lake)

    expected = {"guest_checks": (4, 1, 2), "taxes": (1, 1, 1)}
    assert_same_rows(
        comparison_df, [(name, *expected.get(name, (0, 0, 0))) for name in table_names]
    )
    plan = comparison_df._jdf.queryExecution().sparkPlan().toString()
    assert (
        plan.count("PushedAggregation: [COUNT(*)]") >= 2 * len(expected)
        and "FileScan" not in plan
    )
    assert spark.conf.getAll == original_conf


def test_compare_layers_supports_jdbc_serving_database(spark):
    lake = Lake.scratch(spark, serving_url=open_serving_database(spark).url)
    write_raw_file(lake.raw, "store.json", document(check(1), check(1)))
    run_daily_load(lake, lake.raw, DAY)
    assert_same_rows(
        compare_layers(lake), [(table.name, 2, 2, 1) for table in lake.tables]
    )
