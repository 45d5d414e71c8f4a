"""Test the shared operators on small inputs and check their physical plans."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from checklake.jobs import JOBS
from checklake.operators.cooccurrence import count_cooccurrences
from checklake.operators.flatten import conform_to_schema, flatten
from checklake.operators.json_documents import disambiguate_names, with_parsed_documents
from checklake.operators.lookup import join_lookup_table
from checklake.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    with_range_slices,
    with_running_aggregates,
)
from checklake.schemas import GUEST_CHECKS, SILVER_TABLES, TAXES
from checklake.session import persisted, create_report_df, run_concurrently
from tests import by_hand
from tests.compare import assert_same_rows
from tests.samples import (
    make_bronze_df,
    check,
    document,
    item,
    make_bronze_rows,
    line,
    tax,
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optional_list(element):
    return st.none() | st.lists(st.none() | element, max_size=3)


CHECK_STRATEGY = st.builds(
    check,
    st.none() | st.integers(0, 3),
    taxes=optional_list(st.builds(tax)),
    detailLines=optional_list(st.builds(line, menuItem=st.none() | st.builds(item))),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(document, guestChecks=optional_list(CHECK_STRATEGY)),
        min_size=1,
        max_size=6,
    )
)
def test_flatten_yields_one_row_per_element_and_conforming_is_idempotent(
    spark, documents
):
    df = make_bronze_df(spark, make_bronze_rows(*documents))
    objects = by_hand.json_values_by_table(documents)
    for table in SILVER_TABLES:
        expected = [
            [by_hand.get_field(value, name) for name in table.column_names]
            for value in objects[table.name]
        ]
        assert_same_rows(conform_to_schema(flatten(df, table), table.schema), expected)


def test_type_mismatch_is_skipped_nulled_or_raised_by_mode(spark):
    df = make_bronze_df(
        spark, make_bronze_rows(document(check(1, chkNum=2**31), check(2, chkNum=5)))
    )

    def collect_check_numbers(mode):
        return (
            flatten(df, GUEST_CHECKS, mode).select("guestCheckId", "chkNum").collect()
        )

    assert collect_check_numbers("skip") == [(2, 5)]
    assert collect_check_numbers("null") == [(1, None), (2, 5)]
    with pytest.raises(SparkRuntimeException, match="guest_checks.chkNum"):
        collect_check_numbers("fail")


def test_conform_to_schema_is_case_sensitive(spark):
    df = create_report_df(
        spark, [(3.0, 9, "x")], "taxRate double, TaxNum int, extra string"
    )
    conformed_df = conform_to_schema(df, TAXES.schema)
    assert conformed_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in TAXES.schema
    ]
    assert conformed_df.collect() == [(None, None, None, 3, None)]


@pytest.mark.parametrize("table", SILVER_TABLES, ids=lambda table: table.name)
def test_flatten_plan_has_no_shuffle_or_python_operators(spark, typical_dir, table):
    plan = physical_plan(JOBS[f"flatten_{table.name}"](spark, typical_dir))
    assert not any(node in plan for node in ("Exchange", "Python", "ExistingRDD"))


def test_report_scan_prunes_unused_nested_fields(spark, typical_dir):
    report = JOBS["top_menu_items"](spark, typical_dir)
    scan = report._jdf.queryExecution().sparkPlan().collectLeaves().head()
    read_schema = scan.requiredSchema().catalogString()
    assert "menuItem:struct<miNum:bigint,modFlag:boolean>" in read_schema
    assert not any(
        name in read_schema for name in ("taxes", "tblName", "detailUTC", "wsNum")
    )


def test_versions_are_partially_aggregated_before_shuffle(spark, typical_dir):
    plan = physical_plan(JOBS["open_check_aging"](spark, typical_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.split("Exchange")[1]


def test_concurrent_jobs_reuse_cached_parse_results(spark):
    def uses_cache(body: str) -> bool:
        files_df = spark.range(1).selectExpr(f"'{body}' || id AS body")
        with persisted(with_parsed_documents(files_df)) as parsed_df:
            return "InMemoryTableScan" in physical_plan(parsed_df.select("documents"))

    assert run_concurrently(spark, uses_cache, ["{}", "[]"]) == [True, True]


@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_carry_across_slices(spark, by_range):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["cold", None]
    rows = [
        (rng.choice(keys), ts, rng.choice([None, *range(-5, 9)])) for ts in range(400)
    ]
    df = create_report_df(
        spark, rng.sample(rows, len(rows)), "k string, t int, v bigint"
    )
    if by_range:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            df = with_range_slices(df, ["k"], ["t"])
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert df.where("k = 'hot'").select(SLICE_COLUMN).distinct().count() > 1
    else:
        df = df.selectExpr("*", f"t div 7 AS {SLICE_COLUMN}")

    def window_values(key, in_window) -> list[int]:
        return [v for k, t, v in rows if k == key and in_window(t) and v is not None]

    expected = [
        (
            *(key, ts, value),
            sum(window_values(key, lambda t, ts=ts: t < ts)),
            max(window_values(key, lambda t, ts=ts: t < ts), default=None),
            min(window_values(key, lambda t, ts=ts: t > ts), default=None),
        )
        for key, ts, value in rows
    ]
    aggs = {
        "a": RunningAggregate("sum", "v"),
        "b": RunningAggregate("max", "v"),
        "c": RunningAggregate("min", "v", "after"),
    }
    assert_same_rows(with_running_aggregates(df, ["k"], ["t"], **aggs), expected)


@pytest.mark.parametrize("block_entries", [1, 1_000_000])
def test_cooccurrence_counts_are_exact_for_any_block_size(spark, block_entries):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(-3, 12), rng.randint(0, 6))) for _ in range(200)]
    baskets.append([*range(-3, 200), 2**40])
    df = create_report_df(
        spark, [(basket,) for basket in baskets], "items array<bigint>"
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    counts_df = count_cooccurrences(df.repartition(3), block_entries)
    assert_same_rows(counts_df, [(*pair, n) for pair, n in pair_counts.items()])


@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, max_broadcast_rows):
    stores = [["hub", "hub", None, "new"][n % 4] for n in range(200)]
    df = create_report_df(spark, enumerate(stores), "id int, store string")
    lookup_df = create_report_df(
        spark, [("hub", 1), (None, 2), ("shut", 3)], "store string, v int"
    )
    expected = [
        (n, store, {"hub": 1, None: 2}.get(store)) for n, store in enumerate(stores)
    ]
    assert_same_rows(
        join_lookup_table(df, lookup_df, ["store"], "id", max_broadcast_rows), expected
    )


def test_disambiguate_names_resolves_case_insensitive_collisions():
    names = ["TblName", "tblName", "tblname", "doc_id", ""]
    unique_names = disambiguate_names(names, preferred={"tblName"}, taken=["doc_id"])
    assert unique_names == ["TblName__", "tblName", "tblname_", "doc_id_", "_"]
