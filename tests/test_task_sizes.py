"""Tests that the work per Spark task does not grow with the number of input files."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from checklake.lake import BY_DELIVERY, BY_TRIGGER, Lake
from checklake.operators import json_documents, lookup
from checklake.plans import landing
from checklake.plans.daily import run_daily_load
from checklake.plans.landing import land_raw_files
from checklake.schemas import DATED_TABLES, TAXES
from checklake.sources import raw_documents
from checklake.sources.bronze import Bronze
from checklake.sources.documents import get_source_paths
from checklake.sources.raw import read_raw_files
from checklake.streaming import ingest
from tests.samples import (
    DAY,
    make_bronze_df,
    check,
    document,
    write_raw_file,
    make_bronze_rows,
)

TODAYS_FOLDER = f"arrival_date={DAY}"


def plan_node_paths(df: DataFrame) -> list[tuple[str, ...]]:
    """Return the path of node names from the root to each node of the optimized plan."""

    def walk(node, ancestors: tuple[str, ...]) -> Iterator[tuple[str, ...]]:
        yield (path := (*ancestors, node.nodeName()))
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index), path)

    return list(walk(df._jdf.queryExecution().optimizedPlan(), ()))


def joins_per_task(df: DataFrame) -> set[str]:
    """Classify joins as "many" if coalesced afterwards (memory is allocated per partition), else "one"."""
    join_paths = (path for path in plan_node_paths(df) if path[-1] == "Join")
    return {"many" if "Repartition" in path else "one" for path in join_paths}


def spy_on(monkeypatch, target, name: str, measure) -> list:
    """Patch `target.name` and return a list that records `measure(df)` for each DataFrame argument."""
    measurements, original = [], getattr(target, name)

    def spy(*args):
        measurements.extend(measure(arg) for arg in args if isinstance(arg, DataFrame))
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return measurements


def write_raw_files(folder: str, n_files: int, prefix: str = "store") -> None:
    for index in range(n_files):
        write_raw_file(
            folder, f"{TODAYS_FOLDER}/{prefix}{index}.json", document(check(index))
        )


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def streamed(spark) -> Lake:
    return Lake.scratch(spark, partition=BY_TRIGGER, tables=DATED_TABLES)


def test_trigger_packs_partitions_by_size_and_joins_once_per_task(
    streamed, cores, monkeypatch
):
    joins = spy_on(monkeypatch, Bronze, "add_trigger", joins_per_task)
    partition_counts = spy_on(
        monkeypatch, ingest, "persisted", lambda df: df.rdd.getNumPartitions()
    )
    write_raw_files(streamed.raw, 64 * cores)
    ingest.watch_raw(streamed).awaitTermination()

    assert joins == [{"one"}]
    # The stream has one scan for small files and one for large ones.
    assert max(partition_counts) <= 2 * (cores + 1)
    ids = [row.doc_id for row in streamed.bronze.read("20250303").collect()]
    assert sorted(ids) == list(range(64 * cores))


def test_scan_packs_partitions_by_size_and_joins_once_per_task(
    spark, lake, cores, monkeypatch
):
    joins = spy_on(monkeypatch, raw_documents, "materialize", joins_per_task)
    original_conf = spark.conf.getAll
    write_raw_files(lake.raw, 64 * cores)

    assert read_raw_files(spark, lake.raw).rdd.getNumPartitions() <= cores + 1
    ids = [
        row.doc_id for row in raw_documents.scan_documents(spark, lake.raw).collect()
    ]
    assert sorted(ids) == list(range(64 * cores))
    assert joins == [{"one"}]
    assert spark.conf.getAll == original_conf


def test_pending_files_land_as_one_file_with_one_join_per_task(
    spark, cores, monkeypatch
):
    joins = spy_on(monkeypatch, Bronze, "add_landing", joins_per_task)
    lake = Lake.scratch(spark, partition=BY_DELIVERY, trust_folder_times=True)
    write_raw_files(lake.raw, 4 * cores)

    assert land_raw_files(lake, batch_date=DAY).n_documents == 4 * cores
    assert joins == [{"one"}]
    assert len(lake.bronze.read("20250303").inputFiles()) == 1


@pytest.mark.parametrize("max_picked", [0, 10])
def test_late_files_in_old_folder_are_joined_once_per_task(
    lake, monkeypatch, max_picked
):
    monkeypatch.setattr(landing, "MAX_PICKED_FILES", max_picked)
    write_raw_files(lake.raw, 3)
    land_raw_files(lake, batch_date=DAY)
    joins = spy_on(monkeypatch, Bronze, "add_landing", joins_per_task)
    write_raw_files(lake.raw, 5, "late")

    assert land_raw_files(lake, batch_date=DAY + timedelta(days=1)).n_documents == 5
    assert joins == [{"one"}]


def test_batch_of_small_and_large_files_is_joined_once_per_task(
    plain_lake, monkeypatch
):
    monkeypatch.setattr(json_documents, "MAX_WHOLE_BYTES", 20_000)
    joins = spy_on(monkeypatch, Bronze, "add_landing", joins_per_task)
    write_raw_files(plain_lake.raw, 5)
    write_raw_file(
        plain_lake.raw, "chain.json", document(check(7), check(8), note="x" * 20_000)
    )
    run_daily_load(plain_lake, plain_lake.raw, DAY)

    assert joins == [{"one"}]
    ids = [row.guestCheckId for row in plain_lake.silver.read("guest_checks").collect()]
    assert sorted(ids) == [0, 1, 2, 3, 4, 7, 8]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_rerun_lands_files_once_with_broadcast_or_shuffle_join(
    lake, monkeypatch, max_broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_FILES", max_broadcast)
    joins = spy_on(monkeypatch, Bronze, "add_landing", joins_per_task)
    write_raw_files(lake.raw, 5)
    for _ in range(2):
        run_daily_load(lake, lake.raw, DAY)

    assert joins == [{"one"}]
    assert lake.serving.read("guest_checks").count() == 5


def test_trigger_prunes_columns_for_each_table(spark, tmp_path, monkeypatch):
    bronze = Bronze(spark, f"{tmp_path}/100% + more")
    lake = Lake.scratch(spark, partition=BY_TRIGGER, tables=DATED_TABLES, bronze=bronze)
    scans = []
    original_load = ingest.load_with_quarantine

    def spy_load(lake, documents, partition):
        taxes_df = documents.flatten(TAXES)
        scans.append((plan_node_paths(taxes_df)[-1][-1], len(taxes_df.inputFiles())))
        assert (
            "detailLines"
            not in documents.only(*get_source_paths(TAXES)).schema.simpleString()
        )
        original_load(lake, documents, partition)

    monkeypatch.setattr(ingest, "load_with_quarantine", spy_load)
    for index in range(2):
        documents = make_bronze_df(
            spark, make_bronze_rows(document(check(index)), first_id=index)
        )
        bronze.add_trigger(documents.coalesce(1), index)
        ingest.watch_bronze(lake).awaitTermination()

    assert scans == [("LogicalRelation", 1)] * 2
    assert sorted(
        row.guestCheckId for row in lake.silver.read("guest_checks").collect()
    ) == [0, 1]


def test_trigger_with_zero_row_files_loads_nothing(spark, streamed):
    documents = make_bronze_df(spark, make_bronze_rows(document(check(1))))
    streamed.bronze.replace("20250303", documents.limit(0))
    ingest.watch_bronze(streamed).awaitTermination()
    assert streamed.silver.read("guest_checks").count() == 0
