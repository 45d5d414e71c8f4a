"""Test publishing serving tables to the catalog and over JDBC, and previewing each layer."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from contextlib import closing

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from checklake.functions.text import cast_columns_to_string
from checklake.lake import BY_BATCH, Lake
from checklake.plans import expected
from checklake.plans.previews import bronze_day_preview, layer_preview, preview_serving
from checklake.plans.publishing import (
    PublishFailed,
    publish_idempotently,
    publish_tables,
    read_serving,
)
from checklake.plans.replay import serving_preview
from checklake.schemas import SILVER_TABLES
from checklake.session import create_report_df
from checklake.sources.jdbc import DatabaseTables, embedded_database_url
from tests.compare import assert_same_rows, run_sql, to_tuples


@pytest.fixture(params=["catalog", "database"])
def open_serving(request, spark, tmp_path):
    def make_serving(partition=None):
        use_database = request.param == "database"
        url = (
            embedded_database_url(spark, str(tmp_path / "db")) if use_database else None
        )
        return Lake.scratch(spark, partition=partition, serving_url=url).serving

    return make_serving


def rows(spark, *values):
    return create_report_df(spark, values, "type int, flag boolean")


def test_publish_creates_table_with_string_columns_then_appends(spark, open_serving):
    serving = open_serving()
    publish_tables(serving, {"taxes": rows(spark, (1, True), (None, None))})
    publish_tables(serving, {"taxes": rows(spark, (1, True)).select("flag", "type")})

    published_df = read_serving(serving, "taxes")
    assert published_df.dtypes == [("type", "string"), ("flag", "string")]
    assert_same_rows(published_df, [("1", "True"), ("1", "True"), (None, None)])
    with pytest.raises(LookupError, match="tips"):
        preview_serving(serving, "tips")


def test_republishing_batch_overwrites_its_partition(spark, open_serving):
    serving = open_serving(BY_BATCH)
    for batch_key, value in (("20250301", 1), ("20250302", 2), ("20250301", 3)):
        publish_tables(serving, {"taxes": rows(spark, (value, False))}, batch_key)
    assert_same_rows(read_serving(serving, "taxes"), [("2", "False"), ("3", "False")])


def test_schema_mismatch_aborts_publish_and_leaves_table_unchanged(spark, open_serving):
    serving = open_serving()
    df = rows(spark, (1, True))
    publish_tables(serving, {"taxes": df.select("type")})
    with pytest.raises(PublishFailed) as exc_info:
        publish_tables(serving, {"guest_checks": df, "taxes": df, "menu_items": df})

    assert (exc_info.value.table, exc_info.value.published) == (
        "taxes",
        ["guest_checks"],
    )
    assert_same_rows(read_serving(serving, "taxes"), [("1",)])
    assert not serving.exists("menu_items")


def test_duplicate_rows_from_task_retry_are_not_published(spark, tmp_path, monkeypatch):
    database = DatabaseTables(spark, embedded_database_url(spark, str(tmp_path / "db")))
    original_write = DatabaseTables._write
    attempts = []

    def duplicate_first_write(self, df, table, mode):
        if mode == "overwrite":
            attempts.append(table)
            df = df.union(df) if len(attempts) == 1 else df
        original_write(self, df, table, mode)

    monkeypatch.setattr(DatabaseTables, "_write", duplicate_first_write)
    publish_tables(database, {"taxes": rows(spark, (1, True))})
    assert_same_rows(database.read("taxes"), [("1", "True")])
    assert len(attempts) == 2 and not database.exists(attempts[0])


def test_parallel_jdbc_read_returns_all_rows_across_partitions(spark, tmp_path):
    url = embedded_database_url(spark, str(tmp_path / "db"))
    database = DatabaseTables(spark, url, {"numPartitions": "8"})
    amounts = [None, math.nan, -math.inf, 5e-05, *(n / 100 for n in range(200))]
    taxes = create_report_df(
        spark, [(1, amount) for amount in amounts], "type int, taxCollTtl double"
    )
    publish_tables(database, {"taxes": taxes})

    predicates = [f"\"taxCollTtl\" LIKE '%{digit}'" for digit in range(10)]
    catch_all = f'"taxCollTtl" IS NULL OR NOT ({" OR ".join(predicates)})'
    for df in (
        database.read("taxes"),
        database.read("taxes", [*predicates, catch_all]),
    ):
        assert_same_rows(df, [("1", None if a is None else repr(a)) for a in amounts])
        partition_counts = df.groupBy(F.spark_partition_id()).count().collect()
        assert max(row["count"] for row in partition_counts) < len(amounts) / 5


def test_range_queries_use_index_and_scan_only_matching_rows(spark, tmp_path):
    url = embedded_database_url(spark, str(tmp_path / "db"))
    database = DatabaseTables(spark, url, {"numPartitions": "6"})
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 5)) AS id", "'x' AS label"
    )
    publish_tables(database, {"checks": df})
    assert_same_rows(database.read("checks"), cast_columns_to_string(df).collect())

    scan_counts = []
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        statement = connection.createStatement()
        statement.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
        for predicate in database.ranges("checks"):
            source = database.through_index("checks")
            query = f'SELECT SUM(LENGTH("label")) FROM {source} WHERE {predicate}'
            with closing(statement.executeQuery(query)) as result:
                result.next()
            stats = statement.executeQuery(
                "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
            )
            stats.next()
            assert "Table Scan" not in (plan := stats.getString(1))
            scan_counts += map(int, re.findall(r"Number of rows visited=(\d+)", plan))
    assert len(scan_counts) > 4 and sum(scan_counts) <= 3000 + len(scan_counts)


def test_unindexed_table_is_read_in_single_scan(spark, tmp_path):
    url = embedded_database_url(spark, str(tmp_path / "db"))
    cast_columns_to_string(rows(spark, (1, True))).write.jdbc(url, "taxes")
    database = DatabaseTables(spark, url)
    publish_tables(database, {"taxes": rows(spark, (2, None))})
    assert database.ranges("taxes") == []
    assert_same_rows(database.read("taxes"), [("1", "True"), ("2", None)])


def test_partitioned_jdbc_table_is_read_with_one_task_per_batch(spark, tmp_path):
    url = embedded_database_url(spark, str(tmp_path / "db"))
    database = DatabaseTables(spark, url, partition="batch_key")
    for key in ("20250303", "it's odd"):
        publish_tables(database, {"taxes": rows(spark, (1, True))}, key)
    stored = (
        database.read("taxes").select("batch_key", F.spark_partition_id()).collect()
    )
    assert len({key for key, _ in stored}) == len({task for _, task in stored}) == 2


def test_exists_is_false_for_missing_table_and_propagates_other_errors(spark, tmp_path):
    database = DatabaseTables(spark, embedded_database_url(spark, str(tmp_path / "db")))
    assert not database.exists("taxes") and not database.exists("elsewhere.taxes")
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        database.exists("select")


def test_idempotent_publish_appends_once_per_publish_id(spark, tmp_path):
    database = DatabaseTables(spark, embedded_database_url(spark, str(tmp_path / "db")))
    for publish_id in ("monday", "monday", "tuesday"):
        publish_idempotently(
            database, {"taxes": rows(spark, (1, True), (1, True))}, publish_id
        )
    assert_same_rows(database.read("taxes"), [("1", "True")] * 4)


def test_bronze_day_preview_returns_first_documents_of_day(spark, data_dir):
    documents = pq.read_table(f"{data_dir}/bronze_docs.parquet").to_pylist()
    daily_counts = Counter(sorted(doc["ingestion_date"] for doc in documents))
    busiest_day = max(daily_counts, key=daily_counts.get, default=None)
    day_docs = sorted(
        (doc["doc_id"], doc["ingestion_date"], doc["guestChecks"] is None)
        for doc in documents
        if doc["ingestion_date"] == busiest_day
    )
    preview = bronze_day_preview(spark, data_dir).collect()
    assert (
        sorted((r.doc_id, r.ingestion_date, r.guestChecks is None) for r in preview)
        == day_docs[:20]
    )
    assert all(len(cell or "") <= 20 for row in preview for cell in row[3:])
    with pytest.raises(LookupError, match="19990101"):
        bronze_day_preview(spark, data_dir, "19990101")


def test_connection_failure_is_not_treated_as_missing_table(spark, tmp_path):
    missing_db_url = embedded_database_url(spark, str(tmp_path / "db")).removesuffix(
        ";create=true"
    )
    with pytest.raises(Py4JJavaError, match="not found"):
        DatabaseTables(spark, missing_db_url).read("taxes")


def test_serving_preview_returns_up_to_ten_published_rows(spark, data_dir):
    preview = Counter(to_tuples(serving_preview(spark, data_dir).toArrow()))
    published = Counter(to_tuples(run_sql(expected.MENU_ITEMS_AS_TEXT, data_dir)))
    assert preview <= published and preview.total() == min(10, published.total())


def test_layer_preview_returns_complete_rows_and_truncates_only_bronze(spark, data_dir):
    previews = defaultdict(lambda: defaultdict(dict))
    for cell in layer_preview(spark, data_dir).collect():
        previews[cell.table_name][cell.row_no][cell.column_name] = cell.cell

    for table in SILVER_TABLES:
        stored = Counter(
            to_tuples(run_sql(expected.table_as_text_sql(table.name), data_dir))
        )
        preview = previews[f"silver_{table.name}"]
        assert sorted(preview) == list(range(1, min(20, stored.total()) + 1))
        preview_rows = (
            tuple(row[name] for name in table.column_names) for row in preview.values()
        )
        assert Counter(preview_rows) <= stored

    documents = pq.read_table(f"{data_dir}/bronze_docs.parquet").to_pylist()
    last_day = max((doc["ingestion_date"] for doc in documents), default=None)
    latest_docs = {
        str(d["doc_id"]): d for d in documents if d["ingestion_date"] == last_day
    }
    assert sorted(previews["bronze_docs"]) == list(
        range(1, min(20, len(latest_docs)) + 1)
    )
    for row in previews["bronze_docs"].values():
        original = latest_docs.pop(row["doc_id"])
        assert row.keys() == original.keys() and row["locRef"] == original["locRef"]
        if any(original["guestChecks"] or []):
            assert len(row["guestChecks"]) == 20 and row["guestChecks"].endswith("...")
