"""Serving tables stored in an external relational database and accessed over JDBC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse
from uuid import NAMESPACE_URL, uuid4, uuid5

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.functions.fields import identifier
from checklake.schemas import BIGINT, DOUBLE, INT

STAGING_ATTEMPTS = 3
MAX_DEFAULT_RANGES = 32
SETTINGS_PREFIX = "spark.checklake.serving."
PUBLISH_LOG_TABLE = "checklake_publishes"
# Indexable, unlike a database's largest text type, and wide enough for any number as a string.
KEY_TYPE = "VARCHAR(255)"

# SQLSTATE codes for a missing table: standard and MySQL, PostgreSQL, Derby, H2, DB2, SQL Server.
_MISSING_TABLE_STATES = {"42S02", "42P01", "42X05", "42Y07", "42S04", "42704", "S0002"}
_ORACLE_MISSING_TABLE = ("42000", 942)


@dataclass(frozen=True)
class DatabaseTables:
    """JDBC-backed tables with the same interface as `CatalogTables`.

    Executors write to a staging table in parallel, and a single transaction then copies the rows
    into the target. Readers never see a partial publish, and task retries cannot duplicate rows.

    `options` are passed to Spark's JDBC source: `user`, `password`, `batchsize`, and
    `numPartitions`, which caps the number of concurrent read or write connections.
    """

    spark: SparkSession
    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    partition: str | None = None

    def exists(self, table: str) -> bool:
        """Return whether the table exists. Other errors, such as permission denied, propagate."""
        with self._connection() as connection:
            try:
                _has_row(
                    connection,
                    f"SELECT 1 FROM {_validate_table_name(table)} WHERE 1 = 0",
                )
            except Py4JJavaError as error:
                cause = error.java_exception
                sql_state = cause.getSQLState()
                error_code = cause.getErrorCode()
                if (
                    sql_state in _MISSING_TABLE_STATES
                    or (sql_state, error_code) == _ORACLE_MISSING_TABLE
                ):
                    return False
                raise
        return True

    def create_database(self) -> None:
        """No-op: the JDBC URL points to a database that an administrator has already created."""

    def create_as_text(self, table: str, schema: StructType) -> None:
        """Create the table with every column of `schema` typed as text, unless it already exists.

        One column is indexed for range-partitioned reads: the partition column if set, otherwise
        the first BIGINT, DOUBLE or INT column, in that order of preference.
        """
        if self.exists(table):
            return
        numeric_columns = (
            c.name
            for dtype in (BIGINT, DOUBLE, INT)
            for c in schema
            if c.dataType == dtype
        )
        key = self.partition or next(numeric_columns, None)
        sql_types = dict.fromkeys(schema.names, self._text_type()) | (
            {key: KEY_TYPE} if key else {}
        )
        columns_ddl = ", ".join(
            f"{self._quoted(name)} {sql_type}" for name, sql_type in sql_types.items()
        )
        with self._transaction() as connection:
            _execute(
                connection,
                f"CREATE TABLE {_validate_table_name(table)} ({columns_ddl})",
            )
            if key:
                index_ddl = f"{_index_name(table)} ON {table} ({self._quoted(key)})"
                _execute(connection, f"CREATE INDEX {index_ddl}")

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add any missing columns of `schema` to the table as text, preserving existing rows."""
        existing_columns = self._scan(_validate_table_name(table)).columns
        with self._transaction() as connection:
            for name in (name for name in schema.names if name not in existing_columns):
                statement = self._dialect().getAddColumnQuery(
                    table, name, self._text_type()
                )
                _execute(connection, statement)

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table with one partition per predicate, written in the database's SQL dialect.

        `predicates` must cover every row exactly once, and default to the table's `ranges`.
        """
        if not self.exists(table):
            raise LookupError(f"There is no table {table!r} in the serving database")
        if predicates is None and (ranges := self.ranges(table)):
            return self._scan(self.through_index(table), ranges)
        return self._scan(table, predicates or None)

    def count_by(self, table: str, column: str) -> DataFrame:
        """Return the row count, as `n_rows`, for each value of `column`."""
        return self.read(table).groupBy(column).agg(F.expr("count(*) AS n_rows"))

    def ranges(self, table: str) -> list[str]:
        """Return disjoint range predicates on the indexed column, with roughly equal row counts.

        Bounds come from index-only scans, so they follow the database's collation and no table
        rows are read. Rows with the same value fall in the same range. Returns an empty list if
        the table does not have the index.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        n_ranges = int(
            self.options.get("numPartitions", min(parallelism, MAX_DEFAULT_RANGES))
        )
        with self._connection() as connection:
            if not (
                indexed_column := _get_indexed_column(
                    connection, _validate_table_name(table)
                )
            ):
                return []
            key = self._quoted(indexed_column)
            source = self.through_index(table)
            bounds = []
            stride = (
                int(_fetch_scalar(connection, f"SELECT COUNT({key}) FROM {source}"))
                // n_ranges
            )
            offset_clause = f"OFFSET {stride} ROWS FETCH FIRST 1 ROWS ONLY"
            if self.url.startswith(("jdbc:mysql", "jdbc:sqlite")):
                offset_clause = f"LIMIT 1 OFFSET {stride}"
            while len(bounds) < n_ranges - 1:
                condition = f"{key} > ?" if bounds else f"{key} IS NOT NULL"
                query = f"SELECT {key} FROM {source} WHERE {condition} ORDER BY {key} {offset_clause}"
                if (bound := _fetch_scalar(connection, query, *bounds[-1:])) is None:
                    break
                bounds.append(bound)
        bound_pairs = pairwise([None, *bounds, None])
        return [
            f"{key} IS NULL",
            *(_range_predicate(key, *pair) for pair in bound_pairs),
        ]

    def through_index(self, table: str) -> str:
        """Return the table expression for a FROM clause, with an index hint on Derby.

        Without the hint, Derby would run a full table scan for every wide range.
        """
        if self.url.startswith("jdbc:derby"):
            return f"(SELECT * FROM {table} --DERBY-PROPERTIES index={_index_name(table)}\n) t"
        return table

    def append(self, table: str, df: DataFrame, publish_id: str | None = None) -> None:
        """Append `df` to the table atomically.

        A `publish_id` makes the append idempotent: it is logged in the same transaction, and
        later appends to the same table with that ID are skipped.
        """
        if publish_id is None or not self._was_published(table, publish_id):
            self._publish(table, df, publish_id=publish_id)

    def replace(self, table: str, df: DataFrame, partition_value: str) -> None:
        """Overwrite the partition identified by `partition_value` with `df`."""
        self._publish(
            table,
            df.withColumn(self.partition, F.lit(partition_value)),
            replaced=partition_value,
        )

    def _was_published(self, table: str, publish_id: str) -> bool:
        is_log_missing = not self.exists(PUBLISH_LOG_TABLE)
        with self._connection() as connection:
            if is_log_missing:
                columns_ddl = (
                    "publish_id VARCHAR(128) NOT NULL, table_name VARCHAR(128) NOT NULL"
                )
                primary_key = "PRIMARY KEY (publish_id, table_name)"
                _execute(
                    connection,
                    f"CREATE TABLE {PUBLISH_LOG_TABLE} ({columns_ddl}, {primary_key})",
                )
            query = f"SELECT 1 FROM {PUBLISH_LOG_TABLE} WHERE publish_id = ? AND table_name = ?"
            return _has_row(connection, query, publish_id, table)

    def _publish(
        self,
        table: str,
        df: DataFrame,
        replaced: str | None = None,
        publish_id: str | None = None,
    ) -> None:
        # A deterministic name lets a retried publish reuse the staging table left by a killed run.
        staging_id = (
            uuid5(NAMESPACE_URL, f"{publish_id}/{table}") if publish_id else uuid4()
        )
        staging_table = f"staging_{staging_id.hex[:16]}"
        try:
            self._stage(staging_table, df)
            with self._transaction() as connection:
                if replaced is not None:
                    predicate = f"{self._quoted(self.partition)} = ?"
                    _execute(
                        connection,
                        f"DELETE FROM {_validate_table_name(table)} WHERE {predicate}",
                        replaced,
                    )
                if publish_id is not None:
                    log_sql = f"INSERT INTO {PUBLISH_LOG_TABLE} VALUES (?, ?)"
                    _execute(connection, log_sql, publish_id, table)
                column_list = ", ".join(map(self._quoted, df.columns))
                select_list = ", ".join(
                    self._assignable(
                        connection, _validate_table_name(table), df.columns
                    )
                )
                insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}"
                _execute(connection, insert_sql)
        finally:
            with suppress(Py4JJavaError), self._connection() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")

    def _assignable(self, connection, table: str, columns: list[str]) -> Iterator[str]:
        """Yield a SELECT expression per staged column, casting a CLOB key to the required VARCHAR."""
        key = (
            _get_indexed_column(connection, table)
            if self._text_type() == "CLOB"
            else None
        )
        for name, quoted_name in zip(columns, map(self._quoted, columns), strict=True):
            yield (
                f"CAST({quoted_name} AS VARCHAR(32672))" if name == key else quoted_name
            )

    def _stage(self, staging_table: str, df: DataFrame) -> None:
        # Each task commits independently. If its executor is lost right after the commit, the task
        # is retried and writes duplicate rows, which the row count check detects.
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            self._write(df, staging_table, "overwrite")
            if self._count(staging_table) == expected_count:
                return
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows; nothing was published"
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.mode(mode)
        if self.partition:
            writer.option(
                "createTableColumnTypes", f"{identifier(self.partition)} VARCHAR(32)"
            )
        writer.jdbc(self.url, _validate_table_name(table), properties=self.options)

    def _count(self, table: str) -> int:
        return self._scan(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        # Without a fetch size, some databases return the entire result set at once.
        options = {"fetchsize": "10000"} | self.options
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _text_type(self) -> str:
        """Return the SQL type that Spark uses for string columns in this database."""
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        string_type = self.spark._jsparkSession.parseDataType('"string"')
        return jdbc_utils.getJdbcType(
            string_type, self._dialect()
        ).databaseTypeDefinition()

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


@contextmanager
def _prepare_statement(
    connection, statement: str, parameters: tuple[str, ...]
) -> Iterator:
    with closing(connection.prepareStatement(statement)) as prepared:
        for position, value in enumerate(parameters, start=1):
            prepared.setString(position, value)
        yield prepared


def _execute(connection, statement: str, *parameters: str) -> None:
    with _prepare_statement(connection, statement, parameters) as prepared:
        prepared.executeUpdate()


def _has_row(connection, query: str, *parameters: str) -> bool:
    with _prepare_statement(connection, query, parameters) as prepared:
        return prepared.executeQuery().next()


def _fetch_scalar(connection, query: str, *parameters: str) -> str | None:
    with _prepare_statement(connection, query, parameters) as prepared:
        result_set = prepared.executeQuery()
        return result_set.getString(1) if result_set.next() else None


def _index_name(table: str) -> str:
    return f"{table.rpartition('.')[2]}_ranges"


def _get_indexed_column(connection, table: str) -> str | None:
    """Return the first column of the `<table>_ranges` index, even if it was created externally."""
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    schema, _, table_name = stored_name.rpartition(".")
    with closing(
        metadata.getIndexInfo(None, schema or None, table_name, False, True)
    ) as index_info:
        while index_info.next():
            if (index_info.getString("INDEX_NAME") or "").lower() == _index_name(
                table
            ).lower():
                return index_info.getString("COLUMN_NAME")
    return None


def _range_predicate(
    column: str, lower_bound: str | None, upper_bound: str | None
) -> str:
    bounds = {">": lower_bound, "<=": upper_bound}
    conditions = [
        "{} {} '{}'".format(column, comparison, bound.replace("'", "''"))
        for comparison, bound in bounds.items()
        if bound is not None
    ]
    return " AND ".join(conditions) or f"{column} IS NOT NULL"


def _validate_table_name(table: str) -> str:
    if not all(part.isidentifier() for part in table.split(".")):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


def get_serving_settings(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC `url` and options from the session's `spark.checklake.serving.*` config."""
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }


def embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of a new embedded Derby database in a local folder, for experimentation.

    Derby ships with Spark and needs no server, but only the process that opened it can access it.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Executors cannot reach an embedded database; give a JDBC address"
        )
    path = urlparse(folder).path
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{path}.log")
    return f"jdbc:derby:{path};create=true"
