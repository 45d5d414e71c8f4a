"""External Parquet tables registered in a Spark catalog database."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from checklake.functions.fields import identifier, literal
from checklake.schemas import STRING, map_scalar_types
from checklake.session import get_cached_session, clone_session
from checklake.sources import files

# Partition column of the staging folders (`staged_part=<value>`) that are later moved into a table.
STAGED_PART_COLUMN = "staged_part"
# Only the V2 Parquet source computes counts from footers, and it is not used for reads by name.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it is missing. Raise if it already exists at a different location."""
    location = files.qualify_path(spark, location)
    if not spark.catalog.databaseExists(identifier(name)):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {literal(location)}"
        )
        return
    existing_location = unquote(spark.catalog.getDatabase(identifier(name)).locationUri)
    if files.qualify_path(spark, existing_location) != unquote(location):
        raise ValueError(
            f"Database {name} belongs to {existing_location}, not to {location}"
        )


def get_database_session(spark: SparkSession, database: str) -> SparkSession:
    """Return a cloned session with `database` as its current database. `spark` is unchanged."""
    session = clone_session(spark, {})
    session.catalog.setCurrentDatabase(database)
    return session


@dataclass(frozen=True)
class CatalogTables:
    """The tables of one layer, each stored in its own folder under `location`.

    If `partition` is set, every table gets an extra string partition column of that name. Rows can
    then be overwritten by partition, which makes loads idempotent. `folders` overrides the path of
    tables stored elsewhere, e.g. after a migration.
    """

    spark: SparkSession
    database: str
    location: str
    partition: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)

    def full_name(self, table: str) -> str:
        return f"{identifier(self.database)}.{identifier(table)}"

    def folder(self, table: str) -> str:
        return self.folders.get(table, f"{self.location}/{table}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def create_database(self) -> None:
        create_database(self.spark, self.database, self.location)

    def create(self, table: str, schema: StructType) -> None:
        """Register an external table if it is missing. Existing tables and files are unchanged."""
        if self.exists(table):
            return
        if self.folder(table).startswith(f"{self.location}/"):
            self._refuse_other_layout(table)
        folder = files.qualify_path(self.spark, self.folder(table))
        files.ensure_folders_exist(self.spark, folder)
        columns_ddl = _columns_ddl(
            column for column in schema if column.name != self.partition
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition} STRING)" if self.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({columns_ddl}) "
            f"USING PARQUET {partition_clause} LOCATION {literal(folder)}"
        )
        if self.partition and files.list_partition_values(
            self.spark, folder, self.partition
        ):
            self.spark.catalog.recoverPartitions(self.full_name(table))

    def create_as_text(self, table: str, schema: StructType) -> None:
        self.create(table, _to_string_schema(schema))

    def schema(self, table: str) -> StructType:
        return self.spark.table(self.full_name(table)).schema

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add the columns of `schema` that the table lacks, as strings. Existing rows are kept."""
        existing_columns = self.schema(table).names
        if new_columns_ddl := _columns_ddl(
            c for c in _to_string_schema(schema) if c.name not in existing_columns
        ):
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({new_columns_ddl})"
            )

    def forget(self, table: str) -> None:
        """Drop a table from the catalog. The table is external, so its files are kept."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")

    def read(self, table: str) -> DataFrame:
        """Read a table by name, refreshing its metadata to include writes from other sessions."""
        if not self.exists(table):
            raise LookupError(f"There is no table {table!r} in {self.database}")
        if self.partition:
            self._learn_partitions(table)
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def read_files(self, table: str, schema: StructType) -> DataFrame:
        """Read the columns in `schema` directly from the table's path, bypassing the catalog."""
        folder = self.folder(table)
        paths = [folder] if files.exists(self.spark, folder) else []
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)

    def count_by(self, table: str, column: str) -> DataFrame:
        """Return the row count (`n_rows`) per value of `column`, using a separate session.

        For the partition column, counts come from the Parquet footers and no rows are scanned.
        """
        reader = get_cached_session(
            self.spark, AGGREGATE_PUSHDOWN_SETTINGS
        ).read.schema(self.read(table).schema)
        folder = self.folder(table)
        paths = [files.escaped(folder)] if files.exists(self.spark, folder) else []
        return reader.parquet(*paths).groupBy(column).agg(F.expr("count(*) AS n_rows"))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, resolving columns by name. `df` must have exactly the table's columns."""
        self.in_table_order(table, df).write.insertInto(self.full_name(table))

    def replace(self, table: str, df: DataFrame, partition_value: str) -> None:
        """Overwrite one partition with `df`. An empty `df` clears the partition."""
        aligned_df = self.in_table_order(
            table, df.withColumn(self.partition, F.lit(partition_value))
        )
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.full_name(table)} "
            f"PARTITION ({self.partition} = {literal(partition_value)}) SELECT * FROM {{rows}}",
            rows=aligned_df.drop(self.partition),
        )

    def take_in(
        self, table: str, staging_path: str, parts: Collection[str], archive_path: str
    ) -> None:
        """Move the given `STAGED_PART_COLUMN` folders into a table. Safe to retry after a failure.

        In an unpartitioned table, each file name is prefixed with its part. In a partitioned table,
        each part becomes a partition, whose previous contents are moved under `archive_path`.
        """
        folder, moves = self.folder(table), {}
        if self.partition is None:
            for path in files.glob_paths(
                self.spark,
                f"{files.escaped(staging_path)}/{STAGED_PART_COLUMN}=*/*.parquet",
            ):
                part, name = path.rpartition(f"/{STAGED_PART_COLUMN}=")[2].split("/")
                if part in parts:
                    moves[path] = f"{folder}/{part}-{name}"
            files.move_paths(self.spark, moves)
        else:
            existing_partitions = self.partitions(table)
            for part in set(
                files.list_partition_values(
                    self.spark, staging_path, STAGED_PART_COLUMN
                )
            ).intersection(parts):
                name = f"{self.partition}={part}"
                if part in existing_partitions:
                    moves[f"{folder}/{name}"] = f"{archive_path}/{name}"
                moves[f"{staging_path}/{STAGED_PART_COLUMN}={part}"] = (
                    f"{folder}/{name}"
                )
            files.move_paths(self.spark, moves)
            partition_specs = " ".join(
                f"PARTITION ({self.partition} = {literal(part)})" for part in parts
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS {partition_specs}"
            )
        # A session completing another session's commit may not have every unpartitioned table.
        if self.exists(table):
            self.spark.catalog.refreshTable(self.full_name(table))

    def partitions(self, table: str) -> list[str]:
        """List the partition values that exist in storage."""
        return files.list_partition_values(
            self.spark, self.folder(table), self.partition
        )

    def in_table_order(self, table: str, df: DataFrame) -> DataFrame:
        """Reorder the columns of `df` to match the table. Raise if the column names differ."""
        columns = self.schema(table).names
        if sorted(columns) != sorted(df.columns):
            mismatched_columns = sorted(set(columns) ^ set(df.columns))
            raise ValueError(
                f"{self.database}.{table} and its new rows differ in {mismatched_columns}"
            )
        return df.selectExpr(*map(identifier, columns))

    def _learn_partitions(self, table: str) -> None:
        """Recover partitions added through another catalog, as Spark reads only registered ones."""
        if stored_values := self.partitions(table):
            registered_partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.full_name(table)}"
            ).collect()
            if {f"{self.partition}={value}" for value in stored_values} - {
                row[0] for row in registered_partitions
            }:
                self.spark.catalog.recoverPartitions(self.full_name(table))

    def _refuse_other_layout(self, table: str) -> None:
        """Raise if the table's existing files use a different partition layout.

        The catalog may have no record of the layout, and mixing layouts makes a table unreadable.
        """
        folder = self.folder(table)
        if self.partition and files.glob_exists(
            self.spark, f"{folder}/{self.partition}=*"
        ):
            return
        conflicting_patterns = ["*=*", "*.parquet"] if self.partition else ["*=*"]
        if any(
            files.glob_exists(self.spark, f"{folder}/{pattern}")
            for pattern in conflicting_patterns
        ):
            raise ValueError(
                f"{folder} was written in another layout than the one asked for"
            )


def _columns_ddl(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"{identifier(c.name)} {c.dataType.simpleString()}" for c in columns
    )


def _to_string_schema(schema: StructType) -> StructType:
    return map_scalar_types(schema, lambda _: STRING)
