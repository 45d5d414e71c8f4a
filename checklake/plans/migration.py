"""Schema migration for stored Silver tables, so historical and new batches share one schema.

Only tables with type changes are rewritten, each into a new folder next to the old one. Once all
rewrites finish, a single file in the lake's schema history commits the change for every session.
Serving tables store strings, so they only gain the new columns. Old files are never deleted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from checklake.lake import BY_BATCH, Lake
from checklake.plans.loading import backfill, recover_interrupted_writes
from checklake.plans.publishing import publish_backlog, publish_batch, read_serving
from checklake.quality.silver import profile_columns
from checklake.schemas import (
    BIGINT,
    DOUBLE,
    GUEST_CHECKS,
    INT,
    STRING,
    Table,
    TableColumn,
)
from checklake.session import run_concurrently, union_all
from checklake.sources.dataset import (
    DRIFTED,
    open_bronze,
    read_silver,
    get_stored_tables,
)
from checklake.sources.schema_history import SchemaVersion

# Batch key for historical rows that were loaded without one.
HISTORY = "history"
LOSSLESS_CASTS = {(INT, BIGINT), (INT, DOUBLE), (INT, STRING), (BIGINT, STRING)}


@dataclass(frozen=True)
class TableChange:
    """Schema changes for one table: type changes, added columns and renamed source fields."""

    retyped: Mapping[str, DataType] = field(default_factory=dict)
    added: Mapping[str, DataType] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    def apply(self, table: Table) -> Table:
        """Return the table with the changes applied. Reapplying them is a no-op.

        Raises `ValueError` if a change could lose data.
        """
        existing_types = {column.name: column.type for column in table.columns}
        new_types = {
            name: data_type
            for name, data_type in self.added.items()
            if existing_types.get(name) != data_type
        }
        duplicate_names = {
            name for name in new_types if name.lower() in map(str.lower, existing_types)
        }
        if invalid_names := duplicate_names | (
            {*self.retyped, *self.renamed} - set(existing_types)
        ):
            raise ValueError(
                f"{table.name} cannot take changes to {sorted(invalid_names)}"
            )

        def migrate_column(column: TableColumn) -> TableColumn:
            data_type = self.retyped.get(column.name, column.type)
            if (
                data_type != column.type
                and (column.type, data_type) not in LOSSLESS_CASTS
            ):
                name = f"{table.name}.{column.name}"
                raise ValueError(
                    f"{name} would lose values as {data_type.simpleString()}"
                )
            if column.name not in self.renamed:
                return replace(column, type=data_type)
            parent_path = column.source.rpartition(".")[0]
            return TableColumn(
                column.name, data_type, f"{parent_path}.{self.renamed[column.name]}"
            )

        # Use the longest path: a table's own fields are nested deeper than its parents' keys.
        parent_path = max(
            (c.source.rpartition(".")[0] for c in table.columns if c.source), key=len
        )
        added_columns = (
            TableColumn(name, data_type, f"{parent_path}.{name}")
            for name, data_type in new_types.items()
        )
        return replace(
            table, columns=(*map(migrate_column, table.columns), *added_columns)
        )


ERP_UPGRADE = {
    "guest_checks": TableChange(
        retyped={"chkNum": BIGINT, "dscTtl": DOUBLE, "gstCnt": STRING},
        added={"tipTtl": DOUBLE},
        renamed={"tblName": "TblName"},
    ),
    "taxes": TableChange(retyped={"taxRate": DOUBLE}),
    "detail_lines": TableChange(retyped={"dspQty": DOUBLE, "aggQty": DOUBLE}),
}


def migrate_silver(lake: Lake, changes: Mapping[str, TableChange]) -> Lake:
    """Permanently migrate the Silver tables, preserving their partitioning, and return the lake.

    Changes that are already applied are skipped, so a migration is safe to rerun or restart.
    Serving is updated on the next publish, or immediately by `lake.declare_serving()`. The next
    daily run retries the rejected batches.
    """
    recover_interrupted_writes(lake)
    if unknown_tables := set(changes) - {table.name for table in lake.tables}:
        raise ValueError(f"The lake has no tables {sorted(unknown_tables)}")
    tables = tuple(
        changes.get(table.name, TableChange()).apply(table) for table in lake.tables
    )
    if tables == lake.tables:
        return lake
    next_version = lake.schema_version + 1
    silver = lake.silver
    folders = {
        table.name: silver.folder(table.name).rpartition("/")[2] for table in tables
    }
    if not lake.history.numbers():
        lake.history.record(SchemaVersion(1, lake.tables, folders))

    def rewrite_table(table: Table) -> str:
        df = silver.read(table.name)
        existing_columns = (
            column for column in table.schema if column.name in df.columns
        )
        casts = {
            c.name: F.col(c.name).cast(c.dataType)
            for c in existing_columns
            if c not in df.schema
        }
        if not casts:
            return folders[table.name]
        folder = f"{table.name}_v{next_version}"
        writer = df.withColumns(casts).write
        writer.parquet(f"{silver.location}/{folder}", "overwrite", silver.partition)
        return folder

    migrated_folders = dict(
        zip(folders, run_concurrently(lake.spark, rewrite_table, tables), strict=True)
    )
    lake.history.record(SchemaVersion(next_version, tables, migrated_folders))
    lake.declare_silver()
    return lake


def silver_schema_migration(
    spark: SparkSession, data_dir: str, changes: Mapping[str, TableChange] = ERP_UPGRADE
) -> DataFrame:
    """Migrate a copy of the Silver history, append the drifted batches, and return the checks."""
    lake = migrate_silver(_clone_history_lake(spark, data_dir), changes)
    backfill(lake)
    return lake.silver.read(GUEST_CHECKS.name).drop(BY_BATCH)


def serving_schema_migration(
    spark: SparkSession, data_dir: str, changes: Mapping[str, TableChange] = ERP_UPGRADE
) -> DataFrame:
    """Migrate a published copy of the history, publish the drifted batches, and profile serving."""
    initial_lake = _clone_history_lake(spark, data_dir)
    publish_batch(initial_lake, HISTORY)
    backfill(migrate_silver(initial_lake, changes))

    lake = Lake(spark, initial_lake.root, initial_lake.name)
    lake.declare_serving()
    publish_backlog(lake)

    def profile_table(table: Table) -> DataFrame:
        df = read_serving(lake.serving, table.name)
        position = F.array_position(F.lit(df.columns), F.col("column_name"))
        return profile_columns(df).select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            position.cast("int").alias("position"),
            *("n_rows", "n_null", "n_distinct"),
        )

    return union_all(map(profile_table, lake.tables))


def _clone_history_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with `data_dir`'s Silver rows and its drifted snapshots as Bronze."""
    tables = get_stored_tables(spark, data_dir)
    drifted_bronze = open_bronze(spark, data_dir, DRIFTED)
    lake = Lake.scratch(spark, tables=tables, bronze=drifted_bronze)
    lake.declare_silver()

    def copy_table(table: Table) -> None:
        lake.silver.replace(table.name, read_silver(spark, data_dir, table), HISTORY)

    run_concurrently(spark, copy_table, tables)
    return lake
