"""Data lake layout: the directories, databases and tables of all layers under one root."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from checklake.schemas import SILVER_TABLES, Table
from checklake.sources.bronze import Bronze, BronzeTable
from checklake.sources.catalog import CatalogTables, create_database
from checklake.sources.jdbc import DatabaseTables
from checklake.sources.ledger import FileLedger, StageProgress
from checklake.sources.raw_folders import RawFolders
from checklake.sources.schema_history import SchemaHistory
from checklake.sources.scratch import new_scratch_folder

BY_BATCH = "batch_key"
BY_DELIVERY = "delivery_key"
BY_TRIGGER = "trigger_id"
QUARANTINE = "quarantine"


class Lake:
    """Storage locations of each layer. Construction writes nothing; `declare` sets up the catalog.

    `partition` selects how the Silver and serving tables are partitioned:

    * `BY_BATCH`: one partition per batch. A load overwrites its partition, so it is idempotent.
    * `BY_DELIVERY`: likewise, but each delivery is stored, loaded and published independently, so
      a second delivery neither rewrites the first nor is blocked by a type violation in it.
    * `None`: unpartitioned tables with only the declared columns. A load appends its rows, and a
      publish appends the full Silver history.
    * `BY_TRIGGER`: one partition per streaming micro-batch.

    Serving tables are also catalog tables, unless `serving_url` points to a JDBC database. Pass
    `bronze` to load Silver from snapshots stored elsewhere. After a migration, the lake's stored
    schemas override `tables`. For `trust_folder_times`, see `RawFolders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "erp",
        partition: str | None = BY_BATCH,
        tables: Sequence[Table] = SILVER_TABLES,
        serving_url: str | None = None,
        serving_options: dict[str, str] | None = None,
        bronze: Bronze | BronzeTable | None = None,
        trust_folder_times: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.tables = tuple(tables)
        self.schema_version = 1
        self.raw = f"{self.root}/raw"
        self.bronze = bronze or Bronze(spark, f"{self.root}/bronze")
        self.silver = CatalogTables(
            spark, f"{name}_silver", f"{self.root}/silver", partition
        )
        self.serving: CatalogTables | DatabaseTables = (
            DatabaseTables(spark, serving_url, serving_options or {}, partition)
            if serving_url
            else CatalogTables(
                spark, f"{name}_serving", f"{self.root}/serving", partition
            )
        )
        self.ledger = FileLedger(spark, f"{self.root}/control/files")
        self.progress = StageProgress(spark, f"{self.root}/control/progress")
        summaries_path = f"{self.root}/control/folders"
        self.raw_folders = RawFolders(
            spark, self.raw, summaries_path, trust_folder_times
        )
        self.history = SchemaHistory(spark, self.root)
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> Lake:
        """Create an empty, uniquely named lake in the cluster's scratch directory."""
        root = new_scratch_folder(spark, "lake")
        return cls(spark, root, name=root.rsplit("/", 1)[1], **options)

    @property
    def bronze_database(self) -> str:
        return f"{self.name}_bronze"

    def refresh(self) -> None:
        """Load the latest stored schemas, in case another session has migrated the lake."""
        latest_version = max(self.history.numbers(), default=1)
        if latest_version > self.schema_version:
            self.schema_version, self.tables, names = self.history.read(latest_version)
            folders = {
                table: f"{self.silver.location}/{name}" for table, name in names.items()
            }
            self.silver = replace(self.silver, folders=folders)

    def declare_bronze(self) -> None:
        create_database(self.spark, self.bronze_database, f"{self.root}/bronze")

    def declare_silver(self, folders: dict[str, str] | None = None) -> None:
        """Register the Silver database and tables, using `folders` as table locations if given.

        A table whose catalog schema predates a migration is re-registered with the current one.
        """
        self.refresh()
        if folders:
            self.silver = replace(self.silver, folders=folders)
        self.silver.create_database()
        for table in self.tables:
            if self.schema_version > 1 and self.silver.exists(table.name):
                catalog_fields = self.silver.schema(table.name).fields
                if any(column not in catalog_fields for column in table.schema):
                    self.silver.forget(table.name)
            self.silver.create(table.name, table.schema)

    def declare_serving(self) -> None:
        """Create missing serving tables and add any columns introduced by migrations."""
        self.refresh()
        self.serving.create_database()
        for table in self.tables:
            self.serving.create_as_text(table.name, table.schema)
            if self.schema_version > 1:
                self.serving.add_columns(table.name, table.schema)

    def declare(self, silver_folders: dict[str, str] | None = None) -> None:
        """Register missing Bronze and Silver catalog objects. Safe to call in every session."""
        self.declare_bronze()
        self.declare_silver(silver_folders)
