"""The Bronze layer: one partition of nested Parquet per batch, `batch_key=yyyyMMdd`."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from checklake.functions.batch_keys import (
    batch_date,
    batch_key,
    to_batch_key,
    delivery_key,
)
from checklake.session import get_observed_metrics
from checklake.sources import files
from checklake.sources.documents import Documents, write_manifest

# (batch key, landing number). The number is 0 for a snapshot that was not written by a landing.
Delivery = tuple[str, int]

# Marker file that flags a landing as a full replacement of its batch. Holds the landing number.
_REPLACES_MARKER = "_REPLACES"


@dataclass(frozen=True)
class Bronze:
    """Daily snapshot store. Each document's `ingestion_date` is the date of its batch."""

    spark: SparkSession
    location: str

    def folder(self, key: str) -> str:
        batch_date(key)
        return f"{self.location}/batch_key={key}"

    def batch_keys(self) -> list[str]:
        """Return the keys of the batches that have a snapshot, oldest first."""
        return files.list_partition_values(self.spark, self.location, "batch_key")

    def replace(self, key: str, documents_df: DataFrame) -> None:
        """Overwrite a batch's snapshot, setting `ingestion_date` to the batch date.

        The previous snapshot stays in place until the new one is fully written, so `documents_df`
        can be derived from it. It is then archived under `_replaced`.
        """
        snapshot_df = documents_df.withColumn("ingestion_date", F.lit(batch_date(key)))
        staging_path = f"{self.location}/_incoming/{key}-{uuid4().hex}"
        snapshot_df.write.parquet(staging_path)
        write_manifest(self.spark, staging_path, snapshot_df.schema)
        self._swap_in(key, staging_path)

    def add_landing(
        self, key: str, landing_no: int, documents_df: DataFrame, replaces: bool = False
    ) -> None:
        """Stage a delivery with its own schema, hidden from readers until `reveal` publishes it.

        With `replaces`, it supersedes the batch's earlier deliveries once published. This write
        only overwrites output left by an incomplete attempt at the same landing.
        """
        staging_path = f"{self.location}/_incoming/{delivery_key(key, landing_no)}"
        documents_df.write.mode("overwrite").parquet(staging_path)
        write_manifest(self.spark, staging_path, documents_df.schema)
        if replaces:
            files.create_text_file(
                self.spark, f"{staging_path}/{_REPLACES_MARKER}", str(landing_no)
            )

    def reveal(self, landings: Iterable[Delivery]) -> None:
        """Publish staged deliveries to their batches in order, skipping those already published."""
        staging_root = f"{self.location}/_incoming"
        staged_keys = set(files.list_names(self.spark, staging_root))
        for key, landing_no in sorted(
            {landing for landing in landings if delivery_key(*landing) in staged_keys}
        ):
            staging_path = f"{staging_root}/{delivery_key(key, landing_no)}"
            if files.exists(self.spark, f"{staging_path}/{_REPLACES_MARKER}"):
                self._swap_in(key, staging_path)
            else:
                files.move_paths(
                    self.spark, {staging_path: self._landing_folder(key, landing_no)}
                )

    def replace_each(self, documents_df: DataFrame) -> None:
        """Overwrite the snapshot of every batch present in `documents_df` in a single write."""
        self._write_folders(
            documents_df.withColumn("batch_key", to_batch_key()), "batch_key"
        )

    def add_trigger(self, documents_df: DataFrame, trigger_id: int) -> None:
        """Append a micro-batch to the daily snapshots, partitioned by batch key and `trigger_id`.

        Partitions committed by an earlier attempt at the same trigger are not rewritten, because
        a downstream stream may already have read them.
        """
        committed_paths = files.glob_paths(
            self.spark, f"{self.location}/batch_key=*/trigger_id={trigger_id}"
        )
        committed_keys = [
            path.split("/")[-2].removeprefix("batch_key=") for path in committed_paths
        ]
        keyed_df = documents_df.withColumns(
            {"batch_key": to_batch_key(), "trigger_id": F.lit(trigger_id)}
        )
        self._write_folders(
            keyed_df.where(~F.col("batch_key").isin(committed_keys)),
            "batch_key",
            "trigger_id",
        )

    def documents(self, keys: Iterable[str] | None = None) -> Documents:
        """Return the documents of the given batches (default: all), reading only their folders."""
        keys = self.batch_keys() if keys is None else keys
        return Documents.at(
            self.spark, *(path for key in keys for path in self._parts(key))
        )

    def deliveries(self, keys: Iterable[str]) -> list[Delivery]:
        """List the deliveries in the given batches without reading any data files."""
        return sorted(self._delivery_paths(keys))

    def delivered(self, deliveries: Collection[Delivery]) -> Documents:
        """Return the documents that the given deliveries added to their batches."""
        paths = self._delivery_paths({key for key, _ in deliveries})
        return Documents.at(
            self.spark, *(paths[delivery] for delivery in sorted(deliveries))
        )

    def read(self, key: str) -> DataFrame:
        """Read a batch's snapshot with all of its fields."""
        return self.documents([key]).whole()

    def _swap_in(self, key: str, staging_path: str) -> None:
        """Promote a staged folder to be the batch's snapshot. Safe to retry after a failure."""
        folder = self.folder(key)
        if files.exists(self.spark, folder):
            files.move_paths(
                self.spark, {folder: f"{self.location}/_replaced/{key}-{uuid4().hex}"}
            )
        files.move_paths(self.spark, {staging_path: folder})
        self.spark.catalog.refreshByPath(folder)

    def _landing_folder(self, key: str, landing_no: int) -> str:
        return f"{self.folder(key)}/landing={landing_no}"

    def _delivery_paths(self, keys: Iterable[str]) -> dict[Delivery, str]:
        paths = {}
        for key in keys:
            marker_path = f"{self.folder(key)}/{_REPLACES_MARKER}"
            is_replaced = files.exists(self.spark, marker_path)
            snapshot_landing_no = (
                int(files.read_text_file(self.spark, marker_path)) if is_replaced else 0
            )
            for name in files.list_names(self.spark, self.folder(key)):
                partition_column, is_partition, partition_value = name.partition("=")
                landing_no = (
                    int(partition_value) + (partition_column == "trigger_id")
                    if is_partition
                    else snapshot_landing_no
                )
                paths[key, landing_no] = (
                    f"{self.folder(key)}/{name if is_partition else '*.parquet'}"
                )
        return paths

    def _parts(self, key: str) -> list[str]:
        """Return a batch's folders or glob patterns, each covering files that share a schema."""
        landing_numbers = sorted(
            map(
                int,
                files.list_partition_values(self.spark, self.folder(key), "landing"),
            )
        )
        if not landing_numbers:
            return [self.folder(key)]
        snapshot_glob = f"{self.folder(key)}/*.parquet"
        paths = [snapshot_glob] if files.glob_exists(self.spark, snapshot_glob) else []
        return paths + [
            self._landing_folder(key, landing_no) for landing_no in landing_numbers
        ]

    def _write_folders(self, documents_df: DataFrame, *partition_columns: str) -> None:
        observation = Observation()
        observed_df = documents_df.observe(
            observation, F.collect_set("batch_key").alias("keys")
        )
        writer = observed_df.write.partitionBy(*partition_columns).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.location)
        for key in get_observed_metrics(observation).get("keys", ()):
            write_manifest(
                self.spark,
                self.folder(key),
                documents_df.drop(*partition_columns).schema,
            )


@dataclass(frozen=True)
class BronzeTable:
    """Snapshots exported as a single Parquet table, with the same read interface as `Bronze`.

    Filters on `ingestion_date` are pushed down to the scan, which skips row groups of other dates.
    """

    spark: SparkSession
    location: str

    def batch_keys(self) -> list[str]:
        """Return the keys of the batches that have documents, oldest first."""
        return [batch_key(day) for day in self.documents().batch_dates()]

    def documents(self, keys: Iterable[str] | None = None) -> Documents:
        """Return the documents of the given batches (default: all)."""
        documents = Documents.at(self.spark, self.location)
        return (
            documents
            if keys is None
            else documents.of_batches(list(map(batch_date, keys)))
        )

    def deliveries(self, keys: Iterable[str]) -> list[Delivery]:
        """Return a single delivery for each exported batch."""
        return [(key, 0) for key in keys]

    def delivered(self, deliveries: Collection[Delivery]) -> Documents:
        return self.documents(key for key, _ in deliveries)

    def read(self, key: str) -> DataFrame:
        """Read a batch's documents with all of their fields."""
        return self.documents([key]).whole()
