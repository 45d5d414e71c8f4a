"""Pipeline state persisted between runs: the ingested files and each batch's stage progress."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.sources import files

LEDGER_SCHEMA = (
    "path string, modified_at timestamp, n_bytes bigint, status string, n_docs int, "
    "first_doc_id bigint, landing_no int, batch_key string"
)
# Stage markers that can be recorded for a delivery.
SILVER = "silver"
SERVING = "serving"
REJECTED = "rejected"

_RECORDED_COLUMNS = (
    "path",
    "modified_at",
    "n_bytes",
    "status",
    "n_docs",
    "first_doc_id",
)


class LandingReceipt(NamedTuple):
    """Commit marker for a completed landing.

    Holds the batch's cumulative document count and the newest file's modification time in
    microseconds. All fields are encoded in the marker's file name, so a single directory listing
    determines which parts of the ledger a run needs to read.
    """

    batch_key: str
    landing_no: int = 0
    n_numbered: int = 0
    newest: int = 0

    @classmethod
    def parse(cls, file_name: str) -> LandingReceipt:
        batch_key, *numeric_fields = file_name.split("_")
        return cls(batch_key, *map(int, numeric_fields))

    @property
    def name(self) -> str:
        return "_".join(map(str, self))


@dataclass(frozen=True)
class FileLedger:
    """Ingestion log with one row per processed raw file, including unreadable ones.

    Ingested files are recorded here rather than deleted. Each is keyed by path and modification
    time, so a file name that the ERP reuses every day is ingested every day.
    """

    spark: SparkSession
    location: str

    def receipts(self) -> list[LandingReceipt]:
        return sorted(
            map(
                LandingReceipt.parse,
                files.list_names(self.spark, f"{self.location}/receipts"),
            )
        )

    def read(self, receipts: list[LandingReceipt] | None = None) -> DataFrame:
        """Read the ledger entries for the given landings, or for all landings by default."""
        folders = map(self._folder, self.receipts() if receipts is None else receipts)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*folders)

    def record(self, receipt: LandingReceipt, files_df: DataFrame) -> None:
        """Record a landing's files atomically; they are committed only once the receipt exists."""
        entries_df = files_df.select(
            *_RECORDED_COLUMNS,
            F.lit(receipt.landing_no).alias("landing_no"),
            F.lit(receipt.batch_key).alias("batch_key"),
        )
        entries_df.write.mode("overwrite").parquet(self._folder(receipt))
        files.create_text_file(self.spark, f"{self.location}/receipts/{receipt.name}")

    def unreadable(self) -> DataFrame:
        """Return the files that produced no documents because they were empty or malformed."""
        return self.read().where(F.col("n_docs").isNull())

    def _folder(self, receipt: LandingReceipt) -> str:
        return f"{self.location}/entries/{receipt.batch_key}_{receipt.landing_no}"


class SchemaRejection(NamedTuple):
    """The schema version under which a delivery was rejected, and the offending columns."""

    schema_version: int = 1
    faults: tuple[str, ...] = ()


@dataclass(frozen=True)
class StageProgress:
    """Tracks which landings each stage has finished processing, per batch."""

    spark: SparkSession
    location: str

    def marked(self, batch_key: str, stage: str) -> set[int]:
        return set(
            map(
                int,
                files.list_names(self.spark, f"{self.location}/{batch_key}/{stage}"),
            )
        )

    def all_marks(self, *stages: str) -> dict[tuple[str, str], set[int]]:
        """Return the marked landings of every batch for the given stages, using a single listing."""
        pattern = f"{files.escaped(self.location)}/*/{{{','.join(stages)}}}/[0-9]*"
        markers = defaultdict(set)
        for path in files.glob_paths(self.spark, pattern):
            batch_key, stage, landing_no = path.split("/")[-3:]
            markers[batch_key, stage].add(int(landing_no))
        return markers

    def finished(self, batch_key: str, stage: str) -> int:
        """Return the highest landing number that the stage has completed, or 0 if there is none."""
        return max(self.marked(batch_key, stage), default=0)

    def mark(self, batch_key: str, stage: str, landing_no: int) -> None:
        if landing_no not in self.marked(batch_key, stage):
            files.create_text_file(
                self.spark, f"{self.location}/{batch_key}/{stage}/{landing_no}"
            )

    def reject(
        self, batch_key: str, landing_no: int, rejection: SchemaRejection
    ) -> None:
        """Mark a delivery as `REJECTED` and store the reason, once per schema version."""
        path = f"{self._reasons(batch_key, landing_no)}/{rejection.schema_version}"
        if not files.exists(self.spark, path):
            files.create_text_file(self.spark, path, "\n".join(rejection.faults))
        self.mark(batch_key, REJECTED, landing_no)

    def rejection(self, batch_key: str, landing_no: int) -> SchemaRejection:
        """Return a delivery's latest rejection, assuming schema version 1 if no reason is stored."""
        folder = self._reasons(batch_key, landing_no)
        version = max(map(int, files.list_names(self.spark, folder)), default=None)
        if version is None:
            return SchemaRejection()
        invalid_columns = files.read_text_file(
            self.spark, f"{folder}/{version}"
        ).splitlines()
        return SchemaRejection(version, tuple(invalid_columns))

    def _reasons(self, batch_key: str, landing_no: int) -> str:
        return f"{self.location}/{batch_key}/reasons/{landing_no}"
