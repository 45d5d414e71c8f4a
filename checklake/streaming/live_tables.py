"""Streaming tables maintained incrementally from Bronze, handling out-of-order and late data.

A correction can arrive after any delay, so no watermark could safely evict state. The stored tables
serve as the state instead: each micro-batch pre-aggregates its rows, reads only the files with
matching keys, and commits its changes with its trigger id, so a retry is detected and skipped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from checklake.functions.clock import (
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    to_epoch_seconds,
)
from checklake.functions.fields import prune_schema
from checklake.functions.money import to_cents, money
from checklake.operators.aggregates import summarize
from checklake.operators.flatten import flatten
from checklake.operators.versions import (
    CHECK_ID,
    VERSION_ORDER,
    select_versions_with_id,
    newest,
    build_versions_table,
)
from checklake.schemas import STORE, STRING, Table, TableColumn
from checklake.session import persisted
from checklake.sources.documents import get_source_paths
from checklake.sources.versioned import RegionChange, KeyedTableSpec, VersionedStore
from checklake.streaming.triggers import file_stream_reader, start

_VERSION_SCHEMA = (
    "guestCheckId bigint, lastUpdatedUTC string, doc_id bigint, check_pos int"
)


class LiveTable(ABC):
    """Base class for a streaming table whose data and checkpoint are stored under `location`."""

    source: Table

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def open(self) -> VersionedStore:
        return VersionedStore(self.spark, self.location)

    def needed(self, schema: StructType) -> StructType:
        """Prune the document schema to the fields this table requires."""
        return prune_schema(schema, *get_source_paths(self.source))

    def follow(
        self, input_dir: str, schema: StructType, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Stream documents from `input_dir` into the table, resuming from the checkpoint."""
        documents_df = file_stream_reader(self.spark, self.needed(schema)).parquet(
            input_dir
        )
        flattened_df = flatten(documents_df, self.source, on_misfit="null")
        return start(
            flattened_df, self.apply, f"{self.location}/checkpoint", trigger_interval
        )

    def apply(self, batch_df: DataFrame, trigger_id: int) -> None:
        """Apply a micro-batch of `source` rows, unless it was committed before a restart."""
        store = self.open()
        if not store.has_applied(trigger_id):
            self.update(store, batch_df, trigger_id)

    @abstractmethod
    def update(
        self, store: VersionedStore, batch_df: DataFrame, trigger_id: int
    ) -> None:
        """Merge a micro-batch into the stored tables and commit the changes."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""


class CurrentChecks(LiveTable):
    """The latest version of each check, with its receive count and first ingestion date."""

    state = ("clsdFlag", "chkTtl", "payTtl", "balDueTtl")
    source = build_versions_table(*state)
    checks = KeyedTableSpec(
        "checks",
        f"{_VERSION_SCHEMA}, locRef string, clsdFlag boolean, chkTtl double, payTtl double, "
        "balDueTtl double, n_received bigint, first_ingested date",
        CHECK_ID,
    )

    def update(
        self, store: VersionedStore, batch_df: DataFrame, trigger_id: int
    ) -> None:
        versions_df = select_versions_with_id(
            batch_df,
            "locRef",
            *self.state,
            F.expr("1L AS n_received"),
            F.expr("ingestion_date AS first_ingested"),
        )
        region = store.region(self.checks, versions_df)
        merged_df = newest(
            store.read(region).unionByName(versions_df),
            [CHECK_ID],
            VERSION_ORDER,
            n_received="sum(n_received)",
            first_ingested="min(first_ingested)",
        )
        store.commit(RegionChange(region, merged_df), trigger_id=trigger_id)

    def read(self) -> DataFrame:
        columns = (CHECK_ID, "doc_id", "locRef", "lastUpdatedUTC", *self.state)
        return (
            self.open()
            .read(self.checks)
            .select(*columns, "n_received", "first_ingested")
        )


class DistinctVersions(LiveTable):
    """Deduplicated check versions, each inserted by the first micro-batch that contains it."""

    source = build_versions_table("clsdFlag", "chkTtl")
    versions = KeyedTableSpec(
        "versions",
        f"{_VERSION_SCHEMA}, locRef string, clsdFlag boolean, chkTtl double",
        CHECK_ID,
    )

    def update(
        self, store: VersionedStore, batch_df: DataFrame, trigger_id: int
    ) -> None:
        dedup_keys = [CHECK_ID, "lastUpdatedUTC"]
        versions_df = select_versions_with_id(batch_df, "locRef", "clsdFlag", "chkTtl")
        region = store.region(self.versions, versions_df)
        existing_df = store.read(region)
        join_condition = F.expr(
            f"{CHECK_ID} = seen_id AND lastUpdatedUTC <=> seen_time"
        )
        new_df = newest(versions_df, dedup_keys, ["doc_id", "check_pos"]).join(
            existing_df.select(*dedup_keys).toDF("seen_id", "seen_time"),
            join_condition,
            "anti",
        )
        store.commit(
            RegionChange(region, existing_df.unionByName(new_df)), trigger_id=trigger_id
        )

    def read(self) -> DataFrame:
        return self.open().read(self.versions).drop("check_pos")


class HourlySales(LiveTable):
    """Closed check counts and sales, aggregated by store and UTC closing hour.

    Each check's contribution is also stored so that a newer version can retract it.
    """

    source = build_versions_table("clsdFlag", "clsdUTC", "chkTtl")
    checks = KeyedTableSpec(
        "checks",
        f"{_VERSION_SCHEMA}, locRef string, hour bigint, total bigint",
        CHECK_ID,
    )
    hours = KeyedTableSpec(
        "hours", "locRef string, hour bigint, n_checks bigint, total bigint", "hour"
    )

    def update(
        self, store: VersionedStore, batch_df: DataFrame, trigger_id: int
    ) -> None:
        hour = F.when(
            F.col("clsdFlag"), F.floor(to_epoch_seconds("clsdUTC") / SECONDS_PER_HOUR)
        )
        versions_df = select_versions_with_id(
            batch_df, "locRef", hour.alias("hour"), to_cents("chkTtl").alias("total")
        )
        checks_region = store.region(self.checks, versions_df)
        existing_df = store.read(checks_region).withColumn("stored", F.lit(True))
        merged_df = newest(
            existing_df.unionByName(versions_df.withColumn("stored", F.lit(False))),
            [CHECK_ID],
            [*VERSION_ORDER, "stored"],
            added="max(struct(locRef, hour, total)) FILTER (WHERE stored)",
        )
        with persisted(merged_df) as latest_df:
            deltas_df = (
                latest_df.where("NOT stored")
                .selectExpr(
                    "stack(2, locRef, hour, 1L, total, added.locRef, added.hour, -1L, -added.total)"
                )
                .toDF(*self.hours.columns)
                .where("hour IS NOT NULL")
            )
            hours_region = store.region(self.hours, deltas_df)
            hourly_df = summarize(
                store.read(hours_region).unionByName(deltas_df),
                ["locRef", "hour"],
                n_checks="sum(n_checks)",
                total="sum(total)",
            )
            store.commit(
                RegionChange(checks_region, latest_df),
                RegionChange(hours_region, hourly_df.where("n_checks > 0")),
                trigger_id=trigger_id,
            )

    def read(self) -> DataFrame:
        hour_start = from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR).alias(
            "hour_start"
        )
        hourly_df = self.open().read(self.hours)
        return hourly_df.select(
            "locRef", hour_start, "n_checks", money("total", "net_sales")
        )


class StoreInactivityAlerts(LiveTable):
    """Alerts for stores that sent no response for more than 26 hours.

    Only activity sessions are stored, not individual responses. Alerts are the gaps between
    sessions, so a late response inside a gap shortens, splits or closes it. Each row holds a session
    and the start of the next one (`resumed`). A response cannot affect a row with an earlier
    `resumed`, so a micro-batch rewrites only the files from its earliest response onward.
    """

    max_silence = 26 * SECONDS_PER_HOUR
    source = Table("answers", (), (STORE, TableColumn("curUTC", STRING, "curUTC")))
    silences = KeyedTableSpec(
        "silences",
        "locRef string, since bigint, until bigint, resumed bigint",
        "resumed",
    )
    not_yet = 2**63 - 1

    def update(
        self, store: VersionedStore, batch_df: DataFrame, trigger_id: int
    ) -> None:
        responses_df = batch_df.select(
            "locRef", to_epoch_seconds("curUTC").alias("second")
        ).dropna()
        # Responses in the same `max_silence` time bucket share a session, so pre-aggregating cuts
        # the window functions' input to about one row per day for a continuously active store.
        time_bucket = F.floor(F.col("second") / self.max_silence).alias("period")
        bucketed_df = summarize(
            responses_df,
            ["locRef", time_bucket],
            since="min(second)",
            until="max(second)",
        )

        with persisted(bucketed_df.drop("period")) as new_sessions_df:
            min_start, n_sessions = new_sessions_df.agg(
                F.min("since"), F.count("*")
            ).first()
            if not n_sessions:
                store.commit(trigger_id=trigger_id)
                return
            region = store.region_from(self.silences, min_start, n_sessions)
            existing_df = store.read(region)
            is_unaffected = F.col("resumed") < min_start
            merged_df = self._merge(
                existing_df.where(~is_unaffected)
                .drop("resumed")
                .unionByName(new_sessions_df)
            )
            change = RegionChange(
                region, existing_df.where(is_unaffected).unionByName(merged_df)
            )
            store.commit(change, trigger_id=trigger_id)

    def read(self) -> DataFrame:
        alerts_df = (
            self.open().read(self.silences).where(F.col("resumed") < self.not_yet)
        )
        return alerts_df.select(
            "locRef",
            from_epoch_seconds(F.col("until")).alias("silent_from"),
            from_epoch_seconds(F.col("resumed")).alias("silent_to"),
            F.expr("resumed - until AS silent_seconds"),
        )

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        """Merge sessions at most `max_silence` apart and add the next session's start time."""
        window_spec = "PARTITION BY locRef ORDER BY since, until"
        previous_end = f"max(until) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        flagged_df = sessions_df.selectExpr(
            "*", f"since - {previous_end} > {self.max_silence} AS after_silence"
        )
        numbered_df = flagged_df.selectExpr(
            "*", f"count_if(after_silence) OVER ({window_spec}) AS spell"
        )
        merged_df = summarize(
            numbered_df, ["locRef", "spell"], since="min(since)", until="max(until)"
        )
        next_start = f"lead(since, 1, {self.not_yet}) OVER ({window_spec}) AS resumed"
        return merged_df.selectExpr("locRef", "since", "until", next_start)
