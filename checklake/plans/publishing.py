"""Silver to serving: publish copies of the flat tables with every column cast to string."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame

from checklake.functions.text import cast_columns_to_string
from checklake.lake import BY_BATCH, BY_DELIVERY, Lake
from checklake.plans.backlog import (
    UNPUBLISHED,
    PendingDelivery,
    list_pending_deliveries,
)
from checklake.session import run_concurrently
from checklake.sources.catalog import CatalogTables
from checklake.sources.jdbc import DatabaseTables
from checklake.sources.ledger import SERVING
from checklake.sources.staging import finish_pending_commits, is_committed, staging

log = logging.getLogger(__name__)

ServingTables = CatalogTables | DatabaseTables


class PublishFailed(RuntimeError):
    """Raised when a table fails to publish. Earlier tables succeeded; later ones were not tried."""

    def __init__(self, table: str, published: list[str]):
        super().__init__(
            f"Publishing stopped at {table}, after {published or 'no other table'}"
        )
        self.table, self.published = table, published


def publish_tables(
    serving: ServingTables,
    tables: Mapping[str, DataFrame],
    batch_key: str | None = None,
) -> None:
    """Append each table's rows as strings or, if `batch_key` is given, overwrite that batch.

    Missing serving tables are created; the schema of an existing table is never altered.
    """
    if batch_key is None:
        _publish_each_table(serving, tables, serving.append)
    else:
        _publish_each_table(
            serving, tables, lambda name, df: serving.replace(name, df, batch_key)
        )


def publish_idempotently(
    serving: ServingTables, tables: Mapping[str, DataFrame], publish_id: str
) -> None:
    """Append each table's rows as strings, unless they were already published under `publish_id`.

    After a failure, retry with the same id. A JDBC target resumes from the first uncommitted table;
    catalog tables are staged concurrently and committed together.
    """
    if isinstance(serving, DatabaseTables):
        _publish_each_table(
            serving, tables, lambda name, df: serving.append(name, df, publish_id)
        )
        return
    serving.create_database()
    for name, df in tables.items():
        serving.create_as_text(name, df.schema)
    finish_pending_commits(serving)
    if not is_committed(serving, publish_id):
        with staging(serving) as staging_area:

            def stage_table(name: str) -> None:
                staging_area.write(
                    name,
                    serving.in_table_order(name, cast_columns_to_string(tables[name])),
                    publish_id,
                )

            run_concurrently(serving.spark, stage_table, tables)
            staging_area.commit([publish_id], name=publish_id)


def _publish_each_table(
    serving: ServingTables,
    tables: Mapping[str, DataFrame],
    write: Callable[[str, DataFrame], None],
) -> None:
    serving.create_database()
    published: list[str] = []
    for name, df in tables.items():
        try:
            serving.create_as_text(name, df.schema)
            write(name, cast_columns_to_string(df))
        except Exception as error:
            raise PublishFailed(name, published) from error
        published.append(name)
        log.info("Published %s", name)


def publish_history(lake: Lake, publish_id: str | None = None) -> None:
    """Append all Silver data, read by path, to the serving tables.

    Rerunning duplicates the rows unless the same `publish_id` is used.
    """
    if lake.serving.partition is not None:
        raise ValueError(
            "These serving tables are stored by batch; publish batch by batch"
        )
    _sync_serving_schema(lake)
    tables = {
        table.name: lake.silver.read_files(table.name, table.schema)
        for table in lake.tables
    }
    if publish_id:
        publish_idempotently(lake.serving, tables, publish_id)
    else:
        publish_tables(lake.serving, tables)


def publish_batch(lake: Lake, key: str) -> None:
    """Overwrite one batch or delivery in serving with its Silver rows. This is idempotent."""
    partition_column = lake.silver.partition
    if partition_column not in (BY_BATCH, BY_DELIVERY):
        raise ValueError(
            "These Silver tables do not record the batch; publish their history"
        )
    lake.declare_silver()
    _sync_serving_schema(lake)
    tables = {
        table.name: lake.silver.read(table.name)
        .where(f"{partition_column} = '{key}'")
        .drop(partition_column)
        for table in lake.tables
    }
    publish_tables(lake.serving, tables, key)


def publish_backlog(lake: Lake) -> list[PendingDelivery]:
    """Publish and return the deliveries that persisted state shows as loaded but unpublished."""
    if pending := list_pending_deliveries(lake, UNPUBLISHED):
        publish_deliveries(lake, pending)
    return pending


def publish_deliveries(lake: Lake, deliveries: Sequence[PendingDelivery]) -> None:
    """Publish loaded deliveries and record progress. Unpartitioned tables are published in full."""
    partition_column = lake.silver.partition
    if partition_column is None:
        # The id is deterministic for a given lake and deliveries, so a later run reuses it.
        digest = uuid5(
            NAMESPACE_URL, " ".join([lake.root, *(d.name for d in deliveries)])
        ).hex
        publish_history(lake, f"{deliveries[-1].name}-{digest[:16]}")
    for delivery in deliveries:
        if partition_column:
            publish_batch(
                lake,
                (
                    delivery.name
                    if partition_column == BY_DELIVERY
                    else delivery.batch_key
                ),
            )
        lake.progress.mark(delivery.batch_key, SERVING, delivery.landing_no)


def _sync_serving_schema(lake: Lake) -> None:
    lake.refresh()
    if lake.schema_version > 1:
        lake.declare_serving()


def read_serving(serving: ServingTables, table: str) -> DataFrame:
    """Read a serving table without its partition column. Raises if the table does not exist."""
    df = serving.read(table)
    return df.drop(serving.partition) if serving.partition else df
