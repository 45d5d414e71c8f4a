"""Bronze to Silver: flatten snapshots into the Silver tables. Each batch loads atomically.

Each table needs one Bronze scan, which stages its rows and observes type mismatches in the same
pass. Batches with no mismatch in any table are then committed to all tables together.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from checklake.functions.batch_keys import (
    batch_date,
    batch_key,
    to_batch_key,
    delivery_key,
)
from checklake.lake import BY_BATCH, Lake
from checklake.operators.flatten import batch_totals, flatten_with_faults
from checklake.schemas import Table
from checklake.session import get_observed_metrics, run_concurrently
from checklake.sources.bronze import Bronze
from checklake.sources.catalog import STAGED_PART_COLUMN
from checklake.sources.documents import Documents
from checklake.sources.ledger import SILVER, SchemaRejection
from checklake.sources.staging import StagingArea, finish_pending_commits, staging

log = logging.getLogger(__name__)

# Long backfills are committed in chunks of this many batches, so a failure loses only one chunk.
BATCHES_PER_COMMIT = 64


@dataclass
class BatchLoad:
    """A batch's row counts and control totals per table, and its invalid `table.column` names."""

    batch_key: str
    n_rows: dict[str, int] = field(default_factory=dict)
    amounts: dict[str, float] = field(default_factory=dict)
    faults: list[str] = field(default_factory=list)

    @property
    def loaded(self) -> bool:
        return not self.faults


class BatchRejected(ValueError):
    """Raised when a batch has values incompatible with the Silver schema. None of it is loaded."""

    def __init__(self, load: BatchLoad):
        super().__init__(
            f"Batch {load.batch_key} has misfits in {', '.join(load.faults)}"
        )
        self.load = load


def load_batch(lake: Lake, key: str, after_landing: int = 0) -> BatchLoad:
    """Load one snapshot, or raise `BatchRejected`. No other snapshot is read.

    `after_landing` skips landings up to and including that number, for append-only tables that
    already contain them. If the batch's previous load was interrupted after its commit, that load
    is completed, and unpartitioned tables receive and report only the data landed since.
    """
    documents = _read_documents_to_load(lake, [key], recover_interrupted_writes(lake))
    if after_landing:
        documents = documents.where(f"landing_no > {after_landing}")
    return _raise_if_rejected(*_load_batches(lake, documents, [key]))


def load_delivery(lake: Lake, key: str, landing_no: int) -> BatchLoad:
    """Load one delivery into its own partition, or raise `BatchRejected`."""
    recover_interrupted_writes(lake)
    documents = lake.bronze.delivered([(key, landing_no)])
    return _raise_if_rejected(
        *_load_up_to_landings(
            lake, documents, {key: landing_no}, delivery_key(key, landing_no)
        )
    )


def backfill(
    lake: Lake, first: date = date.min, last: date = date.max, resume: bool = False
) -> list[BatchLoad]:
    """Load the snapshots from `first` to `last` inclusive, skipping days without a snapshot."""
    keys = [key for key in lake.bronze.batch_keys() if first <= batch_date(key) <= last]
    return load_batches(lake, keys, resume)


def load_batches(
    lake: Lake, keys: Sequence[str], resume: bool = False
) -> list[BatchLoad]:
    """Load the given snapshots. Rejected batches are reported and do not block the others.

    `resume` skips data already marked as loaded, so an interrupted backfill continues from its last
    commit without rereading earlier batches or appending them to unpartitioned tables again.
    """
    loaded_landings = recover_interrupted_writes(lake)
    if resume:
        loaded_landings = {
            key: max(landing_nos)
            for (key, _), landing_nos in lake.progress.all_marks(SILVER).items()
        }
        latest_landings = _get_latest_landings(lake, keys)
        keys = [
            key for key in keys if loaded_landings.get(key, -1) < latest_landings[key]
        ]
    loads = []
    for offset in range(0, len(keys), BATCHES_PER_COMMIT):
        chunk = keys[offset : offset + BATCHES_PER_COMMIT]
        loads += _load_batches(
            lake, _read_documents_to_load(lake, chunk, loaded_landings), chunk
        )
    return loads


def load_documents(
    lake: Lake, documents: Documents, keys: Sequence[str]
) -> list[BatchLoad]:
    """Like `load_batches`, but load the supplied documents (e.g. corrected ones) for `keys`."""
    recover_interrupted_writes(lake)
    return _load_batches(lake, documents, keys) if keys else []


def recover_interrupted_writes(lake: Lake) -> dict[str, int]:
    """Declare the Silver tables and complete landings and loads interrupted after their commit.

    Returns a mapping from each recovered load's batch key to its last loaded landing number.
    """
    recovered: dict[str, int] = {}

    def mark_recovered(landings: dict[str, int]) -> None:
        _mark_loaded(lake, landings)
        recovered.update(landings)

    lake.declare_silver()
    if isinstance(lake.bronze, Bronze):
        lake.bronze.reveal(receipt[:2] for receipt in lake.ledger.receipts())
    finish_pending_commits(lake.silver, then=mark_recovered)
    return recovered


def inspect_batches(
    documents: Documents, tables: Sequence[Table], keys: Sequence[str] = ()
) -> list[BatchLoad]:
    """Return row counts, control totals and invalid columns for `keys` and any batch with rows."""

    def collect_totals(table: Table) -> list[Row]:
        return documents.for_table(table.without_text(), batch_totals).collect()

    loads = {key: BatchLoad(key) for key in keys}
    for row in chain.from_iterable(
        run_concurrently(documents.spark, collect_totals, tables)
    ):
        key = batch_key(row.ingestion_date)
        load = loads.setdefault(key, BatchLoad(key))
        load.n_rows[row.table_name] = load.n_rows.get(row.table_name, 0) + row.n_rows
        load.amounts[row.table_name] = (
            load.amounts.get(row.table_name, 0.0) + row.amount
        )
        load.faults += [f"{row.table_name}.{column}" for column in row.bad_columns]
    return [loads[key] for key in sorted(loads)]


def get_valid_batch_rows(documents: Documents, table: Table) -> DataFrame:
    """Return a table's rows, excluding batches that have a type mismatch in that table."""
    rejected = [load for load in inspect_batches(documents, [table]) if not load.loaded]
    return documents.without_batches(
        [batch_date(load.batch_key) for load in rejected]
    ).flatten(table)


def _raise_if_rejected(load: BatchLoad) -> BatchLoad:
    if not load.loaded:
        raise BatchRejected(load)
    return load


def _get_latest_landings(lake: Lake, keys: Sequence[str]) -> dict[str, int]:
    """Return each batch's latest landing number (0 if it has no receipt), sorted by batch key."""
    latest_landings = dict(receipt[:2] for receipt in lake.ledger.receipts())
    return {key: latest_landings.get(key, 0) for key in sorted(keys)}


def _read_documents_to_load(
    lake: Lake, keys: Sequence[str], loaded_landings: Mapping[str, int]
) -> Documents:
    """Read full snapshots when overwriting partitions, otherwise only landings not yet loaded."""
    documents = lake.bronze.documents(keys)
    started_keys = [key for key in keys if key in loaded_landings]
    if lake.silver.partition or not started_keys:
        return documents
    for key, latest_landing in _get_latest_landings(lake, started_keys).items():
        is_new_landing = (
            f"landing_no > {loaded_landings[key]}"
            if latest_landing > loaded_landings[key]
            else "false"
        )
        documents = documents.where(
            f"ingestion_date != DATE '{batch_date(key)}' OR {is_new_landing}"
        )
    return documents


def _load_batches(
    lake: Lake, documents: Documents, keys: Sequence[str]
) -> list[BatchLoad]:
    if lake.silver.partition not in (None, BY_BATCH):
        raise ValueError(
            f"Tables stored by {lake.silver.partition} do not load whole batches"
        )
    return _load_up_to_landings(
        lake,
        documents,
        _get_latest_landings(lake, keys),
        keys[0] if len(keys) == 1 else None,
    )


def _load_up_to_landings(
    lake: Lake, documents: Documents, landings: dict[str, int], part: str | None
) -> list[BatchLoad]:
    """Load each batch up to its landing number, under its key or, for a single batch, `part`."""
    loads = {key: BatchLoad(key) for key in landings}
    with staging(lake.silver) as staging_area:
        stage_table = partial(_stage, staging_area, documents, list(landings), part)
        metrics = run_concurrently(lake.spark, stage_table, lake.tables)
        for table, table_metrics in zip(lake.tables, metrics, strict=True):
            _add_metrics(loads, table, **table_metrics)
        if accepted := {
            key: landings[key] for key, load in loads.items() if load.loaded
        }:
            partitions = [part] if part else list(accepted)
            staging_area.commit(
                partitions, note=accepted, then=partial(_mark_loaded, lake)
            )
    for key in sorted(loads.keys() - accepted):
        log.warning("Batch %s is rejected for %s", key, ", ".join(loads[key].faults))
        rejection = SchemaRejection(lake.schema_version, tuple(loads[key].faults))
        lake.progress.reject(key, landings[key], rejection)
    return list(loads.values())


def _stage(
    staging_area: StagingArea,
    documents: Documents,
    keys: list[str],
    part: str | None,
    table: Table,
) -> dict:
    """Stage a table's rows and return per-batch `totals` and `faults` (invalid columns)."""
    batch_dates = list(map(batch_date, keys))
    amount_expr = table.control_amount or 0
    totals = F.count("*"), F.expr(f"coalesce(sum({amount_expr}), 0D)")
    fault = F.when(F.col("_faults") != "", F.struct(to_batch_key("_day"), "_faults"))
    observation = Observation()
    faults = F.collect_set(fault).alias("faults")
    df = documents.of_batches(batch_dates).for_table(table, flatten_with_faults)
    if part:
        single_batch_totals = F.array(F.struct(F.lit(keys[0]), *totals)).alias("totals")
        staging_area.write(
            table.name,
            df.observe(observation, single_batch_totals, faults).drop(
                "_day", "_faults"
            ),
            part,
        )
        return get_observed_metrics(observation)
    keyed_df = df.observe(observation, faults).withColumn(
        STAGED_PART_COLUMN, to_batch_key("_day")
    )
    staging_area.write(table.name, keyed_df.drop("_day", "_faults"))
    # Observations cannot be grouped, and one metric per batch would add per-row work for each batch.
    totals_df = (
        staging_area.read(table.name, table.schema)
        .groupBy(STAGED_PART_COLUMN)
        .agg(*totals)
    )
    return get_observed_metrics(observation) | {"totals": totals_df.collect()}


def _add_metrics(
    loads: dict[str, BatchLoad],
    table: Table,
    totals: Sequence = (),
    faults: Sequence = (),
) -> None:
    for key, n_rows, amount in totals:
        if n_rows:
            loads[key].n_rows[table.name], loads[key].amounts[table.name] = (
                n_rows,
                amount,
            )
        bad_columns = {
            name for batch, names in faults if batch == key for name in names.split(",")
        }
        loads[key].faults += [
            f"{table.name}.{name}" for name in table.column_names if name in bad_columns
        ]


def _mark_loaded(lake: Lake, landings: dict[str, int]) -> None:
    run_concurrently(
        lake.spark, lambda key: lake.progress.mark(key, SILVER, landings[key]), landings
    )
