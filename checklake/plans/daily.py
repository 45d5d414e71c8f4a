"""The daily job: Raw to Bronze to Silver to serving, under one batch date."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from checklake.functions.batch_keys import batch_key
from checklake.lake import BY_DELIVERY, Lake
from checklake.plans.backlog import (
    UNLOADED,
    UNPUBLISHED,
    PendingDelivery,
    describe_state,
    list_pending_deliveries,
)
from checklake.plans.landing import LandingResult, land_raw_files
from checklake.plans.loading import (
    BatchRejected,
    recover_interrupted_writes,
    load_batch,
    load_delivery,
)
from checklake.plans.publishing import publish_deliveries
from checklake.sources.ledger import REJECTED, SERVING, SILVER

log = logging.getLogger(__name__)

BRONZE = "bronze"


@dataclass
class DailyRun:
    """The result of a run: its landing, loaded, published and pending deliveries, and failures."""

    landing: LandingResult | None = None
    loaded: list[str] = field(default_factory=list)
    published: list[str] = field(default_factory=list)
    left_open: list[PendingDelivery] = field(default_factory=list)
    failures: list[StageFailed] = field(default_factory=list)


class StageFailed(RuntimeError):
    """A batch failed at a stage. `__cause__` holds the error and `run` the run's other results."""

    def __init__(self, key: str, stage: str, cause: Exception, run: DailyRun):
        super().__init__(f"Batch {key} stopped at the {stage} stage: {cause}")
        self.batch_key = key
        self.stage = stage
        self.run = run
        self.__cause__ = cause


def run_daily_load(
    lake: Lake, folder: str | None = None, batch_date: date | None = None
) -> DailyRun:
    """Land new files, then load and publish every pending batch. Missing tables are created.

    Each stage checkpoints its progress, so a run also resumes incomplete batches from earlier runs
    under their original keys, even if their raw files are gone. No row is loaded twice.

    A failed batch does not block the others. At the end, `StageFailed` is raised for an operational
    failure, or otherwise for a type mismatch in the current batch. Other rejected batches are
    reported, and are retried once after each migration and, unless the lake is partitioned by
    delivery, by a run with their batch date.
    """
    run_date = batch_date or date.today()
    run = DailyRun()
    key = batch_key(run_date)
    with _stage(run, key, BRONZE):
        run.landing = land_raw_files(lake, folder, run_date)
    if not run.landing:
        with _stage(run, key, BRONZE):
            run.left_open = list_pending_deliveries(lake)
    if run.landing or any(delivery.batch_key != key for delivery in run.left_open):
        with _stage(run, key, SILVER):
            recover_interrupted_writes(lake)
            _process_backlog(lake, run, key)
        run.left_open = list_pending_deliveries(lake)
    for delivery in run.left_open:
        log.warning("Delivery %s is %s", delivery.name, describe_state(lake, delivery))
    operational_failures = [
        error
        for error in run.failures
        if not isinstance(error.__cause__, BatchRejected)
    ]
    for failure in operational_failures or (
        error for error in run.failures if error.batch_key == key
    ):
        raise failure
    return run


def _process_backlog(lake: Lake, run: DailyRun, current_key: str) -> None:
    partition_column = lake.silver.partition
    if partition_column is None:
        # An interrupted full-history publish must complete before more rows are appended.
        _publish(lake, run)
    for delivery in list_pending_deliveries(lake, UNLOADED, REJECTED):
        key, landing_no, state = delivery
        if state == REJECTED and (
            key != current_key or partition_column == BY_DELIVERY
        ):
            continue
        with _stage(run, key, SILVER):
            if partition_column == BY_DELIVERY:
                load_delivery(lake, key, landing_no)
            else:
                load_batch(
                    lake,
                    key,
                    0 if partition_column else lake.progress.finished(key, SILVER),
                )
            run.loaded.append(delivery.name)
    if not any(failure.stage == SERVING for failure in run.failures):
        _publish(lake, run)


def _publish(lake: Lake, run: DailyRun) -> None:
    unpublished = list_pending_deliveries(lake, UNPUBLISHED)
    groups = (
        [[delivery] for delivery in unpublished]
        if lake.silver.partition
        else filter(None, [unpublished])
    )
    for deliveries in groups:
        with _stage(run, deliveries[-1].batch_key, SERVING):
            publish_deliveries(lake, deliveries)
            run.published += [delivery.name for delivery in deliveries]


@contextmanager
def _stage(run: DailyRun, key: str, stage: str) -> Iterator[None]:
    """Record any exception from the block in `run.failures` instead of propagating it."""
    log.info("Batch %s: %s", key, stage)
    try:
        yield
    except Exception as error:
        run.failures.append(StageFailed(key, stage, error, run))
        log.warning("%s", run.failures[-1])
