"""The recovery queue: deliveries that have a ledger receipt but are missing progress markers."""

from __future__ import annotations

from typing import NamedTuple

from checklake.functions.batch_keys import delivery_key
from checklake.lake import BY_DELIVERY, Lake
from checklake.sources.ledger import REJECTED, SERVING, SILVER

UNLOADED, UNPUBLISHED = "unloaded", "unpublished"


class PendingDelivery(NamedTuple):
    """A delivery that is `UNLOADED`, `UNPUBLISHED` or `REJECTED`.

    Unless the lake is partitioned by delivery, it also represents earlier deliveries in its batch.
    """

    batch_key: str
    landing_no: int
    state: str

    @property
    def name(self) -> str:
        return delivery_key(self.batch_key, self.landing_no)


def list_pending_deliveries(lake: Lake, *states: str) -> list[PendingDelivery]:
    """List deliveries that have not reached serving, oldest first, optionally filtered by `states`.

    A rejection applies only to the schema version that caused it, so a migration resets the
    delivery to `UNLOADED`. This costs two control file listings plus one per rejection, and reads
    no data.
    """
    markers = lake.progress.all_marks(SILVER, SERVING, REJECTED)
    partitioned_by_delivery = lake.silver.partition == BY_DELIVERY

    def has_marker(key: str, landing_no: int, stage: str) -> bool:
        landing_nos = markers.get((key, stage), ())
        return (
            landing_no in landing_nos
            if partitioned_by_delivery
            else landing_no <= max(landing_nos, default=-1)
        )

    def is_rejected(key: str, landing_no: int) -> bool:
        if not has_marker(key, landing_no, REJECTED):
            return False
        return (
            lake.progress.rejection(key, landing_no).schema_version
            >= lake.schema_version
        )

    # External snapshots have no receipt, so they are only discovered once they are loaded.
    marked_deliveries = {
        (key, n) for (key, _), landing_nos in markers.items() for n in landing_nos
    }
    pending = {}
    for delivery in sorted(
        marked_deliveries.union(receipt[:2] for receipt in lake.ledger.receipts())
    ):
        if not has_marker(*delivery, SILVER):
            state = REJECTED if is_rejected(*delivery) else UNLOADED
        elif not has_marker(*delivery, SERVING):
            state = UNPUBLISHED
        else:
            continue
        group_key = delivery if partitioned_by_delivery else delivery[0]
        pending[group_key, state == UNPUBLISHED] = PendingDelivery(*delivery, state)
    return sorted(
        entry for entry in pending.values() if entry.state in states or not states
    )


def describe_state(lake: Lake, delivery: PendingDelivery) -> str:
    """Format a delivery's state, including the invalid columns if it was rejected."""
    key, landing_no, state = delivery
    invalid_columns = (
        lake.progress.rejection(key, landing_no).faults if state == REJECTED else ()
    )
    return f"{state} for {', '.join(invalid_columns)}" if invalid_columns else state
