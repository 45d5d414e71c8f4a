"""Raw to Bronze: ingest newly arrived JSON files into a daily nested snapshot."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from checklake.functions.batch_keys import batch_key
from checklake.lake import BY_DELIVERY, Lake
from checklake.operators.json_documents import explode_document_parts
from checklake.operators.json_shapes import discover_shape
from checklake.operators.lookup import join_file_listing
from checklake.operators.stamping import (
    FILE_KEY_COLUMNS,
    build_lossless_schema,
    get_known_field_names,
    assign_first_doc_ids,
    build_bronze_rows,
)
from checklake.session import persisted
from checklake.sources.ledger import LandingReceipt
from checklake.sources.raw import RawFileListing, list_raw_files
from checklake.sources.raw_ranges import parse_raw_files

log = logging.getLogger(__name__)

# Up to this many new files are selected with an IN filter; more are filtered by modification time.
MAX_PICKED_FILES = 20_000
# A doc_id holds the batch date in its high bits and a per-batch counter in this many low bits.
DOCUMENT_BITS = 40


@dataclass(frozen=True)
class LandingResult:
    """Summary of what one run added to a batch. The counts are 0 if there were no new files.

    `landing_no` is the number of deliveries the batch has received so far.
    """

    batch_key: str
    landing_no: int
    n_files: int = 0
    n_unreadable: int = 0
    n_documents: int = 0


def land_raw_files(
    lake: Lake,
    folder: str | None = None,
    batch_date: date | None = None,
    replace: bool = False,
) -> LandingResult:
    """Ingest pending Raw files into the snapshot for `batch_date` (default: today).

    The schema is inferred, so every field is preserved. Files are marked as consumed only after
    their documents are written. Unreadable files are reported by `lake.ledger.unreadable()`. Data
    from earlier runs is neither read nor modified, and later documents get higher ids.

    A file is pending if its (path, modification time) pair is new, regardless of its folder's age.
    Only changed Raw folders are checked against the ledger; an explicit `folder` is always checked.

    To correct a day, pass its `folder` and `replace`. The snapshot is then rebuilt from the files
    in that folder that no other batch has consumed, dropping documents from deleted files. The old
    snapshot remains visible until the new one's receipt is recorded.
    """
    if replace and (not folder or lake.silver.partition == BY_DELIVERY):
        raise ValueError(
            "Replacing a snapshot needs its folder, and a lake not stored by delivery"
        )
    day = batch_date or date.today()
    lake.refresh()
    lake.declare_bronze()
    if folder:
        return _land_folders(lake, [folder], day, replace)
    with lake.raw_folders.changed(min(day, date.today())) as folders:
        return _land_folders(lake, folders, day)


def _land_folders(
    lake: Lake, folders: list[str], day: date, replace: bool = False
) -> LandingResult:
    key = batch_key(day)
    receipts = lake.ledger.receipts()
    last_receipt = max(
        (receipt for receipt in receipts if receipt.batch_key == key),
        default=LandingReceipt(key),
    )
    active_receipts = [
        receipt for receipt in receipts if not (replace and receipt.batch_key == key)
    ]
    pending = _list_pending_files(lake, folders, active_receipts) if folders else None
    if pending is None:
        return LandingResult(key, last_receipt.landing_no)

    with parse_raw_files(pending) as parsed:
        stats = parsed.files.selectExpr(
            "count(*) AS n_files",
            "count_if(n_docs IS NULL) AS n_unreadable",
            "coalesce(sum(n_docs), 0) AS n_documents",
            "max(unix_micros(modified_at)) AS newest",
        ).first()
        if stats.n_files != pending.n_files:
            raise OSError(
                f"{pending.n_files} files were waiting, but {stats.n_files} were read"
            )
        landing = LandingResult(key, last_receipt.landing_no + 1, *stats[:3])
        first_id = (day.toordinal() << DOCUMENT_BITS) + last_receipt.n_numbered
        schema = build_lossless_schema(
            discover_shape(explode_document_parts(parsed.pieces))
        )
        known_names = get_known_field_names(lake.tables)
        with persisted(
            assign_first_doc_ids(parsed.files, stats.n_files, first_id)
        ) as files_with_ids:
            first_ids = files_with_ids.select(*FILE_KEY_COLUMNS, "first_doc_id")
            readable_df = join_file_listing(parsed.pieces, first_ids, stats.n_files)
            documents = build_bronze_rows(
                readable_df, schema, landing.landing_no, F.lit(day), known_names
            )
            lake.bronze.add_landing(key, landing.landing_no, documents, replace)
            n_numbered = last_receipt.n_numbered + landing.n_documents
            lake.ledger.record(
                LandingReceipt(key, landing.landing_no, n_numbered, stats.newest),
                files_with_ids,
            )
    # A landing stays hidden until it has a receipt, so any later day's run can retry its files.
    # Earlier landings that were interrupted after recording their receipt are made visible first.
    lake.bronze.reveal(
        [*(receipt[:2] for receipt in receipts), (key, landing.landing_no)]
    )
    log.log(logging.WARNING if landing.n_unreadable else logging.INFO, "%s", landing)
    return landing


def _list_pending_files(
    lake: Lake, folders: list[str], receipts: list[LandingReceipt]
) -> RawFileListing | None:
    """Return the files that no landing has consumed, or None if there are none."""
    listing = list_raw_files(lake.spark, *folders)
    if not listing.n_files:
        return None
    # Skip landings whose newest file predates every listed file; they cannot have consumed any.
    recent_receipts = [
        receipt for receipt in receipts if receipt.newest >= listing.oldest
    ]
    if not recent_receipts:
        return listing
    pending_df = listing.files.drop("body").join(
        lake.ledger.read(recent_receipts), list(FILE_KEY_COLUMNS), "anti"
    )
    pending = RawFileListing.of(pending_df, listing.by_ranges)
    if pending.n_files in (0, listing.n_files):
        return listing if pending.n_files else None
    # Either filter is pushed down to the scan, which then skips previously consumed files.
    if pending.n_files <= MAX_PICKED_FILES:
        addresses = ", ".join(
            f"{row.address}L" for row in pending.files.select("address").collect()
        )
        return pending._replace(files=listing.files.where(f"address IN ({addresses})"))
    recent_df = listing.files.where(
        f"modified_at >= timestamp_micros({pending.oldest})"
    )
    return pending._replace(
        files=join_file_listing(
            recent_df, pending.files.select(*FILE_KEY_COLUMNS), pending.n_files
        )
    )
