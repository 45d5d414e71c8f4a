"""Test incremental file discovery in Raw folders of any age, without rereading ingested files."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from checklake.lake import Lake
from checklake.plans import landing
from checklake.plans.landing import land_raw_files
from checklake.sources import files, raw
from checklake.sources.bronze import Bronze
from checklake.sources.ledger import FileLedger
from tests.outages import failing
from tests.samples import DAY, document, write_raw_file

OLD_FOLDER = f"arrival_date={DAY}"
WEEK_LATER = DAY + timedelta(7)


def bronze_store_ids(lake: Lake) -> list[str]:
    rows = lake.bronze.documents().only(["locRef"]).orderBy("doc_id").collect()
    return [row.locRef for row in rows]


def test_only_changed_folders_are_compared_with_ledger(lake, monkeypatch):
    list_calls, ledger_reads = [], []
    list_files = raw.read_raw_files
    read_ledger = FileLedger.read
    monkeypatch.setattr(
        raw, "read_raw_files", lambda s, *f: list_calls.append(f) or list_files(s, *f)
    )
    monkeypatch.setattr(
        FileLedger, "read", lambda s, r: ledger_reads.append(r) or read_ledger(s, r)
    )
    for day in (DAY + timedelta(n) for n in range(5)):
        write_raw_file(lake.raw, f"arrival_date={day}/erp.json", document())
        assert land_raw_files(lake, batch_date=day).n_documents == 1
    assert land_raw_files(lake, batch_date=day).n_files == 0
    assert list(map(len, list_calls)) == [1] * 5 and not ledger_reads

    write_raw_file(lake.raw, f"{OLD_FOLDER}/forgotten.json", document())
    assert land_raw_files(lake, lake.raw, day).n_documents == 1
    assert land_raw_files(lake, batch_date=day).n_files == 0


@pytest.mark.parametrize("is_reached", [True, False])
def test_late_arriving_files_are_ingested_without_reopening_old_files(
    lake, monkeypatch, is_reached
):
    monkeypatch.setattr(files, "arrow_reaches", lambda _: is_reached)
    unchanged = write_raw_file(
        lake.raw, f"{OLD_FOLDER}/a b+%/kept.json", document(locRef="kept")
    )
    write_raw_file(
        lake.raw, f"{OLD_FOLDER}/a b+%/reused.json", document(locRef="first")
    )
    land_raw_files(lake, batch_date=DAY)
    assert land_raw_files(lake, batch_date=DAY + timedelta(6)).n_files == 0

    write_raw_file(
        lake.raw, f"{OLD_FOLDER}/a b+%/reused.json", document(locRef="again")
    )
    os.utime(
        write_raw_file(
            lake.raw, f"{OLD_FOLDER}/a b+%/é.json", document(locRef="copied")
        ),
        (9, 9),
    )
    parse = landing.parse_raw_files
    # Delete the ingested file between listing and reading, so opening it would fail the run.
    monkeypatch.setattr(
        landing, "parse_raw_files", lambda new: unchanged.unlink() or parse(new)
    )
    assert land_raw_files(lake, batch_date=WEEK_LATER).n_files == 2
    assert bronze_store_ids(lake) == ["kept", "first", "copied", "again"]


def test_trusting_folder_mtimes_skips_listing_but_detects_new_files(spark):
    lake = Lake.scratch(spark, trust_folder_times=True)
    first = write_raw_file(
        lake.raw, f"{OLD_FOLDER}/store/erp.json", document(locRef="first")
    )
    for folder in first.parents[:2]:
        os.utime(folder, (1e9, 1e9))
    land_raw_files(lake, batch_date=WEEK_LATER)

    write_raw_file(
        lake.raw, f"{OLD_FOLDER}/store/erp.json", document(locRef="written over")
    )
    assert land_raw_files(lake, batch_date=WEEK_LATER).n_files == 0
    write_raw_file(lake.raw, f"{OLD_FOLDER}/store/late.json", document(locRef="late"))
    land_raw_files(lake, batch_date=WEEK_LATER)
    assert bronze_store_ids(lake) == ["first", "written over", "late"]


def test_folder_is_rescanned_until_all_its_files_are_ingested(lake):
    def write_file_mid_run(*_) -> bool:
        write_raw_file(lake.raw, f"{OLD_FOLDER}/two.json", document(locRef="B"))
        return False

    write_raw_file(lake.raw, f"{OLD_FOLDER}/one.json", document())
    with failing(Bronze, "add_landing"), pytest.raises(OSError):
        land_raw_files(lake, batch_date=DAY)
    with failing(Bronze, "add_landing", write_file_mid_run):
        assert land_raw_files(lake, batch_date=DAY).n_files == 1
    land_raw_files(lake, batch_date=WEEK_LATER)
    assert bronze_store_ids(lake) == ["A", "B"]


def test_empty_file_mtimes_match_between_driver_and_distributed_lookups(
    lake, monkeypatch
):
    for name in ("a.json", "b +%.json"):
        write_raw_file(lake.raw, name, "")
    with monkeypatch.context() as patch:
        patch.setattr(raw, "MAX_DRIVER_LOOKUPS", 1)
        patch.delattr(files, "size_and_time")
        assert land_raw_files(lake, lake.raw, DAY).n_unreadable == 2
    assert land_raw_files(lake, lake.raw, DAY).n_files == 0


@pytest.mark.parametrize("hidden", ["_uploads", ".uploads"])
def test_upload_in_hidden_folder_is_ingested_only_after_move(lake, hidden):
    first = write_raw_file(
        lake.raw, f"{OLD_FOLDER}/first.json", document(locRef="first")
    )
    upload = write_raw_file(
        lake.raw, f"{hidden}/second.json", document(locRef="second")
    )
    land_raw_files(lake, batch_date=DAY)
    upload.rename(first.with_name(upload.name))
    land_raw_files(lake, batch_date=DAY)
    assert bronze_store_ids(lake) == ["first", "second"]
