"""Tests for repeated, out-of-order and interrupted upserts."""

from __future__ import annotations

import pytest

from checklake.plans import expected, merging
from checklake.plans.compaction import COMPACTION_TARGETS, compact_table
from checklake.plans.merging import CHECKS, LINES, TAXES, merge_checks, merge_children
from checklake.sources import versioned
from checklake.sources.dataset import read_bronze, read_silver
from checklake.sources.documents import Documents
from checklake.sources.versioned import RegionChange, KeyedTableSpec, VersionedStore
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import make_bronze_df, check, document, make_bronze_rows, line


@pytest.fixture
def store(spark, tmp_path) -> VersionedStore:
    return VersionedStore(spark, str(tmp_path / "store"))


def make_documents(spark, doc_id: int, *checks) -> Documents:
    return Documents.of(
        make_bronze_df(spark, make_bronze_rows(document(*checks), first_id=doc_id))
    )


def reopen_store(store) -> VersionedStore:
    return VersionedStore(store.spark, store.location)


def test_upsert_is_idempotent(spark, awkward_dir, store):
    for _ in range(2):
        merged_df = merging.guest_checks_upsert(spark, awkward_dir, store.location)
        assert_matches_sql(merged_df, expected.CHECKS_AFTER_UPSERT, awkward_dir)


def test_child_merges_are_order_independent_and_idempotent(spark, awkward_dir, store):
    early, middle, late = read_bronze(spark, awkward_dir).split_by_date(3)
    for period in (late, early, late, middle):
        merge_children(store, period)
    assert_matches_sql(store.read(LINES), expected.CURRENT_LINES, awkward_dir)
    assert_matches_sql(store.read(TAXES), expected.CURRENT_TAXES, awkward_dir)


def test_stale_version_does_not_restore_deleted_child_rows(spark, store):
    empty_check = check(
        lastUpdatedUTC="2025-03-05T00:00:00", detailLines=[], taxes=None
    )
    for doc_id, version in enumerate(
        [check(), empty_check, check(detailLines=[line(), line()])]
    ):
        merge_children(store, make_documents(spark, doc_id, version))
    assert store.read(LINES).isEmpty() and store.read(TAXES).isEmpty()


def test_merge_of_consecutive_ids_rewrites_only_affected_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 20)
    merge_checks(store, make_documents(spark, 1, *map(check, range(200))))
    files_before = set(store.whole(CHECKS).files)
    corrections = [check(check_id, chkTtl=5.0) for check_id in (3, 198)]
    merge_checks(
        store, make_documents(spark, 2, *corrections, *map(check, range(200, 210)))
    )

    assert (
        len(files_before) == 10
        and len(files_before - set(store.whole(CHECKS).files)) == 2
    )
    assert len(store.superseded_files()) == 2
    totals_df = store.read(CHECKS).select("guestCheckId", "chkTtl")
    assert_same_rows(
        totals_df, [(n, 5.0 if n in (3, 198) else 11.0) for n in range(210)]
    )


def test_file_count_stays_bounded_over_many_commits(spark, store):
    table = KeyedTableSpec("ids", "id bigint", "id")
    max_file_count = 0
    ids = [2**63 - 1, -(2**63), *range(48)]
    for new_id in ids:
        new_df = spark.sql(f"SELECT {new_id}L AS id")
        region = store.region(table, new_df)
        store.commit(RegionChange(region, store.read(region).union(new_df)))
        max_file_count = max(max_file_count, len(store.whole(table).files))
    assert max_file_count <= versioned.MAX_SMALL_FILES + 1
    assert_same_rows(reopen_store(store).read(table), [(new_id,) for new_id in ids])


def test_single_batch_is_split_into_two_periods(spark):
    documents = Documents.of(
        make_bronze_df(spark, make_bronze_rows(document(), document(), document()))
    )
    assert [period.whole().count() for period in documents.split_by_date(2)] == [2, 1]


def test_interrupted_merge_leaves_tables_unchanged(spark, store, monkeypatch):
    original_write = VersionedStore._write

    def fail_on_taxes_write(self, change, name):
        if change.region.table is TAXES:
            raise OSError("storage unreachable")
        return original_write(self, change, name)

    merge_children(store, make_documents(spark, 1, check()))
    rows_before = to_tuples(store.read(LINES).toArrow())
    updates = make_documents(spark, 2, check(detailLines=[line(), line()]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedStore, "_write", fail_on_taxes_write)
        merge_children(store, updates)
    assert_same_rows(reopen_store(store).read(LINES), rows_before)

    merge_children(reopen_store(store), updates)
    assert reopen_store(store).read(LINES).count() == 2


def test_stale_writer_fails_on_commit_conflict(spark, store):
    merge_checks(reopen_store(store), make_documents(spark, 1, check(1)))
    with pytest.raises(FileExistsError):
        merge_checks(store, make_documents(spark, 2, check(2)))
    assert_same_rows(reopen_store(store).read(CHECKS).select("guestCheckId"), [(1,)])


def test_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    target = COMPACTION_TARGETS[0]
    history_df = read_silver(spark, awkward_dir, target.table)
    compacted_df = compact_table(history_df, target, str(tmp_path / "once"))
    recompacted_df = compact_table(
        compacted_df.drop("business_date"), target, str(tmp_path / "twice")
    )

    assert compacted_df.columns == [*history_df.columns, "business_date"]
    assert compacted_df.count() < history_df.count()
    assert compacted_df.drop("business_date").exceptAll(history_df).isEmpty()
    assert_same_rows(recompacted_df, to_tuples(compacted_df.toArrow()))
    assert (tmp_path / "once" / "business_date=2025-03-09").is_dir()
