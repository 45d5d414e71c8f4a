"""Incremental upserts into tables that hold the current version of each check.

Each merge reads and rewrites only the files containing its input ids, and commits atomically.
Merges are idempotent: replaying documents or merging late-arriving older versions is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checklake.operators.versions import (
    CHECK_ID,
    VERSION_ORDER,
    get_latest_rows,
    select_versions_with_id,
    newest,
    build_versions_table,
)
from checklake.schemas import CHECK_POS, DOC_ID, GUEST_CHECKS, TAX_FIELDS, Table
from checklake.session import persisted
from checklake.sources.dataset import read_bronze, read_silver, resolve_stored_table
from checklake.sources.documents import Documents
from checklake.sources.scratch import new_scratch_folder
from checklake.sources.versioned import (
    RegionChange,
    KeyedTableSpec,
    RewriteRegion,
    VersionedStore,
)


def build_checks_table(table: Table = GUEST_CHECKS) -> KeyedTableSpec:
    """Build the current-checks table spec from the Silver `table`'s columns plus lineage columns."""
    columns = ", ".join(
        f"{column.name} {column.type.simpleString()}" for column in table.columns
    )
    lineage_columns = "doc_id bigint, check_pos int, in_history boolean"
    return KeyedTableSpec("checks", f"{columns}, {lineage_columns}", CHECK_ID)


CHECKS = build_checks_table()
# Tracks a check even if its current version has no child rows, so stale versions are still ignored.
VERSIONS = KeyedTableSpec(
    "versions",
    "guestCheckId bigint, lastUpdatedUTC string, doc_id bigint, check_pos int",
    CHECK_ID,
)
LINES = KeyedTableSpec(
    "lines",
    "guestCheckId bigint, line_pos int, lastUpdatedUTC string, guestCheckLineItemId bigint, "
    "aggQty bigint, aggTtl double, miNum bigint",
    CHECK_ID,
)
TAXES = KeyedTableSpec(
    "taxes",
    "guestCheckId bigint, tax_pos int, lastUpdatedUTC string, taxNum bigint, txblSlsTtl double, "
    "taxCollTtl double, taxRate bigint, type bigint",
    CHECK_ID,
)

_CHILD_FIELDS = (
    "detailLines.guestCheckLineItemId",
    "detailLines.aggQty",
    "detailLines.aggTtl",
    "detailLines.menuItem.miNum",
    *(f"taxes.{name}" for name in TAX_FIELDS),
)


def bootstrap_checks(
    store: VersionedStore, history: DataFrame, table: Table = GUEST_CHECKS
) -> None:
    """Initialize an empty store with the latest row for each check id in the Silver history."""
    if store.version:
        raise ValueError(f"{store.location} already holds checks")
    latest_df = get_latest_rows(
        history, CHECK_ID, "lastUpdatedUTC", table.column_names[1:]
    )
    lineage_exprs = (
        "bigint(NULL) AS doc_id",
        "int(NULL) AS check_pos",
        "true AS in_history",
    )
    empty_region = RewriteRegion(build_checks_table(table), (), history.count())
    store.commit(RegionChange(empty_region, latest_df.selectExpr("*", *lineage_exprs)))


def merge_checks(
    store: VersionedStore, documents: Documents, table: Table = GUEST_CHECKS
) -> None:
    """Upsert the documents' checks, skipping those with a null id or a type mismatch.

    Historical rows have no `doc_id`, so a version from a document takes precedence on a tie.
    """
    versions_df = documents.flatten(
        table.with_columns(DOC_ID, CHECK_POS), on_misfit="skip"
    )
    incoming_df = versions_df.where(f"{CHECK_ID} IS NOT NULL").selectExpr(
        "*", "false AS in_history"
    )
    affected_region = store.region(
        build_checks_table(table), _select_check_ids(documents)
    )
    candidates_df = store.read(affected_region).unionByName(incoming_df)
    merged_df = newest(
        candidates_df, [CHECK_ID], VERSION_ORDER, in_history="bool_or(in_history)"
    )
    store.commit(RegionChange(affected_region, merged_df))


def merge_children(store: VersionedStore, documents: Documents) -> None:
    """Replace all lines and taxes of each check that has a newer version with that version's."""
    versions_df = documents.flatten(build_versions_table(*_CHILD_FIELDS))
    incoming_df = select_versions_with_id(
        versions_df, "detailLines", "taxes"
    ).selectExpr("*", "false AS stored")
    affected_region = store.region(VERSIONS, _select_check_ids(documents))
    stored_df = store.read(affected_region).selectExpr("*", "true AS stored")
    candidates_df = stored_df.unionByName(incoming_df, allowMissingColumns=True)

    with persisted(
        newest(candidates_df, [CHECK_ID], [*VERSION_ORDER, "stored"])
    ) as latest_df:
        changed_df = latest_df.where("NOT stored")
        lines_df = _explode_children(changed_df, "detailLines", "line_pos").selectExpr(
            "*", "menuItem.miNum"
        )
        taxes_df = _explode_children(changed_df, "taxes", "tax_pos")

        def build_change(table: KeyedTableSpec, children_df: DataFrame) -> RegionChange:
            region = store.region(table, changed_df)
            unchanged_df = store.read(region).join(
                changed_df.select(CHECK_ID), CHECK_ID, "anti"
            )
            return RegionChange(
                region, unchanged_df.unionByName(children_df.selectExpr(*table.columns))
            )

        store.commit(
            RegionChange(affected_region, latest_df),
            build_change(LINES, lines_df),
            build_change(TAXES, taxes_df),
        )


def _select_check_ids(documents: Documents) -> DataFrame:
    ids_df = documents.flatten(
        GUEST_CHECKS.keeping(lambda c: c.name == CHECK_ID), on_misfit="null"
    )
    return ids_df.where(f"{CHECK_ID} IS NOT NULL")


def _explode_children(
    checks_df: DataFrame, array_column: str, position_column: str
) -> DataFrame:
    exploded_df = checks_df.selectExpr(
        CHECK_ID, "lastUpdatedUTC", f"posexplode({array_column}) AS (i, child)"
    )
    return exploded_df.where("child IS NOT NULL").selectExpr(
        CHECK_ID, f"i + 1 AS {position_column}", "lastUpdatedUTC", "child.*"
    )


def guest_checks_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert Bronze into the history and return the current checks with each one's merge action.

    The checks use the latest Silver schema, so a new `location` is required after a migration.
    """
    table, _ = resolve_stored_table(spark, data_dir, GUEST_CHECKS)
    store = VersionedStore(
        spark, location or new_scratch_folder(spark, "current_checks")
    )
    if not store.version:
        bootstrap_checks(store, read_silver(spark, data_dir, table), table)
    merge_checks(store, read_bronze(spark, data_dir), table)
    action_expr = """CASE
        WHEN NOT in_history THEN 'inserted' WHEN doc_id IS NULL THEN 'kept' ELSE 'updated'
    END"""
    return store.read(build_checks_table(table)).selectExpr(
        *table.column_names, f"{action_expr} AS action"
    )


def check_lines_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the earlier batches, then the later ones, and return the current check lines."""
    store = VersionedStore(
        spark, location or new_scratch_folder(spark, "current_children")
    )
    for period_documents in read_bronze(spark, data_dir).split_by_date(2):
        merge_children(store, period_documents)
    return store.read(LINES)
