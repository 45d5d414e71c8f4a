"""Deduplicate checks to their latest version.

The ERP resends a check whenever it changes, and sometimes when it has not. The current version is
the one with the greatest `lastUpdatedUTC` string; ties go to the later document, then to the later
array position. Deduplication uses aggregations, so each task reduces its own rows before the
shuffle, and a check that was sent millions of times does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from checklake.functions.fields import prune_schema
from checklake.operators.aggregates import summarize
from checklake.schemas import (
    CHECK_SCHEMA,
    CHECK_POS,
    CHECKS,
    DOC_ID,
    INGESTION_DATE,
    STORE,
    Table,
    TableColumn,
    widen_integers,
)

CHECK_ID = "guestCheckId"
VERSION_ORDER = ("lastUpdatedUTC", "doc_id", "check_pos")


def build_versions_table(*fields: str) -> Table:
    """Define a table with one row per occurrence of a check, holding its lineage and `fields`.

    A dotted path such as `detailLines.aggTtl` keeps the array, pruned to the requested fields.
    """
    check_schema = prune_schema(
        widen_integers(CHECK_SCHEMA), [CHECK_ID, "lastUpdatedUTC", *fields]
    )
    check_columns = (
        TableColumn(f.name, f.dataType, f"{CHECKS.path}.{f.name}") for f in check_schema
    )
    return Table(
        "check_versions",
        (CHECKS,),
        (DOC_ID, CHECK_POS, STORE, INGESTION_DATE, *check_columns),
    )


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key by `order_by`, breaking ties on the remaining columns.

    Nulls sort lowest. `aggregates` are SQL expressions evaluated over all rows of the key, and they
    replace any columns of the same name.
    """
    other_columns = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    latest_expr = f"max(struct({', '.join([*order_by, *other_columns])}))"
    return summarize(df, keys, _newest=latest_expr, **aggregates).selectExpr(
        *keys, "_newest.*", *aggregates
    )


def select_versions_with_id(
    versions_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the ID, ordering columns and `columns` of the versions with a non-null ID."""
    return versions_df.where(f"{CHECK_ID} IS NOT NULL").select(
        CHECK_ID, *VERSION_ORDER, *columns
    )


def get_current_checks(versions_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the ID and `columns` of each check's current version, excluding null IDs.

    The columns are computed before the shuffle, so the arrays they summarise are not shuffled.
    """
    return newest(
        select_versions_with_id(versions_df, *columns), [CHECK_ID], VERSION_ORDER
    ).drop(*VERSION_ORDER)


def get_latest_rows(
    history_df: DataFrame, key: str, updated_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per ID of a Silver table, which has no document ID as a tiebreaker.

    Ties go to the greatest row, comparing columns in table order. Columns after the last required
    one cannot affect the result, so they are pruned.
    """
    last_index = max(
        history_df.columns.index(name) for name in (key, updated_column, *columns)
    )
    with_id_df = history_df.where(f"{key} IS NOT NULL").select(
        history_df.columns[: last_index + 1]
    )
    return newest(with_id_df, [key], [updated_column]).select(key, *columns)
