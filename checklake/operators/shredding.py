"""Shred arbitrary JSON into linked flat tables: one for the documents and one per array."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from checklake.functions.fields import Field, identifier
from checklake.operators.json_documents import disambiguate_names
from checklake.operators.json_shapes import (
    LIST,
    OBJECT,
    FieldPath,
    Shape,
    to_dotted_path,
    infer_scalar_type,
)
from checklake.session import union_all

ROOT_PATH = "$"
LINK_COLUMNS = ("row_key", "parent_key", "position")


class FlatTable(NamedTuple):
    """A table whose leading columns are `row_key`, `parent_key` and a 1-based `position`."""

    path: str
    parent_path: str | None
    rows: DataFrame


def shred_documents(documents: DataFrame, shape: Shape) -> list[FlatTable]:
    """Shred document `part`s into flat tables. Each document needs a unique string `row_key`.

    Nested objects become columns named `outer_inner`, and scalar array elements go in a `value`
    column. A child's key is its parent's key followed by its position, so linking needs no join.
    A path that is reached through both an array and an object produces a single table, whose
    parent is the nearest enclosing table.
    """
    root_df = documents.selectExpr(
        "row_key",
        "string(NULL) AS parent_key",
        "int(NULL) AS position",
        "part",
        "document value",
    )
    tables_by_path: dict[str, list[FlatTable]] = {}
    for table in _build_flat_tables(root_df, shape, ROOT_PATH, None):
        tables_by_path.setdefault(table.path, []).append(table)
    return list(map(_union_flat_tables, tables_by_path.values()))


def _union_flat_tables(tables: list[FlatTable]) -> FlatTable:
    dtypes_by_column: dict[str, set[str]] = {}
    for name, dtype in (column for table in tables for column in table.rows.dtypes):
        dtypes_by_column.setdefault(name.lower(), set()).add(dtype)

    def cast_conflicts_to_string(df: DataFrame) -> DataFrame:
        conflicting_cols = (
            name for name in df.columns if len(dtypes_by_column[name.lower()]) > 1
        )
        return df.withColumns(
            {name: F.col(identifier(name)).cast("string") for name in conflicting_cols}
        )

    deepest_table = max(
        tables,
        key=lambda t: 0 if t.parent_path in (None, ROOT_PATH) else len(t.parent_path),
    )
    return deepest_table._replace(
        rows=union_all(
            (cast_conflicts_to_string(t.rows) for t in tables), fill_missing=True
        )
    )


def _build_flat_tables(
    df: DataFrame, shape: Shape, path: str, parent_path: str | None
) -> Iterator[FlatTable]:
    nodes = list(_walk_fields(shape, Field("value", VariantType()), ()))
    scalar_nodes = [node for node in nodes if _has_scalars(node.shape)]
    names = disambiguate_names(
        ["_".join(node.route) or "value" for node in scalar_nodes], taken=LINK_COLUMNS
    )
    select_exprs = [
        f"{_scalar_sql(node)} AS {identifier(name)}"
        for node, name in zip(scalar_nodes, names, strict=True)
    ]
    yield FlatTable(
        path, parent_path, df.where("part = 0").selectExpr(*LINK_COLUMNS, *select_exprs)
    )

    for node in nodes:
        if LIST in node.shape.kinds:
            explode_sql = f"posexplode({node.value.as_list().sql}) AS (index, value)"
            # Each part after the head holds a single element, whose position is the part number.
            position_sql = "index + greatest(part, 1)"
            elements_df = df.selectExpr(
                "row_key AS parent_key", "part", explode_sql
            ).selectExpr(
                f"concat_ws('/', parent_key, {position_sql}) AS row_key",
                "parent_key",
                f"{position_sql} AS position",
                "0 AS part",
                "value",
            )
            yield from _build_flat_tables(
                elements_df, node.shape.element, _child_path(path, node.route), path
            )


class _FieldNode(NamedTuple):
    route: FieldPath
    shape: Shape
    value: Field


def _walk_fields(
    shape: Shape, value: Field, field_path: FieldPath
) -> Iterator[_FieldNode]:
    """Yield a value and all its nested fields, without descending into arrays."""
    yield _FieldNode(field_path, shape, value)
    for name, member in sorted(shape.members.items()):
        yield from _walk_fields(member, value.child(name), (*field_path, name))


def _has_scalars(shape: Shape) -> bool:
    return not shape.kinds or bool(shape.kinds - {OBJECT, LIST})


def _scalar_sql(node: _FieldNode) -> str:
    type_names = node.shape.kinds
    value_sql = node.value.sql
    cast_sql = f"try_cast({value_sql} AS {infer_scalar_type(type_names - {OBJECT, LIST}).simpleString()})"
    if type_names & {OBJECT, LIST}:
        return f"if(schema_of_variant({value_sql}) RLIKE '^(OBJECT|ARRAY)', NULL, {cast_sql})"
    return cast_sql


def _child_path(path: str, field_path: FieldPath) -> str:
    if not field_path:
        return f"{path}[]"
    return (
        to_dotted_path(field_path)
        if path == ROOT_PATH
        else f"{path}.{to_dotted_path(field_path)}"
    )
