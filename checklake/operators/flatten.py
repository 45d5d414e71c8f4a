"""Flatten nested documents into typed tables.

Each table is a scan, one generator per array and a projection, so its rows are never shuffled.
Sibling arrays are never exploded together, which avoids a cross product of taxes and lines.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.functions.conversion import Conversion, any_of, convert
from checklake.functions.fields import MISSING, Field, identifier, literal
from checklake.schemas import CHECKS, CHECKS_BEFORE, INT, Table, TableColumn

OnTypeMismatch = Literal["fail", "skip", "null"]


class ExplodedDocuments:
    """Documents exploded to one row per element of a table's innermost array.

    A null or empty array produces no rows, and a null element produces a row of nulls. A document
    stored in sections produces the same rows and positions as the unsplit document.
    """

    def __init__(self, documents: DataFrame, table: Table):
        offset = (
            f"coalesce({CHECKS_BEFORE}, 0)"
            if CHECKS_BEFORE in documents.columns
            else "0"
        )
        self.rows = (
            documents if table.reads_checks else documents.where(f"{offset} = 0")
        )
        self._document = Field.row(documents.schema)
        self._elements: dict[str, Field] = {}
        self._positions: dict[str, Field] = {}
        for depth, level in enumerate(table.levels):
            array_field = self.locate(level.path).as_list()
            index_col = f"_index_{depth}"
            element_col = f"_element_{depth}"
            self.rows = self.rows.selectExpr(
                "*", f"posexplode({array_field.sql}) AS ({index_col}, {element_col})"
            )
            self._elements[level.path] = Field(
                element_col, array_field.type.elementType
            )
            first_position = f"{offset} + 1" if level == CHECKS else "1"
            self._positions[level.position] = Field(
                f"({index_col} + {first_position})", INT
            )
        self.conversions: dict[str, Conversion] = {
            column.name: convert(self.locate(column.source), column.type)
            for column in table.columns
        }

    def locate(self, path: str | None) -> Field:
        """Resolve a dotted path from the document root, using the row's exploded array elements."""
        if path is None:
            return MISSING
        if path in self._positions:
            return self._positions[path]
        for array_path, element in reversed(self._elements.items()):
            if path == array_path:
                return element
            if path.startswith(f"{array_path}."):
                return element.at(path.removeprefix(f"{array_path}."))
        return self._document.at(path)

    @property
    def has_misfit(self) -> str:
        return any_of([c.misfit for c in self.conversions.values()]) or "false"

    def bad_columns(self, in_any_row: bool = False) -> str:
        """Build SQL listing the columns with a type mismatch, in table order.

        Checks the current row, or every row of a group if `in_any_row` is set.
        """
        name_exprs = [
            f"CASE WHEN {f'bool_or({mismatch})' if in_any_row else mismatch} THEN {literal(name)} END"
            for name, (_, mismatch) in self.conversions.items()
            if mismatch
        ]
        return (
            f"array_compact(array({', '.join(name_exprs) or 'CAST(NULL AS STRING)'}))"
        )


def flatten(
    documents: DataFrame, table: Table, on_misfit: OnTypeMismatch = "fail"
) -> DataFrame:
    """Flatten documents into the table's rows, using its declared column order and types.

    Fields are matched by exact name: missing ones are null and undeclared ones are dropped.
    Depending on `on_misfit`, a type mismatch fails the job, drops the row or becomes null.
    """
    if on_misfit not in ("fail", "skip", "null"):
        raise ValueError(f"on_misfit is 'fail', 'skip' or 'null'; got {on_misfit!r}")
    exploded = ExplodedDocuments(documents, table)
    df = exploded.rows
    if on_misfit == "skip":
        df = df.where(f"NOT {exploded.has_misfit}")
    select_exprs = []
    for name, (value, mismatch) in exploded.conversions.items():
        if mismatch and on_misfit == "fail":
            error_message = literal(f"A value does not fit {table.name}.{name}")
            value = f"CASE WHEN {mismatch} THEN raise_error({error_message}) ELSE {value} END"
        select_exprs.append(f"{value} AS {identifier(name)}")
    return df.selectExpr(*select_exprs)


def flatten_with_faults(documents: DataFrame, table: Table) -> DataFrame:
    """Flatten documents, replacing type mismatches with null and appending `_day` and `_faults`.

    `_faults` lists the mismatched columns, such as "chkNum,gstCnt".
    """
    exploded = ExplodedDocuments(documents, table)
    select_exprs = (
        f"{c.value} AS {identifier(name)}" for name, c in exploded.conversions.items()
    )
    fault_exprs = (
        f"CASE WHEN {mismatch} THEN {literal(name)} END"
        for name, (_, mismatch) in exploded.conversions.items()
        if mismatch
    )
    concat_args = ", ".join(["','", *fault_exprs])
    return exploded.rows.selectExpr(
        *select_exprs, "ingestion_date _day", f"concat_ws({concat_args}) _faults"
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, on_misfit: OnTypeMismatch = "fail"
) -> DataFrame:
    """Conform an already flat DataFrame to `schema`, using the same rules as `flatten`."""
    columns = tuple(
        TableColumn(field.name, field.dataType, field.name) for field in schema
    )
    return flatten(df, Table("the target", (), columns), on_misfit)


def misfit_rows(documents: DataFrame, table: Table) -> DataFrame:
    """Return each row with a type mismatch: its location, bad columns and original values as JSON.

    `child_pos` is the position among the check's taxes or lines, and 0 for a check itself.
    """
    exploded = ExplodedDocuments(documents, table)
    check_pos, *child_pos = (
        exploded.locate(level.position).sql for level in table.levels
    )
    struct_args = ", ".join(
        f"{literal(column.name)}, {exploded.locate(column.source).sql}"
        for column in table.columns
    )
    return exploded.rows.where(exploded.has_misfit).selectExpr(
        f"{literal(table.name)} AS table_name",
        "ingestion_date",
        "doc_id",
        f"{check_pos} AS check_pos",
        f"{child_pos[0] if child_pos else 0} AS child_pos",
        f"{exploded.bad_columns()} AS bad_columns",
        f"to_json(named_struct({struct_args})) AS original_values",
    )


def batch_totals(documents: DataFrame, table: Table) -> DataFrame:
    """Return the table's row count, control total and mismatched columns per `ingestion_date`."""
    exploded = ExplodedDocuments(documents, table)
    amount = exploded.conversions.get(table.control_amount, Conversion("0"))
    return exploded.rows.groupBy("ingestion_date").agg(
        F.expr(f"{literal(table.name)} AS table_name"),
        F.expr("count(*) AS n_rows"),
        F.expr(f"CAST(coalesce(sum({amount.value}), 0) AS DOUBLE) AS amount"),
        F.expr(f"{exploded.bad_columns(in_any_row=True)} AS bad_columns"),
    )
