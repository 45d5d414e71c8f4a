"""Schemas for the ERP document and the four flat Silver tables derived from it.

A document is a single response from one store::

    {curUTC, locRef, guestChecks: [{..., taxes: [{...}], detailLines: [{..., menuItem: {...}}]}]}
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()

# ERP fields and their Silver types, in column order. Names are case-sensitive.
CHECK_FIELDS = {
    "guestCheckId": BIGINT,
    "chkNum": INT,
    "opnBusDt": STRING,
    "opnUTC": STRING,
    "opnLcl": STRING,
    "clsdBusDt": STRING,
    "clsdUTC": STRING,
    "clsdLcl": STRING,
    "lastTransUTC": STRING,
    "lastTransLcl": STRING,
    "lastUpdatedUTC": STRING,
    "lastUpdatedLcl": STRING,
    "clsdFlag": BOOLEAN,
    "gstCnt": INT,
    "subTtl": DOUBLE,
    "nonTxblSlsTtl": DOUBLE,
    "chkTtl": DOUBLE,
    "dscTtl": INT,
    "payTtl": DOUBLE,
    "balDueTtl": DOUBLE,
    "rvcNum": INT,
    "otNum": INT,
    "ocNum": INT,
    "tblNum": INT,
    "tblName": STRING,
    "empNum": INT,
    "numSrvcRd": INT,
    "numChkPrntd": INT,
}
TAX_FIELDS = {
    "taxNum": INT,
    "txblSlsTtl": DOUBLE,
    "taxCollTtl": DOUBLE,
    "taxRate": INT,
    "type": INT,
}
LINE_FIELDS = {
    "guestCheckLineItemId": BIGINT,
    "rvcNum": INT,
    "dtlOtNum": INT,
    "dtlOcNum": INT,
    "lineNum": INT,
    "dtlId": INT,
    "detailUTC": STRING,
    "detailLcl": STRING,
    "lastUpdateUTC": STRING,
    "lastUpdateLcl": STRING,
    "busDt": STRING,
    "wsNum": INT,
    "dspTtl": DOUBLE,
    "dspQty": INT,
    "aggTtl": DOUBLE,
    "aggQty": INT,
    "chkEmpId": BIGINT,
    "chkEmpNum": INT,
    "svcRndNum": INT,
    "seatNum": INT,
}
ITEM_FIELDS = {
    "miNum": INT,
    "modFlag": BOOLEAN,
    "inclTax": DOUBLE,
    "activeTaxes": STRING,
    "prcLvl": INT,
}
# Maps the last four int columns of menu_items, spelled as downstream consumers expect, to the
# detail line fields that can populate them. The daily load leaves them null.
LINE_KIND_FIELDS = {
    "discount": "discount.dscNum",
    "serviceCharge": "serviceCharge.svcChgNum",
    "enderMedia": "tenderMedia.tmedNum",
    "errorCode": "errorCode",
}


@dataclass(frozen=True)
class NestingLevel:
    """An array in the document and the column that holds each element's 1-based position."""

    path: str
    position: str


@dataclass(frozen=True)
class TableColumn:
    """A column and its dotted source path in the document. A column with no source is null."""

    name: str
    type: DataType
    source: str | None


@dataclass(frozen=True)
class Table:
    """A flat table with one row per element of the innermost array in `levels`.

    `control_amount` names the column that a load sums as a control total alongside its row count.
    """

    name: str
    levels: tuple[NestingLevel, ...]
    columns: tuple[TableColumn, ...]
    control_amount: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def reads_checks(self) -> bool:
        paths = [level.path for level in self.levels] + [
            c.source or "" for c in self.columns
        ]
        return any(path.partition(".")[0] == CHECKS.path for path in paths)

    def with_columns(self, *columns: TableColumn) -> Table:
        return replace(self, columns=self.columns + columns)

    def keeping(self, predicate: Callable[[TableColumn], bool]) -> Table:
        return replace(self, columns=tuple(filter(predicate, self.columns)))

    def without_text(self) -> Table:
        """Drop string columns: they accept any value, so type checks need not read them."""
        return self.keeping(lambda column: column.type != STRING)


def _build_columns(
    parent_path: str, fields: dict[str, DataType]
) -> tuple[TableColumn, ...]:
    return tuple(
        TableColumn(name, dtype, f"{parent_path}.{name}")
        for name, dtype in fields.items()
    )


def _build_struct(fields: dict[str, DataType], **nested: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in (fields | nested).items()]
    )


def map_scalar_types(dtype: DataType, func: Callable[[DataType], DataType]) -> DataType:
    """Recursively apply `func` to every scalar type in `dtype`, preserving its nesting."""
    if isinstance(dtype, ArrayType):
        return ArrayType(map_scalar_types(dtype.elementType, func))
    if isinstance(dtype, StructType):
        return _build_struct(
            {field.name: map_scalar_types(field.dataType, func) for field in dtype}
        )
    return func(dtype)


def widen_integers(dtype: DataType) -> DataType:
    """Widen every int in `dtype` to bigint, matching how Bronze stores integers."""
    return map_scalar_types(dtype, lambda scalar: BIGINT if scalar == INT else scalar)


CHECKS = NestingLevel("guestChecks", "check_pos")
CHECK_TAXES = NestingLevel("guestChecks.taxes", "tax_pos")
CHECK_LINES = NestingLevel("guestChecks.detailLines", "line_pos")
# Bronze splits a document with a very large number of checks into several rows (sections). This
# column holds each section's offset: the number of checks in the preceding sections.
CHECKS_BEFORE = "checks_before"

CHECK_SCHEMA = _build_struct(
    CHECK_FIELDS,
    taxes=ArrayType(_build_struct(TAX_FIELDS)),
    detailLines=ArrayType(
        _build_struct(LINE_FIELDS, menuItem=_build_struct(ITEM_FIELDS))
    ),
)
DOCUMENT_SCHEMA = _build_struct(
    {"curUTC": STRING, "locRef": STRING}, guestChecks=ArrayType(CHECK_SCHEMA)
)

DOC_ID = TableColumn("doc_id", BIGINT, "doc_id")
STORE = TableColumn("locRef", STRING, "locRef")
INGESTION_DATE = TableColumn("ingestion_date", DATE, "ingestion_date")
CHECK_POS = TableColumn(CHECKS.position, INT, CHECKS.position)

GUEST_CHECKS = Table(
    "guest_checks", (CHECKS,), _build_columns(CHECKS.path, CHECK_FIELDS), "chkTtl"
)
TAXES = Table(
    "taxes",
    (CHECKS, CHECK_TAXES),
    _build_columns(CHECK_TAXES.path, TAX_FIELDS),
    "taxCollTtl",
)
DETAIL_LINES = Table(
    "detail_lines",
    (CHECKS, CHECK_LINES),
    _build_columns(CHECK_LINES.path, LINE_FIELDS),
    "aggTtl",
)
_BASE_MENU_ITEMS = Table(
    "menu_items",
    (CHECKS, CHECK_LINES),
    _build_columns(f"{CHECK_LINES.path}.menuItem", ITEM_FIELDS),
    "inclTax",
)
MENU_ITEMS = _BASE_MENU_ITEMS.with_columns(
    *(TableColumn(name, INT, None) for name in LINE_KIND_FIELDS)
)
MENU_ITEMS_WITH_LINE_KINDS = _BASE_MENU_ITEMS.with_columns(
    *(
        TableColumn(name, INT, f"{CHECK_LINES.path}.{source}")
        for name, source in LINE_KIND_FIELDS.items()
    )
)

SILVER_TABLES = (GUEST_CHECKS, TAXES, DETAIL_LINES, MENU_ITEMS)
# For lakes that are not partitioned by batch but still need each row's ingestion date.
DATED_TABLES = tuple(table.with_columns(INGESTION_DATE) for table in SILVER_TABLES)


def get_silver_table(name: str) -> Table:
    """Return the Silver table definition with the given name."""
    for table in SILVER_TABLES:
        if table.name == name:
            return table
    table_names = ", ".join(table.name for table in SILVER_TABLES)
    raise LookupError(f"Unknown table {name!r}; the tables are {table_names}")


def with_parent_keys(table: Table) -> Table:
    """Prepend store, batch, parent ID and position columns, and widen the other ints to bigint.

    `doc_id` and the positions uniquely identify a row even when the ERP IDs are null or duplicated.
    """
    key_columns = [
        DOC_ID,
        *(TableColumn(level.position, INT, level.position) for level in table.levels),
    ]
    key_columns += [STORE, INGESTION_DATE]
    key_columns.append(
        TableColumn("guestCheckId", BIGINT, f"{CHECKS.path}.guestCheckId")
    )
    if CHECK_LINES in table.levels:
        line_id = "guestCheckLineItemId"
        key_columns.append(
            TableColumn(line_id, BIGINT, f"{CHECK_LINES.path}.{line_id}")
        )
    data_columns = [
        replace(c, type=widen_integers(c.type))
        for c in table.columns
        if c not in key_columns
    ]
    return replace(table, columns=(*key_columns, *data_columns))
