"""Shared fragments for the reference SQL that defines each package's expected job output.

The SQL uses the DuckDB dialect and reads exported tables by name. It favors clarity over speed and
shares no logic with the Spark jobs, so tests can compare the two implementations.
"""

from __future__ import annotations

from checklake.schemas import (
    BIGINT,
    BOOLEAN,
    CHECK_FIELDS,
    DOUBLE,
    INT,
    ITEM_FIELDS,
    LINE_FIELDS,
    TAX_FIELDS,
    get_silver_table,
)

BATCH_KEY_SQL = "strftime(ingestion_date, '%Y%m%d')"

# Maps each Silver table to its source CTE (defined below), the struct in that CTE, and its fields.
TABLE_SOURCES = {
    "guest_checks": ("checks", "c", CHECK_FIELDS),
    "taxes": ("taxes", "t", TAX_FIELDS),
    "detail_lines": ("lines", "l", LINE_FIELDS),
    "menu_items": ("lines", "l.menuItem", ITEM_FIELDS),
}
# Declared fields that the ERP stopped sending after its upgrade.
_DROPPED_COLUMNS = {"bronze_drifted": {"tblName", "numChkPrntd", "seatNum", "prcLvl"}}


def unnest_ctes(source: str = "bronze_docs") -> str:
    """Build the `checks`, `taxes` and `lines` CTEs, with elements aliased as `c`, `t` and `l`."""
    return f"""
    checks AS (
        SELECT doc_id, locRef, ingestion_date,
               generate_subscripts(guestChecks, 1)::INT AS check_pos, unnest(guestChecks) AS c
        FROM {source}
    ), taxes AS (
        SELECT *, generate_subscripts(c.taxes, 1)::INT AS child_pos, unnest(c.taxes) AS t
        FROM checks
    ), lines AS (
        SELECT *, generate_subscripts(c.detailLines, 1)::INT AS child_pos,
               unnest(c.detailLines) AS l
        FROM checks
    )"""


CURRENT_CHECKS_CTES = f"""{unnest_ctes()},
    current AS (
        SELECT * FROM checks WHERE c.guestCheckId IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY c.guestCheckId
            ORDER BY c.lastUpdatedUTC DESC NULLS LAST, doc_id DESC, check_pos DESC
        ) = 1
    ), current_lines AS (
        SELECT *, generate_subscripts(c.detailLines, 1)::INT AS line_pos, unnest(c.detailLines) AS l
        FROM current
    ), current_taxes AS (
        SELECT *, generate_subscripts(c.taxes, 1)::INT AS tax_pos, unnest(c.taxes) AS t
        FROM current
    )"""


def latest_silver_rows(table: str, key: str, updated_column: str) -> str:
    """Select the latest row per key of a Silver table, breaking ties by all columns descending."""
    order_by = ", ".join(
        f"{c} DESC NULLS LAST"
        for c in (updated_column, *get_silver_table(table).column_names)
    )
    return f"""
        SELECT * FROM silver_{table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"""


def amount(expr: str) -> str:
    return f"coalesce(TRY_CAST({expr}::VARCHAR AS DECIMAL(18, 2)), 0)"


def total(expr: str, where: str = "true") -> str:
    return f"coalesce(sum({amount(expr)}) FILTER ({where}), 0)::DECIMAL(18, 2)"


def _parse_strict(expr: str, pattern: str) -> str:
    parsed = f"try_strptime({expr}, '{pattern}')"
    is_valid = f"year({parsed}) BETWEEN 1 AND 9999 AND strftime({parsed}, '{pattern}') = {expr}"
    return f"(CASE WHEN {is_valid} THEN {parsed} END)"


def day(expr: str) -> str:
    return f"{_parse_strict(expr, '%Y-%m-%d')}::DATE"


def parse_timestamp(expr: str) -> str:
    return _parse_strict(expr, "%Y-%m-%dT%H:%M:%S")


def cast_to_text(table: str, column: str) -> str:
    if get_silver_table(table).schema[column].dataType == BOOLEAN:
        return f"""CASE "{column}" WHEN true THEN 'True' WHEN false THEN 'False' END"""
    return f'"{column}"::VARCHAR'


def _source_column(table: str, column: str, source: str) -> str:
    _, element, fields = TABLE_SOURCES[table]
    is_missing = column not in fields or column in _DROPPED_COLUMNS.get(source, ())
    return "NULL" if is_missing else f'{element}."{column}"'


def type_mismatch_conditions(table: str, source: str = "bronze_docs") -> dict[str, str]:
    """Map each numeric column to a predicate matching values that do not fit its declared type."""
    conditions = {}
    for column, data_type in TABLE_SOURCES[table][2].items():
        value = _source_column(table, column, source)
        is_number = rf"regexp_full_match({value}::VARCHAR, '-?[0-9]+(\.[0-9]+)?')"
        number = f"TRY_CAST({value} AS DOUBLE)"
        is_valid = f"(typeof({value}) <> 'VARCHAR' OR {is_number})"
        if data_type in (INT, BIGINT):
            limit = 2**31 if data_type == INT else 2**63
            is_valid += f" AND {number} = floor({number}) AND {number} >= {-limit}"
            is_valid += f" AND {number} < {limit}" if data_type == INT else ""
        if data_type in (INT, BIGINT, DOUBLE):
            conditions[column] = (
                f"({value} IS NOT NULL AND NOT coalesce({is_valid}, false))"
            )
    return conditions


def any_type_mismatch(table: str, source: str = "bronze_docs") -> str:
    return f"({' OR '.join(type_mismatch_conditions(table, source).values())})"


def typed_columns(table: str, source: str = "bronze_docs") -> str:
    """Cast a table's columns to their declared types. Intended for rows without type mismatches."""
    return ", ".join(
        f'TRY_CAST({_source_column(table, c.name, source)} AS {c.type.simpleString()}) AS "{c.name}"'
        for c in get_silver_table(table).columns
    )


def rejected_batches_sql(*tables: str, source: str = "bronze_docs") -> str:
    """Select the ingestion dates with a type mismatch in any of `tables` (default: all tables)."""
    return " UNION ".join(
        f"SELECT ingestion_date FROM {TABLE_SOURCES[table][0]} WHERE {any_type_mismatch(table, source)}"
        for table in tables or TABLE_SOURCES
    )
