"""Reference SQL queries that define the expected output of the batch jobs."""

from __future__ import annotations

from checklake.schemas import CHECK_FIELDS, SILVER_TABLES, get_silver_table
from checklake.sql_fragments import (
    BATCH_KEY_SQL,
    CURRENT_CHECKS_CTES,
    TABLE_SOURCES,
    any_type_mismatch,
    cast_to_text,
    latest_silver_rows,
    day,
    type_mismatch_conditions,
    parse_timestamp,
    rejected_batches_sql,
    typed_columns,
    unnest_ctes,
)

_DRIFTED_SOURCE = "bronze_drifted"
_TABLE_NAMES = str([table.name for table in SILVER_TABLES])


def _union_all_sql(queries) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def _flattened_sql(table: str, source: str = "bronze_docs") -> str:
    return f"""
    WITH {unnest_ctes(source)}
    SELECT {typed_columns(table, source)} FROM {TABLE_SOURCES[table][0]}
    WHERE ingestion_date NOT IN ({rejected_batches_sql(table, source=source)})"""


def table_as_text_sql(table: str) -> str:
    columns = (
        f'{cast_to_text(table, name)} AS "{name}"'
        for name in get_silver_table(table).column_names
    )
    return f"SELECT {', '.join(columns)} FROM silver_{table}"


def _typed_sql(table: str) -> str:
    columns, unparsed_flags = [], []
    for name in get_silver_table(table).column_names:
        expr = name
        if name.endswith(("BusDt", "busDt", "UTC", "Lcl")):
            expr = day(name) if name.endswith("Dt") else parse_timestamp(name)
            unparsed_flags.append(f"(s.{name} IS NOT NULL AND {expr} IS NULL)::INT")
        elif name.endswith("Ttl"):
            expr = f"TRY_CAST({name}::VARCHAR AS DECIMAL(18, 6))"
        columns.append(f"{expr} AS {name}")
    columns.append(f"{' + '.join(unparsed_flags)} AS n_unparsed")
    return f"SELECT {', '.join(columns)} FROM silver_{table} AS s"


def _loaded_sql(table: str) -> str:
    return f"""
    WITH {unnest_ctes()}
    SELECT {typed_columns(table)} FROM {TABLE_SOURCES[table][0]}
    WHERE ingestion_date NOT IN ({rejected_batches_sql()})"""


def _keyed_sql(table: str, *keys: str) -> str:
    relation, element, fields = TABLE_SOURCES[table]
    data_columns = (
        f'{element}."{name}"' if name in fields else f"NULL::BIGINT AS {name}"
        for name in get_silver_table(table).column_names
        if not name.startswith("guestCheck")
    )
    position_exprs = {
        "checks": "",
        "taxes": "child_pos AS tax_pos,",
        "lines": "child_pos AS line_pos,",
    }
    return f"""
    WITH {unnest_ctes()}
    SELECT doc_id, check_pos, {position_exprs[relation]} locRef, ingestion_date,
           {", ".join(("c.guestCheckId", *keys, *data_columns))}
    FROM {relation}"""


# Columns widened by the ERP upgrade, which therefore no longer have type mismatches.
_WIDENED_TYPES = {"chkNum": "BIGINT", "gstCnt": "VARCHAR"} | dict.fromkeys(
    ("dscTtl", "taxRate", "dspQty", "aggQty"), "DOUBLE"
)


def _serving_profile_after_upgrade_sql(table: str) -> str:
    """Build SQL that profiles, as text, the existing rows plus the now-valid drifted batches."""
    relation, element, _ = TABLE_SOURCES[table]
    names = get_silver_table(table).column_names
    overrides = {
        name: f"{element}.{name}::{_WIDENED_TYPES[name]}"
        for name in names
        if name in _WIDENED_TYPES
    }
    if table == "guest_checks":
        names.append("tipTtl")
        overrides |= {"tblName": "c.TblName", "tipTtl": "c.tipTtl"}
    rejected_dates_sql = " UNION ".join(
        f"SELECT ingestion_date FROM {TABLE_SOURCES[table_name][0]} WHERE {condition}"
        for table_name in TABLE_SOURCES
        for name, condition in type_mismatch_conditions(
            table_name, _DRIFTED_SOURCE
        ).items()
        if name not in _WIDENED_TYPES
    )
    select_list = ", ".join(
        f'{overrides[name] + "::VARCHAR" if name in overrides else cast_to_text(table, name)} AS "{name}"'
        for name in names
    )
    column_stats = ", ".join(
        f"""{{column_name: '{name}', position: {position}, n_rows: count(*),
            n_null: count(*) - count("{name}"), n_distinct: count(DISTINCT "{name}")}}"""
        for position, name in enumerate(names, start=1)
    )
    return f"""
    WITH {unnest_ctes(_DRIFTED_SOURCE)}, served AS (
        {table_as_text_sql(table)} UNION ALL BY NAME
        SELECT {select_list} FROM (SELECT *, {typed_columns(table, _DRIFTED_SOURCE)} FROM {relation})
        WHERE ingestion_date NOT IN ({rejected_dates_sql})
    )
    SELECT '{table}' AS table_name, unnest([{column_stats}], recursive := true) FROM served"""


SERVING_COLUMNS_AFTER_UPGRADE = _union_all_sql(
    map(_serving_profile_after_upgrade_sql, TABLE_SOURCES)
)
LOADED_GUEST_CHECKS = _loaded_sql("guest_checks")
LOADED_TAXES = _loaded_sql("taxes")
LOADED_DETAIL_LINES = _loaded_sql("detail_lines")
LOADED_MENU_ITEMS = _loaded_sql("menu_items")
KEYED_CHECKS = _keyed_sql("guest_checks")
KEYED_TAXES = _keyed_sql("taxes")
KEYED_LINES = _keyed_sql("detail_lines", "l.guestCheckLineItemId")
KEYED_ITEMS = _keyed_sql("menu_items", "l.guestCheckLineItemId")
FLAT_GUEST_CHECKS = _flattened_sql("guest_checks")
FLAT_TAXES = _flattened_sql("taxes")
FLAT_DETAIL_LINES = _flattened_sql("detail_lines")
FLAT_MENU_ITEMS = _flattened_sql("menu_items")
CONFORMED_DRIFTED_CHECKS = _flattened_sql("guest_checks", _DRIFTED_SOURCE)
LINES_FROM_BOTH_SCHEMAS = _union_all_sql(
    f"SELECT '{source}' AS source, * FROM ({_flattened_sql('detail_lines', source)})"
    for source in ("bronze_docs", _DRIFTED_SOURCE)
)
TYPED_GUEST_CHECKS = _typed_sql("guest_checks")
TYPED_DETAIL_LINES = _typed_sql("detail_lines")
GUEST_CHECKS_AS_TEXT = table_as_text_sql("guest_checks")
TAXES_AS_TEXT = table_as_text_sql("taxes")
DETAIL_LINES_AS_TEXT = table_as_text_sql("detail_lines")
MENU_ITEMS_AS_TEXT = table_as_text_sql("menu_items")
TAXES_AS_TEXT_TWICE = _union_all_sql([TAXES_AS_TEXT, TAXES_AS_TEXT])
STORED_LINES = "SELECT * FROM silver_detail_lines"
STORED_TAXES = "SELECT * FROM silver_taxes"

STORED_DRIFTED_CHECKS = f"""
WITH {unnest_ctes(_DRIFTED_SOURCE)}
SELECT * EXCLUDE (taxes, detailLines) FROM (SELECT doc_id, check_pos, unnest(c) FROM checks)"""

VALID_DRIFTED_CHECKS = f"""
WITH {unnest_ctes(_DRIFTED_SOURCE)}
SELECT {typed_columns("guest_checks", _DRIFTED_SOURCE)} FROM checks
WHERE NOT {any_type_mismatch("guest_checks", _DRIFTED_SOURCE)}"""

LATEST_SNAPSHOT = f"""
SELECT doc_id, {BATCH_KEY_SQL} AS batch_key, ingestion_date, locRef, curUTC,
       coalesce(len(guestChecks), 0) AS n_checks,
       coalesce(list_sum([len(c.taxes) FOR c IN guestChecks]), 0)::BIGINT AS n_taxes,
       coalesce(list_sum([len(c.detailLines) FOR c IN guestChecks]), 0)::BIGINT AS n_lines
FROM bronze_docs WHERE ingestion_date = (SELECT max(ingestion_date) FROM bronze_docs)"""

ITEMS_WITH_LINE_KINDS = f"""
WITH {unnest_ctes(_DRIFTED_SOURCE)},
items AS (
    SELECT ingestion_date, l.menuItem.miNum, l.menuItem.modFlag, l.menuItem.inclTax,
           l.menuItem.activeTaxes, l.discount.dscNum, l.serviceCharge.svcChgNum,
           l.tenderMedia.tmedNum, l.errorCode
    FROM lines
)
SELECT miNum::INT AS miNum, modFlag, inclTax, activeTaxes, NULL::INT AS prcLvl,
       dscNum::INT AS discount, svcChgNum::INT AS serviceCharge, tmedNum::INT AS enderMedia,
       errorCode::INT AS errorCode
FROM (
    SELECT * FROM items WHERE ingestion_date NOT IN (
        SELECT ingestion_date FROM items
        WHERE greatest(miNum, dscNum, svcChgNum, tmedNum, errorCode) > 2147483647
           OR least(miNum, dscNum, svcChgNum, tmedNum, errorCode) < -2147483648
    )
)"""

BATCH_LOAD_TOTALS = f"""
WITH {unnest_ctes()},
amounts AS (
    SELECT ingestion_date, 'guest_checks' AS table_name, 1 AS n, c.chkTtl AS amount FROM checks
    UNION ALL SELECT ingestion_date, 'taxes', 1, t.taxCollTtl FROM taxes
    UNION ALL SELECT ingestion_date, 'detail_lines', 1, l.aggTtl FROM lines
    UNION ALL SELECT ingestion_date, 'menu_items', 1, l.menuItem.inclTax FROM lines
    UNION ALL SELECT ingestion_date, unnest({_TABLE_NAMES}), 0, 0 FROM bronze_docs
), judged AS (SELECT *, ingestion_date NOT IN ({rejected_batches_sql()}) AS loaded FROM amounts)
SELECT {BATCH_KEY_SQL} AS batch_key, table_name, if(loaded, 'loaded', 'rejected') AS status,
       if(loaded, sum(n), 0)::BIGINT AS n_rows, if(loaded, sum(amount), 0) AS amount
FROM judged GROUP BY ingestion_date, table_name, loaded"""

ROWS_AFTER_BACKFILL = f"WITH {unnest_ctes()}, rejected AS ({rejected_batches_sql()}) " + _union_all_sql(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER (NOT added) AS rows_before,
           count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
           count(DISTINCT row({", ".join(get_silver_table(table).column_names)})) AS distinct_rows
    FROM (
        SELECT *, false AS added FROM silver_{table}
        UNION ALL
        SELECT {typed_columns(table)}, true
        FROM {relation} ANTI JOIN rejected USING (ingestion_date)
    )""" for table, (relation, _, _) in TABLE_SOURCES.items()
)

CATALOG_COLUMNS = _union_all_sql(
    f"""SELECT '{table.name}' AS table_name, '{column.name}' AS column_name, {position} AS position,
        '{column.type.simpleString()}' AS data_type, true AS nullable, count(*) AS n_rows
        FROM silver_{table.name}"""
    for table in SILVER_TABLES
    for position, column in enumerate(table.columns, start=1)
)

SERVING_COLUMNS = _union_all_sql(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS position,
        count(*) AS n_rows, count(*) - count(v) AS n_null,
        coalesce(sum(length(v)), 0)::BIGINT AS n_chars, min(v) AS min_text, max(v) AS max_text
        FROM (SELECT {cast_to_text(table.name, name)} AS v FROM silver_{table.name})"""
    for table in SILVER_TABLES
    for position, name in enumerate(table.column_names, start=1)
)

DOCUMENT_SIZES = """
SELECT doc_id, ingestion_date, locRef, curUTC, len(guestChecks) AS n_checks,
       coalesce(list_sum([len(c.detailLines) FOR c IN guestChecks]), 0)::BIGINT AS n_lines,
       coalesce(list_sum([length(c.tblName) FOR c IN guestChecks]), 0)::BIGINT AS label_chars,
       list_max([list_max([l.guestCheckLineItemId FOR l IN c.detailLines]) FOR c IN guestChecks])
           AS max_line_id
FROM bronze_docs"""


def _quarantined_sql(table: str) -> str:
    bad_column_exprs = (
        f"if({condition}, '{name}', NULL)"
        for name, condition in type_mismatch_conditions(table, _DRIFTED_SOURCE).items()
    )
    return f"""
    SELECT '{table}' AS table_name, doc_id, check_pos,
           {0 if table == "guest_checks" else "child_pos"} AS child_pos,
           concat_ws(',', {", ".join(bad_column_exprs)}) AS bad_columns
    FROM {TABLE_SOURCES[table][0]} WHERE {any_type_mismatch(table, _DRIFTED_SOURCE)}"""


QUARANTINED_ROWS = f"WITH {unnest_ctes(_DRIFTED_SOURCE)} " + _union_all_sql(
    map(_quarantined_sql, TABLE_SOURCES)
)

LINES_WITH_PARENT_KEYS = f"""
WITH {unnest_ctes()}
SELECT doc_id, check_pos, child_pos AS line_pos, locRef, ingestion_date, c.guestCheckId,
       c.lastUpdatedUTC, c.rvcNum AS check_rvcNum, l.guestCheckLineItemId, l.rvcNum AS line_rvcNum,
       l.aggQty, l.aggTtl, l.menuItem.miNum, coalesce(len(c.taxes), 0) AS n_check_taxes
FROM lines"""

CHECKS_AFTER_UPSERT = f"""
WITH {unnest_ctes()},
candidates AS (
    SELECT *, NULL::BIGINT AS doc_id, NULL::INT AS check_pos, false AS from_bronze
    FROM ({latest_silver_rows("guest_checks", "guestCheckId", "lastUpdatedUTC")})
    UNION ALL
    SELECT {typed_columns("guest_checks")}, doc_id, check_pos, true
    FROM checks WHERE c.guestCheckId IS NOT NULL AND NOT {any_type_mismatch("guest_checks")}
)
SELECT {", ".join(CHECK_FIELDS)},
       CASE WHEN NOT from_bronze THEN 'kept'
            WHEN bool_and(from_bronze) OVER (PARTITION BY guestCheckId) THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY guestCheckId
    ORDER BY lastUpdatedUTC DESC NULLS LAST, from_bronze DESC, doc_id DESC, check_pos DESC
) = 1"""

CURRENT_LINES = f"""
WITH {CURRENT_CHECKS_CTES}
SELECT c.guestCheckId, line_pos, c.lastUpdatedUTC, l.guestCheckLineItemId, l.aggQty, l.aggTtl,
       l.menuItem.miNum
FROM current_lines WHERE l IS NOT NULL"""

CURRENT_TAXES = f"""
WITH {CURRENT_CHECKS_CTES}
SELECT c.guestCheckId, tax_pos, c.lastUpdatedUTC, t.taxNum, t.txblSlsTtl, t.taxCollTtl, t.taxRate,
       t.type
FROM current_taxes WHERE t IS NOT NULL"""

VERSION_HISTORY = f"""
WITH {unnest_ctes()},
versions AS (
    SELECT *, count(*) OVER same AS n_sent, min(ingestion_date) OVER same AS first_ingested
    FROM checks WHERE c.guestCheckId IS NOT NULL AND c.lastUpdatedUTC IS NOT NULL
    WINDOW same AS (PARTITION BY c.guestCheckId, c.lastUpdatedUTC)
    QUALIFY row_number() OVER (same ORDER BY doc_id DESC, check_pos DESC) = 1
)
SELECT c.guestCheckId, (row_number() OVER w)::INT AS version_no, c.lastUpdatedUTC AS valid_from,
       lead(c.lastUpdatedUTC) OVER w AS valid_to, n_sent, first_ingested, c.clsdFlag, c.chkTtl,
       coalesce(len(c.detailLines), 0) AS n_lines
FROM versions WINDOW w AS (PARTITION BY c.guestCheckId ORDER BY c.lastUpdatedUTC)"""

ROWS_AFTER_COMPACTION = _union_all_sql(
    f"""
    SELECT '{table}' AS table_name, {day(date_column)} AS business_date, sum(n)::BIGINT AS rows_before,
           sum(if({id_column} IS NULL, n, 1))::BIGINT AS rows_after, count(DISTINCT {id_column}) AS n_ids
    FROM (SELECT *, count(*) AS n FROM silver_{table} GROUP BY ALL) GROUP BY ALL"""
    for table, id_column, date_column in (
        ("guest_checks", "guestCheckId", "opnBusDt"),
        ("detail_lines", "guestCheckLineItemId", "busDt"),
    )
)

# DuckDB would parse an ID like 9007199254740993.0 as a double, so strip the trailing ".0" first.
CHECKS_FROM_CHAIN_FILES = r"""
WITH files AS (
    SELECT file_id, strftime(max(arrived_at), '%Y%m%d') AS batch_key, regexp_replace(
        string_agg(text, '' ORDER BY block_no, block_id), '("guestCheckId": *\d+)\.0\b', '\1', 'g'
    ) AS body
    FROM raw_chain_blocks GROUP BY file_id
), lists AS (
    SELECT file_id, batch_key, CASE
        WHEN NOT json_valid(body) THEN NULL
        WHEN json_type(body) = 'OBJECT' THEN [body::JSON] ELSE json_extract(body, '$[*]')
    END AS docs
    FROM files
), documents AS (
    SELECT file_id, batch_key, generate_subscripts(docs, 1)::INT AS doc_pos, unnest(docs) AS doc
    FROM lists WHERE list_bool_and([json_type(doc) = 'OBJECT' FOR doc IN docs])
), heads AS (
    SELECT * EXCLUDE (doc), doc ->> 'locRef' AS locRef, doc ->> 'curUTC' AS curUTC,
           json_extract(doc, '$.guestChecks[*]') AS listed
    FROM documents
), checks AS (
    SELECT * EXCLUDE (listed), generate_subscripts(listed, 1)::INT AS check_pos, unnest(listed) AS c
    FROM heads
)
SELECT file_id, doc_pos, check_pos, batch_key, locRef, curUTC,
       (c ->> 'guestCheckId')::BIGINT AS guestCheckId, c ->> 'tblName' AS tblName,
       (c ->> 'chkTtl')::DOUBLE AS chkTtl, (c ->> 'tipTtl')::DOUBLE AS tipTtl,
       coalesce(json_array_length(c, '$.taxes'), 0)::BIGINT AS n_taxes,
       coalesce(json_array_length(c, '$.detailLines'), 0)::BIGINT AS n_lines
FROM checks"""
