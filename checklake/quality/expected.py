"""Reference SQL queries that define the expected results of the data quality audits."""

from __future__ import annotations

from checklake.schemas import BOOLEAN, SILVER_TABLES, STRING, TableColumn
from checklake.sql_fragments import (
    BATCH_KEY_SQL,
    CURRENT_CHECKS_CTES,
    TABLE_SOURCES,
    amount,
    day,
    type_mismatch_conditions,
    parse_timestamp,
    total,
    unnest_ctes,
)

BATCH_CALENDAR = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE
           AS ingestion_date
    FROM bronze_docs
)
SELECT ingestion_date AS batch_date, {BATCH_KEY_SQL} AS batch_key, count(doc_id) > 0 AS has_snapshot,
       count(doc_id) AS n_docs, count(DISTINCT locRef) AS n_stores
FROM calendar LEFT JOIN bronze_docs USING (ingestion_date) GROUP BY ingestion_date"""


def _violations_sql(source: str) -> str:
    mismatches_sql = " UNION ALL ".join(
        f"SELECT ingestion_date, doc_id, '{table}' AS table_name, '{column}' AS column_name "
        f"FROM {relation} WHERE {condition}"
        for table, (relation, _, _) in TABLE_SOURCES.items()
        for column, condition in type_mismatch_conditions(table, source).items()
    )
    return f"""(
    WITH {unnest_ctes(source)}
    SELECT '{source}' AS source, {BATCH_KEY_SQL} AS batch_key, table_name, column_name,
           count(*) AS n_bad, count(DISTINCT doc_id) AS n_docs, min(doc_id) AS first_doc_id
    FROM ({mismatches_sql}) GROUP BY ALL)"""


TYPE_VIOLATIONS = (
    f"{_violations_sql('bronze_docs')} UNION ALL {_violations_sql('bronze_drifted')}"
)

LATE_ARRIVALS = f"""
WITH {unnest_ctes()},
appearances AS (
    SELECT ingestion_date, locRef, c.guestCheckId AS id, {day("c.opnBusDt")} AS business_date,
           min(ingestion_date) OVER (PARTITION BY c.guestCheckId) AS first_seen
    FROM checks WHERE c.guestCheckId IS NOT NULL
)
SELECT ingestion_date, business_date, (ingestion_date - business_date)::INT AS days_late,
       count(*) AS n_versions, count(DISTINCT id) AS n_checks,
       count(DISTINCT id) FILTER (first_seen = ingestion_date) AS n_new,
       count(DISTINCT locRef) AS n_stores
FROM appearances GROUP BY ingestion_date, business_date"""

DELIVERY_GAPS = f"""
WITH {unnest_ctes()},
covered AS (
    SELECT DISTINCT locRef, {day("c.opnBusDt")} AS d FROM checks
    WHERE locRef IS NOT NULL AND d IS NOT NULL
), calendar AS (
    SELECT locRef,
           unnest(generate_series(min(d), (SELECT max(d) FROM covered), INTERVAL 1 DAY))::DATE AS d
    FROM covered GROUP BY locRef
), uncovered AS (
    SELECT *, d - (row_number() OVER (PARTITION BY locRef ORDER BY d))::INT AS run
    FROM calendar ANTI JOIN covered USING (locRef, d)
)
SELECT locRef, min(d) AS gap_start, max(d) AS gap_end, count(*)::INT AS n_days,
       max(d) = (SELECT max(d) FROM covered) AS is_ongoing
FROM uncovered GROUP BY locRef, run"""

UNBALANCED_CHECKS = f"""
WITH {CURRENT_CHECKS_CTES},
line_totals AS (
    SELECT c.guestCheckId AS id, {total("l.aggTtl")} AS lines FROM current_lines GROUP BY 1
)
SELECT c.guestCheckId, locRef, {amount("c.chkTtl")} AS check_total,
       (coalesce(line_totals.lines, 0) + {amount("c.dscTtl")})::DECIMAL(18, 2) AS expected_total,
       (check_total - expected_total)::DECIMAL(18, 2) AS line_gap,
       (check_total - {amount("c.payTtl")} - {amount("c.balDueTtl")})::DECIMAL(18, 2) AS payment_gap
FROM current LEFT JOIN line_totals ON id = c.guestCheckId
WHERE abs(line_gap) > 0.01 OR abs(payment_gap) > 0.01"""

UNBALANCED_TAXES = f"""
WITH {CURRENT_CHECKS_CTES},
entries AS (
    SELECT e.c.guestCheckId, tax_pos, t.taxNum, t.taxRate::HUGEINT AS rate,
           {amount("t.txblSlsTtl")} AS taxable, {amount("t.taxCollTtl")} AS collected,
           (SELECT {total("l.aggTtl")} FROM current_lines AS own
            WHERE own.c.guestCheckId = e.c.guestCheckId AND list_contains(
                [trim(piece, ' ') FOR piece IN string_split(l.menuItem.activeTaxes, ',')],
                e.t.taxNum::VARCHAR)) AS line_base
    FROM current_taxes AS e WHERE t IS NOT NULL
), tested AS (
    SELECT *, CASE WHEN rate >= 0 THEN (
        sign(taxable) * ((abs(taxable::DECIMAL(38, 2) * 200)::HUGEINT * rate + 100 + rate)
                         // (200 + 2 * rate)) * 0.01)::DECIMAL(18, 2) END AS expected
    FROM entries
)
SELECT guestCheckId, tax_pos, taxNum, taxable, line_base, collected, expected FROM tested
WHERE expected IS NULL OR abs(expected - collected) > 0.01 OR abs(line_base - taxable) > 0.01"""


def _column_profile_sql(table: str, column: TableColumn) -> str:
    text_sql = "v" if column.type == STRING else "NULL::VARCHAR"
    number_sql = "NULL::DOUBLE" if column.type in (STRING, BOOLEAN) else "v::DOUBLE"
    blank_count_sql = (
        "count(*) FILTER (trim(v, ' ') = '')"
        if column.type == STRING
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS n_rows,
           count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct, {blank_count_sql} AS n_blank,
           max(length({text_sql}))::INT AS max_length,
           min({number_sql}) FILTER (isfinite({number_sql})) AS min_number,
           max({number_sql}) FILTER (isfinite({number_sql})) AS max_number
    FROM (SELECT "{column.name}" AS v FROM silver_{table})"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table.name, column)
    for table in SILVER_TABLES
    for column in table.columns
)

TIMESTAMP_PAIRS = f"""
WITH pairs AS (
    SELECT 'opn' AS pair, opnUTC AS utc, opnLcl AS lcl FROM silver_guest_checks
    UNION ALL SELECT 'clsd', clsdUTC, clsdLcl FROM silver_guest_checks
    UNION ALL SELECT 'lastTrans', lastTransUTC, lastTransLcl FROM silver_guest_checks
    UNION ALL SELECT 'lastUpdated', lastUpdatedUTC, lastUpdatedLcl FROM silver_guest_checks
    UNION ALL SELECT 'detail', detailUTC, detailLcl FROM silver_detail_lines
    UNION ALL SELECT 'lastUpdate', lastUpdateUTC, lastUpdateLcl FROM silver_detail_lines
), judged AS (
    SELECT pair, date_diff('second', {parse_timestamp("utc")}, {parse_timestamp("lcl")}) AS ahead,
           CASE WHEN utc IS NULL AND lcl IS NULL THEN 'absent'
                WHEN ahead IS NULL THEN 'invalid'
                WHEN ahead % 900 = 0 AND ahead BETWEEN -43200 AND 50400 THEN 'ok'
                ELSE 'implausible' END AS status
    FROM pairs
)
SELECT pair, status, if(status = 'ok', ahead // 60, NULL)::INT AS offset_minutes, count(*) AS n_rows
FROM judged GROUP BY ALL"""

DUPLICATE_DELIVERIES = """
SELECT file_id, first_value(file_id) OVER w AS first_file_id,
       (row_number() OVER w - 1)::INT AS copy_no,
       arrived_at::DATE = (first_value(arrived_at) OVER w)::DATE AS same_batch
FROM raw_files WHERE body <> ''
WINDOW w AS (PARTITION BY body ORDER BY arrived_at, file_id)
QUALIFY copy_no > 0"""
