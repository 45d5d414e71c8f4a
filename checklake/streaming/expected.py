"""Reference SQL for the expected contents of the live tables once all documents have arrived."""

from __future__ import annotations

from checklake.sql_fragments import CURRENT_CHECKS_CTES, parse_timestamp, total

CURRENT_CHECKS_SQL = f"""
WITH {CURRENT_CHECKS_CTES},
received AS (
    SELECT c.guestCheckId AS id, count(*) AS n_received, min(ingestion_date) AS first_ingested
    FROM checks GROUP BY 1
)
SELECT c.guestCheckId, doc_id, locRef, c.lastUpdatedUTC, c.clsdFlag, c.chkTtl, c.payTtl,
       c.balDueTtl, n_received, first_ingested
FROM current JOIN received ON id = c.guestCheckId"""

HOURLY_SALES_SQL = f"""
WITH {CURRENT_CHECKS_CTES}
SELECT locRef, date_trunc('hour', {parse_timestamp("c.clsdUTC")}) AS hour_start, count(*) AS n_checks,
       {total("c.chkTtl")} AS net_sales
FROM current WHERE c.clsdFlag AND {parse_timestamp("c.clsdUTC")} IS NOT NULL GROUP BY 1, 2"""

STORE_SILENCES_SQL = f"""
WITH answers AS (
    SELECT DISTINCT locRef, {parse_timestamp("curUTC")} AS silent_from FROM bronze_docs
    WHERE locRef IS NOT NULL AND silent_from IS NOT NULL
)
SELECT *, lead(silent_from) OVER (PARTITION BY locRef ORDER BY silent_from) AS silent_to,
       date_diff('second', silent_from, silent_to) AS silent_seconds
FROM answers QUALIFY silent_seconds > 26 * 3600"""
