"""Reference SQL queries that define the expected output of each report."""

from __future__ import annotations

from checklake.sql_fragments import (
    CURRENT_CHECKS_CTES,
    amount,
    latest_silver_rows,
    day,
    parse_timestamp,
    total,
    unnest_ctes,
)

_CLOSED_CHECKS_CTE = f"""{CURRENT_CHECKS_CTES},
closed AS (
    SELECT *, {day("c.opnBusDt")} AS business_date FROM current
    WHERE c.clsdFlag AND business_date IS NOT NULL
)"""

DAILY_STORE_SALES = f"""
WITH {_CLOSED_CHECKS_CTE},
check_taxes AS (
    SELECT c.guestCheckId AS id, {total("t.taxCollTtl")} AS tax FROM current_taxes GROUP BY 1
)
SELECT locRef, business_date, count(*) AS n_checks, coalesce(sum(c.gstCnt), 0)::BIGINT AS n_guests,
       coalesce(sum(len(c.detailLines)), 0)::BIGINT AS n_lines, {total("c.chkTtl")} AS net_sales,
       {total("c.dscTtl")} AS discounts, {total("tax")} AS tax_collected,
       net_sales::DOUBLE / count(*) AS avg_check
FROM closed LEFT JOIN check_taxes ON id = c.guestCheckId GROUP BY locRef, business_date"""

SALES_TREND = f"""
WITH {_CLOSED_CHECKS_CTE},
days AS (SELECT locRef, business_date AS d, {total("c.chkTtl")} AS sales FROM closed GROUP BY ALL),
calendar AS (
    SELECT locRef, min(d) AS first_day,
           unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS today
    FROM days GROUP BY locRef
)
SELECT calendar.locRef, today AS business_date, {total("sales", "d = today")} AS net_sales,
       {total("sales", "d BETWEEN today - 6 AND today")} AS sales_7d,
       if(today - 7 < first_day, NULL,
          net_sales - {total("sales", "d = today - 7")})::DECIMAL(18, 2) AS week_change,
       {total("sales", "d BETWEEN date_trunc('month', today) AND today")} AS month_to_date
FROM calendar JOIN days ON calendar.locRef IS NOT DISTINCT FROM days.locRef
GROUP BY calendar.locRef, today, first_day"""

HOURLY_DEMAND = f"""
WITH {CURRENT_CHECKS_CTES},
opened AS (SELECT *, {parse_timestamp("c.opnLcl")} AS opened_at FROM current WHERE opened_at IS NOT NULL)
SELECT locRef, isodow(opened_at)::INT AS weekday, hour(opened_at)::INT AS hour,
       count(*) AS n_checks, count(DISTINCT opened_at::DATE) AS n_days,
       coalesce(sum(c.gstCnt), 0)::BIGINT AS n_guests, {total("c.chkTtl")} AS sales,
       count(*) / sum(count(*)) OVER (PARTITION BY locRef) AS check_share
FROM opened GROUP BY 1, 2, 3"""

SALES_ROLLUP = f"""
WITH closed AS (
    SELECT *, {day("opnBusDt")} AS business_date
    FROM ({latest_silver_rows("guest_checks", "guestCheckId", "lastUpdatedUTC")})
    WHERE clsdFlag AND business_date IS NOT NULL
)
SELECT (grouping(business_date) + grouping(rvcNum) + grouping(otNum))::INT AS level,
       business_date, rvcNum, otNum, count(*) AS n_checks,
       coalesce(sum(gstCnt), 0)::BIGINT AS n_guests, {total("chkTtl")} AS net_sales,
       {total("dscTtl")} AS discounts
FROM closed GROUP BY ROLLUP (business_date, rvcNum, otNum)"""

EMPLOYEE_SALES = f"""
SELECT chkEmpId, count(*) AS n_lines, count(DISTINCT {day("busDt")}) AS n_days,
       count(*) FILTER (aggQty < 0) AS n_cancelled,
       {total("aggTtl", "aggQty < 0")} AS cancelled_amount, {total("aggTtl")} AS net_sales,
       n_cancelled / n_lines AS cancel_rate
FROM ({latest_silver_rows("detail_lines", "guestCheckLineItemId", "lastUpdateUTC")})
GROUP BY chkEmpId"""

TAX_SUMMARY = f"""
WITH {CURRENT_CHECKS_CTES}
SELECT locRef, date_trunc('month', {day("c.opnBusDt")})::DATE AS month, t.taxNum, t.taxRate,
       count(DISTINCT c.guestCheckId) AS n_checks, {total("t.txblSlsTtl")} AS taxable_sales,
       {total("t.taxCollTtl")} AS tax_collected,
       (taxable_sales - tax_collected)::DECIMAL(18, 2) AS sales_net_of_tax
FROM current_taxes WHERE c.clsdFlag AND {day("c.opnBusDt")} IS NOT NULL AND t IS NOT NULL
GROUP BY 1, 2, 3, 4"""

BEST_SELLERS = f"""
WITH {CURRENT_CHECKS_CTES},
items AS (
    SELECT locRef, l.menuItem.miNum, {total("l.aggTtl")} AS net_sales,
           coalesce(sum(l.aggQty), 0)::BIGINT AS quantity,
           count(DISTINCT c.guestCheckId) AS n_checks
    FROM current_lines
    WHERE c.clsdFlag AND l.menuItem.miNum IS NOT NULL AND l.menuItem.modFlag IS NOT TRUE
    GROUP BY 1, 2
)
SELECT locRef,
       (row_number() OVER (PARTITION BY locRef ORDER BY net_sales DESC, miNum))::INT AS item_rank,
       miNum, net_sales, quantity, n_checks
FROM items QUALIFY item_rank <= 10"""

PRICE_PERIODS = f"""
WITH {CURRENT_CHECKS_CTES},
priced AS (
    SELECT l.menuItem.miNum, l.menuItem.prcLvl, {day("l.busDt")} AS d,
           ({amount("l.aggTtl")}::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           sign(cents) * ((2 * abs(cents) + l.aggQty) // (2 * l.aggQty::HUGEINT)) AS price
    FROM current_lines
    WHERE l.menuItem.miNum IS NOT NULL AND l.menuItem.prcLvl IS NOT NULL AND l.aggQty > 0
      AND isfinite(l.aggTtl) AND d IS NOT NULL
), days AS (
    SELECT miNum, prcLvl, d, price FROM priced GROUP BY miNum, prcLvl, d, price
    QUALIFY row_number() OVER (PARTITION BY miNum, prcLvl, d ORDER BY count(*) DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY miNum, prcLvl ORDER BY d)
            - row_number() OVER (PARTITION BY miNum, prcLvl, price ORDER BY d) AS run
    FROM days
)
SELECT miNum, prcLvl, min(d) AS first_day, max(d) AS last_day,
       (price * 0.01)::DECIMAL(18, 2) AS unit_price, count(*) AS n_days
FROM runs GROUP BY miNum, prcLvl, price, run"""

ITEM_DIMENSION = """
WITH lines AS (
    SELECT *, [trim(p, ' ')::INT FOR p IN string_split(coalesce(activeTaxes, ''), ',')
               IF regexp_full_match(trim(p, ' '), '[0-9]{1,9}')] AS taxes
    FROM silver_menu_items WHERE miNum IS NOT NULL
)
SELECT miNum, count(*) AS n_lines,
       if(count(modFlag) = 0, NULL, count(*) FILTER (modFlag) > count(*) FILTER (NOT modFlag))
           AS is_modifier,
       min(prcLvl) AS min_price_level, max(prcLvl) AS max_price_level,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(taxes)))), ','), '')
           AS tax_nums,
       count(*) FILTER (len(taxes) = 0) AS n_untaxed
FROM lines GROUP BY miNum"""

_BASKETS_CTE = f"""{CURRENT_CHECKS_CTES},
baskets AS (
    SELECT DISTINCT c.guestCheckId AS id, l.menuItem.miNum AS item FROM current_lines
    WHERE l.aggQty > 0 AND l.menuItem.modFlag IS NOT TRUE AND l.menuItem.miNum IS NOT NULL
), basket_count AS (SELECT count(DISTINCT id) AS n FROM baskets)"""

PAIR_AFFINITY = f"""
WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM baskets)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / a.n AS confidence, count(*) * (FROM basket_count) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 5"""

FREQUENT_ITEM_SETS = f"""
WITH RECURSIVE {_BASKETS_CTE},
frequent (items, ids) AS (
    SELECT [item], list(id) FROM baskets
    GROUP BY item HAVING count(*) >= greatest(5, (FROM basket_count) / 1000)
    UNION ALL
    SELECT list_append(items, item), list(id)
    FROM (SELECT items, unnest(ids) AS id FROM frequent) JOIN baskets USING (id)
    WHERE item > items[-1]
    GROUP BY items, item HAVING count(*) >= greatest(5, (FROM basket_count) / 1000)
)
SELECT array_to_string(items, ',') AS item_set, len(items)::INT AS n_items, len(ids) AS n_baskets,
       len(ids) / (FROM basket_count) AS support
FROM frequent WHERE len(items) > 1"""

_VISITS_CTE = f"""{CURRENT_CHECKS_CTES},
visits AS (
    SELECT locRef, c.guestCheckId AS id, c.tblNum, {day("c.opnBusDt")} AS business_date,
           {parse_timestamp("c.opnUTC")} AS opened, {parse_timestamp("c.clsdUTC")} AS closed
    FROM current WHERE c.clsdFlag AND closed >= opened
)"""

PEAK_OCCUPANCY = f"""
WITH {_VISITS_CTE},
lasting AS (SELECT * FROM visits WHERE closed > opened AND business_date IS NOT NULL),
at_opening AS (
    SELECT a.locRef, a.business_date, a.opened, count(*) AS n_open
    FROM lasting AS a JOIN lasting AS b
      ON a.locRef IS NOT DISTINCT FROM b.locRef AND a.business_date = b.business_date
     AND b.opened <= a.opened AND a.opened < b.closed
    GROUP BY a.id, a.locRef, a.business_date, a.opened
)
SELECT locRef, business_date, count(*) AS n_checks, max(n_open) AS peak_open,
       first(opened ORDER BY n_open DESC, opened) AS peak_at
FROM at_opening GROUP BY ALL"""

TABLE_TURNOVER = f"""
WITH {_VISITS_CTE},
seated AS (
    SELECT *, max(closed) OVER (
        PARTITION BY locRef, tblNum ORDER BY opened, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS taken_until
    FROM visits WHERE tblNum IS NOT NULL
)
SELECT locRef, tblNum, count(*) AS n_checks, count(DISTINCT business_date) AS n_days,
       median(date_diff('second', opened, closed)) AS median_seconds,
       sum(greatest(date_diff('second', greatest(opened, taken_until), closed), 0))::BIGINT
           AS occupied_seconds
FROM seated GROUP BY ALL"""

OPEN_CHECKS = f"""
WITH {CURRENT_CHECKS_CTES}
SELECT c.guestCheckId, locRef, c.empNum, {day("c.opnBusDt")} AS business_date,
       ((SELECT max(ingestion_date) FROM bronze_docs) - business_date)::INT AS days_open,
       {amount("c.balDueTtl")} AS balance_due
FROM current WHERE NOT c.clsdFlag"""

SALES_FACT = f"""
WITH {CURRENT_CHECKS_CTES},
weighed AS (
    SELECT c.guestCheckId, line_pos::INT AS line_pos, locRef, {day("c.opnBusDt")} AS business_date,
           l.menuItem.miNum, l.chkEmpId, l.aggQty, {amount("l.aggTtl")} AS gross,
           ({amount("c.dscTtl")}::DECIMAL(30, 2) * 100)::HUGEINT AS owed,
           (greatest(gross, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS weight,
           nullif(sum(weight) OVER (PARTITION BY c.guestCheckId), 0) AS weights
    FROM current_lines WHERE c.clsdFlag AND l IS NOT NULL
), cut AS (
    SELECT *, abs(owed) * weight // weights AS share, abs(owed) * weight % weights AS remainder
    FROM weighed
), spread AS (
    SELECT *, row_number() OVER (PARTITION BY guestCheckId ORDER BY remainder DESC, line_pos)
                  <= abs(owed) - sum(share) OVER (PARTITION BY guestCheckId) AS goes_up,
           (sign(owed) * coalesce(share + goes_up::INT, 0))::DECIMAL(30, 0) * 0.01 AS discount
    FROM cut
)
SELECT guestCheckId, line_pos, locRef, business_date, miNum, chkEmpId, aggQty,
       gross::DECIMAL(18, 2) AS gross, discount::DECIMAL(18, 2) AS discount,
       (gross + discount)::DECIMAL(18, 2) AS net
FROM spread"""

SALES_RESTATEMENTS = f"""
WITH {unnest_ctes()},
batches AS (SELECT DISTINCT ingestion_date AS batch FROM bronze_docs),
known AS (
    SELECT *, {day("c.opnBusDt")} AS business_date
    FROM batches JOIN checks ON ingestion_date <= batch WHERE c.guestCheckId IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch, c.guestCheckId
        ORDER BY c.lastUpdatedUTC DESC NULLS LAST, doc_id DESC, check_pos DESC
    ) = 1
), figures AS (
    SELECT batch, locRef, business_date, count(*) AS n, {total("c.chkTtl")} AS sales FROM known
    WHERE c.clsdFlag AND business_date IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT batches.batch, days.*, coalesce(n, 0) AS n, coalesce(sales, 0) AS sales
    FROM batches CROSS JOIN (SELECT DISTINCT locRef, business_date FROM figures) days
    LEFT JOIN figures ON figures.batch = batches.batch
        AND figures.business_date = days.business_date
        AND figures.locRef IS NOT DISTINCT FROM days.locRef
)
SELECT batch AS ingestion_date, locRef, business_date,
       lag(n, 1, 0) OVER in_order AS checks_before, n AS checks_after,
       (lag(sales, 1, 0) OVER in_order)::DECIMAL(18, 2) AS sales_before,
       sales::DECIMAL(18, 2) AS sales_after
FROM filled WINDOW in_order AS (PARTITION BY locRef, business_date ORDER BY batch)
QUALIFY checks_before <> checks_after OR sales_before <> sales_after"""
