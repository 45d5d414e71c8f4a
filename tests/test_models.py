"""Test estimates and models against exact results, holdout data and synthetic cases."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from checklake.models.anomalies import unusual_check_scores
from checklake.models.durations import DurationModel, check_duration_model, read_visits
from checklake.models.forecast import (
    FIRST_FORECAST_DAY,
    forecast_sales,
    store_sales_forecast,
)
from checklake.models.segments import SHARE_CONDITIONS, assign_segments, store_segments
from checklake.plans.steps import store_freshness
from checklake.reports import expected
from checklake.reports.estimates import (
    approx_check_total_quantiles,
    approx_distinct_checks,
)
from checklake.session import create_report_df
from checklake.sql_fragments import (
    CURRENT_CHECKS_CTES,
    latest_silver_rows,
    day,
    parse_timestamp,
    unnest_ctes,
)
from tests import samples
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.samples import check, document, make_bronze_rows, line


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_and_version_counts_are_exact(
    spark, any_dir
):
    exact = run_sql(
        f"""WITH {unnest_ctes()},
        ids AS (
            SELECT ingestion_date, 0 AS n, NULL AS check_id, NULL AS line_id FROM bronze_docs
            UNION ALL SELECT ingestion_date, 1, c.guestCheckId, NULL FROM checks
            UNION ALL SELECT ingestion_date, 0, NULL, l.guestCheckLineItemId FROM lines
        ), dated AS (SELECT *, date_trunc('month', ingestion_date)::DATE AS month FROM ids)
        SELECT ['day', 'month', 'all'][grouping(month) + grouping(ingestion_date) + 1],
               coalesce(ingestion_date, month), coalesce(sum(n), 0),
               count(DISTINCT check_id), count(DISTINCT line_id)
        FROM dated GROUP BY ROLLUP (month, ingestion_date)""",
        any_dir,
    )
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_checks(spark, any_dir).collect()
    }
    assert len(estimates) == exact.num_rows
    for grain, start, n_versions, *counts in to_tuples(exact):
        assert estimates[grain, start][0] == n_versions
        assert estimates[grain, start][1:] == pytest.approx(counts, rel=0.03)


def test_quantiles_are_within_rank_error(spark, any_dir):
    latest_sql = latest_silver_rows("guest_checks", "guestCheckId", "lastUpdatedUTC")
    sql = (
        f"SELECT otNum, chkTtl FROM ({latest_sql}) WHERE clsdFlag AND isfinite(chkTtl)"
    )
    groups = defaultdict(list, {("all", None): []})
    for order_type, total in to_tuples(run_sql(sql, any_dir)):
        groups["order_type", order_type].append(total)
        groups["all", None].append(total)

    rows = approx_check_total_quantiles(spark, any_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in groups.items()]
    )
    for row in (row for row in rows if row.n_checks):
        totals = np.array(groups[row.scope, row.otNum])
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert np.mean(totals < estimate) <= q + 0.001
            assert np.mean(totals <= estimate) >= q - 0.001


def assert_converged(rows) -> None:
    points = np.array([[row[name] for name in SHARE_CONDITIONS] for row in rows])
    segments = np.array([row.segment for row in rows])
    k = min(4, len(np.unique(points, axis=0)))
    assert sorted(set(segments)) == list(range(k))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(k)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.all(
        distances[np.arange(len(rows)), segments] <= distances.min(axis=1) + 1e-9
    )


def test_store_shares_match_reference_and_clustering_converges(spark, any_dir):
    shares = ", ".join(
        f"count(*) FILTER ({rule}) / count(*)" for rule in SHARE_CONDITIONS.values()
    )
    sql = f"""WITH {CURRENT_CHECKS_CTES}
        SELECT locRef, count(*), {shares}
        FROM (SELECT locRef, c.otNum, hour({parse_timestamp("c.opnLcl")}) AS hour FROM current)
        WHERE locRef IS NOT NULL AND hour IS NOT NULL GROUP BY locRef HAVING count(*) >= 10"""
    rows = store_segments(spark, any_dir).collect()
    assert_same_rows([row[:-1] for row in rows], to_tuples(run_sql(sql, any_dir)))
    if rows:
        assert_converged(rows)


@pytest.mark.parametrize(
    "lunch_shares", [[0.5] * 5, [0, 0, 1], [0] * 200 + [1e-4, 2e-4, 1]]
)
def test_segment_count_is_limited_only_by_distinct_profiles(spark, lunch_shares):
    rows = [(float(share), 0.0, 0.0, 0.0, 0.0) for share in lunch_shares]
    profiles = create_report_df(
        spark, rows, ", ".join(f"{name} double" for name in SHARE_CONDITIONS)
    )
    assert_converged(assign_segments(profiles).collect())


def expected_daily_sales(data_dir: str) -> dict:
    rows = run_sql(expected.DAILY_STORE_SALES, data_dir).to_pylist()
    return {
        (r["locRef"], r["business_date"]): r["net_sales"] for r in rows if r["locRef"]
    }


def test_forecast_covers_one_week_for_every_store_with_history(spark, any_dir):
    sales = expected_daily_sales(any_dir)
    known_stores = {
        store for store, business_date in sales if business_date < FIRST_FORECAST_DAY
    }
    horizon = [FIRST_FORECAST_DAY + timedelta(n) for n in range(7)]
    rows = store_sales_forecast(spark, any_dir).collect()
    expected_rows = [
        (store, dt, sales.get((store, dt))) for store in known_stores for dt in horizon
    ]
    assert_same_rows([row[:3] for row in rows], expected_rows)
    assert all(0 <= row.predicted_sales < math.inf for row in rows)


def test_forecast_beats_store_mean_baseline_on_holdout_week(spark, large_dir):
    history = defaultdict(list)
    for (store, business_date), amount in expected_daily_sales(large_dir).items():
        if business_date < FIRST_FORECAST_DAY:
            history[store].append(float(amount))
    rows = (
        store_sales_forecast(spark, large_dir)
        .where("actual_sales IS NOT NULL")
        .collect()
    )
    error = sum(abs(float(row.actual_sales) - row.predicted_sales) for row in rows)
    baseline = sum(
        abs(float(r.actual_sales) - statistics.mean(history[r.locRef])) for r in rows
    )
    assert len(rows) >= 100 and error <= 0.85 * baseline


def test_forecast_recovers_weekly_seasonality_despite_outliers(spark):
    def sales_cents(business_date: date, level: int) -> int:
        return level * (2 if business_date.weekday() >= 5 else 1)

    levels = {"small": 10_000, "large": 900_000}
    history = []
    for store, level in levels.items():
        for days_before in range(1, 43):
            business_date = FIRST_FORECAST_DAY - timedelta(days_before)
            history.append((store, business_date, sales_cents(business_date, level)))
    history.append(("refunds", FIRST_FORECAST_DAY - timedelta(2), -500))
    history.append(("small", date(1900, 1, 1), 1))
    sales_df = create_report_df(
        spark, history, "locRef string, business_date date, sales bigint"
    )

    for store, business_date, predicted in forecast_sales(
        sales_df, FIRST_FORECAST_DAY
    ).collect():
        expected_sales = sales_cents(business_date, levels.get(store, 0)) / 100
        assert predicted == pytest.approx(expected_sales, rel=0.01, abs=0.02)


def expected_durations(data_dir: str) -> list[tuple]:
    opened = parse_timestamp("c.opnUTC")
    closed = parse_timestamp("c.clsdUTC")
    sql = f"""WITH {CURRENT_CHECKS_CTES}
        SELECT c.guestCheckId, date_diff('second', {opened}, {closed}) / 60 AS minutes,
               {day("c.opnBusDt")} >= DATE '2025-03-31' AS held_out
        FROM current WHERE c.clsdFlag AND minutes >= 0 AND held_out IS NOT NULL"""
    return to_tuples(run_sql(sql, data_dir))


def test_duration_is_predicted_for_every_holdout_check(spark, any_dir):
    rows = check_duration_model(spark, any_dir).collect()
    assert_same_rows(
        [r[:2] for r in rows],
        [row[:2] for row in expected_durations(any_dir) if row[2]],
    )
    assert all(0 <= row.predicted_minutes < math.inf for row in rows)


def test_saved_duration_model_beats_median_baseline_on_holdout(
    spark, large_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    rows = check_duration_model(spark, large_dir, model_path).collect()
    median = statistics.median(
        row[1] for row in expected_durations(large_dir) if not row[2]
    )
    error = sum(abs(row.actual_minutes - row.predicted_minutes) for row in rows)
    assert error <= 0.45 * sum(abs(row.actual_minutes - median) for row in rows)

    holdout_df = read_visits(spark, large_dir).where("business_date >= '2025-03-31'")
    scored_df = DurationModel.load(spark, model_path).predict(holdout_df)
    assert_same_rows(
        scored_df.select("guestCheckId", "actual_minutes", "predicted_minutes"), rows
    )


def test_duration_model_learns_order_type_and_store_effects(spark):
    minutes = {("A", 1): 40.0, ("B", 1): 60.0, ("A", 2): 10.0, (None, None): 25.0}
    rows = [
        (n, *key, None, None, None, 0, m)
        for key, m in minutes.items()
        for n in range(400)
    ]
    visits = create_report_df(
        spark,
        rows,
        "guestCheckId bigint, locRef string, otNum bigint, rvcNum bigint, gstCnt bigint, "
        "opened_local timestamp_ntz, n_lines bigint, actual_minutes double",
    )
    model = DurationModel.fit(visits.where("guestCheckId > 0"))
    for row in model.predict(visits.where("guestCheckId = 0")).collect():
        assert row.predicted_minutes == pytest.approx(row.actual_minutes, rel=0.03)


def test_anomaly_scores_use_per_store_baseline(spark, tmp_path):
    def make_paid_check(check_id: int, **fields) -> dict:
        return check(check_id, payTtl=11.0, numChkPrntd=1) | fields

    anomalies = {
        "discount": make_paid_check(1, dscTtl=-5),
        "cancellations": make_paid_check(
            2, detailLines=[line(), line(aggQty=-1, aggTtl=-11.0)]
        ),
        "reprints": make_paid_check(3, numChkPrntd=6),
        "payment": make_paid_check(4, payTtl=None),
    }
    full_price_doc = document(
        *anomalies.values(), *(make_paid_check(n) for n in range(5, 101))
    )
    discount_doc = document(
        *(make_paid_check(n, dscTtl=-5) for n in range(200, 300)), locRef=None
    )
    export_dir = samples.write_export(
        tmp_path, bronze_docs=make_bronze_rows(full_price_doc, discount_doc)
    )

    scores = unusual_check_scores(spark, export_dir).select(
        "guestCheckId", "score", "main_reason"
    )
    flagged = [
        (anomaly["guestCheckId"], 2.0, reason) for reason, anomaly in anomalies.items()
    ]
    normal = [(n, 0.0, None) for n in (*range(5, 101), *range(200, 300))]
    assert_same_rows(scores, flagged + normal)


def test_every_current_check_has_finite_anomaly_score(spark, any_dir):
    rows = unusual_check_scores(spark, any_dir).collect()
    ids = run_sql(
        f"WITH {CURRENT_CHECKS_CTES} SELECT c.guestCheckId FROM current", any_dir
    )
    assert_same_rows([row[:1] for row in rows], to_tuples(ids))
    assert all(0 <= row.score < math.inf for row in rows)


def test_freshness_counts_days_since_latest_batch_per_store(spark, tmp_path):
    rows = [
        *make_bronze_rows(document(), document(locRef="B")),
        *make_bronze_rows(document(), day=date(2025, 3, 9)),
    ]
    export_dir = samples.write_export(tmp_path, bronze_docs=rows)
    assert_same_rows(
        store_freshness(spark, export_dir, today=date(2025, 3, 10)),
        [("A", "20250309", "20250310", 1), ("B", "20250303", "20250310", 7)],
    )
