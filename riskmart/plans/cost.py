"""Compute-cost jobs over the warehouse service's metering and query logs.

Every job looks at the trailing 30 UTC dates ending on ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import cost as ops
from riskmart.plans.sqlparts import utc_date
from riskmart.sources.tables import read_source

AS_OF = dt.date(2026, 4, 25)
WINDOW_DAYS = 30
# The month whose total spend is the monthly budget: the first full month of metering.
BUDGET_MONTH = dt.date(2026, 3, 1)


def _windowed(spark: SparkSession, source_dir: str, table: str, as_of: dt.date) -> DataFrame:
    return ops.in_window(read_source(spark, table, source_dir), as_of, WINDOW_DAYS)


def cost_summary(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.cost_summary(
        read_source(spark, "service_metering", source_dir),
        read_source(spark, "warehouse_metering", source_dir),
        as_of,
        WINDOW_DAYS,
    )


def credits_by_service(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.credits_by_service(_windowed(spark, source_dir, "service_metering", as_of))


def credits_by_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.credits_by_warehouse(_windowed(spark, source_dir, "warehouse_metering", as_of))


def warehouse_efficiency(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.warehouse_efficiency(
        _windowed(spark, source_dir, "warehouse_metering", as_of),
        _windowed(spark, source_dir, "query_history", as_of),
    )


def daily_credit_trend(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.daily_credit_trend(_windowed(spark, source_dir, "warehouse_metering", as_of))


def user_activity(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.user_activity(_windowed(spark, source_dir, "query_history", as_of))


def query_type_profile(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.query_type_profile(_windowed(spark, source_dir, "query_history", as_of))


def cost_projection(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.cost_projection(_windowed(spark, source_dir, "service_metering", as_of), WINDOW_DAYS)


def budget_alerts(spark: SparkSession, source_dir: str, budget_month: dt.date = BUDGET_MONTH) -> DataFrame:
    return ops.budget_alerts(read_source(spark, "service_metering", source_dir), budget_month)


def warehouse_chargeback(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Who caused the compute credits of the trailing 30 days, for charging them to teams."""
    return ops.warehouse_chargeback(
        _windowed(spark, source_dir, "warehouse_metering", as_of), _windowed(spark, source_dir, "query_history", as_of)
    )


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

WINDOW_SQL = f"{utc_date('start_time')} BETWEEN DATE '2026-03-27' AND DATE '2026-04-25'"

COST_SUMMARY_SQL = f"""WITH svc AS (SELECT * FROM service_metering WHERE {WINDOW_SQL}),
wh AS (SELECT warehouse_name, sum(credits_used) AS c FROM warehouse_metering WHERE {WINDOW_SQL} GROUP BY 1),
per_service AS (SELECT service_type, sum(credits_used) AS c FROM svc GROUP BY 1),
per_day AS (SELECT {utc_date('start_time')} AS d, sum(credits_used) AS c FROM svc GROUP BY 1),
top AS (SELECT service_type, c FROM per_service WHERE c IS NOT NULL ORDER BY c DESC, service_type LIMIT 1)
SELECT CAST((SELECT sum(credits_used) FROM svc) AS DECIMAL(28,6)) AS total_credits,
       (SELECT count(*) FROM per_day WHERE c > 0) AS active_days,
       30 - (SELECT count(*) FROM per_day WHERE c > 0) AS idle_days,
       (SELECT count(*) FROM wh WHERE c > 0) AS active_warehouses,
       (SELECT service_type FROM top) AS top_service,
       CAST((SELECT c FROM top) AS DECIMAL(28,6)) AS top_service_credits"""

CREDITS_BY_SERVICE_SQL = f"""WITH per AS (
  SELECT service_type, CAST(coalesce(sum(credits_used), 0) AS DECIMAL(28,6)) AS credits
  FROM service_metering WHERE {WINDOW_SQL} GROUP BY 1)
SELECT service_type, credits,
       CASE WHEN sum(credits) OVER () <> 0 THEN 100.0 * CAST(credits AS DOUBLE) / CAST(sum(credits) OVER () AS DOUBLE)
       END AS pct_of_total
FROM per"""

CREDITS_BY_WAREHOUSE_SQL = f"""WITH per AS (
  SELECT warehouse_name, CAST(sum(credits_used) AS DECIMAL(28,6)) AS credits,
         count(DISTINCT {utc_date('start_time')}) AS days_used
  FROM warehouse_metering WHERE {WINDOW_SQL} GROUP BY 1)
SELECT warehouse_name, credits,
       CASE WHEN sum(credits) OVER () <> 0 THEN 100.0 * CAST(credits AS DOUBLE) / CAST(sum(credits) OVER () AS DOUBLE)
       END AS pct_of_total,
       days_used, CAST(credits AS DOUBLE) / days_used AS credits_per_day
FROM per"""

WAREHOUSE_EFFICIENCY_SQL = f"""WITH m AS (
  SELECT warehouse_name, sum(credits_used) AS credits FROM warehouse_metering WHERE {WINDOW_SQL} GROUP BY 1),
q AS (
  SELECT warehouse_name, count(*) AS queries, avg(execution_ms / 1000.0) AS mean_seconds
  FROM query_history WHERE {WINDOW_SQL} AND warehouse_name IS NOT NULL GROUP BY 1)
SELECT coalesce(m.warehouse_name, q.warehouse_name) AS warehouse_name,
       CAST(coalesce(m.credits, 0) AS DECIMAL(28,6)) AS credits, coalesce(q.queries, 0) AS queries,
       CASE WHEN coalesce(q.queries, 0) > 0 THEN CAST(coalesce(m.credits, 0) AS DOUBLE) / q.queries END
         AS credits_per_query,
       CAST(q.mean_seconds AS DOUBLE) AS mean_seconds
FROM m FULL OUTER JOIN q ON m.warehouse_name = q.warehouse_name"""

DAILY_CREDIT_TREND_SQL = f"""WITH wd AS (
  SELECT {utc_date('start_time')} AS usage_date, warehouse_name, sum(credits_used) AS c
  FROM warehouse_metering WHERE {WINDOW_SQL} GROUP BY 1, 2),
per_day AS (
  SELECT usage_date, CAST(sum(c) AS DECIMAL(28,6)) AS credits, count(*) FILTER (WHERE c > 0) AS active_warehouses
  FROM wd GROUP BY 1)
SELECT usage_date, credits, active_warehouses,
       (SELECT count(*) FROM per_day o WHERE o.credits > per_day.credits) < 2 AS is_peak
FROM per_day"""

USER_ACTIVITY_SQL = f"""WITH per AS (
  SELECT user_name, count(*) AS queries, CAST(sum(cloud_credits) AS DECIMAL(28,6)) AS cloud_credits,
         avg(execution_ms / 1000.0) AS mean_seconds
  FROM query_history WHERE {WINDOW_SQL} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY queries DESC, user_name) AS INTEGER) AS rank, user_name, queries,
       100.0 * queries / sum(queries) OVER () AS pct_of_queries, cloud_credits, CAST(mean_seconds AS DOUBLE) AS mean_seconds
FROM per ORDER BY queries DESC, user_name LIMIT 10"""

QUERY_TYPE_PROFILE_SQL = f"""WITH per AS (
  SELECT query_type, count(*) AS statements, avg(execution_ms / 1000.0) AS mean_seconds,
         avg(bytes_scanned / 1048576.0) AS mean_mb_scanned, CAST(sum(cloud_credits) AS DECIMAL(28,6)) AS cloud_credits
  FROM query_history WHERE {WINDOW_SQL} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY statements DESC, query_type) AS INTEGER) AS rank, query_type, statements,
       CAST(mean_seconds AS DOUBLE) AS mean_seconds, CAST(mean_mb_scanned AS DOUBLE) AS mean_mb_scanned, cloud_credits
FROM per ORDER BY statements DESC, query_type LIMIT 10"""

COST_PROJECTION_SQL = f"""WITH w AS (SELECT CAST(sum(credits_used) AS DECIMAL(28,6)) AS c FROM service_metering WHERE {WINDOW_SQL})
SELECT c AS window_credits, CAST(c AS DOUBLE) * 30 / 30 AS monthly_projection,
       CAST(c AS DOUBLE) * 0.8 AS projected_with_low_savings, CAST(c AS DOUBLE) * 0.7 AS projected_with_high_savings
FROM w"""

BUDGET_ALERTS_SQL = f"""WITH per_day AS (
  SELECT {utc_date('start_time')} AS d, sum(credits_used) AS c FROM service_metering GROUP BY 1),
budget AS (SELECT sum(c) AS b FROM per_day WHERE d BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'),
running AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, d,
         sum(c) OVER (PARTITION BY date_trunc('month', d) ORDER BY d ROWS UNBOUNDED PRECEDING) AS cum
  FROM per_day),
levels AS (SELECT * FROM (VALUES (80), (100)) t(threshold_pct)),
grid AS (SELECT DISTINCT month, threshold_pct FROM running, levels)
SELECT g.month, CAST(g.threshold_pct AS INTEGER) AS threshold_pct,
       (SELECT min(r.d) FROM running r, budget WHERE r.month = g.month AND r.cum >= g.threshold_pct * budget.b / 100)
         AS alert_date,
       CAST((SELECT r.cum FROM running r, budget WHERE r.month = g.month AND r.cum >= g.threshold_pct * budget.b / 100
             ORDER BY r.d LIMIT 1) AS DECIMAL(28,6)) AS cumulative_credits
FROM grid g"""

WAREHOUSE_CHARGEBACK_SQL = f"""WITH billed AS (
  SELECT warehouse_name AS w, date_trunc('hour', start_time) AS h, sum(credits_used) AS c
  FROM warehouse_metering WHERE {WINDOW_SQL} GROUP BY ALL),
stmts AS (
  SELECT warehouse_name AS w, date_trunc('hour', start_time) AS h, user_name, execution_ms,
         sum(execution_ms) OVER same_hour AS ms, count(*) OVER same_hour AS n
  FROM query_history WHERE warehouse_name IS NOT NULL AND {WINDOW_SQL}
  WINDOW same_hour AS (PARTITION BY warehouse_name, date_trunc('hour', start_time))),
charged AS (
  SELECT user_name, count(*) AS statements,
         sum(coalesce(CAST(c AS DOUBLE), 0) * CASE WHEN ms > 0 THEN execution_ms / ms ELSE 1.0 / n END) AS credits
  FROM stmts LEFT JOIN billed USING (w, h) GROUP BY 1
  UNION ALL
  SELECT NULL, 0, coalesce(CAST(sum(c) AS DOUBLE), 0) FROM billed
  WHERE NOT EXISTS (SELECT 1 FROM stmts s WHERE s.w = billed.w AND s.h = billed.h))
SELECT *, 100.0 * credits / nullif(CAST((SELECT sum(c) FROM billed) AS DOUBLE), 0) AS pct_of_total FROM charged"""
