"""Dashboard jobs: each reads the raw tables under ``source_dir`` and returns one panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import dashboard as ops
from riskmart.sources.tables import read_source


def _breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.alert_breakdown(read_source(spark, "compliance_alerts", source_dir))


def _matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_risk_matrix(
        read_source(spark, "customers", source_dir), read_source(spark, "compliance_alerts", source_dir)
    )


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.kpis(
        read_source(spark, "bank_transactions", source_dir),
        read_source(spark, "customers", source_dir),
        read_source(spark, "compliance_alerts", source_dir),
    )


def monthly_transaction_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.monthly_transaction_trend(read_source(spark, "bank_transactions", source_dir))


def alert_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return _breakdown(spark, source_dir)


def customer_risk_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return _matrix(spark, source_dir)


def monthly_alert_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.monthly_alert_trend(read_source(spark, "compliance_alerts", source_dir))


def dashboard_filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.filter_options(
        read_source(spark, "compliance_alerts", source_dir), read_source(spark, "customers", source_dir)
    )


def alert_trend_pivot(spark: SparkSession, source_dir: str, severities: Sequence[str] | None = None) -> DataFrame:
    trend = ops.monthly_alert_trend(read_source(spark, "compliance_alerts", source_dir))
    return ops.alert_trend_pivot(trend, severities)


def alerts_by_type(spark: SparkSession, source_dir: str, severities: Sequence[str] | None = None) -> DataFrame:
    return ops.alerts_by_type(_breakdown(spark, source_dir), severities)


def alerts_by_severity(spark: SparkSession, source_dir: str, severities: Sequence[str] | None = None) -> DataFrame:
    return ops.alerts_by_severity(_breakdown(spark, source_dir), severities)


def alerts_by_status(spark: SparkSession, source_dir: str, severities: Sequence[str] | None = None) -> DataFrame:
    return ops.alerts_by_status(_breakdown(spark, source_dir), severities)


def customers_by_risk(spark: SparkSession, source_dir: str, segments: Sequence[str] | None = None) -> DataFrame:
    return ops.customers_by_risk(_matrix(spark, source_dir), segments)


def customers_by_segment(spark: SparkSession, source_dir: str, segments: Sequence[str] | None = None) -> DataFrame:
    return ops.customers_by_segment(_matrix(spark, source_dir), segments)


def segment_risk_alerts(spark: SparkSession, source_dir: str, segments: Sequence[str] | None = None) -> DataFrame:
    return ops.segment_risk_alerts(_matrix(spark, source_dir), segments)


def segment_risk_pivot(spark: SparkSession, source_dir: str, segments: Sequence[str] | None = None) -> DataFrame:
    return ops.segment_risk_pivot(_matrix(spark, source_dir), segments)


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

KPIS_SQL = """SELECT (SELECT count(*) FROM bank_transactions) AS total_transactions,
       (SELECT count(*) FROM customers) AS total_customers,
       (SELECT count(*) FROM compliance_alerts) AS total_alerts,
       (SELECT CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(23,2)) FROM bank_transactions) AS total_volume"""

MONTHLY_TRANSACTION_TREND_SQL = """SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(*) AS transaction_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(23,2)) AS total_amount
FROM bank_transactions GROUP BY 1"""

ALERT_BREAKDOWN_SQL = """SELECT alert_type, severity, status, count(*) AS alert_count
FROM compliance_alerts GROUP BY alert_type, severity, status"""

RISK_MATRIX_CTE = """matrix AS (
  SELECT c.risk_rating, c.client_segment, count(DISTINCT c.customer_id) AS customer_count,
         CAST(coalesce(sum(a.n), 0) AS BIGINT) AS total_alerts
  FROM customers c LEFT JOIN (
    SELECT customer_id, count(*) AS n FROM compliance_alerts WHERE customer_id IS NOT NULL GROUP BY 1
  ) a ON c.customer_id = a.customer_id
  GROUP BY c.risk_rating, c.client_segment)"""

CUSTOMER_RISK_MATRIX_SQL = f"WITH {RISK_MATRIX_CTE} SELECT * FROM matrix"

MONTHLY_ALERT_TREND_SQL = """SELECT CAST(date_trunc('month', alert_date) AS DATE) AS month, severity, count(*) AS alert_count
FROM compliance_alerts GROUP BY 1, 2"""

FILTER_OPTIONS_SQL = """WITH options AS (
  SELECT DISTINCT 'severity' AS dimension, severity AS value FROM compliance_alerts WHERE severity IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'segment', client_segment FROM customers WHERE client_segment IS NOT NULL)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM options"""

ALERTS_BY_TYPE_SQL = """SELECT alert_type, count(*) AS alert_count FROM compliance_alerts
WHERE severity IS NOT NULL AND alert_type IS NOT NULL GROUP BY 1"""

ALERTS_BY_SEVERITY_SQL = """SELECT severity, count(*) AS alert_count FROM compliance_alerts
WHERE severity IS NOT NULL GROUP BY 1"""

ALERTS_BY_STATUS_SQL = """SELECT status, count(*) AS alert_count FROM compliance_alerts
WHERE severity IS NOT NULL AND status IS NOT NULL GROUP BY 1"""

CUSTOMERS_BY_RISK_SQL = f"""WITH {RISK_MATRIX_CTE}
SELECT risk_rating, CAST(sum(customer_count) AS BIGINT) AS customer_count FROM matrix
WHERE client_segment IS NOT NULL AND risk_rating IS NOT NULL GROUP BY 1"""

CUSTOMERS_BY_SEGMENT_SQL = f"""WITH {RISK_MATRIX_CTE}
SELECT client_segment, CAST(sum(customer_count) AS BIGINT) AS customer_count FROM matrix
WHERE client_segment IS NOT NULL GROUP BY 1"""

SEGMENT_RISK_ALERTS_SQL = f"""WITH {RISK_MATRIX_CTE}
SELECT client_segment, risk_rating, total_alerts FROM matrix
WHERE client_segment IS NOT NULL AND risk_rating IS NOT NULL"""
