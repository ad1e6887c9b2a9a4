"""Nightly warehouse build: staged views and the three marts.

Each job takes the Spark session and the folder holding the raw tables. Staged
models are published as session views; marts are written as Parquet tables
under the warehouse location (see ``sources.tables.warehouse_location``). Every
run builds them in full in new folders and then makes these the current build
(see ``sources.builds``), so a restarted or repeated run leaves the same tables
behind and any later session finds them with ``read_mart``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmart.operators import marts, staging
from riskmart.plans import sqlparts
from riskmart.sources import builds, files
from riskmart.sources.tables import (
    NullCounts,
    materialise,
    publish_view,
    read_source,
    table_path,
    warehouse_location,
    write_clustered,
    write_table,
)

AS_OF = dt.date(2026, 4, 25)


def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_customers(read_source(spark, "customers", source_dir))


def staged_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_transactions(read_source(spark, "bank_transactions", source_dir))


def staged_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_alerts(
        read_source(spark, "compliance_alerts", source_dir), read_source(spark, "customers", source_dir)
    )


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged customer view and return it."""
    return publish_view(staged_customers(spark, source_dir), staging.STAGED_CUSTOMERS_VIEW)


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged transaction view and return it."""
    return publish_view(staged_transactions(spark, source_dir), staging.STAGED_TRANSACTIONS_VIEW)


def stage_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged alert view and return it."""
    return publish_view(staged_alerts(spark, source_dir), staging.STAGED_ALERTS_VIEW)


def new_mart_path(spark: SparkSession, source_dir: str, mart: str) -> str:
    """A new folder for one build of a mart, so that builds running at once never touch each other's files."""
    return builds.new_folder(warehouse_location(spark, source_dir), mart)


def publish_mart(spark: SparkSession, source_dir: str, mart: str, path: str, schema: StructType) -> DataFrame:
    """Make the complete build at ``path`` the mart's current one, point the view ``mart`` there and return its rows."""
    return publish_view(builds.publish_build(spark, warehouse_location(spark, source_dir), mart, path, schema), mart)


def read_mart(spark: SparkSession, source_dir: str, mart: str) -> DataFrame:
    """The newest complete build of a stored table, whichever session made it."""
    return builds.read_current(spark, warehouse_location(spark, source_dir), mart)


def store_build(df: DataFrame, source_dir: str, name: str) -> DataFrame:
    """Store ``df`` as the current build of table ``name``, point the view ``name`` there and return the stored rows."""
    path = new_mart_path(df.sparkSession, source_dir, name)
    write_table(df, path)
    return publish_mart(df.sparkSession, source_dir, name, path, df.schema)


def write_daily_mart(daily: DataFrame, path: str, nulls: NullCounts | None = None) -> None:
    """Store the daily mart in one folder per transaction date, sorted within each."""
    write_clustered(
        daily, path, cluster_by=["transaction_date"], tiebreak=["business_line", "branch_city"],
        partition_by=["transaction_date"], nulls=nulls,
    )


def write_risk_mart(profile: DataFrame, path: str, nulls: NullCounts | None = None) -> None:
    """Store the risk mart range-clustered by rating and segment.

    customer_id extends the range key so a segment holding a third of all
    customers still spreads over many files.
    """
    write_clustered(profile, path, cluster_by=["risk_rating", "client_segment"], tiebreak=["customer_id"], nulls=nulls)


def write_compliance_mart(dashboard: DataFrame, path: str, nulls: NullCounts | None = None) -> None:
    """Store the compliance mart range-clustered by alert date and severity, as the dashboard filters it."""
    write_clustered(dashboard, path, cluster_by=["alert_date", "alert_severity"], tiebreak=["alert_id"], nulls=nulls)


def ledger_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger's files as they are now; those that arrive later are news to the next refresh."""
    return materialise(files.table_files(spark, table_path(source_dir, "bank_transactions")))[0]


def build_daily_mart(
    spark: SparkSession, source_dir: str, staged_txns: DataFrame, nulls: NullCounts | None = None
) -> DataFrame:
    """Store the daily mart with a record of the ledger files that it covers, and make it the current build."""
    path, covered = new_mart_path(spark, source_dir, marts.DAILY_MART), ledger_files(spark, source_dir)
    daily = marts.daily_transaction_summary(staged_txns)
    write_daily_mart(daily, path, nulls)
    files.record_files(covered, files.files_record(path))
    return publish_mart(spark, source_dir, marts.DAILY_MART, path, daily.schema)


def daily_transaction_summary_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, store and return the daily cash-flow mart."""
    return build_daily_mart(spark, source_dir, staged_transactions(spark, source_dir))


def compliance_dashboard(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    enriched = marts.enrich_alerts(staged_alerts(spark, source_dir), staged_customers(spark, source_dir), as_of)
    return marts.compliance_dashboard(enriched)


def compliance_dashboard_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, store and return the compliance mart."""
    dashboard = compliance_dashboard(spark, source_dir)
    path = new_mart_path(spark, source_dir, marts.COMPLIANCE_MART)
    write_compliance_mart(dashboard, path)
    return publish_mart(spark, source_dir, marts.COMPLIANCE_MART, path, dashboard.schema)


def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.customer_risk_profile(
        staged_customers(spark, source_dir),
        staged_transactions(spark, source_dir),
        staged_alerts(spark, source_dir),
    )


def customer_risk_profile_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, store and return the customer risk mart."""
    path = new_mart_path(spark, source_dir, marts.RISK_MART)
    profile = customer_risk_profile(spark, source_dir)
    write_risk_mart(profile, path)
    return publish_mart(spark, source_dir, marts.RISK_MART, path, profile.schema)


def publish_and_build(
    spark: SparkSession, source_dir: str, daily: DataFrame | None = None, nulls: dict[str, NullCounts] | None = None
) -> dict[str, tuple[str, DataFrame]]:
    """Publish the three staged views, then build the three marts from them in dependency order.

    A ``daily`` mart that is stored already is published instead of built. ``nulls`` counts NULLs per mart as it is
    written. Returns, per published object, its kind
    and a DataFrame over it.
    """
    views = {
        staging.STAGED_CUSTOMERS_VIEW: stage_customers(spark, source_dir),
        staging.STAGED_TRANSACTIONS_VIEW: stage_transactions(spark, source_dir),
        staging.STAGED_ALERTS_VIEW: stage_alerts(spark, source_dir),
    }
    customers, txns, alerts = views.values()

    nulls = nulls or {}
    daily = build_daily_mart(spark, source_dir, txns, nulls.get(marts.DAILY_MART)) if daily is None else publish_view(daily, marts.DAILY_MART)
    compliance = marts.compliance_dashboard(marts.enrich_alerts(alerts, customers, AS_OF))
    compliance_path = new_mart_path(spark, source_dir, marts.COMPLIANCE_MART)
    write_compliance_mart(compliance, compliance_path, nulls.get(marts.COMPLIANCE_MART))
    risk, risk_path = marts.customer_risk_profile(customers, txns, alerts), new_mart_path(spark, source_dir, marts.RISK_MART)
    write_risk_mart(risk, risk_path, nulls.get(marts.RISK_MART))
    stored = {
        marts.DAILY_MART: daily,
        marts.COMPLIANCE_MART: publish_mart(spark, source_dir, marts.COMPLIANCE_MART, compliance_path, compliance.schema),
        marts.RISK_MART: publish_mart(spark, source_dir, marts.RISK_MART, risk_path, risk.schema),
    }
    return {name: ("view", df) for name, df in views.items()} | {name: ("table", df) for name, df in stored.items()}


def build_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly run: publish the staged views and build the marts, then report each object's row count."""
    rows = [(name, kind, df.count()) for name, (kind, df) in publish_and_build(spark, source_dir).items()]
    return spark.createDataFrame(rows, "object_name string, object_kind string, row_count bigint")


def escalation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Escalation rate per staged severity over the compliance mart's rows."""
    enriched = marts.enrich_alerts(staged_alerts(spark, source_dir), staged_customers(spark, source_dir), AS_OF)
    return marts.escalation_rates(enriched).select(
        "alert_severity", "alerts", "escalated_alerts", F.col("escalation_rate").cast("double")
    )


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

STAGED_CUSTOMERS_SQL = f"WITH {sqlparts.STAGED_CUSTOMERS_CTE} SELECT * FROM stg_c"
STAGED_TRANSACTIONS_SQL = f"WITH {sqlparts.STAGED_TRANSACTIONS_CTE} SELECT * FROM stg_t"
STAGED_ALERTS_SQL = f"WITH {sqlparts.STAGED_ALERTS_CTE} SELECT * FROM stg_a"
DAILY_SUMMARY_SQL = f"WITH {sqlparts.STAGED_TRANSACTIONS_CTE} {sqlparts.DAILY_SUMMARY_SELECT}"

ENRICHED_ALERTS_CTES = f"""{sqlparts.STAGED_CUSTOMERS_CTE},
{sqlparts.STAGED_ALERTS_CTE},
enr AS (
  SELECT a.surrogate_alert_key, a.alert_id, a.alert_date, a.customer_id, a.alert_type, a.alert_status,
         a.alert_severity, c.client_segment, c.risk_rating, c.account_status AS customer_account_status,
         CAST(CASE WHEN a.alert_status IS NULL OR a.alert_status IN ('Closed - SAR Filed', 'Closed - No Action')
                   THEN NULL ELSE date_diff('day', a.alert_date, {sqlparts.AS_OF_SQL}) END AS BIGINT) AS days_open,
         a.alert_status = 'Escalated' AS is_escalated
  FROM stg_a a LEFT JOIN stg_c c ON a.customer_id = c.customer_id)"""

COMPLIANCE_DASHBOARD_SQL = f"""WITH {ENRICHED_ALERTS_CTES},
per_day AS (SELECT client_segment AS s, alert_date AS d, count(*) AS n FROM enr GROUP BY 1, 2),
rolling AS (
  SELECT p.s, p.d, sum(q.n) AS r FROM per_day p JOIN per_day q
    ON p.s IS NOT DISTINCT FROM q.s
   AND ((p.d IS NULL AND q.d IS NULL) OR (q.d BETWEEN p.d - 29 AND p.d))
  GROUP BY 1, 2),
rates AS (SELECT alert_severity AS sev, avg(CAST(is_escalated AS INTEGER)) AS rate FROM enr GROUP BY 1)
SELECT enr.*, CAST(rates.rate AS DOUBLE) AS escalation_rate_by_severity,
       CAST(rolling.r AS BIGINT) AS rolling_30d_alerts_by_segment
FROM enr
LEFT JOIN rates ON enr.alert_severity IS NOT DISTINCT FROM rates.sev
LEFT JOIN rolling ON enr.client_segment IS NOT DISTINCT FROM rolling.s AND enr.alert_date IS NOT DISTINCT FROM rolling.d"""

ESCALATION_RATES_SQL = f"""WITH {ENRICHED_ALERTS_CTES}
SELECT alert_severity, count(*) AS alerts, count(*) FILTER (WHERE alert_status = 'Escalated') AS escalated_alerts,
       CAST(count(*) FILTER (WHERE alert_status = 'Escalated') AS DOUBLE) / count(*) AS escalation_rate
FROM enr GROUP BY 1"""

RISK_PROFILE_CTES = f"""{sqlparts.STAGED_CUSTOMERS_CTE},
{sqlparts.STAGED_TRANSACTIONS_CTE},
{sqlparts.STAGED_ALERTS_CTE},
tx AS (
  SELECT customer_id, count(*) AS total_transactions, sum(transaction_amount) AS amount_sum,
         count(transaction_amount) AS amount_n, min(transaction_date) AS first_transaction_date,
         max(transaction_date) AS last_transaction_date, count(DISTINCT account_type) AS distinct_account_types,
         count(DISTINCT currency) AS distinct_currencies,
         count(*) FILTER (WHERE is_negative_amount) AS negative_amount_count,
         sum(CASE WHEN transaction_type IN {sqlparts.CREDIT_TYPES_SQL} THEN transaction_amount ELSE 0 END) AS credits,
         sum(CASE WHEN transaction_type IN {sqlparts.DEBIT_TYPES_SQL} THEN transaction_amount ELSE 0 END) AS debits
  FROM stg_t WHERE customer_id IS NOT NULL GROUP BY customer_id),
al AS (
  SELECT customer_id, count(*) AS total_alerts,
         count(*) FILTER (WHERE alert_severity = 'Critical') AS critical_alert_count,
         count(*) FILTER (WHERE alert_severity = 'High') AS high_alert_count,
         count(*) FILTER (WHERE alert_status = 'Escalated') AS escalated_alert_count,
         count(*) FILTER (WHERE alert_status = 'Closed - SAR Filed') AS sar_filed_count,
         count(DISTINCT alert_type) AS distinct_alert_types,
         min(alert_date) AS first_alert_date, max(alert_date) AS last_alert_date
  FROM stg_a WHERE NOT is_orphan_customer GROUP BY customer_id),
profile AS (
  SELECT c.surrogate_customer_key AS surrogate_customer_risk_key, c.customer_id, c.risk_rating, c.account_status,
         c.onboarding_date, c.total_assets_under_management, c.client_segment,
         coalesce(tx.total_transactions, 0) AS total_transactions,
         CAST(coalesce(tx.amount_sum, 0) AS DECIMAL(18,2)) AS total_transaction_amount,
         {sqlparts.exact_mean("tx.amount_sum", "tx.amount_n", 2, 18)} AS avg_transaction_amount,
         tx.first_transaction_date, tx.last_transaction_date,
         coalesce(tx.distinct_account_types, 0) AS distinct_account_types,
         coalesce(tx.distinct_currencies, 0) AS distinct_currencies,
         coalesce(tx.negative_amount_count, 0) AS negative_amount_count,
         CAST(coalesce(tx.credits, 0) AS DECIMAL(18,2)) AS total_credits,
         CAST(coalesce(tx.debits, 0) AS DECIMAL(18,2)) AS total_debits,
         coalesce(al.total_alerts, 0) AS total_alerts,
         coalesce(al.critical_alert_count, 0) AS critical_alert_count,
         coalesce(al.high_alert_count, 0) AS high_alert_count,
         coalesce(al.escalated_alert_count, 0) AS escalated_alert_count,
         coalesce(al.sar_filed_count, 0) AS sar_filed_count,
         coalesce(al.distinct_alert_types, 0) AS distinct_alert_types,
         al.first_alert_date, al.last_alert_date
  FROM stg_c c LEFT JOIN tx ON c.customer_id = tx.customer_id LEFT JOIN al ON c.customer_id = al.customer_id),
risk AS (
  SELECT *,
    CASE WHEN sar_filed_count > 0 OR critical_alert_count >= 3 THEN 'Critical'
         WHEN risk_rating = 'High' AND total_alerts > 0 THEN 'High'
         WHEN total_alerts >= 5 OR escalated_alert_count >= 2 THEN 'High'
         WHEN risk_rating = 'High' OR total_alerts >= 2 THEN 'Medium'
         WHEN total_alerts >= 1 THEN 'Low'
         ELSE 'Minimal' END AS derived_risk_category,
    CAST(CASE WHEN sar_filed_count > 0 OR critical_alert_count >= 3 THEN 1
         WHEN risk_rating = 'High' AND total_alerts > 0 THEN 2
         WHEN total_alerts >= 5 OR escalated_alert_count >= 2 THEN 3
         WHEN risk_rating = 'High' OR total_alerts >= 2 THEN 4
         WHEN total_alerts >= 1 THEN 5
         ELSE 6 END AS INTEGER) AS matched_priority
  FROM profile)"""

CUSTOMER_RISK_PROFILE_SQL = f"WITH {RISK_PROFILE_CTES} SELECT * EXCLUDE (matched_priority) FROM risk"

BUILD_ALL_MARTS_SQL = f"""WITH {RISK_PROFILE_CTES}
SELECT 'stg_finance__customers' AS object_name, 'view' AS object_kind, (SELECT count(*) FROM stg_c) AS row_count
UNION ALL SELECT 'stg_finance__transactions', 'view', (SELECT count(*) FROM stg_t)
UNION ALL SELECT 'stg_finance__compliance_alerts', 'view', (SELECT count(*) FROM stg_a)
UNION ALL SELECT 'mart_daily_transaction_summary', 'table',
  (SELECT count(*) FROM (SELECT DISTINCT transaction_date, business_line, branch_city FROM stg_t))
UNION ALL SELECT 'mart_compliance_dashboard', 'table',
  (SELECT count(*) FROM stg_a a LEFT JOIN stg_c c ON a.customer_id = c.customer_id)
UNION ALL SELECT 'mart_customer_risk_profile', 'table', (SELECT count(*) FROM stg_c)"""


def alert_aging(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open alerts per staged severity and age bucket at ``as_of``."""
    return marts.alert_aging(staged_alerts(spark, source_dir), as_of)


ALERT_AGING_SQL = f"""WITH {sqlparts.STAGED_ALERTS_CTE},
aged AS (
  SELECT alert_severity, date_diff('day', alert_date, {sqlparts.AS_OF_SQL}) AS days FROM stg_a
  WHERE alert_status IS NOT NULL AND alert_status NOT IN ('Closed - SAR Filed', 'Closed - No Action')
    AND alert_date IS NOT NULL)
SELECT alert_severity,
       CASE WHEN days < 0 THEN 'future' WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30'
            WHEN days <= 90 THEN '31-90' ELSE '91+' END AS aging_bucket,
       count(*) AS open_alerts, CAST(max(days) AS BIGINT) AS oldest_days
FROM aged GROUP BY 1, 2"""
