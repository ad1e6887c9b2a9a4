"""Incremental jobs: partition-wise refresh of the daily mart and merging the alert change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import incremental as ops
from riskmart.operators import history, marts, resolution, staging
from riskmart.plans import sqlparts, warehouse
from riskmart.sources import builds, files
from riskmart.sources.schemas import RAW_SCHEMAS
from riskmart.sources.tables import read_source, read_table, warehouse_location

MERGED_ALERTS_TABLE = "compliance_alerts_merged"
MERGED_COMPLIANCE_MART = "mart_compliance_dashboard_merged"
ALERT_HISTORY_TABLE, ALERT_HISTORY_BUCKETS = "compliance_alert_history", 32
LOOKBACK_DAYS = 3


def refresh_from_new_files(
    spark: SparkSession, source_dir: str, stored_path: str, lookback_days: int, latest: dt.date | None = None
) -> tuple[DataFrame, Column]:
    """Refresh the daily mart at ``stored_path`` and add to its record which ledger files it now covers.

    The next refresh reads only files that came since to find out which dates have new rows, however old. The ledger
    itself is then read for these dates alone. Files are recorded after the mart is written, so a stopped run is
    repeated in full.
    """
    record = files.files_record(stored_path)
    listed = warehouse.ledger_files(spark, source_dir)
    unread = files.unread_files(listed, record)
    arrived = None
    if unread is not None:
        # Spark's own listing of the table holds as many paths on the driver.
        paths = [row["path"] for row in unread.select("path").collect()]
        schema = RAW_SCHEMAS["bank_transactions"]
        arrived = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    staged = warehouse.staged_transactions(spark, source_dir)
    refreshed = ops.refresh_daily_summary(spark, stored_path, staged, lookback_days, latest, arrived)
    files.record_files(listed if unread is None else unread, record, start_anew=unread is None)
    return refreshed


def current_daily_mart(spark: SparkSession, source_dir: str) -> str:
    """The folder of the daily mart's newest complete build."""
    build = builds.current_build(spark, warehouse_location(spark, source_dir), marts.DAILY_MART)
    if build is None:
        raise builds.NoBuildError("the daily mart was never built from this source; run daily_transaction_summary_mart first")
    return build.folders[0]


def refresh_daily_mart(
    spark: SparkSession, source_dir: str, stored_path: str | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Refresh the daily mart from the ledger under ``source_dir``: its newest build, or the one at ``stored_path``."""
    mart, _ = refresh_from_new_files(spark, source_dir, stored_path or current_daily_mart(spark, source_dir), lookback_days)
    return mart


def refresh_all_marts(
    spark: SparkSession, source_dir: str, stored_path: str | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Nightly run that refreshes the daily mart (see ``refresh_daily_mart``) by date and rebuilds the two smaller marts.

    Reports each object's row count and, for the daily mart, how many of its dates were replaced and kept.
    """
    stored_path = stored_path or current_daily_mart(spark, source_dir)
    daily, refreshed = refresh_from_new_files(spark, source_dir, stored_path, lookback_days, warehouse.AS_OF)
    dates = daily.select("transaction_date").distinct()
    replaced, total = dates.agg(F.count_if(refreshed), F.count(F.lit(1))).first()
    rows = [
        (name, kind, df.count(), *((replaced, total - replaced) if name == marts.DAILY_MART else (None, None)))
        for name, (kind, df) in warehouse.publish_and_build(spark, source_dir, daily).items()
    ]
    return spark.createDataFrame(
        rows, "object_name string, object_kind string, row_count bigint, replaced_partitions bigint, kept_partitions bigint"
    )


def new_transaction_rows(spark: SparkSession, source_dir: str, target: DataFrame) -> DataFrame:
    """Ledger rows newer than the newest transaction date already in ``target``."""
    return ops.incremental_rows(read_source(spark, "bank_transactions", source_dir), target, "transaction_date")


def upsert_alert_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the alert change feed into the stored alerts and rebuild the compliance mart from them.

    The initial stored state is the raw alert table. The merged table and the mart built from it are stored
    and published as ``compliance_alerts_merged`` and ``mart_compliance_dashboard_merged``; rerunning the
    same feed gives the same rows.
    """
    stored = ops.as_stored_alerts(read_source(spark, "compliance_alerts", source_dir))
    merged = ops.merge_alert_updates(stored, read_source(spark, "alert_updates", source_dir))
    merged_alerts = warehouse.store_build(merged.select(*ops.MERGED_ALERT_COLUMNS), source_dir, MERGED_ALERTS_TABLE)

    staged = staging.stage_alerts(
        merged_alerts.select(*ops.ALERT_COLUMNS), read_source(spark, "customers", source_dir)
    )
    enriched = marts.enrich_alerts(staged, warehouse.staged_customers(spark, source_dir), warehouse.AS_OF)
    warehouse.store_build(marts.compliance_dashboard(enriched), source_dir, MERGED_COMPLIANCE_MART)
    return merged_alerts


def customer_risk_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose risk category moves once the alert change feed is applied, for the risk team's review.

    The risk mart is built and stored before and after the feed, and the stored builds are compared.
    """
    alerts, customers = (read_source(spark, t, source_dir) for t in ("compliance_alerts", "customers"))
    merged = ops.merge_alert_updates(ops.as_stored_alerts(alerts), read_source(spark, "alert_updates", source_dir))
    builds = []
    for state in (alerts, merged.select(*ops.ALERT_COLUMNS)):
        profile = marts.customer_risk_profile(
            staging.stage_customers(customers), warehouse.staged_transactions(spark, source_dir),
            staging.stage_alerts(state, customers),
        )
        path = warehouse.new_mart_path(spark, source_dir, marts.RISK_MART)
        warehouse.write_risk_mart(profile, path)
        builds.append(read_table(spark, path, marts.RISK_PROFILE_COLUMNS))
    return marts.risk_changes(*builds)


def alert_resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from alert to closing, per severity and alert type, for alerts closed in the change feed."""
    return resolution.alert_resolution_times(
        read_source(spark, "alert_updates", source_dir), read_source(spark, "compliance_alerts", source_dir)
    )


def alert_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every state that each alert has had and when it held, from the stored alerts and the whole change feed."""
    versions = history.first_versions(read_source(spark, "compliance_alerts", source_dir))
    location = warehouse_location(spark, source_dir)
    builds.write_buckets(versions, location, ALERT_HISTORY_TABLE, "alert_id", ALERT_HISTORY_BUCKETS)
    return extend_alert_history(spark, source_dir, read_source(spark, "alert_updates", source_dir))


def extend_alert_history(spark: SparkSession, source_dir: str, updates: DataFrame) -> DataFrame:
    """Add a feed of changes to the stored alert history and return the history.

    Only the buckets of changed alerts are written. Late changes take their place in time, and those sent before
    change nothing.
    """
    location = warehouse_location(spark, source_dir)
    builds.merge_into_buckets(updates, location, ALERT_HISTORY_TABLE, "alert_id", history.add_changes)
    return history.alert_states(builds.read_current(spark, location, ALERT_HISTORY_TABLE))


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

UPSERT_ALERT_UPDATES_SQL = """WITH winners AS (
  SELECT alert_id, alert_date, customer_id, alert_type, status, severity, updated_at AS last_updated_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY alert_id
          ORDER BY updated_at DESC, status DESC NULLS LAST, severity DESC NULLS LAST, alert_type DESC NULLS LAST,
                   alert_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
        FROM alert_updates)
  WHERE rn = 1)
SELECT alert_id, alert_date, customer_id, alert_type, status, severity, CAST(NULL AS TIMESTAMPTZ) AS last_updated_at
FROM compliance_alerts c
WHERE c.alert_id IS NULL OR c.alert_id NOT IN (SELECT alert_id FROM alert_updates)
UNION ALL
SELECT * FROM winners"""

ALERT_RESOLUTION_TIMES_SQL = f"""WITH feed AS (
  SELECT alert_id, alert_date, updated_at, trim(status) AS status, trim(severity) AS severity, trim(alert_type) AS alert_type,
         coalesce(trim(status) IN ('Closed - SAR Filed', 'Closed - No Action'), false) AS closed
  FROM alert_updates),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY alert_id
    ORDER BY updated_at, status DESC NULLS LAST, severity DESC NULLS LAST, alert_type DESC NULLS LAST,
             alert_date DESC NULLS LAST) AS place
  FROM feed f
  WHERE closed AND NOT EXISTS (
    SELECT 1 FROM feed o WHERE o.alert_id = f.alert_id AND NOT o.closed AND o.updated_at >= f.updated_at)),
before AS (
  SELECT alert_id FROM compliance_alerts WHERE alert_id IS NOT NULL GROUP BY 1
  HAVING bool_and(coalesce(trim(status) IN ('Closed - SAR Filed', 'Closed - No Action'), false))),
closings AS (
  SELECT severity, alert_type, {sqlparts.utc_date('updated_at')} - alert_date AS days FROM ranked
  WHERE place = 1 AND (alert_id NOT IN (SELECT alert_id FROM before)
                       OR alert_id IN (SELECT alert_id FROM feed WHERE NOT closed)))
SELECT severity, alert_type, count(*) AS closed_alerts, avg(days) AS mean_days, median(days) AS median_days,
       max(days) AS max_days
FROM closings GROUP BY 1, 2"""

_MERGED_RISK_SQL = warehouse.CUSTOMER_RISK_PROFILE_SQL.replace("FROM compliance_alerts", "FROM merged_alerts")
CUSTOMER_RISK_CHANGES_SQL = f"""WITH merged_alerts AS ({UPSERT_ALERT_UPDATES_SQL}),
old AS (SELECT DISTINCT customer_id, risk_rating, derived_risk_category AS c FROM ({warehouse.CUSTOMER_RISK_PROFILE_SQL})),
new AS (SELECT DISTINCT customer_id, risk_rating, derived_risk_category AS c FROM ({_MERGED_RISK_SQL}))
SELECT old.customer_id, old.risk_rating, old.c AS previous_category, new.c AS current_category
FROM old JOIN new ON old.customer_id = new.customer_id AND old.risk_rating IS NOT DISTINCT FROM new.risk_rating
WHERE old.c <> new.c"""

ALERT_HISTORY_SQL = """WITH stored AS (
  SELECT DISTINCT alert_id, alert_date, customer_id, alert_type, status, severity FROM compliance_alerts),
feed AS (
  SELECT alert_id, alert_date, customer_id, alert_type, status, severity, updated_at FROM alert_updates
  QUALIFY row_number() OVER (
    PARTITION BY alert_id, updated_at
    ORDER BY status DESC NULLS LAST, severity DESC NULLS LAST, alert_type DESC NULLS LAST, alert_date DESC NULLS LAST,
             customer_id DESC NULLS LAST) = 1),
only_stored AS (SELECT * FROM stored WHERE alert_id IN (SELECT alert_id FROM stored GROUP BY 1 HAVING count(*) = 1)),
states AS (
  SELECT *, row(alert_date, customer_id, alert_type, status, severity) AS state FROM feed
  UNION ALL
  SELECT *, NULL, row(alert_date, customer_id, alert_type, status, severity) FROM only_stored),
followed AS (
  SELECT *, lag(state) OVER (PARTITION BY alert_id ORDER BY updated_at NULLS FIRST) AS earlier FROM states),
changes AS (
  SELECT * EXCLUDE (state, earlier) FROM followed WHERE updated_at IS NOT NULL AND state IS DISTINCT FROM earlier)
SELECT alert_id, alert_date, customer_id, alert_type, status, severity, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY alert_id ORDER BY updated_at) AS valid_to
FROM changes
UNION ALL
SELECT s.*, NULL, (SELECT min(updated_at) FROM changes c WHERE c.alert_id = s.alert_id) FROM stored s"""
