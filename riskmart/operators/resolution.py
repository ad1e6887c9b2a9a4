"""How long compliance alerts take to resolve, read from their change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.columns import trimmed, utc_date
from riskmart.operators.marts import CLOSED_STATUSES


def closing_updates(updates: DataFrame, alerts: DataFrame) -> DataFrame:
    """The change that closed each alert for good: the first closed one after every change to another status.

    Of changes sent at the same time the greatest (status, severity, alert type, date) counts. Alerts that were
    closed before the feed began, and stayed so, have none.
    """
    closed = F.coalesce(F.col("status").isin(CLOSED_STATUSES), F.lit(False))
    feed = updates.select(
        "alert_id", "alert_date", "updated_at", *[trimmed(c).alias(c) for c in ("status", "severity", "alert_type")]
    ).withColumn("closed", closed)
    last_open = feed.where("NOT closed").groupBy("alert_id").agg(F.max("updated_at").alias("last_open"))
    closed_before = (
        alerts.where(F.col("alert_id").isNotNull()).select("alert_id", trimmed("status").alias("status"))
        .groupBy("alert_id").agg(F.every(closed).alias("closed_before"))
    )
    earliest_first = F.struct((-F.unix_micros("updated_at")).alias("age"), "status", "severity", "alert_type", "alert_date")
    first_closed = (
        feed.where("closed").join(last_open, "alert_id", "left")
        .where("last_open IS NULL OR updated_at > last_open")
        .groupBy("alert_id").agg(F.max(earliest_first).alias("update"), F.first("last_open").alias("last_open"))
    )
    return (
        first_closed.join(closed_before, "alert_id", "left")
        .where("last_open IS NOT NULL OR NOT coalesce(closed_before, false)")
        .select("alert_id", F.timestamp_micros(-F.col("update.age")).alias("updated_at"), "update.severity", "update.alert_type", "update.alert_date")
    )


def alert_resolution_times(updates: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts closed in the feed, and the days from alert to closing, per severity and alert type."""
    days = F.datediff(utc_date("updated_at"), F.col("alert_date")).alias("days")
    return closing_updates(updates, alerts).select("severity", "alert_type", days).groupBy("severity", "alert_type").agg(
        F.count(F.lit(1)).alias("closed_alerts"),
        F.avg("days").alias("mean_days"),
        F.percentile("days", F.lit(0.5)).alias("median_days"),
        F.max("days").cast("bigint").alias("max_days"),
    )
