"""Dashboard queries over the raw, untrimmed tables.

Five queries scan the raw tables (kpis, monthly_transaction_trend,
alert_breakdown, customer_risk_matrix, monthly_alert_trend); the panel queries
take those small results and apply the dashboard filters. A filter of ``None``
means every non-NULL value present; an empty list selects nothing. NULL keys
never appear in the filtered panels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.ranking import positions


def _positive(amount: str = "amount") -> Column:
    return F.when(F.col(amount) > 0, F.col(amount))


def kpis(txns: DataFrame, customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row of headline counts and the positive transaction volume.

    The three tables are stacked and reduced by one global aggregate, so each is
    scanned once and every partition pre-aggregates before the single-row merge.
    """
    zero, one = F.lit(0), F.lit(1)
    none = F.lit(None).cast("decimal(13,2)")
    stacked = (
        txns.select(one.alias("t"), zero.alias("c"), zero.alias("a"), _positive().alias("v"))
        .unionByName(customers.select(zero.alias("t"), one.alias("c"), zero.alias("a"), none.alias("v")))
        .unionByName(alerts.select(zero.alias("t"), zero.alias("c"), one.alias("a"), none.alias("v")))
    )
    return stacked.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("total_alerts"),
        F.sum("v").cast("decimal(23,2)").alias("total_volume"),
    )


def monthly_transaction_trend(txns: DataFrame) -> DataFrame:
    return (
        txns.groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.coalesce(F.sum(_positive()), F.lit(0)).cast("decimal(23,2)").alias("total_amount"),
        )
        .orderBy("month")
    )


def alert_breakdown(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy("alert_type", "severity", "status")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.desc("alert_count"), "alert_type", "severity", "status")
    )


def customer_risk_matrix(customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Customers and their alerts per raw rating and segment.

    Alerts are counted per customer first, then joined, so the join sees one
    row per customer id however many alerts it has.
    """
    per_customer = (
        alerts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_alerts"))
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .groupBy("risk_rating", "client_segment")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.coalesce(F.sum("_alerts"), F.lit(0)).cast("bigint").alias("total_alerts"),
        )
        .orderBy(F.desc("total_alerts"), "risk_rating", "client_segment")
    )


def monthly_alert_trend(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy(F.trunc("alert_date", "month").alias("month"), "severity")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy("month", "severity")
    )


def filter_options(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Sorted distinct raw severities and client segments offered as filter choices."""
    severities = alerts.where(F.col("severity").isNotNull()).select(
        F.lit("severity").alias("dimension"), F.col("severity").alias("value")
    )
    segments = customers.where(F.col("client_segment").isNotNull()).select(
        F.lit("segment").alias("dimension"), F.col("client_segment").alias("value")
    )
    options = severities.distinct().unionByName(segments.distinct())
    return positions(options, "dimension", "value").select("dimension", "value", "position")


def selected(column: str, values: Sequence[str] | None) -> Column:
    """Filter predicate: ``None`` keeps every non-NULL value, a list keeps its members."""
    if values is None:
        return F.col(column).isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(column).isin(values)


def _regroup(df: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(measure).cast("bigint").alias(name))
    )


def alerts_by_type(breakdown: DataFrame, severities: Sequence[str] | None = None) -> DataFrame:
    counted = _regroup(breakdown.where(selected("severity", severities)), "alert_type", "alert_count", "alert_count")
    return counted.orderBy(F.desc("alert_count"), "alert_type")


def alerts_by_severity(breakdown: DataFrame, severities: Sequence[str] | None = None) -> DataFrame:
    counted = _regroup(breakdown.where(selected("severity", severities)), "severity", "alert_count", "alert_count")
    return counted.orderBy("severity")


def alerts_by_status(breakdown: DataFrame, severities: Sequence[str] | None = None) -> DataFrame:
    counted = _regroup(breakdown.where(selected("severity", severities)), "status", "alert_count", "alert_count")
    return counted.orderBy(F.desc("alert_count"), "status")


def _distinct_names(pivoted: DataFrame) -> DataFrame:
    """Number the columns whose names differ only in case from an earlier one ("HIGH" after "High": "HIGH_2").

    Tables can't hold two such names. Each raw value keeps its own column.
    """
    taken: set[str] = set()
    names = []
    for name in pivoted.columns:
        unique, number = name, 1
        while unique.lower() in taken:
            number += 1
            unique = f"{name}_{number}"
        taken.add(unique.lower())
        names.append(unique)
    return pivoted.toDF(*names)


def alert_trend_pivot(trend: DataFrame, severities: Sequence[str] | None = None) -> DataFrame:
    """One row per month, one zero-filled column of alert counts per selected severity."""
    rows = trend.where(selected("severity", severities) & F.col("month").isNotNull())
    grouped = rows.groupBy("month")
    pivoted = grouped.pivot("severity") if severities is None else grouped.pivot("severity", list(severities))
    return _distinct_names(pivoted.agg(F.sum("alert_count")).fillna(0)).orderBy("month")


def customers_by_risk(matrix: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    rows = matrix.where(selected("client_segment", segments))
    return _regroup(rows, "risk_rating", "customer_count", "customer_count").orderBy("risk_rating")


def customers_by_segment(matrix: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    rows = matrix.where(selected("client_segment", segments))
    return _regroup(rows, "client_segment", "customer_count", "customer_count").orderBy("client_segment")


def segment_risk_alerts(matrix: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """Alert totals per selected segment and non-NULL rating, in long form."""
    return (
        matrix.where(selected("client_segment", segments) & F.col("risk_rating").isNotNull())
        .select("client_segment", "risk_rating", "total_alerts")
        .orderBy("client_segment", "risk_rating")
    )


def segment_risk_pivot(matrix: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """One row per selected segment, one zero-filled column of alert totals per rating."""
    long = segment_risk_alerts(matrix, segments)
    pivoted = long.groupBy("client_segment").pivot("risk_rating").agg(F.sum("total_alerts")).fillna(0)
    return _distinct_names(pivoted).orderBy("client_segment")
