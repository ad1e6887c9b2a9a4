"""Screening of the ledger for cash patterns that call for a compliance alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskmart.functions.columns import cents, from_cents, trimmed

CASH_TYPES = ["Deposit", "Withdrawal", "ATM"]
REPORTING_THRESHOLD = 10_000
SPAN_DAYS = 7


def cash_per_day(ledger: DataFrame, threshold: int = REPORTING_THRESHOLD) -> DataFrame:
    """Number and total (in cents) of each customer's cash transactions per day, those of ``threshold`` or more apart.

    One row per customer, day and size: later steps never see a customer's single transactions, however many.
    """
    cash = ledger.where(trimmed("transaction_type").isin(CASH_TYPES) & (F.col("amount") > 0)).where(
        "customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    return cash.groupBy("customer_id", F.unix_date("transaction_date").alias("day"), (F.col("amount") >= threshold).alias("large")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(cents("amount")).alias("total")
    )


def structuring_episodes(days: DataFrame, threshold: int = REPORTING_THRESHOLD, span: int = SPAN_DAYS) -> DataFrame:
    """Episodes (customer_id, episode) in which ``span`` days' small cash adds up to the threshold, with their days.

    A span ends on a day with cash and holds that day and the ones before it. Spans that share a day, directly or
    through others, are one episode, and every day with cash in any of them belongs to it. ``days`` has one row
    per customer and day.
    """
    before = Window.partitionBy("customer_id").orderBy("day")
    reaches = F.sum("total").over(before.rangeBetween(1 - span, 0)) >= threshold * 100
    ends = days.withColumn("end", F.when(reaches, F.col("day")))
    placed = ends.select(
        "*", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("last_end"),
        F.min("end").over(before.rangeBetween(0, span - 1)).alias("next_end"),
    ).withColumn("opens", F.col("last_end").isNull() | (F.col("last_end") <= F.col("next_end") - span))
    opened = F.sum(F.when(F.col("end").isNotNull() & F.col("opens"), 1).otherwise(0)).over(
        before.rowsBetween(Window.unboundedPreceding, 0)
    )
    # A day before the first end of its episode belongs to the one about to open.
    about_to_open = F.when(F.col("end").isNull() & F.col("opens"), 1).otherwise(0)
    return placed.withColumn("episode", opened + about_to_open).where("next_end IS NOT NULL")


def screen_cash(ledger: DataFrame, threshold: int = REPORTING_THRESHOLD, span: int = SPAN_DAYS) -> DataFrame:
    """Candidates for compliance alerts: days of large cash, and episodes of cash split below the threshold."""
    per_day = cash_per_day(ledger, threshold)
    large = per_day.where("large").select(
        F.lit("Large Cash").alias("alert_type"), "customer_id", F.col("day").alias("first"), F.col("day").alias("last"), "transactions", "total"
    )
    split = structuring_episodes(per_day.where("NOT large"), threshold, span).groupBy("customer_id", "episode").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("transactions").alias("transactions"), F.sum("total").alias("total")
    ).select(F.lit("Structuring").alias("alert_type"), "customer_id", "first", "last", "transactions", "total")
    return large.union(split).select(
        "alert_type", "customer_id", F.date_from_unix_date("first").alias("first_date"), F.date_from_unix_date("last").alias("last_date"),
        "transactions", from_cents("total", 23).alias("total_amount"),
    )
