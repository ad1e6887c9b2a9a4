"""Alert-to-transaction linking and per-row transaction labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.columns import cents, from_cents
from riskmart.functions.keys import fast_surrogate_key

TRANSACTION_KEY_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "transaction_type", "amount"]


def link_alerts_to_transactions(alerts: DataFrame, txns: DataFrame, days: int = 3) -> DataFrame:
    """Per alert row: the customer's transactions dated within ``days`` of the alert date.

    A range join on (customer, date ± days) would pair every alert of a hot
    customer with all of that customer's transactions before filtering.
    Instead transactions are first reduced to one row per (customer, date), and
    each distinct (customer, alert date) is expanded to its 2·days+1 dates and
    equi-joined to that daily table: the join emits only real matches, at most
    2·days+1 rows per alert key, whatever the skew. Results are computed per
    distinct key and joined back to every alert row, repeats included.

    The join sorts both sides. Judged by the size of the alerts, the expanded
    dates look small enough to be broadcast, but they grow with the table and
    would pass through the driver's memory whole.
    """
    daily = (
        txns.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(cents("amount")).alias("amount_cents"),
            F.count_if(F.col("amount") < 0).alias("negatives"),
        )
    )
    keys = (
        alerts.where(F.col("customer_id").isNotNull() & F.col("alert_date").isNotNull())
        .select("customer_id", "alert_date")
        .distinct()
    )
    expanded = keys.select(
        "customer_id",
        "alert_date",
        F.explode(F.sequence(F.date_sub("alert_date", days), F.date_add("alert_date", days))).alias("transaction_date"),
    )
    linked = (
        expanded.hint("merge").join(daily, ["customer_id", "transaction_date"])
        .groupBy("customer_id", "alert_date")
        .agg(
            F.sum("n").alias("_linked"),
            F.sum("amount_cents").alias("_amount_cents"),
            F.sum("negatives").alias("_negatives"),
            F.min("transaction_date").alias("first_linked_date"),
            F.max("transaction_date").alias("last_linked_date"),
        )
    )
    out = alerts.select("alert_id", "alert_date", "customer_id").join(linked, ["customer_id", "alert_date"], "left")
    return out.select(
        "alert_id",
        "alert_date",
        "customer_id",
        F.coalesce(F.col("_linked"), F.lit(0)).cast("bigint").alias("linked_transactions"),
        from_cents("_amount_cents", 23).alias("linked_amount"),
        F.coalesce(F.col("_negatives"), F.lit(0)).cast("bigint").alias("negative_linked"),
        "first_linked_date",
        "last_linked_date",
    )


def transaction_direction(txns: DataFrame) -> DataFrame:
    """Label each row credit, debit or zero from the sign of its amount (NULL for no amount)."""
    amount = F.col("amount")
    direction = F.when(amount > 0, "credit").when(amount < 0, "debit").when(amount == 0, "zero")
    return txns.select(*TRANSACTION_KEY_COLUMNS, direction.alias("direction"))


def with_fast_keys(txns: DataFrame) -> DataFrame:
    """The five key columns and their 64-bit key."""
    return txns.select(*TRANSACTION_KEY_COLUMNS, fast_surrogate_key(*TRANSACTION_KEY_COLUMNS).alias("fast_transaction_key"))
