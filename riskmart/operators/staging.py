"""Staging models: one output row per raw row, keyed, trimmed, cast and renamed.

Staging never removes or deduplicates rows; identical raw rows get identical
keys, which the uniqueness checks then report. Keys hash the raw values before
any trim or cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.columns import trimmed
from riskmart.functions.keys import surrogate_key

STAGED_CUSTOMERS_VIEW = "stg_finance__customers"
STAGED_TRANSACTIONS_VIEW = "stg_finance__transactions"
STAGED_ALERTS_VIEW = "stg_finance__compliance_alerts"


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        surrogate_key(raw, "customer_id").alias("surrogate_customer_key"),
        F.col("customer_id"),
        trimmed("risk_rating").alias("risk_rating"),
        trimmed("account_status").alias("account_status"),
        F.col("onboarding_date"),
        F.col("total_aum").cast("decimal(18,2)").alias("total_assets_under_management"),
        trimmed("client_segment").alias("client_segment"),
    )


def stage_transactions(raw: DataFrame) -> DataFrame:
    key = surrogate_key(raw, "transaction_id", "transaction_date", "customer_id", "transaction_type", "amount")
    return raw.select(
        key.alias("surrogate_transaction_key"),
        F.col("transaction_id"),
        F.col("transaction_date"),
        F.col("customer_id"),
        trimmed("account_type").alias("account_type"),
        trimmed("transaction_type").alias("transaction_type"),
        F.col("amount").cast("decimal(18,2)").alias("transaction_amount"),
        F.coalesce(F.col("amount") < 0, F.lit(False)).alias("is_negative_amount"),
        trimmed("currency").alias("currency"),
        trimmed("branch_city").alias("branch_city"),
        trimmed("business_line").alias("business_line"),
    )


def known_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids; deduplicated so repeated ids never multiply rows."""
    return raw_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def stage_alerts(raw: DataFrame, raw_customers: DataFrame) -> DataFrame:
    key = surrogate_key(raw, "alert_id", "alert_date", "customer_id", "alert_type", "status", "severity")
    known = known_customer_ids(raw_customers).withColumn("_known_customer", F.lit(True))
    keyed = raw.select(
        key.alias("surrogate_alert_key"),
        "alert_id",
        "alert_date",
        "customer_id",
        trimmed("alert_type").alias("alert_type"),
        trimmed("status").alias("alert_status"),
        trimmed("severity").alias("alert_severity"),
    )
    flagged = keyed.join(known, "customer_id", "left")
    return flagged.select(
        "surrogate_alert_key",
        "alert_id",
        "alert_date",
        "customer_id",
        "alert_type",
        "alert_status",
        "alert_severity",
        F.col("_known_customer").isNull().alias("is_orphan_customer"),
    )
