"""Warehouse marts: daily cash flow, compliance dashboard and customer risk profile.

All three take staged DataFrames (see ``staging``). Aggregates are computed
before joins, so joins see one row per key on the aggregated side and the hot
customer (a tenth of all transactions) is collapsed by map-side partial
aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.columns import cents, date_lit, exact_mean, from_cents
from riskmart.sources.tables import materialise
from riskmart.operators.risk_rules import classify_risk

# Transaction types whose amounts are credits and debits; other types add 0 to flows.
CREDIT_TYPES = ["Deposit", "Interest", "Dividend"]
DEBIT_TYPES = ["Withdrawal", "Fee", "ATM"]

# Alert statuses that close an alert (no days open) and the escalated and SAR statuses.
CLOSED_STATUSES = ["Closed - SAR Filed", "Closed - No Action"]
ESCALATED_STATUS = "Escalated"
SAR_FILED_STATUS = "Closed - SAR Filed"

DAILY_MART = "mart_daily_transaction_summary"
COMPLIANCE_MART = "mart_compliance_dashboard"
RISK_MART = "mart_customer_risk_profile"

DAILY_KEYS = ["transaction_date", "business_line", "branch_city"]
DAILY_COLUMNS = DAILY_KEYS + [
    "transaction_count",
    "total_credit_amount",
    "total_debit_amount",
    "net_flow",
    "average_transaction_amount",
]
DAILY_SCHEMA = (
    "transaction_date date, business_line string, branch_city string, transaction_count bigint, "
    "total_credit_amount decimal(28,2), total_debit_amount decimal(28,2), net_flow decimal(28,2), "
    "average_transaction_amount decimal(22,6)"
)


def _is_credit(type_col: str = "transaction_type"):
    return F.col(type_col).isin(CREDIT_TYPES)


def _is_debit(type_col: str = "transaction_type"):
    return F.col(type_col).isin(DEBIT_TYPES)


def daily_flow_aggregates(staged_txns: DataFrame, keys: list[str] = DAILY_KEYS) -> DataFrame:
    """Partial daily aggregates: everything needed to finish the mart.

    Kept separate so streaming and incremental refreshes can merge partial
    results before computing the mean.
    """
    amt = cents("transaction_amount")
    return staged_txns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.when(_is_credit(), amt).otherwise(F.lit(0))).alias("credit_cents"),
        F.sum(F.when(_is_debit(), amt).otherwise(F.lit(0))).alias("debit_cents"),
        F.sum(F.when(_is_credit(), amt).when(_is_debit(), -amt).otherwise(F.lit(0))).alias("net_cents"),
        F.sum(amt).alias("amount_cents"),
        F.count(amt).alias("amount_count"),
    )


def finish_daily_summary(partials: DataFrame) -> DataFrame:
    """Money columns of the partial aggregates (whole cents) as the mart's decimals."""
    return partials.withColumn("amount_sum", from_cents("amount_cents", 28)).select(
        *DAILY_KEYS,
        F.col("transaction_count").cast("bigint"),
        from_cents("credit_cents", 28).alias("total_credit_amount"),
        from_cents("debit_cents", 28).alias("total_debit_amount"),
        from_cents("net_cents", 28).alias("net_flow"),
        exact_mean("amount_sum", "amount_count", 6, 22).alias("average_transaction_amount"),
    )


def daily_transaction_summary(staged_txns: DataFrame) -> DataFrame:
    """Count, credits, debits, net flow and mean amount per date, business line and city."""
    return finish_daily_summary(daily_flow_aggregates(staged_txns))


def enrich_alerts(staged_alerts: DataFrame, staged_customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged alerts left-joined to staged customers, with days open and the escalation flag.

    Every matching customer row gives a row (repeated ids multiply, as in the
    model); alerts with no customer keep NULL customer fields.
    """
    customers = staged_customers.select(
        "customer_id",
        "client_segment",
        "risk_rating",
        F.col("account_status").alias("customer_account_status"),
    )
    joined = staged_alerts.drop("is_orphan_customer").join(customers, "customer_id", "left")
    status = F.col("alert_status")
    days_open = (
        F.when(status.isNull() | status.isin(CLOSED_STATUSES), F.lit(None))
        .otherwise(F.datediff(date_lit(as_of), F.col("alert_date")))
        .cast("bigint")
    )
    return joined.select(
        "surrogate_alert_key",
        "alert_id",
        "alert_date",
        "customer_id",
        "alert_type",
        "alert_status",
        "alert_severity",
        "client_segment",
        "risk_rating",
        "customer_account_status",
        days_open.alias("days_open"),
        (status == F.lit(ESCALATED_STATUS)).alias("is_escalated"),
    )


def compliance_dashboard(enriched: DataFrame) -> DataFrame:
    """Adds the escalation rate of each alert's severity and its segment's 30-day alert count.

    Both window results depend only on a low-cardinality key (severity; segment
    and date), so they are computed over small pre-aggregated tables and joined
    back null-safely instead of windowing the whole alert table over a handful
    of partitions. The rolling count is a RANGE frame of 30 calendar days ending
    on the alert's date, every alert of that day included; NULL dates count the
    NULL-date alerts of their segment.
    """
    # One pass over the alerts serves both tables.
    counts, _ = materialise(
        enriched.groupBy("alert_severity", "client_segment", "alert_date").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("is_escalated").alias("_known"),
            F.count_if("is_escalated").alias("_escalated"),
        )
    )
    rates = counts.groupBy(F.col("alert_severity").alias("_severity")).agg(
        F.try_divide(F.sum("_escalated"), F.sum("_known")).alias("escalation_rate_by_severity")
    )
    per_day = counts.groupBy("client_segment", "alert_date").agg(F.sum("_rows").alias("_alerts"))
    window = Window.partitionBy("client_segment").orderBy(F.unix_date("alert_date")).rangeBetween(-29, 0)
    rolling = per_day.select(
        F.col("client_segment").alias("_segment"),
        F.col("alert_date").alias("_date"),
        F.sum("_alerts").over(window).cast("bigint").alias("rolling_30d_alerts_by_segment"),
    )
    # Both tables hold one row per key. Stored first, their size is known to the planner, which then ships
    # them to the alert rows instead of shuffling these by a handful of keys.
    rates = materialise(rates)[0]
    rolling = materialise(rolling)[0]
    out = enriched.join(rates, enriched["alert_severity"].eqNullSafe(rates["_severity"]), "left")
    out = out.join(
        rolling,
        out["client_segment"].eqNullSafe(rolling["_segment"]) & out["alert_date"].eqNullSafe(rolling["_date"]),
        "left",
    )
    return out.drop("_severity", "_segment", "_date")


def customer_transaction_summary(staged_txns: DataFrame) -> DataFrame:
    """Ten transaction metrics per customer id (NULL ids dropped: they match no customer).

    The ledger is first reduced to one row per customer, account type and currency: distinct counts multiply
    the rows they read, and so they multiply these few instead of the ledger.
    """
    amt = cents("transaction_amount")
    return (
        staged_txns.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "account_type", "currency")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(amt).alias("_amounts"),
            F.count(amt).alias("_amount_rows"),
            F.min("transaction_date").alias("_first"),
            F.max("transaction_date").alias("_last"),
            F.count_if(F.col("is_negative_amount")).alias("_negatives"),
            F.sum(F.when(_is_credit(), amt).otherwise(F.lit(0))).alias("_credits"),
            F.sum(F.when(_is_debit(), amt).otherwise(F.lit(0))).alias("_debits"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("_rows").alias("total_transactions"),
            F.sum("_amounts").alias("_amount_cents"),
            F.sum("_amount_rows").alias("_amount_count"),
            F.min("_first").alias("first_transaction_date"),
            F.max("_last").alias("last_transaction_date"),
            F.count_distinct("account_type").alias("distinct_account_types"),
            F.count_distinct("currency").alias("distinct_currencies"),
            F.sum("_negatives").alias("negative_amount_count"),
            F.sum("_credits").alias("_credit_cents"),
            F.sum("_debits").alias("_debit_cents"),
        )
        .withColumn("total_transaction_amount", from_cents("_amount_cents", 28))
        .withColumn("total_credits", from_cents("_credit_cents", 28))
        .withColumn("total_debits", from_cents("_debit_cents", 28))
        .withColumn("avg_transaction_amount", exact_mean("total_transaction_amount", "_amount_count", 2, 18))
        .drop("_amount_count", "_amount_cents", "_credit_cents", "_debit_cents")
    )


def customer_alert_summary(staged_alerts: DataFrame) -> DataFrame:
    """Eight alert metrics per customer id.

    Orphan alerts are excluded by the later join to customers, which their ids
    never match, so no separate orphan lookup is needed here.
    """
    severity, status = F.col("alert_severity"), F.col("alert_status")
    return (
        staged_alerts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_alerts"),
            F.count_if(severity == F.lit("Critical")).alias("critical_alert_count"),
            F.count_if(severity == F.lit("High")).alias("high_alert_count"),
            F.count_if(status == F.lit(ESCALATED_STATUS)).alias("escalated_alert_count"),
            F.count_if(status == F.lit(SAR_FILED_STATUS)).alias("sar_filed_count"),
            F.count_distinct("alert_type").alias("distinct_alert_types"),
            F.min("alert_date").alias("first_alert_date"),
            F.max("alert_date").alias("last_alert_date"),
        )
    )


RISK_PROFILE_COLUMNS = [
    "surrogate_customer_risk_key",
    "customer_id",
    "risk_rating",
    "account_status",
    "onboarding_date",
    "total_assets_under_management",
    "client_segment",
    "total_transactions",
    "total_transaction_amount",
    "avg_transaction_amount",
    "first_transaction_date",
    "last_transaction_date",
    "distinct_account_types",
    "distinct_currencies",
    "negative_amount_count",
    "total_credits",
    "total_debits",
    "total_alerts",
    "critical_alert_count",
    "high_alert_count",
    "escalated_alert_count",
    "sar_filed_count",
    "distinct_alert_types",
    "first_alert_date",
    "last_alert_date",
    "derived_risk_category",
]


def customer_risk_profile(
    staged_customers: DataFrame, staged_txns: DataFrame, staged_alerts: DataFrame
) -> DataFrame:
    """One row per staged customer row with its metrics and derived risk category."""
    txn = customer_transaction_summary(staged_txns)
    alerts = customer_alert_summary(staged_alerts)
    joined = staged_customers.join(txn, "customer_id", "left").join(alerts, "customer_id", "left")

    def zero(name: str, dtype: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)

    def money(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(18,2)").alias(name)

    profile = joined.select(
        F.col("surrogate_customer_key").alias("surrogate_customer_risk_key"),
        "customer_id",
        "risk_rating",
        "account_status",
        "onboarding_date",
        "total_assets_under_management",
        "client_segment",
        zero("total_transactions", "bigint"),
        money("total_transaction_amount"),
        F.col("avg_transaction_amount").cast("decimal(18,2)").alias("avg_transaction_amount"),
        "first_transaction_date",
        "last_transaction_date",
        zero("distinct_account_types", "bigint"),
        zero("distinct_currencies", "bigint"),
        zero("negative_amount_count", "bigint"),
        money("total_credits"),
        money("total_debits"),
        zero("total_alerts", "bigint"),
        zero("critical_alert_count", "bigint"),
        zero("high_alert_count", "bigint"),
        zero("escalated_alert_count", "bigint"),
        zero("sar_filed_count", "bigint"),
        zero("distinct_alert_types", "bigint"),
        "first_alert_date",
        "last_alert_date",
    )
    return classify_risk(profile).select(*RISK_PROFILE_COLUMNS)


def risk_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers whose derived risk category differs between two builds of the risk mart, compared per rating."""

    def categories(mart: DataFrame, name: str) -> DataFrame:
        known = mart.where(F.col("customer_id").isNotNull())
        return known.select("customer_id", "risk_rating", F.col("derived_risk_category").alias(name)).distinct()

    old, new = categories(previous, "previous_category"), categories(current, "current_category")
    same = (old["customer_id"] == new["customer_id"]) & old["risk_rating"].eqNullSafe(new["risk_rating"])
    return old.join(new, same).where("previous_category != current_category").select(
        old["customer_id"], old["risk_rating"], "previous_category", "current_category"
    )


def escalation_rates(enriched: DataFrame) -> DataFrame:
    """Escalation rate per severity, a NULL status counting as not escalated."""
    return enriched.groupBy("alert_severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_status") == F.lit(ESCALATED_STATUS)).alias("escalated_alerts"),
    ).withColumn("escalation_rate", F.col("escalated_alerts") / F.col("alerts"))


# Upper bounds, in days open, of the aging buckets of open alerts; older alerts fall in the last bucket.
AGING_BUCKETS = [(7, "0-7"), (30, "8-30"), (90, "31-90")]
OLDEST_BUCKET = "91+"
FUTURE_BUCKET = "future"


def alert_aging(staged_alerts: DataFrame, as_of: dt.date) -> DataFrame:
    """Open alerts per severity and age bucket, with the oldest age in each.

    An alert is open when its trimmed status is set and is not a closing
    status; alerts dated after ``as_of`` fall in their own bucket. Each alert
    row counts once (no customer join), so the counts add up to the open
    alerts of the raw table.
    """
    status = F.col("alert_status")
    days = F.datediff(date_lit(as_of), F.col("alert_date"))
    is_open = status.isNotNull() & ~status.isin(CLOSED_STATUSES) & F.col("alert_date").isNotNull()
    bucket = F.when(days < 0, F.lit(FUTURE_BUCKET))
    for bound, label in AGING_BUCKETS:
        bucket = bucket.when(days <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    return (
        staged_alerts.where(is_open)
        .groupBy("alert_severity", bucket.alias("aging_bucket"))
        .agg(F.count(F.lit(1)).alias("open_alerts"), F.max(days).cast("bigint").alias("oldest_days"))
    )
