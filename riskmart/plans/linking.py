"""Per-transaction and per-alert jobs: linking, direction labels, fast keys and rule-based risk."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskmart.functions.keys import key_collisions
from riskmart.operators import linking as ops
from riskmart.operators.risk_rules import DEFAULT_RULES, RiskRule, classify_risk_by_rules as classify
from riskmart.plans import warehouse
from riskmart.sources.tables import read_source

log = logging.getLogger(__name__)

LINK_DAYS = 3


def link_alerts_to_transactions(spark: SparkSession, source_dir: str, days: int = LINK_DAYS) -> DataFrame:
    return ops.link_alerts_to_transactions(
        read_source(spark, "compliance_alerts", source_dir), read_source(spark, "bank_transactions", source_dir), days
    )


def transaction_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.transaction_direction(read_source(spark, "bank_transactions", source_dir))


def fast_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with their 64-bit key; logs how many keys are shared by different tuples."""
    keyed = ops.with_fast_keys(read_source(spark, "bank_transactions", source_dir))
    report = key_collisions(keyed, "fast_transaction_key", ops.TRANSACTION_KEY_COLUMNS).first()
    if report["colliding_keys"]:
        log.warning("fast transaction keys: %d keys shared by %d different tuples",
                    report["colliding_keys"], report["colliding_tuples"])
    else:
        log.info("fast transaction keys: no collisions")
    return keyed


def classify_risk_by_rules(
    spark: SparkSession, source_dir: str, rules: tuple[RiskRule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Risk category and matched rule priority for every customer-risk row."""
    return classify(warehouse.customer_risk_profile(spark, source_dir), rules)


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

LINK_ALERTS_SQL = """WITH a AS (SELECT row_number() OVER () AS rid, alert_id, alert_date, customer_id FROM compliance_alerts)
SELECT a.alert_id, a.alert_date, a.customer_id,
       count(t.customer_id) AS linked_transactions,
       CAST(sum(t.amount) AS DECIMAL(23,2)) AS linked_amount,
       count(*) FILTER (WHERE t.amount < 0) AS negative_linked,
       min(t.transaction_date) AS first_linked_date, max(t.transaction_date) AS last_linked_date
FROM a LEFT JOIN bank_transactions t
  ON t.customer_id = a.customer_id
 AND t.transaction_date BETWEEN a.alert_date - 3 AND a.alert_date + 3
GROUP BY a.rid, a.alert_id, a.alert_date, a.customer_id"""

TRANSACTION_DIRECTION_SQL = """SELECT transaction_id, transaction_date, customer_id, transaction_type, amount,
       CASE WHEN amount > 0 THEN 'credit' WHEN amount < 0 THEN 'debit' WHEN amount = 0 THEN 'zero' END AS direction
FROM bank_transactions"""

CLASSIFY_RISK_BY_RULES_SQL = f"""WITH {warehouse.RISK_PROFILE_CTES}
SELECT customer_id, derived_risk_category, matched_priority FROM risk"""
