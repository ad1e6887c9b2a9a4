"""Jobs over the ledger with every re-sent transaction counted once: restated daily figures and cash screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import marts, restatement, screening, staging
from riskmart.plans import sqlparts, warehouse
from riskmart.sources.schemas import RAW_SCHEMAS
from riskmart.sources.tables import read_source

RESTATED_DAILY_MART = "mart_daily_transaction_summary_restated"


def ledger_counted_once(spark: SparkSession, source_dir: str) -> DataFrame:
    ledger = read_source(spark, "bank_transactions", source_dir)
    return restatement.count_once(ledger.select(*RAW_SCHEMAS["bank_transactions"].names))


def restate_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily mart without re-sent transactions and list the published figures that they had misstated.

    The restated mart is a table of its own; the published one stays as it is.
    """
    once = staging.stage_transactions(ledger_counted_once(spark, source_dir))
    restated = warehouse.store_build(marts.daily_transaction_summary(once), source_dir, RESTATED_DAILY_MART)
    published = marts.daily_transaction_summary(warehouse.staged_transactions(spark, source_dir))
    return restatement.misstated_groups(published, restated)


def screen_cash_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Large cash transactions per customer and day, and episodes of cash split below the reporting threshold."""
    return screening.screen_cash(ledger_counted_once(spark, source_dir))


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

COUNTED_ONCE_CTE = """once AS (
  SELECT transaction_id, min(transaction_date) AS transaction_date, account_type, transaction_type, amount, currency,
         branch_city, business_line, customer_id
  FROM bank_transactions WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, account_type, transaction_type, amount, currency, branch_city, business_line, customer_id
  UNION ALL
  SELECT transaction_id, transaction_date, account_type, transaction_type, amount, currency, branch_city, business_line,
         customer_id
  FROM bank_transactions WHERE transaction_id IS NULL)"""

_RESTATED_SQL = f"WITH {sqlparts.STAGED_TRANSACTIONS_CTE} {sqlparts.DAILY_SUMMARY_SELECT}".replace(
    "FROM bank_transactions", "FROM once"
)
RESTATE_DAILY_SUMMARY_SQL = f"""WITH {COUNTED_ONCE_CTE}, p AS ({warehouse.DAILY_SUMMARY_SQL}), r AS ({_RESTATED_SQL})
SELECT p.transaction_date, p.business_line, p.branch_city, p.transaction_count AS published_count,
       coalesce(r.transaction_count, 0) AS restated_count, p.net_flow AS published_net_flow, r.net_flow AS restated_net_flow
FROM p LEFT JOIN r ON p.transaction_date IS NOT DISTINCT FROM r.transaction_date
  AND p.business_line IS NOT DISTINCT FROM r.business_line AND p.branch_city IS NOT DISTINCT FROM r.branch_city
WHERE p.transaction_count <> coalesce(r.transaction_count, 0)"""

SCREEN_CASH_TRANSACTIONS_SQL = f"""WITH {COUNTED_ONCE_CTE},
cash AS (
  SELECT customer_id, transaction_date AS d, amount FROM once
  WHERE trim(transaction_type) IN ('Deposit', 'Withdrawal', 'ATM') AND amount > 0 AND customer_id IS NOT NULL
    AND transaction_date IS NOT NULL),
small AS (SELECT customer_id, d, count(*) AS n, sum(amount) AS total FROM cash WHERE amount < 10000 GROUP BY 1, 2),
ends AS (
  SELECT a.customer_id, a.d FROM small a JOIN small b ON a.customer_id = b.customer_id AND b.d BETWEEN a.d - 6 AND a.d
  GROUP BY 1, 2 HAVING sum(b.total) >= 10000),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY d) AS episode
  FROM (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) <= 6 THEN 0 ELSE 1 END AS opens FROM ends)),
episodes AS (SELECT customer_id, episode, min(d) - 6 AS lo, max(d) AS hi FROM numbered GROUP BY 1, 2)
SELECT 'Large Cash' AS alert_type, customer_id, d AS first_date, d AS last_date, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(23,2)) AS total_amount
FROM cash WHERE amount >= 10000 GROUP BY customer_id, d
UNION ALL
SELECT 'Structuring', e.customer_id, min(s.d), max(s.d), CAST(sum(s.n) AS BIGINT), CAST(sum(s.total) AS DECIMAL(23,2))
FROM episodes e JOIN small s ON e.customer_id = s.customer_id AND s.d BETWEEN e.lo AND e.hi
GROUP BY e.customer_id, e.episode"""
