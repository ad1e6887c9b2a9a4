"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL states, independently of the Spark code, what each job
returns; it runs on DuckDB over the raw tables registered as views under their
own names. These helpers spell out the pieces several statements share.
"""

from __future__ import annotations

AS_OF_SQL = "DATE '2026-04-25'"
CREDIT_TYPES_SQL = "('Deposit', 'Interest', 'Dividend')"
DEBIT_TYPES_SQL = "('Withdrawal', 'Fee', 'ATM')"


def key_text(column: str, text: bool = False) -> str:
    """Key component of one raw value (see ``riskmart.functions.keys``)."""
    if not text:
        return f"coalesce(CAST({column} AS VARCHAR), '_null_')"
    escaped = f"regexp_replace({column}, '([\\\\|])', '\\\\\\1', 'g')"
    return (
        f"CASE WHEN {column} IS NULL THEN '_null_' WHEN {escaped} = '_null_' THEN '\\_null_' ELSE {escaped} END"
    )


def md5_key(*parts: tuple[str, bool]) -> str:
    return "md5(concat_ws('|', " + ", ".join(key_text(c, t) for c, t in parts) + "))"


def exact_mean(total: str, count: str, scale: int, precision: int) -> str:
    """sum/count rounded half up to ``scale`` places, from a two-place decimal sum, in integers."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    q = f"((2 * abs({cents}) * {10 ** (scale - 2)} + ({count})) // (2 * ({count})))"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"CASE WHEN ({count}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({total}) * {q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) "
        f"AS DECIMAL({precision},{scale})) END"
    )


def utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch({ts}) / 86400) AS INTEGER))"


STAGED_CUSTOMERS_CTE = f"""stg_c AS (
  SELECT {md5_key(("customer_id", False))} AS surrogate_customer_key,
         customer_id, trim(risk_rating) AS risk_rating, trim(account_status) AS account_status,
         onboarding_date, CAST(total_aum AS DECIMAL(18,2)) AS total_assets_under_management,
         trim(client_segment) AS client_segment
  FROM customers)"""

STAGED_TRANSACTIONS_CTE = f"""stg_t AS (
  SELECT {md5_key(("transaction_id", False), ("transaction_date", False), ("customer_id", False),
                  ("transaction_type", True), ("amount", False))} AS surrogate_transaction_key,
         transaction_id, transaction_date, customer_id,
         trim(account_type) AS account_type, trim(transaction_type) AS transaction_type,
         CAST(amount AS DECIMAL(18,2)) AS transaction_amount, coalesce(amount < 0, false) AS is_negative_amount,
         trim(currency) AS currency, trim(branch_city) AS branch_city, trim(business_line) AS business_line
  FROM bank_transactions)"""

STAGED_ALERTS_CTE = f"""stg_a AS (
  SELECT {md5_key(("alert_id", False), ("alert_date", False), ("customer_id", False),
                  ("alert_type", True), ("status", True), ("severity", True))} AS surrogate_alert_key,
         alert_id, alert_date, customer_id, trim(alert_type) AS alert_type,
         trim(status) AS alert_status, trim(severity) AS alert_severity,
         (customer_id IS NULL OR customer_id NOT IN
            (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS is_orphan_customer
  FROM compliance_alerts)"""

DAILY_SUMMARY_SELECT = f"""SELECT transaction_date, business_line, branch_city,
       count(*) AS transaction_count,
       CAST(sum(CASE WHEN transaction_type IN {CREDIT_TYPES_SQL} THEN transaction_amount ELSE 0 END) AS DECIMAL(28,2))
         AS total_credit_amount,
       CAST(sum(CASE WHEN transaction_type IN {DEBIT_TYPES_SQL} THEN transaction_amount ELSE 0 END) AS DECIMAL(28,2))
         AS total_debit_amount,
       CAST(sum(CASE WHEN transaction_type IN {CREDIT_TYPES_SQL} THEN transaction_amount
                     WHEN transaction_type IN {DEBIT_TYPES_SQL} THEN -transaction_amount ELSE 0 END) AS DECIMAL(28,2))
         AS net_flow,
       {exact_mean("sum(transaction_amount)", "count(transaction_amount)", 6, 22)} AS average_transaction_amount
FROM stg_t GROUP BY transaction_date, business_line, branch_city"""
