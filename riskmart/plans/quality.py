"""Data-test jobs over the raw tables, the staged views and the marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import checks, marts, quarantine, staging
from riskmart.operators.risk_rules import RISK_CATEGORIES
from riskmart.plans import warehouse
from riskmart.sources.schemas import ACCEPTED_VALUES, BUSINESS_DATE_COLUMNS
from riskmart.sources.tables import NullCounts, materialise, read_source

AS_OF = warehouse.AS_OF

# Raw columns behind the staged transactions' declared not-null columns, in suite order.
TRANSACTION_NOT_NULL = [
    "transaction_id", "transaction_date", "customer_id", "account_type", "transaction_type",
    "amount", "currency", "branch_city", "business_line",
]
TRANSACTION_KEY = ["transaction_id", "transaction_date", "customer_id", "transaction_type", "amount"]
BANK_TRANSACTION_COLUMNS = [
    "transaction_id", "transaction_date", "account_type", "transaction_type", "amount",
    "currency", "branch_city", "business_line", "customer_id",
]

# Bounds of the volume and range tests.
RISK_MART_ROWS = (1000, 100000)
AUM_RANGE = (Decimal("0"), Decimal("1000000000"))
NEGATIVE_RATE_RANGE = (0.15, 0.25)
MAX_ORPHAN_ALERT_RATE = 0.05


def _allowed(table: str) -> dict[str, list[str]]:
    return {col: values for (t, col), values in ACCEPTED_VALUES.items() if t == table}


def check_not_null_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    txns = read_source(spark, "bank_transactions", source_dir)
    return checks.rows_with_nulls(txns, TRANSACTION_NOT_NULL).select(*BANK_TRANSACTION_COLUMNS, "null_columns")


def check_unique_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(read_source(spark, "customers", source_dir), "customer_id")


def check_duplicate_transaction_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    txns = read_source(spark, "bank_transactions", source_dir)
    return checks.check_unique_combination(txns, TRANSACTION_KEY)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for table in ("customers", "bank_transactions", "compliance_alerts"):
        failing = checks.unlisted_values(read_source(spark, table, source_dir), table, _allowed(table))
        out = failing if out is None else out.unionByName(failing)
    return out


def check_transaction_customer_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_keys(
        read_source(spark, "bank_transactions", source_dir), "customer_id",
        read_source(spark, "customers", source_dir), "customer_id",
    )


def check_negative_amount_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    txns = read_source(spark, "bank_transactions", source_dir)
    lo, hi = NEGATIVE_RATE_RANGE
    return checks.check_rate(txns, F.col("amount") < 0, lo, hi, severity="warn").select(
        "total_rows", F.col("matching_rows").alias("negative_rows"), F.col("rate").alias("negative_rate"), "status"
    )


def check_orphan_alert_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    result = checks.check_orphan_rate(
        read_source(spark, "compliance_alerts", source_dir), "customer_id",
        read_source(spark, "customers", source_dir), "customer_id", MAX_ORPHAN_ALERT_RATE,
    )
    return result.select(
        F.col("total").alias("total_alerts"), F.col("orphans").alias("orphan_alerts"),
        "orphan_rate", "max_rate", "status",
    )


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume test of the customer risk mart (one row per customer record)."""
    lo, hi = RISK_MART_ROWS
    return checks.check_row_count(warehouse.customer_risk_profile(spark, source_dir), lo, hi)


def check_aum_range(spark: SparkSession, source_dir: str) -> DataFrame:
    lo, hi = AUM_RANGE
    customers = read_source(spark, "customers", source_dir)
    return checks.check_between(customers, "total_aum", lo, hi).select("customer_id", "total_aum")


def source_freshness(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    out = None
    for table, column in BUSINESS_DATE_COLUMNS.items():
        row = checks.source_freshness(read_source(spark, table, source_dir), table, column, as_of)
        out = row if out is None else out.unionByName(row)
    return out


def data_test_suite() -> list[checks.ModelTests]:
    """The declared suite: 67 tests over the staged views and the marts."""
    stg_c, stg_t, stg_a = staging.STAGED_CUSTOMERS_VIEW, staging.STAGED_TRANSACTIONS_VIEW, staging.STAGED_ALERTS_VIEW
    return [
        checks.ModelTests(
            stg_c,
            not_null=["surrogate_customer_key", "customer_id", "risk_rating", "account_status", "onboarding_date",
                      "total_assets_under_management", "client_segment"],
            unique=["surrogate_customer_key", "customer_id"],
            hex_digests=["surrogate_customer_key"],
            accepted_values=_allowed("customers"),
        ),
        checks.ModelTests(
            stg_t,
            not_null=["surrogate_transaction_key", "transaction_id", "transaction_date", "customer_id",
                      "account_type", "transaction_type", "transaction_amount", "is_negative_amount",
                      "currency", "branch_city", "business_line"],
            unique=["surrogate_transaction_key"],
            hex_digests=["surrogate_transaction_key"],
            accepted_values=_allowed("bank_transactions"),
            relationships=[("customer_id", stg_c, "customer_id")],
        ),
        checks.ModelTests(
            stg_a,
            not_null=["surrogate_alert_key", "alert_id", "alert_date", "customer_id", "alert_type",
                      "alert_status", "alert_severity", "is_orphan_customer"],
            unique=["surrogate_alert_key"],
            hex_digests=["surrogate_alert_key"],
            accepted_values={
                "alert_type": ACCEPTED_VALUES[("compliance_alerts", "alert_type")],
                "alert_status": ACCEPTED_VALUES[("compliance_alerts", "status")],
                "alert_severity": ACCEPTED_VALUES[("compliance_alerts", "severity")],
            },
        ),
        checks.ModelTests(
            marts.DAILY_MART,
            not_null=["transaction_date", "business_line", "branch_city", "transaction_count"],
            unique_combinations=[["transaction_date", "business_line", "branch_city"]],
        ),
        checks.ModelTests(
            marts.COMPLIANCE_MART,
            not_null=["surrogate_alert_key", "alert_date", "customer_id"],
            unique=["surrogate_alert_key"],
            hex_digests=["surrogate_alert_key"],
        ),
        checks.ModelTests(
            marts.RISK_MART,
            not_null=["surrogate_customer_risk_key", "customer_id", "risk_rating", "account_status",
                      "onboarding_date", "total_assets_under_management", "client_segment",
                      "total_transactions", "total_transaction_amount", "total_alerts", "derived_risk_category"],
            unique=["surrogate_customer_risk_key", "customer_id"],
            hex_digests=["surrogate_customer_risk_key"],
            accepted_values={
                "risk_rating": ACCEPTED_VALUES[("customers", "risk_rating")],
                "client_segment": ACCEPTED_VALUES[("customers", "client_segment")],
                "derived_risk_category": RISK_CATEGORIES,
            },
        ),
    ]


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staged views and marts, then run the whole suite over them.

    The marts' NULLs are counted while they are written.
    """
    suite, stored = data_test_suite(), (marts.DAILY_MART, marts.COMPLIANCE_MART, marts.RISK_MART)
    nulls = {tests.model: NullCounts(tests.not_null) for tests in suite if tests.model in stored}
    models = {name: df for name, (_, df) in warehouse.publish_and_build(spark, source_dir, nulls=nulls).items()}
    return checks.run_suite(models, suite, {model: counts.get() for model, counts in nulls.items()})


def quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the ledger into accepted and quarantined rows before marts are built from it.

    They are stored as the tables ``transactions_accepted`` and ``transactions_quarantined``, from one and the same
    tested copy of the ledger. Returns the quarantined rows with the tests they fail.
    """
    ledger = read_source(spark, "bank_transactions", source_dir).select(*BANK_TRANSACTION_COLUMNS)
    customers = read_source(spark, "customers", source_dir)
    tested, _ = materialise(quarantine.failed_tests(ledger, customers, TRANSACTION_KEY, _allowed("bank_transactions")))
    warehouse.store_build(quarantine.accepted_rows(tested, BANK_TRANSACTION_COLUMNS), source_dir, "transactions_accepted")
    quarantined = quarantine.quarantined_rows(tested, BANK_TRANSACTION_COLUMNS)
    return warehouse.store_build(quarantined, source_dir, "transactions_quarantined")


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

def _accepted_pairs_sql() -> str:
    rows = [
        f"('{col}', '{v}')" for (_, col), values in ACCEPTED_VALUES.items() for v in values
    ]
    return "accepted(c, v) AS (VALUES " + ", ".join(rows) + ")"


NOT_NULL_TRANSACTIONS_SQL = (
    "SELECT *, concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in TRANSACTION_NOT_NULL)
    + ") AS null_columns FROM bank_transactions WHERE "
    + " OR ".join(f"{c} IS NULL" for c in TRANSACTION_NOT_NULL)
)

UNIQUE_CUSTOMER_IDS_SQL = """SELECT customer_id, count(*) AS occurrences FROM customers
WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

DUPLICATE_TRANSACTION_KEYS_SQL = """SELECT transaction_id, transaction_date, customer_id, transaction_type, amount,
       count(*) AS occurrences
FROM bank_transactions GROUP BY ALL HAVING count(*) > 1"""

ACCEPTED_VALUES_SQL = f"""WITH {_accepted_pairs_sql()},
vals AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, trim({c}) AS v FROM {t}" for (t, c) in ACCEPTED_VALUES
) + """)
SELECT t AS table_name, c AS column_name, v AS value, count(*) AS occurrences
FROM vals WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.c = vals.c AND a.v = vals.v)
GROUP BY 1, 2, 3"""

TRANSACTION_CUSTOMER_RELATIONSHIP_SQL = """SELECT customer_id, count(*) AS orphan_rows FROM bank_transactions
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY 1"""

NEGATIVE_AMOUNT_RATE_SQL = """WITH c AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE amount < 0) AS negative_rows FROM bank_transactions)
SELECT total_rows, negative_rows,
       CASE WHEN total_rows > 0 THEN CAST(negative_rows AS DOUBLE) / total_rows END AS negative_rate,
       CASE WHEN total_rows > 0 AND CAST(negative_rows AS DOUBLE) / total_rows BETWEEN 0.15 AND 0.25
            THEN 'pass' ELSE 'warn' END AS status
FROM c"""

ORPHAN_ALERT_RATE_SQL = """WITH c AS (
  SELECT count(*) AS total_alerts,
         count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
           (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_alerts
  FROM compliance_alerts)
SELECT total_alerts, orphan_alerts,
       CASE WHEN total_alerts > 0 THEN CAST(orphan_alerts AS DOUBLE) / total_alerts END AS orphan_rate,
       CAST(0.05 AS DOUBLE) AS max_rate,
       CASE WHEN total_alerts > 0 AND CAST(orphan_alerts AS DOUBLE) / total_alerts > 0.05 THEN 'fail' ELSE 'pass' END
         AS status
FROM c"""

ROW_COUNT_SQL = """SELECT count(*) AS row_count, CAST(1000 AS BIGINT) AS min_rows, CAST(100000 AS BIGINT) AS max_rows,
       CASE WHEN count(*) BETWEEN 1000 AND 100000 THEN 'pass' ELSE 'fail' END AS status
FROM customers"""

AUM_RANGE_SQL = """SELECT customer_id, total_aum FROM customers
WHERE total_aum < 0 OR total_aum > 1000000000"""

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, '{c}' AS loaded_at_column, newest AS newest_value,
       CAST(date_diff('day', newest, DATE '2026-04-25') * 24 AS BIGINT) AS age_hours,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN date_diff('day', newest, DATE '2026-04-25') * 24 > 48 THEN 'error'
            WHEN date_diff('day', newest, DATE '2026-04-25') * 24 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max({c}) AS newest FROM {t})"""
    for t, c in BUSINESS_DATE_COLUMNS.items()
)

_ROW_TESTS_SQL = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in BANK_TRANSACTION_COLUMNS]
    + [
        f"CASE WHEN trim({c}) NOT IN ({', '.join(repr(v) for v in values)}) THEN 'accepted_values:{c}' END"
        for c, values in _allowed("bank_transactions").items()
    ]
)
QUARANTINE_TRANSACTIONS_SQL = f"""WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(BANK_TRANSACTION_COLUMNS)}) AS copy,
         count(*) OVER (PARTITION BY {", ".join(BANK_TRANSACTION_COLUMNS)}) AS copies,
         count(*) OVER (PARTITION BY {", ".join(TRANSACTION_KEY)}) AS same_key
  FROM bank_transactions),
tested AS (
  SELECT {", ".join(BANK_TRANSACTION_COLUMNS)}, list_sort(list_filter([{_ROW_TESTS_SQL},
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
         THEN 'relationships:customer_id' END,
    CASE WHEN same_key > copies OR copy > 1 THEN 'unique' END], lambda t: t IS NOT NULL)) AS failed_tests
  FROM numbered)
SELECT * FROM tested WHERE len(failed_tests) > 0"""
