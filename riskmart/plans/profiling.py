"""Profiling jobs over the raw customer, transaction and alert tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.columns import date_lit
from riskmart.operators import drift, key_discovery
from riskmart.operators import profiling as ops
from riskmart.plans.sqlparts import exact_mean
from riskmart.sources.schemas import BUSINESS_DATE_COLUMNS, CATEGORICAL_COLUMNS, RAW_SCHEMAS
from riskmart.sources.tables import read_source

AS_OF = dt.date(2026, 4, 25)

# Natural ids profiled for repeats, per table.
NATURAL_KEYS = [
    ("bank_transactions", "transaction_id"),
    ("compliance_alerts", "alert_id"),
    ("customers", "customer_id"),
]

DRIFT_CATEGORIES = ["account_type", "transaction_type", "currency", "branch_city", "business_line"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([
        ops.table_overview(read_source(spark, t, source_dir), t, c) for t, c in BUSINESS_DATE_COLUMNS.items()
    ])


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.column_profile(read_source(spark, "bank_transactions", source_dir))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    profile = ops.column_profile(read_source(spark, "bank_transactions", source_dir), approximate=True)
    return profile.select(
        "column_name", "null_count", "null_pct", F.col("distinct_count").alias("distinct_count_approx"),
        "min_value", "max_value", "mean_value",
    )


def numeric_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    stats = [
        ops.numeric_stats(read_source(spark, "bank_transactions", source_dir), "bank_transactions", "amount"),
        ops.numeric_stats(read_source(spark, "customers", source_dir), "customers", "total_aum"),
    ]
    rows = [
        (s.table, s.column, s.count, s.min_value, s.max_value, s.mean_value, s.median_value, s.stddev_value)
        for s in stats
    ]
    return spark.createDataFrame(rows, ops.NUMERIC_STATS_SCHEMA)


def duplicate_key_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([
        ops.duplicate_key_summary(read_source(spark, t, source_dir), t, k) for t, k in NATURAL_KEYS
    ])


def duplicate_key_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.duplicate_key_diagnosis(read_source(spark, "bank_transactions", source_dir), "transaction_id")


def negative_amount_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.negative_amount_profile(read_source(spark, "bank_transactions", source_dir))


def value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([
        ops.value_distribution(read_source(spark, t, source_dir), t, cols) for t, cols in CATEGORICAL_COLUMNS.items()
    ])


def sigma_outliers(spark: SparkSession, source_dir: str, k: float = 3.0) -> DataFrame:
    txns = read_source(spark, "bank_transactions", source_dir)
    return ops.sigma_outliers(txns, "amount", k).select(
        "transaction_id", "transaction_date", "customer_id", "amount", "z_score"
    )


def future_dates(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _union([
        ops.future_dates(read_source(spark, t, source_dir), t, c, as_of) for t, c in BUSINESS_DATE_COLUMNS.items()
    ])


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = read_source(spark, "customers", source_dir)
    txns = read_source(spark, "bank_transactions", source_dir)
    alerts = read_source(spark, "compliance_alerts", source_dir)
    return ops.referential_integrity([
        ops.Relationship("bank_transactions", txns, "customer_id", "customers", customers, "customer_id"),
        ops.Relationship("compliance_alerts", alerts, "customer_id", "customers", customers, "customer_id"),
        ops.Relationship("compliance_alerts", alerts, "transaction_id", "bank_transactions", txns, "transaction_id"),
    ])


def parent_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = read_source(spark, "customers", source_dir)
    return _union([
        ops.parent_coverage(customers, read_source(spark, child, source_dir), child, "customer_id")
        for child in ("bank_transactions", "compliance_alerts")
    ])


def inactive_with_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.inactive_with_activity(
        read_source(spark, "customers", source_dir), read_source(spark, "bank_transactions", source_dir)
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.approx_quantiles(read_source(spark, "bank_transactions", source_dir), "transaction_type", "amount")


def ledger_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each ledger column has moved since the month before, to catch a changed feed; future dates are left out."""
    ledger = read_source(spark, "bank_transactions", source_dir).where(F.col("transaction_date") <= date_lit(AS_OF))
    return drift.monthly_drift(ledger, "transaction_date", DRIFT_CATEGORIES, ["amount"])


def discover_composite_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """All minimal column combinations that identify a row of each raw business table, whose natural ids repeat."""
    return _union([
        key_discovery.minimal_keys(read_source(spark, table, source_dir)).select(F.lit(table).alias("table_name"), "*")
        for table, _ in NATURAL_KEYS
    ])


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

_RAW_COLUMNS = {
    "customers": ["customer_id", "risk_rating", "account_status", "onboarding_date", "total_aum", "client_segment"],
    "bank_transactions": ["transaction_id", "transaction_date", "account_type", "transaction_type", "amount",
                          "currency", "branch_city", "business_line", "customer_id"],
    "compliance_alerts": ["alert_id", "alert_date", "customer_id", "alert_type", "status", "severity"],
}
_LEDGER_TYPES = {
    "transaction_id": "bigint", "transaction_date": "date", "account_type": "string", "transaction_type": "string",
    "amount": "decimal(13,2)", "currency": "string", "branch_city": "string", "business_line": "string",
    "customer_id": "bigint",
}
_NUMERIC = {"transaction_id", "amount", "customer_id"}

TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS date_column, count(*) AS row_count,
       CAST({len(_RAW_COLUMNS[t])} AS INTEGER) AS column_count, min({c}) AS min_date, max({c}) AS max_date,
       count(DISTINCT {c}) AS distinct_dates FROM {t}"""
    for t, c in BUSINESS_DATE_COLUMNS.items()
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{_LEDGER_TYPES[c]}' AS data_type,
       true AS nullable, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS null_pct,
       count(DISTINCT {c}) AS distinct_count, CAST(min({c}) AS VARCHAR) AS min_value,
       CAST(max({c}) AS VARCHAR) AS max_value,
       {f"CAST(avg({c}) AS DOUBLE)" if c in _NUMERIC else "CAST(NULL AS DOUBLE)"} AS mean_value
FROM bank_transactions"""
    for i, c in enumerate(_RAW_COLUMNS["bank_transactions"])
)

NUMERIC_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_count,
       CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value,
       avg(CAST({c} AS DOUBLE)) AS mean_value, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median_value,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev_value FROM {t}"""
    for t, c in (("bank_transactions", "amount"), ("customers", "total_aum"))
)

DUPLICATE_KEY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       count(*) AS distinct_keys, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows,
       count(*) FILTER (WHERE n > 1) AS duplicate_groups, CAST(coalesce(max(n), 0) AS BIGINT) AS largest_group
FROM (SELECT {k}, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY 1)"""
    for t, k in NATURAL_KEYS
)

DUPLICATE_KEY_DIAGNOSIS_SQL = """WITH per_id AS (
  SELECT transaction_id, count(*) AS row_count FROM bank_transactions
  WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
distinct_rows AS (
  SELECT transaction_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL) GROUP BY 1)
SELECT p.transaction_id, p.row_count, d.distinct_rows,
       CASE WHEN d.distinct_rows = 1 THEN 'exact_copy' WHEN d.distinct_rows = p.row_count THEN 'id_collision'
            ELSE 'mixed' END AS diagnosis
FROM per_id p JOIN distinct_rows d USING (transaction_id)"""

_NEGATIVE_GROUP = f"""count(*) AS total_rows, count(*) FILTER (WHERE amount < 0) AS negative_rows,
       100.0 * count(*) FILTER (WHERE amount < 0) / count(*) AS negative_pct,
       {exact_mean("sum(amount) FILTER (WHERE amount < 0)", "count(*) FILTER (WHERE amount < 0)", 6, 22)}
         AS mean_negative,
       CAST(min(amount) FILTER (WHERE amount < 0) AS DECIMAL(13,2)) AS min_negative,
       CAST(max(amount) FILTER (WHERE amount < 0) AS DECIMAL(13,2)) AS max_negative"""

NEGATIVE_AMOUNT_PROFILE_SQL = f"""SELECT trim(transaction_type) AS transaction_type, false AS is_total, {_NEGATIVE_GROUP}
FROM bank_transactions GROUP BY trim(transaction_type)
UNION ALL
SELECT NULL, true, {_NEGATIVE_GROUP} FROM bank_transactions"""

VALUE_DISTRIBUTION_SQL = """WITH counts AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} GROUP BY {c}"
    for t, cols in CATEGORICAL_COLUMNS.items() for c in cols
) + """)
SELECT table_name, column_name, value, row_count,
       100.0 * row_count / sum(row_count) OVER (PARTITION BY table_name, column_name) AS pct,
       CAST(max(row_count) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY table_name, column_name) AS DOUBLE)
         / min(row_count) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY table_name, column_name)
         AS max_min_ratio
FROM counts"""

SIGMA_OUTLIERS_SQL = """WITH s AS (
  SELECT avg(CAST(amount AS DOUBLE)) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM bank_transactions)
SELECT transaction_id, transaction_date, customer_id, amount, (CAST(amount AS DOUBLE) - s.mean) / s.sd AS z_score
FROM bank_transactions, s
WHERE s.sd IS NOT NULL AND abs(CAST(amount AS DOUBLE) - s.mean) > 3 * s.sd"""

FUTURE_DATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} > DATE '2026-04-25') AS future_rows,
       max({c}) FILTER (WHERE {c} > DATE '2026-04-25') AS latest_date FROM {t}"""
    for t, c in BUSINESS_DATE_COLUMNS.items()
)

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.customer_id' AS child, 'customers.customer_id' AS parent,
       count(*) FILTER (WHERE o) AS orphan_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows,
       count(DISTINCT CASE WHEN o THEN customer_id END) AS orphan_keys,
       CASE WHEN count(*) FILTER (WHERE o) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT customer_id, customer_id IS NOT NULL AND customer_id NOT IN
        (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS o FROM {child})"""
    for child in ("bank_transactions", "compliance_alerts")
) + """
UNION ALL
SELECT 'compliance_alerts.transaction_id', 'bank_transactions.transaction_id', NULL, NULL, NULL, 'N/A'"""

PARENT_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child, count(*) AS total_parents,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM {child} WHERE customer_id IS NOT NULL))
         AS covered_parents,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_id IN
         (SELECT customer_id FROM {child} WHERE customer_id IS NOT NULL)) / count(*) END AS coverage_pct
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)"""
    for child in ("bank_transactions", "compliance_alerts")
)

INACTIVE_WITH_ACTIVITY_SQL = """WITH pairs AS (
  SELECT DISTINCT trim(account_status) AS account_status, customer_id FROM customers
  WHERE customer_id IS NOT NULL AND trim(account_status) IS DISTINCT FROM 'Active'),
tx AS (SELECT customer_id, count(*) AS n FROM bank_transactions WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT account_status, count(*) AS customers_with_activity, CAST(sum(n) AS BIGINT) AS transaction_rows
FROM pairs JOIN tx USING (customer_id) GROUP BY 1"""


def customer_concentration(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return ops.customer_concentration(read_source(spark, "bank_transactions", source_dir), k)


CUSTOMER_CONCENTRATION_SQL = """WITH per AS (
  SELECT customer_id, count(*) AS transactions, sum(amount) FILTER (WHERE amount > 0) AS positive_volume
  FROM bank_transactions WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, customer_id) AS INTEGER) AS rank, customer_id,
       transactions, 100.0 * transactions / sum(transactions) OVER () AS pct_of_transactions,
       CAST(coalesce(positive_volume, 0) AS DECIMAL(23,2)) AS positive_volume,
       100.0 * CAST(positive_volume AS DOUBLE) / CAST(sum(positive_volume) OVER () AS DOUBLE) AS pct_of_positive_volume
FROM per ORDER BY transactions DESC, customer_id LIMIT 10"""


# Every row stands beside its own month and the next one, with its share of the month's rows; the earlier share is negative.
LEDGER_DRIFT_SQL = """WITH dated AS (
  SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM bank_transactions WHERE transaction_date <= DATE '2026-04-25'),
months AS (SELECT month, count(*) AS n, count(amount) AS filled FROM dated GROUP BY 1),
shares AS (
  SELECT d.* EXCLUDE (month), m.month, CASE WHEN d.month = m.month THEN 1.0 / m.n ELSE -1.0 / p.n END AS share,
         CASE WHEN d.month = m.month THEN 1.0 / m.filled ELSE -1.0 / p.filled END AS filled_share
  FROM months m JOIN months p ON p.month = m.month - INTERVAL 1 MONTH JOIN dated d ON d.month IN (m.month, p.month)),
drifts AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, month, sum(abs(gap)) / 2 AS drift FROM (SELECT month, sum(share) AS gap FROM shares GROUP BY month, {c}) GROUP BY 2"
    for c in DRIFT_CATEGORIES
) + """
  UNION ALL SELECT 'amount', month, max(abs(gap)) FROM (
    SELECT month, sum(filled_share) OVER (PARTITION BY month ORDER BY amount) AS gap FROM shares
    WHERE amount IS NOT NULL AND month IN (
      SELECT m.month FROM months m JOIN months p ON p.month = m.month - INTERVAL 1 MONTH WHERE m.filled > 0 AND p.filled > 0))
  GROUP BY 2)
SELECT column_name, month, n AS row_count, drift
FROM months CROSS JOIN unnest(['account_type', 'transaction_type', 'currency', 'branch_city', 'business_line', 'amount']) AS c(column_name)
LEFT JOIN drifts USING (column_name, month)"""


def _minimal_keys_sql(table: str, columns: list[str]) -> str:
    """Groups the distinct rows by every set of columns; a set, written as a bit mask, is a key if no two rows fall together."""
    null_bits = " + ".join(f"CASE WHEN {c} IS NULL THEN {1 << i} ELSE 0 END" for i, c in enumerate(reversed(columns)))
    names = ", ".join(f"CASE WHEN mask & {1 << i} > 0 THEN '{c}' END" for i, c in enumerate(reversed(columns)))
    listed, every = ", ".join(columns), (1 << len(columns)) - 1
    return f"""SELECT '{table}' AS table_name, array_to_string(list_sort(list_filter([{names}], lambda c: c IS NOT NULL)), ',') AS key_columns,
  (SELECT count(*) FROM (SELECT {null_bits} AS nulls FROM (SELECT DISTINCT {listed} FROM {table})) WHERE nulls & mask > 0) AS rows_with_null
FROM (
  WITH rows AS (SELECT DISTINCT {listed} FROM {table}),
  sets AS (SELECT {every} - g AS mask, count(*) AS n FROM (SELECT grouping({listed}) AS g FROM rows GROUP BY CUBE ({listed})) GROUP BY 1),
  keys AS (
    SELECT m.mask FROM range(1, {every + 1}) AS m(mask) LEFT JOIN sets USING (mask)
    WHERE coalesce(n, 0) = (SELECT count(*) FROM rows))
  SELECT mask FROM keys k WHERE NOT EXISTS (SELECT 1 FROM keys s WHERE s.mask & k.mask = s.mask AND s.mask <> k.mask))"""


DISCOVER_COMPOSITE_KEYS_SQL = "\nUNION ALL\n".join(_minimal_keys_sql(t, RAW_SCHEMAS[t].names) for t, _ in NATURAL_KEYS)
