"""Comparing a Spark job's result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = [
    "customers", "bank_transactions", "compliance_alerts", "alert_updates", "query_history",
    "warehouse_metering", "service_metering", "access_roles", "role_grants", "user_role_grants",
    "account_objects", "documents",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        elif isinstance(v, Decimal):
            key.append((1, f"{float(v):.12e}"))
        else:
            key.append((1, str(v)))
    return key


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """Spark result equals the SQL result as a multiset of rows, columns matched by name."""
    columns = spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}; has {names}"
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(row[i]) for i in idx) for row in rel_.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    got_sorted = sorted(got, key=_sort_key)
    want_sorted = sorted(want, key=_sort_key)
    for g, w in zip(got_sorted, want_sorted):
        if not all(_equal(a, b, rel) for a, b in zip(g, w)):
            diffs = [(c, a, b) for c, a, b in zip(columns, g, w) if not _equal(a, b, rel)]
            raise AssertionError(f"row differs: {diffs}\n spark: {g}\n  sql: {w}")
    return len(got)
