"""Column helpers shared by the operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / SECONDS_PER_DAY).cast("int"))


def date_lit(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def trailing_window(ts: Column | str, as_of: dt.date, days: int) -> Column:
    """True when the UTC date of ``ts`` is one of the ``days`` dates ending on ``as_of``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    end = dt.datetime.combine(as_of, dt.time(), dt.UTC) + dt.timedelta(days=1)
    # Constant bounds on the column itself, so that the scan can skip older files and row groups.
    return (col >= F.lit(end - dt.timedelta(days=days))) & (col < F.lit(end))


def trimmed(name: str) -> Column:
    """Leading and trailing spaces removed; case and inner characters kept."""
    return F.trim(F.col(name))


def exact_mean(total: str, count: str, scale: int, precision: int) -> Column:
    """``total / count`` rounded half up to ``scale`` places, exactly.

    ``total`` and ``count`` name already aggregated columns: a decimal sum with at
    most ``scale`` places and the count of values behind it. The quotient is
    computed in integers, ``(2|s| + n) div 2n`` on the sum scaled to ``scale``
    places, so no intermediate rounding can move a value across a half.
    NULL when the count is 0.
    """
    unit = "0." + "0" * (scale - 1) + "1"
    scaled = f"CAST({total} * {10 ** scale} AS DECIMAL(38,0))"
    quotient = f"((2 * abs({scaled}) + {count}) div (2 * {count}))"
    signed = f"(CASE WHEN {total} < 0 THEN -{quotient} ELSE {quotient} END)"
    value = f"CAST(CAST({signed} AS DECIMAL(38,0)) * CAST('{unit}' AS DECIMAL({scale + 1},{scale})) AS DECIMAL({precision},{scale}))"
    return F.expr(f"CASE WHEN {count} = 0 OR {total} IS NULL THEN NULL ELSE {value} END")


def cents(amount: Column | str) -> Column:
    """A two-place money amount as whole cents (bigint), exactly.

    Money columns hold at most 13 digits, so the value is narrowed to
    decimal(14,2) and scaled by 100 within decimal(18,2), which Spark keeps in
    a primitive long; sums of cents then run on longs instead of arbitrary-
    precision decimals, about twice as fast, and stay exact.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return (col.cast("decimal(14,2)") * F.lit(Decimal("100"))).cast("bigint")


def from_cents(total: Column | str, precision: int) -> Column:
    """Whole cents back to a two-place decimal of the given precision."""
    col = F.col(total) if isinstance(total, str) else total
    return (col.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")
