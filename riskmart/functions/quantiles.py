"""Exact order statistics without gathering a column into one task.

``exact_rank_values`` finds the k-th smallest values of a numeric column by
repeated histogram narrowing: each pass counts the rows of the current value
range in a fixed number of equal-width buckets (a distributed aggregate whose
result has at most ``buckets`` rows), keeps the bucket holding the wanted rank
and repeats inside it until the bucket holds a single distinct value. Each pass
shrinks the range about ``buckets``-fold, so a two-place decimal column needs a
handful of scans, and no task or driver ever holds more than ``buckets`` rows.
With bounds from a quantile sketch, ``bracketed_median`` needs a single scan: it
counts the few values between them and narrows these counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.sources.tables import materialise

MAX_PASSES = 64


def _kth(values: DataFrame, rank: int, lo, hi, below: int, buckets: int):
    """Value at 1-based ``rank`` among ``values`` (``v``, each ``n`` times) within [lo, hi]."""
    for _ in range(MAX_PASSES):
        if lo == hi:
            return lo
        v = F.col("v")
        width = (float(hi) - float(lo)) / buckets
        bucket = F.least(F.floor((v.cast("double") - F.lit(float(lo))) / F.lit(width)), F.lit(buckets - 1))
        hist = (
            values.where((v >= F.lit(lo)) & (v <= F.lit(hi)))
            .groupBy(bucket.alias("b"))
            .agg(F.sum("n").alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
            .collect()
        )
        for row in sorted(hist, key=lambda bucket: bucket["b"]):
            if below + row["n"] >= rank:
                lo, hi = row["lo"], row["hi"]
                break
            below += row["n"]
        else:
            raise ValueError(f"rank {rank} is beyond the column's values")
    raise RuntimeError("rank search did not converge")


def exact_rank_values(df: DataFrame, column: str, ranks: list[int], buckets: int = 1024) -> dict[int, object]:
    """Exact values at the given 1-based ranks of the non-NULL values of ``column``."""
    values = df.select(F.col(column).alias("v"), F.lit(1).alias("n")).where(F.col("v").isNotNull())
    bounds = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if bounds["n"] == 0:
        return {}
    return {r: _kth(values, r, bounds["lo"], bounds["hi"], 0, buckets) for r in sorted(set(ranks))}


def exact_median(df: DataFrame, column: str, count: int, buckets: int = 1024) -> float | None:
    """Middle value of ``count`` non-NULL values, or the mean of the two middle ones.

    For an even count the upper middle value is either the lower one repeated
    or the next larger value, which one more aggregate settles.
    """
    if count == 0:
        return None
    lower, upper = (count + 1) // 2, count // 2 + 1
    low = exact_rank_values(df, column, [lower], buckets)[lower]
    if upper == lower:
        return float(low)
    v = F.col(column)
    row = df.agg(
        F.count_if(v <= F.lit(low)).alias("at_or_below"),
        F.min(F.when(v > F.lit(low), v)).alias("next_value"),
    ).first()
    high = low if row["at_or_below"] >= upper else row["next_value"]
    return (float(low) + float(high)) / 2.0


def bracketed_median(df: DataFrame, column: str, count: int, low: float, high: float) -> float | None:
    """The median of ``count`` non-NULL values, which probably lies between ``low`` and ``high``; exact in any case."""
    if count == 0:
        return None
    value = F.col(column).cast("double")
    counted = df.where(value <= high).groupBy(F.when(value >= low, F.col(column)).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counted, _ = materialise(counted)
    inside = F.col("v").isNotNull()
    bounds = counted.agg(
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).alias("below"), F.sum(F.when(inside, F.col("n"))).alias("n"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    ).first()
    ranks = (count + 1) // 2, count // 2 + 1
    if not (bounds["below"] < ranks[0] and ranks[1] <= bounds["below"] + (bounds["n"] or 0)):
        return exact_median(df, column, count)
    found = {rank: _kth(counted.where(inside), rank, bounds["lo"], bounds["hi"], bounds["below"], 1024) for rank in set(ranks)}
    return (float(found[ranks[0]]) + float(found[ranks[1]])) / 2.0
