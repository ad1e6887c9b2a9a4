"""How far the values of a column have moved from one calendar month to the next.

Rows are counted by month and value before anything else happens, so every later step works on these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.sources.tables import materialise

DRIFT_COLUMNS = ["column_name", "month", "row_count", "drift"]


def beside_last_month(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Turn ``rows`` per month and ``keys`` into ``now``, the rows of that month, and ``before``, those of the month before."""
    none = F.lit(0).cast("bigint")
    this = counts.select("month", *keys, F.col("rows").alias("now"), none.alias("before"))
    later = counts.select(F.add_months("month", 1).alias("month"), *keys, none.alias("now"), F.col("rows").alias("before"))
    return this.union(later).groupBy("month", *keys).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def _gap(now: Column | str, before: Column | str) -> Column:
    """Difference of two shares; NULL if either month has no rows."""
    return F.abs(F.try_divide(now, "all_now") - F.try_divide(before, "all_before"))


def _totals(counts: DataFrame) -> DataFrame:
    """Rows of each month and the one before it: one row a month, so small enough to broadcast."""
    months = beside_last_month(counts.groupBy("month").agg(F.sum("rows").alias("rows")), [])
    return F.broadcast(months.select("month", F.col("now").alias("all_now"), F.col("before").alias("all_before")))


def category_drift(dated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Half the summed differences between the values' shares of two months' rows, NULL being a value."""
    counts, _ = materialise(dated.groupBy("month", *columns).agg(F.count(F.lit(1)).alias("rows")))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    values = counts.select("month", "rows", pairs.alias("at")).groupBy("month", "at.column_name", "at.value").agg(F.sum("rows").alias("rows"))
    compared = beside_last_month(values, ["column_name", "value"]).join(_totals(counts), "month")
    return compared.where("all_now > 0").groupBy("month", "column_name").agg(
        F.max("all_now").alias("row_count"), (F.sum(_gap("now", "before")) / 2).alias("drift")
    ).select(*DRIFT_COLUMNS)


def number_drift(dated: DataFrame, column: str) -> DataFrame:
    """Greatest difference, over all numbers x, between two months' shares of numbers up to x; NULLs don't count.

    The numbers are cut into ranges and summed up within each; what lies below a range is added from the ranges'
    totals. So no task holds a month.
    """
    counts = dated.groupBy("month", column).agg(F.count(F.lit(1)).alias("rows"))
    filled = beside_last_month(counts.where(F.col(column).isNotNull()), [column])
    ranges, _ = materialise(filled.repartitionByRange(column, "month").withColumn("range", F.spark_partition_id()))
    below = Window.partitionBy("month").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("month")
    sizes = ranges.groupBy("month", "range").agg(F.sum("now").alias("n"), F.sum("before").alias("b"))
    offsets = sizes.select(
        "month", "range", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("now_below"),
        F.coalesce(F.sum("b").over(below), F.lit(0)).alias("before_below"),
        F.sum("n").over(whole).alias("all_now"), F.sum("b").over(whole).alias("all_before"),
    )
    up_to = Window.partitionBy("month", "range").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumns({"now": F.sum("now").over(up_to), "before": F.sum("before").over(up_to)})
    drift = summed.join(offsets, ["month", "range"]).groupBy("month").agg(
        F.max(_gap(F.col("now") + F.col("now_below"), F.col("before") + F.col("before_below"))).alias("drift"))
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
    return months.join(drift, "month", "left").select(F.lit(column).alias("column_name"), "month", "row_count", "drift")


def monthly_drift(df: DataFrame, date: str, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """One row per column and month with rows: its rows and its drift since the month before.

    Drift goes from 0, the same distribution, to 1, nothing in common. It is NULL if either month has no rows, or no
    numbers. Rows without a date are left out.
    """
    dated = df.where(F.col(date).isNotNull()).select(F.trunc(date, "month").alias("month"), *categories, *numbers)
    result = category_drift(dated, categories)
    for column in numbers:
        result = result.union(number_drift(dated.select("month", column), column))
    return result
