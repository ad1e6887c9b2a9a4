"""Compute-cost analytics over metering and query-history logs.

Inputs are first cut to a trailing window of UTC dates ending on ``as_of``.
Every figure aggregates each log on its own before anything is joined, so a
warehouse's credits are never repeated once per query (join fan-out).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.columns import trailing_window, utc_date

CREDITS = "decimal(28,6)"


def in_window(df: DataFrame, as_of: dt.date, days: int = 30, ts: str = "start_time") -> DataFrame:
    return df.where(trailing_window(ts, as_of, days))


def cost_summary(services: DataFrame, metering: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Total credits, active and idle days, active warehouses and the top service.

    Small aggregates (per service, per day, per warehouse) are each reduced to
    one row and combined by a union and a final single-row aggregate.
    """
    svc = in_window(services, as_of, days)
    per_service = svc.groupBy("service_type").agg(F.sum("credits_used").alias("credits"))
    per_day = svc.groupBy(utc_date("start_time").alias("d")).agg(F.sum("credits_used").alias("credits"))
    per_wh = in_window(metering, as_of, days).groupBy("warehouse_name").agg(F.sum("credits_used").alias("credits"))

    totals = per_service.agg(F.sum("credits").alias("total_credits"))
    # Largest credits first, ties to the smallest name.
    top = (
        per_service.where(F.col("credits").isNotNull())
        .orderBy(F.desc("credits"), F.asc("service_type"))
        .limit(1)
        .select(F.col("service_type").alias("top_service"), F.col("credits").alias("top_service_credits"))
    )
    active_days = per_day.agg(F.count_if(F.col("credits") > 0).alias("active_days"))
    active_wh = per_wh.agg(F.count_if(F.col("credits") > 0).alias("active_warehouses"))
    combined = (
        totals.unionByName(active_days, allowMissingColumns=True)
        .unionByName(active_wh, allowMissingColumns=True)
        .unionByName(top, allowMissingColumns=True)
    )
    return combined.agg(
        F.max("total_credits").cast(CREDITS).alias("total_credits"),
        F.coalesce(F.max("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce(F.max("active_warehouses"), F.lit(0)).cast("bigint").alias("active_warehouses"),
        F.max("top_service").alias("top_service"),
        F.max("top_service_credits").cast(CREDITS).alias("top_service_credits"),
    ).select(
        "total_credits",
        "active_days",
        (F.lit(days) - F.col("active_days")).cast("bigint").alias("idle_days"),
        "active_warehouses",
        "top_service",
        "top_service_credits",
    )


def _total(df: DataFrame, column: str):
    """Sum of ``column`` over an aggregated table, read back as a scalar.

    Totals are a one-row aggregate (partial sums per partition, then one merge)
    rather than a window with no partition key, which would put every
    aggregated row in a single task.
    """
    return df.agg(F.sum(column).alias("t")).first()["t"]


def _share(part: str, total) -> "F.Column":
    if total is None or total == 0:
        return F.lit(None).cast("double")
    return (F.col(part) * 100.0 / F.lit(total)).cast("double")


def credits_by_service(services: DataFrame, families: dict[str, str] | None = None) -> DataFrame:
    """Credits and percentage of the total per service type (or per family of types).

    The total is a window over the already aggregated rows, one per service.
    """
    key = F.col("service_type")
    if families:
        mapping = F.create_map(*[F.lit(x) for kv in families.items() for x in kv])
        key = F.coalesce(mapping[F.col("service_type")], F.col("service_type"))
    per = services.groupBy(key.alias("service_type")).agg(
        F.coalesce(F.sum("credits_used"), F.lit(0)).cast(CREDITS).alias("credits")
    )
    return per.select("service_type", "credits", _share("credits", _total(per, "credits")).alias("pct_of_total"))


def credits_by_warehouse(metering: DataFrame) -> DataFrame:
    """Credits, share, days used and credits per used day per warehouse; restated hours all count."""
    per = metering.groupBy("warehouse_name").agg(
        F.sum("credits_used").cast(CREDITS).alias("credits"),
        F.count_distinct(utc_date("start_time")).alias("days_used"),
    )
    return per.select(
        "warehouse_name",
        "credits",
        _share("credits", _total(per, "credits")).alias("pct_of_total"),
        "days_used",
        (F.col("credits") / F.col("days_used")).cast("double").alias("credits_per_day"),
    )


def warehouse_efficiency(metering: DataFrame, queries: DataFrame) -> DataFrame:
    """Credits, statements, credits per statement and mean seconds per warehouse.

    Both logs are aggregated to one row per warehouse first; the full outer
    join then matches one row to one row, so credits are never multiplied.
    """
    credits = metering.groupBy("warehouse_name").agg(F.sum("credits_used").alias("credits"))
    stmts = (
        queries.where(F.col("warehouse_name").isNotNull())
        .groupBy("warehouse_name")
        .agg(F.count(F.lit(1)).alias("queries"), F.avg(F.col("execution_ms") / 1000.0).alias("mean_seconds"))
    )
    joined = credits.join(stmts, "warehouse_name", "full_outer")
    q = F.coalesce(F.col("queries"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("credits"), F.lit(0)).cast(CREDITS)
    return joined.select(
        "warehouse_name",
        c.alias("credits"),
        q.alias("queries"),
        F.when(q > 0, c / q).cast("double").alias("credits_per_query"),
        F.col("mean_seconds").cast("double"),
    )


def daily_credit_trend(metering: DataFrame, peaks: int = 2) -> DataFrame:
    """Credits and active warehouses per UTC date; the top ``peaks`` dates (ties included) flagged.

    Warehouse-day sums are computed first, then reduced per date; ranking runs
    over one row per date of the window, a bounded set.
    """
    per_wh_day = metering.groupBy(utc_date("start_time").alias("usage_date"), "warehouse_name").agg(
        F.sum("credits_used").alias("c")
    )
    per_day = per_wh_day.groupBy("usage_date").agg(
        F.sum("c").cast(CREDITS).alias("credits"),
        F.count_if(F.col("c") > 0).alias("active_warehouses"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("credits")))
    return per_day.withColumn("is_peak", rank <= peaks)


def _top_k(df: DataFrame, k: int, order: list, columns: list) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank; a distributed top-k, then a rank over k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *columns)


def user_activity(queries: DataFrame, k: int = 10) -> DataFrame:
    per = queries.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("cloud_credits").cast(CREDITS).alias("cloud_credits"),
        F.avg(F.col("execution_ms") / 1000.0).cast("double").alias("mean_seconds"),
    )
    per = per.withColumn("pct_of_queries", _share("queries", _total(per, "queries")))
    return _top_k(
        per, k, [F.desc("queries"), F.asc("user_name")],
        ["user_name", "queries", "pct_of_queries", "cloud_credits", "mean_seconds"],
    )


def query_type_profile(queries: DataFrame, k: int = 10) -> DataFrame:
    per = queries.groupBy("query_type").agg(
        F.count(F.lit(1)).alias("statements"),
        F.avg(F.col("execution_ms") / 1000.0).cast("double").alias("mean_seconds"),
        F.avg(F.col("bytes_scanned") / 1048576.0).cast("double").alias("mean_mb_scanned"),
        F.sum("cloud_credits").cast(CREDITS).alias("cloud_credits"),
    )
    return _top_k(
        per, k, [F.desc("statements"), F.asc("query_type")],
        ["query_type", "statements", "mean_seconds", "mean_mb_scanned", "cloud_credits"],
    )


def cost_projection(services: DataFrame, days: int = 30, savings: tuple[float, float] = (0.2, 0.3)) -> DataFrame:
    """Thirty-day run rate from ``days`` of credits, and its range after the two savings shares."""
    low, high = savings
    window_credits = services.agg(F.sum("credits_used").cast(CREDITS).alias("window_credits"))
    projection = (F.col("window_credits").cast("double") * 30.0 / days)
    return window_credits.select(
        "window_credits",
        projection.alias("monthly_projection"),
        (projection * (1.0 - low)).alias("projected_with_low_savings"),
        (projection * (1.0 - high)).alias("projected_with_high_savings"),
    )


def budget_alerts(services: DataFrame, budget_month: dt.date, thresholds: tuple[int, ...] = (80, 100)) -> DataFrame:
    """First date in each month whose running credits reach each share of the budget.

    The budget is the total credits of ``budget_month``. Credits are summed per
    UTC date, then accumulated within each month (at most 31 rows per window
    partition); each day row is paired with every threshold by exploding a
    literal array, and the earliest qualifying day is a min over a struct.
    """
    per_day = services.groupBy(utc_date("start_time").alias("d")).agg(F.sum("credits_used").alias("c"))
    month_start = budget_month.replace(day=1)
    budget = (
        per_day.where(F.trunc("d", "month") == F.lit(str(month_start)).cast("date"))
        .agg(F.sum("c").alias("budget"))
        .first()["budget"]
    )
    running = per_day.withColumn("month", F.trunc("d", "month")).withColumn(
        "cum", F.sum("c").over(Window.partitionBy("month").orderBy("d").rowsBetween(Window.unboundedPreceding, 0))
    )
    levels = F.explode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("threshold_pct")
    expanded = running.select("month", "d", "cum", levels)
    if budget is None:
        reached = F.lit(False)
    else:
        target = F.col("threshold_pct").cast("decimal(5,0)") * F.lit(Decimal(str(budget))) / F.lit(Decimal(100))
        reached = F.coalesce(F.col("cum") >= target, F.lit(False))
    first = expanded.groupBy("month", "threshold_pct").agg(
        F.min(F.when(reached, F.struct("d", "cum"))).alias("_first")
    )
    return first.select(
        "month",
        F.col("threshold_pct").cast("int"),
        F.col("_first.d").alias("alert_date"),
        F.col("_first.cum").cast(CREDITS).alias("cumulative_credits"),
    )


def warehouse_chargeback(metering: DataFrame, queries: DataFrame) -> DataFrame:
    """Charge each warehouse's credits to the users whose statements started on it in the same UTC hour.

    An hour's credits are split by execution time, or equally where no statement took any. Credits of hours
    without statements are on the row without a user. Both logs are aggregated to hours before they meet.
    """
    hour = F.floor(F.unix_seconds("start_time") / 3600).alias("hour")
    billed = metering.groupBy("warehouse_name", hour).agg(F.sum("credits_used").alias("credits"))
    used = (
        queries.where(F.col("warehouse_name").isNotNull())
        .groupBy("warehouse_name", hour, "user_name")
        .agg(F.count(F.lit(1)).alias("statements"), F.sum("execution_ms").alias("ms"))
    )
    in_hour = Window.partitionBy("warehouse_name", "hour")
    weighted = used.withColumns({"all_ms": F.sum("ms").over(in_hour), "all_statements": F.sum("statements").over(in_hour)})
    part = F.when(F.col("all_ms") > 0, F.col("ms") / F.col("all_ms")).otherwise(F.col("statements") / F.col("all_statements"))
    charged = (
        weighted.withColumn("part", part).join(billed, ["warehouse_name", "hour"], "left")
        .groupBy("user_name")
        .agg(
            F.sum("statements").alias("statements"),
            F.sum(F.col("part") * F.coalesce(F.col("credits"), F.lit(0)).cast("double")).alias("credits"),
        )
    )
    idle = billed.join(used, ["warehouse_name", "hour"], "left_anti").agg(
        F.lit(None).cast("string").alias("user_name"), F.lit(0).cast("bigint").alias("statements"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("double").alias("credits"),
    )
    total = float(_total(billed, "credits") or 0)
    share = F.lit(None).cast("double") if not total else F.col("credits") * 100.0 / F.lit(total)
    return charged.unionByName(idle).withColumn("pct_of_total", share)
