"""Incremental loads: new rows since a target's newest date, partition-wise mart refresh,
and merging a feed of alert changes by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.columns import date_lit
from riskmart.operators import marts
from riskmart.sources.tables import read_table, shuffle_partitions

ALERT_COLUMNS = ["alert_id", "alert_date", "customer_id", "alert_type", "status", "severity"]
MERGED_ALERT_COLUMNS = ALERT_COLUMNS + ["last_updated_at"]


class SchemaChangedError(RuntimeError):
    """The stored table's schema differs from the one the refresh would write."""


def newest_date(df: DataFrame, column: str) -> dt.date | None:
    return df.agg(F.max(column).alias("d")).first()["d"]


def incremental_rows(source: DataFrame, target: DataFrame, date_column: str) -> DataFrame:
    """Source rows dated strictly after the target's newest date; every row when the target has none.

    The cutoff is read first and applied as a literal, so it is pushed down to
    the Parquet scan and prunes row groups. Rows with a NULL date are never
    selected once there is a cutoff.
    """
    cutoff = newest_date(target, date_column)
    if cutoff is None:
        return source
    return source.where(F.col(date_column) > date_lit(cutoff))


def _schema_signature(df: DataFrame) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in df.schema.fields)


def _stored_daily(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart with the schema of its files, or an empty one where it holds no files."""
    try:
        return read_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], marts.DAILY_SCHEMA)


def dates_to_refresh(
    stored: DataFrame, staged_txns: DataFrame, lookback_days: int, latest: dt.date | None = None,
    arrived: DataFrame | None = None,
) -> Column:
    """Which transaction dates a refresh replaces: recent ones, the NULL date, and any others with news.

    Recent is everything from the newest stored date, ignoring those after ``latest``, minus ``lookback_days``.
    Others are the dates of the rows that ``arrived`` since the last refresh. Where that isn't known, they are the
    dates that aren't stored, left over from a stopped run. All lists of dates are bounded by the calendar.
    """
    date = F.col("transaction_date")
    newest = newest_date(stored.where(date <= date_lit(latest)) if latest else stored, "transaction_date")
    if newest is None:
        return F.lit(True)
    recent = date.isNull() | (date >= date_lit(newest - dt.timedelta(days=lookback_days)))
    if arrived is None:
        others = staged_txns.where(~recent).select(date).distinct().exceptAll(stored.select(date).distinct())
    else:
        others = arrived.where(~recent).select(date).distinct()
    dates = [row.transaction_date for row in others.collect()]
    return recent | date.isin(dates) if dates else recent


def refresh_daily_summary(
    spark: SparkSession, stored_path: str, staged_txns: DataFrame, lookback_days: int, latest: dt.date | None = None,
    arrived: DataFrame | None = None,
) -> tuple[DataFrame, Column]:
    """Recompute the recent dates of the stored daily mart and return it with the condition that names them.

    The refreshed dates (see ``dates_to_refresh``) are recomputed from the staged detail, late rows included, and
    their date partitions replaced with dynamic partition overwrite; other partitions stay as they are. The write
    reads only the detail, never the stored mart, and a stored schema different from the mart's fails the run before
    anything is written. Stored dates are replaced before newer ones are added, so a stopped run, started again,
    starts no later than the first one did.
    """
    stored = _stored_daily(spark, stored_path)
    expected = marts.daily_transaction_summary(staged_txns)
    if _schema_signature(stored) != _schema_signature(expected):
        raise SchemaChangedError(f"stored daily mart at {stored_path} has schema {stored.schema.simpleString()}")
    refreshed = dates_to_refresh(stored, staged_txns, lookback_days, latest, arrived)
    recent = staged_txns.where(refreshed)
    dates = stored.where(refreshed).select("transaction_date").distinct()
    emptied = [row.transaction_date for row in dates.exceptAll(recent.select("transaction_date").distinct()).collect()]
    newest = newest_date(stored, "transaction_date")
    newer = F.lit(True) if newest is None else F.coalesce(F.col("transaction_date") > date_lit(newest), F.lit(False))
    for part in (recent.where(~newer), recent.where(newer)):
        (
            marts.daily_transaction_summary(part).repartition(shuffle_partitions(spark), "transaction_date")
            .sortWithinPartitions("transaction_date", "business_line", "branch_city")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("transaction_date")
            .parquet(stored_path)
        )
    nothing = spark.createDataFrame([], marts.DAILY_SCHEMA).drop("transaction_date")
    for date in emptied:
        folder = "__HIVE_DEFAULT_PARTITION__" if date is None else date.isoformat()
        nothing.write.mode("overwrite").parquet(f"{stored_path.rstrip('/')}/transaction_date={folder}")
    return read_table(spark, stored_path, marts.DAILY_COLUMNS, marts.DAILY_SCHEMA), refreshed


def upsert_by_key(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    version: str,
    tie_breakers: list[str],
    columns: list[str],
) -> DataFrame:
    """Merge ``updates`` into ``stored`` by ``key``: newest ``version`` wins, ties broken by ``tie_breakers``.

    ``stored`` rows with a NULL ``version`` were never updated. Per key the
    winner is the greatest (version, *tie_breakers) among the updates and any
    previously merged row, compared field by field with NULL lowest, so an
    older change arriving late never replaces a newer one and repeated rows
    change nothing. It is one aggregate per key (no sort of whole groups).
    Stored rows of a key with a winner are replaced by it; every other stored
    row, repeats and NULL keys included, is kept as it is.
    """
    others = [c for c in columns if c not in (key, version)]
    ordered = [version] + list(tie_breakers) + [c for c in others if c not in tie_breakers]
    merged_before = stored.where(F.col(version).isNotNull()).select(*columns)
    candidates = updates.select(*columns).unionByName(merged_before)
    winners = candidates.groupBy(key).agg(F.max(F.struct(*ordered)).alias("_w")).select(
        key, *[F.col(f"_w.{c}").alias(c) for c in ordered]
    )
    untouched = stored.where(F.col(version).isNull()).join(winners.select(key), key, "left_anti")
    return untouched.select(*columns).unionByName(winners.select(*columns))


# Tie rule among changes with the same updated_at: greatest status, severity, alert type,
# then alert date and customer id.
ALERT_TIE_BREAKERS = ["status", "severity", "alert_type", "alert_date", "customer_id"]


def merge_alert_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a feed of alert changes into stored alerts by alert_id (see ``upsert_by_key``).

    ``stored`` has the alert columns and ``last_updated_at`` (NULL for rows never
    updated); the feed's ``updated_at`` is the version.
    """
    feed = updates.select(*ALERT_COLUMNS, F.col("updated_at").alias("last_updated_at"))
    return upsert_by_key(stored, feed, "alert_id", "last_updated_at", ALERT_TIE_BREAKERS, MERGED_ALERT_COLUMNS)


def as_stored_alerts(alerts: DataFrame) -> DataFrame:
    """Raw alerts as an initial stored state: never updated."""
    return alerts.select(*ALERT_COLUMNS, F.lit(None).cast("timestamp").alias("last_updated_at"))
