"""Every state that an alert has had, with the time it held.

A version is a state of an alert and when it began; ``valid_from`` is NULL for states that were stored before the first
change. Changes that change nothing are kept as versions too, marked ``repeated``: should an older change still
arrive, they are what follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.incremental import ALERT_COLUMNS, ALERT_TIE_BREAKERS

HISTORY_COLUMNS = ALERT_COLUMNS + ["valid_from", "valid_to"]
VERSION_COLUMNS = HISTORY_COLUMNS + ["repeated"]


def first_versions(alerts: DataFrame) -> DataFrame:
    """The distinct stored alerts as open versions without a beginning."""
    nothing = F.lit(None).cast("timestamp")
    return alerts.select(*ALERT_COLUMNS).distinct().select(
        *ALERT_COLUMNS, nothing.alias("valid_from"), nothing.alias("valid_to"), F.lit(False).alias("repeated"))


def add_changes(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """All versions once ``updates`` are known as well, in whatever order and however often these arrive.

    Of the changes of one alert at one time the greatest state counts. A change ends all open versions of its alert,
    unless it equals the only one. Versions without an alert_id stay open.
    """
    stored = versions.where("valid_from IS NULL").select(*ALERT_COLUMNS, "valid_from")
    changes = versions.where("valid_from IS NOT NULL").select(*ALERT_COLUMNS, "valid_from").union(
        updates.select(*ALERT_COLUMNS, F.col("updated_at").alias("valid_from")))
    latest = changes.groupBy("alert_id", "valid_from").agg(F.max(F.struct(*ALERT_TIE_BREAKERS)).alias("state"))
    known = stored.union(latest.select("alert_id", "valid_from", "state.*").select(*ALERT_COLUMNS, "valid_from"))

    alert = Window.partitionBy("alert_id")
    in_time = alert.orderBy(F.col("valid_from").asc_nulls_first())
    later = alert.orderBy(F.col("valid_from").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    state = F.struct(*ALERT_TIE_BREAKERS)
    # Before the first change several versions may be open: no change equals the only one then.
    only_one = F.lag("valid_from").over(in_time).isNotNull() | (F.count_if(F.col("valid_from").isNull()).over(alert) == 1)
    repeated = F.col("valid_from").isNotNull() & only_one & state.eqNullSafe(F.lag(state).over(in_time))
    marked = known.where("alert_id IS NOT NULL").withColumn("repeated", repeated)
    begins = F.when(~F.col("repeated"), F.col("valid_from"))
    ended = marked.withColumn("valid_to", F.last(begins, ignorenulls=True).over(later))
    without_id = known.where("alert_id IS NULL").withColumns({"valid_to": F.lit(None).cast("timestamp"), "repeated": F.lit(False)})
    return ended.select(*VERSION_COLUMNS).union(without_id.select(*VERSION_COLUMNS))


def alert_states(versions: DataFrame) -> DataFrame:
    """The history that readers see: versions that changed something."""
    return versions.where(~F.col("repeated")).select(*HISTORY_COLUMNS)
