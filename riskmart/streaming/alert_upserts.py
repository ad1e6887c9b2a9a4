"""Apply the alert change feed, read as a stream, to the stored alerts.

The alerts are stored in buckets by alert_id, and each micro-batch of changes is
merged into the buckets that it touches (``incremental.merge_alert_updates``);
the others keep their files. The greatest state wins, so a late batch carrying
an older change never overwrites a newer state and rows sent twice change
nothing. Build 0 is the initial stored state. The stream's checkpoint records
which feed files were applied, so a restart resumes where it stopped, and a
replayed batch starts from the build before its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskmart.operators.incremental import MERGED_ALERT_COLUMNS, merge_alert_updates
from riskmart.sources import builds
from riskmart.sources.schemas import ALERT_UPDATES


TABLE, BUCKETS = "alerts", 32


def _merge_batch(target: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        builds.merge_into_buckets(batch, target, TABLE, "alert_id", merge_alert_updates, number=batch_id + 1)

    return merge


def start_alert_upsert_stream(
    spark: SparkSession,
    initial_alerts: DataFrame,
    feed_folder: str,
    target: str,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start applying the feed files named like ``file_pattern`` in ``feed_folder`` to the alerts at ``target``.

    ``initial_alerts`` (alert columns plus ``last_updated_at``) is stored as
    build 0, in ``buckets``, when the target has no build yet.
    """
    if builds.current_build(spark, target, TABLE) is None:
        builds.write_buckets(initial_alerts.select(*MERGED_ALERT_COLUMNS), target, TABLE, "alert_id", buckets, number=0)
    reader = spark.readStream.schema(ALERT_UPDATES).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(feed_folder)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_batch(target))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return builds.read_current(spark, target, TABLE)
