"""Keep the daily cash-flow mart current from the transaction ledger read as a file stream.

The ledger's files are read with their explicit schema as they arrive. A
streaming aggregation keyed by (date, business line, city) keeps partial sums
in the state store with no watermark, so a row arriving late counts whatever
its date; groups are few (dates x lines x cities), so the state stays small.
In update mode each micro-batch emits only the groups it changed, and
``foreachBatch`` upserts them into the stored mart as a new build.
The checkpoint records consumed files and state, so a restart resumes without
losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmart.operators import marts, staging
from riskmart.sources import builds
from riskmart.sources.schemas import BANK_TRANSACTIONS


def _changed_groups_upsert(target: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = marts.finish_daily_summary(batch)
        previous = builds.current_build(spark, target, marts.DAILY_MART, below=batch_id)
        if previous is None:
            merged = changed
        else:
            stored = builds.read_build(spark, previous)
            keys = changed.select(*[F.col(k).alias(f"_c_{k}") for k in marts.DAILY_KEYS])
            cond = None
            for k in marts.DAILY_KEYS:
                c = stored[k].eqNullSafe(keys[f"_c_{k}"])
                cond = c if cond is None else cond & c
            kept = stored.join(keys, cond, "left_anti")
            merged = kept.unionByName(changed)
        folder = builds.new_folder(target, marts.DAILY_MART)
        merged.write.parquet(folder)
        builds.publish_build(spark, target, marts.DAILY_MART, folder, merged.schema, number=batch_id)

    return upsert


def start_daily_summary_stream(
    spark: SparkSession,
    ledger_folder: str,
    target: str,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the ledger files named like ``file_pattern`` landing in ``ledger_folder`` into ``target``."""
    reader = spark.readStream.schema(BANK_TRANSACTIONS).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ledger = reader.parquet(ledger_folder)
    partials = marts.daily_flow_aggregates(staging.stage_transactions(ledger))
    writer = (
        partials.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changed_groups_upsert(target))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_summary(spark: SparkSession, target: str) -> DataFrame:
    current = builds.current_build(spark, target, marts.DAILY_MART)
    return builds.read_build(spark, current) if current else spark.createDataFrame([], marts.DAILY_SCHEMA)
