"""Streaming jobs run to completion over the files present (available-now trigger).

Each run gets its own target and checkpoint folders; calling the library
starters in ``riskmart.streaming`` with fixed folders instead resumes a stopped
run where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators.incremental import as_stored_alerts
from riskmart.sources.tables import checkpoint_root, read_source, scratch_location
from riskmart.streaming import alert_upserts, daily_summary


def _run_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    run = scratch_location(spark, purpose)
    shared = checkpoint_root(spark)
    checkpoint = f"{shared.rstrip('/')}/{run.rsplit('/', 1)[-1]}" if shared else f"{run}/_checkpoint"
    return run, checkpoint


def _table_files(source_dir: str, table: str) -> str:
    """A pattern that a file stream accepts for a table stored as one file or as a folder of files."""
    return f"{source_dir.rstrip('/')}/{{{table}.parquet}}"


def _await(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def streaming_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    run, checkpoint = _run_folders(spark, "daily-summary-stream")
    target = f"{run}/mart_daily_transaction_summary"
    _await(daily_summary.start_daily_summary_stream(
        spark, _table_files(source_dir, "bank_transactions"), target, checkpoint
    ))
    return daily_summary.read_daily_summary(spark, target)


def streaming_alert_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    run, checkpoint = _run_folders(spark, "alert-upsert-stream")
    target = f"{run}/compliance_alerts_merged"
    initial = as_stored_alerts(read_source(spark, "compliance_alerts", source_dir))
    _await(alert_upserts.start_alert_upsert_stream(
        spark, initial, _table_files(source_dir, "alert_updates"), target, checkpoint
    ))
    return alert_upserts.read_alerts(spark, target)
