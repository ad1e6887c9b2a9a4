"""Incremental refresh equals a full rebuild; upserts and streams survive reruns, late rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from riskmart.operators import incremental, marts, staging
from riskmart.plans import quality, warehouse
from riskmart.sources.tables import read_source, read_table
from riskmart.streaming import alert_upserts, daily_summary
from tests.reference import assert_same_rows, duck

D = dt.date


def _fresh(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_refresh_equals_full_rebuild_and_keeps_older_partitions(spark, sf_small, scratch):
    staged = warehouse.staged_transactions(spark, sf_small)
    path = _fresh(scratch, "daily")
    older = staged.where(F.col("transaction_date") <= F.lit("2026-04-10").cast("date"))
    warehouse.write_daily_mart(marts.daily_transaction_summary(older), path)
    refreshed, _ = incremental.refresh_daily_summary(spark, path, staged, 3)
    full = marts.daily_transaction_summary(staged)
    assert _sorted_rows(refreshed) == _sorted_rows(full.select(*marts.DAILY_COLUMNS))

    # A stored date before the lookback start is left exactly as stored.
    stale_path = _fresh(scratch, "daily-stale")
    stale = marts.daily_transaction_summary(older).withColumn(
        "transaction_count",
        F.when(F.col("transaction_date") == F.lit("2025-01-02").cast("date"), F.lit(-1).cast("bigint"))
        .otherwise(F.col("transaction_count")),
    )
    warehouse.write_daily_mart(stale, stale_path)
    after, _ = incremental.refresh_daily_summary(spark, stale_path, staged, 3)
    kept = after.where(F.col("transaction_date") == F.lit("2025-01-02").cast("date")).select("transaction_count")
    assert {r.transaction_count for r in kept.collect()} == {-1}


def test_refresh_refuses_a_changed_stored_schema(spark, sf_small, scratch):
    staged = warehouse.staged_transactions(spark, sf_small)
    path = _fresh(scratch, "daily-changed")
    marts.daily_transaction_summary(staged).withColumn("extra", F.lit(1)).write.partitionBy("transaction_date").parquet(path)
    before = read_table(spark, path).count()
    with pytest.raises(incremental.SchemaChangedError):
        incremental.refresh_daily_summary(spark, path, staged, 3)
    assert read_table(spark, path).count() == before


def test_incremental_rows_take_everything_when_the_target_is_empty(spark, sf_small):
    txns = read_source(spark, "bank_transactions", sf_small)
    assert incremental.incremental_rows(txns, txns.where(F.lit(False)), "transaction_date").count() == txns.count()


def _stored(spark, folder):
    return incremental.as_stored_alerts(read_source(spark, "compliance_alerts", folder))


def test_upsert_rerun_of_the_same_feed_changes_nothing(spark, odd_dir):
    updates = read_source(spark, "alert_updates", odd_dir)
    once = incremental.merge_alert_updates(_stored(spark, odd_dir), updates)
    twice = incremental.merge_alert_updates(once, updates)
    assert _sorted_rows(once) == _sorted_rows(twice)


def test_an_older_change_arriving_later_never_wins(spark, odd_dir):
    updates = read_source(spark, "alert_updates", odd_dir)
    newest = updates.agg(F.max("updated_at")).first()[0]
    newer = updates.where(F.col("updated_at") == F.lit(newest))
    older = updates.where(F.col("updated_at") < F.lit(newest))
    in_order = incremental.merge_alert_updates(_stored(spark, odd_dir), updates)
    late = incremental.merge_alert_updates(incremental.merge_alert_updates(_stored(spark, odd_dir), newer), older)
    assert _sorted_rows(in_order) == _sorted_rows(late)


def _split_into_files(spark, df, folder, name, parts, order_by):
    """Write ``df`` as ``parts`` Parquet files named ``<name>-<i>.parquet`` in ``folder``."""
    numbered = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(parts)))
    for i in range(parts):
        chunk = numbered.where(F.col("_bucket") == i).drop("_bucket")
        tmp = os.path.join(folder, f"_tmp-{name}-{i}")
        chunk.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}-{i}.parquet"))


def test_daily_stream_survives_a_restart_and_counts_every_row_once(spark, sf_small, scratch):
    raw = read_source(spark, "bank_transactions", sf_small)
    landing = _fresh(scratch, "landing")
    os.makedirs(landing)
    target, checkpoint = _fresh(scratch, "stream-mart"), _fresh(scratch, "stream-ckpt")
    _split_into_files(spark, raw.where(F.col("customer_id") % 2 == 0), landing, "bank_transactions", 3,
                      ["transaction_id", "amount"])
    first = daily_summary.start_daily_summary_stream(spark, landing, target, checkpoint, "bank_transactions-*.parquet",
                                                     max_files_per_trigger=1)
    first.awaitTermination()
    # Files landing after the stop, including rows for dates already in the mart.
    more = raw.where(~(F.col("customer_id") % 2 == 0) | F.col("customer_id").isNull())
    extra = _fresh(scratch, "extra")
    os.makedirs(extra)
    _split_into_files(spark, more, extra, "late", 2, ["transaction_id", "amount"])
    for f in os.listdir(extra):
        if f.endswith(".parquet"):
            os.rename(os.path.join(extra, f), os.path.join(landing, "bank_transactions-" + f))
    second = daily_summary.start_daily_summary_stream(spark, landing, target, checkpoint, "bank_transactions-*.parquet",
                                                      max_files_per_trigger=1)
    second.awaitTermination()
    again = daily_summary.start_daily_summary_stream(spark, landing, target, checkpoint, "bank_transactions-*.parquet")
    again.awaitTermination()
    result = daily_summary.read_daily_summary(spark, target)
    assert_same_rows(result, duck(sf_small), warehouse.DAILY_SUMMARY_SQL)


def test_alert_stream_in_any_order_equals_the_batch_upsert(spark, odd_dir, scratch):
    updates = read_source(spark, "alert_updates", odd_dir)
    landing = _fresh(scratch, "feed")
    os.makedirs(landing)
    _split_into_files(spark, updates, landing, "feed", 4, ["alert_id", "updated_at", "status"])
    # Send some rows twice, in a later file.
    _split_into_files(spark, updates.where(F.col("alert_id") % 7 == 0), landing, "resent", 1, ["alert_id"])
    target, checkpoint = _fresh(scratch, "alerts"), _fresh(scratch, "alerts-ckpt")
    query = alert_upserts.start_alert_upsert_stream(
        spark, _stored(spark, odd_dir), landing, target, checkpoint, "*.parquet", max_files_per_trigger=1
    )
    query.awaitTermination()
    streamed = alert_upserts.read_alerts(spark, target)
    batch = incremental.merge_alert_updates(_stored(spark, odd_dir), updates)
    assert _sorted_rows(streamed) == _sorted_rows(batch)


def test_customer_mart_rows_follow_customer_rows(spark, odd_dir):
    customers = read_source(spark, "customers", odd_dir)
    profile = warehouse.customer_risk_profile(spark, odd_dir)
    assert profile.count() == customers.count()
    assert staging.stage_customers(customers).count() == customers.count()


def test_streams_read_tables_stored_as_folders(spark, tiny_dir, tmp_path):
    from riskmart.plans import incremental, streams, warehouse

    source = str(tmp_path)
    for table in ("bank_transactions", "compliance_alerts", "alert_updates", "customers"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(3).write.parquet(f"{source}/{table}.parquet")

    def rows(df):
        return sorted(map(str, df.collect()))

    daily = streams.streaming_daily_summary(spark, source)
    assert rows(daily) == rows(warehouse.daily_transaction_summary_mart(spark, source)) and daily.count()
    alerts = streams.streaming_alert_upserts(spark, source)
    assert rows(alerts) == rows(incremental.upsert_alert_updates(spark, source).select(*alerts.columns))


def test_refresh_empties_dates_without_ledger_rows(spark, tiny_dir, tmp_path):
    from riskmart.operators import incremental, marts
    from riskmart.plans import quality, warehouse

    ledger = warehouse.staged_transactions(spark, tiny_dir)
    stored = str(tmp_path / "daily")
    warehouse.write_daily_mart(marts.daily_transaction_summary(ledger), stored)
    newest = incremental.newest_date(ledger, "transaction_date")
    left = ledger.where(ledger.transaction_date.isNull() | (ledger.transaction_date != newest))
    refreshed, _ = incremental.refresh_daily_summary(spark, stored, left, 3)
    expected = marts.daily_transaction_summary(left).select(*refreshed.columns)
    assert sorted(map(str, refreshed.collect())) == sorted(map(str, expected.collect()))


def test_a_stopped_refresh_is_completed_by_the_next_one(spark, tiny_dir, tmp_path):
    staged = warehouse.staged_transactions(spark, tiny_dir)
    day = F.col("transaction_date")
    # As after a run that stopped once it had added some newer dates: dates before them are still missing.
    partly = staged.where((day <= "2026-03-20") | (day == "2026-04-10"))
    stored = str(tmp_path / "daily")
    warehouse.write_daily_mart(marts.daily_transaction_summary(partly), stored)
    refreshed, _ = incremental.refresh_daily_summary(spark, stored, staged, 3)
    assert _sorted_rows(refreshed) == _sorted_rows(marts.daily_transaction_summary(staged).select(*marts.DAILY_COLUMNS))


def test_accepted_and_quarantined_rows_are_the_ledger(spark, odd_dir):
    quarantined = quality.quarantine_transactions(spark, odd_dir)
    accepted = spark.table("transactions_accepted")
    ledger = read_source(spark, "bank_transactions", odd_dir).select(*accepted.columns)
    assert accepted.count() and quarantined.count()
    assert _sorted_rows(accepted.union(quarantined.drop("failed_tests"))) == _sorted_rows(ledger)


def test_an_empty_feed_changes_no_risk_category(spark, tiny_dir):
    mart = warehouse.customer_risk_profile(spark, tiny_dir)
    assert marts.risk_changes(mart, mart).isEmpty()
