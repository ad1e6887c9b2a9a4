"""Stored tables: any session finds the newest complete build, and merges rewrite only what they touch."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from riskmart.operators import findings, incremental, marts
from riskmart.plans import incremental as jobs
from riskmart.plans import warehouse
from riskmart.sources import builds, files
from riskmart.sources.tables import SourceSchemaError, read_source, warehouse_location
from riskmart.streaming import alert_upserts


def _rows(df):
    return sorted(map(str, df.collect()))


def _copy(spark, folder, source, *tables):
    for table in tables:
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(4).write.parquet(f"{source}/{table}.parquet")


def test_another_session_finds_and_refreshes_the_newest_build(spark, tiny_dir, tmp_path):
    source = str(tmp_path)
    _copy(spark, tiny_dir, source, "bank_transactions", "customers", "compliance_alerts")
    with pytest.raises(builds.NoBuildError):
        jobs.refresh_daily_mart(spark, source)
    built = warehouse.daily_transaction_summary_mart(spark, source)
    other = spark.newSession()
    assert _rows(warehouse.read_mart(other, source, marts.DAILY_MART)) == _rows(built)
    # A build that stopped half-way is not seen.
    warehouse.write_daily_mart(built.limit(1), warehouse.new_mart_path(spark, source, marts.DAILY_MART))
    assert _rows(warehouse.read_mart(other, source, marts.DAILY_MART)) == _rows(built)
    # Rows of an old date arrive in a file of their own, twice.
    for _ in range(2):
        late = read_source(spark, "bank_transactions", source).where("transaction_date < '2025-01-01'").limit(5)
        spark.createDataFrame(late.collect(), late.schema).write.mode("append").parquet(f"{source}/bank_transactions.parquet")
        refreshed = jobs.refresh_daily_mart(other, source)
        expected = marts.daily_transaction_summary(warehouse.staged_transactions(spark, source))
        assert _rows(refreshed) == _rows(expected)
        assert _rows(warehouse.read_mart(spark, source, marts.DAILY_MART)) == _rows(expected)


def test_late_rows_are_found_in_new_files_alone(spark, tiny_dir, tmp_path):
    ledger = spark.read.parquet(f"{tiny_dir}/bank_transactions.parquet")
    table, record = str(tmp_path / "ledger.parquet"), str(tmp_path / "seen")
    ledger.repartition(2).write.parquet(table)
    listed = files.table_files(spark, table)
    assert listed.count() == 2 and files.unread_files(listed, record) is None
    files.record_files(listed, record)
    assert files.unread_files(files.table_files(spark, table), record).isEmpty()
    ledger.limit(3).coalesce(1).write.mode("append").parquet(table)
    new = files.unread_files(files.table_files(spark, table), record).collect()
    assert len(new) == 1 and spark.read.parquet(new[0]["path"]).count() == 3
    ledger.limit(3).coalesce(1).write.mode("overwrite").parquet(table)
    assert files.unread_files(files.table_files(spark, table), record) is None


def test_only_the_newest_builds_of_a_run_stay(spark, tiny_dir, tmp_path):
    source = str(tmp_path)
    _copy(spark, tiny_dir, source, "bank_transactions")
    folder = f"{warehouse_location(spark, source)}/{marts.DAILY_MART}".removeprefix("file:")
    for _ in range(4):
        mart = warehouse.daily_transaction_summary_mart(spark, source)
    assert len(os.listdir(folder)) == builds.KEPT_BUILDS and mart.count()


def _bucket_files(spark, location):
    build = builds.current_build(spark, location, "alerts")
    return build.folders, {f: sorted(os.listdir(f)) for f in build.folders if f}


def test_a_small_merge_leaves_other_buckets_as_they_are(spark, odd_dir, tmp_path):
    location = str(tmp_path)
    alerts = incremental.as_stored_alerts(read_source(spark, "compliance_alerts", odd_dir))
    updates = read_source(spark, "alert_updates", odd_dir)
    few = updates.where(F.col("alert_id").isin([r["alert_id"] for r in updates.select("alert_id").distinct().limit(2).collect()]))
    builds.write_buckets(alerts, location, "alerts", "alert_id", 16)
    before, contents = _bucket_files(spark, location)
    touched = builds.merge_into_buckets(few, location, "alerts", "alert_id", incremental.merge_alert_updates)
    after, _ = _bucket_files(spark, location)
    assert 1 <= len(touched) <= 2
    assert [i for i in range(16) if before[i] != after[i]] == touched
    assert all(sorted(os.listdir(f)) == names for f, names in contents.items())
    assert _rows(builds.read_current(spark, location, "alerts")) == _rows(incremental.merge_alert_updates(alerts, few))


def test_a_repeated_merge_starts_from_the_build_before_it(spark, odd_dir, tmp_path):
    location = str(tmp_path)
    alerts = incremental.as_stored_alerts(read_source(spark, "compliance_alerts", odd_dir))
    builds.write_buckets(alerts, location, "alerts", "alert_id", 4, number=0)
    add = alerts.where("alert_id IS NOT NULL").limit(3)
    for _ in range(2):
        builds.merge_into_buckets(add, location, "alerts", "alert_id", lambda stored, new: stored.union(new), number=1)
    assert builds.read_current(spark, location, "alerts").count() == alerts.count() + 3


def test_alert_stream_starts_from_no_alerts(spark, odd_dir, tmp_path):
    none = incremental.as_stored_alerts(read_source(spark, "compliance_alerts", odd_dir)).limit(0)
    target = str(tmp_path / "alerts")
    alert_upserts.start_alert_upsert_stream(
        spark, none, f"{odd_dir}/{{alert_updates.parquet}}", target, str(tmp_path / "checkpoint")
    ).awaitTermination()
    merged = incremental.merge_alert_updates(none, read_source(spark, "alert_updates", odd_dir))
    assert _rows(alert_upserts.read_alerts(spark, target)) == _rows(merged)


def test_a_renamed_column_is_an_error(spark, tiny_dir, tmp_path):
    customers = spark.read.parquet(f"{tiny_dir}/customers.parquet")
    customers.withColumnRenamed("total_aum", "aum").write.parquet(str(tmp_path / "customers.parquet"))
    with pytest.raises(SourceSchemaError, match="total_aum"):
        read_source(spark, "customers", str(tmp_path))


def test_addresses_are_counted_in_linear_time(spark):
    # Made-up addresses and long unbroken runs.
    texts = ["a@b.com_c@d.org x@y.z", "a@b.com.d@e.fr@g.hu", "q" * 1_000_000 + " me@home.net", "@@a@b.cc@d.ee", "x" * 500_000 + "@" + "y.1" * 200_000]
    found = findings.scan_pii(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text")
    plain = re.compile(findings.EMAIL_PATTERN)
    expected = {i: len(plain.findall(t)) for i, t in enumerate(texts) if len(t) < 100} | {2: 1}
    assert {r["id"]: r["email_count"] for r in found.collect()} == {i: n for i, n in expected.items() if n}
