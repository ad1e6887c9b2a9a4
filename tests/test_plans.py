"""Physical-plan properties the jobs rely on at scale: column pruning, pushed filters,
aggregation before joins, and no shuffle of alert rows by low-cardinality keys."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from riskmart.operators import quarantine
from riskmart.plans import linking, quality, warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _ledger_read_schemas(plan: str) -> list[str]:
    blocks = re.findall(r"Location: InMemoryFileIndex \[[^\]]*bank_transactions\.parquet\][^\n]*\n(.*?)\n\(", plan, re.S)
    return [re.search(r"ReadSchema: (.*)", b).group(1) for b in blocks if "ReadSchema" in b]


def test_risk_profile_prunes_the_ledger_and_pushes_the_key_filter(spark, sf_small):
    plan = _plan(warehouse.customer_risk_profile(spark, sf_small))
    schemas = _ledger_read_schemas(plan)
    assert schemas, plan
    for schema in schemas:
        assert "branch_city" not in schema and "business_line" not in schema and "transaction_id" not in schema
    assert "IsNotNull(customer_id)" in plan


def test_compliance_mart_joins_back_without_shuffling_alerts_by_severity_or_segment(spark, sf_small):
    plan = _plan(warehouse.compliance_dashboard(spark, sf_small))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput[^\n]*\nArguments: (.*)", plan)
    for args in exchanges:
        assert "alert_severity" not in args and "client_segment" not in args, args


def test_alert_linking_joins_on_customer_and_date(spark, sf_small):
    plan = _plan(linking.link_alerts_to_transactions(spark, sf_small))
    joins = re.findall(r"\(\d+\) (?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)[^\n]*\nLeft keys \[\d+\]: \[(.*?)\]", plan)
    keyed = [keys for keys in joins if "transaction_date" in keys]
    assert keyed, plan
    assert all("customer_id" in keys for keys in keyed)


def test_dates_around_alerts_are_never_broadcast(spark, sf_small):
    plan = _plan(linking.link_alerts_to_transactions(spark, sf_small))
    kinds = re.findall(r"\(\d+\) (\w+Join)[^\n]*\nLeft keys \[\d+\]: \[[^\]]*transaction_date", plan)
    assert kinds == ["SortMergeJoin"], plan


def test_ledger_rows_are_counted_per_customer_before_they_meet_the_customers(spark, sf_small):
    plan = _plan(quality.check_transaction_customer_relationship(spark, sf_small))
    assert re.search(r"\w+Aggregate|\w+Join", plan).group().endswith("Join"), plan


def test_rows_of_a_busy_customer_are_split_when_they_are_tested(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    ids = spark.range(40_000)
    ledger = ids.select("id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("customer_id"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        customers = ids.where("id < 30000").select(F.col("id").alias("customer_id")).repartition(4)
        tested = quarantine.failed_tests(ledger, customers, ["id"], {})
        failing = [row.id for row in tested.collect() if row.failed]
        plan = _plan(tested)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(failing) == list(range(30_001, 40_000, 2))
    assert "skew=true" in plan, plan
