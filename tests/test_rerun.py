"""Jobs that store tables replace them in full: running twice leaves the same contents."""

from __future__ import annotations

from riskmart.operators import marts
from riskmart.plans import findings, incremental, warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_build_all_marts_twice_leaves_the_same_tables(spark, tiny_dir):
    first = {r.object_name: (r.object_kind, r.row_count) for r in warehouse.build_all_marts(spark, tiny_dir).collect()}
    risk_before = _rows(spark.table(marts.RISK_MART))
    second = {r.object_name: (r.object_kind, r.row_count) for r in warehouse.build_all_marts(spark, tiny_dir).collect()}
    assert first == second and len(first) == 6
    assert _rows(spark.table(marts.RISK_MART)) == risk_before
    assert {k for k, (kind, _) in first.items() if kind == "table"} == {
        marts.DAILY_MART, marts.COMPLIANCE_MART, marts.RISK_MART}


def test_audit_run_replaces_its_tables_and_stores_the_summary(spark, tiny_dir):
    once = _rows(findings.audit_findings_run(spark, tiny_dir))
    twice = _rows(findings.audit_findings_run(spark, tiny_dir))
    assert once == twice and once
    summary = spark.table(findings.ROUTING_SUMMARY_TABLE).collect()
    totals = [r.findings for r in summary if r.is_total]
    assert totals == [len(once)]


def test_upsert_publishes_a_compliance_mart_of_the_merged_alerts(spark, tiny_dir):
    merged = incremental.upsert_alert_updates(spark, tiny_dir)
    mart = spark.table(incremental.MERGED_COMPLIANCE_MART)
    assert _rows(mart.select("alert_id", "alert_date").distinct()) == _rows(merged.select("alert_id", "alert_date").distinct())
