"""Audit-run jobs: quality findings, routing, the whole audit run and the PII scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import findings as ops
from riskmart.operators.cost import in_window
from riskmart.plans import access, cost, profiling, warehouse
from riskmart.sources.tables import materialise, read_source

ROUTED_FINDINGS_TABLE = "audit_routed_findings"
ROUTING_SUMMARY_TABLE = "audit_routing_summary"
QUALITY_FINDINGS_TABLE = "audit_quality_findings"
GOVERNANCE_FINDINGS_TABLE = "audit_governance_findings"
COST_FINDINGS_TABLE = "audit_cost_findings"


def quality_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    txns = read_source(spark, "bank_transactions", source_dir)
    negatives = txns.agg(F.count_if(F.col("amount") < 0).alias("negative_rows"))
    return ops.quality_findings(
        profiling.duplicate_key_summary(spark, source_dir),
        profiling.referential_integrity(spark, source_dir),
        negatives,
        profiling.inactive_with_activity(spark, source_dir),
    )


def route_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.route_findings(quality_findings(spark, source_dir))


def routing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.routing_summary(route_findings(spark, source_dir))


def audit_findings_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gather quality and governance findings, route them and store the routed table and its summary.

    Both finding sources are written out completely before routing starts, so
    routing never sees a partial source. Every run writes new folders and then
    points the views named like its tables there, so runs never mix.
    Nothing is sent to external services.
    """
    gathered = warehouse.store_build(quality_findings(spark, source_dir), source_dir, QUALITY_FINDINGS_TABLE).unionByName(
        warehouse.store_build(
            ops.governance_findings(access.governance_gaps(spark, source_dir)), source_dir, GOVERNANCE_FINDINGS_TABLE
        )
    )
    routed = warehouse.store_build(ops.route_findings(gathered), source_dir, ROUTED_FINDINGS_TABLE)
    warehouse.store_build(ops.routing_summary(routed), source_dir, ROUTING_SUMMARY_TABLE)
    return routed.select(*ops.FINDING_COLUMNS, "destination", "priority", "channel")


def cost_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find what drives compute cost in the trailing 30 days, route the findings and store them.

    Each run writes a new folder and then points the view ``audit_cost_findings`` there.
    """
    warehouses, _ = materialise(cost.warehouse_efficiency(spark, source_dir))
    found = ops.cost_findings(
        cost.cost_summary(spark, source_dir),
        cost.credits_by_service(spark, source_dir),
        warehouses,
        in_window(read_source(spark, "query_history", source_dir), cost.AS_OF, cost.WINDOW_DAYS),
    )
    return warehouse.store_build(ops.route_findings(found), source_dir, COST_FINDINGS_TABLE)


def scan_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.scan_pii(read_source(spark, "documents", source_dir), "doc_id", "text")


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

QUALITY_FINDINGS_SQL = f"""WITH dup AS ({profiling.DUPLICATE_KEY_SUMMARY_SQL}),
ri AS ({profiling.REFERENTIAL_INTEGRITY_SQL}),
inactive AS ({profiling.INACTIVE_WITH_ACTIVITY_SQL}),
found AS (
  SELECT 'duplicate_key' AS rule, table_name AS subject, 'Critical' AS severity, excess_rows AS affected
  FROM dup WHERE duplicate_groups > 0
  UNION ALL
  SELECT 'orphan_reference', split_part(child, '.', 1), 'High', orphan_rows FROM ri WHERE status = 'FAIL'
  UNION ALL
  SELECT 'negative_amount', 'bank_transactions', 'High', count(*) FROM bank_transactions
  WHERE amount < 0 HAVING count(*) > 0
  UNION ALL
  SELECT 'missing_key_column', split_part(child, '.', 1), 'Medium', NULL FROM ri WHERE status = 'N/A'
  UNION ALL
  SELECT 'inactive_with_activity', 'customers', 'Low', sum(customers_with_activity) FROM inactive
  HAVING count(*) > 0)
SELECT 'data_quality' AS report, 'quality' AS topic, rule, subject, severity, CAST(affected AS BIGINT) AS affected
FROM found"""

_ROUTED = """SELECT *,
       CASE severity WHEN 'Critical' THEN 'issue_tracker' WHEN 'High' THEN 'ticket' WHEN 'Medium' THEN 'chat'
                     WHEN 'Low' THEN 'none' END AS destination,
       CASE severity WHEN 'Critical' THEN 'P0' WHEN 'High' THEN 'P1' WHEN 'Medium' THEN 'P2' END AS priority,
       CASE WHEN severity = 'Medium' THEN CASE topic WHEN 'quality' THEN '#data-quality' WHEN 'cost' THEN '#finops'
                                                     WHEN 'access' THEN '#security' ELSE '#data-engineering' END
       END AS channel
FROM findings"""

ROUTE_FINDINGS_SQL = f"WITH findings AS ({QUALITY_FINDINGS_SQL}) {_ROUTED}"

ROUTING_SUMMARY_SQL = f"""WITH findings AS ({QUALITY_FINDINGS_SQL}), routed AS ({_ROUTED})
SELECT destination, severity, false AS is_total, count(*) AS findings FROM routed GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, true, count(*) FROM routed"""

AUDIT_FINDINGS_RUN_SQL = f"""WITH quality AS ({QUALITY_FINDINGS_SQL}),
governance AS ({access.GOVERNANCE_GAPS_SQL}),
findings AS (
  SELECT * FROM quality
  UNION ALL
  SELECT 'access_audit', 'access', rule, subject, severity, affected FROM governance)
{_ROUTED}"""

COST_FINDINGS_SQL = f"""WITH summary AS ({cost.COST_SUMMARY_SQL}),
services AS ({cost.CREDITS_BY_SERVICE_SQL}),
warehouses AS ({cost.WAREHOUSE_EFFICIENCY_SQL}),
total AS (SELECT CAST(sum(credits) AS DOUBLE) AS credits, CAST(sum(queries) AS DOUBLE) AS queries FROM warehouses),
found AS (
  SELECT 'dominant_service' AS rule, service_type AS subject, 'Medium' AS severity, NULL AS affected
  FROM services WHERE pct_of_total > 50
  UNION ALL
  SELECT 'idle_days', 'account', 'Medium', idle_days FROM summary WHERE idle_days > 15
  UNION ALL
  SELECT 'inefficient_warehouse', w.warehouse_name, 'High', w.queries FROM warehouses w, total t
  WHERE t.queries > 0 AND CAST(w.credits AS DOUBLE) > 2 * w.queries * t.credits / t.queries
  UNION ALL
  SELECT 'slow_statement_type', query_type, 'High', count(*) FROM query_history
  WHERE {cost.WINDOW_SQL} GROUP BY query_type HAVING avg(execution_ms) > 5000),
findings AS (
  SELECT 'finops' AS report, 'cost' AS topic, rule, subject, severity, CAST(affected AS BIGINT) AS affected FROM found)
{_ROUTED}"""
