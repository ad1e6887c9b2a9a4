"""Jobs paired with their reference SQL.

Each pair is a job of (spark, source_dir) and DuckDB SQL over the raw tables,
registered as views under their own names, that states what the job returns.
Jobs whose result is approximate, hash-based or not fixed have no pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskmart.plans import (
    access,
    cost,
    dashboard,
    findings,
    incremental,
    linking,
    profiling,
    quality,
    screening,
    streams,
    warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]


def reference_jobs() -> dict[str, tuple[Job, str]]:
    return {
        "stage_customers": (warehouse.stage_customers, warehouse.STAGED_CUSTOMERS_SQL),
        "stage_transactions": (warehouse.stage_transactions, warehouse.STAGED_TRANSACTIONS_SQL),
        "stage_alerts": (warehouse.stage_alerts, warehouse.STAGED_ALERTS_SQL),
        "daily_transaction_summary_mart": (warehouse.daily_transaction_summary_mart, warehouse.DAILY_SUMMARY_SQL),
        "compliance_dashboard_mart": (warehouse.compliance_dashboard_mart, warehouse.COMPLIANCE_DASHBOARD_SQL),
        "customer_risk_profile_mart": (warehouse.customer_risk_profile_mart, warehouse.CUSTOMER_RISK_PROFILE_SQL),
        "escalation_rates": (warehouse.escalation_rates, warehouse.ESCALATION_RATES_SQL),
        "build_all_marts": (warehouse.build_all_marts, warehouse.BUILD_ALL_MARTS_SQL),
        "dashboard_kpis": (dashboard.dashboard_kpis, dashboard.KPIS_SQL),
        "monthly_transaction_trend": (dashboard.monthly_transaction_trend, dashboard.MONTHLY_TRANSACTION_TREND_SQL),
        "alert_breakdown": (dashboard.alert_breakdown, dashboard.ALERT_BREAKDOWN_SQL),
        "customer_risk_matrix": (dashboard.customer_risk_matrix, dashboard.CUSTOMER_RISK_MATRIX_SQL),
        "monthly_alert_trend": (dashboard.monthly_alert_trend, dashboard.MONTHLY_ALERT_TREND_SQL),
        "dashboard_filter_options": (dashboard.dashboard_filter_options, dashboard.FILTER_OPTIONS_SQL),
        "alerts_by_type": (dashboard.alerts_by_type, dashboard.ALERTS_BY_TYPE_SQL),
        "alerts_by_severity": (dashboard.alerts_by_severity, dashboard.ALERTS_BY_SEVERITY_SQL),
        "alerts_by_status": (dashboard.alerts_by_status, dashboard.ALERTS_BY_STATUS_SQL),
        "customers_by_risk": (dashboard.customers_by_risk, dashboard.CUSTOMERS_BY_RISK_SQL),
        "customers_by_segment": (dashboard.customers_by_segment, dashboard.CUSTOMERS_BY_SEGMENT_SQL),
        "segment_risk_alerts": (dashboard.segment_risk_alerts, dashboard.SEGMENT_RISK_ALERTS_SQL),
        "check_not_null_transactions": (quality.check_not_null_transactions, quality.NOT_NULL_TRANSACTIONS_SQL),
        "check_unique_customer_ids": (quality.check_unique_customer_ids, quality.UNIQUE_CUSTOMER_IDS_SQL),
        "check_duplicate_transaction_keys": (
            quality.check_duplicate_transaction_keys, quality.DUPLICATE_TRANSACTION_KEYS_SQL),
        "check_accepted_values": (quality.check_accepted_values, quality.ACCEPTED_VALUES_SQL),
        "check_transaction_customer_relationship": (
            quality.check_transaction_customer_relationship, quality.TRANSACTION_CUSTOMER_RELATIONSHIP_SQL),
        "check_negative_amount_rate": (quality.check_negative_amount_rate, quality.NEGATIVE_AMOUNT_RATE_SQL),
        "check_orphan_alert_rate": (quality.check_orphan_alert_rate, quality.ORPHAN_ALERT_RATE_SQL),
        "check_row_count": (quality.check_row_count, quality.ROW_COUNT_SQL),
        "check_aum_range": (quality.check_aum_range, quality.AUM_RANGE_SQL),
        "source_freshness": (quality.source_freshness, quality.SOURCE_FRESHNESS_SQL),
        "table_overview": (profiling.table_overview, profiling.TABLE_OVERVIEW_SQL),
        "column_profile": (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
        "numeric_stats": (profiling.numeric_stats, profiling.NUMERIC_STATS_SQL),
        "duplicate_key_summary": (profiling.duplicate_key_summary, profiling.DUPLICATE_KEY_SUMMARY_SQL),
        "duplicate_key_diagnosis": (profiling.duplicate_key_diagnosis, profiling.DUPLICATE_KEY_DIAGNOSIS_SQL),
        "negative_amount_profile": (profiling.negative_amount_profile, profiling.NEGATIVE_AMOUNT_PROFILE_SQL),
        "value_distribution": (profiling.value_distribution, profiling.VALUE_DISTRIBUTION_SQL),
        "sigma_outliers": (profiling.sigma_outliers, profiling.SIGMA_OUTLIERS_SQL),
        "future_dates": (profiling.future_dates, profiling.FUTURE_DATES_SQL),
        "referential_integrity": (profiling.referential_integrity, profiling.REFERENTIAL_INTEGRITY_SQL),
        "parent_coverage": (profiling.parent_coverage, profiling.PARENT_COVERAGE_SQL),
        "inactive_with_activity": (profiling.inactive_with_activity, profiling.INACTIVE_WITH_ACTIVITY_SQL),
        "cost_summary": (cost.cost_summary, cost.COST_SUMMARY_SQL),
        "credits_by_service": (cost.credits_by_service, cost.CREDITS_BY_SERVICE_SQL),
        "credits_by_warehouse": (cost.credits_by_warehouse, cost.CREDITS_BY_WAREHOUSE_SQL),
        "warehouse_efficiency": (cost.warehouse_efficiency, cost.WAREHOUSE_EFFICIENCY_SQL),
        "daily_credit_trend": (cost.daily_credit_trend, cost.DAILY_CREDIT_TREND_SQL),
        "user_activity": (cost.user_activity, cost.USER_ACTIVITY_SQL),
        "query_type_profile": (cost.query_type_profile, cost.QUERY_TYPE_PROFILE_SQL),
        "cost_projection": (cost.cost_projection, cost.COST_PROJECTION_SQL),
        "budget_alerts": (cost.budget_alerts, cost.BUDGET_ALERTS_SQL),
        "active_grants": (access.active_grants, access.ACTIVE_GRANTS_SQL),
        "user_role_assignments": (access.user_role_assignments, access.USER_ROLE_ASSIGNMENTS_SQL),
        "role_edges": (access.role_edges, access.ROLE_EDGES_SQL),
        "role_hierarchy": (access.role_hierarchy, access.ROLE_HIERARCHY_SQL),
        "redundant_role_grants": (access.redundant_role_grants, access.REDUNDANT_ROLE_GRANTS_SQL),
        "role_inventory": (access.role_inventory, access.ROLE_INVENTORY_SQL),
        "account_privileges": (access.account_privileges, access.ACCOUNT_PRIVILEGES_SQL),
        "privilege_sprawl": (access.privilege_sprawl, access.PRIVILEGE_SPRAWL_SQL),
        "ownership_risk": (access.ownership_risk, access.OWNERSHIP_RISK_SQL),
        "governance_gaps": (access.governance_gaps, access.GOVERNANCE_GAPS_SQL),
        "access_audit_summary": (access.access_audit_summary, access.ACCESS_AUDIT_SUMMARY_SQL),
        "cost_findings": (findings.cost_findings, findings.COST_FINDINGS_SQL),
        "quality_findings": (findings.quality_findings, findings.QUALITY_FINDINGS_SQL),
        "route_findings": (findings.route_findings, findings.ROUTE_FINDINGS_SQL),
        "routing_summary": (findings.routing_summary, findings.ROUTING_SUMMARY_SQL),
        "audit_findings_run": (findings.audit_findings_run, findings.AUDIT_FINDINGS_RUN_SQL),
        "link_alerts_to_transactions": (linking.link_alerts_to_transactions, linking.LINK_ALERTS_SQL),
        "transaction_direction": (linking.transaction_direction, linking.TRANSACTION_DIRECTION_SQL),
        "classify_risk_by_rules": (linking.classify_risk_by_rules, linking.CLASSIFY_RISK_BY_RULES_SQL),
        "upsert_alert_updates": (incremental.upsert_alert_updates, incremental.UPSERT_ALERT_UPDATES_SQL),
        "streaming_alert_upserts": (streams.streaming_alert_upserts, incremental.UPSERT_ALERT_UPDATES_SQL),
        "streaming_daily_summary": (streams.streaming_daily_summary, warehouse.DAILY_SUMMARY_SQL),
        "alert_aging": (warehouse.alert_aging, warehouse.ALERT_AGING_SQL),
        "alert_resolution_times": (incremental.alert_resolution_times, incremental.ALERT_RESOLUTION_TIMES_SQL),
        "customer_risk_changes": (incremental.customer_risk_changes, incremental.CUSTOMER_RISK_CHANGES_SQL),
        "quarantine_transactions": (quality.quarantine_transactions, quality.QUARANTINE_TRANSACTIONS_SQL),
        "access_changes": (access.access_changes, access.ACCESS_CHANGES_SQL),
        "alert_history": (incremental.alert_history, incremental.ALERT_HISTORY_SQL),
        "discover_composite_keys": (profiling.discover_composite_keys, profiling.DISCOVER_COMPOSITE_KEYS_SQL),
        "ledger_drift": (profiling.ledger_drift, profiling.LEDGER_DRIFT_SQL),
        "user_access_review": (access.user_access_review, access.USER_ACCESS_REVIEW_SQL),
        "warehouse_chargeback": (cost.warehouse_chargeback, cost.WAREHOUSE_CHARGEBACK_SQL),
        "restate_daily_summary": (screening.restate_daily_summary, screening.RESTATE_DAILY_SUMMARY_SQL),
        "screen_cash_transactions": (screening.screen_cash_transactions, screening.SCREEN_CASH_TRANSACTIONS_SQL),
        "customer_concentration": (profiling.customer_concentration, profiling.CUSTOMER_CONCENTRATION_SQL),
    }


def reference_sql() -> dict[str, str]:
    return {name: sql for name, (_, sql) in reference_jobs().items()}
