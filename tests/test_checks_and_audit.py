"""Checks, profiling laws, cost, access audit and PII scanning on small built rows and on the tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskmart.functions.quantiles import exact_rank_values
from riskmart.operators import access, checks, cost, findings, profiling
from riskmart.plans import cost as cost_jobs
from riskmart.plans import profiling as profiling_jobs
from riskmart.plans import quality
from riskmart.sources.schemas import ACCESS_ROLES, ROLE_GRANTS, SERVICE_METERING, USER_ROLE_GRANTS
from riskmart.sources.tables import read_source

D = dt.date
TS = dt.datetime


def test_freshness_boundaries_at_24_and_48_hours(spark):
    as_of = D(2026, 4, 25)
    cases = {D(2026, 4, 24): ("pass", 24), D(2026, 4, 23): ("warn", 48), D(2026, 4, 22): ("error", 72),
             D(2026, 4, 26): ("pass", -24)}
    for newest, (status, hours) in cases.items():
        df = spark.createDataFrame([(newest,), (None,)], "d date")
        row = checks.source_freshness(df, "t", "d", as_of).first()
        assert (row.status, row.age_hours) == (status, hours)
    empty = spark.createDataFrame([(None,)], "d date")
    assert checks.source_freshness(empty, "t", "d", as_of).first().status == "error"


def test_declared_suite_has_67_tests_and_the_odd_tables_fail_some(spark, odd_dir):
    result = quality.run_data_tests(spark, odd_dir)
    rows = result.collect()
    assert len(rows) == 67
    counts = {}
    for r in rows:
        counts[r.test] = counts.get(r.test, 0) + 1
    assert counts == {"not_null": 44, "unique": 7, "accepted_values": 14, "relationships": 1,
                      "unique_combination": 1}
    failing = {(r.model, r.test, r.column_name) for r in rows if r.status == "fail"}
    assert ("stg_finance__customers", "unique", "customer_id") in failing
    assert ("stg_finance__transactions", "relationships", "customer_id") in failing
    assert all((r.failures == 0) == (r.status == "pass") for r in rows)


def test_rate_and_row_count_checks_on_built_rows(spark):
    df = spark.createDataFrame([(Decimal("-1.00"),), (Decimal("2.00"),), (None,), (Decimal("3.00"),)], "a decimal(13,2)")
    row = checks.check_rate(df, F.col("a") < 0, 0.15, 0.25).first()
    assert (row.total_rows, row.matching_rows, row.rate, row.status) == (4, 1, 0.25, "pass")
    assert checks.check_rate(df.where(F.lit(False)), F.col("a") < 0, 0.15, 0.25).first().status == "warn"
    assert checks.check_row_count(df, 1, 3).first().status == "fail"
    assert checks.check_row_count(df, 4, 4).first().status == "pass"


def test_reconcile_keeps_groups_present_on_one_side_only(spark):
    detail = spark.createDataFrame([(None, "a"), (None, "a"), (D(2025, 1, 1), "b")], "d date, k string")
    summary = spark.createDataFrame([(None, "a", 2), (D(2025, 1, 2), "c", 5)], "d date, k string, n bigint")
    out = {(r.d, r.k): (r.detail_count, r.summary_count, r.difference)
           for r in checks.reconcile_counts(detail, summary, ["d", "k"], "n").collect()}
    assert out == {(D(2025, 1, 1), "b"): (1, 0, 1), (D(2025, 1, 2), "c"): (0, 5, -5)}


def test_exact_ranks_match_sorting_on_the_ledger(spark, sf_small):
    txns = read_source(spark, "bank_transactions", sf_small)
    values = sorted(r.amount for r in txns.select("amount").where(F.col("amount").isNotNull()).collect())
    ranks = [1, 2, len(values) // 3, len(values) // 2, len(values)]
    found = exact_rank_values(txns, "amount", ranks, buckets=16)
    assert found == {r: values[r - 1] for r in ranks}


def test_approximate_profile_stays_within_five_percent(spark, odd_dir):
    exact = {r.column_name: r.distinct_count for r in profiling_jobs.column_profile(spark, odd_dir).collect()}
    approx = {r.column_name: r.distinct_count_approx for r in profiling_jobs.approx_column_profile(spark, odd_dir).collect()}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, name
        if n == 0:
            assert approx[name] == 0


def test_approximate_quantiles_are_within_a_tenth_of_a_percent_of_rank(spark, odd_dir):
    txns = read_source(spark, "bank_transactions", odd_dir)
    by_type: dict[str | None, list[Decimal]] = {}
    for r in txns.select(F.trim("transaction_type").alias("t"), "amount").where(F.col("amount").isNotNull()).collect():
        by_type.setdefault(r.t, []).append(r.amount)
    for row in profiling_jobs.approx_amount_quantiles(spark, odd_dir).collect():
        values = sorted(by_type.get(row.transaction_type, []))
        assert row.row_count == len(values)
        for q, got in zip([0.01, 0.25, 0.5, 0.75, 0.99], [row.p01, row.p25, row.p50, row.p75, row.p99]):
            target = -(-q * len(values) // 1)
            slack = max(1, 0.001 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if float(v) == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_budget_alerts_on_built_metering(spark):
    rows = []
    for day in range(1, 32):  # March: 1 credit a day, budget 31
        rows.append(("PIPE", 1, "p", TS(2026, 3, day, 5), TS(2026, 3, day, 6), Decimal("1.000000")))
    for day in range(1, 6):  # April: 10 credits a day
        rows.append(("PIPE", 1, "p", TS(2026, 4, day, 5), TS(2026, 4, day, 6), Decimal("10.000000")))
    df = spark.createDataFrame(rows, SERVICE_METERING)
    out = {(r.month, r.threshold_pct): (r.alert_date, r.cumulative_credits)
           for r in cost.budget_alerts(df, D(2026, 3, 1)).collect()}
    assert out[(D(2026, 3, 1), 80)] == (D(2026, 3, 25), Decimal("25.000000"))
    assert out[(D(2026, 3, 1), 100)] == (D(2026, 3, 31), Decimal("31.000000"))
    assert out[(D(2026, 4, 1), 80)] == (D(2026, 4, 3), Decimal("30.000000"))
    assert out[(D(2026, 4, 1), 100)] == (D(2026, 4, 4), Decimal("40.000000"))


def test_warehouse_efficiency_keeps_credits_without_queries_and_agrees_with_credit_totals(spark, sf_small):
    eff = cost_jobs.warehouse_efficiency(spark, sf_small)
    by_wh = cost_jobs.credits_by_warehouse(spark, sf_small)
    assert eff.agg(F.sum("credits")).first()[0] == by_wh.agg(F.sum("credits")).first()[0]
    metering = spark.createDataFrame([("IDLE_WH", TS(2026, 4, 1), TS(2026, 4, 1, 1), Decimal("2.000000"))],
                                     "warehouse_name string, start_time timestamp, end_time timestamp, "
                                     "credits_used decimal(18,6)")
    queries = read_source(spark, "query_history", sf_small).where(F.lit(False))
    row = cost.warehouse_efficiency(metering, queries).first()
    assert (row.warehouse_name, row.queries, row.credits_per_query, row.mean_seconds) == ("IDLE_WH", 0, None, None)


def _grants(spark, rows):
    full = [(TS(2025, 1, 1), p, on, name, to, grantee, False, "SYSADMIN", deleted)
            for p, on, name, to, grantee, deleted in rows]
    return spark.createDataFrame(full, ROLE_GRANTS)


def test_role_hierarchy_ends_on_a_cycle_with_shortest_depths(spark):
    live, gone = None, TS(2025, 6, 1)
    grants = _grants(spark, [
        ("USAGE", "ROLE", "B", "ROLE", "A", live),
        ("USAGE", "ROLE", "C", "ROLE", "B", live),
        ("USAGE", "ROLE", "A", "ROLE", "C", live),   # cycle A -> B -> C -> A
        ("USAGE", "ROLE", "C", "ROLE", "A", live),   # shortcut, also inherited through B
        ("USAGE", "ROLE", "D", "ROLE", "C", gone),   # revoked: never an edge
        ("USAGE", "ROLE", "E", "ROLE", "E", live),   # self grant: never a pair
    ])
    edges = access.role_edges(grants)
    closure = {(r.holder_role, r.inherited_role): r.depth for r in access.role_hierarchy(edges).collect()}
    assert closure == {("A", "B"): 1, ("A", "C"): 1, ("B", "C"): 1, ("B", "A"): 2, ("C", "A"): 1, ("C", "B"): 2}
    redundant = {(r.holder_role, r.granted_role): (r.via_roles, r.shortest_indirect_depth)
                 for r in access.redundant_role_grants(edges, access.role_hierarchy(edges)).collect()}
    assert redundant[("A", "C")] == (1, 2)


def test_revoked_copy_does_not_hide_a_live_grant(spark):
    grants = _grants(spark, [
        ("SELECT", "TABLE", "T1", "ROLE", "R", None),
        ("SELECT", "TABLE", "T1", "ROLE", "R", TS(2025, 2, 1)),
        ("SELECT", "TABLE", "T2", "ROLE", "R", TS(2025, 2, 1)),
    ])
    assert [(r.role_name, r.object_name) for r in access.active_grants(grants).collect()] == [("R", "T1")]


def test_governance_gaps_on_built_catalog(spark):
    roles = spark.createDataFrame([
        ("ACCOUNTADMIN", TS(2024, 1, 1), "admin", True, "ACCOUNTADMIN"),
        ("CI_DEPLOY", TS(2024, 1, 1), "", False, "SYSADMIN"),
        ("READER", TS(2024, 1, 1), "reads", False, "SYSADMIN"),
        ("ORPHAN", TS(2024, 1, 1), None, False, "SYSADMIN"),
    ], ACCESS_ROLES)
    grants = _grants(spark, [
        ("OWNERSHIP", "DATABASE", "PROD_DB", "ROLE", "ACCOUNTADMIN", None),
        ("USAGE", "DATABASE", "PROD_DB", "ROLE", "READER", None),
        ("USAGE", "ROLE", "READER", "ROLE", "CI_DEPLOY", None),
        ("SELECT", "DATABASE", "PROD_DB", "USER", "ALICE", None),
    ])
    user_grants = spark.createDataFrame([
        (TS(2024, 1, 1), None, "ACCOUNTADMIN", "USER", "ALICE", "SYSADMIN"),
        (TS(2024, 1, 1), None, "READER", "USER", "ALICE", "SYSADMIN"),
        (TS(2024, 1, 1), None, "READER", "USER", "ALICE", "SYSADMIN"),
    ], USER_ROLE_GRANTS)
    objects = spark.createDataFrame([("DATABASE", "PROD_DB", True, TS(2024, 1, 1))],
                                    "object_type string, object_name string, is_production boolean, created_on timestamp")
    edges = access.role_edges(grants)
    gaps = {(r.rule, r.subject): (r.severity, r.affected) for r in access.governance_gaps(
        roles, grants, access.user_role_assignments(user_grants), objects, access.role_hierarchy(edges)).collect()}
    assert gaps == {
        ("admin_owned_production", "PROD_DB"): ("Critical", 1),
        ("admin_user", "ALICE"): ("Medium", 1),
        ("ci_production_access", "CI_DEPLOY"): ("Medium", 1),
        ("direct_user_grant", "ALICE"): ("Medium", 1),
        ("undocumented_role", "access_roles"): ("Low", 2),
        ("unassigned_role", "access_roles"): ("Low", 2),
    }


# Made-up text for the test: one real-looking e-mail address and two X placeholders.
PII_SAMPLE = "Contact jane.doe@example.com, SSN XXX-XX-XXXX, account XXXXXXXXXXXXXXXX."


def test_pii_sample_matches_only_the_email(spark):
    docs = spark.createDataFrame([(1, PII_SAMPLE), (2, None), (3, "nothing here")], "doc_id bigint, text string")
    rows = findings.scan_pii(docs, "doc_id", "text").collect()
    assert [(r.doc_id, r.ssn_count, r.email_count, r.account_count) for r in rows] == [(1, 0, 1, 0)]


def test_pii_digit_boundaries(spark):
    # Made-up numbers for the test.
    text = "123-45-6789 and 1123-45-6789 and 123-45-67890; 1234567890123456 but 12345678901234567; 000-11-2222"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    row = findings.scan_pii(docs, "doc_id", "text").first()
    assert (row.ssn_count, row.email_count, row.account_count) == (2, 0, 1)


def test_pii_counts_match_a_python_scan_of_whole_documents(spark, sf_small):
    docs = read_source(spark, "documents", sf_small)
    patterns = [re.compile(p) for p in (findings.SSN_PATTERN, findings.EMAIL_PATTERN, findings.ACCOUNT_PATTERN)]
    expected = {}
    for r in docs.select("doc_id", "text").collect():
        counts = tuple(len(p.findall(r.text or "")) for p in patterns)
        if any(counts):
            expected[r.doc_id] = counts
    got = {r.doc_id: (r.ssn_count, r.email_count, r.account_count)
           for r in findings.scan_pii(docs, "doc_id", "text").collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_fast_keys_are_stable_and_equal_tuples_share_them(spark, request, which):
    from riskmart.operators.linking import TRANSACTION_KEY_COLUMNS, with_fast_keys

    txns = read_source(spark, "bank_transactions", request.getfixturevalue(which))
    a = with_fast_keys(txns)
    b = with_fast_keys(txns.repartition(5))
    per_tuple = a.groupBy(*TRANSACTION_KEY_COLUMNS).agg(F.count_distinct("fast_transaction_key").alias("k"))
    assert per_tuple.where(F.col("k") != 1).count() == 0
    assert a.select("fast_transaction_key").exceptAll(b.select("fast_transaction_key")).count() == 0
    tuples = a.select(*TRANSACTION_KEY_COLUMNS).distinct().count()
    keys = a.select("fast_transaction_key").distinct().count()
    assert keys == tuples


def test_profiling_referential_integrity_marks_missing_columns(spark):
    child = spark.createDataFrame([(1,), (None,), (3,)], "customer_id bigint")
    parent = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    rows = profiling.referential_integrity([
        profiling.Relationship("c", child, "customer_id", "p", parent, "customer_id"),
        profiling.Relationship("c", child, "transaction_id", "p", parent, "customer_id"),
    ]).collect()
    assert [(r.status, r.orphan_rows, r.null_rows, r.orphan_keys) for r in rows] == [
        ("FAIL", 1, 1, 1), ("N/A", None, None, None)]


def test_alert_trend_pivot_round_trips_to_the_monthly_counts(spark, odd_dir):
    from riskmart.plans import dashboard

    trend = dashboard.monthly_alert_trend(spark, odd_dir).where(
        F.col("month").isNotNull() & F.col("severity").isNotNull()
    )
    pivot = dashboard.alert_trend_pivot(spark, odd_dir)
    severities = [c for c in pivot.columns if c != "month"]
    long = {(r.month, r.severity): r.alert_count for r in trend.collect()}
    raw = sorted({s for _, s in long})
    assert len({c.lower() for c in severities}) == len(severities) == len(raw)
    for row in pivot.collect():
        for column, s in zip(severities, raw, strict=True):
            assert row[column] == long.get((row.month, s), 0)
    assert pivot.count() == len({m for m, _ in long})
    chosen = dashboard.alert_trend_pivot(spark, odd_dir, ["High", "Low"])
    assert chosen.columns == ["month", "High", "Low"]
    assert dashboard.alert_trend_pivot(spark, odd_dir, []).count() == 0


def test_segment_risk_pivot_round_trips_to_the_long_form(spark, odd_dir):
    from riskmart.plans import dashboard

    long = {(r.client_segment, r.risk_rating): r.total_alerts
            for r in dashboard.segment_risk_alerts(spark, odd_dir).collect()}
    pivot = dashboard.segment_risk_pivot(spark, odd_dir)
    ratings = [c for c in pivot.columns if c != "client_segment"]
    raw = sorted({r for _, r in long})
    assert len({c.lower() for c in ratings}) == len(ratings) == len(raw)
    for row in pivot.collect():
        for column, r in zip(ratings, raw, strict=True):
            assert row[column] == long.get((row.client_segment, r), 0)
    assert {r.client_segment for r in pivot.collect()} == {s for s, _ in long}


def test_positions_across_many_partitions_match_a_sort(spark):
    from riskmart.functions.ranking import positions

    rows = [("a", f"v{i:05d}") for i in range(0, 3000, 3)] + [("b", f"w{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "dimension string, value string").repartition(13)
    got = {(r.dimension, r.value): r.position for r in positions(df, "dimension", "value").collect()}
    expected = {}
    for dim in ("a", "b"):
        for i, v in enumerate(sorted(v for d, v in rows if d == dim)):
            expected[(dim, v)] = i + 1
    assert got == expected


def test_unique_on_hex_digests_matches_unique_on_text(spark, odd_dir):
    from riskmart.plans import warehouse

    staged = warehouse.staged_transactions(spark, odd_dir)
    text = {(r.surrogate_transaction_key, r.occurrences)
            for r in checks.check_unique(staged, "surrogate_transaction_key").collect()}
    digest = {(r.surrogate_transaction_key, r.occurrences)
              for r in checks.check_unique(staged, "surrogate_transaction_key", hex_digest=True).collect()}
    assert text == digest and text


def test_exact_median_of_even_and_odd_counts_with_repeats(spark):
    from riskmart.functions.quantiles import exact_median

    cases = {
        (Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), Decimal("4.00")): 2.5,
        (Decimal("1.00"), Decimal("2.00"), Decimal("2.00"), Decimal("9.00")): 2.0,
        (Decimal("-5.00"), Decimal("7.50"), Decimal("100.00")): 7.5,
        (Decimal("3.00"),): 3.0,
    }
    for values, expected in cases.items():
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "a decimal(13,2)")
        assert exact_median(df, "a", len(values)) == expected


def test_relationship_check_returns_child_rows_without_parent(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "customer_id bigint, tag string")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "customer_id bigint")
    rows = sorted(r.tag for r in checks.check_relationship(child, "customer_id", parent, "customer_id").collect())
    assert rows == ["b", "c"]
    keys = {(r.customer_id, r.orphan_rows) for r in checks.orphan_keys(child, "customer_id", parent, "customer_id").collect()}
    assert keys == {(2, 2)}


def test_credits_by_service_families_group_and_share(spark):
    rows = [
        ("WAREHOUSE_METERING", 1, "w", TS(2026, 4, 1, 1), TS(2026, 4, 1, 2), Decimal("3.000000")),
        ("CLOUD_SERVICES", 1, "c", TS(2026, 4, 1, 1), TS(2026, 4, 1, 2), Decimal("1.000000")),
        ("PIPE", 2, "p", TS(2026, 4, 1, 1), TS(2026, 4, 1, 2), Decimal("4.000000")),
        ("PIPE", 2, "p", TS(2026, 4, 1, 3), TS(2026, 4, 1, 4), None),
    ]
    df = spark.createDataFrame(rows, SERVICE_METERING)
    plain = {r.service_type: (r.credits, r.pct_of_total) for r in cost.credits_by_service(df).collect()}
    assert plain["PIPE"] == (Decimal("4.000000"), 50.0)
    families = {"WAREHOUSE_METERING": "compute", "CLOUD_SERVICES": "compute"}
    grouped = {r.service_type: (r.credits, r.pct_of_total) for r in cost.credits_by_service(df, families).collect()}
    assert grouped == {"compute": (Decimal("4.000000"), 50.0), "PIPE": (Decimal("4.000000"), 50.0)}


def test_pivots_can_be_stored(spark, odd_dir, tmp_path):
    from riskmart.plans import dashboard

    for name, job in (("trend", dashboard.alert_trend_pivot), ("segments", dashboard.segment_risk_pivot)):
        pivot = job(spark, odd_dir)
        pivot.write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).columns == pivot.columns


def test_approximate_profile_counts_empty_strings(spark):
    from riskmart.operators import profiling

    table = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string")
    assert profiling.column_profile(table, approximate=True).first().distinct_count == 3


def test_cost_findings_follow_their_rules(spark):
    summary = spark.createDataFrame([(14, 16)], "active_days bigint, idle_days bigint")
    services = spark.createDataFrame([("compute", 50.5), ("storage", 49.5), (None, None)], "service_type string, pct_of_total double")
    warehouses = spark.sql("""SELECT name AS warehouse_name, CAST(credits AS DECIMAL(28,6)) AS credits, queries
        FROM VALUES ('at the limit', 20, 10L), ('above it', 21, 10L), ('no queries', 1, 0L), ('idle', 0, 0L), ('cheap', 58, 80L)
        AS t(name, credits, queries)""")
    statements = spark.createDataFrame(
        [("COPY", 4000), ("COPY", 6002), ("COPY", None), ("SELECT", 5000), ("MERGE", None)], "query_type string, execution_ms bigint"
    )
    found = findings.cost_findings(summary, services, warehouses, statements)
    assert {(r["rule"], r["subject"], r["severity"], r["affected"]) for r in found.collect()} == {
        ("dominant_service", "compute", "Medium", None),
        ("idle_days", "account", "Medium", 16),
        ("inefficient_warehouse", "above it", "High", 10),
        ("inefficient_warehouse", "no queries", "High", 0),
        ("slow_statement_type", "COPY", "High", 3),
    }
    assert findings.cost_findings(summary, services, warehouses.limit(0), statements).where("rule = 'inefficient_warehouse'").isEmpty()


def test_nulls_counted_in_passing_equal_a_scan(spark, odd_dir):
    from riskmart.operators import marts
    from riskmart.plans import warehouse

    results = {tuple(r[:3]): r["failures"] for r in quality.run_data_tests(spark, odd_dir).collect()}
    models = {name: warehouse.read_mart(spark, odd_dir, name) for name in (marts.COMPLIANCE_MART, marts.RISK_MART, marts.DAILY_MART)}
    suite = [tests for tests in quality.data_test_suite() if tests.model in models]
    scanned = {tuple(r[:3]): r["failures"] for r in checks.run_suite(models, suite).collect()}
    assert scanned == {test: n for test, n in results.items() if test[0] in models}
    assert any(n for (_, test, _), n in scanned.items() if test == "not_null")


def test_median_between_wrong_bounds_is_still_exact(spark):
    from riskmart.functions.quantiles import bracketed_median

    df = spark.createDataFrame([(float(i),) for i in range(100)], "v double")
    assert [bracketed_median(df, "v", 100, *bounds) for bounds in ((45.0, 55.0), (0.0, 10.0), (49.5, 50.5), (90.0, 99.0))] == [49.5] * 4
