"""Hand-worked cases for the staging models and marts, built from small rows including odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from riskmart.operators import marts, staging
from riskmart.operators.risk_rules import DEFAULT_RULES, RiskRule, classify_risk_by_rules
from riskmart.sources.schemas import BANK_TRANSACTIONS, COMPLIANCE_ALERTS, CUSTOMERS

D = dt.date
AS_OF = D(2026, 4, 25)


def _txn(tid, day, ttype, amount, line="Retail", city="Zurich", customer=1):
    return (tid, day, "Checking", ttype, None if amount is None else Decimal(amount), "USD", city, line, customer)


def _txns(spark, rows):
    return spark.createDataFrame(rows, BANK_TRANSACTIONS)


def test_daily_flow_signs_kept_and_other_types_in_count_and_mean(spark):
    day = D(2025, 1, 2)
    rows = [
        _txn(1, day, "Deposit", "100.00"),
        _txn(2, day, "Deposit", "-20.00"),
        _txn(3, day, "Withdrawal", "30.00"),
        _txn(4, day, "Fee", "-5.00"),
        _txn(5, day, "Wire", "1000.00"),
    ]
    out = marts.daily_transaction_summary(staging.stage_transactions(_txns(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert r.transaction_count == 5
    assert r.total_credit_amount == Decimal("80.00")
    assert r.total_debit_amount == Decimal("25.00")
    assert r.net_flow == Decimal("55.00")
    assert r.average_transaction_amount == Decimal("221.000000")  # (100 - 20 + 30 - 5 + 1000) / 5


def test_daily_flow_null_amounts_and_padded_types(spark):
    day = D(2025, 1, 3)
    rows = [
        _txn(1, day, "Deposit", None, line="Solo"),           # a lone NULL credit: credit and net sums NULL
        _txn(2, day, " Fee", "4.00", line="Pad"),             # padded type still counts as a debit once trimmed
        _txn(3, day, "fee", "6.00", line="Pad"),              # other casing is not a debit
        _txn(4, None, "Deposit", "1.00", line=None, city=None),
    ]
    out = {(r.business_line, r.transaction_date): r for r in
           marts.daily_transaction_summary(staging.stage_transactions(_txns(spark, rows))).collect()}
    solo = out[("Solo", day)]
    assert solo.total_credit_amount is None and solo.net_flow is None
    assert solo.total_debit_amount == Decimal("0.00")
    assert solo.average_transaction_amount is None
    pad = out[("Pad", day)]
    assert pad.total_debit_amount == Decimal("4.00") and pad.net_flow == Decimal("-4.00")
    assert pad.transaction_count == 2
    assert out[(None, None)].transaction_count == 1


def test_mean_rounds_half_up_exactly(spark):
    day = D(2025, 1, 4)
    # 0.01 + 0.02 + 0.02 = 0.05 over 3 rows = 0.016666..., and two rows 0.01, 0.02 give 0.015 exactly.
    rows = [_txn(i, day, "Wire", a, line="A") for i, a in enumerate(["0.01", "0.02", "0.02"])]
    rows += [_txn(10 + i, day, "Wire", a, line="B") for i, a in enumerate(["-0.01", "-0.02"])]
    out = {r.business_line: r.average_transaction_amount for r in
           marts.daily_transaction_summary(staging.stage_transactions(_txns(spark, rows))).collect()}
    assert out["A"] == Decimal("0.016667")
    assert out["B"] == Decimal("-0.015000")


def _alerts(spark, rows):
    return spark.createDataFrame(rows, COMPLIANCE_ALERTS)


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def _dashboard(spark, alert_rows, customer_rows):
    raw_c = _customers(spark, customer_rows)
    staged = staging.stage_alerts(_alerts(spark, alert_rows), raw_c)
    return marts.compliance_dashboard(marts.enrich_alerts(staged, staging.stage_customers(raw_c), AS_OF))


def test_rolling_count_is_a_thirty_day_range_and_null_dates_count_each_other(spark):
    customers = [(1, "Low", "Active", D(2020, 1, 1), Decimal("1.00"), "Retail")]
    dates = [D(2024, 1, 1), D(2024, 1, 30), D(2024, 1, 30), D(2024, 1, 31)]
    alerts = [(i, d, 1, "Velocity", "Open", "Low") for i, d in enumerate(dates)]
    alerts += [(10 + i, d, 999, "Velocity", "Open", "Low") for i, d in enumerate(dates)]  # orphans: NULL segment
    alerts += [(20, None, 1, "Velocity", "Open", "Low"), (21, None, 1, "Velocity", "Open", "Low")]
    out = _dashboard(spark, alerts, customers).collect()
    by = sorted((r.client_segment or "", r.alert_date or D(1, 1, 1), r.rolling_30d_alerts_by_segment) for r in out)
    retail = [(d, n) for s, d, n in by if s == "Retail"]
    assert retail == [(D(1, 1, 1), 2), (D(1, 1, 1), 2), (D(2024, 1, 1), 1), (D(2024, 1, 30), 3),
                      (D(2024, 1, 30), 3), (D(2024, 1, 31), 3)]
    orphans = [n for s, d, n in by if s == ""]
    assert orphans == [1, 3, 3, 3]


def test_escalation_rate_ignores_null_status_but_the_rates_table_counts_it(spark):
    customers = [(1, "Low", "Active", D(2020, 1, 1), Decimal("1.00"), "Retail")]
    alerts = [
        (1, D(2026, 4, 18), 1, "Velocity", "Escalated", "High"),
        (2, D(2026, 4, 18), 1, "Velocity", "Open", "High"),
        (3, D(2026, 4, 18), 1, "Velocity", None, "High"),
    ]
    dash = _dashboard(spark, alerts, customers)
    assert {r.escalation_rate_by_severity for r in dash.collect()} == {0.5}
    rates = marts.escalation_rates(
        marts.enrich_alerts(
            staging.stage_alerts(_alerts(spark, alerts), _customers(spark, customers)),
            staging.stage_customers(_customers(spark, customers)),
            AS_OF,
        )
    ).collect()
    assert abs(rates[0].escalation_rate - 1 / 3) < 1e-12


def test_days_open_is_not_clamped_and_closed_or_null_status_gives_null(spark):
    customers = [(1, "Low", "Active", D(2020, 1, 1), Decimal("1.00"), "Retail")]
    alerts = [
        (1, D(2026, 4, 18), 1, "Velocity", "Open", "Low"),
        (2, D(2026, 4, 26), 1, "Velocity", "Open", "Low"),
        (3, D(2026, 4, 1), 1, "Velocity", "Closed - SAR Filed", "Low"),
        (4, D(2026, 4, 1), 1, "Velocity", " Closed - No Action ", "Low"),
        (5, D(2026, 4, 1), 1, "Velocity", None, "Low"),
    ]
    out = {r.alert_id: (r.days_open, r.is_escalated) for r in _dashboard(spark, alerts, customers).collect()}
    assert out[1] == (7, False)
    assert out[2] == (-1, False)
    assert out[3][0] is None and out[4][0] is None
    assert out[5] == (None, None)


def test_repeated_customer_ids_multiply_alert_rows(spark):
    customers = [(1, "Low", "Active", D(2020, 1, 1), Decimal("1.00"), "Retail"),
                 (1, "High", "Active", D(2020, 1, 1), Decimal("1.00"), "HNWI")]
    alerts = [(1, D(2026, 4, 18), 1, "Velocity", "Open", "Low")]
    assert _dashboard(spark, alerts, customers).count() == 2
    staged = staging.stage_alerts(_alerts(spark, alerts), _customers(spark, customers)).collect()
    assert len(staged) == 1 and staged[0].is_orphan_customer is False


LADDER = [
    # rating, alerts, critical, escalated, sar, category
    ("Low", 1, 0, 0, 1, "Critical"),
    ("Low", 3, 3, 0, 0, "Critical"),
    ("High", 1, 0, 0, 0, "High"),
    ("Low", 5, 0, 0, 0, "High"),
    ("Low", 2, 0, 2, 0, "High"),
    ("Low", 4, 2, 1, 0, "Medium"),
    ("High", 0, 0, 0, 0, "Medium"),
    ("Medium", 1, 1, 1, 0, "Low"),
    ("Medium", 0, 0, 0, 0, "Minimal"),
    (None, 0, 0, 0, 0, "Minimal"),
]


def test_risk_ladder_first_match_wins(spark):
    rows = [(i, r, a, c, e, s) for i, (r, a, c, e, s, _) in enumerate(LADDER)]
    profile = spark.createDataFrame(
        rows, "customer_id bigint, risk_rating string, total_alerts bigint, critical_alert_count bigint, "
              "escalated_alert_count bigint, sar_filed_count bigint"
    )
    out = {r.customer_id: r.derived_risk_category for r in classify_risk_by_rules(profile).collect()}
    assert [out[i] for i in range(len(LADDER))] == [row[-1] for row in LADDER]


def test_custom_rules_change_the_outcome(spark):
    profile = spark.createDataFrame([(1, "Low", 2, 0, 0, 0)],
                                    "customer_id bigint, risk_rating string, total_alerts bigint, "
                                    "critical_alert_count bigint, escalated_alert_count bigint, sar_filed_count bigint")
    rules = [RiskRule(1, "Watch", min_total_alerts=2), *DEFAULT_RULES]
    row = classify_risk_by_rules(profile, rules).first()
    assert (row.derived_risk_category, row.matched_priority) == ("Watch", 1)


def test_keys_hash_raw_values_with_separator_and_null_token(spark):
    rows = [
        (1, D(2024, 4, 18), "Checking", "Fee", Decimal("-0.50"), "USD", "Zurich", "Retail", 7),
        (1, D(2024, 4, 18), "Checking", " Fee", Decimal("-0.50"), "USD", "Zurich", "Retail", 7),
    ]
    staged = staging.stage_transactions(_txns(spark, rows)).collect()
    assert staged[0].surrogate_transaction_key == "7c520989b16fc6c13fdccf6b45a22add"
    assert staged[0].surrogate_transaction_key == hashlib.md5(b"1|2024-04-18|7|Fee|-0.50").hexdigest()
    assert staged[1].surrogate_transaction_key != staged[0].surrogate_transaction_key
    assert staged[0].transaction_type == staged[1].transaction_type == "Fee"


def test_keys_tell_null_positions_and_separator_text_apart(spark):
    alerts = spark.createDataFrame(
        [
            (1, None, 1, "a", None, "x"),
            (1, None, 1, None, "a", "x"),
            (1, None, 1, "a|b", "c", "x"),
            (1, None, 1, "a", "b|c", "x"),
            (1, None, 1, "_null_", None, "x"),
            (1, None, 1, None, "_null_", "x"),
        ],
        COMPLIANCE_ALERTS,
    )
    customers = _customers(spark, [])
    keys = [r.surrogate_alert_key for r in staging.stage_alerts(alerts, customers).collect()]
    assert len(set(keys)) == len(keys)


def test_customer_risk_profile_zero_fills_counts_but_not_means_or_dates(spark):
    customers = _customers(spark, [
        (1, " High ", "Active", D(2020, 1, 1), Decimal("5.00"), "Retail"),
        (2, "Low", "Closed", D(2020, 1, 1), Decimal("-1.00"), "HNWI"),
        (None, "Low", "Active", D(2020, 1, 1), None, "HNWI"),
    ])
    txns = _txns(spark, [_txn(1, D(2025, 1, 1), "Deposit", "10.00", customer=1),
                         _txn(2, D(2025, 1, 2), "Fee", None, customer=1),
                         _txn(3, D(2025, 1, 2), "Fee", "1.00", customer=None)])
    alerts = _alerts(spark, [(1, D(2026, 1, 1), 1, "Velocity", "Escalated", "Critical"),
                             (2, D(2026, 1, 1), None, "Velocity", "Open", "Low")])
    out = {r.customer_id: r for r in marts.customer_risk_profile(
        staging.stage_customers(customers), staging.stage_transactions(txns),
        staging.stage_alerts(alerts, customers)).collect()}
    one = out[1]
    assert one.risk_rating == "High" and one.total_transactions == 2
    assert one.total_transaction_amount == Decimal("10.00") and one.avg_transaction_amount == Decimal("10.00")
    assert one.total_debits == Decimal("0.00") and one.total_alerts == 1 and one.critical_alert_count == 1
    assert one.derived_risk_category == "High"
    two = out[2]
    assert two.total_transactions == 0 and two.total_transaction_amount == Decimal("0.00")
    assert two.avg_transaction_amount is None and two.first_transaction_date is None
    assert two.derived_risk_category == "Minimal"
    assert out[None].total_transactions == 0
    assert len(out) == 3


def test_empty_inputs_give_empty_marts(spark):
    empty_t = staging.stage_transactions(_txns(spark, []))
    assert marts.daily_transaction_summary(empty_t).count() == 0
    empty_c = staging.stage_customers(_customers(spark, []))
    empty_a = staging.stage_alerts(_alerts(spark, []), _customers(spark, []))
    assert marts.customer_risk_profile(empty_c, empty_t, empty_a).count() == 0
    assert marts.compliance_dashboard(marts.enrich_alerts(empty_a, empty_c, AS_OF)).count() == 0


def test_daily_mart_counts_sum_to_input_rows_whatever_the_partitioning(spark, sf_small):
    from riskmart.sources.tables import read_source

    raw = read_source(spark, "bank_transactions", sf_small)
    total = raw.count()
    for parts in (1, 7):
        daily = marts.daily_transaction_summary(staging.stage_transactions(raw.repartition(parts)))
        assert daily.agg(F.sum("transaction_count")).first()[0] == total
