"""Cash screening on hand-made rows: which days belong to which episode. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from riskmart.operators import restatement, screening
from riskmart.sources.schemas import RAW_SCHEMAS

DAY = dt.date(2026, 1, 1)


def ledger(spark, rows):
    """Rows of (id, day or None, customer, amount)."""
    full = [(i, None if day is None else DAY + dt.timedelta(days=day), "Checking", " Deposit ", Decimal(amount), "USD", "London", "Retail", customer)
            for i, day, customer, amount in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["bank_transactions"])


def screened(df):
    rows = screening.screen_cash(df).collect()
    return sorted((r.alert_type, r.customer_id, (r.first_date - DAY).days, (r.last_date - DAY).days, r.transactions, int(r.total_amount)) for r in rows)


def test_episodes_join_spans_that_share_a_day(spark):
    rows = [
        # Day 0 and 6 add up; day 12 does with day 6, so it joins them; day 30 stands alone.
        (1, 0, 7, 5000), (2, 6, 7, 6000), (3, 12, 7, 4000), (4, 30, 7, 9999),
        # Two episodes: the second begins on the day after the first span ends.
        (5, 0, 8, 9000), (6, 1, 8, 1000), (7, 8, 8, 2000), (8, 14, 8, 8000),
        # Large cash counts on its own, never towards an episode.
        (9, 3, 9, 10000), (10, 3, 9, 12000), (11, 4, 9, 100), (12, None, 9, 50000),
    ]
    assert screened(ledger(spark, rows)) == [
        ("Large Cash", 9, 3, 3, 2, 22000), ("Structuring", 7, 0, 12, 3, 15000),
        ("Structuring", 8, 0, 1, 2, 10000), ("Structuring", 8, 8, 14, 2, 10000),
    ]


def test_resent_transactions_count_once_on_their_first_date(spark):
    sent = ledger(spark, [(1, 5, 7, 100), (1, 2, 7, 100), (1, None, 7, 100), (1, 5, 7, 200), (None, 1, 7, 100), (None, 1, 7, 100), (2, None, 7, 1)])
    once = restatement.count_once(sent).select("transaction_id", "transaction_date", "amount").collect()
    days = sorted((r[0] or 0, -1 if r[1] is None else (r[1] - DAY).days, int(r[2])) for r in once)
    assert days == [(0, 1, 100), (0, 1, 100), (1, 2, 100), (1, 5, 200), (2, -1, 1)]
