"""Alert histories fed in parts, keys found on hand-made rows, and drift between months."""

from __future__ import annotations

import datetime as dt
import itertools

from riskmart.operators import drift, history

ALERT = "alert_id bigint, alert_date date, customer_id bigint, alert_type string, status string, severity string"


def alert(alert_id, status, hour=None):
    state = (alert_id, dt.date(2026, 1, 1), 7, "Velocity", status, "High")
    return state if hour is None else (*state, dt.datetime(2026, 2, 1, hour))


def test_history_does_not_depend_on_how_changes_arrive(spark):
    stored = spark.createDataFrame([alert(1, "Open"), alert(1, "Open"), alert(2, "A"), alert(2, "B"), alert(None, "Open")], ALERT)
    changes = [alert(1, "Open", 1), alert(1, "Closed", 2), alert(1, "Open", 3), alert(1, "Open", 4), alert(2, "B", 5), alert(3, "New", 6)]
    hour = {None: None} | {dt.datetime(2026, 2, 1, h): h for h in range(1, 7)}
    expected = {
        (1, "Open", None, 2), (1, "Closed", 2, 3), (1, "Open", 3, None), (2, "A", None, 5), (2, "B", None, 5),
        (2, "B", 5, None), (3, "New", 6, None), (None, "Open", None, None),
    }
    # The last feed holds older changes than the one before it, and one that was sent already.
    for feeds in ([changes], [changes[2:], changes[:3]], [changes[3:], changes[::-1]]):
        versions = history.first_versions(stored)
        for feed in feeds:
            versions = history.add_changes(versions, spark.createDataFrame(feed, f"{ALERT}, updated_at timestamp"))
        found = [(r.alert_id, r.status, hour[r.valid_from], hour[r.valid_to]) for r in history.alert_states(versions).collect()]
        assert len(found) == len(expected) and set(found) == expected


def brute_force_keys(rows, columns):
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for chosen in itertools.combinations(range(len(columns)), size):
            if not any(set(k) <= set(chosen) for k in keys) and len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                keys.append(chosen)
    return {(",".join(columns[i] for i in k), sum(any(r[i] is None for i in k) for r in rows)) for k in keys}


def test_drift_is_0_for_equal_months_and_1_for_months_with_nothing_in_common(spark):
    rows = [(dt.date(2026, m, d), kind, amount) for m, kind, amount in (
        (1, "x", 1), (1, None, 2), (2, None, 2), (2, "x", 1), (3, "y", 5), (5, "y", None), (6, "y", 5)) for d in (1, 20)]
    df = spark.createDataFrame([*rows, (None, "x", 1)], "day date, kind string, amount int")
    found = {(r.column_name, r.month.month): (r.row_count, r.drift) for r in drift.monthly_drift(df, "day", ["kind"], ["amount"]).collect()}
    assert found == {
        ("kind", 1): (4, None), ("kind", 2): (4, 0.0), ("kind", 3): (2, 1.0), ("kind", 5): (2, None), ("kind", 6): (2, 0.0),
        ("amount", 1): (4, None), ("amount", 2): (4, 0.0), ("amount", 3): (2, 1.0), ("amount", 5): (2, None), ("amount", 6): (2, None),
    }
