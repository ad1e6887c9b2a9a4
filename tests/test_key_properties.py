"""Surrogate keys: equal tuples give equal keys and different tuples different keys,
whatever separators, escapes, NULL tokens or NULLs the text holds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskmart.functions.keys import key_collisions, surrogate_key

TRICKY = st.sampled_from(["", "|", "\\", "\\|", "|\\", "_null_", "\\_null_", "a|b", "a", "b|", "|c", " "])
TEXT = st.one_of(st.none(), TRICKY, st.text(alphabet="ab|\\_nul ", max_size=6))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=40))
def test_keys_are_one_to_one_with_tuples(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, n bigint")
    keyed = df.select("a", "b", "n", surrogate_key(df, "a", "b", "n").alias("k")).collect()
    by_tuple = {}
    by_key = {}
    for r in keyed:
        t = (r.a, r.b, r.n)
        assert by_tuple.setdefault(t, r.k) == r.k
        assert by_key.setdefault(r.k, t) == t


def test_collisions_count_different_tuples_only(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "b", "b"), (2, "b", "b"), (3, None, None)]
    df = spark.createDataFrame(rows, "k bigint, a string, b string")
    assert tuple(key_collisions(df, "k", ["a", "b"]).first()) == (1, 2)
    assert tuple(key_collisions(df.where("k > 1"), "k", ["a", "b"]).first()) == (0, 0)
