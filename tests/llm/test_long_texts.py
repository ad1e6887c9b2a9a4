"""Long and unusual texts neither stop nor stall the search for personal data; thresholds cover all trusted texts.

All texts and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import time

import pytest

from riskmart.llm import privacy, quality


def test_address_with_thousands_of_leading_zeros():
    plain, hidden = privacy.examine("0" * 5_000 + "1.2.3.4 and 1." + "0" * 5_000 + "999.3.4")
    assert plain == [(0, 5_007, "ip")] and not hidden


@pytest.mark.parametrize("unit", ["joe [at] example dot com and more ", "joe@example dot ", "x", "a@", "+1 (", "1.", "one two "])
def test_time_grows_with_the_text(unit):
    started = time.perf_counter()
    privacy.examine(unit * (400_000 // len(unit)))
    assert time.perf_counter() - started < 10


def test_disguised_names_before_many_signs():
    text = "ask joe dot smith at example dot com now. " * 3
    assert [text[a:b] for a, b, _ in privacy.examine(text)[1]] == ["joe dot smith at example dot com"] * 3


def test_quantile_of_scores(spark):
    pick = random.Random(3)
    scores = sorted(round(pick.gauss(0, 1), 4) for _ in range(2_001))
    found = quality.quantile(spark.createDataFrame([(s,) for s in scores], "score double"), 0.25)
    assert found == pytest.approx(scores[500])
    assert quality.quantile(spark.createDataFrame([], "score double"), 0.25) is None
