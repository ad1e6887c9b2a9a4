"""Every job with reference SQL returns exactly what its SQL returns, on the regular
tables and on the odd tables (NULLs, repeated rows, repeated keys, stray spellings).
"""

from __future__ import annotations

import pytest

from riskmart.plans.oracle import reference_jobs
from tests.reference import assert_same_rows, duck

JOBS = reference_jobs()


@pytest.fixture(scope="module")
def small_db(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="module")
def odd_db(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_regular_tables(spark, sf_small, small_db, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, sf_small), small_db, sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_tables(spark, odd_dir, odd_db, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, odd_dir), odd_db, sql)
