"""Every batch job against its SQL statement, on small and on odd tables."""

import pytest

from quoteflow.plans import flows, intake_jobs, jobs, oracle
from tests.conftest import data_dir
from tests.util import assert_same_rows

STATEMENTS = oracle.statements()
MODULES = (jobs, intake_jobs, flows)


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, duck_factory, name, folder):
    base = data_dir(folder)
    actual = job(name)(spark, base).toPandas()
    expected = duck_factory(base).execute(STATEMENTS[name]).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("statement", sorted(oracle.partial_statements()))
def test_job_columns_match_sql(spark, duck_factory, statement, folder):
    base = data_dir(folder)
    name, sql = oracle.partial_statements()[statement]
    expected = duck_factory(base).execute(sql).df()
    actual = job(name)(spark, base).select(*expected.columns).toPandas()
    assert_same_rows(actual, expected)


def test_fetch_windows_is_ordered(spark):
    rows = jobs.fetch_windows(spark, data_dir("sf0.001")).collect()
    keys = [(r["request_id"], r["startTime"]) for r in rows]
    assert keys == sorted(keys)
