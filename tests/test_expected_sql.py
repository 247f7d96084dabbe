"""Every job with expected SQL returns exactly the rows of that SQL over the same tables."""

import pytest

from compare import assert_same, duck_rows, spark_rows
from tidemark.plans import jobs
from tidemark.plans.expected_sql import expected_sql

SQL = expected_sql()


def _job(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(n for n in SQL if hasattr(jobs, n)))
def test_matches_expected_sql(spark, sf01, name):
    got = spark_rows(_job(name)(spark, sf01))
    want = duck_rows(sf01, SQL[name])
    assert_same(got, want)
