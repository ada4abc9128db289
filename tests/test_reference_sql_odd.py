"""Each named job returns what its DuckDB reference SQL states on the odd feeds.

The odd feeds are a small copy of the tables with NULLs, repeated rows and
repeated keys, where most edge cases of the rules show up.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck, tables
from tidemark.plans.catalog import JOBS
from tidemark.plans.reference_sql import jobs_with_sql, reference_sql


@pytest.fixture(scope="module")
def duck_odd():
    return duck("odd")


@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_sql_on_odd_feeds(spark, duck_odd, job):
    df = JOBS[job](spark, tables("odd"))
    assert_same(df, duck_odd, reference_sql(job))
