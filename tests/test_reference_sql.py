"""Each named job returns what its DuckDB reference SQL states, on the sf0.01 feeds."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import tables
from tidemark.plans.catalog import JOBS
from tidemark.plans.reference_sql import jobs_with_sql, reference_sql


@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_sql(spark, duck_sf001, job):
    df = JOBS[job](spark, tables("sf0.01"))
    assert_same(df, duck_sf001, reference_sql(job))
