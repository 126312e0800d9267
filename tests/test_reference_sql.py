"""Each job with reference SQL returns the same rows as DuckDB over the sf0.01 tables."""

import pytest

from curvesmith.plans import jobs
from curvesmith.plans.reference import reference_sql
from tests.compare import duckdb_rows, same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    ok, why = same_rows(got, duckdb_rows(sf001, SQL[name]))
    assert ok, why
