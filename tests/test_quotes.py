"""Reports on raw quotes. All rows are made up."""

import datetime as dt
import re

import pytest

from curvesmith.plans import jobs
from curvesmith.sources.tables import SCHEMAS

TS = dt.datetime(2025, 3, 4, 18, 0)


def test_source_dispersion_deals_quotes_into_small_parts_before_grouping(spark, workdir, monkeypatch):
    day = dt.date(2025, 3, 4)
    quote = lambda i, tenor, spread, source: (i, day, "ISS", None, tenor, spread, source, TS)
    rows = [quote(1, "1Y", 10.0, "S1"), quote(1, "1Y", 10.0, "S1"), quote(2, "12M", 14.0, "S2"), quote(3, "1Y", 12.0, None),
            quote(4, "2Y", 20.0, "S1"), quote(5, "2Y", None, "S2"), quote(6, "soon", 5.0, "S1")]
    spark.createDataFrame(rows, SCHEMAS["credit_quotes"]).write.parquet(f"{workdir}/credit_quotes.parquet")
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 2)
    found = jobs.source_dispersion(spark, workdir)
    assert sorted(tuple(r)[3:] for r in found.collect()) == [
        (1.0, 3, 2, 10.0, 14.0, 4.0, pytest.approx(2.0)), (2.0, 1, 1, 20.0, 20.0, 0.0, None)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    first_step = plan[plan.rindex("HashAggregate"):]
    assert re.search(r"hashpartitioning\(.*source.*, 4\), REPARTITION_BY_NUM", first_step)
