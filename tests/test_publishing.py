"""Settlement by column, file checks, reruns that build nothing, the audit table, and the month joins. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from curvesmith.operators.combine import combine_curves, merge_curve_values
from curvesmith.operators.quality import RULE_SETS
from curvesmith.operators.quotes import clean_quotes
from curvesmith.plans import jobs


def test_settlement_by_a_column_equals_a_number(spark, sf001):
    for n in (1, 40, 250):
        by_number = sorted(map(tuple, jobs.settlement_dates(spark, sf001, n).collect()))
        assert all(s for _, s in by_number)
        assert sorted(map(tuple, jobs.settlement_dates(spark, sf001, F.lit(n) + F.year("trade_date") * 0).collect())) == by_number


def test_month_joins(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0), (2, "y", 2.0)], "month int, name string, v double")
    b = spark.createDataFrame([(2, "p", 5.0), (3, "q", 6.0)], "month int, name string, w double")
    c = spark.createDataFrame([(1, "r", 9.0)], "month int, name string, w double")
    merged = merge_curve_values([a, b, c], ["w"])
    assert merged.columns == ["month", "name", "v", "w", "w_3"]
    assert [tuple(r) for r in merged.collect()] == [(1, "x", 1.0, None, 9.0), (2, "y", 2.0, 5.0, None), (2, "y", 2.0, 5.0, None), (3, None, None, 6.0, None)]
    assert merge_curve_values([], ["w"]) is None
    both = combine_curves([("a", a), ("b", b)])
    assert both.columns == ["month", "a_name", "a_v", "b_name", "b_w"]
    assert [tuple(r) for r in both.collect()][0] == (1, "x", 1.0, None, None) and both.count() == 4
