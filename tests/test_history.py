"""Histories of quotes and curves agree with plain runs, one date at a time."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from curvesmith.operators import monitor, quality
from curvesmith.plans import curves, history, jobs
from curvesmith.sources import ingest
from curvesmith.sources.tables import SCHEMAS, read_table
from tests.compare import same_rows

DAYS = [dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5)]


def _loaded(day, minutes=0):
    return dt.datetime.combine(day, dt.time(18, 0), dt.timezone.utc) + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up quotes: clean rates on the first day, falling ones on the second, deposits without a curve on the third.
    ir = [(10 * d + i, day, "IR", "USD", "DEPO" if d == 2 else "SWAP", t, v if d != 1 else -v / 10 + 0.01, day, None, "S1", _loaded(day))
          for d, day in enumerate(DAYS) for i, (t, v) in enumerate([("1Y", 0.030), ("2Y", 0.032), ("5Y", 0.036)])]
    credit = [(100 + 10 * d + i, day, "ISS", None if d == 1 else "AA", t, s, "S1", _loaded(day))
              for d, day in enumerate(DAYS) for i, (t, s) in enumerate([("1Y", 50.0), ("2Y", 60.0), ("5Y", 80.0)])]
    return {"IR": spark.createDataFrame(ir, SCHEMAS["ir_quotes"]), "CREDIT": spark.createDataFrame(credit, SCHEMAS["credit_quotes"])}


def test_each_date_is_judged_as_if_alone(spark, sf001):
    quotes = read_table(spark, sf001, "ir_quotes")
    rules = quality.RULE_SETS["IR"]
    judged = quality.market_data_gate(quotes, rules, by=["trade_date"]).collect()
    for row in sorted(judged, key=lambda r: (r.passed, r.trade_date))[::200]:
        alone = quality.market_data_gate(quotes.where(F.col("trade_date") == F.lit(row.trade_date)), rules).first()
        assert (row.passed, row.failed_rule) == (alone.passed, alone.failed_rule)


def test_gates_read_the_table_three_times(spark, sf001):
    gate = quality.market_data_gate(read_table(spark, sf001, "credit_quotes"), quality.RULE_SETS["CREDIT"])
    assert gate._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") in (2, 3)


def test_revisions_equal_two_full_builds(spark, sf001):
    quotes = read_table(spark, sf001, "credit_quotes")
    in_time = F.col("load_timestamp") <= F.timestamp_add("MINUTE", F.lit(history.CUT_OFF_MINUTES), F.col("trade_date").cast("timestamp"))
    key = ["trade_date", "curve_name", "tenor"]
    first, final = (curves.survival_curve(q).select(*key, F.col("survival_probability").alias(n))
                    for q, n in ((quotes.where(in_time), "first"), (quotes, "final")))
    late = quotes.where(~in_time & F.col("rating").isNotNull()).groupBy(
        "trade_date", F.concat_ws("_", "issuer", "rating").alias("curve_name")).agg(F.count_distinct("quote_id").alias("late"))
    want = first.join(final, key, "full").join(late, ["trade_date", "curve_name"]).select(
        "trade_date", F.lit("CREDIT"), "curve_name", "tenor", "first", "final", F.col("final") - F.col("first"), "late").collect()
    ok, why = same_rows(history.curve_revisions({"CREDIT": quotes}).collect(), want)
    assert ok and want, why


def test_alerts_follow_scores_and_points(spark, tables):
    found = {(r.trade_date.day, r.asset_class, r.rule): r.metric_value for r in history.curve_alerts(tables).collect()}
    assert found[4, "CREDIT", "few_curve_points"] == 0 and found[3, "IR", "few_curve_points"] == 5
    assert not any(rule == "low_quality_score" for _, _, rule in found)  # one broken rule of five is allowed
    worse = {"CREDIT": tables["CREDIT"].unionByName(tables["CREDIT"])}
    scores = {r.trade_date.day: r.metric_value for r in history.curve_alerts(worse).collect() if r.rule == "low_quality_score"}
    assert scores == {4: pytest.approx(0.6)}


def test_changes_need_the_business_day_before(spark):
    # Friday, Monday, a holiday on Tuesday, Wednesday; the second curve lacks Monday.
    days = [dt.date(2025, 3, 7), dt.date(2025, 3, 10), dt.date(2025, 3, 11), dt.date(2025, 3, 12)]
    points = spark.createDataFrame([("rates", n, d, 1.0, None, v) for n, vs in (("A", [1.0, 2.0, 9.0, 4.0]), ("B", [1.0, float("nan"), 9.0, 4.0]))
                                    for d, v in zip(days, vs)],
                                   "curve_type string, curve_name string, trade_date date, tenor double, axis double, value double")
    calendar = spark.createDataFrame([(d, d != days[2], i) for d, i in zip(days, (1, 2, 2, 3))], "cal_date date, is_business_day boolean, ordinal int")
    got = sorted((r.curve_name, r.trade_date, r.previous_date, r.change) for r in history.curve_changes(points, calendar).collect())
    assert got == [("A", days[1], days[0], 1.0), ("A", days[3], days[1], 2.0)]


def test_running_job_does_not_hide_missing_quotes(spark):
    run = (1, "daily_curves", "prod", DAYS[0], "IR", _loaded(DAYS[0]), None, "RUNNING", None)
    counts = spark.createDataFrame([(DAYS[0], "IR", 5)], "trade_date date, asset_class string, market_data_count bigint")
    got = monitor.threshold_alerts(spark.createDataFrame([run], SCHEMAS["job_runs"]), counts).collect()
    assert [(r.rule, r.metric_value) for r in got] == [("missing_market_data", 5.0)]


def test_partitioned_folder_is_read(spark, tables, workdir):
    tables["CREDIT"].write.partitionBy("trade_date").parquet(f"{workdir}/feed")
    back = ingest.read_quote_files(spark, f"{workdir}/feed", SCHEMAS["credit_quotes"], lo="2025-03-04", hi="2025-03-04")
    assert back.count() == 3 and back.schema["trade_date"].dataType == SCHEMAS["credit_quotes"]["trade_date"].dataType


def test_bond_yields_from_json_array(spark, workdir):
    # A made-up instrument file: two bonds, a late correction of one, an option, and a line without a usable date.
    bond = {"instrument_type": "bond", "currency": "EUR", "as_of_date": "2025-01-01", "price": 99.0}
    marks = [{**bond, "instrument_id": "B1", "maturity_date": "2027-01-01", "yield": 0.02},
             {**bond, "instrument_id": "B1", "maturity_date": "2027-01-01", "yield": 0.04},
             {**bond, "instrument_id": "B2", "maturity_date": "2028-12-31", "yield": 0.05},
             {**bond, "instrument_id": "B3", "maturity_date": "2028-12-31", "yield": 0.09, "as_of_date": "01/01/2025"},
             {"instrument_id": "O1", "instrument_type": "option", "currency": "EUR", "as_of_date": "2025-01-01", "volatility": 0.2}]
    with open(f"{workdir}/marks.json", "w") as f:
        json.dump(marks, f, indent=1)
    got = {r.tenor: (r["yield"], r.bond_count) for r in jobs.bond_yields_from_file(spark, f"{workdir}/marks.json", f"{workdir}/bad").collect()}
    assert got[1.0] == (pytest.approx(0.03), 2) and got[3.0] == (pytest.approx(0.04), 2) and got[10.0] == (pytest.approx(0.05), 2)
    assert [r.instrument_id for r in spark.read.parquet(f"{workdir}/bad").collect()] == ["B3"]
