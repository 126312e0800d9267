import datetime as dt

import numpy as np
import pytest

from curvesmith.operators import quality

D = dt.date
SCHEMA = "trade_date date, tenor string, issuer string, rating string, spread double, source string"


def _quotes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _good(spark):
    # Small made-up credit quotes that satisfy every CREDIT rule.
    rows = []
    for day in (1, 2, 3):
        for tenor, spread in (("1Y", 50.0), ("2Y", 60.0), ("5Y", 80.0)):
            rows.append((D(2024, 1, day), tenor, "ISS", "AA", spread + day, "S1"))
    return _quotes(spark, rows)


def _as_dict(df):
    return {(r["rule"], r["column_name"]): (r["violations"], r["passed"]) for r in df.collect()}


def test_each_check_passes_on_clean_quotes(spark):
    df = _good(spark)
    assert all(p for _, p in _as_dict(quality.check_nulls(df, ["spread", "source"])).values())
    assert _as_dict(quality.check_ranges(df, "spread", 0, 10000)) == {("range", "spread"): (0, True)}
    assert quality.quality_gate(df, quality.RULE_SETS["CREDIT"]).first().asDict() == {"passed": True, "failed_rule": None}
    assert quality.market_data_gate(df, quality.RULE_SETS["CREDIT"]).first()["passed"] is True


def test_each_check_fails_on_dirty_quotes(spark):
    rows = [
        (D(2024, 1, 1), "1Y", "ISS", "AA", 50.0, "S1"),
        (D(2024, 1, 1), "1Y", "ISS", "AA", 51.0, "S2"),      # repeated key
        (D(2024, 1, 1), "2Y", "ISS", "AA", 40.0, "S1"),      # falls with tenor
        (D(2024, 1, 1), "3Y", "ISS", "AA", float("nan"), "S1"),
        (D(2024, 1, 5), "12M", "ISS", None, -1.0, None),     # gap, NULLs, out of range
        (D(2024, 1, 5), "5Y", "ISS", "AA", None, "S1"),
    ]
    df = _quotes(spark, rows)
    assert _as_dict(quality.check_nulls(df, ["rating", "spread", "source"])) == {
        ("not_null", "rating"): (1, False), ("not_null", "spread"): (1, False), ("not_null", "source"): (1, False)}
    assert _as_dict(quality.check_ranges(df, "spread", 0, 10000))[("range", "spread")] == (2, False)
    assert quality.check_unique(df, ["trade_date", "tenor", "issuer", "rating"]).first()["violations"] == 1
    mono = quality.check_monotonic(df, ["trade_date", "issuer", "rating"], "tenor", "spread").first()
    assert mono["violations"] == 1
    assert quality.check_date_gaps(df, "trade_date").first()["violations"] == 1
    gate = quality.quality_gate(df, quality.RULE_SETS["CREDIT"]).first()
    assert gate["passed"] is False and gate["failed_rule"] == "missing_values"
    sc = {r["rule"]: r["violations"] for r in quality.quality_scorecard(df, quality.RULE_SETS["CREDIT"]).collect()}
    assert sc == {"missing_values": 2, "duplicates": 1, "spread_range": 2, "spread_monotonic": 1, "spread_anomalies": 0}


def test_gate_names_first_failure_in_order(spark):
    rows = [(D(2024, 1, d), "1Y", "ISS", "AA", 20000.0 if d == 2 else 50.0, "S") for d in (1, 2, 3)]
    gate = quality.quality_gate(_quotes(spark, rows), quality.RULE_SETS["CREDIT"]).first()
    assert gate["failed_rule"] == "spread_range"
    rows = [(D(2024, 1, d), "1Y", "ISS", "AA", 50.0, "S") for d in (1, 2, 5)]
    assert quality.quality_gate(_quotes(spark, rows), quality.RULE_SETS["CREDIT"]).first()["failed_rule"] == "date_gaps"


def test_zscores_match_numpy(spark):
    vals = [1.0, 2.0, 4.0, 8.0, None, float("nan"), 100.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: r.zscore for r in quality.zscores(df, "v").collect()}
    good = np.array([v for v in vals if v is not None and not np.isnan(v)])
    for i, v in enumerate(vals):
        if v is None or np.isnan(v):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(abs(v - good.mean()) / good.std(ddof=1))
    const = spark.createDataFrame([(1, 3.0), (2, 3.0)], "id int, v double")
    assert [r.zscore for r in quality.zscores(const, "v").collect()] == [None, None]
    assert quality.check_outliers(df, "v", 1.5).first()["violations"] == 1


def test_schema_and_date_range(spark):
    df = _good(spark).drop("source")
    rows = _as_dict(quality.check_schema(df, ["trade_date", "source", "spread"], {"trade_date": "date", "spread": "int"}))
    assert rows[("present", "source")] == (1, False)
    assert ("not_null", "source") not in rows
    assert rows[("type", "spread")] == (1, False) and rows[("type", "trade_date")] == (0, True)
    assert quality.check_date_range(df, "trade_date", "2024-01-02", None).first()["violations"] == 3
    missing = quality.check_date_range(df, "nope", "2024-01-02").first()
    assert missing["violations"] is None and missing["passed"] is False


def test_custom_rules_run_last(spark):
    df = _good(spark)
    gate = quality.market_data_gate(df, quality.RULE_SETS["CREDIT"], custom={"small_spreads": df["spread"] < 60})
    assert gate.first().asDict() == {"passed": False, "failed_rule": "small_spreads"}


def test_falling_curve_rules(spark):
    rows = [(D(2024, 1, 1), 1.0, "USD_SWAP", 0.03, 0.97), (D(2024, 1, 1), 2.0, "USD_SWAP", 0.031, 0.98)]
    df = spark.createDataFrame(rows, "trade_date date, tenor double, curve_name string, zero_rate double, discount_factor double")
    assert quality.quality_gate(df, quality.RULE_SETS["IR_curves"]).first()["failed_rule"] == "discount_factor_monotonic"
