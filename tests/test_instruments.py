"""Implied volatilities, factors of curve moves and exact medians against plain versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from curvesmith.operators.contributors import contributor_scorecard, exact_medians
from curvesmith.operators.factors import curve_factors
from curvesmith.plans.instruments import option_greeks, total_volatility
from curvesmith.sources.tables import SCHEMAS


def _cdf(x):
    return 0.5 * math.erfc(-x / math.sqrt(2))


def _price(kind, f, k, v, t):
    s = v * math.sqrt(t)
    d1 = math.log(f / k) / s + s / 2
    call = f * _cdf(d1) - k * _cdf(d1 - s)
    return call if kind == "C" else call - f + k


def test_implied_volatility_gives_back_the_premium(spark):
    start = dt.date(2025, 1, 1)
    cases = [(kind, 100.0, k, v, days) for kind in "CP" for k in (70.0, 100.0, 130.0) for v in (0.1, 0.4, 1.5) for days in (30, 730)]
    rows = [(i, start, "U", start + dt.timedelta(days), kind, k, f, _price(kind, f, k, v, days / 365), None, None)
            for i, (kind, f, k, v, days) in enumerate(cases)]
    odd = [("C", 100.0, 100.0, 100.0), ("C", 90.0, 100.0, 10.0), ("X", 90.0, 100.0, 12.0), ("P", 0.0, 100.0, 1.0), ("P", 90.0, float("nan"), 1.0)]
    rows += [(100 + i, start, "U", start + dt.timedelta(90), *o, None, None) for i, o in enumerate(odd)]
    quotes = spark.createDataFrame(rows + rows[:1], SCHEMAS["option_quotes"])
    got = {r.quote_id: r for r in option_greeks(quotes).collect()}
    assert len(got) == len(rows)
    for i, (kind, f, k, v, days) in enumerate(cases):
        if rows[i][7] - max(f - k if kind == "C" else k - f, 0) < 1e-9:
            continue  # no digits of time value are left in the premium
        bump = 1e-5
        vega = (_price(kind, f, k, v + bump, days / 365) - _price(kind, f, k, v - bump, days / 365)) / (2 * bump)
        slope = (_price(kind, f + bump, k, v, days / 365) - _price(kind, f - bump, k, v, days / 365)) / (2 * bump)
        assert got[i].implied_vol == pytest.approx(v, rel=1e-6)
        assert got[i].vega == pytest.approx(vega, rel=1e-4, abs=1e-6) and got[i].delta == pytest.approx(slope, abs=1e-6)
    assert [got[100 + i].status for i in range(5)] == ["no_volatility", "no_volatility", "unusable", "unusable", "unusable"]
    assert got[100].implied_vol is None and got[100].delta is None


def test_volatility_of_tiny_and_huge_prices():
    f, k = np.array([100.0, 100.0, 100.0]), np.array([300.0, 100.0, 100.0])
    s = np.array([0.08, 1e-7, 12.0])
    want = [_price("C", a, b, v, 1.0) for a, b, v in zip(f, k, s)]
    assert total_volatility(f, k, np.array(want)) == pytest.approx(s, rel=1e-6)


def test_factors_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    tenors = [1.0, 2.0, 5.0]
    rates = 0.03 + np.cumsum(rng.normal(0, 1e-4, (40, 3)) @ np.array([[3, 2, 1], [0, 1, -1], [0, 0, 0.2]]), axis=0)
    days = pd.bdate_range("2025-01-01", periods=40).date
    rows = [("A", d, t, float(v)) for d, vs in zip(days, rates) for t, v in zip(tenors, vs)]
    rows[3 * 10] = ("A", days[10], 1.0, 0.9)  # out of bounds: the whole day is passed over
    rows += [("SHORT", d, t, 0.01) for d in days[:4] for t in tenors]
    points = spark.createDataFrame(rows, "curve_name string, trade_date date, tenor double, zero_rate double")
    got = sorted((tuple(r) for r in curve_factors(points, tenors, "zero_rate", (-0.05, 0.2)).collect()), key=lambda r: r[1:3])
    moves = np.diff(np.delete(rates, 10, axis=0), axis=0)
    variance, vectors = np.linalg.eigh(np.cov(moves.T))
    assert {r[0] for r in got} == {"A"} and {r[3] for r in got} == {38}
    for f in range(3):
        want = vectors[:, 2 - f] * np.sign(vectors[np.abs(vectors[:, 2 - f]).argmax(), 2 - f])
        assert [r[6] for r in got if r[1] == f + 1] == pytest.approx(want, abs=1e-7)
        assert got[3 * f][4] == pytest.approx(variance[2 - f]) and got[3 * f][5] == pytest.approx(variance[2 - f] / variance.sum())


@pytest.mark.parametrize("size", [1, 2, 7, 50_000, 50_001])
def test_medians_are_exact(spark, size):
    rng = np.random.default_rng(size)
    values = np.round(rng.normal(0, 3, size), 3)  # many ties
    df = spark.createDataFrame(pd.DataFrame({"v": values})).selectExpr("cast(null as string) as g", "v")
    row = exact_medians(df, ["g"], "v").first()
    assert row.n == size and row["median"] == pytest.approx(np.median(values), abs=1e-12)


def _contributed(spark):
    at = [f"2025-01-0{d} 12:00:00" for d in range(1, 5)]
    rows = [
        # One point: A corrects itself, B and no name speak once, C has no usable value.
        (1, "A", "2025-01-01", at[0], 9.0, 1.0, "x"), (2, "A", "2025-01-01", at[1], 1.0, 1.0, "x"),
        (3, "B", "2025-01-01", at[0], 2.0, 1.0, "x"), (4, None, "2025-01-01", at[0], 5.0, 1.0, "x"),
        (5, "C", "2025-01-01", at[2], float("nan"), 1.0, "x"), (5, "C", "2025-01-01", at[3], None, 1.0, "x"),
        # The same point without a name, where only A and B speak; B's last value is no number.
        (6, "A", "2025-01-01", at[0], 4.0, 1.0, None), (7, "B", "2025-01-01", at[0], 1.0, 1.0, None),
        (8, "B", "2025-01-01", at[1], None, 1.0, None),
        # No tenor: counted, but at no point. D speaks alone.
        (9, "A", "2025-01-01", at[0], 7.0, None, "x"), (10, "A", "2025-01-01", at[0], 8.0, None, "x"),
        (11, "D", "2025-01-01", at[0], 3.0, 2.0, "x"), (12, "E", "2025-01-01", at[0], 3.0, None, "x"),
    ]
    return spark.createDataFrame(rows, "quote_id long, source string, trade_date string, load_timestamp string, value double, "
                                 "tenor_years double, name string").selectExpr(
        "quote_id", "source", "cast(trade_date as date) trade_date", "cast(load_timestamp as timestamp) load_timestamp",
        "value", "tenor_years", "name")


def test_scorecard_counts_quotes_that_cannot_be_compared(spark):
    got = {r[0]: tuple(r)[1:] for r in contributor_scorecard(_contributed(spark), ["trade_date", "tenor_years", "name"]).collect()}
    assert got == {
        "A": (5, 1, 1, 2, 0.25, 2.75),  # 1 - (2 + 5) / 2 and 4 - 1
        "B": (3, 1, 1, 2, -2.0, 2.0),  # 2 - (1 + 5) / 2 and 1 - 4
        None: (1, 0, 0, 1, 3.5, 3.5),
        "C": (2, 2, 1, 0, None, None),
        "D": (1, 0, 0, 0, None, None),
        "E": (1, 0, 0, 0, None, None),
    }
    assert contributor_scorecard(_contributed(spark).limit(0), ["trade_date", "tenor_years", "name"]).isEmpty()


def test_scorecard_groups_the_quotes_once(spark):
    card = contributor_scorecard(_contributed(spark), ["trade_date", "tenor_years", "name"])
    card.collect()
    final = card._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan ExistingRDD") == 1 and "SortMergeJoin" not in final
