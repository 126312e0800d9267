import datetime as dt
import math

import pytest

from curvesmith.plans import curves

D = dt.date
TS = dt.datetime(2024, 1, 1, 18, 0)


def _credit(spark, rows):
    return spark.createDataFrame(
        [(i, d, iss, rat, ten, spr, "S", TS) for i, (d, iss, rat, ten, spr) in enumerate(rows)],
        "quote_id bigint, trade_date date, issuer string, rating string, tenor string, spread double, "
        "source string, load_timestamp timestamp")


def test_credit_curve_picks_earliest_then_smallest_issuer(spark):
    rows = []
    for iss, base in (("B", 100.0), ("A", 200.0)):
        for t, add in (("1Y", 0), ("2Y", 10), ("3Y", 20), ("5Y", 40)):
            rows.append((D(2024, 1, 3), iss, "AA", t, base + add))
    rows += [(D(2024, 1, 9), "A", "AA", t, 999.0) for t in ("1Y", "5Y")]
    rows += [(D(2024, 1, 3), "A", None, t, 5.0) for t in ("1Y", "5Y")]
    rows += [(D(2024, 1, 3), "A", "aa", " 1y", 7.0), (D(2024, 1, 3), "A", "aa", "4Y?", 8.0)]
    got = {r.rating_group: r for r in curves.credit_curve(_credit(spark, rows)).collect()}
    assert got["AA+"].spread_1y == pytest.approx(200.0) and got["AA+"].spread_5y == pytest.approx(240.0)
    # "aa" sorts before the NULL rating, and its single usable knot fits no spline.
    assert got["Other"].spread_1y is None
    assert set(got) == {"AA+", "Other"}


def test_replayed_rows_do_not_weigh_twice(spark):
    rows = [(D(2024, 1, 3), "A", "AA", "1Y", 10.0), (D(2024, 1, 3), "A", "AA", "1Y", 20.0),
            (D(2024, 1, 3), "A", "AA", "2Y", 30.0)]
    df = _credit(spark, rows)
    replay = df.unionByName(df.where("quote_id = 0"))
    knots = curves.credit_knots(replay).first()["knots"]
    assert [(k.x, k.y) for k in knots] == [(1.0, 15.0), (2.0, 30.0)]


def test_survival_curve(spark):
    rows = [(D(2024, 1, 3), "A", "AA", "1Y", 60.0), (D(2024, 1, 3), "A", "AA", "12M", 120.0),
            (D(2024, 1, 3), "A", None, "1Y", 60.0), (D(2024, 1, 3), "A", "AA", "2Y", float("nan"))]
    got = curves.survival_curve(_credit(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert r.curve_name == "A_AA" and r.spread == 90.0
    assert r.hazard_rate == pytest.approx(90 / 10000 / 0.6)
    assert r.survival_probability == pytest.approx(math.exp(-r.hazard_rate))


def test_discount_bootstrap(spark):
    rows = [(1, D(2024, 1, 2), "USD", "SWAP", "1Y", 0.02), (2, D(2024, 1, 2), "USD", "SWAP", "3Y", 0.04),
            (3, D(2024, 1, 2), "USD", "DEPO", "1Y", 0.5), (4, D(2024, 1, 2), "EUR", "SWAP", "6M", 0.01)]
    df = spark.createDataFrame([r + (None, None, "S", TS) for r in rows],
                               "quote_id bigint, trade_date date, currency string, instrument_type string, "
                               "tenor string, value double, start_date date, maturity_date date, source string, "
                               "load_timestamp timestamp")
    got = sorted(curves.discount_curve(df).collect(), key=lambda r: r.tenor)
    assert [r.curve_name for r in got] == ["USD_SWAP"] * 3
    r1, r2, r3 = 0.02, 0.03, 0.04
    d1 = 1 / (1 + r1)
    d2 = (1 - r2 * d1) / (1 + r2)
    d3 = (1 - r3 * (d1 + d2)) / (1 + r3)
    assert [r.discount_factor for r in got] == pytest.approx([d1, d2, d3])
    assert got[2].zero_rate == pytest.approx(-math.log(d3) / 3)


def test_fx_forward_pips_and_atm_volatility(spark):
    fx = spark.createDataFrame(
        [(1, D(2024, 1, 2), "USD/JPY", "1M", 150.0, -50.0), (2, D(2024, 1, 2), "EUR/USD", "1M", 1.1, -20.0),
         (3, D(2024, 1, 2), "EUR/USD", "1M", 1.2, -20.0), (4, D(2024, 1, 2), "EUR/USD", "XX", 1.2, -20.0)],
        "quote_id bigint, trade_date date, currency_pair string, tenor string, spot_rate double, forward_points double")
    vols = spark.createDataFrame(
        [(i, D(2024, 1, 2), "EUR/USD", 1, ot, dl, v) for i, (ot, dl, v) in
         enumerate([("PUT", 25.0, 0.12), ("PUT", 10.0, 0.11), ("CALL", 0.0, 0.10), ("CALL", 10.0, 0.115)])],
        "quote_id bigint, valuation_date date, currency_pair string, tenor_months int, option_type string, "
        "delta double, volatility double")
    got = {r.curve_name: r for r in curves.fx_forward_curve(fx, vols).collect()}
    assert got["USD/JPY"].forward_rate == pytest.approx(149.5) and got["USD/JPY"].volatility is None
    assert got["EUR/USD"].forward_rate == pytest.approx(1.148) and got["EUR/USD"].spot_rate == pytest.approx(1.15)
    assert got["EUR/USD"].volatility is not None


def test_option_axes_and_proxy(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 7, 1), 110.0, 100.0), (2, D(2024, 1, 1), D(2024, 7, 1), 100.0, 100.0),
                                (3, D(2024, 1, 1), D(2023, 7, 1), 100.0, 0.0)],
                               "quote_id bigint, trade_date date, expiry_date date, strike_price double, forward_price double")
    got = {r.quote_id: r for r in curves.option_vols(df).collect()}
    t = 182 / 365
    assert got[1].implied_vol == pytest.approx(math.sqrt(math.log(1.1) ** 2 / (2 * t)))
    assert got[2].implied_vol == 0.0
    assert got[3].moneyness is None and got[3].implied_vol is None
    with pytest.raises(ValueError):
        curves.option_vols(df, "heston")
