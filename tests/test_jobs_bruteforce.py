"""Curve jobs over the sf0.01 tables against independent one-curve-at-a-time versions."""

import math

import numpy as np

import pytest

from curvesmith.plans import jobs
from tests import bruteforce as bf


def close(a, b, rel=1e-7, abs_=1e-9):
    if not isinstance(b, (float, int)) and b is not None:
        return a == b
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return a == pytest.approx(b, rel=rel, abs=abs_)


def check(got: dict, want: dict):
    assert set(got) == set(want)
    bad = [k for k in want if not all(close(a, b) for a, b in zip(got[k], want[k]))]
    assert not bad, f"{len(bad)} differ, e.g. {bad[0]}: {got[bad[0]]} vs {want[bad[0]]}"


def test_rate_curve(spark, sf001):
    got = {(r.month, r.currency, r.instrument_type): list(r)[3:] for r in jobs.rate_curve(spark, sf001).collect()}
    check(got, bf.rate_curve(sf001))


def test_credit_curve(spark, sf001):
    got = {(r.month, r.rating_group): list(r)[2:] for r in jobs.credit_curve(spark, sf001).collect()}
    check(got, bf.credit_curve(sf001))


def test_fx_vol_smile(spark, sf001):
    got = {(r.month, r.currency_pair, r.tenor_months): list(r)[3:] for r in jobs.fx_vol_smile(spark, sf001).collect()}
    check(got, bf.fx_vol_smile(sf001))


def test_inflation_curve(spark, sf001):
    got = {(r.month, r.index_type): list(r)[2:] for r in jobs.inflation_curve(spark, sf001).collect()}
    check(got, bf.inflation_curve(sf001))


def test_interp_cubic_spline(spark, sf001):
    got = {}
    for r in jobs.interp_cubic_spline(spark, sf001).collect():
        got.setdefault((r.trade_date, r.issuer, r.rating), {})[r.term_years] = r.interpolated_spread
    want = {(d, i, None if isinstance(ra, float) else ra): v for (d, i, ra), v in bf.credit_fits(sf001).items()}
    check({k: [v[t] for t in (1, 2, 3, 5, 7, 10)] for k, v in got.items()}, want)


def test_discount_curve(spark, sf001):
    got = {(r.trade_date, r.curve_name, r.tenor): (r.par_rate, r.discount_factor, r.zero_rate)
           for r in jobs.discount_curve(spark, sf001).collect()}
    check(got, bf.discount_curve(sf001))


def test_vol_surface(spark, sf001):
    got = {(r.trade_date, r.underlying, r.moneyness, r.time_to_expiry): (r.implied_vol,)
           for r in jobs.vol_surface(spark, sf001).collect()}
    check(got, bf.vol_surface(sf001))


def test_fx_forward_curve(spark, sf001):
    got = {(r.trade_date, r.curve_name, r.tenor): (r.spot_rate, r.forward_rate, r.volatility)
           for r in jobs.fx_forward_curve(spark, sf001).collect()}
    want = bf.fx_forward_curve(sf001)
    check(got, want)
    assert sum(v[2] is not None for v in want.values()) > 0


@pytest.mark.parametrize("method", ["exponential", "kalman", "savgol"])
def test_smoothers(spark, sf001, method):
    got = {r.quote_id: (r.smoothed_spread,) for r in getattr(jobs, f"smooth_{method}")(spark, sf001).collect()}
    check(got, bf.smooth(sf001, method))


def test_smooth_spline_meets_budget(spark, sf001):
    rows = jobs.smooth_spline(spark, sf001).collect()
    by_curve = {}
    for r in rows:
        by_curve.setdefault((r.trade_date, r.issuer, r.rating), []).append(r)
    for curve in by_curve.values():
        rss = sum((r.smoothed_spread - r.spread) ** 2 for r in curve)
        # Quotes repeated at one tenor set a floor no curve can go below: their spread
        # around the tenor's mean.
        groups = {}
        for r in curve:
            groups.setdefault(r.term_years, []).append(r.spread)
        floor = sum(sum((v - sum(g) / len(g)) ** 2 for v in g) for g in groups.values())
        if len(groups) < 4:
            assert all(r.smoothed_spread == r.spread for r in curve)
            continue
        assert rss <= max(0.5, floor) + 1e-6 * max(1.0, floor)
        seen = {}
        for r in curve:
            assert seen.setdefault(r.term_years, r.smoothed_spread) == pytest.approx(r.smoothed_spread)


def test_date_schedules(spark, sf001):
    got = {(r.quote_id, r.seq): (r.schedule_date, r.adjusted_date, r.accrual_factor)
           for r in jobs.date_schedules(spark, sf001).collect()}
    check(got, bf.date_schedules(sf001))


def test_business_day_shifts(spark, sf001):
    hol = bf.holidays(sf001)
    for r in jobs.roll_forward(spark, sf001).collect():
        assert r.next_business_day == bf.shift(r.trade_date, 1, hol)
    for r in jobs.roll_backward(spark, sf001).collect():
        assert r.previous_business_day == bf.previous(r.trade_date, hol)
    for r in jobs.settlement_dates(spark, sf001).collect():
        assert r.settlement_date == bf.shift(r.trade_date, 2, hol)


def test_option_surface_smoothing(spark, sf001):
    raw = {(r.trade_date, r.underlying, r.time_to_expiry, r.moneyness): r.implied_vol
           for r in jobs.vol_surface(spark, sf001).collect()}
    plain = {(r.trade_date, r.curve_name, r.tenor, r.axis): r.value for r in jobs.option_surface(spark, sf001).collect()}
    assert plain == raw
    smooth = jobs.option_surface(spark, sf001, apply_smoothing=True).collect()
    groups = {}
    for (d, u, t, m), v in raw.items():
        groups.setdefault((d, u, t), []).append((m, v))
    want = {}
    for key, pts in groups.items():
        pts.sort()
        vals = [v for _, v in pts]
        sm = vals if any(v is None for v in vals) else list(bf.savgol5(vals))
        for (m, _), v in zip(pts, sm):
            want[key + (m,)] = (v,)
    check({(r.trade_date, r.curve_name, r.tenor, r.axis): (r.value,) for r in smooth}, want)


def test_combine_curves_rows_per_month(spark, sf001):
    parts = [jobs.rate_curve(spark, sf001), jobs.credit_curve(spark, sf001),
             jobs.fx_vol_smile(spark, sf001), jobs.inflation_curve(spark, sf001)]
    counts = [{r.month: r["count"] for r in p.groupBy("month").count().collect()} for p in parts]
    months = set().union(*counts)
    want = {m: math.prod(max(1, c.get(m, 0)) for c in counts) for m in months}
    got = {r.month: r["count"] for r in jobs.combine_curves(spark, sf001).groupBy("month").count().collect()}
    assert got == want


def test_merge_curve_values_rows(spark, sf001):
    rates = {r.month: r["count"] for r in jobs.rate_curve(spark, sf001).groupBy("month").count().collect()}
    credit = {r.month: r["count"] for r in jobs.credit_curve(spark, sf001).groupBy("month").count().collect()}
    merged = jobs.merge_curve_values(spark, sf001)
    assert "rating_group" not in merged.columns
    want = sum(max(1, rates.get(m, 0)) * max(1, credit.get(m, 0)) for m in set(rates) | set(credit))
    assert merged.count() == want
    months = [r.month for r in merged.select("month").collect()]
    assert months == sorted(months)


def test_run_metrics_from_built_curves(spark, sf001):
    curves = []
    for cls, fn, col in (("IR", jobs.discount_curve, "zero_rate"), ("FX", jobs.fx_forward_curve, "forward_rate"),
                         ("CREDIT", jobs.survival_curve, "survival_probability")):
        curves += [(r.trade_date, cls, r.curve_name, r.tenor, r[col]) for r in fn(spark, sf001).collect()]
    per = {}
    for d, cls, name, t, v in curves:
        per.setdefault((d, cls, name), []).append((t, v))
    names = {}
    for d, cls, name in per:
        names[(d, cls)] = names.get((d, cls), 0) + 1
    want = {}
    for key, pts in per.items():
        vals = [v for _, v in pts if v is not None and not math.isnan(v)]
        want[key] = (len(pts), min(vals) if vals else None, max(vals) if vals else None,
                     min(t for t, _ in pts), max(t for t, _ in pts), names[key[:2]])
    got = {(r.trade_date, r.asset_class, r.curve_name): tuple(r)[3:] for r in jobs.run_metrics(spark, sf001).collect()}
    check(got, want)


def test_interp_log_linear(spark, sf001):
    q = bf.dedupe(bf.read(sf001, "credit_quotes"))
    q["x"] = [bf.tenor_years(t) for t in q["tenor"]]
    q["x"] = q["x"].astype(float)
    want = {}
    for (d, i, ra), (xs, ys) in bf.knots(q, ["trade_date", "issuer", "rating"], "x", "spread").items():
        ra = None if isinstance(ra, float) else ra
        xs, ys = xs[ys > 0], ys[ys > 0]
        if len(xs) == 0:
            continue
        for t in (1.0, 2.0, 3.0, 5.0, 7.0, 10.0):
            want[(d, i, ra, t)] = (float(np.exp(np.interp(t, xs, np.log(ys)))),)
    got = {(r.trade_date, r.issuer, r.rating, r.term_years): (r.interpolated_spread,)
           for r in jobs.interp_log_linear(spark, sf001).collect()}
    check(got, want)
