import numpy as np
import pytest

from curvesmith.operators import smooth
from curvesmith.operators.smooth import (
    exponential_rows,
    kalman_rows,
    savgol_weights,
    smooth_curves,
    smoothing_spline,
    yoy_rates,
)

Y = [1.0, 3.0, 2.0, 5.0, 4.0, 7.0, 6.0]


def _smooth(spark, method, ys=Y, xs=None, **params):
    xs = xs or [float(i) for i in range(len(ys))]
    rows = [("c", i, x, y) for i, (x, y) in enumerate(zip(xs, ys))]
    df = spark.createDataFrame(rows, "k string, id int, x double, y double").repartition(3)
    out = smooth_curves(df, ["k"], "y", ["x", "y", "id"], method=method, x_col="x", **params)
    return [r["smoothed_y"] for r in sorted(out.collect(), key=lambda r: r["id"])]


def test_savgol_weights_are_exact():
    w = savgol_weights(5, 2)
    assert np.allclose(np.array(w) * 35, [[31, 9, -3, -5, 3], [9, 13, 12, 6, -5], [-3, 12, 17, 12, -3],
                                          [-5, 6, 12, 13, 9], [3, -5, -3, 9, 31]])
    with pytest.raises(ValueError):
        savgol_weights(4, 2)


def test_known_answers(spark):
    assert _smooth(spark, "moving_average") == pytest.approx([2, 2, 3.333333, 3.666667, 5.333333, 5.666667, 6.5], abs=1e-6)
    assert _smooth(spark, "exponential") == pytest.approx([1, 1.6, 1.72, 2.704, 3.0928, 4.26496, 4.785472], abs=1e-9)
    assert _smooth(spark, "savgol") == pytest.approx(
        [1.114286, 2.342857, 3.285714, 3.628571, 5.371429, 6.085714, 6.228571], abs=1e-6)
    assert _smooth(spark, "kalman") == pytest.approx(
        [1, 2.818347, 2.426406, 3.271529, 3.455708, 4.193372, 4.516881], abs=1e-6)


def test_even_window_covers_one_more_row(spark):
    assert _smooth(spark, "moving_average", window_size=2) == _smooth(spark, "moving_average", window_size=3)


def test_short_curves_pass_through_and_constants_stay(spark):
    assert _smooth(spark, "savgol", ys=[1.0, 5.0, 2.0]) == [1.0, 5.0, 2.0]
    assert _smooth(spark, "spline", ys=[1.0, 5.0, 2.0]) == [1.0, 5.0, 2.0]
    for m in ("moving_average", "exponential", "savgol", "kalman", "spline"):
        assert _smooth(spark, m, ys=[4.0] * 6) == pytest.approx([4.0] * 6)


def test_savgol_reproduces_quadratics(spark):
    ys = [0.5 * i * i - 2 * i + 3 for i in range(8)]
    assert _smooth(spark, "savgol", ys=ys) == pytest.approx(ys)


def test_spline_within_budget():
    x = np.array([0.5, 1, 2, 3, 4, 5, 7, 10.0])
    y = np.array([10, 14, 11, 19, 15, 22, 18, 30.0])
    f = smoothing_spline(x, np.ones(8), y, 0.0, 0.5)
    assert np.sum((f - y) ** 2) == pytest.approx(0.5, rel=1e-6)
    cubic = 0.01 * x ** 3 + x
    assert smoothing_spline(x, np.ones(8), cubic, 0.0, 0.5) == pytest.approx(cubic)


def _roughness(x, g):
    """Integral of the squared second derivative of the natural spline through (x, g)."""
    h = np.diff(x)
    a = np.zeros((len(x), len(x)))
    a[0, 0] = a[-1, -1] = 1
    r = np.zeros(len(x))
    for i in range(1, len(x) - 1):
        a[i, i - 1:i + 2] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        r[i] = 6 * ((g[i + 1] - g[i]) / h[i] - (g[i] - g[i - 1]) / h[i - 1])
    m = np.linalg.solve(a, r)
    return np.sum(h * (m[:-1] ** 2 + m[:-1] * m[1:] + m[1:] ** 2)) / 3


def test_no_curve_within_budget_is_smoother():
    rng = np.random.default_rng(4)
    x, count = np.array([0.5, 1, 2, 3, 5, 7, 10.0]), np.array([1, 3, 2, 1, 1, 4, 1.0])
    mean = rng.normal(50, 4, 7)
    f = smoothing_spline(x, count, mean, 0.2, 3.0)
    assert 0.2 + np.sum(count * (f - mean) ** 2) == pytest.approx(3.0)
    for _ in range(500):
        other = f + rng.normal(0, 0.3, 7)
        off = np.sum(count * (other - mean) ** 2)
        other = mean + (other - mean) * np.sqrt(2.8 / off)
        assert _roughness(x, other) >= _roughness(x, f) * (1 - 1e-9)


def test_spline_gives_equal_x_equal_values(spark):
    xs, ys = [1.0, 1.0, 2.0, 3.0, 4.0, 5.0], [1.0, 1.4, 3.0, 8.0, 2.0, 7.0]
    f = np.array(_smooth(spark, "spline", ys=ys, xs=xs))
    assert f[0] == f[1] and np.sum((f - ys) ** 2) == pytest.approx(0.5)


@pytest.mark.parametrize("method", ["moving_average", "savgol", "exponential", "kalman"])
def test_long_curves_in_blocks_give_the_same_values(spark, monkeypatch, method):
    rng = np.random.default_rng(8)
    rows = [(k, i, float(round(rng.normal(), 1)), None if method == "moving_average" and i == 5 else float(rng.normal()))
            for k, n in (("a", 83), (None, 40), ("c", 9), ("d", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, id int, x double, y double").repartition(6)
    want = {(r.k, r.id): r.smoothed_y for r in smooth_curves(df, ["k"], "y", ["x", "id"], method=method).collect()}
    monkeypatch.setattr(smooth, "LONG_CURVE", 20)
    monkeypatch.setattr(smooth, "BLOCK_ROWS", 7)
    got = smooth_curves(df, ["k"], "y", ["x", "id"], method=method).collect()
    assert len(got) == len(rows) and {(r.k, r.id): r.smoothed_y for r in got} == pytest.approx(want)


def test_unknown_method(spark):
    df = spark.createDataFrame([("c", 1.0)], "k string, y double")
    with pytest.raises(ValueError):
        smooth_curves(df, ["k"], "y", ["y"], method="loess")


def test_yoy_drops_first_and_zero_previous(spark):
    rows = [("s", 1, 100.0), ("s", 2, 110.0), ("s", 3, 0.0), ("s", 4, 5.0), ("s", 5, None), ("s", 6, 6.0)]
    df = spark.createDataFrame(rows, "series string, pos int, v double")
    got = {r.pos: r.yoy for r in yoy_rates(df, ["series"], ["pos"], "v", "yoy").collect()}
    assert got == {2: pytest.approx(10.0), 3: pytest.approx(-100.0)}


def test_exponential_blocks_chain_like_the_recursion(spark):
    rng = np.random.default_rng(11)
    rows = []
    for curve, n in (("a", 23), ("b", 1), ("c", 7)):
        ys = rng.normal(size=n).round(4)
        rows += [(curve, i, float(y)) for i, y in enumerate(ys)]
    df = spark.createDataFrame(rows, "k string, id int, y double").repartition(5)
    got = {(r.k, r.id): r.smoothed_y for r in exponential_rows(df, ["k"], "y", ["id"], 0.3, block_size=3).collect()}
    for curve in ("a", "b", "c"):
        ys = [y for k, _, y in rows if k == curve]
        s = [ys[0]]
        for v in ys[1:]:
            s.append(0.3 * v + 0.7 * s[-1])
        assert [got[(curve, i)] for i in range(len(ys))] == pytest.approx(s, rel=1e-12, abs=1e-12)


def test_kalman_blocks_chain_like_the_recursion(spark):
    rng = np.random.default_rng(5)
    rows = []
    for curve, n in (("a", 17), ("b", 1), ("c", 4)):
        ys = rng.normal(size=n).round(4)
        rows += [(curve, i, float(y)) for i, y in enumerate(ys)]
    df = spark.createDataFrame(rows, "k string, id int, y double").repartition(3)
    got = {(r.k, r.id): r.smoothed_y for r in kalman_rows(df, ["k"], "y", ["id"], block_size=3).collect()}
    for curve in ("a", "b", "c"):
        ys = [y for k, _, y in rows if k == curve]
        x, p, s = ys[0], 1.0, [ys[0]]
        for v in ys[1:]:
            pp = p + 0.001
            g = pp / (pp + 0.1)
            x = x + g * (v - x)
            p = (1 - g) * pp
            s.append(x)
        assert [got[(curve, i)] for i in range(len(ys))] == pytest.approx(s, rel=1e-12, abs=1e-12)


def test_filters_gather_results_in_chunks(spark):
    lengths = {"a": 63, "b": 64, "c": 65, "d": 200}
    rows = [(k, i, float(i * i % 17)) for k, n in lengths.items() for i in range(n)]
    df = spark.createDataFrame(rows, "k string, id int, y double").repartition(3)
    out = exponential_rows(df, ["k"], "y", ["id"], 0.3)
    got = {(r.k, r.id): r.smoothed_y for r in out.collect()}
    for k, n in lengths.items():
        s = 0.0
        for i in range(n):
            s = 0.3 * (i * i % 17) + (1 - 0.3) * s if i else 0.0
            assert got[(k, i)] == s
    # The state that is copied at each row holds the results of one slice, not of the whole curve.
    for smoothed in (out, kalman_rows(df, ["k"], "y", ["id"])):
        assert "slice(_rows" in smoothed._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("filtered", [exponential_rows, kalman_rows])
def test_filters_shuffle_short_curves_once(spark, filtered):
    points = ((2, 2.0), (1, 1.0), (1, 1.0), (None, 5.0), (0, 3.0))
    rows = [(k, i, y) for k in ("a", None, "b") for i, y in points]
    df = spark.createDataFrame(rows, "k string, id int, y double").repartition(3)
    out = filtered(df, ["k"], "y", ["id"])
    assert len(out.collect()) == len(rows)
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    # Curves in blocks of two and whole ones of the same table: the same values.
    mixed = filtered(df.unionByName(spark.createDataFrame([("c", 1, 4.0)], df.schema)), ["k"], "y", ["id"], block_size=2)
    key = lambda r: (r.k or "", -1 if r.id is None else r.id)
    got = sorted((r for r in mixed.collect() if r.k != "c"), key=key)
    assert [r.smoothed_y for r in got] == pytest.approx([r.smoothed_y for r in sorted(out.collect(), key=key)])
    assert filtered(df.limit(0), ["k"], "y", ["id"]).isEmpty()
