import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curvesmith.operators.interpolate import curve_values, extrapolate, interpolate
from curvesmith.operators.knots import curve_knots


def dense_not_a_knot(x, y, t):
    """Brute force: solve the not-a-knot spline as a dense linear system in the slopes."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    n = len(x)
    if n == 1:
        return [None] * len(t)
    h = np.diff(x)
    d = np.diff(y) / h
    if n == 2:
        s = np.array([d[0], d[0]])
    else:
        a = np.zeros((n, n))
        r = np.zeros(n)
        for i in range(1, n - 1):
            a[i, i - 1], a[i, i], a[i, i + 1] = h[i], 2 * (h[i - 1] + h[i]), h[i - 1]
            r[i] = 3 * (h[i] * d[i - 1] + h[i - 1] * d[i])
        if n == 3:
            a[0, 0], a[0, 1], r[0] = 1, 1, 2 * d[0]
            a[2, 1], a[2, 2], r[2] = 1, 1, 2 * d[1]
        else:
            # Not-a-knot: third derivatives agree across the second and the second-last knots.
            a[0, 0] = 1 / h[0] ** 2
            a[0, 1] = 1 / h[0] ** 2 - 1 / h[1] ** 2
            a[0, 2] = -1 / h[1] ** 2
            r[0] = 2 * (d[0] / h[0] ** 2 - d[1] / h[1] ** 2)
            a[-1, -3] = 1 / h[-2] ** 2
            a[-1, -2] = 1 / h[-2] ** 2 - 1 / h[-1] ** 2
            a[-1, -1] = -1 / h[-1] ** 2
            r[-1] = 2 * (d[-2] / h[-2] ** 2 - d[-1] / h[-1] ** 2)
        s = np.linalg.solve(a, r)
    out = []
    for tv in t:
        j = int(np.clip(np.searchsorted(x, tv, side="right") - 1, 0, n - 2))
        u = tv - x[j]
        out.append(y[j] + s[j] * u + (3 * d[j] - 2 * s[j] - s[j + 1]) * u * u / h[j]
                   + (s[j] + s[j + 1] - 2 * d[j]) * u ** 3 / h[j] ** 2)
    return out


def _values(spark, rows, grid, method="cubic_spline"):
    df = spark.createDataFrame(rows, "k string, x double, y double")
    out = curve_values(curve_knots(df, ["k"], "x", "y"), grid, method=method)
    return {r["k"]: r["values"] for r in out.collect()}


def test_known_spline_values(spark):
    x = [0.0, 1.0, 2.0, 4.0, 7.0, 8.0]
    y = [1.0, 3.0, 2.0, 5.0, 4.0, 7.0]
    got = _values(spark, [("a", a, b) for a, b in zip(x, y)], [-1, 0.5, 3, 5.5, 9])["a"]
    assert got == pytest.approx([-10.921348, 2.807584, 3.210674, 4.405197, 14.831461], abs=1e-6)


def test_linear_and_log_linear_known_values(spark):
    rows = [("a", 1.0, 0.1), ("a", 2.0, 0.2), ("a", 3.0, 0.3)]
    assert _values(spark, rows, [1.5, 2.5, 0, 4], "linear")["a"] == pytest.approx([0.15, 0.25, 0.1, 0.3])
    assert _values(spark, rows, [1.5, 2.5], "log_linear")["a"] == pytest.approx([0.141421, 0.244949], abs=1e-6)
    assert _values(spark, rows, [1.5, 2.5], "cubic_spline")["a"] == pytest.approx([0.15, 0.25])


def test_rate_and_credit_known_answers(spark):
    ir = [("ir", 1.0, 0.02), ("ir", 3.0, 0.025), ("ir", 6.0, 0.03), ("ir", 12.0, 0.035)]
    cr = [("cr", 1.0, 50.0), ("cr", 2.0, 60.0), ("cr", 3.0, 70.0), ("cr", 5.0, 80.0)]
    assert _values(spark, ir, [2, 9, 18])["ir"] == pytest.approx([0.0226936, 0.0329697, 0.0406061], abs=1e-7)
    assert _values(spark, cr, [7, 10])["cr"] == pytest.approx([60.0, -70.0], abs=1e-9)


def test_short_curves_and_bad_points(spark):
    rows = [("one", 1.0, 5.0), ("two", 1.0, 1.0), ("two", 3.0, 2.0),
            ("nan", 1.0, float("nan")), ("nan", 2.0, 4.0), ("null", None, 1.0), ("null", 2.0, 3.0)]
    got = _values(spark, rows, [0.0, 2.0])
    assert got["one"] == [None, None]
    assert got["two"] == pytest.approx([0.5, 1.5])
    assert got["nan"] == [None, None] and got["null"] == [None, None]
    lin = _values(spark, rows, [0.0, 2.0], "linear")
    assert lin["one"] == [5.0, 5.0] and lin["nan"] == [4.0, 4.0]


def test_repeated_x_is_averaged(spark):
    rows = [("a", 1.0, 1.0), ("a", 1.0, 3.0), ("a", 2.0, 4.0)]
    assert _values(spark, rows, [1.0, 1.5], "linear")["a"] == pytest.approx([2.0, 3.0])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.floats(-50, 50)), min_size=1, max_size=9,
                unique_by=lambda p: p[0]))
def test_spline_matches_dense_solve(spark, pts):
    pts = sorted(pts)
    x = [p[0] / 4.0 for p in pts]
    y = [p[1] for p in pts]
    grid = [-1.0, 0.3, 2.2, 5.0, 11.0]
    got = _values(spark, [("c", a, b) for a, b in zip(x, y)], grid)["c"]
    want = dense_not_a_knot(x, y, grid)
    if want[0] is None:
        assert got == [None] * len(grid)
    else:
        assert got == pytest.approx(want, rel=1e-7, abs=1e-7)


def test_spline_reproduces_cubic_and_passes_through_knots(spark):
    x = [0.0, 0.5, 1.5, 2.0, 4.0]
    def f(v):
        return 2 - v + 0.5 * v ** 2 - 0.25 * v ** 3

    got = _values(spark, [("c", a, f(a)) for a in x], [-1, 0.25, 1, 3, 5] + x)["c"]
    assert got == pytest.approx([f(v) for v in [-1, 0.25, 1, 3, 5] + x], abs=1e-9)


def test_partitioning_does_not_change_results(spark):
    rows = [(f"k{i % 7}", float(i % 11), float((i * 37) % 13)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    a = curve_values(curve_knots(df, ["k"], "x", "y"), [0.5, 3.3]).collect()
    b = curve_values(curve_knots(df.repartition(13).orderBy("y"), ["k"], "x", "y"), [0.5, 3.3]).collect()
    for ra, rb in zip(sorted(a, key=lambda r: r["k"]), sorted(b, key=lambda r: r["k"])):
        assert ra["values"] == pytest.approx(rb["values"], rel=1e-12)


def test_long_form_and_extrapolation_modes(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 3.0), ("a", 4.0, 4.0), ("b", 2.0, 7.0)],
                               "k string, x double, y double")
    k = curve_knots(df, ["k"], "x", "y")
    long = {(r.k, r.t): r.v for r in interpolate(k, [1.0, 3.0], x_name="t", y_name="v").collect()}
    assert long[("b", 1.0)] is None and long[("a", 1.0)] == pytest.approx(1.0)
    flat = {(r.k, r.t): (r.v, r.is_extrapolated) for r in
            extrapolate(k, [0.0, 3.0, 5.0], x_name="t", y_name="v", mode="flat").collect()}
    assert flat[("a", 0.0)] == (1.0, True) and flat[("a", 5.0)] == (4.0, True)
    assert flat[("a", 3.0)][1] is False and flat[("b", 0.0)] == (7.0, True)
    lin = {(r.k, r.t): r.v for r in extrapolate(k, [0.0, 5.0], x_name="t", y_name="v", mode="linear").collect()}
    assert lin[("a", 0.0)] == pytest.approx(-1.0) and lin[("a", 5.0)] == pytest.approx(4.5)
    assert lin[("b", 5.0)] == 7.0
    nul = {(r.k, r.t): r.v for r in extrapolate(k, [0.0, 2.0], x_name="t", y_name="v", mode="null").collect()}
    assert nul[("a", 0.0)] is None and nul[("a", 2.0)] == pytest.approx(3.0)
    with pytest.raises(ValueError):
        extrapolate(k, [1.0], x_name="t", y_name="v", mode="cubic")


def test_a_spline_is_worked_out_once_and_not_for_each_target(spark):
    k = curve_knots(spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 3.0), (1, 4.0, 1.0)], "k int, x double, y double"), ["k"], "x", "y")
    values = curve_values(k, [1.25, 3.5])
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    pieces, targets = plan.index("named_struct(x0"), plan.index("[1.25,3.5]")
    assert pieces < targets
    assert values.first()["values"] == pytest.approx(dense_not_a_knot([1, 2, 4], [2, 3, 1], [1.25, 3.5]))
