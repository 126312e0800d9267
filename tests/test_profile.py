import numpy as np
import pytest

from curvesmith.operators import profile


def test_histogram_edges_and_empty_bins(spark):
    vals = [0.0, 1.0, 2.0, 2.5, 10.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = sorted(profile.histogram(df, "v", 4).collect())
    assert [r["count"] for r in rows] == [3, 1, 0, 1]
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 10.0
    assert sum(r["count"] for r in rows) == 5


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in profile.histogram(df, "v").collect()] == [(1, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert profile.histogram(empty, "v").collect() == []


def test_histogram_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.normal(size=500).round(3))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / 10
    want = [sum(1 for v in vals if lo + i * w <= v < lo + (i + 1) * w or (i == 9 and v == hi)) for i in range(10)]
    assert [r["count"] for r in sorted(profile.histogram(df, "v").collect())] == want


def test_column_profile_and_counts(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (float("nan"), None), (3.0, "A ")], "v double, c string")
    p = profile.column_profile(df, ["v"], "t").first()
    assert (p.non_null_count, p.null_count, p.null_pct) == (3, 1, 25.0)
    assert p.mean == 2.0 and p.min == 1.0 and p.max == 3.0 and p.stddev == pytest.approx(np.std([1, 3], ddof=1))
    counts = {(r.column_name, r.value): r["count"] for r in profile.category_counts(df, ["c"]).collect()}
    assert counts == {("c", "a"): 2, ("c", None): 1, ("c", "A "): 1}


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=50)
    b = a * 2 + rng.normal(size=50)
    rows = [(float(x), float(y), 1.0) for x, y in zip(a, b)] + [(None, 1.0, 1.0), (float("nan"), 2.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.column_a, r.column_b): (r.n, r.correlation) for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")][0] == 50
    assert got[("a", "b")][1] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert got[("a", "c")][1] is None


def test_fit_metrics(spark):
    df = spark.createDataFrame([("s", 1.0, 1.5), ("s", 2.0, 2.0), ("t", 1.0, 1.0)], "k string, q double, f double")
    got = {r.k: r for r in profile.fit_metrics(df, ["k"], "f", "q").collect()}
    assert got["s"].mse == pytest.approx(0.125) and got["s"].max_error == 0.5
    assert got["s"].r_squared == pytest.approx(1 - 0.125 / 0.25)
    assert got["t"].r_squared is None
