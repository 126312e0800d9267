"""Interpolation of many curves at once, written as Spark higher-order functions.

A curve is a sorted array of knots ``struct(x, y)`` (see ``curve_knots``). The fits below
work on that array inside the JVM: no row leaves Spark, no Python runs, and every curve is
fitted independently, so a bad curve yields NULLs instead of failing the others.

The cubic spline is the not-a-knot spline (de Boor): with two knots it is the line and with
three the parabola through them. Slopes come from a tridiagonal system solved by one forward
and one backward fold (Thomas algorithm); the end pieces extend beyond the knots.

The expressions are written as Spark SQL text and handed to Spark in one call per stage:
built node by node from Python they would cost thousands of round trips to the JVM per
query plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METHODS = ("cubic_spline", "linear", "log_linear")
EXTRAPOLATION_MODES = ("native", "flat", "linear", "null")


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def lit(v: float) -> str:
    """A double literal in SQL text."""
    return f"CAST({float(v)!r} AS DOUBLE)"


def at(arr: str, i: str) -> str:
    """0-based element of an array, NULL when out of range (safe under ANSI mode)."""
    return f"(CASE WHEN ({i}) >= 0 THEN try_element_at({arr}, ({i}) + 1) END)"


def grid_sql(grid: Sequence[float]) -> str:
    return "array(" + ", ".join(lit(g) for g in grid) + ")"


def model_sql(knots: str) -> str:
    """``struct(xs, ys)``: the knot coordinates, the first stage of a fit."""
    return f"named_struct('xs', transform({knots}, ke -> ke.x), 'ys', transform({knots}, ke -> ke.y))"


def secants_sql(m: str) -> str:
    """Add spacings ``h`` and secant slopes ``d`` to ``struct(xs, ys)``; NULL under two knots."""
    xs, ys = f"{m}.xs", f"{m}.ys"
    idx = f"sequence(0, size({xs}) - 2)"
    h = f"transform({idx}, ki -> element_at({xs}, ki + 2) - element_at({xs}, ki + 1))"
    d = (f"transform({idx}, ki -> (element_at({ys}, ki + 2) - element_at({ys}, ki + 1)) "
         f"/ (element_at({xs}, ki + 2) - element_at({xs}, ki + 1)))")
    return (f"named_struct('xs', {xs}, 'ys', {ys}, 'h', CASE WHEN size({xs}) >= 2 THEN {h} END, "
            f"'d', CASE WHEN size({xs}) >= 2 THEN {d} END)")


def slopes_sql(m: str) -> str:
    """Knot slopes of the not-a-knot spline from ``struct(xs, ys, h, d)``."""
    h, d, n = f"{m}.h", f"{m}.d", f"size({m}.xs)"
    last = f"({n} - 1)"
    h0, h1, d0, d1 = at(h, "0"), at(h, "1"), at(d, "0"), at(d, "1")
    hl, hl2 = at(h, f"{last} - 1"), at(h, f"{last} - 2")
    dl, dl2 = at(d, f"{last} - 1"), at(d, f"{last} - 2")
    him1, hi, dim1, di = at(h, "ki - 1"), at(h, "ki"), at(d, "ki - 1"), at(d, "ki")

    def row(a, b, c, r):
        return f"named_struct('a', {a}, 'b', {b}, 'c', {c}, 'r', {r})"

    two, three = lit(2.0), lit(3.0)
    zero, one = lit(0.0), lit(1.0)
    inner = row(hi, f"{two} * ({him1} + {hi})", him1, f"{three} * ({hi} * {dim1} + {him1} * {di})")
    # Three knots: both end rows say the slopes around each interval average its secant.
    first3 = row(zero, one, one, f"{two} * {d0}")
    last3 = row(one, one, zero, f"{two} * {dl}")
    # Four or more knots: the not-a-knot end conditions reduced to two unknowns.
    first = row(zero, h1, f"{h0} + {h1}",
                f"(({three} * {h0} + {two} * {h1}) * {h1} * {d0} + {h0} * {h0} * {d1}) / ({h0} + {h1})")
    lastr = row(f"{hl} + {hl2}", hl2, zero,
                f"(({three} * {hl} + {two} * {hl2}) * {hl2} * {dl} + {hl} * {hl} * {dl2}) / ({hl} + {hl2})")
    rows = (f"transform(sequence(0, {last}), ki -> CASE WHEN ki = 0 AND {n} = 3 THEN {first3} "
            f"WHEN ki = {last} AND {n} = 3 THEN {last3} WHEN ki = 0 THEN {first} "
            f"WHEN ki = {last} THEN {lastr} ELSE {inner} END)")
    pc = f"coalesce(try_element_at(kacc, -1).c, {zero})"
    pr = f"coalesce(try_element_at(kacc, -1).r, {zero})"
    den = f"(ke.b - ke.a * {pc})"
    fwd = (f"aggregate({rows}, CAST(array() AS array<struct<c:double,r:double>>), (kacc, ke) -> "
           f"array_append(kacc, named_struct('c', try_divide(ke.c, {den}), "
           f"'r', try_divide(ke.r - ke.a * {pr}, {den}))))")
    solved = (f"aggregate(reverse({fwd}), CAST(array() AS array<double>), (kacc, ke) -> "
              f"array_prepend(kacc, ke.r - ke.c * coalesce(try_element_at(kacc, 1), {zero})))")
    return f"CASE WHEN {n} = 2 THEN array({d0}, {d0}) WHEN {n} >= 3 THEN {solved} END"


def pieces_sql(m: str) -> str:
    """``struct(xs, pieces)`` from ``struct(xs, ys, h, d, s)``; piece j is the cubic on
    [x[j], x[j+1]] as ``struct(x0, c0, c1, c2, c3)``."""
    xs, ys, h, d, s = (f"{m}.{f}" for f in ("xs", "ys", "h", "d", "s"))
    two, three = lit(2.0), lit(3.0)
    hj, dj, sj, sj1 = at(h, "kj"), at(d, "kj"), at(s, "kj"), at(s, "kj + 1")
    piece = (f"named_struct('x0', {at(xs, 'kj')}, 'c0', {at(ys, 'kj')}, 'c1', {sj}, "
             f"'c2', ({three} * {dj} - {two} * {sj} - {sj1}) / {hj}, "
             f"'c3', ({sj} + {sj1} - {two} * {dj}) / ({hj} * {hj}))")
    pieces = f"CASE WHEN size({xs}) >= 2 THEN transform(sequence(0, size({xs}) - 2), kj -> {piece}) END"
    return f"named_struct('xs', {xs}, 'pieces', {pieces})"


def segment_sql(xs: str, t: str) -> str:
    """Index j of the last knot with x <= t, clamped to 0 .. n-2."""
    return f"least(greatest(size(filter({xs}, kx -> kx <= {t})) - 1, 0), size({xs}) - 2)"


def horner_sql(p: str, t: str) -> str:
    u = f"({t} - {p}.x0)"
    return f"({p}.c0 + {u} * ({p}.c1 + {u} * ({p}.c2 + {u} * {p}.c3)))"


def spline_at_sql(spline: str, t: str) -> str:
    """Value of a fitted spline at t; NULL for fewer than two knots or a NULL t."""
    return horner_sql(at(f"{spline}.pieces", segment_sql(f"{spline}.xs", t)), t)


def spline_grid_sql(spline: str, grid: str) -> str:
    """Values of a fitted spline at every element of an array of targets.

    The spline is bound to a variable first: written into the loop over the targets, Spark would
    work out all its pieces again for each target.
    """
    located = (f"transform({grid}, kt -> named_struct('t', kt, 'p', "
               f"{at('ks.pieces', segment_sql('ks.xs', 'kt'))}))")
    return f"element_at(transform(array({spline}), ks -> transform({located}, kl -> {horner_sql('kl.p', 'kl.t')})), 1)"


def fit_spline(df: DataFrame, knots_col: str = "knots", out: str = "spline") -> DataFrame:
    """Add ``out``: the fitted spline of every row's knots as ``struct(xs, pieces)``.

    ``pieces[j]`` holds the cubic on [x[j], x[j+1]] as ``struct(x0, c0, c1, c2, c3)``
    with value ``c0 + c1*u + c2*u^2 + c3*u^3`` at ``u = t - x0``. The fit is staged over
    projections so each fold runs once per curve; evaluation is then one segment lookup
    and a Horner step per target. ``pieces`` is NULL for fewer than two knots.
    """
    m = q(out)
    staged = df.withColumn(out, F.expr(model_sql(q(knots_col))))
    staged = staged.withColumn(out, F.expr(secants_sql(m)))
    staged = staged.withColumn(out, F.expr(
        f"named_struct('xs', {m}.xs, 'ys', {m}.ys, 'h', {m}.h, 'd', {m}.d, 's', {slopes_sql(m)})"))
    return staged.withColumn(out, F.expr(pieces_sql(m)))


def _linear_located_sql(xs: str, ys: str, t: str, j: str, log: bool) -> str:
    x0, x1, y0, y1 = at(xs, j), at(xs, f"{j} + 1"), at(ys, j), at(ys, f"{j} + 1")
    w = f"(({t} - {x0}) / ({x1} - {x0}))"
    if log:
        inside = f"exp(ln({y0}) + (ln({y1}) - ln({y0})) * {w})"
    else:
        inside = f"({y0} + ({y1} - {y0}) * {w})"
    return (f"CASE WHEN size({xs}) = 0 THEN CAST(NULL AS DOUBLE) WHEN size({xs}) = 1 THEN element_at({ys}, 1) "
            f"WHEN {t} <= element_at({xs}, 1) THEN element_at({ys}, 1) "
            f"WHEN {t} >= element_at({xs}, -1) THEN element_at({ys}, -1) ELSE {inside} END")


def linear_sql(xs: str, ys: str, t: str, *, log: bool = False) -> str:
    """Piecewise linear value at t over knot arrays (in ln y when ``log``), flat beyond the ends.

    A one-knot curve is constant. A target equal to a knot returns that knot's y.
    """
    return _linear_located_sql(xs, ys, t, segment_sql(xs, t), log)


def linear_grid_sql(xs: str, ys: str, grid: str, *, log: bool = False) -> str:
    """Piecewise linear values at every element of an array of targets."""
    located = f"transform({grid}, kt -> named_struct('t', kt, 'j', {segment_sql(xs, 'kt')}))"
    return f"transform({located}, kl -> {_linear_located_sql(xs, ys, 'kl.t', 'kl.j', log)})"


def spline_model(knots: str) -> Column:
    """``struct(xs, ys)`` of the knots column named ``knots``."""
    return F.expr(model_sql(q(knots)))


def check_method(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"unknown interpolation method {method!r}; expected one of {METHODS}")
    return method


def curve_values(df: DataFrame, grid: Sequence[float], *, method: str = "cubic_spline",
                 knots_col: str = "knots", out: str = "values") -> DataFrame:
    """Add ``out``: an array with each curve's value at every grid point, in grid order.

    Keeping one row per curve (rather than one per grid point) lets a later pivot aggregate
    whole curves; ``explode_grid`` turns the array into long rows when needed.
    """
    check_method(method)
    g = grid_sql(grid)
    if method == "cubic_spline":
        fitted = fit_spline(df, knots_col, "_spline")
        return fitted.withColumn(out, F.expr(spline_grid_sql("`_spline`", g))).drop("_spline")
    staged = df.withColumn("_m", F.expr(model_sql(q(knots_col))))
    vals = linear_grid_sql("`_m`.xs", "`_m`.ys", g, log=method == "log_linear")
    return staged.withColumn(out, F.expr(vals)).drop("_m")


def explode_grid(df: DataFrame, grid: Sequence[float], x_name: str, y_name: str,
                 values_col: str = "values") -> DataFrame:
    """One row per curve and grid point from a ``curve_values`` array."""
    pairs = F.expr(f"inline(zip_with({grid_sql(grid)}, {q(values_col)}, "
                   f"(kx, ky) -> named_struct('_gx', kx, '_gy', ky)))")
    out = df.select("*", pairs).drop(values_col)
    return out.withColumnRenamed("_gx", x_name).withColumnRenamed("_gy", y_name)


def interpolate(knots_df: DataFrame, grid: Sequence[float], *, x_name: str, y_name: str,
                method: str = "cubic_spline", knots_col: str = "knots") -> DataFrame:
    """Resample every curve at ``grid``: one row per curve and grid point.

    Keeps every column of ``knots_df`` except the knots themselves.
    """
    vals = curve_values(knots_df, grid, method=method, knots_col=knots_col)
    return explode_grid(vals.drop(knots_col, "n_knots"), grid, x_name, y_name)


def extrapolate(knots_df: DataFrame, grid: Sequence[float], *, x_name: str, y_name: str,
                mode: str = "native", knots_col: str = "knots") -> DataFrame:
    """Spline values at ``grid`` with a rule for targets outside the quoted range.

    Adds ``is_extrapolated``. Inside the knots the value is the not-a-knot spline; outside it
    is, by ``mode``: ``native`` the spline's end piece, ``flat`` the nearer end knot's y,
    ``linear`` the line through the two knots at that end (one knot: its y), ``null`` NULL.
    """
    if mode not in EXTRAPOLATION_MODES:
        raise ValueError(f"unknown extrapolation mode {mode!r}; expected one of {EXTRAPOLATION_MODES}")
    fitted = fit_spline(knots_df, knots_col, "_spline")
    k = q(knots_col)
    first, last = f"element_at({k}, 1)", f"element_at({k}, -1)"
    second, before_last = f"element_at({k}, 2)", f"element_at({k}, -2)"
    below, above = f"(kt < {first}.x)", f"(kt > {last}.x)"
    inside = spline_at_sql("`_spline`", "kt")
    if mode == "native":
        outside = inside
    elif mode == "flat":
        outside = f"CASE WHEN {below} THEN {first}.y ELSE {last}.y END"
    elif mode == "linear":
        lo = f"{first}.y + (kt - {first}.x) * ({second}.y - {first}.y) / ({second}.x - {first}.x)"
        hi = f"{last}.y + (kt - {last}.x) * ({last}.y - {before_last}.y) / ({last}.x - {before_last}.x)"
        outside = f"CASE WHEN size({k}) = 1 THEN {first}.y WHEN {below} THEN {lo} ELSE {hi} END"
    else:
        outside = "CAST(NULL AS DOUBLE)"
    value = (f"named_struct('x', kt, 'y', CASE WHEN {below} OR {above} THEN {outside} ELSE {inside} END, "
             f"'e', {below} OR {above})")
    rows = F.expr(f"inline(transform({grid_sql(grid)}, kt -> {value}))")
    out = fitted.select(*[c for c in knots_df.columns if c not in (knots_col, "n_knots")], rows)
    return (out.withColumnRenamed("x", x_name).withColumnRenamed("y", y_name)
            .withColumnRenamed("e", "is_extrapolated"))
