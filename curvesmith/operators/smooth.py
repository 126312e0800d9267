"""Smoothers for many curves at once.

Moving averages and Savitzky-Golay filters run as window functions over a curve's rows. The
exponential and Kalman filters are linear recursions over a curve's gathered rows. Curves of more
than one block run as two-level scans: each block of positions is filtered from a zero state and
block ends are chained per curve. Curves of over
LONG_CURVE rows are numbered from a global sort and cut into blocks that share the few rows
around their borders, so no task sorts or holds a whole long curve. The smoothing spline is
solved on one row per curve and tenor. Every result depends only on the curve's own
rows - never on how the input was split into partitions or batches.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from curvesmith.functions.numeric import col_of
from curvesmith.sources.workspace import staged

# Rows that one task may sort for one curve.
LONG_CURVE = 1_000_000
BLOCK_ROWS = 65_536
# Rows whose results a recursion gathers at a time.
CHUNK_ROWS = 64
SMOOTHING_METHODS = ("moving_average", "exponential", "savgol", "spline", "kalman")


# ---------------------------------------------------------------- Savitzky-Golay weights
def savgol_weights(window_length: int = 5, polyorder: int = 2) -> list[list[float]]:
    """Least-squares projection matrix of a window: row r gives the fitted value at r.

    Built exactly with rational arithmetic, so (5, 2) gives (-3, 12, 17, 12, -3)/35 for the
    centre row and (31, 9, -3, -5, 3)/35, (9, 13, 12, 6, -5)/35 for the first two.
    """
    if window_length % 2 != 1 or window_length < 1:
        raise ValueError("window_length must be a positive odd number")
    if not 0 <= polyorder < window_length:
        raise ValueError("polyorder must be below window_length")
    h = window_length // 2
    a = [[Fraction(p) ** k for k in range(polyorder + 1)] for p in range(-h, h + 1)]
    m = polyorder + 1
    ata = [[sum(a[r][i] * a[r][j] for r in range(window_length)) for j in range(m)] for i in range(m)]
    inv = _invert(ata)
    proj = [
        [sum(a[r][i] * inv[i][j] * a[c][j] for i in range(m) for j in range(m)) for c in range(window_length)]
        for r in range(window_length)
    ]
    return [[float(v) for v in row] for row in proj]


def _invert(mat: list[list[Fraction]]) -> list[list[Fraction]]:
    n = len(mat)
    aug = [row[:] + [Fraction(int(i == j)) for j in range(n)] for i, row in enumerate(mat)]
    for col in range(n):
        piv = next(r for r in range(col, n) if aug[r][col] != 0)
        aug[col], aug[piv] = aug[piv], aug[col]
        pv = aug[col][col]
        aug[col] = [v / pv for v in aug[col]]
        for r in range(n):
            if r != col and aug[r][col] != 0:
                f = aug[r][col]
                aug[r] = [a - f * b for a, b in zip(aug[r], aug[col])]
    return [row[n:] for row in aug]


def _lit(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def savgol_sql(values: str, window_length: int = 5, polyorder: int = 2) -> str:
    """Savitzky-Golay smoothing of an array (SQL text) in its order.

    Inner positions get the centre row of the window's fit; the first and last
    ``window_length // 2`` positions use the fit of the first or last full window. Arrays
    shorter than the window are returned unchanged.
    """
    w = savgol_weights(window_length, polyorder)
    size, h = window_length, window_length // 2
    n = f"size({values})"

    def dot(row, start):
        return " + ".join(f"{_lit(wk)} * try_element_at({values}, {start} + {k + 1})" for k, wk in enumerate(row))

    branches = [f"WHEN kp = {r} THEN {dot(w[r], '0')}" for r in range(h)]
    branches += [f"WHEN kp = {n} - {size} + {r} THEN {dot(w[r], f'({n} - {size})')}" for r in range(h + 1, size)]
    smooth = f"CASE {' '.join(branches)} ELSE {dot(w[h], '(kp - ' + str(h) + ')')} END"
    return f"CASE WHEN {n} < {size} THEN {values} ELSE transform(sequence(0, {n} - 1), kp -> {smooth}) END"


def savgol_array(values: str, window_length: int = 5, polyorder: int = 2) -> Column:
    """``savgol_sql`` as a Column over the array given as SQL text."""
    return F.expr(savgol_sql(values, window_length, polyorder))


# ---------------------------------------------------------------- smoothing spline (NumPy)
def smoothing_spline(x: np.ndarray, count: np.ndarray, mean: np.ndarray, within: float, budget: float) -> np.ndarray | None:
    """The cubic smoothing spline with residual sum of squares <= budget, at distinct rising ``x``.

    ``count`` rows with this ``mean`` lie at each x, and ``within`` is the sum of all rows' squared
    distances from their mean: no more is needed of the rows. If the least-squares cubic polynomial
    meets the budget it is the answer. Otherwise the Reinsch spline: minimise the integral of f''^2
    subject to RSS = budget. None for fewer than four x.
    """
    if len(x) < 4:
        return None
    sw = np.sqrt(count)
    powers = np.vander((x - x[0]) / (x[-1] - x[0]), 4)
    poly = powers @ np.linalg.lstsq(powers * sw[:, None], mean * sw, rcond=None)[0]
    if within + float(np.sum(count * (mean - poly) ** 2)) <= budget:
        return poly
    target = budget - within
    if target <= 0:
        return mean
    n, h = len(x), np.diff(x)
    # Q: n x (n-2) second-difference operator; T: (n-2) x (n-2) tridiagonal Gram matrix.
    qm, tm, j = np.zeros((n, n - 2)), np.zeros((n - 2, n - 2)), np.arange(n - 2)
    qm[j, j], qm[j + 1, j], qm[j + 2, j] = 1 / h[:-1], -1 / h[:-1] - 1 / h[1:], 1 / h[1:]
    tm[j, j] = (h[:-1] + h[1:]) / 3
    tm[j[:-1], j[1:]] = tm[j[1:], j[:-1]] = h[1:-1] / 6
    k = qm @ np.linalg.solve(tm, qm.T)
    b = k / np.outer(sw, sw)
    lam, vec = np.linalg.eigh((b + b.T) / 2.0)
    lam = np.clip(lam, 0.0, None)
    z = vec.T @ (sw * mean)

    def rss(log_l: np.ndarray) -> np.ndarray:
        lv = np.exp(log_l)[:, None]
        f = lv * lam / (1.0 + lv * lam)
        return np.sum((f * z) ** 2, axis=1)

    lo, hi = -80.0, 80.0
    if rss(np.array([hi]))[0] <= target:
        g = vec @ (z / (1.0 + np.exp(hi) * lam)) / sw
        return g
    # RSS rises with the penalty weight: bracket the budget on a grid of log-weights and
    # refine the bracket, 64 subintervals per round, until it is far below rounding level.
    for _ in range(8):
        grid = np.linspace(lo, hi, 65)
        i = int(np.searchsorted(rss(grid), target))
        lo, hi = grid[max(i - 1, 0)], grid[min(i, 64)]
    lv = np.exp(0.5 * (lo + hi))
    g = vec @ (z / (1.0 + lv * lam)) / sw
    return g


def spline_rows(df: DataFrame, by: Sequence[str], value_col: str, x_col: str, smoothing_factor: float = 0.5,
                out: str | None = None) -> DataFrame:
    """Smoothing spline along ``x_col``, solved per curve on the count, mean and spread of the rows at each x.

    The solution is joined back to the rows, which are never gathered. Curves of fewer than four
    distinct x keep their values. Values and x are neither NULL nor NaN.
    """
    out, by, budget = out or f"smoothed_{value_col}", list(by), float(smoothing_factor)

    @F.pandas_udf(ArrayType(DoubleType()))
    def fit(x: pd.Series, count: pd.Series, mean: pd.Series, within: pd.Series) -> pd.Series:
        return pd.Series([smoothing_spline(*(np.asarray(a, float) for a in curve[:3]), float(np.sum(curve[3])), budget)
                          for curve in zip(x, count, mean, within)])

    v = F.col(value_col).cast("double")
    points = df.groupBy(*by, F.col(x_col).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("m"), (F.var_pop(v) * F.count(F.lit(1))).alias("w"))
    knots = points.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("x", F.col("n").cast("double").alias("n"), "m", "w"))).alias("_p"))
    knots = knots.where(F.size("_p") >= 4)
    knots = knots.withColumn("_s", fit("_p.x", "_p.n", "_p.m", "_p.w"))
    solved = knots.select(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)],
                          F.inline(F.arrays_zip(F.col("_p.x").alias("_x"), F.col("_s"))))
    same = _same_curve(by, "_k") & (F.col(x_col).cast("double") == F.col("_x"))
    return df.join(solved, same, "left").select(*df.columns, F.coalesce("_s", v).alias(out))


# ---------------------------------------------------------------- row-level smoothing
def smooth_curves(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    order: Sequence[str],
    *,
    method: str = "savgol",
    x_col: str | None = None,
    out: str | None = None,
    counted: DataFrame | None = None,
    **params,
) -> DataFrame:
    """Add ``smoothed_<value_col>`` to every row, smoothing each curve in ``order``.

    ``by`` is the curve key. Methods: ``moving_average`` (window_size=3), ``exponential``
    (alpha=0.3), ``savgol`` (window_length=5, polyorder=2), ``spline``
    (smoothing_factor=0.5, along ``x_col``) and ``kalman`` (measurement_noise=0.1,
    process_noise=0.001). Unknown names raise before any plan is built. All but the spline
    first look for curves of over LONG_CURVE rows, which are smoothed in blocks. They count the rows
    of ``counted``, if given: a table with the curve key that has no fewer rows per curve than ``df``
    and is cheaper to read, such as the stored table that ``df`` is derived from.
    """
    if method not in SMOOTHING_METHODS:
        raise ValueError(f"unknown smoothing method {method!r}; expected one of {SMOOTHING_METHODS}")
    out = out or f"smoothed_{value_col}"
    by = list(by)
    if method == "moving_average":
        h = int(params.get("window_size", 3)) // 2
        return _in_windows(df, by, order, h, counted, lambda rows, w, _p, _n: rows.withColumn(out, F.avg(value_col).over(w.rowsBetween(-h, h))))
    if method == "savgol":
        return savgol_rows(df, by, value_col, order, params.get("window_length", 5), params.get("polyorder", 2), out, counted)
    if method == "exponential":
        return exponential_rows(df, by, value_col, order, params.get("alpha", 0.3), out, counted=counted)
    if method == "kalman":
        return kalman_rows(df, by, value_col, order, params.get("measurement_noise", 0.1),
                           params.get("process_noise", 0.001), out, counted=counted)
    if x_col is None:
        raise ValueError("the spline smoother needs x_col")
    return spline_rows(df, by, value_col, x_col, params.get("smoothing_factor", 0.5), out)


def _same_curve(by: Sequence[str], prefix: str) -> Column:
    """Join condition between a curve key and its copy named ``prefix`` and a number; NULL equals NULL."""
    same = F.lit(True)
    for i, b in enumerate(by):
        same = same & F.col(b).eqNullSafe(F.col(f"{prefix}{i}"))
    return same


def _split_by_length(df: DataFrame, by: Sequence[str], counted: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """The rows of curves that one task can sort, and those of longer ones (None if there are none)."""
    if counted is not None and counted.count() <= LONG_CURVE:
        return df, None
    long = (df if counted is None else counted).groupBy(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)]).count().where(F.col("count") > LONG_CURVE)
    if long.isEmpty():
        return df, None
    return df.join(long, _same_curve(by, "_k"), "left_anti"), df.join(long, _same_curve(by, "_k"), "left_semi")


def sorted_positions(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_pos``, each row's place along its curve from 0, and ``_n``, the curve's rows, for curves of any length.

    Rows are sorted over all tasks and stored; each stored piece then needs only the number of
    rows that its curves have in earlier pieces.
    """
    key = [F.col(c) for c in (*by, *order)]
    rows = staged(df.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_at", F.monotonically_increasing_id()), "sorted_curves")
    rows = rows.withColumn("_piece", F.shiftright("_at", 33))
    pieces = rows.groupBy(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)], F.col("_piece").alias("_kp")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    curve = Window.partitionBy(*[f"_k{i}" for i in range(len(by))])
    before = F.sum("_rows").over(curve.orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("*", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(curve).alias("_n"))
    return rows.join(pieces, _same_curve(by, "_k") & (F.col("_piece") == F.col("_kp"))).select(
        *df.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("_pos"), "_n")


def _in_windows(df: DataFrame, by: list[str], order: Sequence[str], reach: int, counted: DataFrame | None, smooth) -> DataFrame:
    """Apply ``smooth(rows, window, position, length)``, which looks at most ``reach`` rows away, along every curve.

    Long curves are cut into blocks; each block gets the rows within reach of its borders too, and
    gives back only its own.
    """
    short, long = _split_by_length(df, by, counted)
    w = Window.partitionBy(*by)
    done = smooth(short, w.orderBy(*order), F.row_number().over(w.orderBy(*order)) - 1, F.count(F.lit(1)).over(w))
    if long is None:
        return done
    size = max(BLOCK_ROWS, reach)
    first, last = (F.floor((F.col("_pos") + d) / F.lit(size)) for d in (-reach, reach))
    copies = sorted_positions(long, by, order).withColumn("_blk", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)))
    blocks = smooth(copies, Window.partitionBy(*by, "_blk").orderBy("_pos"), F.col("_pos"), F.col("_n"))
    return done.unionByName(blocks.where(F.floor(F.col("_pos") / F.lit(size)) == F.col("_blk")).select(*done.columns))


def _recursion(start: dict[str, str], first: dict[str, str], later: dict[str, str]) -> Column:
    """``struct(l, prod)`` after each row of the array ``_rows``, by a recursion given as SQL text per field.

    The state ``st`` begins as ``start``. A row ``kr`` turns it into ``first`` if it is its curve's
    first, else into ``later``. Spark copies the state, with the results in it, at every step, so
    CHUNK_ROWS rows at a time gather theirs apart: long arrays cost little more per row than short ones.
    """
    none = "CAST(array() AS array<struct<l:double,prod:double>>)"

    def state(fields: dict[str, str], outs: str) -> str:
        return f"named_struct({', '.join(f"'{name}', {sql}" for name, sql in fields.items())}, 'outs', {outs})"

    def after(fields: dict[str, str]) -> str:
        return state(fields, f"concat(st.outs, array(named_struct('l', {fields['l']}, 'prod', {fields['prod']})))")

    chunk = f"slice(_rows, {CHUNK_ROWS} * kc + 1, {CHUNK_ROWS})"
    return F.expr(
        f"aggregate(sequence(0, (size(_rows) - 1) DIV {CHUNK_ROWS}), {state(start, none)}, (sc, kc) -> "
        f"aggregate({chunk}, {state({name: f'sc.{name}' for name in start}, none)}, "
        f"(st, kr) -> CASE WHEN _blk = 0 AND kc = 0 AND size(st.outs) = 0 THEN {after(first)} ELSE {after(later)} END, "
        f"st -> {state({name: f'st.{name}' for name in start}, 'concat(sc.outs, st.outs)')})).outs")


def exponential_rows(df: DataFrame, by: Sequence[str], value_col: str, order: Sequence[str],
                     alpha: float = 0.3, out: str | None = None, block_size: int = 4096,
                     counted: DataFrame | None = None) -> DataFrame:
    """Exponential smoothing of each curve's rows, for long curves as a two-level scan.

    A curve of up to ``block_size`` rows is gathered and runs the plain recursion. Longer ones
    are numbered and cut into blocks of ``block_size`` positions. Each block runs the recursion
    from a zero start (the curve's first row starts at its own value); the block ends are then
    chained per curve, and each row adds its block's carried-in value decayed by its distance
    into the block. No array holds more than ``block_size`` rows and blocks of one curve are
    spread over tasks, so a very long curve is neither gathered into one array nor into one task.
    """
    out = out or f"smoothed_{value_col}"
    by = list(by)
    a, keep, one, zero = _lit(alpha), _lit(1.0 - float(alpha)), _lit(1.0), _lit(0.0)
    whole, blocks, rest = _blocks(df, by, order, block_size, counted)
    v = "kr.`" + value_col.replace("`", "``") + "`"
    local = _recursion({"l": zero, "prod": one}, {"l": v, "prod": zero},
                       {"l": f"{a} * {v} + {keep} * st.l", "prod": f"st.prod * {keep}"})
    return _chain_blocks(whole, blocks, local, by, rest, out)


def _blocks(df: DataFrame, by: list[str], order: Sequence[str], block_size: int, counted: DataFrame | None):
    """Curves of up to a block, gathered whole, and the gathered blocks of longer ones (None if there are none).

    ``_rows`` is sorted along the curve and ``_blk`` is the block's place in it, 0 for whole curves.
    """
    rest = [c for c in df.columns if c not in by]

    def whole(rows: DataFrame) -> DataFrame:
        row = F.struct(*dict.fromkeys([*order, *rest]))
        return rows.groupBy(*by).agg(F.sort_array(F.collect_list(row)).alias("_rows")).withColumn("_blk", F.lit(0).cast("long"))

    lengths = (df if counted is None else counted).groupBy(*by).count()
    if lengths.where(F.col("count") > block_size).isEmpty():
        # Few rows of a curve lie in one task, so gathering before the shuffle would save nothing.
        return whole(df.repartition(*by)), None, rest
    asc = Window.partitionBy(*by).orderBy(*order)
    short, long = _split_by_length(df, by, counted)
    numbered = short.select("*", (F.row_number().over(asc) - 1).cast("long").alias("_pos"),
                            F.count(F.lit(1)).over(asc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
    if long is not None:
        numbered = numbered.unionByName(sorted_positions(long, by, order))
    cut = numbered.where(F.col("_n") > block_size).withColumn("_blk", F.floor(F.col("_pos") / F.lit(block_size)).cast("long"))
    blocks = (cut.repartition(*by, "_blk").groupBy(*by, "_blk")
              .agg(F.array_sort(F.collect_list(F.struct("_pos", *rest))).alias("_rows")))
    return whole(numbered.where(F.col("_n") <= block_size)), blocks, rest


def _chain_blocks(whole: DataFrame, blocks: DataFrame | None, local: Column, by: list[str], rest: list[str], out: str) -> DataFrame:
    """Smooth whole curves by ``local``, and chain the blocks of longer ones: x = local + decay * (value carried in).

    ``local`` gives an array of ``struct(l, prod)``: the block's result from a zero start and
    the product of its decay factors up to each row. Nothing is carried into a whole curve.
    """
    columns = [*by, *[F.col("r")[c].alias(c) for c in rest]]
    pairs = F.inline(F.arrays_zip(F.col("_rows").alias("r"), F.col("_local").alias("o")))
    done = whole.withColumn("_local", local).select(*by, pairs).select(*columns, F.col("o.l").alias(out))
    if blocks is None:
        return done
    blocks = blocks.withColumn("_local", local)
    ends = blocks.select(*by, "_blk", F.element_at("_local", -1).alias("_end"))
    chained = ends.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_blk", "_end"))).alias("_b"))
    carry = F.expr(
        f"aggregate(_b, named_struct('c', {_lit(0.0)}, 'ins', CAST(array() AS array<struct<blk:bigint,cin:double>>)), "
        f"(st, kb) -> named_struct('c', kb._end.prod * st.c + kb._end.l, "
        f"'ins', concat(st.ins, array(named_struct('blk', kb._blk, 'cin', st.c))))).ins"
    )
    keys = [f"_ck{i}" for i in range(len(by))]
    carried = chained.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], F.inline(carry))
    cond = [F.col(b).eqNullSafe(F.col(k)) for b, k in zip(by, keys)] + [F.col("_blk") == F.col("blk")]
    joined = blocks.select(*by, "_blk", pairs).join(carried, cond, "left")
    value = F.col("o.l") + F.col("o.prod") * F.coalesce(F.col("cin"), F.lit(0.0))
    return done.unionByName(joined.select(*columns, value.alias(out)))


def kalman_rows(df: DataFrame, by: Sequence[str], value_col: str, order: Sequence[str],
                measurement_noise: float = 0.1, process_noise: float = 0.001, out: str | None = None,
                block_size: int = 4096, counted: DataFrame | None = None) -> DataFrame:
    """Forward scalar Kalman filter of each curve's rows, for long curves as a two-level scan.

    The filter state is linear in the measurements and its gain depends only on the
    position. A curve of up to ``block_size`` rows is gathered and runs the plain recursion.
    For longer ones the variance entering each block is computed from the block index alone,
    each block filters from a zero state, and the block ends are chained per curve.
    """
    out = out or f"smoothed_{value_col}"
    by = list(by)
    r, qn, one, zero = _lit(measurement_noise), _lit(process_noise), _lit(1.0), _lit(0.0)
    whole, blocks, rest = _blocks(df, by, order, block_size, counted)
    step = f"(({one} - (kv + {qn}) / ((kv + {qn}) + {r})) * (kv + {qn}))"
    # Variance after the last row of each block but the final one: data-free, per curve.
    entering = F.expr(
        f"CASE WHEN _maxb = 0 THEN CAST(array() AS array<struct<blk:bigint,pin:double>>) ELSE "
        f"aggregate(sequence(CAST(0 AS BIGINT), _maxb - 1), named_struct('p', {one}, "
        f"'ins', CAST(array() AS array<struct<blk:bigint,pin:double>>)), (st, kb) -> named_struct("
        f"'p', aggregate(sequence(1, CASE WHEN kb = 0 THEN {block_size - 1} ELSE {block_size} END), st.p, "
        f"(kv, ki) -> {step}), "
        f"'ins', concat(st.ins, array(named_struct('blk', kb + 1, 'pin', aggregate(sequence(1, "
        f"CASE WHEN kb = 0 THEN {block_size - 1} ELSE {block_size} END), st.p, (kv, ki) -> {step})))))).ins END"
    )
    keys = [f"_pk{i}" for i in range(len(by))]
    whole = whole.withColumn("pin", F.lit(None).cast("double"))
    if blocks is not None:
        pins = (blocks.groupBy(*by).agg(F.max("_blk").alias("_maxb"))
                .select(*[F.col(b).alias(k) for b, k in zip(by, keys)], F.inline(entering)))
        cond = [F.col(b).eqNullSafe(F.col(k)) for b, k in zip(by, keys)] + [F.col("_blk") == F.col("blk")]
        blocks = blocks.join(pins, cond, "left").select(*by, "_blk", "_rows", "pin")
    v = "kr.`" + value_col.replace("`", "``") + "`"
    pp = f"(st.p + {qn})"
    k = f"({pp} / ({pp} + {r}))"
    local = _recursion(
        {"l": zero, "prod": one, "p": f"coalesce(pin, {one})"}, {"l": v, "prod": zero, "p": "st.p"},
        {"l": f"st.l + {k} * ({v} - st.l)", "prod": f"st.prod * ({one} - {k})", "p": f"({one} - {k}) * {pp}"})
    return _chain_blocks(whole, blocks, local, by, rest, out)


def savgol_rows(df: DataFrame, by: Sequence[str], value_col: str, order: Sequence[str],
                window_length: int = 5, polyorder: int = 2, out: str | None = None,
                counted: DataFrame | None = None) -> DataFrame:
    """Savitzky-Golay smoothing of each curve's rows with window functions.

    Each row combines the values of one full window around it with the weights of its place in
    that window: the middle, or nearer the window's edge for the first and last
    ``window_length // 2`` rows of a curve. Curves shorter than the window keep their values.
    """
    out = out or f"smoothed_{value_col}"
    weights = savgol_weights(window_length, polyorder)
    size, h = window_length, window_length // 2

    def smooth(rows: DataFrame, w, position: Column, length: Column) -> DataFrame:
        near = {d: F.lag(value_col, -d).over(w) if d < 0 else F.lead(value_col, d).over(w) for d in range(1 - size, size) if d}
        near[0] = F.col(value_col)
        place = F.when(position < h, position).when(position >= length - h, size - length + position).otherwise(h)
        rows = rows.select("*", F.when(length >= size, place).alias("_place"), *[c.alias(f"_y{d}") for d, c in near.items()])
        fitted = F.col(value_col)
        for r in range(size):
            total = F.lit(weights[r][0]) * F.col(f"_y{-r}")
            for k in range(1, size):
                total = total + F.lit(weights[r][k]) * F.col(f"_y{k - r}")
            fitted = F.when(F.col("_place") == r, total).otherwise(fitted)
        return rows.withColumn(out, fitted).drop("_place", *[f"_y{d}" for d in near])

    return _in_windows(df, list(by), order, size - 1, counted, smooth)


def yoy_rates(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    value_col: str = "index_value",
    out: str = "yoy_rate",
    periods: int = 1,
) -> DataFrame:
    """(value / value ``periods`` rows earlier - 1) x 100 within each series; NULL rows dropped.

    The comparison is by row position, whatever the date gap between the rows. A zero or
    NULL previous value, and the first rows of a series, give NULL and are dropped.
    """
    w = Window.partitionBy(*series).orderBy(*order)
    prev = F.lag(value_col, periods).over(w)
    rate = (F.try_divide(F.col(value_col), prev) - F.lit(1.0)) * F.lit(100.0)
    return df.withColumn(out, rate).where(F.col(out).isNotNull())
