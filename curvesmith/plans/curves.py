"""Curve builders: quote tables in, fitted curves out, every curve of a table in one plan.

Each builder takes the raw quote DataFrame and returns one row per curve with an array
of fitted values on its grid (``*_fits``), a long form (one row per curve and grid point)
or the monthly wide form. Inputs are deduplicated first: ``dedupe_key`` names columns that
identify a row's full content (the feed repeats a replayed message's id with identical
values), and ``None`` compares whole rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.functions import (
    implied_vol_proxy,
    moneyness,
    rating_group,
    signed_delta,
    tenor_years,
    time_to_expiry,
)
from curvesmith.functions.numeric import is_number
from curvesmith.operators.interpolate import (
    curve_values,
    explode_grid,
    linear_sql,
    spline_model,
)
from curvesmith.operators.knots import curve_knots
from curvesmith.operators.pivot import nulls_last, pivot_curves
from curvesmith.operators.smooth import savgol_array, savgol_sql, yoy_rates

QUOTE_ID = ("quote_id",)


def distinct_rows(raw: DataFrame, cols: Sequence[str], dedupe_key: Sequence[str] | None = QUOTE_ID) -> DataFrame:
    """``raw`` without exact duplicate rows, projected to ``cols``.

    With a ``dedupe_key`` that identifies row content, the projection keeps the key and
    one hash aggregation over the few projected columns drops exactly the repeated rows;
    without one, whole rows are compared before projecting.
    """
    cols = list(cols)
    if dedupe_key:
        return raw.select(*cols, *[k for k in dedupe_key if k not in cols]).distinct()
    return raw.distinct().select(*cols)

# Standard grids of the five curve families.
RATE_GRID_MONTHS = (1.0, 2.0, 3.0, 6.0, 12.0)
CREDIT_GRID_YEARS = (1.0, 2.0, 3.0, 5.0, 7.0, 10.0)
FX_GRID_DELTAS = (-25.0, -10.0, 0.0, 10.0, 25.0)
INFLATION_GRID_YEARS = (1.0, 2.0, 3.0, 5.0, 7.0, 10.0)
SURFACE_MONEYNESS = (0.8, 0.9, 1.0, 1.1, 1.2)
SURFACE_EXPIRIES = (0.25, 0.5, 1.0, 2.0, 3.0)

RATE_COLUMNS = ("rate_1m", "rate_2m", "rate_3m", "rate_6m", "rate_12m")
CREDIT_COLUMNS = ("spread_1y", "spread_2y", "spread_3y", "spread_5y", "spread_7y", "spread_10y")
FX_COLUMNS = ("vol_put25", "vol_put10", "vol_atm", "vol_call10", "vol_call25")
INFLATION_COLUMNS = ("yoy_1y", "yoy_2y", "yoy_3y", "yoy_5y", "yoy_7y", "yoy_10y")

RATE_KEY = ("trade_date", "currency", "instrument_type")
CREDIT_KEY = ("trade_date", "issuer", "rating")
FX_KEY = ("valuation_date", "currency_pair", "tenor_months")
INFLATION_KEY = ("valuation_date", "index_type", "series_id")
SURFACE_KEY = ("trade_date", "underlying")


# ---------------------------------------------------------------- rates
def rate_knots(ir_quotes: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Knots of every (trade_date, currency, instrument_type) curve; x in months."""
    q = distinct_rows(ir_quotes, ["quote_id", *RATE_KEY, "tenor", "value"], dedupe_key).where(
        F.col("currency").isNotNull()
    )
    return curve_knots(q, RATE_KEY, tenor_years("tenor") * F.lit(12.0), "value")


def rate_fits(ir_quotes: DataFrame, method: str = "cubic_spline", dedupe_key=QUOTE_ID,
              grid: Sequence[float] = RATE_GRID_MONTHS) -> DataFrame:
    """One row per rate curve with ``values`` at ``grid`` months."""
    return curve_values(rate_knots(ir_quotes, dedupe_key), grid, method=method).drop("knots", "n_knots")


def rate_curve(ir_quotes: DataFrame, method: str = "cubic_spline", dedupe_key=QUOTE_ID) -> DataFrame:
    """Monthly rate curves per (month, currency, instrument_type) at 1, 2, 3, 6, 12 months.

    Day-count factors do not feed the fit: tenors are read from the quoted labels.
    """
    fits = rate_fits(ir_quotes, method, dedupe_key)
    return pivot_curves(fits, "trade_date", ["currency", "instrument_type"], "values", RATE_COLUMNS)


# ---------------------------------------------------------------- credit
def credit_knots(credit_quotes: DataFrame, dedupe_key=QUOTE_ID, positive_only: bool = False) -> DataFrame:
    """Knots of every (trade_date, issuer, rating) curve; x = tenor years, y = spread.

    ``positive_only`` also drops knots whose mean spread is not above 0 (for fits in log space).
    """
    q = distinct_rows(credit_quotes, ["quote_id", *CREDIT_KEY, "tenor", "spread"], dedupe_key)
    return curve_knots(q, CREDIT_KEY, tenor_years("tenor"), "spread", positive_only=positive_only)


def credit_fits(credit_quotes: DataFrame, method: str = "cubic_spline", dedupe_key=QUOTE_ID,
                grid: Sequence[float] = CREDIT_GRID_YEARS) -> DataFrame:
    return curve_values(credit_knots(credit_quotes, dedupe_key), grid, method=method).drop("knots", "n_knots")


def credit_curve(credit_quotes: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Monthly spread curves per rating group at 1, 2, 3, 5, 7, 10 years.

    Per (month, rating_group) the curve with the earliest trade date wins, then the
    smallest issuer, then the rating (NULL last).
    """
    fits = credit_fits(credit_quotes, dedupe_key=dedupe_key).withColumn("rating_group", rating_group("rating"))
    return pivot_curves(
        fits, "trade_date", ["rating_group"], "values", CREDIT_COLUMNS,
        order=[F.col("issuer"), *nulls_last("rating")],
    )


# ---------------------------------------------------------------- FX volatility smiles
def smile_knots(fx_vol_quotes: DataFrame, dedupe_key=QUOTE_ID, smooth: bool = True) -> DataFrame:
    """Knots of every smile along signed delta, Savitzky-Golay smoothed (5, 2) when ``smooth``.

    Adds ``quoted`` (the knot values before smoothing) next to the smoothed ``knots``.
    """
    q = distinct_rows(fx_vol_quotes, ["quote_id", *FX_KEY, "option_type", "delta", "volatility"], dedupe_key).where(
        F.col("tenor_months").isNotNull()
    )
    k = curve_knots(q, FX_KEY, signed_delta("option_type", "delta"), "volatility")
    if not smooth:
        return k
    k = k.withColumn("quoted", F.expr("transform(knots, ke -> ke.y)"))
    smoothed = savgol_sql("quoted", 5, 2)
    return k.withColumn("knots", F.expr(
        f"zip_with(knots, {smoothed}, (ke, ks) -> named_struct('x', ke.x, 'y', ks))"))


def smile_fits(fx_vol_quotes: DataFrame, dedupe_key=QUOTE_ID, grid: Sequence[float] = FX_GRID_DELTAS) -> DataFrame:
    return curve_values(smile_knots(fx_vol_quotes, dedupe_key), grid).drop("knots", "n_knots", "quoted")


def fx_vol_smile(fx_vol_quotes: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Monthly smiles per (month, currency_pair, tenor_months) at deltas -25 ... 25."""
    fits = smile_fits(fx_vol_quotes, dedupe_key)
    return pivot_curves(fits, "valuation_date", ["currency_pair", "tenor_months"], "values", FX_COLUMNS)


# ---------------------------------------------------------------- inflation
def inflation_yoy(inflation_fixings: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Year-on-year rates of each index path, row over previous row by fixing date."""
    cols = ["quote_id", *INFLATION_KEY, "fixing_date", "forward_years", "index_value", "load_timestamp"]
    q = distinct_rows(inflation_fixings, cols, dedupe_key).where(F.col("fixing_date").isNotNull())
    return yoy_rates(q, ["series_id"], ["fixing_date", "load_timestamp", "quote_id"])


def inflation_fits(inflation_fixings: DataFrame, dedupe_key=QUOTE_ID,
                   grid: Sequence[float] = INFLATION_GRID_YEARS) -> DataFrame:
    y = inflation_yoy(inflation_fixings, dedupe_key)
    k = curve_knots(y, INFLATION_KEY, "forward_years", "yoy_rate")
    return curve_values(k, grid).drop("knots", "n_knots")


def inflation_curve(inflation_fixings: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Monthly year-on-year curves per (month, index_type) at 1, 2, 3, 5, 7, 10 years."""
    fits = inflation_fits(inflation_fixings, dedupe_key)
    return pivot_curves(fits, "valuation_date", ["index_type"], "values", INFLATION_COLUMNS,
                        order=[F.col("series_id")])


# ---------------------------------------------------------------- option surfaces
def option_vols(option_quotes: DataFrame, method: str = "black_scholes") -> DataFrame:
    """Option quotes on the surface axes with the implied volatility proxy."""
    m = moneyness("strike_price", "forward_price")
    t = time_to_expiry("trade_date", "expiry_date")
    return (option_quotes.withColumn("moneyness", m).withColumn("time_to_expiry", t)
            .withColumn("implied_vol", implied_vol_proxy("moneyness", "time_to_expiry", method)))


def vol_surface(option_quotes: DataFrame, dedupe_key=QUOTE_ID, method: str = "black_scholes") -> DataFrame:
    """5 x 5 implied volatility surface per (trade_date, underlying).

    Pass 1 fits a spline across moneyness for every expiry; pass 2 fits the pass-1 values
    across time to expiry at each moneyness point. implied_vol is NULL where pass 2 has
    fewer than two knots.
    """
    q = distinct_rows(option_quotes, ["quote_id", *SURFACE_KEY, "expiry_date", "strike_price", "forward_price"],
                      dedupe_key)
    v = option_vols(q, method).where(
        F.col("moneyness").isNotNull() & F.col("time_to_expiry").isNotNull() & F.col("implied_vol").isNotNull()
    )
    pass1 = curve_values(curve_knots(v, [*SURFACE_KEY, "time_to_expiry"], "moneyness", "implied_vol"),
                         SURFACE_MONEYNESS)
    pts = explode_grid(pass1.drop("knots", "n_knots"), SURFACE_MONEYNESS, "moneyness", "v")
    usable = F.when(is_number("v"), F.struct(F.col("time_to_expiry").alias("x"), F.col("v").alias("y")))
    pass2 = pts.groupBy(*SURFACE_KEY, "moneyness").agg(F.array_sort(F.collect_list(usable)).alias("knots"))
    vals = curve_values(pass2, SURFACE_EXPIRIES)
    return explode_grid(vals.drop("knots"), SURFACE_EXPIRIES, "time_to_expiry", "implied_vol").select(
        *SURFACE_KEY, "moneyness", "time_to_expiry", "implied_vol"
    )


def option_surface(option_quotes: DataFrame, run_ts, apply_smoothing: bool = False,
                   dedupe_key=QUOTE_ID) -> DataFrame:
    """Surfaces in standard curve form, optionally smoothed along moneyness per expiry.

    With smoothing, each (trade_date, underlying, tenor)'s five values are Savitzky-Golay
    smoothed (5, 2); a group holding a NULL keeps its values.
    """
    s = vol_surface(option_quotes, dedupe_key)
    if apply_smoothing:
        key = [*SURFACE_KEY, "time_to_expiry"]
        g = s.groupBy(*key).agg(
            F.array_sort(F.collect_list(F.struct("moneyness", "implied_vol"))).alias("_p")
        )
        g = g.withColumn("_y", F.expr("transform(_p, ke -> ke.implied_vol)"))
        ys = F.col("_y")
        has_null = F.exists(ys, lambda y: y.isNull())
        sm = F.when(has_null, ys).otherwise(savgol_array("_y", 5, 2))
        s = g.select(*key, F.inline(F.arrays_zip(F.transform(F.col("_p"), lambda e: e["moneyness"]).alias("moneyness"),
                                                 sm.alias("implied_vol"))))
    return s.select(
        F.lit("volatility").alias("curve_type"),
        F.col("underlying").alias("curve_name"),
        "trade_date",
        F.col("time_to_expiry").alias("tenor"),
        F.col("moneyness").alias("axis"),
        F.col("implied_vol").alias("value"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(run_ts).cast("timestamp").alias("last_updated"),
    )


# ---------------------------------------------------------------- discount, forward, survival
def swap_knots(ir_quotes: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Knots of every (trade_date, currency) swap curve; x = tenor years, y = par rate."""
    q = distinct_rows(ir_quotes, ["quote_id", "trade_date", "currency", "instrument_type", "tenor", "value"],
                      dedupe_key).where((F.col("instrument_type") == "SWAP") & F.col("currency").isNotNull())
    return curve_knots(q, ["trade_date", "currency"], tenor_years("tenor"), "value")


def discount_curve(ir_quotes: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Bootstrap discount factors and zero rates per (trade_date, currency) from swap par rates.

    Par rates at whole years 1 ... floor(last tenor) are linear in the quotes, flat beyond
    the ends. DF[1] = 1 / (1 + r1); DF[n] = (1 - r[n] * sum(DF[1..n-1])) / (1 + r[n]);
    zero_rate = -ln(DF[n]) / n, NULL when DF[n] <= 0.
    """
    k = swap_knots(ir_quotes, dedupe_key)
    k = k.withColumn("_m", spline_model("knots"))
    last = F.expr("CAST(floor(element_at(`_m`.xs, -1)) AS INT)")
    par = F.expr("transform(sequence(1, CAST(floor(element_at(`_m`.xs, -1)) AS INT)), kn -> "
                 + linear_sql("`_m`.xs", "`_m`.ys", "CAST(kn AS DOUBLE)") + ")")
    boot = k.where(last >= 1).select(
        "trade_date", "currency", F.sequence(F.lit(1), last).alias("n"), par.alias("par"),
    ).withColumn("dfs", F.expr(
        "aggregate(par, named_struct('acc', CAST(0.0 AS DOUBLE), 'df', CAST(array() AS array<double>)), "
        "(st, r) -> named_struct('acc', st.acc + try_divide(CAST(1.0 AS DOUBLE) - r * st.acc, CAST(1.0 AS DOUBLE) + r), "
        "'df', concat(st.df, array(try_divide(CAST(1.0 AS DOUBLE) - r * st.acc, CAST(1.0 AS DOUBLE) + r))))).df"))
    rows = boot.select(
        "trade_date", "currency",
        F.inline(F.arrays_zip(F.col("n").alias("n"), F.col("par").alias("par_rate"), F.col("dfs").alias("discount_factor"))),
    )
    return rows.select(
        "trade_date",
        F.concat(F.col("currency"), F.lit("_SWAP")).alias("curve_name"),
        F.col("n").cast("double").alias("tenor"),
        "par_rate",
        "discount_factor",
        F.when(F.col("discount_factor") > 0, -F.log(F.col("discount_factor")) / F.col("n")).alias("zero_rate"),
    )


def fx_forward_points(fx_quotes: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Outright forwards per (trade_date, currency_pair, tenor years); pips are 1/100 for JPY."""
    cols = ["quote_id", "trade_date", "currency_pair", "tenor", "spot_rate", "forward_points"]
    q = distinct_rows(fx_quotes, cols, dedupe_key).withColumn("tenor_y", tenor_years("tenor")).where(
        F.col("spot_rate").isNotNull() & F.col("forward_points").isNotNull() & F.col("tenor_y").isNotNull()
    )
    pip = F.when(F.col("currency_pair").contains("JPY"), F.lit(100.0)).otherwise(F.lit(10000.0))
    return q.groupBy("trade_date", "currency_pair", F.col("tenor_y").alias("tenor")).agg(
        F.avg("spot_rate").alias("spot_rate"),
        F.avg(F.col("spot_rate") + F.col("forward_points") / pip).alias("forward_rate"),
    )


def fx_forward_curve(fx_quotes: DataFrame, fx_vol_quotes: DataFrame | None = None,
                     dedupe_key=QUOTE_ID) -> DataFrame:
    """Forward rates per pair, day and tenor, with the smile's fitted ATM volatility if any.

    The volatility is the smoothed smile's spline value at signed delta 0 for the same date,
    pair and tenor_months = round(tenor years x 12). Both sides are aggregated to one row per
    key before the join, and the planner chooses the join strategy from their sizes.
    """
    fwd = fx_forward_points(fx_quotes, dedupe_key)
    if fx_vol_quotes is None:
        joined = fwd.withColumn("volatility", F.lit(None).cast("double"))
    else:
        atm = smile_fits(fx_vol_quotes, dedupe_key, grid=(0.0,)).select(
            F.col("valuation_date").alias("trade_date"),
            "currency_pair",
            "tenor_months",
            F.col("values")[0].alias("volatility"),
        )
        fwd = fwd.withColumn("tenor_months", F.round(F.col("tenor") * F.lit(12.0)).cast("int"))
        joined = fwd.join(atm, ["trade_date", "currency_pair", "tenor_months"], "left")
    return joined.select(
        "trade_date", F.col("currency_pair").alias("curve_name"), "tenor", "spot_rate", "forward_rate", "volatility"
    )


def survival_curve(credit_quotes: DataFrame, recovery: float = 0.4, dedupe_key=QUOTE_ID) -> DataFrame:
    """Hazard rates and survival probabilities per (trade_date, issuer, rating, tenor).

    hazard_rate = spread / 10,000 / (1 - recovery); survival = exp(-hazard_rate x tenor).
    The curve is named issuer_rating; values are used as quoted.
    """
    cols = ["quote_id", "trade_date", "issuer", "rating", "tenor", "spread"]
    q = distinct_rows(credit_quotes, cols, dedupe_key).withColumn("tenor_y", tenor_years("tenor")).where(
        F.col("rating").isNotNull() & is_number("spread") & F.col("tenor_y").isNotNull()
    )
    pts = q.groupBy("trade_date", "issuer", "rating", F.col("tenor_y").alias("tenor")).agg(
        F.avg("spread").alias("spread")
    )
    hazard = F.col("spread") / F.lit(10000.0) / (F.lit(1.0) - F.lit(float(recovery)))
    return pts.select(
        "trade_date",
        F.concat(F.col("issuer"), F.lit("_"), F.col("rating")).alias("curve_name"),
        "tenor",
        "spread",
        hazard.alias("hazard_rate"),
    ).withColumn("survival_probability", F.exp(-F.col("hazard_rate") * F.col("tenor")))
