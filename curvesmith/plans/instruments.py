"""Curves, spreads and sensitivities of single instruments: bond marks and option quotes."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvesmith.functions.numeric import is_number
from curvesmith.operators.interpolate import interpolate, linear_sql, spline_model
from curvesmith.operators.knots import curve_knots
from curvesmith.plans.curves import QUOTE_ID, distinct_rows, swap_knots

BOND_GRID_YEARS = (1.0, 2.0, 3.0, 5.0, 7.0, 10.0)


def _years_to_maturity() -> Column:
    return F.datediff("maturity_date", "as_of_date") / F.lit(365.0)


def usable_bonds(marks: DataFrame) -> DataFrame:
    """Typed bond marks with a currency, a yield and a maturity after their date; identical marks count once."""
    return marks.where((F.col("instrument_type") == "bond") & F.col("currency").isNotNull() & is_number("yield")
                       & (F.col("maturity_date") > F.col("as_of_date"))).distinct()


def bond_yield_curve(marks: DataFrame) -> DataFrame:
    """Yields at the standard tenors per currency and day, linear between the bonds' own maturities and flat beyond.

    ``marks`` are typed instrument marks. A curve has at most one knot per maturity date.
    """
    bonds = usable_bonds(marks)
    curve = ["as_of_date", "currency"]
    knots = curve_knots(bonds, curve, _years_to_maturity(), "yield")
    values = interpolate(knots, BOND_GRID_YEARS, x_name="tenor", y_name="yield", method="linear")
    return values.join(bonds.groupBy(*curve).agg(F.count_distinct("instrument_id").alias("bond_count")), curve)


def bond_swap_spread(marks: DataFrame, ir_quotes: DataFrame) -> DataFrame:
    """Each bond mark's yield over the latest swap curve of its currency, at its maturity, in basis points.

    The latest curve on or before each date is found among dates, not marks: one row per currency
    and day is ordered, then marks and curves are joined on currency and date.
    """
    bonds = usable_bonds(marks)
    swaps = swap_knots(ir_quotes).select("currency", F.col("trade_date").alias("curve_date"), spline_model("knots").alias("_m"))
    days = (swaps.select("currency", F.col("curve_date").alias("as_of_date"), "curve_date")
            .unionByName(bonds.select("currency", "as_of_date").distinct(), allowMissingColumns=True)
            .groupBy("currency", "as_of_date").agg(F.max("curve_date").alias("curve_date")))
    latest = F.last("curve_date", ignorenulls=True).over(Window.partitionBy("currency").orderBy("as_of_date"))
    found = days.withColumn("curve_date", latest).join(swaps, ["currency", "curve_date"])
    joined = bonds.withColumn("_x", _years_to_maturity()).join(found, ["currency", "as_of_date"], "left")
    rate = F.when(F.col("_m").isNotNull(), F.expr(linear_sql("`_m`.xs", "`_m`.ys", "`_x`")))
    return joined.withColumn("swap_rate", rate).select(
        "instrument_id", "currency", "as_of_date", "maturity_date", "yield", "price", "curve_date", "swap_rate",
        ((F.col("yield") - F.col("swap_rate")) * F.lit(10_000.0)).alias("spread_bp"))


# ---------------------------------------------------------------- implied volatilities
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / math.sqrt(2)).astype(float)


def _normal_density(x: np.ndarray) -> np.ndarray:
    return np.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def total_volatility(forward: np.ndarray, strike: np.ndarray, price: np.ndarray) -> np.ndarray:
    """The s = volatility x sqrt(time) at which the out-of-the-money option on each row costs ``price``.

    Newton steps on the logarithm of the price, kept inside a shrinking bracket. The price of the
    out-of-the-money option is used because it holds no intrinsic value that would hide its digits.
    """
    low, high = np.minimum(forward, strike), np.maximum(forward, strike)
    gap = np.log(high / low)
    floor, ceiling = np.zeros(len(price)), np.full(len(price), np.inf)
    s = np.maximum(np.sqrt(2 * gap), 0.1)
    active = np.arange(len(price))
    for _ in range(200):
        if not len(active):
            break
        x, lo, hi, want, g = s[active], low[active], high[active], price[active], gap[active]
        inner = x / 2 - g / x
        worth = lo * _normal_cdf(inner) - hi * _normal_cdf(inner - x)
        floor[active] = np.where(worth < want, x, floor[active])
        ceiling[active] = np.where(worth >= want, x, ceiling[active])
        with np.errstate(all="ignore"):
            step = x - np.log(worth / want) * worth / (lo * _normal_density(inner))
        a, b = floor[active], ceiling[active]
        middle = np.where(np.isinf(b), 2 * x, (a + b) / 2)
        new = np.where((step > a) & (step < b), step, middle)
        s[active] = new
        active = active[np.abs(new - x) > 1e-15 * x]
    return s


def _price_greeks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for q in batches:
        f, k, p, t = (q[c].to_numpy(float) for c in ("f", "k", "p", "t"))
        call = (q["option_type"] == "C").to_numpy()
        usable = np.isfinite(f) & np.isfinite(k) & np.isfinite(p) & np.isfinite(t) & (call | (q["option_type"] == "P").to_numpy())
        usable &= (f > 0) & (k > 0) & (t > 0)
        with np.errstate(all="ignore"):
            intrinsic = np.maximum(np.where(call, f - k, k - f), 0)
            priced = usable & (p > intrinsic) & (p < np.where(call, f, k))
        out = {n: np.full(len(q), np.nan) for n in ("implied_vol", "delta", "vega")}
        f, k, p, t, c = f[priced], k[priced], p[priced], t[priced], call[priced]
        s = total_volatility(f, k, p - intrinsic[priced])
        d1 = np.log(f / k) / s + s / 2
        out["implied_vol"][priced] = s / np.sqrt(t)
        out["delta"][priced] = np.where(c, _normal_cdf(d1), -_normal_cdf(-d1))
        out["vega"][priced] = f * _normal_density(d1) * np.sqrt(t)
        status = np.where(priced, "ok", np.where(usable, "no_volatility", "unusable"))
        yield pd.DataFrame({"quote_id": q["quote_id"], "status": status, **out})


def option_greeks(option_quotes: DataFrame, dedupe_key=QUOTE_ID) -> DataFrame:
    """Implied volatility, delta and vega of each option quote from its premium, without discounting.

    ``status`` is 'unusable' for quotes without positive finite prices and time or an exact type C or
    P, 'no_volatility' where no volatility gives the premium, else 'ok'; values are NULL unless 'ok'.
    """
    cols = ["quote_id", "trade_date", "expiry_date", "option_type", "forward_price", "strike_price", "premium"]
    q = distinct_rows(option_quotes, cols, dedupe_key).select(
        "quote_id", "option_type", F.col("forward_price").alias("f"), F.col("strike_price").alias("k"),
        F.col("premium").alias("p"), (F.datediff("expiry_date", "trade_date") / F.lit(365.0)).alias("t"))
    solved = q.mapInPandas(_price_greeks, "quote_id long, status string, implied_vol double, delta double, vega double")
    return solved.select("quote_id", "status", *[F.when(F.col("status") == "ok", F.col(c)).alias(c)
                                                 for c in ("implied_vol", "delta", "vega")])
