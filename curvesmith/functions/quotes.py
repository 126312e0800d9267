"""Per-quote expressions: rating groups, signed FX deltas and option surface axes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvesmith.functions.numeric import col_of, safe_div

# Agency grades that form each rating group (exact text match); everything else is 'Other'.
RATING_GROUPS = {
    "AA+": ["AAA", "AA+", "AA", "AA-"],
    "A": ["A+", "A", "A-"],
    "BBB": ["BBB+", "BBB", "BBB-"],
}


def rating_group(rating) -> Column:
    """Rating group by exact text; NULL, lower case or padded grades fall into 'Other'."""
    r = col_of(rating)
    expr = None
    for group, grades in RATING_GROUPS.items():
        cond = r.isin(*grades)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("Other"))


def signed_delta(option_type, delta) -> Column:
    """-delta for an option_type of exactly 'PUT', else delta: puts left of the ATM point."""
    return F.when(col_of(option_type) == F.lit("PUT"), -col_of(delta)).otherwise(col_of(delta))


def moneyness(strike, forward) -> Column:
    """strike / forward; NULL when either is NULL or the forward is 0."""
    return safe_div(col_of(strike), col_of(forward))


def time_to_expiry(trade_date, expiry_date) -> Column:
    """Calendar days to expiry / 365; negative for expired options."""
    return F.datediff(col_of(expiry_date), col_of(trade_date)).cast("double") / F.lit(365.0)


IMPLIED_VOL_METHODS = ("black_scholes",)


def implied_vol_proxy(m, t, method: str = "black_scholes") -> Column:
    """sqrt(ln(m)^2 / (2T)): a moneyness-only proxy that is zero at the money.

    It uses no option price. NULL unless m > 0 and T > 0. Only 'black_scholes' is known.
    """
    if method not in IMPLIED_VOL_METHODS:
        raise ValueError(f"unknown implied volatility method {method!r}")
    m, t = col_of(m), col_of(t)
    return F.when((m > 0) & (t > 0), F.sqrt(F.pow(F.log(m), 2) / (F.lit(2.0) * t)))
