"""Column expressions shared by the operators. All are built-in Spark expressions."""

from curvesmith.functions.tenors import tenor_years
from curvesmith.functions.dates import (
    DAY_COUNT_BASIS,
    check_convention,
    day_count_factor,
    month_start,
    parse_iso_date,
)
from curvesmith.functions.quotes import (
    RATING_GROUPS,
    implied_vol_proxy,
    moneyness,
    rating_group,
    signed_delta,
    time_to_expiry,
)
from curvesmith.functions.numeric import is_number, safe_div

__all__ = [
    "DAY_COUNT_BASIS",
    "RATING_GROUPS",
    "check_convention",
    "day_count_factor",
    "implied_vol_proxy",
    "is_number",
    "moneyness",
    "month_start",
    "parse_iso_date",
    "rating_group",
    "safe_div",
    "signed_delta",
    "tenor_years",
    "time_to_expiry",
]
