"""Null- and NaN-aware numeric helpers that stay safe under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (never raises under ANSI)."""
    return F.try_divide(col_of(a), col_of(b))
