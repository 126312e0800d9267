"""Tenor labels such as ``3M`` or ``5Y`` turned into a numeric axis in years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvesmith.functions.numeric import col_of

# A label is a decimal number followed by one unit letter, after trimming and upper-casing.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
UNITS = ("D", "W", "M", "Y")


def tenor_years(label) -> Column:
    """Years for a tenor label: nD -> n/365, nW -> 7n/365, nM -> n/12, nY -> n.

    Case and surrounding blanks are ignored. Anything else (``10YR``, ``4Y?``, ``ON``, NULL)
    gives NULL. One regular-expression test per label: the unit is the last character and
    the number must be digits with an optional fraction.
    """
    return _years(F.upper(F.trim(col_of(label))))


def _years(norm: Column) -> Column:
    unit = F.substring(norm, -1, 1)
    num = F.substring(norm, F.lit(1), F.length(norm) - 1)
    n = num.try_cast("double")
    ok = unit.isin(*UNITS) & num.rlike(NUMBER_PATTERN)
    return F.when(
        ok,
        F.when(unit == "D", n / F.lit(365.0))
        .when(unit == "W", (F.lit(7.0) * n) / F.lit(365.0))
        .when(unit == "M", n / F.lit(12.0))
        .otherwise(n),
    )
