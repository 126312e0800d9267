"""Date expressions: day-count factors, month buckets and strict ISO date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvesmith.functions.numeric import col_of

# Day-count conventions and their divisor. 30/360 divides actual days by 360, exactly like
# ACT/360; a true 30/360 day count would need its own name.
DAY_COUNT_BASIS = {"ACT/365": 365.0, "ACT/360": 360.0, "30/360": 360.0}

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def check_convention(convention: str) -> float:
    """Return the divisor of a convention; unknown names raise before any plan is built."""
    try:
        return DAY_COUNT_BASIS[convention]
    except KeyError:
        raise ValueError(
            f"unknown day-count convention {convention!r}; expected one of {sorted(DAY_COUNT_BASIS)}"
        ) from None


def day_count_factor(start, end, convention: str = "ACT/360") -> Column:
    """Signed calendar days from start to end divided by the convention's basis."""
    basis = check_convention(convention)
    return F.datediff(col_of(end), col_of(start)).cast("double") / F.lit(basis)


def month_start(d) -> Column:
    """First day of the calendar month of a date, as a DATE."""
    return F.trunc(col_of(d), "month")


def parse_iso_date(text) -> Column:
    """A DATE for valid ``yyyy-mm-dd`` text; any other text, empty or NULL gives NULL."""
    t = col_of(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
