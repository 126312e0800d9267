"""Monthly wide views of fitted curves: one row per month and group, a column per grid point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvesmith.functions import month_start


def nulls_last(c: str) -> list[Column]:
    """Ordering keys that sort NULL after every value."""
    return [F.col(c).isNull(), F.col(c)]


def pivot_curves(
    curves: DataFrame,
    date_col: str,
    group: Sequence[str],
    values_col: str,
    names: Sequence[str],
    order: Sequence[Column] = (),
    month_col: str = "month",
) -> DataFrame:
    """Pick one curve per (month, *group) and spread its grid values over ``names``.

    ``curves`` holds one row per curve with ``values_col`` an array in grid order. The
    curve kept is the one with the earliest ``date_col``, ties broken by ``order``. The
    choice is a ``min_by`` aggregate, which Spark combines map-side before the shuffle, so
    a month or group holding most of the curves never gathers them in one task.
    """
    ordering = F.struct(F.col(date_col), *order)
    agg = curves.groupBy(month_start(date_col).alias(month_col), *group).agg(
        F.min_by(F.col(values_col), ordering).alias("_v")
    )
    return agg.select(
        month_col, *group, *[F.col("_v")[i].alias(name) for i, name in enumerate(names)]
    )


def pivot_long(
    points: DataFrame,
    date_col: str,
    group: Sequence[str],
    x_col: str,
    y_col: str,
    grid: Sequence[float],
    names: Sequence[str],
    month_col: str = "month",
) -> DataFrame:
    """Long fitted points to one row per (month, *group) with a column per grid point.

    Each column holds ``y_col`` of the row at that grid point with the earliest
    ``date_col`` in the month (NULL if that value is NULL). The grid is fixed in advance,
    so no job runs to discover pivot values and every column exists even when empty.
    """
    aggs = [
        F.min_by(F.col(y_col), F.when(F.col(x_col) == F.lit(float(g)), F.col(date_col))).alias(name)
        for g, name in zip(grid, names)
    ]
    return points.groupBy(month_start(date_col).alias(month_col), *group).agg(*aggs)
