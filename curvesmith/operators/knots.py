"""Gather the quoted points of every curve into one sorted array of knots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.functions.numeric import col_of, is_number

KNOTS_TYPE = "array<struct<x:double,y:double>>"


def curve_knots(
    df: DataFrame,
    by: Sequence[str],
    x,
    y,
    *,
    positive_only: bool = False,
    knots_col: str = "knots",
) -> DataFrame:
    """One row per curve: ``(*by, knots, n_knots)``.

    Points whose x or y is NULL or NaN are dropped; y is averaged over equal x; with
    ``positive_only`` knots whose averaged y is not above 0 are dropped too; knots are
    sorted by x. Curves whose points all drop out give no row. Both aggregations run partially before their shuffle, so a curve or a
    point quoted very many times is reduced map-side instead of landing whole on one task.
    """
    by = list(by)
    raw = df.select(
        *[F.col(b) for b in by],
        col_of(x).cast("double").alias("_x"),
        col_of(y).cast("double").alias("_y"),
    )
    # Invalid points keep their row but lose their y; they vanish in the average. Testing x
    # here, rather than filtering on it, keeps its (possibly costly) expression evaluated
    # once per row instead of once more in a pushed-down filter.
    keep = is_number("_x") & is_number("_y")
    pts = raw.withColumn("_y", F.when(keep, F.col("_y")))
    per_x = pts.groupBy(*by, "_x").agg(F.avg("_y").alias("_y")).where(F.col("_y").isNotNull())
    if positive_only:
        per_x = per_x.where(F.col("_y") > 0)
    knots = per_x.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_x").alias("x"), F.col("_y").alias("y")))).alias(knots_col)
    )
    return knots.withColumn("n_knots", F.size(knots_col))
