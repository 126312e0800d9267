"""How far each data contributor stands from the others, and exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvesmith.functions.numeric import is_number

# percentile_approx errs by at most 1 / ACCURACY of a group's rows, so its values at twice that
# distance on both sides of the middle enclose the median.
ACCURACY = 10_000


def exact_medians(df: DataFrame, by: Sequence[str], value: str, out: str = "median", sums: Sequence[str] = ()) -> DataFrame:
    """The exact median of ``value`` per group: ``(*by, n, *sums, out)``; an even count averages the middle two.

    An approximate quantile sketch encloses the middle, all rows outside are only counted, and the few
    distinct values inside are ranked. No group is gathered or sorted whole. ``by`` compares NULL as equal.
    It must name few groups, such as one per contributor: their sketched bounds are sent to every task, so
    that the rows stay where they are. ``n`` counts values that aren't NULL; a group without any has no
    median. ``sums`` names columns to total over all rows of a group.
    """
    margin = 2.0 / ACCURACY
    totals = [f"_sum{i}" for i in range(len(sums))]
    bounds = df.groupBy(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], ACCURACY).alias("_ends"),
        *[F.sum(c).alias(t) for c, t in zip(sums, totals)])
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    # Values below the bracket fold into one entry at its lower end's left, as only their number matters.
    place = F.when(F.col(value) >= F.col("_ends")[0], F.col(value))
    near = F.col(value).isNull() | (F.col(value) <= F.col("_ends")[1])
    inside = df.select(*by, value).join(F.broadcast(bounds), same).where(near).groupBy(*by, "n", *totals, place.alias("_v")).agg(
        F.count(value).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*by).orderBy(F.col("_v").asc_nulls_first()))
    ranked = inside.withColumn("_upto", upto)

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_upto") > position, F.col("_v")))

    middle = ranked.groupBy(*by, "n", *totals).agg(
        at(F.floor((F.col("n") - 1) / 2)).alias("_a"), at(F.floor(F.col("n") / 2)).alias("_b"))
    return middle.select(*by, "n", *[F.col(t).alias(c) for c, t in zip(sums, totals)], ((F.col("_a") + F.col("_b")) / 2).alias(out))


def others_median(values: Column) -> Column:
    """For a sorted array, the median of all other elements at each position; NULL for a single element."""
    n = F.size(values)

    def without(i: Column, k: Column) -> Column:
        return F.get(values, k + (k >= i).cast("int"))

    low, high = F.floor((n - 2) / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return F.transform(values, lambda _, i: F.when(n > 1, (without(i, low) + without(i, high)) / 2))


def contributor_scorecard(quotes: DataFrame, point: Sequence[str]) -> DataFrame:
    """Per ``source``: its quotes, late and corrected ones, and how its values differ from the other sources' median.

    ``quotes`` are distinct rows with ``quote_id, source, trade_date, load_timestamp, value`` and the
    ``point`` columns, of which a NULL ``tenor_years`` places a quote nowhere. A source speaks at a
    point through its last quote with a usable value. An array holds one value per source and point.
    """
    loaded = F.struct("load_timestamp", "quote_id")
    late = F.unix_micros("load_timestamp") >= (F.unix_date("trade_date") + 1) * F.lit(86_400_000_000)
    spoken = quotes.groupBy(*point, "source").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(late).alias("late_quotes"),
        F.max_by(F.when(is_number("value"), F.col("value")), F.when(is_number("value"), loaded)).alias("value"))

    # Sources without a value stay, as their quotes count too: falling order puts them last.
    placed = F.col("tenor_years").isNotNull()
    said = spoken.groupBy(*point).agg(F.sort_array(F.collect_list(F.struct(
        F.when(placed, F.col("value")).alias("value"), "source", "quotes", "late_quotes")), asc=False).alias("_said"))
    said = said.withColumn("_values", F.array_compact("_said.value"))
    apart = said.select("tenor_years", F.inline(F.arrays_zip("_said", others_median(F.col("_values")).alias("_others")))).select(
        F.col("_said.source").alias("source"), F.col("_said.quotes").alias("quotes"), F.col("_said.late_quotes").alias("late_quotes"),
        F.when(placed, F.col("_said.quotes") - 1).otherwise(0).alias("corrected_quotes"),
        (F.col("_said.value") - F.col("_others")).alias("_d"))
    counts = ["quotes", "late_quotes", "corrected_quotes"]
    both = apart.select("source", *counts, F.inline(F.array(
        F.struct(F.lit("bias").alias("_what"), F.col("_d").alias("_d")),
        F.struct(F.lit("distance").alias("_what"), F.abs("_d").alias("_d")))))
    return exact_medians(both, ["source", "_what"], "_d", sums=counts).groupBy("source").agg(
        *[F.max(c).alias(c) for c in counts], F.max("n").alias("compared_points"),
        *[F.max(F.when(F.col("_what") == m, F.col("median"))).alias(m) for m in ("bias", "distance")])
