"""Table profiles: extents, column statistics, histograms, category counts, correlations.

Each profile is one or a few aggregations whose partial results Spark combines map-side,
so a profile of a very large table moves only per-partition summaries through the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.functions.numeric import is_number

PROFILE_METRICS = ("non_null_count", "null_count", "null_pct", "mean", "stddev", "min", "max")


def table_extent(df: DataFrame, date_col: str, name: str) -> DataFrame:
    """One row: table_name, row_count, min_date, max_date (NULL dates ignored)."""
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    )


def column_profile(df: DataFrame, columns: Sequence[str], table_name: str | None = None) -> DataFrame:
    """One row per column: counts, missing share, mean, sample deviation, min and max.

    NaN counts as present; mean, deviation, min and max use values that are neither NULL
    nor NaN. All columns are profiled by a single aggregation.
    """
    total = F.count(F.lit(1))
    structs = []
    for c in columns:
        v = F.when(is_number(c), F.col(c))
        nulls = F.count_if(F.col(c).isNull())
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.col(c)).alias("non_null_count"),
            nulls.alias("null_count"),
            F.try_divide(nulls * F.lit(100.0), total).alias("null_pct"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ))
    out = df.agg(F.array(*structs).alias("_p")).select(F.inline("_p"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the minimum to the maximum; empty bins are listed with 0.

    Bin i counts lower <= v < upper; the last bin also counts the maximum. A constant
    column gives one bin. The bounds enter as one scalar subquery, the counts are a grouped
    aggregate over at most ``bins`` keys, and the full set of bins is joined on from a
    generated sequence.
    """
    vals = df.select(F.col(column).alias("v")).where(is_number("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = stats.select(F.struct("lo", "hi")).scalar()
    located = vals.select("v", bounds.alias("_b")).select("v", F.col("_b.lo").alias("lo"), F.col("_b.hi").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))

    def lower_of(i):
        return lo + (i - 1) * width

    # Settle values that rounding put one bin off, so bins follow lower <= v < upper exactly.
    fixed = (F.when(F.col("v") < lower_of(guess), guess - 1)
             .when((guess < bins) & (F.col("v") >= lower_of(guess + 1)), guess + 1)
             .otherwise(guess))
    idx = F.when(hi == lo, F.lit(1)).otherwise(fixed)
    counts = located.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = stats.where(F.col("lo").isNotNull()).select(
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
        "lo", "hi",
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    shaped = all_bins.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
    )
    return shaped.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of every exact value of each column, NULL included as a value."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_c")).select("_c.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each column pair over rows where both are neither NULL nor NaN.

    NULL with fewer than two such rows or a zero variance. One aggregation for all pairs.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    structs = []
    for a, b in pairs:
        both = is_number(a) & is_number(b)
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        n = F.count_if(both)
        sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                n.cast("bigint").alias("n"), corr.alias("correlation")))
    return df.agg(F.array(*structs).alias("_c")).select(F.inline("_c"))


def quality_report(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = (),
                   bins: int = 10) -> DataFrame:
    """One long report ``(section, column_name, metric, item, value)``.

    Sections: 'summary' (row_count, column_count), 'numeric' (the column profile),
    'distribution' (histogram counts by bin number), 'categorical' (value counts), and
    'correlation' when there are at least two numeric columns. Counts are doubles.
    """
    summary = df.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(
        F.struct(F.lit("summary").alias("section"), F.lit(None).cast("string").alias("column_name"),
                 F.lit("row_count").alias("metric"), F.lit(None).cast("string").alias("item"),
                 F.col("n").cast("double").alias("value")),
        F.struct(F.lit("summary").alias("section"), F.lit(None).cast("string").alias("column_name"),
                 F.lit("column_count").alias("metric"), F.lit(None).cast("string").alias("item"),
                 F.lit(float(len(df.columns))).alias("value")),
    )))
    prof = column_profile(df, numeric)
    numeric_rows = prof.select(
        F.lit("numeric").alias("section"), "column_name",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in PROFILE_METRICS])).alias("_m"),
    ).select("section", "column_name", F.col("_m.metric").alias("metric"),
             F.lit(None).cast("string").alias("item"), F.col("_m.value").alias("value"))
    parts = [summary, numeric_rows]
    for c in numeric:
        h = histogram(df, c, bins)
        parts.append(h.select(F.lit("distribution").alias("section"), F.lit(c).alias("column_name"),
                              F.lit("count").alias("metric"), F.col("bin").cast("string").alias("item"),
                              F.col("count").cast("double").alias("value")))
    if categorical:
        cc = category_counts(df, categorical)
        parts.append(cc.select(F.lit("categorical").alias("section"), "column_name", F.lit("count").alias("metric"),
                               F.col("value").alias("item"), F.col("count").cast("double").alias("value")))
    if len(numeric) >= 2:
        cm = correlation_matrix(df, numeric)
        parts.append(cm.select(F.lit("correlation").alias("section"), F.col("column_a").alias("column_name"),
                               F.lit("pearson").alias("metric"), F.col("column_b").alias("item"),
                               F.col("correlation").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_metrics(df: DataFrame, by: Sequence[str], fitted: str, quoted: str) -> DataFrame:
    """Per group: n_points, mse, max_error and R^2 = 1 - mse / population variance of quoted.

    R^2 is NULL when that variance is 0.
    """
    e = F.col(fitted) - F.col(quoted)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.avg(e * e).alias("mse"),
        F.max(F.abs(e)).alias("max_error"),
        F.var_pop(F.col(quoted)).alias("_var"),
    ).withColumn("r_squared", F.when(F.col("_var") != 0, F.lit(1.0) - F.col("mse") / F.col("_var"))).drop("_var")


def curve_metrics(df: DataFrame, by: Sequence[str] = ("curve_name",), value_col: str = "value",
                  tenor_col: str = "tenor") -> DataFrame:
    """Per curve: point_count (all rows), min and max value (non-NULL, non-NaN), min and max tenor."""
    v = F.when(is_number(value_col), F.col(value_col))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("point_count"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.min(tenor_col).alias("min_tenor"),
        F.max(tenor_col).alias("max_tenor"),
    )
