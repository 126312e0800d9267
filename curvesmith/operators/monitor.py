"""Monitoring of daily runs: threshold alerts, severity grades, retention and run metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvesmith.functions.numeric import is_number
from curvesmith.operators.profile import curve_metrics

RETENTION_DAYS = {"prod": 90, "dev": 7}
SEVERITY_THRESHOLDS = {
    # level: (missing-data percentage, anomaly score) that must be exceeded
    "critical": (20.0, 5.0),
    "high": (10.0, 4.0),
    "alert": (5.0, 3.0),
}
DEV_SEVERITY_THRESHOLDS = {"alert": (20.0, 5.0)}


def latest_runs(job_runs: DataFrame, environment: str = "prod") -> DataFrame:
    """The latest run of each (trade_date, asset_class): greatest started_at, then run_id."""
    runs = job_runs.where(F.col("environment") == environment)
    latest = runs.groupBy("trade_date", "asset_class").agg(
        F.max_by(F.struct("finished_at", "status", "started_at"), F.struct("started_at", "run_id")).alias("_r")
    )
    return latest.select("trade_date", "asset_class", "_r.*")


def threshold_alerts(job_runs: DataFrame, quote_counts: DataFrame, min_quotes: int = 100,
                     max_seconds: float = 300.0, environment: str = "prod") -> DataFrame:
    """Alert rows per (trade_date, asset_class) that has a run in ``environment``.

    ``quote_counts`` holds (trade_date, asset_class, market_data_count). Rules:
    'missing_market_data' when fewer than ``min_quotes`` quotes arrived; 'processing_timeout'
    when the latest run took more than ``max_seconds`` or timed out (metric NULL then).
    A latest run that is still RUNNING is not judged by its time yet; missing quotes are reported all the same.
    """
    latest = latest_runs(job_runs, environment)
    joined = latest.join(quote_counts, ["trade_date", "asset_class"], "left")
    count = F.coalesce(F.col("market_data_count"), F.lit(0)).cast("double")
    secs = F.when(F.col("status") != "RUNNING", F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1e6)
    timeout = F.col("status") == "TIMEOUT"
    alerts = F.array(
        F.when(count < min_quotes, F.struct(F.lit("missing_market_data").alias("rule"), F.lit("ERROR").alias("severity"),
                                             count.alias("metric_value"))),
        F.when(timeout | (secs > max_seconds),
               F.struct(F.lit("processing_timeout").alias("rule"), F.lit("ERROR").alias("severity"),
                        F.when(timeout, F.lit(None).cast("double")).otherwise(secs).alias("metric_value"))),
    )
    return joined.select("trade_date", "asset_class", F.inline(F.array_compact(alerts)))


def anomaly_stats(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Per date the percentage of missing values and the largest distance from the mean in standard deviations.

    The largest distance is reached at the date's minimum or maximum, so one aggregation gives
    it without revisiting the rows.
    """
    v = F.when(is_number(value_col), F.col(value_col))
    g = df.groupBy(date_col).agg(
        F.try_divide(F.count_if(F.col(value_col).isNull()) * F.lit(100.0), F.count(F.lit(1))).alias("missing_pct"),
        F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"), F.min(v).alias("_min"), F.max(v).alias("_max"),
    )
    spread = F.greatest(F.col("_max") - F.col("_mean"), F.col("_mean") - F.col("_min"))
    return g.select(date_col, "missing_pct", F.when(F.col("_sd") != 0, spread / F.col("_sd")).alias("anomaly_score"))


def severity(thresholds: dict[str, tuple[float, float]]) -> Column:
    """The worst level whose missing percentage or anomaly score is exceeded, else 'none'."""
    found = F.lit("none")
    for level in ("alert", "high", "critical"):
        if level in thresholds:
            missing, score = thresholds[level]
            hit = (F.col("missing_pct") > missing) | F.coalesce(F.col("anomaly_score") > score, F.lit(False))
            found = F.when(hit, F.lit(level)).otherwise(found)
    return found


def severity_grades(df: DataFrame, date_col: str, value_col: str, thresholds=None) -> DataFrame:
    """Per date: missing_pct, anomaly_score and a severity of critical, high, alert or none."""
    return anomaly_stats(df, date_col, value_col).withColumn("severity", severity(thresholds or SEVERITY_THRESHOLDS))


def run_report(job_runs: DataFrame, inputs: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """How each (environment, trade_date, asset_class) of the run log went.

    ``inputs`` maps an asset class to its quotes and their value columns. ``severity`` grades the
    date's quotes by the environment's own thresholds, the worst column counting; it is NULL for
    classes and dates without quotes. Log lines of one run_id count once.
    """
    runs = job_runs.where(F.col("environment").isin("prod", "dev")).dropDuplicates(["run_id"])
    first_success = F.min(F.when(F.col("status") == "SUCCEEDED", F.col("finished_at")))
    report = runs.groupBy("environment", "trade_date", "asset_class").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("status", F.struct("started_at", "run_id")).alias("status"),
        ((F.unix_micros(first_success) - F.unix_micros(F.min("started_at"))) / F.lit(1e6)).alias("seconds_to_success"))
    stats = None
    for asset_class, (quotes, columns) in inputs.items():
        for c in columns:
            one = anomaly_stats(quotes, "trade_date", c).withColumn("asset_class", F.lit(asset_class))
            stats = one if stats is None else stats.unionByName(one)
    worst = stats.groupBy("trade_date", "asset_class").agg(
        F.max("missing_pct").alias("missing_pct"), F.max("anomaly_score").alias("anomaly_score"))
    graded = F.when(F.col("environment") == "dev", severity(DEV_SEVERITY_THRESHOLDS)).otherwise(severity(SEVERITY_THRESHOLDS))
    return report.join(worst, ["trade_date", "asset_class"], "left").select(
        "environment", "trade_date", "asset_class", "attempts", "status", "seconds_to_success",
        F.when(F.col("missing_pct").isNotNull(), graded).alias("severity"))


def within_retention(runs: DataFrame, as_of, retention: dict[str, int] | None = None) -> DataFrame:
    """Rows whose trade_date lies within their environment's retention window ending ``as_of``."""
    retention = retention or RETENTION_DAYS
    days = None
    for env, n in retention.items():
        days = F.when(F.col("environment") == env, F.lit(n)) if days is None else days.when(F.col("environment") == env, F.lit(n))
    a = F.lit(as_of).cast("date")
    return runs.where(days.isNotNull() & (F.col("trade_date") >= F.date_sub(a, days)) & (F.col("trade_date") <= a))


def run_metrics(curves: DataFrame) -> DataFrame:
    """Per (trade_date, asset_class, curve_name): point count, value and tenor ranges, and
    curve_count = distinct curve names of that class on that date."""
    m = curve_metrics(curves, ("trade_date", "asset_class", "curve_name"))
    w = Window.partitionBy("trade_date", "asset_class")
    return m.withColumn("curve_count", F.count(F.lit(1)).over(w))
