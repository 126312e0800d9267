"""Curve and quality history: every date of the quote tables judged, built and compared in one plan.

Dates never mix: gates, outlier statistics and curves are computed per trade date, so a
date's outcome is the one it would have alone.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvesmith.functions.numeric import is_number
from curvesmith.operators.monitor import run_metrics
from curvesmith.operators.quality import RULE_SETS, market_data_gate, offending_rows, quality_gate, quality_scorecard
from curvesmith.plans.daily import CLASS_CURVES, JOB_NAME, build_class_curves, metric_points, new_run_id, to_standard
from curvesmith.sources.sinks import append_audit, replace_partition, stored_partitions, write_partitioned
from curvesmith.sources.tables import SCHEMAS
from curvesmith.sources.workspace import staged

DATE = ["trade_date"]
# When the daily job reads the quotes of a trade date: 05:30 UTC on the day after it.
CUT_OFF_MINUTES = 24 * 60 + 330


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Every trade date of each class judged by each rule of its input rule set, from that date's rows alone."""
    return _union([quality_scorecard(df, RULE_SETS[c], by=DATE).select(
        "trade_date", F.lit(c).alias("asset_class"), "rule", "violations", "passed") for c, df in tables.items()])


def quality_exceptions(tables: dict[str, DataFrame]) -> DataFrame:
    """Every quote that breaks an input rule of its class, judged over the whole table, with each rule it breaks."""
    return _union([offending_rows(df, RULE_SETS[c]).select(
        F.lit(c).alias("asset_class"), "quote_id", "trade_date", "rule", "violations") for c, df in tables.items()])


def curve_alerts(tables: dict[str, DataFrame], min_score: float = 0.8, min_points: int = 10) -> DataFrame:
    """Alerts per trade date and class: quotes that pass too few of their rules, and too few curve points."""
    parts = []
    for c, quotes in tables.items():
        scores = quality_scorecard(quotes, RULE_SETS[c], by=DATE).groupBy("trade_date").agg(
            F.avg(F.col("passed").cast("int")).alias("score"))
        points = build_class_curves(c, quotes).groupBy("trade_date").agg(F.count(F.lit(1)).alias("points"))
        count = F.coalesce("points", F.lit(0)).cast("double")
        alerts = F.array_compact(F.array(
            F.when(F.col("score") < min_score, _alert("low_quality_score", "WARNING", F.col("score"))),
            F.when(count < min_points, _alert("few_curve_points", "INFO", count))))
        parts.append(scores.join(points, "trade_date", "left").select("trade_date", F.lit(c).alias("asset_class"), F.inline(alerts)))
    return _union(parts)


def _alert(rule: str, severity: str, value: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), value.alias("metric_value"))


def curve_backfill(spark: SparkSession, tables: dict[str, DataFrame], run_ts, curves_path: str, metrics_path: str,
                   audit_path: str, first=None, last=None, fx_vol_quotes: DataFrame | None = None,
                   run_id: int | None = None, environment: str = "prod") -> DataFrame:
    """Do the daily run for every trade date from ``first`` to ``last`` (default: all) and return one row per date and class.

    All dates of a class are gated, built, gated again and published together. What is published,
    and the metrics, are those of running the dates one by one: a date that fails a gate keeps its
    old curves, one that passes without a curve loses them. One audit row is appended per date and class.
    """
    run_id = new_run_id() if run_id is None else run_id
    outcomes = []
    for c, quotes in tables.items():
        started = datetime.now()
        day = F.col("trade_date")
        quotes = quotes.where(day.isNotNull())
        quotes = quotes if first is None else quotes.where(day >= F.lit(first).cast("date"))
        quotes = quotes if last is None else quotes.where(day <= F.lit(last).cast("date"))
        gated = staged(market_data_gate(quotes, RULE_SETS[c], by=DATE), "input_gates")
        admitted = quotes.join(gated.where("passed").select("trade_date"), "trade_date", "left_semi")
        built = staged(build_class_curves(c, admitted, fx_vol_quotes if c == "FX" else None), "built_curves")
        outcome = staged(_outcomes(c, gated, built), "outcomes")
        _publish(spark, c, built, outcome, run_ts, run_id, curves_path, metrics_path)
        append_audit(outcome.select(
            F.lit(run_id).cast("bigint").alias("run_id"), F.lit(JOB_NAME).alias("job_name"), F.lit(environment).alias("environment"),
            "trade_date", "asset_class", F.lit(started).alias("started_at"), F.lit(datetime.now()).alias("finished_at"), "status",
            F.concat(F.lit("gate failed at rule "), "failed_rule").alias("error_message")).select(*SCHEMAS["job_runs"].names), audit_path)
        outcomes.append(outcome)
    return _union(outcomes)


def _outcomes(asset_class: str, gated: DataFrame, built: DataFrame) -> DataFrame:
    """One row per gated date: whether both gates pass, else where and why not, and what was built."""
    judged = quality_gate(built, RULE_SETS[f"{asset_class}_curves"], by=DATE).select(
        "trade_date", F.col("passed").alias("curves_pass"), F.col("failed_rule").alias("curves_fail"))
    sizes = built.groupBy("trade_date").agg(F.count_distinct("curve_name").alias("curves"), F.count(F.lit(1)).alias("points"))
    out_ok = F.coalesce("curves_pass", F.lit(True))
    good = F.col("passed") & out_ok
    return gated.join(judged.join(sizes, "trade_date"), "trade_date", "left").select(
        "trade_date", F.lit(asset_class).alias("asset_class"),
        F.when(good, "SUCCEEDED").otherwise("FAILED").alias("status"),
        F.when(~F.col("passed"), "input").when(~out_ok, "output").alias("failed_stage"),
        F.when(F.col("passed"), F.col("curves_fail")).otherwise(F.col("failed_rule")).alias("failed_rule"),
        *[F.when(good, F.coalesce(n, F.lit(0))).otherwise(0).cast("bigint").alias(f"{n[:-1]}_count") for n in ("curves", "points")])


def _publish(spark, asset_class: str, built: DataFrame, outcome: DataFrame, run_ts, run_id: int, curves_path: str,
             metrics_path: str) -> None:
    """Replace the curves and metrics of the dates that passed, and of no other."""
    curve_type = CLASS_CURVES[asset_class][0]
    good = outcome.where("status = 'SUCCEEDED'")
    curves = built.join(good.where("point_count > 0").select("trade_date"), "trade_date", "left_semi")
    metrics = run_metrics(metric_points(asset_class, curves)).withColumn("run_id", F.lit(run_id).cast("bigint"))
    targets = [(to_standard(asset_class, curves, run_ts), curves_path, "curve_type", curve_type),
               (metrics, metrics_path, "asset_class", asset_class)]
    for rows, path, column, value in targets:
        stored = stored_partitions(spark, path, "trade_date", **{column: value})
        write_partitioned(rows, path, ["trade_date", column])
        if stored is not None:
            # At most one row per calendar day: dates that had curves and now pass without any.
            for row in stored.join(good.where("point_count = 0"), "trade_date", "left_semi").collect():
                replace_partition(rows.limit(0), path, **{"trade_date": str(row["trade_date"]), column: value})


def curve_revisions(tables: dict[str, DataFrame], cut_off_minutes: int = CUT_OFF_MINUTES) -> DataFrame:
    """Every point of the curves with late quotes, as first built from the quotes in time and as built from all.

    A quote is late when it is loaded more than ``cut_off_minutes`` after its trade date began (UTC).
    Only curves with a late quote are built, twice each.
    """
    late = F.unix_micros("load_timestamp") > F.unix_date("trade_date") * F.lit(86_400_000_000) + F.lit(cut_off_minutes * 60_000_000)
    point = ["trade_date", "curve_name", "tenor"]
    parts = []
    for c, quotes in tables.items():
        named = quotes.withColumn("curve_name", _curve_name(c))
        revised = named.where(late & F.col("curve_name").isNotNull()).groupBy("trade_date", "curve_name").agg(
            F.count_distinct("quote_id").alias("late_quotes"))
        rows = named.join(revised, ["trade_date", "curve_name"], "left_semi").drop("curve_name")
        value = CLASS_CURVES[c][1]
        first = build_class_curves(c, rows.where(~late)).select(*point, F.col(value).alias("first_value"))
        final = build_class_curves(c, rows).select(*point, F.col(value).alias("final_value"))
        parts.append(first.join(final, point, "full").join(revised, ["trade_date", "curve_name"]).select(
            "trade_date", F.lit(c).alias("asset_class"), "curve_name", "tenor", "first_value", "final_value",
            (F.col("final_value") - F.col("first_value")).alias("revision"), "late_quotes"))
    return _union(parts)


def _curve_name(asset_class: str) -> Column:
    """The name of the curve that a quote feeds, as the class's builder gives it; NULL if it feeds none."""
    if asset_class == "IR":
        return F.when(F.col("instrument_type") == "SWAP", F.concat("currency", F.lit("_SWAP")))
    if asset_class == "FX":
        return F.col("currency_pair")
    return F.concat("issuer", F.lit("_"), "rating")


def curve_changes(points: DataFrame, calendar: DataFrame) -> DataFrame:
    """Change of every curve at each grid point since the business day before.

    ``points`` has ``curve_type, curve_name, trade_date, tenor, axis, value``, one row per point and
    date; ``calendar`` numbers its business days. A curve that lacks the previous business day
    gives no row there. Each grid point's dates are passed in order once: at most one row per day.
    """
    days = calendar.where("is_business_day").select(F.col("cal_date").alias("trade_date"), "ordinal")
    w = Window.partitionBy("curve_type", "curve_name", "tenor", "axis").orderBy("ordinal")
    before = F.lag(F.struct("ordinal", "trade_date", "value")).over(w)
    moved = points.where(is_number("value")).join(days, "trade_date").withColumn("_before", before)
    return moved.where(F.col("_before.ordinal") == F.col("ordinal") - 1).select(
        "curve_type", "curve_name", "trade_date", "tenor", "axis", F.col("_before.trade_date").alias("previous_date"),
        F.col("_before.value").alias("previous_value"), "value", (F.col("value") - F.col("_before.value")).alias("change"))
