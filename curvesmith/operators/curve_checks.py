"""Checks of delivered curves stored as arrays of points, one row per curve.

Shape and point rules are evaluated inside each row with higher-order functions, so an
audit of every curve is a single projection: no shuffle, no join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURVE_TYPES = ("rates", "credit", "fx", "inflation", "volatility")
FAILURE_CODES = ("type", "date", "empty", "order", "tenor", "weight", "value")


def _shape(curve_type: Column, curve_date: Column, points: Column, as_of) -> dict[str, Column]:
    n = F.coalesce(F.size(points), F.lit(0))
    tenors = F.transform(points, lambda p: p["tenor"])
    ordered = F.when(n < 2, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(1), n - 1),
                 lambda i: F.try_element_at(tenors, i + 1) > F.try_element_at(tenors, i))
    )
    no_null = ~F.coalesce(F.exists(tenors, lambda t: t.isNull()), F.lit(False))
    return {
        "type_ok": F.coalesce(curve_type.isin(*CURVE_TYPES), F.lit(False)),
        "date_ok": F.coalesce(curve_date <= F.lit(as_of).cast("timestamp"), F.lit(False)),
        "has_points": n >= 1,
        "tenors_ok": F.coalesce(no_null & ordered, F.lit(False)),
    }


def tenor_bad(p: Column) -> Column:
    return p["tenor"].isNull() | (p["tenor"] < 0)


def weight_bad(p: Column) -> Column:
    w = p["weight"]
    return w.isNotNull() & (F.isnan(w) | (w < 0) | (w > 1))


def value_bad(p: Column, curve_type: Column) -> Column:
    v = p["value"]
    bounded = (
        F.when(curve_type == "rates", (v < -10) | (v > 30))
        .when(curve_type == "fx", ~(v > 0))
        .when(curve_type == "volatility", (v < 0) | (v > 200))
        .otherwise(F.lit(False))
    )
    return v.isNull() | F.isnan(v) | F.coalesce(bounded, F.lit(False))


def check_curve_shape(curves: DataFrame, as_of) -> DataFrame:
    """Per curve: type_ok, date_ok (not NULL, not after ``as_of``), has_points, tenors_ok
    (no NULL tenor, strictly increasing in list order) and passed (all four)."""
    s = _shape(F.col("curve_type"), F.col("curve_date"), F.col("points"), as_of)
    out = curves.select("curve_id", *[v.alias(k) for k, v in s.items()])
    return out.withColumn("passed", F.col("type_ok") & F.col("date_ok") & F.col("has_points") & F.col("tenors_ok"))


def check_curve_points(curves: DataFrame) -> DataFrame:
    """One row per point and failed rule: ``(curve_id, position, rule)``, position from 1."""
    pts = curves.select("curve_id", "curve_type", F.posexplode("points").alias("pos", "p"))
    rules = F.array(
        F.when(tenor_bad(F.col("p")), F.lit("tenor")),
        F.when(weight_bad(F.col("p")), F.lit("weight")),
        F.when(value_bad(F.col("p"), F.col("curve_type")), F.lit("value")),
    )
    return pts.select(
        "curve_id", (F.col("pos") + 1).cast("int").alias("position"), F.explode(F.array_compact(rules)).alias("rule")
    )


def external_curve_audit(curves: DataFrame, as_of) -> DataFrame:
    """One verdict per curve: ``(curve_id, curve_type, passed, failures)``.

    ``failures`` is the sorted list of distinct codes: 'type', 'date', 'empty', 'order' from
    the shape rules and 'tenor', 'weight', 'value' when any point breaks that rule.
    """
    ct, pts = F.col("curve_type"), F.col("points")
    s = _shape(ct, F.col("curve_date"), pts, as_of)

    def any_point(pred):
        return F.coalesce(F.exists(pts, pred), F.lit(False))

    codes = F.array(
        F.when(~s["type_ok"], F.lit("type")),
        F.when(~s["date_ok"], F.lit("date")),
        F.when(~s["has_points"], F.lit("empty")),
        F.when(~s["tenors_ok"], F.lit("order")),
        F.when(any_point(tenor_bad), F.lit("tenor")),
        F.when(any_point(weight_bad), F.lit("weight")),
        F.when(any_point(lambda p: value_bad(p, ct)), F.lit("value")),
    )
    failures = F.array_sort(F.array_compact(codes))
    return curves.select("curve_id", "curve_type", failures.alias("failures")).select(
        "curve_id", "curve_type", (F.size("failures") == 0).alias("passed"), "failures"
    )


def validation_report(audit: DataFrame, dataset_col: str = "curve_type") -> DataFrame:
    """Per dataset: curve_count, failed_count, passed and the sorted distinct failure codes.

    Codes are reduced to distinct (dataset, code) pairs before they are gathered, so a
    dataset's list is bounded by the number of codes, however many curves it holds.
    """
    counts = audit.groupBy(F.col(dataset_col).alias("dataset")).agg(
        F.count(F.lit(1)).alias("curve_count"),
        F.count_if(~F.col("passed")).alias("failed_count"),
    )
    codes = (audit.select(F.col(dataset_col).alias("dataset"), F.explode("failures").alias("code")).distinct()
             .groupBy("dataset").agg(F.array_sort(F.collect_list("code")).alias("messages")))
    joined = counts.join(codes, counts["dataset"].eqNullSafe(codes["dataset"]), "left")
    return joined.select(
        counts["dataset"], "curve_count", "failed_count", (F.col("failed_count") == 0).alias("passed"),
        F.coalesce(F.col("messages"), F.array().cast("array<string>")).alias("messages"),
    )
