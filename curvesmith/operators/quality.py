"""Data-quality checks as tables.

Every check returns rows ``(rule, column_name, violations, passed)`` computed with Spark
aggregates; only a gate's final verdict is ever brought to the driver. Whole-table
statistics (mean, deviation) enter the row expressions as scalar subqueries, so z-scores
need neither a join nor an unpartitioned window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curvesmith.functions import tenor_years
from curvesmith.functions.numeric import is_number

CHECK_SCHEMA = "rule string, column_name string, violations bigint, passed boolean"


def _row(rule: str, column: str | None, violations: Column) -> Column:
    v = violations.cast("bigint")
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).cast(StringType()).alias("column_name"),
        v.alias("violations"),
        F.coalesce(v == 0, F.lit(False)).alias("passed"),
    )


def _rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """One aggregation over ``df`` producing one result row per entry of ``rows``."""
    return df.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))


def check_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rule 'not_null' per column: rows where the column is NULL (NaN is a value)."""
    return _rows(df, [_row("not_null", c, F.count_if(F.col(c).isNull())) for c in columns])


def range_violation(c: str, lo, hi) -> Column:
    """True for a non-NULL value that is NaN or outside the inclusive bounds; NULL passes."""
    x = F.col(c)
    bad = F.isnan(x)
    if lo is not None:
        bad = bad | (x < F.lit(lo))
    if hi is not None:
        bad = bad | (x > F.lit(hi))
    return x.isNotNull() & bad


def check_ranges(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rule 'range': values outside [lo, hi] or NaN; NULL passes."""
    return _rows(df, [_row("range", column, F.count_if(range_violation(column, lo, hi)))])


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``violations`` = rows - distinct keys (NULL keys compare equal).

    A grouped count, combined map-side, so even a key repeated by a third of the rows
    never gathers its rows in one task.
    """
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))


def check_unique(df: DataFrame, keys: Sequence[str], rule: str = "unique") -> DataFrame:
    name = ",".join(keys)
    return duplicate_count(df, keys).select(F.inline(F.array(_row(rule, name, F.col("violations")))))


def order_axis(df: DataFrame, order_col: str) -> Column:
    """Numeric order of a tenor column: labels are read as years, numbers used as they are."""
    if isinstance(df.schema[order_col].dataType, StringType):
        return tenor_years(order_col)
    return F.col(order_col).cast("double")


def tenor_extremes(df: DataFrame, curve: Sequence[str], order_col: str, value_col: str) -> DataFrame:
    """Smallest and largest usable value per curve and position on its tenor axis: ``(*curve, _axis, _lo, _hi)``."""
    x = F.when(is_number(value_col), F.col(value_col))
    return df.groupBy(*curve, order_axis(df, order_col).alias("_axis")).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))


def turns_back(curve: Sequence[str], lo: str, hi: str, rising: bool) -> Column:
    """Over rows per curve and ``_axis``: whether the values turn against the direction where a tenor follows another.

    Rows ordered by tenor, then along the direction, can only break it there, so a curve is judged
    from two values per tenor. Rows without an axis or without values are passed over.
    """
    before = Window.partitionBy(*curve).orderBy("_axis").rowsBetween(Window.unboundedPreceding, -1)
    first, last = (lo, hi) if rising else (hi, lo)
    placed = F.col("_axis").isNotNull()
    previous = F.last(F.when(placed, F.col(last)), ignorenulls=True).over(before)
    return F.coalesce(placed & (F.col(first) < previous if rising else F.col(first) > previous), F.lit(False))


def monotonic_count(df: DataFrame, curve: Sequence[str], order_col: str, value_col: str,
                    ascending: bool = True) -> DataFrame:
    tenors = tenor_extremes(df, curve, order_col, value_col)
    return tenors.select(turns_back(curve, "_lo", "_hi", ascending).alias("_bad")).agg(
        F.count_if("_bad").alias("violations"))


def check_monotonic(df: DataFrame, curve: Sequence[str], order_col: str, value_col: str,
                    ascending: bool = True, rule: str = "monotonic") -> DataFrame:
    """Rule 'monotonic': rows whose value falls (rises when not ``ascending``) within a curve,
    rows ordered by the tenor axis then the value. NULL or NaN values and unreadable tenors are left out."""
    return monotonic_count(df, curve, order_col, value_col, ascending).select(
        F.inline(F.array(_row(rule, value_col, F.col("violations"))))
    )


def zscore(df: DataFrame, column: str, by: Sequence[str] = ()) -> Column:
    """|x - mean| / sample deviation over values that are neither NULL nor NaN.

    With no ``by`` the statistics span the whole table and enter as scalar subqueries.
    NULL for a NULL or NaN value, or when the deviation is NULL or 0.
    """
    valid = df.where(is_number(column))
    x = F.col(column)
    if by:
        raise ValueError("per-group z-scores are computed by joining grouped statistics")
    mean = valid.agg(F.avg(column)).scalar()
    sd = valid.agg(F.stddev_samp(column)).scalar()
    return F.when(is_number(column), F.try_divide(F.abs(x - mean), F.when(sd != 0, sd)))


def zscores(df: DataFrame, column: str, out: str = "zscore") -> DataFrame:
    return df.withColumn(out, zscore(df, column))


def check_outliers(df: DataFrame, column: str, n_std: float = 3.0, rule: str = "anomalies") -> DataFrame:
    """Rule 'anomalies': whole-table z-scores strictly above ``n_std``; NULL z-scores pass."""
    z = zscore(df, column)
    return _rows(df, [_row(rule, column, F.count_if(z > F.lit(float(n_std))))])


def parse_interval(interval: str) -> tuple[int, str]:
    """'1 day', '2 weeks', '1 month' -> (count, unit)."""
    parts = interval.strip().lower().split()
    if len(parts) != 2 or not parts[0].isdigit():
        raise ValueError(f"unsupported interval {interval!r}")
    unit = parts[1].rstrip("s")
    if unit not in ("day", "week", "month"):
        raise ValueError(f"unsupported interval unit in {interval!r}")
    return int(parts[0]), unit


def _gaps_between(dates: Column, interval: str) -> Column:
    """How many neighbours in a set of dates lie further apart than ``interval``."""
    n, unit = parse_interval(interval)
    if unit == "month":
        dates = F.array_distinct(F.transform(dates, lambda d: F.trunc(d, "month")))
    dates = F.array_sort(dates)

    def wide(a: Column, b: Column) -> Column:
        return F.months_between(b, a) > n if unit == "month" else F.datediff(b, a) > n * (7 if unit == "week" else 1)

    return F.size(F.filter(F.zip_with(dates, F.slice(dates, 2, F.size(dates)), wide), lambda gap: gap))


def gap_count(df: DataFrame, date_col: str, interval: str = "1 day") -> DataFrame:
    """Gaps between consecutive distinct dates larger than ``interval`` (calendar days).

    The dates are reduced to their distinct values before the ordered pass, so the window
    sees at most one row per calendar day. Monthly intervals compare month buckets.
    """
    n, unit = parse_interval(interval)
    dates = df.select(F.col(date_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    if unit == "month":
        dates = dates.select(F.trunc("_d", "month").alias("_d")).distinct()
    nxt = F.lead("_d").over(Window.orderBy("_d"))
    if unit == "day":
        gap = F.datediff(nxt, F.col("_d")) > n
    elif unit == "week":
        gap = F.datediff(nxt, F.col("_d")) > 7 * n
    else:
        gap = F.months_between(nxt, F.col("_d")) > n
    return dates.select(gap.alias("_g")).agg(F.count_if(F.col("_g")).alias("violations"))


def check_date_gaps(df: DataFrame, date_col: str, interval: str = "1 day", rule: str = "date_gaps") -> DataFrame:
    """Rule 'date_gaps': consecutive distinct dates further apart than ``interval``."""
    return gap_count(df, date_col, interval).select(F.inline(F.array(_row(rule, date_col, F.col("violations")))))


def _outside_dates(df: DataFrame, date_col: str, min_date, max_date) -> Column:
    """Rows dated before ``min_date`` or after ``max_date``; NULL if there is no such column."""
    if date_col not in df.columns:
        return F.max(F.lit(None).cast("bigint"))
    d = F.col(date_col)
    bad = F.lit(False)
    if min_date is not None:
        bad = bad | (d < F.lit(min_date).cast("date"))
    if max_date is not None:
        bad = bad | (d > F.lit(max_date).cast("date"))
    return F.count_if(d.isNotNull() & bad)


def check_schema(df: DataFrame, required: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Rules 'present', 'not_null' and 'type'. An absent column is reported, never raised."""
    types = types or {}
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = [_row("present", c, F.lit(0 if c in fields else 1)) for c in required]
    rows += [_row("not_null", c, F.count_if(F.col(c).isNull())) for c in required if c in fields]
    rows += [
        _row("type", c, F.lit(0 if fields[c].simpleString() == t.lower() else 1))
        for c, t in types.items() if c in fields
    ]
    return _rows(df, rows)


def check_date_range(df: DataFrame, date_col: str, min_date=None, max_date=None,
                     rule: str = "date_range") -> DataFrame:
    """Rule 'date_range': dates before ``min_date`` or after ``max_date``; NULL passes.

    An absent column gives NULL violations and a failed rule.
    """
    if date_col not in df.columns:
        spark = df.sparkSession
        return spark.createDataFrame([(rule, date_col, None, False)], CHECK_SCHEMA)
    return _rows(df, [_row(rule, date_col, _outside_dates(df, date_col, min_date, max_date))])


# ---------------------------------------------------------------- rule sets, scorecards, gates
@dataclass(frozen=True)
class RuleSet:
    """The checks configured for one kind of table.

    ``key`` columns must be unique together; ``order_col`` orders a curve (a tenor label or
    a numeric tenor) and the curve is the key without it. ``monotonic`` maps a column to
    'rising' or 'falling'. ``nullable`` lists required columns allowed to be NULL.
    """

    name: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    ranges: dict[str, tuple[float, float]]
    monotonic: dict[str, str]
    outliers: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)
    order_col: str = "tenor"
    n_std: float = 3.0
    max_gap: str | None = "1 day"
    date_col: str = "trade_date"
    nullable: tuple[str, ...] = ()

    @property
    def curve(self) -> tuple[str, ...]:
        return tuple(k for k in self.key if k != self.order_col)


RULE_SETS = {
    "IR": RuleSet(
        "IR", ("trade_date", "tenor", "instrument_type", "currency"),
        ("trade_date", "tenor", "instrument_type", "currency", "value", "source"),
        {"value": (-0.05, 0.2)}, {"value": "rising"}, ("value",),
        types={"trade_date": "date", "value": "double"},
    ),
    "FX": RuleSet(
        "FX", ("trade_date", "tenor", "currency_pair"),
        ("trade_date", "tenor", "currency_pair", "spot_rate", "forward_points", "source"),
        {"spot_rate": (0.001, 1000.0), "forward_points": (-10000.0, 10000.0)},
        {"forward_points": "rising"}, ("spot_rate", "forward_points"),
        types={"trade_date": "date", "spot_rate": "double", "forward_points": "double"},
    ),
    "CREDIT": RuleSet(
        "CREDIT", ("trade_date", "tenor", "issuer", "rating"),
        ("trade_date", "tenor", "issuer", "rating", "spread", "source"),
        {"spread": (0.0, 10000.0)}, {"spread": "rising"}, ("spread",),
        types={"trade_date": "date", "spread": "double"},
    ),
    "IR_curves": RuleSet(
        "IR_curves", ("trade_date", "tenor", "curve_name"),
        ("trade_date", "tenor", "curve_name", "zero_rate", "discount_factor"),
        {"zero_rate": (-0.05, 0.2), "discount_factor": (0.0, 2.0)},
        {"discount_factor": "falling"}, ("zero_rate",), max_gap=None,
    ),
    "FX_curves": RuleSet(
        "FX_curves", ("trade_date", "tenor", "curve_name"),
        ("trade_date", "tenor", "curve_name", "forward_rate", "volatility"),
        {"forward_rate": (0.001, 1000.0), "volatility": (0.0, 1.5)},
        {"forward_rate": "rising"}, ("forward_rate", "volatility"), max_gap=None,
        nullable=("volatility",),
    ),
    "CREDIT_curves": RuleSet(
        "CREDIT_curves", ("trade_date", "tenor", "curve_name"),
        ("trade_date", "tenor", "curve_name", "survival_probability", "hazard_rate"),
        {"survival_probability": (0.0, 1.0), "hazard_rate": (0.0, 1.0)},
        {"survival_probability": "falling"}, ("hazard_rate",), max_gap=None,
    ),
}


def _schema_failures(df: DataFrame, rules: RuleSet) -> Column:
    """How many of ``check_schema``'s checks a rule set's columns fail, as one aggregate."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wrong = sum(c not in fields for c in rules.required) + sum(fields.get(c, t) != t.lower() for c, t in rules.types.items())
    failures = F.lit(wrong)
    for c in rules.required:
        if c in fields:
            failures = failures + (F.count_if(F.col(c).isNull()) > 0).cast("int")
    return failures


def _row_checks(df: DataFrame, rules: RuleSet) -> dict[str, Column]:
    """Per rule on single rows: whether the row breaks it."""
    missing = F.lit(False)
    for c in rules.required:
        if c not in rules.nullable:
            missing = missing | F.col(c).isNull()
    return {"missing_values": missing} | {f"{c}_range": range_violation(c, lo, hi) for c, (lo, hi) in rules.ranges.items()}


def _long(df: DataFrame, by: Sequence[str], ranks: dict[str, int]) -> DataFrame:
    """One row per group and rule from a column of violations per rule."""
    found = [F.struct(F.lit(ranks[r]).alias("rank"), F.lit(r).alias("rule"), F.col(f"`{r}`").cast("bigint").alias("violations"))
             for r in df.columns if r in ranks]
    return df.select(*by, F.inline(F.array(*found)))


def _with_outliers(df: DataFrame, rules: RuleSet, by: Sequence[str], counts: dict[str, Column]) -> DataFrame:
    """Per group the aggregates ``counts`` and the outliers of each column, measured against the group's own statistics."""
    moments = {}
    for i, c in enumerate(rules.outliers):
        x = F.when(is_number(c), F.col(c))
        moments |= {f"_mean{i}": F.avg(x), f"_sd{i}": F.stddev_samp(x)}
    stats = df.groupBy(*by).agg(*[c.alias(n) for n, c in (counts | moments).items()])
    if not moments:
        return stats

    def outliers(stat) -> list[Column]:
        return [F.count_if(is_number(c) & (F.try_divide(F.abs(F.col(c) - stat(f"_mean{i}")), stat(f"_sd{i}")) > F.lit(float(rules.n_std))))
                .alias(f"{c}_anomalies") for i, c in enumerate(rules.outliers)]

    if not by:
        whole = stats.select(F.struct("*")).scalar()
        return df.agg(*outliers(whole.getField)).select("*", *[whole.getField(n).alias(n) for n in counts])
    stats = stats.select(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], *counts, *moments)
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    rows = df.select(*dict.fromkeys([*by, *rules.outliers])).join(stats, same)
    return rows.groupBy(*by).agg(*outliers(F.col), *[F.max(n).alias(n) for n in counts])


def _key_checks(df: DataFrame, rules: RuleSet, by: Sequence[str], gaps: bool) -> DataFrame:
    """Per group: repeated keys, values against their curve's direction and, with ``gaps``, missing dates.

    Rows are first combined per key, then per tenor of a curve, so neither a key nor a curve
    that holds a large share of the rows gathers them in one task.
    """
    directions = list(rules.monotonic.items())
    extremes = []
    for i, (c, _) in enumerate(directions):
        x = F.when(is_number(c), F.col(c))
        extremes += [F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    keys = df.groupBy(*dict.fromkeys([*by, *rules.key])).agg(F.count(F.lit(1)).alias("_rows"), *extremes)
    curve = list(dict.fromkeys([*by, *rules.curve]))
    tenors = keys.groupBy(*curve, order_axis(keys, rules.order_col).alias("_axis")).agg(
        F.sum(F.col("_rows") - 1).alias("_repeats"),
        *[f(f"_{n}{i}").alias(f"_{n}{i}") for i in range(len(directions)) for n, f in (("lo", F.min), ("hi", F.max))])
    judged = tenors.select(*curve, "_repeats", *[
        turns_back(curve, f"_lo{i}", f"_hi{i}", way == "rising").alias(f"_turn{i}") for i, (_, way) in enumerate(directions)])
    counts = [F.coalesce(F.sum("_repeats"), F.lit(0)).alias("duplicates"),
              *[F.count_if(f"_turn{i}").alias(f"{c}_monotonic") for i, (c, _) in enumerate(directions)]]
    if gaps:
        counts.append(_gaps_between(F.collect_set(rules.date_col), rules.max_gap).alias("date_gaps"))
    return judged.groupBy(*by).agg(*counts)


def rule_violations(df: DataFrame, rules: RuleSet, by: Sequence[str] = (), gaps: bool = False,
                    before: dict[str, Column] | None = None, after: dict[str, Column] | None = None) -> DataFrame:
    """Every rule of a set judged for each group of ``by`` in one plan: ``(*by, rank, rule, violations, passed)``.

    A group is judged from its own rows alone, as if the table held nothing else; without ``by``
    the whole table is one group. ``before`` and ``after`` name further aggregates that count
    violations, checked ahead of and behind the set's own. The table is read three times: for
    statistics and rules on single rows, for outliers, and for keys and curves.
    """
    by = list(by)
    single = {r: F.count_if(c) for r, c in _row_checks(df, rules).items()}
    gaps = gaps and rules.max_gap is not None
    order = [*(before or {}), "missing_values", "duplicates", *[f"{c}_range" for c in rules.ranges],
             *[f"{c}_monotonic" for c in rules.monotonic], *[f"{c}_anomalies" for c in rules.outliers],
             *(["date_gaps"] if gaps else []), *(after or {})]
    ranks = {rule: i for i, rule in enumerate(order)}
    found = _long(_with_outliers(df, rules, by, (before or {}) | single | (after or {})), by, ranks).unionByName(
        _long(_key_checks(df, rules, by, gaps), by, ranks))
    return _judged(found)


def _judged(found: DataFrame) -> DataFrame:
    return found.withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))


def quality_scorecard(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Every configured rule with its violations and verdict (the date rule is left out), per group of ``by``.

    All rules are computed, whether or not an earlier one fails.
    """
    return rule_violations(df, rules, by).select(*by, "rule", "violations", "passed")


def gate(judged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group: ``passed`` = every rule passes; ``failed_rule`` = the first failing rule."""
    failed = ~F.col("passed")
    return judged.groupBy(*by).agg(
        F.bool_and("passed").alias("passed"),
        F.min_by(F.when(failed, F.col("rule")), F.when(failed, F.col("rank"))).alias("failed_rule"),
    )


def quality_gate(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """Nulls, duplicates, ranges, monotonicity, outliers, then date gaps; first failure named."""
    return gate(rule_violations(df, rules, by, gaps=True), by)


CustomRule = Column | Callable[[DataFrame], DataFrame]


def market_data_gate(
    df: DataFrame,
    rules: RuleSet,
    date_bounds: tuple | None = None,
    custom: dict[str, CustomRule] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Input gate: schema, optional date bounds, the rule set's checks, then custom rules.

    A custom rule is a named row predicate (a Column that must hold on every row) or, for
    whole tables only, a callable returning a one-row DataFrame with ``violations``. With
    ``by``, each group is gated on its own rows and has a verdict of its own.
    """
    custom = custom or {}
    own = {n: r for n, r in custom.items() if not isinstance(r, Column)}
    if own and by:
        raise ValueError(f"rules {sorted(own)} judge whole tables, not groups")
    before = {"schema": _schema_failures(df, rules)}
    if date_bounds is not None:
        before["date_range"] = _outside_dates(df, rules.date_col, *date_bounds)
    after = {n: F.count_if(~F.coalesce(r, F.lit(False))) for n, r in custom.items() if n not in own}
    if all(c in df.columns for c in rules.required):
        judged = rule_violations(df, rules, by, gaps=True, before=before, after=after)
    else:
        counts = before | after
        judged = _judged(_long(df.groupBy(*by).agg(*[c.alias(n) for n, c in counts.items()]), by,
                               {n: i for i, n in enumerate(counts)}))
    for i, (name, rule) in enumerate(own.items()):
        judged = judged.unionByName(_judged(rule(df).select(
            F.lit(1000 + i).alias("rank"), F.lit(name).alias("rule"), F.col("violations").cast("bigint").alias("violations"))))
    return gate(judged, by)


def offending_rows(df: DataFrame, rules: RuleSet, id_col: str = "quote_id", loaded_col: str = "load_timestamp") -> DataFrame:
    """Every stored row that breaks a rule of a set, as ``(id, date, rule, violations)``: one row per id and broken rule.

    Rows of equal ids are copies of one another; ``violations`` counts those that break the rule, so
    a rule's violations add up to the table's count. Of the rows of one key all but the first loaded
    are duplicates; where a curve turns back, the row after the turn breaks its rule.
    """
    ident = [id_col, rules.date_col]
    checks = _row_checks(df, rules) | {f"{c}_anomalies": F.coalesce(zscore(df, c) > F.lit(float(rules.n_std)), F.lit(False))
                                       for c in rules.outliers}
    broken = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks.items()]))
    found = df.select(*ident, F.explode(broken).alias("rule")).groupBy(*ident, "rule").agg(F.count(F.lit(1)).alias("violations"))

    copies = df.groupBy(*ident).agg(F.count(F.lit(1)).alias("_rows"))
    first = df.groupBy(*rules.key).agg(F.min(F.struct(loaded_col, id_col)).alias("_first")).select(
        F.col(f"_first.{id_col}").alias(id_col), F.lit(1).alias("_one"))
    repeats = copies.join(first, id_col, "left").select(
        *ident, F.lit("duplicates").alias("rule"), (F.col("_rows") - F.coalesce("_one", F.lit(0))).alias("violations"))
    found = found.unionByName(repeats.where("violations > 0"))

    for c, way in rules.monotonic.items():
        usable = df.where(is_number(c)).withColumn("_axis", order_axis(df, rules.order_col)).where(F.col("_axis").isNotNull())
        along = F.col(c) if way == "rising" else -F.col(c)
        tenors = usable.groupBy(*rules.curve, "_axis").agg(
            F.min(F.struct(along.alias("v"), loaded_col, id_col)).alias("_first"), F.max(along).alias("_hi"))
        tenors = tenors.withColumn("_lo", F.col("_first.v"))
        turns = tenors.select(F.col(f"_first.{id_col}").alias(id_col), rules.date_col,
                                                 turns_back(rules.curve, "_lo", "_hi", True).alias("_bad")).where("_bad")
        found = found.unionByName(turns.select(*ident, F.lit(f"{c}_monotonic").alias("rule"), F.lit(1).cast("bigint").alias("violations")))
    return found


TYPED_QUOTE_TYPES = {"curve_type": "string", "tenor": "double", "rate": "double", "quote_date": "date"}


def check_typed_quotes(df: DataFrame, rate_bounds: tuple[float, float] = (-100.0, 100.0)) -> DataFrame:
    """Typed quotes: a 'type' and a 'not_null' rule per column, and 'range' on rate (percent)."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [_row("type", c, F.lit(0 if fields.get(c) == t else 1)) for c, t in TYPED_QUOTE_TYPES.items()]
    rows += [_row("not_null", c, F.count_if(F.col(c).isNull())) for c in TYPED_QUOTE_TYPES if c in fields]
    rows.append(_row("range", "rate", F.count_if(range_violation("rate", *rate_bounds))))
    return _rows(df, rows)
