"""End-to-end jobs: each reads the quote tables stored under ``data_dir`` and returns a DataFrame.

Every job is a function ``(spark, data_dir, ...)``; parameters that a run would set (trade
date, run timestamp, thresholds) are keyword arguments with the documented defaults.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvesmith import functions as fn
from curvesmith.operators import (
    calendar,
    combine,
    contributors,
    curve_checks,
    factors,
    interpolate,
    monitor,
    pivot,
    profile,
    quality,
    quotes,
    smooth,
)
from curvesmith.plans import curves, daily, history, instruments, standard
from curvesmith.sources import ingest, sinks, workspace
from curvesmith.sources.tables import DATE_COLUMNS, SCHEMAS, read_table, table_path
from curvesmith.streaming import refresh


def rate_curve(spark: SparkSession, data_dir: str, method: str = "cubic_spline") -> DataFrame:
    """Monthly rate curves per currency and instrument type at 1, 2, 3, 6 and 12 months."""
    return curves.rate_curve(read_table(spark, data_dir, "ir_quotes"), method)


def credit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly issuer spread curves per rating group at standard tenors."""
    return curves.credit_curve(read_table(spark, data_dir, "credit_quotes"))


def fx_vol_smile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly smoothed FX volatility smiles per pair and option tenor at five deltas."""
    return curves.fx_vol_smile(read_table(spark, data_dir, "fx_vol_quotes"))


def inflation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly year-on-year inflation curves per index at standard tenors."""
    return curves.inflation_curve(read_table(spark, data_dir, "inflation_fixings"))


def vol_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 x 5 implied volatility surfaces per underlying and day."""
    return curves.vol_surface(read_table(spark, data_dir, "option_quotes"))


def discount_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount factors and zero rates bootstrapped from swap par rates."""
    return curves.discount_curve(read_table(spark, data_dir, "ir_quotes"))


def fx_forward_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outright FX forwards with the smile's at-the-money volatility."""
    return curves.fx_forward_curve(read_table(spark, data_dir, "fx_quotes"), read_table(spark, data_dir, "fx_vol_quotes"))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard rates and survival probabilities per issuer, rating, day and tenor."""
    return curves.survival_curve(read_table(spark, data_dir, "credit_quotes"))


# ---------------------------------------------------------------- per-quote columns
def rating_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credit quote's rating group: AA+, A, BBB or Other."""
    q = read_table(spark, data_dir, "credit_quotes")
    return q.select("quote_id", "rating", fn.rating_group("rating").alias("rating_group"))


def signed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each FX volatility quote's signed delta: negative for puts."""
    q = read_table(spark, data_dir, "fx_vol_quotes")
    return q.select("quote_id", "option_type", "delta", fn.signed_delta("option_type", "delta").alias("delta_point"))


def option_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each option quote's moneyness and time to expiry in years."""
    q = read_table(spark, data_dir, "option_quotes")
    return q.select(
        "quote_id", "trade_date", "expiry_date", "strike_price", "forward_price",
        fn.moneyness("strike_price", "forward_price").alias("moneyness"),
        fn.time_to_expiry("trade_date", "expiry_date").alias("time_to_expiry"),
    )


def implied_vol_proxy(spark: SparkSession, data_dir: str, method: str = "black_scholes") -> DataFrame:
    """Each option quote's implied volatility proxy sqrt(ln(m)^2 / 2T)."""
    axes = option_axes(spark, data_dir)
    return axes.withColumn("implied_vol", fn.implied_vol_proxy("moneyness", "time_to_expiry", method))


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rate quote tagged with the first day of its trade month."""
    q = read_table(spark, data_dir, "ir_quotes")
    return q.select("quote_id", "trade_date", fn.month_start("trade_date").alias("monthlydate"))


def day_count_factor(spark: SparkSession, data_dir: str, convention: str = "ACT/360") -> DataFrame:
    """Accrual factor from start to maturity of each rate instrument."""
    factor = fn.day_count_factor("start_date", "maturity_date", convention)
    q = read_table(spark, data_dir, "ir_quotes")
    return q.select("quote_id", "start_date", "maturity_date", factor.alias("day_count_factor"))


def year_fractions(spark: SparkSession, data_dir: str, convention: str = "ACT/365") -> DataFrame:
    """Signed days and year fractions from each bond mark's date to its maturity."""
    basis = fn.check_convention(convention)
    m = read_table(spark, data_dir, "instrument_marks").where(
        F.lower(F.trim(F.col("instrument_type"))) == "bond"
    )
    typed = m.select(
        "instrument_id",
        fn.parse_iso_date("as_of_date").alias("as_of_date"),
        fn.parse_iso_date("maturity_date").alias("maturity_date"),
    )
    days = F.datediff("maturity_date", "as_of_date")
    return typed.withColumn("days", days).withColumn("year_fraction", F.col("days") / F.lit(basis))


def normalize_tenors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tenor label of the credit, rate and FX feeds with its years."""
    labels = None
    for t in ("credit_quotes", "ir_quotes", "fx_quotes"):
        part = read_table(spark, data_dir, t).select(F.col("tenor").alias("label")).where(F.col("label").isNotNull())
        labels = part if labels is None else labels.unionByName(part)
    return labels.distinct().withColumn("tenor_years", fn.tenor_years("label"))


def clean_quotes(spark: SparkSession, data_dir: str, rules: quality.RuleSet | None = None) -> DataFrame:
    """Credit quotes without fully identical rows; with a rule set, only if they pass it."""
    return quotes.clean_quotes(read_table(spark, data_dir, "credit_quotes"), rules=rules)


def yoy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth of each projected inflation path."""
    y = curves.inflation_yoy(read_table(spark, data_dir, "inflation_fixings"))
    return y.select("quote_id", "series_id", "fixing_date", "index_value", "yoy_rate")


# ---------------------------------------------------------------- knots and interpolation
def curve_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credit curve's quoted points as one sorted list of knots."""
    return curves.credit_knots(read_table(spark, data_dir, "credit_quotes"))


def _credit_interp(spark, data_dir, method):
    k = curves.credit_knots(read_table(spark, data_dir, "credit_quotes"), positive_only=method == "log_linear")
    return interpolate.interpolate(
        k, curves.CREDIT_GRID_YEARS, x_name="term_years", y_name="interpolated_spread", method=method
    )


def interp_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit curves interpolated linearly at the standard tenors, flat beyond the ends."""
    return _credit_interp(spark, data_dir, "linear")


def interp_log_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit curves interpolated linearly in log spread at the standard tenors."""
    return _credit_interp(spark, data_dir, "log_linear")


def interp_cubic_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-a-knot cubic splines of the credit curves at the standard tenors."""
    return _credit_interp(spark, data_dir, "cubic_spline")


def interp_by_method(spark: SparkSession, data_dir: str, method: str = "cubic_spline") -> DataFrame:
    """Rate curves resampled at 1, 2, 3, 6, 12 months by the configured method."""
    if method not in ("cubic_spline", "linear"):
        raise ValueError(f"unknown interpolation method {method!r}; expected cubic_spline or linear")
    k = curves.rate_knots(read_table(spark, data_dir, "ir_quotes"))
    return interpolate.interpolate(
        k, curves.RATE_GRID_MONTHS, x_name="term_months", y_name="interpolated_rate", method=method
    )


EXTRAPOLATION_GRID_YEARS = (0.25, 1.0, 2.0, 3.0, 5.0, 7.0, 10.0, 15.0, 20.0)


def extrapolate(spark: SparkSession, data_dir: str, mode: str = "flat") -> DataFrame:
    """Credit curves extended beyond their quoted tenors, each value flagged if extrapolated."""
    k = curves.credit_knots(read_table(spark, data_dir, "credit_quotes"))
    return interpolate.extrapolate(k, EXTRAPOLATION_GRID_YEARS, x_name="term_years", y_name="value", mode=mode)


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted credit curves as one row per month, issuer and rating, a column per tenor."""
    long = interp_cubic_spline(spark, data_dir)
    return pivot.pivot_long(long, "trade_date", ["issuer", "rating"], "term_years", "interpolated_spread",
                            curves.CREDIT_GRID_YEARS, curves.CREDIT_COLUMNS)


# ---------------------------------------------------------------- smoothing
def _credit_rows_for_smoothing(spark, data_dir):
    q = curves.distinct_rows(
        read_table(spark, data_dir, "credit_quotes"), ["quote_id", *curves.CREDIT_KEY, "tenor", "spread"]
    )
    return q.withColumn("term_years", fn.tenor_years("tenor")).where(
        fn.is_number("spread") & F.col("term_years").isNotNull()
    ).select("quote_id", *curves.CREDIT_KEY, "term_years", "spread")


SMOOTH_COLUMNS = ["quote_id", "trade_date", "issuer", "rating", "term_years", "spread", "smoothed_spread"]


def smooth_by_method(spark: SparkSession, data_dir: str, method: str = "exponential", **params) -> DataFrame:
    """Credit curves smoothed along tenor by a method chosen by name."""
    if method not in smooth.SMOOTHING_METHODS:
        raise ValueError(f"unknown smoothing method {method!r}; expected one of {smooth.SMOOTHING_METHODS}")
    rows = _credit_rows_for_smoothing(spark, data_dir)
    out = smooth.smooth_curves(rows, curves.CREDIT_KEY, "spread", ["term_years", "spread", "quote_id"],
                               method=method, x_col="term_years", counted=_credit(spark, data_dir), **params)
    return out.select(*SMOOTH_COLUMNS)


def smooth_moving_average(spark: SparkSession, data_dir: str, window_size: int = 3) -> DataFrame:
    """Credit curves smoothed by a centred moving average over tenor positions."""
    return smooth_by_method(spark, data_dir, "moving_average", window_size=window_size)


def smooth_exponential(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Credit curves smoothed exponentially along increasing tenor."""
    return smooth_by_method(spark, data_dir, "exponential", alpha=alpha)


def smooth_savgol(spark: SparkSession, data_dir: str, window_length: int = 5, polyorder: int = 2) -> DataFrame:
    """Credit curves smoothed by a Savitzky-Golay filter over tenor positions."""
    return smooth_by_method(spark, data_dir, "savgol", window_length=window_length, polyorder=polyorder)


def smooth_spline(spark: SparkSession, data_dir: str, smoothing_factor: float = 0.5) -> DataFrame:
    """Credit curves smoothed by a cubic smoothing spline within a residual budget."""
    return smooth_by_method(spark, data_dir, "spline", smoothing_factor=smoothing_factor)


def smooth_kalman(spark: SparkSession, data_dir: str, measurement_noise: float = 0.1,
                  process_noise: float = 0.001) -> DataFrame:
    """Credit curves smoothed by a forward-only Kalman filter along increasing tenor."""
    return smooth_by_method(spark, data_dir, "kalman", measurement_noise=measurement_noise,
                            process_noise=process_noise)


# ---------------------------------------------------------------- calendars
CALENDAR_START, CALENDAR_END = "2023-01-01", "2027-12-31"


def business_calendar(spark: SparkSession, data_dir: str, start: str = CALENDAR_START,
                      end: str = CALENDAR_END) -> DataFrame:
    """Day-by-day business calendar of every holiday calendar with a running ordinal."""
    return calendar.business_calendar(read_table(spark, data_dir, "holiday_calendar"), start, end)


def flag_business_days(spark: SparkSession, data_dir: str, code: str = "TGT") -> DataFrame:
    """Every rate quote flagged by whether its trade date is a business day."""
    q = read_table(spark, data_dir, "ir_quotes").select("quote_id", "trade_date")
    return calendar.flag_business_days(q, "trade_date", read_table(spark, data_dir, "holiday_calendar"), code)


def _trade_dates(spark, data_dir):
    return read_table(spark, data_dir, "ir_quotes").select("trade_date").where(F.col("trade_date").isNotNull()).distinct()


def _shift(spark, data_dir, code, n, out, direction):
    dates = _trade_dates(spark, data_dir)
    cal = calendar.calendar_around(dates, "trade_date", read_table(spark, data_dir, "holiday_calendar"), code, n)
    return calendar.shift_business_days(dates, "trade_date", cal, n, out, direction).select("trade_date", out)


def roll_forward(spark: SparkSession, data_dir: str, code: str = "TGT") -> DataFrame:
    """Each distinct trade date with the first business day strictly after it."""
    return _shift(spark, data_dir, code, 1, "next_business_day", "forward")


def roll_backward(spark: SparkSession, data_dir: str, code: str = "TGT") -> DataFrame:
    """Each distinct trade date with the last business day strictly before it."""
    return _shift(spark, data_dir, code, 0, "previous_business_day", "backward")


def settlement_dates(spark: SparkSession, data_dir: str, n=2, code: str = "TGT") -> DataFrame:
    """Each distinct trade date moved on by n business days; n is a number or a column over trade_date."""
    return _shift(spark, data_dir, code, n, "settlement_date", "forward")


def date_schedules(spark: SparkSession, data_dir: str, code: str = "TGT", step_months: int = 12) -> DataFrame:
    """Annual payment schedules of the swaps, rolled to business days, with ACT/360 accruals."""
    swaps = curves.distinct_rows(
        read_table(spark, data_dir, "ir_quotes"), ["quote_id", "instrument_type", "start_date", "maturity_date"]
    ).where(
        (F.col("instrument_type") == "SWAP") & F.col("start_date").isNotNull() & F.col("maturity_date").isNotNull()
        & (F.col("start_date") <= F.col("maturity_date"))
    )
    sched = calendar.payment_schedule(swaps, "start_date", "maturity_date", step_months).select(
        "quote_id", F.col("seq").cast("int").alias("seq"), "schedule_date"
    )
    cal = calendar.calendar_around(sched, "schedule_date", read_table(spark, data_dir, "holiday_calendar"), code)
    flagged = cal.select(F.col("cal_date").alias("schedule_date"), "is_business_day")
    rolled = calendar.shift_business_days(sched, "schedule_date", cal, 1, "_next", "forward")
    adj = rolled.join(flagged, "schedule_date", "left").withColumn(
        "adjusted_date", F.when(F.col("is_business_day"), F.col("schedule_date")).otherwise(F.col("_next"))
    )
    w = Window.partitionBy("quote_id").orderBy("seq")
    accrual = F.datediff(F.col("adjusted_date"), F.lag("adjusted_date").over(w)) / F.lit(360.0)
    return adj.select("quote_id", "seq", "schedule_date", "adjusted_date", accrual.alias("accrual_factor"))


# ---------------------------------------------------------------- quality checks
CREDIT_REQUIRED = ["trade_date", "tenor", "issuer", "rating", "spread", "source"]


def _credit(spark, data_dir):
    return read_table(spark, data_dir, "credit_quotes")


def check_nulls(spark: SparkSession, data_dir: str, columns=tuple(CREDIT_REQUIRED)) -> DataFrame:
    """Missing values per required credit-quote column."""
    return quality.check_nulls(_credit(spark, data_dir), list(columns))


def check_ranges(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 10000.0) -> DataFrame:
    """Credit spreads outside their inclusive range."""
    return quality.check_ranges(_credit(spark, data_dir), "spread", lo, hi)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit quotes repeating a key already present."""
    return quality.check_unique(_credit(spark, data_dir), list(quality.RULE_SETS["CREDIT"].key))


def check_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit spreads falling as tenor lengthens within a curve."""
    return quality.check_monotonic(_credit(spark, data_dir), ["trade_date", "issuer", "rating"], "tenor", "spread")


def zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table absolute z-score of every credit quote's spread."""
    q = _credit(spark, data_dir)
    return quality.zscores(q, "spread").select("quote_id", "spread", "zscore")


def check_outliers(spark: SparkSession, data_dir: str, n_std: float = 3.0) -> DataFrame:
    """Credit spreads whose whole-table z-score exceeds n_std."""
    return quality.check_outliers(_credit(spark, data_dir), "spread", n_std)


def check_date_gaps(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    """Gaps longer than the interval between consecutive credit quote dates."""
    return quality.check_date_gaps(_credit(spark, data_dir), "trade_date", interval)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, completeness and types of the required credit-quote columns."""
    required = ["trade_date", "issuer", "rating", "tenor", "spread", "source"]
    return quality.check_schema(_credit(spark, data_dir), required, {"trade_date": "date", "spread": "double"})


def check_date_range(spark: SparkSession, data_dir: str, min_date: str | None = "2024-02-01",
                     max_date: str | None = "2025-11-30") -> DataFrame:
    """Credit quotes dated outside the optional inclusive bounds."""
    return quality.check_date_range(_credit(spark, data_dir), "trade_date", min_date, max_date)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CREDIT rule's violations and verdict over the credit quotes."""
    return quality.quality_scorecard(_credit(spark, data_dir), quality.RULE_SETS["CREDIT"])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the credit quotes pass the CREDIT rules, and the first rule that fails."""
    return quality.quality_gate(_credit(spark, data_dir), quality.RULE_SETS["CREDIT"])


CLASS_TABLES = {"IR": "ir_quotes", "FX": "fx_quotes", "CREDIT": "credit_quotes"}


def market_data_gate(spark: SparkSession, data_dir: str, asset_class: str = "CREDIT",
                     date_bounds: tuple | None = None, custom: dict | None = None) -> DataFrame:
    """The input gate of one asset class over its whole quote table."""
    q = read_table(spark, data_dir, CLASS_TABLES[asset_class])
    return quality.market_data_gate(q, quality.RULE_SETS[asset_class], date_bounds, custom)


def curve_output_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IR_curves gate over the bootstrapped discount curves."""
    return quality.quality_gate(discount_curve(spark, data_dir), quality.RULE_SETS["IR_curves"])


def check_typed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rate quotes: four typed columns, no NULLs, rates in percent within +-100."""
    q = read_table(spark, data_dir, "ir_quotes")
    typed = q.select(
        F.col("instrument_type").alias("curve_type"),
        fn.tenor_years("tenor").alias("tenor"),
        (F.col("value") * F.lit(100.0)).alias("rate"),
        F.col("trade_date").alias("quote_date"),
    )
    return quality.check_typed_quotes(typed)


# ---------------------------------------------------------------- standard form and families
RUN_TS = "2026-01-01 00:00:00"
QUOTE_TABLES = ("credit_quotes", "ir_quotes", "fx_quotes", "fx_vol_quotes", "inflation_fixings", "option_quotes")


def option_surface(spark: SparkSession, data_dir: str, apply_smoothing: bool = False,
                   run_ts: str = RUN_TS) -> DataFrame:
    """Option quotes to implied volatility surfaces in standard curve form."""
    return curves.option_surface(read_table(spark, data_dir, "option_quotes"), run_ts, apply_smoothing)


def build_curve(spark: SparkSession, data_dir: str, family: str = "credit", run_ts: str = RUN_TS) -> DataFrame:
    """One curve family chosen by name, as fitted points in standard long form."""
    fam = standard.family_name(family)
    pts, _ = standard.build_curve(read_table(spark, data_dir, standard.FAMILY_TABLES[fam]), fam, run_ts)
    return pts


def build_all_curves(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, store_metrics: bool = False,
                     metrics_path: str | None = None) -> DataFrame:
    """Every curve family from its quote table, in standard long form.

    With ``store_metrics`` the curve metrics of every family are appended to the metrics
    table at ``metrics_path`` (a fresh folder under the shared checkpoint folder if unset).
    """
    tables = {f: read_table(spark, data_dir, t) for f, t in standard.FAMILY_TABLES.items()}
    pts = standard.build_all_curves(tables, run_ts)
    if store_metrics:
        path = metrics_path or workspace.new_work_dir(spark, "curve_metrics")
        m = profile.curve_metrics(pts, ("curve_type", "curve_name")).withColumn(
            "calculation_time", F.lit(run_ts).cast("timestamp"))
        sinks.append_metrics(m, path)
    return pts


def curve_metrics(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Point count and value and tenor ranges of each built credit curve."""
    _, m = standard.build_curve(read_table(spark, data_dir, "credit_quotes"), "credit", run_ts)
    return m


def standard_output(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Survival curves in the standard long output, sorted by date and tenor."""
    return standard.standard_output(survival_curve(spark, data_dir), "survival_probability", run_ts)


# ---------------------------------------------------------------- profiles
def table_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and date range of each quote table."""
    parts = [profile.table_extent(read_table(spark, data_dir, t), DATE_COLUMNS[t], t) for t in QUOTE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NUMERIC_COLUMNS = {
    "credit_quotes": ["spread"],
    "ir_quotes": ["value"],
    "fx_quotes": ["spot_rate", "forward_points"],
    "fx_vol_quotes": ["delta", "volatility"],
    "inflation_fixings": ["forward_years", "index_value"],
    "option_quotes": ["strike_price", "forward_price", "premium"],
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, missing share and statistics of every numeric quote column."""
    parts = [profile.column_profile(read_table(spark, data_dir, t), cols, t) for t, cols in NUMERIC_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Credit spreads over equal-width bins from the minimum to the maximum."""
    return profile.histogram(_credit(spark, data_dir), "spread", bins)


def category_counts(spark: SparkSession, data_dir: str, columns=("rating", "tenor", "source")) -> DataFrame:
    """Frequency of every value of the categorical credit-quote columns, NULL included."""
    return profile.category_counts(_credit(spark, data_dir), list(columns))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between the numeric option-quote columns."""
    return profile.correlation_matrix(read_table(spark, data_dir, "option_quotes"),
                                      ["strike_price", "forward_price", "premium"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long data-quality report of the credit quotes."""
    return profile.quality_report(_credit(spark, data_dir), ["spread"], ["rating", "tenor"])


def fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each smoothed FX smile moves from its quoted knots."""
    k = curves.smile_knots(read_table(spark, data_dir, "fx_vol_quotes"))
    pairs = k.select(*curves.FX_KEY, F.inline(F.arrays_zip(F.col("quoted").alias("q"),
                                                            F.transform("knots", lambda e: e["y"]).alias("f"))))
    return profile.fit_metrics(pairs, curves.FX_KEY, "f", "q")


# ---------------------------------------------------------------- provider curves
AS_OF = "2026-01-01 00:00:00"


def check_curve_shape(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Type, date, point count and tenor order of each provider curve."""
    return curve_checks.check_curve_shape(read_table(spark, data_dir, "external_curves"), as_of)


def check_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider curve point that breaks a point rule."""
    return curve_checks.check_curve_points(read_table(spark, data_dir, "external_curves"))


def external_curve_audit(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One verdict per provider curve with its failure codes."""
    return curve_checks.external_curve_audit(read_table(spark, data_dir, "external_curves"), as_of)


def validation_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Curve validation summarised per dataset (curve type)."""
    return curve_checks.validation_report(external_curve_audit(spark, data_dir, as_of))


# ---------------------------------------------------------------- monitoring
CLASS_DATE_TABLES = {
    "IR": ("ir_quotes", "trade_date"),
    "FX": ("fx_quotes", "trade_date"),
    "CREDIT": ("credit_quotes", "trade_date"),
    "INFLATION": ("inflation_fixings", "valuation_date"),
    "VOLATILITY": ("option_quotes", "trade_date"),
}


def quote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (trade_date, asset_class) over the five quote tables, repeats included."""
    parts = [
        read_table(spark, data_dir, t).groupBy(F.col(d).alias("trade_date")).agg(
            F.count(F.lit(1)).alias("market_data_count")).withColumn("asset_class", F.lit(c))
        for c, (t, d) in CLASS_DATE_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per trade date and asset class for too few quotes or a run over time."""
    return monitor.threshold_alerts(read_table(spark, data_dir, "job_runs"), quote_counts(spark, data_dir))


def severity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade date's credit quotes graded by missing share and anomaly score."""
    return monitor.severity_grades(_credit(spark, data_dir), "trade_date", "spread")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves per asset class and date, with each curve's point count and ranges."""
    ir = discount_curve(spark, data_dir).select("trade_date", F.lit("IR").alias("asset_class"), "curve_name",
                                                 "tenor", F.col("zero_rate").alias("value"))
    fx = fx_forward_curve(spark, data_dir).select("trade_date", F.lit("FX").alias("asset_class"), "curve_name",
                                                   "tenor", F.col("forward_rate").alias("value"))
    cr = survival_curve(spark, data_dir).select("trade_date", F.lit("CREDIT").alias("asset_class"), "curve_name",
                                                 "tenor", F.col("survival_probability").alias("value"))
    return monitor.run_metrics(ir.unionByName(fx).unionByName(cr))


# ---------------------------------------------------------------- daily run, sources and sinks
RUN_DATE = "2025-06-30"
SNAPSHOT_DATE = "2024-03-04"


def _class_tables(spark, data_dir):
    return {c: read_table(spark, data_dir, t) for c, t in CLASS_TABLES.items()}


def quote_snapshot(spark: SparkSession, data_dir: str, trade_date: str = SNAPSHOT_DATE, asset_class: str = "IR") -> DataFrame:
    """One trade date of an asset class's quotes, refused when they fail the input gate."""
    return daily.quote_snapshot(_class_tables(spark, data_dir), trade_date, (asset_class,))[asset_class]


def daily_curve_run(spark: SparkSession, data_dir: str, trade_date: str = RUN_DATE, run_ts: str = RUN_TS,
                    classes=("IR", "FX", "CREDIT"), out_dir: str | None = None) -> DataFrame:
    """Gate, build, gate and publish the curves of one trade date per asset class."""
    root = out_dir or workspace.new_work_dir(spark, "daily_curve_run")
    return daily.daily_curve_run(
        spark, _class_tables(spark, data_dir), trade_date, run_ts, f"{root}/curves", f"{root}/curve_metrics",
        classes, read_table(spark, data_dir, "fx_vol_quotes"), audit_path=f"{root}/run_audit",
    )


def quote_file_ingest(spark: SparkSession, data_dir: str, lo: str | None = "2025-01-01",
                      hi: str | None = "2025-06-30") -> DataFrame:
    """Stored credit quote files read under their declared schema within [lo, hi]."""
    return ingest.read_quote_files(spark, table_path(data_dir, "credit_quotes"), SCHEMAS["credit_quotes"],
                                   "trade_date", lo, hi)


def instrument_json_ingest(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed instrument marks; lines with an unusable mark date go to a quarantine folder."""
    typed, bad = ingest.read_instrument_marks(read_table(spark, data_dir, "instrument_marks"))
    bad.write.mode("overwrite").parquet(quarantine_path or workspace.new_work_dir(spark, "instrument_quarantine"))
    return typed


def validated_write(spark: SparkSession, data_dir: str, target: str = "t", mode: str = "overwrite",
                    out_dir: str | None = None) -> DataFrame:
    """Gate the deduplicated credit quotes and save them to the target only if they pass."""
    root = out_dir or workspace.new_work_dir(spark, "tables")
    q = quotes.clean_quotes(_credit(spark, data_dir))
    return sinks.validated_write(q, quality.RULE_SETS["CREDIT"], f"{root}/{target}", target, mode)


def snapshot_write(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """All built curves published by (trade_date, curve_type), then March 2025 republished."""
    path = out_dir or workspace.new_work_dir(spark, "curves")
    sinks.snapshot_write(build_all_curves(spark, data_dir, run_ts), path)
    march = build_all_curves(spark, data_dir, run_ts).where(
        F.col("trade_date").between(F.lit("2025-03-01").cast("date"), F.lit("2025-03-31").cast("date")))
    sinks.snapshot_write(march, path)
    return spark.read.parquet(path).select(*standard.STANDARD_COLUMNS)


def metrics_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run metrics appended for run 1 (trade dates in 2024), then run 2 (2025), read back."""
    path = out_dir or workspace.new_work_dir(spark, "curve_metrics")
    m = run_metrics(spark, data_dir)
    year = F.year("trade_date")
    sinks.append_metrics(m.where(year == 2024).withColumn("run_id", F.lit(1).cast("bigint")), path)
    sinks.append_metrics(m.where(year == 2025).withColumn("run_id", F.lit(2).cast("bigint")), path)
    cols = ["run_id", "trade_date", "asset_class", "curve_name", "point_count", "min_value", "max_value",
            "min_tenor", "max_tenor", "curve_count"]
    return spark.read.parquet(path).select(*cols)


REPORT_SCHEMA = ("section string, column_name string, metric string, item string, value double, "
                 "generated_at timestamp, run_id string")


def report_export(spark: SparkSession, data_dir: str, run_id: str = "r1", generated_at: str = RUN_TS,
                  out_dir: str | None = None) -> DataFrame:
    """The credit quality report saved as JSON in its run's folder, read back."""
    path = out_dir or workspace.new_work_dir(spark, "quality_reports")
    sinks.export_report(quality_report(spark, data_dir), path, run_id, generated_at)
    back = sinks.read_report(spark, path, REPORT_SCHEMA, run_id)
    return back.select("run_id", "generated_at", "section", "column_name", "metric", "item", "value")


def run_history(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """The audit trail of runs kept within retention (90 days prod, 7 dev)."""
    root = out_dir or workspace.new_work_dir(spark, "run_audit")
    runs = read_table(spark, data_dir, "job_runs")
    sinks.append_audit(runs, f"{root}/audit")
    sinks.purge_audit(spark, f"{root}/audit", f"{root}/staging", lambda df: monitor.within_retention(df, as_of))
    return spark.read.parquet(f"{root}/audit").select(*runs.columns)


def incremental_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Survival curves kept current from the credit quote feed read as a stream."""
    root = out_dir or workspace.new_work_dir(spark, "survival_refresh")
    q = refresh.start_refresh(spark, refresh.single_file_glob(table_path(data_dir, "credit_quotes")),
                              SCHEMAS["credit_quotes"], f"{root}/landing", f"{root}/output",
                              f"{root}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return refresh.read_output(spark, f"{root}/output").select(
        "trade_date", "curve_name", "tenor", "spread", "hazard_rate", "survival_probability")


# ---------------------------------------------------------------- joins of monthly curves
def combine_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly wide curves of the rate, credit, FX and inflation families joined on month."""
    return combine.combine_curves([
        ("rates", rate_curve(spark, data_dir)),
        ("credit", credit_curve(spark, data_dir)),
        ("fx", fx_vol_smile(spark, data_dir)),
        ("inflation", inflation_curve(spark, data_dir)),
    ])


def merge_curve_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rate curves with the credit spread columns joined on month."""
    return combine.merge_curve_values(
        [rate_curve(spark, data_dir), credit_curve(spark, data_dir)], curves.CREDIT_COLUMNS
    )


# ---------------------------------------------------------------- feed hygiene
def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit quotes with only the latest restatement of each point per source.

    A point is (trade_date, issuer, rating, tenor, source): a restatement repeats it with a
    new message id, a later load and a corrected spread; only the last load is kept.
    """
    q = _credit(spark, data_dir)
    return quotes.latest_restatements(q, ["trade_date", "issuer", "rating", "tenor", "source"])


def late_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote table and quote date: rows loaded on a later day than their date, and the longest delay."""
    parts = [
        quotes.load_delays(read_table(spark, data_dir, t), DATE_COLUMNS[t]).select(
            F.lit(t).alias("table_name"), "quote_date", "row_count", "late_count", "late_pct", "max_delay_days")
        for t in QUOTE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# How many quotes one task groups in memory.
ROWS_PER_TASK = 200_000


def source_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit curve point and day: how many sources quote it and how far apart they are.

    A point is (trade_date, issuer, rating, tenor years) over deduplicated quotes with a
    usable spread; the curve builders average these quotes, so a wide range flags points
    where contributors disagree before they are blended.

    Few quotes are copies or share a point and source, so grouping them takes memory for nearly
    every row. Rows are therefore first dealt into parts of about ``ROWS_PER_TASK``.
    """
    q = _credit(spark, data_dir)
    parts = q.count() // ROWS_PER_TASK + 1
    q = q.withColumn("tenor_years", fn.tenor_years("tenor")).where(
        fn.is_number("spread") & F.col("tenor_years").isNotNull())
    q = curves.distinct_rows(q.repartition(parts, "trade_date", "issuer", "rating", "tenor_years", "source"),
                             ["quote_id", "trade_date", "issuer", "rating", "tenor", "tenor_years", "spread", "source"])
    return q.groupBy("trade_date", "issuer", "rating", "tenor_years").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.count_distinct("source").alias("source_count"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        (F.max("spread") - F.min("spread")).alias("spread_range"),
        F.stddev_samp("spread").alias("spread_stddev"),
    )


# ---------------------------------------------------------------- history of quotes and curves
def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade date's rate, FX and credit quotes judged by each input rule."""
    return history.quality_history(_class_tables(spark, data_dir))


def quality_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate, FX and credit quote that breaks an input rule, with each rule it breaks."""
    return history.quality_exceptions(_class_tables(spark, data_dir))


def curve_alerts(spark: SparkSession, data_dir: str, raised_at: str = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Alerts for a low quality score and for too few curve points, appended to the alerts table and read back."""
    path = f"{out_dir or workspace.new_work_dir(spark, 'monitoring')}/alerts"
    raised = history.curve_alerts(_class_tables(spark, data_dir)).withColumn("run_id", F.lit(daily.new_run_id()))
    run = raised.withColumn("raised_at", F.lit(raised_at).cast("timestamp"))
    run.write.mode("append").parquet(path)
    return spark.read.schema(run.schema).parquet(path).select("trade_date", "asset_class", "rule", "severity", "metric_value")


def curve_backfill(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None,
                   classes=("IR", "FX", "CREDIT"), run_ts: str = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """The daily run for every trade date of a range: one audit row per date and asset class."""
    root = out_dir or workspace.new_work_dir(spark, "curve_backfill")
    tables = {c: t for c, t in _class_tables(spark, data_dir).items() if c in classes}
    return history.curve_backfill(spark, tables, run_ts, f"{root}/curves", f"{root}/curve_metrics", f"{root}/run_audit",
                                  first, last, read_table(spark, data_dir, "fx_vol_quotes"))


def curve_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late quotes and restatements moved each curve after the daily run had built it."""
    return history.curve_revisions(_class_tables(spark, data_dir))


def curve_changes(spark: SparkSession, data_dir: str, calendar_code: str = "TGT") -> DataFrame:
    """Change of every fitted curve at its grid points since the business day before.

    An inflation path belongs to one date, so there the curve is the index: the mean of its paths.
    """
    tables = {f: read_table(spark, data_dir, t) for f, t in standard.FAMILY_TABLES.items()}
    points = standard.build_all_curves({f: t for f, t in tables.items() if f != "inflation"}, RUN_TS)
    paths = interpolate.explode_grid(curves.inflation_fits(tables["inflation"]), curves.INFLATION_GRID_YEARS, "tenor", "value")
    index = paths.where(fn.is_number("value")).groupBy("index_type", "valuation_date", "tenor").agg(F.avg("value").alias("value"))
    columns = ["curve_type", "curve_name", "trade_date", "tenor", "axis", "value"]
    points = points.select(*columns).unionByName(index.select(
        F.lit("inflation").alias("curve_type"), F.col("index_type").alias("curve_name"), F.col("valuation_date").alias("trade_date"),
        "tenor", F.lit(None).cast("double").alias("axis"), "value"))
    dates = None
    for t in standard.FAMILY_TABLES.values():
        one = read_table(spark, data_dir, t).select(F.col(DATE_COLUMNS[t]).alias("trade_date"))
        dates = one if dates is None else dates.union(one)
    days = calendar.calendar_around(dates, "trade_date", read_table(spark, data_dir, "holiday_calendar"), calendar_code)
    return history.curve_changes(points, days)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each logged daily run went: attempts, outcome, time to success and its input's severity."""
    t = _class_tables(spark, data_dir)
    return monitor.run_report(read_table(spark, data_dir, "job_runs"), {
        "IR": (t["IR"], ["value"]), "FX": (t["FX"], ["spot_rate", "forward_points"]), "CREDIT": (t["CREDIT"], ["spread"])})


# ---------------------------------------------------------------- instruments, contributors and factors
def bond_yields_from_file(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Yield curves per currency and day from a JSON instrument file; lines with an unusable date are set aside."""
    typed, bad = ingest.read_instrument_marks(ingest.read_instrument_json(spark, path))
    bad.write.mode("overwrite").parquet(quarantine_path or workspace.new_work_dir(spark, "instrument_quarantine"))
    return instruments.bond_yield_curve(typed)


def bond_swap_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bond mark's yield spread over the swap curve of its currency at its maturity."""
    typed, _ = ingest.read_instrument_marks(read_table(spark, data_dir, "instrument_marks"))
    return instruments.bond_swap_spread(typed, read_table(spark, data_dir, "ir_quotes"))


def option_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied volatility, delta and vega of each option quote, solved from its premium."""
    return instruments.option_greeks(read_table(spark, data_dir, "option_quotes"))


CONTRIBUTED = {
    # asset class: (columns that make a point besides date and tenor, quoted value)
    "IR": (["currency", "instrument_type"], "value"),
    "FX": (["currency_pair"], "forward_points"),
    "CREDIT": (["issuer", "rating"], "spread"),
}


def contributor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contributor's late quotes, corrections and distance from the other contributors, per asset class."""
    parts = []
    for c, quotes in _class_tables(spark, data_dir).items():
        names, value = CONTRIBUTED[c]
        q = curves.distinct_rows(quotes, ["quote_id", "trade_date", *names, "tenor", value, "source", "load_timestamp"])
        q = q.withColumn("tenor_years", fn.tenor_years("tenor")).withColumnRenamed(value, "value").drop("tenor")
        parts.append(contributors.contributor_scorecard(q, ["trade_date", "tenor_years", *names]).select(
            F.lit(c).alias("asset_class"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, slope and curvature of each currency's zero-curve moves, with their share of the variance."""
    bounds = quality.RULE_SETS["IR_curves"].ranges["zero_rate"]
    return factors.curve_factors(discount_curve(spark, data_dir), (1.0, 2.0, 3.0, 5.0, 7.0, 10.0), "zero_rate", bounds)


# ---------------------------------------------------------------- named tables
def publish_curve_tables(spark: SparkSession, data_dir: str, schema: str = "derived_curves") -> DataFrame:
    """Monthly curves of every family and their combination, checked and saved as tables that others read by name."""
    families = {
        "rates": ("interest_rate_curve", rate_curve, ["currency", "instrument_type"]),
        "credit": ("credit_curve", credit_curve, ["rating_group"]),
        "fx": ("fx_volatility_curve", fx_vol_smile, ["currency_pair", "tenor_months"]),
        "inflation": ("inflation_curve", inflation_curve, ["index_type"]),
    }
    for table, build, key in families.values():
        sinks.save_table(build(spark, data_dir), schema, table, ["month", *key], ["month"])
    combined = combine.combine_curves([(f, spark.table(f"{schema}.{table}")) for f, (table, _, _) in families.items()])
    key = [f"{f}_{k}" for f, (_, _, names) in families.items() for k in names]
    sinks.save_table(combined, schema, "combined_curves", ["month", *key], ["month"])
    out = None
    for table in [*[t for t, _, _ in families.values()], "combined_curves"]:
        one = spark.table(f"{schema}.{table}").agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.min("month").alias("first_month"),
            F.max("month").alias("last_month"))
        out = one if out is None else out.unionByName(one)
    return out
