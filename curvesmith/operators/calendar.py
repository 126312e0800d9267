"""Business-day calendars and date arithmetic as joins.

A calendar is a table of dates with ``is_business_day`` (Monday to Friday and not a
holiday of that calendar) and ``ordinal``, the running count of business days from the
start of its range. Rolling and shifting by business days then become equi-joins on the
ordinal: the next business day after d has ordinal(d) + 1, the n-th has ordinal(d) + n,
and the previous is ordinal(d) - 1 from a business day, else ordinal(d). The calendar has
one row per day of its range, so its size is set by the range, not by the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvesmith.functions.numeric import col_of


def _is_weekday(d: Column) -> Column:
    return F.weekday(d) < 5


def _holiday_set(holidays: DataFrame) -> DataFrame:
    """Distinct (calendar_code, holiday_date): repeated or renamed holidays count once."""
    return holidays.select("calendar_code", "holiday_date").distinct()


def _flag_and_number(days: DataFrame, holidays: DataFrame) -> DataFrame:
    hol = _holiday_set(holidays).withColumn("_holiday", F.lit(True))
    flagged = days.join(
        hol,
        (days["calendar_code"] == hol["calendar_code"]) & (days["cal_date"] == hol["holiday_date"]),
        "left",
    ).select(days["calendar_code"], days["cal_date"], (_is_weekday(days["cal_date"]) & hol["_holiday"].isNull()).alias("is_business_day"))
    w = Window.partitionBy("calendar_code").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("ordinal", F.sum(F.col("is_business_day").cast("int")).over(w).cast("int"))


def business_calendar(holidays: DataFrame, start, end, codes: list[str] | None = None) -> DataFrame:
    """One row per calendar and date in [start, end]: ``(calendar_code, cal_date, is_business_day, ordinal)``.

    Calendars are those present in ``holidays`` unless ``codes`` names them. Holidays on
    weekends change nothing; names are ignored.
    """
    if codes is None:
        code_df = holidays.select("calendar_code").distinct()
    else:
        code_df = holidays.sparkSession.createDataFrame([(c,) for c in codes], "calendar_code string")
    span = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    days = code_df.select("calendar_code", F.explode(span).alias("cal_date"))
    return _flag_and_number(days, holidays)


def calendar_around(dates: DataFrame, date_col: str, holidays: DataFrame, code: str,
                    steps=0) -> DataFrame:
    """The calendar ``code`` over the span of ``dates``, wide enough to move each by ``steps`` business days.

    ``steps`` is a number or a column of ``dates``. The span and the largest step come from a
    lazy aggregate, so no job runs while planning.
    """
    step = F.lit(steps) if isinstance(steps, int) else col_of(steps)
    span = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"), F.max(F.abs(step)).alias("most"))
    margin_days = (F.lit(45) + 2 * F.coalesce("most", F.lit(0))).cast("int")
    days = span.select(
        F.lit(code).alias("calendar_code"),
        F.explode(F.sequence(F.date_sub("lo", margin_days), F.date_add("hi", margin_days))).alias("cal_date"),
    )
    return _flag_and_number(days, holidays.where(F.col("calendar_code") == code))


def flag_business_days(df: DataFrame, date_col: str, holidays: DataFrame, code: str,
                       out: str = "is_business_day") -> DataFrame:
    """Add ``out``: the row's date is Monday to Friday and not a holiday of ``code``.

    Every input row is kept once; holidays are deduplicated before the join.
    """
    hol = _holiday_set(holidays.where(F.col("calendar_code") == code)).select(
        F.col("holiday_date").alias("_hd"), F.lit(True).alias("_holiday")
    )
    joined = df.join(hol, df[date_col] == hol["_hd"], "left")
    flag = F.when(F.col(date_col).isNull(), F.lit(None).cast("boolean")).otherwise(
        _is_weekday(F.col(date_col)) & F.col("_holiday").isNull()
    )
    return joined.withColumn(out, flag).drop("_hd", "_holiday")


def shift_business_days(dates: DataFrame, date_col: str, calendar: DataFrame, n, out: str,
                        direction: str = "forward") -> DataFrame:
    """Join each date to a business day by ordinal arithmetic on ``calendar``.

    ``forward``: the n-th business day strictly after the date (n a number or a column;
    n <= 0 keeps the date itself). ``backward``: the last business day strictly before it.
    """
    cal = calendar.select(F.col("cal_date").alias("_d"), F.col("ordinal").alias("_o"),
                          F.col("is_business_day").alias("_b"))
    located = dates.join(cal, dates[date_col] == cal["_d"], "left")
    steps = col_of(n) if not isinstance(n, int) else F.lit(n)
    if direction == "forward":
        target = F.col("_o") + steps
    elif direction == "backward":
        target = F.when(F.col("_b"), F.col("_o") - 1).otherwise(F.col("_o"))
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    located = located.withColumn("_target", target).drop("_d", "_b", "_o")
    bdays = calendar.where("is_business_day").select(F.col("ordinal").alias("_to"), F.col("cal_date").alias("_td"))
    joined = located.join(bdays, located["_target"] == bdays["_to"], "left")
    result = F.col("_td")
    if direction == "forward":
        result = F.when(steps <= 0, F.col(date_col)).otherwise(F.col("_td"))
    return joined.withColumn(out, result).drop("_target", "_to", "_td")


def payment_schedule(df: DataFrame, start_col: str, end_col: str, step_months: int = 12) -> DataFrame:
    """Explode each row into ``(seq, schedule_date)``: start + k·step months while not after
    the end (same day of month, clamped to month end), with the end date appended when it is
    not already the last."""
    start, end = F.col(start_col), F.col(end_col)
    count = F.floor(F.months_between(end, start) / F.lit(step_months)).cast("int") + 1
    dates = F.filter(
        F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(0))), lambda k: F.add_months(start, k * step_months)),
        lambda d: d <= end,
    )
    dates = F.when(F.try_element_at(dates, F.lit(-1)) == end, dates).otherwise(F.concat(dates, F.array(end)))
    return df.select("*", F.posexplode(dates).alias("seq", "schedule_date"))
