import datetime as dt

from curvesmith.operators.calendar import (
    business_calendar,
    calendar_around,
    flag_business_days,
    payment_schedule,
    shift_business_days,
)

D = dt.date


def _holidays(spark):
    rows = [("X", D(2024, 3, 29), "Good Friday"), ("X", D(2024, 4, 1), "Easter Monday"),
            ("X", D(2024, 4, 1), "EASTER MONDAY"), ("Y", D(2024, 3, 30), "Saturday holiday")]
    return spark.createDataFrame(rows, "calendar_code string, holiday_date date, holiday_name string")


def _dates(spark):
    return spark.createDataFrame([(D(2024, 3, 28),), (D(2024, 3, 30),)], "d date")


def test_roll_and_settle_known_answers(spark):
    hol = _holidays(spark)
    dates = _dates(spark)
    cal = calendar_around(dates, "d", hol, "X")
    fwd = {r.d: r.nxt for r in shift_business_days(dates, "d", cal, 1, "nxt").collect()}
    back = {r.d: r.prev for r in shift_business_days(dates, "d", cal, 0, "prev", "backward").collect()}
    settle = {r.d: r.s for r in shift_business_days(dates, "d", cal, 2, "s").collect()}
    zero = {r.d: r.s for r in shift_business_days(dates, "d", cal, 0, "s").collect()}
    assert fwd == {D(2024, 3, 28): D(2024, 4, 2), D(2024, 3, 30): D(2024, 4, 2)}
    assert back == {D(2024, 3, 28): D(2024, 3, 27), D(2024, 3, 30): D(2024, 3, 28)}
    assert settle == {D(2024, 3, 28): D(2024, 4, 3), D(2024, 3, 30): D(2024, 4, 3)}
    assert zero == {D(2024, 3, 28): D(2024, 3, 28), D(2024, 3, 30): D(2024, 3, 30)}


def test_business_calendar_ordinal(spark):
    cal = business_calendar(_holidays(spark), "2024-03-27", "2024-04-03").collect()
    x = {r.cal_date: (r.is_business_day, r.ordinal) for r in cal if r.calendar_code == "X"}
    assert x[D(2024, 3, 27)] == (True, 1)
    assert x[D(2024, 3, 29)] == (False, 2)
    assert x[D(2024, 4, 1)] == (False, 2)
    assert x[D(2024, 4, 2)] == (True, 3)
    y = {r.cal_date: r.is_business_day for r in cal if r.calendar_code == "Y"}
    assert y[D(2024, 3, 29)] is True and len(y) == 8


def test_flag_keeps_every_row(spark):
    df = spark.createDataFrame([(1, D(2024, 3, 29)), (2, D(2024, 3, 29)), (3, D(2024, 3, 28)), (4, None)],
                               "id int, d date")
    got = {r.id: r.is_business_day for r in flag_business_days(df, "d", _holidays(spark), "X").collect()}
    assert got == {1: False, 2: False, 3: True, 4: None}


def test_payment_schedule_clamps_and_appends_maturity(spark):
    df = spark.createDataFrame([(1, D(2024, 2, 29), D(2026, 6, 30)), (2, D(2024, 1, 15), D(2026, 1, 15))],
                               "id int, s date, e date")
    got = {}
    for r in payment_schedule(df, "s", "e", 12).collect():
        got.setdefault(r.id, []).append((r.seq, r.schedule_date))
    assert sorted(got[1]) == [(0, D(2024, 2, 29)), (1, D(2025, 2, 28)), (2, D(2026, 2, 28)), (3, D(2026, 6, 30))]
    assert sorted(got[2]) == [(0, D(2024, 1, 15)), (1, D(2025, 1, 15)), (2, D(2026, 1, 15))]
