import datetime as dt

from curvesmith.operators.curve_checks import (
    check_curve_points,
    check_curve_shape,
    external_curve_audit,
    validation_report,
)

SCHEMA = ("curve_id bigint, curve_type string, curve_date timestamp, "
          "points array<struct<tenor:double,value:double,weight:double>>")
AS_OF = "2026-01-01 00:00:00"


def _curves(spark):
    t = dt.datetime(2025, 5, 1)
    rows = [
        (1, "rates", t, [(0.5, 3.0, None), (1.0, 3.2, 0.5)]),
        (2, "Rates", t, [(1.0, 45.0, 1.5), (0.5, 2.0, None)]),
        (3, "fx", dt.datetime(2026, 3, 1), []),
        (4, None, None, [(None, None, None)]),
        (5, "volatility", t, [(1.0, 10.0, None), (1.0, 250.0, -0.1)]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_shape(spark):
    got = {r.curve_id: r for r in check_curve_shape(_curves(spark), AS_OF).collect()}
    assert got[1].passed is True
    assert (got[2].type_ok, got[2].tenors_ok) == (False, False)
    assert (got[3].date_ok, got[3].has_points, got[3].tenors_ok) == (False, False, True)
    assert (got[4].type_ok, got[4].date_ok, got[4].tenors_ok) == (False, False, False)
    assert got[5].tenors_ok is False


def test_points(spark):
    got = sorted((r.curve_id, r.position, r.rule) for r in check_curve_points(_curves(spark)).collect())
    assert got == [(2, 1, "weight"), (4, 1, "tenor"), (4, 1, "value"), (5, 2, "value"), (5, 2, "weight")]


def test_audit_and_report(spark):
    audit = external_curve_audit(_curves(spark), AS_OF)
    got = {r.curve_id: (r.passed, r.failures) for r in audit.collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["order", "type", "weight"])
    assert got[3] == (False, ["date", "empty"])
    assert got[4] == (False, ["date", "order", "tenor", "type", "value"])
    rep = {r.dataset: r for r in validation_report(audit).collect()}
    assert rep["rates"].passed is True and rep["rates"].messages == []
    assert rep[None].failed_count == 1 and rep["volatility"].messages == ["order", "value", "weight"]
