"""Row-set comparison of Spark results with DuckDB results, tolerant to float rounding."""

import datetime as dt
import math

import duckdb

TABLES = ("credit_quotes", "ir_quotes", "fx_quotes", "fx_vol_quotes", "inflation_fixings", "option_quotes",
          "external_curves", "instrument_marks", "holiday_calendar", "job_runs")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return v
        return round(v, digits - 1 - int(math.floor(math.log10(abs(v)))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def same_rows(spark_rows, duck_rows, digits: int = 9) -> tuple[bool, str]:
    a = sorted((norm(tuple(r), digits) for r in spark_rows), key=repr)
    b = sorted((norm(tuple(r), digits) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"{len(a)} Spark rows vs {len(b)} DuckDB rows"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x!r} vs {y!r}"
    return True, ""
