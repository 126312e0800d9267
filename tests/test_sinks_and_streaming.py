import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curvesmith.operators.quality import RULE_SETS
from curvesmith.plans.curves import survival_curve
from curvesmith.sources import ingest
from curvesmith.sources.tables import SCHEMAS, read_table
from curvesmith.streaming import refresh

D = dt.date


def _curve_rows(spark, rows):
    return spark.createDataFrame(
        [("survival", n, d, t, None, v, None, dt.datetime(2026, 1, 1)) for n, d, t, v in rows],
        "curve_type string, curve_name string, trade_date date, tenor double, axis double, value double, "
        "currency string, last_updated timestamp")


def test_quote_file_ingest_checks_schema(spark, workdir, sf001):
    path = os.path.join(sf001, "credit_quotes.parquet")
    df = ingest.read_quote_files(spark, path, SCHEMAS["credit_quotes"], "trade_date", "2025-01-01", "2025-06-30")
    assert df.where(~F.col("trade_date").between("2025-01-01", "2025-06-30")).count() == 0
    assert ingest.read_quote_files(spark, path, SCHEMAS["credit_quotes"]).count() == read_table(
        spark, sf001, "credit_quotes").count()
    wrong = StructType([*SCHEMAS["credit_quotes"], StructField("missing_col", StringType())])
    with pytest.raises(ValueError):
        ingest.read_quote_files(spark, path, wrong)


def test_instrument_marks_quarantine(spark):
    rows = [("B1", " Bond", "USD", "2024-02-29", "2030-01-01", 4.0, 99.0, None, None, None),
            ("B2", "bond", "USD", "29/02/2024", "2030-01-01", 4.0, 99.0, None, None, None),
            ("O1", "option", "EUR", "2024-02-30", None, None, None, "2025-01-01", 10.0, 0.2),
            ("O2", "option", "EUR", "", None, None, None, "01/01/2025", 10.0, 0.2)]
    typed, bad = ingest.read_instrument_marks(spark.createDataFrame(rows, SCHEMAS["instrument_marks"]))
    t = typed.collect()
    assert [(r.instrument_id, r.instrument_type, r.as_of_date) for r in t] == [("B1", "bond", D(2024, 2, 29))]
    assert sorted(r.instrument_id for r in bad.collect()) == ["B2", "O1", "O2"]


def test_refresh_stream_equals_batch_across_restarts(spark, workdir, sf001):
    quotes = read_table(spark, sf001, "credit_quotes")
    feed = os.path.join(workdir, "feed")
    # Split the feed into load-order slices, including late quotes, one file each.
    ordered = quotes.withColumn("_slice", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("load_timestamp", "quote_id")))
    for i in range(1, 5):
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(feed, f"part{i}"))
    src = os.path.join(feed, "*")
    root = os.path.join(workdir, "refresh")
    args = (SCHEMAS["credit_quotes"], f"{root}/landing", f"{root}/output", f"{root}/ckpt")
    q = refresh.start_refresh(spark, os.path.join(feed, "part[12]"), *args, max_files_per_trigger=1)
    q.awaitTermination()
    q = refresh.start_refresh(spark, src, *args, max_files_per_trigger=1)
    q.awaitTermination()
    got = refresh.read_output(spark, f"{root}/output").select(
        "trade_date", "curve_name", "tenor", "spread", "hazard_rate", "survival_probability")
    want = survival_curve(quotes)
    assert got.count() == want.count()
    key = ["trade_date", "curve_name", "tenor"]
    assert got.select(key).exceptAll(want.select(key)).count() == 0
    # Means over rows that arrived in another order may differ in the last bits.
    joined = got.alias("g").join(want.alias("w"), key)
    assert joined.where(F.abs(F.col("g.survival_probability") - F.col("w.survival_probability")) > 1e-12).count() == 0
    assert joined.where(F.abs(F.col("g.spread") - F.col("w.spread")) > 1e-9 * F.abs(F.col("w.spread"))).count() == 0
