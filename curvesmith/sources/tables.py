"""Declared schemas of the market-data tables and a reader that applies them.

Reading with a declared schema (never an inferred one) keeps every job's types stable and
lets Spark prune columns and push filters into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_T = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
    "date": DateType(), "timestamp": TimestampType(),
}
POINT = ArrayType(StructType([StructField("tenor", DoubleType()), StructField("value", DoubleType()),
                              StructField("weight", DoubleType())]))
METADATA = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))


def _schema(*fields) -> StructType:
    return StructType([StructField(n, _T[t] if isinstance(t, str) else t) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "credit_quotes": _schema(
        ("quote_id", "bigint"), ("trade_date", "date"), ("issuer", "string"), ("rating", "string"),
        ("tenor", "string"), ("spread", "double"), ("source", "string"), ("load_timestamp", "timestamp"),
    ),
    "ir_quotes": _schema(
        ("quote_id", "bigint"), ("trade_date", "date"), ("asset_class", "string"), ("currency", "string"),
        ("instrument_type", "string"), ("tenor", "string"), ("value", "double"), ("start_date", "date"),
        ("maturity_date", "date"), ("source", "string"), ("load_timestamp", "timestamp"),
    ),
    "fx_quotes": _schema(
        ("quote_id", "bigint"), ("trade_date", "date"), ("currency_pair", "string"), ("tenor", "string"),
        ("spot_rate", "double"), ("forward_points", "double"), ("source", "string"), ("load_timestamp", "timestamp"),
    ),
    "fx_vol_quotes": _schema(
        ("quote_id", "bigint"), ("valuation_date", "date"), ("currency_pair", "string"), ("tenor_months", "int"),
        ("option_type", "string"), ("delta", "double"), ("volatility", "double"), ("source", "string"),
        ("load_timestamp", "timestamp"),
    ),
    "inflation_fixings": _schema(
        ("quote_id", "bigint"), ("valuation_date", "date"), ("index_type", "string"), ("series_id", "string"),
        ("fixing_date", "date"), ("forward_years", "double"), ("index_value", "double"), ("source", "string"),
        ("load_timestamp", "timestamp"),
    ),
    "option_quotes": _schema(
        ("quote_id", "bigint"), ("trade_date", "date"), ("underlying", "string"), ("expiry_date", "date"),
        ("option_type", "string"), ("strike_price", "double"), ("forward_price", "double"), ("premium", "double"),
        ("source", "string"), ("load_timestamp", "timestamp"),
    ),
    "external_curves": _schema(
        ("curve_id", "bigint"), ("curve_type", "string"), ("curve_date", "timestamp"), ("points", POINT),
        ("metadata", METADATA),
    ),
    "instrument_marks": _schema(
        ("instrument_id", "string"), ("instrument_type", "string"), ("currency", "string"), ("as_of_date", "string"),
        ("maturity_date", "string"), ("yield", "double"), ("price", "double"), ("expiry_date", "string"),
        ("strike", "double"), ("volatility", "double"),
    ),
    "holiday_calendar": _schema(("calendar_code", "string"), ("holiday_date", "date"), ("holiday_name", "string")),
    "job_runs": _schema(
        ("run_id", "bigint"), ("job_name", "string"), ("environment", "string"), ("trade_date", "date"),
        ("asset_class", "string"), ("started_at", "timestamp"), ("finished_at", "timestamp"), ("status", "string"),
        ("error_message", "string"),
    ),
}

# The date column that places a row of each quote table in time.
DATE_COLUMNS = {
    "credit_quotes": "trade_date",
    "ir_quotes": "trade_date",
    "fx_quotes": "trade_date",
    "fx_vol_quotes": "valuation_date",
    "inflation_fixings": "valuation_date",
    "option_quotes": "trade_date",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
