"""Ingestion of stored quote files and of JSON instrument files."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from curvesmith.functions import parse_iso_date
from curvesmith.sources.tables import SCHEMAS

# Stored types that read losslessly as a wider declared type.
_WIDENINGS = {
    LongType(): (ByteType(), ShortType(), IntegerType()),
    IntegerType(): (ByteType(), ShortType()),
    DoubleType(): (FloatType(), ByteType(), ShortType(), IntegerType()),
}


def _readable_as(stored: DataType, declared: DataType) -> bool:
    return stored == declared or stored in _WIDENINGS.get(declared, ())


def _file_problems(spark: SparkSession, file: str, schema: StructType) -> list[str]:
    """How one stored file departs from the declared columns; those its folders name (``column=value``) are there."""
    stored = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
    named = {folder.split("=")[0] for folder in file.split("/")[:-1] if "=" in folder}
    missing = [f"{file}: missing column {f.name}" for f in schema.fields if f.name not in stored and f.name not in named]
    return missing + [
        f"{file}: column {f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in schema.fields if f.name in stored and not _readable_as(stored[f.name], f.dataType)]


def read_quote_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_col: str = "trade_date",
    lo=None,
    hi=None,
) -> DataFrame:
    """Read Parquet quote files under a declared schema, keeping dates within [lo, hi].

    The footer of every file is checked first (no data is read): a declared column that any
    file lacks or stores as an incompatible type raises before any output. Extra stored columns are ignored. Without bounds every row is kept, NULL dates
    included; values and text are not altered.
    """
    df = spark.read.schema(schema).parquet(path)
    with ThreadPoolExecutor(16) as pool:
        problems = [p for found in pool.map(lambda file: _file_problems(spark, file, schema), df.inputFiles()) for p in found]
    if problems:
        raise ValueError("; ".join(problems))
    d = F.col(date_col)
    if lo is not None:
        df = df.where(d >= F.lit(lo).cast("date"))
    if hi is not None:
        df = df.where(d <= F.lit(hi).cast("date"))
    return df


def read_instrument_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON instrument file (one array of objects) with the declared field types."""
    return spark.read.schema(SCHEMAS["instrument_marks"]).option("multiLine", True).json(path)


def read_instrument_marks(marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the flat instrument marks; returns ``(typed, quarantined)``.

    Lines whose as_of_date is not valid ``yyyy-mm-dd`` text (NULL, empty, other formats,
    impossible dates) go unchanged to ``quarantined``. The others keep their order and
    repeats; dates become DATE (other formats NULL) and instrument_type is trimmed and
    lower-cased.
    """
    as_of = parse_iso_date("as_of_date")
    flagged = marks.withColumn("_as_of", as_of)
    typed = flagged.where(F.col("_as_of").isNotNull()).select(
        "instrument_id",
        F.lower(F.trim(F.col("instrument_type"))).alias("instrument_type"),
        "currency",
        F.col("_as_of").alias("as_of_date"),
        parse_iso_date("maturity_date").alias("maturity_date"),
        "yield",
        "price",
        parse_iso_date("expiry_date").alias("expiry_date"),
        "strike",
        "volatility",
    )
    quarantined = flagged.where(F.col("_as_of").isNull()).drop("_as_of")
    return typed, quarantined
