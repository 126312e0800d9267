"""Intermediate tables that survive lost executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvesmith.sources.workspace import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it as read from there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Slots of the bitmap behind ``maybe_among``: 2 MB, whatever the number of ids.
SLOTS = 1 << 24


def maybe_among(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The ``rows`` whose id may be among ``ids``: all that are and, by chance, some others.

    A bitmap of fixed size goes to every task, so most other rows drop out before a join shuffles them.
    """
    def slot() -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SLOTS))

    bits = ids.select(slot().alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(_slot & 63 AS INT)))").alias("_bits"))
    met = rows.withColumn("_slot", slot()).join(F.broadcast(bits), F.shiftright("_slot", 6) == F.col("_word"))
    return met.where("bit_get(_bits, CAST(_slot & 63 AS INT)) = 1").select(*rows.columns)
