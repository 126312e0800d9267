"""Incremental refresh of survival curves from a quote feed read as a stream.

Each micro-batch lands its quotes in a raw table partitioned by trade date, then rebuilds
every trade date the batch touched from all quotes of that date received so far, and
overwrites just those dates in the output (dynamic partition overwrite). Late quotes,
however late, rebuild their date; no watermark drops them. A batch replayed after a
failure lands copies of rows already landed; the build drops exact duplicates, and the
output overwrite is idempotent, so the final table is the same as a one-shot build.
"""

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curvesmith.plans.curves import survival_curve


def refresh_batch(batch: DataFrame, landing_path: str, output_path: str,
                  build: Callable[[DataFrame], DataFrame] = survival_curve) -> None:
    """Land one batch and rebuild the trade dates it touched.

    The touched dates are a small key set (at most one per calendar day in the batch) and
    are brought to the driver so that reading the landed quotes prunes to exactly those
    date partitions; a batch therefore reads only its own dates, however long the history.
    """
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch.hint("rebalance", "trade_date").write.mode("append").partitionBy("trade_date").parquet(landing_path)
        dates = [r[0] for r in batch.select("trade_date").where(F.col("trade_date").isNotNull()).distinct().collect()]
    finally:
        batch.unpersist()
    if not dates:
        return
    landed = spark.read.schema(batch.schema).parquet(landing_path)
    rows = landed.where(F.col("trade_date").isin(dates)).select(*batch.columns)
    curves = build(rows)
    (curves.hint("rebalance", "trade_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(output_path))


def start_refresh(spark: SparkSession, source_path: str, schema: StructType, landing_path: str,
                  output_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the refresh stream over Parquet quote files under ``source_path``.

    Consumed files are tracked in ``checkpoint_path``, so a restart resumes where the last
    committed batch ended. Returns the StreamingQuery.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    writer = (stream.writeStream.foreachBatch(lambda df, _id: refresh_batch(df, landing_path, output_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_output(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one stored file, so a one-file table can be streamed."""
    head, name = path.rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"
