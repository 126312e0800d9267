"""Shared working folders for jobs that write tables.

A cluster names a folder that every executor can reach in ``spark.checkpoint.dir``; jobs
write under it and never to a machine-local temporary folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the cluster names none."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/curvesmith/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return it as read from there.

    What follows starts from stored rows: they are computed once and outlive lost executors.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
