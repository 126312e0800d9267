"""Connected components of a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it can reach.

    ``links`` has long columns ``a`` and ``b``; repeated links, links in both directions and
    links of an id to itself are fine. Returns ``id`` and ``component`` for every id that is
    not the smallest of its component; an empty table gives an empty result.

    Alternates two steps until nothing changes: each id hands its larger neighbours, then its
    smaller ones, to the smallest id around it. Every step is an aggregation and a join, so an
    id with very many links is never gathered into one task.
    """
    stars = saved(_ordered(links), "links")
    state = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = _ordered(both.where("v > u").join(nearest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u")
        stars = saved(_ordered(small.select(F.col("v").alias("a"), F.col("m").alias("b"))
                               .union(nearest.select(F.col("u").alias("a"), F.col("m").alias("b")))), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
