"""Interleaving sources by target weights with Pfair scheduling.

Each source's documents fill blocks of equal size. In an ideal mix all sources flow at once, each
at its weight's share of the sources that still have blocks. A block is released when the ideal mix
begins it and due when the ideal mix has finished it; every slot goes to the released block that is
due first. So at every moment each source has had its share to within one block, however long the
mix is and however small a weight.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_BYTES = 65_536
#: Blocks that one schedule holds; larger corpora have larger blocks.
MOST_BLOCKS = 2_000_000
BUCKET_ROWS = 20_000


def ideal_times(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """When the ideal mix begins and ends each block, in slots; the first source's blocks come first.

    When a source has no block left, the others go on at the same weights among themselves.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    going = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0)
    clock, slots = np.append(0, ends[order]), np.append(0, np.cumsum(blocks[order]) + going * ends[order])
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    rate = np.repeat(weights, blocks)
    return np.interp(number / rate, clock, slots), np.interp((number + 1) / rate, clock, slots)


def pfair_slots(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The slot of each block, by earliest deadline among the released blocks; the first source's blocks come first."""
    release, due = ideal_times(blocks, weights)
    by_due, by_release = np.argsort(due, kind="stable"), np.argsort(release, kind="stable")
    rank = np.empty(len(due), np.int64)
    rank[by_due] = np.arange(len(due))
    # A slot always has a block to take, also where rounding puts a release just behind it.
    slots = np.arange(1, len(due) + 1)
    released = np.maximum(np.searchsorted(release[by_release], slots), slots)
    arriving, ready, served, at = rank[by_release], [], np.empty(len(due), np.int64), 0
    for t, end in enumerate(released):
        for r in arriving[at:end].tolist():
            heapq.heappush(ready, r)
        at = end
        served[t] = heapq.heappop(ready)
    out = np.empty(len(due), np.int64)
    out[by_due[served]] = np.arange(len(due))
    return out


def interleave_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, block_bytes: int = BLOCK_BYTES,
                       id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Give every document its place in a mix of the sources: ``doc_id``, ``source``, ``block``, ``slot`` and ``place``.

    Read in the order of ``slot`` and ``place``, each source has had its weight of the blocks to
    within one block; when a source runs out, the rest share its part by their weights. No document
    is dropped or repeated. ``weights`` has a positive weight per source; by default each source weighs
    its bytes to the power ``power``, which favours small sources. A block is ``block_bytes`` of
    text, or one part in ``MOST_BLOCKS`` of the corpus if that is more, which bounds the schedule;
    a longer document takes as many blocks as it needs. Documents of a source are in a random order fixed by
    their ids. A NULL source counts as ``''`` and a NULL or empty text as one byte; other columns
    are ignored, and repeated rows are kept. There may be any number of sources, such as one per
    site; the driver holds a few numbers per source and per block, never documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.greatest(F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)), F.lit(1)).cast("long").alias("size"))
    buckets = -(-docs.count() // BUCKET_ROWS) or 1
    rows = rows.withColumn("key", F.xxhash64("doc_id")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    totals = sums.groupBy("source").agg(F.sum("size").alias("size")).toPandas().sort_values("source")
    names, sizes = totals["source"].tolist(), totals["size"].to_numpy(np.int64)
    shares = np.array([weights.get(s, 0) for s in names], float) if weights else sizes.astype(float) ** power
    if missing := [s for s, w in zip(names, shares) if not w > 0]:
        raise ValueError(f"no positive weight for {missing[:5]}")
    block_bytes = max(block_bytes, -(-int(sizes.sum()) // MOST_BLOCKS))
    blocks = -(-sizes // block_bytes)
    owner = np.repeat(np.arange(len(names)), blocks)
    plan = spark.createDataFrame(pa.table({
        "source": pa.array(names, pa.string()).take(pa.array(owner)), "block": np.arange(len(owner)) - (np.cumsum(blocks) - blocks)[owner],
        "slot": pfair_slots(blocks, shares)}), "source string, block long, slot long")

    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    begins = sums.select("source", "bucket", earlier(W.partitionBy("source").orderBy("bucket")).alias("begin"))
    inner = W.partitionBy("source", "bucket").orderBy("key", "doc_id", "size")
    placed = (rows.withColumn("at", earlier(inner)).join(begins, ["source", "bucket"])
              .select("doc_id", "source", (F.col("begin") + F.col("at")).alias("at")))
    placed = placed.select("doc_id", "source", F.floor(F.col("at") / block_bytes).alias("block"), (F.col("at") % block_bytes).alias("place"))
    return placed.join(plan, ["source", "block"]).select("doc_id", "source", "block", "slot", "place")
