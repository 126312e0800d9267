"""Near-duplicate documents by bottom-k sketches of one hash function.

Every document is the set of its word shingles. Equal sets are one class from the start. A
sketch keeps the k smallest shingle hashes of a set; inverted lists of the kept values show
which classes overlap, the sketch of two sets' union estimates their similarity, and the whole
sets decide. Two sets of similarity 0.8 share fewer than ``LEAST_SHARE`` of 32 kept values once
in several million pairs, so a pair that shares fewer is not looked at, and a class needs to
stand only in the lists of its rarest values: common passages make no long lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from curvesmith.llm.components import components
from curvesmith.llm.storage import maybe_among, saved
from curvesmith.llm.textarrays import LOWER, list_array, mix, prefix_hashes, span_hashes, text_chunks, word_spans

SKETCH_SIZE = 32
LEAST_SHARE = 0.4
SHORT_LIST = 32

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text, in row order.

    Words are runs of anything but ASCII white space, with A-Z lowered. A text of fewer words
    than ``width`` has its whole word sequence as its one shingle; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, _IS_WORD)
        words = span_hashes(prefix_hashes(data), starts, ends)
        n = max(0, len(words) - width + 1)
        shingles = np.zeros(n, np.uint64)
        for i, factor in enumerate(factors):
            shingles += words[i:i + n] * factor
        shingles = mix(shingles).view(np.int64)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= width:
                yield np.unique(shingles[a:b - width + 1])
            else:
                short = (words[a:b] * factors[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)
                yield mix(short).view(np.int64)[:b - a]


def sketches(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, the size of its shingle set, a 128-bit ``print`` of the set and its bottom-k ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, kept = [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                u = s.view(np.uint64)
                prints.append((int(mix(u).sum(dtype=np.uint64)), int(mix(u ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))))
                kept.append(s[:SKETCH_SIZE])
            two = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, kept)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(two[:, 0].copy()), pa.array(two[:, 1].copy()),
                 list_array(np.concatenate([np.zeros(0, np.int64), *kept]), ends)],
                ["id", "size", "print1", "print2", "sketch"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "id long, size long, print1 long, print2 long, sketch array<long>")


def _whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of each of ``docs`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = list(shingle_sets(part.column(1), width))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), list_array(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _lists(sets: DataFrame, column: str, share: float) -> DataFrame:
    """Inverted lists (value, id, size, rest, centre): each set stands in the lists of its rarest values.

    Two sets that share at least ``share`` of the values of either share one of the rarest
    ones, if all order values alike, by frequency. Values that only one set has link nothing,
    but count among its rarest. ``rest`` is how many values of the set come after this one in
    that order; ``centre`` is high for a set that has most of its values in common with many.
    """
    values = sets.select("id", "size", F.size(column).alias("n"), F.explode(column).alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("f")).where("f > 1")
    own = W.partitionBy("id")
    ranked = (values.join(common, "value")
              .withColumn("place", F.row_number().over(own.orderBy("f", "value")))
              .withColumn("rest", F.count("*").over(own) - F.col("place"))
              .withColumn("centre", F.sum(F.log("f")).over(own) / F.col("n")))
    return (ranked.where(F.col("rest") + 1 >= F.ceil(F.col("n") * share))
            .select("value", "id", "size", "rest", "centre"))


def _side(table: DataFrame, column: str, end: str) -> DataFrame:
    return table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}"))


def _likely(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that may be alike by the sketch of their union."""
    both = pairs.join(_side(signed, "sketch", "a"), "a").join(_side(signed, "sketch", "b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return both.where(shared >= F.ceil(F.size(union) * LEAST_SHARE)).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are at least ``percent`` per cent alike."""
    whole = pairs.join(_side(sets, "shingles", "a"), "a").join(_side(sets, "shingles", "b"), "b")
    inter = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return whole.where(100 * inter >= percent * (F.size("shingles_a") + F.size("shingles_b") - inter)).select("a", "b")


def _pairs(a: DataFrame, b: DataFrame, match: Column, percent: int) -> DataFrame:
    """The distinct pairs (a, b), smaller id first, of members of one list that ``match`` and whose sizes allow a link."""
    sizes = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    return (a.alias("a").join(b.alias("b"), (F.col("a.value") == F.col("b.value")) & match & sizes)
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())


def _group_links(sets: DataFrame, signed: DataFrame | None, percent: int) -> DataFrame:
    """Links (a, b) that join all alike ``sets`` of large groups, though not every pair of them.

    Each list of whole sets first compares its most central member with the others, which
    joins most of a group of near copies at once. Then members of different components are
    compared, where the values that both have left after the shared one allow a link. Without
    the sketches ``signed`` every such pair is compared in full.
    """
    def alike(pairs: DataFrame) -> DataFrame:
        return _similar(pairs if signed is None else _likely(pairs, signed), sets, percent)

    lists = saved(_lists(sets.withColumn("size", F.size("shingles")), "shingles", percent / 100), "lists")
    centres = lists.groupBy("value").agg(F.max_by(F.struct("id", "size"), F.struct("centre", "id")).alias("c")).select("value", "c.*")
    near = saved(alike(_pairs(lists, centres, F.col("a.id") != F.col("b.id"), percent)), "links")
    open_ = lists.join(components(near), "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = open_.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = saved(open_.join(several, "value", "left_semi"), "lists")
    enough = (100 + percent) * (1 + F.least("a.rest", "b.rest")) >= percent * (F.col("a.size") + F.col("b.size"))
    apart = (F.col("a.component") != F.col("b.component")) & (F.col("a.id") < F.col("b.id")) & enough
    return near.union(alike(_pairs(open_, open_, apart, percent)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, exact: bool = False,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent alike, directly or over others.

    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that it
    can reach over links, itself included) and ``kept`` (it is that id). ``percent`` is 80 or
    more. NULL, empty and blank texts have no shingles and are linked with nothing; repeated
    rows of an id count once. Other columns are ignored.

    Classes that share a short list are compared pair by pair. Members of long lists, which come
    from large groups or from passages that many documents hold, get lists of their whole sets
    instead: these part documents that have only a passage in common. With ``exact`` all classes get
    lists of their whole sets and no sketch decides anything: no pair is missed by chance, at the
    price of storing every shingle.
    """
    if percent < 80:
        raise ValueError("similarities under 80 per cent need larger sketches")
    signed = saved(sketches(docs, width, id_col, text_col), "sketches")
    by_set = ["size", "print1", "print2"]
    first = signed.where("size > 0").groupBy(*by_set).agg(F.min("id").alias("first"))
    classes = signed.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    classes = saved(classes.select("id", "size", "sketch").dropDuplicates(["id"]), "classes")
    if exact:
        sets = saved(_whole_sets(_texts_of(docs, classes, id_col, text_col), width).dropDuplicates(["id"]), "sets")
        return _grouped(signed, first, components(_group_links(sets, None, percent)))
    lists = saved(_lists(classes, "sketch", LEAST_SHARE).select("value", "id", "size"), "lists")
    lengths = lists.groupBy("value").agg(F.count("*").alias("n"))
    short = lists.join(lengths.where(F.col("n").between(2, SHORT_LIST)), "value", "left_semi")
    grouped = lists.join(lengths.where(F.col("n") > SHORT_LIST), "value", "left_semi").select("id").distinct()
    grouped = saved(grouped, "grouped")
    likely = saved(_likely(_pairs(short, short, F.col("a.id") < F.col("b.id"), percent), classes), "pairs")

    compared = saved(likely.select(F.explode(F.array("a", "b")).alias("id")).union(grouped).distinct(), "compared")
    sets = saved(_whole_sets(_texts_of(docs, compared, id_col, text_col), width).dropDuplicates(["id"]), "sets")
    links = _similar(likely, sets, percent).union(_group_links(sets.join(grouped, "id", "left_semi"), classes, percent))
    return _grouped(signed, first, components(links))


def _texts_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return maybe_among(texts, ids).join(ids, "id", "left_semi")


def _grouped(signed: DataFrame, first: DataFrame, joined: DataFrame) -> DataFrame:
    """Every document with its component, from that of the first document of its class."""
    by_set = ["size", "print1", "print2"]
    first = first.join(joined.withColumnRenamed("id", "first"), "first", "left").select(
        *by_set, F.coalesce("component", "first").alias("component"))
    return (signed.dropDuplicates(["id"]).join(first, by_set, "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
