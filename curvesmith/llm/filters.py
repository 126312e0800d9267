"""How text filters interact: what each one removes in every order in which they could run.

One pass over the bytes of a text, driven by a table of byte classes, counts words, capitals, code
points and symbols, and puts every word into a hash table that compares bytes before it takes two
words for equal. The result per document is a small set of failed filters. Documents are counted per
set, and all orders are worked out from those counts, so no filter ever runs twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvesmith.llm.storage import saved
from curvesmith.llm.textarrays import prefix_hashes, span_hashes, text_chunks

FILTERS = "ABCDE"
WORD, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8


def byte_classes(symbols: str) -> np.ndarray:
    """What each byte means: part of a word, a capital letter, the first byte of a character, or a symbol."""
    table = np.full(256, WORD | CODE_POINT, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = CODE_POINT
    table[65:91] |= CAPITAL
    table[128:192] = WORD
    table[list(symbols.encode("ascii"))] |= SYMBOL
    return table


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the ``sizes`` bytes from each ``a`` equal those from ``b``, eight at a time. ``data`` has eight spare bytes."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same, left = np.ones(len(a), bool), np.arange(len(a))
    for done in range(0, int(sizes.max(initial=0)), 8):
        left = left[sizes[left] > done]
        spare = (8 * np.maximum(0, 8 - (sizes[left] - done))).astype(np.uint64)
        equal = (eights[a[left] + done] ^ eights[b[left] + done]) << spare == 0
        same[left[~equal]] = False
        left = left[equal]
    return same


def first_words(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words are new to their row: each is put into an open hash table unless an equal word is there already."""
    keys = span_hashes(prefix_hashes(data), starts, ends) + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mask = (1 << int(2 * len(starts) + 1).bit_length()) - 1
    slots = (keys & np.uint64(mask)).astype(np.int64)
    table = np.full(mask + 1, -1)
    new, pending, sizes = np.zeros(len(starts), bool), np.arange(len(starts)), ends - starts
    data = np.append(data, np.zeros(8, np.uint8))
    while len(pending):
        slot = slots[pending]
        free = table[slot] < 0
        # Written backwards, so that of words for one place the first stays.
        table[slot[free][::-1]] = pending[free][::-1]
        there = table[slot]
        new[there[there == pending]] = True
        alike = (rows[there] == rows[pending]) & (sizes[there] == sizes[pending]) & (keys[there] == keys[pending])
        alike[alike] = _same_bytes(data, starts[there[alike]], starts[pending[alike]], sizes[pending[alike]])
        pending = pending[~alike]
        slots[pending] = (slots[pending] + 1) & mask
    return new


def text_measures(texts: DataFrame, symbols: str = "#$%&*|", text_col: str = "text") -> DataFrame:
    """The rows with ``words``, ``distinct_words``, ``capitals``, ``code_points`` and ``symbols`` of their text in its place.

    Words are runs of anything but ASCII blanks, compared by case. NULL counts as empty.
    """
    classes = byte_classes(symbols)
    counted = ["words", "distinct_words", "capitals", "code_points", "symbols"]
    carried = [c for c in texts.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(len(carried))):
                found = classes[data]
                inside = np.append(found & WORD, np.uint8(0)).astype(bool)
                before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
                # Words end with their text, whatever the next one begins with.
                before[offsets] = False
                after[offsets[offsets > 0] - 1] = False
                starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
                n = len(offsets) - 1
                words = np.diff(np.searchsorted(starts, offsets))
                rows = np.repeat(np.arange(n), words)
                distinct = np.bincount(rows[first_words(data, rows, starts, ends)], minlength=n)
                marks = [np.diff(np.searchsorted(np.flatnonzero(found & bit), offsets)) for bit in (CAPITAL, CODE_POINT, SYMBOL)]
                yield pa.RecordBatch.from_arrays([*(c.slice(row, n) for c in batch.columns[:-1]),
                                                  *(pa.array(x.astype(np.int64)) for x in (words, distinct, *marks))], [*carried, *counted])

    kinds = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in carried]
    return texts.select(*carried, F.col(text_col).cast("string")).mapInArrow(run, ", ".join([*kinds, *(f"{c} long" for c in counted)]))


def _failures(docs: DataFrame, labels: DataFrame, min_words: int, min_distinct: int, max_capitals: int, symbols: str,
              id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Documents counted per part and set of failed filters, one bit each: ``(part, failed, docs, good, toxic)``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    failures = [F.col("words") < min_words, F.col("distinct_words") * 100 < F.col("words") * min_distinct,
                F.col("capitals") * 100 > F.col("code_points") * max_capitals, F.col("symbols") > 0]
    failed = sum((f.cast("int") * (1 << i) for i, f in enumerate(failures)), F.lit(0))
    known = labels.groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    judged = text_measures(texts, symbols).select("doc_id", "part", "digest", failed.alias("failed")).join(known, "doc_id", "left")
    kind = ["part", "failed", "good", "toxic"]
    # Equal texts differ only in their ids: of each digest, the row of the smallest id is no copy and all others are.
    rows = saved(judged.fillna(0, ["good", "toxic"]).groupBy("digest", "doc_id", *kind).agg(F.count(F.lit(1)).alias("docs")), "judged")
    least = rows.where("doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", *kind, "docs")).alias("one")).select("one.*")
    first = least.unionByName(rows.drop("digest").where("doc_id is null"))
    copies = rows.select(*kind, "docs", F.lit(16).alias("bit")).unionByName(first.select(*kind, (-F.col("docs")).alias("docs"), F.lit(16).alias("bit")))
    all_ = copies.unionByName(first.select(*kind, "docs", F.lit(0).alias("bit")))
    return all_.groupBy("part", (F.col("failed") + F.col("bit")).alias("failed")).agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good")).alias("good"), F.sum(F.col("docs") * F.col("toxic")).alias("toxic"))


def filter_audit(docs: DataFrame, labels: DataFrame, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3,
                 symbols: str = "#$%&*|", id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter does at each step of every order of the filters, per part of the corpus.

    A fails texts of under ``min_words`` words, B those with under ``min_distinct`` per cent distinct words,
    C those with over ``max_capitals`` per cent capitals A-Z, D those that hold one of ``symbols``, and E
    those equal to the text of a smaller id anywhere in the table. One row per ``part`` (a NULL part
    counts as the empty one), ``filter_order`` and ``step``: documents ``kept`` after it, ``removed`` by
    it, ``redundant`` (failing it, but gone before), ``unique_fails`` (failing nothing else), ``good_lost``
    and ``toxic_lost`` (removed ones labelled so), and ``shapley``, what the filter removes summed over all
    orders. NULL texts are empty, rows without an id are no copies, ids are otherwise unique, and an empty table gives no rows.
    """
    counts = _failures(docs, labels, min_words, min_distinct, max_capitals, symbols, id_col, text_col, part_col)
    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets"))
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = F.expr(f"sequence(1, {len(FILTERS)})")
    rows = (sets.select("part", "sets", F.explode(F.array(*map(F.lit, orders))).alias("filter_order"))
            .select("*", F.explode(steps).alias("step")))
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}

    def bits(letters) -> Column:
        return sum((F.when(letters.contains(f), b).otherwise(0) for f, b in bit.items()), F.lit(0))

    rows = rows.select("*", bits(F.substring("filter_order", F.col("step"), F.lit(1))).alias("own"),
                       bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"))

    def total(which, what=lambda s: s["docs"]) -> Column:
        return F.aggregate(F.filter("sets", which), F.lit(0).cast("long"), lambda n, s: n + what(s))

    def fails(s, filters: str) -> Column:
        return s["failed"].bitwiseAND(F.col(filters)) != 0

    def removed(s) -> Column:
        return fails(s, "own") & ~fails(s, "before")

    return rows.select(
        "part", "filter_order", "step",
        total(lambda s: ~fails(s, "own") & ~fails(s, "before")).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: fails(s, "own") & fails(s, "before")).alias("redundant"),
        total(lambda s: s["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"),
        total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        # A filter comes first among those that a document fails in an equal share of all orders.
        total(lambda s: fails(s, "own"), lambda s: s["docs"] * (F.lit(len(orders)) / F.bit_count(s["failed"])).cast("long")).alias("shapley"))
