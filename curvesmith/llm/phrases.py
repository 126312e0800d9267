"""Benchmark passages in a corpus, found with a positional inverted index.

The index lists where in which document each benchmark word stands. A phrase is looked up from
its rarest word: that list, moved back by the word's offset in the phrase, gives the places where
the phrase can begin, and the lists of the other words decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from curvesmith.llm.storage import saved
from curvesmith.llm.textarrays import LOWER, list_array, mix, prefix_hashes, span_hashes, text_chunks, word_spans

#: Benchmark windows that are looked up in one pass over the corpus; more take more passes.
WINDOWS_PER_PASS = 1_000_000

_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts, and the words before each text border."""
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, _IS_WORD)
        yield span_hashes(prefix_hashes(data), starts, ends).view(np.int64), rows


def phrase_windows(items: DataFrame, length: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of ``length`` consecutive words of each item: ``item_id``, ``window`` (a hash) and ``terms``.

    An item of fewer words, but not none, is one window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words, rows in _words(batch.column(1)):
                for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                    n = min(length, b - a)
                    if n:
                        terms = np.lib.stride_tricks.sliding_window_view(words[a:b], n)
                        factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
                        window = mix((terms.view(np.uint64) * factors).sum(axis=1, dtype=np.uint64) + np.uint64(n)).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(np.full(len(terms), row))), pa.array(window),
                             list_array(terms.ravel(), np.arange(len(terms) + 1) * n)], ["item_id", "window", "terms"])
                    row += 1

    return items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).mapInArrow(
        run, "item_id string, window long, terms array<long>")


def word_index(docs: DataFrame, terms: np.ndarray, least_run: np.ndarray,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_words`` and its ``terms`` and their ``positions``, for the given sorted terms.

    A place is kept if it lies in a run of known terms at least as long as ``least_run`` has for
    its term: no shorter run can hold a whole phrase with that term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words, rows in _words(batch.column(1)):
                known = np.zeros(len(words), bool)
                if len(terms):
                    place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                    known = terms[place] == words
                first = known.copy()
                first[1:] &= ~known[:-1]
                inner = rows[rows < len(words)]
                first[inner] = known[inner]
                stretch = np.cumsum(first)
                long = np.bincount(stretch[known], minlength=len(words) + 1)
                at = np.flatnonzero(known)
                at = at[long[stretch[at]] >= least_run[place[at]]] if len(at) else at
                cuts = np.searchsorted(at, rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(rows) - 1), pa.array(np.diff(rows)), list_array(words[at], cuts),
                     list_array(at - np.repeat(rows[:-1], np.diff(cuts)), cuts)], ["doc_id", "n_words", "terms", "positions"])
                row += len(rows) - 1

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, n_words long, terms array<long>, positions array<long>")


def _matches(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """Where windows (window, terms) begin in the indexed documents: ``window``, ``doc_id``, ``start``, ``length``."""
    postings = index.select("doc_id", F.explode(F.arrays_zip("terms", "positions")).alias("p")).select(
        "doc_id", F.col("p.terms").alias("term"), F.col("p.positions").alias("position"))
    lengths = postings.groupBy("term").agg(F.count("*").alias("f"))
    terms = windows.select("window", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    whole = W.partitionBy("window")
    ranked = saved(terms.join(lengths, "term").withColumn("found", F.count("*").over(whole)).where("found = length")
                   .withColumn("rank", F.row_number().over(whole.orderBy("f", "offset"))), "terms")
    begins = saved(postings.join(ranked.where("rank = 1"), "term")
                   .select("window", "doc_id", (F.col("position") - F.col("offset")).alias("start")).distinct(), "begins")
    others = begins.join(ranked.where("rank > 1").select("window", "term", "offset"), "window").withColumn(
        "due", F.col("start") + F.col("offset"))
    if slop:
        near = postings.withColumn("near", F.explode(F.sequence(F.col("position") - slop, F.col("position") + slop)))
    else:
        near = postings.withColumn("near", F.col("position"))
    met = (others.join(near.select("doc_id", "term", F.col("near").alias("due")).distinct(), ["doc_id", "term", "due"])
           .groupBy("window", "doc_id", "start").agg(F.count("*").alias("met")))
    return (begins.join(met, ["window", "doc_id", "start"], "left")
            .join(windows.select("window", F.size("terms").alias("length")), "window")
            .where(F.coalesce("met", F.lit(0)) == F.col("length") - 1)
            .select("window", "doc_id", "start", "length").distinct())


def find_phrases(docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Look for every window of ``length`` words of ``items`` (item_id, text) in whole documents.

    Returns (documents, matches): ``doc_id`` and ``n_words`` of each document, and the matches'
    ``doc_id``, ``start`` (in words), ``length`` and ``item_id``. With ``slop`` 0 the phrase stands
    there word for word; else each word may be up to ``slop`` places off (a proximity match).
    Words are runs of digits, letters and non-ASCII characters, with A-Z lowered. NULL, empty and
    wordless texts match nothing; repeated items and documents count once; other columns are ignored.
    """
    windows = saved(phrase_windows(items, length), "windows")
    distinct = windows.dropDuplicates(["window"]).select("window", "terms")
    passes = max(1, -(-distinct.count() // WINDOWS_PER_PASS))
    documents, matches = None, None
    for k in range(passes):
        some = distinct.where(F.pmod("window", F.lit(passes)) == k)
        known = (some.select(F.size("terms").alias("n"), F.explode("terms").alias("term")).groupBy("term")
                 .agg(F.min("n").alias("n")).orderBy("term").toPandas())
        least = known["n"].to_numpy(np.int64)
        index = saved(word_index(docs, known["term"].to_numpy(np.int64), np.ones_like(least) if slop else least, id_col, text_col), "index")
        found = _matches(index, some, slop)
        documents = documents if k else index.select("doc_id", "n_words")
        matches = matches.union(found) if k else found
    return documents, saved(matches, "matches").join(windows.select("window", "item_id").distinct(), "window").select(
        "doc_id", "start", "length", "item_id")


def contamination(docs: DataFrame, items: DataFrame, length: int = 10,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items.

    Per document ``doc_id``, ``n_words``, ``n_hit`` (words inside any benchmark window), ``n_items``,
    ``items_sha256`` (of the matching item ids, sorted as strings and joined by commas) and
    ``contaminated`` (``n_hit`` is over 0). See ``find_phrases`` for words and odd rows.
    """
    documents, matches = find_phrases(docs, items, length, 0, id_col, text_col)
    words = (matches.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
             .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    found = (matches.select("doc_id", "item_id").distinct().groupBy("doc_id")
             .agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    hits = words.join(found, "doc_id")
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return documents.dropDuplicates(["doc_id"]).join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))
