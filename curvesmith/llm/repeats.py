"""Removing passages that stand more than once in a corpus, wherever they begin.

All suffixes that share their first ``length`` bytes are repeats. To sort only suffixes that may,
each stretch of ``length`` bytes picks an anchor: the part with the smallest hash in it. Equal
stretches pick equal anchors, so anchors that occur once rule out most of the corpus. Around the
others, suffixes are merge-sorted by prefix polynomial hashes, and equal neighbours are verified
byte by byte. Anchors whose whole surroundings are equal need no sorting; those are told by two
independent 64-bit hashes, as are stretches around anchors with too many surroundings for one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.llm.storage import saved
from curvesmith.llm.textarrays import mix, prefix_hashes, span_hashes, text_chunks

#: Surroundings that are sorted together in one task; an anchor with more is sorted by Spark.
GROUP_ROWS = 20_000
#: What identifies an anchor's surroundings: the anchor's hash, and two independent hashes of the bytes around it.
PLACE = ["anchor", "around", "check"]

#: Bytes under other names, for a second, independent hash.
_OTHER = np.random.default_rng(12).permutation(256).astype(np.uint8)


def _gram(length: int) -> int:
    return max(1, length // 4)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Places of the anchors of all stretches of ``length`` bytes that lie within one text."""
    gram = _gram(length)
    if len(data) < length:
        return np.zeros(0, np.int64)
    starts = np.arange(len(data) - gram + 1)
    hashes = span_hashes(prefix_hashes(data), starts, starts + gram)
    least = _sliding_min(hashes >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64), length - gram + 1)
    whole = starts[:len(least)] + length <= np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    places = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places[np.diff(places, prepend=-1) != 0]


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """Each anchor's place, hash, and the reach and hashes of the bytes around it that share a stretch with it."""
    gram = _gram(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                at = anchors(data, offsets, length)
                prefix, other = prefix_hashes(data), prefix_hashes(_OTHER[data])
                text = np.searchsorted(offsets, at, side="right") - 1
                left = np.minimum(length - gram, at - offsets[text])
                right = np.minimum(length - gram, offsets[text + 1] - at - gram)
                around, check = (mix(span_hashes(h, at - left, at + gram + right) + left.astype(np.uint64)) for h in (prefix, other))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + text)), pa.array((at - offsets[text]).astype(np.int32)),
                     pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)),
                     *(pa.array(h.view(np.int64)) for h in (span_hashes(prefix, at, at + gram), around, check))],
                    ["id", "place", "left", "right", *PLACE])

    return docs.mapInArrow(run, "id long, place int, left int, right int, anchor long, around long, check long")


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """The bytes around chosen anchors of (text, anchors)."""
    gram = _gram(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, chosen in zip(batch.column(0), batch.column(1)):
                raw = text.cast(pa.large_string()).as_buffer().to_pybytes()
                rows = pa.RecordBatch.from_struct_array(chosen.values)
                bytes_ = [raw[p - a:p + gram + b] for p, a, b in zip(*(rows[c].to_pylist() for c in ("place", "left", "right")))]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in PLACE), rows["left"], pa.array(bytes_, pa.binary())], [*PLACE, "left", "bytes"])

    return docs.mapInArrow(run, "anchor long, around long, check long, left int, bytes binary")


def _stretches(table: pa.Table | pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For every reach before the anchor: the rows with such a stretch, its start in the joined bytes, those bytes and its hash."""
    sizes = np.array([len(b) for b in table["bytes"].to_pylist()], np.int64)
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
    prefix, ends, left = prefix_hashes(data), np.cumsum(sizes), table["left"].to_numpy().astype(np.int64)
    for reach in range(length - _gram(length) + 1):
        start = ends - sizes + left - reach
        rows = np.flatnonzero((left >= reach) & (start + length <= ends))
        yield reach, rows, start[rows], data, span_hashes(prefix, start[rows], start[rows] + length)


def _repeated_reach(table: pa.Table, length: int) -> pa.Table:
    """The smallest and largest reach before each anchor of a stretch that another row has too."""
    low, high = np.full(len(table), length), np.full(len(table), -1)
    for reach, rows, start, data, keys in _stretches(table, length):
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        a, b = start[order[same]], start[order[same + 1]]
        if not _equal(data, a, b, length):
            seen: dict[bytes, int] = {}
            keys = np.array([seen.setdefault(data[s:s + length].tobytes(), len(seen)) for s in start])
            order = np.argsort(keys, kind="stable")
            same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        hit = rows[np.union1d(order[same], order[same + 1])]
        low[hit], high[hit] = np.minimum(low[hit], reach), reach
    found = high >= 0
    return pa.table({**{c: table[c].filter(pa.array(found)) for c in PLACE}, "low": pa.array(low[found].astype(np.int32)),
                     "high": pa.array(high[found].astype(np.int32))})


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> bool:
    """Whether the stretches that begin at ``a`` and ``b`` are equal byte by byte."""
    views = np.lib.stride_tricks.sliding_window_view(data, length) if len(a) else data
    return all((views[a[i:i + 4096]] == views[b[i:i + 4096]]).all() for i in range(0, len(a), 4096))


def _hot_reach(rows: DataFrame, length: int) -> DataFrame:
    """As ``_repeated_reach``, for anchors with too many surroundings for one task: Spark groups the stretches by two independent hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = None
            for reach, at, start, data, keys in _stretches(batch, length):
                other = prefix_hashes(_OTHER[data]) if other is None else other
                second = span_hashes(other, start, start + length)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(pa.array(at)) for c in PLACE), pa.array(np.full(len(at), reach, np.int32)),
                     pa.array(keys.view(np.int64)), pa.array(second.view(np.int64))], [*PLACE, "reach", "key", "second"])

    stretches = rows.select(*PLACE, "left", "bytes").mapInArrow(run, "anchor long, around long, check long, reach int, key long, second long")
    same = ["anchor", "reach", "key", "second"]
    repeated = stretches.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1")
    return stretches.join(repeated, same).groupBy(*PLACE).agg(F.min("reach").alias("low"), F.max("reach").alias("high"))


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with repeats its ``id`` and ``spans`` (start, end in UTF-8 bytes), which may overlap.

    A span is covered by stretches of ``length`` bytes that also begin anywhere else in the
    corpus, the same document included.
    """
    gram = _gram(length)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    all_anchors = saved(_anchor_table(texts, length), "anchors")
    varied = F.expr("min(around) != max(around) OR min(check) != max(check)")
    # This table and ``known`` are stored, so that their joins only join and Spark can split what stands in very many places.
    common = saved(all_anchors.groupBy("anchor").agg(F.count("*").alias("n"), varied.alias("differ")).where("n > 1").drop("n"), "common")
    repeated = saved(all_anchors.join(common, "anchor"), "anchors")
    classes = saved(repeated.groupBy(*PLACE).agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "place", "left", "right")).alias("one"), F.first("differ").alias("differ")), "classes")
    chosen = (classes.where("differ").select("one.id", F.struct("one.place", "one.left", "one.right", *PLACE).alias("c"))
              .groupBy("id").agg(F.collect_list("c").alias("chosen")))
    around = saved(_surroundings(texts.dropDuplicates(["id"]).join(chosen, "id").select("text", "chosen"), length), "surroundings")
    sizes = around.groupBy("anchor").agg(F.count("*").alias("n"))
    hot = sizes.where(F.col("n") > GROUP_ROWS).select("anchor")
    groups = -(-around.count() // GROUP_ROWS) * 2 or 1
    reach = (around.join(hot, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
             .applyInArrow(lambda t: _repeated_reach(t, length), "anchor long, around long, check long, low int, high int"))
    reach = saved(reach.union(_hot_reach(around.join(hot, "anchor", "left_semi"), length).select(*reach.columns)), "reach")
    known = saved(classes.join(reach, PLACE, "left").where("copies > 1 or high is not null").select(*PLACE, "copies", "low", "high"), "known")
    whole = F.col("copies") > 1
    start = F.col("place") - F.when(whole, F.col("left")).otherwise(F.col("high"))
    end = F.col("place") + gram + F.when(whole, F.col("right")).otherwise(length - gram - F.col("low"))
    return (repeated.join(known, PLACE).select("id", F.struct(start.alias("start"), end.alias("end")).alias("span"))
            .groupBy("id").agg(F.collect_list("span").alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Texts are judged as given, not by what is left, so all copies of a passage go. Returns per
    document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the bytes left, which may begin or end within a character). NULL counts as empty; texts
    shorter than ``length`` bytes stay whole; document ids are unique; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw = text.as_py().encode() if text.is_valid else b""
                change = np.zeros(len(raw) + 1, np.int64)
                if spans.is_valid:
                    pairs = pa.RecordBatch.from_struct_array(spans.values)
                    np.add.at(change, pairs["start"].to_numpy(), 1)
                    np.add.at(change, pairs["end"].to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((len(raw), len(raw) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(repeated_spans(docs, length, id_col, text_col), "id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
