"""Dropping lines that many documents share, such as licences, menus and notices.

Line hashes are dealt to shards. A shard's distinct lines get a minimal perfect hash: bit arrays, one
per level, in which every line has a bit of its own, so that the number of bits before it is its place
in two arrays without gaps, one of short fingerprints and one of document counts. Documents send their
lines to the shards in bundles and probe those arrays; lines are never joined one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.llm.storage import saved
from curvesmith.llm.textarrays import LOWER, list_array, mix, prefix_hashes, span_hashes, text_chunks

#: Lines per shard of the index, about 7 bytes each.
SHARD_LINES = 250_000

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Lowered bytes under other names, for a second, independent hash.
_OTHER = np.random.default_rng(11).permutation(256).astype(np.uint8)[LOWER]


class LineIndex(NamedTuple):
    """A minimal perfect hash of 64-bit keys with a fingerprint and a count at each key's place."""

    sizes: np.ndarray
    bits: np.ndarray
    prints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, prints: np.ndarray, counts: np.ndarray) -> LineIndex:
        """Index distinct ``keys``. A key that is alone at its place on a level stays there; the others go one level on."""
        left, sizes, levels = keys, [], []
        while len(left):
            at = _slots(left, len(sizes), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            sizes.append(len(alone))
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        index = cls(np.array(sizes, np.int64), bits, np.zeros(len(keys), prints.dtype), np.zeros(len(keys), counts.dtype))
        places = index.places(keys)
        index.prints[places], index.counts[places] = prints, counts
        return index

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the arrays, or -1 if it meets no bit; a key that was not indexed may meet another's."""
        before = np.cumsum(self.bits) - 1
        out = np.full(len(keys), -1, np.int64)
        pending, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + _slots(keys[pending], level, size)
            found = self.bits[at]
            out[pending[found]] = before[at[found]]
            pending, start = pending[~found], start + size
        return out


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of all lines, the row of each, two hashes of its key, and whether the key has any character.

    A key is the line without blanks at its ends and with A-Z lowered. Rows must not be empty of lines: each has at least one.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    rows = np.repeat(np.arange(len(offsets) - 1), np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1)
    solid = np.flatnonzero(~_BLANK[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = first < last
    solid = np.append(solid, 0)
    a = np.where(filled, solid[np.minimum(first, len(solid) - 1)], 0)
    b = np.where(filled, solid[np.maximum(last - 1, 0)] + 1, 0)
    return starts, ends, rows, span_hashes(prefix_hashes(LOWER[data]), a, b), span_hashes(prefix_hashes(_OTHER[data]), a, b), filled


def _line_hashes(texts: DataFrame) -> DataFrame:
    """Per text (key, text) the two hashes of its distinct lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                _, _, rows, line, other, filled = _lines(data, offsets)
                rows, line, other = rows[filled], line[filled], other[filled]
                order = np.lexsort((other, line, rows))
                rows, line, other = rows[order], line[order], other[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (line[1:] != line[:-1]) | (other[1:] != other[:-1])
                borders = np.searchsorted(rows[new], np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), *(list_array(h[new].view(np.int64), borders) for h in (line, other))],
                    ["key", "lines", "others"])

    return texts.mapInArrow(run, "key long, lines array<long>, others array<long>")


def _index(hashes: DataFrame, shards: int, min_docs: int) -> DataFrame:
    """One row per shard with its ``LineIndex``; counts stop at ``min_docs``, which is all that is asked."""
    each = hashes.select(F.inline(F.arrays_zip("lines", "others")))
    counted = each.groupBy(F.pmod("others", F.lit(shards)).cast("int").alias("shard"), "lines").agg(
        F.count(F.lit(1)).alias("docs"), F.max("others").alias("other"))

    def build(table: pa.Table) -> pa.Table:
        counts = np.minimum(table["docs"].to_numpy(), min_docs).astype(np.min_scalar_type(min_docs))
        index = LineIndex.build(table["lines"].to_numpy().view(np.uint64), _fingerprints(table["other"].to_numpy()), counts)
        return pa.table({"shard": table["shard"].slice(0, 1), "sizes": list_array(index.sizes, np.array([0, len(index.sizes)])),
                         "bits": [np.packbits(index.bits).tobytes()], "prints": [index.prints.tobytes()], "counts": [index.counts.tobytes()]})

    return counted.groupBy("shard").applyInArrow(build, "shard int, sizes array<long>, bits binary, prints binary, counts binary")


def _fingerprints(others: np.ndarray) -> np.ndarray:
    return (others.view(np.uint64) >> np.uint64(48)).astype(np.uint16)


def _probes(hashes: DataFrame, shards: int) -> DataFrame:
    """The lines of thousands of texts in one bundle per shard: the texts' keys, how many lines each has there, and those lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
            text = np.repeat(np.arange(len(batch)), np.diff(batch.column(1).offsets.to_numpy()))
            line, other = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            shard = np.mod(other, shards)
            order = np.lexsort((text, shard))
            text, shard = text[order], shard[order]
            parts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (shard[1:] != shard[:-1]))[:len(text)])
            bundles = np.flatnonzero(np.append(True, np.diff(shard[parts]) != 0)[:len(parts)])
            by_text, by_line = np.append(bundles, len(parts)), np.append(parts[bundles], len(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[parts[bundles]].astype(np.int32)), list_array(batch.column(0).to_numpy()[text[parts]], by_text),
                 list_array(np.diff(np.append(parts, len(text))), by_text), list_array(line[order], by_line), list_array(other[order], by_line)],
                ["shard", "keys", "held", "lines", "others"])

    return hashes.mapInArrow(run, "shard int, keys array<long>, held array<long>, lines array<long>, others array<long>")


def _common_lines(index: DataFrame, probes: DataFrame, min_docs: int) -> DataFrame:
    """Per text and shard the lines that at least ``min_docs`` documents have: ``(key, shard, common)``.

    Each shard's index comes first in its partition and the bundles stream past it, so one index is
    in memory at a time however many texts share a line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            loaded = np.flatnonzero(batch["bits"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in zip([0, *loaded], [*loaded, len(batch)]):
                if start in loaded:
                    one = {c: batch[c][start] for c in ("sizes", "bits", "prints", "counts")}
                    sizes = one["sizes"].values.to_numpy()
                    bits = np.unpackbits(np.frombuffer(one["bits"].as_py(), np.uint8), count=sizes.sum()).astype(bool)
                    index = LineIndex(sizes, bits, np.frombuffer(one["prints"].as_py(), np.uint16),
                                      np.frombuffer(one["counts"].as_py(), np.min_scalar_type(min_docs)))
                    start += 1
                if start >= end:
                    continue
                part = batch.slice(start, end - start)
                line, other = part["lines"].flatten().to_numpy(), part["others"].flatten().to_numpy()
                place = index.places(line.view(np.uint64))
                common = (place >= 0) & (index.counts[place] >= min_docs) & (index.prints[place] == _fingerprints(other))
                upto = np.append(0, np.cumsum(common))
                borders = upto[np.append(0, np.cumsum(part["held"].flatten().to_numpy()))]
                shard = np.repeat(part["shard"].to_numpy(), np.diff(part["keys"].offsets.to_numpy()))
                found = pa.RecordBatch.from_arrays([part["keys"].flatten(), pa.array(shard), list_array(line[common], borders)], ["key", "shard", "common"])
                yield found.filter(pa.array(np.diff(borders) > 0))

    rows = index.unionByName(probes, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", F.col("bits").isNull())
    return rows.mapInArrow(run, "key long, shard int, common array<long>")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every line that at least ``min_docs`` documents hold, blanks at its ends and the case of A-Z aside.

    Texts are split at line feeds; empty and blank lines always stay. Returns per row ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``kept``, the other lines joined again. NULL counts as empty: one
    empty line. Every row counts as a document, also one that repeats another or has no id; an
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).withColumn("key", F.xxhash64("text"))
    hashes = saved(_line_hashes(texts.select("key", "text")), "line_hashes")
    shards = -(-(hashes.agg(F.sum(F.size("lines"))).first()[0] or 0) // SHARD_LINES) or 1
    index = saved(_index(hashes, shards, min_docs), "line_index")
    # Equal texts have equal answers, so one per text and shard is enough, whatever the number of copies.
    common = (_common_lines(index, _probes(hashes, shards), min_docs).groupBy("key", "shard").agg(F.first("common").alias("common"))
              .groupBy("key").agg(F.flatten(F.collect_list("common")).alias("common")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                n = len(offsets) - 1
                lists = batch["common"].slice(row, n).fill_null(pa.scalar([], pa.list_(pa.int64())))
                owner = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
                starts, ends, rows, line, _, filled = _lines(data, offsets)
                gone = filled & np.isin(mix(line + rows.astype(np.uint64)), mix(lists.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64)))
                stays = np.append(0, np.cumsum(~gone))
                lines = np.searchsorted(rows, np.arange(n + 1))
                # A line feed stays before a line that stays, if another that stays comes before it in the text.
                joint = ~gone & (stays[:-1] > stays[lines[rows]])
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, (starts - joint)[~gone], 1)
                np.add.at(change, ends[~gone], -1)
                keep = np.cumsum(change[:-1]) > 0
                borders = np.append(0, np.cumsum(keep))[offsets]
                kept = pa.LargeStringArray.from_buffers(n, pa.py_buffer(borders), pa.py_buffer(data[keep]))
                counts = (np.diff(lines), np.diff(np.append(0, np.cumsum(gone))[lines]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, n), *map(pa.array, counts), kept.cast(pa.string())],
                                                 ["doc_id", "n_lines", "n_dropped", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(common, "key", "left").select("doc_id", "text", "common").mapInArrow(
        run, f"doc_id {kind}, n_lines long, n_dropped long, kept string")
