"""A text-quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word of the corpus, and every run of digits or signs, has a sparse random index vector of its
own; its word vector is the sum of the index vectors around it in the whole corpus. A word that
repeats the one before it counts as a repetition. A document is the mean of its words' unit vectors.
A two-layer network learns labels from that, and a temperature fitted on rows kept out of training
turns its output into probabilities.

Texts are handled in groups of millions of words. A group sends its part of each word's sum to the
word's shard of the vocabulary and gets the whole sum back, both packed with several numbers to a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.llm.storage import saved
from curvesmith.llm.textarrays import list_array, mix, prefix_hashes, span_hashes, text_chunks

DIMENSIONS = 64
NONZEROS = 4
REACH = 2
#: Words of documents that are handled together, with one copy of each distinct word's vector.
GROUP_WORDS = 7_000_000
#: Bytes of text for each shard of the vocabulary.
SHARD_BYTES = 32 << 20
#: Words are told apart by this many bits of their hashes.
KEY_BITS = 48
#: Sums of index vectors up to this length come back exactly, longer ones scaled to it and rounded.
EXACT_LENGTH = 64
#: Features are kept as whole multiples of 1 / SCALE.
SCALE = 32_767
#: Largest number and numbers per byte of each way to pack vectors; larger numbers take four bytes.
_PACKINGS = [(1, 5), (2, 3), (3, 2), (7, 2), (15, 1), (127, 1)]

_CLASS = np.full(256, 3, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[48:58] = 2
_CLASS[65:91] = _CLASS[97:123] = _CLASS[128:] = 1


def _index_vectors(words: np.ndarray) -> np.ndarray:
    """The index vector of each word, seeded by its hash."""
    out = np.zeros((len(words), DIMENSIONS), np.int8)
    for seed in mix(np.arange(1, NONZEROS + 1, dtype=np.uint64)):
        drawn = mix(words.view(np.uint64) ^ seed)
        out[np.arange(len(words)), (drawn % np.uint64(DIMENSIONS)).astype(np.int64)] += np.where(drawn >> np.uint64(63), 1, -1).astype(np.int8)
    return out


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words of runs of texts, 0 or 1 for repetitions, and the words before each text border."""
    for _, data, offsets in text_chunks(column):
        classes = _CLASS[data]
        first = np.ones(len(data) + 1, bool)
        first[1:-1] = classes[1:] != classes[:-1]
        first[offsets] = True
        cuts = np.flatnonzero(first)
        starts, ends = cuts[:-1], cuts[1:]
        keep = classes[starts] > 0 if len(starts) else np.zeros(0, bool)
        starts, ends = starts[keep], ends[keep]
        words = span_hashes(prefix_hashes(data), starts, ends).view(np.int64)
        rows = np.searchsorted(starts, offsets)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[rows[rows < len(words)]] = False
        yield np.where(again, classes[starts] == 1, words), rows


def _squeezed(numbers: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, compressed byte by byte of equal weight."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unsqueezed(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def pack_vectors(vectors: np.ndarray) -> list[bytes]:
    """Vectors of whole numbers in little space: the smaller a vector's largest number, the more numbers share a byte."""
    kind = np.searchsorted([most for most, _ in _PACKINGS], np.abs(vectors).max(axis=1, initial=0)).astype(np.uint8)
    parts = [kind]
    for i, (most, per) in enumerate(_PACKINGS):
        rows = np.pad((vectors[kind == i] + most).astype(np.uint8), ((0, 0), (0, -DIMENSIONS % per)))
        packed = rows[:, ::per]
        for k in range(1, per):
            packed = packed * np.uint8(2 * most + 1) + rows[:, k::per]
        parts.append(packed)
    parts.append(vectors[kind == len(_PACKINGS)].astype(np.int32).view(np.uint8).reshape(-1, 4).T)
    return [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in parts]


def unpack_vectors(parts: list[bytes], n: int) -> np.ndarray:
    """The ``n`` vectors given to ``pack_vectors``."""
    kind = np.frombuffer(pa.decompress(parts[0], n, "zstd"), np.uint8)
    out = np.empty((n, DIMENSIONS), np.int32)
    for i, (most, per) in enumerate(_PACKINGS):
        rows, width = np.flatnonzero(kind == i), -(-DIMENSIONS // per)
        packed = np.frombuffer(pa.decompress(parts[i + 1], len(rows) * width, "zstd"), np.uint8).reshape(-1, width)
        numbers = np.empty((len(rows), width * per), np.int16)
        for k in range(per - 1, -1, -1):
            numbers[:, k::per] = packed % np.uint8(2 * most + 1)
            packed = packed // np.uint8(2 * most + 1)
        out[rows] = numbers[:, :DIMENSIONS] - np.int16(most)
    rows = np.flatnonzero(kind == len(_PACKINGS))
    planes = np.frombuffer(pa.decompress(parts[-1], len(rows) * DIMENSIONS * 4, "zstd"), np.uint8).reshape(4, -1)
    out[rows] = np.ascontiguousarray(planes.T).view(np.int32).reshape(-1, DIMENSIONS)
    return out


class _Group(NamedTuple):
    """Texts in a row: their ids and numbers of words, the distinct words in order of their keys, and where those stand."""

    number: int
    ids: pa.Array
    sizes: np.ndarray
    #: The distinct words' hashes, and the top KEY_BITS of them, ascending.
    words: np.ndarray
    keys: np.ndarray
    #: The place of each word of the texts in ``keys``, and the words of the texts sorted by it.
    places: np.ndarray
    order: np.ndarray


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[_Group]:
    """The documents (id, text) of a partition in groups, numbered across all partitions."""
    number = TaskContext.get().partitionId() << 32

    def group() -> _Group:
        ids, words, sizes = zip(*parts)
        ids, words, sizes = pa.concat_arrays(ids), np.concatenate(words), np.concatenate(sizes)
        parts.clear()
        keys = _keys(words)
        order = np.argsort(keys).astype(np.int32)
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        places = np.empty(len(keys), np.int32)
        places[order] = np.cumsum(new, dtype=np.int32) - 1
        return _Group(number, ids, sizes, words[order[new]], keys[new], places, order)

    parts, held = [], 0
    for batch in batches:
        row = 0
        for words, rows in _words(batch.column(1)):
            # Taken ids are a copy, unlike a slice, which would keep the batch's texts in memory.
            parts.append((batch.column(0).take(pa.array(np.arange(row, row + len(rows) - 1))), words, np.diff(rows)))
            row += len(rows) - 1
            held += len(words)
            if held >= GROUP_WORDS:
                yield group()
                number, held = number + 1, 0
    if parts:
        yield group()


def _keys(words: np.ndarray) -> np.ndarray:
    """The top bits of the words' hashes. The two kinds of repetition, 0 and 1, keep keys of their own."""
    return np.where(words.view(np.uint64) > 1, words.view(np.uint64) >> np.uint64(64 - KEY_BITS), words.view(np.uint64))


def _context_sums(group: _Group) -> Iterator[tuple[int, np.ndarray]]:
    """The sums of the index vectors around distinct words, a few thousand places at a time: (first word, sums), which may overlap by a word."""
    # Numbers are raised by NONZEROS to be positive, so that eight bytes, or four sums of 16 bits, can be added as one integer.
    index = np.full((len(group.words) + 1, DIMENSIONS), NONZEROS, np.uint8)
    index[:-1] += _index_vectors(group.words).view(np.uint8)
    index = index.view(np.uint64)
    spots = np.arange(len(group.places), dtype=np.int32) + REACH * np.repeat(np.arange(1, len(group.sizes) + 1, dtype=np.int32), group.sizes)
    padded = np.full(len(spots) + REACH * (len(group.sizes) + 1), len(group.words), np.int32)
    padded[spots] = group.places
    raised = 2 * REACH * NONZEROS
    step = 65_535 // (2 * raised)
    for at in range(0, len(spots), step):
        order = group.order[at:at + step]
        word, spot = group.places[order], spots[order]
        around = sum(index.take(padded[spot + gap], axis=0) for gap in range(-REACH, REACH + 1) if gap)
        cuts = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(around.view(np.uint8).astype(np.uint16).view(np.uint64), cuts, axis=0).view(np.uint16)
        yield int(word[0]), sums.astype(np.int32) - raised * np.diff(np.append(cuts, len(word)))[:, None].astype(np.int32)


def _word_sums(docs: DataFrame, shards: int) -> DataFrame:
    """Per group of documents (id, text) and shard of the vocabulary the keys of ``n`` words and the sums around them in the group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            sums = np.zeros((len(group.keys), DIMENSIONS), np.int32)
            for first, some in _context_sums(group):
                sums[first:first + len(some)] += some
            shard = (group.keys * np.uint64(shards) >> np.uint64(KEY_BITS)).astype(np.int64)
            borders = np.searchsorted(shard, np.arange(shards + 1))
            for i in np.flatnonzero(np.diff(borders)).tolist():
                a, b = borders[i:i + 2].tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), pa.array([group.number]), pa.array([b - a]),
                     pa.array([_squeezed(np.diff(group.keys[a:b], prepend=np.uint64(0)))]), pa.array([pack_vectors(sums[a:b])], pa.list_(pa.binary()))],
                    ["shard", "group", "n", "keys", "sums"])

    return docs.mapInArrow(run, "shard int, group long, n long, keys binary, sums array<binary>")


def word_vectors(docs: DataFrame, shards: int) -> DataFrame:
    """For each group of documents (id, text) and shard the vectors of the group's ``n`` words there, from their neighbours in every text."""

    def total(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        keys = np.concatenate([np.cumsum(_unsqueezed(k, n), dtype=np.uint64) for k, n in zip(table["keys"].to_pylist(), sizes)])
        distinct, places = np.unique(keys, return_inverse=True)
        places = np.split(places, np.cumsum(sizes)[:-1])
        sums = np.zeros((len(distinct), DIMENSIONS), np.float32)
        for at, part, n in zip(places, table["sums"], sizes):
            sums[at] += unpack_vectors(part.as_py(), n)
        length = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        sums *= np.minimum(1, EXACT_LENGTH / np.maximum(length, 1))[:, None]
        vectors = np.rint(sums).astype(np.int8)
        return pa.table({"in_group": table["group"], "shard": table["shard"], "n": table["n"],
                         "vectors": pa.array([pack_vectors(vectors[at].astype(np.int16)) for at in places], pa.list_(pa.binary()))})

    return _word_sums(docs, shards).groupBy("shard").applyInArrow(total, "in_group long, shard int, n long, vectors array<binary>")


def _word_counts(docs: DataFrame) -> DataFrame:
    """Per group of documents (id, text) their ids and numbers of words, and how often each has each of the group's ``words`` distinct words.

    Words are numbered by how ``often`` the group has them, the most frequent first, so that most numbers are small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            often = np.bincount(group.places, minlength=len(group.keys))
            rank = np.empty(len(often), np.int64)
            rank[_most_frequent(often)] = np.arange(len(often))
            cells = np.repeat(np.arange(len(group.sizes)), group.sizes) * len(often) + rank[group.places]
            cells, counts = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group.number]), pa.array([len(often)]), pa.array([_squeezed(often)]),
                 *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (group.ids, pa.array(group.sizes))),
                 pa.array([len(cells)]), pa.array([_squeezed(np.diff(cells, prepend=0))]), pa.array([_squeezed(counts)])],
                ["group", "words", "often", "ids", "sizes", "n", "cells", "counts"])

    return docs.mapInArrow(run, "group long, words long, often binary, ids array<long>, sizes array<long>, n long, cells binary, counts binary")


def _most_frequent(often: np.ndarray) -> np.ndarray:
    return np.argsort(-often.astype(np.int64), kind="stable")


def pooled(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id`` and ``features``: the mean word vector of the whole text and the logarithm of its length."""

    def pool(group: pa.Table, shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        if len(group) != 1 or group["words"][0].as_py() != sum(shards["n"].to_pylist()):
            raise ValueError("the documents changed between two reads of them")
        one = {c: group[c][0] for c in group.column_names}
        vectors = np.zeros((one["words"].as_py(), DIMENSIONS), np.float32)
        at = 0
        for part, n in zip(shards["vectors"], shards["n"].to_pylist()):
            vectors[at:at + n] = unpack_vectors(part.as_py(), n)
            at += n
        vectors /= np.maximum(1, np.sqrt(np.einsum("ij,ij->i", vectors, vectors)))[:, None]
        sizes, n = one["sizes"].values.to_numpy(), one["n"].as_py()
        text, places = np.divmod(np.cumsum(_unsqueezed(one["cells"].as_py(), n).view(np.int64)), max(1, len(vectors)))
        places = _most_frequent(_unsqueezed(one["often"].as_py(), len(vectors)))[places]
        counts = _unsqueezed(one["counts"].as_py(), n).astype(np.float32)
        out = np.zeros((len(sizes), DIMENSIONS + 1), np.float32)
        borders = np.searchsorted(text, np.arange(len(sizes) + 1)).tolist()
        for i, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            out[i, :-1] = counts[a:b] @ vectors[places[a:b]]
        out[:, :-1] /= np.maximum(1, sizes)[:, None]
        out[:, -1] = np.log1p(sizes) / 10
        out = np.rint(out * SCALE) / np.float32(SCALE)
        return pa.table({"doc_id": one["ids"].values, "features": list_array(out.ravel(), np.arange(len(out) + 1) * (DIMENSIONS + 1))})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    shards = min(1 << 64 - KEY_BITS, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES) or 1)
    # Texts are read twice and have to fall into the same groups, also if Spark delivers a partition's rows in another order.
    texts = texts.sortWithinPartitions("id", "text")
    return (_word_counts(texts).groupBy("group").cogroup(word_vectors(texts, shards).groupBy("in_group"))
            .applyInArrow(pool, "doc_id long, features array<float>"))


class Network(NamedTuple):
    """Standardising means and scales, two layers of weights, and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -500, 500)))

    def raw(self, x: np.ndarray) -> np.ndarray:
        layer = np.tanh(_with_one((x - self.mean) / self.scale) @ self.hidden)
        return _with_one(layer) @ self.out


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def train_network(x: np.ndarray, y: np.ndarray, units: int = 24, epochs: int = 60) -> Network:
    """Fit by Adam on four fifths of the rows and the temperature on the rest.

    Without rows of both labels the result gives every text the share of label 1 (one half without rows).
    """
    share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    rng = np.random.default_rng(3)
    width = x.shape[1]
    weights = [rng.normal(0, 1 / np.sqrt(width), (width + 1, units)), np.zeros(units + 1)]
    weights[1][-1] = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return Network(np.zeros(width), np.ones(width), *weights, 1.0)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, *weights, 1.0)
    held = np.arange(len(y)) % 5 == 4
    inputs, labels = _with_one((x[~held] - net.mean) / net.scale), y[~held]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 256):
            rows = order[at:at + 256]
            layer = np.tanh(inputs[rows] @ weights[0])
            error = (1 / (1 + np.exp(-(_with_one(layer) @ weights[1]))) - labels[rows]) / len(rows)
            back = np.outer(error, weights[1][:-1]) * (1 - layer ** 2)
            step += 1
            for w, (m, v), g in zip(weights, moments, (inputs[rows].T @ back, _with_one(layer).T @ error)):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if not held.any():
        return net
    raw, truth = net.raw(x[held]), 2 * y[held] - 1
    tried = np.geomspace(0.25, 16, 61)
    return net._replace(temperature=float(tried[np.argmin([np.logaddexp(0, -truth * raw / t).mean() for t in tried])]))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (score at least 0.5).

    ``labels`` has ids and 0/1 labels to learn from; NULL labels are left out. The network is
    fitted on the ``sample`` labelled rows first in a random order fixed by their ids; all else
    covers every text. NULL and empty texts are scored like any other, as having no words.
    """
    features = saved(pooled(docs, id_col, text_col), "features")
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    labelled = features.join(known.dropDuplicates(["doc_id"]), "doc_id")
    # Those first in order are among twice as many with small hashes; so what is sorted and sent to the driver doesn't grow with the labels.
    last = min((1 << 63) - 1, (2 * sample << 64) // max(1, labelled.count()) - (1 << 63))
    rows = labelled.where(F.xxhash64("doc_id") <= last).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas()
    x = np.array(rows["features"].tolist(), np.float64).reshape(-1, DIMENSIONS + 1)
    net = train_network(x, rows["label"].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, DIMENSIONS + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.scores(x))], ["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
