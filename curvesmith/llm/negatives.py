"""Hard negatives for contrastive training: rows of other labels almost as near to an anchor as its positives.

Rows lie in shards. Each shard answers all anchors by itself, and its best answers are merged. Within a
shard rows are found by a threshold join: a row enters the inverted index only with its leading
dimensions, as far as the norm of the rest could still lift a score to the threshold. Partial scores
are summed along the index, rows that their remaining norm can't lift to the threshold drop out, and
the others are scored in full. Thresholds start high and fall for anchors that have too few answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvesmith.llm.storage import saved

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 256
#: Dimensions that are summed between two prunings.
STRIDE = 8
#: Shares of the highest possible score at which the search for positives stops before it takes every row.
SHARES = (0.6, 0.3)
#: How far down the window of a positive the search for negatives goes at each step.
STEPS = (0.25, 1.0)

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every dimension on, and a last column of zeros; a little too large, never too small."""
    squares = np.cumsum((vectors ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.hstack([np.sqrt(squares) * (1 + 1e-9), np.zeros((len(vectors), 1))])


class Shard:
    """The rows of one shard, with their dimensions in the order of their weight, so that the norm of the rest falls fast."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.dimensions = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.ids, self.labels, self.vectors = ids, labels, vectors[:, self.dimensions]
        self.rest = _rest_norms(self.vectors)

    def above(self, anchors: np.ndarray, thresholds: np.ndarray, rows: np.ndarray) -> Pairs:
        """All pairs of an anchor and one of ``rows`` whose score is at least the anchor's threshold: anchors, rows, scores."""
        width = anchors.shape[1]
        rest = _rest_norms(anchors)
        postings = (self.rest[rows, :-1] * rest[:, :-1].max(axis=0, initial=0) >= thresholds.min(initial=np.inf)).sum(axis=1)
        postings = -(-postings // STRIDE) * STRIDE
        order = np.argsort(-postings, kind="stable")
        rows, postings = rows[order], postings[order]
        sums = np.zeros((len(anchors), len(rows)))
        found = []
        for at in range(0, width + STRIDE, STRIDE):
            d = min(at, width)
            possible = sums + np.outer(rest[:, d], self.rest[rows, d]) >= thresholds[:, None]
            ended = (postings <= at) | (d == width)
            a, r = np.nonzero(possible & ended)
            scores = sums[a, r] + np.einsum("nd,nd->n", anchors[a, d:], self.vectors[rows[r], d:])
            enough = scores >= thresholds[a]
            found.append((a[enough], rows[r[enough]], scores[enough]))
            going = ~ended & possible.any(axis=0)
            if not going.any():
                break
            rows, postings, sums = rows[going], postings[going], sums[:, going]
            sums += anchors[:, d:d + STRIDE] @ self.vectors[rows, d:d + STRIDE].T
        return tuple(np.concatenate(part) for part in zip(*found))

    def positives(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, k: int) -> Pairs:
        """The ``k`` rows nearest to each anchor among the others of its label."""
        out = []
        for label in np.unique(labels):
            rows, pending = np.flatnonzero(self.labels == label), np.flatnonzero(labels == label)
            highest = np.linalg.norm(anchors, axis=1) * self.rest[rows, 0].max(initial=0)
            for share in (*SHARES, None):
                if not len(pending) or not len(rows):
                    break
                thresholds = np.full(len(pending), -np.inf) if share is None else highest[pending] * share
                a, r, scores = self.above(anchors[pending], thresholds, rows)
                other = self.ids[r] != ids[pending[a]]
                a, r, scores = a[other], r[other], scores[other]
                full = np.bincount(a, minlength=len(pending)) >= k if share is not None else np.ones(len(pending), bool)
                out.append(self._first(pending[a[full[a]]], r[full[a]], scores[full[a]], k))
                pending = pending[~full]
        return tuple(np.concatenate(part) for part in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))

    def negatives(self, labels: np.ndarray, anchors: np.ndarray, ceilings: np.ndarray, floors: np.ndarray, k: int) -> Pairs:
        """For each (anchor, window) the ``k`` rows of other labels nearest below its ceiling and not below its floor."""
        out, pending = [], np.arange(len(anchors))
        for step in STEPS:
            if not len(pending):
                break
            thresholds = floors[pending] if step == 1 else ceilings[pending] - step * (ceilings[pending] - floors[pending])
            a, r, scores = self.above(anchors[pending], thresholds, np.arange(len(self.ids)))
            fits = (self.labels[r] != labels[pending[a]]) & (scores <= ceilings[pending[a]])
            a, r, scores = a[fits], r[fits], scores[fits]
            full = (np.bincount(a, minlength=len(pending)) >= k) | (step == 1)
            out.append(self._first(pending[a[full[a]]], r[full[a]], scores[full[a]], k))
            pending = pending[~full]
        return tuple(np.concatenate(part) for part in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))

    def _first(self, a: np.ndarray, r: np.ndarray, scores: np.ndarray, k: int) -> Pairs:
        """The first ``k`` rows of each anchor, by falling score, then by id."""
        order = np.lexsort((self.ids[r], -scores, a))
        a, r, scores = a[order], r[order], scores[order]
        first = np.arange(len(a)) - np.searchsorted(a, a) < k
        return a[first], r[first], scores[first]


def _columns(rows: pa.Array) -> dict[str, np.ndarray]:
    """The fields of an Arrow array of structs, vectors as a matrix."""
    batch = pa.RecordBatch.from_struct_array(rows)
    out = {c: batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names if c != "v"}
    return out | {"v": batch["v"].flatten().to_numpy().reshape(len(batch), -1)}


def _ask_shards(shards: DataFrame, blocks: DataFrame, count: int, answer: Callable[[Shard, dict], pa.RecordBatch], schema: str) -> DataFrame:
    """Let every shard answer every block of anchors.

    A shard comes first in its partition and the blocks stream past it, so a task holds one of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for is_shard, members, asked in zip(batch["is_shard"].to_pylist(), batch["members"], batch["asked"]):
                if is_shard:
                    rows = _columns(members.values)
                    _, once = np.unique(rows["id"], return_index=True)
                    shard = Shard(*(rows[c][once] for c in ("id", "label", "v")))
                else:
                    yield answer(shard, _columns(asked.values))

    copies = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("shard"), F.lit(False).alias("is_shard"), "asked")
    rows = shards.withColumn("is_shard", F.lit(True)).unionByName(copies, allowMissingColumns=True)
    return rows.select("shard", "is_shard", "members", "asked").repartition("shard").sortWithinPartitions("shard", F.desc("is_shard")).mapInArrow(run, schema)


def _blocks(rows: DataFrame, size: int, name: str, key: str) -> DataFrame:
    """Rows packed into arrays of about ``size``, dealt by their id."""
    count = -(-rows.count() // size) or 1
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(key)).agg(F.collect_list(F.struct(*rows.columns)).alias(name))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in that positive's window.

    Components are scaled and rounded down to whole numbers, so scores are exact inner products (up to
    2**53). A negative's score lies between ``low`` and ``high`` per cent of the positive's. Returns
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``, higher
    scores first and ties to the smaller id; anchors and positives with fewer partners have fewer rows.
    Rows without an id or a label, and vectors that are NULL or empty or hold NULL or a non-finite number,
    take no part; shorter vectors count as filled up with zeros; repeated ids count once. Other columns are ignored.
    """
    width = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0

    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        whole = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(v) > 0)
        rounded = F.transform(v, lambda x: F.floor(x * scale).cast("double"))
        return df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole).select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.concat(rounded, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(v))).alias("v"))

    shards = saved(_blocks(clean(vectors), SHARD_ROWS, "members", "shard"), "shards")
    count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    asked = saved(clean(anchors).dropDuplicates(["id"]), "anchors")

    def nearest(shard: Shard | None, block: dict) -> pa.RecordBatch:
        a, r, scores = shard.positives(block["id"], block["label"], block["v"][:, shard.dimensions], positives) if shard else [np.zeros(0, int)] * 3
        return pa.RecordBatch.from_arrays([pa.array(block["id"][a]), pa.array(shard.ids[r] if shard else a), pa.array(scores.astype(np.int64))],
                                          ["id", "positive", "ceiling"])

    near = _ask_shards(shards, _blocks(asked, BLOCK_ANCHORS, "asked", "block"), count, nearest, "id long, positive long, ceiling long")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("ceiling"), "positive"))
    # 0 <= low % of a score <= the score only holds for scores of at least 0; others have empty windows.
    windows = saved(near.withColumn("rank", rank).where((F.col("rank") <= positives) & (F.col("ceiling") >= 0)).drop("rank").join(asked, "id"), "windows")

    def between(shard: Shard | None, block: dict) -> pa.RecordBatch:
        top, bottom = (x.astype(float) for x in (block["ceiling"] * high // 100, -(-block["ceiling"] * low // 100)))
        a, r, scores = shard.negatives(block["label"], block["v"][:, shard.dimensions], top, bottom, negatives) if shard else [np.zeros(0, int)] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(block["id"][a]), pa.array(block["positive"][a]), pa.array(shard.ids[r] if shard else a),
             pa.array(block["ceiling"][a]), pa.array(scores.astype(np.int64))],
            ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    hard = _ask_shards(shards, _blocks(windows, BLOCK_ANCHORS, "asked", "block"), count, between,
                       "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
