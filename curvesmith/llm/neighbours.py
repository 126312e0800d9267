"""Nearest neighbours by inner product with vantage-point trees, one per shard of the vectors.

A further coordinate puts all vectors of a shard on one sphere, so that the largest inner product
is the smallest distance. A tree halves its rows by their distance from a vantage point; the
triangle inequality bounds how near a half can come to a query. A half is skipped if its bound
times ``factor`` reaches the distance of the query's k-th nearest so far: factor 1 is exact
search, larger factors skip more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 128


class VantageTree:
    """The vectors of one shard, searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors * vectors).sum(axis=1)
        self.radius = np.sqrt(squares.max(initial=0))
        self.lifted = np.hstack([vectors, np.sqrt(np.maximum(0, self.radius ** 2 - squares))[:, None]])
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        far = self._distance(self.lifted[rows[:1]], self.lifted[rows])[0]
        vantage = int(rows[np.argmax(far)])
        away = self._distance(self.lifted[vantage:vantage + 1], self.lifted[rows])[0]
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        return (vantage, away[order[half - 1]], away[order[half]], self._split(rows[order[:half]]), self._split(rows[order[half:]]))

    @staticmethod
    def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
        return np.sqrt(np.maximum(0, squares))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's nearest ``k`` rows, nearest first; rows that are missing have score -inf."""
        self.query_ids, self.queries, self.k, self.factor = query_ids, queries, k, factor
        self.scaled = np.hstack([queries * (self.radius / np.linalg.norm(queries, axis=1))[:, None], np.zeros((len(queries), 1))])
        self.norms = np.linalg.norm(queries, axis=1)
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)))
        return self.found, self.best

    def _reach(self, q: np.ndarray) -> np.ndarray:
        """Distance of the k-th nearest so far."""
        worst = self.best[q, -1] * self.radius / self.norms[q]
        return np.sqrt(np.maximum(0, 2 * self.radius ** 2 - 2 * worst)) * (1 + 1e-9) + 1e-9

    def _visit(self, node, q: np.ndarray) -> None:
        if not len(q):
            return
        if isinstance(node, np.ndarray):
            # Matrix products find the candidates; summed pair by pair, equal vectors tie exactly.
            rough = self.queries[q] @ self.vectors[node].T
            slack = 1e-9 * self.norms[q] * self.radius
            row, at = np.nonzero((rough >= (self.best[q, -1] - slack)[:, None]) & (self.query_ids[q][:, None] != self.ids[node]))
            scores = np.einsum("nd,nd->n", self.queries[q[row]], self.vectors[node[at]])
            better, row = np.unique(row, return_inverse=True)
            q = q[better]
            row = np.append(np.repeat(np.arange(len(q)), self.k), row)
            scores, ids = np.append(self.best[q], scores), np.append(self.found[q], self.ids[node[at]])
            order = np.lexsort((ids, -scores, row))
            first = np.searchsorted(row[order], np.arange(len(q)))
            order = order[first[:, None] + np.arange(self.k)]
            self.best[q], self.found[q] = scores[order], ids[order]
            return
        vantage, inner, outer, near, far = node
        away = self._distance(self.scaled[q], self.lifted[vantage:vantage + 1])[:, 0]
        inside = away <= (inner + outer) / 2
        self._visit(near, q[inside])
        self._visit(far, q[~inside])
        self._visit(far, q[inside & ((outer - away) * self.factor < self._reach(q))])
        self._visit(near, q[~inside & ((away - inner) * self.factor < self._reach(q))])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by inner product, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product of the
    vectors as given, in double precision), ties to the smaller id. Queries with fewer candidates
    have fewer rows. Vectors that are NULL, zero or empty, or hold NULL or a non-finite number, take
    no part; only vectors of equal length are compared; repeated ids count once. Queries meet the
    shards in blocks, so memory is bounded by the size of one shard and one block.
    """
    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        whole = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
        return df.where(F.col(id_col).isNotNull() & whole).select(F.col(id_col).cast("long").alias("id"), v.alias("v"), F.size(v).alias("length"))

    rows, asked = clean(vectors), clean(queries)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        return ids, table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)[first]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found, scores, query_ids = np.zeros((0, k), np.int64), np.zeros((0, k)), np.zeros(0, np.int64)
        if len(left) and len(right):
            query_ids, asked_vectors = arrays(right)
            found, scores = VantageTree(*arrays(left)).search(query_ids, asked_vectors, k, factor)
        real = scores > -np.inf
        return pa.table({"query_id": np.repeat(query_ids, k).reshape(-1, k)[real], "vec_id": found[real], "score": scores[real]})

    keys = ["length", "shard", "block"]
    near = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
