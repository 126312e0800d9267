"""Corpora as compressed token-id files.

A file set is a folder with ``shards`` (Parquet; a row holds one frequency table and the blocks
coded with it) and ``index`` (the ids before each shard). Shards follow the order of the
documents; a block holds whole documents and decodes alone, so a reader works on all shards at
once. Each block carries the CRC-32 of its ids, which reading checks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from curvesmith.llm.rans import decode, encode, frequency_table
from curvesmith.llm.textarrays import text_chunks
from curvesmith.llm.tokenids import Encoder

#: Bytes of text that are encoded together: their arrays stay in a core's cache.
ENCODED_BYTES = 1 << 20
BLOCK_IDS = 1 << 20
SHARD_IDS = 1 << 22

_BLOCK = "struct<doc_ids:array<bigint>,sizes:array<bigint>,crc32:bigint,state:binary,words:binary>"
_SHARDS = f"part int, shard int, n_ids bigint, symbols binary, freq binary, blocks array<{_BLOCK}>"
_BLOCK_TYPE = pa.list_(pa.struct([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("crc32", pa.int64()),
                                  ("state", pa.binary()), ("words", pa.binary())]))
_encoders: dict[str, Encoder] = {}


def _shard(part: int, shard: int, docs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row: a table over all the ids, and a block for each run of documents."""
    symbols, freq = frequency_table(np.concatenate([ids for _, _, ids in docs]))
    blocks = []
    for doc_ids, sizes, ids in docs:
        state, words = encode(ids, symbols, freq)
        blocks.append({"doc_ids": doc_ids, "sizes": sizes, "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
                       "state": state.astype("<i8").tobytes(), "words": words.astype("<u4").tobytes()})
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([sum(len(ids) for _, _, ids in docs)], pa.int64()),
         pa.array([symbols.astype("<u4").tobytes()]), pa.array([freq.astype("<u4").tobytes()]), pa.array([blocks], _BLOCK_TYPE)],
        ["part", "shard", "n_ids", "symbols", "freq", "blocks"])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2,
                 order_by: tuple[str, ...] = ("doc_id",), id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end each document with ``end_id`` and write the ids below ``path``.

    Documents lie in ascending order of the columns ``order_by``, ties by id and text. NULL and
    empty texts are the end id alone; an empty table gives an empty file set. A row is a document,
    repeated ids included; a NULL id is read back as -1. The tokenizer file is read on the driver and defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        part, shard, blocks, pending = TaskContext.get().partitionId(), 0, [], []

        def close() -> None:
            blocks.append(tuple(map(np.concatenate, zip(*pending))))
            pending.clear()

        for batch in batches:
            doc_ids = batch.column(0).fill_null(-1).to_numpy()
            for row, data, offsets in text_chunks(batch.column(1), ENCODED_BYTES):
                ids, sizes = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
                pending.append((doc_ids[row:row + len(sizes)], sizes + 1, ids))
                if sum(len(p[2]) for p in pending) >= BLOCK_IDS:
                    close()
                if sum(len(b[2]) for b in blocks) >= SHARD_IDS:
                    yield _shard(part, shard, blocks)
                    shard, blocks = shard + 1, []
        if pending:
            close()
        if blocks:
            yield _shard(part, shard, blocks)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       *[F.col(c).alias(f"place{i}") for i, c in enumerate(order_by)])
    places = [*rows.columns[2:], "id", "text"]
    (rows.repartitionByRange(*places[:-1]).sortWithinPartitions(*places).select("id", "text")
     .mapInArrow(run, _SHARDS).write.parquet(f"{path}/shards"))
    spark = docs.sparkSession
    sizes = spark.read.schema(_SHARDS).parquet(f"{path}/shards").select("part", "shard", "n_ids")
    before = W.orderBy("part", "shard").rowsBetween(W.unboundedPreceding, -1)
    sizes.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit. Reading fails on a block whose checksum is wrong.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                symbols, freq = (np.frombuffer(row.column(c)[0].as_buffer(), "<u4") for c in (3, 4))
                start = 0
                for block in row.column(5)[0]:
                    sizes = block["sizes"].values.to_numpy()
                    ids = decode(int(sizes.sum()), np.frombuffer(block["state"].as_buffer(), "<i8"),
                                 np.frombuffer(block["words"].as_buffer(), "<u4"), symbols, freq).astype("<u4")
                    if zlib.crc32(ids) != block["crc32"].as_py():
                        raise ValueError(f"damaged block in shard {row.column(0)[0]}/{row.column(1)[0]}")
                    ends = np.cumsum(sizes)
                    n = len(sizes)
                    binary = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [row.column(0).take(pa.array(np.zeros(n, int))), row.column(1).take(pa.array(np.zeros(n, int))),
                         block["doc_ids"].values, pa.array(start + ends - sizes), pa.array(sizes), binary.cast(pa.binary())],
                        ["part", "shard", "doc_id", "place", "n_tokens", "ids"])
                    start += int(ends[-1])

    docs = spark.read.schema(_SHARDS).parquet(f"{path}/shards").mapInArrow(
        run, "part int, shard int, doc_id long, place long, n_tokens long, ids binary")
    index = spark.read.schema("part int, shard int, before long").parquet(f"{path}/index")
    return docs.join(index, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
