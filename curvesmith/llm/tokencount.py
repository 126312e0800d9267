"""Token counts of whole texts under a sentencepiece byte-pair vocabulary, without making tokens.

Merging pops the lowest-ranked adjacent pair from a heap and joins it in a linked list until no
pair is left; the count is the number of first symbols less the merges. No vocabulary piece has
a space after another character, so texts fall into words that merge independently, and each
distinct word is merged once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.llm.textarrays import Lexicon, mix, prefix_hashes, span_hashes, text_chunks

SPACE = "▁"


def merge_ranks(model: bytes) -> dict[str, float]:
    """Rank of every piece that merging can make, lowest first, from a sentencepiece model file's content."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    if (proto.trainer_spec.model_type != pb.TrainerSpec.BPE or spec.name != "identity" or spec.remove_extra_whitespaces
            or not spec.add_dummy_prefix or not proto.trainer_spec.byte_fallback
            or any(p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces)):
        raise ValueError("only byte-pair models with identity normalisation and byte fallback are counted")
    ranks = {p.piece: -p.score for p in proto.pieces if p.type == p.NORMAL}
    if any(SPACE in p.lstrip(SPACE) for p in ranks):
        raise ValueError("pieces that go on over a space can't be counted by word")
    return ranks


def count_symbols(word: str, ranks: dict[str, float]) -> int:
    """Tokens of one word: its symbols after all merges, an unknown character counting its UTF-8 bytes."""
    parts = list(word)
    count = sum(1 if c in ranks else len(c.encode()) for c in parts)
    end = len(parts)
    after, before = list(range(1, end + 1)), list(range(-1, end))
    heap = [(ranks[p], i, p) for i in range(end - 1) if (p := parts[i] + parts[i + 1]) in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j == end or not parts[i] or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j] = pair, ""
        after[i] = after[j]
        before[after[j]] = i
        count -= 1
        if before[i] >= 0 and (p := parts[before[i]] + pair) in ranks:
            heappush(heap, (ranks[p], before[i], p))
        if after[i] < end and (p := pair + parts[after[i]]) in ranks:
            heappush(heap, (ranks[p], i, p))
    return count


_lexicons: dict[bytes, tuple[Lexicon, np.ndarray]] = {}


def _lexicon(model: bytes) -> tuple[Lexicon, np.ndarray]:
    """The worker's lexicon for a model, and which ASCII characters occur in no piece of several characters."""
    if model not in _lexicons:
        ranks = merge_ranks(model)
        joined = {c for p in ranks if len(p) > 1 for c in p}
        alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
        _lexicons[model] = Lexicon(lambda words: [count_symbols(w, ranks) for w in words]), alone
    return _lexicons[model]


def count_tokens(docs: DataFrame, model_file: str | None = None, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the sentencepiece library without begin, end or added special tokens.
    NULL and empty texts have none. The model file is read once, on the driver; it defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. One row per input row.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, alone = _lexicon(model)
        for batch in batches:
            n_bytes, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in text_chunks(batch.column(1)):
                first = np.zeros(len(data) + 1, bool)
                space, single = data == 32, alone[data]
                first[1:-1] = space[1:] & ~space[:-1] | single[1:] | single[:-1]
                borders = offsets[:-1][np.diff(offsets) > 0]
                first[borders] = True
                starts = np.flatnonzero(first[:-1])
                ends = np.append(starts[1:], len(data)) if len(starts) else starts
                hashes = span_hashes(prefix_hashes(data), starts, ends)
                leads = np.zeros(len(starts), bool)
                leads[np.searchsorted(starts, borders)] = True
                hashes[leads] = mix(hashes[leads] + np.uint64(1))

                def word(i: int) -> str:
                    return SPACE * bool(leads[i]) + data[starts[i]:ends[i]].tobytes().decode().replace(" ", SPACE)

                counts, places = lexicon.look_up(hashes, word)
                total = np.concatenate([[0], np.cumsum(np.array(counts, np.int64)[places])])
                n_tokens.append(np.diff(total[np.searchsorted(starts, offsets)]))
                n_bytes.append(np.diff(offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n_bytes)), pa.array(np.concatenate(n_tokens))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
