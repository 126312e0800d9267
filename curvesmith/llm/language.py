"""Language identification with hyperdimensional profiles.

Each letter of any script has its own random vector of +1 and -1. Three letters in a row are bound into one vector by
multiplying them, each permuted by its place, and the trigram vectors of a text are bundled by
adding them up. A language's prototype is the bundle of its training texts; a text gets the
language whose prototype is nearest by cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.llm.textarrays import mix, text_chunks

DIMENSIONS = 512
#: Distinct trigrams that are bound at a time.
BLOCK_GRAMS = 8_192
UNKNOWN = "und"

_cache: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0."""
    if "letters" not in _cache:
        chars = map(chr, range(sys.maxunicode + 1))
        _cache["letters"] = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in chars), np.int64, sys.maxunicode + 1)
    return _cache["letters"]


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The vector of +1 and -1 of each letter, seeded by its code point; 0 stands for the gap between words."""
    words = DIMENSIONS // 64
    bits = mix(mix(letters.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(1, words + 1, dtype=np.uint64)))
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def _bundle(text: np.ndarray) -> np.ndarray:
    """The sum of the bound vectors of all trigrams of a text, given as letters with gaps."""
    alphabet, at = np.unique(text, return_inverse=True)
    third = letter_vectors(alphabet)
    first, second = np.roll(third, 2, axis=1), np.roll(third, 1, axis=1)
    grams, counts = np.unique((at[:-2] * len(alphabet) + at[1:-1]) * len(alphabet) + at[2:], return_counts=True)
    out = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(grams), BLOCK_GRAMS):
        pair, c = np.divmod(grams[i:i + BLOCK_GRAMS], len(alphabet))
        a, b = np.divmod(pair, len(alphabet))
        out += counts[i:i + BLOCK_GRAMS].astype(np.float32) @ (first[a] * second[b] * third[c]).astype(np.float32)
    return out


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The letters of each text; runs of anything else are one gap (0), also at both ends. Empty if there is no letter."""
    letters = _letters()
    for _, data, offsets in text_chunks(column):
        codes = letters[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        borders = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        cuts = np.concatenate([[0], np.cumsum(keep)])[borders]
        codes = codes[keep]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield np.concatenate([[0], codes[a:b], [0]]) if codes[a:b].any() else codes[:0]


def language_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototypes by language, learnt from all texts whose language is not NULL.

    Every text weighs the same, however long. What the driver gets is one vector per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                if len(text):
                    sums[lang] = sums.get(lang, 0) + _bundle(text).astype(np.float64) / (len(text) - 2)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["lang", "place", "value"])

    sums = (labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
            .mapInArrow(run, "lang string, place long, value double").groupBy("lang", "place").agg(F.sum("value").alias("value")))
    vectors = {k: v.sort_values("place")["value"].to_numpy() for k, v in sums.toPandas().groupby("lang")}
    return {k: v / np.linalg.norm(v) for k, v in sorted(vectors.items()) if v.any()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``lang_pred`` and ``score``, the cosine with that language's prototype (at least 0).

    Ties go to the first language in alphabetical order. A text that is NULL or has no letter is
    ``und`` with score 0. If there are no prototypes, all other texts are ``und`` with score NULL.
    """
    names = [UNKNOWN, *prototypes]
    table = np.array([prototypes[k] for k in names[1:]], np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in _texts(batch.column(1)):
                bundle = _bundle(text) if len(text) else np.zeros(DIMENSIONS, np.float32)
                length = np.linalg.norm(bundle)
                if not len(table) or not length:
                    found.append((0, None if length else 0.0))
                    continue
                cosines = table @ bundle / length
                best = int(np.argmax(cosines))
                found.append((best + 1, min(1.0, max(0.0, float(cosines[best])))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[i] for i, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
