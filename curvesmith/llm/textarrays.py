"""Whole Arrow text columns as flat NumPy arrays.

Texts of a batch lie end to end in one byte array with an offset per row, so words, spans and
hashes of thousands of texts come from a few array operations instead of a loop per word.
Batches are cut into chunks at row borders, which bounds memory by the chunk size or the
longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

#: ASCII upper-case letters lowered, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {+1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of at most ``limit`` bytes, or one longer row.

    NULL counts as the empty text. ``offsets`` has one entry more than the run has rows.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int, sign: int) -> np.ndarray:
    if len(_powers[sign]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), pow(_BASE, sign, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of every prefix of an array of bytes or code points, the empty one first."""
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data.astype(np.uint64) + np.uint64(1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _power(len(data), 1), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), equal for equal bytes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _power(len(prefix), -1)[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, and for each row border the words before it."""
    inside = is_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders] = False
    after[borders - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column of ``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every (start, length), one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Lexicon:
    """Values of text pieces, worked out once per distinct piece and kept between batches.

    ``value`` maps a list of strings to a list of values. At ``limit`` pieces the kept values
    are dropped, so memory stays bounded on any vocabulary.
    """

    def __init__(self, value, limit: int = 500_000):
        self.value, self.limit, self.known = value, limit, {}

    def look_up(self, hashes: np.ndarray, piece) -> tuple[list, np.ndarray]:
        """Values of the distinct pieces, and for each piece the place of its value. ``piece(i)`` is its string."""
        distinct, at, places = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.limit:
            self.known.clear()
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        for i, v in zip(new, self.value([piece(j) for j in at[new].tolist()])):
            self.known[keys[i]] = v
        return [self.known[k] for k in keys], places
