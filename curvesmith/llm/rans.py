"""Range asymmetric numeral coding of token ids in independent interleaved blocks.

One static frequency table serves all blocks of a shard. Within a block the ids are dealt to
many coder states in turn, so encoding and decoding step through the block with whole-array
operations. The states at the block's start are its checkpoint: any block can be decoded alone.
"""

from __future__ import annotations

import numpy as np

TABLE_BITS = 20
LOW = 1 << TABLE_BITS
MAX_LANES = 4096


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to add up to 2**TABLE_BITS, none under 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << TABLE_BITS - 1:
        raise ValueError("too many distinct ids for one table")
    counts = counts[symbols]
    total = 1 << TABLE_BITS
    freq = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum()))
    if len(freq):
        freq[np.argmax(freq)] += total - freq.sum()
    return symbols.astype(np.uint32), freq.astype(np.uint32)


def encode(ids: np.ndarray, symbols: np.ndarray, freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coder states and 32-bit words of a non-empty block of ids that the table knows."""
    lanes = min(MAX_LANES, -(-len(ids) // 64))
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    at = np.zeros(-(-len(ids) // lanes) * lanes, np.int64)
    at[:len(ids)] = place[ids]
    f = freq.astype(np.int64)
    first = (np.cumsum(f) - f)[at].reshape(-1, lanes)
    f = f[at].reshape(-1, lanes)
    state = np.full(lanes, LOW, np.int64)
    words = []
    for t in range(len(f) - 1, -1, -1):
        full = state >= f[t] << 32
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> 32, state)
        times = (state / f[t]).astype(np.int64)
        state = (times << TABLE_BITS) + state - times * f[t] + first[t]
    return state, np.concatenate(words[::-1])


def decode(n: int, state: np.ndarray, words: np.ndarray, symbols: np.ndarray, freq: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block."""
    f = freq.astype(np.int64)
    slots = np.repeat(np.arange(len(f), dtype=np.int32), freq)
    first = np.cumsum(f) - f
    out = np.empty((-(-n // len(state)), len(state)), np.int32)
    words = words.astype(np.int64)
    read = 0
    for t in range(len(out)):
        low = state & (1 << TABLE_BITS) - 1
        at = out[t] = slots[low]
        state = f[at] * (state >> TABLE_BITS) + low - first[at]
        empty = np.flatnonzero(state < LOW)
        state[empty] = state[empty] << 32 | words[read:read + len(empty)]
        read += len(empty)
    return symbols[out.ravel()[:n]]
