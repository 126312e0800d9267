"""Token ids of whole texts with the tokenizers library, each distinct text piece encoded once."""

from __future__ import annotations

import json
import sys
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd

from curvesmith.llm.textarrays import prefix_hashes, ragged, span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Characters that regular expressions take as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"
#: Endings that are cut off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    classes[[ord(c) for c in WHITE_SPACE]] = SPACE
    return classes


def piece_starts(codes: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of a byte-level vocabulary begin in texts that lie end to end.

    Pieces are runs of letters, numbers or other characters with one space before them, endings
    after a lone apostrophe, and what white space is left.
    """
    n = len(codes)
    kind = classes[codes]
    first = np.ones(n + 1, bool)
    first[1:n] = kind[1:] != kind[:-1]
    borders = np.zeros(n + 1, bool)
    borders[offsets] = True
    first |= borders
    # The last white space before a word stands apart; if it is a space, the word takes it.
    last = np.flatnonzero((kind == SPACE) & first[1:] & ~borders[1:])
    first[last] = True
    takes = last[codes[last] == 32]
    first[takes + 1] = False
    # An apostrophe alone, with no space taken, keeps a known ending and parts it from the letters after.
    quote = np.flatnonzero((codes == 39) & first[:-1] & first[1:] & ~borders[1:])
    padded = np.append(codes, [0, 0])
    for ending in ENDINGS:
        fits = quote
        for i, c in enumerate(ending):
            fits = fits[(padded[fits + 1 + i] == ord(c)) & (~borders[np.minimum(fits + 1 + i, n)])]
        first[fits + 1] = False
        first[fits + 1 + len(ending)] = True
    return np.flatnonzero(first[:-1])


class PieceIds:
    """Token ids of text pieces, worked out once per distinct piece and kept in sorted arrays between chunks.

    ``tokenize`` gives the ids of one piece. Beyond ``limit`` pieces the kept ones are dropped, which bounds memory.
    """

    def __init__(self, tokenize, limit: int = 2_000_000):
        self.tokenize, self.limit = tokenize, limit
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, hashes: np.ndarray, piece) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's ids start in ``ids``, and how many they are. ``piece(i)`` is the i-th piece's string."""
        places, distinct = pd.factorize(hashes)
        at = np.empty(len(distinct), np.int64)
        at[places] = np.arange(len(places))
        if len(self.keys) > self.limit:
            self._forget()
        slots = np.searchsorted(self.keys, distinct)
        new = slots == len(self.keys)
        new[~new] = self.keys[slots[~new]] != distinct[~new]
        if new.any():
            new = np.flatnonzero(new)[np.argsort(distinct[new])]
            found = [self.tokenize(piece(i)) for i in at[new].tolist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            order = slots[new]
            self.starts = np.insert(self.starts, order, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.keys = np.insert(self.sizes, order, sizes), np.insert(self.keys, order, distinct[new])
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()))
        slots = np.searchsorted(self.keys, distinct)[places]
        return self.starts[slots], self.sizes[slots]


class Encoder:
    """Encodes chunks of texts as the library's ``encode`` does without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.no_truncation()
        self.whole.no_padding()
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and not spec.get("normalizer")
                         and not split.get("add_prefix_space") and split.get("use_regex", True))
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        if self.by_piece:
            self.classes = character_classes()
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            hidden = [b for b in range(256) if b not in shown]
            self.letters = np.arange(256, dtype="<u4")
            self.letters[hidden] = 256 + np.arange(len(hidden))
            model = self.whole.model
            self.pieces = PieceIds(lambda piece: [t.id for t in model.tokenize(piece)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        text = data.tobytes().decode()
        if not self.by_piece or any(t in text for t in self.added):
            raw = data.tobytes()
            own = [self.whole.encode(raw[a:b].decode(), add_special_tokens=False).ids for a, b in zip(offsets[:-1], offsets[1:])]
            return np.array([i for ids in own for i in ids], np.uint32), np.array([len(ids) for ids in own], np.int64)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        starts = piece_starts(codes, offsets, self.classes)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        # The vocabulary has a letter for every byte, so pieces are looked up as runs of such letters.
        first = np.flatnonzero((data & 0xC0) != 0x80)[starts]
        ends = np.append(first[1:], len(data))
        letters = self.letters[data].tobytes().decode("utf-32-le")
        at, sizes = self.pieces.look_up(span_hashes(prefix_hashes(data), first, ends), lambda i: letters[first[i]:ends[i]])
        total = np.append(0, np.cumsum(sizes))
        return self.pieces.ids[ragged(at, sizes)], np.diff(total[np.searchsorted(starts, offsets)])
