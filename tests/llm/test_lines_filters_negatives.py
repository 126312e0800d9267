"""Common lines, filter orders and hard negatives equal plain versions on small made-up tables."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from curvesmith.llm import lines, negatives
from curvesmith.llm.filters import filter_audit, first_words
from curvesmith.llm.lines import LineIndex, drop_common_lines
from curvesmith.llm.negatives import hard_negatives

BLANKS = " \t\n\x0b\x0c\r"


def _key(line):
    return line.strip(BLANKS).translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("shard_lines", [1_000_000, 40])
def test_common_lines_go(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    rng = random.Random(3)
    pool = ["é Menu", " menu é", "É menu", "", "  ", "\t", "Licence MIT", "licence mit \r", "x", "A", "\x85b", "c d"]
    texts = ["\n".join(rng.choice(pool) if rng.random() < .7 else str(rng.random()) for _ in range(rng.randint(1, 9))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n", "x\n" * 5, "once\n" + "long line " * 250_000 + "\nx"] + texts[:40]
    docs = Counter(k for t in texts for k in {_key(x) for x in (t or "").split("\n")})
    want = []
    for i, t in enumerate(texts):
        kept = [x for x in (t or "").split("\n") if not _key(x) or docs[_key(x)] < 30]
        n = len((t or "").split("\n"))
        want.append((-1 if i % 50 == 0 else i % 300, n, n - len(kept), "\n".join(kept)))
    # Some rows lack an id, some ids repeat, and one column is named like a working column.
    table = spark.createDataFrame([(None if i % 50 == 0 else i % 300, t, i) for i, t in enumerate(texts)], "doc_id long, text string, common long")
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in drop_common_lines(table.repartition(5), 30).collect()]
    assert sorted(got) == sorted(want)


def test_line_index_gives_every_key_a_place_of_its_own():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 10_000, np.uint64)
    index = LineIndex.build(keys, np.arange(10_000, dtype=np.uint16), np.ones(10_000, np.uint8))
    assert sorted(index.places(keys)) == list(range(10_000))
    assert (index.prints[index.places(keys)] == np.arange(10_000)).all()


def _plain_audit(docs, labels, min_words):
    first, failed = {}, {}
    for i, t, _ in docs:
        first[t or ""] = min(first.get(t or "", i), i)
    for i, t, part in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        checks = {"A": len(words) < min_words, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                  "D": re.search("[#$%&*|]", t), "E": first[t] < i}
        failed[i] = part or "", {c for c, bad in checks.items() if bad}
    out = []
    for part in {p for p, _ in failed.values()}:
        docs, removed, rows = [(i, f) for i, (p, f) in failed.items() if p == part], Counter(), []
        for order in map("".join, itertools.permutations("ABCDE")):
            alive = docs
            for step, x in enumerate(order, 1):
                gone = [i for i, f in alive if x in f]
                alive = [(i, f) for i, f in alive if x not in f]
                removed[x] += len(gone)
                rows.append((part, order, step, len(alive), len(gone), sum(x in f for _, f in docs) - len(gone), sum(f == {x} for _, f in docs),
                             *(sum(labels.get(i, (0, 0))[j] == 1 for i in gone) for j in (0, 1))))
        out += [(*r, removed[r[1][r[2] - 1]]) for r in rows]
    return sorted(out)


def test_filter_orders(spark):
    rng = random.Random(2)
    pool = ["é", "abcdefghi", "abcdefghj", "AB", "x|", " y", "\x85", "a", "longer_than_eight_1", "longer_than_eight_2"]
    docs = [(i, rng.choice(" \n\t").join(rng.choice(pool) for _ in range(rng.randint(0, 12))), rng.choice(["en", None, ""])) for i in range(300)]
    docs += [(300, None, "en"), (301, "", "en"), (302, "one two " * 400_000, "fr")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)}
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, quality int").repartition(4)
    got = sorted(tuple(r) for r in filter_audit(table, known, min_words=5).collect())
    assert got == _plain_audit(docs, labels, 5)


def test_words_of_equal_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr("curvesmith.llm.filters.span_hashes", lambda prefix, starts, ends: np.zeros(len(starts), np.uint64))
    text = b"aaaaaaaab aaaaaaaac aaaaaaaab a b a"
    spans = [(m.start(), m.end()) for m in re.finditer(rb"\S+", text)]
    starts, ends = map(np.array, zip(*spans))
    assert first_words(np.frombuffer(text, np.uint8), np.zeros(6, int), starts, ends).tolist() == [True, True, False, True, True, False]


def _plain_negatives(rows, every):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    v = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    out = set()
    for i in np.flatnonzero(ids % every == 0):
        s = v @ v[i]
        near = np.lexsort((ids, -s))
        for p in [j for j in near if labels[j] == labels[i] and j != i][:5]:
            window = [j for j in near if labels[j] != labels[i] and 80 * s[p] <= 100 * s[j] <= 100 * s[p]][:5]
            out |= {(int(ids[i]), int(ids[p]), k, int(ids[j]), int(s[p]), int(s[j])) for k, j in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("shard_rows, block", [(16_384, 256), (50, 7)])
def test_hard_negatives(spark, monkeypatch, shard_rows, block):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(0, .1, 12) + (i % 3 == 0) * .1).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400, rows[0][1], rows[0][2]), (410, rows[1][1], 1 - min(1, rows[1][2]))]  # equal vectors tie
    odd = [(1000, None, 1), (1100, [1.0, None] * 6, 1), (1200, [float("nan")] * 12, 1), (1300, [1.0] * 12, None), (None, [1.0] * 12, 1), (1400, [], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:3]], "vec_id long, embedding array<float>, label int, shard int")
    got = [tuple(r) for r in hard_negatives(table, table.where("vec_id % 10 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_negatives(rows, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_common_lines(docs).count() == filter_audit(docs, labels).count() == hard_negatives(vectors, vectors).count() == 0
