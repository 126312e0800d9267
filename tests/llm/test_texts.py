"""Corpus operators against plain Python versions, over small tables with odd rows. All texts are made up."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from curvesmith.llm import repeats
from curvesmith.llm.neardup import near_duplicates
from curvesmith.llm.phrases import contamination, find_phrases
from curvesmith.llm.repeats import remove_repeats
from curvesmith.llm.tokencount import count_tokens
from curvesmith.llm.tokenfiles import read_tokens, write_tokens

LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [None, "", " ", "a", "  two  words ", "</s> <s>[INST] x\n\n\ty", "日本語 ▁▁ é\x00 ☃ 🎉", "12 345\t\r\n", "b" * 300,
       "b's 'said it's I'll 've 're\n's  's we're'd 'x ", "'", "\n", "\n a", "5's ''s \"'s 'é x'", "x <|endoftext|> y"]


def table(spark, texts, start=0):
    """Documents with columns that clash with those the operators make."""
    rows = [(start + i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, value string, id int")


@pytest.fixture(scope="module")
def copies():
    """Random texts, near copies of some, exact copies, and a passage that many share."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(60)]
    for t in texts[:12]:
        for _ in range(9):
            near = t.split()
            near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
    passage = " ".join(rng.choices(words, k=40))
    return texts + texts[:5] + [passage + " " + " ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(40)] + ODD


@pytest.mark.parametrize("short_list, exact", [(1, False), (4, False), (32, False), (32, True)])
def test_near_duplicates(spark, copies, monkeypatch, short_list, exact):
    monkeypatch.setattr("curvesmith.llm.neardup.SHORT_LIST", short_list)
    sets = []
    for t in copies:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(table(spark, copies), width=4, exact=exact).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("group_rows", [3, 20_000])
def test_remove_repeats(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    rng = random.Random(1)
    base = "".join(rng.choice("ab c") for _ in range(300))
    texts = ["".join(rng.choice("abcdé ") for _ in range(20)) + base[(a := rng.randint(0, 250)):a + rng.randint(0, 120)] for _ in range(80)]
    texts += [None, "", "x" * 100, "ab" * 40]
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + 40] for b in raw for i in range(len(b) - 39))
    want = {}
    for d, b in enumerate(raw):
        gone = [any(count[b[i:i + 40]] > 1 for i in range(max(0, j - 39), min(j, len(b) - 40) + 1)) for j in range(len(b))]
        want[d] = (len(b), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), bytes(x for x, g in zip(b, gone) if not g))
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(table(spark, texts), 40).collect()}
    assert got == want


def test_contamination_and_proximity(spark):
    docs = ["ONE, two the one two", None, "", "x a b c d e f g h i j k l y a b c d e f g h i j", "...", "é the"]
    items = spark.createDataFrame([(1, "one two"), (2, "The"), (3, None), (4, ""), (5, "a b c d e f g h i j k l"),
                                   (5, "a b c d e f g h i j k l"), (10, "a b c d e f g h i j z")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in contamination(table(spark, docs), items).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {0: (5, 5, 2, digest("1,2"), True), 1: (0, 0, 0, digest(""), False), 2: (0, 0, 0, digest(""), False),
                   3: (24, 22, 2, digest("10,5"), True), 4: (0, 0, 0, digest(""), False), 5: (2, 1, 1, digest("2"), True)}
    twice = contamination(table(spark, docs).union(table(spark, docs)), items).collect()
    assert len(twice) == len(got) and {r.doc_id: tuple(r)[1:] for r in twice} == got
    item = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    near = table(spark, ["a q b c", "a q q q b c", "a b c"])
    assert {r.doc_id for r in find_phrases(near, item, 3, 1)[1].collect()} == {0, 2}
    assert {r.doc_id for r in find_phrases(near, item, 3)[1].collect()} == {2}


def test_token_counts_equal_the_library(spark, copies):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(table(spark, copies), limit=50).collect()}
    n = [len(model.encode(t or "")) for t in copies]
    assert got == {i: (len((t or "").encode()), n[i], n[i] > 50) for i, t in enumerate(copies)}


@pytest.mark.parametrize("texts", [ODD, ODD[:-1], []])
def test_token_files_round_trip(spark, workdir, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    write_tokens(table(spark, texts).repartition(3), f"{workdir}/tokens")
    got = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_tokens(spark, f"{workdir}/tokens").collect()}
    start, want = 0, {}
    for i, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, count_tokens])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0
