"""Classifiers by held-out accuracy; search, chat texts and source mixes against plain versions. All texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curvesmith.llm.chat import conversation_digests, fold_events
from curvesmith.llm.language import _bundle, identify_language, language_prototypes, letter_vectors
from curvesmith.llm.mixing import interleave_sources, pfair_slots
from curvesmith.llm.neighbours import nearest
from curvesmith.llm.quality import DIMENSIONS, _index_vectors, _words, pack_vectors, pooled, score_quality, unpack_vectors
from curvesmith.llm.rans import decode, encode, frequency_table


def test_languages_held_out(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "and", "ion"], "bb": ["éau", "que", "oux", "ment"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "the", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, language_prototypes(docs.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[100:])
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert {r.lang_pred for r in identify_language(docs, language_prototypes(docs.limit(0))).collect()} == {"und"}


def test_scripts_and_letters_are_told_apart(spark):
    """Letters far apart in Unicode, and equal modulo small numbers, are different letters. Texts of random letters."""
    rng = random.Random(8)
    alphabets = {k: [chr(start + i) for i in range(20)] for k, start in {"el": 0x3B1, "ru": 0x430, "zh": 0x4E00, "ko": 0x4E00 + 21 * 48}.items()}
    rows = [(i, " ".join("".join(rng.choices(alphabets[k], k=5)) for _ in range(60)), k) for i, k in enumerate([*alphabets] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, language_prototypes(docs.where("doc_id < 40"))).collect()}
    assert all(found[i] == k for i, _, k in rows)


def test_bundles_equal_a_plain_sum():
    text = np.array([0, 97, 98, 0, 0x4E00, 97, 98, 0])
    want = sum(np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in (letter_vectors(text[i:i + 3]).astype(int) for i in range(6)))
    assert (_bundle(text) == want).all()


def test_quality_held_out(spark):
    rng = random.Random(3)
    words = ["the", "thing", "other", "and", "of", "inner", "was"]
    rows = [(i, " ".join(w + "$$$" * (i % 2) for w in rng.choices(words, k=30)), 1 - i % 2) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    found = {r.doc_id: r for r in score_quality(docs, docs.where("doc_id < 200")).collect()}
    assert all(found[i].predicted == q for i, _, q in rows[200:]) and 0 <= found[900].score == found[901].score <= 1
    assert score_quality(docs, docs.limit(0)).select(F.min("score"), F.max("score")).first() == (0.5, 0.5)


def test_quality_shows_in_words_of_equal_shape(spark):
    rng = random.Random(6)
    words = [["nonsense", "horrible", "gullible", "задумка", "выдумка"], ["accurate", "reliable", "sensible", "находка", "справка"]]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=20)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = {r.doc_id: r.predicted for r in score_quality(docs, docs.where("doc_id < 200")).collect()}
    assert all(found[i] == q for i, _, q in rows[200:])


def test_features_equal_a_plain_mean_of_word_vectors(spark):
    """Words get their neighbours from all texts, whichever partition and group those are in."""
    rng = random.Random(4)
    texts = [" ".join(f"w{int(300 * rng.random() ** 3)}" for _ in range(rng.randrange(80))) for _ in range(200)] + ["so so so", "", None]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, "w1 w2")], "doc_id long, text string")
    sums, split = {}, {}
    for i, text in [*enumerate(texts), (-3, texts[3]), (None, "w1 w2")]:
        (words, _), = _words(pa.array([text], pa.string()))
        split[i], index = words, _index_vectors(words).astype(int)
        for j, w in enumerate(words.tolist()):
            sums[w] = sums.get(w, 0) + index[max(0, j - 2):j + 3].sum(axis=0) - index[j]
    want = {i: np.mean([sums[w] / max(1, np.linalg.norm(sums[w])) for w in words.tolist()] or [np.zeros(DIMENSIONS)], axis=0) for i, words in split.items()}
    got = pooled(docs.repartition(5, "doc_id")).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        assert np.abs(np.array(r.features[:-1]) - want[r.doc_id]).max() < 0.01
        assert r.features[-1] == pytest.approx(np.log1p(len(split[r.doc_id])) / 10, abs=1e-4)


def test_vectors_of_rare_words_take_little_space():
    rng = np.random.default_rng(1)
    rare = sum(_index_vectors(rng.integers(0, 1 << 62, 20_000)).astype(np.int32) for _ in range(4))
    mixed = np.concatenate([rare, rare[:50] * 3, rare[:50] * 40, rare[:50] * 1_000_000])
    assert (unpack_vectors(pack_vectors(mixed), len(mixed)) == mixed).all()
    assert unpack_vectors(pack_vectors(mixed[:0]), 0).shape == (0, DIMENSIONS)
    assert sum(map(len, pack_vectors(rare))) < 14 * len(rare)


def test_exact_search(spark):
    vectors = np.random.default_rng(0).integers(-9, 9, (400, 8)) / 8
    vectors[200:260] = vectors[3]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd, (3, vectors[3].tolist())], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(df, df.where("vec_id % 20 = 0 or vec_id = 3"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in [3, *range(0, 400, 20)]:
        scores = [-np.inf if i == q else round(float((vectors[q] * v).sum()), 9) for i, v in enumerate(vectors)]
        assert got.pop(q) == sorted(range(400), key=lambda i: (-scores[i], i))[:10]
    assert not got


def test_conversations(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (2, 0, None, None), (3, 1, "assistant", "<|im_end|>\n<\\|x <\\\\| [\\INST] \\ é🎉<"),
            (3, 0, "a\nb", "<"), (3, 0, "a\nb", "<")]
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in (1, 2, 3):
        turns = sorted((t, r or "", x or "") for i, t, r, x in rows if i == c)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert got[c] == (len(turns), digest("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(loss), digest(loss))


def test_events_fold_into_messages(spark):
    events = [(1, 1, 0, "delta", "user", "hel"), (1, 1, 1, "delta", None, "lo"), (1, 2, 2, "delta", "assistant", "bad"), (1, 2, 3, "regenerate", None, None),
              (1, 2, 4, "delta", None, "good"), (1, 1, 5, "edit", None, "hi"), (1, 1, 6, "delta", None, "!")]
    got = fold_events(spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")).orderBy("message").collect()
    assert [(r.role, r.text) for r in got] == [("user", "hi!"), ("assistant", "good")]


@pytest.mark.parametrize("blocks, weights", [
    ([62_000, 30_000, 8_000], [0.62, 0.3, 0.08]),
    ([50_000, 40_000, 9_000, 7], [0.61803, 0.3, 0.08167, 0.0003]),
    ([7, 30, 1], [1, 1, 1]),
    ([20_000, 3_000, *range(1, 300)], [141, 55, *np.arange(1, 300) ** 0.5]),
])
def test_sources_keep_their_share(blocks, weights):
    """Every source stays within one block of the ideal mix at every slot, also when others have run out."""
    slots = pfair_slots(np.array(blocks), np.array(weights, float))
    assert sorted(slots) == list(range(sum(blocks)))
    owner = np.empty(len(slots), int)
    owner[slots] = np.repeat(np.arange(len(blocks)), blocks)
    ends = np.array(blocks) / weights
    clock, rates = 0, np.array(weights, float)
    ideal = np.zeros((len(owner) + 1, len(blocks)))
    for end in np.unique(ends):
        going = rates * (ends > clock)
        first, last = (np.minimum(blocks, c * rates).sum() for c in (clock, end))
        at = np.arange(int(np.ceil(first - 1e-6)), int(last + 1e-6) + 1)
        ideal[at] = np.minimum(blocks, (clock + (at - first) / going.sum())[:, None] * rates)
        clock = end
    for s in range(len(blocks)):
        assert (np.diff(slots[sum(blocks[:s]):sum(blocks[:s + 1])]) > 0).all()
        assert np.abs(np.cumsum(owner == s) - ideal[1:, s]).max() < 1 + 1e-6


def test_every_document_has_a_place(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50), "abc"[i % 3] if i % 7 else None) for i in range(500)], "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in interleave_sources(docs, block_bytes=100).collect()) == list(range(500))
    assert interleave_sources(docs.limit(0)).count() == 0


def test_large_corpora_have_larger_blocks(spark, monkeypatch):
    monkeypatch.setattr("curvesmith.llm.mixing.MOST_BLOCKS", 50)
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('x', 60) as text", "if(id % 4 = 0, 'a', 'b') as source")
    rows = interleave_sources(docs, block_bytes=60).collect()
    assert len(rows) == 2000 and max(r.slot for r in rows) == 50


def test_a_source_per_site(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('x', 60) as text", "concat('site', id % 1200) as source")
    rows = interleave_sources(docs, block_bytes=60).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.slot for r in rows) == list(range(3000))


def test_coder_round_trip():
    rng = np.random.default_rng(0)
    for n in (1, 70, 100_000):
        ids = np.minimum(rng.zipf(1.2, n), 60_000).astype(np.uint32)
        table = frequency_table(ids)
        assert (decode(n, *encode(ids, *table), *table) == ids).all()
