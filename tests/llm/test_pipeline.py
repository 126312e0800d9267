"""The corpus pipeline on rows without languages and with repeated or missing ids. All texts are made up."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_documents_stay_when_no_language_is_known(spark, workdir):
    docs = spark.createDataFrame([(1, "some words", None, "a"), (2, "12 !", None, "a"), (3, None, None, "b"), (4, "слова", None, "b")], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, workdir).collect()} == {1, 4}


def test_one_row_stays_of_copies_with_equal_or_no_ids(spark, workdir):
    text = "one two three four five six seven eight"
    rows = [(7, text, "en", "a")] * 3 + [(None, text, "en", "a")] * 2 + [(None, "other words", "en", "a")] * 2 + [(7, "another text", "en", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, workdir)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[5], rows[7]}, key=str)


def _docs(spark, n=60):
    """Made-up documents, half of them without an id, with an extra column named like a working one."""
    rows = [(None if i % 2 else i, " ".join(f"word{i}x{j}" for j in range(300)), "en", "big" if i % 3 else "small", i) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA + ", row_key int")


def test_missing_languages_are_filled_in(spark, workdir):
    texts = {"en": "the cat and the dog are in the house with the old man", "de": "der Hund und die Katze sind mit dem alten Mann im Haus"}
    rows = [(i, t, k if i < 20 else None, "a") for i, (k, t) in enumerate([*texts.items()] * 12)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, SCHEMA), workdir).collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(i, list(texts)[i % 2]) for i in range(24)}


def test_rows_without_ids_are_mixed(spark, workdir, monkeypatch):
    docs = _docs(spark)
    monkeypatch.setattr("curvesmith.llm.mixing.BLOCK_BYTES", 4096)
    mixed = corpus_pipeline.mix_sources(spark, docs, workdir)
    assert mixed.columns == docs.columns and sorted(r.row_key for r in mixed.collect()) == list(range(60))
    ids = [r.doc_id is None for r in mixed.collect()]
    assert 5 < sum(ids[:30]) < 25


def test_leaks_go_and_token_files_hold_the_rest(spark, workdir):
    docs = _docs(spark)
    leak = " ".join(f"word7x{j}" for j in range(50, 70))
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, workdir)
    assert kept.columns == docs.columns and {r.row_key for r in kept.collect()} == set(range(60)) - {7}
    tokens = corpus_pipeline.write_token_files(spark, kept, workdir).collect()
    assert len(tokens) == 59 and sum(r.n_tokens for r in tokens) == max(r.start + r.n_tokens for r in tokens)


def test_all_stages_run_on_tables_and_on_nothing(spark, workdir):
    spark.createDataFrame([(1, "some other words")], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = _docs(spark)
    docs.unionByName(docs.limit(5)).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 60
    docs.limit(0).write.mode("overwrite").parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
