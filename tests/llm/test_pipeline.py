"""The corpus pipeline on a few made-up documents."""

import corpus_pipeline


def test_stages(spark, tmp_path):
    words = lambda n, k: " ".join(f"{c}{i}" for i in range(n) for c in [chr(97 + k)])
    shared = words(60, 1)
    texts = ["12 34", None, f"{words(90, 2)}\n{shared}", f"{words(90, 2)}\n{shared}", f"{words(80, 3)}  {shared} end", f"kept   as it is {words(70, 4)}", shared]
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    states = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        states[name] = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert set(states["language"]) == {2, 3, 4, 5, 6}
    assert set(states["near duplicates"]) == {2, 4, 5, 6}
    assert states["repeated passages"] == {2: (texts[2], len(texts[2])), 4: (f"{words(80, 3)} end", len(words(80, 3)) + 4), 5: (texts[5], len(texts[5]))}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {2, 4, 5}


def test_documents_stay_without_known_languages(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    kept = lambda langs: {r["doc_id"] for r in corpus_pipeline.identified(spark, spark.createDataFrame(
        [(i, text, lang, "s", 9) for i, (text, lang) in enumerate(zip(["one two", "drei vier", "12 34", None], langs))], schema), str(tmp_path)).collect()}
    assert kept([None] * 4) == kept(["und"] * 4) == kept(["en", "und", None, None]) == {0, 1}


def test_repeated_and_missing_ids(spark, tmp_path):
    words = lambda n, k: " ".join(f"{k}{i}" for i in range(n))
    shared = words(60, "s")
    rows = [(1, words(80, "a"))] * 3 + [(2, words(80, "b")), (2, f"{words(90, 'c')} {shared}"), (3, words(80, "b")), (None, words(80, "a")),
                                        (None, words(80, "d")), (None, words(80, "d")), (None, f"{shared} {words(90, 'e')}"), (0, f"{words(70, 'f')} {shared}")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    distinct = corpus_pipeline.distinct_documents(spark, docs.repartition(3), str(tmp_path))
    assert found(distinct) == sorted([rows[0], rows[3], rows[4], rows[7], rows[9], rows[10]], key=str)
    left = corpus_pipeline.without_repeats(spark, distinct, str(tmp_path))
    assert found(left) == sorted([rows[0], rows[3], (2, words(90, "c")), rows[7], (None, words(90, "e")), rows[10]], key=str)


def test_texts_are_stripped_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", "en", "s", 9)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    plan = corpus_pipeline.without_repeats(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_unwanted_languages_go_and_missing_ones_are_filled(spark, tmp_path):
    """What a text is written in decides, not what its row says."""
    english, german = ["the house and the garden of the king", "there is nothing that they have with them"], ["das Haus und der Garten des Königs", "es gibt nichts was sie bei sich haben"]
    rows = [(i, t, lang, "s", len(t)) for i, (t, lang) in enumerate([(t, "en") for t in english * 9] + [(t, "de") for t in german * 9] + [
        ("the king and the house", None), ("der König und das Haus", None), ("the garden of the king", None)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identified(spark, docs, str(tmp_path), ["en"]).collect()}
    assert set(kept) == {*range(18), 36, 38} and kept[38] == "en"
    everything = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identified(spark, docs, str(tmp_path)).collect()}
    assert len(everything) == len(rows) and everything[37] == "de"


def test_clashing_columns_and_an_empty_table(spark, tmp_path):
    """Columns with names that the stages use inside come through unchanged."""
    own = ["key", "own", "left", "ranges", "found", "doc", "shared", "repeated"]
    docs = spark.createDataFrame([(i, f"some text {i} " * 30, "en", "s", 9, *own) for i in (1, 2)],
                                 ["doc_id", "text", "lang", "source", "n_chars", *own])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert [tuple(r)[5:] for r in docs.collect()] == [tuple(own)] * docs.count() and docs.count() > 0
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_ids_of_documents_are_not_gathered_in_the_driver(spark, tmp_path):
    # Made up for the test; two texts share an id.
    docs = spark.createDataFrame([(i // 2, f"Made up text number {i} about harbours", "en", "web", 30) for i in range(40)],
                                 "doc_id bigint, text string, lang string, source string, n_chars int")
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.without_repeats):
        found = stage(spark, docs, str(tmp_path))
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
