from corpus_pipeline import STAGES, language, near_copies, run


def test_stages_keep_clean_documents(spark, tmp_path):
    # made-up documents: a near-copy, a benchmark passage, shared lines, nothing to read
    body = " ".join(f"word{i}" for i in range(400))
    leak = "the quick answer to this made up question is always forty two they say"
    rows = [
        (1, body, "en"), (2, body.replace("word7 ", "word7  "), "en"), (3, None, "en"), (4, "12345", None),
        (5, f"A clean beginning here. {leak} A clean end here.", "en"), (6, "One more clean text\nwith a shared line", "en"),
        (7, "Something else entirely\nwith a shared line", "en"),
    ]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert set(found) == {1, 5, 6, 7}
    assert found[1].text == body and found[7].text == "Something else entirely"
    assert found[5].text == "A clean beginning here.  A clean end here." and found[5].n_chars == len(found[5].text)
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == set(found)


def test_columns_of_any_name_pass_every_stage(spark, tmp_path):
    names = ["_id", "_text", "_row", "_key", "row", "key", "clean", "n_lines", "spans", "score", "id", "lost", "a.b"]
    text = " ".join(f"word{i}" for i in range(60))  # made-up text, shared by both but for one line
    docs = spark.createDataFrame(
        [(i, f"{text}\n{' '.join(f'{w}{i}' for w in 'abcdefghijklmnopq' * 9)}", "en", *[f"{n}-{i}" for n in names]) for i in (1, 2)],
        ["doc_id", "text", "lang", *names],
    )
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {tuple(r)[3:] for r in kept.collect()} == {tuple(f"{n}-{i}" for n in names) for i in (1, 2)}


def test_documents_without_a_language_are_labelled(spark, tmp_path):
    # made-up sentences of two languages
    texts = {"de": "der Hund und die Katze schlafen nicht im Garten", "en": "the dog and the cat are not asleep in the garden"}
    rows = [(i, f"{texts[lang]} {i}", lang) for i, lang in enumerate(["de", "en"] * 5)]
    rows += [(20, "die Katze und der Garten", None), (21, "the cat and the garden", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in language(spark, docs, str(tmp_path)).collect()}
    assert len(found) == 12 and (found[0], found[1], found[20], found[21]) == ("de", "en", "de", "en")


def test_unlabelled_documents_stay(spark, tmp_path):
    rows = [(1, "A plain text", None), (2, "你好", None), (3, None, None), (4, "12 + 30!", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_one_row_stays_of_each_group_of_near_copies(spark, tmp_path):
    # made-up documents: repeated rows, repeated ids and rows without an id
    one, two, three = (" ".join(f"{name}{i}" for i in range(400)) for name in ("river", "stone", "cloud"))
    rows = [
        (1, one, "en"), (1, one, "en"), (1, one.replace("river7 ", "river7  "), "en"), (None, one, "en"),
        (None, two, "en"), (None, two, "de"), (None, two.upper(), "en"), (1, three, "en"), (5, three, "en"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [(r.doc_id, r.text.split()[0].lower()) for r in near_copies(spark, docs, str(tmp_path)).collect()]
    assert sorted(found, key=str) == [(1, "cloud0"), (1, "river0"), (None, "stone0")]
