import random

from threadfold.llm.substring_dedup import dedup_passages, substring_dedup_report


def expected(docs, window):
    """Word by word: (words, removed, kept) by id."""
    words = {i: (t or "").encode().split() for i, t in docs.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    found = {}
    for i, mine in words.items():
        gone = set()
        for at in range(len(mine) - window + 1):
            if first[tuple(mine[at : at + window])] < i:
                gone.update(range(at, at + window))
        found[i] = (len(mine), len(gone), b" ".join(w for k, w in enumerate(mine) if k not in gone).decode())
    return found


def rows(frame):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in frame.collect()}


def test_matches_a_plain_search(spark):
    rng = random.Random(8)  # made-up words: shared passages, edits, repeats of one word
    base = [rng.choice("abcdefgé") + str(rng.randrange(30)) for _ in range(300)]
    docs = {1: None, 2: "", 3: "one two\x1fthree", 4: "same " * 40, 6: "same " * 90, 5: " ".join(base)}
    for i in range(10, 50):
        a = rng.randrange(250)
        part = base[a : a + rng.randrange(1, 60)]
        if i % 3 == 0:
            part[len(part) // 2] = "edit"
        docs[i] = f"own{i} " + "\n ".join(part) + f" end{i} " + " ".join(part[:9])
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id int, text string, kept string")
    for window in (7, 8):
        assert rows(dedup_passages(frame, window=window)) == expected(docs, window)
    assert dedup_passages(frame.limit(0)).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in dedup_passages(docs).collect()] == [0, 0, 0]


def test_report_on_documents(spark, testdata):
    path = str(testdata / "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = {r.doc_id: r.n_removed for r in substring_dedup_report(spark, path).collect()}
    assert found == {i: n for i, (_, n, _) in expected(docs, 50).items()}
