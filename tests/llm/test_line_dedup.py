import hashlib

from threadfold.llm.line_dedup import LineRuns, dedup_lines, line_dedup_report

WHITE = " \t\n\x0b\x0c\r"


def expected(docs):
    """Line by line: (lines, dropped, text) by id."""
    first, found = {}, {}
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    for i, text in sorted(docs.items()):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        found[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


# made-up texts with odd spacing, repeats, short lines and non-Latin letters
DOCS = {
    5: "A shared line here\nshort\nonly in five, once",
    2: "  a SHARED line here \nshort\n\nrepeated in two\nrepeated in two",
    9: "A shared line here\r\nrepeated in two\nÉté à la plage\n",
    11: "Été à la plage\nété à la plage\nA shared line here",
    12: None,
    13: "",
    14: "A shared line here",
    20: "\n".join(f"line number {i % 700}" for i in range(3000)),
    21: "\n".join(f"line number {i}" for i in range(650, 750)),
}


def rows(frame):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in frame.collect()}


def test_matches_line_by_line(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in DOCS.items()], "doc_id long, text string, n_lines int")
    assert rows(dedup_lines(docs)) == expected(DOCS)
    assert rows(dedup_lines(docs, batches=9)) == expected(DOCS)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_later_deliveries_lose_what_earlier_ones_have(spark):
    runs, found = LineRuns(spark), {}
    for i, text in sorted(DOCS.items()):
        found |= rows(dedup_lines(spark.createDataFrame([(i, text)], "doc_id long, text string"), runs, batches=1))
    assert found == expected(DOCS)
    assert len(runs.levels) > 1  # runs were merged on the way


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a line to keep"), (1, "a line to keep"), (1, "a line to keep")], "doc_id long, text string")
    assert [r.n_dropped for r in dedup_lines(docs).collect()] == [0, 0, 0]


def test_columns_of_any_name_pass_unchanged(spark):
    names = ["_id", "_text", "_row", "_key", "row", "id", "lost", "lines", "text_hash", "batch", "a.b"]
    docs = spark.createDataFrame(
        [(i, "a line that repeats\nshort", *[f"{n}-{i}" for n in names]) for i in (1, 2)],
        ["doc_id", "text", *names],
    )
    found = dedup_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r)[2:-2] for r in found] == [tuple(f"{n}-{i}" for n in names) for i in (1, 2)]
    assert [r.text for r in found] == ["a line that repeats\nshort", "short"]


def test_ids_far_apart(spark):
    ids = [-(1 << 63), 0, (1 << 63) - 1]
    docs = spark.createDataFrame([(i, "a line that repeats") for i in ids], "doc_id long, text string")
    assert [r.n_dropped for r in dedup_lines(docs).orderBy("doc_id").collect()] == [0, 1, 1]


def test_report_on_documents(spark, testdata):
    path = str(testdata / "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(docs).items()}
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup_report(spark, path).collect()} == want
