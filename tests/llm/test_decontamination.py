import hashlib
import re

import numpy as np

from threadfold.llm.decontamination import FMIndex, decontamination_report, find_passages, suffix_order


def words(text):
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window=10):
    mine, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        for i in range(max(1, len(other) - window + 1) if other else 0):
            phrase = other[i : i + window]
            for at in range(len(mine) - len(phrase) + 1):
                if mine[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.update([] if item is None else [str(item)])
    return len(mine), len(hit), sorted(found)


def test_index_finds_every_phrase():
    rng = np.random.default_rng(4)
    text = np.append(rng.integers(0, 4, 600), 0)
    ends = [next(j for j in range(i, len(text)) if text[j] == 0) for i in range(len(text))]
    assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: ([*(text[i : ends[i]] + 1000), ends[i]]))
    index = FMIndex(text)
    phrases = np.array([[0, a, b] for a in (1, 2, 3) for b in (1, 2, 3)] + [[3, 1, 2], [2, 2, 2]])
    phrase, low, high = index.search(phrases, (phrases > 0).sum(axis=1))
    found = {p: sorted(index.locate(np.arange(a, b)).tolist()) for p, a, b in zip(phrase, low, high)}
    for k, row in enumerate(phrases):
        row = row[row > 0].tolist()
        want = [i for i in range(len(text)) if text[i : i + len(row)].tolist() == row]
        assert found.get(k, []) == want


# made-up items and documents: overlaps, short items, repeats, odd case and letters
LONG = " ".join(f"w{i}" for i in range(30))
ITEMS = [(7, LONG), (10, "Tiny item"), (9, " ".join(f"w{i}" for i in range(5, 20))), (3, None), (4, "..."), (11, "é à ü"), (None, "nothing here")]
DOCS = [
    None,
    "",
    "nothing here",
    LONG.upper() + "! " + LONG,
    "a tiny, ITEM. tiny thing item",
    "x " + " ".join(f"w{i}" for i in range(8, 18)) + " y w19",
    " ".join(f"w{i}" for i in range(9)),
    "É à ü, é à ü",
    "w1 " * 5000 + LONG,
]


def check(spark, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(DOCS)], "doc_id int, text string, items string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = {r.doc_id: r for r in find_passages(docs, items, cut=True, **options).collect()}
    for i, text in enumerate(DOCS):
        r = found[i]
        assert (r.n_words, r.n_hit, r["items"]) == expected(text, ITEMS)
        if r.n_hit:
            data = text.encode()
            assert sum(len(words(data[s.start : s.end].decode())) for s in r.spans) == r.n_hit
            assert len(words(r.clean)) == r.n_words - r.n_hit
    return docs, items


def test_matches_a_plain_search(spark):
    docs, items = check(spark)
    assert find_passages(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_passages(docs, items.limit(0)).collect()} == {0}


def test_benchmark_in_blocks(spark):
    check(spark, items_at_once=2)


def test_rows_carried_along_hold_their_own_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(DOCS)], "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    plain = {r.doc_id: (r.n_hit, r.clean) for r in find_passages(docs, items, cut=True).collect()}
    rows = docs.selectExpr("struct(*) as row")
    for at_once in (2, 100):
        found = find_passages(rows, items, id_col="row", text_col="row.text", cut=True, items_at_once=at_once).collect()
        assert {r.row.doc_id: (r.n_hit, r.clean) for r in found} == plain
        assert {r.row.doc_id: r.row.text for r in found} == dict(enumerate(DOCS))


def test_report_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(DOCS)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in decontamination_report(spark, str(tmp_path)).collect():
        n_words, n_hit, items = expected(DOCS[r.doc_id], ITEMS)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, n_hit, len(items), digest, n_hit > 0)
