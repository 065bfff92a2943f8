import random
from collections import Counter

from pyspark.sql import functions as F

from threadfold.llm.suffix_dedup import decode, dedup_bytes, front_code, merge, suffix_dedup_report


def expected(texts, length):
    """Byte by byte: (bytes, removed, runs, kept) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(gone[i] and not gone[i - 1] for i in range(len(d)))
        found.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return found


def test_merge_of_front_coded_runs():
    rng = random.Random(6)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(40))) for _ in range(500)]
    parts = [sorted(texts[i::7]) for i in range(7)]
    runs = [decode(*front_code(p), range(len(p))) for p in parts]
    found = list(merge(runs))
    assert [t for _, t, _ in found] == sorted(texts)
    for (_, a, _), (known, b, _) in zip(found, found[1:]):
        assert a[:known] == b[:known] and (known in (len(a), len(b)) or a[known] != b[known])
    assert list(merge([])) == []


def test_matches_a_plain_search(spark):
    rng = random.Random(9)  # made-up texts: shared pieces with edits, self-repeats, one letter only
    base = "".join(rng.choices("abcdeé ", k=600))
    texts = [None, "", "x" * 19, "y" * 70, base, base, "short", "tail " + base[100:180], base[:30] * 3]
    for i in range(60):
        a = rng.randrange(550)
        piece = base[a : a + rng.randrange(10, 120)]
        if i % 2:
            piece = piece[:25] + "#" + piece[25:]
        texts.append("".join(rng.choices("pqrs", k=20)) + piece + "".join(rng.choices("tuvw", k=20)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    for length in (20, 33):
        found = sorted(dedup_bytes(docs, length=length).collect())
        assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected(texts, length)
    assert dedup_bytes(docs.limit(0)).count() == 0


def test_crowded_anchors_are_split(spark):
    rng = random.Random(4)  # made-up texts: one passage everywhere, whole or in part, with surroundings of its own
    passage = "".join(rng.choices("abcdefgh", k=60))
    texts = [passage, passage[:20], ""]
    for i in range(80):
        left, right = ("".join(rng.choices("xy", k=rng.randrange(12))) for _ in range(2))
        texts.append(left + passage[rng.choice((0, 0, 9, 31)) : rng.choice((60, 60, 52, 44))] + right)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for length in (20, 47):
        for group_rows in (1, 10):
            found = sorted(dedup_bytes(docs, length=length, group_rows=group_rows).collect())
            assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected(texts, length)


def test_splitting_crowded_anchors_reads_no_text_again(spark):
    rng = random.Random(5)  # made-up texts: one passage with surroundings of its own each time
    passage = "".join(rng.choices("abcdefgh", k=60))
    texts = ["".join(rng.choices("xyé", k=12)) + passage + "".join(rng.choices("xyé", k=12)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def texts_read(group_rows):
        read = spark.sparkContext.accumulator(0)

        @F.udf("string")
        def counted(text):
            read.add(1)
            return text

        found = sorted(dedup_bytes(docs.withColumn("text", counted("text")), length=20, group_rows=group_rows).collect())
        assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected(texts, 20)
        return read.value

    assert texts_read(group_rows=5) == texts_read(group_rows=1000) > 0


def test_report_on_documents(spark, testdata):
    path = str(testdata / "sf0.001")
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect())
    found = sorted(suffix_dedup_report(spark, path).collect())
    assert [tuple(r)[1:4] for r in found] == [x[:3] for x in expected([t for _, t in docs], 200)]
