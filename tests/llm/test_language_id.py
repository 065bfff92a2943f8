import numpy as np

from threadfold.llm.language_id import SEGMENT, Samples, identify, language_report, learn, phrases

SAMPLES = Samples((("aa", b"banana bandana cabana"), ("zz", b"zyx yxz xyz zzyy")))


def greedy(text, sample):
    """A phrase ends where the sample doesn't go on; bytes it lacks end one and start none."""
    count, phrase = min(1, len(text)), b""
    for k in range(len(text)):
        phrase += text[k : k + 1]
        if phrase not in sample:
            count, phrase = count + 1, text[k : k + 1] if text[k : k + 1] in sample else b""
    return count


def test_phrases_match_a_greedy_search():
    texts = [b"", b"bananas and bandanas", b"zzz qqq", b"q", b"banana " * 400, b"xyz" * 341 + b"a"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0] + [len(t) for t in texts])
    found = phrases(data, offsets, SAMPLES)
    for row, (_, sample) in zip(found, SAMPLES.texts):
        parts = [[t[i : i + SEGMENT] for i in range(0, len(t), SEGMENT)] for t in texts]
        assert row.tolist() == [sum(greedy(p, sample) for p in x) for x in parts]


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, None, 0.5), (2, "", 0.5), (3, "12 + 30!", 0.5), (4, "Banana", 0.5), (5, "你好", 0.5), (None, "zzyy", 0.5)],
        "doc_id int, text string, score double",
    )
    found = {r.doc_id: r.lang_pred for r in identify(docs, SAMPLES).collect()}
    assert found[1] == found[2] == found[3] == "und"
    assert found[4] == "aa" and found[None] == "zz" and found[5] in ("aa", "zz")
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.lang_pred for r in identify(docs, learn(unlabelled)).collect()} == {"und"}
    assert identify(docs.limit(0), SAMPLES).count() == 0


def test_accuracy_on_held_out_documents(spark, testdata):
    path = str(testdata / "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = [r for r in language_report(spark, path).collect() if r.held_out]
    assert np.mean([langs[r.doc_id] == r.lang_pred for r in found]) > 0.97
