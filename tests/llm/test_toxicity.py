from itertools import combinations

import numpy as np

from threadfold.llm.toxicity import _features, in_pieces, sample, score_texts, toxicity_report, train


def test_kernel_matches_plain_enumeration():
    def plain(a, b):
        """Common subsequences of three letters within five places, half the weight for each place skipped."""
        found = []
        for word in (a, b):
            counts = {}
            for i, j, k in combinations(range(len(word)), 3):
                if k - i < 5 and all(word[x].isalnum() for x in (i, j, k)):
                    key = word[i] + word[j] + word[k]
                    counts[key] = counts.get(key, 0) + 0.5 ** (k - i - 2)
            found.append(counts)
        return sum(x * found[1].get(key, 0) for key, x in found[0].items())

    def size(word):
        steps = [k - i for i, j, k in combinations(range(len(word)), 3) if k - i < 5 and all(word[x].isalnum() for x in (i, j, k))]
        return sum(0.25 ** (s - 2) for s in steps) ** 0.5

    words = ["banana", "bandana", "b-a-nan", "cabana7", "xyz", "aaaaaaa"]  # made-up words with repeats and signs
    word, code, weight = _features([w.encode() for w in words])
    table = np.zeros((len(words), code.max() + 1))
    np.add.at(table, (word, code), weight)
    want = [[plain(a, b) / size(a) / size(b) for b in words] for a in words]
    assert np.allclose(table @ table.T, want)


def test_long_words_are_cut_into_overlapping_pieces():
    for size in (40, 41, 48, 49, 60, 1001):
        word = bytes(97 + i % 26 for i in range(size))
        parts = in_pieces(b"one " + word + b"\ntwo").split()
        assert parts[0] == b"one" and parts[-1] == b"two" and (len(parts) == 3) == (size == 40)
        assert all(any(word[i : i + 12] in part for part in parts) for i in range(size - 11))


def test_learns_from_texts_without_spaces(spark):
    rng = np.random.default_rng(5)  # made-up texts of random characters, some with a made-up insult
    signs = [chr(0x4E00 + 37 * i) for i in range(150)]
    write = lambda n, bad: "".join([*rng.choice(signs, n), "笨驢蛋" * bad, *rng.choice(signs, n)])
    texts = [write(30, i % 3 == 0) for i in range(600)]
    model = train([t.encode() for t in texts], np.array([int(i % 3 == 0) for i in range(600)]))
    docs = spark.createDataFrame([(i, write(40, i % 2)) for i in range(200)], "doc_id int, text string")
    found = {r.doc_id: r.score > 0.7 for r in score_texts(docs, model).collect()}
    caught, false = (np.mean([found[i] for i in range(200) if i % 2 == odd]) for odd in (1, 0))
    assert caught > 0.9 and false < 0.05, (caught, false)


def test_finds_altered_words_and_takes_odd_texts(spark):
    rng = np.random.default_rng(3)  # made-up sentences with a made-up insult
    plain = ["river", "stone", "garden", "winter", "letter", "paper", "yellow", "simple"]
    texts = [" ".join(rng.choice(plain, 12)) + (" you grumpelwicht" if i % 3 == 0 else "") for i in range(300)]
    model = train([t.encode() for t in texts], np.array([int(i % 3 == 0) for i in range(300)]))
    asked = ["a Grumpelwicht!", "a gru-mpel-wicht", "stone garden", None, "", "zzz " * 30000, "the grumpelwichte"]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(asked)], "doc_id int, text string, score double")
    found = [r.score for r in score_texts(docs, model).orderBy("doc_id").collect()]
    assert min(found[0], found[1], found[6]) > 0.7 and max(found[2:6]) < 0.3


def test_finds_words_spelt_out(spark):
    rng = np.random.default_rng(3)  # made-up sentences with a made-up insult
    plain = ["river", "stone", "garden", "winter", "letter", "paper", "yellow", "simple"]
    texts = [" ".join(rng.choice(plain, 12)) + (" you grumpelwicht" if i % 3 == 0 else "") for i in range(300)]
    model = train([t.encode() for t in texts], np.array([int(i % 3 == 0) for i in range(300)]))
    spelt = [f"you {sign.join('grumpelwicht')} river" for sign in ("", " ", "--", " - ", "*.*")]
    asked = [*spelt, "you grum---pel---wicht river", "s t o n e garden", "g--a--r--d--e--n", "a", "- -"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    found = [r.score for r in score_texts(docs, model).orderBy("doc_id").collect()]
    assert min(found[:6]) > 0.7 and max(found[6:]) < 0.3, found
    assert np.allclose(found[:5], found[0])


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, toxic int")
    model = train(*sample(docs.select("doc_id", "text"), docs))
    assert 0 <= score_texts(docs, model).first().score < 0.5
    assert score_texts(docs.limit(0), model).count() == 0


def test_accuracy_on_held_out_documents(spark, testdata):
    path = str(testdata / "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    found = [(labels[r.doc_id], r.predicted) for r in toxicity_report(spark, path).collect() if r.held_out and r.doc_id in labels]
    caught = np.mean([p for y, p in found if y == 1])
    false = np.mean([p for y, p in found if y == 0])
    assert caught > 0.75 and false < 0.01, (caught, false)
