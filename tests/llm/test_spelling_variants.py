"""Near words, forms and roots equal those of plain loops over all pairs; the words are made up."""

import random
from collections import Counter

import pytest

from threadfold.llm import spelling_variants
from threadfold.llm.spelling_variants import count_words, group_variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def plain(words):
    best = {}
    for word, n in words.items():
        found = sorted((-m, other) for other, m in words.items() if near(word, other))
        form = found[0] if found and -found[0][0] >= 10 * n else None
        best[word] = (form and form[1], n, len(found), form and -form[0])
    out = {}
    for word, (form, *rest) in best.items():
        root = word
        while best[root][0]:
            root = best[root][0]
        out[word] = (form, root, *rest)
    return out


def words_of(seed, letters, count, longest=9):
    rng = random.Random(seed)
    words = {}
    while len(words) < count:
        word = "".join(rng.choice(letters) for _ in range(rng.randint(2, longest)))
        for _ in range(3):
            words.setdefault(word, 10 ** rng.randint(0, 5))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice([rng.choice(letters), ""]) + word[at + rng.randint(0, 1) :]
            if len(word) < 2:
                break
    return words


@pytest.mark.parametrize("letters,shard", [("ab", 40), ("abcdeé", 100), ("abcdefghijklmnoÿ", 1 << 16)])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, letters, shard):
    monkeypatch.setattr(spelling_variants, "SHARD_WORDS", shard)
    words = words_of(len(letters), letters, 400)
    got = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == plain(words)


def test_one_word_and_no_words(spark):
    one = spark.createDataFrame([("alone", 3)], "word string, n long")
    assert [tuple(r) for r in group_variants(one).collect()] == [("alone", None, "alone", 3, 0, None)]
    assert group_variants(one.limit(0)).count() == 0


def test_words_are_latin_letter_runs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 2)
    texts = [None, "", "Straße STRASSE élève Élève", "naïve_words words2words", "日本語words", "words " * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in count_words(docs, min_chars=5, min_count=1).collect()}
    want = Counter({"straße": 1, "strasse": 1, "élève": 1, "Élève": 1, "naïve": 1, "words": 50_004})
    assert got == want
