import os
import random

from threadfold.llm.token_counts import RANKS, Tree, apply_edits, build_trees, encoder, leaves_of

WORDS = ["word", "don't", "12", "  ", "\n", "\n\n ", "é", "!?", "a", "'s", "\t", "longer-word", " ", "\x1c"]


def count(text):
    return len(encoder(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).encode_ordinary(text))


def test_counts_stay_exact_under_random_edits():
    rng = random.Random(4)  # made-up texts full of odd spacing
    for _ in range(40):
        text = "".join(rng.choice(WORDS) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(3000)))
        leaves = leaves_of(text)
        tree = Tree(leaves, [count(x) for x in leaves])
        assert tree.tokens == count(text)
        for _ in range(12):
            start = rng.randrange(len(text) + 5)
            end = start + rng.choice([0, 1, 3, 700])
            new = "".join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 2000])))
            tree.edit(start, end, new, count)
            text = text[:start] + new + text[end:]
            assert "".join(tree.leaves) == text and tree.tokens == count(text)


def test_edits_on_a_table(spark):
    rows = [(1, None, None), (2, "", [(0, 0, "two words")]), (3, "one two " * 900, [(4, 7, "2"), (0, 0, None), None, (99999, 5, " end")])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, edits array<struct<start: int, end: int, text: string>>")
    trees = build_trees(docs).join(docs.select("doc_id", "edits"), "doc_id")
    found = {r.doc_id: r for r in apply_edits(trees, "edits").collect()}
    assert found[1].text is None and found[1].n_tokens == 0
    assert found[2].text == "two words" and found[2].n_tokens == 2
    assert found[3].text == "one 2 " + "one two " * 899 + " end" and found[3].n_tokens == count(found[3].text)
    assert found[3].tokens_before == count("one two " * 900) and found[3].chars_encoded < 4000
    assert apply_edits(trees.limit(0), "edits").count() == 0
