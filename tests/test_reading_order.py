"""Reading order equals a plain recursive walk."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.small_forum import small_forum
from threadfold.operators.reading_order import reading_order
from threadfold.sources.tables import read_table


def plain(replies):
    """(question_id, position, indent) per reply id, from a walk of each question's replies."""
    rows = {r.id: (r.question_id, r.parent_reply_id) for r in replies}
    parent = {i: p if p in rows and p != i and rows[p][0] == q else None for i, (q, p) in rows.items()}
    for start in rows:  # cut each loop above its smallest reply
        seen, at = [], start
        while at is not None and at not in seen:
            seen.append(at)
            at = parent[at]
        if at is not None:
            parent[min(seen[seen.index(at) :])] = None
    below = defaultdict(list)
    for i, p in sorted(parent.items()):
        below[(rows[i][0], p)].append(i)
    out = {}
    for question in {q for q, _ in rows.values()}:
        stack, position = [(i, 0) for i in reversed(below[(question, None)])], 0
        while stack:
            at, indent = stack.pop()
            position += 1
            out[at] = (question, position, indent)
            stack += [(i, indent + 1) for i in reversed(below[(question, at)])]
    return out


def check(forum, replies):
    got = reading_order(forum).collect()
    assert {r.reply_id: (r.question_id, r.position, r.indent) for r in got} == plain(replies)
    texts = {r.id: (r.user_id, r.body) for r in replies}
    assert {r.reply_id: (r.user_id, r.body) for r in got} == texts and len(got) == len(texts)


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
def test_stored_discussions(spark, testdata, export):
    replies = read_table(spark, str(testdata / export), "replies")
    check(small_forum(spark).with_tables(replies=replies), replies.collect())


def test_random_links_and_a_long_chain(spark):
    rng = random.Random(5)
    rows = [(i, f"b{i}", rng.randint(1, 3), rng.choice([None, rng.randint(-5, 120)]), 7) for i in range(-10, 110)]
    rows += [(1000 + i, "chain", 9, 1000 + (i + 1) % 300, 8) for i in range(300)]  # one loop of 300
    rows += [(2000 - i, "deep", 10, None if i == 0 else 2001 - i, 8) for i in range(200)]
    schema = "id bigint, body string, question_id bigint, parent_reply_id bigint, user_id bigint"
    replies = spark.createDataFrame(rows, schema)
    check(small_forum(spark).with_tables(replies=replies), replies.collect())
