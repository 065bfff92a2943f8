"""Related questions and like rings on made-up links, with bars and hubs that matter."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.small_forum import small_forum
from threadfold.functions.graph import linked_groups
from threadfold.operators.related import like_rings, related_questions


@pytest.mark.parametrize("hubs", [0, 4])
def test_related_questions_beyond_the_hubs(spark, hubs):
    rng = random.Random(hubs)
    follows = [(int(rng.paretovariate(0.7)) % 60, int(rng.paretovariate(0.6)) % 80) for _ in range(1500)]
    stored = set(range(70))
    questions = spark.createDataFrame([(q, "t", "b", 1) for q in stored], "id long, title string, body string, author_id long")
    links = spark.createDataFrame(follows, "user_id long, question_id long")
    got = related_questions(small_forum(spark).with_tables(questions=questions, question_follows=links), hubs=hubs)
    followers = defaultdict(set)
    for user, question in follows:
        if question in stored:
            followers[question].add(user)
    want = set()
    for a, users in followers.items():
        common = sorted((-len(users & other), b) for b, other in followers.items() if b != a and len(users & other) > 1)
        want |= {(a, b, -n, rank) for rank, (n, b) in enumerate(common[:5], 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_rings_join_near_copies_through_others(spark):
    base = list(range(100, 120))
    likes = [(1, q) for q in base] + [(2, q) for q in base[2:]] + [(3, q) for q in base[4:]]  # 1 and 3 are linked by 2
    likes += [(u, q) for u in (7, 8, 9) for q in range(5)] + [(u, q) for u in (10, 11) for q in range(200, 204)]
    likes += [(12, q) for q in base[:10]] + [(7, 0)]
    got = {r.user_id: (r.ring_id, r.ring_size) for r in like_rings(spark.createDataFrame(likes, "user_id long, question_id long")).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 3), 8: (7, 3), 9: (7, 3)}


def test_linked_groups_of_chains_and_random_edges(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1400))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    got = {r.node: r.root for r in linked_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    root = {n: n for e in edges for n in e}
    for _ in edges:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a, b in edges):
            break
    assert got == root and max(Counter(got.values()).values()) == 400
