"""Circles and core numbers against plain walks, on made-up links and on whole exports."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from threadfold.functions import graph
from threadfold.functions.graph import circles, core_numbers
from threadfold.plans import jobs


def plain_circles(edges):
    """The smallest node of each node's circle, by walking both ways from every node in turn."""
    ahead, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        ahead[a].add(b)
        back[b].add(a)

    def reached(start, links, among):
        seen, todo = {start}, [start]
        while todo:
            new = (links[todo.pop()] & among) - seen
            seen |= new
            todo += new
        return seen

    left, found = set(ahead) | set(back), {}
    for node in sorted(left):
        if node in left:
            group = reached(node, ahead, left) & reached(node, back, left)
            found |= dict.fromkeys(group, node) if len(group) > 1 else {}
            left -= group
    return found


def plain_cores(edges):
    """Remove the node with the fewest links, again and again."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        found[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return found


def test_circles_of_chains_rings_and_random_edges(spark):
    rng = random.Random(4)
    chain, ring = list(range(2000, 2300)), list(range(3000, 3300))
    rng.shuffle(ring)
    edges = list(zip(chain[1:], chain)) + list(zip(ring, ring[1:] + ring[:1])) + [(chain[0], ring[0]), (5, 5), (5, 5)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(380)]
    got = {r.node: r.root for r in circles(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == plain_circles(edges)
    assert circles(spark.createDataFrame([(1, 2), (3, 3)], "a long, b long")).count() == 0


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
def test_answer_circles_match_plain_walks(spark, testdata, export):
    root = str(testdata / export)
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet").collect()
    users, authors = {r.id for r in read("users")} - {None}, defaultdict(set)
    for q in read("questions"):
        authors[q.id].add(q.author_id)
    edges = {(a, r.user_id) for r in read("replies") if r.question_id is not None for a in authors[r.question_id]}
    want = plain_circles([(a, b) for a, b in edges if a != b and a in users and b in users])
    size = defaultdict(int)
    for circle in want.values():
        size[circle] += 1
    got = sorted(tuple(r) for r in jobs.answer_circles(spark, root).collect())
    assert got == sorted((user, circle, size[circle]) for user, circle in want.items())


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
def test_active_core_matches_removal_one_by_one(spark, testdata, export):
    root = str(testdata / export)
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet").collect()
    users, questions = {("user", r.id) for r in read("users")}, {("question", r.id) for r in read("questions")}
    links = [(("user", r.user_id), ("question", r.question_id)) for r in read("question_likes")]
    cores = plain_cores([(a, b) for a, b in links if a in users and b in questions and None not in (a[1], b[1])])
    got = sorted(tuple(r) for r in jobs.active_core(spark, root).collect())
    assert got == sorted((*node, cores.get(node, 0)) for node in users | questions if node[1] is not None)


def test_core_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert {r.core for r in core_numbers(edges).collect()} == {1}


def test_settled_links_are_not_counted_again(spark, monkeypatch):
    # a long chain falls link by link from its ends, beside a group of 40 in which all are linked
    chain, group = [(i, i + 1) for i in range(12)], [(a, b) for a in range(100, 140) for b in range(100, a)]
    looked, plain = [], graph._supported
    monkeypatch.setattr(graph, "_supported", lambda links, *rest: looked.append(links.count()) or plain(links, *rest))
    edges = chain + group
    assert {r.node: r.core for r in core_numbers(spark.createDataFrame(edges, "a long, b long")).collect()} == plain_cores(edges)
    assert len(looked) > 4 and max(looked[2:]) < 10 < len(edges) < looked[0]


def test_circles_bring_no_table_to_the_driver(spark, monkeypatch):
    plans, plain = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or plain(rows))
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4)]
    found = circles(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == plain_circles(edges)
    assert any("Join" in plan for plan in plans) and not any("BroadcastExchange" in plan for plan in plans)
