"""Reply-thread walks against a brute-force walk in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from threadfold.operators import reply_graph
from threadfold.sources.tables import forum_from_frames, load_forum


def _walks(rows):
    """Brute force over (id, question_id, parent) rows with unique ids."""
    parent = {i: p for i, _, p in rows}
    question = {i: q for i, q, _ in rows}
    roots, cycles = {}, {}
    for start in parent:
        seen = [start]
        cur = start
        while True:
            p = parent[cur]
            if p is None:
                roots[start] = (cur, len(seen) - 1)
                break
            if p not in parent:
                roots[start] = (None, None)
                break
            if p in seen:
                roots[start] = (None, None)
                if p == start:
                    cycles[start] = len(seen)
                break
            seen.append(p)
            cur = p
    return roots, cycles, question


def _forum(spark, rows):
    """A forum holding only replies; other tables are empty."""
    replies = spark.createDataFrame(
        [(i, f"b{i}", q, p, 1) for i, q, p in rows],
        "id bigint, body string, question_id bigint, parent_reply_id bigint, user_id bigint",
    )
    empty_u = spark.createDataFrame([], "id bigint, fname string, lname string")
    empty_q = spark.createDataFrame([], "id bigint, title string, body string, author_id bigint")
    empty_l = spark.createDataFrame([], "user_id bigint, question_id bigint")
    return forum_from_frames(
        users=empty_u,
        questions=empty_q,
        replies=replies,
        question_follows=empty_l,
        question_likes=empty_l,
    )


# Made-up threads: a chain, a three-reply loop with a tail, a self-parent with a
# child, a two-reply loop, a dangling parent and a link across questions.
ODD_ROWS = [
    (1, 10, None),
    (2, 10, 1),
    (3, 10, 2),
    (4, 10, 3),
    (5, 11, 1),
    (20, 12, 21),
    (21, 12, 22),
    (22, 12, 20),
    (23, 12, 20),
    (24, 12, 23),
    (30, 13, 30),
    (31, 13, 30),
    (40, 14, 41),
    (41, 14, 40),
    (50, 15, 999),
    (51, 15, 50),
    (0, 16, None),
]


def test_roots_and_depths(spark):
    forum = _forum(spark, ODD_ROWS)
    got = {r.reply_id: (r.root_reply_id, r.depth) for r in reply_graph.thread_roots(forum).collect()}
    roots, _, _ = _walks(ODD_ROWS)
    assert got == roots
    assert got[4] == (1, 3) and got[5] == (1, 1) and got[0] == (0, 0)
    assert got[24] == (None, None) and got[51] == (None, None)


def test_cycles(spark):
    forum = _forum(spark, ODD_ROWS)
    got = {r.reply_id: r.cycle_length for r in reply_graph.reply_cycles(forum).collect()}
    assert got == {20: 3, 21: 3, 22: 3, 30: 1, 40: 2, 41: 2}


def test_descendants_include_loop_members(spark):
    forum = _forum(spark, ODD_ROWS)
    got = {
        (r.ancestor_id, r.descendant_id): r.distance
        for r in reply_graph.reply_descendants(forum).collect()
    }
    assert got[(1, 4)] == 3 and got[(2, 4)] == 2 and got[(1, 5)] == 1
    # 24 -> 23 -> 20 -> 21 -> 22 -> 20: reaches every loop member once
    assert got[(23, 24)] == 1 and got[(20, 24)] == 2 and got[(21, 24)] == 3
    assert got[(22, 24)] == 4
    assert got[(21, 20)] == 1 and got[(22, 20)] == 2 and (20, 20) not in got
    assert got[(30, 31)] == 1 and (30, 30) not in got
    assert got[(41, 40)] == 1 and got[(40, 41)] == 1
    assert got[(50, 51)] == 1 and (999, 50) not in got
    assert len(got) == len(set(got))


def _brute_descendants(rows):
    parent = {i: p for i, _, p in rows}
    pairs = {}
    for start in parent:
        cur, dist, seen = start, 0, {start}
        while parent.get(cur) in parent:
            cur = parent[cur]
            dist += 1
            if cur in seen:
                break
            seen.add(cur)
            pairs[(cur, start)] = dist
    return pairs


@pytest.mark.parametrize("export", ["odd", "sf0.01"])
def test_whole_export_matches_brute_force(spark, testdata, export):
    forum = load_forum(spark, str(testdata / export))
    rows = sorted(
        {(r.id, r.question_id, r.parent_reply_id) for r in forum.replies.collect()}
    )
    roots, cycles, _ = _walks(rows)
    got_roots = {
        r.reply_id: (r.root_reply_id, r.depth) for r in reply_graph.thread_roots(forum).collect()
    }
    assert got_roots == roots
    got_cycles = {r.reply_id: r.cycle_length for r in reply_graph.reply_cycles(forum).collect()}
    assert got_cycles == cycles
    want_pairs = _brute_descendants(rows)
    got_pairs = {
        (r.ancestor_id, r.descendant_id): r.distance
        for r in reply_graph.reply_descendants(forum).collect()
    }
    assert got_pairs == want_pairs
    counts = {
        r.reply_id: (r.num_children, r.num_descendants)
        for r in reply_graph.reply_descendant_counts(forum).collect()
    }
    below = Counter(a for a, _ in want_pairs)
    kids = Counter(p for i, _, p in rows if p is not None and p != i)
    assert counts == {i: (kids.get(i, 0), below.get(i, 0)) for i, _, _ in rows}
    shape = {
        r.question_id: (r.num_replies, r.num_roots, r.max_depth)
        for r in reply_graph.question_thread_shape(forum).collect()
    }
    want_shape = {}
    for i, q, p in rows:
        n, k, d = want_shape.get(q, (0, 0, None))
        depth = roots[i][1]
        if depth is not None:
            d = depth if d is None else max(d, depth)
        want_shape[q] = (n + 1, k + (p is None), d)
    assert shape == want_shape


def _random_forest(seed: int):
    """Made-up parent links: roots, dangling parents, cycles of length 1-7 and deep tails."""
    import random

    rng = random.Random(seed)
    rows, next_id = [], 1
    anchors = []
    for length in range(1, 8):
        ids = list(range(next_id, next_id + length))
        next_id += length
        for i, node in enumerate(ids):
            rows.append((node, length, ids[(i + 1) % length]))
        anchors += ids
    for _ in range(6):
        rows.append((next_id, 0, None))
        anchors.append(next_id)
        next_id += 1
    rows.append((next_id, 0, 10_000))
    anchors.append(next_id)
    next_id += 1
    for _ in range(250):
        parent = rng.choice(anchors)
        rows.append((next_id, rng.randint(0, 9), parent))
        anchors.append(next_id)
        next_id += 1
    # one long chain hanging off a cycle member
    tip = 3
    for _ in range(40):
        rows.append((next_id, 99, tip))
        tip = next_id
        next_id += 1
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_random_forests_match_brute_force(spark, seed):
    rows = _random_forest(seed)
    forum = _forum(spark, rows)
    roots, cycles, _ = _walks(rows)
    got_roots = {
        r.reply_id: (r.root_reply_id, r.depth) for r in reply_graph.thread_roots(forum).collect()
    }
    assert got_roots == roots
    got_cycles = {r.reply_id: r.cycle_length for r in reply_graph.reply_cycles(forum).collect()}
    assert got_cycles == cycles
    assert sorted(set(got_cycles.values())) == list(range(1, 8))
    got_pairs = {
        (r.ancestor_id, r.descendant_id): r.distance
        for r in reply_graph.reply_descendants(forum).collect()
    }
    assert got_pairs == _brute_descendants(rows)
