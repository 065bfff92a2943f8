"""Recommendations equal a brute-force scoring of every admissible question."""

from __future__ import annotations

from collections import defaultdict

import pytest

from threadfold.operators import recommend
from threadfold.schema import SCHEMAS
from threadfold.sources.tables import forum_from_frames, load_forum


def _brute(forum, k):
    questions = {}
    for r in forum.questions.collect():
        if r.id is not None:
            questions[r.id] = r.author_id
    likes = [(r.user_id, r.question_id) for r in forum.likes.collect()]
    follows = [(r.user_id, r.question_id) for r in forum.follows.collect()]
    pop = defaultdict(float)
    aff = defaultdict(float)
    for rows, w in ((likes, recommend.LIKE_WEIGHT), (follows, recommend.FOLLOW_WEIGHT)):
        for u, q in rows:
            if q in questions and u is not None:
                pop[q] += w
                a = questions[q]
                if a is not None and a != u:
                    aff[(u, a)] += w
    liked = defaultdict(set)
    for u, q in likes:
        liked[u].add(q)
    users = {r.id for r in forum.users.collect() if r.id is not None}
    want = {}
    for u in users:
        pool = [
            (-aff.get((u, a), 0.0), -pop.get(q, 0.0), q)
            for q, a in questions.items()
            if q not in liked[u] and a != u
        ]
        pool.sort()
        want[u] = [(q, -s_aff, -s_pop) for s_aff, s_pop, q in pool[:k]]
    return want


def _got(df):
    got = defaultdict(list)
    for r in df.collect():
        got[r.user_id].append((r.rank, r.question_id, r.affinity, r.popularity))
    return {u: [(q, a, p) for _, q, a, p in sorted(v)] for u, v in got.items()}


def test_small_forum(spark):
    # made-up forum: author 1 is popular, user 3 likes author 1, user 4 did nothing
    users = spark.createDataFrame(
        [(1, "A", "A"), (2, "B", "B"), (3, "C", "C"), (4, "D", "D")], "id bigint, fname string, lname string"
    )
    questions = spark.createDataFrame(
        [(10, "t", "b", 1), (11, "t", "b", 1), (12, "t", "b", 1), (20, "t", "b", 2), (21, "t", "b", 2),
         (30, "t", "b", None), (10, "t", "b", 1)],
        "id bigint, title string, body string, author_id bigint",
    )
    link = "user_id bigint, question_id bigint"
    likes = spark.createDataFrame([(3, 10), (3, 10), (2, 20), (2, 11), (3, 99), (9, 12)], link)
    follows = spark.createDataFrame([(3, 21), (1, 20)], link)
    empty_r = spark.createDataFrame(
        [], "id bigint, body string, question_id bigint, parent_reply_id bigint, user_id bigint"
    )
    forum = forum_from_frames(
        users=users, questions=questions, replies=empty_r, question_follows=follows, question_likes=likes
    )
    got = _got(recommend.recommend_questions(forum, 3))
    assert got == _brute(forum, 3)
    assert [q for q, _, _ in got[3]] == [11, 12, 20]
    assert all(q not in (10,) for q, _, _ in got[3])


@pytest.mark.parametrize("k", [1, 5])
def test_whole_export_matches_brute_force(spark, testdata, k):
    forum = load_forum(spark, str(testdata / "odd"))
    assert _got(recommend.recommend_questions(forum, k)) == _brute(forum, k)


def test_chunked_rank_ranges_give_the_same_answer(spark, testdata, monkeypatch):
    monkeypatch.setattr(recommend, "RANK_CHUNK", 3)
    forum = load_forum(spark, str(testdata / "odd"))
    assert _got(recommend.recommend_questions(forum, 4)) == _brute(forum, 4)


def test_no_more_ranks_are_looked_up_than_can_matter(spark, monkeypatch):
    # made-up forum: one author with 2 questions, one with 20; the user liked one of the first author's
    questions = [(q, "t", "b", 8) for q in (1, 2)] + [(q, "t", "b", 9) for q in range(10, 30)]
    tables = {"users": [(1, "A", "A")], "questions": questions, "replies": [], "question_follows": [(1, 10)], "question_likes": [(1, 1)]}
    forum = forum_from_frames(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()})
    ranks, plain = [], recommend._rank_range
    monkeypatch.setattr(recommend, "_rank_range", lambda *a: ranks.append(plain(*a)) or ranks[-1])
    assert _got(recommend.recommend_questions(forum, 10)) == _brute(forum, 10)
    assert [r.count() for r in ranks] == [2 + 10, 0]
