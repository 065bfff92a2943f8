"""Approximate summaries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from collections import Counter

import pytest

from threadfold.operators import sketches
from threadfold.sources.tables import load_forum


@pytest.fixture(params=["sf0.01", "odd"])
def forum(request, spark, testdata):
    return load_forum(spark, str(testdata / request.param))


def _likes(forum):
    return [(r.user_id, r.question_id) for r in forum.likes.collect()]


def _stored_questions(forum):
    return {r.id for r in forum.questions.select("id").collect() if r.id is not None}


def test_distinct_likers_within_five_percent(forum):
    exact = {}
    for u, q in set(_likes(forum)):
        exact[q] = exact.get(q, 0) + 1
    got = {r.question_id: r.approx_likers for r in sketches.approx_distinct_likers(forum).collect()}
    assert set(got) == _stored_questions(forum)
    for q, est in got.items():
        want = exact.get(q, 0)
        if want == 0:
            assert est == 0
        else:
            assert abs(est - want) <= 0.05 * want


def test_quantiles_within_rank_error(forum):
    per_q = Counter(q for _, q in _likes(forum))
    counts = sorted(per_q.get(q, 0) for q in _stored_questions(forum))
    n = len(counts)
    rows = sketches.approx_like_count_quantiles(forum).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        lo = sum(1 for c in counts if c < r.value)
        hi = sum(1 for c in counts if c <= r.value)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_most_liked_within_bounds(forum):
    likes = _likes(forum)
    total = len(likes)
    exact = Counter(q for _, q in likes)
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.question_id: r.approx_likes for r in sketches.approx_most_liked(forum).collect()}
    assert len(got) == 10
    for q, est in got.items():
        assert exact[q] >= tenth - 0.001 * total
        assert abs(est - exact[q]) <= 0.001 * total
    for q, c in exact.items():
        if c > tenth + 0.001 * total:
            assert q in got


def test_few_counters_keep_their_error_bound(forum):
    likes = _likes(forum)
    exact = Counter(q for _, q in likes)
    for r in sketches.approx_most_liked(forum, n=50, tracked=512).collect():
        assert abs(r.approx_likes - exact[r.question_id]) <= 3.5 / 512 * len(likes)


def test_active_users_within_two_percent(forum):
    users = set()
    for df, col in (
        (forum.questions, "author_id"),
        (forum.replies, "user_id"),
        (forum.follows, "user_id"),
        (forum.likes, "user_id"),
    ):
        users |= {r[0] for r in df.select(col).collect() if r[0] is not None}
    got = sketches.approx_active_users(forum).collect()
    assert len(got) == 1
    assert abs(got[0].approx_users - len(users)) <= 0.02 * len(users)
