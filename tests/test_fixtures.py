"""Operators on a small forum, compared with plain loops over its rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.small_forum import TABLES, small_forum
from threadfold import ALL
from threadfold.operators import aliases, integrity, lookups, metrics, rankings, relations

U, Q, R, FOLLOWS, LIKES = TABLES.values()
LIKED = Counter(q for _, q in LIKES)
FOLLOWED = Counter(q for _, q in FOLLOWS)


@pytest.fixture(scope="module")
def forum(spark):
    return small_forum(spark)


def by_key(pairs):
    out = defaultdict(list)
    for key, value in pairs:
        out[key].append(value)
    return {k: sorted(v) for k, v in out.items()}


def grouped(df, key):
    return by_key((r[key], r["id"]) for r in df.collect())


KEYED = [
    (lookups.questions_by_author, "author_id", [(q[3], q[0]) for q in Q]),
    (lookups.replies_by_user, "user_id", [(r[4], r[0]) for r in R]),
    (lookups.replies_by_question, "question_id", [(r[2], r[0]) for r in R]),
    (relations.question_followers, "question_id", [(q, u) for u, q in FOLLOWS]),
    (relations.followed_questions, "user_id", FOLLOWS),
    (relations.question_likers, "question_id", [(q, u) for u, q in LIKES]),
    (relations.liked_questions, "user_id", LIKES),
    (relations.question_author, "question_id", [(q[0], q[3]) for q in Q]),
    (relations.reply_author, "reply_id", [(r[0], r[4]) for r in R]),
    (relations.reply_question, "reply_id", [(r[0], r[2]) for r in R]),
    (relations.parent_reply, "reply_id", [(r[0], r[3]) for r in R if r[3]]),
    (relations.child_replies, "parent_reply_id", [(r[3], r[0]) for r in R if r[3]]),
]


@pytest.mark.parametrize("op,key,pairs", KEYED)
def test_keyed_operators_in_every_key_form(spark, forum, op, key, pairs):
    want = by_key(pairs)
    assert grouped(op(forum), key) == grouped(op(forum, ALL), key) == want
    one = min(want)
    frame = spark.createDataFrame([(one,), (one,), (None,)], "k bigint")
    for keys in (one, [one, 7], frame):
        assert grouped(op(forum, keys), key) == {one: want[one]}
    assert op(forum, None).count() == op(forum, 7).count() == 0


def test_lookups_by_id_and_name(spark, forum):
    assert grouped(lookups.find_by_id(forum, "users"), "id") == {u[0]: [u[0]] for u in U}
    names = spark.createDataFrame([("Mara", "Voss"), ("Jon", None)], "fname string, lname string")
    assert sorted(r.id for r in lookups.users_by_name(forum, names).collect()) == [11, 15]
    assert [r.id for r in lookups.users_by_name(forum, [("mara", "Voss")]).collect()] == [16]


def test_counts_and_karma(spark, forum):
    likes = {r.question_id: r.num_likes for r in metrics.question_like_counts(forum).collect()}
    follows = {r.question_id: r.num_followers for r in metrics.question_follow_counts(forum).collect()}
    assert likes == {q[0]: LIKED[q[0]] for q in Q} and follows == {q[0]: FOLLOWED[q[0]] for q in Q}
    assert [tuple(r) for r in metrics.question_like_counts(forum, 7).collect()] == [(7, 0)]
    asked = by_key((q[3], q[0]) for q in Q)
    karma = {u[0]: sum(LIKED[q] for q in asked[u[0]]) / len(asked[u[0]]) if u[0] in asked else None for u in U}
    assert {r.user_id: r.average_karma for r in metrics.average_karma(forum).collect()} == karma
    assert [r.average_karma for r in metrics.average_karma(forum, 12).collect()] == [karma[12]]


@pytest.mark.parametrize(
    "op,counts", [(rankings.most_liked_questions, LIKED), (rankings.most_followed_questions, FOLLOWED)]
)
def test_rankings_take_any_n(forum, op, counts):
    want = sorted(counts, key=lambda q: (-counts[q], q))
    assert [r.id for r in op(forum, 2).collect()] == want[:2]
    assert op(forum, 0).count() == 0
    for n in (10, 2_000_000_000, -1):
        assert [r.id for r in op(forum, n).collect()] == want


def test_navigation_shortcuts(forum):
    ids = lambda df: sorted(r.id for r in df.collect())
    user, question = (lambda i: forum.users.where(f"id = {i}")), (lambda i: forum.questions.where(f"id = {i}"))
    assert ids(aliases.authored_questions(forum, user(12))) == [101, 102, 107]
    assert ids(aliases.authored_replies(forum, user(12))) == [1002, 1004, 1007]
    assert ids(aliases.user_followed_questions(forum, user(19))) == [105, 105]
    assert ids(aliases.user_liked_questions(forum, user(11))) == [101, 101, 105]
    assert ids(aliases.question_replies(forum, question(105))) == [1004, 1007]
    assert ids(aliases.followers_of(forum, question(106))) == [12, 16]
    assert ids(aliases.likers_of(forum, question(110))) == [12]
    assert [r.id for r in aliases.most_liked(forum, 1).collect()] == [105]
    assert [r.id for r in aliases.most_followed(forum, 1).collect()] == [101]


@pytest.mark.parametrize(
    "extra,want",
    [
        ({}, []),
        ({"users": [(30, None, "Lee")]}, [("not_null", "users", "fname", None, 1)]),
        ({"users": [(12, "Jon", "Reed")]}, [("primary_key", "users", "id", 12, 2)]),
        ({"question_likes": [(11, 77)]}, [("foreign_key", "question_likes", "question_id", 77, 1)]),
        ({"question_likes": [(77, 101)]}, [("foreign_key", "question_likes", "user_id", 77, 1)]),
        ({"replies": [(1020, "Lost", 101, 77, 11)]}, [("foreign_key", "replies", "parent_reply_id", 77, 1)]),
    ],
)
def test_audit_reports_each_planted_violation(spark, extra, want):
    found = [tuple(r) for r in integrity.integrity_audit(small_forum(spark, **extra)).collect()]
    assert found == want


def test_scalar_like_count_filters_the_like_scan(spark, testdata):
    from threadfold.sources.tables import load_forum

    forum = load_forum(spark, str(testdata / "sf0.001"))
    text = metrics.question_like_counts(forum, 17)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(question_id,17)" in text
