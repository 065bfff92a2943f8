"""Properties on randomly generated, valid forums (made-up rows)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadfold.functions.ids import assign_dense_ids
from threadfold.operators import aliases, metrics, relations
from threadfold.sources.tables import forum_from_frames

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@st.composite
def forums(draw):
    n_users = draw(st.integers(1, 6))
    n_questions = draw(st.integers(1, 8))
    users = [(i, f"f{i % 3}", f"l{i % 2}") for i in range(n_users)]
    questions = [
        (i, f"t{i}", f"b{i}", draw(st.integers(0, n_users - 1))) for i in range(n_questions)
    ]
    pair = st.tuples(st.integers(0, n_users - 1), st.integers(0, n_questions - 1))
    follows = draw(st.lists(pair, max_size=20))
    likes = draw(st.lists(pair, max_size=25))
    replies = []
    for i in range(draw(st.integers(0, 10))):
        parent = draw(st.one_of(st.none(), st.integers(0, i - 1))) if i else None
        question = replies[parent][2] if parent is not None else draw(st.integers(0, n_questions - 1))
        replies.append((i, f"r{i}", question, parent, draw(st.integers(0, n_users - 1))))
    return users, questions, follows, likes, replies


def _forum(spark, data):
    users, questions, follows, likes, replies = data
    link = "user_id bigint, question_id bigint"
    return forum_from_frames(
        users=spark.createDataFrame(users, "id bigint, fname string, lname string"),
        questions=spark.createDataFrame(
            questions, "id bigint, title string, body string, author_id bigint"
        ),
        question_follows=spark.createDataFrame(follows, link),
        question_likes=spark.createDataFrame(likes, link),
        replies=spark.createDataFrame(
            replies,
            "id bigint, body string, question_id bigint, parent_reply_id bigint, user_id bigint",
        ),
    )


@SETTINGS
@given(data=forums())
def test_navigation_in_both_directions_gives_the_same_pairs(spark, data):
    forum = _forum(spark, data)
    _, _, follows, likes, replies = data
    followers = Counter((r.question_id, r.id) for r in relations.question_followers(forum).collect())
    followed = Counter((r.id, r.user_id) for r in relations.followed_questions(forum).collect())
    assert followers == followed == Counter((q, u) for u, q in follows)
    likers = Counter((r.question_id, r.id) for r in relations.question_likers(forum).collect())
    liked = Counter((r.id, r.user_id) for r in relations.liked_questions(forum).collect())
    assert likers == liked == Counter((q, u) for u, q in likes)
    parents = Counter((r.reply_id, r.id) for r in relations.parent_reply(forum).collect())
    children = Counter((r.id, r.parent_reply_id) for r in relations.child_replies(forum).collect())
    assert parents == children == Counter((i, p) for i, _, _, p, _ in replies if p is not None)


@SETTINGS
@given(data=forums())
def test_like_counts_sum_to_the_likes(spark, data):
    forum = _forum(spark, data)
    counts = metrics.question_like_counts(forum).collect()
    assert sum(r.num_likes for r in counts) == len(data[3])
    assert len(counts) == len(data[1])
    via_alias = aliases.num_likes_of(forum, forum.questions).collect()
    assert sorted(map(tuple, via_alias)) == sorted(map(tuple, counts))


@SETTINGS
@given(
    seqs=st.lists(st.integers(-(10**12), 10**12), min_size=1, max_size=60, unique=True),
    parts=st.integers(1, 7),
    offset=st.integers(0, 10**6),
)
def test_dense_ids_ignore_partitioning(spark, seqs, parts, offset):
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(parts)
    got = {r.seq: r.id for r in assign_dense_ids(df, "seq", offset).collect()}
    assert got == {s: offset + k + 1 for k, s in enumerate(sorted(seqs))}


@st.composite
def user_batches(draw):
    """Made-up users and a change batch with re-deliveries, inserts, unknown ids and nulls."""
    ids = draw(st.lists(st.integers(0, 30), min_size=0, max_size=8))
    name = st.one_of(st.none(), st.sampled_from(["Ada", "ada", " Ada", "Lin"]))
    users = [(i, draw(name), draw(name)) for i in ids]
    seqs = draw(st.lists(st.integers(0, 10**6), min_size=0, max_size=12, unique=True))
    batch = [
        (s, draw(st.one_of(st.none(), st.integers(0, 35))), draw(name), draw(name)) for s in seqs
    ]
    batch += draw(st.lists(st.sampled_from(batch), max_size=3)) if batch else []
    return users, batch


def _model(users, batch, mode):
    unique = {row[0]: row for row in batch}.values()
    stored_ids = {u[0] for u in users}
    latest = {}
    for seq, i, f, l in sorted(unique):
        if i is not None and i in stored_ids:
            latest[i] = (f, l)
    out = []
    if mode != "insert":
        out += [(i, *latest.get(i, (f, l))) for i, f, l in users]
    else:
        out += list(users)
    if mode != "update":
        top = max(stored_ids, default=0)
        inserts = sorted(r for r in unique if r[1] is None)
        out += [(top + k + 1, f, l) for k, (_, _, f, l) in enumerate(inserts)]
    return Counter(out)


@SETTINGS
@given(data=user_batches())
def test_change_batches_follow_the_model(spark, data):
    from threadfold.operators import changes

    users, batch = data
    stored = spark.createDataFrame(users, "id bigint, fname string, lname string")
    rows = spark.createDataFrame(batch, "seq bigint, id bigint, fname string, lname string")
    for mode, op in (
        ("save", changes.save_batch),
        ("update", changes.update_by_id),
        ("insert", changes.insert_with_ids),
    ):
        got = Counter(map(tuple, op(stored, rows, "users").collect()))
        assert got == _model(users, batch, mode), mode
