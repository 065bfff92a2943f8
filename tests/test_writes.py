"""Batch changes: results match SQL, snapshots are published once, inputs stay unchanged."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from tests.oracle import assert_same
from tests.small_forum import small_forum
from threadfold.functions.ids import assign_dense_ids
from threadfold.operators import changes, validity
from threadfold.plans import writes
from threadfold.sources.snapshots import committed_attempt
from threadfold.sources.tables import load_forum

CASES = [
    (writes.append_likes, changes.APPEND_LIKES_SQL),
    (writes.append_follows, changes.APPEND_FOLLOWS_SQL),
    (writes.insert_users_with_ids, changes.INSERT_USERS_WITH_IDS_SQL),
    (writes.update_questions_by_id, changes.UPDATE_QUESTIONS_BY_ID_SQL),
    (writes.save_users, changes.SAVE_USERS_SQL),
    (writes.save_questions, changes.SAVE_QUESTIONS_SQL),
    (writes.save_replies, changes.SAVE_REPLIES_SQL),
    (writes.insert_questions_by_author_name, changes.INSERT_QUESTIONS_BY_AUTHOR_NAME_SQL),
]


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_write_job_matches_sql(spark, testdata, export, job, sql):
    root = testdata / export
    assert_same(job(spark, str(root)), root, sql)


def test_rerun_reuses_the_committed_snapshot(spark, testdata):
    root = str(testdata / "sf0.001")
    first = writes.save_users(spark, root)
    paths = set(first.inputFiles())
    second = writes.save_users(spark, root)
    assert set(second.inputFiles()) == paths
    assert sorted(first.collect()) == sorted(second.collect())


def test_dense_ids_follow_seq_across_partitions(spark):
    rows = [(s * 7919 % 10007, f"n{s}") for s in range(3000)]
    df = spark.createDataFrame(rows, "seq bigint, name string").repartition(13)
    got = assign_dense_ids(df, "seq", 100).select("seq", "id").collect()
    by_seq = sorted((r.seq, r.id) for r in got)
    assert [i for _, i in by_seq] == list(range(101, 101 + len(rows)))


def test_save_inserts_updates_and_ignores_unknown_ids(spark):
    forum = small_forum(spark)
    batch = spark.createDataFrame(
        [(5, None, "New", "User"), (9, 12, "Jon", "Old"), (12, 12, "Jon", "New"), (7, 99, "No", "Body")],
        "seq bigint, id bigint, fname string, lname string",
    )
    got = sorted(tuple(r) for r in changes.save_batch(forum.users, batch, "users").collect())
    assert (12, "Jon", "New") in got and got[-1] == (20, "New", "User") and len(got) == 6


def test_update_can_make_a_reply_a_root(spark):
    forum = small_forum(spark)
    batch = spark.createDataFrame(
        [(1, 1003, "Any", 101, None, 11)],
        "seq bigint, id bigint, body string, question_id bigint, parent_reply_id bigint, user_id bigint",
    )
    got = {r.id: r.parent_reply_id for r in changes.update_by_id(forum.replies, batch, "replies").collect()}
    assert got == {1001: None, 1002: 1001, 1003: None, 1004: None, 1007: 1004, 1008: None, 1009: None}


def test_inserts_in_seq_order_and_into_an_empty_table(spark):
    forum = small_forum(spark)
    batch = spark.createDataFrame(
        [(20, None, "B", "B"), (10, None, "A", "A"), (10, None, "A", "A")],
        "seq bigint, id bigint, fname string, lname string",
    )
    got = sorted(tuple(r) for r in changes.insert_with_ids(forum.users, batch, "users").collect())
    assert got[5:] == [(20, "A", "A"), (21, "B", "B")]
    empty = forum.users.limit(0)
    got = sorted(tuple(r) for r in changes.insert_with_ids(empty, batch, "users").collect())
    assert got == [(1, "A", "A"), (2, "B", "B")]


def test_drafts_resolve_to_the_smallest_matching_id(spark):
    forum = small_forum(spark)
    drafts = spark.createDataFrame(
        [(1, "Q", "B", "Mara", "Voss"), (2, "Q2", "B2", "Jon", "Reed"), (3, "Q3", "B3", "Nobody", "X"),
         (4, "Q4", "B4", "Jon", None)],
        "seq bigint, title string, body string, fname string, lname string",
    )
    got = {r.seq: (r.id, r.author_id) for r in changes.resolve_drafts(forum, drafts).collect()}
    assert got == {1: (111, 11), 2: (112, 12), 3: (113, None), 4: (114, None)}


def test_unresolved_drafts_write_nothing(spark, testdata):
    root = str(testdata / "odd")
    resolved = writes.insert_questions_by_author_name(spark, root)
    if resolved.where("author_id IS NULL").count():
        location = writes._location(
            spark, root, "insert_questions_by_author_name",
            ["users", "questions", "question_follows", "replies", "question_likes", "question_drafts"],
        )
        assert committed_attempt(spark, location) is None


@pytest.mark.parametrize("job,table", [(writes.append_likes, "question_likes"), (writes.save_users, "users")])
def test_published_tables_are_complete_plain_parquet(spark, testdata, job, table):
    result = job(spark, str(testdata / "odd"))
    folder = {f.rsplit("/", 1)[0] for f in result.inputFiles()}
    assert len(folder) == 1 and (path := folder.pop()).endswith(f"/{table}.parquet")
    # another Parquet reader sees the same rows
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{path.removeprefix('file:')}/*.parquet')").fetchall()
    assert Counter(rows) == Counter(map(tuple, result.collect()))


def test_rows_left_out_are_found_without_sorting_all_others(spark, testdata):
    forum = load_forum(spark, str(testdata / "odd"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = validity.left_out(forum, validity.valid_part(forum))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
