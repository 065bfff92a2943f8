"""The nightly job publishes a snapshot whose tables equal the per-batch results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tests.small_forum import small_forum
from threadfold import schema as S
from threadfold.operators import changes
from threadfold.plans import nightly
from threadfold.sources.tables import read_table

TABLE_SQL = {
    "users": changes.SAVE_USERS_SQL,
    "replies": changes.SAVE_REPLIES_SQL,
    "question_likes": changes.APPEND_LIKES_SQL,
    "question_follows": changes.APPEND_FOLLOWS_SQL,
}


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
def test_nightly_snapshot_matches_batch_results(spark, testdata, export):
    root = testdata / export
    summary = nightly.apply_change_batches(spark, str(root)).collect()
    assert {r.table_name for r in summary} == {
        "users", "questions", "replies", "question_likes", "question_follows"
    }
    folder = summary[0].snapshot
    assert all(r.snapshot == folder for r in summary)
    for name, sql in TABLE_SQL.items():
        published = read_table(spark, folder, name)
        n = assert_same(published, root, sql)
        assert n == next(r.num_rows for r in summary if r.table_name == name)
    held = spark.read.parquet(f"{folder}/held_drafts.parquet").count()
    questions = read_table(spark, folder, "questions")
    if held:
        assert_same(questions, root, changes.SAVE_QUESTIONS_SQL)
    # a rerun publishes nothing new and reports the same snapshot
    again = nightly.apply_change_batches(spark, str(root)).collect()
    assert {r.snapshot for r in again} == {folder}


def test_batches_that_break_constraints_can_be_refused(spark, scratch_dir):
    forum = small_forum(spark)
    for name in S.FORUM_TABLES:
        forum.table(name).write.parquet(f"{scratch_dir}/stored/{name}.parquet")
    for folder, user in (("good", 11), ("bad", 999)):
        for name in nightly.BATCHES:
            rows = [(user, 101)] if name == "like_batch" else []
            spark.createDataFrame(rows, S.SCHEMAS[name]).write.parquet(f"{scratch_dir}/{folder}/{name}.parquet")
    stored = f"{scratch_dir}/stored"
    with pytest.raises(nightly.NewViolations):
        nightly.apply_change_batches(spark, stored, f"{scratch_dir}/bad", refuse_new_violations=True)
    first = nightly.apply_change_batches(spark, stored, f"{scratch_dir}/good", refuse_new_violations=True)
    # the published snapshot is the next run's input
    second = nightly.apply_change_batches(spark, first.first().snapshot, f"{scratch_dir}/good")
    assert read_table(spark, second.first().snapshot, "question_likes").count() == forum.likes.count() + 2
