"""Physical plans: no per-row Python, no cartesian products, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from threadfold.operators import lookups, rankings, relations
from threadfold.plans import jobs
from threadfold.sources.tables import load_forum

READ_JOBS = [
    f
    for name, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__
    and not name.startswith("_")
    and not name.startswith("reply_")
    and name not in {"question_thread_shape", "recommend_questions"}
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_JOBS, ids=[j.__name__ for j in READ_JOBS])
def test_no_cartesian_or_row_python(spark, testdata, job):
    text = plan_text(job(spark, str(testdata / "sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, word


def test_scalar_key_reaches_the_scan(spark, testdata):
    forum = load_forum(spark, str(testdata / "sf0.001"))
    text = plan_text(lookups.find_by_id(forum, "users", 5))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,5)]" in text
    text = plan_text(relations.question_likers(forum, 17))
    assert "EqualTo(question_id,17)" in text


def test_key_table_is_a_semi_join(spark, testdata):
    forum = load_forum(spark, str(testdata / "sf0.001"))
    keys = spark.createDataFrame([(1,), (2,)], "k bigint")
    text = plan_text(lookups.questions_by_author(forum, keys))
    assert "LeftSemi" in text


def test_top_n_is_take_ordered(spark, testdata):
    forum = load_forum(spark, str(testdata / "sf0.001"))
    text = plan_text(rankings.most_liked_questions(forum, 10))
    assert "TakeOrderedAndProject(limit=10" in text
    # the question text is fetched only for the ten winners
    assert "BroadcastExchange" in text
