"""Approximate summaries of forum activity with bounded state per task.

Each is one of Spark's mergeable sketches: every task reduces its rows to
small summaries, so that neither single rows nor a hot question's likes are
shuffled. Sketches of users stay exact and small for questions with few
likers. Quantiles use ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.operators.metrics import link_counts, stored_question_ids
from threadfold.sources.tables import Forum

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
TRACKED_QUESTIONS = 10_000
# base-2 logarithms of sketch sizes: standard errors of about 0.8% and 0.4%
LIKER_SKETCH, USER_SKETCH = 14, 16


def approx_distinct_likers(forum: Forum) -> DataFrame:
    """Per stored question, its approximate number of distinct likers (0 when unliked)."""
    estimates = forum.likes.groupBy("question_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", LIKER_SKETCH)).alias("n")
    )
    return stored_question_ids(forum).join(estimates, "question_id", "left").select(
        "question_id", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("approx_likers")
    )


def approx_like_count_quantiles(forum: Forum, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of likes per stored question, unliked questions counting 0."""
    counts = stored_question_ids(forum).join(
        link_counts(forum.likes, "n"), "question_id", "left"
    ).select(F.coalesce("n", F.lit(0)).alias("n"))
    qs = [float(q) for q in quantiles]
    values = counts.agg(
        F.percentile_approx("n", qs, QUANTILE_ACCURACY).alias("v")
    )
    levels = F.array(*[F.lit(q) for q in qs])
    return values.select(F.posexplode("v").alias("pos", "value")).select(
        F.element_at(levels, F.col("pos") + 1).cast("double").alias("quantile"),
        F.col("value").cast("double").alias("value"),
    )


def approx_most_liked(forum: Forum, n: int = 10, tracked: int = TRACKED_QUESTIONS) -> DataFrame:
    """Approximate top-n question ids by like rows, in one pass over the likes.

    Likes of questions that are not stored are counted too. With ``tracked``
    counters, an estimate is off by at most ``3.5 / tracked`` of all rows.
    """
    likes = forum.likes.where(F.col("question_id").isNotNull())
    top = likes.agg(F.expr(f"approx_top_k(question_id, {int(n)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("question_id"), F.col("count").cast("double").alias("approx_likes")
    )


def approx_active_users(forum: Forum) -> DataFrame:
    """One row: about how many distinct users asked, replied, followed or liked."""
    ids = (
        forum.questions.select(F.col("author_id").alias("u"))
        .unionByName(forum.replies.select(F.col("user_id").alias("u")))
        .unionByName(forum.follows.select(F.col("user_id").alias("u")))
        .unionByName(forum.likes.select(F.col("user_id").alias("u")))
    )
    return ids.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("u", USER_SKETCH)).cast("double").alias("approx_users")
    )
