"""Who answers the questions of people who answer questions themselves.

A user points to everyone who replied to one of their questions, and passes
their own score on in equal parts. Users who point to nobody pass theirs to
all, as does a fixed share of every score. Both of these reach all users
alike, so scores are proportional to ``1 + received`` where only pointers
pass anything on, which needs no forum-wide total in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.keys import all_ids
from threadfold.session import ensure_checkpoint_dir
from threadfold.sources.tables import Forum

STEPS_AT_ONCE = 4


def pointers(forum: Forum) -> DataFrame:
    """Distinct pairs ``asker, helper`` of stored users where the helper replied to the asker."""
    asked = forum.questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("asker"))
    replied = forum.replies.where(F.col("id").isNotNull()).select("question_id", F.col("user_id").alias("helper"))
    pairs = asked.join(replied, "question_id").where("asker <> helper").select("asker", "helper").distinct()
    for end in ("asker", "helper"):
        pairs = pairs.join(forum.users.select(F.col("id").alias(end)), end, "left_semi")
    return pairs


def rank_experts(forum: Forum, passed_on: float = 0.85, precision: float = 2e-4) -> DataFrame:
    """A positive score for every stored user, 1 in total: ``user_id, score``.

    Each score is within ``precision`` of its exact value, relative to it.
    ``reach`` is what the last step still added; once it is below the
    precision for everyone, so is all that later steps could add.
    """
    ensure_checkpoint_dir(forum.users.sparkSession)
    users = all_ids(forum.users).select(F.col("id").alias("user_id")).checkpoint()
    pairs = pointers(forum).checkpoint()
    parts = pairs.groupBy("asker").agg((F.lit(passed_on) / F.count(F.lit(1))).alias("part"))
    pairs = pairs.join(parts, "asker").checkpoint()
    scores = users.select("user_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("reach"))
    while True:
        for _ in range(STEPS_AT_ONCE):
            received = (
                pairs.join(scores.withColumnRenamed("user_id", "asker"), "asker")
                .groupBy(F.col("helper").alias("user_id"))
                .agg(F.sum(F.expr("part * total")).alias("total"), F.sum(F.expr("part * reach")).alias("reach"))
            )
            scores = users.join(received, "user_id", "left").select(
                "user_id", F.expr("1 + coalesce(total, 0D)").alias("total"), F.expr("coalesce(reach, 0D)").alias("reach")
            )
        scores = scores.checkpoint()
        seen = scores.agg(F.max("reach"), F.sum("total")).first()
        if seen[0] is None or seen[0] <= precision / 2:
            return scores.select("user_id", (F.col("total") / F.lit(seen[1])).alias("score"))
