"""News for followers about the questions they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.sources.tables import Forum


def new_reply_digest(forum: Forum, changes: DataFrame) -> DataFrame:
    """Per follow of a stored question by a stored user: new replies by others, if any.

    Replies are counted per question and writer first, so a busy question
    meets its followers as one row and not as all its replies.
    """
    new = changes.where(F.col("id").isNull()).dropDuplicates(["seq"])
    own = new.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("own"))
    asked = forum.questions.select(F.col("id").alias("question_id"), "title").dropDuplicates(["question_id"])
    news = new.groupBy("question_id").agg(F.count("user_id").alias("n")).join(asked, "question_id")
    return (
        forum.follows.select("user_id", "question_id")
        .distinct()
        .join(forum.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(news, "question_id")
        .join(own, ["question_id", "user_id"], "left")
        .withColumn("num_new_replies", F.col("n") - F.coalesce("own", F.lit(0)))
        .where(F.col("num_new_replies") > 0)
        .select("user_id", "question_id", "title", "num_new_replies")
    )


NEW_REPLY_DIGEST_SQL = """
WITH r AS (SELECT DISTINCT seq, question_id, user_id FROM reply_changes WHERE id IS NULL)
SELECT f.user_id, f.question_id, q.title, count(*) AS num_new_replies
FROM (SELECT DISTINCT user_id, question_id FROM question_follows) f
JOIN (SELECT DISTINCT id, title FROM questions) q ON q.id = f.question_id
JOIN r ON r.question_id = f.question_id AND r.user_id <> f.user_id
WHERE f.user_id IN (SELECT id FROM users)
GROUP BY ALL
"""
