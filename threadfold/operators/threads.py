"""One-hop reply-thread checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.sources.tables import Forum


def cross_question_replies(forum: Forum) -> DataFrame:
    """Replies whose parent reply belongs to a different question.

    Copies go after the join, which lets Spark split a popular parent's replies.
    """
    replies = forum.replies.where(F.col("id").isNotNull())
    child = replies.where(F.col("parent_reply_id").isNotNull())
    parent = replies.select(
        F.col("id").alias("parent_reply_id"), F.col("question_id").alias("parent_question_id")
    )
    return (
        child.join(parent, "parent_reply_id", "inner")
        .where(~F.col("question_id").eqNullSafe(F.col("parent_question_id")))
        .select(
            F.col("id").alias("reply_id"), "question_id", "parent_reply_id", "parent_question_id"
        )
        .distinct()
    )


CROSS_QUESTION_REPLIES_SQL = """
SELECT DISTINCT c.id AS reply_id, c.question_id, c.parent_reply_id,
       p.question_id AS parent_question_id
FROM replies c JOIN replies p ON c.parent_reply_id = p.id
WHERE c.question_id IS DISTINCT FROM p.question_id
"""
