"""Who belongs together: circles of people who answer each other, and the forum's active core."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.graph import circles, two_sided_cores
from threadfold.functions.keys import all_ids
from threadfold.sources.tables import Forum


def answer_circles(forum: Forum) -> DataFrame:
    """Users who all reach each other by answering: ``user_id, circle_id, circle_size``.

    An asker leads to everybody who replied to one of their questions. A
    circle's id is the smallest user in it; users in no circle are left out.
    Questions and replies of users that aren't stored count for nothing.
    """
    users = all_ids(forum.users)
    asked = forum.questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("a")).distinct()
    replied = forum.replies.select("question_id", F.col("user_id").alias("b")).distinct()
    edges = asked.join(replied.hint("merge"), "question_id").select("a", "b").distinct()
    edges = edges.join(users.toDF("a").hint("merge"), "a", "left_semi").join(users.toDF("b").hint("merge"), "b", "left_semi")
    found = circles(edges)
    sizes = found.groupBy("root").agg(F.count("*").alias("circle_size"))
    return found.join(sizes.hint("merge"), "root").select(F.col("node").alias("user_id"), F.col("root").alias("circle_id"), "circle_size")


def active_core(forum: Forum) -> DataFrame:
    """How deep each user and question sits in the web of likes: ``kind, id, core``.

    ``core`` is the largest k for which it belongs to a set of users and
    questions that each have k likes from or for others of the set; 0 without
    likes. Repeated likes count once, those of unknown users or questions never.
    """
    users, questions = all_ids(forum.users), all_ids(forum.questions)
    likes = forum.likes.join(users.toDF("user_id"), "user_id", "left_semi").join(questions.toDF("question_id"), "question_id", "left_semi")
    found = two_sided_cores(likes.select(F.col("user_id").alias("a"), F.col("question_id").alias("b")))
    parts = []
    for kind, ids, cores in zip(("user", "question"), (users, questions), found):
        every = ids.join(cores.withColumnRenamed("node", "id"), "id", "left")
        parts.append(every.select(F.lit(kind).alias("kind"), "id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core")))
    return parts[0].union(parts[1])
