"""Counts and ratios per question and per user.

Every count is aggregated on its own key before it meets another table, so
the wide text columns never enter an aggregation shuffle and the map-side
partial aggregate absorbs hot keys (one question holds a tenth of all likes).
Joins of the per-key results are then co-partitioned on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.functions.keys import ALL, all_ids, key_frame, pick
from threadfold.sources.tables import Forum


def link_counts(links: DataFrame, name: str) -> DataFrame:
    """Rows per ``question_id`` of a link table, repeats counted each."""
    return links.groupBy("question_id").agg(F.count(F.lit(1)).alias(name))


def stored_question_ids(forum: Forum, as_name: str = "question_id") -> DataFrame:
    """Distinct stored question ids."""
    return all_ids(forum.questions).select(F.col("id").alias(as_name))


def unique_questions(forum: Forum) -> DataFrame:
    """One ``(id, author_id)`` row per stored question id (stored repeats are copies)."""
    return forum.questions.select("id", "author_id").where(F.col("id").isNotNull()).dropDuplicates(
        ["id"]
    )


def unique_replies(forum: Forum) -> DataFrame:
    """One structural row per stored reply id (stored repeats are copies)."""
    return (
        forum.replies.select("id", "question_id", "parent_reply_id", "user_id")
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
    )


def _key_table(spark: SparkSession, keys, name: str) -> DataFrame:
    if isinstance(keys, DataFrame):
        return key_frame(keys, name).distinct()
    values = keys if isinstance(keys, (list, tuple, set, frozenset)) else [keys]
    rows = [(int(v),) for v in values if v is not None]
    return spark.createDataFrame(rows, f"{name} bigint").distinct()


def _link_counts_for(forum: Forum, links: DataFrame, name: str, keys) -> DataFrame:
    """Rows of ``links`` per requested question, 0 for unlinked and unknown questions.

    Keys are applied to the link table before counting: a scalar or a list
    becomes a filter pushed into the scan, a key table a semi join, so
    answering for a few questions never aggregates the whole table.
    """
    if keys is ALL:
        counts = link_counts(links, name)
        wanted = stored_question_ids(forum)
    else:
        wanted = _key_table(forum.questions.sparkSession, keys, "question_id")
        narrowed = keys if not isinstance(keys, DataFrame) else wanted
        ids = forum.questions.select(F.col("id").alias("question_id"))
        stored = pick(ids, "question_id", narrowed)
        counts = link_counts(pick(links, "question_id", narrowed), name).join(
            stored, "question_id", "left_semi"
        )
    return wanted.join(counts, "question_id", "left").select(
        "question_id", F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    )


def question_like_counts(forum: Forum, keys=ALL) -> DataFrame:
    """Likes of each requested question; unliked and unknown questions give 0."""
    return _link_counts_for(forum, forum.likes, "num_likes", keys)


def question_follow_counts(forum: Forum, keys=ALL) -> DataFrame:
    """Follows of each requested question; unfollowed and unknown questions give 0."""
    return _link_counts_for(forum, forum.follows, "num_followers", keys)


def _karma_parts(forum: Forum, authors=ALL) -> DataFrame:
    """Per author: distinct questions asked and likes received on them."""
    questions = pick(unique_questions(forum), "author_id", authors)
    likes = forum.likes
    if authors is not ALL:
        likes = likes.join(
            questions.select(F.col("id").alias("question_id")), "question_id", "left_semi"
        )
    counts = link_counts(likes, "n")
    return (
        questions.join(counts, questions["id"] == counts["question_id"], "left")
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("num_questions"),
            F.sum(F.coalesce("n", F.lit(0))).alias("num_likes"),
        )
    )


def karma_ratio(num_likes: str = "num_likes", num_questions: str = "num_questions"):
    """Likes received per question asked; null when no question was asked."""
    return F.try_divide(F.col(num_likes).cast("double"), F.col(num_questions).cast("double"))


def average_karma(forum: Forum, keys=ALL) -> DataFrame:
    """Likes received on a user's questions divided by the questions they asked.

    A user without questions has both counts 0 and a null ratio, so it never
    tops a descending ranking or spreads NaN into averages.
    """
    users = all_ids(forum.users).select(F.col("id").alias("user_id"))
    authors = keys
    if isinstance(keys, DataFrame):
        authors = key_frame(keys, "author_id")
        users = pick(users, "user_id", authors.select(F.col("author_id").alias("user_id")))
    elif keys is not ALL:
        users = pick(users, "user_id", keys)
    parts = _karma_parts(forum, authors).withColumnRenamed("author_id", "user_id")
    return (
        users.join(parts, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("num_questions", F.lit(0)).cast("bigint").alias("num_questions"),
            F.coalesce("num_likes", F.lit(0)).cast("bigint").alias("num_likes"),
        )
        .withColumn("average_karma", karma_ratio())
    )


def user_activity_summary(forum: Forum) -> DataFrame:
    """One profile row per user: what they asked, wrote, followed, liked and received."""
    users = all_ids(forum.users).select(F.col("id").alias("user_id"))
    # plain ids, not distinct ones: so Spark can split the links of a hot question
    stored = forum.questions.select(F.col("id").alias("question_id"))
    karma = _karma_parts(forum).select(
        F.col("author_id").alias("user_id"),
        "num_questions",
        F.col("num_likes").alias("num_likes_received"),
    )
    replies = unique_replies(forum).groupBy("user_id").agg(F.count(F.lit(1)).alias("num_replies"))
    follows = (
        forum.follows.join(stored, "question_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("num_follows"))
    )
    likes = (
        forum.likes.join(stored, "question_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("num_likes_given"))
    )
    out = users
    for part in (karma, replies, follows, likes):
        out = out.join(part, "user_id", "left")
    zero = F.lit(0)
    return out.select(
        "user_id",
        F.coalesce("num_questions", zero).cast("bigint").alias("num_questions"),
        F.coalesce("num_replies", zero).cast("bigint").alias("num_replies"),
        F.coalesce("num_follows", zero).cast("bigint").alias("num_follows"),
        F.coalesce("num_likes_given", zero).cast("bigint").alias("num_likes_given"),
        F.coalesce("num_likes_received", zero).cast("bigint").alias("num_likes_received"),
    ).withColumn("average_karma", karma_ratio("num_likes_received"))


def reply_counts(forum: Forum) -> DataFrame:
    """Per question: distinct replies at any depth and distinct root replies."""
    return (
        unique_replies(forum)
        .groupBy("question_id")
        .agg(
            F.count(F.lit(1)).alias("num_replies"),
            F.count_if(F.col("parent_reply_id").isNull()).alias("num_root_replies"),
        )
    )


def question_engagement(forum: Forum) -> DataFrame:
    """One row per stored question with its like, follow, reply and root-reply counts."""
    questions = unique_questions(forum).withColumnRenamed("id", "question_id")
    out = questions
    for part in (
        link_counts(forum.likes, "num_likes"),
        link_counts(forum.follows, "num_followers"),
        reply_counts(forum),
    ):
        out = out.join(part, "question_id", "left")
    zero = F.lit(0)
    return out.select(
        "question_id",
        "author_id",
        *[
            F.coalesce(c, zero).cast("bigint").alias(c)
            for c in ("num_likes", "num_followers", "num_replies", "num_root_replies")
        ],
    )


def self_likes(forum: Forum) -> DataFrame:
    """Like pairs where the liker asked the question, with their row counts.

    Likes are counted per pair first; the join on both keys then spreads a
    hot question's likes over many partitions by user.
    """
    pairs = forum.likes.groupBy("user_id", "question_id").agg(F.count(F.lit(1)).alias("num_rows"))
    owners = unique_questions(forum).select(
        F.col("author_id").alias("user_id"), F.col("id").alias("question_id")
    )
    return pairs.join(owners, ["user_id", "question_id"], "left_semi").select(
        "user_id", "question_id", F.col("num_rows").cast("bigint").alias("num_rows")
    )


QUESTION_FOLLOW_COUNTS_SQL = """
SELECT q.id AS question_id, count(f.question_id) AS num_followers
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
LEFT JOIN question_follows f ON f.question_id = q.id
GROUP BY q.id
"""
QUESTION_LIKE_COUNTS_SQL = """
SELECT q.id AS question_id, count(l.question_id) AS num_likes
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY q.id
"""
AVERAGE_KARMA_SQL = """
SELECT u.id AS user_id,
       count(DISTINCT q.id) AS num_questions,
       count(l.question_id) AS num_likes,
       CAST(count(l.question_id) AS DOUBLE) / NULLIF(count(DISTINCT q.id), 0) AS average_karma
FROM (SELECT DISTINCT id FROM users WHERE id IS NOT NULL) u
LEFT JOIN (SELECT DISTINCT id, author_id FROM questions) q ON q.author_id = u.id
LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY u.id
"""
USER_ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL),
sq AS (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL),
k AS (
  SELECT q.author_id, count(DISTINCT q.id) AS nq, count(l.question_id) AS nr
  FROM (SELECT DISTINCT id, author_id FROM questions) q
  LEFT JOIN question_likes l ON l.question_id = q.id
  GROUP BY q.author_id
),
r AS (SELECT user_id, count(DISTINCT id) AS n FROM replies GROUP BY user_id),
f AS (SELECT user_id, count(*) AS n FROM question_follows WHERE question_id IN (SELECT id FROM sq)
      GROUP BY user_id),
g AS (SELECT user_id, count(*) AS n FROM question_likes WHERE question_id IN (SELECT id FROM sq)
      GROUP BY user_id)
SELECT u.id AS user_id,
       coalesce(k.nq, 0) AS num_questions,
       coalesce(r.n, 0) AS num_replies,
       coalesce(f.n, 0) AS num_follows,
       coalesce(g.n, 0) AS num_likes_given,
       coalesce(k.nr, 0) AS num_likes_received,
       CAST(k.nr AS DOUBLE) / NULLIF(k.nq, 0) AS average_karma
FROM u
LEFT JOIN k ON k.author_id = u.id
LEFT JOIN r ON r.user_id = u.id
LEFT JOIN f ON f.user_id = u.id
LEFT JOIN g ON g.user_id = u.id
"""
QUESTION_ENGAGEMENT_SQL = """
WITH q AS (SELECT DISTINCT id, author_id FROM questions WHERE id IS NOT NULL),
l AS (SELECT question_id, count(*) AS n FROM question_likes GROUP BY question_id),
f AS (SELECT question_id, count(*) AS n FROM question_follows GROUP BY question_id),
r AS (SELECT question_id, count(DISTINCT id) AS n,
             count(DISTINCT CASE WHEN parent_reply_id IS NULL THEN id END) AS roots
      FROM replies GROUP BY question_id)
SELECT q.id AS question_id, q.author_id,
       coalesce(l.n, 0) AS num_likes, coalesce(f.n, 0) AS num_followers,
       coalesce(r.n, 0) AS num_replies, coalesce(r.roots, 0) AS num_root_replies
FROM q
LEFT JOIN l ON l.question_id = q.id
LEFT JOIN f ON f.question_id = q.id
LEFT JOIN r ON r.question_id = q.id
"""
SELF_LIKES_SQL = """
SELECT l.user_id, l.question_id, count(*) AS num_rows
FROM question_likes l
WHERE EXISTS (SELECT 1 FROM questions q WHERE q.id = l.question_id AND q.author_id = l.user_id)
GROUP BY l.user_id, l.question_id
"""
