"""Top-n rankings of questions and users.

The plan for a question ranking is: count on the link table's key (partial
aggregate, then one shuffle of small ``(question_id, count)`` rows), keep
only stored question ids (a semi join on the id column alone), take the
top n with ``TakeOrderedAndProject`` (each task keeps n rows), and only
then fetch the wide ``title``/``body`` columns for those n rows. Spark
chooses that last join by the measured size of the winners.

Ties are broken by ascending id; ``n == 0`` gives no rows and a negative
``n`` returns every candidate, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.keys import all_ids
from threadfold.operators.metrics import average_karma, link_counts
from threadfold.sources.tables import Forum


def ordered_limit(df: DataFrame, count_col: str, key: str, n: int) -> DataFrame:
    ordered = df.orderBy(F.col(count_col).desc(), F.col(key).asc())
    if n == 0:
        return ordered.limit(0)
    return ordered.limit(n) if n > 0 else ordered


def top_questions(forum: Forum, counts: DataFrame, count_col: str, n: int = 10) -> DataFrame:
    """The n stored questions with the largest ``count_col`` in ``counts``.

    ``counts`` has one row per ``question_id``. Output: the question's own
    columns (a question stored twice appears once), then ``count_col``.
    """
    stored = forum.questions.select(F.col("id").alias("question_id"))
    candidates = counts.join(stored, "question_id", "left_semi")
    top = ordered_limit(candidates, count_col, "question_id", n)
    questions = forum.questions.select("id", "title", "body", "author_id")
    order = [F.col(count_col).desc(), F.col("id").asc()]
    joined = questions.join(top, questions["id"] == top["question_id"], "inner")
    winners = joined.dropDuplicates(["id"]).orderBy(*order)
    return winners.select(
        "id", "title", "body", "author_id", F.col(count_col).cast("bigint").alias(count_col)
    )


def most_liked_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n questions with the most like rows, repeats counted."""
    return top_questions(forum, link_counts(forum.likes, "num_likes"), "num_likes", n)


def most_followed_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n questions with the most follow rows, repeats counted."""
    return top_questions(forum, link_counts(forum.follows, "num_followers"), "num_followers", n)


def most_replied_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n questions with the most distinct replies at any depth."""
    counts = (
        forum.replies.select("id", "question_id")
        .where(F.col("id").isNotNull())
        .distinct()
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("num_replies"))
    )
    return top_questions(forum, counts, "num_replies", n)


def karma_leaderboard(forum: Forum, n: int = 10) -> DataFrame:
    """The n users with at least one question and the highest average karma."""
    karma = average_karma(forum).where(F.col("num_questions") > 0)
    return ordered_limit(karma, "average_karma", "user_id", n)


def top_repliers(forum: Forum, n: int = 10) -> DataFrame:
    """The n stored users who wrote the most distinct replies, ties by ascending id."""
    users = all_ids(forum.users).select(F.col("id").alias("user_id"))
    counts = (
        forum.replies.select("id", "user_id")
        .where(F.col("id").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("num_replies"))
        .join(users, "user_id", "left_semi")
    )
    ranked = ordered_limit(counts, "num_replies", "user_id", n)
    return ranked.select("user_id", F.col("num_replies").cast("bigint").alias("num_replies"))


def unanswered_questions(forum: Forum) -> DataFrame:
    """Stored questions that no reply points at, one row per id."""
    answered = forum.replies.select(F.col("question_id").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()
    return (
        forum.questions.select("id", "title", "body", "author_id")
        .where(F.col("id").isNotNull())
        .join(answered, "id", "left_anti")
        .dropDuplicates(["id"])
    )


def users_without_questions(forum: Forum) -> DataFrame:
    """Stored user ids that author no question."""
    authors = forum.questions.select(F.col("author_id").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()
    return all_ids(forum.users).join(authors, "id", "left_anti")


MOST_LIKED_QUESTIONS_SQL = """
SELECT q.id, q.title, q.body, q.author_id, c.num_likes
FROM (SELECT DISTINCT id, title, body, author_id FROM questions) q
JOIN (SELECT question_id, count(*) AS num_likes FROM question_likes GROUP BY question_id) c
  ON c.question_id = q.id
ORDER BY c.num_likes DESC, q.id ASC
LIMIT 10
"""
MOST_FOLLOWED_QUESTIONS_SQL = """
SELECT q.id, q.title, q.body, q.author_id, c.num_followers
FROM (SELECT DISTINCT id, title, body, author_id FROM questions) q
JOIN (SELECT question_id, count(*) AS num_followers FROM question_follows GROUP BY question_id) c
  ON c.question_id = q.id
ORDER BY c.num_followers DESC, q.id ASC
LIMIT 10
"""
MOST_REPLIED_QUESTIONS_SQL = """
SELECT q.id, q.title, q.body, q.author_id, c.num_replies
FROM (SELECT DISTINCT id, title, body, author_id FROM questions) q
JOIN (SELECT question_id, count(DISTINCT id) AS num_replies FROM replies GROUP BY question_id) c
  ON c.question_id = q.id
ORDER BY c.num_replies DESC, q.id ASC
LIMIT 10
"""
KARMA_LEADERBOARD_SQL = """
WITH k AS (
  SELECT q.author_id AS user_id, count(DISTINCT q.id) AS num_questions,
         count(l.question_id) AS num_likes
  FROM (SELECT DISTINCT id, author_id FROM questions) q
  LEFT JOIN question_likes l ON l.question_id = q.id
  WHERE q.author_id IN (SELECT id FROM users)
  GROUP BY q.author_id
)
SELECT user_id, num_questions, num_likes,
       CAST(num_likes AS DOUBLE) / num_questions AS average_karma
FROM k
ORDER BY average_karma DESC, user_id ASC
LIMIT 10
"""
TOP_REPLIERS_SQL = """
SELECT r.user_id, count(DISTINCT r.id) AS num_replies
FROM replies r
WHERE r.id IS NOT NULL AND r.user_id IN (SELECT id FROM users)
GROUP BY r.user_id
ORDER BY num_replies DESC, r.user_id ASC
LIMIT 10
"""
UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT id, title, body, author_id FROM questions q
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id)
"""
USERS_WITHOUT_QUESTIONS_SQL = """
SELECT DISTINCT id FROM users u
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM questions q WHERE q.author_id = u.id)
"""
