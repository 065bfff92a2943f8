"""Relationship joins between users, questions, replies and the link tables.

All are single-column inner equi-joins. Link tables are bags: a repeated
follow or like gives a repeated output row, and a parent row stored twice
doubles its matches, exactly as a SQL join does. Key filters are applied to
the driving side before the join, so a scalar key reaches the Parquet scan
and a key table becomes a semi join ahead of the wide join.

No join hint is given: every table grows with the data, so the planner
chooses broadcast or sort-merge from measured sizes, and adaptive execution
splits the partitions of hot keys (a question with a tenth of all likes, a
user with a fiftieth of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.keys import ALL, pick
from threadfold.sources.tables import Forum

_USER_COLS = ("id", "fname", "lname")
_QUESTION_COLS = ("id", "title", "body", "author_id")
_REPLY_COLS = ("id", "body", "question_id", "parent_reply_id", "user_id")


def _users_as(key: str, forum: Forum) -> DataFrame:
    return forum.users.select(F.col("id").alias(key), "fname", "lname")


def _questions_as(key: str, forum: Forum) -> DataFrame:
    return forum.questions.select(F.col("id").alias(key), "title", "body", "author_id")


def question_followers(forum: Forum, keys=ALL) -> DataFrame:
    """Users following each question, one row per follow."""
    follows = pick(forum.follows.select("question_id", "user_id"), "question_id", keys)
    return follows.join(_users_as("user_id", forum), "user_id", "inner").select(
        "question_id", F.col("user_id").alias("id"), "fname", "lname"
    )


def followed_questions(forum: Forum, keys=ALL) -> DataFrame:
    """Questions each user follows, one row per follow."""
    follows = pick(forum.follows.select("user_id", "question_id"), "user_id", keys)
    return follows.join(_questions_as("question_id", forum), "question_id", "inner").select(
        "user_id", F.col("question_id").alias("id"), "title", "body", "author_id"
    )


def question_likers(forum: Forum, keys=ALL) -> DataFrame:
    """Users who liked each question, one row per like."""
    likes = pick(forum.likes.select("question_id", "user_id"), "question_id", keys)
    return likes.join(_users_as("user_id", forum), "user_id", "inner").select(
        "question_id", F.col("user_id").alias("id"), "fname", "lname"
    )


def liked_questions(forum: Forum, keys=ALL) -> DataFrame:
    """Questions each user liked, one row per like."""
    likes = pick(forum.likes.select("user_id", "question_id"), "user_id", keys)
    return likes.join(_questions_as("question_id", forum), "question_id", "inner").select(
        "user_id", F.col("question_id").alias("id"), "title", "body", "author_id"
    )


def question_author(forum: Forum, keys=ALL) -> DataFrame:
    """The user who asked each question."""
    questions = pick(forum.questions.select("id", "author_id"), "id", keys)
    return (
        questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("uid"))
        .join(_users_as("uid", forum), "uid", "inner")
        .select("question_id", F.col("uid").alias("id"), "fname", "lname")
    )


def reply_author(forum: Forum, keys=ALL) -> DataFrame:
    """The user who wrote each reply."""
    replies = pick(forum.replies.select("id", "user_id"), "id", keys)
    return (
        replies.select(F.col("id").alias("reply_id"), F.col("user_id").alias("uid"))
        .join(_users_as("uid", forum), "uid", "inner")
        .select("reply_id", F.col("uid").alias("id"), "fname", "lname")
    )


def reply_question(forum: Forum, keys=ALL) -> DataFrame:
    """The question each reply belongs to."""
    replies = pick(forum.replies.select("id", "question_id"), "id", keys)
    return (
        replies.select(F.col("id").alias("reply_id"), F.col("question_id").alias("qid"))
        .join(_questions_as("qid", forum), "qid", "inner")
        .select("reply_id", F.col("qid").alias("id"), "title", "body", "author_id")
    )


def parent_reply(forum: Forum, keys=ALL) -> DataFrame:
    """The direct parent of each reply (one hop); roots and dangling parents give nothing."""
    child = pick(forum.replies.select("id", "parent_reply_id"), "id", keys).where(
        F.col("parent_reply_id").isNotNull()
    )
    parent = forum.replies.select(
        F.col("id").alias("pid"),
        *[F.col(c).alias(f"p_{c}") for c in _REPLY_COLS],
    )
    return child.join(parent, child["parent_reply_id"] == parent["pid"], "inner").select(
        F.col("id").alias("reply_id"), *[F.col(f"p_{c}").alias(c) for c in _REPLY_COLS]
    )


def child_replies(forum: Forum, keys=ALL) -> DataFrame:
    """Direct children of each reply; ``parent_reply_id`` carries the key.

    With every key, the keys are the stored reply ids, so a reply whose
    parent is not stored is left out.
    """
    replies = forum.replies.select(*_REPLY_COLS).where(F.col("parent_reply_id").isNotNull())
    if keys is ALL:
        keys = forum.replies.select("id")
    return pick(replies, "parent_reply_id", keys)


QUESTION_FOLLOWERS_SQL = """
SELECT f.question_id, u.id, u.fname, u.lname
FROM question_follows f JOIN users u ON f.user_id = u.id
"""
FOLLOWED_QUESTIONS_SQL = """
SELECT f.user_id, q.id, q.title, q.body, q.author_id
FROM question_follows f JOIN questions q ON f.question_id = q.id
"""
QUESTION_LIKERS_SQL = """
SELECT l.question_id, u.id, u.fname, u.lname
FROM question_likes l JOIN users u ON l.user_id = u.id
"""
LIKED_QUESTIONS_SQL = """
SELECT l.user_id, q.id, q.title, q.body, q.author_id
FROM question_likes l JOIN questions q ON l.question_id = q.id
"""
QUESTION_AUTHOR_SQL = """
SELECT q.id AS question_id, u.id, u.fname, u.lname
FROM questions q JOIN users u ON q.author_id = u.id
"""
REPLY_AUTHOR_SQL = """
SELECT r.id AS reply_id, u.id, u.fname, u.lname
FROM replies r JOIN users u ON r.user_id = u.id
"""
REPLY_QUESTION_SQL = """
SELECT r.id AS reply_id, q.id, q.title, q.body, q.author_id
FROM replies r JOIN questions q ON r.question_id = q.id
"""
PARENT_REPLY_SQL = """
SELECT c.id AS reply_id, p.id, p.body, p.question_id, p.parent_reply_id, p.user_id
FROM replies c JOIN replies p ON c.parent_reply_id = p.id
"""
CHILD_REPLIES_SQL = """
SELECT c.id, c.body, c.question_id, c.parent_reply_id, c.user_id
FROM replies c
WHERE c.parent_reply_id IN (SELECT id FROM replies)
"""
