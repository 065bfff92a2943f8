"""The largest part of a forum that keeps all its constraints.

A row needs its required values, and every row it refers to must be valid as
well. Users, questions and links settle in that order. A reply goes if its
parent chain reaches an invalid or missing one, which the doubling walk over
parent links finds; replies that refer to each other in a loop may stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold import schema as S
from threadfold.operators.reply_graph import DEAD, resolve_roots
from threadfold.sources.tables import Forum

ENTITIES = ("users", "questions", "replies")
LINKS = ("question_follows", "question_likes")


def _complete(forum: Forum, table: str) -> DataFrame:
    return forum.table(table).select(*S.columns(table)).dropna(subset=list(S.REQUIRED[table]))


def _having(rows: DataFrame, column: str, parents: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` is an id of ``parents``; ``left_anti``: the others.

    Only the ids are held in memory: rows needn't be sorted, however many refer to one id.
    """
    ids = parents.select(F.col("id").alias(column)).hint("shuffle_hash")
    return rows.join(ids, column, how).select(*rows.columns)


def valid_part(forum: Forum) -> Forum:
    """The valid rows: one per id of users, questions and replies, links as often as stored."""
    users = _complete(forum, "users")
    questions = _having(_complete(forum, "questions"), "author_id", users)
    replies, *links = [
        _having(_having(_complete(forum, table), "question_id", questions), "user_id", users)
        for table in ("replies", *LINKS)
    ]
    state, _ = resolve_roots(forum.with_tables(replies=replies))
    replies = _having(replies, "id", state.where(F.col("status") != DEAD))
    # a user id may be stored with several names; the first in order stays
    users = users.groupBy("id").agg(F.min(F.struct("fname", "lname")).alias("name")).select("id", "name.*")
    return forum.with_tables(
        users=users,
        questions=questions.dropDuplicates(["id"]),
        replies=replies.dropDuplicates(["id"]),
        **dict(zip(LINKS, links)),
    )


def left_out(forum: Forum, valid: Forum) -> DataFrame:
    """Ids and links of ``forum`` without any row in ``valid``: ``table_name, id, user_id, question_id``."""
    nothing = F.lit(None).cast("bigint")
    gone = {table: _having(forum.table(table).select("id"), "id", valid.table(table), "left_anti") for table in ENTITIES}
    for table in LINKS:
        links = forum.table(table).select("user_id", "question_id")
        gone[table] = _having(links, "user_id", valid.users, "left_anti").union(
            _having(links, "question_id", valid.questions, "left_anti")
        )
    parts = []
    for table, rows in gone.items():
        columns = [F.col(c) if c in rows.columns else nothing.alias(c) for c in ("id", "user_id", "question_id")]
        parts.append(rows.distinct().select(F.lit(table).alias("table_name"), *columns))
    return reduce(DataFrame.unionByName, parts)


LEFT_OUT_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL),
q AS (
  SELECT DISTINCT id FROM questions
  WHERE id IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL AND author_id IN (FROM u)
), r AS (
  SELECT DISTINCT id, parent_reply_id AS p FROM replies
  WHERE id IS NOT NULL AND body IS NOT NULL AND question_id IN (FROM q) AND user_id IN (FROM u)
), bad(id) AS (
  SELECT id FROM r WHERE p IS NOT NULL AND p NOT IN (SELECT id FROM r)
  UNION
  SELECT r.id FROM r JOIN bad ON r.p = bad.id
)
SELECT DISTINCT 'users' AS table_name, id, NULL::BIGINT AS user_id, NULL::BIGINT AS question_id
FROM users WHERE id IS NULL OR id NOT IN (FROM u)
UNION ALL
SELECT DISTINCT 'questions', id, NULL, NULL FROM questions WHERE id IS NULL OR id NOT IN (FROM q)
UNION ALL
SELECT DISTINCT 'replies', id, NULL, NULL FROM replies
WHERE id IS NULL OR id NOT IN (SELECT id FROM r) OR id IN (SELECT id FROM bad)
UNION ALL
SELECT DISTINCT 'question_follows', NULL::BIGINT, user_id, question_id FROM question_follows
WHERE (user_id IN (FROM u) AND question_id IN (FROM q)) IS NOT TRUE
UNION ALL
SELECT DISTINCT 'question_likes', NULL::BIGINT, user_id, question_id FROM question_likes
WHERE (user_id IN (FROM u) AND question_id IN (FROM q)) IS NOT TRUE
"""
