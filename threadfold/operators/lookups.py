"""Keyed lookups: primary keys, names, authors and question membership.

Each lookup takes a forum table and an optional key selection (see
``threadfold.functions.keys.pick``) and returns the stored rows unchanged:
repeated rows stay, nulls stay, and text is never normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadfold import schema as S
from threadfold.functions.keys import ALL, pick, pick_pairs
from threadfold.sources.tables import Forum


def scan_all(forum: Forum, table: str) -> DataFrame:
    """Every stored row of one forum table, in declared column order."""
    return forum.table(table).select(*S.columns(table))


def find_by_id(forum: Forum, table: str, keys=ALL) -> DataFrame:
    """Primary-key lookup in ``users``, ``questions`` or ``replies``."""
    if table not in S.PRIMARY_KEYS:
        raise ValueError(f"{table} has no primary key")
    return pick(scan_all(forum, table), "id", keys)


def users_by_name(forum: Forum, names) -> DataFrame:
    """Users whose first and last name both equal a requested pair exactly.

    ``names`` is a DataFrame with ``fname`` and ``lname`` or a few
    ``(fname, lname)`` tuples; a pair with a null part matches nothing.
    Output: the requested pair, then the matching user's id.
    """
    users = forum.users.select("fname", "lname", "id")
    return pick_pairs(users, ["fname", "lname"], names).select("fname", "lname", "id")


def questions_by_author(forum: Forum, keys=ALL) -> DataFrame:
    """Questions each requested user asked; ``author_id`` carries the key."""
    return pick(scan_all(forum, "questions"), "author_id", keys)


def replies_by_user(forum: Forum, keys=ALL) -> DataFrame:
    """Replies each requested user wrote; ``user_id`` carries the key."""
    return pick(scan_all(forum, "replies"), "user_id", keys)


def replies_by_question(forum: Forum, keys=ALL) -> DataFrame:
    """Every reply of each requested question, at any depth, as a flat list."""
    return pick(scan_all(forum, "replies"), "question_id", keys)


# Reference SQL for the all-keys forms, over views named like the tables.
LOAD_USERS_SQL = "SELECT id, fname, lname FROM users"
LOAD_QUESTIONS_SQL = "SELECT id, title, body, author_id FROM questions"
LOAD_REPLIES_SQL = "SELECT id, body, question_id, parent_reply_id, user_id FROM replies"
LOAD_QUESTION_FOLLOWS_SQL = "SELECT user_id, question_id FROM question_follows"
LOAD_QUESTION_LIKES_SQL = "SELECT user_id, question_id FROM question_likes"
PROJECT_QUESTION_CHANGES_SQL = "SELECT id, title, body, author_id FROM question_changes"
USERS_BY_DRAFT_NAMES_SQL = """
SELECT u.fname, u.lname, u.id
FROM users u
JOIN (SELECT DISTINCT fname, lname FROM question_drafts
      WHERE fname IS NOT NULL AND lname IS NOT NULL) d
  ON u.fname = d.fname AND u.lname = d.lname
"""
QUESTIONS_BY_AUTHOR_SQL = (
    "SELECT id, title, body, author_id FROM questions WHERE author_id IS NOT NULL"
)
REPLIES_BY_USER_SQL = (
    "SELECT id, body, question_id, parent_reply_id, user_id FROM replies WHERE user_id IS NOT NULL"
)
REPLIES_BY_QUESTION_SQL = (
    "SELECT id, body, question_id, parent_reply_id, user_id FROM replies "
    "WHERE question_id IS NOT NULL"
)
