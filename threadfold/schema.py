"""Declared schemas of the forum tables and of the change batches.

Every reader applies these schemas explicitly; nothing is inferred from the
files. The constraint lists below drive the integrity audits.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(("id", _L), ("fname", _S), ("lname", _S))
QUESTIONS = _struct(("id", _L), ("title", _S), ("body", _S), ("author_id", _L))
REPLIES = _struct(
    ("id", _L), ("body", _S), ("question_id", _L), ("parent_reply_id", _L), ("user_id", _L)
)
QUESTION_FOLLOWS = _struct(("user_id", _L), ("question_id", _L))
QUESTION_LIKES = _struct(("user_id", _L), ("question_id", _L))

USER_CHANGES = _struct(("seq", _L), *[(f.name, f.dataType) for f in USERS.fields])
QUESTION_CHANGES = _struct(("seq", _L), *[(f.name, f.dataType) for f in QUESTIONS.fields])
REPLY_CHANGES = _struct(("seq", _L), *[(f.name, f.dataType) for f in REPLIES.fields])
QUESTION_DRAFTS = _struct(("seq", _L), ("title", _S), ("body", _S), ("fname", _S), ("lname", _S))
LIKE_BATCH = QUESTION_LIKES
FOLLOW_BATCH = QUESTION_FOLLOWS

# The five stored tables of a forum, in load order.
ENTITY_TABLES = ("users", "questions", "replies")
LINK_TABLES = ("question_follows", "question_likes")
FORUM_TABLES = ("users", "questions", "question_follows", "replies", "question_likes")

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "questions": QUESTIONS,
    "replies": REPLIES,
    "question_follows": QUESTION_FOLLOWS,
    "question_likes": QUESTION_LIKES,
    "user_changes": USER_CHANGES,
    "question_changes": QUESTION_CHANGES,
    "reply_changes": REPLY_CHANGES,
    "question_drafts": QUESTION_DRAFTS,
    "like_batch": LIKE_BATCH,
    "follow_batch": FOLLOW_BATCH,
    "held_likes": QUESTION_LIKES,
}

# Columns declared NOT NULL, per table, in schema order.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("id", "fname", "lname"),
    "questions": ("id", "title", "body", "author_id"),
    "question_follows": ("user_id", "question_id"),
    "replies": ("id", "body", "question_id", "user_id"),
    "question_likes": ("user_id", "question_id"),
}

# Tables keyed by a primary `id` column.
PRIMARY_KEYS: dict[str, str] = {"users": "id", "questions": "id", "replies": "id"}

# Foreign keys as (child table, child column, parent table); the parent column is `id`.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("questions", "author_id", "users"),
    ("question_follows", "user_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("replies", "question_id", "questions"),
    ("replies", "parent_reply_id", "replies"),
    ("replies", "user_id", "users"),
    ("question_likes", "user_id", "users"),
    ("question_likes", "question_id", "questions"),
)


def columns(table: str) -> list[str]:
    """Column names of a table or batch, in declared order."""
    return SCHEMAS[table].fieldNames()


def entity_schema(table: str) -> T.StructType:
    """Schema of the entity a change batch targets (the batch minus `seq`)."""
    return SCHEMAS[table]
