"""Applying change batches: appends, inserts with new ids, updates by id, saves.

Each function takes the stored table(s) and a batch and returns the table
after the change; nothing is written here (see ``threadfold.plans.writes``
for the jobs that audit and publish snapshots). Semantics:

* a batch row with a null ``id`` inserts a new entity; inserts get the ids
  following the largest stored id, in ``seq`` order;
* a row with a stored ``id`` updates it: per id the highest ``seq`` wins and
  replaces every non-key column of every stored row with that id, nulls
  included (so a reply's parent can be set back to null);
* a row with an id that is not stored is ignored, never inserted;
* rows sharing ``seq`` are one change delivered twice and count once;
* updates see only rows stored before the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold import schema as S
from threadfold.functions.ids import assign_dense_ids, max_id, overwrite_latest
from threadfold.functions.keys import all_ids
from threadfold.sources.tables import Forum, conform


def append_links(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored link rows plus every batch row; repeats are kept on both sides."""
    return conform(stored, S.QUESTION_LIKES).unionByName(conform(batch, S.QUESTION_LIKES))


def _value_columns(table: str) -> list[str]:
    return [c for c in S.columns(table) if c != "id"]


def update_by_id(stored: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Overwrite stored rows with the latest change for their id."""
    return overwrite_latest(conform(stored, S.SCHEMAS[table]), changes, _value_columns(table))


def numbered_rows(changes: DataFrame, offset: int, table: str) -> DataFrame:
    """Distinct null-id changes with ids ``offset`` + 1, + 2, ... by ``seq``, which is kept."""
    inserts = changes.where(F.col("id").isNull()).dropDuplicates(["seq"])
    return assign_dense_ids(inserts.drop("id"), "seq", offset).select("seq", *S.columns(table))


def new_rows(changes: DataFrame, offset: int, table: str) -> DataFrame:
    """Distinct null-id changes as new rows with ids ``offset`` + 1, + 2, ... by ``seq``."""
    return numbered_rows(changes, offset, table).select(*S.columns(table))


def receipts(stored: DataFrame, changes: DataFrame, numbered: DataFrame, table: str) -> DataFrame:
    """What became of each change of a batch: ``table_name, seq, action, row_id``.

    ``numbered`` holds the batch's inserts under their new ids. A change to a
    stored id counts as an update even if a later one overwrites it; one to an
    unknown id is ignored and has no row.
    """
    known = all_ids(stored).select("id", F.col("id").alias("row_id"))
    named = changes.where(F.col("id").isNotNull()).select("seq", "id").dropDuplicates(["seq"])
    updates = named.join(known, "id", "left").select(
        "seq", F.when(F.col("row_id").isNull(), "ignored").otherwise("updated").alias("action"), "row_id"
    )
    inserts = numbered.select("seq", F.lit("inserted").alias("action"), F.col("id").alias("row_id"))
    return updates.unionByName(inserts).select(F.lit(table).alias("table_name"), "seq", "action", "row_id")


def insert_with_ids(stored: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Stored rows unchanged plus one new row per distinct insert."""
    offset = max_id(stored)
    return conform(stored, S.SCHEMAS[table]).unionByName(new_rows(changes, offset, table))


def save_batch(stored: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Update existing ids, insert null-id rows under new ids, ignore unknown ids."""
    offset = max_id(stored)
    return update_by_id(stored, changes, table).unionByName(new_rows(changes, offset, table))


def author_lookup(users: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per exact name pair, the smallest user id holding it.

    With ``names`` (``fname, lname``), only users holding one of those pairs
    are grouped, so resolving a batch of drafts does not shuffle every user.
    """
    named = users.where(F.col("fname").isNotNull() & F.col("lname").isNotNull())
    if names is not None:
        named = named.join(names.select("fname", "lname"), ["fname", "lname"], "left_semi")
    return named.groupBy("fname", "lname").agg(F.min("id").alias("author_id"))


def resolve_drafts(forum: Forum, drafts: DataFrame) -> DataFrame:
    """Drafted questions with an author id resolved by exact name and a new question id.

    One row per distinct ``seq``: ``seq, id, title, body, author_id``. A name
    shared by several users resolves to the smallest id; a name that matches
    nobody, or a null name part, leaves ``author_id`` null. Ids are assigned
    in ``seq`` order either way.
    """
    unique = drafts.dropDuplicates(["seq"])
    lookup = author_lookup(forum.users, unique.select("fname", "lname"))
    resolved = unique.join(lookup, ["fname", "lname"], "left")
    offset = max_id(forum.questions)
    return assign_dense_ids(resolved, "seq", offset).select(
        "seq", "id", "title", "body", "author_id"
    )


def missing_draft_values(users: DataFrame, drafts: DataFrame) -> DataFrame:
    """Required question columns that each draft would leave null: ``seq, column_name, fname, lname``."""
    unique = drafts.dropDuplicates(["seq"])
    named = unique.join(author_lookup(users, unique), ["fname", "lname"], "left")
    missing = F.array(*[F.when(F.col(c).isNull(), c) for c in ("title", "body", "author_id")])
    return named.select("seq", F.explode(F.array_compact(missing)).alias("column_name"), "fname", "lname")


MISSING_DRAFT_VALUES_SQL = """
WITH d AS (
  SELECT DISTINCT seq, title, body, fname, lname,
         EXISTS (SELECT 1 FROM users u WHERE u.fname = q.fname AND u.lname = q.lname AND u.id IS NOT NULL) AS known
  FROM question_drafts q
)
SELECT seq, 'title' AS column_name, fname, lname FROM d WHERE title IS NULL
UNION ALL SELECT seq, 'body', fname, lname FROM d WHERE body IS NULL
UNION ALL SELECT seq, 'author_id', fname, lname FROM d WHERE NOT known
"""
RECEIPTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, seq,
       CASE WHEN id IS NULL THEN 'inserted' WHEN id IN (SELECT id FROM {table} WHERE id IS NOT NULL) THEN 'updated'
            ELSE 'ignored' END AS action,
       CASE WHEN id IS NULL THEN (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (PARTITION BY id ORDER BY seq)
            WHEN id IN (SELECT id FROM {table} WHERE id IS NOT NULL) THEN id END AS row_id
FROM (SELECT DISTINCT seq, id FROM {batch})
"""
    for table, batch in [("users", "user_changes"), ("questions", "question_changes"), ("replies", "reply_changes")]
)
INSERT_USERS_WITH_IDS_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS m FROM users),
ins AS (SELECT DISTINCT seq, fname, lname FROM user_changes WHERE id IS NULL)
SELECT id, fname, lname FROM users
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY ins.seq) AS id, ins.fname, ins.lname FROM ins, m
"""
UPDATE_QUESTIONS_BY_ID_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM question_changes WHERE id IS NOT NULL
), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT q.id,
       CASE WHEN l.id IS NULL THEN q.title ELSE l.title END AS title,
       CASE WHEN l.id IS NULL THEN q.body ELSE l.body END AS body,
       CASE WHEN l.id IS NULL THEN q.author_id ELSE l.author_id END AS author_id
FROM questions q LEFT JOIN latest l ON l.id = q.id
"""
SAVE_USERS_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS m FROM users),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM user_changes WHERE id IS NOT NULL
), latest AS (SELECT * FROM ranked WHERE rn = 1),
ins AS (SELECT DISTINCT seq, fname, lname FROM user_changes WHERE id IS NULL)
SELECT u.id,
       CASE WHEN l.id IS NULL THEN u.fname ELSE l.fname END AS fname,
       CASE WHEN l.id IS NULL THEN u.lname ELSE l.lname END AS lname
FROM users u LEFT JOIN latest l ON l.id = u.id
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY ins.seq) AS id, ins.fname, ins.lname FROM ins, m
"""
SAVE_QUESTIONS_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS m FROM questions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM question_changes WHERE id IS NOT NULL
), latest AS (SELECT * FROM ranked WHERE rn = 1),
ins AS (SELECT DISTINCT seq, title, body, author_id FROM question_changes WHERE id IS NULL)
SELECT q.id,
       CASE WHEN l.id IS NULL THEN q.title ELSE l.title END AS title,
       CASE WHEN l.id IS NULL THEN q.body ELSE l.body END AS body,
       CASE WHEN l.id IS NULL THEN q.author_id ELSE l.author_id END AS author_id
FROM questions q LEFT JOIN latest l ON l.id = q.id
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY ins.seq) AS id, ins.title, ins.body, ins.author_id
FROM ins, m
"""
SAVE_REPLIES_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS m FROM replies),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM reply_changes WHERE id IS NOT NULL
), latest AS (SELECT * FROM ranked WHERE rn = 1),
ins AS (
  SELECT DISTINCT seq, body, question_id, parent_reply_id, user_id
  FROM reply_changes WHERE id IS NULL
)
SELECT r.id,
       CASE WHEN l.id IS NULL THEN r.body ELSE l.body END AS body,
       CASE WHEN l.id IS NULL THEN r.question_id ELSE l.question_id END AS question_id,
       CASE WHEN l.id IS NULL THEN r.parent_reply_id ELSE l.parent_reply_id END AS parent_reply_id,
       CASE WHEN l.id IS NULL THEN r.user_id ELSE l.user_id END AS user_id
FROM replies r LEFT JOIN latest l ON l.id = r.id
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY ins.seq) AS id,
       ins.body, ins.question_id, ins.parent_reply_id, ins.user_id
FROM ins, m
"""
INSERT_QUESTIONS_BY_AUTHOR_NAME_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS m FROM questions),
d AS (SELECT DISTINCT seq, title, body, fname, lname FROM question_drafts),
a AS (
  SELECT fname, lname, min(id) AS author_id FROM users
  WHERE fname IS NOT NULL AND lname IS NOT NULL GROUP BY fname, lname
)
SELECT d.seq, m.m + row_number() OVER (ORDER BY d.seq) AS id, d.title, d.body, a.author_id
FROM d CROSS JOIN m
LEFT JOIN a ON a.fname = d.fname AND a.lname = d.lname
"""
APPEND_LIKES_SQL = """
SELECT user_id, question_id FROM question_likes
UNION ALL
SELECT user_id, question_id FROM like_batch
"""
APPEND_FOLLOWS_SQL = """
SELECT user_id, question_id FROM question_follows
UNION ALL
SELECT user_id, question_id FROM follow_batch
"""
