"""Jobs that apply a batch to an export and publish the new table as a snapshot.

Each job reads the stored table and its batch, computes the next state,
audits it, and publishes the table together with a ``violations`` table
into a snapshot folder under ``spark.checkpoint.dir`` (see
``threadfold.sources.snapshots``). The inputs are never modified. The
snapshot location is derived from the job and a fingerprint of the input
files, so a rerun after a stop yields the same committed snapshot and never
appends a row twice. The returned DataFrame reads the published table back.

Every published table is complete and plain Parquet, so any Parquet reader can
use it, and the folder can be the input of the next job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold import schema as S
from threadfold.operators import changes, integrity, validity
from threadfold.session import ensure_checkpoint_dir
from threadfold.functions.ids import max_id
from threadfold.sources.snapshots import committed_attempt, fingerprint, publish, snapshot_location
from threadfold.sources.tables import load_forum, read_table, table_path

log = logging.getLogger(__name__)

# Column that each published table is sorted by within its files, for row-group skipping.
SORT_KEYS = {
    "users": "id",
    "questions": "id",
    "replies": "id",
    "question_likes": "question_id",
    "question_follows": "question_id",
}


def _location(spark: SparkSession, root: str, job: str, inputs: list[str]) -> str:
    paths = [table_path(root, name) for name in inputs]
    return snapshot_location(spark, job, fingerprint(spark, paths, job))


def _published(spark: SparkSession, location: str, table: str) -> DataFrame | None:
    """The table of the snapshot committed at ``location``, if there is one."""
    done = committed_attempt(spark, location)
    return None if done is None else read_table(spark, done, table)


def _publish_table(
    spark: SparkSession,
    root: str,
    job: str,
    inputs: list[str],
    table: str,
    result: DataFrame,
    violations: DataFrame,
    **reports: DataFrame,
) -> DataFrame:
    """Audit the new state of ``table``, then publish it with the audit's result and other reports."""
    location = _location(spark, root, job, inputs)
    done = _published(spark, location, table)
    if done is not None:
        return done
    ensure_checkpoint_dir(spark)
    violations = violations.checkpoint()
    found = violations.count()
    if found:
        log.warning("%s: publishing %s with %d violation rows", job, table, found)
    folder = publish(spark, location, {"violations": violations, **reports, table: result}, sort_keys=SORT_KEYS)
    return read_table(spark, folder, table)


def _new_link_violations(spark: SparkSession, root: str, batch_name: str, table: str) -> DataFrame:
    """Dangling references added by a batch of links, reported against the link table."""
    forum = load_forum(spark, root)
    batch = read_table(spark, root, batch_name)
    refs = tuple(r for r in S.REFERENCES if r[0] == table)
    return integrity.check_foreign_keys(forum.with_tables(**{table: batch}), refs)


def _append(spark: SparkSession, root: str, job: str, table: str, batch: str) -> DataFrame:
    """Publish a link table with all rows of a batch added."""
    rows = changes.append_links(read_table(spark, root, table), read_table(spark, root, batch))
    violations = _new_link_violations(spark, root, batch, table)
    return _publish_table(spark, root, job, [table, batch, "users", "questions"], table, rows, violations)


def append_likes(spark: SparkSession, root: str) -> DataFrame:
    """The like table after appending ``like_batch``, published as a snapshot."""
    return _append(spark, root, "append_likes", "question_likes", "like_batch")


def append_follows(spark: SparkSession, root: str) -> DataFrame:
    """The follow table after appending ``follow_batch``, published as a snapshot."""
    return _append(spark, root, "append_follows", "question_follows", "follow_batch")


def _save(spark: SparkSession, root: str, job: str, table: str, batch: str, mode: str) -> DataFrame:
    """Apply one change batch to one entity table and publish it, with ``receipts`` of what became of each change."""
    ensure_checkpoint_dir(spark)
    inputs = list(S.FORUM_TABLES) + [batch]
    done = _published(spark, _location(spark, root, job, inputs), table)
    if done is not None:
        return done
    forum = load_forum(spark, root)
    stored = forum.table(table)
    change_rows = read_table(spark, root, batch)
    empty = change_rows.limit(0)
    inserts = change_rows if mode != "update" else empty
    updates = change_rows if mode != "insert" else empty
    numbered = changes.numbered_rows(inserts, max_id(stored), table).checkpoint(eager=True)
    result = changes.update_by_id(stored, updates, table).unionByName(numbered.select(*S.columns(table)))
    after = forum.with_tables(**{table: result})
    violations = integrity.audit_table(after, table)
    receipts = changes.receipts(stored, updates, numbered, table)
    return _publish_table(spark, root, job, inputs, table, result, violations, receipts=receipts)


def insert_users_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Users after inserting the null-id changes under new ids, published as a snapshot."""
    return _save(spark, root, "insert_users_with_ids", "users", "user_changes", "insert")


def update_questions_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Questions after applying the latest change per stored id, published as a snapshot."""
    return _save(spark, root, "update_questions_by_id", "questions", "question_changes", "update")


def save_users(spark: SparkSession, root: str) -> DataFrame:
    """Users after the change batch (updates and inserts), audited and published."""
    return _save(spark, root, "save_users", "users", "user_changes", "save")


def save_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions after the change batch (updates and inserts), audited and published."""
    return _save(spark, root, "save_questions", "questions", "question_changes", "save")


def save_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies after the change batch (updates and inserts), audited and published."""
    return _save(spark, root, "save_replies", "replies", "reply_changes", "save")


def insert_questions_by_author_name(spark: SparkSession, root: str) -> DataFrame:
    """Drafts with resolved authors and new ids; appended to questions only if all resolve.

    If any author is unresolved, questions stay as they are, and only a
    report of the values that the drafts lack is published.
    """
    ensure_checkpoint_dir(spark)
    forum = load_forum(spark, root)
    drafts = read_table(spark, root, "question_drafts")
    resolved = changes.resolve_drafts(forum, drafts).checkpoint(eager=True)
    job, inputs = "insert_questions_by_author_name", [*S.FORUM_TABLES, "question_drafts"]
    unresolved = resolved.where(F.col("author_id").isNull()).count()
    if unresolved:
        report = changes.missing_draft_values(forum.users, drafts)
        refused = publish(spark, _location(spark, root, f"{job}-refused", inputs), {"missing_values": report})
        log.warning("%s: %d drafts without a known author, none added; see %s", job, unresolved, refused)
        return resolved
    added = resolved.select(*S.columns("questions"))
    after = forum.with_tables(questions=forum.questions.select(*S.columns("questions")).unionByName(added))
    _publish_table(spark, root, job, inputs, "questions", after.questions, integrity.audit_table(after, "questions"))
    return resolved


def clean_forum(spark: SparkSession, root: str) -> DataFrame:
    """Publish the part of the forum that keeps all constraints; returns what had to be left out.

    The snapshot holds the valid rows of all five tables, and ``left_out``
    apart from them: ``table_name, id, user_id, question_id``.
    """
    location = _location(spark, root, "clean_forum", list(S.FORUM_TABLES))
    done = committed_attempt(spark, location)
    if done is None:
        forum = load_forum(spark, root)
        valid = validity.valid_part(forum)
        tables = {name: valid.table(name) for name in S.FORUM_TABLES}
        done = publish(spark, location, {"left_out": validity.left_out(forum, valid), **tables}, sort_keys=SORT_KEYS)
    return spark.read.parquet(table_path(done, "left_out"))
