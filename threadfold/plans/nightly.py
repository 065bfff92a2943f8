"""The nightly job: apply every pending batch and publish one consistent forum snapshot.

Order of application, so that each step sees the ids the previous ones made:

1. user changes (updates, then new users under new ids);
2. question changes (their authors may be users created in step 1);
3. question drafts, resolved by author name against the users of step 1
   and numbered after the questions of step 2; the drafts are applied only
   if every author resolves, otherwise they are held back and reported;
4. reply changes;
5. like and follow batches, appended with repeats kept.

The forum after all steps is audited with the full integrity audit, and the
five tables plus the audit are written as one snapshot under one commit
marker, so readers see either the old forum or the whole new one. The
snapshot is itself an export folder of plain Parquet tables, so the next
night's run can start from it. The result is a per-table summary of it.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold import schema as S
from threadfold.operators import changes, integrity
from threadfold.session import ensure_checkpoint_dir
from threadfold.functions.ids import max_id
from threadfold.plans.writes import SORT_KEYS
from threadfold.sources.snapshots import committed_attempt, fingerprint, publish, snapshot_location
from threadfold.sources.tables import Forum, load_forum, read_table, table_path

log = logging.getLogger(__name__)

BATCHES = (
    "user_changes",
    "question_changes",
    "question_drafts",
    "reply_changes",
    "like_batch",
    "follow_batch",
)


def _entity_step(stored: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """The table after its batch; new rows are numbered once."""
    inserted = changes.new_rows(batch, max_id(stored), table).checkpoint(eager=True)
    return changes.update_by_id(stored, batch, table).unionByName(inserted)


def apply_batches(forum: Forum, batches: dict[str, DataFrame]) -> tuple[Forum, DataFrame]:
    """The forum after all batches, and the drafts held back."""
    users = _entity_step(forum.users, batches["user_changes"], "users")
    questions = _entity_step(forum.questions, batches["question_changes"], "questions")
    staged = forum.with_tables(users=users, questions=questions)
    drafts = changes.resolve_drafts(staged, batches["question_drafts"]).checkpoint(eager=True)
    held = drafts.where(F.col("author_id").isNull())
    if held.limit(1).count() == 0:
        questions = questions.unionByName(drafts.select(*S.columns("questions")))
    after = staged.with_tables(
        questions=questions,
        replies=_entity_step(forum.replies, batches["reply_changes"], "replies"),
        question_likes=changes.append_links(forum.likes, batches["like_batch"]),
        question_follows=changes.append_links(forum.follows, batches["follow_batch"]),
    )
    return after, held


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    counts = [
        read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("num_rows"))
        .select(F.lit(name).alias("table_name"), "num_rows")
        for name in S.FORUM_TABLES
    ]
    found = (
        spark.read.parquet(table_path(folder, "violations"))
        .groupBy("table_name")
        .agg(F.sum("num_rows").alias("violating_rows"), F.count(F.lit(1)).alias("violations"))
    )
    return (
        reduce(lambda a, b: a.unionByName(b), counts)
        .join(found, "table_name", "left")
        .select(
            "table_name",
            "num_rows",
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
            F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows"),
            F.lit(folder).alias("snapshot"),
        )
    )


class NewViolations(ValueError):
    """Batches would break constraints that the stored forum keeps."""


def new_violations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the audit ``after`` that are not in ``before``, or count more rows there."""
    same = [after[c].eqNullSafe(before[c]) for c in ("check", "table_name", "column_name", "key_value")]
    return after.join(before, reduce(Column.__and__, same) & (before["num_rows"] >= after["num_rows"]), "left_anti")


def apply_change_batches(
    spark: SparkSession, root: str, batch_root: str | None = None, refuse_new_violations: bool = False
) -> DataFrame:
    """Validate and apply all pending batches; publish and summarise the snapshot.

    Batches lie next to the stored tables, or in ``batch_root``. The new state
    is audited before anything is written. With ``refuse_new_violations``,
    batches that add violations raise ``NewViolations`` and nothing is published.
    """
    ensure_checkpoint_dir(spark)
    batch_root = batch_root or root
    inputs = [table_path(root, name) for name in S.FORUM_TABLES]
    inputs += [table_path(batch_root, name) for name in BATCHES]
    location = snapshot_location(spark, "apply_change_batches", fingerprint(spark, inputs))
    done = committed_attempt(spark, location)
    if done is not None and not refuse_new_violations:
        return _summary(spark, done)
    forum = load_forum(spark, root)
    batches = {name: read_table(spark, batch_root, name) for name in BATCHES}
    after, held = apply_batches(forum, batches)
    violations = integrity.integrity_audit(after).checkpoint()
    if refuse_new_violations:
        added = new_violations(integrity.integrity_audit(forum), violations).count()
        if added:
            raise NewViolations(f"the batches add {added} violations; nothing was published")
    held_count = held.count()
    if held_count:
        log.warning(
            "apply_change_batches: %d drafts have no resolvable author; all drafts held back",
            held_count,
        )
    tables = {name: after.table(name) for name in S.FORUM_TABLES}
    return _summary(spark, publish(spark, location, {**tables, "violations": violations, "held_drafts": held}, SORT_KEYS))
