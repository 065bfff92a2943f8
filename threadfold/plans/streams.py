"""Streaming jobs over an export folder.

Each job treats the export's batch table as the landing location of a file
stream, runs the stream until it has consumed everything available, and
returns the maintained result. Progress lives under ``spark.checkpoint.dir``
at a location fixed by the job and the export folder, so a rerun, after a
stop or when more files have landed, goes on from the last committed
micro-batch. Stored tables are read anew by every run, so results follow their
changes too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from threadfold import schema as S
from threadfold.operators import changes, rankings
from threadfold.plans.writes import SORT_KEYS
from threadfold.sources.files import qualify
from threadfold.sources.snapshots import fingerprint, publish
from threadfold.sources.tables import load_forum, read_table, table_path
from threadfold.streaming.landing import collected, stream_location
from threadfold.streaming.links import stream_counts


def _location(spark: SparkSession, root: str, job: str) -> str:
    """Where a job keeps its progress on the folder it streams from, whatever files land there."""
    key = hashlib.sha256(qualify(spark, root).encode()).hexdigest()[:16]
    return stream_location(spark, job, key)


def _counts(spark: SparkSession, root: str, job: str, table: str, batch: str, count_col: str) -> DataFrame:
    links, questions = read_table(spark, root, table), read_table(spark, root, "questions")
    return stream_counts(spark, links, questions, table_path(root, batch), _location(spark, root, job), count_col)


def streaming_like_counts(spark: SparkSession, root: str) -> DataFrame:
    """Like counts of every stored question with ``like_batch`` streamed in."""
    return _counts(spark, root, "streaming_like_counts", "question_likes", "like_batch", "num_likes")


def streaming_follow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Follower counts of every stored question with ``follow_batch`` streamed in."""
    return _counts(spark, root, "streaming_follow_counts", "question_follows", "follow_batch", "num_followers")


def streaming_most_liked(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-liked stored questions, maintained while ``like_batch`` streams in."""
    counts = _counts(spark, root, "streaming_most_liked", "question_likes", "like_batch", "num_likes")
    return rankings.top_questions(load_forum(spark, root), counts.where("num_likes > 0"), "num_likes", 10)


def _table_with_stream(spark: SparkSession, root: str, job: str, table: str, batch: str, apply) -> DataFrame:
    """Publish ``table`` with all rows applied that have arrived; nothing new gives the same snapshot again."""
    location = _location(spark, root, job)
    arrived = collected(spark, table_path(root, batch), S.SCHEMAS[batch], location)
    key = fingerprint(spark, [table_path(root, table), f"{location}/arrived"])
    result = apply(read_table(spark, root, table), arrived)
    return read_table(spark, publish(spark, f"{location}/tables/{key}", {table: result}, SORT_KEYS), table)


def streaming_append_likes(spark: SparkSession, root: str) -> DataFrame:
    """The like table with every streamed ``like_batch`` row appended once, published whole."""
    return _table_with_stream(
        spark, root, "streaming_append_likes", "question_likes", "like_batch", changes.append_links
    )


def streaming_save_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table with all streamed ``user_changes`` applied in ``seq`` order, published whole.

    New users get the ids after the largest stored one, in ``seq`` order. If
    the stored table grows or an older change arrives late, the next published
    table numbers them anew, so that an id never belongs to two users.
    """
    return _table_with_stream(
        spark, root, "streaming_save_users", "users", "user_changes",
        lambda users, arrived: changes.save_batch(users, arrived, "users"),
    )
