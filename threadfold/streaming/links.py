"""Counts per question that stay current while new likes or follows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold import schema as S
from threadfold.functions.keys import all_ids
from threadfold.functions.steps import stored
from threadfold.operators.metrics import link_counts
from threadfold.sources.files import hadoop_fs
from threadfold.sources.snapshots import committed_attempt, publish
from threadfold.sources.tables import table_path
from threadfold.streaming.landing import batch_stream, run_until_caught_up


def _latest(spark: SparkSession, folder: str) -> str | None:
    """The last committed snapshot below ``folder``, whose subfolders are numbered batches."""
    fs, path, _ = hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    done = (committed_attempt(spark, f"{folder}/{name}") for name in sorted(names, reverse=True))
    return next((found for found in done if found), None)


def stream_counts(
    spark: SparkSession,
    links: DataFrame,
    questions: DataFrame,
    landing: str,
    location: str,
    count_col: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per stored question: stored plus streamed link rows, 0 when none.

    Spark keeps the streamed counts as the state of the query. After each
    micro-batch, the new totals of all questions that the stream has touched
    are published at ``location``. The stored tables are counted anew by every
    run, so the result follows their changes as well.
    """
    ids = all_ids(questions).withColumnRenamed("id", "question_id")
    before = ids.join(link_counts(links, "before"), "question_id", "left")
    before = stored(before.select("question_id", F.coalesce("before", F.lit(0)).alias("before")))
    totals = f"{location}/totals"

    def announce(streamed: DataFrame, batch: int) -> None:
        known = streamed.join(before, "question_id", "left")
        total = (F.col("streamed") + F.coalesce("before", F.lit(0))).alias(count_col)
        publish(spark, f"{totals}/{batch:012d}", {"counts": known.select("question_id", "streamed", total)})

    streamed = link_counts(batch_stream(spark, landing, S.QUESTION_LIKES, files_per_trigger), "streamed")
    run_until_caught_up(
        streamed.writeStream.outputMode("complete").foreachBatch(announce)
        .option("checkpointLocation", f"{location}/checkpoint")
    )
    latest = _latest(spark, totals)
    if latest is None:
        return before.select("question_id", F.col("before").alias(count_col))
    added = spark.read.parquet(table_path(latest, "counts")).select("question_id", "streamed")
    total = F.col("before") + F.coalesce("streamed", F.lit(0))
    return before.join(added, "question_id", "left").select("question_id", total.alias(count_col))


STREAMING_LIKE_COUNTS_SQL = """
WITH l AS (
  SELECT question_id FROM question_likes UNION ALL SELECT question_id FROM like_batch
)
SELECT q.id AS question_id, count(l.question_id) AS num_likes
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
LEFT JOIN l ON l.question_id = q.id
GROUP BY q.id
"""
STREAMING_FOLLOW_COUNTS_SQL = """
WITH f AS (
  SELECT question_id FROM question_follows UNION ALL SELECT question_id FROM follow_batch
)
SELECT q.id AS question_id, count(f.question_id) AS num_followers
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
LEFT JOIN f ON f.question_id = q.id
GROUP BY q.id
"""
STREAMING_APPEND_LIKES_SQL = """
SELECT user_id, question_id FROM question_likes
UNION ALL
SELECT user_id, question_id FROM like_batch
"""
STREAMING_MOST_LIKED_SQL = """
WITH l AS (
  SELECT question_id FROM question_likes UNION ALL SELECT question_id FROM like_batch
)
SELECT q.id, q.title, q.body, q.author_id, c.num_likes
FROM (SELECT DISTINCT id, title, body, author_id FROM questions) q
JOIN (SELECT question_id, count(*) AS num_likes FROM l GROUP BY question_id) c
  ON c.question_id = q.id
ORDER BY c.num_likes DESC, q.id ASC
LIMIT 10
"""
