"""Question recommendations learned from likes and follows.

Scoring: a user's affinity to an author is the weight of their likes (1.0)
and follows (0.5) on that author's questions; a question's popularity is the
same weight summed over all users. For each stored user the recommendations
are the ``k`` stored questions they have not liked and did not ask, ordered
by the user's affinity to the question's author, then popularity, then id.

The result is exact for this score without scoring every user against every
question. Within one author every question has the same affinity, so only
that author's first ``k`` admissible questions in popularity order can
matter, and those sit at ranks ``1 .. k + m``, where m counts the author's
questions the user liked. Candidate ranks therefore cost at most ``k`` per
(user, author) pair plus one per like, never more than the author has
questions, and nothing if the user liked them all. They are looked up with an
equi-join on ``(author, rank)``, which spreads a prolific author over many
tasks. Only users whom these authors leave short of ``k`` questions need others:
the same construction over the forum-wide popularity order supplies them. Ranks within an author come
from one range-partitioned global order, and the final top ``k`` per user is
cut down in every task before it is dealt out by user, so neither a hot author nor a hot user lands on a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadfold.functions.ids import assign_dense_ids, rank_within
from threadfold.functions.keys import all_ids
from threadfold.operators.metrics import unique_questions
from threadfold.session import ensure_checkpoint_dir
from threadfold.sources.tables import Forum

# Interaction weights: a like says more about taste than a follow.
LIKE_WEIGHT = 1.0
FOLLOW_WEIGHT = 0.5


def interactions(forum: Forum) -> DataFrame:
    """Weighted likes and follows of stored questions: ``question_id, user_id, w, author_id``."""
    ensure_checkpoint_dir(forum.questions.sparkSession)
    # stored, so that Spark can split the links of a hot question in the join
    questions = unique_questions(forum).select(F.col("id").alias("question_id"), "author_id").checkpoint()
    links = forum.likes.select(
        "user_id", "question_id", F.lit(LIKE_WEIGHT).alias("w")
    ).unionByName(forum.follows.select("user_id", "question_id", F.lit(FOLLOW_WEIGHT).alias("w")))
    return links.where(F.col("user_id").isNotNull()).join(questions, "question_id", "inner")


# Ranks expanded per task in one step; longer ranges are spread over tasks first.
RANK_CHUNK = 4096


def _rank_range(df: DataFrame, keys: list[str], total: str, rank_col: str) -> DataFrame:
    """``keys`` repeated for ranks ``1 .. total``.

    A longer range is first cut into chunks of ``RANK_CHUNK`` ranks that are hashed
    over tasks, so a user with a huge range does not expand on one task.
    """
    chunk = F.lit(RANK_CHUNK)
    short = df.where(F.col(total) <= chunk).select(*keys, F.explode(F.sequence(F.lit(1).cast("bigint"), total)).alias(rank_col))
    chunks = df.where(F.col(total) > chunk).select(
        *keys,
        total,
        F.explode(F.sequence(F.lit(0), ((F.col(total) - 1) / chunk).cast("bigint"))).alias("_c"),
    ).repartition(*keys, "_c")
    first = F.col("_c") * chunk + 1
    last = F.least(F.col(total), (F.col("_c") + 1) * chunk)
    return short.union(chunks.select(*keys, F.explode(F.sequence(first, last)).alias(rank_col)))


def recommend_questions(forum: Forum, k: int = 10) -> DataFrame:
    """Up to ``k`` recommended questions per stored user.

    Output: ``user_id, question_id, rank, affinity, popularity``.
    """
    inter = interactions(forum)
    popularity = inter.groupBy("question_id").agg(F.sum("w").alias("pop"))
    scored = (
        unique_questions(forum)
        .select(F.col("id").alias("question_id"), "author_id")
        .join(popularity, "question_id", "left")
        .select("question_id", "author_id", F.coalesce("pop", F.lit(0.0)).alias("pop"))
    )
    order = [F.col("pop").desc(), F.col("question_id").asc()]
    by_author = rank_within(scored.where(F.col("author_id").isNotNull()), "author_id", order, "arank")
    overall = assign_dense_ids(scored, order, 0, "grank")

    users = all_ids(forum.users).select(F.col("id").alias("user_id"))
    liked = forum.likes.select("user_id", "question_id").distinct()
    affinity = (
        inter.where(F.col("author_id") != F.col("user_id"))
        .groupBy("user_id", "author_id")
        .agg(F.sum("w").alias("aff"))
        .join(users, "user_id", "left_semi")
    )

    # Within one ranked list the first k questions a user may be offered lie
    # at ranks 1 .. k + m, m being how many questions of that list the user
    # is excluded from; only those ranks are looked up.
    liked_by_author = (
        liked.join(by_author.select("question_id", "author_id"), "question_id")
        .groupBy("user_id", "author_id")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    # stored, so that Spark can split the pairs of a prolific author in the join
    sizes = by_author.groupBy("author_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    m = F.coalesce("m", F.lit(0))
    offers = (
        affinity.join(liked_by_author, ["user_id", "author_id"], "left")
        .join(sizes, "author_id")
        .where(F.col("n") > m)
        .select("user_id", "author_id", "aff", F.least(m + k, "n").alias("total"), (F.col("n") - m).alias("free"))
        .checkpoint()
    )
    from_authors = (
        _rank_range(offers, ["user_id", "author_id", "aff"], "total", "arank")
        .join(by_author, ["author_id", "arank"], "inner")
        .select("user_id", "question_id", "author_id", "aff", "pop")
    )

    # the forum-wide popularity order, for users whose authors have fewer than k questions left for them
    served = offers.groupBy("user_id").agg(F.sum("free").alias("free")).where(F.col("free") >= k)
    short = users.join(served, "user_id", "left_anti")
    own = unique_questions(forum).select(
        F.col("author_id").alias("user_id"), F.col("id").alias("question_id")
    )
    excluded = (
        liked.unionByName(own)
        .distinct()
        .join(short, "user_id", "left_semi")
        .join(overall.select("question_id"), "question_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    user_totals = short.join(excluded, "user_id", "left").select(
        "user_id", (F.coalesce("m", F.lit(0)) + k).alias("total")
    ).checkpoint()
    from_everyone = (
        _rank_range(user_totals, ["user_id"], "total", "grank")
        .join(overall, "grank", "inner")
        .select("user_id", "question_id", "author_id", F.lit(0.0).alias("aff"), "pop")
    )

    candidates = (
        from_authors.unionByName(from_everyone)
        .where(~F.col("author_id").eqNullSafe(F.col("user_id")))
        .join(liked, ["user_id", "question_id"], "left_anti")
        .groupBy("user_id", "question_id")
        .agg(F.max("aff").alias("aff"), F.max("pop").alias("pop"))
    )
    # Spark keeps k rows per user in every task before it brings a user's rows together
    best = Window.partitionBy("user_id").orderBy(F.col("aff").desc(), F.col("pop").desc(), F.col("question_id").asc())
    top = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.select(
        "user_id",
        "question_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("aff").alias("affinity"),
        F.col("pop").alias("popularity"),
    )
