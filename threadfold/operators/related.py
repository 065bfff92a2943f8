"""Questions and accounts that have much in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.graph import linked_groups
from threadfold.functions.ids import top_k_per_group
from threadfold.functions.overlaps import count_common, pairs_by_member, ranked_members
from threadfold.sources.tables import Forum


def related_questions(forum: Forum, k: int = 5, least: int = 2, hubs: int = 50) -> DataFrame:
    """Per stored question, the ``k`` others that share the most followers: ``question_id, related_id, common_followers, rank``.

    Repeated follows count once, pairs need ``least`` common followers, and
    ties go to the smaller id. Common followers with the ``hubs`` most followed
    questions are counted first. The k-th best of these is a bar for the rest:
    another pair is only counted if it can still reach that of either question.
    """
    stored = forum.questions.select(F.col("id").alias("question_id"))
    follows = forum.follows.join(stored, "question_id", "left_semi")
    links = follows.select(F.col("question_id").alias("owner"), F.col("user_id").alias("member")).distinct()
    members = ranked_members(links)
    popular = members.groupBy("owner").agg(F.first("size").alias("size")).orderBy(F.desc("size"), "owner").limit(hubs)
    popular = popular.select("owner").checkpoint()
    by_hub = members.join(F.broadcast(popular), "owner").select("member", F.col("owner").alias("related_id"))
    with_hubs = (
        members.join(by_hub, "member").where("owner <> related_id")
        .groupBy(F.col("owner").alias("question_id"), "related_id").agg(F.count("*").alias("n")).checkpoint()
    )
    # at most one value per hub and question
    kth = F.get(F.sort_array(F.collect_list("n"), False), k - 1)
    bars = with_hubs.groupBy(F.col("question_id").alias("owner")).agg(kth.alias("bar"))
    others = members.join(F.broadcast(popular), "owner", "left_anti").join(bars, "owner", "left")
    others = others.withColumn("bar", F.greatest(F.lit(least), F.coalesce("bar", F.lit(least)))).where(F.col("rest") + 1 >= least)
    pairs = pairs_by_member(others, others, F.col("most") >= F.least("l.bar", "r.bar"))
    rest = count_common(pairs, links)
    from_hubs = with_hubs.join(F.broadcast(popular), with_hubs["question_id"] == popular["owner"], "left_anti")
    counts = (
        with_hubs.union(from_hubs.select("related_id", "question_id", "n"))
        .union(rest.select("small", "large", "common")).union(rest.select("large", "small", "common"))
        .where(F.col("n") >= least)
    )
    best = top_k_per_group(counts, "question_id", [F.desc("n"), F.asc("related_id")], k)
    return best.select("question_id", "related_id", F.col("n").alias("common_followers"), "rank")


def like_rings(likes: DataFrame, min_likes: int = 5) -> DataFrame:
    """Groups of accounts that like nearly the same questions: ``user_id, ring_id, ring_size``.

    Two accounts are twins if each likes ``min_likes`` questions and they share
    at least four fifths of the questions that either likes. A ring holds all
    accounts linked by twins; its id is the smallest account in it. Accounts
    without twins are left out, repeated likes count once. Accounts with
    exactly the same likes are compared with others as one.
    """
    links = likes.select(F.col("user_id").alias("owner"), F.col("question_id").alias("member")).distinct()
    prints = links.groupBy("owner").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("member")).alias("h1"), F.bit_xor(F.xxhash64(F.lit(1), "member")).alias("h2")
    ).where(F.col("n") >= min_likes)
    same = ["n", "h1", "h2"]
    alike = prints.join(prints.groupBy(*same).agg(F.min("owner").alias("first")), same).select("owner", "first").checkpoint()
    firsts = alike.select(F.col("first").alias("owner")).distinct()
    members = ranked_members(links.join(firsts, "owner", "left_semi"))
    # four fifths of the union are 4/9 of both sizes added up
    needed = 4 * (F.col("l.size") + F.col("r.size"))
    rare = members.where("5 * (rest + 1) >= 4 * size")
    pairs = count_common(pairs_by_member(rare, rare, 9 * F.col("most") >= needed), members)
    sizes = members.select("owner", "size").distinct()
    twins = (
        pairs.join(sizes.toDF("small", "small_size"), "small").join(sizes.toDF("large", "large_size"), "large")
        .where("9 * common >= 4 * (small_size + large_size)")
    )
    copies = alike.where("owner <> first").select("owner", "first")
    rings = linked_groups(twins.select("small", "large").union(copies).toDF("a", "b"))
    counts = rings.groupBy("root").agg(F.count("*").alias("ring_size"))
    return rings.join(counts, "root").select(F.col("node").alias("user_id"), F.col("root").alias("ring_id"), "ring_size")


RELATED_QUESTIONS_SQL = """
WITH f AS (SELECT DISTINCT question_id, user_id FROM question_follows WHERE question_id IN (SELECT id FROM questions)),
pairs AS (
  SELECT a.question_id, b.question_id AS related_id, count(*) AS common_followers
  FROM f a JOIN f b ON a.user_id = b.user_id AND a.question_id <> b.question_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT question_id, related_id, common_followers,
       CAST(row_number() OVER (PARTITION BY question_id ORDER BY common_followers DESC, related_id) AS INT) AS rank
FROM pairs QUALIFY rank <= 5
"""
LIKE_RINGS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT user_id, question_id FROM (SELECT * FROM question_likes UNION ALL SELECT * FROM held_likes)
),
s AS (SELECT user_id, count(*) AS n FROM l GROUP BY user_id HAVING count(*) >= 5),
twins AS (
  SELECT a.user_id AS a, b.user_id AS b
  FROM l a JOIN l b ON a.question_id = b.question_id AND a.user_id <> b.user_id
  JOIN s x ON x.user_id = a.user_id JOIN s y ON y.user_id = b.user_id
  GROUP BY a.user_id, b.user_id, x.n, y.n HAVING 5 * count(*) >= 4 * (x.n + y.n - count(*))
),
reach AS (SELECT a, b FROM twins UNION SELECT r.a, t.b FROM reach r JOIN twins t ON r.b = t.a),
rings AS (SELECT a AS user_id, least(a, min(b)) AS ring_id FROM reach GROUP BY a)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM rings
"""
