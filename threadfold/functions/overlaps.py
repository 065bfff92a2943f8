"""Finding sets with many common members without forming all pairs of a member's sets.

Each set lists its members from rare to common. If a pair's first common
member has few members left behind it in either list, the two can't share
many. So only rare members bring sets together, and the most common ones,
which are in very many sets, hardly ever do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadfold.functions.ids import rank_within
from threadfold.session import ensure_checkpoint_dir


def ranked_members(links: DataFrame) -> DataFrame:
    """Distinct (owner, member) with the owner's ``size`` and ``rest``, the members behind this one in its list."""
    ensure_checkpoint_dir(links.sparkSession)
    common = links.groupBy("member").agg(F.count("*").alias("_common"))
    sizes = links.groupBy("owner").agg(F.count("*").alias("size"))
    placed = rank_within(links.join(common, "member"), "owner", [F.col("_common").asc(), F.col("member").asc()], "_rank")
    return placed.join(sizes, "owner").select("owner", "member", "size", (F.col("size") - F.col("_rank")).alias("rest")).checkpoint()


def pairs_by_member(left: DataFrame, right: DataFrame, possible: Column) -> DataFrame:
    """Distinct pairs of owners with a common member for which ``possible`` holds: (small, large), by size, then id.

    Both sides are ranked members; ``possible`` speaks of their columns as
    ``l.`` and ``r.``, and ``most`` is how many members the two can share if
    this is their first.
    """
    most = F.least("l.rest", "r.rest") + 1
    found = left.alias("l").join(right.alias("r"), F.col("l.member") == F.col("r.member")).withColumn("most", most)
    sides = F.struct("l.size", "l.owner"), F.struct("r.size", "r.owner")
    found = found.where((F.col("l.owner") != F.col("r.owner")) & possible)
    return found.select(F.least(*sides)["owner"].alias("small"), F.greatest(*sides)["owner"].alias("large")).distinct()


def count_common(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs with the number of members both have: (small, large, common). Lists only the members of the smaller set."""
    small = links.select(F.col("owner").alias("small"), "member")
    large = links.select(F.col("owner").alias("large"), "member")
    return pairs.join(small, "small").join(large, ["large", "member"]).groupBy("small", "large").agg(F.count("*").alias("common"))
