"""Groups of linked nodes, and how closely they are linked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadfold.functions.steps import stored


def linked_groups(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the undirected ``edges`` (a, b) reaches: (node, root).

    Every round, a node takes the smallest root among its neighbours' and then
    its root's own root, so long chains shrink by jumps instead of steps.
    Nodes without edges don't appear.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        # what a node learns is also news to its present root
        better = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        hooked = better.groupBy(F.col("root").alias("node")).agg(F.min("near").alias("hook"))
        step = better.join(hooked, "node", "left").select("node", F.col("root").alias("old"), F.least("near", "hook").alias("root"))
        step = stored(step)
        ahead = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = step.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("old")).alias("moved"))
        jumped = stored(jumped)
        roots = jumped.select("node", "root")
        if not jumped.where("moved").limit(1).count():
            return roots


def circles(edges: DataFrame) -> DataFrame:
    """Groups in which every node reaches every other along the directed ``edges`` (a, b): (node, root).

    Only nodes in a group of at least two appear; ``root`` is the smallest.

    Every node learns the first node that reaches it and the first that it
    reaches, in an order drawn anew each round by hashing. Where both are the
    same, the node belongs to that one's group. Other groups lie wholly among
    nodes that agree in both, so only edges between such nodes stay for the
    next round. As the order is random, rounds grow with the logarithm of the
    number of nodes, also along chains.

    Tables are dealt out for every join: broadcasting them would bring each one
    to the driver in every round.
    """
    edges = edges.where("a <> b").select("a", "b").distinct()
    found = []
    while True:
        # a node without an edge in or out is in no group
        edges = stored(edges)
        inner = edges.select(F.col("b").alias("a")).distinct().join(_dealt(edges.select("a").distinct()), "a", "left_semi")
        inner = stored(inner)
        edges = edges.join(_dealt(inner), "a", "left_semi").join(_dealt(inner.toDF("b")), "b", "left_semi").select("a", "b")
        edges = stored(edges)
        if not edges.limit(1).count():
            break
        ends = _first_ends(edges, seed=len(found))
        settled = ends.where("before = after").select("node", F.col("before").alias("pivot"))
        found.append(settled)
        rest = ends.where("before <> after")
        left = edges.join(_dealt(rest.toDF("a", "before", "after")), "a")
        edges = left.join(_dealt(rest.toDF("b", "before", "after")), ["b", "before", "after"]).select("a", "b")
    if not found:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    every = reduce(DataFrame.union, found)
    groups = every.groupBy("pivot").agg(F.min("node").alias("root"), F.count("*").alias("n")).where("n > 1")
    return every.join(_dealt(groups), "pivot").select("node", "root")


def _dealt(nodes: DataFrame) -> DataFrame:
    """``nodes``, one row per key, to be joined by dealing out both sides; the other side isn't sorted, however often it has a key."""
    return nodes.hint("shuffle_hash")


def _first_ends(edges: DataFrame, seed: int) -> DataFrame:
    """For each node the first one that reaches it and the first that it reaches, itself included: (node, before, after)."""
    ways = edges.select(F.lit(True).alias("ahead"), "a", "b").union(edges.select(F.lit(False), "b", "a"))
    ways = stored(ways)
    place = lambda node: F.struct(F.xxhash64(F.lit(seed), node).alias("at"), F.col(node).alias("id"))
    first = stored(ways.select("ahead", F.col("a").alias("node")).distinct().withColumn("first", place("node")))
    while True:
        near = ways.join(_dealt(first.withColumnRenamed("node", "a")), ["ahead", "a"]).groupBy("ahead", F.col("b").alias("node")).agg(F.min("first").alias("near"))
        step = first.join(_dealt(near), ["ahead", "node"], "left").select("ahead", "node", F.col("first").alias("old"), F.least("first", "near").alias("first"))
        step = stored(step)
        # what reaches the first node reaches this one as well
        jump = step.select("ahead", F.col("node").alias("id"), F.col("first").alias("next"))
        step = step.withColumn("id", F.col("first.id")).join(_dealt(jump), ["ahead", "id"])
        step = stored(step.select("ahead", "node", F.col("next").alias("first"), (F.col("next") != F.col("old")).alias("moved")))
        first = step.select("ahead", "node", "first")
        if not step.where("moved").limit(1).count():
            break
    ends = first.groupBy("node").agg(
        F.max(F.when(F.col("ahead"), F.col("first.id"))).alias("before"), F.max(F.when(~F.col("ahead"), F.col("first.id"))).alias("after")
    )
    return stored(ends)


def core_numbers(edges: DataFrame) -> DataFrame:
    """How deep each node of the undirected ``edges`` (a, b) sits in the core: (node, core).

    ``core`` is the largest k for which the node belongs to a set whose members
    all have k neighbours in the set.
    """
    # with every edge stored both ways, both sides hold all nodes and get the same cores
    return two_sided_cores(edges.select("a", "b").union(edges.select("b", "a")))[0]


def two_sided_cores(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The core numbers of all ``a`` and of all ``b``, where ``links`` (a, b) lead from one side to the other: (node, core).

    Starting from the number of links, the sides take turns: a node's value
    falls to the largest k for which k of its neighbours have at least k, until
    nothing changes. ``support`` counts the neighbours that have at least the
    node's own value. After the first turns few values still fall, so a turn
    only takes losses off the support, and looks at all neighbours again only
    where too little is left.
    """
    links = stored(links.select("a", "b").distinct())
    degrees = stored(links.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("core")))
    here, there = "a", "b"
    cores = {here: stored(_supported(links, here, there, degrees))}
    cores[there] = stored(_supported(links, there, here, cores[here]))
    fallen = degrees.withColumnRenamed("core", "old").join(cores[there], "node").where("core < old").select("node", "old", "core")
    fallen = stored(fallen)
    while fallen.limit(1).count():
        lost = links.join(fallen.withColumnRenamed("node", there), there).groupBy(F.col(here).alias("node"), "old", F.col("core").alias("new")).agg(F.count("*").alias("n"))
        lost = lost.join(cores[here], "node").where("new < core AND core <= old").groupBy("node", "core", "support").agg(F.sum("n").alias("n"))
        lost = stored(lost.select("node", "core", (F.col("support") - F.col("n")).alias("support")))
        weak = lost.where("support < core").select("node", F.col("core").alias("old"))
        near = links.join(weak.select(F.col("node").alias(here)), here)
        again = stored(_supported(near, here, there, cores[there]).join(weak, "node"))
        news = lost.where("support >= core").union(again.select("node", "core", "support"))
        news = news.select("node", F.struct("core", "support").alias("new"))
        own = F.struct("core", "support")
        cores[here] = stored(cores[here].join(news, "node", "left").select("node", F.coalesce("new", own).alias("now")).select("node", "now.*"))
        fallen = again.select("node", "old", "core")
        here, there = there, here
    return cores["a"].select("node", "core"), cores["b"].select("node", "core")


def _supported(links: DataFrame, here: str, there: str, cores: DataFrame) -> DataFrame:
    """For each node ``here`` the largest k for which k neighbours have at least k, and how many have: (node, core, support).

    Neighbours are counted by value before they meet, so a node with very many
    is no burden for one task.
    """
    near = links.join(cores.select(F.col("node").alias(there), F.col("core").alias("value")), there)
    counts = near.groupBy(F.col(here).alias("node"), "value").agg(F.count("*").alias("n"))
    down = Window.partitionBy("node").orderBy(F.desc("value"))
    counts = counts.withColumn("n", F.sum("n").over(down))
    # of the values that give the same k, the lowest counts all neighbours with at least k
    best = counts.groupBy("node").agg(F.max(F.struct(F.least("value", "n").alias("core"), F.col("n").alias("support"))).alias("best"))
    return best.select("node", "best.*")
