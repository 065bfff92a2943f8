"""Discussions in the order in which readers see them.

A reply's position is the sum, along its way up to the top, of all that comes
before it among its siblings. Both the sizes of what hangs below each reply
and these sums are found by jumps of doubled length, so a thread of depth h
takes about log2(h) rounds of one row per reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.ids import running_total
from threadfold.functions.steps import stored
from threadfold.operators.metrics import unique_replies
from threadfold.operators.reply_graph import cycle_members
from threadfold.sources.tables import Forum


def _parents(forum: Forum) -> DataFrame:
    """What each reply stands under: (id, question_id, p), with p null at the top.

    Parents count if they are stored under the same question. Loops are cut
    above their smallest reply.
    """
    nodes = unique_replies(forum)
    known = nodes.select(F.col("id").alias("parent_reply_id"), "question_id", F.col("id").alias("p"))
    linked = nodes.join(known, ["parent_reply_id", "question_id"], "left")
    linked = stored(linked.select("id", "question_id", F.when(F.col("p") != F.col("id"), F.col("p")).alias("p")))
    as_replies = linked.select("id", "question_id", F.col("p").alias("parent_reply_id"), F.lit(None).cast("long").alias("user_id"))
    tops = cycle_members(forum.with_tables(replies=as_replies)).where("id = m").select("id", "m")
    return linked.join(tops, "id", "left").select("id", "question_id", F.when(F.col("m").isNull(), F.col("p")).alias("p"))


def _sizes_and_depths(nodes: DataFrame) -> DataFrame:
    """Replies from each reply down, itself included, and links up to the top: (id, size, depth)."""
    state = stored(nodes.select(
        "id", F.col("p").alias("a"), F.lit(1).cast("long").alias("size"), F.col("p").isNotNull().cast("long").alias("depth")
    ))
    while state.where(F.col("a").isNotNull()).limit(1).count():
        below = state.where(F.col("a").isNotNull()).groupBy(F.col("a").alias("id")).agg(F.sum("size").alias("more"))
        above = state.select(F.col("id").alias("a"), F.col("a").alias("a2"), F.col("depth").alias("up"))
        state = stored(state.join(below, "id", "left").join(above, "a", "left").select(
            "id", F.col("a2").alias("a"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"), (F.col("depth") + F.coalesce("up", F.lit(0))).alias("depth"),
        ))
    return state.select("id", "size", "depth")


def reading_order(forum: Forum) -> DataFrame:
    """Every stored reply once: ``question_id, position, indent, reply_id, user_id, body``.

    A question's top replies come by ascending id, each followed at once by all
    that stands under it, where siblings again come by id. ``position`` numbers
    a question's replies from 1 and ``indent`` is 0 at the top. A reply is at
    the top if it has no parent, is its own, or names one that is missing or
    under another question; so is the smallest reply of each loop.
    """
    nodes = stored(_parents(forum))
    # siblings share a question and a parent; without one, the question's id stands in, which no parent is compared with
    siblings = ["question_id", "top", "under"]
    sized = nodes.join(_sizes_and_depths(nodes), "id").withColumns(
        {"top": F.col("p").isNull().cast("int"), "under": F.coalesce("p", "question_id")}
    )
    order = [F.desc("top") if c == "top" else F.asc(c) for c in (*siblings, "id")]
    placed = stored(running_total(sized, order, "size", "upto"))
    starts = placed.groupBy(*siblings).agg(F.min(F.col("upto") - F.col("size")).alias("start"))
    starts = stored(starts)  # so that Spark can split large groups in the join
    state = stored(placed.join(starts, siblings).select(
        "id", F.col("p").alias("a"), (F.col("upto") - F.col("size") - F.col("start") + 1).alias("position")
    ))
    while state.where(F.col("a").isNotNull()).limit(1).count():
        above = state.select(F.col("id").alias("a"), F.col("a").alias("a2"), F.col("position").alias("up"))
        state = stored(state.join(above, "a", "left").select(
            "id", F.col("a2").alias("a"), (F.col("position") + F.coalesce("up", F.lit(0))).alias("position")
        ))
    texts = forum.replies.select("id", "user_id", "body").dropDuplicates(["id"])
    return (
        placed.select("id", "question_id", F.col("depth").alias("indent"))
        .join(state.select("id", "position"), "id").join(texts, "id")
        .select("question_id", "position", "indent", F.col("id").alias("reply_id"), "user_id", "body")
    )
