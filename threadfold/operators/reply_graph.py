"""Whole-forest walks over reply parent links.

Parent links form a functional graph: every stored reply points at one
parent, none (a root), a reply that is not stored (dangling), or into a loop
(a self-parent or a longer cycle). Each walk is a short loop of DataFrame
joins driven from the Spark driver; only row counts come back to it.

* ``thread_roots`` uses pointer doubling: every round each open reply jumps
  to its current ancestor's ancestor, so a chain of depth h resolves in
  about log2(h) rounds. Replies left open when a round resolves nothing
  lie on or lead into a cycle.
* ``reply_cycles`` works on those looping replies only: one more doubling
  loop jumps far enough ahead to land on cycle members while tracking the
  smallest id passed, which labels each cycle, so a cycle's length is a
  group count.
* ``reply_descendants`` expands one level per round; its output has one row
  per (ancestor, descendant) pair, so the work per round is what it emits.

Each round's state is checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor be recovered from stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.operators.metrics import unique_replies
from threadfold.session import ensure_checkpoint_dir
from threadfold.sources.tables import Forum

OPEN, ROOTED, DEAD = 0, 1, 2


def _nodes(forum: Forum) -> DataFrame:
    """One row per stored reply id: ``id, question_id, p`` (the parent id)."""
    return unique_replies(forum).select("id", "question_id", F.col("parent_reply_id").alias("p"))


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _initial_state(nodes: DataFrame) -> DataFrame:
    """Roots are resolved at depth 0; every other reply is open, pointing at its parent."""
    root = F.col("p").isNull()
    return nodes.select(
        "id",
        F.when(root, F.lit(ROOTED)).otherwise(F.lit(OPEN)).alias("status"),
        F.when(root, F.col("id")).otherwise(F.col("p")).cast("bigint").alias("anc"),
        F.when(root, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
    )


def _jump(state: DataFrame) -> DataFrame:
    """One doubling round: open replies adopt their ancestor's state.

    An ancestor id that is not stored ends the chain: the reply is dead.
    """
    open_rows = state.where(F.col("status") == OPEN).select("id", "anc", "dist")
    look = state.select(
        F.col("id").alias("anc"),
        F.col("status").alias("s2"),
        F.col("anc").alias("a2"),
        F.col("dist").alias("d2"),
    )
    dead = F.col("s2").isNull() | (F.col("s2") == DEAD)
    stepped = open_rows.join(look, "anc", "left").select(
        "id",
        F.when(dead, F.lit(DEAD)).otherwise(F.col("s2")).alias("status"),
        F.when(~dead, F.col("a2")).alias("anc"),
        F.when(~dead, F.col("dist") + F.col("d2")).alias("dist"),
    )
    return state.where(F.col("status") != OPEN).unionByName(stepped)


def resolve_roots(forum: Forum) -> tuple[DataFrame, DataFrame]:
    """Walk every reply to its root.

    Returns ``(state, looping)``: ``state`` has ``id, status, anc, dist``
    with ``anc`` the root and ``dist`` the depth for rooted replies;
    ``looping`` lists ``id, p`` for replies whose walk never ends.

    After round r every reply of depth below 2^r is resolved, and while an
    open reply still leads to a root, some open reply's ancestor is already
    resolved, so that round resolves at least one more. A round that resolves
    nothing therefore leaves only replies on or leading into a cycle.
    """
    nodes = _nodes(forum)
    # Each round reads the previous state twice, so without a cut the plan
    # would double every round; a checkpoint per round keeps it one join deep.
    state = _initial_state(nodes)
    still_open = None
    while True:
        state = _checkpoint(_jump(state))
        now_open = state.where(F.col("status") == OPEN).count()
        if now_open == 0 or now_open == still_open:
            break
        still_open = now_open
    looping = nodes.join(state.where(F.col("status") == OPEN).select("id"), "id", "left_semi")
    return state, looping.select("id", "p")


def thread_roots(forum: Forum) -> DataFrame:
    """For every reply: its question, the root of its thread and its depth.

    Root and depth are null when the chain reaches a reply that is not
    stored, or loops.
    """
    state, _ = resolve_roots(forum)
    rooted = F.col("status") == ROOTED
    return (
        _nodes(forum)
        .select("id", "question_id")
        .join(state, "id", "inner")
        .select(
            F.col("id").alias("reply_id"),
            "question_id",
            F.when(rooted, F.col("anc")).alias("root_reply_id"),
            F.when(rooted, F.col("dist")).alias("depth"),
        )
    )


def cycle_members(forum: Forum) -> DataFrame:
    """Replies on a parent loop and the smallest id of their loop: ``id, m``."""
    _, looping = resolve_roots(forum)
    looping = _checkpoint(looping)
    size = looping.count()
    # One doubling loop over the looping replies: ``a`` is the reply 2^k links
    # ahead and ``m`` the smallest id among the 2^k replies from here to it.
    # The set of ``a`` values only shrinks, and it shrinks in every round
    # until it holds exactly the cycle members (on a cycle the jump is a
    # rotation); once a member's window covers its whole cycle its ``m`` is
    # the cycle's smallest id and stops changing, and until then some member
    # of that cycle changes every round. So the first round in which neither
    # the set of targets nor any ``m`` changes leaves members labelled by
    # cycle. 2^k reaching the number of looping replies bounds the rounds.
    state = _checkpoint(looping.select("id", F.col("p").alias("a"), F.col("id").alias("m")))
    targets = state.select("a").distinct().count()
    span = 1
    while span < size:
        nxt = state.select(F.col("id").alias("a"), F.col("a").alias("a2"), F.col("m").alias("m2"))
        state = _checkpoint(
            state.join(nxt, "a", "inner").select(
                "id",
                F.col("a2").alias("a"),
                F.least("m", "m2").alias("m"),
                (F.col("m2") < F.col("m")).alias("moved"),
            )
        )
        span *= 2
        seen = state.agg(
            F.count_distinct("a").alias("targets"), F.max(F.col("moved").cast("int")).alias("moved")
        ).first()
        if seen["targets"] == targets and not seen["moved"]:
            break
        targets = seen["targets"]
        state = state.drop("moved")
    members = state.select(F.col("a").alias("id")).distinct()
    return state.join(members, "id", "left_semi").select("id", "m")


def reply_cycles(forum: Forum) -> DataFrame:
    """Replies on a parent loop, with the number of links in the loop."""
    on_cycle = cycle_members(forum)
    lengths = on_cycle.groupBy("m").agg(F.count(F.lit(1)).alias("cycle_length"))
    return on_cycle.join(lengths, "m", "inner").select(
        F.col("id").alias("reply_id"), F.col("cycle_length").cast("bigint").alias("cycle_length")
    )


def reply_descendants(forum: Forum) -> DataFrame:
    """Every (ancestor, descendant) pair at any depth, with the least distance.

    A walk stops at a root or a missing parent, before returning to its own
    start, and once it has gone all the way round a cycle it entered.
    """
    nodes = _nodes(forum)
    cycles = reply_cycles(forum).select(F.col("reply_id").alias("p"), "cycle_length")
    stored = nodes.select(F.col("id").alias("p"))
    edges = _checkpoint(
        nodes.where(F.col("p").isNotNull())
        .join(stored, "p", "left_semi")
        .join(cycles, "p", "left")
        .select(F.col("id").alias("anc"), F.col("p").alias("up"), F.col("cycle_length").alias("cl"))
    )
    level = _checkpoint(
        edges.where(F.col("up") != F.col("anc")).select(
            F.col("up").alias("anc"),
            F.col("anc").alias("desc"),
            F.lit(1).cast("bigint").alias("dist"),
            F.when(F.col("cl").isNotNull(), F.lit(1)).cast("bigint").alias("entry"),
        )
    )
    levels = [level]
    while level.limit(1).count() > 0:
        step = level.join(edges, "anc", "inner")
        entry = F.coalesce(
            F.col("entry"), F.when(F.col("cl").isNotNull(), F.col("dist") + 1)
        )
        step = step.select(
            F.col("up").alias("anc"),
            "desc",
            (F.col("dist") + 1).alias("dist"),
            entry.alias("entry"),
            "cl",
        ).where(
            (F.col("anc") != F.col("desc"))
            & (F.col("entry").isNull() | (F.col("dist") - F.col("entry") < F.col("cl")))
        )
        level = _checkpoint(step.select("anc", "desc", "dist", "entry"))
        levels.append(level)
    pairs = levels[0]
    for more in levels[1:]:
        pairs = pairs.unionByName(more)
    return pairs.groupBy(F.col("anc").alias("ancestor_id"), F.col("desc").alias("descendant_id")).agg(
        F.min("dist").alias("distance")
    )


def reply_descendant_counts(forum: Forum) -> DataFrame:
    """Per stored reply: distinct direct children and distinct descendants.

    ``s`` counts the replies fewer than 2^k links below a reply, itself
    included, and ``a`` is the reply 2^k links above it. Each round adds the
    counts of the replies exactly 2^k links below, so a thread of depth h takes
    about log2(h) rounds of one row per reply. Parent loops are cut open first;
    their members share the sum of what hangs below each of them.
    """
    nodes = _nodes(forum)
    children = (
        nodes.where(F.col("p").isNotNull() & (F.col("p") != F.col("id")))
        .groupBy(F.col("p").alias("reply_id"))
        .agg(F.count(F.lit(1)).alias("num_children"))
    )
    loops = _checkpoint(cycle_members(forum))
    counts = _checkpoint(
        nodes.join(loops, "id", "left").select(
            "id", F.when(F.col("m").isNull(), F.col("p")).alias("a"), F.lit(1).cast("bigint").alias("s")
        )
    )
    while counts.where(F.col("a").isNotNull()).limit(1).count():
        more = counts.where(F.col("a").isNotNull()).groupBy(F.col("a").alias("id")).agg(F.sum("s").alias("more"))
        ahead = counts.select(F.col("id").alias("a"), F.col("a").alias("a2"))
        counts = _checkpoint(
            counts.join(more, "id", "left")
            .join(ahead, "a", "left")
            .select("id", F.col("a2").alias("a"), (F.col("s") + F.coalesce("more", F.lit(0))).alias("s"))
        )
    shared = loops.join(counts, "id").groupBy("m").agg(F.sum("s").alias("all"))
    below = (
        counts.join(loops.join(shared, "m").select("id", "all"), "id", "left")
        .select(F.col("id").alias("reply_id"), (F.coalesce("all", "s") - 1).alias("num_descendants"))
    )
    return (
        nodes.select(F.col("id").alias("reply_id"))
        .join(children, "reply_id", "left")
        .join(below, "reply_id", "left")
        .select(
            "reply_id",
            F.coalesce("num_children", F.lit(0)).cast("bigint").alias("num_children"),
            F.coalesce("num_descendants", F.lit(0)).cast("bigint").alias("num_descendants"),
        )
    )


def question_thread_shape(forum: Forum) -> DataFrame:
    """Per question with replies: reply count, root count and deepest resolvable depth."""
    roots = thread_roots(forum)
    nodes = _nodes(forum).select("id", "p")
    return (
        roots.join(nodes, roots["reply_id"] == nodes["id"], "inner")
        .groupBy("question_id")
        .agg(
            F.count(F.lit(1)).alias("num_replies"),
            F.count_if(F.col("p").isNull()).alias("num_roots"),
            F.max("depth").alias("max_depth"),
        )
        .select(
            "question_id",
            F.col("num_replies").cast("bigint").alias("num_replies"),
            F.col("num_roots").cast("bigint").alias("num_roots"),
            F.col("max_depth").cast("bigint").alias("max_depth"),
        )
    )


# Reference SQL: walk every reply upwards, never revisiting a reply on the way.
_WALK_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT id, question_id, parent_reply_id AS p FROM replies WHERE id IS NOT NULL
), walk(start, cur, depth, path) AS (
  SELECT id, id, CAST(0 AS BIGINT), [id] FROM r
  UNION ALL
  SELECT w.start, up.id, w.depth + 1, list_append(w.path, up.id)
  FROM walk w
  JOIN r here ON here.id = w.cur
  JOIN r up ON up.id = here.p
  WHERE NOT list_contains(w.path, up.id)
)
"""
REPLY_THREAD_ROOTS_SQL = _WALK_SQL + """
, ends AS (
  SELECT start, cur, depth, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn
  FROM walk
)
SELECT e.start AS reply_id, s.question_id,
       CASE WHEN c.p IS NULL THEN e.cur END AS root_reply_id,
       CASE WHEN c.p IS NULL THEN e.depth END AS depth
FROM ends e JOIN r s ON s.id = e.start JOIN r c ON c.id = e.cur
WHERE e.rn = 1
"""
REPLY_CYCLES_SQL = _WALK_SQL + """
SELECT w.start AS reply_id, w.depth + 1 AS cycle_length
FROM walk w JOIN r here ON here.id = w.cur
WHERE here.p = w.start
"""
REPLY_DESCENDANTS_SQL = _WALK_SQL + """
SELECT cur AS ancestor_id, start AS descendant_id, min(depth) AS distance
FROM walk WHERE depth > 0
GROUP BY cur, start
"""
REPLY_DESCENDANT_COUNTS_SQL = _WALK_SQL + """
, below AS (SELECT cur AS id, count(DISTINCT start) AS n FROM walk WHERE depth > 0 GROUP BY cur),
kids AS (SELECT p AS id, count(DISTINCT id) AS n FROM r WHERE p IS NOT NULL AND p <> id GROUP BY p)
SELECT r.id AS reply_id, coalesce(kids.n, 0) AS num_children, coalesce(below.n, 0) AS num_descendants
FROM r LEFT JOIN kids ON kids.id = r.id LEFT JOIN below ON below.id = r.id
"""
QUESTION_THREAD_SHAPE_SQL = REPLY_THREAD_ROOTS_SQL.replace(
    "\nSELECT e.start AS reply_id", "\n, roots AS (SELECT e.start AS reply_id", 1
) + """)
SELECT s.question_id, count(*) AS num_replies,
       count(*) FILTER (WHERE s.p IS NULL) AS num_roots, max(roots.depth) AS max_depth
FROM roots JOIN r s ON s.id = roots.reply_id
GROUP BY s.question_id
"""
