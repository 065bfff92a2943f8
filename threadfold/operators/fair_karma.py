"""Karma that one lucky question doesn't decide.

Each user's likes per question are taken as drawn around the forum's norm, a
gamma distribution that is fitted to all users at once. Users with few
questions stay near the norm. The fit only needs to know how many users have
each pair of counts, and every step adds up a few numbers over these in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.keys import all_ids
from threadfold.functions.steps import stored
from threadfold.operators.metrics import average_karma
from threadfold.sources.tables import Forum

SUMS = ["likelihood", "g_a", "g_b", "h_aa", "h_ab", "h_bb"]


def gammas(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logarithm of the gamma function and its first two derivatives, by their series at x + 10."""
    y = x + 10.0
    shift = x[..., None] + np.arange(10.0)
    log = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    first = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8)
    second = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7) - 1 / (30 * y**9)
    return log - np.log(shift).sum(-1), first - (1 / shift).sum(-1), second + (1 / shift**2).sum(-1)


def _parts(batches: Iterator[pa.RecordBatch], a: float, b: float) -> Iterator[pa.RecordBatch]:
    """The log-likelihood of some counts and its derivatives by a and b."""
    at_a = gammas(np.array(a))
    for batch in batches:
        n, likes, users = (c.to_numpy().astype(float) for c in batch.columns)
        log, first, second = (x - y for x, y in zip(gammas(a + likes), at_a))
        terms = [
            log - a * np.log1p(n / b) - likes * np.log(b + n),
            first - np.log1p(n / b),
            a / b - (a + likes) / (b + n),
            second,
            n / (b * (b + n)),
            (a + likes) / (b + n) ** 2 - a / b**2,
        ]
        yield pa.record_batch([pa.array([float(users @ t)]) for t in terms], SUMS)


def fit_norm(counts: DataFrame) -> tuple[float, float] | None:
    """Shape and rate of the likeliest gamma distribution for (n, likes, users); None if there is none.

    There is none if likes vary no more than by chance. Newton's steps are taken
    on the logarithms of both numbers and halved where they would lead down.
    """
    n, likes, users = (F.col(c).cast("double") for c in ("n", "likes", "users"))
    total = counts.agg(F.sum(n * users).alias("n"), F.sum(likes * users).alias("likes")).first()
    if not total.n or not total.likes:
        return None
    mean = total.likes / total.n
    spread = counts.agg(
        F.sum(users * (F.pow(likes - mean * n, 2.0) - likes)).alias("extra"), F.sum(users * F.pow(mean * n, 2.0)).alias("all")
    ).first()
    if spread.extra <= 0:
        return None

    def sums(at: np.ndarray) -> np.ndarray:
        a, b = np.exp(at).tolist()
        parts = counts.select("n", "likes", "users").mapInArrow(partial(_parts, a=a, b=b), ", ".join(f"{c} double" for c in SUMS))
        return np.array(parts.agg(*[F.sum(c) for c in SUMS]).first(), float)

    shape = spread["all"] / spread.extra
    at = np.log([shape, shape / mean])
    now = sums(at)
    for _ in range(100):
        a, b = np.exp(at)
        slope = np.array([a * now[1], b * now[2]])
        bend = np.array([[a * a * now[3] + slope[0], a * b * now[4]], [a * b * now[4], b * b * now[5] + slope[1]]])
        values, axes = np.linalg.eigh(bend)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-300))  # uphill along each axis
        step /= max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
        after = sums(at + step)
        while after[0] < now[0] - 1e-12 * abs(now[0]):
            step /= 2
            after = sums(at + step)
        at, now = at + step, after
    return tuple(np.exp(at).tolist())


def fair_karma(forum: Forum) -> DataFrame:
    """``user_id, num_questions, num_likes, fair_karma`` for every stored user.

    With the norm's shape a and rate b, fair karma is (a + likes) / (b +
    questions). Without a norm, everybody gets all likes divided by all
    questions, and null if nobody asked.
    """
    karma = average_karma(forum).select("user_id", "num_questions", "num_likes")
    users = stored(all_ids(forum.users, "id").withColumnRenamed("id", "user_id").join(karma, "user_id"))
    asked = users.where("num_questions > 0").groupBy(F.col("num_questions").alias("n"), F.col("num_likes").alias("likes"))
    counts = stored(asked.agg(F.count("*").alias("users")))
    norm = fit_norm(counts)
    if norm:
        value = (F.lit(norm[0]) + F.col("num_likes")) / (F.lit(norm[1]) + F.col("num_questions"))
    else:
        total = counts.agg(F.sum(F.col("likes") * F.col("users")) / F.sum(F.col("n") * F.col("users"))).first()[0]
        value = F.lit(total).cast("double")
    return users.withColumn("fair_karma", value)
