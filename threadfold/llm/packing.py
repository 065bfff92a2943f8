"""Pack documents into training batches with as little padding as possible.

A batch pads its sequences to one length. Sequences are therefore put into
length buckets, and each batch takes sequences of one bucket up to a token
budget. The bucket boundaries are optimal: dynamic programming over the
histogram of all lengths finds the ones with the fewest padding tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Bucket lengths that minimise padding, for ``counts`` sequences of ascending ``lengths``.

    At most ``buckets`` of them, ascending; the last is the greatest length.
    """
    if not lengths:
        return []
    size = np.asarray(lengths, np.float64)
    before = np.concatenate(([0.0], np.cumsum(np.asarray(counts, np.float64))))
    n = len(size)
    best = size * before[1:]  # padded tokens of the first i + 1 lengths in one bucket
    choices = []
    for _ in range(min(buckets, n) - 1):
        new, cut = best.copy(), np.full(n, -1)
        for i in range(1, n):
            cost = best[:i] + size[i] * (before[i + 1] - before[1 : i + 1])
            j = int(cost.argmin())
            if cost[j] < new[i]:
                new[i], cut[i] = cost[j], j
        choices.append(cut)
        best = new
    ends, i = [n - 1], n - 1
    for cut in reversed(choices):
        if cut[i] >= 0:
            i = int(cut[i])
            ends.append(i)
    return [int(lengths[i]) for i in reversed(ends)]


def pack(
    docs: DataFrame,
    length: Column,
    id_col: str = "doc_id",
    max_length: int = 8192,
    token_budget: int = 131_072,
    buckets: int = 16,
    rows_per_shard: int = 20_000,
) -> DataFrame:
    """Assign every document to training batches.

    ``length`` gives a document's tokens; null counts as 0. A document longer
    than ``max_length`` becomes several sequences, all full but the last;
    every other document, an empty one too, is one sequence. Returns one row per
    sequence: the id, ``piece`` (from 0), ``first_token``, ``n_tokens``,
    ``bucket_length`` (what it is padded to) and ``batch_id``. A batch holds
    sequences of one bucket, at most ``token_budget`` tokens with padding, or
    a single sequence if that alone exceeds the budget.

    Only the histogram, at most ``max_length`` + 1 rows, reaches the driver.
    Batches form inside shards of about ``rows_per_shard`` sequences, so no
    task sees a whole bucket, and each shard leaves at most one batch unfilled.
    Repeated rows are packed like any others.
    """
    tokens = F.coalesce(length, F.lit(0)).cast("long")
    pieces = (
        docs.select(F.col(id_col).alias("_id"), tokens.alias("_n"))
        .select("_id", "_n", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("_n") / max_length) - 1))).alias("piece"))
        .select("_id", "piece", (F.col("piece") * max_length).alias("first_token"), F.least(F.lit(max_length), F.col("_n") - F.col("piece") * max_length).alias("n_tokens"))
    )
    histogram = sorted(tuple(r) for r in pieces.groupBy("n_tokens").count().collect())
    bounds = best_boundaries([n for n, _ in histogram], [c for _, c in histogram], buckets) or [0]
    in_bucket = [sum(c for n, c in histogram if low < n <= high) for low, high in zip([-1, *bounds], bounds)]
    bound, shards, capacity = (
        F.array(*[F.lit(int(x)).cast("long") for x in values])
        for values in (
            bounds,
            [-(-c // rows_per_shard) or 1 for c in in_bucket],
            [max(1, token_budget // max(1, b)) for b in bounds],
        )
    )
    bucket = F.size(F.filter(bound, lambda b: b < F.col("n_tokens")))
    placed = pieces.withColumn("_b", bucket).withColumn(
        "_s", F.pmod(F.xxhash64("_id", "piece"), F.get(shards, F.col("_b")))
    )
    nth = F.row_number().over(Window.partitionBy("_b", "_s").orderBy("n_tokens", "_id", "piece")) - 1
    return placed.withColumn("_k", F.floor(nth / F.get(capacity, F.col("_b")))).select(
        F.col("_id").alias(id_col),
        "piece",
        "first_token",
        "n_tokens",
        F.get(bound, F.col("_b")).alias("bucket_length"),
        F.concat_ws("-", "_b", "_s", "_k").alias("batch_id"),
    )


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents for a byte-level model, whose tokens are the bytes of the text."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.octet_length("text"))
