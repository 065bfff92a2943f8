"""Link near-equal embeddings, sifting pairs with one-bit codes.

Each vector is rotated at random and reduced to the signs of its components,
with one correction factor: how well the signs represent it. The signs of
one vector and the rotated other one give an unbiased estimate of their
cosine and a bound on its error. Only pairs whose bound reaches the wanted
cosine are computed exactly. The bound holds for certain, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import forest
from threadfold.llm.components import connected_components, stored

STRIPE = 256


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` components."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, their sign codes at length 1, and the cosine of the two."""
    turned = unit @ rotation(unit.shape[1])
    signs = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return turned, signs, (turned * signs).sum(axis=1)


def links(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``least``."""
    size_a, size_b = (np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    turned, _, _ = codes(a / size_a)
    _, signs, fit = codes(b / size_b)
    slack = np.sqrt(np.maximum(1 - fit**2, 0) * (1 - least**2)) / fit
    bound = ((least - slack) * fit - 1e-5).astype(np.float32)
    row, column = np.nonzero(turned.astype(np.float32) @ signs.T.astype(np.float32) >= bound)
    cosine = np.einsum("ij,ij->i", a[row], b[column]) / (size_a[row, 0] * size_b[column, 0])
    return row[cosine >= least], column[cosine >= least]


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
    least: float = 0.98,
    block: int = 2048,
) -> DataFrame:
    """Link vectors of one group whose cosine, in double precision, is at least ``least``.

    Returns the id, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is the row's own). Rows with a
    null group, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing; so do vectors of different sizes. Equal vectors
    are compared once. Groups are compared in pairs of blocks of about ``block``
    vectors, each pair a task of its own: memory is bounded and any group is
    spread over the cluster, but work grows with the square of the largest group.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(group_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("g"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )
    good = rows.where("usable").withColumn("d", F.size("v"))
    one = stored(good.groupBy("g", "d", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    blocks = one.groupBy("g", "d").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        one.join(blocks, ["g", "d"])
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("g", "d", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "node", "copies", "v")
    )

    def compare(table: pa.Table) -> pa.Table:
        side = table["mine"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        v = np.array(table["v"].combine_chunks().flatten()).reshape(len(node), -1)
        low, high = np.flatnonzero(side == table["i"][0].as_py()), np.flatnonzero(side == table["j"][0].as_py())
        same = table["i"][0].as_py() == table["j"][0].as_py()
        count = np.zeros(len(node), np.int64)
        edges = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(low) if len(high) else 0, STRIPE):
            a, b = links(v[low[start : start + STRIPE]], v[high], least)
            a, b = low[start + a], high[b]
            a, b = a[a != b], b[a != b]
            np.add.at(count, a, copies[b])
            if not same:
                np.add.at(count, b, copies[a])
            edges.append(np.stack(forest(node[a], node[b])))
        a, b = forest(*np.concatenate(edges, axis=1))
        linked = np.flatnonzero(count)
        return pa.table({
            "node": np.concatenate((node[linked], a)),
            "n": np.concatenate((count[linked], np.zeros(len(a), np.int64))),
            "to": pa.array([None] * len(linked) + b.tolist(), pa.int64()),
        })

    found = stored(dealt.groupBy("g", "d", "i", "j").applyInArrow(compare, "node long, n long, to long"), "vector-links")
    roots = connected_components(found.where("to is not null").select(F.col("node").alias("a"), F.col("to").alias("b")))
    place = (
        one.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(roots, "node", "left")
        .select("g", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    )
    linked = good.join(place, ["g", "v"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long"), F.col("id").cast("long"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
