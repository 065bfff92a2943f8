"""Connected components of an edge table, found by Spark joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.session import work_root
from threadfold.sources.files import hadoop_fs


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    Cuts the lineage, and a lost executor costs no recomputation.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def passing(frame: DataFrame, name: str, by: str | None = None) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is needed only inside the ``with`` block; its folder goes after it.

    With ``by``, rows lie in a folder for each value of that column, so a filter on it reads only these.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path, partitionBy=by)
    yield spark.read.schema(frame.schema).parquet(path)
    fs, folder, _ = hadoop_fs(spark, path)
    fs.delete(folder, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: (node, root).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest. Components shrink to stars in about log-many rounds. Both steps
    take minima per node, which Spark aggregates before shuffling, so a node
    with very many neighbours is no obstacle. Nodes without edges don't
    appear; loops and repeated edges are harmless.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "edges")
    mark = None
    while True:
        sign = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sign) == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        mark = tuple(sign)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).where("a <> b").distinct(),
            "edges",
        )
