"""Typed reads of the forum tables and change batches.

A forum export is a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``). Reads always apply the declared schema, so a
file with a drifted or widened type fails loudly instead of being silently
reinterpreted, and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadfold import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table or batch with its declared schema; every row is kept as stored."""
    return spark.read.schema(S.SCHEMAS[name]).parquet(table_path(root, name))


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Shape ``df`` into exactly ``target``'s columns and types.

    Extra columns are dropped, missing ones become typed nulls, and the row
    multiplicity is untouched. This is how a wider change batch or a caller's
    DataFrame becomes an entity table.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )


def project_entity(df: DataFrame, table: str) -> DataFrame:
    """Keep the entity's own columns of ``table`` in declared order."""
    return conform(df, S.SCHEMAS[table])


class Forum:
    """The five stored forum tables; each is given as a DataFrame or as a function that opens it on first use."""

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> Forum:
        return Forum(**{**self._tables, **tables})

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @property
    def replies(self) -> DataFrame:
        return self.table("replies")

    @property
    def question_follows(self) -> DataFrame:
        return self.table("question_follows")

    @property
    def question_likes(self) -> DataFrame:
        return self.table("question_likes")

    @property
    def follows(self) -> DataFrame:
        return self.question_follows

    @property
    def likes(self) -> DataFrame:
        return self.question_likes


def load_forum(spark: SparkSession, root: str) -> Forum:
    """The five stored tables of the export at ``root``; a table that isn't used isn't opened."""
    return Forum(**{name: partial(read_table, spark, root, name) for name in S.FORUM_TABLES})


def forum_from_frames(**tables: DataFrame) -> Forum:
    """Build a forum from caller DataFrames, conformed to the declared schemas."""
    return Forum(**{name: conform(tables[name], S.SCHEMAS[name]) for name in S.FORUM_TABLES})
