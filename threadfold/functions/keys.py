"""The one key selector every lookup shares.

A lookup answers for a single key, a set of keys, or every key, in the same
Spark job shape:

* ``ALL`` (the default) keeps every row with a non-null key;
* a scalar becomes an equality filter that reaches the Parquet scan;
* a list, tuple or set of scalars becomes an ``IN`` filter;
* a DataFrame of keys becomes a left-semi join, so repeated keys never
  duplicate rows and a null key matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _AllKeys:
    """Sentinel for "every key"; distinct from ``None`` and from id 0."""

    _instance = None

    def __new__(cls):
        if cls._instance is None:
            cls._instance = super().__new__(cls)
        return cls._instance

    def __repr__(self) -> str:
        return "ALL"


ALL = _AllKeys()


def key_frame(keys: DataFrame, name: str) -> DataFrame:
    """The single key column of ``keys`` renamed to ``name``, nulls removed."""
    if len(keys.columns) != 1 and name not in keys.columns:
        raise ValueError(f"a key DataFrame needs one column or a column named {name!r}")
    col = name if name in keys.columns else keys.columns[0]
    return keys.select(F.col(col).alias(name)).where(F.col(name).isNotNull())


def pick(df: DataFrame, col: str, keys=ALL) -> DataFrame:
    """Rows of ``df`` whose ``col`` is one of ``keys``."""
    if keys is ALL:
        # every key value; a null key equals nothing, so it is never selected
        return df.where(F.col(col).isNotNull())
    if isinstance(keys, DataFrame):
        return df.join(key_frame(keys, col), on=col, how="left_semi").select(*df.columns)
    if keys is None:
        return df.where(F.lit(False))
    if isinstance(keys, (list, tuple, set, frozenset)):
        values = [k for k in keys if k is not None]
        if not values:
            return df.where(F.lit(False))
        return df.where(F.col(col).isin(values))
    return df.where(F.col(col) == F.lit(keys))


def pick_pairs(df: DataFrame, cols: list[str], keys: DataFrame | Iterable[tuple]) -> DataFrame:
    """Rows of ``df`` whose ``cols`` equal one of the requested tuples exactly.

    ``keys`` is a DataFrame with those columns, or a few tuples given inline.
    """
    if not isinstance(keys, DataFrame):
        fields = [df.schema[c] for c in cols]
        keys = df.sparkSession.createDataFrame([tuple(k) for k in keys], T.StructType(fields))
    cond: Column | None = None
    for c in cols:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df.join(keys.select(*cols).where(cond).distinct(), on=cols, how="inner")


def all_ids(df: DataFrame, col: str = "id") -> DataFrame:
    """Distinct non-null values of ``col``."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()
