"""Change-batch helpers: the latest change per id and dense new ids.

New ids must be consecutive (largest stored id + 1, + 2, ...) in ``seq``
order. A global ``row_number()`` would run in one task, so ids are assigned
in three distributed steps:

1. range-partition the inserts by ``seq`` and sort each partition, so
   partition i holds a contiguous run of ``seq`` values below partition
   i + 1's;
2. tag rows with ``monotonically_increasing_id()`` (partition index in the
   upper bits, position in the partition in the lower 33) and checkpoint, so
   the tags survive a lost executor unchanged;
3. count rows per partition (one small row per partition), turn the counts
   into starting offsets with a running sum, and broadcast that
   partition-count-sized table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadfold.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def latest_by_key(changes: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Per non-null ``key``: the ``columns`` of its row with the highest ``order``.

    Rows sharing ``order`` are copies of one delivery, so ties are harmless.
    Nulls in the winning row are kept: a change may set a value to null.
    """
    return (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns])
    )


def overwrite_latest(
    stored: DataFrame, changes: DataFrame, columns: list[str], key: str = "id", order: str = "seq"
) -> DataFrame:
    """``stored`` with ``columns`` replaced by the latest change for each row's ``key``.

    Every stored row with a changed key takes the winning change's values,
    nulls included; rows without a change, and changes for keys that are not
    stored, are left alone. Row multiplicity and column order are kept.
    """
    latest = latest_by_key(changes, key, order, columns).select(
        key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit")
    )
    hit = F.col("_hit").isNotNull()
    return stored.join(latest, key, "left").select(
        *[
            (F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
            for c in stored.columns
        ]
    )


def assign_dense_ids(df: DataFrame, order, offset: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = ``offset`` + the 1-based position in ``order``.

    ``order`` is a column name or a list of sort columns that together are
    unique per row, so positions are deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(order).asc()] if isinstance(order, str) else list(order)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_tag"), _POSITION_BITS)
    position = F.col("_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # one row per range partition, so this window and the broadcast stay small
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    )
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(starts), "_part", "inner")
        .withColumn(id_col, (F.lit(offset) + F.col("_start") + position + 1).cast("bigint"))
        .drop("_part", "_start", "_tag")
    )


def running_total(df: DataFrame, order: list, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over each row and all rows before it in ``order``.

    ``order`` must be unique per row. Rows are dealt into ranges of the order,
    each summed by a task of its own; only one sum per range meets in one place.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.withColumn(total, F.sum(value).over(so_far))
        .join(F.broadcast(starts), "_part")
        .withColumn(total, F.col(total) + F.col("_start"))
        .drop("_part", "_start")
    )


def rank_within(df: DataFrame, group: str, order: list, rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row inside its ``group`` under ``order``.

    Positions come from one global range-partitioned order of
    ``(group, *order)``, so a group holding a third of all rows is spread over
    many tasks instead of being buffered by one window task. Where groups
    start is stored, so that Spark can also split a large group in the join.
    """
    placed = assign_dense_ids(df, [F.col(group).asc(), *order], 0, "_pos")
    starts = placed.groupBy(group).agg(F.min("_pos").alias("_start")).checkpoint()
    return (
        placed.join(starts, group, "inner")
        .withColumn(rank_col, (F.col("_pos") - F.col("_start") + 1).cast("bigint"))
        .drop("_pos", "_start")
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order`` (which must be unique per group).

    Two stages: rows are first ranked within ``(group, salt)`` so a hot group
    is cut down on many tasks, then at most ``salts * k`` rows per group are
    ranked again.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        first.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        .where(F.col("_r") <= k)
        .withColumnRenamed("_r", "rank")
        .drop("_salt")
    )


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of ``col``, or 0 for an empty table (a single scalar aggregate)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
