"""Table audits that stand in for the constraints Parquet cannot enforce.

Each audit returns the violations as rows; an empty result means the forum
is consistent. Writers run ``integrity_audit`` on the state they are about
to publish and attach its result to the snapshot.

Plans: the not-null audit is one aggregate per table (a single scan, a
one-row result); key audits group on the key first, so each child table is
reduced to one row per distinct reference value before it meets the
parents, and all references to one parent table share one anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold import schema as S
from threadfold.sources.tables import Forum

_AUDIT_COLS = ("table_name", "column_name", "key_value", "num_rows")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(forum: Forum, required: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per required column holding nulls, with the number of null rows."""
    required = S.REQUIRED if required is None else required
    frames = []
    for table, cols in required.items():
        counts = forum.table(table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        frames.append(
            counts.unpivot([], list(cols), "column_name", "num_rows").select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("num_rows").cast("bigint").alias("num_rows"),
            )
        )
    return _union(frames).where(F.col("num_rows") > 0)


def check_primary_keys(forum: Forum) -> DataFrame:
    """One row per non-null id stored in two or more rows."""
    frames = [
        forum.table(table)
        .where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .where(F.col("num_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            "key_value",
            F.col("num_rows").cast("bigint").alias("num_rows"),
        )
        for table, key in S.PRIMARY_KEYS.items()
    ]
    return _union(frames)


def reference_counts(forum: Forum, references=S.REFERENCES) -> dict[str, DataFrame]:
    """Per parent table: child rows counted per (table, column, reference value)."""
    by_parent: dict[str, list[DataFrame]] = {}
    for child, column, parent in references:
        by_parent.setdefault(parent, []).append(
            forum.table(child)
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                "key_value",
                "num_rows",
            )
        )
    return {parent: _union(frames) for parent, frames in by_parent.items()}


def dangling(refs: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Reference counts whose value matches no parent id."""
    parents = parent_ids.select(F.col("id").alias("key_value")).where(
        F.col("key_value").isNotNull()
    )
    return refs.join(parents, "key_value", "left_anti").select(
        "table_name", "column_name", "key_value", F.col("num_rows").cast("bigint").alias("num_rows")
    )


def check_foreign_keys(forum: Forum, references=S.REFERENCES) -> DataFrame:
    """One row per non-null reference value that matches no stored parent row."""
    grouped = reference_counts(forum, references)
    return _union([dangling(refs, forum.table(parent)) for parent, refs in grouped.items()])


def integrity_audit(forum: Forum) -> DataFrame:
    """All not-null, primary-key and foreign-key violations of the forum, together."""
    not_null = check_not_null(forum).select(
        F.lit("not_null").alias("check"),
        "table_name",
        "column_name",
        F.lit(None).cast("bigint").alias("key_value"),
        "num_rows",
    )
    pk = check_primary_keys(forum).select(F.lit("primary_key").alias("check"), *_AUDIT_COLS)
    fk = check_foreign_keys(forum).select(F.lit("foreign_key").alias("check"), *_AUDIT_COLS)
    return not_null.unionByName(pk).unionByName(fk)


def audit_table(forum: Forum, table: str) -> DataFrame:
    """The violations located in one table: its nulls, repeated ids and dangling references."""
    required = {table: S.REQUIRED[table]}
    not_null = check_not_null(forum, required).select(
        F.lit("not_null").alias("check"),
        "table_name",
        "column_name",
        F.lit(None).cast("bigint").alias("key_value"),
        "num_rows",
    )
    frames = [not_null]
    if table in S.PRIMARY_KEYS:
        key = S.PRIMARY_KEYS[table]
        frames.append(
            forum.table(table)
            .where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .where(F.col("num_rows") > 1)
            .select(
                F.lit("primary_key").alias("check"),
                F.lit(table).alias("table_name"),
                F.lit(key).alias("column_name"),
                "key_value",
                F.col("num_rows").cast("bigint").alias("num_rows"),
            )
        )
    refs = tuple(r for r in S.REFERENCES if r[0] == table)
    if refs:
        frames.append(
            check_foreign_keys(forum, refs).select(F.lit("foreign_key").alias("check"), *_AUDIT_COLS)
        )
    return _union(frames)


def repeated_links(forum: Forum) -> DataFrame:
    """Follow and like pairs stored more than once, with their row counts."""
    frames = [
        forum.table(table)
        .groupBy("user_id", "question_id")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .where(F.col("num_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            "user_id",
            "question_id",
            F.col("num_rows").cast("bigint").alias("num_rows"),
        )
        for table in S.LINK_TABLES
    ]
    return _union(frames)


def shared_user_names(forum: Forum) -> DataFrame:
    """Exact name pairs held by two or more distinct user ids."""
    return (
        forum.users.where(
            F.col("fname").isNotNull() & F.col("lname").isNotNull() & F.col("id").isNotNull()
        )
        .groupBy("fname", "lname")
        .agg(
            F.count_distinct("id").alias("num_users"),
            F.min("id").alias("min_id"),
        )
        .where(F.col("num_users") > 1)
        .select("fname", "lname", F.col("num_users").cast("bigint").alias("num_users"), "min_id")
    )


def _not_null_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS num_rows "
        f"FROM {t} WHERE {c} IS NULL"
        for t, cols in S.REQUIRED.items()
        for c in cols
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE num_rows > 0"


def _primary_key_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, {k} AS key_value, count(*) AS num_rows "
        f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
        for t, k in S.PRIMARY_KEYS.items()
    ]
    return "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    parts = [
        f"SELECT '{child}' AS table_name, '{col}' AS column_name, c.{col} AS key_value, "
        f"count(*) AS num_rows FROM {child} c "
        f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col}) "
        f"GROUP BY c.{col}"
        for child, col, parent in S.REFERENCES
    ]
    return "\nUNION ALL\n".join(parts)


AUDIT_NOT_NULL_SQL = _not_null_sql()
AUDIT_PRIMARY_KEYS_SQL = _primary_key_sql()
AUDIT_FOREIGN_KEYS_SQL = _foreign_key_sql()
INTEGRITY_AUDIT_SQL = (
    "SELECT 'not_null' AS \"check\", table_name, column_name, CAST(NULL AS BIGINT) AS key_value, "
    f"num_rows FROM ({AUDIT_NOT_NULL_SQL})\nUNION ALL\n"
    f"SELECT 'primary_key' AS \"check\", * FROM ({AUDIT_PRIMARY_KEYS_SQL})\nUNION ALL\n"
    f"SELECT 'foreign_key' AS \"check\", * FROM ({AUDIT_FOREIGN_KEYS_SQL})"
)
REPEATED_LINKS_SQL = """
SELECT 'question_follows' AS table_name, user_id, question_id, count(*) AS num_rows
FROM question_follows GROUP BY user_id, question_id HAVING count(*) > 1
UNION ALL
SELECT 'question_likes' AS table_name, user_id, question_id, count(*) AS num_rows
FROM question_likes GROUP BY user_id, question_id HAVING count(*) > 1
"""
SHARED_USER_NAMES_SQL = """
SELECT fname, lname, count(DISTINCT id) AS num_users, min(id) AS min_id
FROM users
WHERE fname IS NOT NULL AND lname IS NOT NULL AND id IS NOT NULL
GROUP BY fname, lname
HAVING count(DISTINCT id) > 1
"""
