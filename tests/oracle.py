"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

FORUM_AND_BATCHES = (
    "users",
    "questions",
    "replies",
    "question_follows",
    "question_likes",
    "user_changes",
    "question_changes",
    "reply_changes",
    "question_drafts",
    "like_batch",
    "follow_batch",
    "held_likes",
)


def duck(root: Path | str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FORUM_AND_BATCHES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    return value


def rows_of_sql(root, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, root, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame equals the SQL result as a multiset (or a list)."""
    got_cols, got = rows_of_df(df)
    want_cols, want = rows_of_sql(root, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    if ordered:
        assert got == want, (got[:5], want[:5])
    else:
        g, w = Counter(got), Counter(want)
        missing, extra = w - g, g - w
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
        )
    return len(got)
