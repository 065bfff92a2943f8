"""Streaming jobs: final results match batch SQL, restarts neither drop nor repeat rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same
from threadfold.operators import changes
from threadfold.plans import streams
from threadfold.sources.tables import read_table
from threadfold.streaming import links

CASES = [
    (streams.streaming_like_counts, links.STREAMING_LIKE_COUNTS_SQL, False),
    (streams.streaming_follow_counts, links.STREAMING_FOLLOW_COUNTS_SQL, False),
    (streams.streaming_append_likes, links.STREAMING_APPEND_LIKES_SQL, False),
    (streams.streaming_most_liked, links.STREAMING_MOST_LIKED_SQL, True),
]


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, testdata, export, job, sql, ordered):
    root = testdata / export
    assert_same(job(spark, str(root)), root, sql, ordered=ordered)
    # a second run resumes from its checkpoint and finds nothing new
    assert_same(job(spark, str(root)), root, sql, ordered=ordered)


def _forum_folder(testdata, folder: Path) -> Path:
    """The tables that streams read, each as a folder that more files can be added to."""
    for name in ("users", "questions", "question_likes", "question_follows", "user_changes", "like_batch", "follow_batch"):
        (folder / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(pq.read_table(testdata / "odd" / f"{name}.parquet"), folder / f"{name}.parquet" / "first.parquet")
    return folder


def _add(folder: Path, table: str, rows: list[dict]) -> None:
    old = pq.read_schema(folder / f"{table}.parquet" / "first.parquet")
    pq.write_table(pa.Table.from_pylist(rows, old), folder / f"{table}.parquet" / f"more-{len(rows)}.parquet")


def _rows(spark, root: Path, table: str) -> list[tuple]:
    return [tuple(r) for r in read_table(spark, str(root), table).collect()]


@pytest.mark.parametrize("job", [streams.streaming_like_counts, streams.streaming_most_liked, streams.streaming_append_likes])
def test_likes_follow_the_stream_and_the_stored_tables(spark, testdata, scratch_dir, job):
    root = _forum_folder(testdata, Path(scratch_dir) / "forum")
    job(spark, str(root)).collect()
    # made up for the test: a new stored question and likes of it, then more streamed ones
    _add(root, "questions", [{"id": 10**9, "title": "t", "body": "b", "author_id": 1}])
    _add(root, "question_likes", [{"user_id": u, "question_id": 10**9} for u in range(2000)])
    _add(root, "like_batch", [{"user_id": u, "question_id": q} for u in range(3) for q in (10**9, 17)])
    got = job(spark, str(root)).collect()
    likes = _rows(spark, root, "question_likes") + _rows(spark, root, "like_batch")
    counts = Counter(question for _, question in likes)
    ids = {row[0] for row in _rows(spark, root, "questions")}
    if job is streams.streaming_append_likes:
        assert Counter(map(tuple, got)) == Counter(likes)
    elif job is streams.streaming_like_counts:
        assert {r.question_id: r.num_likes for r in got} == {q: counts[q] for q in ids}
    else:
        best = sorted((q for q in ids if counts[q]), key=lambda q: (-counts[q], q))[:10]
        assert [(r.id, r.num_likes) for r in got] == [(q, counts[q]) for q in best] and 10**9 in best


def test_streamed_users_never_share_an_id_with_stored_ones(spark, testdata, scratch_dir):
    root = _forum_folder(testdata, Path(scratch_dir) / "forum")
    first = streams.streaming_save_users(spark, str(root))
    last = max(row[0] for row in _rows(spark, root, "users"))
    assert first.where(f"id > {last}").count()
    # made up for the test: stored users with the ids given out before, a late change and a repeated delivery
    _add(root, "users", [{"id": last + k, "fname": "Stored", "lname": "Later"} for k in (1, 2)])
    known = _rows(spark, root, "user_changes")
    old = next(row for row in known if row[1] is not None and row[1] <= last)
    late = [{"seq": -1, "id": old[1], "fname": "Too", "lname": "Late"}, {"seq": 10**12, "id": None, "fname": "New", "lname": None}]
    _add(root, "user_changes", late + [dict(zip(("seq", "id", "fname", "lname"), known[0]))])
    got = streams.streaming_save_users(spark, str(root))
    users, arrived = read_table(spark, str(root), "users"), read_table(spark, str(root), "user_changes")
    want = changes.save_batch(users, arrived, "users")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    new = [r.id for r in got.where(f"id > {last + 2}").collect()]
    assert len(new) == len(set(new)) == arrived.where("id IS NULL").dropDuplicates(["seq"]).count()


def test_counts_survive_many_small_batches(spark, testdata, scratch_dir):
    root = _forum_folder(testdata, Path(scratch_dir) / "forum")
    for k in range(1, 4):
        _add(root, "like_batch", [{"user_id": 1, "question_id": 17}] * k)
    tables = read_table(spark, str(root), "question_likes"), read_table(spark, str(root), "questions")
    got = links.stream_counts(spark, *tables, str(root / "like_batch.parquet"), f"{scratch_dir}/progress", "n", 1)
    likes = _rows(spark, root, "question_likes") + _rows(spark, root, "like_batch")
    assert got.where("question_id = 17").first().n == sum(question == 17 for _, question in likes)
    published = list((Path(scratch_dir) / "progress" / "totals").iterdir())
    assert len(published) == 4
