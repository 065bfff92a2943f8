from itertools import combinations

from pyspark.sql import functions as F

from threadfold.llm.packing import best_boundaries, pack


def padded(lengths, counts, bounds):
    return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))


def test_boundaries_are_optimal():
    lengths, counts = [0, 1, 4, 5, 9, 20, 21, 40], [3, 9, 1, 7, 2, 5, 5, 1]
    for k in (1, 2, 3, 4, 8, 12):
        found = best_boundaries(lengths, counts, k)
        best = min(padded(lengths, counts, [*c, 40]) for n in range(k) for c in combinations(lengths[:-1], min(n, 7)))
        assert len(found) <= k and padded(lengths, counts, found) == best


def test_every_token_once_and_within_budget(spark):
    lengths = [None, 0, 1, 7, 7, 7, 8, 9, 30, 31, 95, *range(50)]
    docs = spark.createDataFrame([(i, n, 0) for i, n in enumerate(lengths)], "doc_id long, n int, piece int")
    found = pack(docs, F.col("n"), max_length=20, token_budget=60, buckets=4, rows_per_shard=10).collect()
    tokens, batches = {}, {}
    for r in found:
        tokens.setdefault(r.doc_id, []).append((r.first_token, r.n_tokens))
        batches.setdefault(r.batch_id, []).append(r)
    for i, n in enumerate(lengths):
        at = 0
        for first, size in sorted(tokens[i]):
            assert first == at
            at += size
        assert at == (n or 0)
    for rows in batches.values():
        assert len({r.bucket_length for r in rows}) == 1
        assert all(r.n_tokens <= r.bucket_length for r in rows)
        assert len(rows) * rows[0].bucket_length <= 60
    assert len({r.bucket_length for r in found}) == 4


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, n int"), F.col("n")).count() == 0
