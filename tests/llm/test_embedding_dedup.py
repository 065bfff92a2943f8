import math

import numpy as np

from threadfold.llm.embedding_dedup import near_vectors


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base * 2, *[base + rng.standard_normal(base.shape) * s for s in (0.1, 0.15, 0.2, 0.25)]])
    rows = [(i * 3 % 733, v.tolist(), int(i % 40) % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(1100, base[0].tolist(), None)]
    rows += [(2000 + i, base[0].tolist(), 0) for i in range(30)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")

    def linked(a, b):
        usable = lambda r: r[2] is not None and r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])
        if a[0] == b[0] or a[2] != b[2] or not usable(a) or not usable(b):
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    pairs = [(a[0], b[0]) for a in rows for b in rows if linked(a, b)]
    root = {r[0]: r[0] for r in rows}
    for _ in range(20):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    count = {i: 0 for i in root}
    for a, _ in pairs:
        count[a] += 1
    for block in (2048, 20):
        found = near_vectors(frame, block=block).collect()
        assert sorted(map(tuple, found)) == sorted((i, count[i], r, i == r) for i, r in root.items())
    assert near_vectors(frame.limit(0)).count() == 0
