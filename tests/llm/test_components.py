import random

from threadfold.llm.buffers import forest
from threadfold.llm.components import connected_components


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 7)] + [(500, i) for i in range(501, 600)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(n, r) for n, r in root.items() if n != 7}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

    import numpy as np

    a, b = np.array(edges).T
    assert dict(zip(*map(list, forest(a, b)))) == {n: r for n, r in root.items() if n != r}
