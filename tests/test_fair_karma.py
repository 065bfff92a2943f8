"""The fitted norm is the likeliest, finds known parameters and gives way where there is none."""

from __future__ import annotations

from collections import Counter
from math import exp, lgamma, log

import numpy as np
import pytest

from tests.small_forum import small_forum
from threadfold.operators.fair_karma import fair_karma, fit_norm


def frame(spark, n, likes):
    rows = [(int(a), int(b), c) for (a, b), c in Counter(zip(n.tolist(), likes.tolist())).items()]
    return spark.createDataFrame(rows, "n long, likes long, users long"), rows


@pytest.mark.parametrize("a,b", [(0.4, 0.1), (3.0, 2.0)])
def test_known_parameters_are_found(spark, a, b):
    rng = np.random.default_rng(4)
    n = rng.geometric(0.4, 20_000)
    counts, rows = frame(spark, n, rng.poisson(n * rng.gamma(a, 1 / b, len(n))))
    got = fit_norm(counts)
    assert got == pytest.approx((a, b), rel=0.1)

    def likelihood(a, b):
        return sum(u * (lgamma(a + x) - lgamma(a) + a * log(b) - (a + x) * log(b + m)) for m, x, u in rows)

    best = likelihood(*got)
    for da, db in ((1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3), (1e-3, 1e-3), (-1e-3, -1e-3)):
        assert likelihood(got[0] * exp(da), got[1] * exp(db)) < best


def test_no_norm_without_variation(spark):
    assert fit_norm(frame(spark, np.array([1, 2, 3]), np.array([2, 4, 6]))[0]) is None
    assert fit_norm(frame(spark, np.array([1, 2]), np.array([0, 0]))[0]) is None
    forum = small_forum(spark)
    got = fair_karma(forum.with_tables(questions=forum.questions.limit(0))).collect()
    assert {r.fair_karma for r in got} == {None} and len(got) == forum.users.select("id").distinct().count()
