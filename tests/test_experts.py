"""Expert scores equal those of a plain computation of the same equations."""

import numpy as np
import pytest

from tests.small_forum import small_forum
from threadfold.operators.experts import rank_experts
from threadfold.sources.tables import load_forum


def _solve(forum):
    users = sorted({r.id for r in forum.users.collect() if r.id is not None})
    place = {u: i for i, u in enumerate(users)}
    asked = {r.id: r.author_id for r in forum.questions.collect()}
    to = {u: set() for u in users}
    for r in forum.replies.collect():
        a = asked.get(r.question_id)
        if a in place and r.user_id in place and a != r.user_id:
            to[a].add(r.user_id)
    x = np.full(len(users), 1 / max(1, len(users)))
    for _ in range(200):
        new = np.full(len(users), 0.15 / len(users) + 0.85 * sum(x[place[u]] for u in users if not to[u]) / len(users))
        for a, helpers in to.items():
            for b in helpers:
                new[place[b]] += 0.85 * x[place[a]] / len(helpers)
        x = new
    return dict(zip(users, x))


@pytest.mark.parametrize("export", ["small", "sf0.001", "odd"])
def test_scores_match_the_solution(spark, testdata, export):
    forum = small_forum(spark) if export == "small" else load_forum(spark, str(testdata / export))
    want, got = _solve(forum), dict(map(tuple, rank_experts(forum).collect()))
    assert got.keys() == want.keys()
    assert all(abs(got[u] - want[u]) <= 0.001 * want[u] for u in want)


def test_no_users_give_no_scores(spark):
    forum = small_forum(spark)
    assert rank_experts(forum.with_tables(users=forum.users.limit(0))).count() == 0
