"""Navigation shortcuts: each forwards to one operator with entity rows as keys.

They let callers navigate from a set of users or questions (any DataFrame
with an ``id`` column, for example the result of a lookup) instead of
naming key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadfold.operators import lookups, metrics, rankings, relations
from threadfold.sources.tables import Forum


def _ids(entities: DataFrame) -> DataFrame:
    return entities.select("id")


def authored_questions(forum: Forum, users: DataFrame) -> DataFrame:
    """Questions asked by the given users."""
    return lookups.questions_by_author(forum, _ids(users))


def authored_replies(forum: Forum, users: DataFrame) -> DataFrame:
    """Replies written by the given users."""
    return lookups.replies_by_user(forum, _ids(users))


def user_followed_questions(forum: Forum, users: DataFrame) -> DataFrame:
    """Questions the given users follow, one row per follow."""
    return relations.followed_questions(forum, _ids(users))


def user_liked_questions(forum: Forum, users: DataFrame) -> DataFrame:
    """Questions the given users liked, one row per like."""
    return relations.liked_questions(forum, _ids(users))


def most_followed(forum: Forum, n: int = 10) -> DataFrame:
    """The n most-followed questions."""
    return rankings.most_followed_questions(forum, n)


def most_liked(forum: Forum, n: int = 10) -> DataFrame:
    """The n most-liked questions."""
    return rankings.most_liked_questions(forum, n)


def question_replies(forum: Forum, questions: DataFrame) -> DataFrame:
    """All replies of the given questions."""
    return lookups.replies_by_question(forum, _ids(questions))


def followers_of(forum: Forum, questions: DataFrame) -> DataFrame:
    """Followers of the given questions, one row per follow."""
    return relations.question_followers(forum, _ids(questions))


def likers_of(forum: Forum, questions: DataFrame) -> DataFrame:
    """Likers of the given questions, one row per like."""
    return relations.question_likers(forum, _ids(questions))


def num_likes_of(forum: Forum, questions: DataFrame) -> DataFrame:
    """Like counts of the given questions, 0 for unliked ones."""
    return metrics.question_like_counts(forum, _ids(questions))
