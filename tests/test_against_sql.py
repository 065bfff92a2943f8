"""Every job with a SQL statement of what it returns matches that SQL, run by DuckDB.

Runs on the sf0.01 export and on the small export with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from threadfold.operators import (
    changes,
    digests,
    integrity,
    lookups,
    metrics,
    rankings,
    related,
    relations,
    reply_graph,
    similar_names,
    similar_titles,
    threads,
    validity,
)
from threadfold.plans import jobs, writes

CASES = [
    (jobs.load_users, lookups.LOAD_USERS_SQL, False),
    (jobs.load_questions, lookups.LOAD_QUESTIONS_SQL, False),
    (jobs.load_replies, lookups.LOAD_REPLIES_SQL, False),
    (jobs.load_question_follows, lookups.LOAD_QUESTION_FOLLOWS_SQL, False),
    (jobs.load_question_likes, lookups.LOAD_QUESTION_LIKES_SQL, False),
    (jobs.project_question_changes, lookups.PROJECT_QUESTION_CHANGES_SQL, False),
    (jobs.find_users_by_id, lookups.LOAD_USERS_SQL, False),
    (jobs.find_questions_by_id, lookups.LOAD_QUESTIONS_SQL, False),
    (jobs.find_replies_by_id, lookups.LOAD_REPLIES_SQL, False),
    (jobs.users_by_name, lookups.USERS_BY_DRAFT_NAMES_SQL, False),
    (jobs.questions_by_author, lookups.QUESTIONS_BY_AUTHOR_SQL, False),
    (jobs.replies_by_user, lookups.REPLIES_BY_USER_SQL, False),
    (jobs.replies_by_question, lookups.REPLIES_BY_QUESTION_SQL, False),
    (jobs.question_followers, relations.QUESTION_FOLLOWERS_SQL, False),
    (jobs.followed_questions, relations.FOLLOWED_QUESTIONS_SQL, False),
    (jobs.question_likers, relations.QUESTION_LIKERS_SQL, False),
    (jobs.liked_questions, relations.LIKED_QUESTIONS_SQL, False),
    (jobs.question_author, relations.QUESTION_AUTHOR_SQL, False),
    (jobs.reply_author, relations.REPLY_AUTHOR_SQL, False),
    (jobs.reply_question, relations.REPLY_QUESTION_SQL, False),
    (jobs.parent_reply, relations.PARENT_REPLY_SQL, False),
    (jobs.child_replies, relations.CHILD_REPLIES_SQL, False),
    (jobs.cross_question_replies, threads.CROSS_QUESTION_REPLIES_SQL, False),
    (jobs.question_like_counts, metrics.QUESTION_LIKE_COUNTS_SQL, False),
    (jobs.average_karma, metrics.AVERAGE_KARMA_SQL, False),
    (jobs.question_follow_counts, metrics.QUESTION_FOLLOW_COUNTS_SQL, False),
    (jobs.top_repliers, rankings.TOP_REPLIERS_SQL, True),
    (jobs.user_activity_summary, metrics.USER_ACTIVITY_SUMMARY_SQL, False),
    (jobs.question_engagement, metrics.QUESTION_ENGAGEMENT_SQL, False),
    (jobs.self_likes, metrics.SELF_LIKES_SQL, False),
    (jobs.most_liked_questions, rankings.MOST_LIKED_QUESTIONS_SQL, True),
    (jobs.most_followed_questions, rankings.MOST_FOLLOWED_QUESTIONS_SQL, True),
    (jobs.most_replied_questions, rankings.MOST_REPLIED_QUESTIONS_SQL, True),
    (jobs.karma_leaderboard, rankings.KARMA_LEADERBOARD_SQL, True),
    (jobs.unanswered_questions, rankings.UNANSWERED_QUESTIONS_SQL, False),
    (jobs.users_without_questions, rankings.USERS_WITHOUT_QUESTIONS_SQL, False),
    (jobs.audit_not_null, integrity.AUDIT_NOT_NULL_SQL, False),
    (jobs.audit_primary_keys, integrity.AUDIT_PRIMARY_KEYS_SQL, False),
    (jobs.audit_foreign_keys, integrity.AUDIT_FOREIGN_KEYS_SQL, False),
    (jobs.integrity_audit, integrity.INTEGRITY_AUDIT_SQL, False),
    (jobs.repeated_links, integrity.REPEATED_LINKS_SQL, False),
    (jobs.shared_user_names, integrity.SHARED_USER_NAMES_SQL, False),
    (jobs.reply_thread_roots, reply_graph.REPLY_THREAD_ROOTS_SQL, False),
    (jobs.reply_cycles, reply_graph.REPLY_CYCLES_SQL, False),
    (jobs.reply_descendants, reply_graph.REPLY_DESCENDANTS_SQL, False),
    (jobs.reply_descendant_counts, reply_graph.REPLY_DESCENDANT_COUNTS_SQL, False),
    (jobs.question_thread_shape, reply_graph.QUESTION_THREAD_SHAPE_SQL, False),
    (jobs.audit_question_drafts, changes.MISSING_DRAFT_VALUES_SQL, False),
    (jobs.change_receipts, changes.RECEIPTS_SQL, False),
    (jobs.new_reply_digest, digests.NEW_REPLY_DIGEST_SQL, False),
    (jobs.existing_questions_for_drafts, similar_titles.SIMILAR_QUESTIONS_SQL, False),
    (jobs.related_questions_by_followers, related.RELATED_QUESTIONS_SQL, False),
    (jobs.find_like_rings, related.LIKE_RINGS_SQL, False),
    (jobs.suggest_draft_authors, similar_names.SUGGEST_AUTHORS_SQL, False),
    (writes.clean_forum, validity.LEFT_OUT_SQL, False),
]


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, testdata, export, job, sql, ordered):
    root = testdata / export
    assert_same(job(spark, str(root)), root, sql, ordered=ordered)
