"""Ready-to-run jobs over a forum export folder.

Each job takes a session and the folder holding the ``<table>.parquet``
datasets, reads what it needs with the declared schemas, and returns a lazy
DataFrame answering for every key. These are the entry points a scheduler
or notebook calls; the operators they wrap take a ``Forum`` and key
selections for finer use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadfold.functions.ids import max_id
from threadfold.operators import (
    changes,
    communities,
    digests,
    experts,
    fair_karma,
    integrity,
    lookups,
    metrics,
    rankings,
    reading_order,
    recommend,
    related,
    relations,
    reply_graph,
    similar_names,
    similar_titles,
    sketches,
    threads,
)
from threadfold.sources.tables import load_forum, project_entity, read_table

# ---- typed loads -------------------------------------------------------------


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """Every stored user row, typed and unaltered."""
    return lookups.scan_all(load_forum(spark, root), "users")


def load_questions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored question row, typed and unaltered."""
    return lookups.scan_all(load_forum(spark, root), "questions")


def load_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reply row, typed and unaltered."""
    return lookups.scan_all(load_forum(spark, root), "replies")


def load_question_follows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored follow row, repeats kept."""
    return lookups.scan_all(load_forum(spark, root), "question_follows")


def load_question_likes(spark: SparkSession, root: str) -> DataFrame:
    """Every stored like row, repeats kept."""
    return lookups.scan_all(load_forum(spark, root), "question_likes")


def project_question_changes(spark: SparkSession, root: str) -> DataFrame:
    """The question change batch shaped into the question entity's columns."""
    return project_entity(read_table(spark, root, "question_changes"), "questions")


# ---- audits --------------------------------------------------------------------


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Required columns holding nulls, with their null row counts."""
    return integrity.check_not_null(load_forum(spark, root))


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids stored more than once in users, questions or replies."""
    return integrity.check_primary_keys(load_forum(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Non-null references that match no stored parent row."""
    return integrity.check_foreign_keys(load_forum(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """All not-null, primary-key and foreign-key violations together."""
    return integrity.integrity_audit(load_forum(spark, root))


def repeated_links(spark: SparkSession, root: str) -> DataFrame:
    """Follow and like pairs stored more than once."""
    return integrity.repeated_links(load_forum(spark, root))


def shared_user_names(spark: SparkSession, root: str) -> DataFrame:
    """Exact name pairs held by several users, with the id a lookup resolves to."""
    return integrity.shared_user_names(load_forum(spark, root))


# ---- lookups -------------------------------------------------------------------


def find_users_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Users by id (every id)."""
    return lookups.find_by_id(load_forum(spark, root), "users")


def find_questions_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Questions by id (every id)."""
    return lookups.find_by_id(load_forum(spark, root), "questions")


def find_replies_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Replies by id (every id)."""
    return lookups.find_by_id(load_forum(spark, root), "replies")


def users_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Users matching the author names of the pending question drafts."""
    drafts = read_table(spark, root, "question_drafts")
    return lookups.users_by_name(load_forum(spark, root), drafts.select("fname", "lname"))


def questions_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Questions per author (every author)."""
    return lookups.questions_by_author(load_forum(spark, root))


def replies_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Replies per writer (every writer)."""
    return lookups.replies_by_user(load_forum(spark, root))


def replies_by_question(spark: SparkSession, root: str) -> DataFrame:
    """Replies of each question at every depth."""
    return lookups.replies_by_question(load_forum(spark, root))


# ---- relations -----------------------------------------------------------------


def question_followers(spark: SparkSession, root: str) -> DataFrame:
    """Users following each question, one row per follow."""
    return relations.question_followers(load_forum(spark, root))


def followed_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions each user follows, one row per follow."""
    return relations.followed_questions(load_forum(spark, root))


def question_likers(spark: SparkSession, root: str) -> DataFrame:
    """Users who liked each question, one row per like."""
    return relations.question_likers(load_forum(spark, root))


def liked_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions each user liked, one row per like."""
    return relations.liked_questions(load_forum(spark, root))


def question_author(spark: SparkSession, root: str) -> DataFrame:
    """The user who asked each question."""
    return relations.question_author(load_forum(spark, root))


def reply_author(spark: SparkSession, root: str) -> DataFrame:
    """The user who wrote each reply."""
    return relations.reply_author(load_forum(spark, root))


def reply_question(spark: SparkSession, root: str) -> DataFrame:
    """The question each reply belongs to."""
    return relations.reply_question(load_forum(spark, root))


def parent_reply(spark: SparkSession, root: str) -> DataFrame:
    """The direct parent of each reply."""
    return relations.parent_reply(load_forum(spark, root))


def child_replies(spark: SparkSession, root: str) -> DataFrame:
    """The direct children of each reply."""
    return relations.child_replies(load_forum(spark, root))


def cross_question_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies whose parent belongs to another question."""
    return threads.cross_question_replies(load_forum(spark, root))


# ---- metrics and rankings --------------------------------------------------------


def question_like_counts(spark: SparkSession, root: str) -> DataFrame:
    """Likes of every stored question, 0 when unliked."""
    return metrics.question_like_counts(load_forum(spark, root))


def question_follow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Follows of every stored question, 0 when unfollowed."""
    return metrics.question_follow_counts(load_forum(spark, root))


def average_karma(spark: SparkSession, root: str) -> DataFrame:
    """Likes received per question asked, for every user."""
    return metrics.average_karma(load_forum(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity profile row per user."""
    return metrics.user_activity_summary(load_forum(spark, root))


def question_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Like, follow, reply and root-reply counts per question."""
    return metrics.question_engagement(load_forum(spark, root))


def self_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes users gave to their own questions."""
    return metrics.self_likes(load_forum(spark, root))


def most_liked_questions(spark: SparkSession, root: str) -> DataFrame:
    """The forum's flagship ranking: the ten most-liked questions."""
    return rankings.most_liked_questions(load_forum(spark, root), 10)


def most_followed_questions(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-followed questions."""
    return rankings.most_followed_questions(load_forum(spark, root), 10)


def most_replied_questions(spark: SparkSession, root: str) -> DataFrame:
    """The ten questions with the most replies."""
    return rankings.most_replied_questions(load_forum(spark, root), 10)


def karma_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the highest average karma."""
    return rankings.karma_leaderboard(load_forum(spark, root), 10)


def top_repliers(spark: SparkSession, root: str) -> DataFrame:
    """The ten users who wrote the most replies."""
    return rankings.top_repliers(load_forum(spark, root), 10)


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions without any reply."""
    return rankings.unanswered_questions(load_forum(spark, root))


def users_without_questions(spark: SparkSession, root: str) -> DataFrame:
    """Users who never asked a question."""
    return rankings.users_without_questions(load_forum(spark, root))


# ---- reply threads -------------------------------------------------------------


def reply_thread_roots(spark: SparkSession, root: str) -> DataFrame:
    """Root and depth of every reply's thread."""
    return reply_graph.thread_roots(load_forum(spark, root))


def reply_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Replies on a parent loop, with the loop length."""
    return reply_graph.reply_cycles(load_forum(spark, root))


def reply_descendants(spark: SparkSession, root: str) -> DataFrame:
    """Every (ancestor, descendant) reply pair with its distance."""
    return reply_graph.reply_descendants(load_forum(spark, root))


def reply_descendant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Direct children and all descendants per reply."""
    return reply_graph.reply_descendant_counts(load_forum(spark, root))


def question_thread_shape(spark: SparkSession, root: str) -> DataFrame:
    """Reply count, root count and deepest depth per question."""
    return reply_graph.question_thread_shape(load_forum(spark, root))


# ---- approximate summaries ---------------------------------------------------------


def approx_distinct_likers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct likers of every stored question."""
    return sketches.approx_distinct_likers(load_forum(spark, root))


def approx_like_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of likes per question."""
    return sketches.approx_like_count_quantiles(load_forum(spark, root))


def approx_most_liked(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ten most-liked question ids in one pass."""
    return sketches.approx_most_liked(load_forum(spark, root), 10)


def approx_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users who asked, replied, followed or liked."""
    return sketches.approx_active_users(load_forum(spark, root))


# ---- recommendations -----------------------------------------------------------


def recommend_questions(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommended questions per user, from likes and follows."""
    return recommend.recommend_questions(load_forum(spark, root), 10)


def rank_experts(spark: SparkSession, root: str) -> DataFrame:
    """A score per user for answering people who answer others themselves."""
    return experts.rank_experts(load_forum(spark, root))


# ---- batches before and after they are applied ---------------------------------


def audit_question_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Required values, above all the author, that drafted questions would lack."""
    return changes.missing_draft_values(read_table(spark, root, "users"), read_table(spark, root, "question_drafts"))


def existing_questions_for_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Up to five stored questions per draft whose titles use nearly the same words."""
    return similar_titles.similar_questions(
        read_table(spark, root, "questions"), read_table(spark, root, "question_drafts")
    )


def change_receipts(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of every user, question and reply change, and the row id it gets."""
    parts = []
    for table, batch in (("users", "user_changes"), ("questions", "question_changes"), ("replies", "reply_changes")):
        stored, sent = read_table(spark, root, table), read_table(spark, root, batch)
        parts.append(changes.receipts(stored, sent, changes.numbered_rows(sent, max_id(stored), table), table))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def new_reply_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per follower and followed question, how many new replies others sent."""
    return digests.new_reply_digest(load_forum(spark, root), read_table(spark, root, "reply_changes"))


# ---- groups and discussions ----------------------------------------------------


def related_questions_by_followers(spark: SparkSession, root: str) -> DataFrame:
    """For each question, the five others that share the most followers."""
    return related.related_questions(load_forum(spark, root))


def publish_threads(spark: SparkSession, root: str) -> DataFrame:
    """Every discussion in reading order, replies indented under what they answer."""
    return reading_order.reading_order(load_forum(spark, root))


def find_like_rings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that like nearly the same questions, held likes included."""
    likes = read_table(spark, root, "question_likes").unionByName(read_table(spark, root, "held_likes"))
    return related.like_rings(likes)


def fair_karma_of_users(spark: SparkSession, root: str) -> DataFrame:
    """Likes per question of every user, drawn towards the forum's norm where questions are few."""
    return fair_karma.fair_karma(load_forum(spark, root))


def answer_circles(spark: SparkSession, root: str) -> DataFrame:
    """Circles of users who all reach each other by answering questions."""
    return communities.answer_circles(load_forum(spark, root))


def active_core(spark: SparkSession, root: str) -> DataFrame:
    """How deep every user and question sits in the web of likes."""
    return communities.active_core(load_forum(spark, root))


def suggest_draft_authors(spark: SparkSession, root: str) -> DataFrame:
    """Users with nearly the name that a draft gives as its author, where nobody has exactly that name."""
    return similar_names.suggest_authors(read_table(spark, root, "users"), read_table(spark, root, "question_drafts"))
