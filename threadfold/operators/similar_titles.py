"""Stored questions whose titles use nearly the same words as a drafted one.

Two titles at least ``least`` alike share at least that part of the draft's
words, so a match holds one of the draft's few rarest words. Only stored
titles with such a word are compared, whole sets of words at a time; titles
with equal words are compared once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadfold.functions.ids import top_k_per_group
from threadfold.session import ensure_checkpoint_dir

WORD = regex.compile(r"[\p{L}\p{Nd}\p{M}]+")


@F.pandas_udf(T.ArrayType(T.StringType()))
def title_words(titles: pd.Series) -> pd.Series:
    """The distinct words of each title, sorted, in lower case and composed form."""
    return titles.map(lambda t: sorted(set(WORD.findall(unicodedata.normalize("NFC", (t or "").lower())))))


def similar_questions(questions: DataFrame, drafts: DataFrame, k: int = 5, least: float = 0.5) -> DataFrame:
    """Per draft the ``k`` stored questions with the most similar titles: ``seq, rank, question_id, similarity``.

    Similarity is the share of common words among all words of both titles;
    ties go to the smaller id. Titles that are null or have no words match nothing.
    """
    ensure_checkpoint_dir(questions.sparkSession)
    stored = (
        questions.where(F.col("id").isNotNull())
        .select(F.col("id").alias("question_id"), title_words("title").alias("words"))
        .where(F.size("words") > 0)
        .distinct()
    )
    # of titles with equal words, only the k smallest ids can be among a draft's first k
    titles = (
        top_k_per_group(stored, "words", [F.col("question_id").asc()], k)
        .groupBy("words")
        .agg(F.collect_list("question_id").alias("ids"))
        .checkpoint()
    )
    asked = drafts.select("seq", title_words("title").alias("draft")).where(F.size("draft") > 0)
    asked = asked.dropDuplicates(["seq"]).checkpoint()
    places = titles.select("words", "ids", F.explode("words").alias("word"))
    wanted = asked.select("draft").distinct().select("draft", F.explode("draft").alias("word"))
    common = places.join(wanted.select("word"), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("draft").orderBy(F.coalesce("n", F.lit(0)), "word")
    size = F.size("draft")
    keys = (
        wanted.join(common, "word", "left")
        .withColumn("at", F.row_number().over(rarest))
        .where(F.col("at") <= size - F.ceil(size * F.lit(least)) + 1)
        .select("draft", "word")
    )
    both = F.size(F.array_intersect("draft", "words"))
    alike = (
        places.join(keys, "word")
        .withColumn("similarity", both / (size + F.size("words") - both))
        .where(F.col("similarity") >= least)
        .select("draft", "similarity", F.explode("ids").alias("question_id"))
        .distinct()
    )
    best = top_k_per_group(alike, "draft", [F.col("similarity").desc(), F.col("question_id").asc()], k)
    return asked.join(best, "draft").select("seq", F.col("rank").cast("int").alias("rank"), "question_id", "similarity")


SIMILAR_QUESTIONS_SQL = r"""
WITH q AS (
  SELECT DISTINCT id, list_distinct(regexp_extract_all(nfc_normalize(lower(title)), '[\p{L}\p{Nd}\p{M}]+')) AS w
  FROM questions WHERE id IS NOT NULL AND title IS NOT NULL
), d AS (
  SELECT DISTINCT seq, list_distinct(regexp_extract_all(nfc_normalize(lower(title)), '[\p{L}\p{Nd}\p{M}]+')) AS w
  FROM question_drafts WHERE title IS NOT NULL
), s AS (
  SELECT DISTINCT seq, id AS question_id,
         len(list_intersect(d.w, q.w)) / CAST(len(list_distinct(d.w || q.w)) AS DOUBLE) AS similarity
  FROM d JOIN q ON len(d.w) > 0 AND list_has_any(d.w, q.w)
)
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY similarity DESC, question_id) AS rank, question_id, similarity
FROM s WHERE similarity >= 0.5
QUALIFY rank <= 5
"""
