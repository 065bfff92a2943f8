"""Stored users whose names are spelled almost like the author of a draft.

Two names at most ``n`` changes apart become equal when at most ``n``
characters are left out of each. So names are looked up by what is left of
them, and only those that meet there are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadfold.functions.steps import stored


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """The name without white space at its ends, in lower case and composed form."""
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n.strip().lower()))


def _left_out(names: Column) -> Column:
    """The names of an array and all that result from leaving one character out."""
    shorter = lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(n), F.lit(1))),
        lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.char_length(n))),
    )
    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, shorter))))


def _keys(names: DataFrame) -> DataFrame:
    """One row per key of a name: changes are all in the last name, all in the first, or one in each."""
    pairs = lambda f, l: F.flatten(F.transform(f, lambda x: F.transform(l, lambda y: F.struct(x.alias("f"), y.alias("l")))))
    less = names.select("f", "l", F.array("f").alias("f0"), F.array("l").alias("l0"))
    for n in (0, 1):
        less = less.withColumns({f"{part}{n + 1}": _left_out(F.col(f"{part}{n}")) for part in "fl"})
    keys = F.concat(pairs("f0", "l2"), pairs("f1", "l1"), pairs("f2", "l0"))
    return less.select("f", "l", F.explode(F.array_distinct(keys)).alias("key"))


def suggest_authors(users: DataFrame, drafts: DataFrame) -> DataFrame:
    """For drafts whose author is nobody's exact name, the users with similar names: ``seq, fname, lname, user_id, distance``.

    Two changed characters are allowed in both names together; case, white
    space at the ends and Unicode form don't count. Each stored way to write a
    name is a row, with its smallest user id. A null in a name matches nothing.
    """
    exact = ["fname", "lname"]
    known = users.where("id is not null and fname is not null and lname is not null").groupBy(*exact).agg(F.min("id").alias("user_id"))
    known = stored(known.select(*exact, "user_id", plain_name("fname").alias("f"), plain_name("lname").alias("l")))
    open_ = drafts.where("fname is not null and lname is not null").select("seq", *exact).distinct().join(known, exact, "left_anti")
    open_ = stored(open_.select("seq", plain_name("fname").alias("f"), plain_name("lname").alias("l")))
    asked = _keys(open_.select("f", "l").distinct()).toDF("asked_f", "asked_l", "key")
    pairs = _keys(known.select("f", "l").distinct()).join(asked, "key").drop("key").distinct()
    distance = F.levenshtein("f", "asked_f") + F.levenshtein("l", "asked_l")
    near = pairs.withColumn("distance", distance).where("distance <= 2")
    found = near.join(known, ["f", "l"]).drop("f", "l").withColumnsRenamed({"asked_f": "f", "asked_l": "l"})
    return open_.join(found, ["f", "l"]).select("seq", *exact, "user_id", "distance")


SUGGEST_AUTHORS_SQL = """
WITH known AS (
  SELECT fname, lname, min(id) AS user_id, nfc_normalize(lower(trim(fname))) AS f, nfc_normalize(lower(trim(lname))) AS l
  FROM users WHERE fname IS NOT NULL AND lname IS NOT NULL GROUP BY fname, lname
), asked AS (
  SELECT DISTINCT seq, nfc_normalize(lower(trim(fname))) AS f, nfc_normalize(lower(trim(lname))) AS l
  FROM question_drafts d
  WHERE fname IS NOT NULL AND lname IS NOT NULL
    AND NOT EXISTS (FROM known k WHERE k.fname = d.fname AND k.lname = d.lname)
), chars AS (
  SELECT seq, fname, lname, user_id, a.f AS f, k.f AS kf, a.l AS l, k.l AS kl
  FROM asked a JOIN known k ON abs(length(a.f) - length(k.f)) + abs(length(a.l) - length(k.l)) <= 2
)
SELECT seq, fname, lname, user_id, distance FROM (
  SELECT *, CAST(levenshtein(f, kf) + levenshtein(l, kl) AS INTEGER) AS distance FROM chars
) WHERE distance <= 2
"""
