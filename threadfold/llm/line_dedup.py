"""Drop lines that an earlier document already has.

Seen lines are remembered by their hashes in sorted runs on shared storage.
A new batch of documents is merge-joined with the runs, loses the lines found
there, and adds its own new ones as another run. When a level holds
``FANOUT`` runs they are merged into one run of the next level, so a line is
rewritten only log-many times however many batches arrive.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.components import passing, stored
from threadfold.session import work_root

WHITE = " \t\n\x0b\x0c\r"
FANOUT = 4
KEY = ["_h1", "_h2"]


class LineRuns:
    """The levelled sorted runs of hashes of all lines seen so far."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or f"{work_root(spark)}/llm/line-runs-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]

    def read(self) -> DataFrame | None:
        """All hashes seen, each once; None before the first batch."""
        paths = [p for level in self.levels for p in level]
        return self.new_lines(paths) if paths else None

    def new_lines(self, paths: list[str]) -> DataFrame:
        """A run also holds the lines its batch had in common with older runs, marked ``_old``."""
        runs = self.spark.read.schema("_h1 long, _h2 long, _old boolean").parquet(*paths)
        return runs.where("not _old").select(*KEY)

    def new_path(self, kind: str) -> str:
        return f"{self.path}/{kind}-{uuid.uuid4().hex}"

    def add(self, path: str) -> None:
        """Add a run and merge each level that is full into the next one."""
        self.levels[0].append(path)
        for depth, level in enumerate(self.levels):
            if len(level) < FANOUT:
                break
            merged = self.new_path(f"level{depth + 1}")
            runs = self.new_lines(level).withColumn("_old", F.lit(False))
            runs.repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(merged)
            self.levels[depth] = []
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(merged)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Where each line of (id, text_hash, text) stands and the hashes of its key; lines with shorter keys are left out."""
    return (
        docs.select("id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .select("id", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "text_hash", "at", F.xxhash64("key").alias("_h1"), F.xxhash64(F.lit(1), "key").alias("_h2"))
    )


def _drops(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Positions of the lines that each document of one batch loses; remembers the batch's lines."""
    found = lines.groupBy(*KEY).agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
    seen = runs.read()
    if seen is None:
        found = found.withColumn("_old", F.lit(False))
    else:
        seen = seen.withColumn("_old", F.lit(True)).hint("merge")
        found = found.join(seen, KEY, "left").withColumn("_old", F.coalesce("_old", F.lit(False)))
    path = runs.new_path("batch")
    found = found.sortWithinPartitions(*KEY)
    found.write.parquet(path)
    found = runs.spark.read.schema(found.schema).parquet(path)
    runs.add(path)
    repeated = found.where("_old or _first < _last").select(*KEY, "_first", "_old")
    return lines.join(repeated, KEY).where("_old or id > _first").select("id", "text_hash", "at")


def dedup_lines(
    docs: DataFrame,
    runs: LineRuns | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    batches: int = FANOUT + 1,
) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds.

    Lines are compared by ``line_key``; shorter keys than ``min_chars`` code
    points are never dropped, and repeats inside one document stay. Adds
    ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    these names; all other columns and rows are kept. A null or empty text is
    one empty line. ``runs`` carries what earlier calls have seen, whose
    documents count as earlier; pass the same object for each new delivery.
    Ids are whole numbers; rows that share an id are one document's, and a row
    without an id keeps all its lines.

    The documents go through in ``batches`` ascending ranges of ids, which
    doesn't change the result.
    """
    runs = runs or LineRuns(docs.sparkSession)
    text = F.col("row").getField(text_col)
    named = docs.select(
        F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash")
    )
    low, high = named.agg(F.min("id"), F.max("id")).first()
    drop = F.lit(None).cast("array<int>")
    if low is not None:
        step = -(-(high - low + 1) // batches)
        lines = line_hashes(named.where("id is not null").select("id", "text_hash", text.alias("text")), min_chars)
        numbered = lines.withColumn("batch", F.expr(f"cast((cast(id as decimal(20)) - {low}) div {step} as int)"))
        with passing(numbered, "line-hashes", by="batch") as lines:
            drops = [_drops(lines.where(F.col("batch") == n), runs) for n in range(-(-(high - low + 1) // step))]
            lost = reduce(DataFrame.union, drops).groupBy("id", "text_hash").agg(F.collect_set("at").alias("lost"))
            named = named.join(stored(lost, "lost-lines"), ["id", "text_hash"], "left")
        drop = F.col("lost")
    split = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    out = named.select("row", drop.alias("lost"), split.alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost"))
    cut = F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    values = {c: F.col("row").getField(c) for c in docs.columns if c not in ("n_lines", "n_dropped")}
    values[text_col] = F.when(F.col("lost").isNull(), text).otherwise(cut)
    return out.select(
        *[value.alias(c) for c, value in values.items()],
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("lost").isNull(), F.lit(0)).otherwise(F.size("lost")).cast("long").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of what is left, for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
