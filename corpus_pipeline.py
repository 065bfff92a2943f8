"""Clean a text corpus and pack it into training batches.

Each stage takes the documents its predecessor kept and returns documents
with the same columns; only the last returns the packing. ``n_chars``, where
present, follows the text.

    from corpus_pipeline import run
    batches = run(spark, "hdfs:///corpus")   # reads documents.parquet and benchmark.parquet there
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.components import stored
from threadfold.llm.decontamination import find_passages
from threadfold.llm.language_id import UNDETERMINED, identify, learn
from threadfold.llm.line_dedup import dedup_lines
from threadfold.llm.packing import pack
from threadfold.llm.simhash import near_duplicates


def _with(docs: DataFrame, row: str, **values: Column) -> list[Column]:
    """The columns of ``docs`` from the struct ``row``, these replaced; ``n_chars`` is counted anew with a new text."""
    if "text" in values and "n_chars" in docs.columns:
        values["n_chars"] = F.char_length(values["text"]).cast(docs.schema["n_chars"].dataType)
    return [values.get(c, F.col(row).getField(c)).alias(c) for c in docs.columns]


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents without a language, and drop those in no determinable one: null texts and texts without letters.

    Texts with letters stay even if no document has a label to learn from; they stay unlabelled then.
    """
    found = identify(
        docs.select(F.struct("*").alias("row")), learn(docs, order=F.xxhash64("doc_id")), id_col="row", text_col="row.text"
    )
    told = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return found.where("has_letters").select(_with(docs, "row", lang=F.coalesce("row.lang", told)))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that a document with a smaller id has; no document goes."""
    others = F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    found = dedup_lines(docs.select("doc_id", "text", others.alias("row")))
    return found.select(_with(docs, "row", text=F.col("text")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows without an id come after all others. Ids may repeat: of rows with the
    same id the hash of the text decides, and of rows with the same text as
    well the smallest stays.
    """
    text_hashes = F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *text_hashes)
    keyed = docs.select(key.alias("key"), "text", F.struct("*").alias("row"))
    groups = near_duplicates(keyed.select("key", "text"), id_col="key", shingle=3, max_bits=2)
    firsts = keyed.select("key", "row").join(groups.select(F.col("component_id").alias("key")).distinct(), "key", "left_semi")
    return firsts.groupBy("key").agg(F.min("row").alias("row")).select("row.*")


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; no document goes."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_passages(docs.select(F.struct("*").alias("row")), items, id_col="row", text_col="row.text", cut=True)
    return found.select(_with(docs, "row", text=F.coalesce("clean", "row.text")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign what is left to batches for a byte-level model."""
    return pack(docs, F.octet_length("text"))


STAGES = [
    ("language", language),
    ("line dedup", lines),
    ("near-copies", near_copies),
    ("benchmark", benchmark),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
