"""Remove passages that an earlier document already has, found with phrase automata.

A passage recurs if ``window`` consecutive words of it also start in a
document with a smaller id. Three passes find and remove them:

1. Each window is represented by an anchor, its word run with the smallest
   hash; copies of a window choose the same one. Anchors seen in a single
   document rule their windows out, which leaves little to compare.
2. The windows around the other anchors are confirmed by their own hashes:
   the smallest id that holds each is its first document.
3. Confirmed phrases that together cover the recurring passages are compiled
   into an Aho-Corasick automaton per shard of documents. All documents
   stream through their shard's automaton, which locates every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import WHITE_SPACE, WORD_BASE, Chunk, Rolling, Words, anchors, chunks, covered, inside_rows, runs_of
from threadfold.llm.components import passing, stored

SHARD_BYTES = 2 << 20


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(values))


def _word_hashes(chunk: Chunk) -> tuple[Words, Rolling]:
    words = Words(chunk, WHITE_SPACE)
    return words, Rolling(words.hashes(chunk.data), WORD_BASE)


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Per document the hashes of its anchors and the words where they start."""
    gram = (window + 1) // 2
    for batch in batches:
        for chunk in chunks(batch):
            words, hashes = _word_hashes(chunk)
            grams = hashes.windows(gram)
            at = anchors(grams, inside_rows(words.offsets, len(words), window), window - gram + 1)
            row = np.searchsorted(words.offsets, at, "right") - 1
            sizes = np.bincount(row, minlength=len(chunk))
            yield pa.RecordBatch.from_arrays(
                [chunk.ids, _lists(grams[at].view(np.int64), sizes), _lists(at - words.offsets[row], sizes)],
                ["key", "grams", "at"],
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes and starts of the windows that hold one of the anchors given for each document."""
    gram = (window + 1) // 2
    for batch in batches:
        done = 0
        for chunk in chunks(batch):
            words, hashes = _word_hashes(chunk)
            marks = batch.column(2).slice(done, len(chunk))
            done += len(chunk)
            sizes = np.diff(marks.offsets.to_numpy())
            at = marks.flatten().to_numpy() + np.repeat(words.offsets[:-1], sizes)
            valid = inside_rows(words.offsets, len(words), window)
            near = covered(len(valid), np.maximum(at - (window - gram), 0), np.minimum(at + 1, len(valid)))
            start = np.flatnonzero(near & valid)
            row = np.searchsorted(words.offsets, start, "right") - 1
            sizes = np.bincount(row, minlength=len(chunk))
            found = hashes.runs(start, start + window)
            yield pa.RecordBatch.from_arrays(
                [chunk.ids, _lists(found.view(np.int64), sizes), _lists(start - words.offsets[row], sizes)],
                ["key", "hashes", "at"],
            )


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Compile each shard's phrases, stream its documents, and cut what they match."""
    for batch in batches:
        done = 0
        for chunk in chunks(batch, SHARD_BYTES):
            rows = range(len(chunk))
            confirmed = batch.column(2).slice(done, len(chunk)).to_pylist()
            done += len(chunk)
            order = chunk.ids.field("id").to_pylist()
            texts = [chunk.text(r).split() for r in rows]
            automaton = ahocorasick.Automaton()
            for words, found in zip(texts, confirmed):
                if not found:
                    continue
                first = {x["at"]: x["first"] for x in found}
                starts, ends = runs_of(np.bincount(list(first), minlength=len(words)) > 0)
                for a, b in zip(starts.tolist(), ends.tolist()):
                    for at in [*range(a, b - 1, window), b - 1]:  # these phrases cover the run
                        phrase = b" ".join([b"", *words[at : at + window], b""]).decode("latin-1")
                        automaton.add_word(phrase, (len(phrase), first[at]))
            if len(automaton):
                automaton.make_automaton()
            counts, removed, kept = [], [], []
            for r, words in zip(rows, texts):
                gone = np.zeros(len(words), bool)
                if len(automaton) and len(words) >= window:
                    line = b" ".join([b"", *words, b""]).decode("latin-1")
                    hits = [(end + 1 - size) for end, (size, first) in automaton.iter(line) if order[r] is not None and first < order[r]]
                    if hits:
                        begins = np.cumsum([0] + [len(w) + 1 for w in words])
                        at = np.searchsorted(begins, hits)
                        gone = covered(len(words), at, at + window)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone) if not g] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [chunk.ids, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["key", "n_words", "n_removed", "kept"],
            )


def dedup_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Every document without the words of passages that an earlier one has.

    A word goes if some ``window`` consecutive words around it also start in a
    document with a smaller id, whatever is removed there. Returns the id,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    space. Words are runs without ASCII white space; a null text has none, and
    texts shorter than ``window`` lose nothing. Ids are whole numbers; rows
    sharing an id count as one document, and rows without one lose nothing.
    """
    text = F.col(text_col).cast("string")
    key = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("row"))
    source = docs.select(key.alias("key"), text.alias("text"))
    kind = "struct<id: long, row: long>"

    found = (
        source.where("key.id is not null")
        .mapInArrow(partial(_anchors, window=window), f"key {kind}, grams array<long>, at array<long>")
        .select("key", F.explode(F.arrays_zip("grams", "at")).alias("x"))
        .select("key", F.col("x.grams").alias("gram"), "x.at")
    )
    with passing(found, "anchors") as marks:
        # both sides of the joins below are stored tables, so that Spark can split the rows of a common passage
        ids = marks.groupBy("gram").agg(F.min("key.id").alias("a"), F.max("key.id").alias("b"))
        shared = stored(ids.where("a < b").select("gram"), "shared-anchors")
        places = marks.join(shared, "gram").groupBy("key").agg(F.collect_set("at").alias("at"))
        windows = stored(
            source.join(places, "key")
            .select("key", "text", "at")
            .mapInArrow(partial(_windows, window=window), f"key {kind}, hashes array<long>, at array<long>")
            .select("key", F.explode(F.arrays_zip("hashes", "at")).alias("x"))
            .select("key", F.col("x.hashes").alias("hash"), "x.at"),
            "windows",
        )
    firsts = windows.groupBy("hash").agg(F.min("key.id").alias("first"), F.max("key.id").alias("last"))
    firsts = stored(firsts.where("first < last").select("hash", "first"), "first-documents")
    confirmed = (
        windows.join(firsts, "hash")
        .where("key.id > first")
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "first")).alias("confirmed"))
    )
    return (
        source.join(confirmed, "key", "left")
        .select("key", "text", "confirmed")
        .mapInArrow(partial(_remove, window=window), f"key {kind}, n_words long, n_removed long, kept string")
        .select(F.col("key.id").alias(id_col), "n_words", "n_removed", "kept")
    )


def substring_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words before and removed, and a digest of what is left, for every document."""
    return dedup_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
