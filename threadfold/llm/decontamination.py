"""Find and remove benchmark passages in training documents.

Every shard of the training text gets an FM-index: the last-to-first
permuted text of its suffix array, kept in a wavelet tree that counts any
word in any prefix. Backward search extends all benchmark phrases word by
word at once, and the phrases that are left are located through sampled
suffix positions. The spans found are merged per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import LOWER, Chunk, Words, chunks, covered, field_of, result_type, runs_of
from threadfold.llm.components import stored

SHARD_BYTES = 2 << 20
SAMPLE_EVERY = 8
SPANS = "array<struct<start: long, end: long>>"

# words are runs of digits, letters and bytes beyond ASCII
SEPARATORS = np.ones(256, bool)
SEPARATORS[48:58] = SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffix array of ``symbols``; each 0 ends the suffixes before it, earlier zeros first."""
    n = len(symbols)
    stops = symbols == 0
    rank = np.where(stops, np.cumsum(stops) - 1, symbols + stops.sum()).astype(np.int64)
    step = 1
    order = np.argsort(rank, kind="stable")
    while True:
        sorted_rank = rank[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.diff(sorted_rank, prepend=sorted_rank[:1]) != 0)
        if new[order[-1]] == n - 1:
            return order
        rank = new * (n + 1)
        rank[:-step] += new[step:] + 1
        order = np.argsort(rank, kind="stable")
        step *= 2


class FMIndex:
    """Answers where phrases occur in a sequence of words numbered from 1; 0 separates stretches."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.size = len(symbols)
        before = np.where(order > 0, symbols[order - 1], 0)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols))))  # where suffixes of a word begin
        self.levels = []
        self.last = before
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = before >> bit & 1
            zeros = np.concatenate(([0], np.cumsum(ones == 0)))
            self.levels.append((bit, zeros))
            before = np.concatenate((before[ones == 0], before[ones == 1]))
        kept = (order % SAMPLE_EVERY == 0) | (self.last == 0)  # each walk ends at a sample or a stretch's start
        self.kept, self.sample_at, self.samples = kept, np.cumsum(kept) - 1, order[kept]

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word occurs before a position of the permuted text."""
        start = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = (word >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indices of the phrases that occur, and their ranges of suffixes. Phrases end at the last column."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1):
            go = np.flatnonzero(lengths[alive] >= back)
            word = phrases[alive[go], -back]
            base = self.first[word]
            low[go], high[go] = base + self.rank(word, low[go]), base + self.rank(word, high[go])
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk back through the text to the nearest sample."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.kept[rows])
        while len(open_):
            word = self.last[rows[open_]]
            rows[open_] = self.first[word] + self.rank(word, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.kept[rows[open_]]]
        return self.samples[self.sample_at[rows]] + steps


@dataclass(frozen=True)
class Phrases:
    """Benchmark phrases as word numbers, right-aligned, and the items each belongs to."""

    words: np.ndarray  # sorted hashes; a word's number is its place, from 1
    table: np.ndarray
    lengths: np.ndarray
    item_from: np.ndarray
    item_index: np.ndarray
    items: np.ndarray


def phrases_of(items: list[tuple[str | None, str]], window: int) -> Phrases:
    """All runs of ``window`` words of the items; an item of fewer words is one phrase."""
    data = np.frombuffer("\n".join(t or "" for _, t in items).encode(), np.uint8)
    sizes = [len((t or "").encode()) + 1 for _, t in items]
    chunk = Chunk(None, LOWER[data], np.minimum(np.cumsum([0, *sizes]), len(data)))
    words = Words(chunk, SEPARATORS)
    known, number = np.unique(words.hashes(chunk.data), return_inverse=True)
    found: dict[tuple[int, ...], set[int]] = defaultdict(set)
    for item, (first, last) in enumerate(zip(words.offsets, words.offsets[1:])):
        mine = (number[first:last] + 1).tolist()
        for at in range(max(1, len(mine) - window + 1) if mine else 0):
            found[tuple(mine[at : at + window])].update([] if items[item][0] is None else [item])
    table = np.zeros((len(found), window), np.int64)
    for row, phrase in zip(table, found):
        row[-len(phrase) :] = phrase
    counts = np.array([len(x) for x in found.values()], np.int64)
    return Phrases(
        known,
        table,
        (table > 0).sum(axis=1),
        np.concatenate(([0], np.cumsum(counts))),
        np.array([i for x in found.values() for i in x], np.int64),
        np.array([i for i, _ in items], object),
    )


def _occurrences(words: Words, hashes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that occur and the words where they begin, from an index of one shard.

    Only stretches of benchmark words at least as long as the shortest phrase
    can hold one, so only they are indexed.
    """
    none = np.zeros(0, np.int64)
    if not len(phrases.table):
        return none, none
    number = np.searchsorted(phrases.words, hashes)
    number[number == len(phrases.words)] = 0
    number = np.where(phrases.words[number] == hashes, number + 1, 0)
    breaks = np.zeros(len(number) + 1, bool)
    breaks[words.offsets] = True
    edge = np.flatnonzero(breaks[:-1] | (number == 0))
    starts = np.where(number[edge] == 0, edge + 1, edge)
    ends = np.append(edge[1:], len(number))
    long = ends - starts >= phrases.lengths.min()
    starts, size = starts[long], (ends - starts)[long] + 1
    if not len(starts):
        return none, none
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts, size)
    symbols = number[np.minimum(at, len(number) - 1)]
    symbols[np.cumsum(size) - 1] = 0
    index = FMIndex(symbols)
    there = np.zeros(len(phrases.words) + 1, bool)
    there[0] = there[symbols] = True
    asked = np.flatnonzero(there[phrases.table].all(axis=1))
    phrase, low, high = index.search(phrases.table[asked], phrases.lengths[asked])
    count = high - low
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return asked[np.repeat(phrase, count)], at[index.locate(rows)]


def _scan(batches: Iterator[pa.RecordBatch], shared, cut: bool, field: str | None) -> Iterator[pa.RecordBatch]:
    phrases: Phrases = shared.value
    for batch in batches:
        done = 0
        for chunk in chunks(batch, SHARD_BYTES, field):
            words = Words(chunk, SEPARATORS)
            found, at = _occurrences(words, words.hashes(LOWER[chunk.data]), phrases)
            row = np.searchsorted(words.offsets, at, "right") - 1
            hit = covered(len(words), at, at + phrases.lengths[found])
            earlier = batch.column(2).slice(done, len(chunk)).to_pylist()  # from other phrases
            items = [set(x or ()) for x in batch.column(3).slice(done, len(chunk)).to_pylist()]
            done += len(chunk)
            for r, p in np.unique(np.stack((row, found)), axis=1).T:
                mine = phrases.item_index[phrases.item_from[p] : phrases.item_from[p + 1]]
                items[r].update(phrases.items[mine])
            spans, texts, hits = [], [], []
            for r, old in enumerate(earlier):
                a, b, base = words.offsets[r], words.offsets[r + 1], chunk.offsets[r]
                mine = hit[a:b]
                if old:
                    mine = mine | covered(
                        b - a,
                        np.searchsorted(words.starts[a:b] - base, [s["start"] for s in old]),
                        np.searchsorted(words.starts[a:b] - base, [s["end"] for s in old]),
                    )
                hits.append(int(mine.sum()))
                first, last = runs_of(mine) if hits[-1] else ((), ())
                spans.append([
                    {"start": int(words.starts[a + i] - base), "end": int(words.ends[a + j - 1] - base)}
                    for i, j in zip(first, last)
                ])
                if cut and spans[-1]:
                    text, at_byte, parts = chunk.text(r), 0, []
                    for s in spans[-1]:
                        parts.append(text[at_byte : s["start"]])
                        at_byte = s["end"]
                    texts.append(b"".join([*parts, text[at_byte:]]).decode())
                else:
                    texts.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.ids,
                    pa.array(words.counts(), pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    pa.array(texts, pa.string()),
                ],
                ["id", "n_words", "n_hit", "spans", "items", "clean"],
            )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
    cut: bool = False,
    items_at_once: int = 200_000,
) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a benchmark item.

    One row per document: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``spans`` (their byte ranges, merged), ``items`` (ids of the
    items, as sorted strings) and, with ``cut``, ``clean``: the text without the
    spans, null if there are none. ``id_col`` may be a struct that carries whole
    rows along; then name its own text, as in ``row.text``. Case doesn't matter
    for A-Z. An item of fewer words than ``window``
    matches as a whole, one without words never; null texts have no words. Passages
    of an item without an id are hit like all others, but it isn't listed in ``items``.

    The benchmark is read in blocks of ``items_at_once`` items, so that what is
    broadcast stays bounded; with several blocks the documents pass once for each.
    """
    spark = docs.sparkSession
    nothing = [F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items")]
    field = field_of(text_col, id_col)
    text = (F.lit(None) if field else F.col(text_col)).cast("string").alias("text")
    frame = docs.select(F.col(id_col).alias("id"), text, *nothing)
    items = benchmark.select(F.col(item_col).cast("string"), F.col("text").cast("string"))

    def scan(source: DataFrame, block: list[tuple[str, str]]) -> DataFrame:
        phrases = phrases_of(block, window)
        return source.mapInArrow(
            partial(_scan, shared=spark.sparkContext.broadcast(phrases), cut=cut, field=field),
            result_type(source, "id", f"n_words long, n_hit long, spans {SPANS}, items array<string>, clean string"),
        )

    block: list[tuple[str, str]] = []
    for row in items.toLocalIterator():
        if len(block) == items_at_once:
            if field:
                frame = stored(scan(frame, block), "passages").select("id", text, "spans", "items")
            else:
                carried = frame.withColumn("id", F.struct("id", "text"))
                frame = stored(scan(carried, block), "passages").select("id.id", "id.text", "spans", "items")
            block = []
        block.append(tuple(row))
    return scan(frame, block).withColumnRenamed("id", id_col)


def decontamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document comes from which benchmark items."""
    found = find_passages(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
