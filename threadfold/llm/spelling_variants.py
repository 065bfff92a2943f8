"""Group words that are spelling variants of more frequent ones.

The vocabulary is cut into shards, each indexed in both reading directions.
Two words one error apart agree in their first or their second half. So each
word is looked up twice: one half is matched exactly, then the match grows
across the other half with one error allowed. A range of suffix ranks stands
for all words that still fit.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.functions.ids import assign_dense_ids
from threadfold.llm.components import stored
from threadfold.llm.decontamination import suffix_order

LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")  # Latin letters up to U+00FF, in UTF-8
SHARD_WORDS = 1 << 16
HELD_WORDS = 1 << 19
BLOCK = 1 << 12
TOP = "\U0010ffff"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def batch() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for texts in batches:
        for text in texts.column(0).cast(pa.large_binary()):
            counts.update(LETTERS.findall((text.as_py() or b"").lower()))  # bytes: only A-Z change
            if len(counts) > HELD_WORDS:
                yield batch()
                counts.clear()
    if counts:
        yield batch()


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Words of all texts and how often they occur: (word, n).

    Words are runs of Latin letters up to U+00FF with A-Z in lower case;
    shorter or rarer ones than asked for are left out. Null texts have none.
    """
    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(_counted, "word string, n long")
    totals = parts.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= min_count)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Direction:
    """Suffix ranks of delimited words read in one direction.

    Symbols are numbered from 1 and 0 delimits words. Putting a symbol in
    front of a pattern turns its range of ranks into that of the longer
    pattern. Words are sorted, so the rank of a delimiter in front of a word
    is the word's place.
    """

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        before = text[order - 1]
        self.size, self.symbols = len(text), symbols
        self.before = before
        places = np.argsort(before, kind="stable")
        self.sorted = before[places] * self.size + places
        self.step = np.empty_like(places)  # the rank that a suffix gets with the symbol in front of it
        self.step[places] = np.arange(self.size)
        self.levels = []
        for bit in range(max(1, symbols - 1).bit_length() - 1, -1, -1):
            ones = before >> bit & 1
            zeros = np.concatenate(([0], np.cumsum(ones == 0)))
            self.levels.append((bit, zeros))
            before = np.concatenate((before[ones == 0], before[ones == 1]))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of ``symbol`` followed by the patterns of these ranges."""
        start, end = np.zeros_like(low), np.zeros_like(low)
        one = high - low == 1
        fits = np.flatnonzero(one)
        fits = fits[self.before[low[fits]] == symbol[fits]]
        start[fits] = self.step[low[fits]]
        end[fits] = start[fits] + 1
        more = np.flatnonzero(~one)
        for out, at in ((start, low), (end, high)):
            out[more] = np.searchsorted(self.sorted, symbol[more] * self.size + at[more])
        return start, end

    def smaller(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How many patterns of each range have a smaller symbol in front."""
        count = np.zeros_like(low)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            count += np.where(one, zeros[high] - zeros[low], 0)
            low, high = (np.where(one, zeros[-1] + at - zeros[at], zeros[at]) for at in (low, high))
        return count


class TwoWayIndex:
    """Finds the words of a sorted vocabulary that are one error away from others."""

    def __init__(self, words: list[str]):
        self.alphabet = np.unique(_code_points("".join(words)))
        self.symbols = len(self.alphabet) + 1
        readings = [word[::-1] for word in words]
        self.forth = Direction(self.encode(_code_points("\0".join(["", *words, ""]))), self.symbols)
        self.back = Direction(self.encode(_code_points("\0".join(["", *sorted(readings), ""]))), self.symbols)
        self.backwards = np.array(sorted(range(len(words)), key=readings.__getitem__))

    def encode(self, letters: np.ndarray) -> np.ndarray:
        """Symbol numbers of code points; one past the alphabet for those that the vocabulary lacks, 0 for 0."""
        at = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == letters
        return np.where(letters == 0, 0, np.where(known, at + 1, self.symbols))

    def near(self, words: list[str], first_half: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the vocabulary) of words that agree in one half and differ by one error.

        The half is matched from the middle of the word outwards to its
        delimiter. From there, the match grows the other way, across the half
        that may hold the error.
        """
        if first_half:
            exact_way, free_way = self.forth, self.back
            halves = [(word[: len(word) // 2][::-1], word[len(word) // 2 :]) for word in words]
        else:
            exact_way, free_way = self.back, self.forth
            halves = [(word[len(word) // 2 :], word[: len(word) // 2][::-1]) for word in words]
        exact, free = (self._table([half[k] for half in halves]) for k in (0, 1))
        at = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), exact_way.size)
        other = low.copy()  # where the range begins in the other direction; both are equally long
        for symbol in exact.T:
            go = np.flatnonzero((symbol[at] >= 0) & (symbol[at] < self.symbols))
            lost = symbol[at] == self.symbols
            other[go] += exact_way.smaller(symbol[at[go]], low[go], high[go])
            low[go], high[go] = exact_way.extend(symbol[at[go]], low[go], high[go])
            alive = (low < high) & ~lost
            at, low, high, other = at[alive], low[alive], high[alive], other[alive]
        return self._grow(free_way, free, at, other, other + high - low, first_half)

    def _table(self, halves: list[str]) -> np.ndarray:
        """Symbols of each half, then a delimiter, then -1."""
        width = max(map(len, halves)) + 2
        table = self.encode(np.array(halves, f"U{width}").view(np.uint32).reshape(-1, width))
        table[np.arange(width) > np.array([len(half) for half in halves])[:, None]] = -1
        return table

    def _grow(self, way: Direction, free: np.ndarray, at, low, high, first_half: bool):
        """Extend ranges over ``free`` with exactly one error, up to and including the delimiter."""
        place, wrong = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(at):
            symbol = free[at, place]
            next_ = [(at, place + 1, low, high, wrong, symbol)]  # the same symbol
            clean = np.flatnonzero(~wrong)
            letter = clean[symbol[clean] > 0]
            # one left out: go on with the symbol after it
            after = free[at[letter], place[letter] + 1]
            next_.append((at[letter], place[letter] + 2, low[letter], high[letter], np.ones(len(letter), bool), after))
            # one added or replaced: any symbol, for short ranges only those that stand there, one word at a time
            wide = high[clean] - low[clean] >= self.symbols
            row, new = np.divmod(np.arange(wide.sum() * (self.symbols - 1)), self.symbols - 1)
            row, new = clean[wide][row], new + 1
            spans = [(row, new, low[row], high[row])]
            narrow = clean[~wide]
            counts = high[narrow] - low[narrow]
            row = np.repeat(narrow, counts)
            one = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            letters = way.before[one] > 0
            spans.append((row[letters], way.before[one[letters]], one[letters], one[letters] + 1))
            row, new, start, end = (np.concatenate(x) for x in zip(*spans))
            replaced = (symbol[row] > 0) & (symbol[row] != new)
            for step, rows in ((0, slice(None)), (1, replaced)):
                next_.append((at[row[rows]], place[row[rows]] + step, start[rows], end[rows], np.ones(len(row[rows]), bool), new[rows]))
            at, place, low, high, wrong, symbol = (np.concatenate(x) for x in zip(*next_))
            known = symbol < self.symbols
            at, place, low, high, wrong, symbol = (x[known] for x in (at, place, low, high, wrong, symbol))
            low, high = way.extend(symbol, low, high)
            done = (symbol == 0) & wrong & (low < high)
            words = low[done] - 1 if not first_half else self.backwards[low[done] - 1]
            found.append((at[done], words))
            alive = (low < high) & (symbol > 0)
            at, place, low, high, wrong = (x[alive] for x in (at, place, low, high, wrong))
        pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found)]), axis=1)
        return pairs[0], pairs[1]


def _near_words(words: pa.Table, asking: pa.Table, first_half: bool) -> pa.Table:
    """Near words of one shard for each word routed to it."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])
    if not len(words) or not len(asking):
        return schema.empty_table()
    words = words.sort_by("word")
    known = words["word"].to_pylist()
    index = TwoWayIndex(known)
    parts = []
    for start in range(0, len(asking), BLOCK):
        block = asking.slice(start, BLOCK)
        asked = block["asked"].to_pylist()
        row, place = index.near(asked, first_half)
        if not first_half:  # pairs that agree in the first half as well are found from there
            differ = [not known[p].startswith(asked[r][: len(asked[r]) // 2]) for r, p in zip(row.tolist(), place.tolist())]
            row, place = row[differ], place[differ]
        columns = [block["asked"].take(row), block["asked_n"].take(row), words["word"].take(place), words["n"].take(place)]
        parts.append(pa.table(columns, schema=schema))
    return pa.concat_tables(parts)


def _near_by_half(words: DataFrame, first_half: bool) -> DataFrame:
    """Pairs of near words that agree in one half: (word, n, near, near_n).

    Shards are ranges of the sorted vocabulary (read backwards for the second
    half), so only those whose range has the half of a word need to be asked.
    """
    middle = F.floor(F.char_length("word") / 2).cast("int")
    way = F.col("word") if first_half else F.reverse("word")
    half = F.left("word", middle) if first_half else F.reverse(F.expr("substring(word, int(char_length(word) div 2) + 1)"))
    placed = assign_dense_ids(words.withColumn("_way", way), "_way", -1, "_place")
    placed = stored(placed.withColumn("shard", F.floor(F.col("_place") / SHARD_WORDS)), "vocabulary")
    # one row a shard: where its range starts and ends
    ranges = placed.groupBy("shard").agg(F.min("_way").alias("low"), F.max("_way").alias("high")).orderBy("shard").collect()
    lows, highs = [r.low for r in ranges], [r.high for r in ranges]

    @F.udf("array<long>")
    def shards(half):
        return list(range(bisect_left(highs, half), bisect_right(lows, half + TOP)))

    asked = F.col("word").alias("asked"), F.col("n").alias("asked_n")
    asking = placed.select(*asked, F.explode(shards(half)).alias("shard"))
    return placed.select("shard", "word", "n").groupBy("shard").cogroup(asking.groupBy("shard")).applyInArrow(
        partial(_near_words, first_half=first_half), "word string, n long, near string, near_n long"
    )


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """For each word of (word, n), the more frequent word that it is a misspelling of.

    Two words are near if one inserted, deleted or replaced code point turns
    one into the other; words need at least two code points. ``form`` is the
    near word with the largest n (of equal ones, the first in code-point
    order) if that is at least ``factor`` times the word's own, else null;
    ``form_n`` is its n and ``n_near`` the number of near words. ``root``
    follows forms to the last one, and is the word itself without a form.
    Words are distinct and not null. An empty table gives none.
    """
    words = stored(words.select("word", F.col("n").cast("long")), "words")
    near = _near_by_half(words, True).union(_near_by_half(words, False))
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    known = F.when(-F.col("best.minus_n") >= factor * F.col("n"), F.col("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        known["near"].alias("form"), (-known["minus_n"]).alias("form_n"),
    )
    found = stored(found.withColumn("root", F.coalesce("form", "word")), "forms")
    # n grows along a chain of forms, so jumps of doubled length soon reach its end
    while True:
        step = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = (F.col("_next") != F.col("root")).alias("_moved")
        jumped = found.join(step, "root").select(*found.columns[:-1], F.col("_next").alias("root"), moved)
        jumped = stored(jumped, "forms")
        found = jumped.drop("_moved")
        if not jumped.where("_moved").limit(1).count():
            return found.select("word", "form", "root", "n", "n_near", "form_n")
