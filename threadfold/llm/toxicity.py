"""Score texts for toxicity with a string-kernel support vector machine.

Two words are alike if they share letters in the same order, gaps allowed:
the kernel counts common subsequences of three letters, each gap halving its
weight. So an insult with inserted characters or another ending still
resembles the one that was learned. Nyström landmarks, words picked from the
labelled texts, span the space in which a linear machine is trained. Its
decision is then folded into one weight per subsequence, so that scoring a
word takes a few table look-ups. A text is judged by its worst words.

In texts to be scored, several signs between letters count as one, and letters
that stand alone one after the other are read as one word, so spelling an
insult out doesn't hide it. Words over ``LONGEST`` bytes, such as whole
sentences in scripts without spaces, are read as overlapping pieces, in
training as in scoring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import CHUNK_BYTES, LOWER, WHITE_SPACE, Chunk, Words, chunks

# offsets of the second and third letter, and the weight: one half for each letter skipped
PATTERNS = ((1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25))
LETTERS = 64
WORST = 3
PIECE = 5
LONGEST = 40
SPAN = 24  # bytes of each piece of a longer word; pieces start SPAN / 2 apart
LONG_WORD = re.compile(rb"\S{%d,}" % (LONGEST + 1))

# letters from 1, digits, then bytes beyond ASCII; 0 is no letter and only fills a gap
_LETTER = np.zeros(256, np.int32)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[48:58] = np.arange(27, 37)
_LETTER[128:] = 37 + np.arange(128) % 27


def spelt_together(chunk: Chunk) -> Chunk:
    """The texts with at most one sign between letters, and nothing between three or more letters that stand alone."""
    sign = (_LETTER[LOWER[chunk.data]] == 0) & ~WHITE_SPACE[chunk.data]
    keep = np.ones(len(sign), bool)
    keep[1:] = ~(sign[1:] & sign[:-1])
    runs = Words(chunk, _LETTER[LOWER] == 0)
    letters = np.concatenate(([0], np.cumsum(chunk.data & 0xC0 != 0x80)))  # later bytes of a letter don't count
    alone = letters[runs.ends] - letters[runs.starts] == 1
    text = np.repeat(np.arange(len(chunk)), runs.counts())
    link = np.concatenate(([False], alone[:-1] & alone[1:] & (text[:-1] == text[1:]), [False]))
    joined = np.flatnonzero(link[1:-1] & (link[:-2] | link[2:])) if len(runs) else np.zeros(0, np.int64)
    gaps = np.zeros(len(sign) + 1, np.int8)
    np.add.at(gaps, runs.ends[joined], 1)
    np.add.at(gaps, runs.starts[joined + 1], -1)
    keep &= np.cumsum(gaps[:-1], dtype=np.int8) == 0
    place = np.concatenate(([0], np.cumsum(keep)))
    return Chunk(chunk.ids, chunk.data[keep], place[chunk.offsets])


def in_pieces(text: bytes) -> bytes:
    """The text with each word over ``LONGEST`` bytes written as overlapping pieces, a space between them."""
    step = SPAN // 2
    return LONG_WORD.sub(lambda w: b" ".join(w[0][i : i + SPAN] for i in range(0, len(w[0]) - step, step)), text)


def all_in_pieces(chunk: Chunk) -> Chunk:
    if not LONG_WORD.search(chunk.data):
        return chunk
    texts = [in_pieces(chunk.text(row)) for row in range(len(chunk))]
    return Chunk(chunk.ids, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern: where it starts, the code of its three letters, and its weight."""
    letter = _LETTER[LOWER[data]]
    left = np.zeros(len(data), np.int32)  # bytes to the end of the word
    size = ends - starts
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    left[np.repeat(starts, size) + at] = np.repeat(size, size) - at
    for second, third, weight in PATTERNS:
        n = max(0, len(data) - third)
        a, b, c = letter[:n], letter[second : second + n], letter[third : third + n]
        ok = np.flatnonzero((left[:n] > third) & (a > 0) & (b > 0) & (c > 0))
        yield ok, (a[ok] * LETTERS + b[ok]) * LETTERS + c[ok], weight


def word_scores(data: np.ndarray, words: Words, weights: np.ndarray) -> np.ndarray:
    """The kernel product of every word with ``weights``, the word at length 1."""
    out = np.zeros(len(words))
    first = 0
    while first < len(words):  # about a megabyte of words at a time
        base = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, base + CHUNK_BYTES)))
        starts, ends = words.starts[first:last] - base, words.ends[first:last] - base
        part = data[base : base + ends[-1]]
        value, size = np.zeros(len(part)), np.zeros(len(part))
        for at, code, weight in subsequences(part, starts, ends):
            value[at] += weight * weights[code]
            size[at] += weight * weight
        value, size = np.add.reduceat(value, starts), np.add.reduceat(size, starts)
        out[first:last] = np.where(size > 0, value / np.sqrt(np.maximum(size, 1e-9)), 0)
        first = last
    return out


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of words at length 1: (word, code, weight)."""
    data = np.frombuffer(b" ".join(words), np.uint8)
    found = Words(Chunk(None, data, np.array([0, len(data)])), WHITE_SPACE)
    parts = [(np.searchsorted(found.starts, at, "right") - 1, code, np.full(len(at), w)) for at, code, w in subsequences(data, found.starts, found.ends)]
    word, code, weight = (np.concatenate(x) for x in zip(*parts))
    size = np.sqrt(np.bincount(word, weight**2, minlength=len(words)))
    return word, code, weight / size[word]


def worst_words(scores: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices and scores of each text's worst ``WORST`` words, worst first.

    Words that a text lacks have index -1 and score 0, and no score is below 0:
    such words are all equally harmless.
    """
    order = np.lexsort((-scores, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))))
    at = offsets[:-1, None] + np.arange(WORST)
    there = at < offsets[1:, None]
    index = np.where(there, np.append(order, -1)[np.minimum(at, len(order))], -1)
    return index, np.where(there, np.maximum(np.append(scores, 0)[index], 0), 0)


@dataclass(frozen=True)
class Model:
    """A weight per subsequence, and the line from a text's worst words to its log odds."""

    weights: np.ndarray
    shift: float  # puts words that are clean by the machine's margin below 0
    line: np.ndarray


def train(texts: list[bytes], toxic: np.ndarray, landmarks: int = 256, rounds: int = 5, cost: float = 10.0) -> Model:
    """Fit the machine to labelled texts.

    A toxic text is only known to hold some toxic word. Training starts from
    the words most typical of toxic texts, then alternates between fitting the
    machine and taking each toxic text's worst word, and the next if it is at
    least half as bad, against the words of clean texts that come closest.
    """
    texts = [in_pieces(t) for t in texts]
    pieces = lambda w: {w[i : i + PIECE] for i in range(max(1, len(w) - PIECE + 1))}
    words_of = lambda t: {w for w in t.translate(LOWER.tobytes()).split() if len(w) >= 3}
    bad, good, plain = Counter(), Counter(), Counter()
    for text, label in zip(texts, toxic):
        bag = words_of(text)
        (bad if label else good).update(set().union(*map(pieces, bag)))
        if not label:
            plain.update(bag)
    share = max(1, (toxic == 0).sum()) / max(1, toxic.sum())

    def evidence(word: bytes) -> float:
        """How much more often toxic texts hold some piece of the word than clean ones."""
        return max(np.log((bad[p] * share + 1) / (good[p] + 1)) * min(bad[p], 20) ** 0.5 for p in pieces(word))

    typical = {w: evidence(w) for w in set().union(*[words_of(t) for t, label in zip(texts, toxic) if label])}
    spread = sorted(plain, key=lambda w: (-plain[w], w))
    chosen = sorted(typical, key=lambda w: (-typical[w], w))[: landmarks * 3 // 4] + spread[:: max(1, len(spread) // (landmarks // 4))]
    chosen = [w for w in dict.fromkeys(chosen) if any(_LETTER[list(w)])][:landmarks]
    if not chosen or not toxic.any() or toxic.all():
        rate = np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99)
        return Model(np.zeros(LETTERS**3), 0.0, np.array([0.0] * WORST + [np.log(rate / (1 - rate))]))
    word, code, weight = _features(chosen)
    used = np.unique(code)
    place = np.full(LETTERS**3, -1)
    place[used] = np.arange(len(used))
    basis = np.zeros((len(chosen), len(used)))
    np.add.at(basis, (word, place[code]), weight)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    keep = values > 1e-6 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])  # from kernel values to Nyström features
    project = basis.T @ whiten

    def embed(words: list[bytes]) -> np.ndarray:
        out = np.zeros((len(words), project.shape[1]))
        for first in range(0, len(words), 100):
            part = words[first : first + 100]
            w, c, x = _features(part)
            c = place[c]
            dense = np.zeros((len(part), len(used)))
            np.add.at(dense, (w[c >= 0], c[c >= 0]), x[c >= 0])
            out[first : first + len(part)] = dense @ project
        return out

    data = np.frombuffer(b"\n".join(texts), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    every = Words(Chunk(None, data, np.minimum(np.concatenate(([0], ends)), len(data))), WHITE_SPACE)
    lower = LOWER[data].tobytes()
    name = lambda i: lower[every.starts[i] : every.ends[i]]
    clean = np.repeat(toxic == 0, every.counts())
    score = np.zeros(len(every))
    for i in np.flatnonzero(~clean):
        score[i] = typical.get(name(i), 0.0)
    against = set(spread[:3000])
    weights = np.zeros(LETTERS**3)
    for _ in range(rounds):
        index, value = worst_words(score, every.offsets)
        clear = (value > value[:, :1] / 2) & (np.arange(WORST) < 2) & (toxic == 1)[:, None]
        worst = [name(i) for i in index[clear]]
        hard = np.flatnonzero(clean)[np.argsort(-score[clean])[:3000]]
        against |= {name(i) for i in hard}
        x = embed(worst + sorted(against))
        x = np.column_stack((x, np.ones(len(x))))
        y = np.where(np.arange(len(x)) < len(worst), 1.0, -1.0)
        w = np.zeros(x.shape[1])
        for _ in range(12):  # Newton steps on the squared hinge loss
            inside = y * (x @ w) < 1
            a = x[inside]
            w = np.linalg.solve(np.eye(len(w)) / cost + a.T @ a, a.T @ y[inside])
        weights = np.zeros(LETTERS**3)
        weights[used] = project @ w[:-1]
        shift = w[-1] + 1
        score = word_scores(data, every, weights) + shift
    top = np.column_stack((worst_words(score, every.offsets)[1], np.ones(len(texts))))
    line = np.zeros(WORST + 1)
    for _ in range(25):  # logistic regression on the worst words
        p = 1 / (1 + np.exp(-np.clip(top @ line, -30, 30)))
        pull = top.T @ (toxic - p) - 0.01 * line
        line = line + np.linalg.solve((top.T * (p * (1 - p))) @ top + 0.01 * np.eye(len(line)), pull)
    return Model(weights, shift, line)


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model: Model = shared.value
    for batch in batches:
        for chunk in map(all_in_pieces, map(spelt_together, chunks(batch))):
            words = Words(chunk, WHITE_SPACE)
            _, top = worst_words(word_scores(chunk.data, words, model.weights) + model.shift, words.offsets)
            odds = np.clip(top @ model.line[:-1] + model.line[-1], -500, 500)
            yield pa.RecordBatch.from_arrays([chunk.ids, pa.array(1 / (1 + np.exp(-odds)))], ["id", "score"])


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, from 0 to 1, of every text; null and empty texts get the lowest."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string")).mapInArrow(
        partial(_score, shared=shared), f"_id {kind}, score double"
    ).withColumnRenamed("_id", id_col)


def sample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", each: int = 1500
) -> tuple[list[bytes], np.ndarray]:
    """About ``each`` texts of either label (0 or 1), chosen by the hash of their id.

    Only the chosen ids are sent to the documents, and no more texts reach the driver.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    sizes = {r[0]: r[1] for r in labels.groupBy(label_col).count().collect()}
    share = F.lit(0)
    for label, n in sizes.items():
        share = F.when(F.col(label_col) == label, F.lit(int(min(1.0, each / n) * (1 << 30)))).otherwise(share)
    order = F.xxhash64(id_col)
    chosen = labels.where(F.pmod(order, F.lit(1 << 30)) <= share)
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, text_col)
    rows = sorted(texts.join(F.broadcast(chosen), id_col).select(order, label_col, text_col).collect())
    return [r[2].encode() for r in rows], np.array([r[1] for r in rows], np.int64)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(fold != 1)
    model = train(*sample(docs, labels))
    return score_texts(docs, model).select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
