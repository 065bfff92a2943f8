"""Tell a text's language by cross-parsing it with labelled text of each language.

A text is cut greedily into the longest phrases that occur in the sample of a
language. The fewer phrases it takes, the closer the text is to that
language; per byte and in bits this estimates the cross-entropy. A suffix
automaton of the sample finds the longest phrases in one step per byte, and
the steps of thousands of text segments run side by side in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import LOWER, chunks, field_of, result_type

SEGMENT = 1024
UNDETERMINED = "und"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_CLASS = LOWER.copy()
_CLASS[:65] = _CLASS[91:97] = _CLASS[123:128] = 32  # digits, punctuation, white space: no letters


@dataclass(frozen=True)
class Samples:
    """Sample text by language; the model is no more than these."""

    texts: tuple[tuple[str, bytes], ...]


def learn(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: Column | None = None,
    sample_bytes: int = 24_000,
    documents: int = 96,
) -> Samples:
    """Draw a bounded sample of text per language from labelled documents.

    Of each language about ``documents`` documents, chosen by the hash
    ``order``, give up to ``sample_bytes`` bytes in all, a longer text one piece
    of a twelfth of that from a place set by the hash; that is all that reaches
    the driver. Rows without label or letters teach nothing.
    """
    order = F.xxhash64(text_col) if order is None else order
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return Samples(())
    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col(lang_col) == lang, F.lit(int(min(1.0, documents / n) * (1 << 30)))).otherwise(share)
    each = sample_bytes // 12
    start = F.pmod(F.xxhash64(order), F.greatest(F.char_length(text_col) - each, F.lit(0)) + 1) + 1
    rows = (
        labelled.where(F.pmod(order, F.lit(1 << 30)) <= share)
        .select(lang_col, order.alias("_o"), F.substring(text_col, start.cast("int"), F.lit(each)))
        .collect()
    )
    out: dict[str, bytes] = {}
    for lang, _, text in sorted(rows):
        if any(c.isalpha() for c in text):
            out[lang] = (out.get(lang, b"") + b" " + text.encode())[:sample_bytes]
    return Samples(tuple(sorted(out.items())))


def automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text`` from state 0."""
    edges: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        state = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return edges


@lru_cache(maxsize=1)
def _tables(samples: Samples) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All automata as one table, the columns of its symbols, the first states, and bits per phrase.

    An entry is the next state's row times the number of columns. A phrase
    that can't go on starts anew, and its entry is negative. Column 0 pads
    short segments and changes nothing.
    """
    plain = [_CLASS[np.frombuffer(t, np.uint8)] for _, t in samples.texts]
    used = np.unique(np.concatenate(plain))
    column = np.ones(256, np.int32)  # column 1: symbols that no sample has
    column[used] = np.arange(len(used)) + 2
    column = column[_CLASS]
    width = len(used) + 2
    parts, roots, row = [], [], 0
    for text in plain:
        edges = automaton((np.searchsorted(used, text) + 2).astype(np.uint8).tobytes())
        table = np.full((len(edges), width), -1, np.int32)
        for state, out in enumerate(edges):
            table[state, list(out)] = list(out.values())
        fresh = np.where(table[0] >= 0, table[0], 0)
        table = np.where(table >= 0, (table + row) * width, -(fresh + row) * width - 1)
        table[:, 0] = (np.arange(len(edges)) + row) * width
        parts.append(table.ravel())
        roots.append(row * width)
        row += len(edges)
    bits = np.array([np.log2(len(t) + 1) for t in plain])
    return np.concatenate(parts), column, np.array(roots, np.int32), bits


def phrases(data: np.ndarray, offsets: np.ndarray, samples: Samples) -> np.ndarray:
    """Phrases per language (rows) and text (columns).

    Segments of long texts are parsed apart. A byte that a language lacks
    ends the phrase before it.
    """
    table, column, roots, _ = _tables(samples)
    symbols = column[data]
    size = np.diff(offsets)
    pieces = -(-size // SEGMENT)
    row = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[row] + nth * SEGMENT
    length = np.minimum(SEGMENT, offsets[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    start, length, row = start[order], length[order], row[order]
    state = np.repeat(roots[:, None], len(row), axis=1)
    count = np.zeros(state.shape, np.int32)
    symbols = np.concatenate((symbols, np.zeros(1, np.int32)))
    running = np.searchsorted(-length, -np.arange(SEGMENT), "left")
    for step in range(int(length[0]) if len(length) else 0):
        n = running[step]
        now = table[state[:, :n] + symbols[start[:n] + step]]
        new = now < 0
        count[:, :n] += new
        state[:, :n] = now ^ -new.astype(np.int32)
    out = np.zeros((len(roots), len(size)), np.int64)
    for lang in range(len(roots)):
        out[lang] = np.bincount(row, count[lang] + 1, minlength=len(size))[: len(size)]
    return out


def _identify(batches: Iterator[pa.RecordBatch], samples: Samples, field: str | None) -> Iterator[pa.RecordBatch]:
    names = np.array([lang for lang, _ in samples.texts] + [UNDETERMINED], object)
    for batch in batches:
        for chunk in chunks(batch, 2 << 20, field):
            letters = np.concatenate(([0], np.cumsum(_LETTER[chunk.data], dtype=np.int32)))[chunk.offsets]
            known = np.diff(letters) > 0
            for i in np.flatnonzero(~known):
                known[i] = any(c.isalpha() for c in chunk.text(i).decode(errors="ignore"))
            best, score = np.full(len(chunk), len(names) - 1), np.zeros(len(chunk))
            if samples.texts:
                bits = phrases(chunk.data, chunk.offsets, samples) * _tables(samples)[3][:, None]
                best = np.where(known, bits.argmin(axis=0), best)
                share = 1 / np.maximum(bits, 1e-9)
                score = np.where(known, share.max(axis=0) / share.sum(axis=0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [chunk.ids, pa.array(names[best], pa.string()), pa.array(score), pa.array(known)],
                ["id", "lang_pred", "score", "has_letters"],
            )


def identify(docs: DataFrame, samples: Samples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: the id, ``lang_pred``, ``score`` and ``has_letters``.

    The language whose sample needs the fewest bits wins; ``score`` is its
    share of the inverse bits of all languages. A null text, one without any
    letter, or any text if nothing was learned, is ``und`` with score 0;
    ``has_letters`` tells these cases apart. Ties go to the first language by name. Ids may repeat or be null. ``id_col`` may be a
    struct that carries whole rows along; then name its own text, as in ``row.text``.
    """
    field = field_of(text_col, id_col)
    texts = [] if field else [F.col(text_col).cast("string")]
    return docs.select(F.col(id_col).alias("id"), *texts).mapInArrow(
        partial(_identify, samples=samples, field=field),
        result_type(docs, id_col, "lang_pred string, score double, has_letters boolean"),
    ).withColumnRenamed("id", id_col)


def split_of(id_col: str, parts: int) -> Column:
    """A stable fold from 0 to ``parts`` - 1 by the checksum of the id as text."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    samples = learn(docs.where(split_of("doc_id", 4) != 2), order=F.xxhash64("doc_id"))
    return identify(docs, samples).select(
        "doc_id", (split_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )
