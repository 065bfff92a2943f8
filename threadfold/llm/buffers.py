"""Vectorised text helpers shared by the corpus operators.

Spark hands a task its texts as Arrow batches, in which all texts of a batch
lie in one UTF-8 byte buffer. The helpers here work on that buffer with numpy:
they find words, hash them, and hash every run of k bytes or words in a
constant number of passes, whatever the number of documents. A document is
never cut: a chunk holds whole texts, and grows if a single text needs it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

U64 = np.uint64
CHUNK_BYTES = 1 << 20

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


class Chunk:
    """Some whole texts: their ids, their bytes end to end, and where each starts."""

    def __init__(self, ids: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.ids, self.data, self.offsets = ids, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def field_of(text_col: str, id_col: str) -> str | None:
    """The field that holds the text if ``text_col`` lies in the struct ``id_col``, as ``row.text`` does in ``row``."""
    return text_col.removeprefix(f"{id_col}.") if text_col.startswith(f"{id_col}.") else None


def result_type(frame: DataFrame, id_col: str, others: str) -> T.StructType:
    """The id of ``frame`` as ``id``, whatever its type and the names in it, and the columns that ``others`` declares."""
    return T.StructType([T.StructField("id", frame.select(id_col).schema[0].dataType), *T.StructType.fromDDL(others)])


def chunks(batch: pa.RecordBatch, size: int = CHUNK_BYTES, field: str | None = None) -> Iterator[Chunk]:
    """Cut a batch of (id, text) into chunks of about ``size`` bytes of whole texts; null reads as empty.

    With ``field``, texts are that field of the ids, so that rows carried along hold them only once.
    """
    texts = pc.struct_field(batch.column(0), field) if field else batch.column(1)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        start = offsets[first]
        yield Chunk(
            batch.column(0).slice(first, last - first),
            data[start : offsets[last]],
            offsets[first : last + 1] - start,
        )
        first = last


_series: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of ``base`` and of its inverse modulo 2**64; kept unless a very long text asks for more."""
    if base in _series and len(_series[base][0]) >= n:
        return _series[base]
    both = []
    for x in (base, pow(base, -1, 1 << 64)):
        powers = np.full(max(n, CHUNK_BYTES + 1), x, U64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers, out=powers))
    if n <= CHUNK_BYTES + 1:
        _series[base] = tuple(both)
    return tuple(both)


class Rolling:
    """Hashes of arbitrary runs of a sequence of 64-bit values, equal for equal runs.

    The hash of ``values[s:e]`` is the polynomial sum of its values modulo
    2**64; one prefix sum answers any number of runs.
    """

    def __init__(self, values: np.ndarray, base: int):
        power, self._inverse = _powers(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, k: int) -> np.ndarray:
        """Hashes of all runs of ``k`` values, by start; also across texts."""
        n = max(0, len(self._sums) - k)
        return mix((self._sums[k:] - self._sums[:n]) * self._inverse[:n])


BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class Words:
    """Where the words of a chunk start and end, and which of them belong to each text."""

    def __init__(self, chunk: Chunk, separators: np.ndarray):
        inside = ~separators[chunk.data]
        n = len(inside)
        edges = chunk.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        starts, ends = inside.copy(), inside.copy()
        if n:
            starts[1:] &= ~inside[:-1]
            ends[:-1] &= ~inside[1:]
            starts[edges] = inside[edges]
            ends[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        self.offsets = np.searchsorted(self.starts, chunk.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return Rolling(BYTE_VALUES[data], BYTE_BASE).runs(self.starts, self.ends)


def inside_rows(offsets: np.ndarray, length: int, k: int) -> np.ndarray:
    """For each start of a run of ``k`` items: does the run stay within one row?"""
    ok = np.ones(max(0, length - k + 1), bool)
    if len(ok):
        for back in offsets[1:-1]:
            ok[max(0, back - k + 1) : back] = False
    return ok


def _sliding(a: np.ndarray, w: int, pick) -> np.ndarray:
    span = 1
    while span * 2 <= w:
        a = pick(a[:-span], a[span:])
        span *= 2
    return pick(a[: len(a) - (w - span)], a[w - span :]) if span < w else a


def anchors(grams: np.ndarray, valid: np.ndarray, w: int) -> np.ndarray:
    """Positions holding the smallest gram of some valid window of ``w`` grams.

    ``valid`` says by window start which windows count. Equal windows choose
    equal relative positions, so two copies of a window always share an
    anchor, while only about two in ``w`` positions are anchors.
    """
    if not len(valid) or not valid.any():
        return np.zeros(0, np.int64)
    least = np.where(valid, _sliding(grams, w, np.minimum), U64(0))
    padded = np.zeros(len(least) + 2 * (w - 1), U64)
    padded[w - 1 : w - 1 + len(least)] = least
    best = _sliding(padded, w, np.maximum)
    return np.flatnonzero((best == grams[: len(best)]) & (best > 0))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the positions that lie in any of the half-open spans."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    steps = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def groups(starts: np.ndarray, n: int) -> np.ndarray:
    """The group index of each of ``n`` items, given where groups start."""
    out = np.zeros(n, np.int64)
    out[starts[1:]] = 1
    return np.cumsum(out)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace undirected edges by one edge from each node to the smallest node it reaches."""
    nodes, flat = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = flat[: len(a)], flat[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, root):
            break
        root = new
    away = root != np.arange(len(nodes))
    return nodes[away], nodes[root[away]]
