"""Remove byte strings that occur more than once, found with a sparse suffix array.

Any ``length`` bytes that occur twice hold an anchor, a short run of bytes
with the smallest hash around, at the same place in both copies. So only
suffixes that start at anchors are sorted, and only those whose surroundings
occur elsewhere in part: anchors seen once rule their surroundings out, and
surroundings seen twice as a whole need no sorting.

The sort is a distributed merge sort. Each task sorts its suffixes into runs
and front-codes them: a suffix is stored as the length of the prefix it
shares with the one before, and the rest. Every range of suffixes is then
merged by a loser tree that carries the shared lengths along and so never
compares a known prefix again. The shared lengths that come out tell which
strings are equal to the right of their anchors; rolling hashes tell the same
for the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import (
    BYTE_BASE,
    BYTE_VALUES,
    CHUNK_BYTES,
    U64,
    Rolling,
    anchors,
    chunks,
    covered,
    inside_rows,
    mix,
    runs_of,
)
from threadfold.llm.components import passing, stored

RUN_BYTES = 16 << 20
HEAD = 8  # bytes of an anchor's hash, in front of its suffix in the sort
GROUP_ROWS = 30_000  # suffixes that a merge holds at a time
BLOCKS = 13  # two cuts into so many blocks get from all strings around an anchor to single ones


def _marks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors of each text: their hash, that of all bytes a string around them may have, and their place."""
    gram = max(1, length // 4)
    reach = length - gram
    for batch in batches:
        for chunk in chunks(batch):
            hashes = Rolling(BYTE_VALUES[chunk.data], BYTE_BASE)
            grams = hashes.windows(gram)
            at = anchors(grams, inside_rows(chunk.offsets, len(chunk.data), length), reach + 1)
            row = np.searchsorted(chunk.offsets, at, "right") - 1
            left = np.maximum(chunk.offsets[row], at - reach)
            right = np.minimum(chunk.offsets[row + 1], at + length)
            around = mix(hashes.runs(left, right) + ((at - left) * 2 * length + right - at).astype(U64))
            sizes = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(chunk))))).astype(np.int32)
            # anchors have small hashes; mixed again, they spread evenly over the ranges of the sort
            lists = [mix(grams[at]).view(np.int64), around.view(np.int64), (at - chunk.offsets[row]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [chunk.ids, *[pa.ListArray.from_arrays(sizes, pa.array(x)) for x in lists]], ["key", "gram", "around", "at"]
            )


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All bytes that strings around each place asked for may have; the place then counts from the first of them."""
    names = ["gram", "around", "n", "lo", "hi", "at", "text"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    held: list[tuple] = []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    for batch in batches:
        for text, asked in zip(batch.column(0), batch.column(1).to_pylist()):
            data = text.as_py()
            for x in asked:
                left = max(0, x["at"] - x["hi"])
                held.append((*[x[k] for k in names[:5]], x["at"] - left, data[left : x["at"] + length - x["lo"]]))
            if len(held) * 2 * length > CHUNK_BYTES:
                yield out()
                held = []
    if held:
        yield out()


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix, at least ``known``."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(suffixes: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Sorted suffixes as shared lengths, the rests end to end, and the rests' lengths."""
    shared, rests, last = [], [], b""
    for text in suffixes:
        shared.append(shared_prefix(last, text, 0))
        rests.append(text[shared[-1] :])
        last = text
    return shared, b"".join(rests), [len(r) for r in rests]


def decode(shared: list[int], rests: bytes, sizes: list[int], payload: list) -> Iterator[tuple]:
    """The entries of a front-coded run: (length shared with the one before, suffix, payload)."""
    at, text = 0, b""
    for known, size, more in zip(shared, sizes, payload):
        text = text[:known] + rests[at : at + size]
        at += size
        yield known, text, more


def merge(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (shared length, suffix, payload) with a loser tree.

    Every contender knows how long a prefix it shares with the last winner. Of
    two contenders the one that shares more is smaller; only if both share
    equally much are their bytes compared, and from there on.
    """

    def play(a, b):
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        known = shared_prefix(a[1], b[1], a[0])
        if a[1][known : known + 1] <= b[1][known : known + 1]:
            return a, (known, *b[1:])
        return b, (known, *a[1:])

    def pull(k):
        entry = next(runs[k], None) if k < len(runs) else None
        return entry and (*entry, k)

    width = 1 << max(0, len(runs) - 1).bit_length()
    losers: list = [None] * width

    def first(node):
        if node >= width:
            return pull(node - width)
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1)
    while winner is not None:
        yield winner[:3]
        node, winner = (winner[3] + width) // 2, pull(winner[3])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _runs(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Front-coded sorted runs of the suffixes at the given places, one row per run and range of suffixes."""
    held: list[tuple[bytes, bytes, int]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        held.sort()
        part = [int.from_bytes(x[0][:HEAD]) * parts >> 8 * HEAD for x in held]
        bounds = np.searchsorted(part, np.arange(parts + 1))
        rows = []
        for p in np.unique(part):
            mine = held[bounds[p] : bounds[p + 1]]
            shared, rests, sizes = front_code([x[0] for x in mine])
            rows.append((int(p), shared, rests, sizes, [x[1] for x in mine], [x[2] for x in mine]))
        held.clear()
        if rows:
            kinds = [pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int64())]
            names = ["part", "shared", "rests", "sizes", "lefts", "around"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    size = 0
    for batch in batches:
        for gram, around, at, text in zip(*[c.to_pylist() for c in batch.columns]):
            held.append(((gram % 2**64).to_bytes(HEAD) + text[at:], text[:at][::-1], around))
            size += 2 * length
            if size > RUN_BYTES:
                yield from flush()
                size = 0
    yield from flush()


def repeated_around(shared: np.ndarray, lefts: list[bytes], rights: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For suffixes in sorted order: which strings of ``length`` bytes around their starts occur twice?

    ``shared`` are the lengths shared with the suffix before, ``lefts`` the bytes
    before each start, read backwards. Returns index, start and end of spans.
    """
    reach = length - max(1, length // 4)
    before = np.array([len(x) for x in lefts])
    table = np.frombuffer(b"".join(x.ljust(reach, b"\0") for x in lefts), np.uint8).reshape(len(lefts), reach)
    twice = np.zeros((len(lefts), reach + 3), np.int8)
    left = np.zeros(len(lefts), U64)
    for back in range(reach + 1):  # strings that start ``back`` bytes before the suffix
        if back:
            left = left * U64(BYTE_BASE) + BYTE_VALUES[table[:, back - 1]]
        able = np.flatnonzero((before >= back) & (rights >= length - back))
        right = np.cumsum(shared < length - back)  # equal numbers: equal to the right
        keys = mix(left[able] + mix(right[able].astype(U64)))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice[able[order[1:][same]], back + 1] = 1
        twice[able[order[:-1][same]], back + 1] = 1
    steps = np.diff(twice, axis=1)
    row, low = np.nonzero(steps == 1)
    _, high = np.nonzero(steps == -1)
    return row, 1 - high, length - low


def _merged(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of suffixes and report the repeated strings around them."""
    runs = []
    for batch in batches:
        for row in zip(*[batch.column(k) for k in ("shared", "rests", "sizes", "lefts", "around")]):
            shared, rests, sizes, lefts, around = (x.as_py() for x in row)
            runs.append(decode(shared, rests, sizes, list(zip(lefts, around))))

    def out() -> pa.RecordBatch:
        lefts, around = zip(*held)
        row, start, end = repeated_around(np.array(known) - HEAD, lefts, np.array(rights), length)
        columns = [np.array(around)[row], start.astype(np.int32), end.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["around", "start", "end"])

    known: list[int] = []
    held: list[tuple[bytes, int]] = []
    rights: list[int] = []
    for shared, text, payload in merge(runs):
        if shared < HEAD and len(held) >= GROUP_ROWS:  # another anchor: what is held is complete
            yield out()
            known, held, rights = [], [], []
        known.append(shared)
        held.append(payload)
        rights.append(len(text) - HEAD)
    if held:
        yield out()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            sizes.append(len(data))
            removed.append(0)
            spans.append(0)
            if found.is_valid:
                starts, ends = (found.values.field(k).to_numpy() for k in ("start", "end"))
                gone = covered(len(data), np.maximum(starts, 0), np.minimum(ends, len(data)))
                removed[-1], spans[-1] = int(gone.sum()), len(runs_of(gone)[0])
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            kept.append(data)
        numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *numbers, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the strings around each place into blocks, by how far before it they start.

    All strings of a block have its middle in common, which takes the part of
    the anchor; a block whose middle doesn't fit into the text has no strings.
    """
    rows = max(1, CHUNK_BYTES // (2 * length))
    for batch in (whole.slice(first, rows) for whole in batches for first in range(0, len(whole), rows)):
        texts = batch.column(4).to_pylist()
        ends = np.cumsum([len(x) for x in texts])
        begins = np.concatenate(([0], ends[:-1]))
        hashes = Rolling(BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], BYTE_BASE)
        key, at, low, high = (c.to_numpy().astype(np.int64) for c in batch.columns[:4])
        step = (high - low) // BLOCKS + 1
        for k in range(BLOCKS):
            lo = low + k * step
            hi = np.minimum(lo + step - 1, high)
            fits = np.flatnonzero((lo <= hi) & (lo <= at) & (at + length - hi <= ends - begins))
            x, lo, hi = (begins + at)[fits], lo[fits], hi[fits]
            left, right = np.maximum(x - hi, begins[fits]), np.minimum(x + length - lo, ends[fits])
            block = mix((lo * 2 * length + hi).astype(U64))
            middle = mix(hashes.runs(x - lo, x + length - hi) + block)
            around = mix(hashes.runs(left, right) + block + ((x - left) * 2 * length + right - x).astype(U64))
            numbers = [pa.array(c.astype(np.int32)) for c in (at[fits], lo, hi)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[fits]), *numbers, pa.array(middle.view(np.int64)), pa.array(around.view(np.int64))],
                ["key", "at", "lo", "hi", "gram", "around"],
            )


def _repeated(places: DataFrame, own: list[str], source: DataFrame, length: int, group_rows: int) -> DataFrame:
    """Strings around ``places`` that occur twice: the columns ``own``, and start and end from the place.

    A place has the hash ``gram`` of an anchor and looks at strings that start
    ``lo`` to ``hi`` bytes before it; ``around`` is the hash of all their bytes. An
    anchor with more than ``group_rows`` different surroundings would crowd one
    task of the sort, so its strings are cut into blocks with longer anchors,
    until few are left or a block is a single string, which needs no sorting.
    Texts are joined once: the bytes around each place are stored, and what is
    sorted or cut into blocks is read from there.
    """
    spark = source.sparkSession
    whole = [(-F.col("hi")).alias("start"), (F.lit(length) - F.col("lo")).alias("end")]
    with passing(places, "anchors") as marks:
        counts = marks.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
        shared = stored(counts.where("n > 1").select("gram", (F.col("a") < F.col("b")).alias("mixed")), "shared-anchors")
        members = stored(marks.join(shared, "gram"), "repeats")

    classes = members.where("mixed").groupBy("around").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "gram", "lo", "hi")).alias("one")
    )
    asked = classes.select("around", "n", "one.*").groupBy("key").agg(
        F.collect_list(F.struct("gram", "around", "n", "lo", "hi", "at")).alias("asked")
    )
    pieces = source.join(asked, "key").select("text", "asked").mapInArrow(
        partial(_pieces, length=length), "gram long, around long, n long, lo int, hi int, at int, text binary"
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged(batches, length)

    with passing(pieces, "surroundings") as few:
        found = few.where("n > 1").select("around", *whole)
        crowded = stored(few.groupBy("gram").count().where(F.col("count") > group_rows).select("gram"), "crowded-anchors")
        if not crowded.isEmpty():
            many = few.join(crowded, "gram", "left_semi").select(F.col("around").alias("key"), "at", "lo", "hi", "text")
            blocks = many.mapInArrow(
                partial(_blocks, length=length), "key long, at int, lo int, hi int, gram long, around long"
            )
            found = found.union(_repeated(blocks, ["key"], many.select("key", "text"), length, group_rows))
            few = few.join(crowded, "gram", "left_anti")
        runs = few.select("gram", "around", "at", "text").mapInArrow(
            partial(_runs, length=length, parts=parts),
            "part int, shared array<int>, rests binary, sizes array<int>, lefts array<binary>, around array<long>",
        )
        found = found.union(runs.groupBy("part").applyInArrow(merged, "around long, start int, end int"))
        found = stored(found.distinct(), "repeated-strings")
    return members.where("mixed").join(found, "around").select(*own, "start", "end").union(
        members.where("not mixed").select(*own, *whole)
    )


def dedup_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Every document without the bytes of strings that occur more than once.

    A byte of the UTF-8 text goes if some ``length`` bytes around it also start
    anywhere else, in the same document too and overlapping or not; every
    occurrence goes. Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes. Each row is a text of its own, whatever
    its id; null reads as empty, and texts shorter than ``length`` lose nothing.

    ``group_rows`` bounds how many surroundings of one anchor are sorted in one
    task; it doesn't change the result.
    """
    text = F.col(text_col).cast("string").alias("text")
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), text)
    found = source.select("key", "text").mapInArrow(
        partial(_marks, length=length), "key long, gram array<long>, around array<long>, at array<int>"
    )
    found = found.select("key", F.explode(F.arrays_zip("gram", "around", "at")).alias("x")).select(
        "key", "x.*", F.lit(0).alias("lo"), F.lit(length - max(1, length // 4)).alias("hi")
    )
    texts = source.select("key", F.col("text").cast("binary").alias("text"))
    spans = _repeated(found, ["key", "at"], texts, length, group_rows).groupBy("key").agg(
        F.collect_list(F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias("spans")
    )
    kind = source.schema["id"].dataType.simpleString()
    return (
        source.join(spans, "key", "left")
        .select("id", "text", "spans")
        .mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )


def suffix_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes before and removed, removed runs, and a digest of what is left, for every document."""
    return dedup_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
