"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
all word shingles. Documents link if their fingerprints differ in at most
``max_bits`` bits. Fingerprints are compared bit-sliced: a block of them is
stored as 64 bit planes, and one bitwise operation on a plane advances the
distances to 64 fingerprints at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import LOWER, U64, WHITE_SPACE, Words, chunks, forest, groups
from threadfold.llm.components import connected_components, stored

SEED = 42
BITS = 64
BLOCK = 512

# the five primes of the XXH64 hash
P1, P2, P3, P4, P5 = (
    U64(11400714785074694791),
    U64(14029467366897019727),
    U64(1609587929392839161),
    U64(9650029242287828579),
    U64(2870177450012600261),
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << U64(bits)) | (x >> U64(64 - bits))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of many byte spans; spans of equal length are hashed together."""
    size = ends - starts
    out = np.empty(len(starts), U64)
    order = np.argsort(size, kind="stable")
    bounds = np.flatnonzero(np.diff(size[order], prepend=-1))
    eights = np.zeros(len(data) + 8, U64)  # the eight bytes from each position on, as one number
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    for k in range(8):
        part = padded[k : k + len(data) // 8 * 8 + 8].view("<u8")
        eights[k::8][: len(part)] = part[: len(eights[k::8])]
    for first, last in zip(bounds, [*bounds[1:], len(order)]):
        rows = order[first:last]
        at, n = starts[rows], int(size[rows[0]])
        if n >= 32 and len(rows) < 16:
            out[rows] = [xxhash.xxh64_intdigest(data[a : a + n].tobytes(), SEED) for a in at]
            continue
        done = 0
        if n < 32:
            acc = np.full(len(rows), U64(SEED) + P5)
        else:
            starting = (SEED + int(P1) + int(P2), SEED + int(P2), SEED, SEED - int(P1))
            lanes = [np.full(len(rows), U64(x % 2**64)) for x in starting]
            while done + 32 <= n:
                for k, lane in enumerate(lanes):
                    lanes[k] = _turn(lane + eights[at + done + 8 * k] * P2, 31) * P1
                done += 32
            acc = sum(_turn(x, b) for x, b in zip(lanes, (1, 7, 12, 18)))
            for lane in lanes:
                acc = (acc ^ (_turn(lane * P2, 31) * P1)) * P1 + P4
        acc = acc + U64(n)
        while done + 8 <= n:
            acc = _turn(acc ^ (_turn(eights[at + done] * P2, 31) * P1), 27) * P1 + P4
            done += 8
        if done + 4 <= n:
            acc = _turn(acc ^ ((eights[at + done] & U64(0xFFFFFFFF)) * P1), 23) * P2 + P3
            done += 4
        for k in range(done, n):
            acc = _turn(acc ^ (data[at + k].astype(U64) * P5), 11) * P1
        acc = (acc ^ (acc >> U64(33))) * P2
        acc = (acc ^ (acc >> U64(29))) * P3
        out[rows] = acc ^ (acc >> U64(32))
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            for chunk in chunks(batch):
                words = Words(chunk, WHITE_SPACE)
                space = WHITE_SPACE[chunk.data]
                keep = ~space  # words and one space after each
                after = words.ends[words.ends < len(space)]
                keep[after] |= space[after]
                text = np.where(space, np.uint8(32), LOWER[chunk.data])[keep]
                place = np.cumsum(keep) - 1
                starts, ends = place[words.starts], place[words.ends - 1] + 1
                count = words.counts()
                shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
                offsets = np.concatenate(([0], np.cumsum(shingles)))
                row = np.repeat(np.arange(len(chunk)), shingles)
                first = np.arange(offsets[-1]) - offsets[row] + words.offsets[row]
                last = np.minimum(first + shingle, words.offsets[row + 1]) - 1
                hashes = hash_spans(text, starts[first], ends[last])
                prints = np.zeros(len(chunk), U64)
                full = np.flatnonzero(shingles)
                if len(full):
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    ones = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.int64)
                    major = (2 * ones > shingles[full, None]).astype(np.uint8)
                    prints[full] = np.packbits(major, axis=1, bitorder="little").view(U64)[:, 0]
                yield pa.RecordBatch.from_arrays([chunk.ids, pa.array(prints.view(np.int64))], ["id", "print"])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """The SimHash of every document: (id, print), the print as a signed 64-bit number."""
    kind = docs.select(id_col).dtypes[0][1]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        partial(_fingerprints, shingle=shingle), f"id {kind}, print long"
    )


def planes_of(prints: np.ndarray) -> np.ndarray:
    """Bit planes: plane b holds bit b of all fingerprints, 64 of them to a number."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(prints) % 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(U64)


def close(prints: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints of the block ``planes`` differ from each print in at most ``radius`` bits?

    The distances are carry-save counters: one number holds one digit of 64
    counters. They start so high that they overflow when the radius is
    passed, and the block is given up once all have.
    """
    shape = (len(prints), planes.shape[1])
    digits = int(radius).bit_length() or 1
    start = 2**digits - 1 - radius
    counter = [np.full(shape, ~U64(0) if start >> d & 1 else U64(0)) for d in range(digits)]
    over = np.zeros(shape, U64)
    for b in range(BITS):
        carry = planes[b][None, :] ^ (U64(0) - (prints >> U64(b) & U64(1)))[:, None]
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        over |= carry
        if b % 16 == 15 and (over == ~U64(0)).all():
            break
    return np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little").astype(bool)


def _close_pairs(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints that share a key; rows come sorted by key."""

    def links(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shared = np.zeros(len(key), bool)  # alone under its key: nothing to compare
        same = (key[1:] == key[:-1]).all(axis=1)
        shared[1:] |= same
        shared[:-1] |= same
        key, prints = key[shared], prints[shared]
        if not len(key):
            return prints, prints
        group = groups(np.concatenate(([0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1)), len(key))
        found: list[np.ndarray] = [np.zeros((2, 0), U64)]
        held = 0
        for first in range(0, len(key), BLOCK):
            planes = planes_of(prints[first : first + BLOCK])
            mine = group[first : first + BLOCK]
            for other in range(int(np.searchsorted(group, mine[0])), first + len(mine), BLOCK):
                theirs = slice(other, min(other + BLOCK, first + len(mine)))
                near = close(prints[theirs], planes, radius)[:, : len(mine)] & (group[theirs, None] == mine)
                x, y = np.nonzero(near)
                edges = np.stack(forest(prints[theirs][x], prints[first : first + BLOCK][y]))
                found.append(edges)
                held += edges.shape[1]
                if held > 1_000_000:
                    found = [np.stack(forest(*np.concatenate(found, axis=1)))]
                    held = found[0].shape[1]
        return forest(*np.concatenate(found, axis=1))

    def out(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    key, prints = np.zeros((0, 2), np.int64), np.zeros(0, U64)
    for batch in batches:
        part, k, p = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        key = np.concatenate((key, np.stack((part.astype(np.int64), k), axis=1)))
        prints = np.concatenate((prints, p.view(U64)))
        ready = len(key) - int((key[::-1] == key[-1]).all(axis=1).argmin()) if len(key) else 0
        if (key == key[-1]).all() if len(key) else True:
            continue  # the group may go on in the next batch
        yield out(*links(key[:ready], prints[:ready]))
        key, prints = key[ready:], prints[ready:]
    if len(key):
        yield out(*links(key, prints))


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits`` of each other.

    The 64 bits are cut into ``max_bits`` + 3 parts. Two fingerprints within
    the distance agree on at least three of them, so each is compared with
    those that agree on some three parts, about 38 of 64 bits for a distance of 2.
    """
    parts = max_bits + 3
    cuts = [BITS * k // parts for k in range(parts + 1)]
    masks = [
        sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in some) for some in combinations(range(parts), 3)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)]))
    return (
        prints.select("print", keys.alias("k"))
        .select("k.part", "k.key", "print")
        .repartition("part", "key")
        .sortWithinPartitions("part", "key")
        .mapInArrow(partial(_close_pairs, radius=max_bits), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Every document with its ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id reachable through links, the
    document's own included. Words are runs without ASCII white space, with
    A-Z in lower case; a text of fewer words than ``shingle`` is one shingle.
    Null, empty and blank texts have the fingerprint zero and link like any
    other. Equal fingerprints are compared once, whatever their number, and
    rows without an id link as if their id were the largest.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(near_prints(firsts.select("print"), max_bits))
    place = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    smallest = place.groupBy("root").agg(F.min("first").alias("component_id"))
    place = place.join(smallest, "root").select("print", "component_id")
    return prints.join(place, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
