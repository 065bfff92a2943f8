"""Align the tokens of two tokenizers and count which tokens correspond across a corpus.

The first pass over the documents finds the pairs of tokens that cover common
bytes. A minimal perfect hash numbers the distinct pairs, so that counts are
plain vectors, which are summed in a tree. The second pass aligns the
documents again and looks up how common each of their pairs is.

Neither tokenizer has tokens that reach from a word into the white space after
it. So texts are aligned word by word, and each worker remembers the words it
has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadfold.llm.buffers import U64, mix
from threadfold.llm.components import stored
from threadfold.llm.mapped import maps, packed, ship
from threadfold.llm.perfect_hash import PerfectHash
from threadfold.llm.token_counts import RANKS, encoder

PIECES = "piece_bpe_32k.model"
WHITE = "\t-\r \x85\xa0  -     　"
# white space and the word after it; some pieces end in a carriage return, so a word never ends before one
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:\r[{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")
ACROSS = re.compile(f"[^{WHITE}▁](?!\r)[{WHITE}▁]")
HELD_WORDS = 1 << 19
ROWS_AT_ONCE = 64
TOGETHER = 1 << 10
BUCKET_PAIRS = 1 << 14
SLOTS = 1 << 20
FAN = 16
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Words(dict):
    """Alignments by word: maps a word to its place in the lists below, or to -1 if a tokenizer alters it.

    ``pairs`` and ``sizes`` come in blocks of words that were learned together.
    ``groups`` are only written if asked for.
    """

    def __init__(self, folder: str):
        import sentencepiece

        self.first = encoder(os.path.join(folder, RANKS))
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.bytes_a = [self.first.decode_single_token_bytes(i) for i in range(self.first.max_token_value + 1)]
        self.bytes_b = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            if ACROSS.search(piece):
                raise ValueError(f"{PIECES} has a piece that reaches beyond a word: {piece!r}")
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        self.lengths = [np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self, write_groups: bool = True) -> None:
        self.clear()
        self.write_groups = write_groups
        self.known = 0
        self.groups: list[str] = []
        self.pairs: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []

    def learn(self, words: list[str]) -> None:
        """Encode new words in one go. If a tokenizer alters any, halve the list until those are found."""
        text = "".join(words)
        a = self.first.encode_ordinary(text)
        b = self.second.encode("x" + text)[1:]  # the letter takes the space that is put in front of a text
        raw = text.encode()
        if not b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b)):
            if len(words) == 1:
                self[words[0]] = -1
                return
            for half in (words[: len(words) // 2], words[len(words) // 2 :]):
                self.learn(half)
            return
        ids = np.array(a), np.array(b)
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        word_ends = np.cumsum([len(w.encode()) for w in words])
        common = np.intersect1d(*ends, assume_unique=True)
        # two tokens overlap in exactly one stretch between neighbouring ends
        stretches = np.union1d(*ends)
        link_a, link_b = (i[np.searchsorted(e, stretches)].astype(U64) for i, e in zip(ids, ends))
        per_word = [np.diff(np.searchsorted(e, word_ends, "right"), prepend=0) for e in (*ends, common, stretches)]
        self.pairs.append(link_a << U64(32) | link_b)
        self.sizes.append(np.column_stack(per_word))
        self.update(zip(words, range(self.known, self.known + len(words))))
        self.known += len(words)
        if not self.write_groups:
            return
        # order tokens by group and side, and put after each what separates it from the next
        group = np.concatenate([np.searchsorted(common, e) for e in ends])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(2 * group + side, kind="stable")
        last = np.append(np.diff(2 * group[order] + side[order]) > 0, True)
        mark = np.where(last, 1 + side[order] * (1 + np.isin(common, word_ends)[group[order]]), 0)
        mark = np.frombuffer(b",|;#", np.uint8)[mark]
        signs = [x for pair in zip(np.concatenate(ids)[order].tolist(), mark.tolist()) for x in pair]
        self.groups += ("%d%c" * len(order) % tuple(signs)).split("#")[:-1]

    def places(self, texts: list[str | None]) -> list[np.ndarray]:
        """The alignments that make up each text; none if it is empty or a tokenizer alters it."""
        found = [WORD.findall(" " + text) if text else [] for text in texts]
        for words in found:
            if words and words[-1][-1].isspace() and words[-1] not in self:  # would run into the next word
                self.learn(words[-1:])
        new = list(set().union(*found).difference(self))
        for start in range(0, len(new), TOGETHER):
            self.learn(new[start : start + TOGETHER])
        places = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in found]
        return [p if not len(p) or p.min() >= 0 else p[:0] for p in places]


_words = cache(Words)


def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few texts, so that only their words are held as objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _pair_counts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in the texts of a task."""
    words = _words(folder)
    words.forget(write_groups=False)
    times = np.zeros(0, np.int64)

    def batch() -> pa.RecordBatch:
        keys, where = np.unique(np.concatenate([np.zeros(0, U64), *words.pairs]), return_inverse=True)
        links = np.concatenate([np.zeros((0, 4), np.int64), *words.sizes])[:, 3]
        counts = np.bincount(where, np.repeat(times, links), len(keys)).astype(np.int64)
        keys, counts = keys[counts > 0], counts[counts > 0]
        slots = (mix(keys) % U64(SLOTS)).astype(np.int64)
        return pa.record_batch([keys.view(np.int64), slots, counts], ["pair", "slot", "n"])

    for texts in few(batches):
        found = words.places(texts.column(0).to_pylist())
        times = np.concatenate((times, np.zeros(words.known - len(times), np.int64)))
        np.add.at(times, np.concatenate([np.zeros(0, np.int64), *found]), 1)
        if len(words) > HELD_WORDS:
            yield batch()
            words.forget(write_groups=False)
            times = times[:0]
    yield batch()


def _numbered(rows: pa.Table) -> pa.Table:
    """The perfect hash of a bucket's pairs, and the pairs by number."""
    keys = rows["pair"].to_numpy().view(U64)
    numbers = PerfectHash.of(keys)
    by_number = np.empty_like(keys)
    by_number[numbers.number(keys)] = keys
    bucket = rows["bucket"][0].as_py()
    record = packed(np.array([bucket]), numbers.sizes, numbers.words, by_number)
    return pa.table({"bucket": [bucket], "record": pa.array([record], pa.binary())})


@cache
def _hashes(files: tuple[str, ...]) -> dict[int, tuple[PerfectHash, np.ndarray]]:
    return {
        int(bucket.view(np.int64)[0]): (PerfectHash(sizes.view(np.int64), words.view(U64)), keys.view(U64))
        for bucket, sizes, words, keys in maps(files)
    }


def _vector(rows: pa.Table, files: tuple[str, ...]) -> pa.Table:
    """The counts of one bucket in some tasks, added up by number."""
    bucket, part = rows["bucket"][0].as_py(), rows["part"][0].as_py()
    numbers, keys = _hashes(files)[bucket]
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, numbers.number(rows["pair"].to_numpy().view(U64)), rows["n"].to_numpy())
    return pa.table({"bucket": [bucket], "part": [part], "counts": pa.array([total.tobytes()], pa.binary())})


def _summed(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in rows["counts"])
    first = rows.slice(0, 1).select(["bucket", "part"])
    return first.append_column("counts", pa.array([total.tobytes()], pa.binary()))


def _highest(batches: Iterator[pa.RecordBatch], files: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """The highest count of each second token in each bucket."""
    for batch in batches:
        for bucket, counts in zip(batch["bucket"].to_pylist(), batch["counts"]):
            token = (_hashes(files)[bucket][1] & U64(0xFFFFFFFF)).astype(np.int64)
            best = np.zeros(token.max() + 1, np.int64)
            np.maximum.at(best, token, np.frombuffer(counts.as_py(), np.int64))
            yield pa.record_batch([np.flatnonzero(best), best[best > 0]], ["token", "n"])


def _recorded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [packed(np.array([b]), np.frombuffer(c.as_py(), np.int64)) for b, c in zip(batch["bucket"].to_pylist(), batch["counts"])]
        yield pa.record_batch([pa.array(records, pa.binary())], ["record"])


class PairCounts:
    """How often each pair of tokens is linked in a corpus, for look-ups on the executors."""

    def __init__(self, docs: DataFrame, folder: str, text_col: str):
        texts = docs.select(F.col(text_col).cast("string"))
        parts = texts.mapInArrow(partial(_pair_counts, folder=folder), "pair long, slot long, n long")
        parts = stored(parts.withColumn("part", F.spark_partition_id()), "pair-counts")
        pairs = stored(parts.select("pair", "slot").distinct(), "pairs")
        self.buckets = -(-pairs.count() // BUCKET_PAIRS) or 1
        bucket = (F.col("slot") % self.buckets).alias("bucket")
        hashed = pairs.select(bucket, "pair").groupBy("bucket").applyInArrow(_numbered, "bucket long, record binary")
        self.hash_files = tuple(ship(hashed.select("record"), "pair-hash"))
        # sum FAN vectors at a time until one is left of each bucket
        level = F.floor(F.col("part") / FAN).alias("part")
        files = self.hash_files
        vectors = parts.select(bucket, level, "pair", "n").groupBy("bucket", "part").applyInArrow(
            lambda rows: _vector(rows, files), "bucket long, part long, counts binary"
        )
        left = (parts.agg(F.max("part")).first()[0] or 0) // FAN
        while left:
            vectors = vectors.select("bucket", level, "counts").groupBy("bucket", "part").applyInArrow(
                _summed, "bucket long, part long, counts binary"
            )
            left //= FAN
        vectors = stored(vectors.select("bucket", "counts"), "pair-vectors")
        self.count_files = tuple(ship(vectors.mapInArrow(_recorded, "record binary"), "pair-vectors"))
        highest = vectors.mapInArrow(partial(_highest, files=files), "token long, n long")
        # one row per token of the second vocabulary at most
        best = highest.groupBy("token").agg(F.max("n")).toArrow()
        self.best = np.zeros(max(best["token"].to_pylist(), default=0) + 1, np.int64)
        self.best[best["token"].to_numpy()] = best.column(1).to_numpy()

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether it is its second token's highest; unknown pairs count 0."""
        counts = np.zeros(len(pairs), np.int64)
        bucket = (mix(pairs) % U64(SLOTS) % U64(self.buckets)).astype(np.int64)
        vectors = _vectors(self.count_files)
        for b in np.unique(bucket).tolist():
            numbers, keys = _hashes(self.hash_files)[b]
            mine = np.flatnonzero(bucket == b)
            number = numbers.number(pairs[mine])
            known = (number >= 0) & (keys[number] == pairs[mine])
            counts[mine[known]] = vectors[b][number[known]]
        return counts, counts == self.best[(pairs & U64(0xFFFFFFFF)).astype(np.int64)]


@cache
def _vectors(files: tuple[str, ...]) -> dict[int, np.ndarray]:
    return {int(bucket.view(np.int64)[0]): counts.view(np.int64) for bucket, counts in maps(files)}


def _aligned(batches: Iterator[pa.RecordBatch], folder: str, counts: PairCounts) -> Iterator[pa.RecordBatch]:
    words = _words(folder)
    words.forget()
    table = np.zeros((0, len(COUNTS)), np.int64)
    for batch in few(batches):
        found = words.places(batch.column(1).to_pylist())
        if words.pairs:
            number, best = counts.look_up(np.concatenate(words.pairs))
            sizes = np.concatenate(words.sizes)
            starts = np.cumsum(sizes[:, 3]) - sizes[:, 3]
            sums = [np.add.reduceat(x.astype(np.int64), starts) for x in (best, number)]
            rows = np.column_stack((sizes, *sums))
            if words.known > len(table):
                table = np.concatenate((table[: words.known - len(rows)], rows, np.zeros((words.known, len(COUNTS)), np.int64)))
            table[words.known - len(rows) : words.known] = rows
            words.pairs, words.sizes = [], []
        rows = np.array([table[places].sum(axis=0) for places in found]).reshape(-1, len(COUNTS))
        groups = [";".join(map(words.groups.__getitem__, places.tolist())) for places in found]
        columns = [batch.column(0), *[pa.array(c) for c in rows.T], pa.array(groups, pa.large_string()).cast(pa.string())]
        yield pa.record_batch(columns, ["id", *COUNTS, "groups"])
        if len(words) > HELD_WORDS:
            words.forget()
            table = table[:0]


def align_tokenizers(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level and a piece vocabulary in every text of ``docs``.

    Each text is encoded with a space in front. Where tokens of both end at
    the same byte, a group ends. Two tokens are linked if they cover a common
    byte; a pair's count is how many links of the corpus hold it. Returns one
    row per row of ``docs``: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their second
    token), ``count_sum`` over links, and ``groups``, such as ``5,6|7;8|9``
    with the ids of either side. All are 0 or empty for texts that are null,
    empty or altered by a tokenizer. ``folder`` holds the vocabularies; by
    default, the environment variable TOKENIZER_DIR names it.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    counts = PairCounts(docs, folder, text_col)
    schema = f"id {docs.select(id_col).dtypes[0][1]}, {', '.join(f'{c} long' for c in COUNTS)}, groups string"
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        partial(_aligned, folder=folder, counts=counts), schema
    )
    return found.withColumnRenamed("id", id_col)


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sizes of the alignment of every document, with a digest of its groups."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokenizers(docs).select("doc_id", *COUNTS, digest.alias("groups_sha256"))
