"""Keep token counts of documents current while they are edited.

A document's text is cut into leaves at places where the tokenizer always
starts a new pre-token, so leaves can be encoded apart. A segment tree over
the leaves holds token counts: its root is the document's. An edit re-encodes
the leaves it touches and one more character on either side, which decides
whether a cut still holds, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
# how texts are split before byte pairs are merged
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# a single space between two other characters always begins a pre-token
CUT = re.compile(r"(?<=\S) (?=\S)")
LEAF = 512
ROWS_AT_ONCE = 64


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of byte pairs and ranks, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def leaves_of(text: str) -> list[str]:
    """Cut a text into leaves of at least ``LEAF`` characters where a pre-token begins."""
    leaves, at = [], 0
    while found := CUT.search(text, at + LEAF):
        leaves.append(text[at : found.start()])
        at = found.start()
    return [*leaves, text[at:]]


class Tree:
    """Leaves of one text and a segment tree of their token counts."""

    def __init__(self, leaves: list[str], counts: list[int]):
        self.leaves = leaves
        self.width = 1 << (len(leaves) - 1).bit_length()
        self.sums = [0] * self.width + counts + [0] * (self.width - len(counts))
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self.sums[1]

    @property
    def counts(self) -> list[int]:
        return self.sums[self.width : self.width + len(self.leaves)]

    def set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = self.width + leaf
        change = tokens - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, end: int, text: str, count) -> int:
        """Replace the characters from ``start`` to ``end``; returns how many were encoded again."""
        first = last = None
        at = begin = 0
        for k, leaf in enumerate(self.leaves):
            if at + len(leaf) > start - 2 and first is None:
                first, begin = k, at
            if at < end + 2:
                last = k
            at += len(leaf)
        if first is None:  # behind the end
            first, begin = len(self.leaves) - 1, at - len(self.leaves[-1])
        last = max(first, last or 0)
        old = "".join(self.leaves[first : last + 1])
        start, end = min(start - begin, len(old)), min(end - begin, len(old))
        new = old[:start] + text + old[max(start, end) :]
        parts = leaves_of(new)
        if len(parts) > 2 * (last - first + 1):  # grown: more leaves, for which the tree is built anew
            counts = self.counts
            counts[first : last + 1] = map(count, parts)
            self.__init__([*self.leaves[:first], *parts, *self.leaves[last + 1 :]], counts)
        else:
            room = last - first + 1
            parts = [*parts[: room - 1], "".join(parts[room - 1 :])]
            for k in range(room):
                part = parts[k] if k < len(parts) else ""
                self.set(first + k, part, count(part) if part else 0)
        return len(new)


TREE = "text string, leaves array<int>, counts array<int>"
KINDS = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]


def _build(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(path).encode_ordinary
    for whole in batches:
        for at in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            leaves = [leaves_of(t or "") for t in batch.column(1).to_pylist()]
            columns = [batch.column(1), [[len(x) for x in row] for row in leaves], [[len(encode(x)) for x in row] for row in leaves]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, KINDS)]],
                ["id", "text", "leaves", "counts"],
            )


def build_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """Token counts by leaf for every document: id, ``text``, ``leaves`` (their lengths) and ``counts``.

    Store the result to apply edits later. ``ranks`` is the tokenizer's file, by
    default the one in ``TOKENIZER_DIR``. A null text has one leaf without tokens.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string")).mapInArrow(
        partial(_build, path=path), f"_id {kind}, {TREE}"
    ).withColumnRenamed("_id", id_col)


def _apply(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(path).encode_ordinary
    count = lambda text: len(encode(text))
    for whole in batches:
        for at in range(0, len(whole), ROWS_AT_ONCE):
            batch, rows = whole.slice(at, ROWS_AT_ONCE), []
            for text, sizes, counts, edits in zip(*[batch.column(k).to_pylist() for k in range(1, 5)]):
                leaves, start = [], 0
                for size in sizes:
                    leaves.append((text or "")[start : start + size])
                    start += size
                tree, before, encoded = Tree(leaves, counts), sum(counts), 0
                for e in edits or ():
                    if e is not None:
                        encoded += tree.edit(max(0, e["start"] or 0), max(0, e["end"] or 0), e["text"] or "", count)
                text = "".join(tree.leaves) if edits else text
                rows.append((text, [len(x) for x in tree.leaves], tree.counts, before, tree.tokens, encoded))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [*KINDS, *[pa.int64()] * 3])]
            names = ["id", "text", "leaves", "counts", "tokens_before", "n_tokens", "chars_encoded"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)


def apply_edits(trees: DataFrame, edits_col: str, id_col: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """Edit documents and bring their token counts up to date.

    ``edits_col`` holds an array of (start, end, text): characters from ``start``
    to ``end`` become ``text``, one edit after the other; positions behind the end
    mean the end, and null changes nothing. Returns what ``build_trees`` does, for
    the new text, and ``tokens_before``, ``n_tokens`` and ``chars_encoded``.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    kind = trees.select(id_col).schema[0].dataType.simpleString()
    return trees.select(F.col(id_col).alias("_id"), "text", "leaves", "counts", edits_col).mapInArrow(
        partial(_apply, path=path), f"_id {kind}, {TREE}, tokens_before long, n_tokens long, chars_encoded long"
    ).withColumnRenamed("_id", id_col)
