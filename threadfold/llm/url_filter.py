"""Allow or block web addresses by a list of hosts and paths.

The list is kept as a sorted array of 64-bit digests that workers map from
files. An address asks for its host and all parent domains at once, by binary
search; stored strings confirm what the digests find, so two strings with one
digest are never mixed up.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadfold.llm.mapped import maps, packed, ship
from threadfold.llm.simhash import hash_spans

ENTRIES = 1 << 20  # strings to a record of the digest array
ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if held := list(batches):
        rows = pa.Table.from_batches(held)
        texts = pc.cast(rows["text"], pa.large_string()).combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        numbers = [rows[c].to_numpy().astype(np.int64) for c in ("digest", "value")]
        yield pa.record_batch([pa.array([packed(*numbers, offsets - offsets[0], data)])], ["record"])


def digest_array(entries: DataFrame, name: str) -> list[str]:
    """Ship ``entries`` (text, value) as an array sorted by the digest of the text; returns its files."""
    count = entries.count()
    hashed = entries.select(F.xxhash64("text").alias("digest"), "text", F.col("value").cast("long"))
    dealt = hashed.repartitionByRange(-(-count // ENTRIES) or 1, "digest").sortWithinPartitions("digest", "text", "value")
    return ship(dealt.mapInArrow(_records, "record binary"), name)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows with so many items each: the row of every item, and its place in the row."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _find(files: list[str], data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Which spans of ``data`` are in a digest array: (span, value) for each entry with the same string."""
    digests = hash_spans(data, starts, ends).view(np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for record in maps(files):
        known, values, offsets = (a.view(np.int64) for a in record[:3])
        first = np.searchsorted(known, digests, "left")
        span, place = _spread(np.searchsorted(known, digests, "right") - first)
        entry = first[span] + place
        same = ends[span] - starts[span] == offsets[entry + 1] - offsets[entry]
        span, entry = span[same], entry[same]
        pair, byte = _spread(ends[span] - starts[span])
        differ = data[starts[span[pair]] + byte] != record[3][offsets[entry[pair]] + byte]
        same = np.bincount(pair[differ], minlength=len(span)) == 0
        found.append((span[same], values[entry[same]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _judge(hosts: pa.Array, paths: pa.Array, host_files: list[str], rule_files: list[str]) -> pa.Array:
    """The longest rule that fits each address, and whether it blocks; nulls where none fits."""
    texts = pc.binary_join_element_wise(hosts, paths, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    host_ends = offsets[:-1] + pc.binary_length(hosts).to_numpy(zero_copy_only=False)
    dots = np.flatnonzero(data == ord("."))
    dot_row = np.searchsorted(offsets, dots, "right") - 1
    inside = (dots >= offsets[0]) & (dots < offsets[-1])
    inside[inside] = dots[inside] < host_ends[dot_row[inside]]
    row = np.concatenate((np.arange(len(texts)), dot_row[inside]))
    start = np.concatenate((offsets[:-1], dots[inside] + 1))
    span, path_bytes = _find(host_files, data, start, host_ends[row])
    row, start, end = row[span], start[span], host_ends[row[span]] + path_bytes
    fits = end <= offsets[row + 1]
    row, start, end = row[fits], start[fits], end[fits]
    span, blocks = _find(rule_files, data, start, end)
    row, start, end = row[span], start[span], end[span]
    order = np.lexsort((start, start - end, row))
    best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    rules, blocked = [None] * len(texts), [None] * len(texts)
    for r, a, b, block in zip(row[best].tolist(), start[best].tolist(), end[best].tolist(), blocks[best].tolist()):
        rules[r], blocked[r] = data[a:b].tobytes().decode(), bool(block)
    return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(blocked, pa.bool_())], ["rule", "blocks"])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, ADDRESS, 2)


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains if the address's path starts with the
    rule's. The longest rule (host and path together) wins, of equally long
    ones that with the longer host, and block if one rule has both verdicts.
    Its text is given as ``rule``. Addresses without a rule, nulls among them,
    get ``default``. A rule's path is empty or starts with ``/``; rules with
    nulls fit nothing.
    """
    named = rules.where("host is not null and path is not null").select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host"), "path",
        (F.col("verdict") == "block").cast("long").alias("block"),
    )
    host_files = digest_array(
        named.select(F.col("host").alias("text"), F.octet_length("path").alias("value")).distinct(), "url-hosts"
    )
    rule_files = digest_array(
        named.groupBy(F.concat("host", "path").alias("text")).agg(F.max("block").alias("value")), "url-rules"
    )

    @F.arrow_udf("rule string, blocks boolean")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            return _judge(hosts, paths, host_files, rule_files)

    host, path = host_and_path(F.col(url_col))
    verdict = F.when(F.col("_rule.blocks"), "block").when(~F.col("_rule.blocks"), "allow").otherwise(default)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    found = pages.select(F.struct(*kept).alias("_page"), host.alias("_host"), path.alias("_path"))
    return found.withColumn("_rule", judged("_host", "_path")).select(
        "_page.*", F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_rule.rule").alias("rule"), verdict.alias("verdict"),
    )
