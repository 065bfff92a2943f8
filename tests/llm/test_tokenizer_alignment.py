"""Alignments and counts equal those of whole texts encoded at once and counted with plain loops."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadfold.llm import tokenizer_alignment
from threadfold.llm.perfect_hash import PerfectHash
from threadfold.llm.tokenizer_alignment import Words, align_tokenizers

PARTS = [" ", "  ", "\n", "\r", "\r\n", "\t", ";", "a", "the", "tokens", "ing", "!", "'s", "1", "é", "　", "\x1c", "中文", "́", "<|endoftext|>", "</s>"]


def plain(texts):
    """Per text its groups, and all links as (first token, second token)."""
    folder = os.environ["TOKENIZER_DIR"]
    words = Words(folder)
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    out = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = words.second.encode(text) if text else []
        parts = [[words.bytes_a[i] for i in a], [words.bytes_b[i] for i in b]]
        if any(b"".join(p) != (" " + text).encode() for p in parts) if text else True:
            out.append(("", [], 0, 0))
            continue
        spans = []
        for ids, pieces in zip((a, b), parts):
            ends = np.cumsum([len(p) for p in pieces])
            spans.append(list(zip(ids, ends - [len(p) for p in pieces], ends)))
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f)]
        groups, start = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        out.append((";".join(groups), links, len(a), len(b)))
    return out


def test_alignment_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "BUCKET_PAIRS", 50)
    monkeypatch.setattr(tokenizer_alignment, "FAN", 2)
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 25))) for _ in range(300)]
    texts += [None, "", " ", "a▁b", "same text", "same text", "long " * 400]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(5)
    got = {r.doc_id: r for r in align_tokenizers(docs).collect()}
    want = plain(texts)
    counts = Counter(link for _, links, _, _ in want for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (groups, links, n_a, n_b) in enumerate(want):
        best = sum(counts[link] == highest[link[1]] for link in links)
        expected = (i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links), best, sum(counts[x] for x in links), groups)
        assert tuple(got[i]) == expected, texts[i]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpora_without_tokens(spark, rows):
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_keys_are_numbered_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    hashed = PerfectHash.of(keys)
    assert sorted(hashed.number(keys)) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0]).number(keys)) == len(keys)
