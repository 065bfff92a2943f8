import random
import re

import numpy as np
import xxhash

from threadfold.llm.simhash import close, hash_spans, near_duplicates, planes_of, simhash_report


def fingerprint(text):
    data = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", data)
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups_of(prints, radius=2):
    root = {i: i for i in prints}
    for _ in root:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def check(found, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups_of(prints)


def test_hashes_match_the_library():
    rng = random.Random(1)
    data = np.frombuffer(rng.randbytes(5000), np.uint8)
    starts = np.array([rng.randrange(4000) for _ in range(3000)])
    ends = starts + np.array([rng.choice([1, 3, 4, 8, 11, 31, 32, 33, 64, 71, 200, 900]) for _ in starts])
    found = hash_spans(data, starts, ends)
    assert found.tolist() == [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]


def test_distances_match_bit_counts():
    rng = random.Random(2)
    prints = np.array([rng.getrandbits(64) for _ in range(70)], np.uint64)
    prints[40:] = prints[:30] ^ np.array([(1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (i % 3 << 5) for i in range(30)], np.uint64)
    for radius in (0, 1, 2, 3, 5):
        want = [[(int(a) ^ int(b)).bit_count() <= radius for b in prints] for a in prints]
        assert close(prints, planes_of(prints), radius)[:, :70].tolist() == want


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)  # made-up words
    base = ["".join(rng.choices("abcdé", k=4)) for _ in range(400)]
    texts = {0: None, 3: "", 4: " \n", 5: "One", 6: "one", 7: "two words", 8: " ".join(base * 20)}
    for i in range(10, 60):
        words = base[: 300 + i % 3]
        words[rng.randrange(300)] = "changed"
        texts[i] = "  ".join(words) if i % 5 else "\t".join(base)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, print string")
    check(near_duplicates(docs).collect(), texts)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_report_on_documents(spark, testdata):
    path = str(testdata / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = simhash_report(spark, path).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == {i: fingerprint(t) for i, t in texts.items()}
