import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cdrlens.llm import simhash
from cdrlens.llm.components import components


def plain_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=4):
    group = {key: key for key in prints}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: root(key) for key in prints}


def near_copies(seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(12)]
    found = {0, 15, 2**63, 2**64 - 1}
    for centre in centres:
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                centre ^= 1 << bit
            found.add(centre)
    return sorted(found)


@pytest.mark.parametrize("block", [1 << 16, 8])
def test_links_join_exactly_the_fingerprints_within_four_bits(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    prints = near_copies(block)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    found = {r["node"]: r["root"] for r in components(simhash.fingerprint_links(table)).collect()}
    expected = plain_components(dict(zip(signed, prints)))
    assert {p: found.get(p, p) for p in signed} == expected


def test_a_key_larger_than_a_block_is_cut_into_numbered_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    keys = [1, 1, 2] + [3] * 11 + [4, 5, 5] + [6] * 5
    batches = [
        pa.RecordBatch.from_arrays([pa.array(keys[i : i + 3], pa.int64()), pa.array(range(i, min(i + 3, len(keys))), pa.int64())], ["key", "print"])
        for i in range(0, len(keys), 3)
    ]
    runs = [(k.tolist(), p.tolist(), b) for k, p, b in simhash._runs(iter(batches))]
    assert [row for _, p, _ in runs for row in p] == list(range(len(keys)))
    blocks = {}
    for k, _, b in runs:
        if b is None:
            assert 3 not in k and 6 not in k or len(k) <= 7
        else:
            assert len(set(k)) == 1 and len(k) <= 4
            blocks.setdefault(k[0], []).append(b)
    assert blocks[3] == [0, 1, 2]


def test_whole_documents_with_nulls_copies_and_clashing_columns(spark):
    long_text = " ".join(f"word{i % 977}" for i in range(70_000))
    texts = [None, "", " \n\t", "One two", "one TWO ", "a b c d", "a b c d e f g h", long_text, long_text + " end", long_text]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)] + [(3, "One two", "x", 0), (None, "one two", "y", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, print string, component long")
    found = simhash.near_duplicates(table, "doc_id", "text").collect()
    assert len(found) == len(rows)
    by_id = {r["key"]: (r["print"] % 2**64, r["component"]) for r in found}
    assert {i: by_id[i][0] for i in range(10)} == {i: plain_print(t) for i, t in enumerate(texts)}
    assert by_id[3][1] == by_id[4][1] == by_id[None][1] == 3
    assert by_id[7][1] == by_id[8][1] == by_id[9][1] == 7
    assert simhash.near_duplicates(table.limit(0), "doc_id", "text").count() == 0
