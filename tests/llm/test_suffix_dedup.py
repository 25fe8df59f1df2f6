import random
from collections import Counter

import numpy as np
import pytest

from cdrlens.llm import suffix_dedup


def plain(texts):
    """Every 200-byte string counted; for each text its length, removed bytes, runs and the rest."""
    raw = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    found = []
    for t in raw:
        gone = np.zeros(len(t) + 2, dtype=bool)
        for i in range(len(t) - 199):
            if times[t[i : i + 200]] > 1:
                gone[i + 1 : i + 201] = True
        rest = bytes(b for b, g in zip(t, gone[1:]) if not g)
        found.append((len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), rest))
    return found


def sample(seed):
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choice(["alpha", "été", "x", "日本", "seven", "of"]) + str(rng.randint(0, 99)) for _ in range(n))
    passages = [words(n) for n in (60, 45, 30, 25)]
    texts = [words(rng.randint(0, 60)) + rng.choice(passages) + words(rng.randint(0, 60)) for _ in range(40)]
    texts += [words(80), None, "", "short", "short", texts[0], texts[0], "a" * 900, "ab" * 300, "\x00" * 250]
    near = words(120)
    return texts + [near[:i] + "#" + near[i:] for i in range(0, 600, 40)]


@pytest.mark.parametrize("shard_bytes", [2 << 20, 3000])
def test_exactly_the_repeated_strings_go(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(suffix_dedup, "STRETCH", 700)
    texts = sample(shard_bytes)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, copies string")
    keyed, left = suffix_dedup.remove_repeats(table, "text")
    rows = sorted(keyed.select("doc_id", "text_key").join(left, "text_key").drop("text_key").collect())
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows] == plain(texts)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeats(table, "text")[1].count() == 0


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(2)
    for n, letters in ((1, 2), (50, 1), (400, 2), (3000, 3)):
        data = rng.integers(0, letters, n, dtype=np.uint8)
        raw = data.tobytes()
        assert suffix_dedup.suffix_array(data).tolist() == sorted(range(n), key=lambda i: raw[i:])
