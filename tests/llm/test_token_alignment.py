import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cdrlens.llm import token_alignment as ta


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_VOCABULARY_FILE, ta.PIECE_VOCABULARY_FILE)]


def test_inner_tokens_equal_a_comparison_of_all_ends():
    rng = random.Random(8)
    for trial in range(300):
        size = rng.randint(1, 120)
        cut = lambda share: np.array(sorted({size} | {i for i in range(1, size) if rng.random() < share}))
        a = cut(rng.choice([0.1, 0.5, 0.95]))
        b = cut(0.5) if trial % 2 else np.array(sorted({size} | {int(x) for x in a if rng.random() < 0.9}))
        under = lambda ends, other: [(i, int(np.searchsorted(other, x))) for i, x in enumerate(ends) if x not in other]
        inside_a, under_a, inside_b, under_b = ta.tokens_inside_groups(a, b)
        assert list(zip(inside_a, under_a)) == under(a, b)
        assert list(zip(inside_b, under_b)) == under(b, a)


def plain_alignment(texts, paths):
    """All token pairs with overlapping bytes, compared one by one."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    spelled = {number: token for token, number in ta.read_byte_vocabulary(paths[0]).items()}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a, bytes_b = [spelled[i] for i in a], [piece(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        links = [
            (x, y) for x, p, end in zip(a, bytes_a, ends_a) for y, q, other in zip(b, bytes_b, ends_b)
            if max(end - len(p), other - len(q)) < min(end, other)
        ]
        common, groups, low = sorted(set(ends_a) & set(ends_b)), [], 0
        for high in common:
            groups.append(([x for x, end in zip(a, ends_a) if low < end <= high], [y for y, end in zip(b, ends_b) if low < end <= high]))
            low = high
        rows.append((a, b, groups, links))
    documents = Counter(link for *_, links in rows for link in set(links))
    highest = {}
    for (x, _), n in documents.items():
        highest[x] = max(n, highest.get(x, 0))
    joined = lambda ids: ",".join(map(str, ids))
    digest = lambda groups: hashlib.sha256(";".join(f"{joined(x)}|{joined(y)}" for x, y in groups).encode()).hexdigest() if groups else ""
    return [
        (len(a), len(b), len(groups), len(links), sum(documents[l] == highest[l[0]] for l in links), sum(documents[l] for l in links), digest(groups))
        for a, b, groups, links in rows
    ]


@pytest.mark.parametrize("frequent", [0, 20, 1 << 18])
def test_alignments_equal_a_comparison_of_all_tokens(spark, paths, frequent):
    rng = random.Random(2)
    words = ["the", "Running", "étaient", "don't", "12345", "日本語", "🙂", "<s>", "<|endoftext|>", "  ", "\n", "\t x", "a b", "unbelievable,", "x=y;"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(60)]
    texts += [None, "", " ", "  ", "\n\n", "end ", " start", "▁", "a ▁b", "\x00", "the", "the", "the the", "x" * 300]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "the", 0)], "doc_id long, text string, pairs int")
    found = ta.link_scores(table, "doc_id", "text", *paths, frequent=frequent).collect()
    expected = plain_alignment(texts + ["the"], paths)
    assert sorted((tuple(row) for row in found), key=repr) == sorted(((k, *row) for k, row in zip([*range(len(texts)), None], expected)), key=repr)
    assert sum(row[0] == 0 for row in expected) >= 4
    assert ta.link_scores(table.limit(0), "doc_id", "text", *paths).count() == 0


def test_every_document_has_its_alignment(spark, data_root, paths):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    short = {row["doc_id"]: row["text"] for row in documents if row["text"] is None or len(row["text"]) < 1500}
    found = ta.document_alignments(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {row["doc_id"]: row for row in found.collect()}
    assert len(rows) == len(documents)
    expected = dict(zip(short, plain_alignment(short.values(), paths)))
    for key, row in expected.items():
        assert tuple(rows[key])[1:5] == row[:4] and rows[key]["groups_sha256"] == row[6]
