import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cdrlens.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)


def test_numbers_of_every_length_survive_packing():
    rng = np.random.default_rng(5)
    for n in (0, 1, 3, 4, 5, 1000):
        numbers = rng.integers(0, 2 ** rng.choice([3, 8, 9, 16, 17, 24, 25, 32], n), dtype=np.uint64).astype("<u4")
        control, data = token_files.pack(numbers)
        assert len(control) == -(-n // 4)
        found = token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8))
        assert found[:n].tolist() == numbers.tolist() and not found[n:].any()


def test_files_hold_the_tokens_of_every_text_in_order(spark, vocabulary):
    rng = random.Random(3)
    words = ["Été", "can't", "A.B", "日本語", "≠", "ΟΔΟΣ", "x\tу", "\x1c", "a b", "<|endoftext|>", "", "½", "🙂", "İ"]
    texts = [" ".join(rng.choices(words + ["the", "of"] * 9, k=rng.randint(0, 60))) for _ in range(80)]
    keys = [rng.choice([None, *range(-3, 200)]) for _ in texts]
    rows = list(zip(keys, texts, texts)) + [(7, None, "x"), (7, "", "x"), (7, "y \n\n z", "x"), (7, "y \n\n z", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(1)
    encoded = token_files.encoded_texts(table, "doc_id", "text", vocabulary)
    folder, index = token_files.write_token_files(encoded, block_bytes=200)
    assert index.count() > 10
    tokenizer = Tokenizer.from_file(vocabulary)
    tokens = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    start, expected = 0, []
    for key, text, _ in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        expected.append((key, start, tokens(text)))
        start += len(expected[-1][2])
    found = sorted(token_files.read_token_files(folder, index).collect(), key=lambda row: row["start"])
    assert [(r["key"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == expected


def test_words_of_any_letters_have_the_ids_of_the_tokenizer(vocabulary):
    # Made up for the test: every character up to U+02FF among letters and marks.
    texts = [f"ab{c} {c}ab. A{c}B's {c}{c}## {c}\u0301" for c in map(chr, range(1, 0x300))] + [None, "", "K Å ΟΔΟΣ"]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    with open(vocabulary, encoding="utf-8") as file:
        found = token_files.WordEncoder(file.read()).encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found.to_pylist()] == expected


def test_a_word_is_encoded_once_for_all_its_cases_and_marks(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    encoder.encode(pa.array(["Été été, the", "ÉTÉ### THE*** the"]))
    assert set(encoder.plain.known) == {"été", "the"}
    assert set(encoder.others.known) == {"", ",", "###", "***"}


def test_an_empty_table_gives_no_documents(spark, vocabulary):
    table = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(token_files.encoded_texts(table, "doc_id", "text", vocabulary))
    assert token_files.read_token_files(*files).count() == 0


def test_documents_have_their_place_and_checksum(spark, data_root, vocabulary):
    folder = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(vocabulary)
    start, expected = 0, []
    for row in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_files.document_token_files(spark, folder)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect())) == expected
