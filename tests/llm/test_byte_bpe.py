import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from cdrlens.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def public(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECE_PATTERN, mergeable_ranks=vocabulary, special_tokens={})


def odd_texts():
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEéß日本") for _ in range(n))
    return [
        "", " ", "\n\n  x\t", "It's they'll WE'RE 1234567 ½²", "<|endoftext|> ok", "é́ ‍🙂👩‍👩‍👧", "=" * 3001, "a" * 2500, "ab" * 900 + "a",
        letters(700), letters(201), " " * 1000 + "end", "хорошо 日本語のテキスト العربية", "\x00\x01�", "aaa" * 80,
    ] + [" ".join(letters(rng.randint(1, 14)) for _ in range(60)) for _ in range(30)]


def test_tokens_equal_a_public_tokenizer_and_decode_to_the_text(spark, public):
    texts = odd_texts()
    bpe = byte_bpe.ByteBpe(spark)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + [None, texts[3]])], "doc_id long, text string, ids string")
    encoded = table.select("doc_id", bpe.encode("text").alias("tokens")).select("doc_id", "tokens", bpe.decode("tokens").alias("back"))
    rows = sorted(encoded.collect())
    expected = texts + ["", texts[3]]
    assert [list(r["tokens"]) for r in rows] == [public.encode_ordinary(t) for t in expected]
    assert [bytes(r["back"]).decode() for r in rows] == expected
    digest = lambda data: hashlib.sha256(data).hexdigest()
    checked = [tuple(r["c"]) for r in table.orderBy("doc_id").select(bpe.round_trip("text").alias("c")).collect()]
    ids = [public.encode_ordinary(t) for t in expected]
    assert checked == [(len(i), digest(",".join(map(str, i)).encode()), digest(t.encode())) for i, t in zip(ids, expected)]
    assert table.limit(0).select(bpe.encode("text").alias("t")).select(bpe.decode("t")).count() == 0


def test_contracting_all_places_at_once_changes_nothing(vocabulary, public, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LONG_PIECE", 2)
    texts = odd_texts()
    found = byte_bpe.Tokenizer(vocabulary).encode(texts)
    assert [row.tolist() for row in found] == [public.encode_ordinary(t) for t in texts]


def test_groups_and_forgotten_pieces_do_not_change_results(vocabulary, public, monkeypatch):
    monkeypatch.setattr(byte_bpe, "GROUP_CHARACTERS", 50)
    monkeypatch.setattr(byte_bpe, "GROUP_TOKENS", 20)
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 10)
    texts = odd_texts()[-20:] + ["", ""]
    tokenizer = byte_bpe.Tokenizer(vocabulary)
    found = tokenizer.encode(texts)
    assert [row.tolist() for row in found] == [public.encode_ordinary(t) for t in texts]
    assert [row.decode() for row in tokenizer.decode(pa.array(found, pa.list_(pa.int32())))] == texts


def test_registered_query_returns_digests_of_ids_and_decoded_bytes(spark, scratch, public):
    texts = {5: "It's  日本 ½\n", 2: None, 9: "", 7: "x" * 300 + " end"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = {doc: public.encode_ordinary(text or "") for doc, text in texts.items()}
    rows = byte_bpe.document_tokens(spark, scratch).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted(map(tuple, rows)) == sorted(
        (doc, len(ids[doc]), digest(",".join(map(str, ids[doc])).encode()), digest((text or "").encode())) for doc, text in texts.items()
    )


def test_the_round_trip_decodes_the_ids_of_whole_texts(vocabulary, monkeypatch):
    tokenizer = byte_bpe.Tokenizer(vocabulary)
    seen = []
    decode = tokenizer.decode
    monkeypatch.setattr(tokenizer, "decode", lambda rows: seen.extend(rows.to_pylist()) or decode(rows))
    found = [ids.tolist() for *_, ids in tokenizer.round_trip(["one two three", "", "four five"])]
    assert seen == found and len(found[0]) > 2
