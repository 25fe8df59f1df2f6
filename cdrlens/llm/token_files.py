"""Token ids in compact binary files, in document order.

Ids are replaced by their rank in the corpus, the most frequent id first, so that most of them fit
one byte. Four numbers share a control byte, which holds their lengths (1 to 4 bytes) and is kept
apart from the data bytes. Readers look the lengths up in a table and decode a whole block at once.

A folder holds ``ids`` (the id of each rank) and one file for each stretch of documents. A file is
a row of blocks, and a block is, in little-endian numbers:

- the number of its documents, control bytes and data bytes (three of 8 bytes);
- for each document one byte, 1 if it has a key; then the keys and the token counts (8 bytes each);
- the control bytes, then the data bytes; every document begins with a new control byte.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from cdrlens.llm.storage import Remembered, once_per_worker, stored, text_batches
from cdrlens.session import run_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1

# The letters before U+0300, which no normalizing joins. The capital I with a dot is left out: it becomes two characters.
LATIN = "A-Za-zªµºÀ-ÖØ-öø-įı-ʯ"

BLOCK_BYTES = 1 << 20
READ_BYTES = 16 << 20

# For each control byte, the lengths of its four numbers, and for each length the bits that count.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
USED_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)

INDEX_TYPE = "part int, file string, offset long, length long, documents long, before long, tokens long"
INDEX_SCHEMA = pa.schema([
    ("part", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ("documents", pa.int64()), ("before", pa.int64()), ("tokens", pa.int64()),
])


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of unsigned 32-bit numbers. Unused places of the last control byte hold 0."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, dtype="<u4")
    padded[: len(numbers)] = numbers
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = padded.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """All numbers of packed bytes, those of unused places included."""
    lengths = LENGTHS[control].ravel()
    first = np.cumsum(lengths) - lengths
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[: len(data)], (len(data), 4), (1, 1))[first]
    return np.ascontiguousarray(words).view("<u4").ravel() & USED_BITS[lengths]


class WordEncoder:
    """A tokenizer that drops white space and case, applied word by word.

    Such tokenizers cut letters from the marks after them, so plain words are remembered in lower
    case and without these marks. The vocabulary writes the last token of each cut with ``</w>``.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # The same vocabulary for words that need no normalizing and no cuts: only their bytes are mapped.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.plain = Remembered(self._encode_plain, limit=1_000_000)
        self.others = Remembered(self._encode_others)

    def _encode_others(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", word.ids).tobytes() for word in found]

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """Words of small Latin letters, many at a time."""
        for i in range(0, len(words), 500):
            (found,) = self.letters.encode_batch_fast([" ".join(words[i : i + 500])], add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            packed, ends = ids.tobytes(), 4 * np.flatnonzero(self.ends_word[ids]) + 4
            start = 0
            for end in ends.tolist():
                yield packed[start:end]
                start = end

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids, as 4 bytes each; a null text is an empty one."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        distinct = words.values.dictionary_encode()
        word = distinct.dictionary
        is_plain = pc.match_substring_regex(word, f"^[{LATIN}]+[[:punct:]]*$")
        marks = pc.replace_substring_regex(word, f"^[{LATIN}]+", "", max_replacements=1)
        letters = pc.utf8_lower(pc.if_else(is_plain, pc.utf8_rtrim(word, punctuation), pa.scalar(None, word.type)))
        parts = _each(letters, self.plain), _each(pc.if_else(is_plain, marks, word), self.others)
        ids = pc.binary_join_element_wise(*parts, b"", null_handling="replace").take(distinct.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _each(words: pa.Array, remembered: Remembered) -> pa.Array:
    """The remembered result of every word; null for a null."""
    distinct = words.dictionary_encode()
    (found,) = remembered.look_up([distinct.dictionary.to_numpy(zero_copy_only=False).tolist()])
    return pa.array(found, pa.binary()).take(distinct.indices)


def encoded_texts(documents: DataFrame, key: str, text: str, vocabulary_path: str, end_id: int | None = END_ID) -> DataFrame:
    """``key`` and ``ids`` (4 bytes each) of every row of ``documents``; a null text is an empty one.

    The vocabulary is a file of the tokenizers library for a tokenizer that ignores white space.
    Its special tokens are recognised in texts, but none is added. ``end_id`` follows every text.
    """
    spark = documents.sparkSession
    text_batches(spark)
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else np.array(end_id, dtype="<u4").tobytes()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = once_per_worker(vocabulary.value, WordEncoder)
        return pc.binary_join_element_wise(encoder.encode(texts), end, b"")

    return documents.select(F.col(f"`{key}`").cast("long").alias("key"), encoded.asNondeterministic()(f"`{text}`").alias("ids"))


def _frequent_first(encoded: DataFrame) -> np.ndarray:
    """The ids of all rows, the most frequent first. They are no more than the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4"))
            size = max(len(counts), len(found))
            counts = np.pad(counts, (0, size - len(counts))) + np.pad(found, (0, size - len(found)))
        ids = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(counts[ids], pa.int64())], ["id", "n"])

    totals = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = sorted(totals.collect(), key=lambda row: (-row["n"], row["id"]))
    return np.array([row["id"] for row in ranked], dtype="<u4")


def write_token_files(encoded: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[str, DataFrame]:
    """Write ``key`` and ``ids`` (4 bytes each) of every row in ascending order of ``key``; return the folder and its index.

    Rows without a key come first; rows with one key keep their order. The index has one row for each
    block: its ``part`` in the order of files, ``file``, ``offset``, ``length``, ``documents``,
    ``tokens``, and the tokens of the part ``before`` it. Files left by lost or repeated tasks are in
    no index. An empty table gives an empty index.
    """
    spark = encoded.sparkSession
    rows = stored(encoded.select("key", F.monotonically_increasing_id().alias("row"), "ids"), "encoded-texts", compression="zstd")
    ids = _frequent_first(rows)
    folder = run_dir(spark, "token-files")
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/ids") as file:
        file.write(ids.tobytes())
    ranks = np.zeros(int(ids.max(initial=0)) + 1, dtype="<u4")
    ranks[ids] = np.arange(len(ids))
    rank_of = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("tokens long, control binary, data binary")
    def packed(texts: pa.Array) -> pa.Array:
        numbers = [rank_of.value[np.frombuffer(text, dtype="<u4")] for text in texts.to_pylist()]
        control, data = [*zip(*map(pack, numbers))] or [(), ()]
        columns = [pa.array([*map(len, numbers)], pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["tokens", "control", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, file, offset, before, blocks = f"part-{part:06d}-{uuid.uuid4().hex}", None, 0, 0, []
        for block in _blocks(batches, block_bytes):
            if file is None:
                file = files.open_output_stream(f"{root}/{name}")
            keys, tokens, control, data = map(list, zip(*block))
            control, data = b"".join(control), b"".join(data)
            head = np.array([len(keys), len(control), len(data)], dtype="<i8").tobytes()
            has_key = np.array([key is not None for key in keys], dtype=np.uint8).tobytes()
            numbers = np.array([[key or 0 for key in keys], tokens], dtype="<i8").tobytes()
            written = b"".join([head, has_key, numbers, control, data])
            file.write(written)
            blocks.append((part, name, offset, len(written), len(keys), before, sum(tokens)))
            offset, before = offset + len(written), before + sum(tokens)
        if file is not None:
            file.close()
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*blocks), INDEX_SCHEMA)], schema=INDEX_SCHEMA)

    ordered = (
        rows.select("key", "row", packed.asNondeterministic()("ids").alias("packed"))
        .select("key", "row", "packed.*")
        .repartitionByRange(F.asc_nulls_first("key"), "row")
        .sortWithinPartitions(F.asc_nulls_first("key"), "row")
    )
    index = ordered.select("key", "tokens", "control", "data").mapInArrow(write, INDEX_TYPE)
    return folder, stored(index, "token-file-index")


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[list[tuple]]:
    """Rows in blocks of about ``block_bytes``; a longer document is a block of its own."""
    block, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if block and size + len(row[3]) > block_bytes:
                yield block
                block, size = [], 0
            block.append(row)
            size += len(row[3])
    if block:
        yield block


def parse_block(block: bytes, ids: np.ndarray) -> tuple[list[int | None], np.ndarray, list[bytes]]:
    """A block's keys, token counts and token ids (4 bytes each), by document."""
    documents, controls, _ = np.frombuffer(block, dtype="<i8", count=3)
    at = 24 + documents
    has_key = np.frombuffer(block, dtype=np.uint8, count=documents, offset=24)
    keys, tokens = np.frombuffer(block, dtype="<i8", count=2 * documents, offset=at).reshape(2, -1)
    packed = np.frombuffer(block, dtype=np.uint8, offset=at + 16 * documents)
    found = ids[unpack(packed[:controls], packed[controls:])].tobytes()
    first = 16 * (np.cumsum(-(-tokens // 4)) + tokens // -4)
    texts = [found[i : i + 4 * n] for i, n in zip(first.tolist(), tokens.tolist())]
    return [key if has else None for key, has in zip(keys.tolist(), has_key)], tokens, texts


def read_token_files(folder: str, index: DataFrame) -> DataFrame:
    """Every document of the blocks in ``index``: ``key``, ``start``, ``ids`` (4 bytes each).

    ``start`` is the number of tokens in all documents before it, in all files.
    """
    parts = index.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    size = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        with files.open_input_file(f"{root}/ids") as file:
            ids = np.frombuffer(file.read(), dtype="<u4")
        for batch in batches:
            for name, offset, length, start in zip(*(column.to_pylist() for column in batch.columns)):
                with files.open_input_file(f"{root}/{name}") as file:
                    keys, tokens, texts = parse_block(file.read_at(length, offset), ids)
                first = start + np.cumsum(tokens) - tokens
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(first, pa.int64()), pa.array(texts, pa.binary())], ["key", "start", "ids"])

    # The index is tiny, so the number of reading tasks follows from the size of the files.
    placed = index.join(starts, "part").select("file", "offset", "length", (F.col("start") + F.col("before")).alias("start"))
    return placed.repartition(size // READ_BYTES + 1).mapInArrow(read, "key long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write every document's tokens to files and read them back: their place, number and checksum."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    written = read_token_files(*write_token_files(encoded_texts(documents, "doc_id", "text", path)))
    count = F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return written.select(F.col("key").alias("doc_id"), "start", count, F.crc32("ids").alias("ids_crc32"))
