"""Byte-level BPE encoding and decoding by DuckDB queries inside Spark's tasks.

A text is cut into pieces, and each distinct piece starts as its bytes' tokens. A recursive query
joins neighbouring tokens with the merge table and contracts the leftmost pair of lowest rank of
every piece until no pair is left. Decoding joins tokens with the vocabulary and puts their
bytes together in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.storage import strings, text_batches

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GROUP_CHARACTERS = 1_000_000
GROUP_TOKENS = 250_000
KNOWN_PIECES = 250_000
LONG_PIECE = 200

# One contraction for each piece and step.
ENCODE = """
WITH RECURSIVE state(piece, tokens) AS (
    SELECT piece, tokens FROM start
    UNION ALL
    SELECT s.piece, s.tokens[:b.place - 1] || [b.merged] || s.tokens[b.place + 2:]
    FROM state s JOIN (
        SELECT piece, min(merged::BIGINT << 32 | place) AS least, (least >> 32)::INT AS merged, (least & 4294967295)::INT AS place
        FROM (
            SELECT piece, unnest(range(1, len(tokens))) AS place, tokens[place]::BIGINT << 32 | tokens[place + 1] AS pair
            FROM state
        ) JOIN merges USING (pair)
        GROUP BY piece
    ) b USING (piece)
)
SELECT tokens, array_to_string(tokens, ',')
FROM (SELECT piece, arg_min(tokens, len(tokens)) AS tokens FROM state GROUP BY piece)
ORDER BY piece
"""

# For long pieces: all places of the lowest pair in one step. This gives the same tokens unless the
# merged token can take part in a pair of lower rank; then only the leftmost place is contracted.
ENCODE_LONG = """
WITH RECURSIVE state(piece, tokens) USING KEY (piece) AS (
    SELECT piece, tokens FROM start
    UNION
    (WITH found AS (
        SELECT piece, place, merged, one_by_one
        FROM (
            SELECT piece, unnest(range(1, len(tokens))) AS place, tokens[place]::BIGINT << 32 | tokens[place + 1] AS pair
            FROM state
        ) JOIN merges USING (pair)
    ), lowest AS (
        SELECT piece, place, merged, one_by_one, row_number() OVER (PARTITION BY piece ORDER BY place) AS number
        FROM found JOIN (SELECT piece, min(merged) AS merged FROM found GROUP BY piece) USING (piece, merged)
    ), chosen AS (
        SELECT piece, place, merged
        FROM (SELECT *, row_number() OVER (PARTITION BY piece, place - number ORDER BY place) AS in_overlap FROM lowest)
        WHERE number = 1 OR (NOT one_by_one AND in_overlap % 2 = 1)
    ), placed AS (
        SELECT piece, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM state WHERE piece IN (SELECT piece FROM chosen)
    )
    SELECT piece, list(coalesce(c.merged, p.token) ORDER BY p.place)
    FROM placed p LEFT JOIN chosen c USING (piece, place)
    WHERE (piece, p.place - 1) NOT IN (SELECT (piece, place) FROM chosen)
    GROUP BY piece)
)
SELECT tokens, array_to_string(tokens, ',') FROM state ORDER BY piece
"""

DECODE = """
SELECT list(coalesce(bytes, ''::BLOB) ORDER BY place) FROM encoded LEFT JOIN vocabulary USING (token)
"""


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Each token's bytes and id from a file of lines ``<base64 bytes> <id>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in (line.split() for line in lines if line.strip())}


def groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Whole texts in groups of limited size; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class Tokenizer:
    """Encodes and decodes with one vocabulary, in an in-memory database of its own."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.pieces = regex.compile(PIECE_PATTERN)
        self.byte_tokens = np.array([vocabulary[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, tuple[bytes, str]] = {}
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        merges = [
            (vocabulary[token[:i]] << 32 | vocabulary[token[i:]], merged)
            for token, merged in vocabulary.items()
            for i in range(1, len(token))
            if token[:i] in vocabulary and token[i:] in vocabulary
        ]
        early = {part for pair, merged in merges for part in (pair >> 32, pair & 0xFFFFFFFF) if merged < part}
        self._create("merges", pair=[p for p, _ in merges], merged=pa.array([m for _, m in merges], pa.int32()), one_by_one=[m in early for _, m in merges])
        self._create("vocabulary", token=pa.array(vocabulary.values(), pa.int32()), bytes=pa.array(vocabulary, pa.binary()))

    def _create(self, name: str, **columns) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _learn(self, pieces: tuple[str, ...], raw: tuple[bytes, ...], query: str) -> None:
        """Encode new pieces, given as text and as bytes, and remember their ids as 4-byte and as decimal numbers."""
        ends = np.cumsum([0, *map(len, raw)]).astype(np.int32)
        tokens = pa.array(self.byte_tokens[np.frombuffer(b"".join(raw), dtype=np.uint8)])
        self.database.register("start", pa.table({"piece": np.arange(len(raw)), "tokens": pa.ListArray.from_arrays(ends, tokens)}))
        found, numbers = self.database.sql(query).to_arrow_table().combine_chunks().columns
        found = found.combine_chunks()
        ends = 4 * np.cumsum([0, *found.value_lengths().to_pylist()])
        packed = _slices(found.flatten().to_numpy().astype(np.int32), ends)
        self.known.update(zip(pieces, zip(packed, numbers.to_pylist())))

    def _encode_group(self, texts: list[str]) -> list[list[tuple[bytes, str]]]:
        """The ids of each piece of each text."""
        cut = [self.pieces.findall(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        new = list(set().union(*cut) - self.known.keys())
        raw = [piece.encode() for piece in new]
        for long, query in ((False, ENCODE), (True, ENCODE_LONG)):
            if part := [both for both in zip(new, raw) if (len(both[1]) > LONG_PIECE) == long]:
                self._learn(*zip(*part), query)
        return [list(map(self.known.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each whole text, without special tokens."""
        encoded = (pieces for group in groups(texts) for pieces in self._encode_group(group))
        return [np.frombuffer(b"".join([ids for ids, _ in pieces]), dtype=np.int32) for pieces in encoded]

    def round_trip(self, texts: Iterable[str]) -> Iterator[tuple[int, str, str, np.ndarray]]:
        """Encode each text and decode its ids: the number of ids, their digest, that of the decoded bytes, and the ids."""
        for group in groups(texts):
            encoded = self._encode_group(group)
            rows = [np.frombuffer(b"".join([packed for packed, _ in pieces]), dtype=np.int32) for pieces in encoded]
            for pieces, ids, decoded in zip(encoded, rows, self.decode(_lists(rows))):
                numbers = ",".join([decimals for _, decimals in pieces])
                yield len(ids), hashlib.sha256(numbers.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest(), ids

    def decode(self, rows: pa.ListArray) -> list[bytes]:
        """The bytes of each row of token ids; ids outside the vocabulary stand for no bytes."""
        tokens, ends = rows.flatten(), np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
        decoded, first = [], 0
        while first < len(rows):
            stop = max(first + 1, int(np.searchsorted(ends, ends[first] + GROUP_TOKENS, "right")) - 1)
            low, size = int(ends[first]), int(ends[stop] - ends[first])
            self.database.register("encoded", pa.table({"place": np.arange(size), "token": tokens.slice(low, size)}))
            parts = self.database.sql(DECODE).to_arrow_table().column(0).combine_chunks().flatten().cast(pa.large_binary())
            edges = np.frombuffer(parts.buffers()[1], dtype=np.int64)[parts.offset :] if size else np.zeros(1, np.int64)
            decoded += _slices(np.frombuffer(parts.buffers()[2] or b"", dtype=np.uint8), edges[ends[first : stop + 1] - low])
            first = stop
        return decoded


def _slices(data: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The data's bytes between each two neighbouring ends."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).to_pylist()


_tokenizers: dict[int, Tokenizer] = {}


def _tokenizer(vocabulary: dict[bytes, int]) -> Tokenizer:
    """This worker's tokenizer for a vocabulary; later tasks of the worker find it and its known pieces again."""
    if id(vocabulary) not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[id(vocabulary)] = Tokenizer(vocabulary)
    return _tokenizers[id(vocabulary)]


class ByteBpe:
    """Column functions for one vocabulary file. The vocabulary, of fixed size, goes to every executor."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        self.vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))

    def encode(self, text: str | Column) -> Column:
        """An array of token ids for each whole text; a null text has none."""
        vocabulary = self.vocabulary

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            return _lists(_tokenizer(vocabulary.value).encode(strings(texts)))

        return encoded.asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that each array of token ids stands for; a null array has none."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def decoded(rows: pa.Array) -> pa.Array:
            return pa.array(_tokenizer(vocabulary.value).decode(rows), pa.binary())

        return decoded.asNondeterministic()(ids)

    def round_trip(self, text: str | Column, with_ids: bool = False) -> Column:
        """Encode each whole text and decode its ids, in one pass.

        Returns a struct of the number of ids and of two SHA-256 digests: of the decimal ids
        joined by commas, and of the decoded bytes. ``with_ids`` adds the ids themselves.
        """
        vocabulary = self.vocabulary
        names = ["n_tokens", "ids_sha256", "decoded_sha256", "ids"][: 3 + with_ids]
        kinds = ["long", "string", "string", "array<int>"]

        @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in zip(names, kinds)))
        def checked(texts: pa.Array) -> pa.Array:
            counts, numbers, decoded, ids = [*zip(*_tokenizer(vocabulary.value).round_trip(strings(texts)))] or [()] * 4
            columns = [pa.array(counts, pa.int64()), pa.array(numbers, pa.string()), pa.array(decoded, pa.string())]
            return pa.StructArray.from_arrays(columns + [_lists(ids)] * with_ids, names)

        return checked.asNondeterministic()(text)


def _lists(rows: Iterable[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the bytes they decode to."""
    text_batches(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select("doc_id", ByteBpe(spark, vocabulary_path).round_trip("text").alias("tokens")).select("doc_id", "tokens.*")
