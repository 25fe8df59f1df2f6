"""Alignment of two tokenizers: which tokens of either cover the same bytes of a text.

Both encodings of a text end tokens at byte offsets. Where tokens of both end together, a group is
complete. Most groups hold one token of each, so the end arrays agree over long stretches at a
constant index shift. These are jumped by comparing slices of doubling length; a group that breaks
the stretch is walked token by token and gives the new shift.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cdrlens.llm.byte_bpe import PIECE_PATTERN, groups
from cdrlens.llm.storage import Remembered, once_per_worker, stored, strings, text_batches

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
FREQUENT_PAIRS = 1 << 18

# No token of either kind reaches over a space between two words, so words are encoded on their own.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
BLANKS = re.compile(r"\s\s|\A\s|\s\Z")


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Each token's bytes and id from a byte-level BPE file of the tokenizers library, special tokens left out.

    The ids must follow the order of merges, so that they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    # Byte-level files write each byte as one printable character: itself, or the next free one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in tokenizer["model"]["merges"]]
    merged = [vocabulary[pair.replace(" ", "")] for pair in merges]
    if merged != sorted(merged):
        raise ValueError(f"{path}: the ids do not follow the order of merges")
    return {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary.items() if token not in special}


def tokens_inside_groups(ends: np.ndarray, other_ends: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """The tokens that end within a group, for two encodings of the same bytes given by their tokens' ends.

    Returns the places of such tokens in the first encoding, the places of the second one's tokens
    over their last bytes, and the same for the second encoding. All other tokens end a group.
    """
    first, second = ends.astype("<i8"), other_ends.astype("<i8")
    a, b, at_a, at_b = first.tobytes(), second.tobytes(), first.tolist(), second.tolist()
    inside_a, under_a, inside_b, under_b = [], [], [], []
    i, j, stop = 0, 0, 8 * len(first)
    while True:
        # i and j are byte places in the packed arrays; their difference is the current shift.
        step = 8
        while a[i : i + step] == b[j : j + step] and i < stop:
            i, j, step = i + step, j + step, 2 * step
        if i >= stop:
            return inside_a, under_a, inside_b, under_b
        while step > 8:
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i >= stop:
            return inside_a, under_a, inside_b, under_b
        m, n = i // 8, j // 8
        end, other = at_a[m], at_b[n]
        while end != other:
            if end < other:
                inside_a.append(m)
                under_a.append(n)
                m += 1
                end = at_a[m]
            else:
                inside_b.append(n)
                under_b.append(m)
                n += 1
                other = at_b[n]
        i, j = 8 * m + 8, 8 * n + 8


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a sentence piece model (B), and aligns their tokens."""

    def __init__(self, models: tuple[dict[bytes, int], bytes]):
        vocabulary, model = models
        self.bytes_a = tiktoken.Encoding("a", pat_str=PIECE_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.pieces_b = SentencePieceProcessor(model_proto=model)
        self.spelled_a = {number: token for token, number in vocabulary.items()}
        pieces = [self.pieces_b.id_to_piece(i) for i in range(self.pieces_b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the sentence piece model has pieces that reach over a space between words")
        self.spelled_b = [
            bytes([int(piece[3:5], 16)]) if self.pieces_b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        size_a = max(self.spelled_a) + 1
        self.length_a = np.array([len(self.spelled_a.get(i, b"")) for i in range(size_a)])
        self.length_b = np.array([*map(len, self.spelled_b)])
        # Every id with each of the marks that may follow it.
        numbers = [f"{i}{mark}" for i in range(size_a) for mark in ",|"] + [f"{i}{mark}" for i in range(len(pieces)) for mark in (",", ";", "")]
        self.numbers = pa.array(numbers, pa.large_string())
        self.words = Remembered(self._encode, limit=250_000)

    def _encode(self, words: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """The ids of each word with a space before it, or None if their bytes are not those of the word."""
        for word, b in zip(words, self.pieces_b.encode(words, num_threads=1)):
            a, raw = self.bytes_a.encode_ordinary(" " + word), b" " + word.encode()
            same = b"".join(map(self.spelled_a.__getitem__, a)) == raw and b"".join(map(self.spelled_b.__getitem__, b)) == raw
            yield (array("I", a).tobytes(), array("I", b).tobytes()) if same else None

    def _words(self, text: str) -> list[str]:
        """The text's words without the space before each; longer white space stays with the word before it."""
        if not text:
            return []
        return [word[1:] for word in WORD_START.split(" " + text)] if BLANKS.search(text) else text.split(" ")

    def align(self, texts: list[str]) -> tuple[list, ...]:
        """For each text the numbers of A's tokens, B's tokens, groups and links, the digest of its groups,
        its distinct linked id pairs (A's id times the size of B's vocabulary plus B's id), and how often each is linked.
        """
        found = [[] if None in words else words for words in self.words.look_up([*map(self._words, texts)])]
        a, ends_a = self._joined([[word[0] for word in words] for words in found])
        b, ends_b = self._joined([[word[1] for word in words] for words in found])
        # The texts' bytes follow each other, so all of them are aligned at once.
        inside_a, under_a, inside_b, under_b = tokens_inside_groups(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
        last_a[inside_a], last_b[inside_b] = False, False
        group_a, group_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        count_a, count_b = np.diff(ends_a), np.diff(ends_b)
        groups = np.diff(np.searchsorted(group_a, ends_a))
        digests = self._digests(a, b, last_a, last_b, group_a, group_b, ends_a, ends_b)

        link_a = np.concatenate([group_a, inside_a, under_b]).astype(np.int64)
        link_b = np.concatenate([group_b, under_a, inside_b]).astype(np.int64)
        # One sort finds the distinct pairs of every text.
        base = len(self.length_a) * len(self.length_b)
        text = np.repeat(np.arange(len(texts)), count_a)[link_a]
        found, times = np.unique(text * base + a[link_a].astype(np.int64) * len(self.length_b) + b[link_b], return_counts=True)
        edges = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * base).astype(np.int32))
        lists = [pa.ListArray.from_arrays(edges, pa.array(values)) for values in (found % base, times.astype(np.int32))]
        return count_a, count_b, groups, count_a + count_b - groups, digests, *lists

    @staticmethod
    def _joined(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids end."""
        packed = [b"".join(words) for words in texts]
        return np.frombuffer(b"".join(packed), dtype=np.uint32), np.cumsum([0, *map(len, packed)]) // 4

    def _digests(self, a, b, last_a, last_b, group_a, group_b, ends_a, ends_b) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; the empty text where there are none."""
        places_a = np.arange(len(a)) + np.append(0, group_b + 1)[np.cumsum(last_a) - last_a]
        places_b = np.arange(len(b)) + np.append(group_a + 1, 0)[np.cumsum(last_b) - last_b]
        marked = np.empty(len(a) + len(b), dtype=np.int64)
        marked[places_a] = 2 * a.astype(np.int64) + last_a
        marks_b = last_b.astype(np.int64)
        marks_b[ends_b[1:][np.diff(ends_b) > 0] - 1] = 2
        marked[places_b] = 2 * len(self.length_a) + 3 * b.astype(np.int64) + marks_b
        written = self.numbers.take(pa.array(marked))
        edges = np.frombuffer(written.buffers()[1], dtype=np.int64)[written.offset :][ends_a + ends_b] if len(marked) else ends_a
        data = memoryview(written.buffers()[2] or b"")
        return [hashlib.sha256(data[i:j]).hexdigest() if j > i else "" for i, j in zip(edges, edges[1:])]


def aligned_texts(documents: DataFrame, key: str, text: str, byte_vocabulary_path: str, piece_vocabulary_path: str) -> DataFrame:
    """For every row of ``documents`` its ``key`` and ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, ``pairs`` and ``times`` as in :meth:`Aligner.align`.

    Both tokenizers encode a space and the text, without special tokens. A text that is null or empty,
    or that either tokenizer does not keep byte for byte, has no tokens.
    """
    spark = documents.sparkSession
    text_batches(spark)
    with open(piece_vocabulary_path, "rb") as file:
        models = spark.sparkContext.broadcast((read_byte_vocabulary(byte_vocabulary_path), file.read()))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    kinds = ["long", "long", "long", "long", "string", "array<long>", "array<int>"]

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in zip(names, kinds)))
    def aligned(texts: pa.Array) -> pa.Array:
        aligner = once_per_worker(models.value, Aligner)
        # Small groups, since every token takes many times the space of its bytes meanwhile.
        found = [aligner.align(group) for group in [*groups(strings(texts))] or [[]]]
        arrays = [[column if isinstance(column, pa.Array) else pa.array(column) for column in columns] for columns in found]
        return pa.concat_arrays([pa.StructArray.from_arrays(columns, names) for columns in arrays])

    row = documents.select(documents[f"`{key}`"].alias("key"), aligned.asNondeterministic()(documents[f"`{text}`"]).alias("alignment"))
    return row.select("key", "alignment.*")


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """For each linked id pair the number of rows that hold it (``n``), and whether no pair of its A id has more (``best``).

    An A id has no more pairs than B's vocabulary has ids (``size_b``), which bounds the window.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / F.lit(size_b))))
    return counts.select("pair", "n", (F.col("n") == highest).alias("best"))


def _sums(links: DataFrame, counts: DataFrame, frequent: int) -> DataFrame:
    """``links`` with the sums over its most widespread pairs, and the ``pairs`` and ``times`` that are left."""
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    # The last entry stands for all pairs beyond the others.
    columns = [np.append(top[name].to_numpy(np.int64), last) for name, last in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", 0))]
    known = links.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf("n_best long, count_sum long, pairs array<long>, times array<int>")
    def summed(pairs: pa.Array, times: pa.Array) -> pa.Array:
        edges = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        keys, counted, best = known.value
        place = np.searchsorted(keys, pair)
        left = keys[place] != pair
        total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(np.where(left, 0, n * values[place])))[edges]))
        rest = pa.array(np.append(0, np.cumsum(left))[edges].astype(np.int32))
        lists = [pa.ListArray.from_arrays(rest, pa.array(values[left])) for values in (pair, n)]
        return pa.StructArray.from_arrays([total(best), total(counted), *lists], ["n_best", "count_sum", "pairs", "times"])

    others = [name for name in links.columns if name not in ("pairs", "times")]
    return links.select(*others, summed.asNondeterministic()("pairs", "times").alias("sums")).select(*others, "sums.*")


def link_scores(
    documents: DataFrame, key: str, text: str, byte_vocabulary_path: str, piece_vocabulary_path: str, frequent: int = FREQUENT_PAIRS
) -> DataFrame:
    """The alignment of every row (see :func:`aligned_texts`) and two sums over its links.

    ``count_sum`` adds up how many rows hold the id pair of each link; ``n_best`` counts the links
    whose pair is (one of) the most widespread of its A id. The ``frequent`` most widespread pairs,
    which make up most links, are sent to all tasks; only the links of rarer pairs are shuffled.
    """
    aligned = aligned_texts(documents, key, text, byte_vocabulary_path, piece_vocabulary_path)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts", compression="zstd")
    size_b = SentencePieceProcessor(model_file=piece_vocabulary_path).get_piece_size()
    counts = stored(pair_counts(aligned, size_b), "token-pairs")
    scores = stored(_sums(aligned, counts, frequent), "token-links", compression="zstd")
    rare = scores.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts, F.col("pairs") == F.col("pair"))
    rare = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum")
    )
    plus = lambda name, more: (F.col(name) + F.coalesce(F.col(more), F.lit(0))).alias(name)
    return scores.join(rare, "row", "left").select(
        "key", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "rare_best"), plus("count_sum", "rare_sum"), "groups_sha256"
    )


def document_alignments(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document, and how widespread their links are among all documents."""
    vocabularies = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(vocabularies, name) for name in (BYTE_VOCABULARY_FILE, PIECE_VOCABULARY_FILE)]
    scores = link_scores(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", *paths)
    return scores.withColumnRenamed("key", "doc_id")
