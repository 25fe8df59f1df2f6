"""Near-duplicate detection by SimHash fingerprints, indexed by deletion variants.

Two 64-bit fingerprints that differ in at most 4 bits are linked. Cut into 3 segments, such a
pair has a segment that differs in at most one bit. So every fingerprint is indexed under each
of its segments with each single bit wiped out; linked fingerprints share one of these 64
keys, are brought together by it, and are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.components import components
from cdrlens.llm.storage import stored, text_batches

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text: each bit is 1 if it is set in over half the shingles' hashes.

    ASCII letters are lower-cased and words split at ASCII white space. A text shorter than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, stop)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text, as a signed long with the fingerprint's bits."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return hashed.asNondeterministic()(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of so few segments that ``max_bits`` differing bits leave one with at most one."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def variant_keys(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The 64 index keys of each fingerprint: the wiped bit's number above the rest of its segment."""
    keys = np.empty((len(prints), 64), dtype=np.uint64)
    for low, width in segments(max_bits):
        part = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
        for bit in range(width):
            keys[:, low + bit] = (part & ~np.uint64(1 << bit)) | np.uint64((low + bit) << 58)
    return keys


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that join every component of the fingerprints, without listing all linked pairs.

    A search from one fingerprint to the next compares each only with those not reached yet,
    so a dense group costs little more than its size.
    """
    ends: tuple[list[int], list[int]] = ([], [])
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            current = reached.pop()
            near = np.bitwise_count(rest ^ current) <= max_bits
            if near.any():
                found = rest[near]
                ends[0].extend([int(current)] * len(found))
                ends[1].extend(found.tolist())
                reached.extend(found)
                rest = rest[~near]
    return ends


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
    """Keys and fingerprints of key-sorted batches, cut between keys.

    A key with more than ``BLOCK`` rows comes alone, in numbered blocks; the number is None otherwise.
    """
    keys, prints, block = np.empty(0, np.int64), np.empty(0, np.uint64), None
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        while len(keys):
            ends = int(np.searchsorted(keys, keys[0], "right"))
            if block is None:
                cut = int(np.searchsorted(keys, keys[-1]))
                if not cut and ends > BLOCK:
                    cut, block = BLOCK, 0
            else:
                cut = ends if ends < len(keys) else BLOCK * (ends > BLOCK)
            if not cut:
                break
            yield keys[:cut], prints[:cut], block
            block = None if block is None or (cut == ends and ends < len(keys)) else block + 1
            keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield keys, prints, block


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Spanning links within each key's fingerprints."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    a, b = prints[pairs].tolist(), prints[pairs + 1].tolist()
    larger = sizes > 2
    for start, size in zip(starts[larger].tolist(), sizes[larger].tolist()):
        more = spanning_links(prints[start : start + size], max_bits)
        a += more[0]
        b += more[1]
    return a, b


def _long(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _index(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under its 64 keys."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([_long(variant_keys(own, max_bits).ravel()), _long(np.repeat(own, 64))], ["key", "print"])

    return prints.select("print").mapInArrow(keyed, "key long, print long")


def _compare(indexed: DataFrame, max_bits: int) -> DataFrame:
    """Links within each key; the rows of a key too large for one block come back as (``key``, ``block``, ``a``)."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints, block in _runs(batches):
            if block is None:
                a, b = _linked(keys, prints, max_bits)
                rest = [pa.nulls(len(a), pa.int64())] * 2
            else:
                a = b = prints
                rest = [pa.array(keys), pa.array(np.full(len(keys), block, dtype=np.int64))]
            yield pa.RecordBatch.from_arrays([_long(a), _long(b), *rest], ["a", "b", "key", "block"])

    placed = indexed.repartition("key").sortWithinPartitions("key", "print")
    return placed.mapInArrow(compared, "a long, b long, key long, block long")


def _compare_blocks(blocks: DataFrame, max_bits: int) -> DataFrame:
    """Links between any two blocks of one key, each pair of blocks in a group of its own."""

    def compared(pair: pa.Table) -> pa.Table:
        a, b = spanning_links(pair.column("print").to_numpy().view(np.uint64), max_bits)
        return pa.Table.from_arrays([_long(a), _long(b)], ["a", "b"])

    last = blocks.groupBy("key").agg(F.max("block").alias("last"))
    others = blocks.join(last, "key").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    return (
        others.where("other <> block")
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("a").alias("print"))
        .groupBy("key", "low", "high")
        .applyInArrow(compared, "a long, b long")
    )


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` that join all distinct fingerprints (``print``) within ``max_bits`` of each other.

    A task holds at most two blocks of a key's fingerprints. A key with more rows is handed on
    in blocks, which a second step compares pairwise: memory stays bounded and no link is lost.
    """
    compared = stored(_compare(_index(prints, max_bits), max_bits), "fingerprint-links")
    between = _compare_blocks(compared.where("key is not null"), max_bits)
    return compared.where("key is null").select("a", "b").union(between)


def near_duplicates(
    documents: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The fingerprint (``print``) and the group of near-duplicates (``component``) of each document.

    A group is everything reachable over links of at most ``max_bits`` differing bits, and is
    named by its smallest ``key``. Returns one row per input row with ``key``, ``print`` and
    ``component``; null keys take part, but name a group only where it has no other key.
    Texts without words share fingerprint 0 and are linked like any others.
    """
    printed = stored(documents.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("print")), "fingerprints")
    distinct = stored(printed.groupBy("print").agg(F.min("key").alias("least")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "print")
    grouped = distinct.join(roots, "print")
    named = grouped.groupBy("root").agg(F.min("least").alias("component")).join(roots, "root").select("print", "component")
    components_by_print = stored(named, "fingerprint-components")
    singles = distinct.join(components_by_print, "print", "left_anti").select("print", F.col("least").alias("component"))
    return printed.join(components_by_print.union(singles), "print").select("key", "print", "component")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, as 16 hex digits, and the smallest ``doc_id`` of its near-duplicates."""
    text_batches(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(documents, "doc_id", "text").select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
