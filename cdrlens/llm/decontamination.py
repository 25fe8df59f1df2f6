"""Benchmark decontamination by winnowing.

A window of 10 words is marked by the smallest hash among its word 6-grams. Equal windows have
equal marks, so every benchmark passage that a document repeats for at least one window meets
its source in a join on marks, and the windows are then compared word by word. Neighbouring
windows mostly share their mark, which is what keeps the marks few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.storage import stored, text_batches

WINDOW_WORDS = 10
GRAM_WORDS = 6
SIEVE_BITS = 26
PIECE_BYTES = 1 << 20

WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
WORDS_OR_BLANKS = bytes(LOWER_CASE[b] if WORD_BYTE[b] else 32 for b in range(256))
BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER_CASE]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SCAN_TYPE = "n_words long, windows array<struct<start: long, length: long, mark: long, words: string>>"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _word_bounds(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each word; no word crosses the edges between texts."""
    inside = WORD_BYTE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    starts[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word's lower-cased bytes, computed piece by piece."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    powers = inverses = np.empty(0, dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        stop = max(first + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        size = int(ends[stop - 1]) - low
        if size > len(powers):
            powers, inverses = _powers(BASE, size), _powers(INVERSE, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUE[data[low : low + size]] * powers[:size], out=sums[1:])
        begin, end = starts[first:stop] - low, ends[first:stop] - low
        hashes[first:stop] = _mixed((sums[end] - sums[begin]) * inverses[begin])
        first = stop
    return hashes


def _marks(hashes: np.ndarray, length: int) -> np.ndarray:
    """The smallest gram hash of the window of ``length`` words at each word that has so many after it."""
    gram = min(GRAM_WORDS, length)
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    grams = np.full(len(hashes) - gram + 1, length, dtype=np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(BASE) + hashes[k : k + len(grams)]
    grams = _mixed(grams)
    marks = grams[:n].copy()
    for k in range(1, length - gram + 1):
        np.minimum(marks, grams[k : k + n], out=marks)
    return marks


def _windows(data: np.ndarray, edges: np.ndarray, lengths: list[int] | None, sieve: np.ndarray | None) -> tuple:
    """Words per text, and (text number, start, length, mark, words) of each window whose mark passes the sieve.

    ``lengths`` None takes each text's own windows: 10 words, or the whole text if it is shorter.
    """
    begin, end = _word_bounds(data, edges)
    first = np.searchsorted(begin, edges)
    n_words = np.diff(first)
    hashes = _word_hashes(data, begin, end)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    found = []
    for length in lengths or range(1, WINDOW_WORDS + 1):
        marks = _marks(hashes, length)
        at = np.arange(len(marks))
        if sieve is not None:
            slot = marks >> np.uint64(64 - SIEVE_BITS)
            at = at[(sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
        at = at[at + length <= first[owner[at] + 1]]
        if lengths is None:
            at = at[np.minimum(n_words[owner[at]], WINDOW_WORDS) == length]
        found += [(int(owner[i]), int(i - first[owner[i]]), length, int(marks[i]), i) for i in at.tolist()]
    found.sort()
    texts = [b" ".join(data[begin[i] : end[i + length - 1]].tobytes().translate(WORDS_OR_BLANKS).split()) for *_, length, _, i in found]
    return n_words, [row[:4] for row in found], texts


def scan(text: str | Column, lengths: list[int] | None = None, sieve=None) -> Column:
    """A struct (``SCAN_TYPE``) with each whole text's word count and its windows whose mark passes ``sieve``."""

    @F.arrow_udf(SCAN_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_binary())
        edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        counts, rows, words = [], [], []
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(edges, edges[low] + PIECE_BYTES, "right")) - 1)
            n, found, own = _windows(data[edges[low] : edges[high]], edges[low : high + 1] - edges[low], lengths, sieve and sieve.value)
            counts.append(n)
            rows += [(low + row[0], *row[1:]) for row in found]
            words += own
            low = high
        owner, start, length, mark = (np.array([row[k] for row in rows], dtype=np.uint64).view(np.int64) for k in range(4))
        windows = pa.StructArray.from_arrays(
            [pa.array(start), pa.array(length), pa.array(mark), pa.array(words, pa.binary()).cast(pa.string())], ["start", "length", "mark", "words"]
        )
        ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*counts, np.empty(0, np.int64)]).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), windows)], ["n_words", "windows"]
        )

    return scanned.asNondeterministic()(text)


def mark_sieve(windows: DataFrame):
    """A bitmap of the benchmark's marks, of fixed size (8 MiB), sent to every executor.

    It only spares documents' windows that cannot match; the join decides.
    """
    slot = F.shiftrightunsigned("mark", 64 - SIEVE_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    rows = windows.select(slot.alias("slot")).groupBy(F.shiftrightunsigned("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    sieve = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.int64)
    for row in rows.toLocalIterator():
        sieve[row["at"]] = row["bits"]
    return windows.sparkSession.sparkContext.broadcast(sieve.view(np.uint64))


def benchmark_hits(
    documents: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str, keep: list[str] | None = None
) -> DataFrame:
    """Each document (the struct ``document`` of its columns, or those in ``keep``) and what it shares (``hits``).

    ``hits`` holds ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark window) and
    ``items`` (the ids, as sorted strings, of the items with such a window). Words are runs of
    letters and digits with ASCII letters lower-cased. An item of fewer than 10 words is one
    window. A null text has no words; items without an id mark words but are not listed;
    repeated rows give repeated results.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.explode(scan(item_text)["windows"]).alias("w")).select("item", "w.*")
    windows = stored(items.groupBy("mark", "words", "length").agg(F.sort_array(F.collect_set("item")).alias("items")), "benchmark-windows")
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    if not lengths:
        lengths = [WINDOW_WORDS]
    row = F.monotonically_increasing_id().alias("row")
    columns = F.struct(*[documents[f"`{name}`"] for name in keep or documents.columns]).alias("document")
    sieve = mark_sieve(windows)
    scanned = stored(documents.select(row, columns, scan(documents[f"`{text}`"], lengths, sieve).alias("scan")), "document-windows")
    span = F.struct(F.col("w.start").alias("start"), (F.col("w.start") + F.col("w.length")).alias("end"))
    covered = F.expr(
        "aggregate(array_sort(spans), named_struct('n', 0L, 'end', 0L), (a, x) -> named_struct("
        "'n', a.n + greatest(0L, x.end - greatest(a.end, x.start)), 'end', greatest(a.end, x.end)), a -> a.n)"
    )
    # Stored without the spans, so that it stays small beside the documents it joins.
    matched = stored(
        scanned.select("row", F.explode("scan.windows").alias("w"))
        .select("row", "w.mark", "w.words", span.alias("span"))
        .join(windows.select("mark", "words", "items"), ["mark", "words"])
        .groupBy("row")
        .agg(F.collect_set("span").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("row", covered.alias("n_hit"), "items"),
        "benchmark-matches",
    )
    none = F.array().cast("array<string>")
    hits = F.struct(
        F.col("scan.n_words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )
    return scanned.join(matched, "row", "left").select("document", hits.alias("hits"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it shares."""
    text_batches(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmark_hits(documents, "text", benchmark, "item_id", "text", keep=["doc_id"]).select(
        "document.doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )
