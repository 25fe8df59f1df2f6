"""Exact removal of repeated passages with suffix arrays.

Every byte covered by a 200-byte string that starts anywhere else as well is removed. Equal
strings must meet in one shard, without moving the whole corpus: each 200-byte window belongs
to the smallest hash among its 64-byte grams, its anchor. Neighbouring windows mostly share
it, so a text falls into few stretches; those whose anchor occurs once in the corpus cannot
repeat and are left out. The others are gathered by anchor into shards. A shard's suffix array
and the common prefixes of its neighbours tell which windows repeat. An anchor too large for
one shard is cut into several, whose sorted windows are merged by binary search.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.decontamination import BASE, INVERSE, _mixed, _powers
from cdrlens.llm.storage import stored, text_batches
from cdrlens.session import run_dir

WINDOW = 200
GRAM = 64
STRETCH = 1 << 20
MAX_RUN = 1024
SHARD_BYTES = 2 << 20
SEPARATOR = 0xFF  # never occurs in UTF-8
BYTE_VALUE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span :][:n])


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """The runs of windows that share an anchor.

    Gives the anchors, the first window's start, the number of windows, and whether a gram occurs
    twice nearby: only then can a run repeat within itself.
    """
    found, width = [], WINDOW - GRAM + 1
    for low in range(0, len(text) - WINDOW + 1, STRETCH):
        data = np.frombuffer(text[low : low + STRETCH + WINDOW - 1], dtype=np.uint8)
        powers, inverses = _powers_to(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUE[data] * powers, out=sums[1:])
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverses[: len(data) - GRAM + 1])
        least = _sliding_minimum(grams, width)
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]] | (np.arange(len(least)) % MAX_RUN == 0))
        windows = np.diff(np.r_[starts, len(least)])
        following = _sliding_minimum(np.r_[grams[1:], np.full(width, ~np.uint64(0))], width)
        twins = np.r_[0, np.cumsum(following == grams)]
        inner = (twins[starts + windows + width - 1] > twins[starts]) | (windows > width)
        found.append((least[starts].view(np.int64), starts + low, windows, inner))
    return tuple(np.concatenate(parts) for parts in zip(*found)) or (np.empty(0, dtype=np.int64),) * 4


_tables: list[np.ndarray] = [np.empty(0, np.uint64)] * 2


def _powers_to(n: int) -> list[np.ndarray]:
    """The hash's powers and inverse powers, made once for each worker."""
    if len(_tables[0]) < n:
        _tables[:] = [_powers(BASE, n), _powers(INVERSE, n)]
    return [table[:n] for table in _tables]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order: sorted by 7 bytes, then refined by doubling wherever ranks are still tied."""
    n = len(data)
    eight = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(7, np.uint8)], 8)
    keys = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
    # The last byte tells how many of the seven exist, so that a suffix stands before its longer likes.
    keys = (keys & ~np.uint64(0xFF)) | np.minimum(np.arange(n, 0, -1), 7).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    head = np.r_[True, keys[1:] != keys[:-1]]
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0)) + 1
    step = 7
    while len(tied := np.flatnonzero(~(head & np.r_[head[1:], True]))):
        items = order[tied]
        keys = rank[items] << 32 | rank[np.minimum(items + step, n)]
        by_key = np.argsort(keys, kind="stable")
        keys, items = keys[by_key], items[by_key]
        order[tied] = items
        first = np.r_[True, keys[1:] != keys[:-1]]
        head[tied] |= first
        rank[items] = np.maximum.accumulate(np.where(first, tied, 0)) + 1
        step *= 2
    return order


def repeated_windows(data: np.ndarray, order: np.ndarray, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Marks the positions whose 200-byte window occurs twice.

    Kasai's rule gives each suffix's common prefix with its predecessor: one byte less, at least,
    than that of the suffix before it in the text. All pieces (``first`` position, number of
    ``windows``) advance together.
    """
    before = np.empty(len(order), dtype=np.int64)
    before[order] = np.r_[len(order), order[:-1]]
    data = np.r_[data, np.full(WINDOW + 1, SEPARATOR, np.uint8)]
    marked = np.zeros(len(order) + 1, dtype=bool)
    common = np.zeros(len(first), dtype=np.int64)
    by_length = np.argsort(-windows, kind="stable")
    first, windows = first[by_length], windows[by_length]
    for offset in range(int(windows.max(initial=0))):
        count = int(np.searchsorted(-windows, -offset, "left"))
        here = first[:count] + offset
        other, common = before[here], np.maximum(common[:count] - 1, 0)
        growing = np.arange(count)
        while len(growing):
            at = common[growing]
            growing = growing[(at < WINDOW) & (data[here[growing] + np.minimum(at, WINDOW)] == data[np.minimum(other[growing] + at, len(data) - 1)])]
            common[growing] += 1
        same = common >= WINDOW
        marked[here[same]] = marked[other[same]] = True
    return marked[:-1]


class Shard:
    """Distinct pieces of text with their places (text key and first window)."""

    def __init__(self, pieces: list[bytes]):
        self.data = np.frombuffer(b"\xff".join(pieces) + b"\xff", dtype=np.uint8)
        lengths = np.array([len(piece) for piece in pieces], dtype=np.int64)
        self.first = np.cumsum(lengths + 1) - lengths - 1
        self.windows = lengths - WINDOW + 1
        self.order = suffix_array(self.data)

    def repeated(self) -> np.ndarray:
        return repeated_windows(self.data, self.order, self.first, self.windows)

    def spans(self, marked: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(piece, start, end) of the bytes under each run of marked windows, relative to the piece."""
        edges = np.flatnonzero(np.diff(np.r_[False, marked, False].astype(np.int8)))
        owner = np.searchsorted(self.first, edges[::2], "right") - 1
        yield from zip(owner.tolist(), (edges[::2] - self.first[owner]).tolist(), (edges[1::2] - self.first[owner] + WINDOW - 1).tolist())

    def sorted_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The positions and texts of all whole windows, in suffix order."""
        whole = np.zeros(len(self.data), dtype=bool)
        for low, n in zip(self.first.tolist(), self.windows.tolist()):
            whole[low : low + n] = True
        at = self.order[whole[self.order]]
        return at, np.lib.stride_tricks.sliding_window_view(self.data, WINDOW)[at].view(f"S{WINDOW}").ravel()

    def shared_with(self, other: Shard) -> np.ndarray:
        """Marks the windows that the other shard holds too, found there by binary search."""
        (at, mine), (_, theirs) = self.sorted_windows(), other.sorted_windows()
        marked = np.zeros(len(self.data), dtype=bool)
        place = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
        marked[at[theirs[place] == mine]] = True
        return marked


PIECE = pa.schema([("anchor", pa.int64()), ("block", pa.int64()), ("piece", pa.binary()), ("text_key", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])
PIECE_TYPE = "anchor long, block long, piece binary, text_key binary, start long, end long"
SPAN_TYPE = "text_key binary, start long, end long"


def _text_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            anchor, *run = anchors(text.as_py().encode())
            if len(anchor):
                keys = pa.array([key.as_py()] * len(anchor), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(anchor), keys, *map(pa.array, run)], ["anchor", "text_key", "start", "windows", "inner"])


def _not_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of anchor-sorted batches whose anchor has another row, or that may repeat within themselves."""
    held, before = None, None

    def chosen(table: pa.RecordBatch, following: int | None) -> pa.RecordBatch:
        anchor = table.column(0).to_numpy()
        same = np.r_[before == anchor[0], anchor[1:] == anchor[:-1], following == anchor[-1]]
        return table.filter(pa.array(same[1:] | same[:-1] | table.column(4).to_numpy(zero_copy_only=False)))

    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield chosen(held, batch.column(0)[0].as_py())
                before = held.column(0)[-1].as_py()
            held = batch
    if held is not None:
        yield chosen(held, None)


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text, runs in zip(*(batch.column(k) for k in range(3))):
            key, text = key.as_py(), text.as_py().encode()
            rows = [(r["anchor"], text[r["start"] : r["start"] + r["windows"] + WINDOW - 1], key, r["start"]) for r in runs.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.int64()))], ["anchor", "piece", "text_key", "start"])


@dataclass
class Piece:
    anchor: int
    text: bytes
    text_key: bytes
    start: int
    copied: bool = False


def _search(pieces: list[Piece], block: int | None = None) -> pa.RecordBatch:
    """Spans of the repeated windows of one shard. Pieces of a numbered block come along, to meet the other blocks."""
    shard = Shard([piece.text for piece in pieces])
    rows = [(None, None, None, pieces[i].text_key, pieces[i].start + a, pieces[i].start + b) for i, a, b in shard.spans(shard.repeated())]
    rows += [(None, None, None, p.text_key, p.start, p.start + len(p.text)) for p in pieces if p.copied]
    if block is not None:
        rows += [(p.anchor, block, p.text, p.text_key, p.start, None) for p in pieces]
    return _piece_batch(rows)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip([*zip(*rows)] or [()] * 6, PIECE)], schema=PIECE)


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows, from pieces sorted by anchor and text.

    Copies of a piece are told by their neighbours. Where an anchor has copies of one piece only,
    nothing is left to search; the other anchors fill shards.
    """
    shard: list[Piece] = []
    group: list[Piece] = []  # of the current anchor
    shard_size = group_size = block = 0
    for batch in batches:
        copies = []
        for anchor, text, key, start in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if group and group[-1].anchor == anchor and group[-1].text == text:
                group[-1].copied = True
                copies.append((None, None, None, key, start, start + len(text)))
                continue
            if group and group[-1].anchor != anchor:
                if block:
                    yield _search(group, block)
                elif len(group) == 1 and group[0].copied:
                    copies.append((None, None, None, group[0].text_key, group[0].start, group[0].start + len(group[0].text)))
                else:
                    shard += group
                    shard_size += group_size
                group, group_size, block = [], 0, 0
                if shard_size >= SHARD_BYTES:
                    yield _search(shard)
                    shard, shard_size = [], 0
            elif group_size >= SHARD_BYTES:
                yield _search(group, block)
                group, group_size, block = [], 0, block + 1
            group.append(Piece(anchor, text, key, start))
            group_size += len(text)
        yield _piece_batch(copies)
    if block:
        yield _search(group, block)
    else:
        shard += group
    if shard:
        yield _search(shard)


def _merge_shards(pair: pa.Table) -> pa.Table:
    """Spans of the windows that two shards of one anchor share."""
    sides = [pair.filter(pa.compute.equal(pair.column("block"), pair.column(name))).to_pylist() for name in ("low", "high")]
    shards = [Shard([row["piece"] for row in rows]) for rows in sides]
    found = [
        (rows[i]["text_key"], rows[i]["start"] + a, rows[i]["start"] + b)
        for rows, mine, other in zip(sides, shards, shards[::-1])
        for i, a, b in mine.spans(mine.shared_with(other))
    ]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip([*zip(*found)] or [()] * 3, (pa.binary(), pa.int64(), pa.int64()))], ["text_key", "start", "end"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """The spans (``text_key``, ``start``, ``end``) under repeated windows, for distinct texts (``text_key``, ``text``)."""
    runs = texts.select("text_key", "text").mapInArrow(_text_anchors, "anchor long, text_key binary, start long, windows long, inner boolean")
    shared = runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_not_alone, runs.schema)
    by_text = shared.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    pieces = texts.join(by_text, "text_key").select("text_key", "text", "runs").mapInArrow(_cut_pieces, "anchor long, piece binary, text_key binary, start long")
    placed = pieces.repartition("anchor").sortWithinPartitions("anchor", "piece")
    found = stored(placed.mapInArrow(_search_shards, PIECE_TYPE), "repeated-spans")
    cut = found.where("anchor is not null")
    last = cut.groupBy("anchor").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    pairs = cut.join(last, "anchor").select("anchor", "block", "piece", "text_key", "start", other).where("other <> block")
    merged = (
        pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("anchor", "low", "high")
        .applyInArrow(_merge_shards, SPAN_TYPE)
    )
    return found.where("anchor is null").select("text_key", "start", "end").union(merged)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, copies, spans in zip(*(batch.column(k) for k in range(4))):
            text = text.as_py().encode()
            found = sorted((s["start"], s["end"]) for s in spans.as_py() or [])
            if copies.as_py() > 1 and len(text) >= WINDOW:
                found = [(0, len(text))]
            kept, end, n_spans = [], 0, 0
            for low, high in found:
                if low > end or not n_spans:
                    kept.append(text[end:low])
                    n_spans += 1
                end = max(end, high)
            rest = b"".join([*kept, text[end:]])
            rows.append((key.as_py(), len(text), len(text) - len(rest), n_spans, rest))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [()] * 5, kinds)], ["text_key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """``documents`` with a ``text_key``, and for each key what is left of its text.

    The second table has ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the
    bytes ``kept``. Strings are judged on the input and never cross texts. A null text is
    empty. Copies of a text of 200 bytes or more go entirely, repeated rows too.
    """
    spark = documents.sparkSession
    whole = F.coalesce(documents[f"`{text}`"], F.lit(""))
    keyed = documents.withColumn("text_key", F.unhex(F.md5(whole)))
    distinct = keyed.select("text_key", whole.alias("text")).groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    # Bucketed by key, so that neither later join moves the texts again.
    name = f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct.write.bucketBy(buckets, "text_key").option("path", run_dir(spark, "distinct-texts")).saveAsTable(name)
    texts = spark.table(name)
    spans = repeated_spans(texts).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, "text_key", "left").select("text_key", "text", "copies", "spans")
    return keyed, joined.mapInArrow(_removed, "text_key binary, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    text_batches(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    keyed, left = remove_repeats(documents, "text")
    digests = stored(left.select("text_key", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")), "repeats-removed")
    return keyed.select("doc_id", "text_key").join(digests, "text_key").drop("text_key")
