"""WARC archives of web pages with an index of every record, and range reads of selected records.

Every record is a gzip member of its own, as usual for ``.warc.gz`` files, so it can be read
alone. The index is made first: each record's archive, offset, length, URL and payload digest.
The archives are then written by Spark's text sink, whose separator is an empty gzip member.
Readers pick records from the index and fetch them in byte order, neighbours together in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from pyspark.sql.window import Window

from cdrlens.llm.storage import BATCH_BYTES, stored, text_batches
from cdrlens.session import run_dir

# One task writes an archive, so it holds about what a task reads by default, compressed.
ARCHIVE_BYTES = 1 << 26
RANGE_BYTES = 8 << 20
RANGE_GAP = 64 << 10
TASK_BYTES = 2 * RANGE_BYTES
RECORD_END = "\r\n\r\n"
SEPARATOR = gzip.compress(b"", mtime=0)
RECORD_NAME = "urn:x-page:"
INDEX = ["archive", "offset", "length", "page_id", "url", "digest"]


@F.arrow_udf(StringType())
def base32(digest: pa.Array) -> pa.Array:
    return pa.array([None if x is None else base64.b32encode(x).decode() for x in digest.to_pylist()], pa.string())


@F.arrow_udf(BinaryType())
def gzip_member(record: pa.Array) -> pa.Array:
    return pa.array([gzip.compress(x.as_buffer(), 6, mtime=0) for x in record], pa.binary())


def _record(captured: str) -> Column:
    """One record: a response with the page, or a revisit with the HTTP header alone."""
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    name = lambda page: F.concat(F.lit(f"<{RECORD_NAME}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(RECORD_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", name("refers_to")),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit(RECORD_END),
    )


def write_archives(pages: DataFrame, captured: str, min_revisit_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write ``page_id``, ``url`` and ``html`` of every row as WARC records; return the folder and the index.

    Of the pages with the same payload, of ``min_revisit_bytes`` at least, the one with the
    smallest ``page_id`` is written in full and the others refer to it. A null page is an
    empty payload. Rows that repeat both id and payload repeat their record. Rows without an
    id are written as well, and refer to a page with an id if there is one.
    """
    spark = pages.sparkSession
    text_batches(spark)
    payload = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    digested = payload.withColumn("sha1", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= min_revisit_bytes
    repeated = digested.where(large).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(repeated.select("sha1", "first"), "warc-repeated-payloads")
    refers = F.when(large & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    described = digested.join(firsts, "sha1", "left").select(
        "page_id", "url", "payload", base32("sha1").alias("digest"), refers.alias("refers_to")
    )
    # Compressed once, so that the index and the archives agree on every length.
    member = gzip_member(_record(captured).cast("binary")).alias("member")
    records = stored(described.select("page_id", "url", "digest", member), "warc-records")
    length = (F.octet_length("member") + len(SEPARATOR)).cast("long").alias("length")
    size = records.agg(F.sum(length)).first()[0] or 0
    archive = F.pmod(F.xxhash64("page_id", "url"), F.lit(size // ARCHIVE_BYTES + 1)).cast("int").alias("archive")

    # Rows that this order leaves tied have the same bytes.
    order = ["page_id", "url", "digest"]
    before = F.sum("length").over(Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    lengths = records.select(archive, length, *order)
    index = stored(lengths.withColumn("offset", F.coalesce(before, F.lit(0))).select(INDEX), "warc-index")

    folder = run_dir(spark, "warc")
    placed = records.select(archive, "member", *order).repartition("archive").sortWithinPartitions("archive", *order)
    # The sink writes a string's bytes as they are.
    sink = placed.select("archive", F.col("member").cast("string")).write.partitionBy("archive")
    sink.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1")).text(folder)
    return folder, index


def _ranges(rows: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Join neighbouring records of one archive into ranges to read at once."""
    current, spans = None, []
    for archive, offset, length in rows:
        if spans and (
            archive != current or offset - sum(spans[-1]) > RANGE_GAP or offset + length - spans[0][0] > RANGE_BYTES
        ):
            yield current, spans
            spans = []
        current = archive
        spans.append((offset, length))
    if spans:
        yield current, spans


def parse_record(record: bytes) -> dict:
    """A record's fields and payload; the payload of a revisit is None."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(number) if (number := fields.get(name, "").strip("<>").removeprefix(RECORD_NAME)) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if revisit else payload,
    }


RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
RECORD_TYPE = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def read_records(folder: str, selected: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records of the index rows ``selected``, checked against their digests.

    Rows are brought together by archive and stretch of ``task_bytes``, and read in byte order.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(3))))
        source, opened = None, None
        for archive, spans in _ranges(rows):
            if archive != opened:
                found = files.get_file_info(pafs.FileSelector(f"{root}/archive={archive}"))
                source = files.open_input_file(next(f.path for f in found if f.base_name.startswith("part-")))
                opened = archive
            first = spans[0][0]
            block = source.read_at(sum(spans[-1]) - first, first)
            records, waiting = [], 0
            for offset, length in spans:
                record = parse_record(gzip.decompress(block[offset - first : offset - first + length]))
                payload = record["payload"]
                if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != record["payload_digest"]:
                    raise ValueError(f"archive {archive}: the payload of page {record['page_id']} does not match its digest")
                records.append(record)
                waiting += len(payload or b"")
                if waiting > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, waiting = [], 0
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # The index is tiny, so the number of reading tasks follows from the size of the records.
    size = selected.agg(F.sum("length")).first()[0] or 0
    stretch = F.floor(F.col("offset") / F.lit(task_bytes))
    placed = selected.select("archive", "offset", "length").repartition(2 * (size // task_bytes) + 1, "archive", stretch)
    return placed.sortWithinPartitions("archive", "offset").mapInArrow(fetch, RECORD_TYPE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the folder's ``pages`` and read all records back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    captured = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    archives, index = write_archives(pages, captured)
    return read_records(archives, index).drop("url", "payload")
