"""CSV landing folders: listing, line reading and delivery writing.

A delivery is a CSV file with a header line, or a folder named like one
(``cdr_yyyyMMdd_HHmmss.csv/``) holding part files that each start with the header.
Reading turns a landing folder into the two landed tables the jobs use:

- raw lines (``delivery``, ``line_no`` and the eight record cells as text), with
  columns mapped by each file's own header, so reordered or partial headers never
  shift values into the wrong column, and nothing is type-inferred;
- the listing (``file_path``, ``modified_at``, ``size_bytes``, ``header``).

The text is scanned once and stored with each line's file, split and position. Headers,
line numbers and cells all come from that stored table, so they agree however Spark cuts the
files into splits. A small per-split table (one row per split: line count, first position,
header line) turns positions into line numbers. No delivery is ever read by a single task.
A record is one line: cells with a line break are refused when a delivery is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlens.operators.records import NoInputError, NoRowsError
from cdrlens.schema import CSV_TIMESTAMP_FORMAT, DELIVERY_NAME_FORMAT, RECORD_COLUMNS
from cdrlens.session import stored, use_utc

# Row-group size of landed tables: the memory a reading task buffers.
LANDED_ROW_GROUP_BYTES = str(32 * 1024 * 1024)

# CSV options shared by reading and writing: keep spaces, empty cell = null.
_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(path, modification time in ms, length) of every visible file in ``folder``,
    descending into delivery folders. Metadata only, from the file system."""
    fs, root = _hadoop_fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if status.isDirectory():
            for part in fs.listStatus(status.getPath()):
                pname = part.getPath().getName()
                if part.isFile() and not (pname.startswith("_") or pname.startswith(".")):
                    out.append((part.getPath().toString(), part.getModificationTime(), part.getLen()))
        else:
            out.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return out


def _delivery_of(file_col: F.Column) -> F.Column:
    """A part file inside a folder named '*.csv' belongs to that folder's delivery."""
    parent = F.regexp_extract(file_col, r"^(.*)/[^/]*$", 1)
    return F.when(parent.endswith(".csv"), parent).otherwise(file_col)


def _text_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the given files, stored with their file (as Spark names it), split start and a
    position that grows with line order inside each split."""
    use_utc(spark)
    scan = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("encoded_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("text"),
    )
    return stored(scan, "landing-text")


def _split_table(scan: DataFrame) -> DataFrame:
    """One row per input split: where its lines start, how many data lines of its
    delivery come before it, and (for a split that starts a file) the header line."""
    stats = scan.groupBy("encoded_file", "block").agg(
        F.min("pos").alias("first_pos"),
        F.count(F.lit(1)).alias("n"),
        F.min_by("text", "pos").alias("first_text"),
    )
    # File and delivery names are derived once per split, not once per line.
    # Spark gives file names URL-encoded, but for the plus sign.
    file = F.url_decode(F.replace("encoded_file", F.lit("+"), F.lit("%2B")))
    stats = stats.withColumn("file", file).withColumn("delivery", _delivery_of(F.col("file")))
    heads = F.when(F.col("block") == 0, F.lit(1)).otherwise(F.lit(0))
    before = Window.partitionBy("delivery").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    table = stats.select(
        "delivery",
        "file",
        "encoded_file",
        "block",
        "first_pos",
        heads.cast("int").alias("has_header"),
        F.coalesce(F.sum(F.col("n") - heads).over(before), F.lit(0)).cast("long").alias("data_before"),
        F.when(F.col("block") == 0, F.col("first_text")).alias("header"),
    )
    return stored(table, "landing-splits")


def _numbered(
    spark: SparkSession, paths: str | list[str], per_file: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Numbered lines, the header line of every file, and the per-file columns attached.

    ``per_file`` is a function of the header lines returning one row per ``file``
    with extra columns; they are joined to the small split table, so they reach
    every line through the one line-to-split join.
    """
    scan = _text_scan(spark, paths)
    splits = _split_table(scan)
    headers = splits.where(F.col("has_header") == 1).select("file", F.col("header").alias("text"))
    extra: list[str] = []
    side = splits.drop("header")
    if per_file is not None:
        attached = per_file(headers)
        extra = [c for c in attached.columns if c != "file"]
        # Stored, so that its real size is known: a small table is broadcast, and no line is shuffled for the join.
        side = stored(side.join(attached, "file", "left"), "landing-columns")
    joined = scan.join(side, ["encoded_file", "block"])
    index = F.col("pos") - F.col("first_pos")
    is_header = (F.col("has_header") == 1) & (index == 0)
    line_no = F.when(is_header, F.lit(0)).otherwise(F.col("data_before") + index - F.col("has_header") + 1)
    lines = joined.select("delivery", "file", line_no.cast("long").alias("line_no"), "text", *extra)
    return lines, headers, extra


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every physical line of the given files with its delivery and line number.

    ``line_no`` 0 is a header line (the first line of each file or part file); data
    lines are numbered from 1 per delivery, across part files in name order.
    """
    return _numbered(spark, paths)[0]


def first_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The first line of every file (and part file): ``file``, ``text``."""
    return _split_table(_text_scan(spark, paths)).where(F.col("has_header") == 1).select(
        "file", F.col("header").alias("text")
    )


def _matches(spark: SparkSession, glob: str) -> int:
    """How many entries the glob matches (the file system answers; no paths are copied)."""
    fs, root = _hadoop_fs(spark, glob)
    statuses = fs.globStatus(root)
    return len(statuses) if statuses is not None else 0


def read_landing(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Raw lines of every delivery matching ``pattern`` in ``folder``, mapped by header name.

    Fails with 'no input' when nothing matches. Blank lines are skipped. Values stay
    text; an empty cell is null and a column a file's header lacks is null.
    """
    return read_landing_with_headers(spark, folder, pattern)[0]


def read_landing_with_headers(spark: SparkSession, folder: str, pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """:func:`read_landing` and the header line of every file read (``file``, ``text``),
    both from the same split table, so headers cost no extra scan."""
    glob = f"{folder.rstrip('/')}/{pattern}"
    if _matches(spark, glob) == 0:
        raise NoInputError(f"no input: nothing matches {pattern} in {folder}")

    def positions(header_lines: DataFrame) -> DataFrame:
        # Per file: where each required column sits in its header, 0 if absent.
        names = F.split(F.col("text"), ",", -1)
        return header_lines.select(
            "file",
            F.size(names).alias("_width"),
            *[F.array_position(names, c).cast("int").alias(f"_at_{c}") for c in RECORD_COLUMNS],
        )

    # Spark lists the glob itself (in parallel when it is large); delivery folders that
    # match are read file by file. Column positions ride on the split table.
    lines, header_lines, _ = _numbered(spark, glob, per_file=positions)
    width = positions(header_lines).agg(F.max("_width")).first()[0] or len(RECORD_COLUMNS)
    width = max(width, len(RECORD_COLUMNS))
    cell_schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    data = lines.where((F.col("line_no") > 0) & (F.col("text") != ""))
    parsed = data.select(
        "delivery",
        "line_no",
        *[f"_at_{c}" for c in RECORD_COLUMNS],
        F.from_csv(F.col("text"), cell_schema.simpleString(), _CSV_OPTIONS).alias("cells"),
    )
    # The cells as one array column, built once per line, then picked by position.
    cells = parsed.select(
        "delivery",
        "line_no",
        *[f"_at_{c}" for c in RECORD_COLUMNS],
        F.array(*[F.col("cells")[f"c{i}"] for i in range(width)]).alias("cells"),
    )
    raw = cells.select(
        "delivery",
        "line_no",
        *[_cell(F.col("cells"), F.col(f"_at_{c}")).alias(c) for c in RECORD_COLUMNS],
    )
    return raw, header_lines


def _cell(cells: F.Column, position: F.Column) -> F.Column:
    return F.when(position > 0, F.try_element_at(cells, position))


def file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery or other file in ``folder``: path, modification time, size.

    File-system metadata only; a delivery folder counts once, with its newest part's
    time and the sum of its parts' sizes.
    """
    return _per_delivery(spark, list_files(spark, folder)).drop("first_file")


def _per_delivery(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    listing = spark.createDataFrame(files, "file string, mtime long, size long")
    return (
        listing.groupBy(_delivery_of(F.col("file")).alias("file_path"))
        .agg(
            F.timestamp_millis(F.max("mtime")).alias("modified_at"),
            F.sum("size").cast("long").alias("size_bytes"),
            F.min("file").alias("first_file"),
        )
    )


def read_landing_listing(
    spark: SparkSession, folder: str, only: str | None = None, known_headers: DataFrame | None = None
) -> DataFrame:
    """The landing listing: path, time, size and first line of each delivery or file.

    The header is the first line of the delivery's first file; a zero-byte file has
    a null header. With ``only``, just that delivery is listed and just its first
    line is read. ``known_headers`` (``file``, ``text``), as returned with the lines of all
    '*.csv' deliveries by :func:`read_landing_with_headers`, saves reading those files again.
    """
    files = [f for f in list_files(spark, folder) if only is None or f[0] == only or f[0].startswith(f"{only}/")]
    unread = [path for path, _, size in files if size > 0 and not (known_headers is not None and ".csv" in path[len(folder) :])]
    heads = known_headers.select("file", "text") if known_headers is not None else None
    if unread:
        rest = first_lines(spark, unread)
        heads = rest if heads is None else heads.unionByName(rest)
    listing = _per_delivery(spark, files)
    if heads is None:
        return listing.select("file_path", "modified_at", "size_bytes", F.lit(None).cast("string").alias("header"))
    heads = heads.select(F.col("file").alias("first_file"), F.col("text").alias("header"))
    return listing.join(heads, "first_file", "left").select("file_path", "modified_at", "size_bytes", "header")


def land_lines(raw: DataFrame, path: str) -> DataFrame:
    """Write parsed raw lines once as a Parquet table at a new ``path`` and read it back.

    Later steps (checks, gate, reports, metrics) each scan the table instead of
    re-reading and re-numbering the CSV text, and a lost executor recomputes from
    the table rather than from the text. Row groups are kept small: a vectorized
    reader buffers a whole row group per task, so this bounds reader memory per
    core and gives the scan more splits.
    """
    raw.write.mode("errorifexists").option("parquet.block.size", LANDED_ROW_GROUP_BYTES).parquet(path)
    return raw.sparkSession.read.parquet(path)


def land_listing(listing: DataFrame, path: str) -> DataFrame:
    """Write the landing listing once as a Parquet table and read it back."""
    listing.write.mode("errorifexists").parquet(path)
    return listing.sparkSession.read.parquet(path)


def require_data_lines(raw: DataFrame) -> DataFrame:
    """Fail with 'no rows' when the matched files hold no data line."""
    if raw.isEmpty():
        raise NoRowsError("no rows: the input files hold no data line")
    return raw


def delivery_name(run_time: dt.datetime) -> str:
    """The delivery name for a run time: cdr_yyyyMMdd_HHmmss.csv."""
    return run_time.strftime(DELIVERY_NAME_FORMAT)


def delivery_text(records: DataFrame) -> DataFrame:
    """Typed records as the eight CSV cells: strings unchanged, integers in decimal,
    times as 'yyyy-MM-dd HH:mm:ss', nulls as null."""
    return records.select(
        *[
            (F.date_format(F.col(c), CSV_TIMESTAMP_FORMAT) if c == "timestamp" else F.col(c).cast("string")).alias(c)
            for c in RECORD_COLUMNS
        ]
    )


def _one_line(column: str) -> F.Column:
    """The cell, or an error that stops the write if it holds a line break."""
    refused = F.raise_error(F.concat(F.lit(f"{column} holds a line break in record "), F.coalesce("call_id", F.lit("without id"))))
    return F.when(F.col(column).rlike("[\\r\\n]"), refused).otherwise(F.col(column)).alias(column)


def write_delivery(records: DataFrame, folder: str, run_time: dt.datetime) -> str:
    """Write typed records as a new delivery folder of CSV part files with headers.

    Never overwrites: a delivery of the same name already there is an error. A text cell
    with a line break is refused, since a record must stay on one line.
    Returns the delivery path.
    """
    path = f"{folder.rstrip('/')}/{delivery_name(run_time)}"
    (
        delivery_text(records)
        .select(*[_one_line(c) for c in RECORD_COLUMNS])
        .write.options(**_CSV_OPTIONS)
        .option("header", "true")
        .option("quoteAll", "false")
        .mode("errorifexists")
        .csv(path)
    )
    return path


def delivery_text_sql(typed_sql: str) -> str:
    """DuckDB SQL for the CSV cells of the typed records given by ``typed_sql``."""
    return f"""
SELECT call_id, caller_num, receiver_num, call_type, CAST(duration_sec AS VARCHAR) AS duration_sec,
       strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", tower_id,
       CAST(signal_strength AS VARCHAR) AS signal_strength
FROM ({typed_sql}) typed
"""
