"""The streaming consumer: windowed billing and network reports, dead letters, preview.

Each report is its own query with its own checkpoint (offsets and window state),
appending a window once the watermark passes its end. Restarting on the same
checkpoint neither loses nor repeats output: the Parquet sink commits each batch
in its ``_spark_metadata`` log, and readers of the folder see committed files only.

Filter order matters for billing: the voice filter comes before the watermark, so
only voice events advance the billing watermark, while every event with an event
time advances the network watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrlens.operators.events import accepted_events, decode_messages, rejected_events
from cdrlens.operators.reports import billing_measures, network_measures
from cdrlens.operators.windows import (
    TIME,
    billing_columns,
    network_columns,
    billing_input,
    network_input,
    report_input,
    time_window,
    trigger_batches,
)
from cdrlens.schema import (
    EVENT_FIELDS,
    PREVIEW_ROWS,
    PREVIEW_TRIGGER,
    REPORT_TRIGGER,
    WATERMARK_DELAY,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_state(spark: SparkSession, rocksdb: bool = True, partitions: int | None = None) -> None:
    """Set the state store and the number of state partitions before a report first starts.

    Both are pinned in the checkpoint at the first start. RocksDB keeps window state
    off the JVM heap, so a key space of millions of callers (about fifteen open
    windows each under the default watermark) does not pressure executor memory.
    """
    if rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))


def stream_billing(
    decoded: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Voice billing per window and caller under a watermark (voice events only drive it)."""
    return (
        billing_input(decoded)
        .withWatermark(TIME, delay)
        .groupBy(time_window(size, slide).alias("window"), "caller_num")
        .agg(*billing_measures())
        .select(*billing_columns())
    )


def stream_network(
    decoded: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Tower load and mean signal per window and tower under a watermark (all events drive it)."""
    return (
        network_input(decoded)
        .withWatermark(TIME, delay)
        .groupBy(time_window(size, slide).alias("window"), "tower_id")
        .agg(*network_measures())
        .select(*network_columns())
    )


def backfilled_windows(
    messages: DataFrame,
    watermarks: DataFrame,
    report: str,
    slide: str | None = WINDOW_SLIDE,
    size: str = WINDOW_SIZE,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """The windows of a report over past messages, without the events that were late when live.

    ``watermarks`` has the watermark of each trigger (``batch_id``), as given by
    :func:`cdrlens.operators.windows.batch_watermarks`. An event adds only to the windows that
    were still open in its own trigger. A trigger without a watermark, such as one that arrived after
    they were computed, drops nothing.
    """
    events = report_input(decode_messages(messages), report).withWatermark(TIME, delay)
    timely = (
        events.withColumn("batch_id", trigger_batches())
        .join(watermarks, "batch_id", "left")
        .withColumn("window", time_window(size, slide))
        .where(F.col("_watermark").isNull() | (F.col("window.end") > F.col("_watermark")))
    )
    if report == "billing":
        return timely.groupBy("window", "caller_num").agg(*billing_measures()).select(*billing_columns())
    return timely.groupBy("window", "tower_id").agg(*network_measures()).select(*network_columns())


def _trigger(writer, every: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every) if every else writer


def append_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    every: str | None = REPORT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with its own checkpoint."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, every, available_now).start()


def preview(
    decoded: DataFrame, rows: int = PREVIEW_ROWS, every: str = PREVIEW_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Print a few decoded events, untruncated, every ``every``.

    Only the printed events are sent to the driver; Spark's console sink would send every event.
    The preview keeps no checkpoint; a restart starts from the source's default.
    """

    def show(events: DataFrame, batch: int) -> None:
        print(f"Batch: {batch}")
        events.show(rows, truncate=False)

    writer = decoded.select(*EVENT_FIELDS, TIME).writeStream.outputMode("append").foreachBatch(show)
    return _trigger(writer, every, available_now).start()


@dataclass
class StreamOutputs:
    """Where the consumer writes: one folder and one checkpoint per query."""

    root: str

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def start_reports(
    messages: DataFrame,
    out_root: str,
    dead_letters: bool = False,
    with_preview: bool = False,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    delay: str = WATERMARK_DELAY,
    every: str | None = REPORT_TRIGGER,
    available_now: bool = False,
) -> dict[str, StreamingQuery]:
    """Start the billing and network reports (and optionally dead letters and the preview)
    over one message stream definition; each query reads the source on its own.

    With ``dead_letters`` on, rejected messages go to their own folder and are left
    out of both reports, so partly decoded messages no longer count there.
    """
    out = StreamOutputs(out_root)
    decoded = decode_messages(messages)
    counted = accepted_events(decoded) if dead_letters else decoded
    queries = {
        "billing_realtime": append_to_parquet(
            stream_billing(counted, size, slide, delay),
            out.folder("billing_realtime"),
            out.checkpoint("billing"),
            every=every,
            available_now=available_now,
        ),
        "network_realtime": append_to_parquet(
            stream_network(counted, size, slide, delay),
            out.folder("network_realtime"),
            out.checkpoint("network"),
            every=every,
            available_now=available_now,
        ),
    }
    if dead_letters:
        queries["dead_letters"] = append_to_parquet(
            rejected_events(decoded),
            out.folder("dead_letters"),
            out.checkpoint("dead_letters"),
            every=every,
            available_now=available_now,
        )
    if with_preview:
        queries["preview"] = preview(decoded, available_now=available_now)
    return queries


def await_all(spark: SparkSession, queries: dict[str, StreamingQuery], timeout: float | None = None) -> None:
    """Wait until any query ends; if one failed, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries.values()):
            spark.streams.awaitAnyTermination(timeout)
            spark.streams.resetTerminated()
            for q in queries.values():
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            if timeout is not None:
                break
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()


def run_until_caught_up(queries: dict[str, StreamingQuery]) -> None:
    """For ``available_now`` runs: wait for every query to finish what is available."""
    for q in queries.values():
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def dead_letter_stream(messages: DataFrame) -> DataFrame:
    """Rejected messages of a message stream, with their reasons."""
    return rejected_events(decode_messages(messages))


def committed(spark: SparkSession, folder: str) -> DataFrame:
    """The committed rows of a streaming Parquet sink (files listed in its commit log)."""
    return spark.read.parquet(folder)
