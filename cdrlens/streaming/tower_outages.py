"""Alerts for towers that fall silent and come back.

An event counts if it arrives within ``LATENESS`` of its time, so all events up to ``LATENESS`` before the
newest arrival are known. This closing time moves on with every message of any tower: a silence is reported
while it lasts. Micro-batches must come in the order of arrival, as from a topic. Between them only each
tower's latest times are kept. They are published together with the alerts and the batch's number, so a
batch that is run again after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrlens.operators.events import DECODE_EVENTS_SQL, decode_messages
from cdrlens.schema import REPORT_TRIGGER
from cdrlens.session import stored
from cdrlens.sources.versions import added, publish, read_table, read_version, write_table

# Times are in microseconds.
LATENESS = 600_000_000
SILENCE = 600_000_000
BEGINNING = -(1 << 62)
CHANGE_TYPE = "tower_id string, status string, changed_at timestamp"


def tower_events(messages: DataFrame) -> DataFrame:
    """Each message's arrival, with the tower and time of its event if that counts, else nulls."""
    arrived, at = F.unix_micros(F.col("broker_time").cast("timestamp")), F.unix_micros("event_timestamp")
    counts = F.col("tower_id").isNotNull() & (arrived <= at + LATENESS)
    event = F.when(counts, F.struct("tower_id", at.alias("at"))).alias("event")
    return decode_messages(messages).select(arrived.alias("arrived"), event).select("arrived", "event.*")


def active_times(events: DataFrame) -> DataFrame:
    """The first and last event of each tower in each stretch of time, and the last arrival.

    A stretch is as long as the shortest silence, so no silence lies within one and a busy tower's
    events fold before the shuffle.
    """
    stretch = F.floor(F.col("at") / F.lit(SILENCE)).alias("stretch")
    return events.groupBy("tower_id", stretch).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("arrived").alias("arrived"))


def status_changes(active: DataFrame, closed: int, closing: int) -> DataFrame:
    """The silences and returns that became certain after ``closed`` and up to ``closing``."""
    following = F.lead("first").over(Window.partitionBy("tower_id").orderBy("first")).alias("next")
    gaps = active.select("tower_id", "last", following).where(F.col("next").isNull() | (F.col("next") > F.col("last") + SILENCE))
    change = lambda status, at, certain: F.struct(F.lit(status).alias("status"), at.alias("at"), certain.alias("certain"))
    silent = change("SILENT", F.col("last"), F.col("last") + SILENCE)
    back = change("BACK", F.col("next"), F.col("next"))
    changes = gaps.select("tower_id", F.inline(F.array(silent, back)))
    certain = changes.where((F.col("certain") > closed) & (F.col("certain") <= closing))
    return certain.select("tower_id", "status", F.timestamp_micros("at").alias("changed_at"))


def _still_needed(active: DataFrame, closing: int) -> DataFrame:
    """Each tower's times after ``closing``, and its latest before."""
    following = F.lead("first").over(Window.partitionBy("tower_id").orderBy("first"))
    return active.withColumn("next", following).where(F.col("next").isNull() | (F.col("next") > closing)).drop("next")


def add_events(root: str, events: DataFrame, batch: int) -> None:
    """Publish the changes that a micro-batch makes certain, once."""
    spark = events.sparkSession
    before = read_version(spark, root)
    if before.notes.get("batch", -1) >= batch:
        return
    closed = before.notes.get("closing", BEGINNING)
    # An event that comes out of order, after its time was closed, can't change what was reported.
    in_order = F.when(F.col("at") > closed, F.struct("tower_id", "at")).alias("event")
    new = stored(active_times(events.select("arrived", in_order).select("arrived", "event.*")), "tower-times")
    arrived = new.agg(F.max("arrived")).first()[0]
    if arrived is None:
        return
    closing = max(closed, arrived - LATENESS)
    active = new.where("tower_id IS NOT NULL").drop("arrived")
    if "active" in before.tables:
        both = active.unionByName(read_table(spark, root, before, "active"))
        active = both.groupBy("tower_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    tables = {**before.tables, "active": write_table(_still_needed(active, closing), root, "active")}
    changes = status_changes(active, closed, closing)
    if "changes" not in tables or not changes.isEmpty():
        tables["changes"] = added(before, "changes", write_table(changes, root, "changes"))
    publish(spark, root, before, tables, {"batch": batch, "closing": closing})


def start_tower_outages(messages: DataFrame, root: str, every: str = REPORT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Run the alerts over a message stream. The checkpoint belongs to the alerts' folder: restart with both."""
    writer = tower_events(messages).writeStream.foreachBatch(lambda events, batch: add_events(root, events, batch))
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def published_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes published so far."""
    version = read_version(spark, root)
    return read_table(spark, root, version, "changes") if version.tables else spark.createDataFrame([], CHANGE_TYPE)


# DuckDB SQL over a ``cdr_messages`` view: every event compared with its tower's next one.
TOWER_OUTAGES_SQL = f"""
WITH arrivals AS (SELECT DISTINCT kafka_partition, kafka_offset, broker_time FROM cdr_messages),
closing AS (SELECT max(broker_time) - INTERVAL 10 MINUTES AS closing FROM arrivals),
times AS (
  SELECT DISTINCT tower_id, event_timestamp AS t
  FROM ({DECODE_EVENTS_SQL}) e JOIN arrivals USING (kafka_partition, kafka_offset)
  WHERE tower_id IS NOT NULL AND broker_time <= event_timestamp + INTERVAL 10 MINUTES),
steps AS (SELECT tower_id, t, lead(t) OVER (PARTITION BY tower_id ORDER BY t) AS next FROM times),
silences AS (
  SELECT tower_id, t, next FROM steps, closing
  WHERE t + INTERVAL 10 MINUTES <= closing AND (next IS NULL OR next > t + INTERVAL 10 MINUTES))
SELECT tower_id, 'SILENT' AS status, t AS changed_at FROM silences
UNION ALL
SELECT tower_id, 'BACK', next FROM silences, closing WHERE next <= closing
"""
