"""Alerts for cloned numbers: a caller starts a voice call while another of its calls is under way elsewhere.

Each micro-batch compares its calls with one another and with stored calls of the hours around them, so
the order in which messages arrive doesn't matter. Calls and alerts are published together with the
batch's number. A batch that is run again after a failure finds its number and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrlens.operators.events import DECODE_EVENTS_SQL, decode_messages
from cdrlens.schema import DURATION_RANGE, REPORT_TRIGGER, VOICE
from cdrlens.sources.versions import added, publish, read_table, read_version, write_table

LONGEST_CALL = DURATION_RANGE[1]
LATENESS = "10 minutes"
ALERT_KEY = ["caller_num", "event_timestamp", "tower_id", "other_tower"]
ALERT_TYPE = "caller_num string, event_timestamp timestamp, tower_id string, other_tower string"


def timely_calls(messages: DataFrame) -> DataFrame:
    """Voice calls with their caller, start, tower and end, from messages no later than ``LATENESS`` after the start."""
    return (
        decode_messages(messages)
        .where((F.col("call_type") == VOICE) & F.col("duration_sec").between(*DURATION_RANGE))
        .where(F.col("broker_time").cast("timestamp") <= F.col("event_timestamp") + F.expr(f"INTERVAL {LATENESS}"))
        .select("caller_num", "event_timestamp", "tower_id", F.timestamp_add("SECOND", "duration_sec", "event_timestamp").alias("ends"))
        .dropna()
    )


def _stretch(time: str):
    """Calls are compared within stretches as long as the longest call, so a busy caller is spread over many tasks."""
    return F.floor(F.unix_micros(time) / F.lit(LONGEST_CALL * 1_000_000))


def busy_times(calls: DataFrame) -> DataFrame:
    """When each caller is in a call at each tower: overlapping calls make one row in each stretch of time."""
    last = F.floor((F.unix_micros("ends") - 1) / F.lit(LONGEST_CALL * 1_000_000))
    cut = calls.where("ends > event_timestamp").select(
        "caller_num", F.col("tower_id").alias("other_tower"), F.col("event_timestamp").alias("begins"), "ends",
        F.explode(F.sequence(_stretch("event_timestamp"), last)).alias("stretch"),
    )
    line = Window.partitionBy("caller_num", "other_tower", "stretch").orderBy("begins")
    until = F.max("ends").over(line.rowsBetween(Window.unboundedPreceding, -1))
    marked = cut.withColumn("new", F.coalesce((F.col("begins") > until).cast("int"), F.lit(1)))
    numbered = marked.withColumn("number", F.sum("new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("caller_num", "other_tower", "stretch", "number").agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))


def clone_alerts(starting: DataFrame, under_way: DataFrame) -> DataFrame:
    """One row per start of a call in ``starting`` and other tower at which ``under_way`` has a call of its caller then."""
    starts = starting.select("caller_num", "event_timestamp", "tower_id", _stretch("event_timestamp").alias("stretch")).distinct()
    return (
        starts.join(busy_times(under_way), ["caller_num", "stretch"])
        .where("tower_id <> other_tower AND begins <= event_timestamp AND event_timestamp < ends")
        .select(ALERT_KEY)
        .distinct()
    )


def add_calls(root: str, calls: DataFrame, batch: int) -> None:
    """Publish a micro-batch's calls and the alerts they raise, once."""
    spark = calls.sparkSession
    before = read_version(spark, root)
    if before.notes.get("batch", -1) >= batch:
        return
    written = write_table(calls.distinct().sortWithinPartitions("event_timestamp"), root, "calls")
    both = added(before, "calls", written)
    read = lambda name, table: read_table(spark, root, type(before)(tables={name: table}), name)
    new = read("calls", written)
    first, last = new.agg(F.unix_micros(F.min("event_timestamp")), F.unix_micros(F.max("event_timestamp"))).first()
    if first is None:
        return
    # Only calls that can overlap with new ones are read.
    reach = LONGEST_CALL * 1_000_000
    near = F.col("event_timestamp").between(F.timestamp_micros(F.lit(first - reach)), F.timestamp_micros(F.lit(last + reach)))
    found = clone_alerts(new, read("calls", both).where(near))
    if "calls" in before.tables:
        found = found.unionByName(clone_alerts(read_table(spark, root, before, "calls").where(near), new)).distinct()
        found = found.join(read_table(spark, root, before, "alerts").where(near), ALERT_KEY, "left_anti")
    alerts = added(before, "alerts", write_table(found.select(ALERT_KEY), root, "alerts"))
    publish(spark, root, before, {"calls": both, "alerts": alerts}, {"batch": batch})


def start_clone_alerts(messages: DataFrame, root: str, every: str = REPORT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Run the alerts over a message stream. The checkpoint belongs to the alerts' folder: restart with both."""
    writer = timely_calls(messages).writeStream.foreachBatch(lambda calls, batch: add_calls(root, calls, batch))
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def published_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts published so far."""
    version = read_version(spark, root)
    return read_table(spark, root, version, "alerts") if version.tables else spark.createDataFrame([], ALERT_TYPE)


# DuckDB SQL over a ``cdr_messages`` view: every pair of calls compared.
CLONE_ALERTS_SQL = f"""
WITH calls AS (
  SELECT e.caller_num, e.event_timestamp, e.tower_id, e.event_timestamp + to_seconds(e.duration_sec) AS ends
  FROM ({DECODE_EVENTS_SQL}) e JOIN (SELECT DISTINCT kafka_partition, kafka_offset, broker_time FROM cdr_messages) m USING (kafka_partition, kafka_offset)
  WHERE call_type = 'VOICE' AND duration_sec BETWEEN 0 AND 7200 AND caller_num IS NOT NULL AND tower_id IS NOT NULL
    AND m.broker_time <= e.event_timestamp + INTERVAL 10 MINUTES)
SELECT DISTINCT a.caller_num, a.event_timestamp, a.tower_id, b.tower_id AS other_tower
FROM calls a JOIN calls b ON a.caller_num = b.caller_num AND a.tower_id <> b.tower_id
  AND b.event_timestamp <= a.event_timestamp AND a.event_timestamp < b.ends
"""
