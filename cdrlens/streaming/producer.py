"""The event producer: synthetic call events published to the topic at a set rate.

Spark's ``rate`` source supplies a row id and a time for every event; the fields
are drawn from the id as in the batch generator, both call time and event time are
the rate source's time, and the events are published keyed by tower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrlens.operators.events import encode_events
from cdrlens.schema import TOPIC
from cdrlens.session import use_utc
from cdrlens.sources.synthetic import draw_records


def event_stream(spark: SparkSession, rate: int = 10, seed: int = 42, partitions: int = 1) -> DataFrame:
    """A stream of ``rate`` synthetic records per second; the call time is the tick's time."""
    use_utc(spark)
    ticks = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", str(rate))
        .option("numPartitions", str(partitions))
        .load()
    )
    return draw_records(
        ticks, "value", seed, F.col("timestamp"), lookback_minutes=0, extra=[F.col("value").alias("seq")]
    )


def event_messages(records: DataFrame) -> DataFrame:
    """Records as keyed topic messages (key, value and the producer's sequence number)."""
    keyed = records.withColumn("delivery", F.lit(None).cast("string")).withColumn("line_no", F.col("seq"))
    return encode_events(keyed).select("key", "value", F.col("line_no").alias("seq"))


def start_producer(
    spark: SparkSession,
    brokers: str | None = None,
    folder: str | None = None,
    checkpoint: str | None = None,
    rate: int = 10,
    seed: int = 42,
    topic: str = TOPIC,
) -> StreamingQuery:
    """Publish synthetic events to Kafka (``brokers``) or to a message folder (``folder``)."""
    messages = event_messages(event_stream(spark, rate, seed))
    if brokers:
        writer = (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
        )
    else:
        stamped = messages.select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            F.pmod(F.hash("key"), F.lit(10)).cast("int").alias("kafka_partition"),
            F.col("seq").alias("kafka_offset"),
            F.current_timestamp().alias("broker_time"),
        )
        writer = stamped.writeStream.format("parquet").option("path", folder)
    return writer.option("checkpointLocation", checkpoint).start()
