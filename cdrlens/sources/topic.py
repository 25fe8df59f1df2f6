"""The call event topic: Kafka, or a folder of message files with the same columns.

Both transports give the columns of Spark's Kafka source under the names the jobs
use (``key``, ``value``, ``topic``, ``kafka_partition``, ``kafka_offset``,
``broker_time``), so every decoder and report runs unchanged on either. The Kafka
connector (``spark-sql-kafka-0-10`` matching the Spark version) must be on the
classpath to use the Kafka forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.schema import MESSAGE_SCHEMA, TOPIC
from cdrlens.session import use_utc


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "key",
        "value",
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
    )


def read_topic_stream(
    spark: SparkSession,
    brokers: str,
    topic: str = TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream. A first start skips earlier messages unless
    ``starting_offsets`` is 'earliest'; a restart resumes from its checkpoint."""
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _from_kafka(reader.load())


def read_topic(spark: SparkSession, brokers: str, topic: str = TOPIC) -> DataFrame:
    """The whole topic as a batch, from the earliest to the latest offsets."""
    use_utc(spark)
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return _from_kafka(df)


def _message_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The message files already at ``path``; None if there are none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_message_files_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """Message files (Parquet, in the topic's shape) as a stream; new files are picked up
    as they arrive, and the checkpoint remembers which files were read.

    ``path`` is a folder or a glob of files. The schema is taken from ``schema``, else
    from the files already there, else the topic's; ``broker_time`` is read as a UTC
    timestamp whether the files store it with or without a zone.
    """
    use_utc(spark)
    if schema is None:
        found = _message_table(spark, path)
        schema = MESSAGE_SCHEMA if found is None else found.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).withColumn("broker_time", F.col("broker_time").cast("timestamp"))


def publish_events(messages: DataFrame, brokers: str, topic: str = TOPIC) -> None:
    """Publish ``key``/``value`` messages to a Kafka topic; the key picks the partition."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def publish_event_files(messages: DataFrame, path: str, topic: str = TOPIC, keep: Sequence[str] = ()) -> None:
    """Append ``key``/``value`` messages to a message folder that the file stream reads.

    The partition comes from the key, as a broker would pick it. Offsets are unique
    and start after the greatest offset already in the folder. Columns named in ``keep``
    are stored after the topic's own, such as the record a message came from.
    """
    spark = messages.sparkSession
    found = _message_table(spark, path)
    base = None if found is None else found.agg(F.max("kafka_offset")).first()[0]
    start = 0 if base is None else base + 1
    stamped = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(10)).cast("int").alias("kafka_partition"),
        (F.monotonically_increasing_id() + F.lit(start)).alias("kafka_offset"),
        F.current_timestamp().alias("broker_time"),
        *keep,
    )
    stamped.write.mode("append").parquet(path)
