import datetime as dt
import os
import time

from pyspark.sql import functions as F

from cdrlens.operators import events as ev
from cdrlens.operators import quality as q
from cdrlens.streaming import producer


def test_producer_publishes_decodable_keyed_events(spark, scratch):
    folder = os.path.join(scratch, "messages")
    query = producer.start_producer(spark, folder=folder, checkpoint=os.path.join(scratch, "ckpt"), rate=50)
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            time.sleep(2)
            if os.path.isdir(folder) and any(n.endswith(".parquet") for n in os.listdir(folder)):
                if spark.read.parquet(folder).count() >= 50:
                    break
    finally:
        query.stop()
    messages = spark.read.parquet(folder)
    decoded = ev.decode_messages(messages)
    assert decoded.count() >= 50
    assert ev.rejected_events(decoded).count() == 0
    assert decoded.where(F.col("key").cast("string") != F.col("tower_id")).count() == 0
    assert messages.select("kafka_offset").distinct().count() == messages.count()
    raw = decoded.select(
        F.lit("x").alias("delivery"),
        F.col("kafka_offset").alias("line_no"),
        "call_id", "caller_num", "receiver_num", "call_type",
        F.col("duration_sec").cast("string"), F.regexp_replace("timestamp", r"\.[0-9]+$", "").alias("timestamp"),
        "tower_id", F.col("signal_strength").cast("string"),
    )
    for check in (q.check_phone_format, q.check_call_type, q.check_duration_range, q.check_signal_range,
                  q.check_unique_call_id, q.check_timestamp_format):
        assert check(raw).first()["status"] == "PASS", check.__name__
    newest = decoded.agg(F.max("event_timestamp")).first()[0]
    assert abs((newest - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).total_seconds()) < 300
