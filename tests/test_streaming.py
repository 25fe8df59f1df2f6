import datetime as dt
import json
import os

from pyspark.sql import functions as F

from cdrlens.operators import events as ev
from cdrlens.operators import windows as win
from cdrlens.schema import MESSAGE_SCHEMA
from cdrlens.sources import topic
from cdrlens.streaming import consumer

# One tower, one file per step (event times made up for the test).
STEPS = [
    ["10:00:00", "10:02:30"],
    ["10:13:00"],
    ["10:00:30", "09:50:00"],
    ["10:40:00"],
]


def _message(i, clock, kind="SMS"):
    event_time = f"2026-01-28T{clock}.000000"
    value = json.dumps({"call_id": f"c{i}", "caller_num": "+94700000001", "receiver_num": "+94700000002",
                        "call_type": kind, "duration_sec": 0, "timestamp": event_time, "tower_id": "T",
                        "signal_strength": 3, "event_time": event_time})
    return (b"T", value.encode(), "cdr-events", 0, i, dt.datetime(2026, 1, 28, 12, 0, i))


def test_watermark_late_data_and_restart(spark, scratch):
    folder = os.path.join(scratch, "messages")
    out = os.path.join(scratch, "out")
    emitted, offset, batches = [], 0, []
    for step, clocks in enumerate(STEPS):
        rows = []
        for clock in clocks:
            rows.append(_message(offset, clock))
            batches.append((offset, step))
            offset += 1
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)
        messages = topic.read_message_files_stream(spark, folder, schema=MESSAGE_SCHEMA)
        queries = consumer.start_reports(messages, out, available_now=True)
        consumer.run_until_caught_up(queries)
        network = consumer.committed(spark, os.path.join(out, "network_realtime"))
        now = {(r.window_start.strftime("%H:%M"), r.traffic_load) for r in network.collect()}
        emitted.append(now)
    new = [sorted(emitted[0])] + [sorted(emitted[i] - emitted[i - 1]) for i in range(1, len(emitted))]
    assert new[0] == []
    assert new[1] == [("09:56", 1), ("09:57", 1), ("09:58", 2)]
    assert new[2] == []
    assert new[3] == [("09:59", 3), ("10:00", 3), ("10:01", 1), ("10:02", 1),
                      ("10:09", 1), ("10:10", 1), ("10:11", 1), ("10:12", 1), ("10:13", 1)]
    # Restarts added no duplicates, and the batch replay of the same steps agrees.
    network = consumer.committed(spark, os.path.join(out, "network_realtime"))
    assert network.count() == network.select("window_start", "tower_id").distinct().count()
    steps = spark.createDataFrame(batches, "kafka_offset long, batch_id long")
    decoded = ev.decode_messages(spark.read.parquet(folder)).join(steps, "kafka_offset")
    replayed = {(r.window_start.strftime("%H:%M"), r.traffic_load) for r in win.replay_windows(decoded, "network").collect()}
    assert replayed == emitted[-1]
    drops = win.late_drops(decoded, "network").first()
    assert drops.dropped_pairs == 8


def test_rocksdb_state_gives_the_same_windows(spark, scratch):
    folder = os.path.join(scratch, "messages")
    rows = [_message(i, clock) for i, clock in enumerate(["10:00:00", "10:02:30", "10:13:00", "10:40:00"])]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(folder)
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    try:
        consumer.configure_state(spark, rocksdb=True)
        out = os.path.join(scratch, "out")
        messages = topic.read_message_files_stream(spark, folder)
        consumer.run_until_caught_up(consumer.start_reports(messages, out, available_now=True))
        got = {(r.window_start.strftime("%H:%M"), r.traffic_load) for r in
               consumer.committed(spark, os.path.join(out, "network_realtime")).collect()}
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
    assert ("09:58", 2) in got and ("10:13", 1) in got


def test_dead_letters_leave_reports(spark, scratch):
    folder = os.path.join(scratch, "messages")
    rows = [_message(0, "10:00:00", "VOICE"), (b"T", b"{bad", "cdr-events", 0, 1, dt.datetime(2026, 1, 28, 12)),
            (b"T", b'{"call_id": "x", "duration_sec": "oops", "event_time": "2026-01-28T10:00:00"}', "cdr-events", 0, 2,
             dt.datetime(2026, 1, 28, 12))]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(folder)
    out = os.path.join(scratch, "out")
    for _ in range(2):
        messages = topic.read_message_files_stream(spark, folder)
        consumer.run_until_caught_up(consumer.start_reports(messages, out, dead_letters=True, available_now=True))
    dead = consumer.committed(spark, os.path.join(out, "dead_letters"))
    assert sorted((r.kafka_offset, r.reason) for r in dead.collect()) == [(1, "malformed"), (2, "malformed")]
    assert dead.where(F.col("raw_value") == "{bad").count() == 1


def test_first_failure_stops_the_other_queries(spark):
    import pytest

    ticks = spark.readStream.format("rate").option("rowsPerSecond", "5").load()
    healthy = ticks.writeStream.format("noop").trigger(processingTime="1 second").start()

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    failing = ticks.writeStream.foreachBatch(fail).trigger(processingTime="1 second").start()
    with pytest.raises(Exception):
        consumer.await_all(spark, {"healthy": healthy, "failing": failing})
    assert not healthy.isActive and not failing.isActive


def test_preview_collects_only_the_events_it_prints(spark, scratch, capsys):
    folder = os.path.join(scratch, "messages")
    rows = [_message(i, f"10:00:{i:02}") for i in range(40)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(folder)
    messages = topic.read_message_files_stream(spark, folder, schema=MESSAGE_SCHEMA)
    query = consumer.preview(ev.decode_messages(messages), rows=3, available_now=True)
    consumer.run_until_caught_up({"preview": query})
    # The rows that a sink took to the driver; -1 if it took none by itself.
    assert query.lastProgress.sink.numOutputRows <= 3
    assert capsys.readouterr().out.count("+94700000002") == 3
