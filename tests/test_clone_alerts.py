import datetime as dt
import json
import random

import pytest

from cdrlens.schema import MESSAGE_SCHEMA
from cdrlens.sources import versions
from cdrlens.sources.topic import read_message_files_stream
from cdrlens.streaming import clone_alerts
from cdrlens.streaming.consumer import backfilled_windows

START = dt.datetime(2026, 1, 28, 10)


def messages(seed, n=240):
    """Made-up calls of three callers at three towers, with redeliveries and late arrivals."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = START + dt.timedelta(seconds=rng.choice([60, 61]) * rng.randint(0, 200))
        event = {
            "call_id": f"c{i}", "caller_num": rng.choice(["x", "y", "z", None]), "call_type": rng.choice(["VOICE"] * 5 + ["SMS"]),
            "duration_sec": rng.choice([0, 60, 600, 7200, 7201, None]), "tower_id": rng.choice(["T1", "T2", "T3", None]), "event_time": start.isoformat(),
        }
        arrived = start + dt.timedelta(minutes=rng.choice([0, 10, 11]))
        for _ in range(rng.choice([1, 1, 2])):
            rows.append((None, json.dumps(event).encode(), "t", 0, len(rows), arrived.replace(tzinfo=dt.timezone.utc)))
    return rows


def all_pairs(rows):
    calls = []
    for _, value, _, _, _, arrived in rows:
        e = json.loads(value)
        start = dt.datetime.fromisoformat(e["event_time"])
        timely = arrived.replace(tzinfo=None) <= start + dt.timedelta(minutes=10)
        if timely and e["call_type"] == "VOICE" and None not in (e["caller_num"], e["tower_id"], e["duration_sec"]) and e["duration_sec"] <= 7200:
            calls.append((e["caller_num"], start, e["tower_id"], start + dt.timedelta(seconds=e["duration_sec"])))
    return sorted({(c, s, t, o) for c, s, t, _ in calls for d, b, o, e in calls if c == d and t != o and b <= s < e})


@pytest.mark.parametrize("order", [1, 2, 3])
def test_alerts_equal_all_pairs_for_any_order_of_files_and_after_restarts(spark, scratch, order):
    rows = messages(7)
    parts = [rows[i::4] for i in range(4)] if order < 3 else [rows[i : i + 120] for i in range(0, len(rows), 120)]
    random.Random(order).shuffle(parts)
    for part in parts:
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = read_message_files_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        query = clone_alerts.start_clone_alerts(stream, f"{scratch}/alerts", available_now=True)
        query.awaitTermination()
    alerts = clone_alerts.published_alerts(spark, f"{scratch}/alerts")
    found = alerts.selectExpr("caller_num", "string(event_timestamp)", "tower_id", "other_tower").collect()
    expected = all_pairs(rows)
    assert len(expected) > 50
    assert sorted(map(tuple, found)) == [(c, str(s), t, o) for c, s, t, o in expected]


def test_a_repeated_batch_adds_nothing(spark, scratch):
    calls = clone_alerts.timely_calls(spark.createDataFrame(messages(3), MESSAGE_SCHEMA))
    clone_alerts.add_calls(scratch, calls, 0)
    count = clone_alerts.published_alerts(spark, scratch).count()
    clone_alerts.add_calls(scratch, calls, 0)
    assert versions.version_numbers(spark, scratch) == [1]
    clone_alerts.add_calls(scratch, calls, 1)
    assert clone_alerts.published_alerts(spark, scratch).count() == count > 0


def test_messages_that_arrive_after_the_watermarks_are_counted(spark):
    table = spark.createDataFrame(messages(5), MESSAGE_SCHEMA)
    none = spark.createDataFrame([], "batch_id long, _watermark timestamp, _final_watermark timestamp")
    counted = backfilled_windows(table, none, "network", slide=None).selectExpr("sum(traffic_load)").first()[0]
    assert counted == table.count()
