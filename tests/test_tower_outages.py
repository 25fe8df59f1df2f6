import datetime as dt
import json
import random

import pytest

from cdrlens.schema import MESSAGE_SCHEMA
from cdrlens.sources import versions
from cdrlens.sources.topic import read_message_files_stream
from cdrlens.streaming import tower_outages

START = dt.datetime(2026, 1, 28, 10)
TEN = dt.timedelta(minutes=10)


def messages(seed, n=150):
    """Made-up events of four towers, in order of arrival, with late ones, redeliveries and broken messages."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        at = START + dt.timedelta(minutes=rng.randint(0, 300), seconds=rng.choice([0, 0, 1]))
        event = {"tower_id": rng.choice(["T1", "T2", "T2", "T2", "t2", None]), "event_time": at.isoformat(), "call_type": "SMS"}
        value = rng.choice([json.dumps(event)] * 9 + ["{"]).encode()
        rows += [(value, at + dt.timedelta(minutes=rng.choice([0, 3, 10, 11]))) for _ in range(rng.choice([1, 1, 2]))]
    rows.sort(key=lambda row: row[1])
    return [(None, value, "t", 0, i, arrived.replace(tzinfo=dt.timezone.utc)) for i, (value, arrived) in enumerate(rows)]


def changes_one_by_one(rows):
    closing = max(row[5] for row in rows).replace(tzinfo=None) - TEN
    towers = {}
    for _, value, _, _, _, arrived in rows:
        if value != b"{":
            event = json.loads(value)
            at = dt.datetime.fromisoformat(event["event_time"])
            if event["tower_id"] is not None and arrived.replace(tzinfo=None) <= at + TEN:
                towers.setdefault(event["tower_id"], set()).add(at)
    found = []
    for tower, times in towers.items():
        for at in times:
            later = [t for t in times if t > at]
            if at + TEN <= closing and not any(t <= at + TEN for t in later):
                found.append((tower, "SILENT", str(at)))
                if later and min(later) <= closing:
                    found.append((tower, "BACK", str(min(later))))
    return sorted(found)


def published(spark, root):
    return sorted(map(tuple, tower_outages.published_changes(spark, root).selectExpr("tower_id", "status", "string(changed_at)").collect()))


@pytest.mark.parametrize("files", [1, 3, 8])
def test_changes_are_the_same_for_any_batches_and_after_restarts(spark, scratch, files):
    rows = messages(files)
    size = len(rows) // files + 1
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = read_message_files_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        tower_outages.start_tower_outages(stream, f"{scratch}/alerts", available_now=True).awaitTermination()
        # A silence is reported while it lasts: nothing waits for later messages.
        assert published(spark, f"{scratch}/alerts") == changes_one_by_one(rows[: i + size])
    assert len(published(spark, f"{scratch}/alerts")) > 20


def test_repeated_batches_and_events_out_of_order_change_nothing(spark, scratch):
    events = tower_outages.tower_events(spark.createDataFrame(messages(2), MESSAGE_SCHEMA))
    tower_outages.add_events(scratch, events, 0)
    before = published(spark, scratch)
    tower_outages.add_events(scratch, events, 0)
    assert versions.version_numbers(spark, scratch) == [1]
    tower_outages.add_events(scratch, events, 1)
    assert published(spark, scratch) == before != []
