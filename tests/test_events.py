import datetime as dt

from cdrlens.operators import events as ev
from cdrlens.operators.records import typed_records
from conftest import BOUNDARY_ROWS, raw_frame

# Message payloads made up for the tests: good, partly decoded and undecodable.
PAYLOADS = [
    '{"call_id": "a", "caller_num": "+94700000001", "call_type": "VOICE", "duration_sec": 60, "tower_id": "T1", "signal_strength": 3, "event_time": "2026-01-28T10:00:00.000001"}',
    '{bad',
    '{"call_id": "b", "duration_sec": "oops", "event_time": "2026-01-28T10:00:00"}',
    '{"call_id": "c", "signal_strength": "7", "event_time": "2026-01-28T10:00:00"}',
    '{"call_id": "d", "caller_num": 94700000001, "event_time": "2026-01-28T10:00:00", "extra": 1}',
    "{}",
    None,
    '{"call_id": "e", "event_time": "junk"}',
    '"oops"',
    '{"call_id": "f", "event_time": "2026-01-28T10:00:00"} trailing',
    '{"call_id": "g", "event_time": "2026-01-28T10:00:00"}{"call_id": "h"}',
    "{'call_id': 'i', 'event_time': '2026-01-28T10:00:00'}",
    '[{"call_id": "j", "event_time": "2026-01-28T10:00:00"}]',
]


def _messages(spark):
    rows = [
        (None, p.encode() if p is not None else None, "cdr-events", 0, i, dt.datetime(2026, 1, 28, 10, 0, i))
        for i, p in enumerate(PAYLOADS)
    ]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, kafka_partition int, kafka_offset long, broker_time timestamp"
    )


def test_decode_keeps_partial_rows(spark):
    got = {r.kafka_offset: r for r in ev.decode_events(_messages(spark)).collect()}
    assert len(got) == len(PAYLOADS)
    assert got[0].duration_sec == 60 and got[0].event_timestamp == dt.datetime(2026, 1, 28, 10, 0, 0, 1)
    assert got[1].call_id is None
    assert got[2].call_id == "b" and got[2].duration_sec is None
    assert got[3].signal_strength is None
    assert got[4].caller_num == "94700000001"
    assert got[7].event_timestamp is None
    assert all(value is None for i in range(8, 13) for value in tuple(got[i])[2:])


def test_routes_dead_letters(spark):
    decoded = ev.decode_messages(_messages(spark))
    routes = {r.kafka_offset: r.reason for r in ev.rejected_events(decoded).collect()}
    assert routes == {
        1: "malformed",
        2: "malformed",
        3: "malformed",
        5: "no_event_time",
        6: "no_event_time",
        7: "no_event_time",
        **{i: "malformed" for i in range(8, 13)},
    }
    accepted = {r.kafka_offset for r in ev.accepted_events(decoded).collect()}
    assert accepted == {0, 4}


def test_encode_decode_round_trip(spark):
    records = typed_records(raw_frame(spark, BOUNDARY_ROWS))
    messages = ev.encode_events(records)
    keys = [r.key for r in messages.orderBy("line_no").collect()]
    assert keys[0] == b"TOWER_001" and keys[6] is None
    as_topic = messages.selectExpr(
        "key", "value", "'cdr-events' AS topic", "0 AS kafka_partition", "line_no AS kafka_offset",
        "current_timestamp() AS broker_time",
    )
    decoded = {r.kafka_offset: r for r in ev.decode_events(as_topic).collect()}
    for r in records.collect():
        d = decoded[r.line_no]
        assert (d.call_id, d.caller_num, d.receiver_num, d.call_type, d.duration_sec, d.tower_id, d.signal_strength) == (
            r.call_id, r.caller_num, r.receiver_num, r.call_type, r.duration_sec, r.tower_id, r.signal_strength
        )
        assert d.event_timestamp == r.timestamp
