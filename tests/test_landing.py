import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cdrlens.operators.quality import quality_results
from cdrlens.operators.records import NoInputError, typed_records
from cdrlens.sources import landing
from conftest import FULL_HEADER, raw_frame


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_reads_by_header_name_with_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "raw")
    _write(folder, "cdr_20260107_120000.csv", FULL_HEADER + "\na,+94700000001,+94700000002,VOICE,90,2026-01-07 10:00:00,TOWER_001,3\n"
           "b,+94700000003,+94700000004,SMS,,2026-01-07 10:01:00,TOWER_002,\n")
    _write(folder, "cdr_20260107_180000.csv",
           "call_id,receiver_num,caller_num,call_type,duration_sec,timestamp,signal_strength,tower_id\n"
           "c,+94700000009,+94700000008,DATA,0,2026-01-07,5,TOWER_003\n")
    _write(folder, "cdr_20260108_000000.csv", "call_id,caller_num,receiver_num,call_type,duration_sec,timestamp,tower_id\n"
           "d,+94700000005,+94700000006,VOICE, 12 ,2026-01-07T23:00:00,tower_004 \n")
    _write(folder, "cdr_20260108_060000.csv", FULL_HEADER + "\n")
    _write(folder, "transfer.log", "transfer started\n")
    raw = landing.read_landing(spark, folder)
    rows = {(r.delivery.rsplit("/", 1)[-1], r.line_no): tuple(r)[2:] for r in raw.collect()}
    assert rows == {
        ("cdr_20260107_120000.csv", 1): ("a", "+94700000001", "+94700000002", "VOICE", "90", "2026-01-07 10:00:00", "TOWER_001", "3"),
        ("cdr_20260107_120000.csv", 2): ("b", "+94700000003", "+94700000004", "SMS", None, "2026-01-07 10:01:00", "TOWER_002", None),
        ("cdr_20260107_180000.csv", 1): ("c", "+94700000008", "+94700000009", "DATA", "0", "2026-01-07", "TOWER_003", "5"),
        ("cdr_20260108_000000.csv", 1): ("d", "+94700000005", "+94700000006", "VOICE", " 12 ", "2026-01-07T23:00:00", "tower_004 ", None),
    }
    listing = {r.file_path.rsplit("/", 1)[-1]: r.header for r in landing.read_landing_listing(spark, folder).collect()}
    assert listing["cdr_20260108_060000.csv"] == FULL_HEADER
    assert listing["transfer.log"] == "transfer started"


@pytest.mark.parametrize("broadcast", ["10485760", "-1"])
def test_line_numbers_across_many_splits(spark, scratch, broadcast):
    folder = os.path.join(scratch, "big")
    lines = [FULL_HEADER] + [f"id{i},+94700000001,+94700000002,VOICE,{i % 7200},2026-01-07 10:00:00,TOWER_001,3" for i in range(1, 30001)]
    _write(folder, "cdr_20260107_120000.csv", "\n".join(lines) + "\n")
    _write(folder, "cdr_20260107_180000.csv", "\n".join(lines[:1001]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        raw = landing.read_landing(spark, folder)
        bad = raw.where(F.col("call_id") != F.concat(F.lit("id"), F.col("line_no").cast("string"))).count()
        assert raw.count() == 31000 and bad == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_get_their_columns_without_a_shuffle(spark, scratch):
    folder = os.path.join(scratch, "raw +1")
    cells = ["+94700000001", None, "VOICE", "90", "2026-01-07 10:00:00", "TOWER_001", "3"]
    lines = [",".join([f"id{i * 7919 % 100003}", *[cell or "" for cell in cells]]) for i in range(20000)]
    # The second delivery holds a line twice and a blank one, the third no line.
    deliveries = {"cdr_1.csv": lines, "cdr_2.csv": [lines[0], "", lines[0]], "cdr_3.csv": []}
    for name, own in deliveries.items():
        _write(folder, name, "\n".join([FULL_HEADER, *own]) + "\n")
    # The lines are too large to broadcast, the few facts about their files are not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    try:
        raw = landing.read_landing(spark, folder)
        rows = [(r.delivery.rsplit("/", 1)[-1], *r[1:]) for r in raw.collect()]
        plan = raw._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected = [(name, i, line.split(",")[0], *cells) for name, own in deliveries.items() for i, line in enumerate(own, 1) if line]
    assert sorted(rows, key=lambda r: r[:2]) == expected
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_no_input(spark, scratch):
    with pytest.raises(NoInputError):
        landing.read_landing(spark, os.path.join(scratch, "empty"))


def test_delivery_round_trip(spark, scratch):
    rows = [
        ("x,1", "+94700000001", None, "VOICE", 61, dt.datetime(2026, 1, 7, 10, 0, 0, 500000), " T ", 3),
        (" ", "say \"hi\"", "+94700000002", None, None, None, "TOWER_001", None),
    ]
    records = spark.createDataFrame(
        [("d", i + 1, *r) for i, r in enumerate(rows)],
        "delivery string, line_no long, call_id string, caller_num string, receiver_num string, call_type string,"
        " duration_sec int, timestamp timestamp, tower_id string, signal_strength int",
    )
    folder = os.path.join(scratch, "landing")
    path = landing.write_delivery(records, folder, dt.datetime(2026, 1, 7, 12, 0, 0))
    assert path.endswith("cdr_20260107_120000.csv")
    back = typed_records(landing.read_landing(spark, folder, "cdr_*.csv"))
    got = sorted((tuple(r)[2:] for r in back.collect()), key=repr)
    want = sorted(
        ((r[0], r[1], r[2], r[3], r[4], r[5].replace(microsecond=0) if r[5] else None, r[6], r[7]) for r in rows),
        key=repr,
    )
    assert got == want


def test_every_line_arrives_when_cores_change_before_reading(spark, scratch):
    folder = os.path.join(scratch, "raw")
    lines = [FULL_HEADER] + [f"id{i},+94700000001,+94700000002,VOICE,1,2026-01-07 10:00:00,TOWER_001,3" for i in range(1, 20001)]
    _write(folder, "cdr_20260107_120000.csv", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        # More wanted partitions give smaller splits, as executors that join a running job do.
        spark.conf.set("spark.sql.files.minPartitionNum", "4")
        raw = landing.read_landing(spark, folder)
        spark.conf.set("spark.sql.files.minPartitionNum", "40")
        assert raw.where(F.col("call_id") == F.concat(F.lit("id"), F.col("line_no").cast("string"))).count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_folders_with_blanks_and_signs_in_their_names(spark, scratch):
    folder = os.path.join(scratch, "raw files +1 é")
    _write(folder, "cdr_20260107_120000.csv", FULL_HEADER + "\na,+94700000001,+94700000002,VOICE,90,2026-01-07 10:00:00,TOWER_001,3\n")
    _write(folder, "notes.log", "hello\n")
    raw, headers = landing.read_landing_with_headers(spark, folder)
    listing = landing.read_landing_listing(spark, folder, known_headers=headers)
    assert {r.file_path.rsplit("/", 1)[-1]: r.header for r in listing.collect()} == {"cdr_20260107_120000.csv": FULL_HEADER, "notes.log": "hello"}
    assert [r.status for r in quality_results(raw, listing).collect()] == ["PASS"] * 7


def test_cells_with_line_breaks_are_refused(spark, scratch):
    records = typed_records(raw_frame(spark, [("a\nb", "+94700000001", None, "SMS", "0", None, None, None)]))
    with pytest.raises(Exception, match="line break"):
        landing.write_delivery(records, scratch, dt.datetime(2026, 1, 7, 12))
