import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from cdrlens.operators import quality as q
from cdrlens.operators.records import NoRowsError
from cdrlens.plans import batch_run as batch
from cdrlens.plans.scheduled import scheduled_run
from cdrlens.sources import landing
from cdrlens.sources import versions
from cdrlens.sources.reports import write_report
from cdrlens.sources.synthetic import generate_cdr
from conftest import BOUNDARY_ROWS, FULL_HEADER, listing_frame, raw_frame

CLEAN = [
    ("a", "+94700000001", "+94700000009", "VOICE", "90", "2026-01-07 10:00:00", "TOWER_001", "1"),
    ("b", "+94700000001", "+94700000009", "VOICE", "30", "2026-01-07 10:01:00", "TOWER_002", "5"),
    ("c", "+94700000002", "+94700000009", "SMS", "0", "2026-01-07 10:02:00", "TOWER_002", "3"),
]


def test_clean_run_writes_verifies_and_measures(spark, scratch):
    raw = raw_frame(spark, CLEAN)
    listing = listing_frame(spark, {"raw/cdr_test.csv": FULL_HEADER})
    out = batch.run_batch(spark, raw, listing, scratch, run_time=dt.datetime(2026, 1, 7, 12))
    row = out.first()
    assert row.gate_open is True and row.failed_checks == []
    assert (row.total_records_processed, row.unique_customers, row.active_towers) == (3, 1, 2)
    assert row.total_billable_minutes == 2.0 and row.avg_traffic_per_tower == 1.5
    folders = batch.RunFolders(scratch)
    first = versions.read_table(spark, scratch, versions.read_version(spark, scratch), "billing_report")
    assert first.count() == 1
    history = spark.read.parquet(folders.quality_history)
    assert history.count() == 7 and history.where(F.col("run_status") != "PASSED").count() == 0
    assert spark.read.parquet(folders.metrics_history).count() == 1
    # A rerun over unchanged input gives the same row.
    again = batch.run_batch(spark, raw, listing, scratch, run_time=dt.datetime(2026, 1, 7, 18)).first()
    assert tuple(again) == tuple(row)
    # The reports of the run before are still readable.
    assert versions.version_numbers(spark, scratch) == [1, 2] and first.count() == 1


def test_closed_gate_writes_log_and_keeps_old_reports(spark, scratch):
    folders = batch.RunFolders(scratch)
    earlier = spark.createDataFrame([("+94700000007", 60, 1, 1.0)], "caller_num string, total_talk_seconds long, total_calls long, billable_minutes double")
    versions.publish_next(spark, scratch, {"billing_report": versions.write_table(earlier, scratch, "billing_report")})
    current = lambda: versions.read_table(spark, scratch, versions.read_version(spark, scratch), "billing_report")
    raw = raw_frame(spark, BOUNDARY_ROWS)
    listing = listing_frame(spark, {"raw/cdr_test.csv": FULL_HEADER})
    with pytest.raises(q.QualityGateError):
        batch.run_batch(spark, raw, listing, scratch, run_time=dt.datetime(2026, 1, 7, 12))
    assert [tuple(r) for r in current().collect()] == [("+94700000007", 60, 1, 1.0)]
    assert spark.read.parquet(folders.quality_history).where(F.col("run_status") == "FAILED").count() == 7
    row = batch.run_batch(spark, raw, listing, scratch, raise_on_block=False).first()
    assert row.gate_open is False and row.total_records_processed is None


def test_empty_input_fails_before_any_write(spark, scratch):
    with pytest.raises(NoRowsError):
        batch.run_batch(spark, raw_frame(spark, []), listing_frame(spark, {"raw/x.csv": FULL_HEADER}), scratch)
    assert not os.path.exists(os.path.join(scratch, "quality_reports"))


def test_verify_rejects_stale_markers(spark, scratch):
    paths = {"billing_report": f"{scratch}/billing_report", "network_health": f"{scratch}/network_health"}
    billing = spark.createDataFrame([("+94700000007", 60, 1, 1.0)], "caller_num string, total_talk_seconds long, total_calls long, billable_minutes double")
    write_report(billing, paths["billing_report"])
    network = spark.createDataFrame([("T", 1, 2.0)], "tower_id string, traffic_load long, avg_signal_quality double")
    write_report(network, paths["network_health"])
    ok = {r.report: (r.committed, r.schema_ok, r.row_count) for r in batch.verify_outputs(spark, paths, 0).collect()}
    assert ok == {"billing_report": (True, True, 1), "network_health": (True, True, 1)}
    later = int(time.time() * 1000) + 5000
    with pytest.raises(batch.OutputCheckError):
        batch.verify_outputs(spark, paths, later)
    stale = {r.report: r.committed for r in batch.verify_outputs(spark, paths, later, fail=False).collect()}
    assert stale == {"billing_report": False, "network_health": False}


def test_generated_deliveries_pass_and_do_not_depend_on_partitions(spark, scratch):
    now = dt.datetime(2026, 1, 7, 12)
    a = generate_cdr(spark, 2000, now=now, seed=7, partitions=1)
    b = generate_cdr(spark, 2000, now=now, seed=7, partitions=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    mix = {r.call_type: r["count"] for r in a.groupBy("call_type").count().collect()}
    assert 0.5 < mix["VOICE"] / 2000 < 0.7
    out = scheduled_run(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "out"), rows=2000, run_time=now)
    row = out.first()
    assert row.gate_open is True and row.total_records_processed == 2000
    names = [n for n in os.listdir(os.path.join(scratch, "landing"))]
    assert names == ["cdr_20260107_120000.csv"]
    lines = landing.read_landing(spark, os.path.join(scratch, "landing"))
    assert lines.count() == 2000


def test_run_times_are_utc_in_any_zone(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Colombo")
    time.tzset()
    try:
        results = q.quality_results(raw_frame(spark, CLEAN), listing_frame(spark, {"raw/cdr_test.csv": FULL_HEADER}))
        folders = batch.RunFolders(scratch)
        for _ in range(2):
            batch.write_quality_report(spark, results, folders, dt.datetime(2026, 1, 7, 12), "raw")
        history = spark.read.parquet(folders.quality_history)
        assert history.where("run_time = timestamp'2026-01-07 12:00:00'").count() == history.count() == 14
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_marker_just_older_than_the_run_is_refused(spark, scratch):
    folder = f"{scratch}/network_health"
    write_report(spark.createDataFrame([("T", 1, 1.0)], "tower_id string, traffic_load long, avg_signal_quality double"), folder)
    written = landing._hadoop_fs(spark, f"{folder}/_SUCCESS")
    made = written[0].getFileStatus(written[1]).getModificationTime()
    outcome = lambda start: batch.verify_outputs(spark, {"network_health": folder}, start, fail=False).first().committed
    assert outcome(made) and not outcome(made + 500)
