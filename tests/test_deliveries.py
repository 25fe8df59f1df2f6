"""Delivery jobs against results worked out by hand."""

import datetime as dt

import pytest

from cdrlens.operators import deliveries, quality, reports
from cdrlens.operators.records import NoInputError, typed_records
from conftest import BOUNDARY_ROWS, raw_frame


def _listing(spark, files):
    rows = [(path, dt.datetime(2026, 1, 7, hour), 10, "call_id") for path, hour in files]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, size_bytes long, header string")


def test_newest_delivery_by_time_then_name(spark):
    files = [
        ("raw/cdr_20260109_000000.csv", 6),
        ("raw/cdr_20260107_060000.csv", 9),
        ("raw/cdr_20260107_120000.csv", 9),
        ("raw/resend_cdr_20260107_120000.csv", 11),
        ("raw/transfer.log", 12),
        ("raw/CDR_20260110_000000.csv", 12),
    ]
    assert deliveries.newest_delivery_path(_listing(spark, files)) == "raw/cdr_20260107_120000.csv"
    with pytest.raises(NoInputError):
        deliveries.newest_delivery_path(_listing(spark, files[3:]))


def test_lateness_per_delivery(spark):
    times = ["2026-01-07 11:00:00", "2026-01-06 11:59:59", "2026-01-06 12:00:00", "2026-01-07 12:00:01", None]
    rows = [(str(i), None, None, "SMS", "0", t, "T", "3") for i, t in enumerate(times)]
    records = typed_records(raw_frame(spark, rows, "raw/cdr_20260107_120000.csv").unionByName(raw_frame(spark, rows, "raw/unnamed.csv")))
    [row] = deliveries.late_records_by_delivery(records).collect()
    assert tuple(row)[:5] == ("raw/cdr_20260107_120000.csv", 5, 4, 1, 1)
    assert row.max_lag_hours == pytest.approx(24 + 1 / 3600)


def test_valid_rows_and_failed_count(spark):
    raw = raw_frame(spark, BOUNDARY_ROWS)
    # Only "a" breaks no rule; "c" is whole as well.
    assert sorted(r.call_id for r in quality.valid_rows(raw).collect()) == ["a", "c"]
    assert tuple(quality.failed_record_count(raw).first())[:2] == (len(BOUNDARY_ROWS), len(BOUNDARY_ROWS) - 2)


def test_hourly_load(spark):
    rows = [("a", None, None, "SMS", "0", t, "T1", s) for t, s in (("2026-01-07 10:00:00", "1"), ("2026-01-08 10:59:59", "4"), ("2026-01-07 11:00:00", None), (None, "5"))]
    found = sorted(tuple(r) for r in reports.tower_hourly_load(typed_records(raw_frame(spark, rows))).collect())
    assert found == [("T1", 10, 2, 2.5), ("T1", 11, 1, None)]
