"""Every job that has DuckDB SQL agrees with it, row for row, on small and odd tables."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from cdrlens.operators import deliveries, events, history, quality, reconciliation, records, reports, windows
from cdrlens.plans import batch_run, landed
from cdrlens.sources import landing
from cdrlens.streaming import clone_alerts, tower_outages

CASES = {
    "read_cdr_deliveries": (landed.read_cdr_deliveries, records.TYPED_RECORDS_SQL),
    "voice_calls": (landed.voice_calls, records.VOICE_CALLS_SQL),
    "billing_report": (landed.billing_report, reports.BILLING_REPORT_SQL),
    "network_health": (landed.network_health, reports.NETWORK_HEALTH_SQL),
    "top_callers": (landed.top_callers, reports.TOP_CALLERS_SQL),
    "top_towers": (landed.top_towers, reports.TOP_TOWERS_SQL),
    "run_metrics": (landed.run_metrics, reports.RUN_METRICS_SQL),
    "check_schema": (landed.check_schema, quality.CHECK_SCHEMA_SQL),
    "check_nulls": (landed.check_nulls, quality.CHECK_NULLS_SQL),
    "check_unique_call_id": (landed.check_unique_call_id, quality.CHECK_UNIQUE_CALL_ID_SQL),
    "check_phone_format": (landed.check_phone_format, quality.CHECK_PHONE_FORMAT_SQL),
    "check_call_type": (landed.check_call_type, quality.CHECK_CALL_TYPE_SQL),
    "check_duration_range": (landed.check_duration_range, quality.CHECK_DURATION_RANGE_SQL),
    "check_signal_range": (landed.check_signal_range, quality.CHECK_SIGNAL_RANGE_SQL),
    "check_timestamp_format": (landed.check_timestamp_format, quality.CHECK_TIMESTAMP_FORMAT_SQL),
    "check_nonvoice_duration": (landed.check_nonvoice_duration, quality.CHECK_NONVOICE_DURATION_SQL),
    "check_tower_present": (landed.check_tower_present, quality.CHECK_TOWER_PRESENT_SQL),
    "check_sequential_timestamps": (landed.check_sequential_timestamps, quality.CHECK_SEQUENTIAL_TIMESTAMPS_SQL),
    "quality_results": (
        lambda s, d: landed.quality_results(s, d).drop("message"),
        quality.QUALITY_RESULTS_NO_MESSAGE_SQL,
    ),
    "quality_summary": (landed.quality_summary, quality.QUALITY_SUMMARY_SQL),
    "quality_gate": (landed.quality_gate, quality.QUALITY_GATE_SQL),
    "null_profile": (landed.null_profile, quality.NULL_PROFILE_SQL),
    "failed_records": (landed.failed_records, quality.FAILED_RECORDS_SQL),
    "failed_record_count": (landed.failed_record_count, quality.FAILED_RECORD_COUNT_SQL),
    "duplicate_call_ids": (landed.duplicate_call_ids, quality.DUPLICATE_CALL_IDS_SQL),
    "billing_valid_rows": (landed.billing_valid_rows, quality.BILLING_VALID_ROWS_SQL),
    "per_delivery_quality": (landed.per_delivery_quality, quality.PER_DELIVERY_QUALITY_SQL),
    "landing_schema_audit": (landed.landing_schema_audit, quality.LANDING_SCHEMA_AUDIT_SQL),
    "latest_delivery": (landed.latest_delivery, deliveries.LATEST_DELIVERY_SQL),
    "latest_delivery_billing": (landed.latest_delivery_billing, deliveries.LATEST_DELIVERY_BILLING_SQL),
    "latest_delivery_network": (landed.latest_delivery_network, deliveries.LATEST_DELIVERY_NETWORK_SQL),
    "late_records_by_delivery": (landed.late_records_by_delivery, deliveries.LATE_RECORDS_BY_DELIVERY_SQL),
    "resent_lines": (landed.resent_lines, deliveries.RESENT_LINES_SQL),
    "tower_hourly_load": (landed.tower_hourly_load, reports.TOWER_HOURLY_LOAD_SQL),
    "stream_batch_progress": (landed.stream_batch_progress, windows.STREAM_BATCH_PROGRESS_SQL),
    "decode_events": (landed.decode_events, events.DECODE_EVENTS_SQL),
    "rejected_events": (landed.rejected_events, events.REJECTED_EVENTS_SQL),
    "stream_rejected_events": (landed.stream_rejected_events, events.REJECTED_EVENTS_SQL),
    "sliding_billing_windows": (landed.sliding_billing_windows, windows.SLIDING_BILLING_WINDOWS_SQL),
    "sliding_network_windows": (landed.sliding_network_windows, windows.SLIDING_NETWORK_WINDOWS_SQL),
    "tumbling_billing_windows": (landed.tumbling_billing_windows, windows.TUMBLING_BILLING_WINDOWS_SQL),
    "tumbling_network_windows": (landed.tumbling_network_windows, windows.TUMBLING_NETWORK_WINDOWS_SQL),
    "stream_billing_windows": (landed.stream_billing_windows, windows.STREAM_BILLING_WINDOWS_SQL),
    "stream_network_windows": (landed.stream_network_windows, windows.STREAM_NETWORK_WINDOWS_SQL),
    "stream_tumbling_billing": (landed.stream_tumbling_billing, windows.STREAM_TUMBLING_BILLING_SQL),
    "stream_tumbling_network": (landed.stream_tumbling_network, windows.STREAM_TUMBLING_NETWORK_SQL),
    "stream_late_drops": (landed.stream_late_drops, windows.STREAM_LATE_DROPS_SQL),
    "batch_cdr_reports": (landed.batch_cdr_reports, batch_run.BATCH_RUN_OUTCOME_SQL),
    "verify_outputs": (landed.verify_outputs, batch_run.VERIFIED_OUTPUTS_SQL),
    "report_readback": (landed.report_readback, batch_run.BILLING_READ_BACK_SQL),
    "compacted_reports": (landed.compacted_reports, batch_run.BILLING_COMPACTED_SQL),
    "write_cdr_delivery": (landed.write_cdr_delivery, landing.delivery_text_sql(records.TYPED_RECORDS_SQL)),
}

CASES |= {
    "call_history": (landed.call_history, history.CALL_HISTORY_SQL),
    "monthly_statements": (landed.monthly_statements, history.MONTHLY_STATEMENTS_SQL),
    "tower_movements": (landed.tower_movements, history.TOWER_MOVEMENTS_SQL),
    "up_to_date_billing": (landed.up_to_date_billing, history.UP_TO_DATE_BILLING_SQL),
    "live_billing_reconciliation": (landed.live_billing_reconciliation, reconciliation.LIVE_BILLING_DIFFERENCES_SQL),
    "stream_clone_alerts": (landed.stream_clone_alerts, clone_alerts.CLONE_ALERTS_SQL),
    "stream_tower_outages": (landed.stream_tower_outages, tower_outages.TOWER_OUTAGES_SQL),
}

TABLES = ["cdr_raw", "landing_files", "cdr_messages"]


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(pdf):
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_agrees_with_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = _rows(got), _rows(want)
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    if ordered:
        assert g == w
    else:
        assert sorted(g, key=repr) == sorted(w, key=repr)
