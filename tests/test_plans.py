"""Physical plans: built-in expressions only, one scan where one suffices, filters at the scan."""

import pytest

from cdrlens.operators import reports as rep
from cdrlens.plans import landed

READ_ONLY_JOBS = [
    "read_cdr_deliveries", "voice_calls", "billing_report", "network_health", "top_callers", "top_towers",
    "run_metrics", "check_schema", "check_nulls", "check_unique_call_id", "check_phone_format",
    "check_call_type", "check_duration_range", "check_signal_range", "check_timestamp_format",
    "check_nonvoice_duration", "check_tower_present", "check_sequential_timestamps", "quality_results",
    "quality_summary", "quality_gate", "null_profile", "failed_records", "failed_record_count",
    "duplicate_call_ids", "billing_valid_rows", "per_delivery_quality", "landing_schema_audit",
    "latest_delivery", "latest_delivery_billing", "latest_delivery_network", "cdr_quality_validation",
    "decode_events", "rejected_events", "sliding_billing_windows", "sliding_network_windows",
    "tumbling_billing_windows", "tumbling_network_windows", "stream_billing_windows",
    "stream_network_windows", "stream_tumbling_billing", "stream_tumbling_network", "stream_late_drops",
    "late_records_by_delivery", "resent_lines", "tower_hourly_load", "stream_batch_progress",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plans(spark, sf, name):
    plan = _plan(getattr(landed, name)(spark, sf))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def _scans(plan, table):
    return plan.count(f"{table}.parquet")


def test_default_suite_shuffles_only_ids_for_the_uniqueness_count(spark, sf):
    plan = _plan(landed.quality_results(spark, sf))
    assert _scans(plan, "cdr_raw") == 2
    assert "ReadSchema: struct<call_id:string>" in plan


def test_filters_reach_the_scan(spark, sf):
    billing = _plan(rep.billing_report(landed.read_cdr_deliveries(spark, sf)))
    assert "EqualTo(call_type,VOICE)" in billing
    newest = _plan(landed.latest_delivery_billing(spark, sf))
    assert "EqualTo(delivery," in newest


def test_both_reports_from_one_scan(spark, sf):
    records = landed.read_cdr_deliveries(spark, sf)
    plan = _plan(rep.combined_totals(records))
    assert _scans(plan, "cdr_raw") == 1
