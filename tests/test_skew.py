"""Hot keys: results stay exact when a third of the rows share one key and skewed
partitions are split."""

import collections

import pytest

from cdrlens.operators import quality as q
from cdrlens.operators import reports as rep
from cdrlens.operators.records import typed_records
from cdrlens.schema import RAW_SCHEMA

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skewed(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    rows = []
    for i in range(3000):
        call_id = None if i % 3 == 0 else f"id{i % 1700}"
        caller = "+94799990001" if i % 3 == 1 else f"+947{10000000 + i % 400}"
        tower = "TOWER_017" if i % 3 != 2 else f"TOWER_{i % 50 + 1:03d}"
        kind = "VOICE" if i % 5 else "SMS"
        duration = str(i % 700) if kind == "VOICE" else "0"
        rows.append((f"raw/cdr_{i % 4}.csv", i, call_id, caller, "+94700000009", kind, duration,
                     "2026-01-07 10:00:00", tower, str(i % 5 + 1)))
    yield spark.createDataFrame(rows, RAW_SCHEMA), rows
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_failed_records_exact_under_skew(spark, skewed):
    raw, rows = skewed
    ids = collections.Counter(r[2] for r in rows)
    want = {}
    for r in rows:
        checks = []
        if any(v is None for v in r[2:]):
            checks.append("NULL Check")
        if ids[r[2]] > 1:
            checks.append("Uniqueness")
        if checks:
            want[(r[0], r[1])] = checks
    failed = q.failed_records(raw)
    got = {(r.delivery, r.line_no): list(r.failed_checks) for r in failed.collect()}
    assert got == want
    # The partition of the null id (a third of all rows) was split by the skew handling.
    assert "skew=true" in failed._jdf.queryExecution().executedPlan().toString()


def test_reports_and_duplicates_exact_under_skew(spark, skewed):
    raw, rows = skewed
    billing = {r.caller_num: (r.total_talk_seconds, r.total_calls) for r in rep.billing_report(typed_records(raw)).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r[5] == "VOICE":
            want[r[3]][0] += int(r[6])
            want[r[3]][1] += 1 if r[2] is not None else 0
    assert billing == {k: tuple(v) for k, v in want.items()}
    dups = {r.call_id: r.occurrences for r in q.duplicate_call_ids(raw).collect()}
    counts = collections.Counter(r[2] for r in rows if r[2] is not None)
    assert dups == {k: v for k, v in counts.items() if v > 1}
    (unique,) = q.check_unique_call_id(raw).collect()
    assert unique.duplicates == len(rows) - len(set(r[2] for r in rows))
