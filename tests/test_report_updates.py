import random

import pytest

from cdrlens.operators import history as hist
from cdrlens.operators import reports as rep
from cdrlens.operators.records import typed_records
from cdrlens.plans import landed
from cdrlens.plans import report_updates as upd
from cdrlens.schema import RAW_SCHEMA
from cdrlens.sources import versions


def lines(spark, delivery, seed, n=60):
    """Made-up landed lines with nulls, repeats and unusable values."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    rows = [
        (delivery, i + 1, pick("a", "b", None, f"c{i}"), pick("+94700000001", "+94700000002", None), "+94700000009", pick("VOICE", "VOICE", "SMS"),
         pick("60", "30", "x", None), f"2026-0{pick(1, 2)}-07 10:00:00", pick("T1", "T2", None), pick("1", "4", None))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_growing_reports_equal_a_rebuild_and_never_add_a_delivery_twice(spark, scratch, monkeypatch):
    first, second, third = (lines(spark, f"raw/cdr_{i}.csv", i) for i in range(3))
    upd.start_totals(spark, scratch, typed_records(first.unionByName(second)))
    everything = typed_records(first.unionByName(second).unionByName(third))

    # A run that fails after writing its tables changes nothing.
    monkeypatch.setattr(upd, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError):
        upd.add_delivery(spark, scratch, "raw/cdr_2.csv", typed_records(third))
    monkeypatch.undo()
    assert versions.version_numbers(spark, scratch) == [1]

    for _ in range(2):
        version = upd.add_delivery(spark, scratch, "raw/cdr_2.csv", typed_records(third))
        assert version.number == 2
        assert rows(upd.stored_billing(spark, scratch, version)) == rows(rep.billing_report(everything))
        assert rows(upd.stored_network(spark, scratch, version)) == rows(rep.network_health(everything))
    assert upd.add_delivery(spark, scratch, "raw/cdr_0.csv", typed_records(first)).number == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_newest_delivery_changes_its_callers_minutes(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _, earlier, newest = landed._without_newest(spark, path)
    minutes = lambda raw: {r["caller_num"]: r["billable_minutes"] for r in rep.billing_report(typed_records(raw)).collect()}
    before, after = minutes(earlier), minutes(landed.tables.raw_lines(spark, path))
    added = {r["caller_num"]: r["total_calls"] for r in rep.billing_report(typed_records(newest)).collect()}
    found = landed.incremental_report_update(spark, path).collect()
    assert found and {r[0]: tuple(r)[1:] for r in found} == {k: (before.get(k), n, after[k]) for k, n in added.items()}


def test_both_reports_become_current_together(spark, data_root, scratch):
    found = landed.publish_report_versions(spark, f"{data_root}/sf0.001").collect()
    assert [(r.version, r.report, r.is_current) for r in found] == [
        (1, "billing_report", False), (1, "network_health", False), (2, "billing_report", True), (2, "network_health", True)
    ]
    raw = landed.tables.raw_lines(spark, f"{data_root}/sf0.001")
    assert found[3].call_count == raw.where("call_id IS NOT NULL").count() > found[1].call_count > 0

    empty = upd.publish_reports(spark, scratch, typed_records(raw.limit(0)))
    assert [r.row_count for r in upd.published_reports(spark, scratch, [empty.number]).collect()] == [0, 0]
    before = versions.read_version(spark, scratch)
    upd.publish_reports(spark, scratch, typed_records(raw))
    with pytest.raises(versions.VersionConflictError):
        versions.publish(spark, scratch, before, before.tables)
    assert versions.version_numbers(spark, scratch) == [1, 2]


def test_only_changed_months_are_written_again(spark, scratch):
    january, february = ("2026-01-07 10:00:00", "2026-02-07 10:00:00")
    call = lambda k, time: ("raw/cdr_1.csv", k, f"c{k}", "+94700000001", "+94700000009", "VOICE", "60", time, "T1", "3")
    history = lambda rows: typed_records(spark.createDataFrame(rows, RAW_SCHEMA))
    first = upd.publish_statements(spark, scratch, history([call(1, january), call(2, february)]))
    assert upd.publish_statements(spark, scratch, history([call(1, january), call(2, february)])) == first
    second = upd.publish_statements(spark, scratch, history([call(1, january), call(2, february), call(3, february)]))
    same = {name for name, table in first.tables.items() if second.tables[name] == table}
    assert same == {"statements 2026-01-01"}
    assert [(str(r.month), r.voice_calls) for r in upd.read_statements(spark, scratch, second).orderBy("month").collect()] == [("2026-01-01", 1), ("2026-02-01", 2)]
    third = upd.publish_statements(spark, scratch, history([call(2, february)]))
    assert set(third.tables) == {"statements 2026-02-01"}


def test_resent_lines_never_undo_a_correction(spark):
    import datetime as dt

    call = lambda delivery, line, seconds: (delivery, line, "a", "+94700000001", "+94700000009", "VOICE", seconds, "2026-01-07 10:00:00", "T1", "3")
    rows = [
        call("raw/cdr_1.csv", 1, "10"), call("raw/cdr_2.csv", 1, "20"), call("raw/cdr_2.csv", 2, "30"), call("raw/cdr_2.csv", 3, "bad"),
        call("raw/resend_cdr_1.csv", 1, "10"), call("raw/cdr_9.csv", 1, "40"),
    ]
    times = {"raw/cdr_1.csv": 1, "raw/cdr_2.csv": 2, "raw/resend_cdr_1.csv": 5}
    listing = spark.createDataFrame([(k, dt.datetime(2026, 1, d)) for k, d in times.items()], "file_path string, modified_at timestamp")
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    kept = hist.call_history(raw, listing).collect()
    assert [(r.delivery, r.line_no, r.duration_sec) for r in kept] == [("raw/cdr_2.csv", 2, 30)]
    assert [(r.line_no, r.reasons) for r in hist.quarantined_records(raw).collect()] == [(3, ["Duration"])]
