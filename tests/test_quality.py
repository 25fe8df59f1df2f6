import pandas as pd
from pyspark.sql import functions as F

from cdrlens.operators import quality as q
from conftest import BOUNDARY_ROWS, FULL_HEADER, listing_frame, raw_frame


def _one(df):
    return tuple(df.first())


def test_single_checks_by_hand(spark):
    raw = raw_frame(spark, BOUNDARY_ROWS)
    nulls = dict((r[0], r[1]) for r in q.check_nulls(raw).collect())
    assert nulls == {
        "call_id": 2,
        "caller_num": 1,
        "receiver_num": 0,
        "call_type": 0,
        "duration_sec": 1,
        "timestamp": 0,
        "tower_id": 1,
        "signal_strength": 1,
    }
    assert _one(q.check_unique_call_id(raw)) == (2, "FAIL")
    assert _one(q.check_phone_format(raw)) == (1, 1, "FAIL")
    assert _one(q.check_call_type(raw)) == (1, "FAIL")
    assert _one(q.check_duration_range(raw)) == (2, "FAIL")
    assert _one(q.check_signal_range(raw)) == (2, "FAIL")
    assert _one(q.check_nonvoice_duration(raw)) == (1, "FAIL")
    assert _one(q.check_tower_present(raw)) == (1, "FAIL")
    assert _one(q.check_timestamp_format(raw)) == (0, "PASS")


def test_text_values_are_judged_as_written(spark):
    rows = [
        ("x1", "+94700000001", "+94700000002", "VOICE", "abc", "2026-01-07", "T", "3.0"),
        ("x2", "+94700000001", "+94700000002", "VOICE", "12.5", "07/01/2026 10:00", "T", "NA"),
    ]
    raw = raw_frame(spark, rows)
    assert _one(q.check_duration_range(raw)) == (2, "FAIL")
    assert _one(q.check_signal_range(raw)) == (2, "FAIL")
    assert _one(q.check_timestamp_format(raw)) == (1, "FAIL")
    assert dict((r[0], r[1]) for r in q.check_nulls(raw).collect())["duration_sec"] == 0


def _suite(spark, rows, headers):
    results = q.quality_results(raw_frame(spark, rows), listing_frame(spark, headers))
    return [(r.check_name, r.status, r.violations) for r in results.orderBy("check_order").collect()]


def test_bad_phone_fails_only_phone(spark):
    rows = [("123", "INVALID", "+94712345678", "VOICE", "100", "2026-01-07", "TOWER_001", "5")]
    suite = _suite(spark, rows, {"raw/cdr_test.csv": FULL_HEADER})
    assert [s for s in suite if s[1] != "PASS"] == [("Phone Format", "FAIL", 1)]
    summary = q.quality_summary(
        q.quality_results(raw_frame(spark, rows), listing_frame(spark, {"raw/cdr_test.csv": FULL_HEADER})),
        raw_frame(spark, rows),
    ).first()
    assert (summary.total_records, summary.status, summary.successful, summary.failed) == (1, "FAILED", 6, 1)
    assert abs(summary.success_rate - 600 / 7) < 1e-9


def test_missing_columns_skip_their_checks(spark):
    rows = [("123", "+94712345678", None, None, None, None, None, None)]
    suite = _suite(spark, rows, {"raw/cdr_test.csv": "call_id,caller_num"})
    assert suite == [
        ("Schema", "FAIL", 6),
        ("NULL Check", "FAIL", 6),
        ("Uniqueness", "PASS", 0),
        ("Phone Format", "SKIP", None),
        ("Call Type", "SKIP", None),
        ("Duration", "SKIP", None),
        ("Signal Strength", "SKIP", None),
    ]
    gate = q.gate_status(q.quality_results(raw_frame(spark, rows), listing_frame(spark, {"raw/cdr_test.csv": "call_id,caller_num"}))).first()
    assert gate.gate_open is False
    assert gate.failed_checks == ["Schema", "NULL Check", "Phone Format", "Call Type", "Duration", "Signal Strength"]


def test_clean_rows_open_the_gate(spark):
    rows = [("a", "+94712345678", "+94712345679", "SMS", "0", "2026-01-07 10:00:00", "TOWER_001", "5")]
    results = q.quality_results(raw_frame(spark, rows), listing_frame(spark, {"raw/cdr_test.csv": FULL_HEADER}))
    assert q.gate_status(results).first().gate_open is True
    raw = raw_frame(spark, rows)
    assert q.enforce_gate(raw, results) is raw


def test_per_delivery_names_the_bad_file(spark):
    good = raw_frame(spark, [("a", "+94712345678", "+94712345679", "SMS", "0", "2026-01-07", "T", "5")], "raw/good.csv")
    bad = raw_frame(spark, [("b", "+94712345678", None, None, None, None, None, None)], "raw/bad.csv")
    listing = listing_frame(spark, {"raw/good.csv": FULL_HEADER, "raw/bad.csv": "call_id,caller_num", "raw/empty.csv": FULL_HEADER, "raw/zero.csv": None})
    out = q.per_delivery_quality(good.unionByName(bad), listing)
    got = {(r.file_path, r.check_name): (r.status, r.violations) for r in out.collect()}
    assert all(got[("raw/good.csv", c)] == ("PASS", 0) for c in ["Schema", "NULL Check", "Uniqueness", "Phone Format"])
    assert got[("raw/bad.csv", "Schema")] == ("FAIL", 6)
    assert got[("raw/bad.csv", "NULL Check")] == ("PASS", 0)
    assert got[("raw/bad.csv", "Duration")] == ("SKIP", None)
    assert got[("raw/empty.csv", "Uniqueness")] == ("PASS", 0)
    assert not any(k[0] == "raw/zero.csv" for k in got)


def test_failed_records_match_brute_force(spark, data_root):
    from cdrlens.sources import tables

    raw = tables.raw_lines(spark, f"{data_root}/odd")
    got = {(r.delivery, r.line_no): list(r.failed_checks) for r in q.failed_records(raw).collect()}
    pdf = raw.toPandas()
    counts = pdf["call_id"].fillna("\0null").value_counts()
    expected = {}
    for row in pdf.itertuples(index=False):
        checks = []
        if any(pd.isna(getattr(row, c)) for c in ["call_id", "caller_num", "receiver_num", "call_type", "duration_sec", "timestamp", "tower_id", "signal_strength"]):
            checks.append("NULL Check")
        key = "\0null" if pd.isna(row.call_id) else row.call_id
        if counts[key] > 1:
            checks.append("Uniqueness")
        phone_ok = lambda v: isinstance(v, str) and len(v) == 12 and v.startswith("+947") and all(ch in "0123456789" for ch in v[4:])
        if not (phone_ok(row.caller_num) and phone_ok(row.receiver_num)):
            checks.append("Phone Format")
        if row.call_type not in ("VOICE", "SMS", "DATA"):
            checks.append("Call Type")

        def out_of(v, lo, hi):
            if pd.isna(v):
                return False
            body = v[1:] if v.startswith("-") else v
            if not body or not all(ch in "0123456789" for ch in body):
                return True
            return not lo <= int(v) <= hi

        if out_of(row.duration_sec, 0, 7200):
            checks.append("Duration")
        if out_of(row.signal_strength, 1, 5):
            checks.append("Signal Strength")
        if checks:
            expected[(row.delivery, row.line_no)] = checks
    assert got == expected


def test_sequential_timestamps_chunked_equals_whole(spark, data_root):
    from cdrlens.sources import tables

    raw = tables.raw_lines(spark, f"{data_root}/sf0.001")
    whole = {r.delivery: r.out_of_order for r in q.check_sequential_timestamps(raw).collect()}
    chunked = {r.delivery: r.out_of_order for r in q.check_sequential_timestamps(raw, chunk_lines=7).collect()}
    assert whole == chunked
    pdf = raw.select("delivery", "line_no", F.col("timestamp")).toPandas()
    pdf["ts"] = pd.to_datetime(pdf["timestamp"], format="%Y-%m-%d %H:%M:%S", errors="coerce").fillna(
        pd.to_datetime(pdf["timestamp"], format="%Y-%m-%dT%H:%M:%S", errors="coerce")
    ).fillna(pd.to_datetime(pdf["timestamp"], format="%Y-%m-%d", errors="coerce"))
    expected = {}
    for delivery, group in pdf.dropna(subset=["ts"]).sort_values("line_no").groupby("delivery"):
        expected[delivery] = int((group["ts"] < group["ts"].shift(1)).sum())
    assert whole == expected


def test_duplicate_ids_report_agreement(spark):
    rows = [
        ("x", "+94700000001", "+94700000002", "VOICE", "1", None, "T", "1"),
        ("x", "+94700000001", "+94700000002", "VOICE", "1", None, "T", "1"),
        ("y", "+94700000001", "+94700000002", "VOICE", "1", None, "T", "1"),
        ("y", "+94700000001", "+94700000002", "VOICE", "2", None, "T", "1"),
        ("X", "+94700000001", "+94700000002", "VOICE", "1", None, "T", "1"),
        (None, None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None),
    ]
    got = {r.call_id: (r.occurrences, r.deliveries, r.identical) for r in q.duplicate_call_ids(raw_frame(spark, rows)).collect()}
    assert got == {"x": (2, 1, True), "y": (2, 1, False)}


def test_null_profile_and_audit(spark):
    raw = raw_frame(spark, BOUNDARY_ROWS)
    prof = {r.column_name: (r.null_count, r.null_percent) for r in q.null_profile(raw).collect()}
    assert prof["call_id"] == (2, 25.0) and prof["delivery"] == (0, 0.0)
    listing = listing_frame(
        spark,
        {
            "a.csv": FULL_HEADER,
            "b.csv": "call_id,receiver_num,caller_num,call_type,duration_sec,timestamp,signal_strength,tower_id",
            "c.csv": "call_id,caller_num,extra",
            "d.log": "transfer started",
        },
    )
    audit = {r.file_path: (list(r.missing_columns), list(r.extra_columns), r.reordered, r.status) for r in q.landing_schema_audit(listing).collect()}
    assert audit["a.csv"] == ([], [], False, "PASS")
    assert audit["b.csv"] == ([], [], True, "FAIL")
    assert audit["c.csv"][1:] == (["extra"], False, "FAIL") and len(audit["c.csv"][0]) == 6
    assert "d.log" not in audit


def test_copies_count_once_each_without_pairs(spark):
    from cdrlens.operators.deliveries import resent_lines
    from conftest import raw_frame as frame

    line = ("r1", "+94700000001", "+94700000002", "VOICE", "5", "2026-01-07 10:00:00", "T", "3")
    later = ("r2", "+94700000001", "+94700000002", "VOICE", "5", "2026-01-07 11:00:00", "T", "3")
    # Copies of lines (same delivery and line number), made up for the test.
    original = frame(spark, [later, line], "raw/cdr_a.csv")
    copies = spark.createDataFrame([("raw/cdr_a.csv", 2, *line)] * 40, original.schema)
    elsewhere = spark.createDataFrame([("raw/cdr_b.csv", i, *line) for i in range(1, 31)], original.schema)
    resend = frame(spark, [line, later, ("zz", None, None, None, None, None, None, None)], "raw/resend_cdr_a.csv")
    raw = original.unionByName(copies).unionByName(elsewhere).unionByName(resend)
    seq = {r.delivery: r.out_of_order for r in q.check_sequential_timestamps(raw, chunk_lines=1).collect()}
    assert seq["raw/cdr_a.csv"] == 41
    got = {r.line_no: (r.copies, r.first_copy_in) for r in resent_lines(raw).collect()}
    assert got == {1: (71, "raw/cdr_a.csv"), 2: (1, "raw/cdr_a.csv"), 3: (0, None)}


def test_a_line_in_two_resends_only_has_one_copy_on_each(spark):
    from cdrlens.operators.deliveries import resent_lines
    from conftest import raw_frame as frame

    line = (None, "+94700000001", None, "VOICE", "5", "2026-01-07 10:00:00", "T", "3")
    raw = frame(spark, [line], "raw/resend_cdr_a.csv").unionByName(frame(spark, [line], "raw/resend_cdr_b.csv"))
    got = {r.delivery: (r.copies, r.first_copy_in) for r in resent_lines(raw).collect()}
    assert got == {"raw/resend_cdr_a.csv": (1, "raw/resend_cdr_b.csv"), "raw/resend_cdr_b.csv": (1, "raw/resend_cdr_a.csv")}
