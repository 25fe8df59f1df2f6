"""Jobs without SQL of their own, checked against SQL on their input, round trips or a replay."""

import duckdb
import pytest
from pyspark.sql import functions as F

from cdrlens.operators import events as ev
from cdrlens.operators import quality as q
from cdrlens.operators import windows as win
from cdrlens.operators.records import typed_records
from cdrlens.plans import landed
from cdrlens.sources import tables
from conftest import BOUNDARY_ROWS, raw_frame


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_newest_delivery_validation_matches_suite_sql(spark, folder):
    got = landed.cdr_quality_validation(spark, folder)
    path = got.first().file_path
    con = duckdb.connect()
    con.sql(f"CREATE VIEW cdr_raw AS SELECT * FROM read_parquet('{folder}/cdr_raw.parquet') WHERE delivery = '{path}'")
    con.sql(f"CREATE VIEW landing_files AS SELECT * FROM read_parquet('{folder}/landing_files.parquet') WHERE file_path = '{path}'")
    want = [tuple(r) for r in con.sql(q.QUALITY_RESULTS_NO_MESSAGE_SQL).fetchall()]
    rows = got.orderBy("check_order").collect()
    assert [(r.check_order, r.check_name, r.status, r.violations) for r in rows] == want
    assert all(r.file_path == path and r.message for r in rows)


def test_quality_log_copies_the_suite(spark, folder):
    logged = landed.quality_report_log(spark, folder).collect()
    suite = landed.quality_results(spark, folder).orderBy("check_order").collect()
    assert [(r.check_name, r.status, r.violations, r.message) for r in logged] == [
        (r.check_name, r.status, r.violations, r.message) for r in suite
    ]
    status = "PASSED" if all(r.status == "PASS" for r in suite) else "FAILED"
    assert {r.run_status for r in logged} == {status}
    assert len({r.run_time for r in logged}) == 1


def test_replayed_events_decode_to_the_records(spark, folder):
    messages = landed.replay_deliveries_as_events(spark, folder)
    records = landed.read_cdr_deliveries(spark, folder)
    topic_rows = messages.select(
        "key", "value", F.lit("cdr-events").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"), F.current_timestamp().alias("broker_time"),
        "delivery", "line_no",
    )
    decoded = ev.decode_messages(topic_rows)
    joined = decoded.join(records.alias("r"), ["delivery", "line_no"])
    fields = ["call_id", "caller_num", "receiver_num", "call_type", "duration_sec", "tower_id", "signal_strength"]
    checks = [decoded[c].eqNullSafe(F.col(f"r.{c}")) for c in fields] + [
        decoded["event_timestamp"].eqNullSafe(F.col("r.timestamp")),
        decoded["key"].eqNullSafe(F.when(F.col("r.tower_id") != "", F.col("r.tower_id").cast("binary"))),
    ]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    assert joined.count() == records.count() == messages.count()
    assert joined.where(~ok).count() == 0
    assert ev.rejected_events(decoded).where(F.col("reason") == "malformed").count() == 0


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_replayed_events_are_written_once(spark, scratch, copies):
    # The last row is made up: a tower without a name, and cells that are no numbers or times.
    lines = raw_frame(spark, [*BOUNDARY_ROWS, ("f", None, None, None, "x", "never", "", " ")])
    raw = lines.limit(0)
    for _ in range(copies):
        raw = raw.unionByName(lines)
    raw.write.parquet(f"{scratch}/cdr_raw.parquet")
    messages = landed.replay_deliveries_as_events(spark, scratch)
    expected = ev.encode_events(typed_records(raw))
    assert messages.dtypes == expected.dtypes
    assert sorted(map(repr, messages.collect())) == sorted(map(repr, expected.collect()))
    # What is returned is read from the topic's own files, which hold nothing but these messages.
    files = messages.inputFiles()
    assert files and all("/topic/" in file for file in files)
    published = spark.read.parquet(*files)
    assert published.select("kafka_offset").distinct().count() == published.count() == copies * lines.count()
    assert ev.decode_events(published).where("event_timestamp IS NULL").count() == copies


def test_consumer_output_matches_single_batch_replay(spark, folder):
    counts = {r.output: r.rows for r in landed.stream_cdr_reports(spark, folder).collect()}
    decoded = ev.decode_messages(tables.topic_messages(spark, folder)).withColumn("batch_id", F.lit(0))
    accepted = ev.accepted_events(decoded)
    assert counts["billing_realtime"] == win.replay_windows(accepted, "billing").count()
    assert counts["network_realtime"] == win.replay_windows(accepted, "network").count()
    assert counts["dead_letters"] == landed.rejected_events(spark, folder).count()


def test_preview_rows_are_decoded_events(spark, folder):
    preview = landed.stream_event_preview(spark, folder)
    assert preview.count() == min(5, tables.topic_messages(spark, folder).count())
    assert preview.join(landed.decode_events(spark, folder), ["kafka_partition", "kafka_offset"]).count() == preview.count()


def test_preview_prints_a_few_events(spark, folder, capsys):
    landed.stream_event_preview(spark, folder)
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    # One line is the header.
    assert len(printed) == 1 + min(5, tables.topic_messages(spark, folder).count())
