"""Jobs over a folder of landed tables.

Each function takes a session and the folder that holds ``cdr_raw``,
``landing_files`` and ``cdr_messages`` as Parquet, and returns the job's result as
a DataFrame. Jobs that write (reports, deliveries, dead letters) write under a new
folder of their own inside the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.operators import deliveries as dlv
from cdrlens.operators import events as ev
from cdrlens.operators import history as hist
from cdrlens.operators import windows as win
from cdrlens.operators import quality as q
from cdrlens.operators import records as rec
from cdrlens.operators import reports as rep
from cdrlens.operators.influence import subscriber_influence as influence
from cdrlens.operators.reconciliation import live_billing_differences
from cdrlens.operators.records import NoInputError, NoRowsError
from cdrlens.plans import archive
from cdrlens.plans import batch_run as batch
from cdrlens.plans import report_updates as upd
from cdrlens.schema import RECORD_COLUMNS, WINDOW_SLIDE
from cdrlens.session import run_dir, shared_dir, stored
from cdrlens.sources import landing, reports, tables, topic, versions
from cdrlens.streaming import clone_alerts, consumer, tower_outages


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.typed_records(tables.raw_lines(spark, data_dir))


def read_cdr_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed data line as a typed record; fails on no input or no rows."""
    try:
        raw = tables.raw_lines(spark, data_dir)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            raise NoInputError(f"no input: no landed lines in {data_dir}") from e
        raise
    return rec.typed_records(rec.require_rows(raw, "the landed deliveries"))


def voice_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice call records only, all columns unchanged."""
    return rec.voice_calls(_typed(spark, data_dir))


def _report_folders(spark: SparkSession) -> batch.RunFolders:
    """The lasting folder of the reports and the quality history."""
    return batch.RunFolders(f"{shared_dir(spark)}/reports")


def _publish_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Make ``report`` the current one in the lasting report folder, and read this version back."""
    root = _report_folders(spark).root
    published = versions.publish_next(spark, root, {name: versions.write_table(report, root, name)})
    return versions.read_table(spark, root, published, name)


def billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice billing per caller over every landed record, gate off.

    The new report takes the place of the last one, whose readers keep their rows.
    """
    report = rep.billing_report(_typed(spark, data_dir))
    return _publish_report(spark, "billing_report", report).orderBy(*rep.billing_order())


def network_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower load and mean signal over every landed record, gate off.

    The new report takes the place of the last one, whose readers keep their rows.
    """
    report = rep.network_health(_typed(spark, data_dir))
    return _publish_report(spark, "network_health", report).orderBy(*rep.network_order())


def top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five callers with the most billable minutes."""
    return rep.top_callers(_typed(spark, data_dir))


def top_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five towers carrying the most traffic."""
    return rep.top_towers(_typed(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five run metrics over every landed record."""
    return rep.run_metrics(_typed(spark, data_dir))


# ------------------------------------------------------------------ quality


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required column: landed CSV headers lacking it."""
    return q.check_schema(tables.landing_listing(spark, data_dir))


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record column: empty cells over all landed lines."""
    return q.check_nulls(tables.raw_lines(spark, data_dir))


def check_unique_call_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row's call_id."""
    return q.check_unique_call_id(tables.raw_lines(spark, data_dir))


def check_phone_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid caller and receiver numbers."""
    return q.check_phone_format(tables.raw_lines(spark, data_dir))


def check_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call types other than VOICE, SMS and DATA."""
    return q.check_call_type(tables.raw_lines(spark, data_dir))


def check_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations that are not whole seconds from 0 to 7200."""
    return q.check_duration_range(tables.raw_lines(spark, data_dir))


def check_signal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal strengths that are not whole numbers from 1 to 5."""
    return q.check_signal_range(tables.raw_lines(spark, data_dir))


def check_timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call times that are not ISO 8601 date-times or dates."""
    return q.check_timestamp_format(tables.raw_lines(spark, data_dir))


def check_nonvoice_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMS and DATA records with a non-zero duration."""
    return q.check_nonvoice_duration(tables.raw_lines(spark, data_dir))


def check_tower_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a serving tower."""
    return q.check_tower_present(tables.raw_lines(spark, data_dir))


def check_sequential_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisory: per delivery, records timed earlier than the line before them."""
    return q.check_sequential_timestamps(tables.raw_lines(spark, data_dir))


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven default checks over every landed delivery."""
    return q.quality_results(tables.raw_lines(spark, data_dir), tables.landing_listing(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the default suite over every landed delivery."""
    raw = tables.raw_lines(spark, data_dir)
    return q.quality_summary(q.quality_results(raw, tables.landing_listing(spark, data_dir)), raw)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the default suite lets the records through, and which checks failed."""
    return q.gate_status(quality_results(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share for every column of the landed lines."""
    return q.null_profile(tables.raw_lines(spark, data_dir))


def failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records breaking row-level checks, with the checks they break."""
    return q.failed_records(tables.raw_lines(spark, data_dir))


def failed_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed records break at least one row-level check."""
    return q.failed_record_count(tables.raw_lines(spark, data_dir))


def duplicate_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ids on more than one landed record, and whether the copies agree."""
    return q.duplicate_call_ids(tables.raw_lines(spark, data_dir))


def billing_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice billing over the records that break no row-level check."""
    return rep.billing_report(rec.typed_records(q.valid_rows(tables.raw_lines(spark, data_dir))))


def per_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven default checks for each landed CSV file on its own."""
    return q.per_delivery_quality(tables.raw_lines(spark, data_dir), tables.landing_listing(spark, data_dir))


def landing_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed CSV header against the required columns."""
    return q.landing_schema_audit(tables.landing_listing(spark, data_dir))


def tower_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tower and hour of the day: calls and mean signal over every landed record."""
    return rep.tower_hourly_load(_typed(spark, data_dir))


def late_records_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: records timed more than a day before the delivery, and the largest lag."""
    return dlv.late_records_by_delivery(_typed(spark, data_dir))


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of resend files and how often other deliveries already carry them."""
    return dlv.resent_lines(tables.raw_lines(spark, data_dir))


# ------------------------------------------------------------------ newest delivery


def _newest_lines(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    path = dlv.newest_delivery_path(tables.landing_listing(spark, data_dir))
    return path, dlv.delivery_lines(tables.raw_lines(spark, data_dir), path)


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the newest 'cdr_*.csv' delivery; 'no rows' if it holds none."""
    path, lines = _newest_lines(spark, data_dir)
    if lines.isEmpty():
        raise NoRowsError(f"no rows: newest delivery {path} holds no data line")
    return rec.typed_records(lines)


def latest_delivery_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice billing over the newest delivery only."""
    return rep.billing_report(latest_delivery(spark, data_dir))


def latest_delivery_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower load and mean signal over the newest delivery only."""
    return rep.network_health(latest_delivery(spark, data_dir))


def cdr_quality_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven default checks over the newest delivery and its own header.

    The results are also appended to a quality report history and written as a
    text report named by the run time, pass or fail.
    """
    listing = tables.landing_listing(spark, data_dir)
    path, lines = _newest_lines(spark, data_dir)
    results = q.quality_results(lines, dlv.delivery_listing(listing, path))
    batch.write_quality_report(spark, results, batch.RunFolders(run_dir(spark, "validation")), _now(), path)
    return results.select(F.lit(path).alias("file_path"), *results.columns)


# ------------------------------------------------------------------ call history and stored reports


def call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed call once, in its newest usable record.

    The history is written by call date, and unusable records go to a quarantine beside it.
    """
    root = run_dir(spark, "call_history")
    raw = tables.raw_lines(spark, data_dir)
    hist.quarantined_records(raw).write.parquet(f"{root}/quarantine")
    calls = hist.call_history(raw, tables.landing_listing(spark, data_dir)).withColumn("call_date", F.to_date("timestamp"))
    # Rebalancing gives each date few files, and splits a date that holds most calls.
    calls.hint("rebalance", "call_date").write.partitionBy("call_date").parquet(f"{root}/history")
    return spark.read.schema(calls.schema).parquet(f"{root}/history").drop("call_date")


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and caller: voice calls, billable minutes, messages and data sessions, each call once."""
    root = run_dir(spark, "statements")
    published = upd.publish_statements(spark, root, call_history(spark, data_dir))
    statements = upd.read_statements(spark, root, published)
    return statements if statements is not None else hist.monthly_statements(call_history(spark, data_dir))


def recovered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined calls that are usable once their notation is put right; all others stay in a quarantine."""
    root = run_dir(spark, "recovered_calls")
    raw, listing = tables.raw_lines(spark, data_dir), tables.landing_listing(spark, data_dir)
    quarantined = hist.quarantined_records(raw).drop("reasons")
    recovered, left = hist.recovered_calls(quarantined, hist.call_history(raw, listing), listing)
    left.write.parquet(f"{root}/quarantine")
    recovered.write.parquet(f"{root}/recovered")
    return spark.read.schema(recovered.schema).parquet(f"{root}/recovered")


def _stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call history, written once for jobs that read it more than once."""
    return stored(hist.call_history(tables.raw_lines(spark, data_dir), tables.landing_listing(spark, data_dir)), "call-history")


def tower_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between towers from one record of a caller to its next, and the callers that made them."""
    return hist.tower_movements(_stored_history(spark, data_dir))


def subscriber_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers by their place in the call network, each landed call counted once."""
    return influence(hist.call_history(tables.raw_lines(spark, data_dir), tables.landing_listing(spark, data_dir)))


def up_to_date_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice usage per caller: the call history plus live calls that no delivery holds yet."""
    return hist.up_to_date_billing(_stored_history(spark, data_dir), ev.accepted_events(_decoded(spark, data_dir)))


def _without_newest(spark: SparkSession, data_dir: str) -> tuple[str | None, DataFrame, DataFrame]:
    """The newest delivery's path (None if there is none), all other lines, and its own lines."""
    raw = tables.raw_lines(spark, data_dir)
    try:
        path = dlv.newest_delivery_path(tables.landing_listing(spark, data_dir))
    except NoInputError:
        return None, raw, raw.limit(0)
    return path, raw.where(F.col("delivery") != path), dlv.delivery_lines(raw, path)


def incremental_report_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the newest delivery to both stored reports; its callers' minutes before and after.

    The stored reports are first made from all other deliveries.
    """
    root = run_dir(spark, "growing_reports")
    path, earlier, lines = _without_newest(spark, data_dir)
    before = upd.start_totals(spark, root, rec.typed_records(earlier))
    new = rec.typed_records(lines)
    after = before if path is None else upd.add_delivery(spark, root, path, new)
    return upd.billing_changes(spark, root, before, after, new)


def publish_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports without the newest delivery, then with it; what each version holds."""
    root = run_dir(spark, "report_versions")
    _, earlier, _ = _without_newest(spark, data_dir)
    runs = [upd.publish_reports(spark, root, rec.typed_records(lines)) for lines in (earlier, tables.raw_lines(spark, data_dir))]
    return upd.published_reports(spark, root, [version.number for version in runs])


def archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every landed line; per file the landed and archived lines. Fails when a file is incomplete."""
    root = run_dir(spark, "archive")
    raw = tables.raw_lines(spark, data_dir)
    archived = versions.read_table(spark, root, archive.archive_deliveries(spark, root, raw), "lines")
    comparison = archive.compare_archive(raw, tables.landing_listing(spark, data_dir), archived)
    # Stored, one row for each file: neither the check nor a later read compares all lines again.
    return archive.require_complete(stored(comparison, "archive-comparison"))


def live_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callers whose voice usage on a day differs between the live topic and the landed deliveries."""
    return live_billing_differences(_typed(spark, data_dir), ev.accepted_events(_decoded(spark, data_dir)))


# ------------------------------------------------------------------ events


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decode_messages(tables.topic_messages(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message as a typed event, partly decoded ones kept."""
    return ev.decode_events(tables.topic_messages(spark, data_dir))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded or carry no usable event time, with a reason.

    They are written to a dead-letter folder of this run and returned from it.
    """
    folder = f"{run_dir(spark, 'rejected_events')}/dead_letters"
    rejected = ev.rejected_events(_decoded(spark, data_dir))
    rejected.write.parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


def replay_deliveries_as_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record as a keyed JSON message for the event topic.

    The messages are published to a message folder of this run (the file form of
    the topic) and returned with the record they came from.
    """
    messages = ev.encode_events(_typed(spark, data_dir))
    folder = f"{run_dir(spark, 'replayed_events')}/topic"
    topic.publish_event_files(messages, folder, keep=["delivery", "line_no"])
    return spark.read.schema(messages.schema).parquet(folder)


def sliding_billing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice billing per caller in 5-minute windows sliding by 1 minute, nothing dropped."""
    return win.windowed_billing(_decoded(spark, data_dir))


def sliding_network_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower load and signal in 5-minute windows sliding by 1 minute, nothing dropped."""
    return win.windowed_network(_decoded(spark, data_dir))


def tumbling_billing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice billing per caller in non-overlapping 5-minute windows."""
    return win.windowed_billing(_decoded(spark, data_dir), slide=None)


def tumbling_network_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower load and signal in non-overlapping 5-minute windows."""
    return win.windowed_network(_decoded(spark, data_dir), slide=None)


def _batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with the 30-second micro-batch their broker time falls in."""
    return _decoded(spark, data_dir).withColumn("batch_id", win.trigger_batches())


def _streamed_windows(spark: SparkSession, data_dir: str, report: str, slide: str | None) -> DataFrame:
    """Read the topic's files as a stream, append the report's closed windows, return them.

    The watermark of each 30-second trigger is stored first: a stream that catches up takes
    many triggers' messages at once and would drop fewer late events than the live report.
    """
    root = run_dir(spark, f"stream_{report}")
    marks = win.batch_watermarks(win.report_input(_batched(spark, data_dir), report))
    marks.write.parquet(f"{root}/watermarks")
    messages = topic.read_message_files_stream(spark, _message_files(data_dir))
    windows = consumer.backfilled_windows(messages, spark.read.parquet(f"{root}/watermarks"), report, slide)
    query = consumer.append_to_parquet(windows, f"{root}/windows", f"{root}/checkpoint", available_now=True)
    consumer.run_until_caught_up({report: query})
    return spark.read.schema(windows.schema).parquet(f"{root}/windows")


def stream_billing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the real-time billing report appends over the whole topic (sliding windows)."""
    return _streamed_windows(spark, data_dir, "billing", WINDOW_SLIDE)


def stream_network_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the real-time network report appends over the whole topic (sliding windows)."""
    return _streamed_windows(spark, data_dir, "network", WINDOW_SLIDE)


def stream_tumbling_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the real-time billing report appends with tumbling windows."""
    return _streamed_windows(spark, data_dir, "billing", None)


def stream_tumbling_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the real-time network report appends with tumbling windows."""
    return _streamed_windows(spark, data_dir, "network", None)


def stream_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-window pairs each real-time report drops as late."""
    return win.late_drops_by_report(_batched(spark, data_dir))


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real-time report and 30-second micro-batch: watermark, events, late events, dropped pairs."""
    return win.batch_progress(_batched(spark, data_dir))


def stream_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter output after the whole topic is read as a stream.

    Runs the dead-letter query on the topic's message files until it has caught up,
    then returns the committed content of its folder.
    """
    folder = run_dir(spark, "dead_letters")
    messages = topic.read_message_files_stream(spark, _message_files(data_dir))
    query = consumer.append_to_parquet(
        consumer.dead_letter_stream(messages),
        f"{folder}/dead_letters",
        f"{folder}/checkpoint",
        available_now=True,
    )
    consumer.run_until_caught_up({"dead_letters": query})
    return consumer.committed(spark, f"{folder}/dead_letters")


# ------------------------------------------------------------------ batch run and outputs


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _cdr_raw_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/cdr_raw.parquet"


def batch_cdr_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gated batch run over every landed delivery.

    Validates, appends the quality report, and only with every check passing writes
    both reports, verifies them and records the run metrics. Returns the run's
    outcome row; a closed gate gives null metrics and writes no report. The reports
    take the place of the last ones, and the quality history grows.
    """
    out = _report_folders(spark).root
    return batch.run_batch(
        spark,
        tables.raw_lines(spark, data_dir),
        tables.landing_listing(spark, data_dir),
        out,
        run_time=_now(),
        source=_cdr_raw_path(data_dir),
        raise_on_block=False,
    )


def _write_both_reports(spark: SparkSession, data_dir: str, files: int | None = None) -> tuple[str, str, int]:
    start_ms = int(time.time() * 1000)
    folder = run_dir(spark, "reports")
    records = _typed(spark, data_dir)
    reports.write_report(rep.billing_report(records), f"{folder}/billing_report", files)
    reports.write_report(rep.network_health(records), f"{folder}/network_health", files)
    return f"{folder}/billing_report", f"{folder}/network_health", start_ms


def verify_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports with the gate off, then confirm this run committed them."""
    billing, network, start_ms = _write_both_reports(spark, data_dir)
    return batch.verify_outputs(spark, {"billing_report": billing, "network_health": network}, start_ms)


def report_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written billing report read back and sorted again (files promise no order)."""
    billing, _, _ = _write_both_reports(spark, data_dir)
    return reports.read_report(spark, billing).orderBy(*rep.billing_order())


def compacted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports written with at most four data files each; the billing rows read back."""
    billing, network, _ = _write_both_reports(spark, data_dir, files=4)
    for folder in (billing, network):
        if len(reports.data_files(spark, folder)) > 4:
            raise batch.OutputCheckError(f"{folder} holds more than 4 data files")
    return reports.read_report(spark, billing)


def quality_report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this validation run's results to the lasting quality history; returns the appended rows."""
    folders = _report_folders(spark)
    results = q.quality_results(tables.raw_lines(spark, data_dir), tables.landing_listing(spark, data_dir))
    return batch.write_quality_report(spark, results, folders, _now(), _cdr_raw_path(data_dir))


def write_cdr_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed record written as a new CSV delivery, read back as text cells."""
    folder = run_dir(spark, "landing")
    landing.write_delivery(_typed(spark, data_dir), folder, _now())
    return landing.read_landing(spark, folder, "cdr_*.csv").select(*RECORD_COLUMNS)


# ------------------------------------------------------------------ streaming consumer


def _message_files(data_dir: str) -> str:
    # A glob keeps the stream source to the message table's files inside the data folder.
    return f"{data_dir.rstrip('/')}/cdr_messages.parque[t]"


def stream_cdr_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer's billing, network, dead-letter and preview queries side by side over
    the whole topic until caught up; one row per output folder with the rows it committed."""
    root = run_dir(spark, "stream_reports")
    messages = topic.read_message_files_stream(spark, _message_files(data_dir))
    queries = consumer.start_reports(messages, root, dead_letters=True, with_preview=True, available_now=True)
    consumer.run_until_caught_up(queries)
    outputs = consumer.StreamOutputs(root)
    counts = [
        consumer.committed(spark, outputs.folder(name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.col("rows").cast("long")
        )
        for name in ("billing_realtime", "network_realtime", "dead_letters")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def stream_event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a few decoded events to the console, untruncated, and return them."""
    messages = topic.read_message_files_stream(spark, _message_files(data_dir))
    query = consumer.preview(ev.decode_messages(messages), available_now=True)
    query.awaitTermination()
    return ev.decode_events(tables.topic_messages(spark, data_dir)).limit(consumer.PREVIEW_ROWS)


def stream_clone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callers that start a voice call while another of theirs is under way at a different tower."""
    root = run_dir(spark, "clone_alerts")
    messages = topic.read_message_files_stream(spark, _message_files(data_dir))
    consumer.run_until_caught_up({"clone_alerts": clone_alerts.start_clone_alerts(messages, root, available_now=True)})
    return clone_alerts.published_alerts(spark, root)


def stream_tower_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each tower fell silent for over ten minutes, and when it came back."""
    root = run_dir(spark, "tower_outages")
    messages = topic.read_message_files_stream(spark, _message_files(data_dir))
    consumer.run_until_caught_up({"tower_outages": tower_outages.start_tower_outages(messages, root, available_now=True)})
    return tower_outages.published_changes(spark, root)
