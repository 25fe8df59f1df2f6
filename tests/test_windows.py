import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from cdrlens.operators import events as ev
from cdrlens.operators import windows as win
from cdrlens.sources import tables


def _decoded(spark, data_root, sf="sf0.001"):
    return ev.decode_messages(tables.topic_messages(spark, f"{data_root}/{sf}")).withColumn(
        "batch_id", win.trigger_batches()
    )


def test_sliding_is_five_times_tumbling(spark, data_root):
    decoded = _decoded(spark, data_root)
    slide = win.windowed_billing(decoded).groupBy("caller_num").agg(F.sum("total_calls").alias("s"))
    tumble = win.windowed_billing(decoded, slide=None).groupBy("caller_num").agg(F.sum("total_calls").alias("t"))
    joined = slide.join(tumble, slide["caller_num"].eqNullSafe(tumble["caller_num"]))
    assert joined.where(F.col("s") != F.col("t") * 5).count() == 0
    calls = win.billing_input(decoded).where(F.col("call_id").isNotNull()).count()
    assert tumble.agg(F.sum("t")).first()[0] == calls


def _brute_force(rows, report, slide_minutes):
    """Replay of the micro-batch rules in plain Python over collected events."""
    minute = dt.timedelta(minutes=1)
    delay = dt.timedelta(minutes=10)
    counted = [r for r in rows if r.event_timestamp is not None and (report == "network" or r.call_type == "VOICE")]
    batch_max = defaultdict(lambda: None)
    for r in counted:
        if batch_max[r.batch_id] is None or r.event_timestamp > batch_max[r.batch_id]:
            batch_max[r.batch_id] = r.event_timestamp
    marks, running = {}, None
    for b in sorted(batch_max):
        marks[b] = running - delay if running is not None else None
        running = batch_max[b] if running is None else max(running, batch_max[b])
    final = running - delay if running is not None else None
    groups = defaultdict(list)
    dropped, late = 0, 0
    epoch = dt.datetime(1970, 1, 1)
    for r in counted:
        step = slide_minutes * minute
        first_start = epoch + ((r.event_timestamp - epoch) // step) * step
        starts = [first_start - i * step for i in range(5 // slide_minutes)]
        lost = 0
        for s in starts:
            end = s + 5 * minute
            if marks[r.batch_id] is not None and end <= marks[r.batch_id]:
                lost += 1
                continue
            groups[(s, r.caller_num if report == "billing" else r.tower_id)].append(r)
        dropped += lost
        late += 1 if lost else 0
    out = {}
    for (s, key), members in groups.items():
        if s + 5 * minute <= final:
            calls = sum(1 for m in members if m.call_id is not None)
            if report == "billing":
                secs = [m.duration_sec for m in members if m.duration_sec is not None]
                out[(s, key)] = (sum(secs) / 60 if secs else None, calls)
            else:
                sig = [m.signal_strength for m in members if m.signal_strength is not None]
                out[(s, key)] = (calls, sum(sig) / len(sig) if sig else None)
    return out, (dropped, late)


def test_replay_matches_brute_force(spark, data_root):
    decoded = _decoded(spark, data_root)
    rows = decoded.select("batch_id", "event_timestamp", "call_type", "call_id", "caller_num", "tower_id",
                          "duration_sec", "signal_strength").collect()
    for report, key, measures in (
        ("billing", "caller_num", ("billable_minutes", "total_calls")),
        ("network", "tower_id", ("traffic_load", "avg_signal_quality")),
    ):
        for slide, minutes in (("1 minute", 1), (None, 5)):
            want, (dropped, late) = _brute_force(rows, report, minutes)
            got = {
                (r.window_start, r[key]): tuple(r[m] for m in measures)
                for r in win.replay_windows(decoded, report, slide=slide).collect()
            }
            assert got.keys() == want.keys()
            for k, v in want.items():
                assert got[k][0] == v[0] or abs(got[k][0] - v[0]) < 1e-9
                assert got[k][1] == v[1] or abs(got[k][1] - v[1]) < 1e-9
            if slide:
                drops = win.late_drops(decoded, report).first()
                assert (drops.dropped_pairs, drops.late_events) == (dropped, late)
                both = {r.report: (r.dropped_pairs, r.late_events) for r in win.late_drops_by_report(decoded).collect()}
                assert both[report] == (dropped, late)


def test_batch_progress_adds_up_to_late_drops(spark, data_root):
    decoded = _decoded(spark, data_root, "odd")
    totals = {r.report: (r.dropped_pairs, r.late_events) for r in win.late_drops_by_report(decoded).collect()}
    progress = win.batch_progress(decoded).groupBy("report").agg(
        F.sum("dropped_pairs").alias("p"), F.sum("late_events").alias("l"), F.sum("events").alias("e")
    )
    sums = {r.report: (r.p, r.l, r.e) for r in progress.collect()}
    assert {k: v[:2] for k, v in sums.items()} == totals
    assert sums["network"][2] == win.network_input(decoded).count()
    assert sums["billing"][2] == win.billing_input(decoded).count()
