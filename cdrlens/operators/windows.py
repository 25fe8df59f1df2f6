"""Event-time windowed reports, in batch and as a replay of the real-time job.

Windows are ``[start, start + size)`` aligned to the UTC epoch. With the default
5-minute size and 1-minute slide each event lies in five windows; with no slide
the windows tumble and each event lies in one.

The real-time job runs the same aggregates under a watermark in micro-batches.
:func:`replay_windows` computes exactly what that job appends, from the messages
and the micro-batch each one falls in, without running a stream: the watermark of
a batch is the latest event time of all earlier batches minus the delay, an event
adds only to the windows that end after its batch's watermark, and a window is
emitted once the final watermark reaches its end. This is how a topic's history is
backfilled or audited against the appended output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlens.operators.reports import billable_minutes, billing_measures, network_measures
from cdrlens.schema import REPORT_TRIGGER, VOICE, WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE
from cdrlens.session import stored

TIME = "event_timestamp"


def time_window(size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE, time_col: str = TIME) -> Column:
    """Epoch-aligned event-time windows; sliding when ``slide`` is given, else tumbling."""
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def billing_input(events: DataFrame) -> DataFrame:
    """Events that count for billing: voice calls with an event time."""
    return events.where((F.col("call_type") == VOICE) & F.col(TIME).isNotNull())


def network_input(events: DataFrame) -> DataFrame:
    """Events that count for network health: any call type, with an event time."""
    return events.where(F.col(TIME).isNotNull())


def billing_columns() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "caller_num",
        billable_minutes().alias("billable_minutes"),
        "total_calls",
    ]


def network_columns() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "tower_id",
        "traffic_load",
        "avg_signal_quality",
    ]


def report_input(events: DataFrame, report: str) -> DataFrame:
    """Events that count for the 'billing' or the 'network' report."""
    return billing_input(events) if report == "billing" else network_input(events)


def windowed_billing(events: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE) -> DataFrame:
    """Voice billing per window and caller over all events with an event time, none dropped.

    Window expansion happens before the partial aggregate, so each task sends one
    row per (window, caller) it saw rather than one per event and window.
    """
    return (
        billing_input(events)
        .groupBy(time_window(size, slide).alias("window"), "caller_num")
        .agg(*billing_measures())
        .select(*billing_columns())
    )


def windowed_network(events: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE) -> DataFrame:
    """Tower load and mean signal per window and tower over all events with an event time."""
    return (
        network_input(events)
        .groupBy(time_window(size, slide).alias("window"), "tower_id")
        .agg(*network_measures())
        .select(*network_columns())
    )


# ---------------------------------------------------------------- micro-batch replay


def trigger_batches(time_col: str = "broker_time", every: str = REPORT_TRIGGER) -> Column:
    """Micro-batch number of a message: which ``every``-long interval since the UTC epoch
    its broker time falls in."""
    seconds = _interval_seconds(every)
    broker_time = F.col(time_col).cast("timestamp")
    return F.floor(F.unix_micros(broker_time) / F.lit(seconds * 1_000_000)).cast("long")


def _interval_seconds(text: str) -> int:
    number, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(number) * scale


def batch_watermarks(events: DataFrame, batch_col: str = "batch_id", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per micro-batch: the watermark it runs under and the final watermark.

    One row per batch holding events. The running maximum is taken over this
    per-batch table, whose size is the number of batches (bounded by the time span
    covered, not by the number of events), so its single ordered window is cheap.
    """
    per_batch = events.groupBy(batch_col).agg(F.max(TIME).alias("_batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    delay_expr = F.expr(f"INTERVAL {delay}")
    return per_batch.select(
        batch_col,
        (F.max("_batch_max").over(earlier) - delay_expr).alias("_watermark"),
        (F.max("_batch_max").over(everything) - delay_expr).alias("_final_watermark"),
    )


def _expanded(events: DataFrame, batch_col: str, delay: str, size: str, slide: str | None) -> DataFrame:
    """Event-window pairs with the watermark of the event's batch attached.

    The per-batch table is small; the join is left to the planner, which
    broadcasts it when its measured size allows and shuffles on the batch otherwise.
    """
    marks = batch_watermarks(events, batch_col, delay)
    return (
        events.join(marks, batch_col)
        .withColumn("window", time_window(size, slide))
        .withColumn(
            "_late", F.coalesce(F.col("window.end") <= F.col("_watermark"), F.lit(False))
        )
    )


def replay_windows(
    events: DataFrame,
    report: str,
    batch_col: str = "batch_id",
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
) -> DataFrame:
    """The windows the real-time ``report`` ('billing' or 'network') appends, computed in batch.

    ``events`` are decoded events with a ``batch_col`` micro-batch number.
    """
    counted = report_input(events, report)
    pairs = _expanded(counted, batch_col, delay, size, slide).where(~F.col("_late"))
    key, measures, columns = (
        ("caller_num", billing_measures(), billing_columns())
        if report == "billing"
        else ("tower_id", network_measures(), network_columns())
    )
    return (
        pairs.groupBy("window", key)
        .agg(*measures, F.max("_final_watermark").alias("_final_watermark"))
        .where(F.col("window.end") <= F.col("_final_watermark"))
        .select(*columns)
    )


def late_drops(
    events: DataFrame,
    report: str,
    batch_col: str = "batch_id",
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
) -> DataFrame:
    """Event-window pairs the real-time ``report`` drops as late, and the events concerned.

    An event's windows end at ``e0, e0 + slide, ...`` where ``e0`` is the first
    slide boundary after its time, so the number it loses to a watermark is plain
    arithmetic on the event; no window expansion or per-event grouping is needed.
    """
    counted = report_input(events, report)
    slide_us = _interval_seconds(slide or size) * 1_000_000
    per_event = _interval_seconds(size) // _interval_seconds(slide or size)
    t = F.unix_micros(F.col(TIME))
    first_end = (F.floor(t / F.lit(slide_us)) + 1) * F.lit(slide_us)
    wm = F.unix_micros(F.col("_watermark"))
    dropped = F.when(wm.isNull() | (wm < first_end), F.lit(0)).otherwise(
        F.least(F.lit(per_event), F.floor((wm - first_end) / F.lit(slide_us)) + 1)
    )
    marked = counted.join(batch_watermarks(counted, batch_col, delay), batch_col).select(
        dropped.cast("long").alias("_dropped")
    )
    return marked.agg(
        F.lit(report).alias("report"),
        F.coalesce(F.sum("_dropped"), F.lit(0)).cast("long").alias("dropped_pairs"),
        F.count_if(F.col("_dropped") > 0).cast("long").alias("late_events"),
    )



def late_drops_by_report(
    events: DataFrame,
    batch_col: str = "batch_id",
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
) -> DataFrame:
    """:func:`late_drops` for the billing and the network report together.

    Both reports' per-batch watermarks come from one aggregation over the events
    (voice events only for billing, all events for network), and one join attaches
    them, so the topic is read twice instead of four times. One row per report.
    """
    timed = network_input(events)
    is_voice = F.col("call_type") == VOICE
    per_batch = timed.groupBy(batch_col).agg(
        F.max(F.when(is_voice, F.col(TIME))).alias("_billing_max"),
        F.max(TIME).alias("_network_max"),
    )
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    delay_expr = F.expr(f"INTERVAL {delay}")
    marks = stored(
        per_batch.select(
            batch_col,
            (F.max("_billing_max").over(earlier) - delay_expr).alias("_billing_wm"),
            (F.max("_network_max").over(earlier) - delay_expr).alias("_network_wm"),
        ),
        "watermarks",
    )
    slide_us = _interval_seconds(slide or size) * 1_000_000
    per_event = _interval_seconds(size) // _interval_seconds(slide or size)
    t = F.unix_micros(F.col(TIME))
    first_end = (F.floor(t / F.lit(slide_us)) + 1) * F.lit(slide_us)

    def dropped(mark: str) -> Column:
        wm = F.unix_micros(F.col(mark))
        return F.when(wm.isNull() | (wm < first_end), F.lit(0)).otherwise(
            F.least(F.lit(per_event), F.floor((wm - first_end) / F.lit(slide_us)) + 1)
        )

    marked = timed.join(marks, batch_col).select(
        F.when(is_voice, dropped("_billing_wm")).cast("long").alias("_billing"),
        dropped("_network_wm").cast("long").alias("_network"),
    )
    totals = marked.agg(
        F.coalesce(F.sum("_billing"), F.lit(0)).cast("long").alias("billing_pairs"),
        F.count_if(F.col("_billing") > 0).cast("long").alias("billing_events"),
        F.coalesce(F.sum("_network"), F.lit(0)).cast("long").alias("network_pairs"),
        F.count_if(F.col("_network") > 0).cast("long").alias("network_events"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("billing").alias("report"),
                    F.col("billing_pairs").alias("dropped_pairs"),
                    F.col("billing_events").alias("late_events"),
                ),
                F.struct(
                    F.lit("network").alias("report"),
                    F.col("network_pairs").alias("dropped_pairs"),
                    F.col("network_events").alias("late_events"),
                ),
            )
        )
    )



def batch_progress(
    events: DataFrame,
    batch_col: str = "batch_id",
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    every: str = REPORT_TRIGGER,
) -> DataFrame:
    """Per report and micro-batch: the watermark the batch ran under, its events, the
    events that lost at least one window as late, and the event-window pairs dropped.

    A monitoring view of the real-time reports computed from the topic: one pass for
    the per-batch watermarks, one join, and one aggregation per batch.
    """
    timed = network_input(events)
    is_voice = F.col("call_type") == VOICE
    per_batch = timed.groupBy(batch_col).agg(
        F.max(F.when(is_voice, F.col(TIME))).alias("_billing_max"),
        F.max(TIME).alias("_network_max"),
    )
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    delay_expr = F.expr(f"INTERVAL {delay}")
    marks = stored(
        per_batch.select(
            batch_col,
            (F.max("_billing_max").over(earlier) - delay_expr).alias("_billing_wm"),
            (F.max("_network_max").over(earlier) - delay_expr).alias("_network_wm"),
        ),
        "watermarks",
    )
    slide_us = _interval_seconds(slide or size) * 1_000_000
    per_event = _interval_seconds(size) // _interval_seconds(slide or size)
    t = F.unix_micros(F.col(TIME))
    first_end = (F.floor(t / F.lit(slide_us)) + 1) * F.lit(slide_us)

    def dropped(mark: str) -> Column:
        wm = F.unix_micros(F.col(mark))
        return F.when(wm.isNull() | (wm < first_end), F.lit(0)).otherwise(
            F.least(F.lit(per_event), F.floor((wm - first_end) / F.lit(slide_us)) + 1)
        )

    marked = timed.join(marks, batch_col).select(
        batch_col,
        "_billing_wm",
        "_network_wm",
        is_voice.alias("_voice"),
        F.when(is_voice, dropped("_billing_wm")).alias("_billing"),
        dropped("_network_wm").alias("_network"),
    )
    totals = marked.groupBy(batch_col, "_billing_wm", "_network_wm").agg(
        F.count_if("_voice").alias("billing_events"),
        F.count_if(F.col("_billing") > 0).alias("billing_late"),
        F.coalesce(F.sum("_billing"), F.lit(0)).alias("billing_pairs"),
        F.count(F.lit(1)).alias("network_events"),
        F.count_if(F.col("_network") > 0).alias("network_late"),
        F.coalesce(F.sum("_network"), F.lit(0)).alias("network_pairs"),
    )
    start = F.timestamp_seconds(F.col(batch_col) * F.lit(_interval_seconds(every)))

    def row(report: str) -> Column:
        return F.struct(
            F.lit(report).alias("report"),
            F.col(f"_{report}_wm").alias("watermark"),
            F.col(f"{report}_events").cast("long").alias("events"),
            F.col(f"{report}_late").cast("long").alias("late_events"),
            F.col(f"{report}_pairs").cast("long").alias("dropped_pairs"),
        )

    return totals.select(
        F.col(batch_col).alias("batch_id"), start.alias("batch_start"), F.inline(F.array(row("billing"), row("network")))
    ).select("report", "batch_id", "batch_start", "watermark", "events", "late_events", "dropped_pairs")


# ---------------------------------------------------------------- DuckDB SQL
# The windowed reports as their definitions state them, over a ``cdr_messages`` view.


def _window_sql(report: str, sliding: bool, replay: bool) -> str:
    from cdrlens.operators.events import decoded_events_sql

    voice = "AND call_type = 'VOICE'" if report == "billing" else ""
    if sliding:
        start = "make_timestamp((floor(epoch_us(event_timestamp) / 60000000)::BIGINT - i) * 60000000)"
        expand = ", range(5) r(i)"
    else:
        start = "make_timestamp(floor(epoch_us(event_timestamp) / 300000000)::BIGINT * 300000000)"
        expand = ""
    if report == "billing":
        measures = "caller_num, CAST(sum(duration_sec) AS DOUBLE) / 60 AS billable_minutes, count(call_id) AS total_calls"
        key = "caller_num"
    else:
        measures = "tower_id, count(call_id) AS traffic_load, avg(signal_strength)::DOUBLE AS avg_signal_quality"
        key = "tower_id"
    if not replay:
        return f"""WITH {decoded_events_sql()},
e AS (SELECT * FROM typed_events WHERE event_timestamp IS NOT NULL {voice}),
x AS (SELECT *, {start} AS ws FROM e{expand})
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, {measures}
FROM x GROUP BY ws, {key}
"""
    return f"""WITH {decoded_events_sql()},
e AS (SELECT *, floor(epoch_us(broker_time) / 30000000)::BIGINT AS b
      FROM typed_events WHERE event_timestamp IS NOT NULL {voice}),
pb AS (SELECT b, max(event_timestamp) AS m FROM e GROUP BY b),
wm AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm FROM pb),
x AS (SELECT e.*, wm.wm, {start} AS ws FROM e JOIN wm USING (b){expand})
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, {measures}
FROM x
WHERE (wm IS NULL OR ws + INTERVAL 5 MINUTE > wm)
  AND ws + INTERVAL 5 MINUTE <= (SELECT max(m) - INTERVAL 10 MINUTE FROM pb)
GROUP BY ws, {key}
"""


def _late_drops_sql() -> str:
    from cdrlens.operators.events import decoded_events_sql

    parts = []
    for report, voice in (("billing", "AND call_type = 'VOICE'"), ("network", "")):
        parts.append(f"""
SELECT '{report}' AS report, coalesce(sum(dropped), 0)::BIGINT AS dropped_pairs,
       (count(*) FILTER (WHERE dropped > 0))::BIGINT AS late_events
FROM (
  SELECT e.b, (SELECT count(*) FROM range(5) r(i)
               WHERE wm.wm IS NOT NULL
                 AND make_timestamp((floor(epoch_us(e.event_timestamp) / 60000000)::BIGINT - i) * 60000000)
                     + INTERVAL 5 MINUTE <= wm.wm) AS dropped
  FROM (SELECT *, floor(epoch_us(broker_time) / 30000000)::BIGINT AS b
        FROM typed_events WHERE event_timestamp IS NOT NULL {voice}) e
  JOIN (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm
        FROM (SELECT floor(epoch_us(broker_time) / 30000000)::BIGINT AS b, max(event_timestamp) AS m
              FROM typed_events WHERE event_timestamp IS NOT NULL {voice} GROUP BY 1)) wm USING (b))""")
    return f"WITH {decoded_events_sql()} " + " UNION ALL ".join(parts)


SLIDING_BILLING_WINDOWS_SQL = _window_sql("billing", sliding=True, replay=False)
SLIDING_NETWORK_WINDOWS_SQL = _window_sql("network", sliding=True, replay=False)
TUMBLING_BILLING_WINDOWS_SQL = _window_sql("billing", sliding=False, replay=False)
TUMBLING_NETWORK_WINDOWS_SQL = _window_sql("network", sliding=False, replay=False)
STREAM_BILLING_WINDOWS_SQL = _window_sql("billing", sliding=True, replay=True)
STREAM_NETWORK_WINDOWS_SQL = _window_sql("network", sliding=True, replay=True)
STREAM_TUMBLING_BILLING_SQL = _window_sql("billing", sliding=False, replay=True)
STREAM_TUMBLING_NETWORK_SQL = _window_sql("network", sliding=False, replay=True)
STREAM_LATE_DROPS_SQL = _late_drops_sql()



def _batch_progress_sql() -> str:
    from cdrlens.operators.events import decoded_events_sql

    return f"""WITH {decoded_events_sql()},
e AS (SELECT *, floor(epoch_us(broker_time) / 30000000)::BIGINT AS b, call_type = 'VOICE' AS voice
      FROM typed_events WHERE event_timestamp IS NOT NULL),
pb AS (SELECT b, max(CASE WHEN voice THEN event_timestamp END) AS bm, max(event_timestamp) AS nm FROM e GROUP BY b),
wm AS (SELECT b,
              max(bm) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS bwm,
              max(nm) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS nwm
       FROM pb),
d AS (
  SELECT e.b, e.voice, wm.bwm, wm.nwm,
         (SELECT count(*) FROM range(5) r(i) WHERE wm.bwm IS NOT NULL
            AND make_timestamp((floor(epoch_us(e.event_timestamp) / 60000000)::BIGINT - i) * 60000000)
                + INTERVAL 5 MINUTE <= wm.bwm) AS bd,
         (SELECT count(*) FROM range(5) r(i) WHERE wm.nwm IS NOT NULL
            AND make_timestamp((floor(epoch_us(e.event_timestamp) / 60000000)::BIGINT - i) * 60000000)
                + INTERVAL 5 MINUTE <= wm.nwm) AS nd
  FROM e JOIN wm USING (b))
SELECT 'billing' AS report, b AS batch_id, make_timestamp(b * 30000000) AS batch_start, bwm AS watermark,
       (count(*) FILTER (WHERE voice))::BIGINT AS events,
       (count(*) FILTER (WHERE voice AND bd > 0))::BIGINT AS late_events,
       coalesce(sum(CASE WHEN voice THEN bd END), 0)::BIGINT AS dropped_pairs
FROM d GROUP BY b, bwm
UNION ALL
SELECT 'network', b, make_timestamp(b * 30000000), nwm, count(*)::BIGINT,
       (count(*) FILTER (WHERE nd > 0))::BIGINT, coalesce(sum(nd), 0)::BIGINT
FROM d GROUP BY b, nwm
"""


STREAM_BATCH_PROGRESS_SQL = _batch_progress_sql()
