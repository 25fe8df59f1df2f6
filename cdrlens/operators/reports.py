"""Batch reports: voice billing per caller, network health per tower, run metrics.

The same measure definitions feed the windowed reports, so batch and real time
agree: a call counts when its ``call_id`` is not null, seconds and signal are
summed or averaged over non-null values, nothing is deduplicated, and a null key
forms one group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlens.operators.records import TYPED_RECORDS_SQL, voice_calls
from cdrlens.schema import VOICE


def billing_measures() -> list[Column]:
    """Aggregates of the billing report: whole seconds summed, calls counted."""
    return [
        F.sum("duration_sec").alias("total_talk_seconds"),
        F.count("call_id").alias("total_calls"),
    ]


def network_measures() -> list[Column]:
    """Aggregates of the network report: calls counted, signal averaged."""
    return [
        F.count("call_id").alias("traffic_load"),
        F.avg("signal_strength").alias("avg_signal_quality"),
    ]


def billable_minutes(seconds: str | Column = "total_talk_seconds") -> Column:
    """Billed minutes: whole seconds divided by 60 after summing, as a double, no rounding."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return (seconds / F.lit(60)).cast("double")


def billing_order() -> list[Column]:
    """Billing report order: minutes descending with nulls last, ties by caller."""
    return [F.desc_nulls_last("billable_minutes"), F.asc_nulls_last("caller_num")]


def network_order() -> list[Column]:
    """Network report order: load descending, ties by tower with null last."""
    return [F.desc_nulls_last("traffic_load"), F.asc_nulls_last("tower_id")]


def billing_totals(records: DataFrame) -> DataFrame:
    """Per caller over voice records, unsorted.

    Partial aggregation runs before the shuffle, so a caller holding a large share
    of all records costs one row per map task, not one row per call.
    """
    return (
        voice_calls(records)
        .groupBy("caller_num")
        .agg(*billing_measures())
        .select(
            "caller_num",
            "total_talk_seconds",
            "total_calls",
            billable_minutes().alias("billable_minutes"),
        )
    )


def billing_report(records: DataFrame) -> DataFrame:
    """Voice billing per caller, by billable minutes descending, ties by caller."""
    return billing_totals(records).orderBy(*billing_order())


def network_totals(records: DataFrame) -> DataFrame:
    """Per tower over every record of any call type, unsorted."""
    return records.groupBy("tower_id").agg(*network_measures())


def network_health(records: DataFrame) -> DataFrame:
    """Tower load and mean signal, by load descending, ties by tower with null last."""
    return network_totals(records).orderBy(*network_order())


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    # ``top`` holds at most n rows, so a single-partition window over it is cheap.
    cols = top.columns
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_callers(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the billing report, ranked from 1.

    ``orderBy().limit(n)`` plans as a per-partition top-n, so only n rows per task
    move; the full report is never sorted.
    """
    return _ranked(billing_totals(records).orderBy(*billing_order()).limit(n), billing_order())


def top_towers(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the network report, ranked from 1."""
    return _ranked(network_totals(records).orderBy(*network_order()).limit(n), network_order())


def run_metrics(records: DataFrame) -> DataFrame:
    """The five summary metrics of a run, from the same per-caller and per-tower totals
    the reports use (:func:`combined_totals`), in one further aggregation.

    ``unique_customers`` and ``active_towers`` are the row counts of the billing and
    network reports (a null key counting once); minutes are summed in whole seconds
    and divided once, so the total does not depend on summation order.
    """
    combined = combined_totals(records)
    callers = (F.col("_set") == 1) & (F.col("_has_voice") == 1)
    towers = F.col("_set") == 2
    return combined.agg(
        F.coalesce(F.sum(F.when(towers, F.col("_rows"))), F.lit(0)).cast("long").alias("total_records_processed"),
        F.count_if(callers).cast("long").alias("unique_customers"),
        F.count_if(towers).cast("long").alias("active_towers"),
        F.coalesce(
            billable_minutes(F.sum(F.when(callers, F.col("total_talk_seconds")))), F.lit(0.0)
        ).alias("total_billable_minutes"),
        F.avg(F.when(towers, F.col("traffic_load"))).cast("double").alias("avg_traffic_per_tower"),
    )


def record_count(records: DataFrame) -> DataFrame:
    """One row, one column: the number of records."""
    return records.agg(F.count(F.lit(1)).cast("long").alias("n"))


def metrics_from_reports(count: DataFrame, billing: DataFrame, network: DataFrame) -> DataFrame:
    """The five run metrics from the record count and the written reports, as the
    batch run reads them back.

    Each input is small; the summaries are attached as scalar subqueries, so no
    join is planned.
    """
    billing_summary = billing.agg(F.count(F.lit(1)).alias("n"), F.sum("total_talk_seconds").alias("s"))
    network_summary = network.agg(F.count(F.lit(1)).alias("n"), F.avg("traffic_load").alias("a"))
    return count.select(
        F.col(count.columns[0]).cast("long").alias("total_records_processed"),
        billing_summary.select(F.col("n").cast("long")).scalar().alias("unique_customers"),
        network_summary.select(F.col("n").cast("long")).scalar().alias("active_towers"),
        F.coalesce(billable_minutes(billing_summary.select("s").scalar()), F.lit(0.0)).alias(
            "total_billable_minutes"
        ),
        network_summary.select(F.col("a").cast("double")).scalar().alias("avg_traffic_per_tower"),
    )


# DuckDB SQL over a ``cdr_raw`` view: the reports as their definitions state them.
BILLING_REPORT_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL})
SELECT caller_num, CAST(sum(duration_sec) AS BIGINT) AS total_talk_seconds,
       count(call_id) AS total_calls,
       CAST(sum(duration_sec) AS DOUBLE) / 60 AS billable_minutes
FROM typed WHERE call_type = 'VOICE'
GROUP BY caller_num
ORDER BY billable_minutes DESC NULLS LAST, caller_num ASC NULLS LAST
"""

NETWORK_HEALTH_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL})
SELECT tower_id, count(call_id) AS traffic_load,
       avg(signal_strength)::DOUBLE AS avg_signal_quality
FROM typed
GROUP BY tower_id
ORDER BY traffic_load DESC, tower_id ASC NULLS LAST
"""

TOP_CALLERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY billable_minutes DESC NULLS LAST, caller_num ASC NULLS LAST) AS INTEGER) AS rank,
       caller_num, total_talk_seconds, total_calls, billable_minutes
FROM ({BILLING_REPORT_SQL}) b
ORDER BY rank LIMIT 5
"""

TOP_TOWERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY traffic_load DESC, tower_id ASC NULLS LAST) AS INTEGER) AS rank,
       tower_id, traffic_load, avg_signal_quality
FROM ({NETWORK_HEALTH_SQL}) n
ORDER BY rank LIMIT 5
"""

RUN_METRICS_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL}),
billing AS (SELECT caller_num, sum(duration_sec) AS s FROM typed WHERE call_type = 'VOICE' GROUP BY caller_num),
network AS (SELECT tower_id, count(call_id) AS traffic_load FROM typed GROUP BY tower_id)
SELECT (SELECT count(*) FROM typed)::BIGINT AS total_records_processed,
       (SELECT count(*) FROM billing)::BIGINT AS unique_customers,
       (SELECT count(*) FROM network)::BIGINT AS active_towers,
       coalesce((SELECT CAST(sum(s) AS DOUBLE) FROM billing) / 60, 0.0) AS total_billable_minutes,
       (SELECT avg(traffic_load)::DOUBLE FROM network) AS avg_traffic_per_tower
"""


def tower_hourly_load(records: DataFrame) -> DataFrame:
    """Per tower and hour of the day (UTC) over records with a call time: calls and mean signal.

    A profile of when each tower is busiest; towers and hours are few, so partial
    aggregation leaves at most 24 rows per tower per task for the shuffle.
    """
    return (
        records.where(F.col("timestamp").isNotNull())
        .groupBy("tower_id", F.hour("timestamp").alias("hour"))
        .agg(*network_measures())
        .orderBy(F.asc_nulls_last("tower_id"), "hour")
    )


def combined_totals(records: DataFrame) -> DataFrame:
    """The billing and network reports from one pass over the records.

    One aggregation with two grouping sets (caller, tower) replaces two scans of
    the input: each record is expanded twice before the partial aggregate, and
    the shuffle carries only per-task partial rows. The billing side keeps callers
    with at least one voice record. The caller should persist the combined
    aggregate (its size is callers plus towers) when writing both reports.
    """
    is_voice = F.col("call_type") == VOICE
    combined = records.groupingSets([["caller_num"], ["tower_id"]], "caller_num", "tower_id").agg(
        F.grouping_id().alias("_set"),
        F.max(is_voice.cast("int")).alias("_has_voice"),
        F.sum(F.when(is_voice, F.col("duration_sec"))).alias("total_talk_seconds"),
        F.count(F.when(is_voice, F.col("call_id"))).alias("total_calls"),
        F.count("call_id").alias("traffic_load"),
        F.avg("signal_strength").alias("avg_signal_quality"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return combined


def combined_record_count(combined: DataFrame) -> DataFrame:
    """The number of records, from the tower side of :func:`combined_totals`."""
    return combined.where(F.col("_set") == 2).agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n"))


def split_reports(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Billing and network reports, sorted, from :func:`combined_totals`."""
    # grouping_id is 1 for the caller set (tower not grouped) and 2 for the tower set.
    billing = combined.where((F.col("_set") == 1) & (F.col("_has_voice") == 1)).select(
        "caller_num",
        "total_talk_seconds",
        "total_calls",
        billable_minutes().alias("billable_minutes"),
    )
    network = combined.where(F.col("_set") == 2).select("tower_id", "traffic_load", "avg_signal_quality")
    return billing.orderBy(*billing_order()), network.orderBy(*network_order())

TOWER_HOURLY_LOAD_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL})
SELECT tower_id, CAST(hour("timestamp") AS INTEGER) AS hour, count(call_id) AS traffic_load,
       avg(signal_strength)::DOUBLE AS avg_signal_quality
FROM typed WHERE "timestamp" IS NOT NULL
GROUP BY tower_id, hour("timestamp")
ORDER BY tower_id ASC NULLS LAST, hour
"""
