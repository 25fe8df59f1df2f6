"""Comparing tables: the live topic with the landed deliveries, and copies with their originals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens.operators.events import DECODE_EVENTS_SQL, REJECTED_EVENTS_SQL
from cdrlens.operators.records import TYPED_RECORDS_SQL, voice_calls


def line_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, with ``surplus``: left copies minus right ones.

    Nulls equal nulls. Copies are counted before the shuffle, so repeated rows are not paired.
    """
    columns = left.columns
    both = left.withColumn("surplus", F.lit(1)).unionByName(right.select(columns).withColumn("surplus", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def _daily_usage(calls: DataFrame, time: str, side: str) -> DataFrame:
    """Calls and seconds per day and caller, each call once with its largest duration."""
    known = voice_calls(calls).select("call_id", "caller_num", F.to_date(time).alias("call_date"), "duration_sec").dropna(
        subset=["call_id", "caller_num", "call_date"]
    )
    once = known.groupBy("call_id", "caller_num", "call_date").agg(F.max(F.coalesce("duration_sec", F.lit(0))).alias("seconds"))
    return once.groupBy("call_date", "caller_num").agg(F.count("*").alias(f"{side}_calls"), F.sum("seconds").alias(f"{side}_seconds"))


def live_billing_differences(records: DataFrame, events: DataFrame) -> DataFrame:
    """Callers whose voice usage on a day differs between landed ``records`` and accepted live ``events``.

    Only days on which both sides have a call are compared. A side without calls of a caller has 0.
    """
    landed, streamed = _daily_usage(records, "timestamp", "landed"), _daily_usage(events, "event_timestamp", "streamed")
    # Few rows: one for each day.
    days = landed.select("call_date").distinct().intersect(streamed.select("call_date").distinct())
    both = landed.join(streamed, ["call_date", "caller_num"], "full").join(days, "call_date", "left_semi")
    names = ["landed_calls", "streamed_calls", "landed_seconds", "streamed_seconds"]
    filled = both.select("call_date", "caller_num", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names])
    return filled.where("landed_calls <> streamed_calls OR landed_seconds <> streamed_seconds")


def _usage_sql(side: str, source: str, time: str) -> str:
    return f"""
SELECT call_date, caller_num, count(*) AS {side}_calls, CAST(sum(seconds) AS BIGINT) AS {side}_seconds FROM (
  SELECT call_id, caller_num, CAST("{time}" AS DATE) AS call_date, max(coalesce(duration_sec, 0)) AS seconds
  FROM ({source}) calls
  WHERE call_type = 'VOICE' AND call_id IS NOT NULL AND caller_num IS NOT NULL AND "{time}" IS NOT NULL
  GROUP BY ALL) once
GROUP BY ALL"""


# DuckDB SQL over ``cdr_raw`` and ``cdr_messages`` views.
LIVE_BILLING_DIFFERENCES_SQL = f"""
WITH rejected AS ({REJECTED_EVENTS_SQL}),
accepted AS (SELECT * FROM ({DECODE_EVENTS_SQL}) e ANTI JOIN rejected USING (kafka_partition, kafka_offset)),
landed AS ({_usage_sql("landed", TYPED_RECORDS_SQL, "timestamp")}),
streamed AS ({_usage_sql("streamed", "SELECT * FROM accepted", "event_timestamp")})
SELECT call_date, caller_num,
       coalesce(landed_calls, 0) AS landed_calls, coalesce(streamed_calls, 0) AS streamed_calls,
       coalesce(landed_seconds, 0) AS landed_seconds, coalesce(streamed_seconds, 0) AS streamed_seconds
FROM landed FULL JOIN streamed USING (call_date, caller_num)
WHERE call_date IN (SELECT call_date FROM landed) AND call_date IN (SELECT call_date FROM streamed)
  AND (coalesce(landed_calls, 0) <> coalesce(streamed_calls, 0) OR coalesce(landed_seconds, 0) <> coalesce(streamed_seconds, 0))
"""
