"""Typed call records from raw landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens.functions import integer_text, timestamp_text
from cdrlens.schema import VOICE


class NoInputError(RuntimeError):
    """No delivery file matched the input pattern."""


class NoRowsError(RuntimeError):
    """The input files hold no data line."""


def typed_records(raw: DataFrame) -> DataFrame:
    """Type raw lines without guessing.

    Text columns are copied unchanged (no trimming, case change or normalisation).
    ``duration_sec`` and ``signal_strength`` become integers only for integer text
    that fits 32 bits; ``timestamp`` becomes a timestamp only for the accepted
    calendar-time shapes. Anything else is null. One narrow projection: no shuffle.
    """
    return raw.select(
        "delivery",
        "line_no",
        "call_id",
        "caller_num",
        "receiver_num",
        "call_type",
        integer_text("duration_sec").alias("duration_sec"),
        timestamp_text("timestamp").alias("timestamp"),
        "tower_id",
        integer_text("signal_strength").alias("signal_strength"),
    )


def voice_calls(records: DataFrame) -> DataFrame:
    """Records whose call_type is exactly 'VOICE' (case-sensitive, untrimmed; nulls dropped)."""
    return records.where(F.col("call_type") == VOICE)


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Fail before any write when the input has no rows (reads at most one row)."""
    if df.isEmpty():
        raise NoRowsError(f"no rows: {what} holds no data line")
    return df


def typed_records_sql(source: str = "cdr_raw") -> str:
    """DuckDB SQL for the typed records of a raw-lines relation, used to test typed_records."""
    return _TYPED_RECORDS_TEMPLATE.replace("__SOURCE__", source)


_TYPED_RECORDS_TEMPLATE = r"""
SELECT delivery, line_no, call_id, caller_num, receiver_num, call_type,
       CASE WHEN regexp_full_match(duration_sec, '-?[0-9]+')
            THEN TRY_CAST(duration_sec AS INTEGER) END AS duration_sec,
       CASE WHEN regexp_full_match("timestamp",
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS "timestamp",
       tower_id,
       CASE WHEN regexp_full_match(signal_strength, '-?[0-9]+')
            THEN TRY_CAST(signal_strength AS INTEGER) END AS signal_strength
FROM __SOURCE__
"""
TYPED_RECORDS_SQL = typed_records_sql("cdr_raw")

# DuckDB SQL for voice_calls.
VOICE_CALLS_SQL = f"""
SELECT * FROM ({TYPED_RECORDS_SQL}) typed WHERE call_type = 'VOICE'
"""
