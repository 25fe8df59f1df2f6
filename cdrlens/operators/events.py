"""Call events on the topic: decoding, dead letters and encoding.

Messages carry a UTF-8 JSON object per call. Decoding is permissive like the
consumer's: a field of the wrong kind becomes null and the rest of the message is
kept. The parser's corrupt-record column tells those partly decoded messages
apart, so they can be routed to a dead-letter output with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlens.functions import iso_event_time
from cdrlens.schema import EVENT_FIELDS, EVENT_SCHEMA

CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_PARSE_OPTIONS = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT}
# Event and call times are written with microseconds and no zone.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

DECODED_COLUMNS = ["kafka_partition", "kafka_offset", *EVENT_FIELDS, "event_timestamp"]


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with the JSON value parsed; keeps the message columns."""
    text = F.col("value").cast("string")
    # A parser stops at the end of the first object; as a list, text after it shows.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _JSON_OPTIONS)
    one_object = (F.size(listed) == 1) & listed[0].isNotNull()
    return messages.withColumn("_raw_value", text).withColumn(
        "_event", F.when(one_object, F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS))
    )


def _with_reason(parsed: DataFrame) -> DataFrame:
    event_ts = iso_event_time(F.col("_event.event_time"))
    malformed = F.col("value").isNotNull() & (
        F.col("_event").isNull() | F.col(f"_event.{CORRUPT}").isNotNull()
    )
    reason = F.when(malformed, F.lit("malformed")).when(event_ts.isNull(), F.lit("no_event_time"))
    return parsed.select(
        "*",
        *[F.col(f"_event.{f}").alias(f) for f in EVENT_FIELDS],
        event_ts.alias("event_timestamp"),
        reason.alias("_reason"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded, with the message columns and the internal ``_reason``
    (null for an accepted event) and ``_raw_value`` columns kept for routing."""
    return _with_reason(_parsed(messages)).drop("_event")


def decode_events(messages: DataFrame) -> DataFrame:
    """One typed event per message, redeliveries included, partly decoded rows kept.

    ``event_timestamp`` is ``event_time`` read as ISO 8601 'yyyy-MM-ddTHH:mm:ss'
    with up to six fraction digits (UTC), else null.
    """
    return decode_messages(messages).select(*DECODED_COLUMNS)


def accepted_events(decoded: DataFrame) -> DataFrame:
    """Decoded messages that are well formed and carry a usable event time."""
    return decoded.where(F.col("_reason").isNull())


def rejected_events(decoded: DataFrame) -> DataFrame:
    """Dead letters: messages that cannot be decoded ('malformed') or have no usable
    event time ('no_event_time'), with the value as UTF-8 text."""
    return decoded.where(F.col("_reason").isNotNull()).select(
        "kafka_partition",
        "kafka_offset",
        F.col("_raw_value").alias("raw_value"),
        F.col("_reason").alias("reason"),
    )


def _event_time_text(c: Column) -> Column:
    return F.date_format(c, EVENT_TIME_FORMAT)


def encode_events(records: DataFrame) -> DataFrame:
    """Typed records as keyed topic messages.

    key: ``tower_id`` as UTF-8, null when the tower is null or empty. value: a JSON
    object with all nine event fields, null fields written as JSON null, numbers
    as integers, and the call time as both ``timestamp`` and ``event_time`` with
    microseconds. Decoding the value gives the record back.
    """
    ts_text = _event_time_text(F.col("timestamp"))
    payload = F.struct(
        F.col("call_id"),
        F.col("caller_num"),
        F.col("receiver_num"),
        F.col("call_type"),
        F.col("duration_sec").cast("int").alias("duration_sec"),
        ts_text.alias("timestamp"),
        F.col("tower_id"),
        F.col("signal_strength").cast("int").alias("signal_strength"),
        ts_text.alias("event_time"),
    )
    key = F.when(F.col("tower_id").isNull() | (F.col("tower_id") == ""), F.lit(None).cast("binary")).otherwise(
        F.col("tower_id").cast("binary")
    )
    value = F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")
    return records.select("delivery", "line_no", key.alias("key"), value.alias("value"))


# ---------------------------------------------------------------- DuckDB SQL
# Decoding and routing as their definitions state them, over a ``cdr_messages`` view.

_INT_FIELDS = ["duration_sec", "signal_strength"]


def _sql_text(f: str) -> str:
    t = f"json_type(obj, '$.{f}')"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(obj, '$.{f}')"
        f" WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL"
        f" ELSE CAST(json_extract(obj, '$.{f}') AS VARCHAR) END"
    )


def _sql_int(f: str) -> str:
    t = f"json_type(obj, '$.{f}')"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(obj, '$.{f}') AS VARCHAR) AS INTEGER) END"


def _sql_bad_int(f: str) -> str:
    t = f"json_type(obj, '$.{f}')"
    return f"({t} IS NOT NULL AND {t} <> 'NULL' AND {_sql_int(f)} IS NULL)"


_DECODED_SQL_BODY = f"""
m AS (SELECT *, decode(value) AS txt FROM cdr_messages),
j AS (SELECT *, TRY_CAST(txt AS JSON) AS js FROM m),
o AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM j),
decoded AS (
  SELECT kafka_partition, kafka_offset, broker_time, txt AS raw_value,
         {_sql_text("call_id")} AS call_id, {_sql_text("caller_num")} AS caller_num,
         {_sql_text("receiver_num")} AS receiver_num, {_sql_text("call_type")} AS call_type,
         {_sql_int("duration_sec")} AS duration_sec, {_sql_text("timestamp")} AS "timestamp",
         {_sql_text("tower_id")} AS tower_id, {_sql_int("signal_strength")} AS signal_strength,
         {_sql_text("event_time")} AS event_time,
         value IS NOT NULL AND (obj IS NULL OR {" OR ".join(_sql_bad_int(f) for f in _INT_FIELDS)}) AS malformed
  FROM o),
typed_events AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                 THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_timestamp
  FROM decoded)
"""
DECODE_EVENTS_SQL = f"""WITH {_DECODED_SQL_BODY}
SELECT kafka_partition, kafka_offset, call_id, caller_num, receiver_num, call_type, duration_sec,
       "timestamp", tower_id, signal_strength, event_time, event_timestamp
FROM typed_events
"""
REJECTED_EVENTS_SQL = f"""WITH {_DECODED_SQL_BODY}
SELECT kafka_partition, kafka_offset, raw_value,
       CASE WHEN malformed THEN 'malformed' ELSE 'no_event_time' END AS reason
FROM typed_events WHERE malformed OR event_timestamp IS NULL
"""


def decoded_events_sql() -> str:
    """The ``WITH`` body defining ``typed_events`` (decoded messages with broker_time)."""
    return _DECODED_SQL_BODY
