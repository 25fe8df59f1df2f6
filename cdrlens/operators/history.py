"""The clean call history: every call once, in its newest usable record, and what is billed from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlens.functions import timestamp_text, valid_phone
from cdrlens.operators import quality as q
from cdrlens.operators.deliveries import file_name
from cdrlens.operators.events import DECODE_EVENTS_SQL, REJECTED_EVENTS_SQL
from cdrlens.operators.records import TYPED_RECORDS_SQL, typed_records
from cdrlens.operators.reports import billable_minutes
from cdrlens.schema import DELIVERY_NAME_PATTERN, DURATION_RANGE, TYPED_SCHEMA, VOICE

HISTORY_COLUMNS = TYPED_SCHEMA.fieldNames()


def unusable_reasons() -> Column:
    """Why a raw record can't enter the history, in check order; empty for a usable record.

    These are the row-level checks that need no other record, and a call time that can't be read.
    """
    checks = {
        "NULL Check": q.any_null(),
        "Phone Format": q.bad_phone(),
        "Call Type": q.bad_call_type(),
        "Duration": q.bad_duration(),
        "Signal Strength": q.bad_signal(),
        "Timestamp Format": timestamp_text("timestamp").isNull() & F.col("timestamp").isNotNull(),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks.items()]))


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Unusable records as they landed, with every reason."""
    return raw.withColumn("reasons", unusable_reasons()).where(F.size("reasons") > 0)


def with_version(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Records with ``version``, a struct that is greatest for the record to keep of one call.

    Deliveries go before resent and other files, so a resend never undoes a correction. Then the
    file modified last wins (an unlisted one is the oldest), then the greatest path and line number.
    """
    times = listing.groupBy(F.col("file_path").alias("delivery")).agg(F.max("modified_at").alias("modified_at"))
    own = F.coalesce(file_name("delivery").rlike(DELIVERY_NAME_PATTERN), F.lit(False)).alias("own")
    return records.join(times, "delivery", "left").withColumn("version", F.struct(own, "modified_at", "delivery", "line_no"))


def latest_records(records: DataFrame, listing: DataFrame) -> DataFrame:
    """One record per ``call_id``: the one with the greatest version.

    An ordered maximum folds repeated records before the shuffle, so a call landed any number of
    times costs one row per task.
    """
    others = [name for name in records.columns if name not in ("delivery", "line_no", "call_id")]
    newest = F.max(F.struct("version", *others)).alias("newest")
    kept = with_version(records, listing).groupBy("call_id").agg(newest)
    place = {"delivery": "newest.version.delivery", "line_no": "newest.version.line_no", "call_id": "call_id"}
    return kept.select(*[F.col(place.get(name, f"newest.{name}")).alias(name) for name in records.columns])


def call_history(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Every landed call once, as the typed record of its newest usable version."""
    usable = raw.where(F.size(unusable_reasons()) == 0)
    return latest_records(typed_records(usable), listing)


def call_month() -> Column:
    """The first day of the month (UTC) in which a call was made."""
    return F.trunc("timestamp", "month").alias("month")


def monthly_statements(history: DataFrame) -> DataFrame:
    """Per month and caller: voice calls, billable minutes, messages and data sessions.

    Only voice calls are billed. A call belongs to the month it was made in.
    """
    of_type = lambda kind: F.col("call_type") == kind
    seconds = F.coalesce(F.sum(F.when(of_type("VOICE"), F.col("duration_sec"))), F.lit(0))
    return history.groupBy(call_month(), "caller_num").agg(
        F.count_if(of_type("VOICE")).alias("voice_calls"),
        billable_minutes(seconds).alias("billable_minutes"),
        F.count_if(of_type("SMS")).alias("sms_count"),
        F.count_if(of_type("DATA")).alias("data_sessions"),
    )


# DuckDB SQL over ``cdr_raw`` and ``landing_files`` views: one version of each call, by rank.
CALL_HISTORY_SQL = rf"""
WITH typed AS ({TYPED_RECORDS_SQL}),
usable AS (
  SELECT * FROM typed
  WHERE call_id IS NOT NULL AND tower_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND coalesce(regexp_full_match(caller_num, '\+947[0-9]{{8}}') AND regexp_full_match(receiver_num, '\+947[0-9]{{8}}'), false)
    AND coalesce(call_type IN ('VOICE', 'SMS', 'DATA') AND duration_sec BETWEEN 0 AND 7200 AND signal_strength BETWEEN 1 AND 5, false)),
files AS (SELECT file_path, max(modified_at) AS modified_at FROM landing_files GROUP BY file_path),
ranked AS (
  SELECT usable.*, row_number() OVER (
    PARTITION BY call_id
    ORDER BY coalesce(regexp_full_match(parse_filename(delivery), 'cdr_.*\.csv'), false) DESC,
             modified_at DESC NULLS LAST, delivery DESC, line_no DESC) AS place
  FROM usable LEFT JOIN files ON file_path = delivery)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
"""

MONTHLY_STATEMENTS_SQL = f"""
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, caller_num,
       count(*) FILTER (WHERE call_type = 'VOICE') AS voice_calls,
       CAST(coalesce(sum(duration_sec) FILTER (WHERE call_type = 'VOICE'), 0) AS DOUBLE) / 60 AS billable_minutes,
       count(*) FILTER (WHERE call_type = 'SMS') AS sms_count,
       count(*) FILTER (WHERE call_type = 'DATA') AS data_sessions
FROM ({CALL_HISTORY_SQL}) history
GROUP BY ALL
"""


# ---------------------------------------------------------------- repairs of notation

# First code points of the decimal digits 0 to 9 in Unicode's basic plane, beside ASCII.
DIGIT_ZEROS = [
    0x0660, 0x06F0, 0x07C0, 0x0966, 0x09E6, 0x0A66, 0x0AE6, 0x0B66, 0x0BE6, 0x0C66, 0x0CE6, 0x0D66, 0x0DE6, 0x0E50, 0x0ED0, 0x0F20, 0x1040, 0x1090,
    0x17E0, 0x1810, 0x1946, 0x19D0, 0x1A80, 0x1A90, 0x1B50, 0x1BB0, 0x1C40, 0x1C50, 0xA620, 0xA8D0, 0xA900, 0xA9D0, 0xA9F0, 0xAA50, 0xABF0, 0xFF10,
]
DIGITS = "".join(chr(zero + i) for zero in DIGIT_ZEROS for i in range(10))


def _repaired_phone(name: str) -> Column:
    bare = F.translate(F.replace(name, F.lit(" ")), DIGITS, "0123456789" * len(DIGIT_ZEROS))
    return F.when(bare.rlike(r"^947[0-9]{8}\z"), F.concat(F.lit("+"), bare)).otherwise(bare)


def _repaired_number(name: str) -> Column:
    return F.regexp_replace(name, r"\.0+\z", "")


def _repaired_time(name: str) -> Column:
    written = F.col(name).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z")
    iso = F.regexp_replace(name, r"^(..)/(..)/(....) (.....)\z", "$3-$2-$1 $4:00")
    return F.when(written & timestamp_text(iso).isNotNull(), iso).otherwise(F.col(name))


def repaired_notation(raw: DataFrame) -> DataFrame:
    """Raw records with their notation put right, and ``repaired_columns``: what changed, in table order.

    Phone numbers lose spaces, get ASCII digits and a leading ``+``; call types lose outer spaces
    and small letters; whole numbers lose a final point with zeros; day-first times are rewritten.
    """
    kind = F.translate(F.trim("call_type"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    repairs = {
        "caller_num": _repaired_phone("caller_num"),
        "receiver_num": _repaired_phone("receiver_num"),
        "call_type": kind,
        "duration_sec": _repaired_number("duration_sec"),
        "timestamp": _repaired_time("timestamp"),
        "signal_strength": _repaired_number("signal_strength"),
    }
    changed = F.array_compact(F.array(*[F.when(new != F.col(name), F.lit(name)) for name, new in repairs.items()]))
    return raw.withColumns({**repairs, "repaired_columns": changed})


def recovered_calls(quarantined: DataFrame, history: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calls that are usable once their notation is put right, and the quarantined records that are not.

    A call that ``history`` holds already is not recovered; its records leave the quarantine with neither.
    """
    repaired = repaired_notation(quarantined).withColumn("reasons", unusable_reasons())
    usable = repaired.where(F.size("reasons") == 0)
    typed = typed_records(usable).join(usable.select("delivery", "line_no", "repaired_columns").distinct(), ["delivery", "line_no"])
    new = typed.join(history.select("call_id"), "call_id", "left_anti")
    return latest_records(new.select(*HISTORY_COLUMNS, "repaired_columns"), listing), repaired.where(F.size("reasons") > 0)


# ---------------------------------------------------------------- what the history is used for


def tower_movements(history: DataFrame) -> DataFrame:
    """How often, and by how many callers, the way from one tower to another is taken between two records."""
    daily = history.select("caller_num", F.to_date("timestamp").alias("day"), F.struct("timestamp", "call_id", "tower_id").alias("record"))
    # A busy caller is spread over many tasks: records are compared within a day, then only each day's ends.
    within = Window.partitionBy("caller_num", "day").orderBy("record")
    steps = daily.select("caller_num", F.lag("record").over(within).alias("before"), F.col("record").alias("after"))
    ends = daily.groupBy("caller_num", "day").agg(F.min("record").alias("first"), F.max("record").alias("last"))
    across = Window.partitionBy("caller_num").orderBy("day")
    nights = ends.select("caller_num", F.lag("last").over(across).alias("before"), F.col("first").alias("after"))
    moves = steps.unionByName(nights).select("caller_num", F.col("before.tower_id").alias("from_tower"), F.col("after.tower_id").alias("to_tower"))
    # Counted per caller first, so callers are told apart without a second shuffle of every move.
    per_caller = moves.where("from_tower <> to_tower").groupBy("caller_num", "from_tower", "to_tower").agg(F.count("*").alias("n"))
    return per_caller.groupBy("from_tower", "to_tower").agg(F.sum("n").alias("moves"), F.count("*").alias("subscribers"))


def up_to_date_billing(history: DataFrame, events: DataFrame) -> DataFrame:
    """Voice usage per caller from the landed history and from accepted live ``events`` that no delivery holds yet."""
    usable = (F.col("call_type") == VOICE) & F.col("duration_sec").between(*DURATION_RANGE) & F.col("call_id").isNotNull()
    newest = F.max(F.struct("event_timestamp", "duration_sec", "caller_num")).alias("newest")
    live = events.where(usable & valid_phone("caller_num")).groupBy("call_id").agg(newest)
    # The landed record of a call is final, whatever its type.
    waiting = live.join(history.select("call_id"), "call_id", "left_anti")
    landed = history.where(F.col("call_type") == VOICE).select("caller_num", "duration_sec", F.lit(0).alias("live"))
    calls = landed.unionByName(waiting.select("newest.caller_num", "newest.duration_sec", F.lit(1).alias("live")))
    live_seconds = F.sum(F.col("duration_sec") * F.col("live"))
    return calls.groupBy("caller_num").agg(
        F.count("*").alias("total_calls"),
        billable_minutes(F.sum("duration_sec")).alias("billable_minutes"),
        F.sum(F.col("live").cast("long")).alias("live_calls"),
        billable_minutes(live_seconds).alias("live_minutes"),
    )


TOWER_MOVEMENTS_SQL = f"""
WITH steps AS (
  SELECT caller_num, tower_id AS to_tower, lag(tower_id) OVER (PARTITION BY caller_num ORDER BY "timestamp", call_id) AS from_tower
  FROM ({CALL_HISTORY_SQL}) history)
SELECT from_tower, to_tower, count(*) AS moves, count(DISTINCT caller_num) AS subscribers
FROM steps WHERE from_tower <> to_tower GROUP BY ALL
"""

UP_TO_DATE_BILLING_SQL = rf"""
WITH history AS ({CALL_HISTORY_SQL}),
rejected AS ({REJECTED_EVENTS_SQL}),
live AS (
  SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY event_timestamp DESC, duration_sec DESC, caller_num DESC) AS place
  FROM ({DECODE_EVENTS_SQL}) e ANTI JOIN rejected USING (kafka_partition, kafka_offset)
  WHERE call_type = 'VOICE' AND duration_sec BETWEEN 0 AND 7200 AND call_id IS NOT NULL AND regexp_full_match(caller_num, '\+947[0-9]{{8}}')),
calls AS (
  SELECT caller_num, duration_sec, 0 AS live FROM history WHERE call_type = 'VOICE'
  UNION ALL
  SELECT caller_num, duration_sec, 1 FROM live WHERE place = 1 AND call_id NOT IN (SELECT call_id FROM history))
SELECT caller_num, count(*) AS total_calls, CAST(sum(duration_sec) AS DOUBLE) / 60 AS billable_minutes,
       CAST(sum(live) AS BIGINT) AS live_calls, CAST(sum(live * duration_sec) AS DOUBLE) / 60 AS live_minutes
FROM calls GROUP BY caller_num
"""
