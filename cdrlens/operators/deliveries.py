"""Delivery selection: the newest landed delivery file, as the validator reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens.operators.records import NoInputError, typed_records_sql
from cdrlens.schema import DELIVERY_NAME_PATTERN, RECORD_COLUMNS
from cdrlens.session import stored


def file_name(path: str = "file_path"):
    """The part of a path after the last '/'."""
    return F.element_at(F.split(F.col(path), "/", -1), -1)


def delivery_candidates(listing: DataFrame) -> DataFrame:
    """Listed files named exactly 'cdr_*.csv' (case-sensitive); resends and logs never match."""
    return listing.where(file_name().rlike(DELIVERY_NAME_PATTERN))


def newest_delivery_path(listing: DataFrame) -> str:
    """Path of the newest delivery: greatest modified_at, ties by greatest path.

    The listing holds one row per file; ``orderBy().first()`` plans as a top-1, and
    only the path comes back, so the record scan can push an equality filter down.
    """
    row = (
        delivery_candidates(listing)
        .orderBy(F.desc("modified_at"), F.desc("file_path"))
        .select("file_path")
        .first()
    )
    if row is None:
        raise NoInputError("no input: no delivery file matches cdr_*.csv")
    return row["file_path"]


def delivery_lines(raw: DataFrame, path: str) -> DataFrame:
    """The landed lines of one delivery file (a pushed-down equality filter)."""
    return raw.where(F.col("delivery") == F.lit(path))


def delivery_listing(listing: DataFrame, path: str) -> DataFrame:
    return listing.where(F.col("file_path") == F.lit(path))


# DuckDB SQL over ``landing_files`` and ``cdr_raw`` views: the newest delivery's lines.
NEWEST_DELIVERY_LINES_SQL = r"""
SELECT * FROM cdr_raw
WHERE delivery = (
  SELECT file_path FROM landing_files
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'cdr_.*\.csv')
  ORDER BY modified_at DESC, file_path DESC LIMIT 1)
"""
LATEST_DELIVERY_SQL = f"WITH newest AS ({NEWEST_DELIVERY_LINES_SQL}) {typed_records_sql('newest')}"
LATEST_DELIVERY_BILLING_SQL = f"""
WITH newest AS ({NEWEST_DELIVERY_LINES_SQL}), typed AS ({typed_records_sql('newest')})
SELECT caller_num, CAST(sum(duration_sec) AS BIGINT) AS total_talk_seconds, count(call_id) AS total_calls,
       CAST(sum(duration_sec) AS DOUBLE) / 60 AS billable_minutes
FROM typed WHERE call_type = 'VOICE' GROUP BY caller_num
ORDER BY billable_minutes DESC NULLS LAST, caller_num ASC NULLS LAST
"""
LATEST_DELIVERY_NETWORK_SQL = f"""
WITH newest AS ({NEWEST_DELIVERY_LINES_SQL}), typed AS ({typed_records_sql('newest')})
SELECT tower_id, count(call_id) AS traffic_load, avg(signal_strength)::DOUBLE AS avg_signal_quality
FROM typed GROUP BY tower_id
ORDER BY traffic_load DESC, tower_id ASC NULLS LAST
"""


def delivery_time(path: str = "delivery"):
    """The delivery time written in a delivery's name ('..._yyyyMMdd_HHmmss.csv'), else null."""
    stamp = F.regexp_extract(F.col(path), r"_([0-9]{8}_[0-9]{6})\.csv$", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss"))


def late_records_by_delivery(records: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Per delivery named with its time: records, timed records, records timed more than
    ``lateness_hours`` before the delivery, records timed after it, and the largest lag.

    One grouped pass; its partial aggregation keeps a large delivery to one row per task.
    """
    named = records.withColumn("_delivered", delivery_time()).where(F.col("_delivered").isNotNull())
    lag_seconds = F.unix_seconds(F.col("_delivered")) - F.unix_seconds(F.col("timestamp"))
    return (
        named.groupBy("delivery")
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.count("timestamp").cast("long").alias("timed"),
            F.count_if(lag_seconds > lateness_hours * 3600).cast("long").alias("late"),
            F.count_if(lag_seconds < 0).cast("long").alias("after_delivery"),
            (F.max(lag_seconds) / 3600.0).cast("double").alias("max_lag_hours"),
        )
    )


def resent_lines(raw: DataFrame) -> DataFrame:
    """Lines of resend files ('resend_*') and how many lines of other files carry exactly the
    same eight cells (nulls equal), with the first such file by name.

    Only records whose call_id occurs in a resend file are compared. They are first counted per
    distinct record and file, so each resent line meets one row, however many copies there are.
    """
    record = F.struct(*[F.col(c) for c in RECORD_COLUMNS]).alias("_record")
    resend = raw.where(file_name("delivery").startswith("resend_"))
    ids = stored(resend.select(F.col("call_id").alias("_id")).distinct(), "resent-ids")
    holders = (
        raw.join(ids, raw["call_id"].eqNullSafe(ids["_id"]), "left_semi")
        .groupBy(record, "delivery")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("_record").alias("_copy"))
        .agg(F.collect_list(F.struct("delivery", "n")).alias("_holders"))
    )
    lines = resend.select("delivery", "line_no", record)
    matched = lines.join(holders, lines["_record"].eqNullSafe(holders["_copy"]), "left")
    others = F.filter("_holders", lambda h: h["delivery"] != F.col("delivery"))
    return matched.select("delivery", "line_no", others.alias("_others")).select(
        "delivery",
        "line_no",
        F.aggregate("_others", F.lit(0).cast("long"), lambda total, h: total + h["n"]).alias("copies"),
        F.array_min(F.transform("_others", lambda h: h["delivery"])).alias("first_copy_in"),
    )


LATE_RECORDS_BY_DELIVERY_SQL = r"""
WITH typed AS (__TYPED__),
d AS (
  SELECT *, TRY_STRPTIME(regexp_extract(delivery, '_([0-9]{8}_[0-9]{6})\.csv$', 1), '%Y%m%d_%H%M%S') AS delivered
  FROM typed)
SELECT delivery, count(*)::BIGINT AS records, count("timestamp")::BIGINT AS timed,
       (count(*) FILTER (WHERE epoch(delivered) - epoch("timestamp") > 86400))::BIGINT AS late,
       (count(*) FILTER (WHERE epoch(delivered) - epoch("timestamp") < 0))::BIGINT AS after_delivery,
       (max(epoch(delivered) - epoch("timestamp")) / 3600.0)::DOUBLE AS max_lag_hours
FROM d WHERE delivered IS NOT NULL
GROUP BY delivery
""".replace("__TYPED__", typed_records_sql("cdr_raw"))

RESENT_LINES_SQL = r"""
WITH r AS (SELECT * FROM cdr_raw WHERE starts_with(regexp_extract(delivery, '[^/]*$'), 'resend_'))
SELECT r.delivery, r.line_no, count(o.delivery)::BIGINT AS copies, min(o.delivery) AS first_copy_in
FROM r LEFT JOIN cdr_raw o ON r.delivery <> o.delivery AND r.call_id IS NOT DISTINCT FROM o.call_id AND r.caller_num IS NOT DISTINCT FROM o.caller_num
  AND r.receiver_num IS NOT DISTINCT FROM o.receiver_num AND r.call_type IS NOT DISTINCT FROM o.call_type
  AND r.duration_sec IS NOT DISTINCT FROM o.duration_sec AND r."timestamp" IS NOT DISTINCT FROM o."timestamp"
  AND r.tower_id IS NOT DISTINCT FROM o.tower_id AND r.signal_strength IS NOT DISTINCT FROM o.signal_strength
GROUP BY r.delivery, r.line_no
"""
