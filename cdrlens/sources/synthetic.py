"""Reproducible synthetic call records, generated in parallel.

Every field is drawn from a hash of (seed, field name, row id), so the records do
not depend on how many partitions generate them, and the same seed and time give
the same delivery again. The distributions are those of the simulated network:
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Simulated network: call mix (three parts voice to one part SMS and one part data),
# voice durations 5..1200 s (other types 0), call times within the 1440 minutes
# before the run, towers TOWER_001..TOWER_050, signal 1..5 bars, and numbers
# +947 followed by 10000000..99999999.
CALL_TYPE_CHOICES = ["VOICE", "VOICE", "VOICE", "SMS", "DATA"]
VOICE_SECONDS = (5, 1200)
LOOKBACK_MINUTES = 1440
TOWERS = 50
SIGNAL_BARS = (1, 5)
SUBSCRIBER_NUMBERS = (10000000, 99999999)
PHONE_PREFIX = "+947"


def _draw(seed: int, field: str, row: Column, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi] from the row id, stable across partitionings."""
    return F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(hi - lo + 1))


def _uuid4(seed: int, row: Column) -> Column:
    """A version-4 UUID laid out from an MD5 of the seed and row id."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def draw_records(
    ids: DataFrame,
    id_col: str,
    seed: int,
    now: Column,
    towers: int = TOWERS,
    lookback_minutes: int = LOOKBACK_MINUTES,
    extra: list[Column] | None = None,
) -> DataFrame:
    """The eight record fields drawn for each row of ``ids`` (plus ``extra`` columns).

    Call times lie a whole number of minutes, up to ``lookback_minutes``, before
    ``now``; with no lookback the call time is ``now`` itself.
    """
    row = F.col(id_col)
    kind = F.element_at(
        F.array(*[F.lit(c) for c in CALL_TYPE_CHOICES]), _draw(seed, "call_type", row, 1, len(CALL_TYPE_CHOICES)).cast("int")
    )
    if lookback_minutes:
        minutes_ago = _draw(seed, "minutes_ago", row, 0, lookback_minutes)
        call_time = now - F.make_dt_interval(mins=minutes_ago.cast("int"))
    else:
        call_time = now
    return ids.select(
        _uuid4(seed, row).alias("call_id"),
        F.concat(F.lit(PHONE_PREFIX), _draw(seed, "caller", row, *SUBSCRIBER_NUMBERS).cast("string")).alias("caller_num"),
        F.concat(F.lit(PHONE_PREFIX), _draw(seed, "receiver", row, *SUBSCRIBER_NUMBERS).cast("string")).alias(
            "receiver_num"
        ),
        kind.alias("call_type"),
        F.when(kind == "VOICE", _draw(seed, "duration", row, *VOICE_SECONDS)).otherwise(F.lit(0)).cast("int").alias(
            "duration_sec"
        ),
        call_time.alias("timestamp"),
        F.format_string("TOWER_%03d", _draw(seed, "tower", row, 1, towers).cast("int")).alias("tower_id"),
        _draw(seed, "signal", row, *SIGNAL_BARS).cast("int").alias("signal_strength"),
        *(extra or []),
    )


def generate_cdr(
    spark: SparkSession,
    rows: int = 5000,
    now: dt.datetime | None = None,
    seed: int = 42,
    towers: int = TOWERS,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` synthetic typed records over the day before ``now`` (whole seconds)."""
    now = (now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).replace(microsecond=0)
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    anchor = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return draw_records(ids, "id", seed, anchor, towers)
