"""Text rules as built-in Spark column expressions (no Python UDFs).

Raw deliveries carry every cell as text. These expressions decide what counts as
an integer, a call time or a phone number. Patterns end in ``\\z`` because Java's
``$`` also matches before a trailing newline, and use ``[0-9]`` so that other
digit scripts never pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdrlens.schema import PHONE_PATTERN

# Optional '-' then ASCII digits, the whole text.
INTEGER_TEXT = r"^-?[0-9]+\z"
# 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss[.f{1,6}]' or a bare 'yyyy-MM-dd'.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
)
# ISO 8601 event time: 'yyyy-MM-ddTHH:mm:ss' with an optional fraction of up to 6 digits.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column) -> Column:
    """True when the text is an optional '-' and ASCII digits only; null for null."""
    return _col(c).rlike(INTEGER_TEXT)


def integer_text(c: str | Column) -> Column:
    """The text as a 32-bit integer when it is integer text that fits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def whole_in_range(c: str | Column, lo: int, hi: int) -> Column:
    """True when the text is integer text with a value in [lo, hi]; null for null text.

    The value is read as a 64-bit integer so that out-of-range text is judged by its
    value; text too long even for that is out of range too.
    """
    c = _col(c)
    value = c.try_cast("long")
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.coalesce(c.rlike(INTEGER_TEXT) & value.between(lo, hi), F.lit(False))
    )


def is_timestamp_text(c: str | Column) -> Column:
    """True when the text is a real calendar time in one of the accepted shapes."""
    c = _col(c)
    return c.rlike(TIMESTAMP_TEXT) & c.try_cast("timestamp").isNotNull()


def timestamp_text(c: str | Column) -> Column:
    """The text as a timestamp (read in the session time zone, UTC for these jobs), else null.

    The shape is checked first, because a bare cast also accepts forms such as a
    lone year; the cast then rejects impossible dates and times.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp"))


def iso_event_time(c: str | Column) -> Column:
    """Event time text 'yyyy-MM-ddTHH:mm:ss[.ffffff]' as a timestamp, else null."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_TEXT), c.try_cast("timestamp"))


def valid_phone(c: str | Column) -> Column:
    """True only for '+947' and eight ASCII digits; null text is invalid (False)."""
    return F.coalesce(_col(c).rlike(PHONE_PATTERN), F.lit(False))
