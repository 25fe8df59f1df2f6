"""Column expressions for the text rules that every job shares."""

from cdrlens.functions.text_rules import (
    integer_text,
    is_integer_text,
    is_timestamp_text,
    iso_event_time,
    timestamp_text,
    valid_phone,
    whole_in_range,
)

__all__ = [
    "integer_text",
    "is_integer_text",
    "is_timestamp_text",
    "iso_event_time",
    "timestamp_text",
    "valid_phone",
    "whole_in_range",
]
