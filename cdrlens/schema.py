"""Names, types, rules and defaults shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight call record columns, in delivery order.
RECORD_COLUMNS = [
    "call_id",
    "caller_num",
    "receiver_num",
    "call_type",
    "duration_sec",
    "timestamp",
    "tower_id",
    "signal_strength",
]

# Landed line identity: the file a line came from and its data line number (header is line 0).
LINE_KEY = ["delivery", "line_no"]

# Raw landed lines: every record cell as text, null for an empty cell.
RAW_SCHEMA = T.StructType(
    [T.StructField("delivery", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS]
)

# Typed records: phone numbers stay text, numbers and times are typed, nothing is inferred.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("delivery", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("call_id", T.StringType()),
        T.StructField("caller_num", T.StringType()),
        T.StructField("receiver_num", T.StringType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("tower_id", T.StringType()),
        T.StructField("signal_strength", T.IntegerType()),
    ]
)

# Data quality rules of the default suite.
PHONE_PATTERN = r"^\+947[0-9]{8}\z"  # +947 and exactly eight ASCII digits, nothing else
VALID_CALL_TYPES = ["VOICE", "SMS", "DATA"]
NON_VOICE_CALL_TYPES = ["SMS", "DATA"]
DURATION_RANGE = (0, 7200)  # seconds, both ends allowed
SIGNAL_RANGE = (1, 5)  # bars, both ends allowed
VOICE = "VOICE"

# The seven default checks, in run order, with the record columns each one needs.
DEFAULT_CHECKS = [
    ("Schema", []),
    ("NULL Check", RECORD_COLUMNS),
    ("Uniqueness", ["call_id"]),
    ("Phone Format", ["caller_num", "receiver_num"]),
    ("Call Type", ["call_type"]),
    ("Duration", ["duration_sec"]),
    ("Signal Strength", ["signal_strength"]),
]
DEFAULT_CHECK_NAMES = [name for name, _ in DEFAULT_CHECKS]

# Row-level checks: the default checks that can be pinned on single records.
ROW_LEVEL_CHECKS = [
    "NULL Check",
    "Uniqueness",
    "Phone Format",
    "Call Type",
    "Duration",
    "Signal Strength",
]

# Delivery files: a delivery is named cdr_yyyyMMdd_HHmmss.csv.
DELIVERY_NAME_PATTERN = r"^cdr_.*\.csv\z"
DELIVERY_NAME_FORMAT = "cdr_%Y%m%d_%H%M%S.csv"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Report schemas, in column order.
BILLING_SCHEMA = T.StructType(
    [
        T.StructField("caller_num", T.StringType()),
        T.StructField("total_talk_seconds", T.LongType()),
        T.StructField("total_calls", T.LongType(), False),
        T.StructField("billable_minutes", T.DoubleType()),
    ]
)
NETWORK_SCHEMA = T.StructType(
    [
        T.StructField("tower_id", T.StringType()),
        T.StructField("traffic_load", T.LongType(), False),
        T.StructField("avg_signal_quality", T.DoubleType()),
    ]
)

# Event topic.
TOPIC = "cdr-events"
# Wire fields of one event, all nullable; unknown fields are ignored.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("caller_num", T.StringType()),
        T.StructField("receiver_num", T.StringType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("tower_id", T.StringType()),
        T.StructField("signal_strength", T.IntegerType()),
        T.StructField("event_time", T.StringType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

# Real-time report defaults: 5-minute windows sliding by 1 minute, 10-minute watermark,
# 30-second micro-batches for the reports and 10 seconds for the console preview.
WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 minutes"
REPORT_TRIGGER = "30 seconds"
PREVIEW_TRIGGER = "10 seconds"
PREVIEW_ROWS = 5
