import os
import tempfile

import pytest

from cdrlens.schema import RAW_SCHEMA
from cdrlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="cdrlens-tests-")
    session = build_session(
        "cdrlens-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoint,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cdrlens-test-")


def raw_frame(spark, rows, delivery="raw/cdr_test.csv"):
    """Landed lines from (call_id, caller, receiver, type, duration, timestamp, tower, signal) tuples."""
    data = [(delivery, i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


# Boundary and null cases, small enough to check by hand (made up for the tests).
BOUNDARY_ROWS = [
    ("a", "+94700000001", "+94700000009", "VOICE", "90", "2026-01-07 10:00:00", "TOWER_001", "1"),
    ("b", "+94700000001", "+94700000009", "VOICE", "7200", "2026-01-07 10:01:00", "TOWER_001", "5"),
    ("b", "+94700000002", "+94700000009", "VOICE", "7201", "2026-01-07 10:02:00", "TOWER_002", "6"),
    (None, "+94700000002", "94700000009", "VOICE", "-1", "2026-01-07 10:03:00", "TOWER_002", "0"),
    (None, None, "+94700000009", "VOICE", None, "2026-01-07 10:04:00", "TOWER_002", None),
    ("c", "+94700000003", "+94700000009", "SMS", "0", "2026-01-07 10:05:00", "TOWER_001", "3"),
    ("d", "+94700000003", "+94700000009", "DATA", "30", "2026-01-07 09:00:00", None, "4"),
    ("e", "+94700000004", "+94700000009", "voice", "60", "2026-01-07 10:06:00", "TOWER_003", "2"),
]

FULL_HEADER = "call_id,caller_num,receiver_num,call_type,duration_sec,timestamp,tower_id,signal_strength"


def listing_frame(spark, headers):
    """A landing listing from {path: header} (header None for a zero-byte file)."""
    import datetime as dt

    rows = [(p, dt.datetime(2026, 1, 7, 12, i), 100, h) for i, (p, h) in enumerate(headers.items())]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, size_bytes long, header string")
