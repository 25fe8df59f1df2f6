import datetime as dt

from pyspark.sql import functions as F

from cdrlens.functions import integer_text, iso_event_time, timestamp_text, valid_phone, whole_in_range


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    values = ["12", "-1", "007", "12.5", "abc", "NA", " 12", "12\n", "", None, "99999999999", "١٢"]
    assert _apply(spark, values, integer_text) == [12, -1, 7, None, None, None, None, None, None, None, None, None]


def test_whole_in_range_treats_null_as_unknown(spark):
    values = ["0", "7200", "7201", "-1", "abc", None, "99999999999999999999999"]
    got = _apply(spark, values, lambda c: whole_in_range(c, 0, 7200))
    assert got == [True, True, False, False, False, None, False]


def test_timestamp_text_shapes(spark):
    values = [
        "2026-01-07 10:00:00",
        "2026-01-07T10:00:00",
        "2026-01-07T10:00:00.123456",
        "2026-01-07",
        "07/01/2026 10:00",
        "2026",
        "10:00:00",
        "2026-02-30 10:00:00",
        " 2026-01-07",
        "2026-01-07 10:00:00.5",
        None,
    ]
    got = _apply(spark, values, timestamp_text)
    assert got[:4] == [
        dt.datetime(2026, 1, 7, 10),
        dt.datetime(2026, 1, 7, 10),
        dt.datetime(2026, 1, 7, 10, 0, 0, 123456),
        dt.datetime(2026, 1, 7),
    ]
    assert got[4:] == [None] * 7


def test_event_time_requires_iso_t_form(spark):
    got = _apply(spark, ["2026-01-28T00:07:52.824896", "2026-01-28 00:07:52", "junk", None], iso_event_time)
    assert got == [dt.datetime(2026, 1, 28, 0, 7, 52, 824896), None, None, None]


def test_phone_format(spark):
    values = ["+94712345678", "94712345678", "+947 1234 5678", "+94712345678 ", "+947١٢٣٤٥٦٧٨", "INVALID", None, "+94712345678\n"]
    assert _apply(spark, values, valid_phone) == [True] + [False] * 7
