"""The text rules agree with a plain-Python model on random and near-valid strings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cdrlens.functions import integer_text, timestamp_text, valid_phone, whole_in_range

ALPHABET = "0123456789-+ T:./\n٣a"
odd_text = st.text(alphabet=ALPHABET, max_size=22)
near_int = st.from_regex(r"\A-?[0-9]{1,12}\Z", fullmatch=True)
near_phone = st.from_regex(r"\A\+?947[0-9٣ ]{7,9}\Z", fullmatch=True)
near_time = st.from_regex(
    r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?)?\Z", fullmatch=True
)
values = st.lists(st.one_of(odd_text, near_int, near_phone, near_time, st.none()), min_size=1, max_size=60)


def model_int(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def model_phone(s):
    return s is not None and re.fullmatch(r"\+947[0-9]{8}", s) is not None


def model_time(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:( )|T)?(?:([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?", s)
    if not m:
        return None
    space, hh = m.group(4), m.group(5)
    has_time = hh is not None
    if has_time and space is None and "T" not in s:
        return None
    if not has_time and (space is not None or "T" in s):
        return None
    if space is not None and m.group(8) is not None:
        return None
    try:
        if not has_time:
            return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        frac = (m.group(8) or "").ljust(6, "0")
        return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(hh), int(m.group(6)), int(m.group(7)), int(frac or 0))
    except ValueError:
        return None


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values)
def test_rules_match_model(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(
        integer_text("v").alias("i"),
        valid_phone("v").alias("p"),
        timestamp_text("v").alias("t"),
        whole_in_range("v", 0, 7200).alias("r"),
    ).collect()
    for v, r in zip(vals, rows):
        assert r.i == model_int(v), v
        assert r.p == model_phone(v), v
        want_t = model_time(v)
        if want_t is not None and not (1 <= want_t.year <= 9999):
            continue
        assert r.t == want_t, v
        if v is None:
            assert r.r is None
        else:
            as_int = int(v) if re.fullmatch(r"-?[0-9]+", v) else None
            assert r.r == (as_int is not None and 0 <= as_int <= 7200), v
