import re
import unicodedata
from datetime import datetime

import pytest

from cdrlens.operators import history as hist
from cdrlens.plans import landed


def repair(row):
    """One raw record with its notation put right, and the columns that changed."""
    new = dict(row)
    for name in ("caller_num", "receiver_num"):
        if row[name] is not None:
            text = "".join(str(unicodedata.decimal(c)) if c.isdecimal() else c for c in row[name].replace(" ", ""))
            new[name] = "+" + text if re.fullmatch("947[0-9]{8}", text) else text
    if row["call_type"] is not None:
        new["call_type"] = row["call_type"].strip(" ").upper()
    for name in ("duration_sec", "signal_strength"):
        if row[name] is not None:
            new[name] = re.sub(r"\.0+\Z", "", row[name])
    try:
        new["timestamp"] = datetime.strptime(row["timestamp"] or "", "%d/%m/%Y %H:%M").strftime("%Y-%m-%d %H:%M:00")
    except ValueError:
        pass
    return new, [name for name in row if new[name] != row[name]]


def usable(row):
    whole = lambda name, low, high: re.fullmatch("-?[0-9]+", row[name]) and low <= int(row[name]) <= high
    phones = all(re.fullmatch(r"\+947[0-9]{8}", row[name] or "") for name in ("caller_num", "receiver_num"))
    return (
        None not in row.values() and phones and row["call_type"] in ("VOICE", "SMS", "DATA") and whole("duration_sec", 0, 7200)
        and whole("signal_strength", 1, 5) and re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", row["timestamp"])
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_calls_equal_a_repair_row_by_row(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = [r.asDict() for r in landed.tables.raw_lines(spark, path).collect()]
    times = {r["file_path"]: r["modified_at"] for r in landed.tables.landing_listing(spark, path).orderBy("modified_at").collect()}
    known = {r["call_id"] for r in raw if usable(r)}
    newest = {}
    for row in raw:
        new, changed = repair(row)
        if usable(row) or not usable(new) or row["call_id"] in known:
            continue
        name, time = row["delivery"], times.get(row["delivery"])
        version = (bool(re.fullmatch(r"cdr_.*\.csv", name.rsplit("/", 1)[-1])), time is not None, time or 0, name, row["line_no"])
        newest[row["call_id"]] = max(newest.get(row["call_id"], ((False,),)), (version, changed, new), key=lambda v: v[0])
    found = landed.recovered_calls(spark, path).collect()
    assert found and {r.call_id: (r.delivery, r.line_no, r.caller_num, r.call_type, str(r.duration_sec), r.repaired_columns) for r in found} == {
        k: (v[0][3], v[0][4], v[2]["caller_num"], v[2]["call_type"], v[2]["duration_sec"], v[1]) for k, v in newest.items()
    }


def test_every_decimal_digit_of_the_basic_plane_is_known():
    assert sorted(hist.DIGITS) == [c for c in map(chr, range(128, 0xFFFF)) if c.isdecimal()]
