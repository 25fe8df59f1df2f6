"""Data quality checks for landed call records.

Every check runs on the raw text of the landed lines, so a value that cannot be
typed is judged as written. Each check is a per-row predicate; the suite counts
all of them in one aggregation pass over the records, and a check fails on a
single violation. The checks treat nulls differently on purpose:

- NULL Check counts empty cells only (text such as 'NA' is a value).
- Uniqueness treats all null ids as one value.
- Phone Format and Call Type count null as a violation.
- Duration and Signal Strength let null pass, but any other non-integer text fails.

The Schema check reads the header line of each landed CSV file, because a column
missing from a header is invisible once the lines are in one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlens.functions import is_timestamp_text, timestamp_text, valid_phone, whole_in_range
from cdrlens.operators.records import typed_records_sql
from cdrlens.schema import (
    DEFAULT_CHECKS,
    DURATION_RANGE,
    NON_VOICE_CALL_TYPES,
    RECORD_COLUMNS,
    SIGNAL_RANGE,
    VALID_CALL_TYPES,
)


class QualityGateError(RuntimeError):
    """Raised when a default check fails; no report may be written."""


# ---------------------------------------------------------------- row predicates
# Each returns a non-null boolean: True when the row violates the rule.


def null_in(c: str) -> Column:
    return F.col(c).isNull()


def any_null() -> Column:
    out = F.lit(False)
    for c in RECORD_COLUMNS:
        out = out | F.col(c).isNull()
    return out


def bad_caller() -> Column:
    return ~valid_phone("caller_num")


def bad_receiver() -> Column:
    return ~valid_phone("receiver_num")


def bad_phone() -> Column:
    return bad_caller() | bad_receiver()


def bad_call_type() -> Column:
    return ~F.coalesce(F.col("call_type").isin(*VALID_CALL_TYPES), F.lit(False))


def bad_duration() -> Column:
    return F.coalesce(~whole_in_range("duration_sec", *DURATION_RANGE), F.lit(False))


def bad_signal() -> Column:
    return F.coalesce(~whole_in_range("signal_strength", *SIGNAL_RANGE), F.lit(False))


def bad_timestamp() -> Column:
    ts = F.col("timestamp")
    return ts.isNotNull() & ~F.coalesce(is_timestamp_text(ts), F.lit(False))


def bad_nonvoice_duration() -> Column:
    tested = F.coalesce(F.col("call_type").isin(*NON_VOICE_CALL_TYPES), F.lit(False))
    return tested & F.coalesce(~whole_in_range("duration_sec", 0, 0), F.lit(False))


def missing_tower() -> Column:
    return F.col("tower_id").isNull()


def _status(violations: Column) -> Column:
    return F.when(violations > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))


def _count(pred: Column) -> Column:
    return F.count_if(pred).cast("long")


def _duplicates() -> Column:
    """Rows after the first for each call_id value, all nulls being one value."""
    return (
        F.count(F.lit(1))
        - F.count_distinct("call_id")
        - F.coalesce(F.max(F.col("call_id").isNull().cast("int")), F.lit(0))
    ).cast("long")


# ---------------------------------------------------------------- single checks


def check_nulls(raw: DataFrame) -> DataFrame:
    """One row per record column: cells that are empty (null)."""
    counts = raw.agg(*[_count(null_in(c)).alias(c) for c in RECORD_COLUMNS])
    return counts.unpivot([], RECORD_COLUMNS, "column_name", "null_count")


def check_unique_call_id(raw: DataFrame) -> DataFrame:
    """Rows minus distinct call_id values (nulls equal each other); exact, so one shuffle on the id."""
    return raw.agg(_duplicates().alias("duplicates")).select(
        "duplicates", _status(F.col("duplicates")).alias("status")
    )


def check_phone_format(raw: DataFrame) -> DataFrame:
    """Callers and receivers that are not '+947' and eight ASCII digits (null is invalid)."""
    return raw.agg(
        _count(bad_caller()).alias("invalid_caller"),
        _count(bad_receiver()).alias("invalid_receiver"),
    ).select(
        "invalid_caller",
        "invalid_receiver",
        _status(F.col("invalid_caller") + F.col("invalid_receiver")).alias("status"),
    )


def _one_count(raw: DataFrame, pred: Column, name: str) -> DataFrame:
    return raw.agg(_count(pred).alias(name)).select(name, _status(F.col(name)).alias("status"))


def check_call_type(raw: DataFrame) -> DataFrame:
    """call_type null or not exactly VOICE, SMS or DATA."""
    return _one_count(raw, bad_call_type(), "invalid_types")


def check_duration_range(raw: DataFrame) -> DataFrame:
    """Non-null duration that is not integer text from 0 to 7200."""
    return _one_count(raw, bad_duration(), "out_of_range")


def check_signal_range(raw: DataFrame) -> DataFrame:
    """Non-null signal that is not integer text from 1 to 5."""
    return _one_count(raw, bad_signal(), "out_of_range")


def check_timestamp_format(raw: DataFrame) -> DataFrame:
    """Non-null call time that is not a real calendar time in an accepted shape."""
    return _one_count(raw, bad_timestamp(), "invalid_timestamps")


def check_nonvoice_duration(raw: DataFrame) -> DataFrame:
    """SMS and DATA rows whose non-null duration is anything but integer text 0."""
    return _one_count(raw, bad_nonvoice_duration(), "violations")


def check_tower_present(raw: DataFrame) -> DataFrame:
    """Rows without a serving tower."""
    return _one_count(raw, missing_tower(), "missing_towers")


# ---------------------------------------------------------------- headers


def csv_headers(listing: DataFrame) -> DataFrame:
    """Landed CSV files with a header line, and the header split into names."""
    return listing.where(F.col("file_path").endswith(".csv") & F.col("header").isNotNull()).select(
        "file_path", F.split(F.col("header"), ",", -1).alias("names")
    )


def _required() -> Column:
    return F.array(*[F.lit(c) for c in RECORD_COLUMNS])


def check_schema(listing: DataFrame) -> DataFrame:
    """One row per required column: how many CSV headers lack it."""
    headers = csv_headers(listing)
    counts = headers.agg(
        *[_count(~F.array_contains("names", c)).alias(c) for c in RECORD_COLUMNS]
    )
    return counts.unpivot([], RECORD_COLUMNS, "column_name", "files_missing")


def landing_schema_audit(listing: DataFrame) -> DataFrame:
    """Each CSV file's header against the required columns, naming the file at fault.

    ``reordered`` compares the order of the required names as they appear in the
    header with the required order; extra names do not count as reordering.
    """
    names = F.col("names")
    required = _required()
    missing = F.filter(required, lambda x: ~F.array_contains(names, x))
    extra = F.filter(names, lambda x: ~F.array_contains(required, x))
    present_in_order = F.filter(names, lambda x: F.array_contains(required, x))
    reordered = (F.size(missing) == 0) & (present_in_order != required)
    return (
        csv_headers(listing)
        .select(
            "file_path",
            missing.alias("missing_columns"),
            extra.alias("extra_columns"),
            reordered.alias("reordered"),
        )
        .select(
            "*",
            F.when((F.size("missing_columns") > 0) | F.col("reordered"), F.lit("FAIL"))
            .otherwise(F.lit("PASS"))
            .alias("status"),
        )
    )


# ---------------------------------------------------------------- the default suite


def _suite_counts() -> list[Column]:
    """All row counts of the default suite but the repeated ids, computed together in one pass."""
    return [
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[_count(null_in(c)).alias(f"null_{c}") for c in RECORD_COLUMNS],
        _count(bad_caller()).alias("n_bad_caller"),
        _count(bad_receiver()).alias("n_bad_receiver"),
        _count(bad_call_type()).alias("n_bad_type"),
        _count(bad_duration()).alias("n_bad_duration"),
        _count(bad_signal()).alias("n_bad_signal"),
    ]


def _suite_rows(has: dict[str, Column], schema_missing: Column, null_only_present: bool) -> Column:
    """The seven check rows as an array of structs, from the counts and header flags.

    ``has[c]`` tells whether column ``c`` is in the header(s); ``schema_missing`` is
    an array of the required names the Schema check reports missing.
    """

    def n(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    def row(order: int, name: str, cols: list[str], violations: Column, message: Column) -> Column:
        if not cols:
            skip = F.lit(False)
        elif name == "NULL Check":
            skip = ~_any(has[c] for c in cols)
        else:
            skip = ~_all(has[c] for c in cols)
        v = F.when(~skip, violations)
        status = F.when(skip, F.lit("SKIP")).otherwise(_status(violations))
        msg = F.when(
            skip,
            F.concat(F.lit("not checked, no header has "), F.lit(" and ".join(cols) if len(cols) < 3 else "any record column")),
        ).otherwise(message)
        return F.struct(
            F.lit(order).cast("int").alias("check_order"),
            F.lit(name).alias("check_name"),
            status.alias("status"),
            v.cast("long").alias("violations"),
            msg.alias("message"),
        )

    nulls = [
        (F.when(has[c], n(f"null_{c}")) if null_only_present else n(f"null_{c}"), c)
        for c in RECORD_COLUMNS
    ]
    null_total = sum((F.coalesce(v, F.lit(0)) for v, _ in nulls), F.lit(0)).cast("long")
    null_detail = F.concat_ws(
        ", ", *[F.when(F.coalesce(v, F.lit(0)) > 0, F.concat(F.lit(f"{c}="), v.cast("string"))) for v, c in nulls]
    )
    schema_n = F.size(schema_missing).cast("long")
    phone = n("n_bad_caller") + n("n_bad_receiver")
    rows = []
    for order, (name, cols) in enumerate(DEFAULT_CHECKS, start=1):
        if name == "Schema":
            v = schema_n
            m = F.when(v > 0, F.concat(F.lit("headers without "), F.array_join(schema_missing, ", "))).otherwise(
                F.lit("each header names the eight record columns")
            )
        elif name == "NULL Check":
            v = null_total
            m = F.when(v > 0, F.concat(F.lit("empty cells by column: "), null_detail)).otherwise(
                F.lit("every cell is filled")
            )
        elif name == "Uniqueness":
            v = n("n_duplicates")
            m = F.concat(v.cast("string"), F.lit(" records reuse the call_id of another"))
        elif name == "Phone Format":
            v = phone
            m = F.concat(
                F.lit("not +947 and eight digits: caller_num "),
                n("n_bad_caller").cast("string"),
                F.lit(", receiver_num "),
                n("n_bad_receiver").cast("string"),
            )
        elif name == "Call Type":
            v = n("n_bad_type")
            m = F.concat(v.cast("string"), F.lit(" records are neither VOICE, SMS nor DATA"))
        elif name == "Duration":
            v = n("n_bad_duration")
            m = F.concat(v.cast("string"), F.lit(" records last no whole number of seconds up to 7200"))
        else:
            v = n("n_bad_signal")
            m = F.concat(v.cast("string"), F.lit(" records rate the signal outside 1 to 5"))
        rows.append(row(order, name, cols, v, m))
    return F.array(*rows)


def _any(cols) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def _all(cols) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c
    return out


def quality_results(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """The seven default checks over all given records and CSV headers.

    The row counts come from one aggregation over the records. Repeated ids are counted apart, so
    that only ``call_id`` is shuffled for them. The header flags come from one aggregation over
    the landing listing and are attached as scalar subqueries, so no join is planned.
    A check whose column no header has is 'SKIP' with null violations.
    """
    headers = csv_headers(listing)
    header_summary = headers.agg(
        *[F.coalesce(F.max(F.array_contains("names", c)), F.lit(False)).alias(f"has_{c}") for c in RECORD_COLUMNS],
        *[_count(~F.array_contains("names", c)).alias(f"miss_{c}") for c in RECORD_COLUMNS],
    )
    header_flags = header_summary.select(
        F.struct(
            *[F.col(f"has_{c}") for c in RECORD_COLUMNS],
            F.array_compact(
                F.array(*[F.when(F.col(f"miss_{c}") > 0, F.lit(c)) for c in RECORD_COLUMNS])
            ).alias("schema_missing"),
        )
    ).scalar()
    duplicates = raw.agg(_duplicates()).scalar()
    counts = raw.agg(*_suite_counts()).select("*", duplicates.alias("n_duplicates"), header_flags.alias("hdr"))
    has = {c: F.col("hdr")[f"has_{c}"] for c in RECORD_COLUMNS}
    return counts.select(
        F.inline(_suite_rows(has, F.col("hdr")["schema_missing"], null_only_present=False))
    )


def per_delivery_quality(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """The seven default checks for every landed CSV file on its own.

    Counts are grouped by delivery in one pass (partial aggregation absorbs a large
    delivery), then joined to the file listing, so a file with no data lines still
    gets its rows and a header lacking a column gets 'SKIP' for that column's checks.
    """
    by_file = F.col("delivery").alias("file_path")
    counts = raw.groupBy(by_file).agg(*_suite_counts())
    duplicates = raw.groupBy(by_file).agg(_duplicates().alias("n_duplicates"))
    files = csv_headers(listing)
    joined = files.join(counts, "file_path", "left").join(duplicates, "file_path", "left")
    has = {c: F.array_contains("names", c) for c in RECORD_COLUMNS}
    schema_missing = F.filter(_required(), lambda x: ~F.array_contains(F.col("names"), x))
    return joined.select(
        "file_path", F.inline(_suite_rows(has, schema_missing, null_only_present=True))
    ).select("file_path", "check_name", "status", "violations")


def quality_summary(results: DataFrame, raw: DataFrame) -> DataFrame:
    """Totals of a suite run: records, overall status, checks passed and failed, success rate.

    The success rate is the share of checks that passed, not of rows; a SKIP is not a pass.
    """
    total_records = raw.agg(F.count(F.lit(1)).cast("long")).scalar()
    summary = results.agg(
        F.count(F.lit(1)).cast("int").alias("total_checks"),
        F.count_if(F.col("status") == "PASS").cast("int").alias("successful"),
    )
    return summary.select(
        total_records.alias("total_records"),
        F.when(F.col("total_checks") == F.col("successful"), F.lit("PASSED"))
        .otherwise(F.lit("FAILED"))
        .alias("status"),
        "total_checks",
        "successful",
        (F.col("total_checks") - F.col("successful")).cast("int").alias("failed"),
        F.when(
            F.col("total_checks") > 0, F.col("successful") / F.col("total_checks") * 100.0
        )
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("success_rate"),
    )


def gate_status(results: DataFrame) -> DataFrame:
    """One row: the gate is open only when every check passed; failed check names in order."""
    failed = F.filter(
        F.sort_array(F.collect_list(F.struct("check_order", "check_name", "status"))),
        lambda r: r["status"] != "PASS",
    )
    return results.agg(
        (F.count_if(F.col("status") != "PASS") == 0).alias("gate_open"),
        F.transform(failed, lambda r: r["check_name"]).alias("failed_checks"),
    )


def enforce_gate(records: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``records`` unchanged when every check passed, else raise: all or nothing."""
    row = gate_status(results).first()
    if not row["gate_open"]:
        raise QualityGateError("quality gate closed; failed checks: " + ", ".join(row["failed_checks"]))
    return records


# ---------------------------------------------------------------- record-level views


def flag_duplicate_ids(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``dup_id``: its call_id value (nulls equal) occurs on more than one row.

    Counts per id are pre-aggregated (one row per id per task), then only repeated
    ids are joined back. The join is null-safe so null ids meet their own group;
    with AQE a small set of repeated ids is broadcast, and a hot id on the record
    side is split by the skew-join handling instead of landing in one task.
    """
    repeated = (
        raw.groupBy("call_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("call_id").alias("repeated_id"), F.lit(True).alias("dup_id"))
    )
    joined = raw.join(repeated, raw["call_id"].eqNullSafe(repeated["repeated_id"]), "left")
    return joined.drop("repeated_id").withColumn("dup_id", F.coalesce("dup_id", F.lit(False)))


_ROW_FLAGS = [
    ("_f_null", "NULL Check"),
    ("_f_phone", "Phone Format"),
    ("_f_type", "Call Type"),
    ("_f_duration", "Duration"),
    ("_f_signal", "Signal Strength"),
]


def _row_flags() -> list[Column]:
    """The row-level checks that need no other row, as boolean columns."""
    return [
        any_null().alias("_f_null"),
        bad_phone().alias("_f_phone"),
        bad_call_type().alias("_f_type"),
        bad_duration().alias("_f_duration"),
        bad_signal().alias("_f_signal"),
    ]


def _failed_checks() -> Column:
    flags = dict(_ROW_FLAGS)
    return F.array_compact(
        F.array(
            F.when(F.col("_f_null"), F.lit(flags["_f_null"])),
            F.when(F.col("dup_id"), F.lit("Uniqueness")),
            *[F.when(F.col(flag), F.lit(name)) for flag, name in _ROW_FLAGS[1:]],
        )
    )


def with_failed_checks(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``failed_checks``: the row-level checks each record breaks, in check order.

    The checks that need no other row are evaluated before the duplicate join, so a
    caller that keeps only keys and ``failed_checks`` joins five booleans per row
    instead of every record column.
    """
    flagged = raw.select("*", *_row_flags())
    return (
        flag_duplicate_ids(flagged)
        .withColumn("failed_checks", _failed_checks())
        .drop("dup_id", *[flag for flag, _ in _ROW_FLAGS])
    )


def failed_records(raw: DataFrame) -> DataFrame:
    """Records that break at least one row-level check, with the checks they break."""
    return (
        with_failed_checks(raw)
        .where(F.size("failed_checks") > 0)
        .select("delivery", "line_no", "failed_checks")
    )


def failed_record_count(raw: DataFrame) -> DataFrame:
    """Records, records breaking at least one row-level check, and their share in percent."""
    return (
        with_failed_checks(raw)
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_records"),
            F.count_if(F.size("failed_checks") > 0).cast("long").alias("failed_records"),
        )
        .select(
            "total_records",
            "failed_records",
            F.when(F.col("total_records") > 0, F.col("failed_records") / F.col("total_records") * 100.0)
            .otherwise(F.lit(0.0))
            .cast("double")
            .alias("failed_percent"),
        )
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw records that break no row-level check."""
    return with_failed_checks(raw).where(F.size("failed_checks") == 0).drop("failed_checks")


def duplicate_call_ids(raw: DataFrame) -> DataFrame:
    """Call ids on two or more records: how often, in how many deliveries, and whether the copies agree.

    Repeated ids are found from the ids alone; only their records are then compared. Copies agree
    when the smallest and largest row (as a struct of the eight record
    columns) are equal, nulls counting as equal; this needs no per-id collection.
    """
    record = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    known = raw.where(F.col("call_id").isNotNull())
    repeated = known.groupBy("call_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        known.join(repeated, "call_id", "left_semi")
        .groupBy("call_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("occurrences"),
            F.count_distinct("delivery").cast("long").alias("deliveries"),
            F.min(record).alias("lo"),
            F.max(record).alias("hi"),
        )
        .where(F.col("occurrences") >= 2)
        .select("call_id", "occurrences", "deliveries", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage for every column, in table order."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[_count(F.col(c).isNull()).alias(c) for c in cols]
    )
    long = counts.unpivot(["__rows"], cols, "column_name", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast("long"),
        F.when(F.col("__rows") > 0, F.col("null_count") / F.col("__rows") * 100.0)
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("null_percent"),
    )


def check_sequential_timestamps(raw: DataFrame, chunk_lines: int = 1_000_000) -> DataFrame:
    """Per delivery, in line order: records timed earlier than the nearest earlier timed line.

    Rows whose call time does not parse are skipped. Copies of a line (same delivery,
    line and time) are folded into one row with a count before any window, so a
    line repeated many times costs one row. A delivery is cut into chunks of
    ``chunk_lines`` line numbers so that no window partition grows with the
    delivery; each chunk's first rows compare with the last time of the nearest
    earlier chunk, taken from a small per-chunk summary.
    """
    timed = (
        raw.select("delivery", "line_no", timestamp_text("timestamp").alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("delivery", "line_no", "ts")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    )
    earlier_in_chunk = (
        Window.partitionBy("delivery", "chunk").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    )
    chunk_last = timed.groupBy("delivery", "chunk").agg(F.max_by("ts", "line_no").alias("last_ts"))
    earlier_chunks = Window.partitionBy("delivery").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last.select(
        "delivery", "chunk", F.last("last_ts", ignorenulls=True).over(earlier_chunks).alias("carry_ts")
    )
    compared = timed.withColumn("prev_ts", F.last("ts", ignorenulls=True).over(earlier_in_chunk)).join(
        carry, ["delivery", "chunk"], "left"
    )
    prev = F.coalesce(F.col("prev_ts"), F.col("carry_ts"))
    return compared.groupBy("delivery").agg(
        F.coalesce(F.sum(F.when(F.col("ts") < prev, F.col("copies"))), F.lit(0)).cast("long").alias("out_of_order")
    )


# ---------------------------------------------------------------- DuckDB SQL
# The checks as their definitions state them, over ``cdr_raw`` and ``landing_files``
# views; used to test the Spark jobs.

_PHONE_OK = r"coalesce(regexp_full_match({c}, '\+947[0-9]{{8}}'), false)"
_WHOLE_IN = "coalesce(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS BIGINT) BETWEEN {lo} AND {hi}, false)"
_TS_OK = (
    r"""coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}"""
    r"""( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')"""
    r""" AND TRY_CAST("timestamp" AS TIMESTAMP) IS NOT NULL, false)"""
)
_BAD_CALLER = "NOT " + _PHONE_OK.format(c="caller_num")
_BAD_RECEIVER = "NOT " + _PHONE_OK.format(c="receiver_num")
_BAD_TYPE = "NOT coalesce(call_type IN ('VOICE', 'SMS', 'DATA'), false)"
_BAD_DURATION = "duration_sec IS NOT NULL AND NOT " + _WHOLE_IN.format(c="duration_sec", lo=0, hi=7200)
_BAD_SIGNAL = "signal_strength IS NOT NULL AND NOT " + _WHOLE_IN.format(c="signal_strength", lo=1, hi=5)
_DUPLICATES = (
    "(count(*) - count(DISTINCT call_id)"
    " - CASE WHEN count(*) FILTER (WHERE call_id IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT"
)
_CSV_HEADERS = (
    "SELECT file_path, string_split(header, ',') AS names FROM landing_files"
    " WHERE file_path LIKE '%.csv' AND header IS NOT NULL"
)
_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in RECORD_COLUMNS) + "]"


def _one_count_sql(expr: str, name: str) -> str:
    return (
        f"SELECT {name}, CASE WHEN {name} > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM "
        f"(SELECT (count(*) FILTER (WHERE {expr}))::BIGINT AS {name} FROM cdr_raw)"
    )


CHECK_NULLS_SQL = (
    "SELECT column_name, null_count FROM ("
    + " UNION ALL ".join(
        f"SELECT {i} AS o, '{c}' AS column_name, (count(*) FILTER (WHERE \"{c}\" IS NULL))::BIGINT AS null_count FROM cdr_raw"
        for i, c in enumerate(RECORD_COLUMNS)
    )
    + ") ORDER BY o"
)
CHECK_UNIQUE_CALL_ID_SQL = (
    "SELECT duplicates, CASE WHEN duplicates > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM "
    f"(SELECT {_DUPLICATES} AS duplicates FROM cdr_raw)"
)
CHECK_PHONE_FORMAT_SQL = (
    "SELECT invalid_caller, invalid_receiver,"
    " CASE WHEN invalid_caller + invalid_receiver > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM"
    f" (SELECT (count(*) FILTER (WHERE {_BAD_CALLER}))::BIGINT AS invalid_caller,"
    f" (count(*) FILTER (WHERE {_BAD_RECEIVER}))::BIGINT AS invalid_receiver FROM cdr_raw)"
)
CHECK_CALL_TYPE_SQL = _one_count_sql(_BAD_TYPE, "invalid_types")
CHECK_DURATION_RANGE_SQL = _one_count_sql(_BAD_DURATION, "out_of_range")
CHECK_SIGNAL_RANGE_SQL = _one_count_sql(_BAD_SIGNAL, "out_of_range")
CHECK_TIMESTAMP_FORMAT_SQL = _one_count_sql(f'"timestamp" IS NOT NULL AND NOT {_TS_OK}', "invalid_timestamps")
CHECK_NONVOICE_DURATION_SQL = _one_count_sql(
    "call_type IN ('SMS', 'DATA') AND duration_sec IS NOT NULL AND NOT "
    + _WHOLE_IN.format(c="duration_sec", lo=0, hi=0),
    "violations",
)
CHECK_TOWER_PRESENT_SQL = _one_count_sql("tower_id IS NULL", "missing_towers")
CHECK_SCHEMA_SQL = (
    f"WITH h AS ({_CSV_HEADERS}) SELECT column_name, files_missing FROM ("
    + " UNION ALL ".join(
        f"SELECT {i} AS o, '{c}' AS column_name,"
        f" (count(*) FILTER (WHERE NOT list_contains(names, '{c}')))::BIGINT AS files_missing FROM h"
        for i, c in enumerate(RECORD_COLUMNS)
    )
    + ") ORDER BY o"
)
LANDING_SCHEMA_AUDIT_SQL = f"""
WITH h AS ({_CSV_HEADERS}),
a AS (
  SELECT file_path,
         list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(names, x)) AS missing_columns,
         list_filter(names, lambda x: NOT list_contains({_REQUIRED_LIST}, x)) AS extra_columns,
         list_filter(names, lambda x: list_contains({_REQUIRED_LIST}, x)) AS present
  FROM h)
SELECT file_path, missing_columns, extra_columns,
       (len(missing_columns) = 0 AND present <> {_REQUIRED_LIST}) AS reordered,
       CASE WHEN len(missing_columns) > 0 OR (len(missing_columns) = 0 AND present <> {_REQUIRED_LIST})
            THEN 'FAIL' ELSE 'PASS' END AS status
FROM a
"""

_STATUS_CTES = f"""
h AS ({_CSV_HEADERS}),
has AS (SELECT {", ".join(f"coalesce(bool_or(list_contains(names, '{c}')), false) AS has_{c}" for c in RECORD_COLUMNS)} FROM h),
sch AS (SELECT ({" + ".join(f"CASE WHEN count(*) FILTER (WHERE NOT list_contains(names, '{c}')) > 0 THEN 1 ELSE 0 END" for c in RECORD_COLUMNS)})::BIGINT AS missing FROM h),
cnt AS (
  SELECT ({" + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in RECORD_COLUMNS)})::BIGINT AS nulls,
         {_DUPLICATES} AS dups,
         (count(*) FILTER (WHERE {_BAD_CALLER}) + count(*) FILTER (WHERE {_BAD_RECEIVER}))::BIGINT AS phone,
         (count(*) FILTER (WHERE {_BAD_TYPE}))::BIGINT AS types,
         (count(*) FILTER (WHERE {_BAD_DURATION}))::BIGINT AS dur,
         (count(*) FILTER (WHERE {_BAD_SIGNAL}))::BIGINT AS sig
  FROM cdr_raw),
v AS (
  SELECT 1 AS check_order, 'Schema' AS check_name, missing AS violations, false AS skip FROM sch
  UNION ALL SELECT 2, 'NULL Check', nulls, NOT ({" OR ".join(f"has_{c}" for c in RECORD_COLUMNS)}) FROM cnt, has
  UNION ALL SELECT 3, 'Uniqueness', dups, NOT has_call_id FROM cnt, has
  UNION ALL SELECT 4, 'Phone Format', phone, NOT (has_caller_num AND has_receiver_num) FROM cnt, has
  UNION ALL SELECT 5, 'Call Type', types, NOT has_call_type FROM cnt, has
  UNION ALL SELECT 6, 'Duration', dur, NOT has_duration_sec FROM cnt, has
  UNION ALL SELECT 7, 'Signal Strength', sig, NOT has_signal_strength FROM cnt, has),
results AS (
  SELECT check_order::INTEGER AS check_order, check_name,
         CASE WHEN skip THEN 'SKIP' WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
         CASE WHEN NOT skip THEN violations END AS violations
  FROM v)
"""

# The suite without its free-text message column.
QUALITY_RESULTS_NO_MESSAGE_SQL = f"WITH {_STATUS_CTES} SELECT * FROM results ORDER BY check_order"
QUALITY_SUMMARY_SQL = f"""
WITH {_STATUS_CTES}
SELECT (SELECT count(*) FROM cdr_raw)::BIGINT AS total_records,
       CASE WHEN count(*) FILTER (WHERE status = 'PASS') = count(*) THEN 'PASSED' ELSE 'FAILED' END AS status,
       count(*)::INTEGER AS total_checks,
       (count(*) FILTER (WHERE status = 'PASS'))::INTEGER AS successful,
       (count(*) - count(*) FILTER (WHERE status = 'PASS'))::INTEGER AS failed,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE status = 'PASS')) * 100.0 / count(*) ELSE 0 END::DOUBLE AS success_rate
FROM results
"""
QUALITY_GATE_SQL = f"""
WITH {_STATUS_CTES}
SELECT count(*) FILTER (WHERE status <> 'PASS') = 0 AS gate_open,
       coalesce(list(check_name ORDER BY check_order) FILTER (WHERE status <> 'PASS'), []::VARCHAR[]) AS failed_checks
FROM results
"""

_FLAGGED = f"""
WITH d AS (SELECT call_id FROM cdr_raw GROUP BY call_id HAVING count(*) > 1),
f AS (
  SELECT r.*, list_filter([
      CASE WHEN {" OR ".join(f'r."{c}" IS NULL' for c in RECORD_COLUMNS)} THEN 'NULL Check' END,
      CASE WHEN d.call_id IS NOT NULL OR (r.call_id IS NULL AND EXISTS (SELECT 1 FROM d WHERE d.call_id IS NULL)) THEN 'Uniqueness' END,
      CASE WHEN ({_BAD_CALLER}) OR ({_BAD_RECEIVER}) THEN 'Phone Format' END,
      CASE WHEN {_BAD_TYPE} THEN 'Call Type' END,
      CASE WHEN {_BAD_DURATION} THEN 'Duration' END,
      CASE WHEN {_BAD_SIGNAL} THEN 'Signal Strength' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM cdr_raw r LEFT JOIN d ON r.call_id = d.call_id)
"""
FAILED_RECORDS_SQL = f"{_FLAGGED} SELECT delivery, line_no, failed_checks FROM f WHERE len(failed_checks) > 0"
FAILED_RECORD_COUNT_SQL = f"""{_FLAGGED}
SELECT count(*)::BIGINT AS total_records,
       (count(*) FILTER (WHERE len(failed_checks) > 0))::BIGINT AS failed_records,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE len(failed_checks) > 0)) * 100.0 / count(*) ELSE 0 END::DOUBLE AS failed_percent
FROM f
"""
DUPLICATE_CALL_IDS_SQL = f"""
SELECT call_id, count(*)::BIGINT AS occurrences, count(DISTINCT delivery)::BIGINT AS deliveries,
       count(DISTINCT {{{", ".join(f"'{c}': \"{c}\"" for c in RECORD_COLUMNS)}}}) = 1 AS identical
FROM cdr_raw WHERE call_id IS NOT NULL
GROUP BY call_id HAVING count(*) >= 2
"""
_RAW_COLUMNS = ["delivery", "line_no"] + RECORD_COLUMNS
NULL_PROFILE_SQL = (
    "SELECT column_name, null_count, CASE WHEN n > 0 THEN null_count * 100.0 / n ELSE 0 END::DOUBLE AS null_percent FROM ("
    + " UNION ALL ".join(
        f"SELECT {i} AS o, '{c}' AS column_name, (count(*) FILTER (WHERE \"{c}\" IS NULL))::BIGINT AS null_count, count(*) AS n FROM cdr_raw"
        for i, c in enumerate(_RAW_COLUMNS)
    )
    + ") ORDER BY o"
)
CHECK_SEQUENTIAL_TIMESTAMPS_SQL = f"""
WITH p AS (
  SELECT delivery, line_no, ts FROM (
    SELECT delivery, line_no, CASE WHEN {_TS_OK} THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts FROM cdr_raw)
  WHERE ts IS NOT NULL)
SELECT delivery, (count(*) FILTER (WHERE ts < prev))::BIGINT AS out_of_order
FROM (SELECT delivery, ts, lag(ts) OVER (PARTITION BY delivery ORDER BY line_no) AS prev FROM p)
GROUP BY delivery
"""

_HAS = {c: f"list_contains(names, '{c}')" for c in RECORD_COLUMNS}
PER_DELIVERY_QUALITY_SQL = f"""
WITH h AS ({_CSV_HEADERS}),
c AS (
  SELECT delivery AS file_path,
         {", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS null_{c}' for c in RECORD_COLUMNS)},
         {_DUPLICATES} AS dups,
         (count(*) FILTER (WHERE {_BAD_CALLER}) + count(*) FILTER (WHERE {_BAD_RECEIVER}))::BIGINT AS phone,
         (count(*) FILTER (WHERE {_BAD_TYPE}))::BIGINT AS types,
         (count(*) FILTER (WHERE {_BAD_DURATION}))::BIGINT AS dur,
         (count(*) FILTER (WHERE {_BAD_SIGNAL}))::BIGINT AS sig
  FROM cdr_raw GROUP BY delivery),
j AS (SELECT * FROM h LEFT JOIN c USING (file_path)),
v AS (
  SELECT file_path, 'Schema' AS check_name,
         len(list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(names, x)))::BIGINT AS violations,
         false AS skip FROM j
  UNION ALL SELECT file_path, 'NULL Check',
         ({" + ".join(f"CASE WHEN {_HAS[c]} THEN coalesce(null_{c}, 0) ELSE 0 END" for c in RECORD_COLUMNS)})::BIGINT,
         NOT ({" OR ".join(_HAS.values())}) FROM j
  UNION ALL SELECT file_path, 'Uniqueness', coalesce(dups, 0), NOT {_HAS["call_id"]} FROM j
  UNION ALL SELECT file_path, 'Phone Format', coalesce(phone, 0), NOT ({_HAS["caller_num"]} AND {_HAS["receiver_num"]}) FROM j
  UNION ALL SELECT file_path, 'Call Type', coalesce(types, 0), NOT {_HAS["call_type"]} FROM j
  UNION ALL SELECT file_path, 'Duration', coalesce(dur, 0), NOT {_HAS["duration_sec"]} FROM j
  UNION ALL SELECT file_path, 'Signal Strength', coalesce(sig, 0), NOT {_HAS["signal_strength"]} FROM j)
SELECT file_path, check_name,
       CASE WHEN skip THEN 'SKIP' WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN NOT skip THEN violations END AS violations
FROM v
"""


BILLING_VALID_ROWS_SQL = f"""{_FLAGGED},
ok AS (SELECT * EXCLUDE (failed_checks) FROM f WHERE len(failed_checks) = 0),
typed AS ({typed_records_sql("ok")})
SELECT caller_num, CAST(sum(duration_sec) AS BIGINT) AS total_talk_seconds, count(call_id) AS total_calls,
       CAST(sum(duration_sec) AS DOUBLE) / 60 AS billable_minutes
FROM typed WHERE call_type = 'VOICE' GROUP BY caller_num
ORDER BY billable_minutes DESC NULLS LAST, caller_num ASC NULLS LAST
"""
