"""The gated batch run, output verification and the quality report history.

One run: fail on missing or empty input, run the seven default checks, append
their results to the quality report history (and a text report), stop before any
write when a check fails, write the billing and network reports, verify that both
were committed by this run, make both current in one step, then compute and record
the run metrics. Validation, reports and metrics all read the same records. Until a
run has published, readers keep both earlier reports, so a run that failed midway is
repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlens.operators import quality as q
from cdrlens.operators import reports as rep
from cdrlens.operators.records import NoRowsError, typed_records
from cdrlens.schema import BILLING_SCHEMA, NETWORK_SCHEMA
from cdrlens.plans.report_updates import write_reports
from cdrlens.sources.reports import marker_time_ms, read_report
from cdrlens.sources.versions import publish_next, read_table


class OutputCheckError(RuntimeError):
    """A report folder is missing, stale or unreadable."""


REPORT_SCHEMAS = {"billing_report": BILLING_SCHEMA, "network_health": NETWORK_SCHEMA}

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_status", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("gate_open", T.BooleanType()),
        T.StructField("failed_checks", T.ArrayType(T.StringType())),
        T.StructField("total_records_processed", T.LongType()),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("active_towers", T.LongType()),
        T.StructField("total_billable_minutes", T.DoubleType()),
        T.StructField("avg_traffic_per_tower", T.DoubleType()),
    ]
)


@dataclass
class RunFolders:
    """Output layout of the batch run under one root folder, which is also the store of its reports."""

    root: str

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    @property
    def quality_history(self) -> str:
        return f"{self.root}/quality_reports/history"

    @property
    def quality_text(self) -> str:
        return f"{self.root}/quality_reports/text"

    @property
    def metrics_history(self) -> str:
        return f"{self.root}/run_metrics"


# ---------------------------------------------------------------- quality report


def utc(time: dt.datetime) -> dt.datetime:
    """A time without zone is UTC; said so, it is stored right wherever the job runs."""
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def text_report(rows: list[dict], run_time: dt.datetime, source: str) -> str:
    """One run's report for readers: the verdict first, then the checks with violations, then the rest."""
    broken = [r for r in rows if r["status"] != "PASS"]
    verdict = f"{len(broken)} of {len(rows)} checks did not pass" if broken else f"all {len(rows)} checks passed"
    lines = [f"{source}, checked {utc(run_time):%Y-%m-%d %H:%M:%S} UTC: {verdict}"]
    for row in broken + [r for r in rows if r["status"] == "PASS"]:
        count = "-" if row["violations"] is None else row["violations"]
        lines.append(f"{row['status']:<5}{count:>12}  {row['check_name']:<16}{row['message']}")
    return "\n".join(lines) + "\n"


def write_quality_report(
    spark: SparkSession, results: DataFrame, folders: RunFolders, run_time: dt.datetime, source: str
) -> DataFrame:
    """Append this run's check results to the history table and write its text report.

    The suite runs once: its seven result rows are collected, stamped with the run
    time, source and overall status, appended to the history and written as text,
    whether the checks pass or fail. Returns the appended rows; a rerun with the
    same run time appends its rows again.
    """
    checked = results.collect()
    status = "PASSED" if checked and all(r["status"] == "PASS" for r in checked) else "FAILED"
    rows = [
        (utc(run_time), source, status, r["check_name"], r["status"], r["violations"], r["message"]) for r in checked
    ]
    appended = spark.createDataFrame(rows, HISTORY_SCHEMA)
    appended.write.mode("append").parquet(folders.quality_history)
    stamp = run_time.strftime("%Y%m%d_%H%M%S")
    text = text_report([dict(zip(HISTORY_SCHEMA.fieldNames(), r)) for r in rows], run_time, source)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(
        f"{folders.quality_text}/checks_{stamp}"
    )
    return appended


# ---------------------------------------------------------------- verification


def _same_columns(actual: T.StructType, expected: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in expected.fields]


def verify_outputs(
    spark: SparkSession, folders: dict[str, str], run_start_ms: int, fail: bool = True
) -> DataFrame:
    """One row per report: committed by this run, schema as expected, rows read back.

    A completion marker older than the run's start does not count.
    Raises unless every report is committed and readable with its schema.
    """
    rows = []
    for report, path in folders.items():
        marker = marker_time_ms(spark, path)
        committed = marker is not None and marker >= run_start_ms
        schema_ok, count = False, None
        try:
            back = read_report(spark, path)
            schema_ok = _same_columns(back.schema, REPORT_SCHEMAS[report])
            count = back.count()
        except Exception:
            schema_ok = False
        rows.append((report, committed, schema_ok, count))
    out = spark.createDataFrame(rows, "report string, committed boolean, schema_ok boolean, row_count long")
    bad = [r[0] for r in rows if not (r[1] and r[2])]
    if bad and fail:
        raise OutputCheckError("reports missing, stale or unreadable: " + ", ".join(bad))
    return out


# ---------------------------------------------------------------- the run


def run_batch(
    spark: SparkSession,
    raw: DataFrame,
    listing: DataFrame,
    out_root: str,
    run_time: dt.datetime | None = None,
    source: str = "",
    raise_on_block: bool = True,
) -> DataFrame:
    """The gated batch run over landed lines ``raw`` and their file ``listing``.

    Returns one row: whether the gate opened, the failed checks, and the five run
    metrics (null when the gate stayed closed). With ``raise_on_block`` a closed gate
    raises after the quality report is written, leaving earlier reports untouched.
    """
    run_time = utc(run_time or dt.datetime.now(dt.timezone.utc))
    run_start_ms = int(time.time() * 1000)
    folders = RunFolders(out_root)
    if raw.isEmpty():
        raise NoRowsError("no rows: the landed deliveries hold no data line")

    results = q.quality_results(raw, listing)
    appended = write_quality_report(spark, results, folders, run_time, source)
    failed = [r["check_name"] for r in appended.collect() if r["status"] != "PASS"]
    if failed:
        if raise_on_block:
            raise q.QualityGateError("quality gate closed; failed checks: " + ", ".join(failed))
        return spark.createDataFrame([(False, failed, None, None, None, None, None)], OUTCOME_SCHEMA)

    # Both reports and the record count come from one pass over the records.
    reports, combined = write_reports(typed_records(raw), folders.root)
    verify_outputs(spark, {name: f"{folders.root}/{table.folders[0]}" for name, table in reports.items()}, run_start_ms)
    published = publish_next(spark, folders.root, reports)
    count = rep.combined_record_count(combined).first()[0]
    metrics = rep.metrics_from_reports(
        spark.createDataFrame([(count,)], "n long"),
        *[read_table(spark, folders.root, published, name) for name in REPORT_SCHEMAS],
    ).first()
    outcome = spark.createDataFrame([(True, [], *metrics)], OUTCOME_SCHEMA)
    outcome.select(F.lit(run_time).cast("timestamp").alias("run_time"), "*").write.mode("append").parquet(
        folders.metrics_history
    )
    return outcome


# ---------------------------------------------------------------- DuckDB SQL
# What the written outputs hold, over ``cdr_raw`` and ``landing_files`` views.

_GATE, _BILLING, _NETWORK, _METRICS = (
    q.QUALITY_GATE_SQL,
    rep.BILLING_REPORT_SQL,
    rep.NETWORK_HEALTH_SQL,
    rep.RUN_METRICS_SQL,
)

BATCH_RUN_OUTCOME_SQL = f"""
WITH gate AS ({_GATE}), metrics AS ({_METRICS})
SELECT gate_open, failed_checks,
       CASE WHEN gate_open THEN total_records_processed END AS total_records_processed,
       CASE WHEN gate_open THEN unique_customers END AS unique_customers,
       CASE WHEN gate_open THEN active_towers END AS active_towers,
       CASE WHEN gate_open THEN total_billable_minutes END AS total_billable_minutes,
       CASE WHEN gate_open THEN avg_traffic_per_tower END AS avg_traffic_per_tower
FROM gate, metrics
"""

VERIFIED_OUTPUTS_SQL = f"""
SELECT 'billing_report' AS report, true AS committed, true AS schema_ok, (SELECT count(*) FROM ({_BILLING}))::BIGINT AS row_count
UNION ALL
SELECT 'network_health', true, true, (SELECT count(*) FROM ({_NETWORK}))::BIGINT
"""

BILLING_READ_BACK_SQL = _BILLING
BILLING_COMPACTED_SQL = f"SELECT * FROM ({_BILLING}) unordered"
