"""Stored reports that are published together, and that grow by one delivery at a time.

The updated reports are stored as totals that can be added up: seconds and calls for each caller,
calls, signal sum and signal count for each tower. The deliveries they contain are stored in the same
version, so a delivery is never added twice, even if a run fails or is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.operators import history as hist
from cdrlens.operators import reports as rep
from cdrlens.operators.reconciliation import line_differences
from cdrlens.session import stored
from cdrlens.sources.versions import StoredTable, Version, added, publish, read_table, read_version, write_partitions, write_table


def write_reports(records: DataFrame, root: str) -> tuple[dict[str, StoredTable], DataFrame]:
    """Write both reports over all ``records`` from one pass; also returns the totals they come from."""
    combined = stored(rep.combined_totals(records), "combined-totals")
    billing, network = rep.split_reports(combined)
    return {"billing_report": write_table(billing, root, "billing_report"), "network_health": write_table(network, root, "network_health")}, combined


def publish_reports(spark: SparkSession, root: str, records: DataFrame) -> Version:
    """Publish the billing and network reports over ``records`` as the store's next version."""
    before = read_version(spark, root)
    return publish(spark, root, before, write_reports(records, root)[0])


def published_reports(spark: SparkSession, root: str, numbers: list[int]) -> DataFrame:
    """Rows and calls of both reports in each of the given versions, as readers find them."""
    latest, rows = max(numbers), []
    for number in numbers:
        version = read_version(spark, root, number)
        for report, calls in (("billing_report", "total_calls"), ("network_health", "traffic_load")):
            counted = read_table(spark, root, version, report).agg(F.count("*").alias("rows"), F.sum(calls).alias("calls"))
            rows.append(
                counted.select(
                    F.lit(number).alias("version"),
                    F.lit(report).alias("report"),
                    F.lit(number == latest).alias("is_current"),
                    F.col("rows").alias("row_count"),
                    F.coalesce("calls", F.lit(0)).cast("long").alias("call_count"),
                )
            )
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------- growing reports


def _caller_totals(records: DataFrame) -> DataFrame:
    return rep.voice_calls(records).groupBy("caller_num").agg(*rep.billing_measures())


def _tower_totals(records: DataFrame) -> DataFrame:
    signal = [F.sum("signal_strength").alias("signal_sum"), F.count("signal_strength").alias("signal_count")]
    return records.groupBy("tower_id").agg(F.count("call_id").alias("traffic_load"), *signal)


def _summed(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Two tables of totals added up by their first column."""
    key, *measures = totals.columns
    return totals.unionByName(more).groupBy(key).agg(*[F.sum(name).alias(name) for name in measures])


def start_totals(spark: SparkSession, root: str, records: DataFrame) -> Version:
    """Begin a store of growing reports with all deliveries in ``records``."""
    tables = {
        "callers": write_table(_caller_totals(records), root, "callers"),
        "towers": write_table(_tower_totals(records), root, "towers"),
        "deliveries": write_table(records.select("delivery").distinct(), root, "deliveries"),
    }
    return publish(spark, root, read_version(spark, root), tables)


def add_delivery(spark: SparkSession, root: str, delivery: str, records: DataFrame) -> Version:
    """Add one delivery's ``records`` to both stored reports; a delivery they contain already changes nothing.

    Reads the stored totals and this delivery only.
    """
    before = read_version(spark, root)
    if not read_table(spark, root, before, "deliveries").where(F.col("delivery") == delivery).isEmpty():
        return before
    table = lambda name: read_table(spark, root, before, name)
    name = spark.range(1).select(F.lit(delivery).alias("delivery"))
    tables = {
        "callers": write_table(_summed(table("callers"), _caller_totals(records)), root, "callers"),
        "towers": write_table(_summed(table("towers"), _tower_totals(records)), root, "towers"),
        "deliveries": added(before, "deliveries", write_table(name, root, "deliveries")),
    }
    return publish(spark, root, before, tables)


def stored_billing(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """The billing report of a version of growing reports."""
    totals = read_table(spark, root, version, "callers")
    return totals.withColumn("billable_minutes", rep.billable_minutes()).orderBy(*rep.billing_order())


def stored_network(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """The network report of a version of growing reports."""
    mean = F.try_divide(F.col("signal_sum").cast("double"), F.col("signal_count")).alias("avg_signal_quality")
    return read_table(spark, root, version, "towers").select("tower_id", "traffic_load", mean).orderBy(*rep.network_order())


def billing_changes(spark: SparkSession, root: str, before: Version, after: Version, records: DataFrame) -> DataFrame:
    """For every caller with a voice record in ``records`` the minutes before and after, and the calls they add."""
    new = _caller_totals(records).select(F.col("caller_num").alias("caller"), F.col("total_calls").alias("added_calls"))
    minutes = lambda version, name: stored_billing(spark, root, version).select("caller_num", F.col("billable_minutes").alias(name))
    earlier, later = minutes(before, "previous_minutes"), minutes(after, "new_minutes")
    same = lambda table: new["caller"].eqNullSafe(table["caller_num"])
    return new.join(earlier, same(earlier), "left").join(later, same(later), "left").select(
        F.col("caller").alias("caller_num"), "previous_minutes", "added_calls", "new_minutes"
    )


# ---------------------------------------------------------------- statements


def publish_statements(spark: SparkSession, root: str, history: DataFrame) -> Version:
    """Publish the monthly statements of a call history; only months that changed are written.

    Months without a call any more leave the new version.
    """
    before = read_version(spark, root)
    statements = stored(hist.monthly_statements(history), "monthly-statements")
    stored_before = read_statements(spark, root, before)
    changes = line_differences(statements, stored_before) if stored_before is not None else statements
    # One value for each calendar month.
    changed = [row[0] for row in changes.select("month").distinct().collect()]
    current = {f"statements {row[0]}" for row in statements.select("month").distinct().collect()}
    if before.number and not changed:
        return before
    tables = {**before.tables, **write_partitions(statements, root, "statements", "month", changed)}
    return publish(spark, root, before, {name: table for name, table in tables.items() if name in current})


def read_statements(spark: SparkSession, root: str, version: Version) -> DataFrame | None:
    """The statements of all months of a version; None if it has none."""
    if not version.tables:
        return None
    first = next(iter(version.tables.values()))
    folders = [folder for table in version.tables.values() for folder in table.folders]
    return read_table(spark, root, Version(tables={"all": StoredTable(first.schema, folders)}), "all")
