"""The archive of landed deliveries: every line in compressed columns, and the proof that none is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.operators.reconciliation import line_differences
from cdrlens.sources.versions import Version, added, publish, read_table, read_version, write_table


class IncompleteArchiveError(RuntimeError):
    """The archive lacks lines of a delivery, or holds others."""


def archive_deliveries(spark: SparkSession, root: str, raw: DataFrame) -> Version:
    """Add the lines of all deliveries that the archive doesn't hold yet; repeating a run adds nothing."""
    before = read_version(spark, root)
    if before.tables:
        raw = raw.join(read_table(spark, root, before, "deliveries"), "delivery", "left_anti").select(raw.columns)
        if raw.isEmpty():
            return before
    names = raw.select("delivery").distinct()
    tables = {name: added(before, name, write_table(rows, root, name)) for name, rows in (("lines", raw), ("deliveries", names))}
    return publish(spark, root, before, tables)


def compare_archive(raw: DataFrame, listing: DataFrame, archived: DataFrame) -> DataFrame:
    """For each CSV file its landed and archived lines, and whether these are the same lines.

    Files without lines are named by ``listing``; a file that is only in the archive is reported too.
    """
    count = lambda lines, name: lines.groupBy(F.col("delivery").alias("file_path")).agg(F.count("*").alias(name))
    files = listing.where(F.col("file_path").endswith(".csv")).select("file_path").distinct()
    differing = line_differences(raw, archived).select(F.col("delivery").alias("file_path"), F.lit(False).alias("same")).distinct()
    both = count(raw, "landed_lines").join(count(archived, "archived_lines"), "file_path", "full")
    lines = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return both.join(files, "file_path", "full").join(differing, "file_path", "left").select(
        "file_path", lines("landed_lines"), lines("archived_lines"), F.coalesce("same", F.lit(True)).alias("complete")
    )


def require_complete(comparison: DataFrame) -> DataFrame:
    """Fail when a file is archived incompletely, naming some of them."""
    broken = [row["file_path"] for row in comparison.where("NOT complete").select("file_path").take(5)]
    if broken:
        raise IncompleteArchiveError("archived incompletely: " + ", ".join(broken))
    return comparison
