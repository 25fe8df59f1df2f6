"""Landed tables: the Parquet form of the landing folder and the event topic.

A data folder holds one Parquet table per name:

- ``cdr_raw``: one row per data line of every landed CSV delivery, cells as text.
- ``landing_files``: one row per file in the landing folder, with its first line.
- ``cdr_messages``: the event topic, one row per message, in the Kafka source's shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlens.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections reach the scan."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdr_raw")


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdr_messages")
