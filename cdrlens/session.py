"""Session settings and shared storage for the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster launcher may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cdrlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All call and event times are UTC without a zone; read and write them as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder of its own; a cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        checkpoint = tempfile.mkdtemp(prefix="cdrlens-")
        sc.setCheckpointDir(checkpoint)
        checkpoint = sc.getCheckpointDir() or checkpoint
    return checkpoint.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run, under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new run folder and read it back.

    The planner then knows its real size, and a lost executor repeats only later work.
    """
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
