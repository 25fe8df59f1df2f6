"""Report folders: Parquet sinks and readers for the batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as Parquet to a new folder; fails if the folder exists.

    ``files`` caps the number of data files. The report is an aggregate, far smaller
    than its input, so merging its final partitions costs little; without a cap the
    adaptive planner sizes the partitions.
    """
    out = df.coalesce(files) if files else df
    out.write.parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report folder back. Stored files promise no row order; sort again to rely on one."""
    return spark.read.parquet(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a written folder (markers and hidden files excluded)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [
        s.getPath().toString()
        for s in fs.listStatus(hpath)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    ]


def marker_time_ms(spark: SparkSession, path: str) -> int | None:
    """Modification time of the folder's ``_SUCCESS`` completion marker, or None."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marker):
        return None
    return fs.getFileStatus(marker).getModificationTime()
