"""Stored tables that are published together, one version after the other.

A store is a folder. Every run writes its tables to new folders in it, then adds one small file to
``_versions`` that names the folders of all tables. That file appears in one step, so readers see
either the version before or the whole new one, and a run that fails midway changes nothing for
them. Nothing is overwritten or removed: results taken from an earlier version stay readable.
A later version may keep tables of the one before, or add rows to them, without writing them again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionConflictError(RuntimeError):
    """Another run has published in the meantime."""


@dataclass(frozen=True)
class StoredTable:
    """One table of a version: its columns and the folders that hold its rows."""

    schema: dict
    folders: list[str]


@dataclass(frozen=True)
class Version:
    """What one version holds: tables by name, and notes of the run that published it."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """The published versions of a store, oldest first; none for a folder that does not exist."""
    hadoop, files = _file_system(spark, root)
    folder = hadoop.Path(f"{root}/_versions")
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """A published version, by default the latest; an empty version 0 if there is none."""
    if number is None:
        number = max(version_numbers(spark, root), default=0)
    if number == 0:
        return Version()
    text = "\n".join(row[0] for row in spark.read.text(f"{root}/_versions/{number:010d}.json", wholetext=True).collect())
    content = json.loads(text)
    tables = {name: StoredTable(**table) for name, table in content["tables"].items()}
    return Version(number, tables, content["notes"])


def read_table(spark: SparkSession, root: str, version: Version, name: str) -> DataFrame:
    """One table of a version, by reading only its own folders."""
    table = version.tables[name]
    return spark.read.schema(StructType.fromJson(table.schema)).parquet(*[f"{root}/{folder}" for folder in table.folders])


def write_table(df: DataFrame, root: str, name: str, files: int | None = None) -> StoredTable:
    """Write a table to a new folder of the store. Readers find it once a version names it.

    ``files`` caps the number of its data files.
    """
    folder = f"{name}/{uuid.uuid4().hex}"
    (df.coalesce(files) if files else df).write.option("compression", "zstd").parquet(f"{root}/{folder}")
    return StoredTable(df.schema.jsonValue(), [folder])


def publish(spark: SparkSession, root: str, before: Version, tables: dict[str, StoredTable], notes: dict | None = None) -> Version:
    """Make ``tables`` the version after ``before``, in one step.

    Fails, and leaves the store as it is, when another run has published since ``before`` was read.
    """
    new = Version(before.number + 1, tables, notes or {})
    content = {"tables": {name: vars(table) for name, table in tables.items()}, "notes": new.notes}
    hadoop, files = _file_system(spark, root)
    draft = hadoop.Path(f"{root}/_versions/_draft-{uuid.uuid4().hex}")
    final = hadoop.Path(f"{root}/_versions/{new.number:010d}.json")
    stream = files.create(draft, False)
    stream.write(json.dumps(content).encode())
    stream.close()
    # Renaming never replaces a file here, so of two runs only one gets the number.
    gateway = spark.sparkContext._gateway
    options = gateway.new_array(getattr(gateway.jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(final), options)
    except Exception as error:
        if files.exists(final):
            raise VersionConflictError(f"version {new.number} of {root} is already published") from error
        raise
    return new


def added(before: Version, name: str, rows: StoredTable) -> StoredTable:
    """The table ``name`` of a version with further rows."""
    earlier = before.tables[name].folders if name in before.tables else []
    return StoredTable(rows.schema, [*earlier, *rows.folders])


def write_partitions(df: DataFrame, root: str, name: str, by: str, values: list) -> dict[str, StoredTable]:
    """Write the rows of each of ``values`` of column ``by`` as a table of its own, in one job."""
    folder = f"{name}/{uuid.uuid4().hex}"
    chosen = df.where(df[by].isin(values)).withColumn("part", df[by].cast("string"))
    chosen.write.option("compression", "zstd").partitionBy("part").parquet(f"{root}/{folder}")
    return {f"{name} {value}": StoredTable(df.schema.jsonValue(), [f"{folder}/part={value}"]) for value in map(str, values)}


def publish_next(spark: SparkSession, root: str, tables: dict[str, StoredTable]) -> Version:
    """Replace ``tables`` in the latest version, whichever that is by then; all others stay."""
    while True:
        before = read_version(spark, root)
        try:
            return publish(spark, root, before, {**before.tables, **tables})
        except VersionConflictError:
            continue
