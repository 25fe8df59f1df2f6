"""Intermediate tables in the cluster's shared folder, and whole texts in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cdrlens.session import run_dir

BATCH_BYTES = 8 << 20


def stored(table: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``table`` to a new folder of this run, with the writer's ``options``, and read it back.

    This cuts the lineage, so a lost executor repeats only later work, and tells the planner
    the table's real size, so it broadcasts the table only when it is small.
    """
    path = run_dir(table.sparkSession, name)
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def text_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of about ``BATCH_BYTES``, so that they need little memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def strings(texts: pa.Array) -> Iterator[str]:
    """Each text in turn, null as the empty text, without a copy of the whole batch."""
    return (text.as_py() or "" for text in texts)


_kept: dict[str, tuple[object, object]] = {}


def once_per_worker(given: object, make: Callable[[object], object]) -> object:
    """``make(given)``, built once in a Python worker and found again by its later tasks.

    ``given`` is the value of a broadcast variable, which a worker also keeps from task to task.
    One result is kept for each ``make``.
    """
    name = f"{make.__module__}.{make.__qualname__}"
    if name not in _kept or _kept[name][0] is not given:
        _kept[name] = (given, make(given))
    return _kept[name][1]


class Remembered:
    """An encoder's results for the chunks of text it has seen lately.

    ``encode`` takes distinct chunks and returns one result each. Texts repeat most of their words,
    so few chunks need encoding. Beyond ``limit`` chunks only those of the latest texts are kept.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 500_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def look_up(self, texts: list[list[str]]) -> list[list]:
        """The results for each text's chunks, in order."""
        chunks = set().union(*texts)
        new = list(chunks - self.known.keys())
        if len(self.known) + len(new) > self.limit:
            self.known = {chunk: self.known[chunk] for chunk in chunks & self.known.keys()}
        self.known.update(zip(new, self.encode(new)))
        return [list(map(self.known.__getitem__, text)) for text in texts]
