"""The scheduled run: land a fresh delivery, validate the newest file, report on it.

Every six hours the run lands a new delivery (synthetic records by default, or
records handed in), picks the newest 'cdr_*.csv' delivery of the landing folder,
and runs the gated batch over that delivery alone, so the validated rows, the
reported rows and the counted rows are the same. Only the newest delivery's files
are read; the rest of the folder is listed from file-system metadata.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from cdrlens.operators.deliveries import newest_delivery_path
from cdrlens.plans.batch_run import run_batch
from cdrlens.sources import landing
from cdrlens.sources.synthetic import generate_cdr

SCHEDULE = "0 */6 * * *"  # every six hours, on the hour


def scheduled_run(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    fresh: DataFrame | None = None,
    rows: int = 5000,
    run_time: dt.datetime | None = None,
    seed: int = 42,
    raise_on_block: bool = True,
) -> DataFrame:
    """One scheduled run; returns the batch run's outcome row for the newest delivery."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    records = fresh if fresh is not None else generate_cdr(spark, rows, now=run_time, seed=seed)
    landing.write_delivery(records, landing_dir, run_time)
    staging = f"{out_root.rstrip('/')}/landed/{uuid.uuid4().hex}"
    newest = newest_delivery_path(landing.file_listing(spark, landing_dir))
    listing = landing.land_listing(
        landing.read_landing_listing(spark, landing_dir, only=newest), f"{staging}/landing_files"
    )
    name = newest.rstrip("/").rsplit("/", 1)[-1]
    raw = landing.land_lines(landing.read_landing(spark, landing_dir, name), f"{staging}/cdr_raw")
    return run_batch(
        spark,
        raw,
        listing,
        out_root,
        run_time=run_time,
        source=newest,
        raise_on_block=raise_on_block,
    )
