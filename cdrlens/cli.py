"""Command-line entry: ``python -m cdrlens <job> ...`` (or through ``spark-submit``).

Jobs:

- ``batch``: the gated batch run over every delivery in a landing folder.
- ``validate``: the seven default checks over the newest delivery; exit 1 on failure.
- ``scheduled``: land a fresh synthetic delivery, then the batch run over it alone.
- ``generate``: land a synthetic delivery.
- ``stream``: the real-time consumer over Kafka or a message folder.
- ``produce``: publish synthetic events to Kafka or a message folder at a set rate.

Exit status: 0 on success, 1 when the quality gate blocks or a check fails,
2 when there is no input or no rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from cdrlens.operators.deliveries import newest_delivery_path
from cdrlens.operators.quality import QualityGateError, quality_results
from cdrlens.operators.records import NoInputError, NoRowsError
from cdrlens.plans.batch_run import RunFolders, run_batch, write_quality_report
from cdrlens.plans.scheduled import scheduled_run
from cdrlens.session import build_session, run_dir
from cdrlens.sources import landing, topic
from cdrlens.sources.synthetic import generate_cdr
from cdrlens.streaming import consumer, producer


_SESSION_CONF: dict[str, str] = {}


def _session(name: str):
    return build_session(name, **_SESSION_CONF)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _landed(spark, landing_dir: str, pattern: str):
    """Land the folder's lines and listing once as Parquet in this run's shared folder."""
    staging = run_dir(spark, "landed")
    lines, headers = landing.read_landing_with_headers(spark, landing_dir, pattern)
    raw = landing.land_lines(lines, f"{staging}/cdr_raw")
    listing = landing.read_landing_listing(spark, landing_dir, known_headers=headers)
    return raw, landing.land_listing(listing, f"{staging}/landing_files")


def batch(args) -> int:
    spark = _session("cdrlens-batch")
    raw, listing = _landed(spark, args.landing, args.pattern)
    outcome = run_batch(spark, raw, listing, args.out, run_time=_now(), source=f"{args.landing}/{args.pattern}")
    outcome.show(truncate=False)
    return 0


def validate(args) -> int:
    spark = _session("cdrlens-validate")
    newest = newest_delivery_path(landing.file_listing(spark, args.landing))
    listing = landing.read_landing_listing(spark, args.landing, only=newest)
    raw = landing.read_landing(spark, args.landing, newest.rstrip("/").rsplit("/", 1)[-1])
    landing.require_data_lines(raw)
    results = quality_results(raw, listing)
    rows = write_quality_report(spark, results, RunFolders(args.reports), _now(), newest).collect()
    for r in rows:
        print(f"{r.status}: {r.check_name} - {r.message}")
    return 0 if all(r.status == "PASS" for r in rows) else 1


def scheduled(args) -> int:
    spark = _session("cdrlens-scheduled")
    scheduled_run(spark, args.landing, args.out, rows=args.rows, run_time=_now(), seed=args.seed).show(truncate=False)
    return 0


def generate(args) -> int:
    spark = _session("cdrlens-generate")
    run_time = _now()
    path = landing.write_delivery(generate_cdr(spark, args.rows, now=run_time, seed=args.seed), args.landing, run_time)
    print(path)
    return 0


def stream(args) -> int:
    spark = _session("cdrlens-stream")
    consumer.configure_state(spark, rocksdb=not args.in_memory_state, partitions=args.state_partitions)
    if args.brokers:
        messages = topic.read_topic_stream(spark, args.brokers, args.topic, args.starting_offsets)
    else:
        messages = topic.read_message_files_stream(spark, args.messages)
    queries = consumer.start_reports(
        messages,
        args.out,
        dead_letters=args.dead_letters,
        with_preview=args.preview and not args.available_now,
        slide=args.slide or None,
        available_now=args.available_now,
    )
    if args.available_now:
        consumer.run_until_caught_up(queries)
    else:
        consumer.await_all(spark, queries)
    return 0


def produce(args) -> int:
    spark = _session("cdrlens-produce")
    query = producer.start_producer(
        spark,
        brokers=args.brokers,
        folder=args.messages,
        checkpoint=args.checkpoint,
        rate=args.rate,
        seed=args.seed,
        topic=args.topic,
    )
    query.awaitTermination(args.minutes * 60 if args.minutes else None)
    query.stop()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cdrlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("--driver-memory", help="heap of a locally started driver, e.g. 8g")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("batch", help="gated batch run over a landing folder")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--pattern", default="*.csv")
    p.set_defaults(run=batch)

    p = jobs.add_parser("validate", help="check the newest delivery")
    p.add_argument("--landing", required=True)
    p.add_argument("--reports", required=True)
    p.set_defaults(run=validate)

    p = jobs.add_parser("scheduled", help="land a synthetic delivery and report on it")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--rows", type=int, default=5000)
    p.add_argument("--seed", type=int, default=42)
    p.set_defaults(run=scheduled)

    p = jobs.add_parser("generate", help="land a synthetic delivery")
    p.add_argument("--landing", required=True)
    p.add_argument("--rows", type=int, default=5000)
    p.add_argument("--seed", type=int, default=42)
    p.set_defaults(run=generate)

    p = jobs.add_parser("stream", help="real-time windowed reports")
    p.add_argument("--brokers")
    p.add_argument("--messages", help="message folder, when not reading Kafka")
    p.add_argument("--topic", default="cdr-events")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--out", required=True)
    p.add_argument("--slide", default="1 minute", help="empty for tumbling windows")
    p.add_argument("--dead-letters", action="store_true")
    p.add_argument("--preview", action="store_true")
    p.add_argument("--state-partitions", type=int, default=None, help="fixed at the first start")
    p.add_argument("--in-memory-state", action="store_true", help="use the heap state store instead of RocksDB")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop (backfill)")
    p.set_defaults(run=stream)

    p = jobs.add_parser("produce", help="publish synthetic events")
    p.add_argument("--brokers")
    p.add_argument("--messages", help="message folder, when not writing Kafka")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--topic", default="cdr-events")
    p.add_argument("--rate", type=int, default=10)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--minutes", type=float, default=None)
    p.set_defaults(run=produce)

    args = parser.parse_args(argv)
    if args.driver_memory:
        _SESSION_CONF["spark.driver.memory"] = args.driver_memory
    try:
        return args.run(args)
    except QualityGateError as e:
        print(f"The delivery was held back: {e}", file=sys.stderr)
        return 1
    except (NoInputError, NoRowsError) as e:
        print(f"The job stopped: {e}", file=sys.stderr)
        return 2
