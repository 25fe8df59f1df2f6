import os

from cdrlens.cli import main
from conftest import FULL_HEADER


def test_generate_validate_batch(spark, scratch):
    landing = os.path.join(scratch, "raw")
    assert main(["generate", "--landing", landing, "--rows", "500"]) == 0
    assert main(["validate", "--landing", landing, "--reports", os.path.join(scratch, "quality")]) == 0
    assert main(["batch", "--landing", landing, "--out", os.path.join(scratch, "out")]) == 0
    assert os.path.isdir(os.path.join(scratch, "out", "billing_report"))


def test_bad_delivery_fails_validation_and_blocks(spark, scratch):
    landing = os.path.join(scratch, "raw")
    os.makedirs(landing)
    with open(os.path.join(landing, "cdr_20260107_120000.csv"), "w") as f:
        # A made-up delivery with one invalid caller number.
        f.write(FULL_HEADER + "\n123,INVALID,+94712345678,VOICE,100,2026-01-07,TOWER_001,5\n")
    assert main(["validate", "--landing", landing, "--reports", os.path.join(scratch, "quality")]) == 1
    assert main(["batch", "--landing", landing, "--out", os.path.join(scratch, "out")]) == 1
    assert not os.path.exists(os.path.join(scratch, "out", "billing_report"))


def test_missing_input(spark, scratch):
    assert main(["batch", "--landing", os.path.join(scratch, "none"), "--out", os.path.join(scratch, "out")]) == 2
    assert main(["validate", "--landing", os.path.join(scratch, "none"), "--reports", os.path.join(scratch, "q")]) == 2


def test_stream_backfill_from_a_message_folder(spark, scratch, data_root):
    from pyspark.sql import functions as F

    messages = os.path.join(scratch, "messages")
    spark.read.parquet(f"{data_root}/sf0.001/cdr_messages.parquet").withColumn(
        "broker_time", F.col("broker_time").cast("timestamp")
    ).write.parquet(messages)
    out = os.path.join(scratch, "streaming")
    args = ["stream", "--messages", messages, "--out", out, "--dead-letters", "--available-now", "--in-memory-state"]
    assert main(args) == 0
    assert main(args) == 0
    billing = spark.read.parquet(os.path.join(out, "billing_realtime"))
    assert billing.count() > 0
    assert billing.count() == billing.select("window_start", "caller_num").distinct().count()
    assert spark.read.parquet(os.path.join(out, "dead_letters")).count() > 0
