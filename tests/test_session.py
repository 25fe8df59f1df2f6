from cdrlens.session import run_dir, shared_dir, use_utc


def test_run_folders_live_in_the_shared_folder(spark):
    shared = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in shared
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(shared + "/job/") and second.startswith(shared + "/job/")
    assert first != second


def test_sessions_read_times_as_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.ui.enabled") == "false"
