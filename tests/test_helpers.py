"""Small helpers: spreading narrow inputs, the shared folder, picking each batch's latest run."""

from __future__ import annotations

from pyspark.sql import functions as F

from signalframe.operators.parallel import spread
from signalframe.session import new_job_dir, shared_dir
from signalframe.streaming.io import latest_run_folders


def test_spread_only_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    assert sorted(r[0] for r in spread(narrow).collect()) == list(range(100))


def test_spread_does_not_run_a_shuffle_to_count_its_partitions(spark):
    fails = F.when(F.col("id") >= 0, F.raise_error(F.lit("the rows were computed")).cast("long"))
    dealt_out = spark.range(100).withColumn("x", fails).repartition(spark.sparkContext.defaultParallelism, "x")
    assert spread(dealt_out) is dealt_out


def test_shared_dir_comes_from_the_session(spark):
    root = shared_dir(spark)
    assert root.endswith(spark.sparkContext.getCheckpointDir().rstrip("/").split("/")[-1])
    a, b = new_job_dir(spark, "job"), new_job_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_latest_run_folders():
    files = [
        "file:/o/batch_id=0/run=001-a/part-0.parquet", "file:/o/batch_id=0/run=002-b/part-0.parquet",
        "file:/o/batch_id=0/run=002-b/part-1.parquet", "file:/o/batch_id=1/run=001-a/part-0.parquet",
        "file:/p/window_hour=5/batch_id=1/run=003-c/part-0.parquet",
        "file:/p/window_hour=6/batch_id=1/run=001-a/part-0.parquet",
    ]
    assert latest_run_folders(files) == [
        "file:/o/batch_id=0/run=002-b", "file:/o/batch_id=1/run=001-a",
        "file:/p/window_hour=5/batch_id=1/run=003-c", "file:/p/window_hour=6/batch_id=1/run=001-a"]


def test_wall_time_is_utc_in_every_session_zone(spark):
    from pyspark.sql import functions as F

    from signalframe.functions import epoch_ms
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00.123456' as ts union all select timestamp_ntz'1969-12-31 23:59:59.9995'")
        got = [r[0] for r in df.select(epoch_ms(F.col("ts"), df.schema["ts"].dataType)).collect()]
        assert sorted(got) == [-1, 1710037800123]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
