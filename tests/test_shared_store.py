"""The lasting store: write order across jobs, compaction, and sessions that come later."""

from __future__ import annotations

from pyspark.sql import functions as F

from signalframe.operators import store
from signalframe.operators.shared_store import HISTORY, SharedStore, job_number
from signalframe.session import new_job_dir
from tests.conftest import rows_of

POINTS = "seq long, key string, ts_ms long, value double"
NANOS = 1_777_842_000_000_000_000  # a time sent in nanoseconds has no calendar date


def _values(points) -> list[tuple]:
    return sorted(rows_of(points.select("measurement", "key", "ts_ms", "value")), key=str)


def test_later_jobs_replace_earlier_ones_and_compaction_keeps_every_point(spark):
    path = new_job_dir(spark, "points")
    history = spark.createDataFrame([(9, "a", 1, 1.0), (8, "a", 1, 0.5), (7, None, 1, 3.0), (6, "", 1, 4.0)], POINTS)
    points = SharedStore(spark, path, store.as_writes(history, "my sensors, too"))
    points.write(history.where("seq = 9"), "sensors", job=HISTORY, writer="more")
    fresh = spark.createDataFrame([(0, "a", 1, 7.0), (0, "a", 1, 8.0), (1, "b", NANOS, 1.0), (2, "c", 2, None)], POINTS)
    ties = F.when(F.col("value") == 7.0, 2).otherwise(1)
    points.write(fresh, "sensors", job=5, writer="live", place=ties)
    want = [("my sensors, too", "", 1, 4.0), ("my sensors, too", "a", 1, 1.0), ("my sensors, too", None, 1, 3.0), ("sensors", "a", 1, 7.0),
            ("sensors", "b", NANOS, 1.0)]
    assert _values(points.points()) == sorted(want, key=str)
    points.compact()
    again = SharedStore(spark, path)
    assert again.writes().count() == 5
    assert _values(again.points()) == sorted(want, key=str)
    again.write(fresh, "sensors", job=4, writer="older")  # an older job's late write loses, also against compacted points
    again.compact()
    assert _values(again.points()) == sorted(want, key=str)
    assert rows_of(store.select_series(again.points(), key="a", end_ms=10, span_ms=10)) == [(1, 7.0)]


def test_compaction_carries_over_what_was_written_meanwhile(spark, monkeypatch):
    points = SharedStore(spark, new_job_dir(spark, "points"))
    one = spark.createDataFrame([(1, "a", 1, 1.0)], POINTS)
    points.write(one, "sensors", job=1, writer="x")
    switch = points._name

    def write_then_switch(generation: int) -> None:
        points.write(one.withColumn("key", F.lit("b c")), "summed, too", job=2, writer="y")
        switch(generation)

    monkeypatch.setattr(points, "_name", write_then_switch)
    points.compact()
    assert _values(points.points()) == [("sensors", "a", 1, 1.0), ("summed, too", "b c", 1, 1.0)]


def test_a_resumed_job_keeps_its_number(spark):
    job = new_job_dir(spark, "job")
    first = job_number(spark, job)
    assert job_number(spark, job) == first <= job_number(spark)
