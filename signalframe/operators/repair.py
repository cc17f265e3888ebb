"""Setting a point store right after the fact: sums that lost late readings, and points lost in a crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions import floor_to
from signalframe.operators import store
from signalframe.operators.lateness import DEFAULT_DELAY_MS, readings_lateness
from signalframe.operators.shared_store import WRITE_ORDER, SharedStore, job_number
from signalframe.schemas import RAW, SUMMED
from signalframe.session import written


def late_window_sums(readings: DataFrame, size_ms: int = 1000, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Windows that lost late readings: key, window_start_ms, ts_ms, live_value, value and late_rows.

    ``live_value`` is the sum without the late rows, ``value`` that of all. Both
    come from one aggregate over one scan.
    """
    rows = readings_lateness(readings.select("seq", "key", "ts_ms", "value"), size_ms, delay_ms)
    sums = rows.groupBy("key", "window_start_ms").agg(
        F.min_by("ts_ms", "seq").alias("ts_ms"), F.sum(F.when(~F.col("late"), F.col("value"))).alias("live_value"),
        F.sum("value").alias("value"), F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"))
    return sums.where(F.col("late_rows") > 0)


def recover_lost_points(points: SharedStore, records: DataFrame, size_ms: int = 1000) -> DataFrame:
    """Write the points of ``records`` that the store lacks, and redo the sums of their windows.

    ``records`` have key, ts_ms, value, and their order in ``seq`` and ``place``;
    the last one at a key and time counts. Stored points keep their values. In
    each window with a recovered point, one new sum replaces all older ones.
    Everything is written in one go, so a run that fails leaves all of it to the
    next. Returns what was written: measurement, key, ts_ms and value.
    """
    number = job_number(points.spark)
    last = F.max_by(F.struct("value", "seq", "place"), F.struct("seq", "place")).alias("r")
    stored = points.points().where(F.col("measurement") == RAW).select("key", "ts_ms")
    lost = written(records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).groupBy("key", "ts_ms").agg(last)
                   .select("key", "ts_ms", "r.*").join(stored, ["key", "ts_ms"], "left_anti"), "lost-points")
    window = floor_to(F.col("ts_ms"), size_ms)
    windows = lost.select("key", window.alias("window")).distinct()

    def held(measurement: str) -> DataFrame:
        """The stored points of the windows to redo."""
        writes = (points.writes().where(F.col("measurement") == measurement).withColumn("window", window)
                  .join(windows, ["key", "window"], "left_semi"))
        return (store.resolve(writes, WRITE_ORDER, keep=["job", "place"]).where(F.col("value").isNotNull())
                .select(window.alias("window"), "key", "ts_ms", "value", *WRITE_ORDER))

    recovered = lost.select(window.alias("window"), "key", "ts_ms", "value", F.lit(number).cast("long").alias("job"), "seq", "place")
    sums = written(held(RAW).unionByName(recovered).groupBy("key", "window")
                   .agg(F.min_by("ts_ms", F.struct(*WRITE_ORDER)).alias("ts_ms"), F.sum("value").alias("value")), "redone-sums")
    stale = held(SUMMED).join(sums.select("key", "ts_ms"), ["key", "ts_ms"], "left_anti")
    first = F.lit(0).cast("long")

    def as_sums(rows: DataFrame, value: F.Column) -> DataFrame:
        return rows.select(F.lit(SUMMED).alias("measurement"), "key", "ts_ms", value.cast("double").alias("value"), first.alias("seq"), first.alias("place"))

    new = (lost.select(F.lit(RAW).alias("measurement"), "key", "ts_ms", "value", "seq", "place")
           .unionByName(as_sums(sums, F.col("value"))))
    points.write(new.unionByName(as_sums(stale, F.lit(None))), F.col("measurement"), job=number, writer="recovered",
                 place=F.col("place"), null_removes=True)
    return new.select("measurement", "key", "ts_ms", "value")
