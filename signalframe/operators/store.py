"""The point store: measurements written as Parquet, partitioned by measurement and date.

Parquet files are immutable, so a write never updates in place. Every write
appends rows with a write sequence number, and a read resolves rewrites: per
(measurement, key, ts_ms) the write with the largest ``seq`` wins. A null key
is one unkeyed series per measurement. Resolution is one hash aggregate with
a map-side partial step; filters on measurement, date, key and time are
applied before it, so the scan reads only the partitions and row groups a
query needs.

A time outside the years 1 to 9999 (say, one sent in nanoseconds) has no date.
Such points are written under the null date, where reads don't see them and
``read_refused`` reports them, so one bad clock never stops a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import date_of_ms
from signalframe.schemas import MEASUREMENTS

STORE_COLUMNS = ["seq", "measurement", "key", "ts_ms", "value", "date"]
PARTITIONS = ["measurement", "date"]


def as_writes(points: DataFrame, measurement: str | Column, seq: Column | None = None,
              keep: Sequence[Column] = ()) -> DataFrame:
    """Shape points (key, ts_ms, value[, seq]) as store writes of one measurement, with the columns in ``keep`` first."""
    m = F.lit(measurement) if isinstance(measurement, str) else measurement
    return points.select(
        *keep,
        (seq if seq is not None else F.col("seq")).cast("long").alias("seq"),
        m.alias("measurement"),
        F.col("key"),
        F.col("ts_ms"),
        F.col("value").cast("double").alias("value"),
        date_of_ms(F.col("ts_ms")).alias("date"))


def resolve(writes: DataFrame, order: Sequence[str] = ("seq",), keep: Sequence[str] = ()) -> DataFrame:
    """Last write per (measurement, key, ts_ms) by ``order``: ``keep``, then seq, measurement, key, ts_ms, value, date."""
    if len(order) == 1:  # a single number keeps the aggregate a hash aggregate
        last = [F.max_by(c, order[0]).alias(c) for c in (*keep, "value", "date")]
        latest = writes.groupBy("measurement", "key", "ts_ms").agg(F.max(order[0]).alias("seq"), *last)
    else:
        row = F.max_by(F.struct(*keep, "seq", "value", "date"), F.struct(*order)).alias("__row")
        latest = writes.groupBy("measurement", "key", "ts_ms").agg(row).select("*", "__row.*")
    return latest.select(*keep, *STORE_COLUMNS)


def write_store(writes: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or otherwise write) store rows under ``path``, partitioned by measurement and date."""
    # Sorting inside each task, not repartitioning by the partition columns,
    # keeps a busy day from landing in a single task; each task writes one
    # file per partition folder it holds.
    (writes.select(*STORE_COLUMNS)
     .sortWithinPartitions(*PARTITIONS)
     .write.mode(mode).partitionBy(*PARTITIONS).parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All writes under ``path`` (unresolved), without refused ones."""
    return spark.read.schema(MEASUREMENTS).parquet(path).where(F.col("date").isNotNull()).select(*STORE_COLUMNS)


def read_refused(spark: SparkSession, path: str) -> DataFrame:
    """Points under ``path`` that the store can't hold, with the ``reason``."""
    return (spark.read.schema(MEASUREMENTS).parquet(path).where(F.col("date").isNull())
            .select("seq", "measurement", "key", "ts_ms", "value", F.lit("time_out_of_range").alias("reason")))


def series_filter(writes: DataFrame, measurement: str, key: str | None,
                  end_ms: int, span_ms: int) -> DataFrame:
    """Writes of one measurement and key (null: unkeyed) with ``end - span < ts_ms <= end``.

    The date bounds are stated too, so a store partitioned by date prunes
    whole folders.
    """
    lo, hi = end_ms - span_ms, end_ms
    key_match = F.col("key").isNull() if key is None else (F.col("key") == F.lit(key))
    return writes.where(
        (F.col("measurement") == F.lit(measurement)) & key_match
        & (F.col("date") >= date_of_ms(F.lit(lo + 1))) & (F.col("date") <= date_of_ms(F.lit(hi)))
        & (F.col("ts_ms") > F.lit(lo)) & (F.col("ts_ms") <= F.lit(hi)))


def select_series(writes: DataFrame, measurement: str = "sensors", key: str | None = "hall-a/line-1/pressure",
                  end_ms: int = 1777863600000, span_ms: int = 30000) -> DataFrame:
    """One stored series over ``(end - span, end]``, rewrites resolved: ts_ms, value."""
    return resolve(series_filter(writes, measurement, key, end_ms, span_ms)).select("ts_ms", "value")


def ordered_series(writes: DataFrame, **kwargs) -> DataFrame:
    """``select_series`` in ascending time, for charting."""
    return select_series(writes, **kwargs).orderBy("ts_ms")


def dashboard_panels(writes: DataFrame, key: str = "hall-a/line-1/pressure",
                     end_ms: int = 1777863600000, span_ms: int = 30000) -> DataFrame:
    """Raw and summed points of one key over the last ``span_ms``: measurement, ts_ms, value.

    Ordered by panel (raw first) then time.
    """
    raw = series_filter(writes, "sensors", key, end_ms, span_ms)
    summed = series_filter(writes, "summedSensors", key, end_ms, span_ms)
    both = resolve(raw.unionByName(summed))
    panel = F.when(F.col("measurement") == "sensors", 0).otherwise(1)
    return both.orderBy(panel, "ts_ms").select("measurement", "ts_ms", "value")
