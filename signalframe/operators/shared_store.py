"""A lasting point store that several jobs write and every later read sees.

The store is a folder of Parquet files, partitioned by measurement and date
below a folder per writer, so that jobs can append at the same time. Writes are
ordered across jobs: by the start of the job that made them, then by the job's
own order (``seq``, and ``place`` among equal ones). A point's last write in
that order is its value. Writing the same again, as a replayed batch does,
changes nothing.

Compaction writes the points alone to a new folder and then names that folder in
``live/``. Readers and writers go by the last folder named, so none ever sees
half of one. The folder before is left as it is, for readers still in it.

Old points can be thinned: they leave the store in the same way, and summaries
by the minute take their place in a table beside it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from signalframe.functions import floor_to
from signalframe.operators import store
from signalframe.schemas import MEASUREMENTS

WRITE_ORDER = ["job", "seq", "place"]
_SCHEMA = StructType([StructField("job", LongType()), StructField("place", LongType()), *MEASUREMENTS.fields,
                      StructField("writer", StringType())])

_MINUTES = ("measurement string, key string, minute_start_ms long, points long, min_value double, max_value double, "
            "mean_value double, last_value double, last_ms long")

#: The job number of points that were there before any job.
HISTORY = 0

#: Sums of values beyond this are formed from scaled-down ones, so that they don't overflow.
_HUGE, _SCALE = 1e290, 2.0 ** 64


def by_minute(summaries: DataFrame) -> DataFrame:
    """Merge summaries (columns of ``SharedStore.minutes``) into one for each measurement, key and minute."""
    mean, n = F.col("mean_value"), F.col("points")
    huge = F.max(F.greatest(F.abs("min_value"), F.abs("max_value"))) > _HUGE
    return summaries.groupBy("measurement", "key", "minute_start_ms").agg(
        F.sum(n).alias("points"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.when(huge, F.sum(mean / _SCALE * n) / F.sum(n) * _SCALE).otherwise(F.sum(mean * n) / F.sum(n)).alias("mean_value"),
        F.max_by("last_value", "last_ms").alias("last_value"), F.max("last_ms").alias("last_ms"))


def job_number(spark: SparkSession, job_dir: str | None = None) -> int:
    """The place of a job in the order of writes: its first start, in epoch milliseconds.

    With a ``job_dir`` the number is kept there, so a job that resumes goes on under its own.
    """
    now = time.time_ns() // 1_000_000
    if job_dir is None:
        return now
    path = f"{job_dir}/started"
    try:
        return spark.read.schema("job long").parquet(path).agg(F.min("job")).first()[0]
    except AnalysisException:  # the job's first start
        spark.createDataFrame([(now,)], "job long").coalesce(1).write.parquet(path)
        return now


class SharedStore:
    """The store in folder ``path``.

    A new store first takes over ``history``, writes with the columns of
    ``store.STORE_COLUMNS``, and is there for others once they are complete.
    Points whose time has no calendar date are kept under the null date.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        if self._live() is None:
            if history is not None:
                self._append(history.select(F.lit(HISTORY).cast("long").alias("job"), F.lit(0).cast("long").alias("place"),
                                            *store.STORE_COLUMNS), 0, "history")
            self._name(0)

    def _live(self) -> int | None:
        try:
            return self.spark.read.schema("generation long").parquet(f"{self.path}/live").agg(F.max("generation")).first()[0]
        except AnalysisException:  # nothing stored yet
            return None

    def _name(self, generation: int) -> None:
        self.spark.createDataFrame([(generation,)], "generation long").coalesce(1).write.mode("append").parquet(f"{self.path}/live")

    def _folder(self, generation: int) -> str:
        return f"{self.path}/points/generation={generation}"

    def _read(self, generation: int) -> DataFrame:
        try:
            return self.spark.read.schema(_SCHEMA).parquet(self._folder(generation))
        except AnalysisException:  # no writes yet
            return self.spark.createDataFrame([], _SCHEMA)

    def write(self, points: DataFrame, measurement: str | Column, *, job: int, writer: str, seq: Column | None = None,
              place: Column | None = None, null_removes: bool = False) -> None:
        """Append ``points`` (key, ts_ms, value) in one go.

        Rows with a null value are not stored or, with ``null_removes``, remove
        the point at their key and time. ``writer`` names the output of the job:
        no two may write under one name at the same time.
        """
        rows = (points if null_removes else points.where(F.col("value").isNotNull())).withColumns({
            "__seq": (F.col("seq") if seq is None else seq).cast("long"),
            "__place": F.lit(0).cast("long") if place is None else place.cast("long")})
        m = F.lit(measurement) if isinstance(measurement, str) else measurement
        self._append(store.as_writes(rows.withColumn("__m", m), F.col("__m"), seq=F.col("__seq"), keep=[
            F.lit(job).cast("long").alias("job"), F.col("__place").alias("place")]), self._live(), writer)

    def _append(self, writes: DataFrame, generation: int, writer: str) -> None:
        (writes.sortWithinPartitions(*store.PARTITIONS).write.mode("append").partitionBy(*store.PARTITIONS)
         .parquet(f"{self._folder(generation)}/writer={writer}"))

    def writes(self) -> DataFrame:
        """Every write, unresolved: job, place and the columns of ``store.STORE_COLUMNS``."""
        return self._read(self._live()).select("job", "place", *store.STORE_COLUMNS)

    def points(self) -> DataFrame:
        """The last write of each (measurement, key, ts_ms), unless that removed the point."""
        return store.resolve(self.writes(), WRITE_ORDER).where(F.col("value").isNotNull())

    def minutes(self) -> DataFrame:
        """What thinned points came to: a row for each measurement, key and minute (``minute_start_ms``).

        ``points`` counts them; ``min_value``, ``max_value``, ``mean_value`` and
        ``last_value`` sum up their values, the last being that at ``last_ms``.
        """
        return self._minutes(self._live())

    def _minutes(self, generation: int) -> DataFrame:
        try:
            return self.spark.read.schema(_MINUTES).parquet(f"{self.path}/minutes/generation={generation}")
        except AnalysisException:  # nothing was thinned yet
            return self.spark.createDataFrame([], _MINUTES)

    def compact(self) -> None:
        """Rewrite the store with one write a point.

        What other jobs wrote to the old folder in the meantime is copied over
        after the switch. Only a write that is still open then is missed, so let
        jobs finish their batch, or compact between their runs.
        """
        self._rewrite()

    def thin(self, cutoff_ms: int) -> None:
        """Compact, and replace the points before ``cutoff_ms`` (a whole minute) by summaries, see ``minutes``.

        Both take effect together. Older points written later are added to the
        summaries the next time.
        """
        self._rewrite(cutoff_ms)

    def _rewrite(self, cutoff_ms: int | None = None) -> None:
        generation = self._live()
        fresh = max(generation + 1, time.time_ns() // 1_000_000)  # never the folder of an attempt that failed
        old = self._read(generation)
        seen = set(old.inputFiles())
        latest = store.resolve(old, WRITE_ORDER, keep=["job", "place"])
        minutes = self._minutes(generation)
        if cutoff_ms is not None:
            value = F.col("value")
            gone = latest.where((F.col("ts_ms") < cutoff_ms) & value.isNotNull()).select(
                "measurement", "key", floor_to(F.col("ts_ms"), 60_000).alias("minute_start_ms"), F.lit(1).cast("long").alias("points"),
                value.alias("min_value"), value.alias("max_value"), value.alias("mean_value"), value.alias("last_value"),
                F.col("ts_ms").alias("last_ms"))
            minutes, latest = by_minute(minutes.unionByName(gone)), latest.where(F.col("ts_ms") >= cutoff_ms)
        minutes.write.parquet(f"{self.path}/minutes/generation={fresh}")
        self._append(latest, fresh, "compacted")
        self._name(fresh)
        later = self._read(generation)
        folder = f"/generation={generation}/"
        missed = sorted(name.rsplit(folder, 1)[-1] for name in set(later.inputFiles()) - seen)
        if missed:
            name = F.substring_index("_metadata.file_path", folder, -1)
            self._append(later.where(name.isin(missed)).drop("writer"), fresh, f"carried-{uuid.uuid4().hex[:8]}")
