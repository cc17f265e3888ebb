"""Watching sensors: what each machine's state was, and where sensors fell silent, raised an alarm or went wrong.

All of these look at whole series. None puts a series into one task: a busy
sensor is spread over spans of time or ranges of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import floor_to
from signalframe.operators.carry import SPAN_MS, last_so_far
from signalframe.operators.channels import CHANNEL_KEYS
from signalframe.operators.lateness import DEFAULT_DELAY_MS, readings_lateness
from signalframe.operators.windows import arrival_ms
from signalframe.session import written


def machine_timeline(readings: DataFrame, channels: Sequence[str] = CHANNEL_KEYS, size_ms: int = 1000,
                     span: int = SPAN_MS) -> DataFrame:
    """Each machine's channels side by side: ``machine``, ``second_ms`` and a column for each of ``channels``.

    A key is a machine, a slash and a channel. There is a row for each second in
    which one of the channels has a reading, with the latest value that each
    channel had by the end of that second. Readings without key or value are
    left out.
    """
    channel = F.substring_index("key", "/", -1)
    machine = F.when(F.contains("key", F.lit("/")), F.left("key", F.length("key") - F.length(channel) - 1)).otherwise("")
    known = (readings.where(F.col("key").isNotNull() & F.col("value").isNotNull() & channel.isin(*channels))
             .select(machine.alias("machine"), channel.alias("channel"), floor_to(F.col("ts_ms"), size_ms).alias("second_ms"),
                     F.struct("ts_ms", "seq").alias("at"), "value"))
    own = {c: F.col("channel") == c for c in channels}
    seconds = known.groupBy("machine", "second_ms").agg(
        *[F.max_by(F.when(is_own, F.col("value")), F.when(is_own, F.col("at"))).alias(f"new_{c}") for c, is_own in own.items()])
    carried = last_so_far(written(seconds, "machine-seconds"), ["machine"], {c: F.col(f"new_{c}") for c in channels},
                          order="second_ms", span=span)
    return carried.select("machine", "second_ms", *channels)


def alarm_periods(readings: DataFrame, level: float = 0.4, span: int = SPAN_MS) -> DataFrame:
    """Longest runs of a key's points above ``level``: key, start_ms, end_ms, points and peak.

    ``end_ms`` is the first point after the run, null while the alarm is on. Of
    rewritten points the last value counts. All points of a run have the same
    last quiet point before them, which is what groups them.
    """
    points = written(readings.where(F.col("value").isNotNull()).groupBy("key", "ts_ms")
                     .agg(F.max_by("value", "seq").alias("value")), "alarm-points")
    above = (F.col("value") > level) & ~F.isnan("value")
    since = last_so_far(points, ["key"], {"quiet": F.when(~above, F.col("ts_ms"))}, span=span, before=True)
    runs = since.groupBy("key", "quiet").agg(
        F.min(F.when(above, F.col("ts_ms"))).alias("start_ms"), F.min(F.when(~above, F.col("ts_ms"))).alias("end_ms"),
        F.count(F.when(above, F.lit(1))).alias("points"), F.max(F.when(above, F.col("value"))).alias("peak"))
    return runs.where(F.col("points") > 0).select("key", "start_ms", "end_ms", "points", "peak")


def sensor_outages(readings: DataFrame, factor: int = 10, span: int = SPAN_MS) -> DataFrame:
    """Silences of more than ``factor`` times a key's usual gap: key, from_ms, to_ms, silent_ms and usual_ms.

    The usual gap is the median between neighbouring times. A key that has been
    silent for too long when the readings end has a null ``to_ms``.
    """
    instants = written(readings.where(F.col("key").isNotNull()).select("key", "ts_ms").distinct(), "sensor-instants")
    gaps = written(last_so_far(instants, ["key"], {"from_ms": F.col("ts_ms")}, span=span, before=True)
                   .where(F.col("from_ms").isNotNull())
                   .select("key", "from_ms", F.col("ts_ms").alias("to_ms"), (F.col("ts_ms") - F.col("from_ms")).alias("silent_ms")), "sensor-gaps")
    usual = gaps.groupBy("key").agg(
        F.expr("percentile_disc(0.5) within group (order by silent_ms)").cast("long").alias("usual_ms"), F.max("to_ms").alias("last_ms"))
    newest = readings.agg(F.max("ts_ms")).first()[0]
    going_on = usual.select("key", F.col("last_ms").alias("from_ms"), F.lit(None).cast("long").alias("to_ms"),
                            (F.lit(newest) - F.col("last_ms")).cast("long").alias("silent_ms"), "usual_ms")
    return (gaps.join(usual.drop("last_ms"), "key").select(*going_on.columns).unionByName(going_on)
            .where(F.col("silent_ms") > F.lit(factor) * F.col("usual_ms")))


def _quartiles(values: DataFrame) -> DataFrame:
    """Per key (``key``, ``value``, finite), the smallest values with a quarter and three quarters at or below: q1, q3.

    The distinct values are sorted into ranges over all tasks. Summing up their
    counts range by range places every value in its key's order.
    """
    counted = written(values.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
                      .repartitionByRange(F.col("key").asc_nulls_first(), "value").withColumn("range", F.spark_partition_id()), "value-counts")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("key", "range").agg(F.sum("n").alias("in_range"))
    starts = ranges.select(F.col("key").alias("k"), F.col("range").alias("r"),
                           F.coalesce(F.sum("in_range").over(earlier.partitionBy("key").orderBy("range")), F.lit(0)).alias("start"),
                           F.sum("in_range").over(Window.partitionBy("key")).alias("all"))
    up_to = F.col("start") + F.sum("n").over(Window.partitionBy("key", "range").orderBy("value"))
    placed = (counted.join(starts, F.col("key").eqNullSafe(F.col("k")) & (F.col("range") == F.col("r")))
              .select("key", "value", up_to.alias("up_to"), "all"))
    return placed.groupBy("key").agg(F.min(F.when(F.col("up_to") * 4 >= F.col("all"), F.col("value"))).alias("q1"),
                                     F.min(F.when(F.col("up_to") * 4 >= F.col("all") * 3, F.col("value"))).alias("q3"))


def implausible_readings(readings: DataFrame, reach: float = 3.0) -> DataFrame:
    """Readings that are not finite or lie more than ``reach`` times the quartiles' distance outside them.

    Returns seq, key, ts_ms, value and the key's bounds ``low`` and ``high``,
    null for a key without finite values. Repeated copies count once.
    """
    once = written(readings.where(F.col("value").isNotNull()).select("seq", "key", "ts_ms", "value").dropDuplicates(["seq"]), "readings-once")
    finite = F.abs("value") < float("inf")
    distance = F.lit(reach) * (F.col("q3") - F.col("q1"))
    bounds = _quartiles(once.where(finite).select("key", "value")).select(
        F.col("key").alias("k"), (F.col("q1") - distance).alias("low"), (F.col("q3") + distance).alias("high"))
    outside = ~finite | (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    return once.join(bounds, F.col("key").eqNullSafe(F.col("k")), "left").where(outside).select("seq", "key", "ts_ms", "value", "low", "high")


def fast_clock_losses(readings: DataFrame, size_ms: int = 1000, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Readings whose time made window sums drop others as late: seq, key, ts_ms, ahead_ms and dropped_rows.

    A dropped row is charged to the reading that set the watermark it met: of
    those with the largest time until then, the first to arrive. ``ahead_ms`` is
    how far that reading's clock ran ahead of its arrival.
    """
    late = readings_lateness(readings.select("seq", "ts_ms"), size_ms, delay_ms).where("late")
    charged = late.groupBy((F.col("watermark_ms") + delay_ms).alias("top")).agg(F.count(F.lit(1)).alias("dropped_rows"))
    setters = arrival_ms(readings.select("seq", "key", "ts_ms", "arrival_ts")).join(charged, F.col("ts_ms") == F.col("top"))
    first = F.min_by(F.struct("key", (F.col("ts_ms") - F.col("arrival_ms")).alias("ahead_ms")), "seq").alias("s")
    return (setters.groupBy("ts_ms", "dropped_rows").agg(F.min("seq").alias("seq"), first)
            .select("seq", "s.key", "ts_ms", "s.ahead_ms", "dropped_rows"))
