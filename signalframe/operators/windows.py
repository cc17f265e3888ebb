"""Tumbling-window sums per key.

A window sum keeps the time of the first row to arrive in the window, not the
window start, so both are returned. "First to arrive" is the smallest value
of an order column (``seq`` by default). With a single ``long`` order column
the aggregate stays a hash aggregate with a map-side partial sum, so the
shuffle carries at most one row per key and window per task; a hot key is
spread over its many windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions import epoch_ms, floor_to


def _order_value(order: str | Sequence[str]) -> Column:
    if isinstance(order, str):
        return F.col(order)
    return F.struct(*[F.col(c) for c in order])


def tumbling_sum(points: DataFrame, size_ms: int = 1000, *, bucket_col: str = "ts_ms",
                 order: str | Sequence[str] = "seq", key_col: str = "key",
                 value_col: str = "value", stamp_col: str = "ts_ms") -> DataFrame:
    """Sum ``value`` per key and window ``[s, s + size_ms)`` of ``bucket_col``.

    Returns key, window_start_ms, ts_ms, value where ts_ms is ``stamp_col`` of
    the row with the smallest ``order`` (a column, or several compared in
    turn). Nulls are skipped; an all-null window sums to null; NaN and
    opposite infinities give NaN. A null key is a group of its own; empty
    windows emit nothing.
    """
    return (points
            .withColumn("__window", floor_to(F.col(bucket_col), size_ms))
            .groupBy(F.col(key_col).alias("key"), F.col("__window").alias("window_start_ms"))
            .agg(F.min_by(F.col(stamp_col), _order_value(order)).alias("ts_ms"),
                 F.sum(F.col(value_col)).alias("value")))


def arrival_ms(points: DataFrame, arrival_col: str = "arrival_ts", out: str = "arrival_ms") -> DataFrame:
    """Add the arrival time in epoch milliseconds, rounded down."""
    return points.withColumn(out, epoch_ms(F.col(arrival_col)))
