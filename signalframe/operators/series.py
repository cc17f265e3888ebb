"""Row-wise series operators: relabel, union, and the derived sine and threshold channels.

Each keeps its input's partitioning and runs as a narrow projection or filter:
no shuffle, no Python, whole-stage codegen end to end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT = ["key", "ts_ms", "value"]


def union_series(*series: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merge series of one point type, keeping every row and duplicate (UNION ALL)."""
    cols = columns or POINT
    out = series[0].select(*cols)
    for s in series[1:]:
        out = out.unionByName(s.select(*cols))
    return out


def relabel(points: DataFrame, source_key: str, new_key: str) -> DataFrame:
    """Rows of one key, compared byte for byte, given a new constant key."""
    return points.where(F.col("key") == F.lit(source_key)).withColumn("key", F.lit(new_key))


def sine_of_phase(value: Column) -> Column:
    """``sin(v * 2 * pi)``: a phase in cycles as a sine; the product is formed left to right."""
    return F.sin(value * F.lit(2.0) * F.lit(math.pi))


def above_level(value: Column, level: float) -> Column:
    """1.0 where ``value > level`` (strictly), else 0.0; NaN gives 0.0, null stays null."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(value), F.lit(0.0))
            .when(value > F.lit(level), F.lit(1.0))
            .otherwise(F.lit(0.0)))


def sine_channel(points: DataFrame) -> DataFrame:
    """Replace each value by the sine of its phase."""
    return points.withColumn("value", sine_of_phase(F.col("value")))


def threshold_channel(points: DataFrame, level: float = 0.4) -> DataFrame:
    """Replace each value by 1.0 where it exceeds ``level``, else 0.0."""
    return points.withColumn("value", above_level(F.col("value"), level))
