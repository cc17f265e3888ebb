"""Gain-control jobs over stored readings and controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators.gain import amplify, current_gain
from signalframe.operators.windows import arrival_ms, tumbling_sum
from signalframe.sources.tables import read_table

AMPLIFIED_COLUMNS = ["seq", "key", "ts_ms", "value", "amplitude"]

# Controls reduced to one per key and time, the largest seq winning (DuckDB dialect).
_CONTROLS_SQL = """
c AS (SELECT key, ts_ms, arg_max(amplitude, seq) AS amplitude FROM controls GROUP BY key, ts_ms)
"""

# Expected result of scaling readings by the latest gain at or before each reading (DuckDB dialect).
AMPLIFY_READINGS_SQL = "WITH " + _CONTROLS_SQL + """
SELECT r.seq, r.key, r.ts_ms,
       r.value * coalesce(c.amplitude, 0.0) AS value,
       coalesce(c.amplitude, 0.0) AS amplitude
FROM readings r ASOF LEFT JOIN c ON r.key = c.key AND r.ts_ms >= c.ts_ms
"""

# Expected result of scaling readings by the gain in force when each arrived (DuckDB dialect).
AMPLIFY_BY_ARRIVAL_SQL = "WITH " + _CONTROLS_SQL + """,
r AS (SELECT *, (epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 1000) + 1000) % 1000) // 1000 AS a
      FROM readings)
SELECT r.seq, r.key, r.ts_ms,
       r.value * coalesce(c.amplitude, 0.0) AS value,
       coalesce(c.amplitude, 0.0) AS amplitude
FROM r ASOF LEFT JOIN c ON r.key = c.key AND r.a >= c.ts_ms
"""

# Expected gain each key holds now (DuckDB dialect).
CURRENT_GAIN_STATE_SQL = """
SELECT key, max({'t': ts_ms, 's': seq}).t AS ts_ms, max({'t': ts_ms, 's': seq}).s AS seq,
       arg_max(amplitude, {'t': ts_ms, 's': seq}) AS amplitude
FROM controls GROUP BY key
"""

# Expected one-second sums of scaled readings (DuckDB dialect).
AMPLIFIED_WINDOW_SUM_SQL = "WITH " + _CONTROLS_SQL + """,
a AS (
  SELECT r.seq, r.key, r.ts_ms, r.value * coalesce(c.amplitude, 0.0) AS value
  FROM readings r ASOF LEFT JOIN c ON r.key = c.key AND r.ts_ms >= c.ts_ms
)
SELECT key, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms,
       arg_min(ts_ms, seq) AS ts_ms, sum(value) AS value
FROM a GROUP BY 1, 2
"""


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    readings = read_table(spark, tables, "readings")
    controls = read_table(spark, tables, "controls").select("seq", "key", "ts_ms", "amplitude")
    return readings, controls


def amplify_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading scaled by its key's latest gain at or before its event time (0.0 before any)."""
    readings, controls = _inputs(spark, tables)
    return amplify(readings.select("seq", "key", "ts_ms", "value"), controls).select(*AMPLIFIED_COLUMNS)


def amplify_by_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading scaled by the gain its key held when the reading arrived."""
    readings, controls = _inputs(spark, tables)
    scaled = amplify(arrival_ms(readings.select("seq", "key", "ts_ms", "value", "arrival_ts")), controls,
                     time_col="arrival_ms")
    return scaled.select(*AMPLIFIED_COLUMNS)


def current_gain_state(spark: SparkSession, tables: str) -> DataFrame:
    """The control each key currently holds."""
    _, controls = _inputs(spark, tables)
    return current_gain(controls)


def amplified_window_sum(spark: SparkSession, tables: str) -> DataFrame:
    """One-second sums per key of the scaled readings."""
    readings, controls = _inputs(spark, tables)
    scaled = amplify(readings.select("seq", "key", "ts_ms", "value"), controls)
    return tumbling_sum(scaled, 1000).select("key", "window_start_ms", "ts_ms", "value")
