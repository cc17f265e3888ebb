"""Window-sum jobs over the stored tables: the flagship one-second sum and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators.windows import arrival_ms, tumbling_sum
from signalframe.sources.tables import events_as_points, read_table

SUM_COLUMNS = ["key", "window_start_ms", "ts_ms", "value"]

# Expected result of the one-second sum over readings (DuckDB dialect).
TUMBLING_SUM_SQL = """
SELECT key,
       ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms,
       arg_min(ts_ms, seq) AS ts_ms,
       sum(value) AS value
FROM readings
GROUP BY 1, 2
"""

# Expected result of the hourly sum over events read as points (DuckDB dialect).
TUMBLING_SUM_HOURLY_EVENTS_SQL = """
WITH p AS (
  SELECT event_type AS key,
         (epoch_us(ts) - ((epoch_us(ts) % 1000) + 1000) % 1000) // 1000 AS ts_ms,
         value, event_id AS seq
  FROM events WHERE ts IS NOT NULL
)
SELECT key,
       ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start_ms,
       min({'s': seq, 't': ts_ms}).t AS ts_ms,
       sum(value) AS value
FROM p
GROUP BY 1, 2
"""

# Expected result of the one-second sum bucketed by arrival time (DuckDB dialect).
PROCESSING_TIME_WINDOW_SUM_SQL = """
WITH r AS (
  SELECT *, (epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 1000) + 1000) % 1000) // 1000 AS a
  FROM readings
)
SELECT key,
       a - ((a % 1000) + 1000) % 1000 AS window_start_ms,
       arg_min(ts_ms, seq) AS ts_ms,
       sum(value) AS value
FROM r
GROUP BY 1, 2
"""


def tumbling_sum_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One-second sums of readings per key, stamped with the first arriving row's time."""
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value")
    return tumbling_sum(readings, 1000).select(*SUM_COLUMNS)


def tumbling_sum_hourly_events(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly sums of the shared events table read as points, one series per event type."""
    points = events_as_points(read_table(spark, tables, "events"))
    return tumbling_sum(points, 3_600_000, order=["seq", "ts_ms"]).select(*SUM_COLUMNS)


def processing_time_window_sum(spark: SparkSession, tables: str) -> DataFrame:
    """One-second sums bucketed by arrival time; nothing is late. ts_ms is the event time
    of the window's first arriving row."""
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value", "arrival_ts")
    return (tumbling_sum(arrival_ms(readings), 1000, bucket_col="arrival_ms")
            .select(*SUM_COLUMNS))
