"""Event-time jobs: stamping, late-row detection and late-aware window sums.

The watermark a row meets is the largest event time among earlier arrivals,
minus a one-second delay; a row whose window has already closed under that
watermark is late and dropped. These batch jobs give the exact result of that
rule over a whole table; the streaming jobs apply it batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import timestamp_of_ms
from signalframe.operators.lateness import (
    ARRIVAL_BLOCK_MICROS,
    ARRIVAL_ORDER,
    DEFAULT_DELAY_MS,
    block_index,
    mark_late,
    readings_lateness,
    with_watermark_before,
)
from signalframe.operators.shared_store import SharedStore, job_number
from signalframe.operators.windows import tumbling_sum
from signalframe.plans.decode import DECODE_READING_FIELDS_CTE, accepted_records
from signalframe.schemas import SUMMED
from signalframe.session import new_job_dir, written
from signalframe.sources.lines import classify_reading_lines
from signalframe.sources.tables import read_table

SUM_COLUMNS = ["key", "window_start_ms", "ts_ms", "value"]

# Readings with the watermark each met, in seq order (DuckDB dialect).
_WATERMARK_SQL = """
w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000
         AS watermark_ms,
         ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms
  FROM readings
)
"""

# Expected late-row report (DuckDB dialect).
LATE_READING_REPORT_SQL = "WITH " + _WATERMARK_SQL + """
SELECT seq, key, ts_ms, value, window_start_ms, watermark_ms FROM w
WHERE window_start_ms + 999 <= watermark_ms
"""

# Expected late-aware one-second sums (DuckDB dialect).
EVENT_TIME_WINDOW_SUM_SQL = "WITH " + _WATERMARK_SQL + """
SELECT key, window_start_ms, arg_min(ts_ms, seq) AS ts_ms, sum(value) AS value FROM w
WHERE watermark_ms IS NULL OR window_start_ms + 999 > watermark_ms
GROUP BY key, window_start_ms
"""

# Expected readings stamped with event time (DuckDB dialect).
STAMP_EVENT_TIME_SQL = """
SELECT seq, key, ts_ms, value, make_timestamp(ts_ms * 1000) AS event_time FROM readings
"""


# Expected sums of every decoded sensor record, stamped by earliest arrival (DuckDB dialect).
BACKFILL_SUMS_FROM_LINES_SQL = DECODE_READING_FIELDS_CTE + """
, a AS (
  SELECT partition, "offset", arrival_ts, kf AS key, ts_ms, value FROM v
  WHERE line IS NOT NULL AND enough AND ts_ms IS NOT NULL AND value IS NOT NULL
)
SELECT key, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms,
       min({'a': arrival_ts, 'p': partition, 'o': "offset", 't': ts_ms}).t AS ts_ms,
       sum(value) AS value
FROM a GROUP BY 1, 2
"""


def stamp_event_time(points: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Add event_time (the instant ts_ms after the epoch) and declare it with a watermark delay.

    A time outside the years 1 to 9999, say one sent in nanoseconds, has no event_time.
    """
    stamped = points.withColumn("event_time", timestamp_of_ms(F.col("ts_ms")))
    return stamped.withWatermark("event_time", f"{delay_ms} milliseconds")


def stamp_event_time_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with their event time, declared with a one-second watermark delay."""
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value")
    return stamp_event_time(readings)


def late_reading_report(spark: SparkSession, tables: str) -> DataFrame:
    """Readings a one-second event-time sum drops as late, with the watermark that dropped them."""
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value")
    return (readings_lateness(readings)
            .where(F.col("late"))
            .select("seq", "key", "ts_ms", "value", "window_start_ms", "watermark_ms"))


def event_time_window_sum(spark: SparkSession, tables: str) -> DataFrame:
    """One-second sums of the readings that are not late; every window emitted at the end."""
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value")
    kept = readings_lateness(readings).where(~F.col("late"))
    return tumbling_sum(kept, 1000).select(*SUM_COLUMNS)


def decoded_with_arrival(lines: DataFrame) -> DataFrame:
    """Accepted sensor records with their arrival time: partition, offset, arrival_ts, key, ts_ms, value."""
    return (classify_reading_lines(lines)
            .where(F.col("reason").isNull())
            .select("partition", "offset", "arrival_ts", "key", "ts_ms", "value"))


def decoded_lines_lateness(lines: DataFrame, size_ms: int = 1000, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Decoded sensor records in arrival order with watermark_ms, window_start_ms and ``late``."""
    wm = with_watermark_before(decoded_with_arrival(lines),
                               block_of=block_index(F.unix_micros(F.col("arrival_ts")), ARRIVAL_BLOCK_MICROS),
                               order=ARRIVAL_ORDER, delay_ms=delay_ms)
    return mark_late(wm, size_ms)


def backfill_sums_from_lines(spark: SparkSession, tables: str, store_dir: str | None = None) -> DataFrame:
    """Every one-second sum of the retained sensor topic, none dropped as late, stored as 'summedSensors'.

    ts_ms is that of the window's earliest arriving record (arrival time,
    then partition, then offset). Bad records go to a quarantine with the reason.
    """
    points = SharedStore(spark, store_dir or new_job_dir(spark, "store"))
    decoded = accepted_records(classify_reading_lines(read_table(spark, tables, "reading_lines")), new_job_dir(spark, "readings"))
    sums = written(tumbling_sum(decoded, 1000, order=ARRIVAL_ORDER).select(*SUM_COLUMNS), "backfilled-sums")
    points.write(sums, SUMMED, job=job_number(spark), writer="backfilled", seq=F.lit(0))
    return sums
