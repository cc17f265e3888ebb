"""Monitoring jobs over the stored readings: machine states, outages, alarms, faulty values and fast clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import monitoring
from signalframe.sources.tables import read_table

# Expected state of each machine, second by second (DuckDB dialect).
MACHINE_TIMELINE_SQL = """
WITH r AS (
  SELECT *, regexp_extract(key, '([^/]*)$', 1) AS channel, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS s
  FROM readings WHERE key IS NOT NULL AND value IS NOT NULL
), m AS (
  SELECT *, CASE WHEN contains(key, '/') THEN left(key, length(key) - length(channel) - 1) ELSE '' END AS machine
  FROM r WHERE channel IN ('temp', 'pressure', 'door')
), l AS (
  SELECT machine, channel, s, arg_max(value, {'t': ts_ms, 's': seq}) AS value FROM m GROUP BY ALL
)
SELECT k.machine, k.s AS second_ms, t.value AS temp, p.value AS pressure, d.value AS door
FROM (SELECT DISTINCT machine, s FROM l) k
ASOF LEFT JOIN (SELECT * FROM l WHERE channel = 'temp') t ON k.machine = t.machine AND k.s >= t.s
ASOF LEFT JOIN (SELECT * FROM l WHERE channel = 'pressure') p ON k.machine = p.machine AND k.s >= p.s
ASOF LEFT JOIN (SELECT * FROM l WHERE channel = 'door') d ON k.machine = d.machine AND k.s >= d.s
"""

# Expected alarms above 0.4 (DuckDB dialect).
ALARM_PERIODS_SQL = """
WITH p AS (SELECT key, ts_ms, arg_max(value, seq) AS value FROM readings WHERE value IS NOT NULL GROUP BY key, ts_ms),
a AS (SELECT *, value > 0.4 AND NOT isnan(value) AS above FROM p),
n AS (
  SELECT *, sum(CASE WHEN above THEN 0 ELSE 1 END) OVER (PARTITION BY key ORDER BY ts_ms) AS quiet,
         min(CASE WHEN above THEN NULL ELSE ts_ms END) OVER (
           PARTITION BY key ORDER BY ts_ms ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_quiet
  FROM a
)
SELECT key, min(ts_ms) AS start_ms, min(next_quiet) AS end_ms, count(*) AS points, max(value) AS peak
FROM n WHERE above GROUP BY key, quiet
"""

# Expected silences over ten times a sensor's usual gap (DuckDB dialect).
SENSOR_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT key, ts_ms FROM readings WHERE key IS NOT NULL),
g AS (SELECT key, lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) AS from_ms, ts_ms AS to_ms FROM t),
u AS (
  SELECT key, quantile_disc(to_ms - from_ms, 0.5) AS usual_ms, max(to_ms) AS last_ms
  FROM g WHERE from_ms IS NOT NULL GROUP BY key
), o AS (
  SELECT key, from_ms, to_ms, to_ms - from_ms AS silent_ms, usual_ms FROM g JOIN u USING (key) WHERE from_ms IS NOT NULL
  UNION ALL SELECT key, last_ms, NULL, (SELECT max(ts_ms) FROM readings) - last_ms, usual_ms FROM u
)
SELECT * FROM o WHERE silent_ms > 10 * usual_ms
"""

# Expected faulty values (DuckDB dialect).
IMPLAUSIBLE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, key, ts_ms, value FROM readings WHERE value IS NOT NULL),
f AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY value) AS i, count(*) OVER (PARTITION BY key) AS n
  FROM r WHERE isfinite(value)
), q AS (
  SELECT key, min(CASE WHEN 4 * i >= n THEN value END) AS q1, min(CASE WHEN 4 * i >= 3 * n THEN value END) AS q3
  FROM f GROUP BY key
), b AS (SELECT key, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT r.seq, r.key, r.ts_ms, r.value, b.low, b.high
FROM r LEFT JOIN b ON r.key IS NOT DISTINCT FROM b.key
WHERE NOT isfinite(r.value) OR r.value < b.low OR r.value > b.high
"""

# Expected readings that made others late (DuckDB dialect).
FAST_CLOCK_LOSSES_SQL = """
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM readings
), late AS (
  SELECT top, count(*) AS dropped_rows FROM w WHERE ts_ms - ((ts_ms % 1000) + 1000) % 1000 + 999 <= top - 1000 GROUP BY top
), s AS (SELECT DISTINCT seq, key, ts_ms, arrival_ts FROM readings)
SELECT s.seq, s.key, s.ts_ms,
       s.ts_ms - (epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 1000) + 1000) % 1000) // 1000 AS ahead_ms, dropped_rows
FROM late JOIN s ON s.ts_ms = late.top
QUALIFY row_number() OVER (PARTITION BY s.ts_ms ORDER BY s.seq) = 1
"""


def machine_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature, pressure and door state of every machine, one row a second, each as last known by then."""
    return monitoring.machine_timeline(read_table(spark, tables, "readings"))


def alarm_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Every period in which a sensor stayed above the default level."""
    return monitoring.alarm_periods(read_table(spark, tables, "readings"))


def sensor_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Every stretch in which a sensor stayed silent far longer than usual, those still going on included."""
    return monitoring.sensor_outages(read_table(spark, tables, "readings"))


def implausible_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings far outside their sensor's usual range, with that range."""
    return monitoring.implausible_readings(read_table(spark, tables, "readings"))


def fast_clock_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Readings whose clocks ran ahead and made window sums drop others, with how many each one cost."""
    return monitoring.fast_clock_losses(read_table(spark, tables, "readings"))
