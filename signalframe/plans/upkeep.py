"""Looking after a lasting point store: correct late sums, recover lost points, thin old ones, import an export.

Each job takes the store's folder. Without one it makes a new store, which first
takes over the stored ``measurements`` where the job needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.repair import late_window_sums
from signalframe.operators.repair import recover_lost_points as recover
from signalframe.operators.shared_store import SharedStore, job_number
from signalframe.plans.decode import DECODE_READING_FIELDS_CTE
from signalframe.schemas import SUMMED
from signalframe.session import new_job_dir, written
from signalframe.sources.line_protocol import classify_line_protocol, read_lines_in_order
from signalframe.sources.lines import classify_reading_lines
from signalframe.sources.tables import read_table
from signalframe.streaming.store_feeds import in_order_of_arrival

#: The default end of the thinned stretch: 2026-05-04 00:00 UTC.
CUTOFF_MS = 1_777_852_800_000

# Expected windows that lost late readings, with both sums (DuckDB dialect).
CORRECT_LATE_SUMS_SQL = """
WITH w AS (
  SELECT *, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS s,
         max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM readings
), m AS (SELECT *, coalesce(s + 999 <= wm, false) AS late FROM w)
SELECT key, s AS window_start_ms, arg_min(ts_ms, seq) AS ts_ms, sum(value) FILTER (NOT late) AS live_value, sum(value) AS value,
       count(*) FILTER (late) AS late_rows
FROM m GROUP BY key, s HAVING count(*) FILTER (late) > 0
"""

# Expected points written back after a loss, with the sums they belong to (DuckDB dialect).
RECOVER_LOST_POINTS_SQL = DECODE_READING_FIELDS_CTE + """,
topic AS (
  SELECT kf AS key, ts_ms, max({'a': arrival_ts, 'p': partition, 'o': "offset", 'v': value}) AS r FROM v
  WHERE line IS NOT NULL AND enough AND ts_ms IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), p AS (
  SELECT measurement, key, ts_ms, arg_max(value, seq) AS value, max(seq) AS seq FROM measurements
  WHERE measurement = 'sensors' GROUP BY ALL
), lost AS (
  SELECT * FROM topic t WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.key = t.key AND p.ts_ms = t.ts_ms)
),
both_kinds AS (
  SELECT key, ts_ms, value, {'job': 0, 'a': NULL::TIMESTAMPTZ, 'p': NULL::INT, 'o': seq} AS nth FROM p
  UNION ALL SELECT key, ts_ms, r.v, {'job': 1, 'a': r.a, 'p': r.p, 'o': r.o} FROM lost
), windowed AS (SELECT *, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS w FROM both_kinds)
SELECT 'sensors' AS measurement, key, ts_ms, r.v AS value FROM lost
UNION ALL
SELECT 'summedSensors', key, arg_min(ts_ms, nth), sum(value) FROM windowed GROUP BY key, w HAVING max(nth.job) = 1
"""

# Expected summaries of the points before the default cutoff (DuckDB dialect).
THIN_OLD_POINTS_SQL = """
WITH p AS (SELECT measurement, key, ts_ms, arg_max(value, seq) AS value FROM measurements GROUP BY ALL)
SELECT measurement, key, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS minute_start_ms, count(*) AS points, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts_ms) AS last_value
FROM p WHERE ts_ms < 1777852800000 GROUP BY 1, 2, 3
"""


def _store(spark: SparkSession, store_dir: str | None, history: DataFrame | None = None) -> SharedStore:
    return SharedStore(spark, store_dir or new_job_dir(spark, "store"), history)


def correct_late_sums(spark: SparkSession, tables: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored one-second sums of all windows that lost late readings.

    Only those windows' ``summedSensors`` points are written. Returns them with
    the sum that the live job had stored and the number of late rows.
    """
    sums = written(late_window_sums(read_table(spark, tables, "readings")), "corrected-sums")
    _store(spark, store_dir).write(sums, SUMMED, job=job_number(spark), writer="corrected", seq=F.lit(0))
    return sums


def recover_lost_points(spark: SparkSession, tables: str, store_dir: str | None = None) -> DataFrame:
    """Write back what the retained topic holds but the store lost, with the sums; returns every point written."""
    decoded = classify_reading_lines(read_table(spark, tables, "reading_lines")).where(F.col("reason").isNull())
    return recover(_store(spark, store_dir, read_table(spark, tables, "measurements")), in_order_of_arrival(decoded, "value"))


def thin_old_points(spark: SparkSession, tables: str, store_dir: str | None = None, cutoff_ms: int = CUTOFF_MS) -> DataFrame:
    """Replace stored points before ``cutoff_ms`` by one-minute summaries; returns all summaries of the store."""
    points = _store(spark, store_dir, read_table(spark, tables, "measurements"))
    points.thin(cutoff_ms)
    return points.minutes().drop("last_ms")


def import_line_protocol(spark: SparkSession, lines_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the line-protocol text files in ``lines_dir`` into the store; later lines replace earlier ones.

    Files are taken in the order of their names. Lines that do not parse go to a
    quarantine under the store, with the reason. Returns the stored points.
    """
    points, number = _store(spark, store_dir), job_number(spark)
    parsed = written(classify_line_protocol(read_lines_in_order(spark, lines_dir)), "parsed-lines")
    parsed.where(F.col("reason").isNotNull()).select("seq", "place", "line", "reason").write.parquet(f"{points.path}/quarantine/job={number}")
    points.write(parsed.where(F.col("reason").isNull()), F.col("measurement"), job=number, writer="imported", place=F.col("place"))
    return points.points().select("measurement", "key", "ts_ms", "value", "date")
