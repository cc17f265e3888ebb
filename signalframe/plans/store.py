"""Point-store jobs: store readings, compact, merge sums, read series back, export.

Jobs that write take the folder of a lasting store, which every later read and
job sees. Without one they make a new store, which first takes over the stored
``measurements`` where the job needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import schemas
from signalframe.operators import store
from signalframe.operators.shared_store import WRITE_ORDER, SharedStore, job_number
from signalframe.operators.windows import tumbling_sum
from signalframe.session import new_job_dir, written
from signalframe.sources.encode import line_protocol
from signalframe.sources.tables import read_table

RESOLVED_COLUMNS = ["measurement", "key", "ts_ms", "value", "date"]

_DATE_SQL = "CAST(make_timestamp(ts_ms * 1000) AS DATE)"

# Expected store of readings as 'sensors', later writes replacing earlier (DuckDB dialect).
STORE_READINGS_SQL = f"""
SELECT 'sensors' AS measurement, key, ts_ms, arg_max(value, seq) AS value, {_DATE_SQL} AS date
FROM readings WHERE value IS NOT NULL GROUP BY key, ts_ms
"""

# Expected compacted store: latest write per measurement, key and time (DuckDB dialect).
COMPACT_MEASUREMENT_STORE_SQL = """
SELECT max(seq) AS seq, measurement, key, ts_ms, arg_max(value, seq) AS value, arg_max(date, seq) AS date
FROM measurements GROUP BY measurement, key, ts_ms
"""

# Expected store after upserting one-second sums of readings as 'summedSensors' (DuckDB dialect).
MERGE_SUMS_INTO_STORE_SQL = f"""
WITH s AS (
  SELECT key, arg_min(ts_ms, seq) AS ts_ms, sum(value) AS value
  FROM readings GROUP BY key, ts_ms - ((ts_ms % 1000) + 1000) % 1000
), n AS (SELECT * FROM s WHERE value IS NOT NULL),
m AS (
  SELECT measurement, key, ts_ms, arg_max(value, seq) AS value FROM measurements
  GROUP BY measurement, key, ts_ms
), kept AS (
  SELECT m.* FROM m WHERE NOT (m.measurement = 'summedSensors' AND EXISTS (
    SELECT 1 FROM n WHERE n.key IS NOT DISTINCT FROM m.key AND n.ts_ms = m.ts_ms))
)
SELECT measurement, key, ts_ms, value, {_DATE_SQL} AS date FROM (
  SELECT * FROM kept UNION ALL SELECT 'summedSensors', key, ts_ms, value FROM n)
"""

_RESOLVED_SQL = """
r AS (SELECT measurement, key, ts_ms, max(seq) AS seq, arg_max(value, seq) AS value
      FROM measurements GROUP BY measurement, key, ts_ms)
"""

# Expected stored series for the default measurement, key and 30 s range (DuckDB dialect).
SELECT_SERIES_SQL = "WITH " + _RESOLVED_SQL + """
SELECT ts_ms, value FROM r
WHERE measurement = 'sensors' AND key = 'hall-a/line-1/pressure'
  AND ts_ms > 1777863600000 - 30000 AND ts_ms <= 1777863600000
"""

# Expected dashboard panels (DuckDB dialect; order checked separately).
DASHBOARD_PANELS_SQL = "WITH " + _RESOLVED_SQL + """
SELECT measurement, ts_ms, value FROM r
WHERE measurement IN ('sensors', 'summedSensors') AND key = 'hall-a/line-1/pressure'
  AND ts_ms > 1777863600000 - 30000 AND ts_ms <= 1777863600000
ORDER BY measurement = 'summedSensors', ts_ms
"""

# Expected sums recomputed from resolved raw points (DuckDB dialect).
RECOMPUTE_SUMS_FROM_STORE_SQL = "WITH " + _RESOLVED_SQL + """
SELECT 'summedSensors' AS measurement, key,
       ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms,
       arg_min(ts_ms, seq) AS ts_ms, sum(value) AS value
FROM r WHERE measurement = 'sensors'
GROUP BY key, ts_ms - ((ts_ms % 1000) + 1000) % 1000
"""


# Expected hourly sums of resolved raw points per key (DuckDB dialect).
BACKFILL_SUMS_FROM_STORE_HOURLY_SQL = "WITH " + _RESOLVED_SQL + """
SELECT key,
       ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start_ms,
       arg_min(ts_ms, seq) AS ts_ms, sum(value) AS value
FROM r WHERE measurement = 'sensors'
GROUP BY key, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000
"""


def _measurements(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "measurements").select(*store.STORE_COLUMNS)


def _lasting_store(spark: SparkSession, tables: str, store_dir: str | None) -> SharedStore:
    return SharedStore(spark, store_dir or new_job_dir(spark, "store"), history=_measurements(spark, tables))


def store_readings(spark: SparkSession, tables: str, store_dir: str | None = None) -> DataFrame:
    """Write readings into the store as 'sensors' and read them back with rewrites resolved."""
    points = SharedStore(spark, store_dir or new_job_dir(spark, "store"))
    points.write(read_table(spark, tables, "readings"), schemas.RAW, job=job_number(spark), writer="readings")
    return points.points().where(F.col("measurement") == schemas.RAW).select(*RESOLVED_COLUMNS)


def compact_measurement_store(spark: SparkSession, tables: str, store_dir: str | None = None) -> DataFrame:
    """Rewrite the store keeping only each point's latest write; read it back.

    Readers switch to the new files once these are complete.
    """
    points = _lasting_store(spark, tables, store_dir)
    points.compact()
    return points.writes().where(F.col("value").isNotNull()).select(*store.STORE_COLUMNS)


def merge_sums_into_store(spark: SparkSession, tables: str, store_dir: str | None = None) -> DataFrame:
    """Upsert fresh one-second sums of readings as 'summedSensors'; read the whole store back.

    Only the sums are written. Each replaces a stored one at the same key and
    time, and other measurements stay as they were.
    """
    points = _lasting_store(spark, tables, store_dir)
    points.write(tumbling_sum(read_table(spark, tables, "readings"), 1000), schemas.SUMMED, job=job_number(spark), writer="merged", seq=F.lit(0))
    return points.points().select(*RESOLVED_COLUMNS)


def select_series(spark: SparkSession, tables: str) -> DataFrame:
    """The default stored series over the 30 s before the default end time."""
    return store.select_series(_measurements(spark, tables))


def ordered_series(spark: SparkSession, tables: str) -> DataFrame:
    """The default stored series in ascending time."""
    return store.ordered_series(_measurements(spark, tables))


def dashboard_panels(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and summed panels of the default key, panel then time order."""
    return store.dashboard_panels(_measurements(spark, tables))


def recompute_sums_from_store(spark: SparkSession, tables: str, store_dir: str | None = None) -> DataFrame:
    """One-second sums of the stored raw points, written back as 'summedSensors'; returns them.

    They replace stored sums at the same key and time.
    """
    points = _lasting_store(spark, tables, store_dir)
    raw = store.resolve(points.writes().where(F.col("measurement") == schemas.RAW), WRITE_ORDER, keep=["job", "place"])
    sums = written(tumbling_sum(raw.where(F.col("value").isNotNull()), 1000, order=WRITE_ORDER), "recomputed-sums")
    points.write(sums, schemas.SUMMED, job=job_number(spark), writer="recomputed", seq=F.lit(0))
    return sums.select(F.lit(schemas.SUMMED).alias("measurement"), "key", "window_start_ms", "ts_ms", "value")


def backfill_sums_from_store_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly sums per key of the resolved raw points: the longer-range view of the summed series.

    ts_ms is that of the hour's first written point (smallest seq).
    """
    raw = store.resolve(_measurements(spark, tables).where(F.col("measurement") == schemas.RAW))
    return tumbling_sum(raw, 3_600_000).select("key", "window_start_ms", "ts_ms", "value")


def export_line_protocol(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved store points as line-protocol text files; refused points go to a report."""
    lines, refused = line_protocol(store.resolve(_measurements(spark, tables)))
    path = new_job_dir(spark, "line-protocol")
    lines.select("line").write.text(f"{path}/lines")
    refused.write.parquet(f"{path}/refused")
    return spark.read.text(f"{path}/lines").withColumnRenamed("value", "line")
