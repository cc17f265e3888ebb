"""Producer and export jobs: sensor records out, and the default derive-store-sum job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import schemas
from signalframe.operators import store
from signalframe.operators.channels import derive_channels
from signalframe.operators.windows import arrival_ms, tumbling_sum
from signalframe.session import new_job_dir
from signalframe.sources.encode import encode_reading_lines as encode
from signalframe.sources.tables import read_table

SOURCE_KEY = "hall-a/line-1/pressure"

# Expected store of the default job: derived channels raw, and summed by arrival second (DuckDB dialect).
PROCESSING_TIME_RAW_AND_SUMMED_SQL = """
WITH p AS (
  SELECT seq, ts_ms, arrival_ts, row_number() OVER (ORDER BY seq) - 1 AS i
  FROM readings WHERE key = 'hall-a/line-1/pressure'
), q AS (SELECT *, (i % 10) / 10.0 AS ph,
                (epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 1000) + 1000) % 1000) // 1000 AS a FROM p
), d AS (
  SELECT seq, i, ts_ms, a, 'temp' AS key, ph AS value FROM q
  UNION ALL SELECT seq, i, ts_ms, a, 'pressure', sin(ph * 2 * pi()) FROM q
  UNION ALL SELECT seq, i, ts_ms, a, 'door', CASE WHEN ph > 0.4 THEN 1.0 ELSE 0.0 END FROM q
), s AS (
  SELECT key, a - ((a % 1000) + 1000) % 1000 AS ws, arg_min(ts_ms, seq) AS ts_ms, sum(value) AS value
  FROM d GROUP BY 1, 2
)
SELECT 'sensors' AS measurement, key, ts_ms, arg_max(value, {'s': seq, 'i': i}) AS value FROM d GROUP BY key, ts_ms
UNION ALL
SELECT 'summedSensors', key, ts_ms, arg_max(value, ws) FROM s GROUP BY key, ts_ms
"""


def encode_reading_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Readings as ``ts,key,value`` records: seq, line. Refused rows are reported by seq."""
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value")
    encoded, refused = encode(readings)
    path = new_job_dir(spark, "encode-refused")
    refused.write.parquet(path)
    return encoded.select("seq", "line")


def publish_derived_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Three channels derived from the default series, published as sensor-record text.

    Writes the records to a new text folder and returns seq, key, ts_ms,
    value and line for each derived row.
    """
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value")
    derived = derive_channels(readings, SOURCE_KEY, n=10, level=0.4)
    encoded, _ = encode(derived)
    path = new_job_dir(spark, "derived-records")
    encoded.select("seq", "key", "ts_ms", "value", "line").write.parquet(path)
    return spark.read.parquet(path)


def processing_time_raw_and_summed(spark: SparkSession, tables: str) -> DataFrame:
    """The default job: three derived channels stored raw and as sums per arrival second.

    The source is read once. Raw points are written with the source row's
    position as the write order, so of two points at one channel and time the
    later arrival wins. Each sum is written at the time of its window's first
    row, in window order, so of two windows landing on one time the later wins.
    """
    readings = read_table(spark, tables, "readings").select("seq", "key", "ts_ms", "value", "arrival_ts")
    derived = derive_channels(arrival_ms(readings), SOURCE_KEY, n=10, level=0.4,
                              keep=("seq", "ts_ms", "arrival_ms"), index_col="row_index")
    path = new_job_dir(spark, "store")
    store.write_store(store.as_writes(derived, schemas.RAW, seq=F.col("row_index")), path)
    sums = tumbling_sum(derived, 1000, bucket_col="arrival_ms")
    store.write_store(store.as_writes(sums, schemas.SUMMED, seq=F.col("window_start_ms")), path)
    return store.resolve(store.read_store(spark, path)).select("measurement", "key", "ts_ms", "value")
