"""Canonical frame layouts. Every operator takes and returns these column sets.

points        key STRING, ts_ms BIGINT, value DOUBLE, seq BIGINT
controls      key STRING, ts_ms BIGINT, amplitude DOUBLE, seq BIGINT
sums          key STRING, window_start_ms BIGINT, ts_ms BIGINT, value DOUBLE
measurements  seq BIGINT, measurement STRING, key STRING, ts_ms BIGINT, value DOUBLE, date DATE

``seq`` is arrival order: the order a single-threaded consumer would see.
A DataFrame has no row order of its own, so every order-sensitive operator
takes it from a column.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READINGS = StructType([
    StructField("seq", LongType()),
    StructField("key", StringType()),
    StructField("ts_ms", LongType()),
    StructField("value", DoubleType()),
    StructField("arrival_ts", TimestampType()),
])

RECORD_LINES = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("line", StringType()),
])

CONTROLS = StructType([
    StructField("seq", LongType()),
    StructField("key", StringType()),
    StructField("ts_ms", LongType()),
    StructField("amplitude", DoubleType()),
])

MEASUREMENTS = StructType([
    StructField("seq", LongType()),
    StructField("measurement", StringType()),
    StructField("key", StringType()),
    StructField("ts_ms", LongType()),
    StructField("value", DoubleType()),
    StructField("date", DateType()),
])

WEIGHTS = StructType([
    StructField("key", StringType()),
    StructField("weight", IntegerType()),
])

SUMS = StructType([
    StructField("key", StringType()),
    StructField("window_start_ms", LongType()),
    StructField("ts_ms", LongType()),
    StructField("value", DoubleType()),
])

# Measurement names used by the stored series.
RAW = "sensors"
SUMMED = "summedSensors"
AMPLIFIED = "amplifiedSensors"
