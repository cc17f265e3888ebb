"""Readers for the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import epoch_ms


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of table ``name``: every Parquet file of it becomes input once.

    A table may be one file or a folder of files; either way the stream
    watches the parent folder filtered to that name, so files added later
    (a folder table) are picked up in later batches.
    """
    path = table_path(root, name)
    batch = spark.read.parquet(path)
    single_file = all(f.rstrip("/").endswith(f"/{name}.parquet") for f in batch.inputFiles())
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def events_as_points(events: DataFrame) -> DataFrame:
    """The shared ``events`` table as keyed points.

    key = event_type, ts_ms = ts read as UTC and rounded down to whole
    milliseconds, value = value, seq = event_id. Rows without a time are left out.
    """
    ts_type = events.schema["ts"].dataType
    return (events
            .where(F.col("ts").isNotNull())
            .select(F.col("event_type").alias("key"),
                    epoch_ms(F.col("ts"), ts_type).alias("ts_ms"),
                    F.col("value").cast("double").alias("value"),
                    F.col("event_id").alias("seq")))
