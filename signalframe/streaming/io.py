"""Stream sources and exactly-once sinks.

Sources: a table's Parquet files (each file read once, in batches), or a
Kafka topic when the Kafka connector is on the classpath.

Sinks: Spark's file sink is exactly-once by itself. Jobs that write several
outputs per micro-batch use ``foreachBatch`` and write each output to
``<output>/batch_id=<id>/run=<run>``, where ``run`` names this process. A
batch replayed after a restart is written again under the new run, and
readers take the latest run of each batch, so nothing is lost or counted
twice; a write only ever replaces a folder of its own run, never one an
earlier run left.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from signalframe.sources.tables import read_table_stream

__all__ = ["read_table_stream", "read_topic", "write_topic", "write_batch", "read_batches", "batch_table", "latest_run_folders",
           "write_state", "latest_state", "make_folder", "run_to_end", "RUN"]

# This process's run: sortable by start time, unique across processes.
RUN = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as record lines: partition, offset, arrival_ts, line, record_key.

    Offsets are saved in the query's checkpoint, so a restarted query resumes
    after the last committed offset of each partition. Needs the Kafka
    connector package on the cluster.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("partition").cast("int"), F.col("offset"), F.col("timestamp").alias("arrival_ts"),
                      F.col("value").cast("string").alias("line"),
                      F.col("key").cast("string").alias("record_key"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish (record_key, line) rows to a Kafka topic, the record key choosing the partition."""
    return (records.select(F.col("record_key").alias("key"), F.col("line").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output written by this run."""
    return f"{path}/batch_id={batch_id}/run={RUN}"


def write_batch(batch: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``batch_path``; only this run's own folder is ever replaced."""
    batch.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id))


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it is missing, so that a stream can watch it before its first file."""
    path, files = _file_system(spark, folder)
    files.mkdirs(path)


def write_state(state: DataFrame, path: str, batch_id: int, keep: int = 8) -> None:
    """``write_batch`` for a table that replaces the one before: of this run's own, only the last ``keep`` stay."""
    write_batch(state, path, batch_id)
    if batch_id >= keep:
        old, files = _file_system(state.sparkSession, batch_path(path, batch_id - keep))
        files.delete(old, True)


def latest_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The table written by the last ``write_state`` under ``path``, or None. Can be read while the job runs."""
    try:
        files = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*/run=*").inputFiles()
    except AnalysisException:  # the job wrote nothing yet
        return None
    ids = [int(m.group(2)) for m in map(_RUN_FOLDER.match, files) if m]
    return batch_table(spark, path, max(ids)) if ids else None


_RUN_FOLDER = re.compile(r"^(.*/batch_id=(-?\d+)/run=([^/]+))/[^/]+$")


def latest_run_folders(files: list[str]) -> list[str]:
    """Of the data files given, the folders holding each batch's latest run."""
    latest: dict[str, tuple[str, str]] = {}
    for f in files:
        m = _RUN_FOLDER.match(f)
        if m:
            prefix = m.group(1)[: -len(f"/run={m.group(3)}")]
            if prefix not in latest or m.group(3) > latest[prefix][0]:
                latest[prefix] = (m.group(3), m.group(1))
    return sorted(folder for _, folder in latest.values())


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None,
                 fmt: str = "parquet", keep_batch_id: bool = False) -> DataFrame:
    """Every micro-batch written by ``write_batch`` under ``path`` (latest run of each), as one table.

    The latest run of each batch is chosen from the file listing alone, so
    only those folders are read.
    """
    reader = spark.read.format(fmt).option("basePath", path)
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields)).add("batch_id", "long").add("run", "string"))
    folders = latest_run_folders(reader.load(f"{path}/batch_id=*/run=*").inputFiles())
    rows = reader.load(folders).drop("run")
    return rows if keep_batch_id else rows.drop("batch_id")


def batch_table(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The latest run's output of one micro-batch, or None if it has none."""
    try:
        files = spark.read.option("basePath", path).parquet(f"{path}/batch_id={batch_id}/run=*").inputFiles()
    except AnalysisException:  # the batch wrote nothing yet
        return None
    folders = latest_run_folders(files)
    return spark.read.parquet(folders[0]) if folders else None


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
