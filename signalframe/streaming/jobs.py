"""Streaming jobs. Each takes streaming DataFrames and output folders and
returns the started query; ``trigger`` decides how it runs (continuously by
default, or ``{"availableNow": True}`` to drain what is there and stop).

Every job keeps its progress (source offsets, operator state) in its own
checkpoint folder, so a stopped or failed job resumes where it left off and
its sinks neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from signalframe.functions import timestamp_of_ms
from signalframe.operators import store
from signalframe.operators.parallel import tasks_for
from signalframe.sources.encode import encode_reading_lines, line_protocol
from signalframe.sources.lines import classify_control_lines, classify_reading_lines
from signalframe.streaming.io import read_batches, write_batch

#: Readings that a task sorts at once when they are published, on average.
TASK_ROWS = 500_000


def _start(frame: DataFrame, path: str, checkpoint: str, trigger: dict | None,
           partition_by: list[str] | None = None, mode: str = "append") -> StreamingQuery:
    writer = (frame.writeStream.format("parquet").outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _start_batches(frame: DataFrame, handle, checkpoint: str, trigger: dict | None,
                   mode: str = "append") -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _outcome() -> F.Column:
    return F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def ingest_reading_lines(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the sensor topic continuously into ``path``, partitioned by outcome.

    ``outcome=accepted`` holds points (partition, offset, arrival_ts, key,
    ts_ms, value); ``outcome=rejected`` is the quarantine (line, reason).
    One file sink keeps both exactly-once under a single checkpoint.
    """
    decoded = classify_reading_lines(lines).withColumn("outcome", _outcome())
    return _start(decoded, path, checkpoint, trigger, ["outcome"])


def ingest_control_lines(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the gain-command feed continuously into ``path``, partitioned by outcome."""
    decoded = classify_control_lines(lines).withColumn("outcome", _outcome())
    return _start(decoded, path, checkpoint, trigger, ["outcome"])


def store_points(points: DataFrame, measurement: str, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append points to the store as ``measurement``, partitioned by measurement and date."""
    writes = store.as_writes(points.where(F.col("value").isNotNull()), measurement)
    return _start(writes, path, checkpoint, trigger, store.PARTITIONS)


def publish_reading_lines(readings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                          partitions: int | None = None) -> StreamingQuery:
    """Publish readings as ``ts,key,value`` records keyed by sensor key.

    ``records/`` is a text folder, one JSON object (``record_key``, ``line``)
    a record. Within a batch, files in name order hold each key's records in
    seq order; a busy key spans several files. Refused rows go to ``refused/``.
    The readings are sorted before they become text, in ``partitions`` or as
    many as keep a task's share small, however large the batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the row count, the key ranges, the records and the refused rows
        n = partitions or tasks_for(batch, batch.count(), TASK_ROWS)
        in_order = batch.repartitionByRange(n, "key", "seq").sortWithinPartitions("key", "seq")
        records, _ = encode_reading_lines(in_order, n)
        _, refused = encode_reading_lines(batch)
        write_batch(records.select(F.col("key").alias("record_key"), "line"), f"{path}/records", batch_id, fmt="json")
        write_batch(refused, f"{path}/refused", batch_id)
        batch.unpersist()

    return _start_batches(readings, handle, checkpoint, trigger)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The records ``publish_reading_lines`` wrote under ``path``: record_key, line."""
    schema = StructType().add("record_key", "string").add("line", "string")
    return read_batches(spark, f"{path}/records", schema, fmt="json").select("record_key", "line")


def export_line_protocol(writes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Export every store write as a line-protocol record; refused writes are reported.

    Per batch: ``text/`` holds the records as text, ``records/`` the same
    with their seq, ``refused/`` the refused writes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines, refused = line_protocol(batch)
        lines = lines.select("seq", "line").cache()
        write_batch(lines.select("line"), f"{path}/text", batch_id, fmt="text")
        write_batch(lines, f"{path}/records", batch_id)
        write_batch(refused, f"{path}/refused", batch_id)
        lines.unpersist()

    return _start_batches(writes, handle, checkpoint, trigger)


def count_datapoints(points: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass rows through to ``path/rows`` and publish the metric ``datapoints`` per batch.

    The count is observed while the rows are written (no second pass) and
    saved per batch id in ``path/metrics``, so a replayed batch replaces its
    own count instead of adding to it. The streaming query also reports it
    in its progress as observed metric ``datapoints``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = Observation("datapoints")
        write_batch(batch.observe(seen, F.count(F.lit(1)).alias("datapoints")), f"{path}/rows", batch_id)
        count = seen.get["datapoints"]
        metric = batch.sparkSession.createDataFrame([(batch_id, count)], "batch long, datapoints long")
        write_batch(metric, f"{path}/metrics", batch_id)

    observed = points.observe("datapoints", F.count(F.lit(1)).alias("datapoints"))
    return _start_batches(observed, handle, checkpoint, trigger)


def event_time_window_sum_microbatch(points: DataFrame, path: str, checkpoint: str, size_ms: int = 1000,
                                     delay_ms: int = 1000, trigger: dict | None = None) -> StreamingQuery:
    """Event-time window sums with Spark's own watermark, which moves between micro-batches.

    A window is written once, when the watermark of a later batch passes its
    end; rows behind the watermark of their batch are dropped, as are times
    without a calendar date.
    """
    stamped = (points.withColumn("event_time", timestamp_of_ms(F.col("ts_ms"))).where(F.col("event_time").isNotNull())
               .withWatermark("event_time", f"{delay_ms} milliseconds"))
    sums = (stamped
            .groupBy(F.col("key"), F.window("event_time", f"{size_ms} milliseconds").alias("w"))
            .agg(F.min_by("ts_ms", "seq").alias("ts_ms"), F.sum("value").alias("value"))
            .select("key", F.unix_millis(F.col("w.start")).alias("window_start_ms"), "ts_ms", "value"))
    return _start(sums, path, checkpoint, trigger)


def processing_time_window_sum_clock(points: DataFrame, path: str, checkpoint: str, size_ms: int = 1000,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Window sums bucketed by the processing clock when each batch is handled.

    Sums are updated batch by batch and each batch's updated windows are
    saved under its batch id; a reader keeps each window's latest update. The
    clock has a watermark too: windows that it has left behind leave the state.
    """
    clocked = points.withColumn("__clock", F.current_timestamp()).withWatermark("__clock", f"{size_ms} milliseconds")
    sums = (clocked
            .groupBy(F.col("key"), F.window("__clock", f"{size_ms} milliseconds").alias("w"))
            .agg(F.min_by("ts_ms", "seq").alias("ts_ms"), F.sum("value").alias("value"))
            .select("key", F.unix_millis(F.col("w.start")).alias("window_start_ms"), "ts_ms", "value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return _start_batches(sums, handle, checkpoint, trigger, mode="update")

