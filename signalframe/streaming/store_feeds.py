"""Live feeds written into one lasting store.

A topic is decoded once, into a folder that also holds its quarantine. Every
output then reads the decoded feed as a stream of its own, with its own saved
progress, so one can be stopped, resumed or added without the others. All go to
the same store under one job number, which a resumed job keeps: what is written
twice is the same write. Published text is not stored decoded, so the outputs
that follow it share one reading and its progress.

Records have an order of arrival, ``seq`` and, among equal ones, ``place``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from signalframe.operators.channels import CHANNEL_KEYS, expand_channels
from signalframe.operators.lateness import ARRIVAL_BLOCK_MICROS, block_index
from signalframe.operators.shared_store import SharedStore, job_number
from signalframe.schemas import AMPLIFIED, RAW, RECORD_LINES, SUMMED
from signalframe.sources.encode import encode_reading_lines
from signalframe.sources.lines import classify_reading_lines
from signalframe.streaming import batchwise, event_time
from signalframe.streaming.io import make_folder

# Partition and offset as one long: partitions below 2**19, offsets below 2**44.
_OFFSET_BITS = 44
#: A batch that a restarted producer publishes again is recognised for this long after the last one.
_REPEATS_WITHIN = "1 hour"


def in_order_of_arrival(records: DataFrame, value: str) -> DataFrame:
    """Decoded topic records with ``seq`` and ``place``, their order by arrival, partition and offset, and their fields."""
    place = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
    return records.select(F.unix_micros("arrival_ts").alias("seq"), place.alias("place"), "key", "ts_ms", value)


def _accepted(spark: SparkSession, path: str, value: str) -> DataFrame:
    make_folder(spark, path)
    schema = (StructType(list(RECORD_LINES.fields)).add("key", StringType()).add("ts_ms", LongType())
              .add(value, DoubleType()).add("reason", StringType()).add("outcome", StringType()))
    return in_order_of_arrival(spark.readStream.schema(schema).parquet(path).where(F.col("outcome") == "accepted"), value)


def decoded_readings(spark: SparkSession, path: str) -> DataFrame:
    """The points that ``jobs.ingest_reading_lines`` accepts into ``path``, as a stream in order of arrival."""
    return _accepted(spark, path, "value")


def decoded_controls(spark: SparkSession, path: str) -> DataFrame:
    """The commands that ``jobs.ingest_control_lines`` accepts into ``path``, as a stream in order of arrival."""
    return _accepted(spark, path, "amplitude")


def publish_channels(points: DataFrame, path: str, checkpoint: str, n: int = 10, level: float = 0.4,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish the three channels of one live series as ``ts,key,value`` records in a text folder.

    ``path/rows`` holds one JSON object a record: its ``offset``, which rises
    with the order of the source rows, the ``record_key``, the ``line``, the
    source row's ``seq`` and the time it was published.
    """
    def records(phased: DataFrame) -> DataFrame:
        channel = F.array_position(F.array(*map(F.lit, CHANNEL_KEYS)), F.col("key")) - 1
        encoded, _ = encode_reading_lines(expand_channels(phased, level=level, keep=("seq", "ts_ms", "position")))
        return encoded.select((F.col("position") * len(CHANNEL_KEYS) + channel).alias("offset"), F.col("key").alias("record_key"),
                              "line", "seq", F.current_timestamp().alias("published_at"))

    return batchwise.cycle_phase(points, path, checkpoint, n=n, then=records, trigger=trigger, fmt="json", in_order=True)


def published_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of ``publish_channels`` as a stream: each once, also where a restarted producer repeated a batch."""
    make_folder(spark, f"{path}/rows")
    schema = "offset long, record_key string, line string, seq long, published_at timestamp, batch_id long, run string"
    return (spark.readStream.schema(schema).json(f"{path}/rows")
            .withWatermark("published_at", _REPEATS_WITHIN).dropDuplicatesWithinWatermark(["offset"])
            .select("offset", "record_key", "line", F.col("seq").alias("source_seq")))


def published_points(spark: SparkSession, path: str) -> DataFrame:
    """The published records decoded, as a stream of points in the order of their offsets."""
    decoded = classify_reading_lines(published_lines(spark, path))
    return decoded.where(F.col("reason").isNull()).select(
        F.col("offset").alias("seq"), F.lit(0).cast("long").alias("place"), "key", "ts_ms", "value")


class FeedJob:
    """One job's outputs to ``store``; its progress and state live in ``job_dir``.

    Points have seq, place, key, ts_ms and value; ``block`` is the span of seq
    that one task scans for the watermark.
    """

    def __init__(self, store: SharedStore, job_dir: str, trigger: dict | None = None, block: int = ARRIVAL_BLOCK_MICROS):
        self.store, self.job_dir, self.trigger, self.block = store, job_dir, trigger, block
        self.number = job_number(store.spark, job_dir)

    def _start(self, frame: DataFrame, name: str, handle) -> StreamingQuery:
        writer = frame.writeStream.option("checkpointLocation", f"{self.job_dir}/checkpoint/{name}").foreachBatch(handle)
        return (writer.trigger(**self.trigger) if self.trigger else writer).start()

    def _write_raw(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(batch, RAW, job=self.number, writer="raw", place=F.col("place"))

    def store_raw(self, points: DataFrame) -> StreamingQuery:
        """Each point as ``sensors``; a later arrival at the same key and time replaces the earlier."""
        return self._start(points, "raw", self._write_raw)

    def _sink(self, sums: DataFrame, number: int) -> None:
        self.store.write(sums, SUMMED, job=self.number, writer="sums", seq=F.lit(number))

    def store_sums(self, points: DataFrame, with_raw: bool = False) -> StreamingQuery:
        """Late-aware one-second sums as ``summedSensors``, each once its window has closed.

        ``with_raw`` also does what ``store_raw`` does, from the same reading of ``points``.
        """
        return event_time.per_row_watermark_sums(
            points, f"{self.job_dir}/sums", f"{self.job_dir}/checkpoint/sums", order=["seq", "place"],
            block_of=lambda: block_index(F.col("seq"), self.block), sink=self._sink,
            first=self._write_raw if with_raw else None, trigger=self.trigger)

    def store_open_sums(self) -> None:
        """At the end of input: store the sums of the windows still open."""
        event_time.flush_open_windows(self.store.spark, f"{self.job_dir}/sums", sink=self._sink)

    def store_amplified(self, points: DataFrame, controls: DataFrame,
                        keep_ms: int = batchwise.FEEDS_APART_MS) -> StreamingQuery:
        """Each point times the gain its key held on arrival (seq in microseconds), as ``amplifiedSensors``."""
        gains = batchwise.GainState(f"{self.job_dir}/gains", 1000 * keep_ms)
        nothing = F.lit(None).cast("double")
        events = (points.withColumns({"amplitude": nothing, "is_control": F.lit(False)})
                  .unionByName(controls.withColumns({"value": nothing, "is_control": F.lit(True)})))

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            commands = batch.where("is_control").select(
                F.col("place").alias("seq"), "key", F.col("seq").alias("ts_ms"), "amplitude")
            with gains.scale(batch.where("not is_control").drop("amplitude"), commands, batch_id, "seq") as scaled:
                self.store.write(scaled, AMPLIFIED, job=self.number, writer="amplified", place=F.col("place"))
            batch.unpersist()

        return self._start(events, "amplified", handle)
