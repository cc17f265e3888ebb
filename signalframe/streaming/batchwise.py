"""Stateful streaming jobs that keep their state as small per-batch tables.

``applyInPandasWithState`` hands all of one key's rows in a micro-batch to
one Python call, so a key holding a third of the traffic would put a third
of every batch through one task. These jobs instead run the skew-safe batch
operators on each micro-batch inside ``foreachBatch`` and carry the little
state they need between batches as a table:

* cycle phase: the number of rows seen per key. Each batch numbers its
  rows per (key, seq block) and adds the carried count.
* gain control: the latest control per key and those of the last hour. Each
  batch joins its readings as-of against its own controls plus the carried ones.

Each batch writes its output and its new state to folders named after the
batch id, replacing them on replay. State is read from the batch before the
current one, so a replayed batch sees exactly what it saw the
first time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalframe.operators import gain
from signalframe.operators.lateness import DEFAULT_BLOCK, block_index
from signalframe.operators.parallel import tasks_for
from signalframe.operators.phase import TASK_ROWS, with_row_index
from signalframe.sources.lines import classify_control_lines
from signalframe.streaming.event_time import PerRowWatermarkSums
from signalframe.streaming.io import batch_table, latest_state, write_batch, write_state

_NULL_KEY = ""


def previous_state(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The state table written by the batch before ``batch_id``, or None for the first."""
    return batch_table(spark, path, batch_id - 1)


def _start(frame: DataFrame, handle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = frame.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def cycle_phase(points: DataFrame, path: str, checkpoint: str, n: int = 10,
                then: Callable[[DataFrame], DataFrame] | None = None,
                trigger: dict | None = None, fmt: str = "parquet", in_order: bool = False) -> StreamingQuery:
    """Cycle phase per key with the row count carried between batches.

    Rows go to ``path/rows`` (seq, key, ts_ms, value and position, the row's
    place in its key's series, after ``then`` if given), counts per key to
    ``path/state``. With ``in_order``, a batch's files in name order hold each
    series by position, and ``then`` gets the rows in that order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("seq", "key", "ts_ms").persist()
        carried = previous_state(spark, f"{path}/state", batch_id)
        indexed = with_row_index(rows, order="seq", key_col="key", out="__i").withColumns({
            "__kn": F.col("key").isNull(), "__k": F.coalesce(F.col("key"), F.lit(_NULL_KEY))})
        if carried is not None:
            indexed = indexed.join(carried.select("__k", "__kn", F.col("count").alias("__start")),
                                   ["__k", "__kn"], "left")
        else:
            indexed = indexed.withColumn("__start", F.lit(0).cast("long"))
        position = F.coalesce(F.col("__start"), F.lit(0)) + F.col("__i")
        if in_order:  # positions leave no gaps, so equal shares of them need no look at the rows first
            total = max(1, rows.count())
            tasks = tasks_for(rows, total, TASK_ROWS)
            share = (F.col("__i") * F.lit(tasks) / F.lit(total)).cast("int")
            indexed = indexed.repartitionById(tasks, share).sortWithinPartitions("__i")
        phased = indexed.select("seq", "key", "ts_ms", position.alias("position"),
                                (F.pmod(position, F.lit(n)).cast("double") / F.lit(float(n))).alias("value"))
        write_batch(then(phased) if then else phased, f"{path}/rows", batch_id, fmt)
        counts = (rows.withColumns({"__kn": F.col("key").isNull(), "__k": F.coalesce(F.col("key"), F.lit(_NULL_KEY))})
                  .groupBy("__k", "__kn").agg(F.count(F.lit(1)).alias("count")))
        if carried is not None:
            counts = counts.unionByName(carried.select("__k", "__kn", "count")) \
                .groupBy("__k", "__kn").agg(F.sum("count").alias("count"))
        write_state(counts, f"{path}/state", batch_id)
        rows.unpersist()

    return _start(points, handle, checkpoint, trigger)


class GainState:
    """The controls that later readings may still need, carried from batch to batch in ``path``.

    These are each key's latest control and those that are newer than ``keep``
    before the last reading, in the unit of the readings' arrival. Feeds may
    therefore run apart by ``keep``; a reading that comes later still takes the
    oldest gain held. The state grows with keys and ``keep``, not with time.
    """

    def __init__(self, path: str, keep: int):
        self.path, self.keep = path, keep

    @contextmanager
    def scale(self, readings: DataFrame, controls: DataFrame, batch_id: int, arrival: str) -> Iterator[DataFrame]:
        """``readings`` scaled by the gain of their key at ``arrival``; controls (seq, key, ts_ms, amplitude) come first on a tie.

        The few controls are picked out of the batch once and kept until the
        scaled readings are written. Their size is then known before the join,
        so that Spark can broadcast them and leave the readings where they are.
        """
        known = controls.select("seq", "key", "ts_ms", "amplitude")
        carried = previous_state(readings.sparkSession, self.path, batch_id)
        if carried is not None:
            known = known.unionByName(carried)
        known = known.persist()
        try:
            last = readings.agg(F.max(arrival)).first()[0]
            write_state(known if last is None else self._needed(known, last - self.keep), self.path, batch_id)
            yield gain.amplify(readings, known, time_col=arrival)
        finally:
            known.unpersist()

    @staticmethod
    def _needed(known: DataFrame, horizon: int) -> DataFrame:
        settled = known.where(F.col("ts_ms") <= horizon).groupBy("key").agg(
            F.max(F.struct("ts_ms", "seq", "amplitude")).alias("c"), F.min("ts_ms").alias("ts_ms"))
        return known.where(F.col("ts_ms") > horizon).unionByName(settled.select("c.seq", "key", "ts_ms", "c.amplitude"))


#: How far the readings' and the controls' feed may run apart.
FEEDS_APART_MS = 3_600_000


def _reading_and_control_events(readings: DataFrame, controls: DataFrame) -> DataFrame:
    r = readings.select("seq", "key", "ts_ms", "value", "arrival_ms", F.lit(None).cast("double").alias("amplitude"),
                        F.lit(False).alias("is_control"))
    c = controls.select("seq", "key", "ts_ms", F.lit(None).cast("double").alias("value"),
                        F.lit(None).cast("long").alias("arrival_ms"), "amplitude", F.lit(True).alias("is_control"))
    return r.unionByName(c)


def amplify(readings: DataFrame, controls: DataFrame, path: str, checkpoint: str,
            trigger: dict | None = None, keep_ms: int = FEEDS_APART_MS) -> StreamingQuery:
    """Gain control: each reading scaled by the gain its key held when it arrived.

    ``readings`` need seq, key, ts_ms, value and arrival_ms; ``controls``
    seq, key, ts_ms, amplitude. In which batches the two feeds land doesn't
    matter, as long as they run at most ``keep_ms`` apart. Rows go to
    ``path/rows`` (seq, key, ts_ms, value, amplitude).
    """
    gains = GainState(f"{path}/state", keep_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        readings, controls = batch.where("not is_control").drop("amplitude"), batch.where("is_control")
        with gains.scale(readings, controls, batch_id, "arrival_ms") as scaled:
            write_batch(scaled.select("seq", "key", "ts_ms", "value", "amplitude"), f"{path}/rows", batch_id)
        batch.unpersist()

    return _start(_reading_and_control_events(readings, controls), handle, checkpoint, trigger)


def amplified_window_sums(readings: DataFrame, controls: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None, keep_ms: int = FEEDS_APART_MS) -> StreamingQuery:
    """Late-aware one-second sums of readings scaled by the gain held when they arrived.

    Two kinds of state meet in one job: gains go by arrival, lateness by seq.
    The sums are read with ``event_time.read_sums``.
    """
    gains = GainState(f"{path}/gains", keep_ms)
    sums = PerRowWatermarkSums(path, ["seq"], lambda: block_index(F.col("seq"), DEFAULT_BLOCK), copies_share_order=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        readings, controls = batch.where("not is_control").drop("amplitude"), batch.where("is_control")
        with gains.scale(readings, controls, batch_id, "arrival_ms") as scaled:
            sums(scaled.select("seq", "key", "ts_ms", "value"), batch_id)
        batch.unpersist()

    return _start(_reading_and_control_events(readings, controls), handle, checkpoint, trigger)


def hold_current_gains(control_lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The gain each key holds, kept up to date from the command feed.

    A key holds its latest command by (arrival_ts, partition, offset), in
    whatever batches the commands come. Rejected records go to
    ``path/quarantine``. ``read_current_gains`` shows the gains at any time.
    """
    order = ["arrival_ts", "partition", "offset"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = classify_control_lines(batch).persist()
        write_batch(decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "line", "reason"),
                    f"{path}/quarantine", batch_id)
        commands = decoded.where(F.col("reason").isNull()).select("key", *order, "ts_ms", "amplitude")
        held = previous_state(batch.sparkSession, f"{path}/gains", batch_id)
        if held is not None:
            commands = commands.unionByName(held)
        latest = commands.groupBy("key").agg(F.max(F.struct(*order, "ts_ms", "amplitude")).alias("c"))
        write_state(latest.select("key", "c.*"), f"{path}/gains", batch_id)
        decoded.unpersist()

    return _start(control_lines, handle, checkpoint, trigger)


def read_current_gains(spark: SparkSession, path: str) -> DataFrame:
    """The gains held by the job in ``path`` right now: key, ts_ms (of the command's arrival), amplitude."""
    gains = latest_state(spark, f"{path}/gains")
    return spark.createDataFrame([], "key string, ts_ms long, amplitude double") if gains is None else gains.select(
        "key", "ts_ms", "amplitude")
