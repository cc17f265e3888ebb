"""Event-time window sums on a stream with a watermark that moves after every row.

Spark's own watermark moves only between micro-batches, so a late row in
the batch right after the one that closed its window is still counted. This
job applies the per-row rule instead: the watermark a row meets is the largest
event time of all rows that arrived before it, minus the delay, and a row
whose window ended at or below it is dropped.

Each micro-batch, in ``foreachBatch``:

1. reads what the batch before it left: the largest event time so far
   (``state/``) and the sums of the windows still open (in ``windows/``);
2. gives every row its watermark: that value, or a larger one from earlier
   rows of the same batch (the block scan of ``operators.lateness``);
3. writes late rows to ``late/``;
4. adds the kept rows to the open windows and writes them all to ``windows/``,
   marking those that the batch's watermark closed: these are emitted, the
   others are carried on;
5. writes the new state.

A batch thus reads only what is open, however long the job has run. All outputs
go to folders named after the batch id and are replaced on replay, so a restarted
job neither loses nor repeats a window. When the input has ended,
``flush_open_windows`` emits the windows still open. If more input arrives after
all and the job resumes, a window it emits again replaces the flushed one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalframe.operators import store
from signalframe.operators.lateness import mark_late, with_watermark_before
from signalframe.schemas import SUMMED
from signalframe.streaming.io import RUN, batch_path, batch_table, read_batches, write_batch

SUM_COLUMNS = ["key", "window_start_ms", "ts_ms", "value"]

#: Stores sums (key, ts_ms, value) under a write number: later emissions have larger ones.
Sink = Callable[[DataFrame, int], None]
#: Handles the rows of a micro-batch, given its id.
BatchHandler = Callable[[DataFrame, int], None]


def _order_value(order: Sequence[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.format("parquet").option("basePath", path).load(f"{path}/batch_id=*/run=*")
                    .inputFiles())
    except AnalysisException:  # no batch folder yet
        return False


class PerRowWatermarkSums:
    """Handles the micro-batches of one job; see ``per_row_watermark_sums``."""

    def __init__(self, path: str, order: Sequence[str], block_of: Callable[[], Column], size_ms: int = 1000,
                 delay_ms: int = 1000, copies_share_order: bool = False, sink: Sink | None = None, late_only: bool = False,
                 first: BatchHandler | None = None):
        self.path, self.order, self.block_of = path, list(order), block_of
        self.size_ms, self.delay_ms, self.copies = size_ms, delay_ms, copies_share_order
        self.sink, self.late_only, self.first = sink, late_only, first

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = batch_table(spark, f"{self.path}/state", batch_id - 1)
        before = None if state is None else state.first()["max_ts"]
        batch = batch.persist()
        if self.first:
            self.first(batch, batch_id)
        marked = with_watermark_before(batch, block_of=self.block_of(), order=self.order,
                                       delay_ms=self.delay_ms, copies_share_order=self.copies)
        if before is not None:
            marked = marked.withColumn("watermark_ms", F.greatest(F.col("watermark_ms"), F.lit(before - self.delay_ms)))
        marked = mark_late(marked, self.size_ms).persist()
        try:
            write_batch(marked.where(F.col("late")).drop("late"), f"{self.path}/late", batch_id)
            top = max((v for v in (before, marked.agg(F.max("ts_ms")).first()[0]) if v is not None), default=None)
            watermark = None if top is None else top - self.delay_ms
            if not self.late_only:
                self._update_windows(marked.where(~F.col("late")), batch_id, watermark)
            write_batch(spark.createDataFrame([(top, watermark)], "max_ts long, watermark_ms long"),
                        f"{self.path}/state", batch_id)
        finally:
            marked.unpersist()
            batch.unpersist()

    def _update_windows(self, kept: DataFrame, batch_id: int, watermark: int | None) -> None:
        """Add ``kept`` to the open windows; emit those that ``watermark`` passes."""
        spark, order = kept.sparkSession, _order_value(self.order)
        windows = (kept.groupBy("key", "window_start_ms")
                   .agg(F.sum("value").alias("value"), F.min(order).alias("first_order"), F.min_by("ts_ms", order).alias("ts_ms")))
        earlier = batch_table(spark, f"{self.path}/windows", batch_id - 1)
        if earlier is not None:
            windows = (windows.unionByName(earlier.where(~F.col("closed")).drop("closed"))
                       .groupBy("key", "window_start_ms")
                       .agg(F.sum("value").alias("value"), F.min("first_order").alias("first_order"),
                            F.min_by("ts_ms", "first_order").alias("ts_ms")))
        closed = F.lit(False) if watermark is None else F.col("window_start_ms") + (self.size_ms - 1) <= F.lit(watermark)
        write_batch(windows.withColumn("closed", closed), f"{self.path}/windows", batch_id)
        if self.sink:
            self.sink(spark.read.parquet(batch_path(f"{self.path}/windows", batch_id)).where("closed"), 2 * batch_id)


def _store_folder(path: str) -> Sink:
    """Appends emitted sums to the plain store at ``path`` as summedSensors.

    A replayed batch appends the same writes again, which is harmless: equal
    writes at one key and time resolve to the same point.
    """
    return lambda sums, number: store.write_store(store.as_writes(sums, SUMMED, seq=F.lit(number)), path)


def per_row_watermark_sums(points: DataFrame, path: str, checkpoint: str, *, order: Sequence[str],
                           block_of: Callable[[], Column], size_ms: int = 1000, delay_ms: int = 1000,
                           copies_share_order: bool = False, store_path: str | None = None, sink: Sink | None = None,
                           late_only: bool = False, first: BatchHandler | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the job on a stream of points (key, ts_ms, value and the ``order`` columns).

    ``block_of`` builds the block index of a row (see ``lateness.block_index``);
    with ``store_path`` or ``sink`` the emitted sums are also stored.
    ``late_only`` reports the late rows and leaves out the sums. ``first`` gets
    each batch before that, for an output that needs the same points: they are
    then read once for both.
    """
    handler = PerRowWatermarkSums(path, order, block_of, size_ms, delay_ms, copies_share_order,
                                  _store_folder(store_path) if store_path else sink, late_only, first)
    writer = points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def flush_open_windows(spark: SparkSession, path: str, size_ms: int = 1000, store_path: str | None = None,
                       sink: Sink | None = None) -> None:
    """At the end of input, emit every window the watermark has not closed yet (to ``flushed/``).

    A batch ``n`` stores its sums with number ``2n`` and a flush after it with
    ``2n + 1``, so whatever is emitted later replaces a flushed sum.
    """
    last = _last_state(spark, path)
    if last is None or last["max_ts"] is None:
        return
    still_open = batch_table(spark, f"{path}/windows", last["batch_id"]).where(~F.col("closed"))
    (still_open.select(*SUM_COLUMNS, (F.col("window_start_ms") + (size_ms - 1)).alias("last_ms"))
     .write.mode("overwrite").parquet(f"{path}/flushed/run={RUN}"))
    sink = _store_folder(store_path) if store_path else sink
    if sink:
        sink(spark.read.parquet(f"{path}/flushed/run={RUN}"), 2 * last["batch_id"] + 1)


def _last_state(spark: SparkSession, path: str) -> Row | None:
    if not _exists(spark, f"{path}/state"):
        return None
    return read_batches(spark, f"{path}/state", keep_batch_id=True).orderBy(F.desc("batch_id")).first()


def read_sums(spark: SparkSession, path: str) -> DataFrame:
    """Every emitted window sum: key, window_start_ms, ts_ms, value.

    Flushed windows count until the watermark passes them: from then on their final sums are read.
    """
    out = spark.createDataFrame([], "key string, window_start_ms long, ts_ms long, value double")
    if _exists(spark, f"{path}/windows"):
        out = read_batches(spark, f"{path}/windows").where("closed").select(*SUM_COLUMNS)
    try:
        flushed = spark.read.option("basePath", f"{path}/flushed").parquet(f"{path}/flushed/run=*")
    except AnalysisException:  # nothing was left open
        return out
    latest = flushed.agg(F.max("run")).first()[0]
    still_open = F.col("last_ms") > F.lit(_last_state(spark, path)["watermark_ms"])
    return out.unionByName(flushed.where(F.col("run") == latest).where(still_open).select(*SUM_COLUMNS))


def read_late(spark: SparkSession, path: str) -> DataFrame:
    """Every row dropped as late, with the watermark it met."""
    return read_batches(spark, f"{path}/late")
