"""Streaming jobs run over the stored tables as feeds.

Each function reads a table as a stream (its files become input once),
drains it with an ``availableNow`` trigger into a fresh folder under the
session's shared folder, and returns a batch read of what the job wrote.
Given a ``job_dir``, a job keeps its output and progress there: called again
with the same folder, it resumes and reads only what is new. The same job
functions run continuously on a live source (a Kafka topic or a landing folder)
with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import store
from signalframe.operators.channels import expand_channels
from signalframe.operators.lateness import DEFAULT_BLOCK, block_index
from signalframe.operators.shared_store import SharedStore
from signalframe.operators.windows import arrival_ms
from signalframe.plans.decode import CONTROL_FIELDS_CTE, DECODE_READING_FIELDS_CTE
from signalframe.session import new_job_dir
from signalframe.sources.tables import read_table
from signalframe.streaming import batchwise, event_time, jobs
from signalframe.streaming.io import read_batches, read_table_stream, run_to_end
from signalframe.streaming.store_feeds import (
    FeedJob,
    decoded_controls,
    decoded_readings,
    publish_channels,
    published_points,
)

DRAIN = {"availableNow": True}
SOURCE_KEY = "hall-a/line-1/pressure"
POINT_COLUMNS = ["seq", "key", "ts_ms", "value"]
STORED_COLUMNS = ["measurement", "key", "ts_ms", "value"]
LINE_COLUMNS = ["partition", "offset", "key", "ts_ms", "value"]

# Expected row count passing through the stream (DuckDB dialect).
DATAPOINTS_METRIC_SQL = "SELECT count(*)::BIGINT AS datapoints FROM readings"

# Expected store of the whole gain job: decoded feeds merged in arrival order (DuckDB dialect).
AMPLIFIED_STORE_JOB_SQL = DECODE_READING_FIELDS_CTE + r""",
r AS (
  SELECT partition, "offset", arrival_ts, kf AS key, ts_ms, value FROM v
  WHERE line IS NOT NULL AND enough AND ts_ms IS NOT NULL AND value IS NOT NULL
),
cl AS (
  SELECT partition, "offset", arrival_ts, line,
         regexp_full_match(line, '([^ ]*) ([^ ]+) *') AS two,
         regexp_extract(line, '^([^ ]*) ([^ ]+) *$', 1) AS k,
         regexp_replace(regexp_extract(line, '^([^ ]*) ([^ ]+) *$', 2),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a
  FROM control_lines
),
c0 AS (
  SELECT k AS key, arrival_ts, partition, "offset",
         try_cast(regexp_replace(a, '[fFdD]$', '') AS DOUBLE) AS amplitude
  FROM cl
  WHERE two AND regexp_full_match(a, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
),
c AS (
  SELECT key, arrival_ts, arg_max(amplitude, {'p': partition, 'o': "offset"}) AS amplitude
  FROM c0 GROUP BY key, arrival_ts
),
scaled AS (
  SELECT r.key, r.ts_ms, r.arrival_ts, r.partition, r."offset",
         r.value * coalesce(c.amplitude, 0.0) AS value
  FROM r ASOF LEFT JOIN c ON r.key = c.key AND r.arrival_ts >= c.arrival_ts
)
SELECT 'amplifiedSensors' AS measurement, key, ts_ms,
       arg_max(value, {'a': arrival_ts, 'p': partition, 'o': "offset"}) AS value
FROM scaled GROUP BY key, ts_ms
"""


# Expected store of the main event-time job: raw points and per-row-watermark sums (DuckDB dialect).
EVENT_TIME_RAW_AND_SUMMED_SQL = DECODE_READING_FIELDS_CTE + """,
a AS (
  SELECT partition, "offset", arrival_ts, kf AS key, ts_ms, value FROM v
  WHERE line IS NOT NULL AND enough AND ts_ms IS NOT NULL AND value IS NOT NULL
), w AS (
  SELECT *, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS ws,
         max(ts_ms) OVER (ORDER BY arrival_ts, partition, "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM a
)
SELECT 'sensors' AS measurement, key, ts_ms,
       arg_max(value, {'a': arrival_ts, 'p': partition, 'o': "offset"}) AS value
FROM a GROUP BY key, ts_ms
UNION ALL
SELECT 'summedSensors', key, min({'a': arrival_ts, 'p': partition, 'o': "offset", 't': ts_ms}).t, sum(value)
FROM w WHERE wm IS NULL OR ws + 999 > wm GROUP BY key, ws
"""


# Expected store that held history before both feeds were written into it (DuckDB dialect).
SHARED_STORE_JOB_SQL = f"""
WITH live AS ({EVENT_TIME_RAW_AND_SUMMED_SQL} UNION ALL SELECT * FROM ({AMPLIFIED_STORE_JOB_SQL})),
history AS (
  SELECT measurement, key, ts_ms, arg_max(value, seq) AS value FROM measurements GROUP BY measurement, key, ts_ms
)
SELECT * FROM live
UNION ALL
SELECT * FROM history h WHERE NOT EXISTS (
  SELECT 1 FROM live l
  WHERE l.measurement = h.measurement AND l.key IS NOT DISTINCT FROM h.key AND l.ts_ms = h.ts_ms)
"""

# Expected gain that each key holds after the whole command feed (DuckDB dialect).
CURRENT_GAIN_STATE_STREAM_SQL = CONTROL_FIELDS_CTE + """
SELECT k AS key, arg_max(ts_ms, {'a': arrival_ts, 'p': partition, 'o': "offset"}) AS ts_ms,
       arg_max(amplitude, {'a': arrival_ts, 'p': partition, 'o': "offset"}) AS amplitude
FROM v WHERE two AND amplitude IS NOT NULL GROUP BY k
"""

# Expected late-aware sums of readings scaled by the gain in force on arrival (DuckDB dialect).
AMPLIFIED_WINDOW_SUM_STREAM_SQL = """
WITH c AS (SELECT key, ts_ms, arg_max(amplitude, seq) AS amplitude FROM controls GROUP BY key, ts_ms),
r AS (
  SELECT *, (epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 1000) + 1000) % 1000) // 1000 AS a,
         ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms,
         max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM readings
)
SELECT r.key, window_start_ms, arg_min(r.ts_ms, r.seq) AS ts_ms, sum(r.value * coalesce(c.amplitude, 0.0)) AS value
FROM r ASOF LEFT JOIN c ON r.key = c.key AND r.a >= c.ts_ms
WHERE wm IS NULL OR window_start_ms + 999 > wm
GROUP BY 1, 2
"""

# Expected store of the published channels, raw and summed without late records (DuckDB dialect).
PUBLISH_THEN_STORE_CHANNELS_SQL = """
WITH p AS (
  SELECT ts_ms, row_number() OVER (ORDER BY seq) - 1 AS i FROM readings WHERE key = 'hall-a/line-1/pressure'
), w AS (
  SELECT *, (i % 10) / 10.0 AS ph, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS ws,
         max(ts_ms) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM p
), d AS (
  SELECT i, ts_ms, ws, wm, 'temp' AS key, ph AS value FROM w
  UNION ALL SELECT i, ts_ms, ws, wm, 'pressure', sin(ph * 2 * pi()) FROM w
  UNION ALL SELECT i, ts_ms, ws, wm, 'door', CASE WHEN ph > 0.4 THEN 1.0 ELSE 0.0 END FROM w
)
SELECT 'sensors' AS measurement, key, ts_ms, arg_max(value, i) AS value FROM d GROUP BY key, ts_ms
UNION ALL
SELECT 'summedSensors', key, arg_min(ts_ms, i), sum(value) FROM d WHERE wm IS NULL OR ws + 999 > wm GROUP BY key, ws
"""


def _dirs(spark: SparkSession, name: str, job_dir: str | None = None) -> tuple[str, str]:
    root = job_dir or new_job_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_stream(spark, tables, "readings")


def stream_ingest_reading_lines(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """The sensor topic decoded continuously; returns the accepted points."""
    out, cp = _dirs(spark, "ingest-readings", job_dir)
    run_to_end(jobs.ingest_reading_lines(read_table_stream(spark, tables, "reading_lines"), out, cp, DRAIN))
    return spark.read.parquet(out).where(F.col("outcome") == "accepted").select(*LINE_COLUMNS)


def stream_parse_control_lines(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """The gain-command feed decoded continuously; returns the accepted controls."""
    out, cp = _dirs(spark, "ingest-controls", job_dir)
    run_to_end(jobs.ingest_control_lines(read_table_stream(spark, tables, "control_lines"), out, cp, DRAIN))
    return (spark.read.parquet(out).where(F.col("outcome") == "accepted")
            .select("partition", "offset", "key", "ts_ms", "amplitude"))


def publish_reading_lines_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Readings published as keyed text records; returns record_key and line."""
    out, cp = _dirs(spark, "publish-readings", job_dir)
    run_to_end(jobs.publish_reading_lines(_readings(spark, tables).select(*POINT_COLUMNS), out, cp, DRAIN))
    return jobs.read_published(spark, out)


def store_readings_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Readings appended to the store as they arrive; returns the store read back, rewrites resolved."""
    out, cp = _dirs(spark, "store-readings", job_dir)
    run_to_end(jobs.store_points(_readings(spark, tables), "sensors", out, cp, DRAIN))
    return store.resolve(store.read_store(spark, out)).select("measurement", "key", "ts_ms", "value", "date")


def export_line_protocol_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Every store write exported as a line-protocol record; returns seq and line."""
    out, cp = _dirs(spark, "export-lines", job_dir)
    writes = read_table_stream(spark, tables, "measurements").select(*store.STORE_COLUMNS)
    run_to_end(jobs.export_line_protocol(writes, out, cp, DRAIN))
    return read_batches(spark, f"{out}/records").select("seq", "line")


def cycle_phase_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Cycle phase per key on the live readings, the row count per key carried between batches."""
    out, cp = _dirs(spark, "cycle-phase", job_dir)
    run_to_end(batchwise.cycle_phase(_readings(spark, tables), out, cp, n=10, trigger=DRAIN))
    return read_batches(spark, f"{out}/rows").select(*POINT_COLUMNS)


def derive_channels_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Three channels of the default series derived on the live readings."""
    out, cp = _dirs(spark, "derive-channels", job_dir)
    source = _readings(spark, tables).where(F.col("key") == F.lit(SOURCE_KEY))
    run_to_end(batchwise.cycle_phase(source, out, cp, n=10, trigger=DRAIN,
                                     then=lambda phased: expand_channels(phased, level=0.4)))
    return read_batches(spark, f"{out}/rows").select(*POINT_COLUMNS)


def amplify_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Live readings scaled by the gain held per key when each arrived."""
    out, cp = _dirs(spark, "amplify", job_dir)
    readings = arrival_ms(_readings(spark, tables).select("seq", "key", "ts_ms", "value", "arrival_ts"))
    controls = read_table_stream(spark, tables, "controls").select("seq", "key", "ts_ms", "amplitude")
    run_to_end(batchwise.amplify(readings, controls, out, cp, DRAIN))
    return read_batches(spark, f"{out}/rows").select("seq", "key", "ts_ms", "value", "amplitude")


def _decode_feeds(spark: SparkSession, tables: str, job_dir: str, *feeds: str) -> None:
    """Decode the named feeds into ``job_dir/decoded``, rejected records beside accepted ones."""
    ingest = {"reading_lines": jobs.ingest_reading_lines, "control_lines": jobs.ingest_control_lines}
    running = [ingest[feed](read_table_stream(spark, tables, feed), f"{job_dir}/decoded/{feed}",
                            f"{job_dir}/checkpoint/{feed}", DRAIN) for feed in feeds]
    for query in running:
        run_to_end(query)


def amplified_store_job(spark: SparkSession, tables: str, job_dir: str | None = None,
                        store_dir: str | None = None) -> DataFrame:
    """Both feeds decoded, readings amplified and stored; returns the stored points."""
    job_dir = job_dir or new_job_dir(spark, "amplified-store")
    _decode_feeds(spark, tables, job_dir, "reading_lines", "control_lines")
    job = FeedJob(SharedStore(spark, store_dir or f"{job_dir}/store"), job_dir, DRAIN)
    run_to_end(job.store_amplified(decoded_readings(spark, f"{job_dir}/decoded/reading_lines"),
                                   decoded_controls(spark, f"{job_dir}/decoded/control_lines")))
    return job.store.points().select(*STORED_COLUMNS)


def shared_store_job(spark: SparkSession, tables: str, job_dir: str | None = None,
                     store_dir: str | None = None) -> DataFrame:
    """The live feeds' raw, summed and amplified points in one store that already holds history.

    A new store first takes over the stored ``measurements``. Returns the whole
    store. Later reads of ``store_dir`` see every write, and running the job
    again in the same folders changes nothing unless there is new input.
    """
    job_dir = job_dir or new_job_dir(spark, "shared-store")
    points = SharedStore(spark, store_dir or f"{job_dir}/store", history=read_table(spark, tables, "measurements"))
    _decode_feeds(spark, tables, job_dir, "reading_lines", "control_lines")
    job = FeedJob(points, job_dir, DRAIN)

    def readings() -> DataFrame:
        return decoded_readings(spark, f"{job_dir}/decoded/reading_lines")

    controls = decoded_controls(spark, f"{job_dir}/decoded/control_lines")
    for query in [job.store_raw(readings()), job.store_sums(readings()), job.store_amplified(readings(), controls)]:
        run_to_end(query)
    job.store_open_sums()
    return points.points().select(*STORED_COLUMNS)


def current_gain_state_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """The gain each key holds, kept up to date from the live command feed: key, ts_ms, amplitude."""
    out, cp = _dirs(spark, "current-gains", job_dir)
    run_to_end(batchwise.hold_current_gains(read_table_stream(spark, tables, "control_lines"), out, cp, DRAIN))
    return batchwise.read_current_gains(spark, out)


def amplified_window_sum_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """One-second sums of the live readings, scaled by the gain held when each arrived, late ones left out."""
    out, cp = _dirs(spark, "amplified-sums", job_dir)
    readings = arrival_ms(_readings(spark, tables).select("seq", "key", "ts_ms", "value", "arrival_ts"))
    controls = read_table_stream(spark, tables, "controls").select("seq", "key", "ts_ms", "amplitude")
    run_to_end(batchwise.amplified_window_sums(readings, controls, out, cp, DRAIN))
    event_time.flush_open_windows(spark, out)
    return event_time.read_sums(spark, out)


def publish_then_store_channels(spark: SparkSession, tables: str, job_dir: str | None = None,
                                store_dir: str | None = None) -> DataFrame:
    """A producer publishes one series' channels as text; a consumer stores them, raw and summed.

    The two jobs share nothing but the text folder. Returns the stored points.
    """
    job_dir = job_dir or new_job_dir(spark, "published-channels")
    source = _readings(spark, tables).where(F.col("key") == F.lit(SOURCE_KEY))
    run_to_end(publish_channels(source, f"{job_dir}/topic", f"{job_dir}/checkpoint/producer", trigger=DRAIN))
    job = FeedJob(SharedStore(spark, store_dir or f"{job_dir}/store"), f"{job_dir}/consumer", DRAIN, block=DEFAULT_BLOCK)
    run_to_end(job.store_sums(published_points(spark, f"{job_dir}/topic"), with_raw=True))
    job.store_open_sums()
    return job.store.points().select(*STORED_COLUMNS)


def datapoints_metric(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """The number of readings that passed through the stream, from the per-batch metric."""
    out, cp = _dirs(spark, "datapoints", job_dir)
    run_to_end(jobs.count_datapoints(_readings(spark, tables), out, cp, DRAIN))
    metrics = read_batches(spark, f"{out}/metrics")
    return metrics.agg(F.coalesce(F.sum("datapoints"), F.lit(0)).cast("long").alias("datapoints"))


def event_time_window_sum_microbatch(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Event-time one-second sums with the watermark moving between micro-batches."""
    out, cp = _dirs(spark, "event-time-microbatch", job_dir)
    run_to_end(jobs.event_time_window_sum_microbatch(_readings(spark, tables), out, cp, trigger=DRAIN))
    return spark.read.parquet(out).select("key", "window_start_ms", "ts_ms", "value")


def processing_time_window_sum_clock(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """One-second sums per key bucketed by the processing clock; latest update per window."""
    out, cp = _dirs(spark, "processing-clock", job_dir)
    run_to_end(jobs.processing_time_window_sum_clock(_readings(spark, tables), out, cp, trigger=DRAIN))
    updates = read_batches(spark, out, keep_batch_id=True)
    latest = F.max_by(F.struct("ts_ms", "value"), "batch_id").alias("s")
    return (updates.groupBy("key", "window_start_ms").agg(latest)
            .select("key", "window_start_ms", "s.ts_ms", "s.value"))



def event_time_window_sum_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Late-aware one-second sums on the live readings, watermark moving after every row.

    Windows are emitted once as the watermark passes them; the ones still
    open when the input ends are emitted then.
    """
    root = job_dir or new_job_dir(spark, "event-time-sums")
    query = event_time.per_row_watermark_sums(
        _readings(spark, tables).select(*POINT_COLUMNS), f"{root}/out", f"{root}/checkpoint",
        order=["seq"], block_of=lambda: block_index(F.col("seq"), DEFAULT_BLOCK),
        copies_share_order=True, trigger=DRAIN)
    run_to_end(query)
    event_time.flush_open_windows(spark, f"{root}/out")
    return event_time.read_sums(spark, f"{root}/out")


def event_time_raw_and_summed(spark: SparkSession, tables: str, job_dir: str | None = None,
                              store_dir: str | None = None) -> DataFrame:
    """The main event-time job on the sensor topic: raw points and late-aware sums stored.

    The topic is decoded once; the raw store ('sensors', a later arrival
    replacing an earlier one at the same key and time) and the sums
    ('summedSensors') follow it with separate checkpoints. Returns both
    measurements as stored.
    """
    job_dir = job_dir or new_job_dir(spark, "event-time-job")
    _decode_feeds(spark, tables, job_dir, "reading_lines")
    job = FeedJob(SharedStore(spark, store_dir or f"{job_dir}/store"), job_dir, DRAIN)
    for output in (job.store_raw, job.store_sums):
        run_to_end(output(decoded_readings(spark, f"{job_dir}/decoded/reading_lines")))
    job.store_open_sums()
    return job.store.points().select(*STORED_COLUMNS)


def late_reading_report_stream(spark: SparkSession, tables: str, job_dir: str | None = None) -> DataFrame:
    """Readings the streaming per-row-watermark job drops as late, with the watermark that dropped them.

    The same rows as the batch late-row report, written by the stream batch
    by batch as it drops them.
    """
    root = job_dir or new_job_dir(spark, "event-time-late")
    query = event_time.per_row_watermark_sums(
        _readings(spark, tables).select(*POINT_COLUMNS), f"{root}/out", f"{root}/checkpoint",
        order=["seq"], block_of=lambda: block_index(F.col("seq"), DEFAULT_BLOCK),
        copies_share_order=True, late_only=True, trigger=DRAIN)
    run_to_end(query)
    return event_time.read_late(spark, f"{root}/out").select(
        "seq", "key", "ts_ms", "value", "window_start_ms", "watermark_ms")
