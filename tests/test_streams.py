"""Streaming jobs across several micro-batches and a restart from the checkpoint.

Input arrives as files in a landing folder, one file per micro-batch. Each
test runs the job, stops it, lands more files and runs it again on the same
checkpoint: the output must equal the batch answer, with nothing lost or
repeated.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from signalframe.operators import store
from signalframe.operators.lateness import block_index
from signalframe.operators.phase import cycle_phase
from signalframe.operators.shared_store import SharedStore
from signalframe.streaming import batchwise, event_time, jobs, store_feeds
from signalframe.streaming.io import latest_state, read_batches, run_to_end
from tests.conftest import assert_same_rows, rows_of

DRAIN = {"availableNow": True}
POINTS = "seq long, key string, ts_ms long, value double"


class Landing:
    """A folder that receives one Parquet file per batch, with rising modification times."""

    def __init__(self, spark, schema: str):
        self.spark, self.schema = spark, schema
        self.path = tempfile.mkdtemp(prefix="landing-")
        self.n = 0

    def land(self, rows: list[tuple]) -> None:
        target = f"{self.path}/part-{self.n:05d}"
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                os.rename(f"{target}/{name}", f"{self.path}/batch-{self.n:05d}.parquet")
                os.utime(f"{self.path}/batch-{self.n:05d}.parquet", (1_700_000_000 + self.n,) * 2)
        self.n += 1

    def stream(self):
        return (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1)
                .option("pathGlobFilter", "batch-*.parquet").parquet(self.path))


def _out():
    root = tempfile.mkdtemp(prefix="stream-out-")
    return f"{root}/out", f"{root}/checkpoint"


@pytest.mark.parametrize("split", [[8], [1] * 8, [3, 1, 4]])
def test_per_row_watermark_stream_any_batching(spark, split):
    from tests.test_event_time_and_store import LATE_CASE
    rows = [(i, "k", t, v) for i, (t, v) in enumerate(LATE_CASE)]
    landing = Landing(spark, POINTS)
    out, cp = _out()
    start = 0
    for i, size in enumerate(split):
        landing.land(rows[start:start + size])
        start += size
        if i == len(split) // 2:
            run_to_end(event_time.per_row_watermark_sums(
                landing.stream(), out, cp, order=["seq"], block_of=lambda: block_index(F.col("seq"), 2),
                copies_share_order=True, trigger=DRAIN))
    run_to_end(event_time.per_row_watermark_sums(
        landing.stream(), out, cp, order=["seq"], block_of=lambda: block_index(F.col("seq"), 2),
        copies_share_order=True, trigger=DRAIN))
    event_time.flush_open_windows(spark, out)
    got = sorted(rows_of(event_time.read_sums(spark, out).select("window_start_ms", "ts_ms", "value")))
    assert got == [(10000, 10500, 11.0), (11000, 11900, 4.0), (12000, 12000, 16.0), (20000, 20000, 128.0)]
    late = sorted(r["seq"] for r in event_time.read_late(spark, out).collect())
    assert late == [5, 6]


def test_datapoints_metric_counts_each_row_once(spark):
    landing = Landing(spark, POINTS)
    out, cp = _out()
    landing.land([(i, "k", i, 1.0) for i in range(5)])
    run_to_end(jobs.count_datapoints(landing.stream(), out, cp, DRAIN))
    landing.land([(5, "k", 5, 1.0), (5, "k", 5, 1.0)])
    run_to_end(jobs.count_datapoints(landing.stream(), out, cp, DRAIN))
    from signalframe.streaming.io import read_batches
    assert read_batches(spark, f"{out}/metrics").agg(F.sum("datapoints")).first()[0] == 7


def test_batchwise_cycle_phase_survives_restart(spark):
    from signalframe.streaming import batchwise
    from signalframe.streaming.io import read_batches
    rows = [(s, ["hot", "hot", "b", None, ""][s % 5], s * 10, 0.0) for s in range(50)]
    landing = Landing(spark, POINTS)
    out, cp = _out()
    for chunk in (rows[:9], rows[9:20]):
        landing.land(chunk)
    run_to_end(batchwise.cycle_phase(landing.stream(), out, cp, n=4, trigger=DRAIN))
    for chunk in (rows[20:21], rows[21:44], rows[44:]):
        landing.land(chunk)
    run_to_end(batchwise.cycle_phase(landing.stream(), out, cp, n=4, trigger=DRAIN))
    got = rows_of(read_batches(spark, f"{out}/rows").select("seq", "key", "ts_ms", "value"))
    want = rows_of(cycle_phase(spark.createDataFrame(rows, POINTS), n=4).select("seq", "key", "ts_ms", "value"))
    assert_same_rows(got, want, tol=0)


def test_batchwise_cycle_phase_writes_a_busy_key_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr("signalframe.operators.phase.TASK_ROWS", 1000, raising=False)
    landing = Landing(spark, POINTS)
    out, cp = _out()
    landing.land([(10_000 * i, "hot", i, 0.0) for i in range(20_000)])
    run_to_end(batchwise.cycle_phase(landing.stream(), out, cp, n=4, trigger=DRAIN))
    files = read_batches(spark, f"{out}/rows").groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] < 3000


def test_batchwise_gain_carries_state_across_restart(spark):
    from signalframe.streaming import batchwise
    from signalframe.streaming.io import read_batches
    reading_schema = "seq long, key string, ts_ms long, value double, arrival_ms long"
    readings, controls = Landing(spark, reading_schema), Landing(spark, "seq long, key string, ts_ms long, amplitude double")
    out, cp = _out()
    readings.land([(0, "temp", 1000, 5.0, 1000)])
    controls.land([(1, "temp", 1100, 2.0)])
    run_to_end(batchwise.amplify(readings.stream(), controls.stream(), out, cp, DRAIN))
    readings.land([(2, "temp", 1200, 5.0, 1200), (3, "door", 1200, 1.0, 1200), (4, "temp", 1300, 3.0, 1300),
                   (6, "temp", 1400, float("nan"), 1400), (7, "temp", 1400, None, 1400)])
    controls.land([(5, "temp", 1400, -1.0)])
    run_to_end(batchwise.amplify(readings.stream(), controls.stream(), out, cp, DRAIN))
    got = sorted(rows_of(read_batches(spark, f"{out}/rows").select("seq", "value", "amplitude")), key=lambda r: r[0])
    assert got[:4] == [(0, 0.0, 0.0), (2, 10.0, 2.0), (3, 0.0, 0.0), (4, 6.0, 2.0)]
    assert got[4][0] == 6 and got[4][1] != got[4][1] and got[4][2] == -1.0
    assert got[5] == (7, None, -1.0)


def test_replayed_batch_keeps_earlier_run_and_reads_latest(spark, monkeypatch):
    import os

    from signalframe.streaming import io
    out = tempfile.mkdtemp(prefix="batches-")
    monkeypatch.setattr(io, "RUN", "00000000000000000001-aaaaaaaa")
    io.write_batch(spark.createDataFrame([(1,)], "x long"), out, 0)
    io.write_batch(spark.createDataFrame([(7,)], "x long"), out, 1)
    monkeypatch.setattr(io, "RUN", "00000000000000000002-bbbbbbbb")
    io.write_batch(spark.createDataFrame([(2,)], "x long"), out, 0)
    assert sorted(os.listdir(f"{out}/batch_id=0")) == ["run=00000000000000000001-aaaaaaaa",
                                                       "run=00000000000000000002-bbbbbbbb"]
    assert sorted(r[0] for r in io.read_batches(spark, out).collect()) == [2, 7]
    assert io.batch_table(spark, out, 0).first()[0] == 2


def test_gain_applies_by_arrival_whatever_the_batches(spark):
    from signalframe.streaming import batchwise
    from signalframe.streaming.io import read_batches
    readings = Landing(spark, "seq long, key string, ts_ms long, value double, arrival_ms long")
    controls = Landing(spark, "seq long, key string, ts_ms long, amplitude double")
    out, cp = _out()
    readings.land([(9, "door", 1, 1.0, 1)])
    controls.land([(0, "temp", 900, 2.0), (1, "temp", 5000, 7.0)])
    run_to_end(batchwise.amplify(readings.stream(), controls.stream(), out, cp, DRAIN))
    readings.land([(2, "temp", 3000, 1.0, 3000), (3, "temp", 6000, 1.0, 6000)])
    controls.land([(4, "temp", 950, 3.0)])
    run_to_end(batchwise.amplify(readings.stream(), controls.stream(), out, cp, DRAIN))
    got = sorted(rows_of(read_batches(spark, f"{out}/rows").select("seq", "value")))
    assert got == [(2, 3.0), (3, 7.0), (9, 0.0)]


def _sums_job(landing, out, cp, **options):
    run_to_end(event_time.per_row_watermark_sums(
        landing.stream(), out, cp, order=["seq"], block_of=lambda: block_index(F.col("seq"), 2),
        copies_share_order=True, trigger=DRAIN, **options))


def test_windows_emitted_after_a_flush_replace_the_flushed_ones(spark):
    landing = Landing(spark, POINTS)
    out, cp = _out()
    points = tempfile.mkdtemp(prefix="stream-store-") + "/store"
    landing.land([(0, "k", 10_100, 2.0), (1, "b", 10_200, 1.0)])
    _sums_job(landing, out, cp, store_path=points)
    event_time.flush_open_windows(spark, out, store_path=points)
    assert sorted(rows_of(event_time.read_sums(spark, out).select("key", "value"))) == [("b", 1.0), ("k", 2.0)]
    landing.land([(2, "k", 10_300, 4.0), (3, "k", 15_000, 8.0)])
    _sums_job(landing, out, cp, store_path=points)
    event_time.flush_open_windows(spark, out, store_path=points)
    want = [("b", 10_200, 1.0), ("k", 10_100, 6.0), ("k", 15_000, 8.0)]
    assert sorted(rows_of(event_time.read_sums(spark, out).select("key", "ts_ms", "value"))) == want
    stored = store.resolve(store.read_store(spark, points)).select("key", "ts_ms", "value")
    assert sorted(rows_of(stored)) == want


def test_a_time_in_microseconds_closes_windows_without_listing_the_hours_between(spark):
    landing = Landing(spark, POINTS)
    out, cp = _out()
    landing.land([(0, "k", 1_777_842_000_000, 1.0)])
    landing.land([(1, "k", 1_777_842_000_000_000, 2.0)])
    landing.land([(2, "k", 1_777_842_000_500, 4.0)])  # late by now
    _sums_job(landing, out, cp)
    event_time.flush_open_windows(spark, out)
    assert sorted(rows_of(event_time.read_sums(spark, out).select("value"))) == [(1.0,), (2.0,)]
    assert rows_of(event_time.read_late(spark, out).select("seq")) == [(2,)]


def test_store_reports_times_without_a_date_and_carries_on(spark):
    landing = Landing(spark, POINTS)
    out, cp = _out()
    landing.land([(0, "k", 1_777_842_000_000_000_000, 1.0), (1, "k", 5, 2.0)])
    landing.land([(2, "k", 6, 3.0)])
    run_to_end(jobs.store_points(landing.stream(), "sensors", out, cp, DRAIN))
    assert sorted(rows_of(store.read_store(spark, out).select("seq", "value"))) == [(1, 2.0), (2, 3.0)]
    assert rows_of(store.read_refused(spark, out).select("seq", "reason")) == [(0, "time_out_of_range")]


def test_published_records_survive_a_restart_in_order(spark):
    landing = Landing(spark, POINTS)
    out, cp = _out()
    landing.land([(i, "hot", 1000 + i, float(i)) for i in range(50, 0, -1)] + [(51, "a,b", 1, 1.0), (52, "cold", 7, 0.5)])
    run_to_end(jobs.publish_reading_lines(landing.stream(), out, cp, DRAIN, partitions=4))
    landing.land([(60, "hot", 2000, 1.5), (60, "hot", 2000, 1.5), (61, None, 2000, 1.0)])
    run_to_end(jobs.publish_reading_lines(landing.stream(), out, cp, DRAIN, partitions=4))
    got = rows_of(jobs.read_published(spark, out))
    assert sorted(got) == sorted([("hot", f"{1000 + i},hot,{float(i)}") for i in range(1, 51)] + [("cold", "7,cold,0.5")]
                                 + [("hot", "2000,hot,1.5")] * 2)
    import glob
    import json
    for folder in glob.glob(f"{out}/records/batch_id=*/run=*"):
        lines = [json.loads(x)["line"] for name in sorted(os.listdir(folder)) if name.startswith("part-")
                 for x in open(f"{folder}/{name}", encoding="utf-8")]
        times = [int(x.split(",")[0]) for x in lines if ",hot," in x]
        assert times == sorted(times)


@pytest.mark.parametrize("partitions, files", [(None, range(10, 21)), (2, range(2, 3))])
def test_large_batches_are_published_in_small_shares(spark, monkeypatch, partitions, files):
    monkeypatch.setattr(jobs, "TASK_ROWS", 20, raising=False)
    landing = Landing(spark, POINTS)
    out, cp = _out()
    # Made-up readings: one busy key, a repeated row, null keys and a null value.
    landing.land([(i, "hot" if i % 4 else f"k{i}", i, 1.0) for i in range(200, 0, -1)]
                 + [(5, "hot", 5, 1.0), (201, None, 1, 1.0), (202, None, 1, None), (203, "hot", 1, None)])
    run_to_end(jobs.publish_reading_lines(landing.stream(), out, cp, DRAIN, partitions=partitions))
    rows = spark.read.json(f"{out}/records").select(F.input_file_name().alias("file"), "record_key", "line").collect()
    assert len(rows) == 201 and len({r["file"] for r in rows}) in files
    hot = [int(r["line"].split(",")[0]) for r in sorted(rows, key=lambda r: r["file"]) if r["record_key"] == "hot"]
    assert hot == sorted(hot) and hot.count(5) == 2
    refused = rows_of(read_batches(spark, f"{out}/refused").select("seq", "reason"))
    assert sorted(refused) == [(201, "null_key"), (202, "null_key"), (203, "null_value")]


RECORDS = "partition int, offset long, arrival_ts timestamp, line string"
START = dt.datetime(2026, 5, 3, 21, 0, tzinfo=dt.timezone.utc)


def _feed_job(spark, readings, controls, root):
    """One run of the feeds-to-store job on landing folders."""
    run_to_end(jobs.ingest_reading_lines(readings.stream(), f"{root}/readings", f"{root}/cp/readings", DRAIN))
    run_to_end(jobs.ingest_control_lines(controls.stream(), f"{root}/controls", f"{root}/cp/controls", DRAIN))
    job = store_feeds.FeedJob(SharedStore(spark, f"{root}/store"), root, DRAIN)
    run_to_end(job.store_raw(store_feeds.decoded_readings(spark, f"{root}/readings")))
    run_to_end(job.store_sums(store_feeds.decoded_readings(spark, f"{root}/readings")))
    run_to_end(job.store_amplified(store_feeds.decoded_readings(spark, f"{root}/readings"),
                                   store_feeds.decoded_controls(spark, f"{root}/controls")))
    job.store_open_sums()
    return sorted(rows_of(job.store.points().select("measurement", "key", "ts_ms", "value")))


def test_feeds_in_one_store_whatever_the_batches(spark):
    # Made-up records: two of one key, time and microsecond of arrival, told apart by partition alone.
    readings, controls = Landing(spark, RECORDS), Landing(spark, RECORDS)
    root = tempfile.mkdtemp(prefix="feeds-")
    controls.land([(0, 0, START, "temp 2.0"), (0, 1, START, "bad")])
    readings.land([(1, 1, START + dt.timedelta(seconds=9), "1000,temp,9")])
    _feed_job(spark, readings, controls, root)
    readings.land([(0, 1, START + dt.timedelta(seconds=9), "1000,temp,5"), (0, 2, START + dt.timedelta(seconds=10), "1500,temp,1")])
    controls.land([(0, 2, START + dt.timedelta(seconds=10), "temp -1.0")])
    want = [("amplifiedSensors", "temp", 1000, 18.0), ("amplifiedSensors", "temp", 1500, -1.0),
            ("sensors", "temp", 1000, 9.0), ("sensors", "temp", 1500, 1.0), ("summedSensors", "temp", 1000, 15.0)]
    assert _feed_job(spark, readings, controls, root) == want
    assert _feed_job(spark, readings, controls, root) == want  # nothing new: nothing changes


def test_registered_job_resumes_in_its_folders(spark, small):
    from signalframe.plans import streams
    root = tempfile.mkdtemp(prefix="shared-")
    first = rows_of(streams.shared_store_job(spark, small, f"{root}/job", f"{root}/store"))
    again = rows_of(streams.shared_store_job(spark, small, f"{root}/job", f"{root}/store"))
    assert_same_rows(again, first, tol=0)
    series = store.select_series(SharedStore(spark, f"{root}/store").points()).collect()
    wanted = {r[2]: r[3] for r in first if r[0] == "sensors" and r[1] == "hall-a/line-1/pressure"
              and 1777863570000 < r[2] <= 1777863600000}
    assert {r["ts_ms"]: r["value"] for r in series} == wanted


@pytest.mark.parametrize("cuts", [[5], [1, 1, 1, 1, 1], [2, 3]])
def test_current_gains_whatever_the_batches(spark, cuts):
    # Made-up commands, one sent again late, one that comes after later ones were read.
    lines = [(0, 0, START + dt.timedelta(seconds=3), "a 3.0"), (0, 1, START + dt.timedelta(seconds=1), "a 1.0"),
             (1, 0, START + dt.timedelta(seconds=3), "a NaN"), (0, 2, START, " 0.0"), (0, 3, START, "no number")]
    landing = Landing(spark, RECORDS)
    out, cp = _out()
    for size in cuts:
        landing.land(lines[:size])
        lines = lines[size:]
        run_to_end(batchwise.hold_current_gains(landing.stream(), out, cp, DRAIN))
    got = {r["key"]: r["amplitude"] for r in batchwise.read_current_gains(spark, out).collect()}
    assert set(got) == {"a", ""} and got[""] == 0.0 and got["a"] != got["a"]


def test_gain_state_does_not_grow_with_the_streams_age(spark):
    readings = Landing(spark, "seq long, key string, ts_ms long, value double, arrival_ms long")
    controls = Landing(spark, "seq long, key string, ts_ms long, amplitude double")
    out, cp = _out()
    sizes, want = [], []
    for i in range(5):
        t = 10_000 * i
        controls.land([(100 * i + j, key, t + j, float(i + j)) for j in range(20) for key in ("a", "b")])
        readings.land([(i, "a", t, 1.0, t + 30)])
        want.append((i, float(i + 19)))
        run_to_end(batchwise.amplify(readings.stream(), controls.stream(), out, cp, DRAIN, keep_ms=5_000))
        sizes.append(latest_state(spark, f"{out}/state").count())
    assert sizes == [40, 42, 42, 42, 42]
    readings.land([(9, "a", 0, 1.0, 0)])  # far too late: the oldest gain still held
    run_to_end(batchwise.amplify(readings.stream(), controls.stream(), out, cp, DRAIN, keep_ms=5_000))
    got = sorted(rows_of(read_batches(spark, f"{out}/rows").select("seq", "amplitude")))
    assert got[:-1] == want and got[-1][1] != 0.0


def test_amplified_sums_survive_a_restart(spark):
    from tests.test_event_time_and_store import LATE_CASE
    readings = Landing(spark, "seq long, key string, ts_ms long, value double, arrival_ms long")
    controls = Landing(spark, "seq long, key string, ts_ms long, amplitude double")
    rows = [(i, "k", t, v, 100 * i) for i, (t, v) in enumerate(LATE_CASE)]
    out, cp = _out()
    controls.land([(0, "k", 0, 2.0), (1, "k", 350, 3.0)])
    readings.land(rows[:3])
    run_to_end(batchwise.amplified_window_sums(readings.stream(), controls.stream(), out, cp, DRAIN))
    readings.land(rows[3:5])
    readings.land(rows[5:])
    run_to_end(batchwise.amplified_window_sums(readings.stream(), controls.stream(), out, cp, DRAIN))
    event_time.flush_open_windows(spark, out)
    got = sorted(rows_of(event_time.read_sums(spark, out).select("window_start_ms", "ts_ms", "value")))
    assert got == [(10000, 10500, 22.0), (11000, 11900, 8.0), (12000, 12000, 48.0), (20000, 20000, 384.0)]


def test_controls_are_picked_out_of_a_batch_once(spark, monkeypatch):
    kept, amplify = [], batchwise.gain.amplify
    monkeypatch.setattr(batchwise.gain, "amplify", lambda readings, controls, **how: kept.append(controls) or amplify(
        readings, controls, **how))
    readings = Landing(spark, "seq long, key string, ts_ms long, value double, arrival_ms long")
    controls = Landing(spark, "seq long, key string, ts_ms long, amplitude double")
    # Made-up rows: null keys, a null gain and a repeated control.
    controls.land([(0, "k", 0, 2.0), (1, None, 0, 3.0), (2, "n", 0, None), (3, "k", 5, 4.0), (3, "k", 5, 4.0)])
    readings.land([(0, "k", 0, 1.0, 4), (1, "k", 0, 1.0, 5), (2, None, 0, 1.0, 5), (3, "n", 0, 1.0, 5), (4, "k", 0, 1.0, None)])
    out, cp = _out()
    stored = []
    monkeypatch.setattr(batchwise, "write_batch", lambda batch, path, batch_id, write=batchwise.write_batch: (
        stored.append(kept[-1].storageLevel.useMemory), write(batch, path, batch_id)))
    run_to_end(batchwise.amplify(readings.stream(), controls.stream(), out, cp, DRAIN))
    assert stored == [True] and not kept[-1].storageLevel.useMemory
    assert_same_rows(rows_of(read_batches(spark, f"{out}/rows").select("seq", "amplitude")),
                     [(0, 2.0), (1, 4.0), (2, 0.0), (3, 0.0), (4, 0.0)], tol=0)


def test_clock_windows_leave_the_state(spark):
    landing = Landing(spark, POINTS)
    out, cp = _out()
    for i in range(4):
        landing.land([(i, f"k{i}", i, 1.0)])
        time.sleep(1.1)
        query = jobs.processing_time_window_sum_clock(landing.stream(), out, cp, size_ms=100, trigger=DRAIN)
        run_to_end(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 2
    assert read_batches(spark, out).agg(F.sum("value")).first()[0] == 4.0


def test_consumer_reads_each_published_record_once(spark, monkeypatch):
    from signalframe.streaming import io
    landing = Landing(spark, POINTS)
    out, cp = _out()
    landing.land([(i, "src", 1000 + 100 * i, 0.0) for i in range(25)])
    run_to_end(store_feeds.publish_channels(landing.stream(), out, cp, trigger=DRAIN))

    def consume():
        job = store_feeds.FeedJob(SharedStore(spark, f"{out}-store"), f"{out}-consumer", DRAIN, block=7)
        run_to_end(job.store_raw(store_feeds.published_points(spark, out)))
        run_to_end(job.store_sums(store_feeds.published_points(spark, out)))
        job.store_open_sums()
        return {(r["measurement"], r["key"], r["ts_ms"]): r["value"] for r in job.store.points().collect()}

    first = consume()
    assert first["summedSensors", "door", 1000] == 5.0 and first["summedSensors", "door", 3000] == 0.0
    # A producer that stopped before its batch was marked as done publishes it again.
    monkeypatch.setattr(io, "RUN", "99999999999999999999-again")
    run_to_end(store_feeds.publish_channels(landing.stream(), out, cp + "-new", trigger=DRAIN))
    assert consume() == first
    landing.land([(30, "src", 3500, 0.0), (31, "src", 9000, 0.0)])
    run_to_end(store_feeds.publish_channels(landing.stream(), out, cp, trigger=DRAIN))
    last = consume()
    assert last["summedSensors", "door", 3000] == 1.0 and last["sensors", "temp", 9000] == 0.6


def test_channels_are_computed_once_and_published_in_order(spark, monkeypatch):
    monkeypatch.setattr(batchwise, "TASK_ROWS", 10)
    computed, expand = spark.sparkContext.accumulator(0), store_feeds.expand_channels
    count = F.udf(lambda i: computed.add(1) or i, "long").asNondeterministic()
    monkeypatch.setattr(store_feeds, "expand_channels", lambda phased, **how: expand(
        phased.withColumn("position", count("position")), **how))
    landing = Landing(spark, POINTS)
    out, cp = _out()
    # Made-up points: some come twice, some have no time, and they land out of order.
    rows = [(i // 2 if i < 20 else i, "src", None if i % 7 == 0 else 1000 + i, 0.0) for i in range(95)]
    landing.land(rows[60:10:-1] + rows[:11])
    landing.land(rows[61:])
    run_to_end(store_feeds.publish_channels(landing.stream(), out, cp, trigger=DRAIN))
    assert computed.value == 95
    published = spark.read.json(f"{out}/rows").select("batch_id", F.input_file_name().alias("file"), "offset", "seq").collect()
    in_files = sorted(published, key=lambda r: (r["batch_id"], r["file"].rsplit("/", 1)[1]))
    assert [r["offset"] for r in in_files] == list(range(3 * 95))
    assert [r["seq"] for r in in_files[::3]] == sorted(r[0] for r in rows)
    assert len({r["file"] for r in in_files if r["batch_id"] == 0}) == 7


def test_raw_points_and_sums_from_one_reading(spark):
    # Made-up points: a null key, a null value, a repeated row, a replaced one and a late one.
    schema = "seq long, place long, key string, ts_ms long, value double"
    rows = [(0, 0, "k", 10_100, 1.0), (1, 0, None, 10_200, 2.0), (2, 0, "k", 10_300, None), (3, 0, "k", 10_100, 4.0),
            (3, 0, "k", 10_100, 4.0), (4, 0, "k", 15_000, 8.0), (5, 0, "k", 10_900, 16.0), (6, 0, "", 15_000, float("nan"))]
    landing, root = Landing(spark, schema), tempfile.mkdtemp(prefix="one-reading-")

    def stored(name: str, together: bool) -> list[tuple]:
        job = store_feeds.FeedJob(SharedStore(spark, f"{root}/{name}-store"), f"{root}/{name}", DRAIN, block=3)
        if not together:
            run_to_end(job.store_raw(landing.stream()))
        run_to_end(job.store_sums(landing.stream(), with_raw=together))
        job.store_open_sums()
        return rows_of(job.store.points().select("measurement", "key", "ts_ms", "value"))

    for part in (rows[:4], rows[4:]):
        landing.land(part)
        got = stored("together", True)
        assert_same_rows(got, stored("apart", False), tol=0)
    assert ("sensors", "k", 10_900, 16.0) in got and ("summedSensors", None, 10_200, 2.0) in got


def test_published_channels_are_read_back_once(spark, small, monkeypatch):
    from signalframe.plans import streams
    readings = []
    monkeypatch.setattr(streams, "published_points", lambda *a: readings.append(a) or store_feeds.published_points(*a))
    stored = streams.publish_then_store_channels(spark, small)
    assert {r[0] for r in stored.select("measurement").distinct().collect()} == {"sensors", "summedSensors"}
    assert len(readings) == 1
