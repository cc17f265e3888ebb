"""Window sums, channels, fan-out, cycle phase and gain control on small built inputs."""

from __future__ import annotations

import bisect
import math
import random

import pytest
from pyspark.sql import functions as F

from signalframe.operators import gain, phase, series
from signalframe.operators.channels import derive_channels
from signalframe.operators.windows import tumbling_sum
from signalframe.sources.tables import read_table
from tests.conftest import rows_of

POINTS = "seq long, key string, ts_ms long, value double"


def _ticks(spark, n=30):
    # One series ticking every 100 ms from a second boundary.
    return spark.createDataFrame([(i, "src", 1000 + 100 * i, 0.0) for i in range(n)], POINTS)


def test_window_edges_and_first_arrival(spark):
    rows = [(0, "a", 1999, 1.0), (1, "a", 1000, 2.0), (2, "a", 2000, 4.0), (3, "b", 1500, 8.0),
            (3, "b", 1500, 8.0), (5, "a", 5000, 16.0)]
    got = rows_of(tumbling_sum(spark.createDataFrame(rows, POINTS), 1000))
    assert sorted(got) == [("a", 1000, 1999, 3.0), ("a", 2000, 2000, 4.0), ("a", 5000, 5000, 16.0),
                           ("b", 1000, 1500, 16.0)]


def test_window_sum_nulls_nan_infinities_and_null_key(spark):
    rows = [(0, None, -1, 1.0), (1, None, -1000, 2.0), (2, "x", 10, None), (3, "x", 20, None),
            (4, "y", 10, float("inf")), (5, "y", 20, float("-inf")), (6, "z", 10, None), (7, "z", 11, 3.0)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(tumbling_sum(spark.createDataFrame(rows, POINTS), 1000))}
    assert got[(None, -1000)] == (-1, 3.0)
    assert got[("x", 0)] == (10, None)
    assert math.isnan(got[("y", 0)][1])
    assert got[("z", 0)] == (10, 3.0)


def test_window_sums_add_up_to_key_totals(spark, small):
    readings = read_table(spark, small, "readings").where(F.col("value").isNotNull() & ~F.isnan("value")
                                                          & (F.abs("value") < 1e300))
    sums = tumbling_sum(readings, 1000).groupBy("key").agg(F.sum("value").alias("s"))
    totals = readings.groupBy(F.col("key").alias("k")).agg(F.sum("value").alias("t"))
    both = rows_of(sums.join(totals, sums["key"].eqNullSafe(totals["k"])).select("s", "t"))
    assert all(abs(s - t) <= 1e-6 * max(1.0, abs(t)) for s, t in both)


def test_one_cycle_of_derived_channels(spark):
    derived = derive_channels(_ticks(spark), "src", n=10, level=0.4)
    got = {(r["seq"], r["key"]): r["value"] for r in derived.collect()}
    assert len(got) == 90
    for i in range(30):
        p = (i % 10) / 10
        assert got[(i, "temp")] == p
        assert abs(got[(i, "pressure")] - math.sin(p * 2 * math.pi)) < 1e-12
        assert got[(i, "door")] == (1.0 if p > 0.4 else 0.0)
    sums = {(r["key"], r["window_start_ms"]): r["value"] for r in tumbling_sum(derived, 1000).collect()}
    for w in (1000, 2000, 3000):
        assert abs(sums[("temp", w)] - 4.5) < 1e-9 and abs(sums[("pressure", w)]) < 1e-9
        assert sums[("door", w)] == 5.0


@pytest.mark.parametrize("block", [1, 3, 64, 1 << 16])
def test_cycle_phase_is_the_same_for_any_block_size(spark, block):
    rows = [(s, k, s, 0.0) for s, k in enumerate(["a", "b", None, "a", "a", "b"] * 7)]
    rows += [rows[4], rows[4], rows[11]]  # repeated copies share a seq
    got = rows_of(phase.cycle_phase(spark.createDataFrame(rows, POINTS), n=4, block_size=block)
                  .select("key", "seq", "value"))
    want = []
    for key in ("a", "b", None):
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: r[0])
        want += [(key, r[0], (i % 4) / 4) for i, r in enumerate(mine)]
    assert sorted(got, key=str) == sorted(want, key=str)


def _most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rows_numbered_by_a_task_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(phase, "TASK_ROWS", 1000, raising=False)
    points = spark.range(40_000).selectExpr("id as seq", "'a' as key", "id as ts_ms", "0D as value")
    assert _most_in_a_task(phase.cycle_phase(points, block_size=100)) < 3000


def test_a_key_with_few_rows_is_numbered_as_one_group(spark):
    points = spark.range(1000).selectExpr("id * 100000 as seq", "cast(id % 50 as string) as key", "id as ts_ms", "0D as value")
    assert phase.cycle_phase(points).select("key", F.spark_partition_id()).distinct().count() == 50


def test_sine_and_threshold_edge_values(spark):
    vals = [0.4, 0.41, float("nan"), float("inf"), float("-inf"), None, 0.25, 1.0]
    df = spark.createDataFrame([(i, "k", 0, v) for i, v in enumerate(vals)], POINTS)
    th = [r["value"] for r in series.threshold_channel(df, 0.4).orderBy("seq").collect()]
    assert th == [0.0, 1.0, 0.0, 1.0, 0.0, None, 0.0, 1.0]
    sn = [r["value"] for r in series.sine_channel(df).orderBy("seq").collect()]
    assert abs(sn[6] - 1.0) < 1e-12 and all(math.isnan(x) for x in sn[2:5]) and sn[5] is None


AMPLIFY_EVENTS = [  # (seq, kind, key, ts_ms, value or amplitude)
    (0, "r", "temp", 1000, 5.0), (1, "c", "temp", 1100, 2.0), (2, "r", "temp", 1200, 5.0),
    (3, "r", "door", 1200, 1.0), (4, "r", "temp", 1300, 3.0), (5, "c", "temp", 1400, -1.0),
    (6, "r", "temp", 1400, 4.0),
]


@pytest.mark.parametrize("run", [2, 1024])
def test_gain_control(spark, run):
    readings = spark.createDataFrame([(s, k, t, v) for s, kind, k, t, v in AMPLIFY_EVENTS if kind == "r"], POINTS)
    controls = spark.createDataFrame([(s, k, t, v) for s, kind, k, t, v in AMPLIFY_EVENTS if kind == "c"],
                                     "seq long, key string, ts_ms long, amplitude double")
    got = sorted(rows_of(gain.amplify(readings, controls, run=run).select("seq", "value")))
    assert got == [(0, 0.0), (2, 10.0), (3, 0.0), (4, 6.0), (6, -4.0)]


def test_gain_with_thousands_of_controls_on_one_key(spark):
    rng = random.Random(4)
    controls = [(i, "hot", rng.randrange(-50_000, 900_000), float(rng.randrange(100))) for i in range(6000)]
    controls += [(7000, "cold", 5, 2.0)]
    rows = [(i, rng.choice(["hot", "hot", "cold", None]), rng.randrange(-60_000, 2_000_000), 1.0) for i in range(3000)]
    latest = {"hot": sorted((t, s, a) for s, k, t, a in controls if k == "hot"), "cold": [(5, 7000, 2.0)], None: []}
    want = []
    for seq, key, t, _ in rows:
        place = bisect.bisect_right(latest[key], (t, math.inf, 0.0))
        want.append((seq, latest[key][place - 1][2] if place else 0.0))
    control_df = spark.createDataFrame(controls, "seq long, key string, ts_ms long, amplitude double")
    for run in (64, gain.RUN):
        got = gain.amplify(spark.createDataFrame(rows, POINTS), control_df, run=run).select("seq", "amplitude")
        assert sorted(rows_of(got)) == want


def test_latest_control_tie_on_time_takes_largest_seq(spark):
    controls = spark.createDataFrame([(1, "k", 100, 2.0), (2, "k", 100, 3.0), (0, "k", 50, 9.0)],
                                     "seq long, key string, ts_ms long, amplitude double")
    readings = spark.createDataFrame([(9, "k", 100, 1.0)], POINTS)
    assert rows_of(gain.current_gain(controls)) == [("k", 100, 2, 3.0)]
    assert rows_of(gain.amplify(readings, controls).select("value")) == [(3.0,)]
