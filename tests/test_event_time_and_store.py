"""Per-row watermark lateness and the point store, on small built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from signalframe.operators import store
from signalframe.operators.lateness import readings_lateness
from signalframe.operators.windows import tumbling_sum
from signalframe.sources.encode import line_protocol
from tests.conftest import rows_of

POINTS = "seq long, key string, ts_ms long, value double"
# Arrival order: out of order, a row behind the watermark in an open window, then two late rows.
LATE_CASE = [(10500, 1.0), (10100, 2.0), (11900, 4.0), (10200, 8.0), (12000, 16.0), (10300, 32.0),
             (10400, 64.0), (20000, 128.0)]


def late_case(spark):
    return spark.createDataFrame([(i, "k", t, v) for i, (t, v) in enumerate(LATE_CASE)], POINTS)


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_per_row_watermark(spark, block):
    marked = readings_lateness(late_case(spark), block_size=block)
    late = sorted(rows_of(marked.where("late").select("seq", "watermark_ms")))
    assert late == [(5, 11000), (6, 11000)]
    kept = tumbling_sum(marked.where(~F.col("late")), 1000)
    assert sorted(rows_of(kept.select("window_start_ms", "ts_ms", "value"))) == [
        (10000, 10500, 11.0), (11000, 11900, 4.0), (12000, 12000, 16.0), (20000, 20000, 128.0)]


def test_copies_share_their_watermark(spark):
    rows = [(0, "k", 5000, 1.0), (1, "k", 3000, 2.0), (1, "k", 3000, 2.0), (2, "k", 9000, 4.0), (3, "k", 3500, 8.0)]
    marked = readings_lateness(spark.createDataFrame(rows, POINTS), block_size=1)
    got = sorted(rows_of(marked.select("seq", "watermark_ms", "late")))
    assert got == [(0, None, False), (1, 4000, True), (1, 4000, True), (2, 4000, False), (3, 8000, True)]


STORE_ROWS = [  # seq, measurement, key, ts_ms, value
    (0, "sensors", "pressure", 50000, 1.0), (1, "sensors", "pressure", 40000, 2.0),
    (2, "sensors", "pressure", 50000, 3.0), (3, "sensors", "pressure", 10000, 4.0),
    (4, "sensors", "back door", 50000, 5.0), (5, "sensors", None, 50000, 6.0),
    (6, "summedSensors", "pressure", 50000, 7.0),
]


def _writes(spark):
    df = spark.createDataFrame(STORE_ROWS, "seq long, measurement string, key string, ts_ms long, value double")
    return store.as_writes(df, F.col("measurement"))


def test_select_series_resolves_rewrites(spark):
    got = rows_of(store.ordered_series(_writes(spark), measurement="sensors", key="pressure",
                                       end_ms=60000, span_ms=30000))
    assert got == [(40000, 2.0), (50000, 3.0)]
    unkeyed = rows_of(store.select_series(_writes(spark), key=None, end_ms=60000, span_ms=30000))
    assert unkeyed == [(50000, 6.0)]


def test_dashboard_panels_order(spark):
    got = rows_of(store.dashboard_panels(_writes(spark), key="pressure", end_ms=60000, span_ms=30000))
    assert got == [("sensors", 40000, 2.0), ("sensors", 50000, 3.0), ("summedSensors", 50000, 7.0)]


def test_line_protocol_lines(spark):
    writes = _writes(spark).where(F.col("seq").isin(1, 4, 5))
    lines, refused = line_protocol(writes)
    assert sorted(r[0] for r in lines.select("line").collect()) == sorted([
        "sensors,key=pressure value=2.0 40000", "sensors,key=back\\ door value=5.0 50000",
        "sensors value=6.0 50000"])
    assert refused.count() == 0


def test_line_protocol_escapes_and_refusals(spark):
    # Made-up points: awkward names, a key with a line break and non-finite values on purpose.
    rows = [(0, "my sensors,x", "a=b,c d", 1, 1e-4), (1, "m", "", 2, -0.5), (2, "m", "bad\nkey", 3, 1.0),
            (3, "m", "k", 4, float("nan")), (4, "m", "k", 5, float("inf")), (5, "m", "k", 6, 1e22)]
    df = store.as_writes(spark.createDataFrame(rows, "seq long, measurement string, key string, ts_ms long, "
                                                     "value double"), F.col("measurement"))
    lines, refused = line_protocol(df)
    assert sorted(r[0] for r in lines.select("line").collect()) == sorted([
        "my\\ sensors\\,x,key=a\\=b\\,c\\ d value=0.0001 1", "m value=-0.5 2", "m,key=k value=10000000000000000000000.0 6"])
    assert sorted(r["seq"] for r in refused.collect()) == [2, 3, 4]


def test_compaction_is_idempotent(spark, small):
    from signalframe.sources.tables import read_table
    writes = read_table(spark, small, "measurements")
    once = store.resolve(writes)
    twice = store.resolve(once)
    assert sorted(rows_of(once), key=str) == sorted(rows_of(twice), key=str)
    assert once.count() == writes.select("measurement", "key", "ts_ms").distinct().count()
