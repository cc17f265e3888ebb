"""Monitoring operators give the same answers however finely series are cut."""

from __future__ import annotations

import random

from signalframe.operators import monitoring
from tests.conftest import assert_same_rows, rows_of


def _readings(spark, n: int):
    rng = random.Random(4)
    keys = ["m/1/temp", "m/1/door", "m/2/pressure", "door", None, ""]
    rows = [(i, rng.choice(keys), 250 * rng.randrange(-400, 400), rng.choice([None, 0.0, 0.4, 0.5, 1.0, 1e9, float("nan"), float("inf")]))
            for i in range(n)]
    return spark.createDataFrame([*rows, *rows[:5]], "seq long, key string, ts_ms long, value double").repartition(5)


def test_spans_do_not_change_results(spark):
    readings = _readings(spark, 300)
    for operator, spans in [(monitoring.machine_timeline, 4000), (monitoring.alarm_periods, 900), (monitoring.sensor_outages, 900)]:
        options = {"factor": 2} if operator is monitoring.sensor_outages else {}
        want = rows_of(operator(readings, **options))
        assert want
        assert_same_rows(rows_of(operator(readings, span=spans, **options)), want, tol=0)


def test_no_readings(spark):
    none = _readings(spark, 5).where("false")
    for operator in (monitoring.machine_timeline, monitoring.alarm_periods, monitoring.sensor_outages, monitoring.implausible_readings):
        assert operator(none).count() == 0


def test_a_sensor_without_finite_values_has_no_range(spark):
    readings = spark.createDataFrame([(1, "a", 1, float("nan")), (2, "b", 1, 2.0), (3, "b", 1, 2.0), (4, "b", 1, 2.5), (5, "b", 1, 4.1), (6, "b", 1, 2.1)],
                                     "seq long, key string, ts_ms long, value double")
    got = {r["seq"]: (r["low"], r["high"]) for r in monitoring.implausible_readings(readings).collect()}
    assert got == {1: (None, None), 5: (0.5, 4.0)}
