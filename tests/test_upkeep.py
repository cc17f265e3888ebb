"""Looking after a lasting store: corrections, recovery, thinning and imports keep everything else as it was."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from signalframe.operators import repair, store
from signalframe.operators.shared_store import SharedStore
from signalframe.operators.windows import tumbling_sum
from signalframe.plans import event_time, upkeep
from signalframe.session import new_job_dir
from signalframe.sources.encode import line_protocol
from signalframe.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of

POINTS = "seq long, key string, ts_ms long, value double"


def _stored(points: SharedStore) -> list[tuple]:
    return rows_of(points.points().select("measurement", "key", "ts_ms", "value"))


def test_corrected_store_holds_the_sums_of_all_readings(spark, small):
    path = new_job_dir(spark, "store")
    history = store.as_writes(spark.createDataFrame([(1, "a", 5, 1.0), (2, None, 5, 2.0)], POINTS), "other")
    points = SharedStore(spark, path, history)
    points.write(event_time.event_time_window_sum(spark, small), "summedSensors", job=1, writer="live", seq=F.lit(0))
    written = upkeep.correct_late_sums(spark, small, path)
    late = event_time.late_reading_report(spark, small).count()
    assert written.agg(F.sum("late_rows")).first()[0] == late > 0
    want = rows_of(tumbling_sum(read_table(spark, small, "readings")).where("value is not null")
                   .select(F.lit("summedSensors"), "key", "ts_ms", "value"))
    assert_same_rows(_stored(points), [*want, ("other", "a", 5, 1.0), ("other", None, 5, 2.0)])


def test_recovery_replaces_all_sums_of_a_window_and_runs_once(spark):
    points = SharedStore(spark, new_job_dir(spark, "store"))
    raw = spark.createDataFrame([(5, "a", 1200, 1.0), (4, "a", 1300, 2.0), (3, "b", 1200, 9.0)], POINTS)
    points.write(raw, "sensors", job=1, writer="raw")
    sums = spark.createDataFrame([(1, "a", 1300, 2.0), (2, "a", 1200, 1.0), (3, "b", 1200, 9.0), (4, "a", 2000, 7.0)], POINTS)
    points.write(sums, "summedSensors", job=1, writer="sums")
    records = spark.createDataFrame(
        [(1, 0, "a", 1100, 3.0), (2, 0, "a", 1100, 4.0), (2, 1, "a", 1100, 5.0), (3, 0, "a", 1200, 99.0), (1, 1, "new", 50, 6.0)],
        "seq long, place long, key string, ts_ms long, value double")
    want = [("sensors", "a", 1100, 5.0), ("sensors", "new", 50, 6.0), ("summedSensors", "a", 1300, 8.0), ("summedSensors", "new", 50, 6.0)]
    assert sorted(rows_of(repair.recover_lost_points(points, records))) == want
    kept = [("sensors", "a", 1200, 1.0), ("sensors", "a", 1300, 2.0), ("sensors", "b", 1200, 9.0), ("summedSensors", "a", 2000, 7.0),
            ("summedSensors", "b", 1200, 9.0)]
    assert sorted(_stored(points)) == sorted(want + kept)
    assert repair.recover_lost_points(points, records).count() == 0
    points.compact()  # removed points stay removed
    assert sorted(_stored(points)) == sorted(want + kept)


def test_points_thinned_in_turns_add_up(spark):
    rows = [(i, "a" if i % 3 else None, 1000 * i, float(i)) for i in range(400)]
    rows += [(900, "huge", 5, 1.7e308), (901, "huge", 6, 1.6e308), (902, "nan", 7, float("nan")), (903, "nan", 8, 1.0)]
    history = store.as_writes(spark.createDataFrame(rows, POINTS), "sensors")
    at_once, in_turns = (SharedStore(spark, new_job_dir(spark, "store"), history) for _ in range(2))
    at_once.thin(300_000)
    in_turns.thin(120_000)
    in_turns.compact()
    in_turns.thin(300_000)
    assert_same_rows(rows_of(in_turns.minutes()), rows_of(at_once.minutes()), tol=1e-9)
    assert at_once.points().count() == 100 and at_once.minutes().agg(F.sum("points")).first()[0] == len(rows) - 100
    of_huge, of_nan = (at_once.minutes().where(F.col("key") == key).first() for key in ("huge", "nan"))
    assert abs(of_huge["mean_value"] / 1.65e308 - 1) < 1e-12 and of_huge["last_value"] == 1.6e308
    assert of_nan["min_value"] == 1.0 and of_nan["max_value"] != of_nan["max_value"]
    late = spark.createDataFrame([(1, "a", 61_500, -5.0)], POINTS)
    at_once.write(late, "sensors", job=9, writer="late")
    at_once.thin(300_000)
    minute = at_once.minutes().where("key = 'a' and minute_start_ms = 60000").first()
    assert (minute["points"], minute["min_value"], minute["last_value"]) == (41, -5.0, 119.0)


def test_imported_text_gives_back_every_point(spark):
    keys = ["plain", "a,b", "a=b c", "back\\slash", "b\\,c", "b\\ =", "é ü", " lead", "x value=3 4", None]
    rows = [(i, key, i - 3, value) for i, (key, value) in enumerate((k, v) for k in keys for v in (0.1, -0.0, 5e-324, 1.7976931348623157e308))]
    writes = store.as_writes(spark.createDataFrame(rows, POINTS), "my sensors, all=1")
    lines, refused = line_protocol(writes)
    assert refused.count() == 0
    folder = tempfile.mkdtemp(prefix="lines-")
    texts = [r["line"] for r in lines.orderBy("seq").collect()]
    # Made-up lines that are no points, and one that replaces an earlier point.
    bad = ["", "sensors", "sensors value=abc 5", "sensors value=1.0 soon", "sensors value=1.0 99999999999999999999", "# a comment"]
    for name, part in [("b.txt", [*bad, "n,key=k value=7i 10"]), ("a.txt", [*texts, "n,key=k value=3.5 10"])]:
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(part) + "\n")
    path = new_job_dir(spark, "store")
    got = rows_of(upkeep.import_line_protocol(spark, folder, path).select("measurement", "key", "ts_ms", "value"))
    want = [("my sensors, all=1", key, ts, value) for _, key, ts, value in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, [*want, ("n", "k", 10, 7.0)]))
    reasons = [r["reason"] for r in spark.read.parquet(f"{path}/quarantine").orderBy("seq", "place").collect()]
    assert reasons == ["not_a_point", "not_a_point", "bad_value", "bad_time", "bad_time", "not_a_point"]


def test_jobs_share_one_store(spark, small):
    from signalframe.plans import store as jobs

    path = new_job_dir(spark, "store")
    merged = rows_of(jobs.merge_sums_into_store(spark, small, path))
    assert_same_rows(rows_of(SharedStore(spark, path).points().select(*jobs.RESOLVED_COLUMNS)), merged, tol=0)
    sums = {(r["key"], r["ts_ms"]): r["value"] for r in jobs.recompute_sums_from_store(spark, small, path).collect()}
    jobs.compact_measurement_store(spark, small, path)
    stored = {(r["key"], r["ts_ms"]): r["value"] for r in SharedStore(spark, path).points().where("measurement = 'summedSensors'").collect()}
    assert repr({k: stored[k] for k in sums}) == repr(sums) and len(stored) > len(sums)
    assert len(rows_of(SharedStore(spark, path).points())) >= len(merged)
