"""Physical plan shape: the work stays in the JVM, shuffles are few, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from signalframe.operators import gain
from signalframe.plans import  store, sums
from signalframe.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)", plan))


def test_window_sum_is_one_shuffle_with_partial_aggregation(spark, small):
    plan = plan_of(sums.tumbling_sum_readings(spark, small))
    assert exchanges(plan) == 1
    assert "partial_sum" in plan and "partial_min_by" in plan
    assert "SortAggregate" not in plan


def test_window_sum_reads_only_needed_columns(spark, small):
    plan = plan_of(sums.tumbling_sum_readings(spark, small))
    assert "ReadSchema: struct<seq:bigint,key:string,ts_ms:bigint,value:double>" in plan


def test_series_filter_reaches_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(store.select_series(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(measurement,sensors)" in pushed and "EqualTo(key,hall-a/line-1/pressure)" in pushed
    assert "GreaterThan(ts_ms," in pushed


def test_gain_reads_readings_once_and_does_not_shuffle_them_while_controls_are_few(spark, small):
    readings = read_table(spark, small, "readings").select("seq", "key", "ts_ms", "value")
    controls = read_table(spark, small, "controls").select("seq", "key", "ts_ms", "amplitude")
    plan = plan_of(gain.amplify(readings, controls))
    assert len(re.findall(r"FileScan parquet \[[^]]*\bvalue#", plan)) == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_few_controls_picked_from_a_large_table_do_not_shuffle_the_readings(spark):
    # A made-up feed: five rows of ten million are controls, which Spark can't know beforehand.
    feed = spark.range(10_000_000).selectExpr("id AS seq", "concat('k', id % 3) AS key", "id AS ts_ms", "1.0D AS value", "2.0D AS amplitude")
    controls = feed.where("seq % 2000000 = 0").select("seq", "key", "ts_ms", "amplitude")
    plan = plan_of(gain.amplify(feed.select("seq", "key", "ts_ms", "value"), controls))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
