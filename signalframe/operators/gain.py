"""Gain control: scale readings by the latest amplitude set for their key.

This is a left as-of join on key: each reading takes the control of its key
with the largest (ts_ms, seq) among those at or before the reading's time, or
a default gain (0.0: muted) when there is none. Spark has no as-of join. The
controls are therefore packed into a search tree per key: a node is one row with
a sorted run of control times, or, above the lowest level, of its children's
first times. A reading finds its node level by level with plain equi-joins and
searches each run by halving.

Keys with up to ``RUN`` controls need one join, keys with a million two. The
readings are read once. The controls are counted first: up to ``FEW`` of them
are broadcast, and then the readings are not shuffled at all. Beyond that Spark
may shuffle both sides and splits hot keys like in any other join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions import floor_to

DEFAULT_GAIN = 0.0
#: Controls a key may have before its tree gets another level.
RUN = 1024
#: Time that the lowest nodes span once there are several levels; a node above spans ``RUN`` of them.
LEAF_SPAN = 60_000
#: Controls that are broadcast: some 10 MB of nodes at most, which Spark's own estimate puts far too high.
FEW = 1 << 17
# Halving steps that search a run of up to 65,535 times: more than a lowest node can hold.
_STEPS = [1 << i for i in range(15, -1, -1)]


def current_gain(controls: DataFrame) -> DataFrame:
    """Latest control per key: key, ts_ms, seq, amplitude (largest ts_ms, then seq)."""
    latest = F.max(F.struct("ts_ms", "seq", "amplitude")).alias("c")
    return controls.groupBy("key").agg(latest).select("key", "c.ts_ms", "c.seq", "c.amplitude")


def _runs(entries: DataFrame, by: list[str]) -> DataFrame:
    return entries.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("start", "found"))).alias("__run"))


def _levels(controls: DataFrame, run: int, leaf_span: int) -> list[DataFrame]:
    """The nodes of all keys' trees, the roots first: __key, __node (not for roots) and __run."""
    entries = (controls.where(F.col("key").isNotNull())
               .groupBy(F.col("key").alias("__key"), F.col("ts_ms").alias("start"))
               .agg(F.max_by("amplitude", "seq").alias("found")))
    largest = entries.groupBy("__key").agg(
        F.count(F.lit(1)).alias("n"), F.min("start").alias("first"), F.max("start").alias("last"))
    total, most, first, last = largest.agg(F.sum("n"), F.max("n"), F.min("first"), F.max("last")).first()
    levels, span = [], leaf_span
    while (most or 0) > run:
        nodes = _runs(entries.withColumn("__node", floor_to(F.col("start"), span)), ["__key", "__node"])
        levels.append(nodes)
        entries = nodes.select("__key", F.get("__run", F.lit(0))["start"].alias("start"), F.col("__node").alias("found"))
        most = min(most, (last - first) // span + 2)
        span *= run
    levels.append(_runs(entries, ["__key"]))
    return [F.broadcast(nodes) if (total or 0) <= FEW else nodes for nodes in reversed(levels)]


def _last_at(time: Column) -> Column:
    """What the last entry of ``__run`` that starts at or before ``time`` holds; null if there is none."""
    def step(low: Column, size: Column) -> Column:
        probe = F.get("__run", low + size - 1)["start"]
        return F.when(F.coalesce(probe <= time, F.lit(False)), low + size).otherwise(low)

    place = F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0), step)
    return F.get("__run", place - 1)["found"]


def amplify(readings: DataFrame, controls: DataFrame, time_col: str = "ts_ms", value_col: str = "value",
            default_gain: float | None = DEFAULT_GAIN, run: int = RUN, leaf_span: int = LEAF_SPAN) -> DataFrame:
    """Scale ``value_col`` by the key's latest gain at or before ``time_col``; adds ``amplitude``.

    ``default_gain=None`` leaves readings without a control with a null
    amplitude, for a caller that supplies the gain in force from elsewhere.
    """
    out, columns = readings, readings.columns
    for level, nodes in enumerate(_levels(controls, run, leaf_span)):
        match = out["key"] == nodes["__key"]
        if level:
            match = match & (out["__found"] == nodes["__node"])
        out = out.join(nodes, match, "left").select(*columns, _last_at(F.col(time_col)).alias("__found"))
    gain = F.coalesce(F.col("__found"), F.lit(default_gain).cast("double"))
    return out.withColumns({"amplitude": gain, value_col: F.col(value_col) * gain}).drop("__found")
