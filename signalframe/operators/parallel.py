"""Spreading narrow inputs before heavy per-row work.

A scan gets one task per file split, and a small or single-row-group file
gives one task. Row expansion (fan-out) and text work (decoding, number
formatting) on such an input would then run on one core however large the
cluster. ``spread`` checks the planned partition count, which costs no job,
and only when it is below the cluster's parallelism deals the rows out
round-robin. Large inputs already have enough partitions and pass through
unchanged, with no shuffle.

A planned split may hold no rows: those of a row group all go to one split.
Where a task's work or memory is many times its input, ``dealt`` therefore
counts the rows and always deals them out.
"""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame


def _planned_partitions(df: DataFrame) -> int:
    """The partitions ``df`` is planned to have.

    An adaptive plan runs its shuffles before it gives out an RDD, and a range
    partitioning looks at the rows. Behind a shuffle the number is therefore
    taken from the plan; a scan has none there.
    """
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    return plan.outputPartitioning().numPartitions() or df.rdd.getNumPartitions()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's parallelism)."""
    if df.isStreaming:
        return df
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = _planned_partitions(df)
    except (PySparkNotImplementedError, AttributeError):  # a remote (Connect) session cannot report partitions
        return df
    if have >= want:
        return df
    return df.repartition(want)


def tasks_for(df: DataFrame, rows: int, task_rows: int) -> int:
    """Tasks for ``rows`` rows of ``df``: of about ``task_rows`` at most, and one a core at least."""
    tasks = max(1, -(-rows // task_rows))
    try:
        return max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    except (PySparkNotImplementedError, AttributeError):  # a remote (Connect) session cannot report its cores
        return tasks


def dealt(df: DataFrame, task_rows: int, *by: str, counted: DataFrame | None = None) -> DataFrame:
    """``df`` dealt out by the columns ``by``, in partitions of about ``task_rows`` rows at most, and one a core at least.

    ``counted`` are the rows to count, if not those of ``df`` itself.
    """
    rows = (df if counted is None else counted).count()
    return df.repartition(tasks_for(df, rows, task_rows), *by)
