"""Row position in an n-row cycle, per key, in arrival order.

Numbering rows per key is a running count, and a plain window partitioned by
key sends a whole key to one task; a hot key holding a third of the data would
then sit in one task. Instead the rows of busy keys are cut into (key, block)
groups by ``seq`` range. An aggregate counts rows per group, a window over those
counts gives each group its starting offset, and a second window numbers the
rows inside each group. Other keys are a group each and need no counts, which
would be nearly as many as rows where many keys share a long range of ``seq``.
Groups are dealt over as many tasks as the number of rows asks for, so what a
task sorts at once doesn't grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import floor_to
from signalframe.operators.parallel import dealt

DEFAULT_BLOCK = 1 << 16
#: Rows that a task numbers at once, on average.
TASK_ROWS = 250_000
# Stand-in for a null key inside the join and partition keys; a null flag
# beside it keeps it apart from a real key with this text.
_NULL_KEY = ""


def with_row_index(points: DataFrame, order: str = "seq", key_col: str | None = "key",
                   block_size: int = DEFAULT_BLOCK, out: str = "row_index") -> DataFrame:
    """Add ``out``: 0-based position of each row within its key by ``order``.

    Rows equal in ``order`` take consecutive positions in some order, so this
    is meant for orders where such rows are identical copies. ``key_col=None``
    numbers the whole frame as one series, still block by block.
    """
    block = floor_to(F.col(order), block_size)
    if key_col is None:
        part, blocked = ["__block"], points.withColumn("__block", block)
        cut = blocked
    else:
        keys, part = ["__k", "__kn"], ["__k", "__kn", "__block"]
        keyed = points.withColumns({
            "__kn": F.col(key_col).isNull(),
            "__k": F.coalesce(F.col(key_col), F.lit(_NULL_KEY)),
        })
        busy = F.broadcast(keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                           .where(F.col("__n") > min(block_size, TASK_ROWS)).select(*keys, F.lit(True).alias("__busy")))
        blocked = keyed.join(busy, keys, "left").withColumn("__block", F.when(F.col("__busy"), block).otherwise(0)).drop("__busy")
        cut = keyed.join(busy, keys, "left_semi").withColumn("__block", block)
    counts = cut.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    series = Window.partitionBy(*part[:-1]).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("__n").over(series), F.lit(0)).alias("__offset"))
    numbered = dealt(blocked, TASK_ROWS, *part, counted=points).join(offsets, on=part, how="left")
    in_block = Window.partitionBy(*part).orderBy(F.col(order))
    return (numbered
            .withColumn(out, F.coalesce("__offset", F.lit(0)) + F.row_number().over(in_block) - 1)
            .drop("__block", "__kn", "__k", "__offset"))


def cycle_phase(points: DataFrame, n: int = 10, order: str = "seq",
                block_size: int = DEFAULT_BLOCK, index_col: str | None = None) -> DataFrame:
    """Replace ``value`` by ``(i mod n) / n``, ``i`` the row's position in its key's series.

    ``index_col`` keeps ``i`` under that name (it orders copies that share ``order``).
    """
    out = index_col or "__i"
    indexed = with_row_index(points, order=order, block_size=block_size, out=out)
    phased = indexed.withColumn("value", F.pmod(F.col(out), F.lit(n)).cast("double") / F.lit(float(n)))
    return phased if index_col else phased.drop(out)
