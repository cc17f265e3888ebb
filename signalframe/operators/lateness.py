"""Per-row event-time watermark and the late rows it drops.

The watermark a row meets is the largest event time among rows that arrived
before it, minus a delay. That is a running maximum over the whole arrival
order, for all keys together. It is computed as a scan in two levels with no
single-task window over the data:

1. Cut the arrival order into blocks of bounded size and take each block's
   maximum time (one row per block).
2. Give each block the maximum of all earlier blocks. The block table is
   itself scanned in groups, and only one row per group of blocks meets in a
   final, tiny window.
3. Inside each block, a window over that block alone adds the maximum of the
   earlier rows of the same block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import floor_to
from signalframe.session import shared_dir

DEFAULT_DELAY_MS = 1000
DEFAULT_BLOCK = 1 << 16
_GROUP_OF_BLOCKS = 1024
#: Topic records in the order of their arrival, and the block for it: 100 ms of records.
ARRIVAL_ORDER = ["arrival_ts", "partition", "offset"]
ARRIVAL_BLOCK_MICROS = 100_000


def block_index(position: Column, size: int) -> Column:
    """Index of the block of ``size`` consecutive positions that holds ``position`` (floor)."""
    return ((floor_to(position, size)) / F.lit(size)).cast("long")


def _exclusive_prefix_max(table: DataFrame, pos: str, val: str, out: str, group: int) -> DataFrame:
    """Add ``out``: max of ``val`` over rows with smaller ``pos`` (``pos`` unique per row)."""
    g = table.withColumn("__grp", F.floor(F.col(pos) / F.lit(group)).cast("long"))
    within = Window.partitionBy("__grp").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("__in_grp", F.max(val).over(within))
    tops = g.groupBy("__grp").agg(F.max(val).alias("__grp_max"))
    # One row per group of ``group`` blocks: small at any data size.
    earlier = Window.orderBy("__grp").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("__grp", F.max("__grp_max").over(earlier).alias("__before_grp"))
    return (g.join(F.broadcast(tops), "__grp")
            .withColumn(out, F.greatest(F.col("__in_grp"), F.col("__before_grp")))
            .drop("__grp", "__in_grp", "__before_grp"))


def with_watermark_before(rows: DataFrame, *, block_of: Column, order: Sequence[str],
                          time_col: str = "ts_ms", delay_ms: int = DEFAULT_DELAY_MS,
                          copies_share_order: bool = False, out: str = "watermark_ms") -> DataFrame:
    """Add ``out``: largest ``time_col`` among rows earlier in ``order``, minus ``delay_ms``.

    ``block_of`` maps a row to its block index (a long that grows with the
    order, see ``block_index``); blocks must hold bounded numbers of rows. When ``copies_share_order`` the
    order is one long column that repeated copies share, and rows with an
    equal value do not count as earlier. The first row gets null.
    """
    blocked = rows.withColumn("__blk", block_of)
    block_max = blocked.groupBy("__blk").agg(F.max(time_col).alias("__bmax"))
    if not rows.isStreaming:
        # One row per block, used twice below: write it once to the shared
        # checkpoint folder instead of scanning the input for it twice.
        shared_dir(rows.sparkSession)
        block_max = block_max.checkpoint()
    block_max = _exclusive_prefix_max(block_max, "__blk", "__bmax", "__before_blk", _GROUP_OF_BLOCKS)
    order_cols = [F.col(c) for c in order]
    frame = Window.partitionBy("__blk").orderBy(*order_cols)
    frame = (frame.rangeBetween(Window.unboundedPreceding, -1) if copies_share_order
             else frame.rowsBetween(Window.unboundedPreceding, -1))
    within = blocked.withColumn("__in_blk", F.max(time_col).over(frame))
    joined = within.join(block_max.select("__blk", "__before_blk"), "__blk")
    return (joined
            .withColumn(out, F.greatest(F.col("__in_blk"), F.col("__before_blk")) - F.lit(delay_ms))
            .drop("__blk", "__in_blk", "__before_blk"))


def mark_late(rows: DataFrame, size_ms: int = 1000, time_col: str = "ts_ms",
              watermark_col: str = "watermark_ms") -> DataFrame:
    """Add window_start_ms and ``late``: the window's last millisecond is at or below the watermark."""
    start = floor_to(F.col(time_col), size_ms)
    return rows.withColumns({
        "window_start_ms": start,
        "late": F.coalesce(start + (size_ms - 1) <= F.col(watermark_col), F.lit(False)),
    })


def readings_lateness(readings: DataFrame, size_ms: int = 1000, delay_ms: int = DEFAULT_DELAY_MS,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Readings in seq order with watermark_ms, window_start_ms and ``late``."""
    wm = with_watermark_before(readings, block_of=block_index(F.col("seq"), block_size), order=["seq"],
                               delay_ms=delay_ms, copies_share_order=True)
    return mark_late(wm, size_ms)
