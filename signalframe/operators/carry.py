"""The last value known so far in each series, whatever the size of a series.

A window partitioned by key would put a busy key into one task. Series are
therefore cut into spans of time: a window runs inside each span of a key, and
what was known before a span comes from a small table with one row a span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import floor_to

#: Milliseconds of one series that a task orders at once.
SPAN_MS = 3_600_000


def last_so_far(rows: DataFrame, by: Sequence[str], values: dict[str, Column], *, order: str = "ts_ms",
                span: int = SPAN_MS, before: bool = False) -> DataFrame:
    """Add each of ``values``: its last non-null one in the row's series, up to the row or, with ``before``, ahead of it.

    A series is the rows that agree in ``by``, nulls included; ``order`` must not
    repeat in it. ``rows`` are read twice, so pass a stored table.
    """
    held = {name: f"__v{i}" for i, name in enumerate(values)}
    spans = rows.withColumns({"__span": floor_to(F.col(order), span), **{held[name]: value for name, value in values.items()}})
    latest = spans.groupBy(*by, "__span").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in held.values()])
    earlier = Window.partitionBy(*by).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    known = latest.select(*[F.col(b).alias(f"__by{i}") for i, b in enumerate(by)], F.col("__span").alias("__at"),
                          *[F.last(v, True).over(earlier).alias(f"{v}_before") for v in held.values()])
    inside = (Window.partitionBy(*by, "__span").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow))
    same = F.col("__span") == F.col("__at")
    for i, b in enumerate(by):
        same = same & F.col(b).eqNullSafe(F.col(f"__by{i}"))
    return (spans.withColumns({v: F.last(v, True).over(inside) for v in held.values()}).join(known, same)
            .select(*rows.columns, *[F.coalesce(v, f"{v}_before").alias(name) for name, v in held.items()]))
