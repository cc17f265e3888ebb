"""Connected components of a link table, without bringing links or labels to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has columns ``a`` and ``b`` (longs, either way round; repeats and
    self-links are harmless, rows with a null are ignored). Each pass hangs every
    node's larger neighbours on its smallest neighbour, then the node itself and
    its smaller neighbours, until all links point at a component's smallest node.
    The number of links never grows, and passes grow with the logarithm of a
    component's width. Every pass is written to the shared folder.
    """
    links = saved(_oriented(links), "links")
    before = None
    while True:
        links = saved(_small_star(_large_star(links)), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _oriented(both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    hung = links.join(least, "a")
    return _oriented(hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))))
