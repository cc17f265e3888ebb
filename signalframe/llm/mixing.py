"""Mixing sources to target weights, with exact budgets.

Every document gets a key from a hash of its id. Within a source, documents
are taken in the order of their keys until the source's budget of words is
used up, starting again from the first as often as needed. Where a document
stands follows from a distributed prefix sum: keys fall into equal ranges, so
many to a source as its size asks for, range totals are summed over the ranges,
and a document adds only the sizes before it in its own range. A source with a
third of all documents is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.common import WORD, saved
from signalframe.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

#: No source is repeated more often than this.
MAX_EPOCHS = 3

#: Documents that one range of keys holds, on average.
RANGE_ROWS = 2_000


def _before(column: str, order: list, within: list | None = None) -> Column:
    window = Window.partitionBy(*(within or [])).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``: the words the mix takes from each.

    Targets share the total size by weight. None exceeds ``max_epochs`` times
    its source; what is over is shared again by weight among the others. In the
    end every source below its limit has the same target per unit of weight, a
    level found by trying the sources in the order in which they reach their
    limits. The table has one row a source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pattern = F.array(*map(F.lit, weights))
    limits = sources.withColumn("weight", F.get(pattern, (place % len(weights)).cast("int"))).withColumn(
        "limit", F.col("source_size") * float(max_epochs))
    full = F.col("limit") / F.col("weight")
    order = [full, F.col("source").asc_nulls_last()]
    everything = Window.partitionBy()
    level = limits.withColumn("full_at", full).withColumn(
        "level", (F.sum("source_size").over(everything) - _before("limit", order))
        / (F.sum("weight").over(everything) - _before("weight", order)))
    # The first source that the level of those not yet full doesn't fill sets the level for all.
    first = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"]
    return (level.withColumn("target", F.least("limit", F.col("weight") * F.coalesce(first, F.lit(0.0))))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    Sizes are words. A source gives its target, rounded to whole words: each
    document once for every full pass, and once more up to the point where the
    budget ends, which may lie inside one document. ``taken`` is null-free and
    at most ``max_epochs`` times the size. A null text has size 0, documents
    without a source form one, repeated rows count each, and the same input
    gives the same mix on every run, however it is partitioned.
    """
    sized = saved(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("key")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources.drop("n"), weights, max_epochs)
    plan = sources.select(F.col("source").alias("s"), F.ceil(F.col("n") / RANGE_ROWS).alias("ranges")).join(
        targets, F.col("source").eqNullSafe(F.col("s"))).drop("source")
    # The key's top 31 bits, scaled to the number of ranges: never falls as the key rises.
    ranged = (sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
              .withColumn("range", F.shiftright(F.shiftright("key", 32) * F.col("ranges"), 31)).drop("s"))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    starts = totals.select(F.col("source").alias("s"), F.col("range").alias("r"),
                           _before("range_size", ["range"], ["source"]).alias("range_start"))
    budget = F.round("target").cast("long")
    rest = budget - F.floor(budget / F.col("source_size")) * F.col("source_size")
    start = F.col("range_start") + _before("size", ["key", "doc_id", "size"], ["source", "range"])
    return (ranged.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("start", start)
            .select("doc_id", "source", "size", "source_size", "target", F.when(F.col("source_size") > 0, (
                F.floor(budget / F.col("source_size")) * F.col("size")
                + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start"))))).otherwise(0).cast("long").alias("taken")))


def repeat_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.

    Texts are never cut: the one document of a source inside which the budget
    ends is given whole. Documents that the mix doesn't reach, and those without
    words, are left out.
    """
    taken = (mix(docs, seed=seed).where("taken > 0").groupBy("doc_id")
             .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("__copies")))
    return (docs.join(taken, "doc_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix(read_table(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", "taken")
