"""A hash-tree manifest of a dataset, and proofs that documents belong to it.

Every document is a leaf. Runs of sixteen leaves of a source have a parent that
hashes their digests, runs of parents have one in turn, and so on up to the
source's one subroot. The subroots, in the order of their sources, are the
leaves of a last tree, whose top is the dataset's root.

A node is labelled with the interval of leaf places that it covers. An ancestor
is a node of a higher level whose interval contains a node's own, so ancestors
are attached by joining level to level on the bucket of places and testing
containment. The siblings of a node are what its parent's interval holds beside
the node's own. No tree is ever held in one task: a source with a third of all
documents is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.common import saved

#: A node has up to ``2 ** RUN_BITS`` children.
RUN_BITS = 4

#: What a leaf's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The tree whose leaves are the sources' subroots.
_TOP = -1

_STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``number``: their places in ``order`` (nulls first), from 0.

    Rows are sorted into ranges, one a task, and written with their places in
    the range. Only the ranges' sizes, a row a task, are then summed up.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("__at", F.monotonically_increasing_id())  # the task's number, then 33 bits of the row's
                   .withColumn("__range", F.shiftright("__at", 33)), "numbered")
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
              .select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start")))
    return (placed.join(F.broadcast(starts), "__range")
            .withColumn("number", F.col("__start") + F.col("__at").bitwiseAND((1 << 33) - 1))
            .drop("__at", "__range", "__start"))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _write_levels(leaves: DataFrame, path: str) -> DataFrame:
    """Write the nodes above ``leaves`` (``tree``, ``size``, ``lo``, ``hi``, ``digest``), a folder a level; returns the tops.

    ``size`` is the number of the tree's leaves, and ``lo`` to ``hi`` (not
    included) are the places a node covers.
    """
    spark = leaves.sparkSession
    covers_all = F.col("hi") - F.col("lo") == F.col("size")
    tops = leaves.where(covers_all).select("tree", "digest")
    largest, level, below = leaves.agg(F.max("size")).first()[0] or 0, 0, leaves
    while largest > 1 << (RUN_BITS * level):
        level += 1
        nodes = (below.where(~covers_all).groupBy("tree", "size", F.shiftright("lo", RUN_BITS * level).alias("bucket"))
                 .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
                 .select("tree", "size", F.get("children", F.lit(0))["lo"].alias("lo"),
                         F.element_at("children", -1)["hi"].alias("hi"),
                         F.sha2(_joined(F.col("children.digest")), 256).alias("digest"), "children"))
        nodes.write.parquet(f"{path}/level={level}")
        below = spark.read.parquet(f"{path}/level={level}")
        tops = tops.unionByName(below.where(covers_all).select("tree", "digest"))
    return tops


def write_manifest(docs: DataFrame, path: str) -> str:
    """Write the manifest of ``docs`` to the new folder ``path`` and return the path.

    ``docs`` has the columns in ``FIELDS``; others are ignored. A null source is
    a source of its own and comes first. Rows that share an id are leaves of
    their own, ordered by digest. An empty table has no root.
    """
    spark = docs.sparkSession
    hashed = saved(docs.select("doc_id", "source", leaf_digest().alias("digest")), "leaves")
    ordered = saved(_numbered(hashed, ["source", "doc_id", "digest"]), "ordered")
    sources = (ordered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size")))
    trees = saved(_numbered(sources, ["source"]).withColumnRenamed("number", "tree").withColumnRenamed("source", "s"), "trees")
    place = F.col("number") - F.col("first")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest", "number"))
    (ordered.join(trees, F.col("source").eqNullSafe(F.col("s")))
     .select("doc_id", copy.alias("copy"), "tree", "size", place.alias("lo"), (place + 1).alias("hi"), "digest")
     .write.parquet(f"{path}/leaves"))
    subroots = saved(_write_levels(spark.read.parquet(f"{path}/leaves"), f"{path}/nodes"), "subroots")
    (subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"),
                     F.col("tree").alias("lo"), (F.col("tree") + 1).alias("hi"), "digest")
     .write.parquet(f"{path}/subroots"))
    _write_levels(spark.read.parquet(f"{path}/subroots"), f"{path}/top").select(
        F.col("digest").alias("root")).write.parquet(f"{path}/root")
    return path


def _with_steps(leaves: DataFrame, path: str, tops: DataFrame) -> DataFrame:
    """``leaves`` with ``steps``, the siblings' digests left and right of each ancestor up to the root.

    ``tops`` has the steps above each ``tree``, and columns to hand down.
    """
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 0
    height = 0
    while largest > 1 << (RUN_BITS * height):
        height += 1
    handed = [c for c in tops.columns if c not in ("tree", "steps")]
    above = None
    for level in range(height, -1, -1):
        nodes = leaves if level == 0 else spark.read.parquet(f"{path}/level={level}")
        covers_all = F.col("hi") - F.col("lo") == F.col("size")
        done = nodes.where(covers_all).join(tops, "tree")
        if above is not None:
            parents = above.select(F.col("tree").alias("p_tree"), F.col("lo").alias("p_lo"), F.col("hi").alias("p_hi"),
                                   F.col("children").alias("run"), F.col("steps").alias("p_steps"), *handed)
            bucket = RUN_BITS * (level + 1)
            contained = ((F.col("tree") == F.col("p_tree")) & (F.shiftright("lo", bucket) == F.shiftright("p_lo", bucket))
                         & (F.col("p_lo") <= F.col("lo")) & (F.col("hi") <= F.col("p_hi")))
            step = F.struct(_joined(F.expr("transform(filter(run, r -> r.hi <= lo), r -> r.digest)")).alias("left"),
                            _joined(F.expr("transform(filter(run, r -> r.lo >= hi), r -> r.digest)")).alias("right"))
            inner = nodes.where(~covers_all).join(parents, contained).withColumn("steps", F.concat(F.array(step), "p_steps"))
            done = done.unionByName(inner.drop("p_tree", "p_lo", "p_hi", "run", "p_steps"))
        above = done
    return above


def verify(docs: DataFrame, path: str) -> DataFrame:
    """Check rows against the manifest in ``path``, each by the digests on its way to the root alone.

    Returns a row for each leaf whose ``doc_id`` ``docs`` holds: ``doc_id``,
    ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the digest of all its
    siblings, as the manifest has them; ``folded_root``, the root that the given
    row leads to; and ``verified``, whether that is the manifest's. Rows and
    leaves that share an id are paired in the order of their digests. Rows
    unknown to the manifest are left out.
    """
    spark = docs.sparkSession
    root = spark.read.parquet(f"{path}/root")
    top = root.select(F.lit(_TOP).cast("long").alias("tree"), F.array().cast(_STEPS).alias("steps"), "root")
    subroots = _with_steps(spark.read.parquet(f"{path}/subroots"), f"{path}/top", top).select(
        F.col("lo").alias("tree"), "steps", F.col("digest").alias("subroot"), "root")
    copy = F.row_number().over(Window.partitionBy("id").orderBy("given"))
    given = docs.select(F.col("doc_id").alias("id"), leaf_digest().alias("given")).withColumn("c", copy)
    leaves = spark.read.parquet(f"{path}/leaves").join(
        given, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("c")))
    proven = _with_steps(leaves, f"{path}/nodes", saved(subroots, "subroots"))
    folded = F.aggregate("steps", F.col("given"), lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
    siblings = _joined(F.transform("steps", lambda s: F.concat(s["left"], s["right"])))
    return (proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                          F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
