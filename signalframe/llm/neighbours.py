"""Nearest vectors by collision counting on single projections.

Vectors, scaled to length one, are projected on random lines. For each line an
index block keeps its vectors in the order of their projections. A query looks
at a window around its own projection on every line; a vector inside the window
collides. Windows widen step by step (virtual rehashing: nothing is stored
anew) until enough vectors collide on a given share of the lines. All of those
are verified with their exact cosine.

Blocks of vectors meet blocks of queries, each meeting in one task, so memory
is bounded however many there are of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.common import saved
from signalframe.sources.tables import read_table

LINES = 64
#: Share of the lines on which a candidate must collide.
COLLISIONS = 0.5
#: Windows widen until this share of a block's vectors, and this many at least, are candidates.
CANDIDATES, LEAST_CANDIDATES = 0.2, 1000
#: The first windows hold about this share of a block's vectors; each next one is wider by this factor.
FIRST_SHARE, WIDEN = 0.5, 1.08
INDEX_ROWS, QUERY_ROWS = 16_384, 2_048

_FOUND = "query_id long, vec_id long, score double"


class ProjectionIndex:
    """One block of vectors, sorted along every line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        places = (vectors / self.lengths[:, None]) @ self.lines
        self.width = float(np.quantile(np.abs(places - np.median(places, axis=0)), FIRST_SHARE))
        self.order = np.ascontiguousarray(places.argsort(axis=0, kind="stable").T)
        self.places = np.take_along_axis(places, self.order.T, axis=0).T.copy()

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Positions of at least ``least`` vectors (all, if there are fewer) that collide with ``query`` most widely."""
        centres = (query / np.sqrt((query * query).sum())) @ self.lines
        need, width = int(np.ceil(COLLISIONS * len(self.order))), self.width
        while True:
            low = [np.searchsorted(p, c - width) for p, c in zip(self.places, centres)]
            high = [np.searchsorted(p, c + width, "right") for p, c in zip(self.places, centres)]
            if sum(high) - sum(low) >= need * least:
                inside = np.concatenate([o[a:b] for o, a, b in zip(self.order, low, high)])
                found = np.flatnonzero(np.bincount(inside, minlength=len(self.ids)) >= need)
                if len(found) >= least:
                    return found
            width = width * WIDEN + 1e-9

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest candidates other than the query; ties go to smaller ids."""
        found = self.candidates(query, min(len(self.ids), max(k + 1, LEAST_CANDIDATES, int(CANDIDATES * len(self.ids)))))
        found = found[self.ids[found] != query_id]
        score = (self.vectors[found] * query).sum(axis=1) / (self.lengths[found] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[found], -score))[:k]
        return self.ids[found][best], score[best]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries`` by cosine, nearest first.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine.
    Ties go to the smaller ``vec_id``. A query never finds its own id. Vectors
    that are null or zero, or hold a null or non-finite component, take no
    part, nor do rows without an id; vectors of different lengths are never
    compared. Repeated rows are one vector. With fewer than ``k`` candidates,
    all are returned.
    """
    def clean(df: DataFrame) -> DataFrame:
        wide = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        usable = ("vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
                  " and exists(embedding, x -> x != 0)")
        return wide.where(usable).distinct().withColumn("dim", F.size("embedding"))

    index, asked = saved(clean(vectors), "vectors"), saved(clean(queries), "queries")
    index_blocks, query_blocks = (max(1, -(-df.count() // rows)) for df, rows in ((index, INDEX_ROWS), (asked, QUERY_ROWS)))
    place = F.xxhash64("vec_id")
    left = index.withColumn("i", F.pmod(place, F.lit(index_blocks)).cast("int")).withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = asked.withColumn("j", F.pmod(place, F.lit(query_blocks)).cast("int")).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(index_blocks - 1))))

    def meet(block: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(block) and len(asking):
            known = ProjectionIndex(block["vec_id"].to_numpy(), _matrix(block["embedding"], len(block)))
            for query_id, query in zip(asking["vec_id"].to_pylist(), _matrix(asking["embedding"], len(asking))):
                found += [(query_id, i, s) for i, s in zip(*known.nearest(query_id, query, k))]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    key = ["dim", "i", "j"]
    met = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(meet, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` to every row whose ``vec_id`` is divisible by 50."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
