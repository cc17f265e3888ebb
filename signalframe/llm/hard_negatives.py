"""Hard negatives: rows of another label that score nearly as high against an anchor as rows of its own.

Vectors become whole numbers, so a score is an integer and must be exact. The
products are formed as float32 matrix products modulo a few primes, each small
enough for float32 to hold its sums exactly, and the signed score is put together
again by Chinese remaindering. A window around each positive's score then
selects the negatives.

Blocks of anchors meet blocks of rows, each meeting in one task, so memory is
bounded however many there are of either, and a label with a third of all rows
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.common import saved

#: The largest primes p for which float32 sums ``DIMS`` products of remainders within p/2 exactly.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983, 977)
DIMS = 64

ROWS, ANCHORS, SLICE = 16_384, 2_048, 256

#: Whole-number vectors are shorter than this, so that every score fits in a long.
LONGEST = 2.0 ** 31


def _remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, between -prime/2 and prime/2."""
    for _ in range(2):  # the first quotient may be rounded to its neighbour
        values = values - prime * np.rint(values / prime)
    return values


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``left`` with each of ``right`` (int64 matrices), exactly."""
    longest = [np.sqrt(np.square(m.astype(np.float64)).sum(axis=1).max(initial=0)) for m in (left, right)]
    primes, reach = [], 1
    for prime in PRIMES:
        if reach > 2.01 * longest[0] * longest[1] + 1:
            break
        primes.append(prime)
        reach *= prime
    total, weight, known = np.zeros((len(left), len(right)), np.int64), 1, []
    for prime in primes:
        a, b = (_remainder((m % prime).astype(np.float32), prime) for m in (left, right))
        digit = np.zeros(total.shape, np.float32)
        for at in range(0, a.shape[1], DIMS):
            digit = _remainder(digit + _remainder(a[:, at:at + DIMS] @ b[:, at:at + DIMS].T, prime), prime)
        # A number is known modulo the primes so far; its next digit makes it right for this one too.
        for earlier, known_digit in known:
            digit = _remainder((digit - known_digit) * np.float32(pow(earlier, -1, prime)), prime)
        total += digit.astype(np.int64) * np.int64((weight + 2 ** 63) % 2 ** 64 - 2 ** 63)
        known.append((prime, digit))
        weight *= prime
    return total


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Of ``places``, in the order of their ids, those with the ``k`` highest scores; ties keep their order."""
    if len(places) > k:
        places = places[scores[places] >= np.partition(scores[places], -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _meet(rows: DataFrame, anchors: DataFrame, within: list[str], find: Callable, schema: str) -> DataFrame:
    """``find(anchor, ids, labels, scores)`` for each of ``anchors`` and each block of ``rows`` that agree in ``within``."""
    counts = rows.groupBy(*within).agg(F.ceil(F.count(F.lit(1)) / ROWS).alias("row_blocks")).join(
        anchors.groupBy(*within).agg(F.ceil(F.count(F.lit(1)) / ANCHORS).alias("anchor_blocks")), within)

    def dealt(df: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return df.join(counts, within).withColumn(own, F.pmod(F.xxhash64("vec_id"), own_blocks)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))).drop(own_blocks, other_blocks)

    def matrix(block: pa.Table) -> np.ndarray:
        return block["whole"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)

    def meet(block: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(block) and len(asking):
            block = block.sort_by("vec_id")
            ids, labels, known = block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block)
            for at in range(0, len(asking), SLICE):
                part = asking.slice(at, SLICE)
                for anchor, scores in zip(part.drop_columns("whole").to_pylist(), exact_products(matrix(part), known)):
                    found += find(anchor, ids, labels, scores)
        names = [c.split()[0] for c in schema.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in (list(zip(*found)) or [[]] * len(names))], names)

    key = [*within, "i", "j"]
    left = dealt(rows, "i", "row_blocks", "j", "anchor_blocks")
    right = dealt(anchors, "j", "anchor_blocks", "i", "row_blocks")
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(meet, schema)


def _first(found: DataFrame, k: int, of: list[str], score: str, row: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives inside the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Components are multiplied by ``scale`` and rounded down. Positives
    are the other rows of the anchor's label with the highest scores, negatives
    the rows of other labels whose score lies within ``window`` percent of the
    positive's; ties go to smaller ids. With fewer rows than asked for, all are
    returned; a positive whose window is empty has no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector, or a null or non-finite component, take no part, nor do vectors too
    long for scores that fit in a long. Of rows that share an id one takes part.
    Vectors of different lengths are never compared.
    """
    whole = F.expr(f"transform(embedding, x -> floor(cast(x as double) * {float(scale)!r}))")
    length = F.expr(f"aggregate(embedding, 0D, (a, x) -> a + pow(cast(x as double) * {float(scale)!r}, 2))")
    usable = F.expr("vec_id is not null and label is not null and size(embedding) > 0"
                    " and forall(embedding, x -> x is not null and abs(x) < double('inf'))") & (length < LONGEST ** 2 / 2)
    rows = saved(vectors.where(usable).groupBy("vec_id")
                 .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("whole"))).alias("row"),
                      F.max(is_anchor).alias("is_anchor"))
                 .select("vec_id", "row.label", "row.whole", F.size("row.whole").alias("dim"), "is_anchor"), "vectors")
    anchors, rows = saved(rows.where("is_anchor").drop("is_anchor"), "anchors"), rows.drop("is_anchor")

    def own_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for i in _best(np.flatnonzero(ids != anchor["vec_id"]), scores, positives):
            yield anchor["vec_id"], ids[i], scores[i]

    low, high = window

    def other_labels(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            inside = (scores >= -(-low * score // 100)) & (scores <= high * score // 100) & (labels != anchor["label"])
            for i in _best(np.flatnonzero(inside), scores, negatives):
                yield anchor["vec_id"], positive["positive_id"], score, ids[i], scores[i]

    found = _meet(rows, anchors, ["dim", "label"], own_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = (_first(found, positives, ["anchor_id"], "positive_score", "positive_id").groupBy("anchor_id")
            .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asking = saved(anchors.join(best, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _meet(rows, asking, ["dim"], other_labels, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                                                       "negative_id bigint, negative_score bigint")
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
