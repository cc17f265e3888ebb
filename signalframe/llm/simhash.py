"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in most of their eight bytes: with
at most three differing bits, at least five bytes are equal. An inverted index
on byte positions finds such pairs. Of any five byte positions, three lie in
the same half of the fingerprint, so posting each fingerprint under the eight
triples of positions within a half brings every wanted pair together. The
equal positional bytes of a pair are then counted, pairs below the guaranteed
minimum are dropped, and the rest are verified bit by bit.

Fingerprints are made distinct first, so a thousand copies of a text are one
entry. Long postings are cut into blocks that meet pairwise, each meeting in a
task of its own, and a meeting returns only as many links as keep its groups
connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.common import saved
from signalframe.llm.components import connected_components
from signalframe.sources.tables import read_table

#: Fingerprints of one posting that meet in one task.
BLOCK = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; zero if it has no words.

    Words are lower-cased in A-Z only. A bit is set where more than half of the
    shingles' XXH64 hashes (seed 42) have it; repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long. A null text counts as empty."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(read, "doc_id long, bits long")


def _linked(bits: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a posting joined by chains of close pairs."""
    if len(bits) == 2:  # most postings
        return [(0, 1)] if _close(bits[:1], bits[1:], max_distance)[0] else []
    left, links = np.arange(len(bits)), []
    while len(left):
        seen, left = left[:1], left[1:]
        while len(seen) and len(left):
            at, seen = seen[0], seen[1:]
            near = _close(bits[at], bits[left], max_distance)
            links += [(at, x) for x in left[near]]
            seen, left = np.concatenate([seen, left[near]]), left[~near]
    return links


def _close(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs with enough equal positional bytes whose bits differ in few enough places."""
    apart = a ^ b
    equal = 8 - np.count_nonzero(apart.view(np.uint8).reshape(-1, 8), axis=1)
    return (equal >= 8 - max_distance) & (np.bitwise_count(apart) <= max_distance)


def close_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``bits``) that connect what lies within ``max_distance``.

    Any two fingerprints at most ``max_distance`` (up to 3) bits apart are
    joined by a chain of returned links, and every returned link is such a pair.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the index of byte triples finds pairs of up to 3 differing bits")
    masks = [sum(0xFF << 8 * p for p in triple) for half in (range(4), range(4, 8)) for triple in combinations(half, 3)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = prints.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))).alias("place", "value"))
    posting = ["place", "value"]
    sizes = posted.groupBy(*posting).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    met = (posted.join(sizes, posting).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .groupBy(*posting, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
           .agg(F.collect_list("bits").alias("bits")).where(F.size("bits") > 1).select("bits"))

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, a, b = batch.column(0), [], []
            flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
            for start, end in zip([0, *ends[:-1]], ends):
                bits = flat[start:end].view(np.uint64)
                for x, y in _linked(bits, max_distance):
                    a.append(flat[start + x])
                    b.append(flat[start + y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return met.mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that chains of close fingerprints
    reach. Texts without words share fingerprint zero and are linked like any
    others. Repeated rows stay; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    groups = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    links = close_links(groups, max_distance)
    components = connected_components(links)
    # Components are named after fingerprints; a document id, the smallest of all members', takes over here.
    named = groups.join(components.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of repeated rows of that id, one stays.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    once = Window.partitionBy("doc_id").orderBy("text")
    return (docs.join(kept, "doc_id", "left_semi").withColumn("__nth", F.row_number().over(once))
            .where("__nth = 1").select(*docs.columns))


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables, "documents"))
