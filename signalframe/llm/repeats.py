"""Removing passages that occur more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes around it also starts somewhere
else. Sorting all suffixes would show that, but takes many times the corpus in
disk. Equal strings hold equal anchors, though: the anchor of a string is the
smallest hash among its ``GRAM``-byte pieces. Neighbouring strings mostly share
theirs, so a text falls into segments, one for about ninety strings, and only
strings of segments with the same anchor can be equal.

Most segments have an anchor of their own and are done. Segments that are equal
as a whole, the inside of every repeated passage, are settled by their hashes.
What remains are the segments at the ends of passages. They are sent to one
place by anchor, and their strings compared there; an anchor that very many of
them share is split by the strings' hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.common import saved
from signalframe.sources.tables import read_table

LENGTH = 200
GRAM = 16
#: Pieces, and so possible anchors, in one string.
PIECES = LENGTH - GRAM + 1
#: Segments with one anchor that are compared in one place.
TOGETHER = 20_000
#: Strings compared at once.
BATCH = 4_000_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in this order."""
    out = a * _A
    out ^= out >> np.uint64(29)
    out += b
    out *= _B
    out ^= out >> np.uint64(32)
    return out


def _eights(text: bytes) -> np.ndarray:
    """The eight bytes from every position on, as numbers."""
    return np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))


def string_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``LENGTH`` bytes from every position on."""
    size, parts = 8, {8: _eights(text)}
    while size < 128:
        parts[2 * size] = _mixed(parts[size][:-size], parts[size][size:])
        size *= 2
    n = len(text) - LENGTH + 1
    return _mixed(_mixed(parts[128][:n], parts[64][128:128 + n]), parts[8][192:192 + n])


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last string of every segment, the anchor its strings share, and whether they may repeat each other.

    Strings of one segment can only be equal if the anchor occurs twice, and one of them starts behind its first place.
    """
    eights = _eights(text)
    least = pieces = _mixed(eights[:-8], eights[8:])
    size = 1
    while 2 * size <= PIECES:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = PIECES - size
    least = np.minimum(least[:len(least) - rest], least[rest:])
    same = least[1:] == least[:-1]
    first = np.concatenate([[0], np.flatnonzero(~same) + 1])
    own = np.zeros(len(first), bool)
    own[np.searchsorted(first, np.flatnonzero(same & (pieces[:len(same)] == least[:-1])), "right") - 1] = True
    return first, np.append(first[1:], len(least)) - 1, least[first].view(np.int64), own


_SEGMENTS = "doc_id long, version long, first int, last int, anchor long, whole long, own boolean"


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "version", "first", "last", "anchor", "whole", "own"]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns)):
            if len(text) >= LENGTH:
                first, last, anchor, own = segments(text)
                view = memoryview(text)
                whole = np.fromiter((xxhash.xxh64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist())),
                                    np.uint64, len(first)).view(np.int64)
                for column, values in zip(columns, (np.full(len(first), doc_id), np.full(len(first), version),
                                                    first.astype(np.int32), last.astype(np.int32), anchor, whole, own)):
                    column.append(values)
        if columns[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)


def _spans(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings among segments that come sorted by anchor."""
    rows: list[tuple] = []
    hashes: list[np.ndarray] = []
    held, before = 0, None

    def found() -> pa.RecordBatch:
        every = np.concatenate(hashes)
        order = np.sort(every)
        repeated = np.isin(every, order[1:][order[1:] == order[:-1]])
        out: list[tuple] = []
        at = 0
        for (doc_id, version, first), own in zip(rows, hashes):
            low, high = _spans(repeated[at:at + len(own)])
            out += [(doc_id, version, first + a, first + b + LENGTH) for a, b in zip(low.tolist(), high.tolist())]
            at += len(own)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, [pa.int64(), pa.int64(), pa.int32(), pa.int32()])],
            ["doc_id", "version", "low", "high"])

    for batch in batches:
        for doc_id, version, first, anchor, salt, salts, text in zip(*(c.to_pylist() for c in batch.columns)):
            if held >= BATCH and (anchor, salt) != before:
                yield found()
                rows, hashes, held = [], [], 0
            own = string_hashes(text)
            if salts > 1:  # strings of other salts are compared elsewhere; here, each gets a hash of its own
                other = own % np.uint64(salts) != np.uint64(salt)
                own[other] = np.uint64(0)
                picked = np.flatnonzero(~other)
                for at in picked.tolist():
                    rows.append((doc_id, version, first + at))
                    hashes.append(own[at:at + 1])
                held += len(picked)
            else:
                rows.append((doc_id, version, first))
                hashes.append(own)
                held += len(own)
            before = (anchor, salt)
    if rows:
        yield found()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges of documents that repeated strings cover: ``doc_id``, ``version``, ``low``, ``high``.

    ``docs`` has ``doc_id``, ``version`` (a hash of the text) and ``text`` (binary, not null). Ranges may overlap.
    """
    cut = saved(docs.mapInArrow(_cut, _SEGMENTS), "segments")
    shared = saved(cut.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ"),
        F.max("own").alias("repeating"))
        .where("n > 1 or repeating"), "anchors")
    candidates = saved(cut.drop("own").join(shared, "anchor"), "candidates")
    copies = candidates.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("same"), F.min(F.struct("doc_id", "version", "first")).alias("one"))
    settled = saved(candidates.join(copies, ["anchor", "whole"]).withColumn("stands", F.expr("one = struct(doc_id, version, first)"))
                    .where("same > 1 or stands and (differ or repeating)").drop("whole", "one"), "settled")
    equal = settled.where("same > 1").select("doc_id", "version", F.col("first").alias("low"), (F.col("last") + LENGTH).alias("high"))
    # One of each set of equal segments stands for all when segments that differ are compared.
    ends = settled.where("stands and (differ or repeating)").select(
        "doc_id", "version", "first", "last", "anchor", F.ceil(F.col("n") / TOGETHER).cast("int").alias("salts")).distinct()
    listed = ends.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last", "anchor", "salts")).alias("ends"))
    pieces = (docs.dropDuplicates(["doc_id", "version"]).join(listed, ["doc_id", "version"])
              .select("doc_id", "version", "text", F.explode("ends").alias("e"))
              .select("doc_id", "version", "e.first", "e.anchor", F.explode(F.sequence(F.lit(0), F.col("e.salts") - 1)).alias("salt"), "e.salts",
                      F.expr(f"substring(text, e.first + 1, e.last - e.first + {LENGTH})").alias("text")))
    compared = (pieces.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
                .mapInArrow(_compare, "doc_id long, version long, low int, high int"))
    return equal.unionByName(compared)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_bytes`` (of the whole text), ``removed`` (the maximal
    removed byte ranges, each ``low`` and ``high``, in order) and ``kept``, the
    remaining bytes. Texts are compared as UTF-8 bytes, repeated rows with each
    other too; strings never reach across documents. Null and short texts have
    nothing to remove.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts).groupBy("doc_id", "version").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for span in sorted(found or [], key=lambda s: (s["low"], s["high"])):
                    if merged and span["low"] <= merged[-1]["high"]:
                        merged[-1]["high"] = max(merged[-1]["high"], span["high"])
                    else:
                        merged.append(dict(span))
                edges = [0, *(x for s in merged for x in (s["low"], s["high"])), len(text)]
                removed.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span_type = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, batch.column(1).to_pylist()), pa.int64()),
                 pa.array(removed, span_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return (texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(cut_out, "doc_id long, n_bytes long, removed array<struct<low:int,high:int>>, kept binary"))


def clean_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What removal of repeated passages leaves of the whole ``documents`` table, as counts and a digest."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
