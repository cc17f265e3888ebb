"""Text quality by compression.

Two zstandard dictionaries are built from labelled text, one from good
documents and one from bad. A text that resembles the good ones compresses
smaller with the good dictionary. The difference of both compressed sizes,
divided by their sum, is turned into a probability by a logistic calibration,
which also sees how far the text compresses at all: endlessly repeated words
shrink to nothing with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.common import fold
from signalframe.sources.tables import read_table

#: Probability of good text from which a document counts as good.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """A model ready to score texts; holds compressors, so each task makes its own."""

    def __init__(self, model: QualityModel):
        self.weights = np.array(model.weights)
        self.codecs = [_codec(model.good), _codec(model.bad)]

    def score(self, text: bytes) -> float:
        """Probability that ``text`` is good."""
        return float(1 / (1 + np.exp(-np.clip(_features(self.codecs, text) @ self.weights, -30, 30))))


def _codec(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False)


def _features(codecs: list[zstandard.ZstdCompressor], text: bytes) -> np.ndarray:
    good, bad = (len(c.compress(text)) for c in codecs)
    difference, rate = (bad - good) / (bad + good), np.log((good + bad) / (2 * len(text) + 40))
    return np.array([1, 10 * difference, rate, 10 * difference * rate, rate * rate])


def _fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression with a light ridge, by Newton's method; ``weights`` weigh the rows."""
    w, ridge = np.zeros(rows.shape[1]), 1e-2 * np.eye(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weights * (labels - p)) - ridge @ w
        curve = (rows * (weights * p * (1 - p))[:, None]).T @ rows + ridge
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_bytes: int = 50_000,
                  dictionary_bytes: int = 1 << 19) -> QualityModel:
    """Learn from labelled documents: ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``per_class`` documents of each label are fetched, those whose ids
    hash lowest, less those over ``max_bytes``. In the order of their hashes,
    every second one fills its label's dictionary until that has
    ``dictionary_bytes``; the others fit the calibration, weighted back to the
    share each label has among all ``labels``. Rows without an id or a label take no
    part. With no example of one label, its dictionary is empty and the score
    is the share of good labels, one half if there are none.
    """
    marked = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")))
    totals = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    picked = None
    for label in (0, 1):
        part = marked.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    rows = (docs.select("doc_id", F.xxhash64("doc_id").alias("place"), F.col("text").cast("binary").alias("text")).where(F.length("text") <= max_bytes)
            .join(F.broadcast(picked), "doc_id").limit(4 * per_class).collect())
    rows.sort(key=lambda r: (r["place"], r["doc_id"], bytes(r["text"])))
    texts = {label: [bytes(r["text"]) for r in rows if r["quality"] == label] for label in (0, 1)}
    good, bad = (b"\n".join(texts[label][::2])[:dictionary_bytes] for label in (1, 0))
    if not texts[0][1::2] or not texts[1][1::2]:
        share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
        return QualityModel(good, bad, (float(np.log(share / (1 - share))), 0, 0, 0, 0))
    codecs = [_codec(good), _codec(bad)]
    tests = [(t, label) for label in (0, 1) for t in texts[label][1::2]]
    weights = np.array([totals[label] / len(texts[label][1::2]) for _, label in tests])
    found = _fit(np.array([_features(codecs, t) for t, _ in tests]), np.array([label for _, label in tests]),
                 weights * len(tests) / weights.sum())
    return QualityModel(good, bad, tuple(map(float, found)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row of ``docs``.

    Whole texts are scored; a null text counts as empty, and an empty text has
    a score like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in batches:
            scores = [scorer.score(t.as_py() or b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def learned_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from four of five folds of the labels; the first fold is held out."""
    return train_quality(docs, labels.where(fold(F.col("doc_id")) != 0))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier calls bad."""
    shared = docs.sparkSession.sparkContext.broadcast(learned_model(docs, labels))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([scorer.score((t.as_py() or "").encode()) >= THRESHOLD for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def classify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the whole ``documents`` table, with the documents whose labels were held out marked."""
    docs = read_table(spark, tables, "documents")
    return (score_quality(docs, learned_model(docs, read_table(spark, tables, "labels")))
            .select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted"))
