"""The manifest and the hard-negative mining against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.llm.hard_negatives import exact_products, hard_negatives
from signalframe.llm.manifest import verify, write_manifest
from signalframe.session import new_job_dir

DOCS = "doc_id long, source string, lang string, n_chars int, text string, size int"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree over ``digests``, and each one's siblings left and right on the way there."""
    steps, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 16] for i in range(0, len(digests), 16)]
        for own, place in zip(steps, places):
            run = runs[place // 16]
            own.append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        places, digests = [p // 16 for p in places], [_hash("".join(run)) for run in runs]
    return digests[0], steps


def _expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = [sorted((r[0], _leaf(r)) for r in rows if r[1] == s) for s in sources]
    trees = [_tree([digest for _, digest in of_source]) for of_source in leaves]
    root, upper = _tree([subroot for subroot, _ in trees])
    return sorted((doc_id, digest, subroot, root, _hash("".join(a + b for a, b in own + above)))
                  for of_source, (subroot, steps), above in zip(leaves, trees, upper)
                  for (doc_id, digest), own in zip(of_source, steps))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """One large source, one with a run to spare, sources of one document, nulls, odd names, a long text, a repeated row."""
    rng = random.Random(3)
    sources = ["big"] * 300 + ["mid"] * 17 + [None] * 3 + ["", "É", "Z", "z", "日本"] + [f"s{i}" for i in range(20)]
    made = [(i, s, rng.choice(["en", None]), rng.choice([i, None]), rng.choice([None, "", "Text É", "B" * 9]), 1)
            for i, s in enumerate(sources)]
    return [*made, made[5], (999, "big", "en", 1, "Long " * 400_000, 1)]


def test_manifest_proves_every_row(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    path = write_manifest(docs, new_job_dir(spark, "manifest"))
    got = [tuple(r) for r in verify(docs, path).collect()]
    assert all(ok and folded == root for _, _, _, root, _, folded, ok in got)
    assert sorted(r[:5] for r in got) == _expected(rows)


def test_altered_rows_fail_and_others_pass(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    path = write_manifest(docs, new_job_dir(spark, "manifest"))
    altered = docs.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    expected = {r[0]: not (r[0] % 7 == 0 and r[4] and r[4] != r[4].lower()) for r in rows}
    assert {r["doc_id"]: r["verified"] for r in verify(altered, path).collect()} == expected
    assert verify(docs.where("doc_id = 4"), path).first()["verified"]
    assert verify(docs.limit(1).withColumn("doc_id", F.lit(-1)), path).count() == 0


def test_manifest_of_no_rows(spark, rows):
    none = spark.createDataFrame(rows, DOCS).where("false")
    assert verify(none, write_manifest(none, new_job_dir(spark, "manifest"))).count() == 0


@pytest.mark.parametrize("dims,largest", [(1, 2 ** 30), (3, 10), (64, 256), (200, 5000), (130, 2 ** 26)])
def test_products_are_exact(dims, largest):
    rng = np.random.default_rng(dims)
    left, right = (rng.integers(-largest, largest + 1, (20, dims)) for _ in range(2))
    left[0], right[0], right[1] = largest, -largest, largest
    assert (exact_products(left, right) == left.astype(object) @ right.astype(object).T).all()


def _brute(rows: list[tuple], every: int) -> list[tuple]:
    known = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and vector and all(x is not None and np.isfinite(x) for x in vector):
            known[i] = (label, [int(np.floor(256 * x)) for x in vector])
    out = []
    for a, (label, vector) in known.items():
        if a % every == 0:
            ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in known.items()
                            if i != a and len(v) == len(vector))
            for p, i in [r for r in ranked if known[r[1]][0] == label][:5]:
                near = [r for r in ranked if known[r[1]][0] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
                out += [(a, i, rank, n, -p, -s) for rank, (s, n) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("signalframe.llm.hard_negatives.ROWS", 100)  # several blocks of both sides
    monkeypatch.setattr("signalframe.llm.hard_negatives.ANCHORS", 7)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.standard_normal((600, 6)) + 1, 1).tolist()
    rows = [(i, int(rng.integers(0, 3)) if i % 3 else 0, v) for i, v in enumerate(vectors)]
    odd = [rows[7], (700, None, vectors[0]), (701, 1, None), (702, 1, [1.0, None]), (703, 1, [float("nan")] * 6), (704, 1, []),
           (None, 1, vectors[1]), (710, 1, [1.0, 2.0]), (720, 2, [0.5, 1.0]), (721, 1, [1.0, 1.0]), (730, 1, [0.0] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, rank int")
    got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert got == _brute(rows + odd, 10)
    assert hard_negatives(df.where("false"), F.lit(True)).count() == 0
