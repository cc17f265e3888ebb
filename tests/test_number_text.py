"""Number text written by the encoders: shortest digits that read back, JVM layout."""

from __future__ import annotations

import math
import random
import struct

from pyspark.sql import functions as F

from signalframe.functions import with_java_double_text, with_plain_decimal_text


def jvm_text(v: float) -> str:
    """Brute-force ``Double.toString`` layout from Python's shortest repr."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, v) < 0 else ""
    digits, exp = _digits(abs(v))
    if v == 0 or 1e-3 <= abs(v) < 1e7:
        return sign + _plain(digits, exp)
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def plain_text(v: float) -> str:
    sign = "-" if math.copysign(1.0, v) < 0 else ""
    return sign + _plain(*_digits(abs(v)))


def _digits(a: float) -> tuple[str, int]:
    r = repr(a)
    mant, _, e = r.partition("e")
    ip, _, fp = mant.partition(".")
    all_digits = ip + fp
    stripped = all_digits.lstrip("0")
    lead = len(all_digits) - len(stripped)
    digits = stripped.rstrip("0")
    if not digits:
        return "0", 0
    return digits, len(ip) + int(e or 0) - lead - 1


def _plain(digits: str, exp: int) -> str:
    if exp >= 0:
        whole = (digits + "0" * (exp + 1))[: exp + 1]
        return f"{whole}.{digits[exp + 1:] or '0'}"
    return "0." + "0" * (-exp - 1) + digits


def _values() -> list[float]:
    rng = random.Random(7)
    vals = [0.0, -0.0, 1.0, -1.0, 0.001, 0.000999, 1e7, 9999999.999, 21.37, 1e-4, 1e15, 1e23, 2e23,
            0.1 + 0.2, 123456789.0, 1.7976931348623157e308, 2.0 ** -44, float("nan"), float("inf"),
            float("-inf"), 1e22, 4.35, 100.0, 3e-10]
    vals += [rng.randint(-10 ** 6, 10 ** 6) / 10 ** rng.randint(0, 7) for _ in range(3000)]
    vals += [rng.random() * 10 ** rng.randint(-6, 12) for _ in range(3000)]
    bits = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    vals += [b for b in bits if not math.isnan(b) and abs(b) < 2.0 ** 63]
    vals += [float(rng.getrandbits(63)) for _ in range(3000)]
    return vals


def test_jvm_layout_with_shortest_digits(spark):
    vals = _values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v double")
    got = {r["i"]: r["t"] for r in with_java_double_text(df, "v", "t").collect()}
    bad = [(vals[i], got[i], jvm_text(vals[i])) for i in range(len(vals)) if got[i] != jvm_text(vals[i])]
    assert not bad, bad[:5]


def test_text_reads_back_exactly(spark):
    vals = [v for v in _values() if not math.isnan(v)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    back = with_java_double_text(df, "v", "t").select("v", F.col("t").try_cast("double").alias("b")).collect()
    assert all(r["b"] == r["v"] for r in back)


def test_plain_decimal(spark):
    vals = [v for v in _values() if math.isfinite(v)][:2000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v double")
    got = {r["i"]: r["t"] for r in with_plain_decimal_text(df, "v", "t").collect()}
    bad = [(vals[i], got[i]) for i in range(len(vals)) if got[i] != plain_text(vals[i])]
    assert not bad, bad[:5]


def test_filtering_on_the_text_is_safe(spark):
    # A filter on the text is pushed below it by the optimizer; the expression must stay small.
    vals = [v for v in _values() if not math.isnan(v)][:3000]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    text = with_java_double_text(df, "v", "t")
    assert text.where(~(F.col("t").try_cast("double") == F.col("v"))).count() == 0
    plain = with_plain_decimal_text(df, "v", "t").where(F.col("t").contains("E"))
    assert plain.count() == 0
