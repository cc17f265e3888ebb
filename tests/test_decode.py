"""Decoding sensor records and gain commands: accepted rows, quarantine reasons, strict mode."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalframe.functions import parse_java_double

T0 = dt.datetime(2026, 5, 3, 21, 0, 0, 123456, tzinfo=dt.timezone.utc)


def _lines(spark, texts):
    return spark.createDataFrame([(0, i, T0, t) for i, t in enumerate(texts)],
                                 "partition int, offset long, arrival_ts timestamp, line string")


# Made-up sensor records for the tests; the rejected ones are malformed on purpose.
READING_CASES = [
    ("1000,temp,0.5", ("temp", 1000, 0.5)),
    ("1000,temp,0.5,extra", ("temp", 1000, 0.5)),
    ("1000,temp,0.5,", ("temp", 1000, 0.5)),
    ("1000,,0.5", ("", 1000, 0.5)),
    ("1000,temp,1e3", ("temp", 1000, 1000.0)),
    ("1000,temp,1.0d", ("temp", 1000, 1.0)),
    ("1000,temp,1E-4", ("temp", 1000, 1e-4)),
    ("1000,temp,3e0", ("temp", 1000, 3.0)),
    ("1000,temp,-Infinity", ("temp", 1000, float("-inf"))),
    ("+1000,temp,2", ("temp", 1000, 2.0)),
    ("-5,temp,2", ("temp", -5, 2.0)),
    ("1000,temp, 2.5\r", ("temp", 1000, 2.5)),
    ("1000,temp,0x1.8p1", ("temp", 1000, 3.0)),
    ("1000,temp,.5f", ("temp", 1000, 0.5)),
    ("1000,a;b,7", ("a;b", 1000, 7.0)),
]

REJECT_CASES = [
    (None, "null_line"),
    ("", "too_few_fields"),
    ("1000,temp", "too_few_fields"),
    ("1000,temp,", "too_few_fields"),
    ("1000,temp,,", "too_few_fields"),
    (" 1000,temp,1", "bad_time"),
    ("1.5,temp,1", "bad_time"),
    ("99999999999999999999,temp,1", "bad_time"),
    ("1000\n,temp,1", "bad_time"),
    ("1000,temp,null", "bad_value"),
    ("1000,temp,nan", "bad_value"),
    ("1000,temp,inf", "bad_value"),
    ("1000,temp,N/A", "bad_value"),
    ("1000,temp,1.5dd", "bad_value"),
    ("1000,temp,,5", "bad_value"),
    ("1000,temp,NaNd", "bad_value"),
]


# Made-up gain commands for the test; the rejected ones are malformed on purpose.
CONTROL_CASES = [
    ("temp 2", ("temp", 2.0), None),
    ("temp 2 ", ("temp", 2.0), None),
    ("temp 2\r", ("temp", 2.0), None),
    (" 2", ("", 2.0), None),
    ("TEMP -1.5", ("TEMP", -1.5), None),
    ("temp  2", None, "field_count"),
    ("temp", None, "field_count"),
    ("temp 2 3", None, "field_count"),
    ("", None, "field_count"),
    ("temp\t2", None, "field_count"),
    ("my key 2", None, "field_count"),
    ("temp abc", None, "bad_amplitude"),
]


def test_number_grammar_matches_jvm_parser(spark):
    texts = ["1", "-1.", ".5", "1e5", "1E+5", "0x10p0", "0X.8P1", "1f", "Infinity", "+NaN",
             "1e", "e5", ".", "0x10", "1.5e3.2", "Inf", "NAN", "1_000", "١"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_java_double(F.col("t"))).collect()]
    assert got[:9] == [1.0, -1.0, 0.5, 1e5, 1e5, 16.0, 1.0, 1.0, float("inf")]
    assert got[9] != got[9]
    assert got[10:] == [None] * 9
