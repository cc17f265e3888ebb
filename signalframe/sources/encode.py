"""Encoders for the two outbound text formats.

* Sensor records ``ts,key,value`` that decode back to the same point.
* Line protocol for a time-series database: ``measurement[,key=K] value=V ts``.

Rows that cannot be written faithfully are refused into a side report
instead of being written wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions import with_java_double_text, with_plain_decimal_text
from signalframe.operators.parallel import spread


def _reading_refusal() -> F.Column:
    key, value = F.col("key"), F.col("value")
    return (F.when(key.isNull(), F.lit("null_key"))
            .when(key.rlike("[,\n\r]"), F.lit("key_not_encodable"))
            .when(value.isNull(), F.lit("null_value")))


def encode_reading_lines(points: DataFrame, min_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Sensor records for points, and the refused rows.

    Returns (encoded, refused): encoded has the input columns plus ``line``;
    refused has seq and ``reason`` (null key, a key with a comma or line
    break, or a null value). Value text follows ``Double.toString`` with the
    fewest digits that read back to the same double. Points in at least
    ``min_partitions`` (see ``spread``) stay in their partitions and order.
    """
    marked = spread(points, min_partitions).withColumn("__refused", _reading_refusal())
    ok = with_java_double_text(marked.where(F.col("__refused").isNull()).drop("__refused"), "value", "__vtxt")
    encoded = (ok.withColumn("line", F.concat_ws(",", F.col("ts_ms").cast("string"), F.col("key"), F.col("__vtxt")))
               .drop("__vtxt"))
    refused = marked.where(F.col("__refused").isNotNull()).select("seq", F.col("__refused").alias("reason"))
    return encoded, refused


def _escape(text: F.Column, specials: str) -> F.Column:
    return F.regexp_replace(text, f"([{specials}])", r"\\$1")


def _protocol_refusal() -> F.Column:
    value = F.col("value")
    return (F.when(F.col("key").rlike("[\n\r]"), F.lit("key_has_line_break"))
            .when(value.isNull() | F.isnan(value) | (F.abs(value) == float("inf")), F.lit("value_not_finite")))


def line_protocol(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Line-protocol text for store points, and the refused points.

    ``measurement`` with commas and spaces escaped, then ``,key=`` and the key
    (commas, equals signs and spaces escaped) when the key is neither null nor
    empty, then `` value=`` and the value in plain decimal, then the time in
    milliseconds. Points whose key holds a line break, or whose value is not
    finite, are refused. Returns (lines with the input columns plus ``line``,
    refused with the input columns plus ``reason``).
    """
    marked = spread(points).withColumn("__refused", _protocol_refusal())
    ok = with_plain_decimal_text(marked.where(F.col("__refused").isNull()).drop("__refused"), "value", "__vtxt")
    key = F.col("key")
    tag = F.when(key.isNull() | (key == ""), F.lit("")).otherwise(F.concat(F.lit(",key="), _escape(key, ",= ")))
    lines = (ok.withColumn("line", F.concat(_escape(F.col("measurement"), ", "), tag, F.lit(" value="),
                                            F.col("__vtxt"), F.lit(" "), F.col("ts_ms").cast("string")))
             .drop("__vtxt"))
    refused = (marked.where(F.col("__refused").isNotNull())
               .withColumnRenamed("__refused", "reason"))
    return lines, refused
