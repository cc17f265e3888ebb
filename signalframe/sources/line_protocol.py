"""Reading line-protocol text, the export format of time-series databases, back into points.

A line is ``measurement[,key=K] value=V ts``, as ``sources.encode.line_protocol``
writes it. Parsing is one regular expression and a few string functions, all in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import date_of_ms

# A backslash escapes a comma or a space (in keys an equals sign too) and otherwise stands for itself.
_LINE = (r"(?s)\A((?:[^, \\]++|\\[, ]?+)++)(?:,key=((?:[^,= \\]++|\\[,= ]?+)++))? value=([^ ]++) ([^ ]++)\z")
_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z|\A[+-]?[0-9]+i\z"
_FILE_BITS = 40

LINE_REASONS = ("not_a_point", "bad_value", "bad_time")


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in folder ``path``: ``line``, and ``seq`` and ``place``, which rise with file names and lines."""
    text = spark.read.text(path)
    names = sorted(name.rsplit("/", 1)[-1] for name in text.inputFiles())
    files = spark.createDataFrame(list(enumerate(names)), "number long, name string")
    # A task reads a stretch of a file from its start on, so its count of rows orders the lines in it.
    lines = text.select(F.col("value").alias("line"), F.substring_index("_metadata.file_path", "/", -1).alias("name"),
                        F.col("_metadata.file_block_start").alias("start"),
                        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    return lines.join(F.broadcast(files), "name").select((F.shiftleft("number", _FILE_BITS) + F.col("start")).alias("seq"), "place", "line")


def classify_line_protocol(lines: DataFrame) -> DataFrame:
    """Parse every ``line``; add ``measurement``, ``key`` (null without a tag), ``value``, ``ts_ms`` and ``reason``.

    ``reason`` is null for a point. A value is a decimal number, or a whole one
    with a trailing ``i``; a time needs a calendar date.
    """
    def part(i: int) -> F.Column:
        return F.regexp_extract("line", _LINE, i)

    def plain(text: F.Column, specials: str) -> F.Column:
        return F.regexp_replace(text, rf"\\([{specials}])", "$1")

    number = F.when(part(3).rlike(_NUMBER), F.rtrim(part(3), F.lit("i")).try_cast("double"))
    time = F.when(part(4).rlike(r"\A-?[0-9]+\z"), part(4).try_cast("long"))
    parsed = lines.withColumns({"measurement": plain(part(1), ", "), "key": F.nullif(plain(part(2), ",= "), F.lit("")), "value": number, "ts_ms": time})
    return parsed.withColumn("reason", F.when(F.coalesce(F.col("measurement"), F.lit("")) == "", "not_a_point")
                             .when(F.col("value").isNull(), "bad_value").when(date_of_ms(F.col("ts_ms")).isNull(), "bad_time"))
