"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.session import new_job_dir

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder, and read from there.

    Later steps then read the table instead of computing it again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The cross-validation fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df``, hinted for a broadcast join if it has at most ``max_rows`` (narrow) rows; beyond, Spark shuffles it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
