"""From raw documents to training tokens, in five stages.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the stored tables, and returns a DataFrame. ``run`` applies them
in order; every result is written to the shared folder and read again, so a
failure costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.llm import decontamination, mixing, quality, simhash, tokens
from signalframe.llm.common import saved
from signalframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the compression classifier doesn't reject."""
    return quality.keep_good(docs, read_table(spark, tables, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.remove_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token blocks of the mixed corpus; lists each written document."""
    return tokens.tokenize(docs)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one lists."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name)
    return docs
