"""Prepare a corpus for training: keep good documents, one of each near-duplicate group and
none that leak benchmark items, then mix the sources and deal the result into shards.

Each stage takes (spark, docs, data_dir) and returns a table; ``data_dir`` holds the tables
``labels`` and ``benchmark`` beside ``documents``. All but the last return the columns of
``documents``. Stages run one after another, each on the written result of the one before,
so a lost executor never sends work back past the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import decontamination, mixing, neardup, quality, sharding
from trendlake.session import read_source, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    return quality.keep_good(docs, read_source(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return neardup.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, read_source(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh by the square root of their size."""
    return mixing.mix(docs, copy=None)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` (0 to 15) and ``slot``; every shard holds the mixture of the whole."""
    return sharding.shard(docs, 16)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, the result written and read back."""
    docs = read_source(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
