"""A training corpus from raw documents, in five stages.

Low-quality documents go, one of each group of near duplicates stays, benchmark passages are
taken out, sources are repeated to their target weights, and the rows are dealt into shards.
Every stage's result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontamination, mixing, near_duplicates, quality, sharding
from marketlake.llm.common import corpus_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.one_of_each_class(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.decontaminated(docs, corpus_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mixed_sources(docs).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return sharding.shuffled_shards(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; returns every kept row with its shard and slot."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "pipeline_" + name.replace(" ", "_"))
    return docs
