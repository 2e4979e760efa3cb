"""Turn a folder of crawled documents into shards of training data.

Each stage gets the documents that the one before kept and is stored before the
next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.llm import decontamination, line_cleaning, mixing, ngram_join, sharding
from silverkiln.llm.queries import SHARD_BYTES, documents
from silverkiln.llm.stages import stored
from silverkiln.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines of poor quality, and documents that are too short, repetitive or left with little text."""
    return line_cleaning.clean_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return ngram_join.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard to which each document goes."""
    return sharding.assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
