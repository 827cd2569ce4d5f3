"""A corpus pipeline: documents in known languages, without near copies and benchmark items, mixed and sharded.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on; :func:`run` writes each stage's result and reads it again, so that a stage
starts from files, whatever happens to the executors before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestally.llm import decontamination, language, mixing, near_duplicates, sharding
from salestally.llm.tables import read
from salestally.sources.tables import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the labelled languages."""
    return language.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for; a document taken twice is two rows."""
    return mixing.take_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard that each document goes to."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the sharded mix."""
    docs, folder = read(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
