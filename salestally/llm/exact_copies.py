"""Exact duplicates: documents with the same text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.tables import id_and_text, read


def _md5(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = _md5) -> DataFrame:
    """Find which documents share their whole text, byte for byte, and keep the largest doc_id of each text.

    Takes ``doc_id`` and ``text``. Returns one row per row: ``doc_id, keep_id,
    group_size, kept, text_sha256``. A null text counts as empty. Rows that
    repeat a doc_id all count towards ``group_size`` and share one ``kept``. A
    null doc_id stays only if no row of its group has one.

    Texts are grouped by a 128-bit content hash and, inside it, by their bytes,
    so a hash collision separates. Copies are combined before the shuffle, so a
    text that fills a third of the table sends one row per task. Documents then
    find their group by hash alone; only hashes that hold several texts, which
    practically never exist, compare the text again.
    """
    rows = id_and_text(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("hash", content_hash(F.col("text")))
    by_text = rows.groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = ["hash", "keep_id", "group_size", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")]
    groups = by_text.select(*found).checkpoint()
    clashing = groups.groupBy("hash").count().where("count > 1").select("hash").checkpoint()
    if clashing.isEmpty():
        grouped = rows.select("doc_id", "hash").join(groups, "hash")
    else:
        alone = rows.select("doc_id", "hash").join(clashing, "hash", "left_anti").join(groups, "hash")
        texts = by_text.join(clashing, "hash", "left_semi").select(*found, "text")
        grouped = alone.unionByName(rows.join(texts, ["hash", "text"]).drop("text"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return grouped.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document of the ``documents`` table."""
    return exact_copies(read(spark, tables_dir, "documents"))
