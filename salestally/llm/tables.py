"""Readers of the text tables, and the shapes that the operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.sources.tables import new_work_dir, table_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as a new table in the shared folder, which cuts lineage like a checkpoint.

    Parquet takes a fraction of a checkpoint's space, and Spark knows the size of
    the table when it plans the joins that follow.
    """
    path = new_work_dir(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that most operators need; other columns never reach a shuffle or Python."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, the same ones in every run.

    Labels are counted over all rows; then each label keeps the rows whose
    hashed ``doc_id`` falls under its share, so no group is sorted or gathered.
    The counts, one row per label, go to all tasks: a model of each label does so too.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_rows"))
    share = (F.xxhash64("doc_id", F.lit("sample")).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)))
    return rows.join(F.broadcast(counts), label).where(share * F.col("_rows") < per_label).drop("_rows")
