"""Incremental load of basket lines as files land, with Structured Streaming.

The landing table holds the lines of every landed file (``source_file``,
``value``, ``landed_at``), one or more Parquet files appended per delivery.
The file source picks up each new file once and records its progress in
the checkpoint, so a stopped job resumes where it left off.

Each micro-batch runs as a ``foreachBatch`` and is idempotent under replay:

1. rejected lines are appended to the quarantine, in the batch's own
   partition and tagged with the attempt;
2. the batch's units per (sale date, item) are appended to a ledger
   partitioned by batch id; a replay appends identical counts, and readers
   keep one copy per batch;
3. for the sale dates the batch touched, the ledger is summed over all
   batches so far and those totals replace the store's points by key.

Step 3 makes a late file, or a second feed for the same day, correct: the
point for an item and day is always the sum over every file of that day
seen so far, replacing the original stored point rather than adding to it.
When every file has been processed, the store equals a batch load of the
whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salestally.operators import baskets
from salestally.plans.loads import QUARANTINE_COLUMNS
from salestally.schemas import BASKET_LINES
from salestally.sources import store
from salestally.sources.files import files_limit, stream_basket_files
from salestally.sources.tables import read_folders


_ATTEMPTS = "batch_id BIGINT, attempt STRING"


def _ledger_schema() -> str:
    return "item_id BIGINT, quantity BIGINT, sale_date DATE, batch_id BIGINT"


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store_path: str, state_dir: str) -> None:
    """Apply one micro-batch of landed lines to the store (safe to replay).

    The quarantine and the ledger are only ever appended to. A replayed
    batch appends the same rows again under a new attempt id, and readers
    take one copy per batch, so nothing written earlier is deleted.
    """
    attempt = uuid.uuid4().hex
    # Kept while the batch is applied, so its lines are read once; only rejected ones are needed as text.
    read = baskets.classify(spark, batch)
    text = [F.when(F.col("reason").isNotNull(), F.col(name)).alias(name) for name in ("source_file", "value")]
    classified = read.select(*text, "sale_date", "products", "reason").persist()
    try:
        (
            baskets.rejected(classified)
            .select(
                *QUARANTINE_COLUMNS,
                F.lit(attempt).alias("attempt"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(f"{state_dir}/quarantine")
        )
        counts = baskets.daily_item_counts(baskets.accepted(classified)).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        # One folder per batch. Files are range-partitioned and sorted on
        # sale_date, so reading the ledger for some dates skips the rest
        # through the Parquet statistics.
        (
            counts.repartitionByRange("sale_date")
            .sortWithinPartitions("sale_date", "item_id")
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(f"{state_dir}/ledger")
        )
        # The dates this batch touches, at most one per calendar day. A line without products adds no units.
        dated = baskets.accepted(classified).where(F.size("products") > 0)
        touched = [r["sale_date"] for r in dated.select("sale_date").distinct().collect()]
        # Only now is the attempt complete; readers of the quarantine use no other.
        spark.createDataFrame([(batch_id, attempt)], _ATTEMPTS).coalesce(1).write.mode("append").parquet(f"{state_dir}/attempts")
    finally:
        classified.unpersist()
    if not touched:
        return
    totals = (
        ledger_counts(spark, state_dir)
        .where(F.col("sale_date").isin(touched))
        .groupBy("sale_date", "item_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    store.merge_into_store(
        spark, store_path, baskets.to_points(totals), [(baskets.LIVE_MEASUREMENT, d) for d in touched]
    )


def ledger_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Units per (batch, sale date, item), one copy per batch however often it was replayed.

    A replay reads the same files as the first attempt (the checkpoint pins
    each batch's files), so its counts are identical and any copy will do.
    """
    ledger = read_folders(spark, _ledger_schema(), f"{state_dir}/ledger")
    return ledger.groupBy("batch_id", "sale_date", "item_id").agg(F.max("quantity").alias("quantity"))


def stream_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rejected lines of every processed batch, from one completed attempt per batch."""
    rows = read_folders(
        spark, "source_file STRING, value STRING, reason STRING, attempt STRING, batch_id BIGINT", f"{state_dir}/quarantine"
    )
    completed = spark.read.schema(_ATTEMPTS).parquet(f"{state_dir}/attempts")
    first = completed.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(first, ["batch_id", "attempt"], "left_semi").select(*QUARANTINE_COLUMNS, "batch_id")


def start_stream_load(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    state_dir: str,
    checkpoint_path: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Start the incremental load; the store at ``store_path`` must exist.

    ``available_now`` processes everything that has landed, in batches of
    ``files_per_batch`` files (None: all in one batch), and stops; otherwise the query keeps running
    and polls for new files. ``landing_format`` is ``"parquet"`` for landed
    lines already in the lines shape, or ``"text"`` for the raw JSON-lines
    basket files themselves.
    """
    if landing_format == "text":
        source = stream_basket_files(spark, landing_path, files_per_batch)
    elif landing_format == "parquet":
        source = (
            spark.readStream.schema(BASKET_LINES)
            .options(**files_limit(files_per_batch))
            .parquet(landing_path)
        )
    else:
        raise ValueError(f"landing_format must be 'parquet' or 'text', not {landing_format!r}")
    writer = (
        source.writeStream.foreachBatch(
            lambda df, batch_id: apply_batch(df.sparkSession, df, batch_id, store_path, state_dir)
        )
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_load(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    state_dir: str,
    checkpoint_path: str,
    files_per_batch: int | None = 1,
    landing_format: str = "parquet",
) -> None:
    """Process every landed file not yet seen, then stop."""
    query = start_stream_load(
        spark, landing_path, store_path, state_dir, checkpoint_path, files_per_batch, landing_format=landing_format
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
