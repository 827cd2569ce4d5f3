"""Loads that can be taken back file by file.

Beside the store, such a load keeps the units that each file added and the points
that it replaced. Withdrawing a file counts the points it touched again from the
other files, or puts back what the load had replaced. Other points stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.operators import baskets
from salestally.plans import loads
from salestally.sources import store, tables


def load_with_history(
    spark: SparkSession, lines: DataFrame, store_path: str, history_path: str, measurement: str = baskets.LIVE_MEASUREMENT
) -> None:
    """Load lines into an existing store and keep under ``history_path`` what it takes to withdraw a file.

    Rejected lines go to ``<history_path>/quarantine``. The history belongs to this load: points
    that a later load replaces are no longer its own, so withdraw files before loading their days again.
    """
    staged = f"{history_path}/staged"
    loads.stage_lines(spark, baskets.classify(spark, lines), staged, per_file=True)
    loads.staged_rejects(spark, staged).write.parquet(f"{history_path}/quarantine")
    loads.staged_daily(spark, staged, "source_file").write.parquet(f"{history_path}/units")
    incoming = _as_points(spark.read.parquet(f"{history_path}/units"), measurement)
    stored = store.read_store(spark, store_path, measurement)
    stored.join(incoming.select(*store.KEY), store.KEY, "left_semi").write.parquet(f"{history_path}/replaced")
    store.merge_into_store(spark, store_path, incoming)


def _as_points(units: DataFrame, measurement: str) -> DataFrame:
    return baskets.to_points(units.groupBy("sale_date", "item_id").agg(F.sum("quantity").alias("quantity")), measurement)


def withdraw_file(
    spark: SparkSession, source_file: str, store_path: str, history_path: str, measurement: str = baskets.LIVE_MEASUREMENT
) -> None:
    """Take one file of a load back out of the store; a file that isn't in it changes nothing.

    The corrected days replace the old ones when all are written. Then the file
    is recorded as withdrawn; if a run stops before that, it can run again.
    """
    units = spark.read.parquet(f"{history_path}/units")
    withdrawn = f"{history_path}/withdrawn"
    if loads.path_exists(spark, withdrawn):
        units = units.join(spark.read.parquet(withdrawn), "source_file", "left_anti")
    own = units.where(F.col("source_file") == F.lit(source_file))
    days = [(measurement, r["sale_date"]) for r in own.select("sale_date").distinct().collect()]
    if not days:
        return
    touched = _as_points(own, measurement).select(*store.KEY)
    # A file has few days, so most units of the other files are left out before they are added up.
    same_days = units.where(F.col("sale_date").isin([day for _, day in days]) & (F.col("source_file") != F.lit(source_file)))
    others = _as_points(same_days, measurement).join(touched, store.KEY, "left_semi")
    before = spark.read.parquet(f"{history_path}/replaced").join(touched, store.KEY, "left_semi").join(others, store.KEY, "left_anti")
    untouched = store.read_days(spark, store_path, days).join(touched, store.KEY, "left_anti")
    store.replace_days(untouched.unionByName(others).unionByName(before), store_path, days)
    spark.createDataFrame([(source_file,)], "source_file STRING").coalesce(1).write.mode("append").parquet(withdrawn)


def withdraw_largest_file(spark: SparkSession, tables_dir: str, source_file: str | None = None) -> DataFrame:
    """Load all landed lines into a copy of the stored points and withdraw one file, the largest unless one is named."""
    work = tables.new_work_dir(spark, "withdraw")
    store_path, lines = f"{work}/store", tables.basket_lines(spark, tables_dir)
    loads.start_store(spark, tables.stored_points(spark, tables_dir), store_path)
    load_with_history(spark, lines, store_path, f"{work}/history")
    withdraw_file(spark, source_file or loads.largest_file(spark, tables_dir), store_path, f"{work}/history")
    return store.read_store(spark, store_path)
