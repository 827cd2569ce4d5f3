"""From basket lines to units sold: parse, explode, count, shape as points.

A basket is a multiset: every element of ``products`` is one unit, repeats
included, and an empty basket adds nothing. Counting per (date, item) is a
partial aggregate before the shuffle, so popular items and the busiest day
are combined map-side and never reach one task as raw units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.parsing import classify_basket_lines, directory_name, file_sale_date
from salestally.functions.time import utc_midnight

LIVE_MEASUREMENT = "sales_api"


def classify(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every line with ``sale_date``, ``customer_id``, ``products`` and ``reason``."""
    return classify_basket_lines(spark, lines)


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def extract_transactions(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Accepted lines as ``source_file, sale_date, customer_id, products``."""
    return accepted(classify(spark, lines)).select("source_file", "sale_date", "customer_id", "products")


def reject_transactions(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Unusable lines as ``source_file, value, reason`` with the first failed test."""
    return rejected(classify(spark, lines)).select("source_file", "value", "reason")


def explode_units(transactions: DataFrame) -> DataFrame:
    """One row per unit sold: ``sale_date, item_id``; empty baskets emit nothing."""
    return transactions.select("sale_date", F.explode("products").alias("item_id"))


def daily_item_counts(transactions: DataFrame) -> DataFrame:
    """Units per (sale_date, item_id)."""
    return (
        explode_units(transactions)
        .groupBy("sale_date", "item_id")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )


def to_points(daily: DataFrame, measurement: str = LIVE_MEASUREMENT) -> DataFrame:
    """Daily counts as store points: decimal text tag, midnight UTC time."""
    return daily.select(
        F.lit(measurement).alias("measurement"),
        F.col("item_id").cast("string").alias("item"),
        utc_midnight("sale_date").alias("time"),
        F.col("quantity").cast("bigint").alias("quantity"),
    )


def to_records(daily: DataFrame, measurement: str = LIVE_MEASUREMENT) -> DataFrame:
    """Daily counts as nested time-series records, the store's write format."""
    return daily.select(
        F.lit(measurement).alias("measurement"),
        F.struct(F.col("item_id").cast("string").alias("item")).alias("tags"),
        F.date_format("sale_date", "yyyy-MM-dd").alias("time"),
        F.struct(F.col("quantity").cast("bigint").alias("quantity")).alias("fields"),
    )


def basket_size_by_day(transactions: DataFrame) -> DataFrame:
    """Baskets, empty baskets, units, largest and mean basket per sale date."""
    size = F.size("products").cast("bigint")
    return (
        transactions.select("sale_date", size.alias("n"))
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("n_baskets"),
            F.count(F.when(F.col("n") == 0, F.lit(1))).alias("n_empty"),
            F.sum("n").cast("bigint").alias("n_units"),
            F.max("n").alias("max_units"),
        )
        .withColumn("mean_units", F.col("n_units").cast("double") / F.col("n_baskets"))
    )


def units_by_feed_and_day(transactions: DataFrame) -> DataFrame:
    """Accepted baskets and units per delivering feed (the file's folder) and date."""
    return (
        transactions.select(
            directory_name("source_file").alias("feed"),
            "sale_date",
            F.size("products").cast("bigint").alias("n"),
        )
        .groupBy("feed", "sale_date")
        .agg(F.count(F.lit(1)).alias("n_baskets"), F.sum("n").cast("bigint").alias("n_units"))
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: ``source_file, feed, sale_date, landed_at, n_lines``.

    ``landed_at`` is the earliest landing time of the file's lines and
    ``sale_date`` comes from its name (NULL for a bad name). Lines are
    grouped by file first, so the name is parsed once per file rather than
    once per line; the line count keeps the grouping from being dropped by
    the optimizer when a caller only needs distinct files.
    """
    files = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_lines")
    )
    return files.select(
        "source_file",
        directory_name("source_file").alias("feed"),
        file_sale_date("source_file").alias("sale_date"),
        "landed_at",
        "n_lines",
    )


def load_file_report(classified: DataFrame) -> DataFrame:
    """Per landed file: its date, landing time, lines accepted and rejected, units."""
    ok = F.col("reason").isNull()
    return (
        classified.select(
            "source_file",
            "sale_date",
            "landed_at",
            ok.alias("ok"),
            F.when(ok, F.size("products")).alias("n"),
        )
        .groupBy("source_file")
        .agg(
            F.first("sale_date", ignorenulls=True).alias("sale_date"),
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("ok"), F.lit(1))).alias("n_accepted"),
            F.count(F.when(~F.col("ok"), F.lit(1))).alias("n_rejected"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_units"),
        )
    )


def repeat_customers_by_month(transactions: DataFrame) -> DataFrame:
    """Per sale month: customers, customers buying on two or more dates, and their units.

    Units are first summed per (month, customer, date) and then per
    (month, customer), both with map-side combining, so a customer with a
    large share of all baskets never reaches one task as raw baskets.
    Baskets without a customer id count in ``units`` only.
    """
    month = F.trunc("sale_date", "month")
    per_day = transactions.groupBy(month.alias("month"), "customer_id", "sale_date").agg(
        F.sum(F.size("products")).cast("bigint").alias("units")
    )
    per_customer = per_day.groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("units").alias("units")
    )
    repeat = F.col("customer_id").isNotNull() & (F.col("n_days") >= 2)
    return (
        per_customer.groupBy("month")
        .agg(
            F.count("customer_id").alias("n_customers"),
            F.count(F.when(repeat, F.lit(1))).alias("n_repeat_customers"),
            F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum(F.when(repeat, F.col("units"))), F.lit(0)).cast("bigint").alias("repeat_units"),
        )
        .withColumn(
            "repeat_share",
            F.when(F.col("units") > 0, F.col("repeat_units").cast("double") / F.col("units")),
        )
    )


def units_by_feed_and_item(transactions: DataFrame) -> DataFrame:
    """Units per delivering feed (the file's folder) and item."""
    return (
        transactions.select(directory_name("source_file").alias("feed"), F.explode("products").alias("item_id"))
        .groupBy("feed", "item_id")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )


def late_units_by_day(classified: DataFrame) -> DataFrame:
    """Per sale date: accepted units, the units that came in late files, and their share.

    A line is late when its file landed on or after the second day after
    the sale date, 00:00 UTC: those units change a day's figures after it
    was first reported.
    """
    late = F.col("landed_at") >= utc_midnight(F.date_add("sale_date", 2))
    n = F.size("products").cast("bigint")
    return (
        classified.where(F.col("reason").isNull())
        .groupBy("sale_date")
        .agg(
            F.sum(n).cast("bigint").alias("units"),
            F.coalesce(F.sum(F.when(late, n)), F.lit(0)).cast("bigint").alias("late_units"),
        )
        .withColumn("late_share", F.when(F.col("units") > 0, F.col("late_units").cast("double") / F.col("units")))
    )
