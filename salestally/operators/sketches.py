"""Approximate aggregates with fixed memory per group.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
  merged across partitions. With ``lg_config_k = 14`` the relative standard
  error is about 0.8 %, so a 5 % error is six standard errors away, and a
  full sketch is 16 KB per group and task. Small groups stay in the
  sketch's exact coupon-list mode, so a day with a hundred customers is
  counted exactly.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per
  partition, merged), whose rank error is ``1 / accuracy``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column | str, lg_config_k: int = HLL_LG_CONFIG_K) -> Column:
    """Estimated number of distinct non-null values, as BIGINT."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("bigint")


def approx_distinct_customers_per_day(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("sale_date").agg(approx_distinct("customer_id").alias("n_customers"))


def approx_distinct_clients_per_endpoint_day(log: DataFrame) -> DataFrame:
    """Distinct client keys per UTC day and route; duplicate rows change nothing."""
    from salestally.functions.parsing import client_key
    from salestally.functions.time import utc_date

    return log.groupBy(utc_date("ts").alias("day"), "endpoint").agg(
        approx_distinct(client_key("client")).alias("n_clients")
    )


def approx_basket_size_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile basket size per sale month."""
    size = F.size("products").cast("bigint")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(q.alias("_q"))
        .select("month", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )


def heavy_items(units: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all units, with their unit counts.

    Units are combined per item on the map side, so the shuffle carries at
    most one row per item and partition; the item counts are exact, which
    satisfies any error bound. The grand total is a one-row aggregate joined
    back as a broadcast.
    """
    # Checkpointed (one row per item) so the grand total and the filter read
    # the same counts without computing the units twice.
    per_item = units.groupBy("item_id").agg(F.count(F.lit(1)).alias("est")).checkpoint()
    total = per_item.agg(F.sum("est").alias("_u")).withColumn("_one", F.lit(1))
    return (
        per_item.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("est") >= F.lit(min_share) * F.col("_u"))
        .select("item_id", F.col("est").cast("bigint").alias("est"))
    )


#: Days are merged in blocks of these sizes, so that a year is read from some twenty summaries.
BLOCKS = (64, 8, 1)


def store_daily_customers(transactions: DataFrame, path: str) -> None:
    """Append a summary of the customers of each sale date in ``transactions``.

    A date may have several summaries: merging them counts every customer once,
    so late files just add one, and loading a file twice changes nothing.
    """
    seen = transactions.where("customer_id is not null").groupBy("sale_date")
    seen.agg(F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers")).write.mode("append").parquet(path)


def _cover(first: int, last: int, sizes: tuple[int, ...] = BLOCKS) -> list[tuple[int, int]]:
    """``(size, number)`` of the fewest blocks that cover the days from ``first`` to ``last``."""
    if first > last:
        return []
    size = sizes[0]
    start, end = -(-first // size), (last + 1) // size
    if start >= end:
        return _cover(first, last, sizes[1:])
    inner = [(size, number) for number in range(start, end)]
    return inner + _cover(first, start * size - 1, sizes[1:]) + _cover(end * size, last, sizes[1:])


def active_customers(daily: DataFrame, windows: tuple[int, ...] = (7, 30, 365), dates: list[date] | None = None) -> DataFrame:
    """Estimated distinct customers of the ``windows`` days up to each date: ``sale_date, n_days, n_customers``.

    ``daily`` holds the summaries of :func:`store_daily_customers`. ``dates``
    are all dates with a summary unless given; their number is bounded by the calendar.
    """
    spark = daily.sparkSession
    by_day = daily.select(F.unix_date("sale_date").alias("day"), "customers")
    if dates is None:
        dates = [r["sale_date"] for r in daily.select("sale_date").distinct().collect()]
    sized = by_day.select(F.explode(F.array(*map(F.lit, BLOCKS))).alias("size"), "day", "customers")
    blocks = sized.groupBy("size", F.floor(F.col("day") / F.col("size")).alias("number")).agg(F.hll_union_agg("customers").alias("customers"))
    wanted = [(day, n, size, number) for day in dates for n in windows for size, number in _cover((day - date(1970, 1, 1)).days - n + 1, (day - date(1970, 1, 1)).days)]
    asked = spark.createDataFrame(wanted, "sale_date DATE, n_days INT, size INT, number BIGINT")
    merged = asked.join(blocks, ["size", "number"]).groupBy("sale_date", "n_days").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("sale_date", "n_days", F.hll_sketch_estimate("customers").alias("n_customers"))
