"""Queries over the points store: live points, windows and per-item totals.

Live points are those of the ``sales_api`` measurement whose tag reads as an
integer item id; tags that differ only in surrounding blanks are one item.
Windows compare instants: a trailing window of n days holds points at or
after ``as_of - n x 24 h`` with no upper bound, so points dated after
``as_of`` count, as the original item route did.

All filters are plain comparisons on ``measurement`` and ``time``, so they
reach the Parquet scan as pushed filters (and day-partition filters when the
store is read with :func:`salestally.sources.store.read_store`).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestally.functions.parsing import item_tag_id, item_type_key
from salestally.functions.time import (
    instant_lit,
    minus_calendar_months,
    minus_days,
    utc_date,
)

LIVE_MEASUREMENT = "sales_api"


def live_points(points: DataFrame, measurement: str = LIVE_MEASUREMENT) -> DataFrame:
    """Points of one measurement with an integer ``item_id``: ``item_id, item, time, quantity``."""
    return (
        points.where(F.col("measurement") == F.lit(measurement))
        .select(item_tag_id("item").alias("item_id"), "item", "time", "quantity")
        .where(F.col("item_id").isNotNull())
    )


def since(points: DataFrame, bound: datetime) -> DataFrame:
    return points.where(F.col("time") >= instant_lit(bound))


def between(points: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Points with ``start <= time < end``."""
    return points.where((F.col("time") >= instant_lit(start)) & (F.col("time") < instant_lit(end)))


def on_days(points: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Points of the UTC days ``first_day`` to ``last_day``, bounded by ``time`` so that the scan can skip the others."""
    midnight = datetime.min.time()
    return between(points, datetime.combine(first_day, midnight), datetime.combine(last_day + timedelta(days=1), midnight))


def trailing_days(points: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    return since(points, minus_days(as_of, days))


def trailing_months(points: DataFrame, as_of: datetime, months: int) -> DataFrame:
    return since(points, minus_calendar_months(as_of, months))


def item_totals(points: DataFrame) -> DataFrame:
    """Units per ``item_id`` over the given points."""
    return points.groupBy("item_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def quantity_last_n_days(live: DataFrame, as_of: datetime, n: int = 30) -> DataFrame:
    return item_totals(trailing_days(live, as_of, n))


def quantity_last_n_months(live: DataFrame, as_of: datetime, n: int = 3) -> DataFrame:
    return item_totals(trailing_months(live, as_of, n))


def quantity_last_n_years(live: DataFrame, as_of: datetime, n: int = 1) -> DataFrame:
    return item_totals(trailing_months(live, as_of, 12 * n))


def quantity_between(live: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return item_totals(between(live, start, end))


def item_quantity(live: DataFrame, item_id: int, as_of: datetime, days: int = 30) -> DataFrame:
    """One item's units in the window: one row when it sold there, none otherwise."""
    window = trailing_days(live, as_of, days).where(F.col("item_id") == F.lit(item_id).cast("bigint"))
    return item_totals(window)


def item_status(live: DataFrame, item_id: int, as_of: datetime, days: int = 30) -> DataFrame:
    """Always one row: the item's units in the window (NULL if none) and ``found``."""
    window = trailing_days(live, as_of, days).where(F.col("item_id") == F.lit(item_id).cast("bigint"))
    return window.agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        (F.count(F.lit(1)) > 0).alias("found"),
    ).select(F.lit(item_id).cast("bigint").alias("item_id"), "quantity", "found")


def item_list(live: DataFrame) -> DataFrame:
    """The item id of every live point, one row per point."""
    return live.select("item_id")


def distinct_items(points: DataFrame) -> DataFrame:
    return points.select("item_id").distinct()


def item_lookup_batch(lookups: DataFrame, totals: DataFrame) -> DataFrame:
    """Answer many lookups at once: each lookup row gets its item's total and ``found``.

    ``totals`` holds one row per item, so the left join keeps one output row
    per lookup. Adaptive execution picks a broadcast when the measured size
    of ``totals`` is small and splits hot items on the lookup side otherwise.
    """
    return (
        lookups.select("lookup_id", "item_id")
        .join(totals.select("item_id", "quantity"), "item_id", "left")
        .select("lookup_id", "item_id", "quantity", F.col("quantity").isNotNull().alias("found"))
    )


def typed_totals(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item totals tagged with the normalised catalog type (NULL when unknown or untyped)."""
    types = catalog.select("item_id", item_type_key("item_type").alias("item_type"))
    return totals.join(types, "item_id", "left")


def quantity_by_item_type(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units per product type; items are totalled first so the join sees one row per item."""
    return (
        typed_totals(totals, catalog)
        .groupBy("item_type")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


def with_share(groups: DataFrame, value: str = "quantity", share: str = "share") -> DataFrame:
    """Add each row's share of the column total.

    The total is a global aggregate of exactly one row, joined back on a
    constant key as a broadcast: its size is bounded by construction.
    """
    total = groups.agg(F.sum(value).alias("_total")).withColumn("_one", F.lit(1))
    return (
        groups.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(*groups.columns, (F.col(value).cast("double") / F.col("_total")).alias(share))
    )


def top_k_with_ties(
    df: DataFrame,
    k: int,
    order_col: str,
    group_cols: list[str] | None = None,
    key_col: str = "item_id",
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows whose rank is at most ``k`` within their group, ties kept.

    rank = 1 + number of rows in the group with a strictly larger
    ``order_col``. The ranking runs twice: first inside hash buckets of the
    key, keeping rank <= k there, then over the survivors of each group.
    Any row of global rank <= k survives its bucket, and so does every row
    larger than it, so the second rank equals the global one; no group is
    ever sorted whole in one task.
    """
    from pyspark.sql import Window

    group_cols = list(group_cols or [])
    bucket = F.pmod(F.xxhash64(F.col(key_col)), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(order_col).desc())
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_rank", F.rank().over(local))
        .where(F.col("_rank") <= k)
        .drop("_bucket", "_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    return survivors.withColumn("rank", F.rank().over(final)).where(F.col("rank") <= k)


def item_sales_trend(live: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Units in the trailing window against the window before it, per item."""
    b1 = instant_lit(minus_days(as_of, days))
    b2 = minus_days(as_of, 2 * days)
    recent = F.sum(F.when(F.col("time") >= b1, F.col("quantity")).otherwise(F.lit(0))).cast("bigint")
    previous = F.sum(F.when(F.col("time") < b1, F.col("quantity")).otherwise(F.lit(0))).cast("bigint")
    return (
        since(live, b2)
        .groupBy("item_id")
        .agg(recent.alias("recent"), previous.alias("previous"))
        .withColumn("change", F.col("recent") - F.col("previous"))
    )


def with_day(live: DataFrame) -> DataFrame:
    return live.withColumn("day", utc_date("time"))


def item_day_totals(live: DataFrame) -> DataFrame:
    """Units per (item_id, UTC day): at most one row per item and calendar day."""
    return with_day(live).groupBy("item_id", "day").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def item_first_last_sale(live: DataFrame) -> DataFrame:
    return live.groupBy("item_id").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def stale_catalog_items(live: DataFrame, catalog: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Catalog items with no live point in the trailing window, with their last sale time."""
    bound = instant_lit(minus_days(as_of, days))
    per_item = live.groupBy("item_id").agg(
        F.max("time").alias("last_time"),
        F.max(F.col("time") >= bound).alias("_recent"),
    )
    return (
        catalog.select("item_id", "item_type")
        .join(per_item, "item_id", "left")
        .where(~F.coalesce(F.col("_recent"), F.lit(False)))
        .select("item_id", "item_type", "last_time")
    )


def unknown_sold_items(live: DataFrame, catalog: DataFrame) -> DataFrame:
    stats = live.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return stats.join(catalog.select("item_id"), "item_id", "left_anti")


def new_items_by_month(live: DataFrame) -> DataFrame:
    first = live.groupBy("item_id").agg(F.min("time").alias("first_time"))
    return (
        first.select(F.trunc(utc_date("first_time"), "month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_new_items"))
    )


def daily_totals(live: DataFrame) -> DataFrame:
    """Units and distinct items per UTC day; items are combined per day before counting."""
    return (
        item_day_totals(live)
        .groupBy("day")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("n_items"))
    )


def monthly_quantity_by_item(live: DataFrame) -> DataFrame:
    return (
        item_day_totals(live)
        .groupBy("item_id", F.trunc("day", "month").alias("month"))
        .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("n_days"))
    )


def weekly_quantity_by_item_type(live: DataFrame, catalog: DataFrame) -> DataFrame:
    from salestally.functions.time import week_start_monday

    per_item_week = (
        with_day(live)
        .groupBy("item_id", week_start_monday("day").alias("week_start"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        typed_totals(per_item_week, catalog)
        .groupBy("item_type", "week_start")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


def invalid_point_reason(item: Column, time: Column, quantity: Column) -> Column:
    from salestally.functions.parsing import item_tag_id as _tag
    from salestally.functions.time import is_utc_midnight

    integer_tag = _tag(item).isNotNull()
    untrimmed = item.rlike(r"^\s|\s$")
    return (
        F.when(~integer_tag, F.lit("bad_item"))
        .when(untrimmed, F.lit("untrimmed_item"))
        .when(~is_utc_midnight(time), F.lit("not_midnight"))
        .when(quantity < 1, F.lit("bad_quantity"))
    )


def invalid_points(points: DataFrame) -> DataFrame:
    """Stored points that break the store's conventions, with the first reason."""
    reason = invalid_point_reason(F.col("item"), F.col("time"), F.col("quantity"))
    return points.select("measurement", "item", "time", "quantity", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def store_freshness(points: DataFrame, as_of: datetime) -> DataFrame:
    """Per measurement: stored points, the latest point time and whole UTC days from it to ``as_of``.

    Every stored row counts, whatever its tag. A loader that stopped shows
    as a growing ``days_since_last``; a negative value means points dated
    after ``as_of``.
    """
    as_of_day = utc_date(instant_lit(as_of))
    return (
        points.groupBy("measurement")
        .agg(F.count(F.lit(1)).alias("n_points"), F.max("time").alias("last_time"))
        .withColumn("days_since_last", F.datediff(as_of_day, utc_date("last_time")).cast("int"))
    )


def lookup_hit_rate_by_day(answers: DataFrame) -> DataFrame:
    """Per UTC day of the request: lookups, lookups answered (``found``) and their share."""
    return (
        answers.groupBy(utc_date("requested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_lookups"),
            F.count(F.when(F.col("found"), F.lit(1))).alias("n_found"),
        )
        .withColumn("hit_rate", F.col("n_found").cast("double") / F.col("n_lookups"))
    )
