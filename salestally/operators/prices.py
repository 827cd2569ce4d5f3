"""Prices that hold from a day on, joined to daily sales.

A price row holds until the item's next row; a null price ends the one before.
Sales and price rows of an item are put in one order by day, and each sale takes
the latest row before it. Sales are totalled per item and day first, so an item
never has more rows here than the calendar has days, plus its price changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(days: DataFrame, changes: DataFrame) -> DataFrame:
    """Add to ``days(item_id, day, ...)`` the columns of the item's latest ``changes(item_id, valid_from, ...)`` row on or before the day.

    They are NULL if there is none. ``valid_from`` is unique per item or its rows are copies.
    """
    values = [c for c in changes.columns if c != "item_id"]
    rows = days.withColumn("_change", F.lit(None).cast(changes.select(F.struct(*values).alias("v")).schema["v"].dataType)).unionByName(
        changes.select("item_id", F.col("valid_from").alias("day"), F.struct(*values).alias("_change")).withColumn("_is_change", F.lit(True)),
        allowMissingColumns=True,
    )
    # A change comes before the sales of its day.
    latest = F.last("_change", ignorenulls=True).over(Window.partitionBy("item_id").orderBy("day", F.col("_is_change").desc_nulls_last()))
    return rows.withColumn("_latest", latest).where("_is_change is null").select(*days.columns, *[F.col("_latest")[c].alias(c) for c in values])


def item_price_revenue(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Units, price and revenue per item and day; unpriced items stay, with NULL for both."""
    priced = with_latest(daily.select("item_id", "day", "quantity"), prices.select("item_id", "valid_from", "price_cents"))
    return priced.select("item_id", "day", "quantity", "price_cents", (F.col("quantity") * F.col("price_cents")).alias("revenue_cents"))


def price_periods(prices: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Spans of one price per item: ``valid_from``, its price, the price before and how many days of the calendar it covers.

    Neighbouring rows with the same price, or none, are one period.
    """
    by_day = Window.partitionBy("item_id").orderBy("valid_from")
    rows = prices.select("item_id", "valid_from", "price_cents").withColumn("_first", F.row_number().over(by_day) == 1)
    starts = rows.withColumn("_same", ~F.col("_first") & F.lag("price_cents").over(by_day).eqNullSafe(F.col("price_cents"))).where("not _same")
    end = F.coalesce(F.date_sub(F.lead("valid_from").over(by_day), 1), F.lit(last_day))
    covered = F.datediff(F.least(end, F.lit(last_day)), F.greatest("valid_from", F.lit(first_day))) + 1
    return starts.select("item_id", "valid_from", "price_cents", F.greatest(covered, F.lit(0)).alias("n_days"))


def price_change_effect(daily: DataFrame, prices: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Mean daily units under the old and the new price of each change between two prices.

    Only days from ``first_day`` to ``last_day`` count, those without sales included.
    """
    periods = price_periods(prices, first_day, last_day)
    counted = daily.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).select("item_id", "day", "quantity")
    units = with_latest(counted, periods.select("item_id", "valid_from")).groupBy("item_id", "valid_from").agg(F.sum("quantity").alias("units"))
    daily_units = F.coalesce("units", F.lit(0)).cast("double") / F.nullif("n_days", F.lit(0))
    rated = periods.join(units, ["item_id", "valid_from"], "left").withColumn("daily_units", daily_units)
    by_day = Window.partitionBy("item_id").orderBy("valid_from")
    pairs = rated.select(
        "item_id",
        "valid_from",
        F.lag("price_cents").over(by_day).alias("old_price_cents"),
        F.col("price_cents").alias("new_price_cents"),
        F.lag("daily_units").over(by_day).alias("old_daily_units"),
        F.col("daily_units").alias("new_daily_units"),
    )
    return pairs.dropna()
