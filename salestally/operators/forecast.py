"""Short-term demand forecast per item from its stored daily history.

The forecast for a day is the item's recent level (mean daily units over the
last ``level_days`` days, days without sales counted as zero) times a
weekday factor. The factor blends the item's own weekday profile over the
last ``profile_weeks`` weeks with the profile of its product type, weighted
by how many units the item sold: a best seller follows its own rhythm, a
slow item borrows its type's.

All of it is aggregation: weekday sums per item and per type, joined on the
(small) type key, then ``horizon`` forecast days generated per item. No
per-item model is fitted in Python.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestally.functions.parsing import item_type_key

# Weight of the type profile, in units: an item with this many units in the
# profile window trusts its own profile and its type's equally.
PROFILE_PRIOR_UNITS = 50.0


def _weekday_factors(sums: DataFrame, keys: list[str]) -> DataFrame:
    """``factor`` per key and ISO weekday: 7 x share of the key's units on that weekday."""
    # A key has at most seven rows here, one per weekday.
    total = F.sum("units").over(Window.partitionBy(*keys))
    return sums.withColumn(
        "factor", F.when(total > 0, F.lit(7.0) * F.col("units") / total).otherwise(F.lit(1.0))
    )


def demand_forecast(
    daily: DataFrame,
    catalog: DataFrame,
    last_history_day: date,
    horizon: int = 14,
    level_days: int = 28,
    profile_weeks: int = 8,
) -> DataFrame:
    """Forecast units for each of the ``horizon`` days after ``last_history_day``.

    ``daily`` has ``item_id, day, quantity`` (one row per item and day with
    sales). Every item with history is forecast; one without sales in the last
    ``level_days`` days has a level of zero.
    Returns ``item_id, item_type, day, forecast``.
    """
    profile_start = last_history_day - timedelta(days=7 * profile_weeks - 1)
    level_start = last_history_day - timedelta(days=level_days - 1)
    history = daily.where(F.col("day") <= F.lit(last_history_day))
    in_profile = F.when(F.col("day") >= F.lit(profile_start), F.col("quantity")).otherwise(F.lit(0))
    types = catalog.select("item_id", item_type_key("item_type").alias("item_type"))
    typed = history.join(types, "item_id", "left").withColumn("dow", F.dayofweek("day"))

    per_item = typed.groupBy("item_id", "item_type").agg(
        F.sum(in_profile).cast("double").alias("n_units"),
        (
            F.sum(F.when(F.col("day") >= F.lit(level_start), F.col("quantity")).otherwise(F.lit(0))).cast("double")
            / F.lit(float(level_days))
        ).alias("level"),
    )
    item_dow = _weekday_factors(
        typed.groupBy("item_id", "dow").agg(F.sum(in_profile).cast("double").alias("units")), ["item_id"]
    ).select("item_id", "dow", F.col("factor").alias("item_factor"))
    type_dow = _weekday_factors(
        typed.groupBy("item_type", "dow").agg(F.sum(in_profile).cast("double").alias("units")), ["item_type"]
    ).select(F.col("item_type").alias("_type"), F.col("dow").alias("_dow"), F.col("factor").alias("type_factor"))

    days = F.sequence(
        F.lit(last_history_day + timedelta(days=1)), F.lit(last_history_day + timedelta(days=horizon)), F.expr("INTERVAL 1 DAY")
    )
    future = per_item.select("item_id", "item_type", "n_units", "level", F.explode(days).alias("day")).withColumn(
        "dow", F.dayofweek("day")
    )
    weight = F.col("n_units") / (F.col("n_units") + F.lit(PROFILE_PRIOR_UNITS))
    return (
        future.join(item_dow, ["item_id", "dow"], "left")
        .join(type_dow, F.col("item_type").eqNullSafe(F.col("_type")) & (F.col("dow") == F.col("_dow")), "left")
        .select(
            "item_id",
            "item_type",
            "day",
            (
                F.col("level")
                * (
                    weight * F.coalesce("item_factor", F.lit(0.0))
                    + (F.lit(1.0) - weight) * F.coalesce("type_factor", F.lit(1.0))
                )
            ).alias("forecast"),
        )
    )
