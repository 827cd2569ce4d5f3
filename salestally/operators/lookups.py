"""What the item API should have answered at a given moment, for many requests at once.

Answers are differences of running totals. For each item and month the totals up
to its start are kept together with the month's few points, so a request reads
one row at the end of its window and one at its start, however long the window
is. Items are filled up to the last month of the store, which makes this a plain
equality join that adaptive execution can split when an item is asked for often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestally.functions.parsing import item_path_id
from salestally.functions.time import MICROS_PER_DAY, utc_date, utc_midnight
from salestally.operators.requests import QUOTA_LIMIT, request_quota

_MICROS_PER_HOUR = MICROS_PER_DAY // 24


def _month(ts: Column) -> Column:
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day)


def monthly_running_totals(live: DataFrame, last_month: int) -> DataFrame:
    """Per item and month: units and points before it, and its own points by time.

    Every month from an item's first sale to ``last_month`` has a row.
    """
    moments = live.groupBy("item_id", "time").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))
    months = moments.groupBy("item_id", _month(F.col("time")).alias("month")).agg(
        F.sum("units").alias("units"), F.sum("n").alias("n"), F.collect_list(F.struct("time", "units", "n")).alias("points")
    )
    by_month = Window.partitionBy("item_id").orderBy("month")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        months.withColumns(
            {
                "units_before": F.coalesce(F.sum("units").over(before), F.lit(0)),
                "n_before": F.coalesce(F.sum("n").over(before), F.lit(0)),
                "next": F.lead("month").over(by_month),
            }
        )
        .withColumn("filled", F.explode(F.sequence("month", F.coalesce(F.col("next") - 1, F.lit(last_month)))))
    )
    own = F.col("filled") == F.col("month")
    return filled.select(
        "item_id",
        F.col("filled").alias("month"),
        (F.col("units_before") + F.when(own, 0).otherwise(F.col("units"))).alias("units_before"),
        (F.col("n_before") + F.when(own, 0).otherwise(F.col("n"))).alias("n_before"),
        F.when(own, F.col("points")).otherwise(F.array().cast(months.schema["points"].dataType)).alias("points"),
    )


def _add_totals(requests: DataFrame, totals: DataFrame, last_month: int, at: Column, inclusive: bool, name: str) -> DataFrame:
    """Add ``<name>_units`` and ``<name>_n``: the item's units and points up to an instant."""
    side = totals.select(F.col("item_id").alias("_item"), F.col("month").alias("_month"), "units_before", "n_before", "points")
    joined = requests.withColumn("_at", at).join(
        side, (F.col("item_id") == F.col("_item")) & (F.least(_month(F.col("_at")), F.lit(last_month)) == F.col("_month")), "left"
    )

    def up_to(field: str, start: str) -> Column:
        def add(so_far: Column, point: Column) -> Column:
            counts = point["time"] <= F.col("_at") if inclusive else point["time"] < F.col("_at")
            return so_far + F.when(counts, point[field]).otherwise(F.lit(0))

        return F.coalesce(F.aggregate("points", F.col(start), add), F.lit(0))

    added = joined.withColumns({f"{name}_units": up_to("units", "units_before"), f"{name}_n": up_to("n", "n_before")})
    return added.drop("_at", "_item", "_month", "units_before", "n_before", "points")


def quantity_before(requests: DataFrame, live: DataFrame, at: str, days: int = 30) -> DataFrame:
    """Add ``quantity``: the units of ``item_id`` from ``days`` x 24 hours before ``at`` until then, or NULL without a sale."""
    last_month = live.agg(F.max(_month(F.col("time")))).first()[0] or 0
    totals = monthly_running_totals(live, last_month)
    # Elapsed time, not calendar days, which a change of the clocks would stretch.
    low = F.timestamp_micros(F.unix_micros(at) - F.lit(days * MICROS_PER_DAY))
    ends = _add_totals(requests, totals, last_month, F.col(at), True, "_end")
    both = _add_totals(ends, totals, last_month, low, False, "_start")
    sold = F.when(F.col("_end_n") > F.col("_start_n"), F.col("_end_units") - F.col("_start_units")).cast("bigint")
    return both.withColumn("quantity", sold).drop("_end_units", "_end_n", "_start_units", "_start_n")


def quantity_at_request_time(lookups: DataFrame, live: DataFrame, days: int = 30) -> DataFrame:
    """Answer each lookup as of its own request time: units in ``[requested_at - days, requested_at]``."""
    answered = quantity_before(lookups.select("lookup_id", "item_id", "requested_at"), live, "requested_at", days)
    return answered.select("lookup_id", "item_id", "requested_at", "quantity", F.col("quantity").isNotNull().alias("found"))


def points_before(requests: DataFrame, live: DataFrame, at: str) -> DataFrame:
    """Add ``n_items``: how many points of any item the store held at ``at``.

    Points are combined by instant and counted within each hour; what came
    before the hour is a running total over hours, whose number the calendar bounds.
    """
    by_time = live.groupBy(F.col("time").alias("_time")).agg(F.count(F.lit(1)).alias("_n"))
    events = requests.withColumns({"_time": F.col(at), "_n": F.lit(0).cast("bigint"), "_asked": F.lit(True)}).unionByName(
        by_time.withColumn("_asked", F.lit(False)), allowMissingColumns=True
    )
    events = events.withColumn("_hour", F.floor(F.unix_micros("_time") / F.lit(_MICROS_PER_HOUR)))
    hours = events.groupBy("_hour").agg(F.sum("_n").alias("_in_hour"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.coalesce(F.sum("_in_hour").over(earlier), F.lit(0)).alias("_earlier"))
    # The default frame takes in all events of the same instant.
    within = events.withColumn("_within", F.sum("_n").over(Window.partitionBy("_hour").orderBy("_time"))).where("_asked")
    return within.join(hours, "_hour").select(*requests.columns, (F.col("_earlier") + F.col("_within")).alias("n_items"))


def replay_requests(requests: DataFrame, live: DataFrame, limit: int = QUOTA_LIMIT, days: int = 30) -> DataFrame:
    """The status and the answer that each distinct request was owed at its own time.

    429 over the quota; on the item route 200 with ``quantity``, or 404 without
    a sale in the window; on the list route 200 with ``n_items``; otherwise 404.
    """
    allowed = request_quota(requests, limit).select("request_id", "allowed")
    decided = requests.select("request_id", "ts", "endpoint", item_path_id("path").alias("item_id")).join(allowed, "request_id").checkpoint()
    none = F.lit(None).cast("bigint")
    asks_item = F.col("allowed") & (F.col("endpoint") == "item") & F.col("item_id").isNotNull()
    asks_list = F.col("allowed") & (F.col("endpoint") == "itemlist")
    items = quantity_before(decided.where(asks_item), live, "ts", days)
    lists = points_before(decided.where(asks_list), live, "ts")
    others = decided.where(~asks_item & ~asks_list)
    return (
        items.select("request_id", F.when(F.col("quantity").isNull(), 404).otherwise(200).alias("status"), "quantity", none.alias("n_items"))
        .unionByName(lists.select("request_id", F.lit(200).alias("status"), none.alias("quantity"), "n_items"))
        .unionByName(others.select("request_id", F.when(F.col("allowed"), 404).otherwise(429).alias("status"), none.alias("quantity"), none.alias("n_items")))
    )


def incomplete_answers(lookups: DataFrame, landed: DataFrame, days: int = 30) -> DataFrame:
    """Lookups answered before all earlier sales had landed, with the answer then and the complete one.

    ``landed(item_id, sale_date, landed_at, quantity)`` holds the units of the
    landed files. A lookup counts sales of the days before its own, back to
    ``days`` x 24 hours before it. Units can only be missing from lookups between
    the end of their sale date and their landing, so each is compared with the
    lookups of those days alone, which are few unless a file is very late.
    """
    # Used three times; kept, so that the landed files are read only once.
    units = landed.groupBy("item_id", "sale_date", "landed_at").agg(F.sum("quantity").alias("quantity")).checkpoint()
    missing = units.select("item_id", "sale_date", "landed_at", "quantity", F.date_add("sale_date", 1).alias("_from"), utc_date("landed_at").alias("_to"))
    missing = missing.where("_from <= _to").select(F.col("item_id").alias("_item"), "sale_date", "landed_at", "quantity", F.explode(F.sequence("_from", "_to")).alias("_day"))
    asked = lookups.select("lookup_id", "item_id", "requested_at").withColumn("_low", F.timestamp_micros(F.unix_micros("requested_at") - F.lit(days * MICROS_PER_DAY)))
    late = asked.join(
        missing,
        (F.col("item_id") == F.col("_item"))
        & (utc_date("requested_at") == F.col("_day"))
        & (F.col("landed_at") > F.col("requested_at"))
        & (utc_midnight("sale_date") >= F.col("_low")),
    )
    misled = late.groupBy("lookup_id", "item_id", "requested_at", "_low").agg(F.sum("quantity").alias("_late"), F.max("landed_at").alias("complete_at"))

    sales = units.select("item_id", utc_midnight("sale_date").alias("time"), "quantity")
    last_month = sales.agg(F.max(_month(F.col("time")))).first()[0] or 0
    totals = monthly_running_totals(sales, last_month)
    ends = _add_totals(misled, totals, last_month, utc_midnight(utc_date("requested_at")), False, "_end")
    both = _add_totals(ends, totals, last_month, F.col("_low"), False, "_start")
    complete = (F.col("_end_units") - F.col("_start_units")).cast("bigint")
    answered = F.nullif(complete - F.col("_late"), F.lit(0)).cast("bigint")
    return both.select("lookup_id", "item_id", "requested_at", answered.alias("answered"), complete.alias("complete"), "complete_at")
