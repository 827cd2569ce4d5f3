"""Totals per item and day, month and year beside a store, for ranges that span years.

The totals of a store are a store themselves: the measurement names the period
and the time is its first day. They remember the version of the store they were
made from, so after any load only the days that changed are counted again, and
only the months and years around those days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.time import utc_date, utc_midnight
from salestally.operators import baskets, points
from salestally.plans import loads
from salestally.sources import store, tables

#: Each period after the one it is added up from.
PERIODS = ["day", "month", "year"]


def period_start(day: date, period: str) -> date:
    return {"day": day, "month": day.replace(day=1), "year": day.replace(month=1, day=1)}[period]


def _next_start(start: date, period: str) -> date:
    # No period is longer than 366 days; the next one begins on the first of its month or year.
    return period_start(start + timedelta(days={"day": 1, "month": 31, "year": 366}[period]), period)


def fewest_periods(start: date, end: date) -> list[tuple[str, date]]:
    """The fewest whole periods that cover the days from ``start`` to the day before ``end`` exactly once."""
    found = []
    while start < end:
        period = next(p for p in reversed(PERIODS) if period_start(start, p) == start and _next_start(start, p) <= end or p == "day")
        found.append((period, start))
        start = _next_start(start, period)
    return found


def _made_from(spark: SparkSession, totals_path: str) -> int:
    """The version of the store that the totals were last renewed from; 0 if there are none."""
    marks = tables.hadoop_path(spark, f"{totals_path}/_made_from/*")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((int(mark.getPath().getName()) for mark in found), default=0)


def renew_totals(spark: SparkSession, store_path: str, totals_path: str, measurement: str = baskets.LIVE_MEASUREMENT) -> list[date]:
    """Bring the totals up to date with the store; returns the days that were counted again.

    A run that stops half-way counts its days again next time. Each kind of
    store content, such as tags that differ in blanks, counts as in reports.
    """
    version, days = store.changed_days(spark, store_path, measurement, _made_from(spark, totals_path))
    if days:
        changed = points.live_points(store.read_days(spark, store_path, [(measurement, day) for day in days]), measurement)
        for period, smaller in zip(PERIODS, [None, *PERIODS], strict=False):
            starts = sorted({period_start(day, period) for day in days})
            if smaller is None:
                rows = changed.select("item_id", utc_date("time").alias("start"), "quantity")
            else:
                parts = [(smaller, s) for start in starts for s in _starts_within(start, period, smaller)]
                rows = store.read_days(spark, totals_path, parts).select(F.col("item").cast("bigint").alias("item_id"), F.trunc(utc_date("time"), period).alias("start"), "quantity")
            added = rows.groupBy("item_id", "start").agg(F.sum("quantity").cast("bigint").alias("quantity"))
            as_points = added.select(F.lit(period).alias("measurement"), F.col("item_id").cast("string").alias("item"), utc_midnight("start").alias("time"), "quantity")
            store.replace_days(as_points, totals_path, [(period, start) for start in starts])
    mark = tables.hadoop_path(spark, f"{totals_path}/_made_from/{version}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()
    return days


def _starts_within(start: date, period: str, smaller: str) -> list[date]:
    end, found = _next_start(start, period), []
    while start < end:
        found.append(start)
        start = _next_start(start, smaller)
    return found


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """All totals: ``item_id, period, period_start, quantity``."""
    rows = store.read_store(spark, totals_path)
    return rows.select(F.col("item").cast("bigint").alias("item_id"), F.col("measurement").alias("period"), utc_date("time").alias("period_start"), "quantity")


def quantity_between_days(spark: SparkSession, totals_path: str, start: date, end: date) -> DataFrame:
    """Units per item from ``start`` to the day before ``end``, read from the fewest totals."""
    rows = store.read_days(spark, totals_path, fewest_periods(start, end))
    return points.item_totals(rows.select(F.col("item").cast("bigint").alias("item_id"), "quantity"))


def maintain_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make the totals of a copy of the stored points, load all landed lines into it and bring the totals up to date."""
    work = tables.new_work_dir(spark, "period-totals")
    store_path, totals_path = f"{work}/store", f"{work}/totals"
    loads.start_store(spark, tables.stored_points(spark, tables_dir), store_path)
    renew_totals(spark, store_path, totals_path)
    loads.load_lines(spark, tables.basket_lines(spark, tables_dir), store_path, f"{work}/quarantine")
    renew_totals(spark, store_path, totals_path)
    return read_totals(spark, totals_path)
