"""Ready-made reports over a folder of the service's tables.

Each function takes a SparkSession and the folder holding ``basket_lines``,
``stored_points``, ``item_catalog``, ``item_lookups`` and ``request_log`` as
Parquet, and returns a lazy DataFrame. Parameters default to the reporting
instant :data:`DEFAULT_AS_OF`; pass ``as_of`` (and the other keywords) to
report on another moment.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.time import utc_date, utc_midnight
from salestally.operators import baskets, customers, itemsets, lookups, points, prices, requests, series, sketches
from salestally.sources import tables

# The instant the bundled reports are evaluated at.
DEFAULT_AS_OF = datetime(2024, 12, 24, 12, 0, tzinfo=timezone.utc)
# Calendar covered by the daily basket feeds.
FEED_FIRST_DAY = date(2023, 1, 1)
FEED_LAST_DAY = date(2024, 12, 31)
STORE_FIRST_DAY = date(2022, 7, 1)


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.live_points(tables.stored_points(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.classify(spark, tables.basket_lines(spark, tables_dir))


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.extract_transactions(spark, tables.basket_lines(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.daily_item_counts(_transactions(spark, tables_dir))


# ---------------------------------------------------------------- basket files


def extract_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable basket line: file, sale date from the file name, customer, products."""
    return _transactions(spark, tables_dir)


def daily_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per item and sale date over all accepted lines."""
    return _daily(spark, tables_dir)


def points_as_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts as nested time-series records (measurement, tags, time, fields)."""
    return baskets.to_records(_daily(spark, tables_dir))


def load_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: date, landing time, lines accepted and rejected, units added."""
    return baskets.load_file_report(_classified(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed on or after the second day after their sale date."""
    files = baskets.landed_files(tables.basket_lines(spark, tables_dir))
    # A bad name gives a NULL date and so a NULL deadline, which no file meets.
    deadline = utc_midnight(F.date_add("sale_date", 2))
    return files.where(F.col("landed_at") >= deadline).select(
        "source_file",
        "sale_date",
        "landed_at",
        (F.datediff(utc_date("landed_at"), F.col("sale_date")) - 1).cast("int").alias("days_late"),
    )


def late_units_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date, the accepted units and the part of them that arrived in late files."""
    return baskets.late_units_by_day(_classified(spark, tables_dir))


def missing_daily_files(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = FEED_FIRST_DAY,
    last_day: date = FEED_LAST_DAY,
) -> DataFrame:
    """Per feed, the days in the range for which no correctly named file landed.

    Each feed's delivered days are gathered into one set (at most one entry
    per calendar day) and subtracted from the generated calendar, so no
    feed-by-calendar product is ever materialised.
    """
    files = baskets.landed_files(tables.basket_lines(spark, tables_dir))
    # Using the per-file line count keeps the grouping by file: were it a
    # bare distinct, the optimizer would drop it under collect_set and parse
    # the name of every line instead of every file.
    in_range = (F.col("d") >= F.lit(first_day)) & (F.col("d") <= F.lit(last_day)) & (F.col("n_lines") > 0)
    delivered = (
        files.select("feed", F.col("sale_date").alias("d"), "n_lines")
        .groupBy("feed")
        .agg(F.collect_set(F.when(in_range, F.col("d"))).alias("_have"))
    )
    calendar = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    return delivered.select("feed", F.explode(F.array_except(calendar, F.col("_have"))).alias("sale_date"))


def basket_size_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_size_by_day(_transactions(spark, tables_dir))


def units_by_feed_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.units_by_feed_and_day(_transactions(spark, tables_dir))


def units_by_item_type_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product type and sale date; units are counted per item before the catalog join."""
    daily = _daily(spark, tables_dir)
    typed = points.typed_totals(daily, tables.item_catalog(spark, tables_dir))
    return typed.groupBy("sale_date", "item_type").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def item_pair_counts(spark: SparkSession, tables_dir: str, min_baskets: int = 20) -> DataFrame:
    return itemsets.item_pair_counts(_transactions(spark, tables_dir), min_baskets)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_share: float = 0.005) -> DataFrame:
    return itemsets.frequent_itemsets(_transactions(spark, tables_dir), min_share)


def repeat_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month: customers, repeat customers (two or more sale dates) and their share of units."""
    return baskets.repeat_customers_by_month(_transactions(spark, tables_dir))


def item_type_mix_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per delivering feed and product type; items are counted per feed before the catalog join."""
    per_item = baskets.units_by_feed_and_item(_transactions(spark, tables_dir))
    typed = points.typed_totals(per_item, tables.item_catalog(spark, tables_dir))
    return typed.groupBy("feed", "item_type").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def approx_distinct_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_per_day(_transactions(spark, tables_dir))


def approx_heavy_items(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    return sketches.heavy_items(baskets.explode_units(_transactions(spark, tables_dir)), min_share)


def approx_basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_basket_size_quantiles(_transactions(spark, tables_dir))


# ---------------------------------------------------------------- points store


def scan_measurement(spark: SparkSession, tables_dir: str, measurement: str = "sales_api") -> DataFrame:
    """Every point of one measurement, unchanged."""
    return tables.stored_points(spark, tables_dir).where(F.col("measurement") == F.lit(measurement))


def count_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    from salestally.sources.store import count_points as _count

    return _count(tables.stored_points(spark, tables_dir))


def store_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per measurement: stored points, the latest point and the days since it, to spot a stalled loader."""
    return points.store_freshness(tables.stored_points(spark, tables_dir), as_of)


def invalid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.invalid_points(tables.stored_points(spark, tables_dir))


def quantity_last_n_days(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, n: int = 30) -> DataFrame:
    return points.quantity_last_n_days(_live(spark, tables_dir), as_of, n)


def quantity_last_n_months(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    return points.quantity_last_n_months(_live(spark, tables_dir), as_of, n)


def quantity_last_n_years(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, n: int = 1) -> DataFrame:
    return points.quantity_last_n_years(_live(spark, tables_dir), as_of, n)


def quantity_between(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
    end: datetime = datetime(2024, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    return points.quantity_between(_live(spark, tables_dir), start, end)


def best_selling_item(spark: SparkSession, tables_dir: str) -> int:
    """The item with the most units over all live points (smallest id on ties)."""
    top = (
        points.item_totals(_live(spark, tables_dir))
        .orderBy(F.col("quantity").desc(), F.col("item_id"))
        .select("item_id")
        .first()
    )
    return int(top["item_id"]) if top is not None else 0


def item_quantity(
    spark: SparkSession, tables_dir: str, item_id: int | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One item's 30-day units, no row when it has none; defaults to the best-selling item."""
    if item_id is None:
        item_id = best_selling_item(spark, tables_dir)
    return points.item_quantity(_live(spark, tables_dir), item_id, as_of)


def item_status(
    spark: SparkSession, tables_dir: str, item_id: int | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One item's 30-day units with a found flag; defaults to the best-selling item."""
    if item_id is None:
        item_id = best_selling_item(spark, tables_dir)
    return points.item_status(_live(spark, tables_dir), item_id, as_of)


def item_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.item_list(_live(spark, tables_dir))


def items_sold(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return points.distinct_items(points.trailing_days(_live(spark, tables_dir), as_of, days))


def items_ever_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.distinct_items(_live(spark, tables_dir))


def item_lookup_batch(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    totals = points.quantity_last_n_days(_live(spark, tables_dir), as_of, 30)
    return points.item_lookup_batch(tables.item_lookups(spark, tables_dir), totals)


def item_lookup_at_request_time(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return lookups.quantity_at_request_time(tables.item_lookups(spark, tables_dir), _live(spark, tables_dir), days)


def lookup_hit_rate_by_day(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per day, the share of item lookups that found units in the 30 days before the request."""
    return points.lookup_hit_rate_by_day(item_lookup_at_request_time(spark, tables_dir, days))


def item_price_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, price and revenue of every item on every day it sold."""
    return prices.item_price_revenue(points.item_day_totals(_live(spark, tables_dir)), tables.item_prices(spark, tables_dir))


def price_change_effect(
    spark: SparkSession, tables_dir: str, first_day: date = STORE_FIRST_DAY, last_day: date = FEED_LAST_DAY
) -> DataFrame:
    """Mean daily units before and after each price change, over the days that the store covers."""
    daily = points.item_day_totals(points.on_days(_live(spark, tables_dir), first_day, last_day))
    return prices.price_change_effect(daily, tables.item_prices(spark, tables_dir), first_day, last_day)


def _type_totals(spark: SparkSession, tables_dir: str, totals: DataFrame) -> DataFrame:
    return points.quantity_by_item_type(totals, tables.item_catalog(spark, tables_dir))


def quantity_by_item_type(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    totals = points.quantity_last_n_days(_live(spark, tables_dir), as_of, 30)
    return _type_totals(spark, tables_dir, totals)


def quantity_by_item_type_between(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
    end: datetime = datetime(2024, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    totals = points.quantity_between(_live(spark, tables_dir), start, end)
    return _type_totals(spark, tables_dir, totals)


def quantity_share_by_item_type(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return points.with_share(quantity_by_item_type(spark, tables_dir, as_of))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.daily_totals(_live(spark, tables_dir))


def monthly_quantity_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.monthly_quantity_by_item(_live(spark, tables_dir))


def weekly_quantity_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.weekly_quantity_by_item_type(_live(spark, tables_dir), tables.item_catalog(spark, tables_dir))


def daily_quantity_series(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date(2024, 11, 25),
    last_day: date = date(2024, 12, 24),
) -> DataFrame:
    """Gap-filled daily units for every item selling in the date range."""
    daily = points.item_day_totals(points.on_days(_live(spark, tables_dir), first_day, last_day))
    return series.gap_filled_series(daily, first_day, last_day)


def top_items_last_n_days(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    totals = points.quantity_last_n_days(_live(spark, tables_dir), as_of, 30)
    return points.top_k_with_ties(totals, k, "quantity").select(
        "item_id", "quantity", F.col("rank").cast("int").alias("rank")
    )


def top_items_per_item_type(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    totals = points.quantity_last_n_days(_live(spark, tables_dir), as_of, 30)
    typed = points.typed_totals(totals, tables.item_catalog(spark, tables_dir))
    return points.top_k_with_ties(typed, k, "quantity", ["item_type"]).select(
        "item_type", "item_id", "quantity", F.col("rank").cast("int").alias("rank")
    )


def item_sales_trend(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return points.item_sales_trend(_live(spark, tables_dir), as_of, 30)


def rolling_7_day_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.rolling_quantity(points.item_day_totals(_live(spark, tables_dir)), 7)


def cumulative_quantity_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.cumulative_quantity(points.item_day_totals(_live(spark, tables_dir)))


def item_first_last_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.item_first_last_sale(_live(spark, tables_dir))


def stale_catalog_items(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return points.stale_catalog_items(_live(spark, tables_dir), tables.item_catalog(spark, tables_dir), as_of, 90)


def unknown_sold_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.unknown_sold_items(_live(spark, tables_dir), tables.item_catalog(spark, tables_dir))


def new_items_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.new_items_by_month(_live(spark, tables_dir))


def sales_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.longest_streaks(points.item_day_totals(_live(spark, tables_dir)))


def sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.sales_anomalies(points.item_day_totals(_live(spark, tables_dir)))


def item_demand_forecast(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, horizon: int = 14
) -> DataFrame:
    """Forecast each item's daily units for ``horizon`` days from ``as_of``'s UTC day on.

    History is the live points of the complete UTC days before that day;
    later points are not used.
    """
    from datetime import timedelta

    from salestally.operators.forecast import demand_forecast

    last_day = as_of.astimezone(timezone.utc).date() - timedelta(days=1)
    daily = points.item_day_totals(_live(spark, tables_dir)).where(F.col("day") <= F.lit(last_day))
    return demand_forecast(daily, tables.item_catalog(spark, tables_dir), last_day, horizon)


def item_clusters_by_weekly_profile(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Group items whose share of units per weekday looks alike (k-means over 7-day profiles)."""
    from salestally.operators.profiles import cluster_profiles, weekly_profiles

    return cluster_profiles(weekly_profiles(points.item_day_totals(_live(spark, tables_dir))), k)


def load_vs_store_diff(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = FEED_FIRST_DAY,
    last_day: date = FEED_LAST_DAY,
) -> DataFrame:
    """Item-days where the basket files and the live store disagree on units."""

    def in_range(c: str):
        return (F.col(c) >= F.lit(first_day)) & (F.col(c) <= F.lit(last_day))

    loaded = _daily(spark, tables_dir).where(in_range("sale_date")).select(
        "item_id", F.col("sale_date").alias("day"), F.col("quantity").alias("loaded")
    )
    stored = (
        points.item_day_totals(points.on_days(_live(spark, tables_dir), first_day, last_day))
        .select("item_id", "day", F.col("quantity").alias("stored"))
    )
    both = loaded.join(stored, ["item_id", "day"], "full_outer").select(
        "item_id",
        "day",
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
    )
    return both.where(F.col("loaded") != F.col("stored"))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's last sale, baskets and spending, each scored from 1 to 5 against all others."""
    # Visits, units and prices each go through the baskets; kept, so that the lines are parsed only once.
    path = f"{tables.new_work_dir(spark, 'customer-scores')}/baskets"
    _transactions(spark, tables_dir).select("sale_date", "customer_id", "products").write.parquet(path)
    return customers.rfm_scores(customers.customer_values(spark.read.parquet(path), tables.item_prices(spark, tables_dir)))


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated weekly, monthly and yearly active customers at every sale date, from summaries of each date."""
    path = f"{tables.new_work_dir(spark, 'active-customers')}/daily"
    sketches.store_daily_customers(_transactions(spark, tables_dir), path)
    return sketches.active_customers(spark.read.parquet(path))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the customers won in each month still buy in later months, and how much."""
    return customers.customer_retention(_transactions(spark, tables_dir))


def incomplete_answers(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Item lookups answered while earlier sales had not landed yet, with the answer then and the complete one."""
    accepted = baskets.accepted(_classified(spark, tables_dir))
    units = accepted.select(F.explode("products").alias("item_id"), "sale_date", "landed_at", F.lit(1).alias("quantity"))
    return lookups.incomplete_answers(tables.item_lookups(spark, tables_dir), units, days)


def recommend_items(spark: SparkSession, tables_dir: str, as_of: date = date(2024, 12, 1), k: int = 10) -> DataFrame:
    """Ten items for every customer who bought before ``as_of``, none of them bought so far."""
    known = _transactions(spark, tables_dir).where(F.col("sale_date") < F.lit(as_of))
    return customers.recommend_items(known, k)


# ---------------------------------------------------------------- request log


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.distinct_requests(tables.request_log(spark, tables_dir))


def request_quota(spark: SparkSession, tables_dir: str, limit: int = requests.QUOTA_LIMIT) -> DataFrame:
    return requests.request_quota(_requests(spark, tables_dir), limit)


def replay_api_requests(spark: SparkSession, tables_dir: str, limit: int = requests.QUOTA_LIMIT, days: int = 30) -> DataFrame:
    """The status and answer that the service owed each logged request, quota included."""
    return lookups.replay_requests(_requests(spark, tables_dir), _live(spark, tables_dir), limit, days)


def throttled_clients(spark: SparkSession, tables_dir: str, limit: int = requests.QUOTA_LIMIT) -> DataFrame:
    return requests.throttled_clients(_requests(spark, tables_dir), limit)


def requests_per_endpoint_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.requests_per_endpoint_daily(_requests(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return requests.client_sessions(_requests(spark, tables_dir), gap_minutes)


def peak_minute_per_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.peak_minute_per_endpoint(_requests(spark, tables_dir))


def lookup_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.lookup_demand(tables.item_lookups(spark, tables_dir))


def requested_items_from_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.requested_items_from_paths(_requests(spark, tables_dir))


def late_log_rows(spark: SparkSession, tables_dir: str, max_delay_minutes: int = 10) -> DataFrame:
    return requests.late_log_rows(_requests(spark, tables_dir), max_delay_minutes)


def approx_distinct_clients_per_endpoint_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = tables.request_log(spark, tables_dir)
    return sketches.approx_distinct_clients_per_endpoint_day(log)
