"""Taking the identity of former customers out of landed basket files.

Sales figures need the products of a basket, not who bought them. Once a
customer has not bought for a year, their baskets keep the products alone, and
lines that could not be read are blanked if they name the customer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.parsing import read_basket_lines
from salestally.plans import loads
from salestally.sources import tables

#: Customers whose last basket is dated before this day have expired.
DEFAULT_BEFORE = date(2023, 12, 24)


def _trace_key() -> Column:
    """What a parsed line may identify a customer by: the customer's id, or an unreadable line's whole text."""
    unreadable = F.col("fault").isNotNull() & F.col("value").rlike("[0-9]")
    return F.when(unreadable, F.concat(F.lit("text "), F.col("value"))).otherwise(F.col("customer_id").cast("string"))


def expired_traces(spark: SparkSession, lines: DataFrame, before: date, quarantined: DataFrame | None = None) -> DataFrame:
    """One ``trace`` for each expired customer, and for each unreadable text that names one.

    A customer expires if all of their accepted baskets are dated before
    ``before``. A text names a customer if the digits of the id stand in it with no
    other digit beside them. Lines are reduced to one row per customer and
    unreadable text before anything is compared.
    """
    parsed = read_basket_lines(spark, lines).select(_trace_key().alias("trace"), "value", "fault", "sale_date")
    if quarantined is not None:
        rejected = read_basket_lines(spark, quarantined).where("fault is not null")
        parsed = parsed.unionByName(rejected.select(_trace_key().alias("trace"), "value", "fault", F.lit(None).cast("date").alias("sale_date")))
    unreadable = F.col("fault").isNotNull()
    traces = parsed.where("trace is not null").groupBy("trace", F.when(unreadable, F.col("value")).alias("text"))
    traces = traces.agg(F.max("sale_date").alias("last_day")).checkpoint()
    expired = traces.where(F.col("text").isNull() & (F.col("last_day") < F.lit(before))).select("trace")
    numbers = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit("([0-9]+)"), F.lit(1))))
    named = traces.where("text is not null").select("trace", numbers.alias("digits"))
    named = named.join(expired.select(F.ltrim(F.col("trace"), F.lit("-")).alias("digits")), "digits", "left_semi")
    return expired.unionByName(named.select("trace").distinct())


def without_traces(spark: SparkSession, lines: DataFrame, traces: DataFrame) -> DataFrame:
    """``lines`` with the same rows and columns, but without the identities in ``traces``.

    A basket of an expired customer keeps its products in their order and loses
    all other keys, since those may identify as well. A text that names one
    becomes empty. All other lines stay as they are.
    """
    numbers = F.array_join(F.col("products").cast("array<string>"), ",")
    cleaned = F.when(F.col("fault").isNull(), F.concat(F.lit('{"products":['), numbers, F.lit("]}"))).otherwise("")
    value = F.when(F.col("_expired"), cleaned).otherwise(F.col("value")).alias("value")
    marked = read_basket_lines(spark, lines).withColumn("trace", _trace_key())
    marked = marked.join(traces.select("trace", F.lit(True).alias("_expired")), "trace", "left")
    return marked.select(*[value if c == "value" else c for c in lines.columns])


def expire_customers(spark: SparkSession, lines: DataFrame, quarantined: DataFrame, path: str, before: date = DEFAULT_BEFORE) -> None:
    """Write landed lines and a quarantine without expired customers to ``<path>/lines`` and ``<path>/quarantine``.

    These tables take the place of the old ones. The library deletes no input, so
    remove the old files once both are written; until then they still name the
    customers. Running it again on the result changes nothing, and loads and reports
    give the same figures from it.
    """
    traces = expired_traces(spark, lines, before, quarantined).checkpoint()
    without_traces(spark, lines, traces).write.parquet(f"{path}/lines")
    without_traces(spark, quarantined, traces).write.parquet(f"{path}/quarantine")


def expire_customer_ids(spark: SparkSession, tables_dir: str, before: date = DEFAULT_BEFORE) -> DataFrame:
    """All landed basket lines, and their quarantine, rewritten without customers who last bought before a day."""
    path = tables.new_work_dir(spark, "identities")
    expire_customers(spark, tables.basket_lines(spark, tables_dir), loads.reject_transactions(spark, tables_dir), path, before)
    return spark.read.parquet(f"{path}/lines")
