"""What customers bought, how much they are worth and what they may like next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestally.operators.prices import with_latest

#: Ranges that the values of a measure are dealt into when they are ranked.
RANGES = 200
SCORES = 5


def customer_values(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Per customer with a non-empty basket: ``last_sale``, ``n_baskets`` and ``spend_cents``; units without a price add 0.

    Prices are looked up once per item and day, not once per unit.
    """
    baskets = transactions.where(F.col("customer_id").isNotNull() & (F.size("products") > 0))
    visits = baskets.groupBy("customer_id").agg(F.max("sale_date").alias("last_sale"), F.count(F.lit(1)).alias("n_baskets"))
    units = baskets.select("customer_id", F.col("sale_date").alias("day"), F.explode("products").alias("item_id"))
    units = units.groupBy("customer_id", "item_id", "day").agg(F.count(F.lit(1)).alias("n"))
    priced = with_latest(units.select("item_id", "day").distinct(), prices.select("item_id", "valid_from", "price_cents")).where("price_cents is not null")
    spent = units.join(priced, ["item_id", "day"]).groupBy("customer_id").agg(F.sum(F.col("n") * F.col("price_cents")).alias("spend_cents"))
    return visits.join(spent, "customer_id", "left").select("customer_id", "last_sale", "n_baskets", F.coalesce("spend_cents", F.lit(0)).cast("bigint").alias("spend_cents"))


def score_bounds(values: DataFrame, column: str, scores: int = SCORES) -> list[int]:
    """The smallest value that earns each score from 2 to ``scores``, or fewer if none earns the highest.

    A value's score is 1 + the whole part of ``scores`` x L / N, where L of N rows
    have a smaller value. Rows are counted per value, and values are ranked in
    ranges that start where the ones before end, so no task sorts them all.
    """
    counts = values.groupBy(F.col(column).cast("bigint").alias("value")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    cuts = sorted(set(counts.approxQuantile("value", [i / RANGES for i in range(1, RANGES)], 0.5 / RANGES)))
    place = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut <= F.col("value")))
    dealt = counts.withColumn("range", place)
    ranges = dealt.groupBy("range").agg(F.sum("n").alias("in_range"))
    order = Window.orderBy("range")
    ranges = ranges.select("range", (F.sum("in_range").over(order) - F.col("in_range")).alias("earlier"), F.sum("in_range").over(Window.partitionBy()).alias("total"))
    smaller = F.sum("n").over(Window.partitionBy("range").orderBy("value")) - F.col("n")
    ranked = dealt.withColumn("smaller", smaller).join(ranges, "range")
    found = ranked.select("value", F.expr(f"1 + ({scores} * (earlier + smaller)) div total").alias("score"))
    least = found.agg(*[F.min(F.when(F.col("score") >= s, F.col("value"))) for s in range(2, scores + 1)]).first()
    return [value for value in least if value is not None]


def _score(value: Column, bounds: list[int]) -> Column:
    return sum((F.when(value.cast("bigint") >= F.lit(bound), 1).otherwise(0) for bound in bounds), F.lit(1)).cast("int")


def rfm_scores(values: DataFrame) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score`` from 1 to 5 to the result of :func:`customer_values`."""
    values = values.withColumn("_last", F.unix_date("last_sale")).checkpoint()
    scores = {name: _score(F.col(column), score_bounds(values, column)) for name, column in (("r_score", "_last"), ("f_score", "n_baskets"), ("m_score", "spend_cents"))}
    return values.withColumns(scores).drop("_last")


#: Customers are grouped by what they buy; their group's sales count for this share of an item's score, all sales for the rest.
GROUPS, FEATURES, OWN_SHARE = 8, 64, 0.2


#: Of each group's best items, so many are sent to all tasks. Only customers with more items need the others.
BEST = 1000


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each customer's units by place into a vector of length 1."""
    for batch in batches:
        units = batch.column(1)
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(units).to_numpy(zero_copy_only=False))
        place, n = (x.to_numpy() for x in units.flatten().flatten())
        vectors = np.zeros((len(batch), FEATURES))
        vectors[row, place] = n
        vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        offsets = pa.array(np.arange(len(batch) + 1) * FEATURES, pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel()))], ["customer_id", "parts"])


def customer_groups(bought: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Give each customer of ``bought(customer_id, item_id, n)`` a ``segment`` of customers who buy alike.

    K-means over the customer's units per hashed item, so every customer is a vector of the same small size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    place = F.pmod(F.xxhash64("item_id"), F.lit(FEATURES)).cast("int")
    units = bought.groupBy("customer_id", place.alias("place")).agg(F.sum("n").alias("n"))
    by_place = units.groupBy("customer_id").agg(F.collect_list(F.struct("place", "n")).alias("units"))
    vectors = by_place.mapInArrow(_unit_vectors, "customer_id BIGINT, parts ARRAY<DOUBLE>").select("customer_id", array_to_vector("parts").alias("features")).checkpoint()
    if vectors.isEmpty():
        return vectors.select("customer_id", F.lit(0).alias("segment"))
    model = KMeans(k=groups, seed=1, maxIter=10, predictionCol="segment").fit(vectors)
    return model.transform(vectors).select("customer_id", "segment")


def ranked_items(bought: DataFrame, segments: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``segment, place, item_id``: for each group of customers all items from the best on.

    Items are dealt out by ranges of their score and numbered within them, so no task sorts them all.
    """
    everywhere = bought.groupBy("item_id").agg(F.sum("n").alias("n")).select("item_id", F.col("n").alias("all"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("segment"))
    own = bought.join(segments, "customer_id").groupBy("segment", "item_id").agg(F.sum("n").alias("own"))
    sizes = own.groupBy("segment").agg(F.sum("own").alias("own_total"))
    total = bought.agg(F.sum("n")).first()[0] or 1
    share = OWN_SHARE * F.coalesce("own", F.lit(0)) / F.col("own_total") + (1 - OWN_SHARE) * F.col("all") / total
    scored = everywhere.join(own, ["segment", "item_id"], "left").join(sizes, "segment").select("segment", "item_id", share.alias("score"))
    order = [F.desc("score"), F.asc("item_id")]
    dealt = scored.repartitionByRange(F.asc("segment"), *order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("segment").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("segment", "range").agg(F.count(F.lit(1)).alias("n")).select("segment", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = dealt.withColumn("within", F.row_number().over(Window.partitionBy("segment", "range").orderBy(*order)))
    return within.join(earlier, ["segment", "range"]).select("segment", (F.col("earlier") + F.col("within")).alias("place"), "item_id")


def recommend_items(transactions: DataFrame, k: int = 10, groups: int = GROUPS, best: int = BEST) -> DataFrame:
    """The ``k`` best items for every customer that none of the customer's baskets holds: ``customer_id, rank, item_id``.

    An item's score mixes its share of all units with its share among customers
    who buy alike. Of a customer's best b + k items, at most the b bought ones
    drop out, so no more are looked at, and nobody goes short while items are left.
    For most customers these are among their group's ``best`` items, which every task has at hand.
    """
    units = transactions.where("customer_id is not null").select("customer_id", F.explode("products").alias("item_id"))
    bought = units.groupBy("customer_id", "item_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    segments = customer_groups(bought, groups).checkpoint()
    ranked = ranked_items(bought, segments, groups).checkpoint()
    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("b")).join(segments, "customer_id").checkpoint()

    few, many = customers.where(F.col("b") + k <= best), customers.where(F.col("b") + k > best)
    top = F.broadcast(ranked.where(F.col("place") <= best))
    taken = bought.select("customer_id", "item_id").join(few, "customer_id").join(top, ["segment", "item_id"]).where(F.col("place") <= F.col("b") + k)
    taken = taken.groupBy("customer_id").agg(F.collect_list("place").alias("taken"))
    places = F.sequence(F.lit(1).cast("bigint"), F.coalesce(F.size("taken"), F.lit(0)).cast("bigint") + k)
    free = F.slice(F.array_except(places, F.coalesce("taken", F.array().cast("array<bigint>"))), 1, k)
    offered = few.join(taken, "customer_id", "left").select("customer_id", "segment", F.posexplode(free).alias("rank", "place"))
    for_few = offered.join(top, ["segment", "place"]).select("customer_id", (F.col("rank") + 1).alias("rank"), "item_id")

    looked_at = many.select("customer_id", "segment", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("b") + k)).alias("place"))
    new = looked_at.join(ranked, ["segment", "place"]).join(bought.select("customer_id", "item_id"), ["customer_id", "item_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return for_few.unionByName(new.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_id", "rank", "item_id"))


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Per month of a customer's first basket and month since: how many of them bought, their share and their units.

    Returns ``cohort, months_later, n_customers, share, n_units``. Baskets are
    combined per customer and month first, so a customer has no more rows than the calendar has months.
    """
    baskets = transactions.where(F.col("customer_id").isNotNull() & (F.size("products") > 0))
    months = baskets.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum(F.size("products")).alias("units"))
    placed = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = placed.groupBy("cohort", later).agg(F.count(F.lit(1)).alias("n_customers"), F.sum("units").cast("bigint").alias("n_units"))
    # In its first month, every customer of a cohort has bought.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_later", "n_customers", (F.col("n_customers").cast("double") / size).alias("share"), "n_units")
