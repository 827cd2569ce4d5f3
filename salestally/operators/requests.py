"""Audits of the item API's request log and lookup table.

A request is a distinct ``request_id``: the log ships some rows twice and
copies are identical. Callers are keyed by their address trimmed and
lower-cased, so ``' 2001:DB8::1 '`` and ``2001:db8::1`` are one client; a
missing address is one NULL client. Minutes are whole UTC minutes of ``ts``.

The quota allows ``limit`` requests per client, route and minute. Requests
are partitioned by (client, route, minute), so a busy client is spread over
its minutes and one task holds at most one minute of one client's traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestally.functions.parsing import client_key, item_path_id
from salestally.functions.time import MICROS_PER_MINUTE, utc_date, utc_minute_start

QUOTA_LIMIT = 60


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id, with the normalised ``client`` key.

    Copies are identical in all columns, so they fall together by hashing, and
    filters on any column run before the shuffle.
    """
    return log.distinct().withColumn("client", client_key("client"))


def request_quota(requests: DataFrame, limit: int = QUOTA_LIMIT, salt_buckets: int = 64) -> DataFrame:
    """``allowed`` marks the first ``limit`` requests of each client, route and minute.

    Order within a minute is by ``ts`` then ``request_id``, so the result does
    not depend on the order rows were logged in.

    A single window over each (client, route, minute) would sort a hot
    group, such as a flood from one client, in one task. Instead:

    1. requests are salted into ``salt_buckets`` hash buckets of their id,
       and each bucket keeps its first ``limit`` requests of the group;
    2. the group's ``limit``-th request overall is among those survivors
       (at most ``limit x salt_buckets`` rows per group), so a window over
       them finds the cut-off;
    3. each request is compared with its group's cut-off through a join on
       the group key, which adaptive execution splits when a group is
       skewed. Groups with no cut-off have at most ``limit`` requests.
    """
    group = ["client", "endpoint", "minute"]
    keyed = requests.select("request_id", "client", "endpoint", "ts", utc_minute_start("ts").alias("minute"))
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy("ts", "request_id")
    survivors = (
        keyed.withColumn("_bucket", F.pmod(F.xxhash64("request_id"), F.lit(salt_buckets)))
        .withColumn("_rank", F.row_number().over(in_bucket))
        .where(F.col("_rank") <= limit)
    )
    in_group = Window.partitionBy(*group).orderBy("ts", "request_id")
    cutoffs = (
        survivors.withColumn("_position", F.row_number().over(in_group))
        .where(F.col("_position") == limit)
        .select(*[F.col(c).alias(f"_cut_{c}") for c in group], F.col("ts").alias("_cut_ts"), F.col("request_id").alias("_cut_id"))
    )
    same_group = F.col("client").eqNullSafe(F.col("_cut_client"))
    for c in group[1:]:
        same_group = same_group & (F.col(c) == F.col(f"_cut_{c}"))
    within = (
        F.col("_cut_ts").isNull()
        | (F.col("ts") < F.col("_cut_ts"))
        | ((F.col("ts") == F.col("_cut_ts")) & (F.col("request_id") <= F.col("_cut_id")))
    )
    return keyed.join(cutoffs, same_group, "left").select("request_id", within.alias("allowed"))


def minute_counts(requests: DataFrame) -> DataFrame:
    """Requests per (client, endpoint, UTC minute)."""
    return requests.groupBy("client", "endpoint", utc_minute_start("ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("n")
    )


def throttled_clients(requests: DataFrame, limit: int = QUOTA_LIMIT) -> DataFrame:
    """Clients over quota on a route: their requests, rejected requests and minutes over.

    In a minute with n requests exactly ``max(n - limit, 0)`` are rejected,
    so the counts come from per-minute aggregates without ranking rows.
    """
    over = F.greatest(F.col("n") - F.lit(limit), F.lit(0))
    return (
        minute_counts(requests)
        .groupBy("client", "endpoint")
        .agg(
            F.sum("n").cast("bigint").alias("n_requests"),
            F.sum(over).cast("bigint").alias("n_rejected"),
            F.count(F.when(F.col("n") > limit, F.lit(1))).alias("n_minutes_over"),
        )
        .where(F.col("n_rejected") > 0)
    )


def requests_per_endpoint_daily(requests: DataFrame) -> DataFrame:
    """Requests and distinct non-null clients per UTC day and route."""
    per_client = requests.groupBy(utc_date("ts").alias("day"), "endpoint", "client").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_client.groupBy("day", "endpoint").agg(
        F.sum("n").cast("bigint").alias("n_requests"),
        F.count("client").alias("n_clients"),
    )


def peak_minute_per_endpoint(requests: DataFrame) -> DataFrame:
    """The busiest UTC minute of each day and route; the earliest minute wins ties."""
    per_minute = requests.groupBy("endpoint", utc_minute_start("ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    best = F.max(F.struct(F.col("n_requests"), (-F.unix_micros("minute_start")).alias("neg")))
    return (
        per_minute.groupBy(utc_date("minute_start").alias("day"), "endpoint")
        .agg(best.alias("_best"))
        .select(
            "day",
            "endpoint",
            F.timestamp_micros(-F.col("_best.neg")).alias("minute_start"),
            F.col("_best.n_requests").alias("n_requests"),
        )
    )


def late_log_rows(requests: DataFrame, max_delay_minutes: int = 10) -> DataFrame:
    """Requests logged more than ``max_delay_minutes`` after they happened."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return requests.where(delay > F.lit(max_delay_minutes * MICROS_PER_MINUTE)).select(
        "request_id",
        "ts",
        "received_at",
        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def requested_items_from_paths(requests: DataFrame) -> DataFrame:
    """Items asked for on the item route, with their requests and distinct days."""
    per_day = (
        requests.where(F.col("endpoint") == F.lit("item"))
        .select(item_path_id("path").alias("item_id"), utc_date("ts").alias("day"))
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("n_requests"), F.count(F.lit(1)).alias("n_days")
    )


def lookup_demand(lookups: DataFrame) -> DataFrame:
    """Per looked-up item: lookups, distinct clients, first and last request."""
    per_client = lookups.groupBy("item_id", client_key("client").alias("client")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )
    return per_client.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("n_lookups"),
        F.count("client").alias("n_clients"),
        F.min("first_requested").alias("first_requested"),
        F.max("last_requested").alias("last_requested"),
    )


def client_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per client: a new one starts after more than ``gap_minutes`` of silence.

    Requests are bucketed per client into windows exactly ``gap_minutes``
    wide. Two requests in one bucket are less than the gap apart, so a
    session can only start at a bucket's first request, and only when the
    client's previous request (the last one of an earlier bucket) is more
    than the gap before it. The job therefore needs, per (client, bucket),
    just the first and last request and a count, all combined map-side,
    and then a window over each client's buckets, which is bounded by the
    time the client was active rather than by how many requests it sent.
    No request-level ordering happens, so a client sending a third of all
    traffic never has its requests sorted in one task.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    t = F.unix_micros("ts")
    buckets = (
        requests.where(F.col("client").isNotNull())
        .groupBy("client", F.floor(t / F.lit(gap)).alias("_bucket"))
        .agg(
            F.min("ts").alias("_first_ts"),
            F.max("ts").alias("_last_ts"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    by_client = Window.partitionBy("client").orderBy("_bucket")
    first = F.unix_micros("_first_ts")
    previous_last = F.lag(F.unix_micros("_last_ts")).over(by_client)
    starts = buckets.withColumn(
        "_start", F.when(previous_last.isNull() | (first - previous_last > F.lit(gap)), first)
    )
    sessions = starts.withColumn(
        "_session", F.max("_start").over(by_client.rowsBetween(Window.unboundedPreceding, 0))
    )
    return sessions.groupBy("client", "_session").agg(
        F.min("_first_ts").alias("session_start"),
        F.max("_last_ts").alias("session_end"),
        F.sum("_n").cast("bigint").alias("n_requests"),
    ).select("client", "session_start", "session_end", "n_requests")
