"""Live quota counters and decisions over the request log, with Structured Streaming.

The log is read as a stream of Parquet files in shipping order. For each
client (trimmed, lower-cased), route and whole UTC minute the job counts
distinct requests and the excess over the quota.

* A request shipped more than ``max_delay_minutes`` after it happened is
  too late and is dropped by an explicit per-row test on its two
  timestamps, so the rule is exact and does not depend on batch timing.
* The watermark on ``ts`` trails the newest request by slightly more than
  that delay. Rows are shipped in order, so any row that passes the
  lateness test is still ahead of the watermark; the watermark only lets
  Spark drop state for minutes that can no longer change.
* ``dropDuplicatesWithinWatermark`` counts a request shipped twice once.
* Counts are emitted in update mode through ``foreachBatch`` and appended
  to a table of updates, one partition per micro-batch; a key's current
  count is the largest one emitted for it, so a replayed batch that
  appends its counts again changes nothing.

Progress, the deduplication state and the window counts live in the
checkpoint, so a stopped job resumes without counting anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salestally.functions.parsing import client_key
from salestally.functions.time import MICROS_PER_MINUTE
from salestally.operators.requests import QUOTA_LIMIT
from salestally.schemas import REQUEST_LOG
from salestally.sources.files import files_limit
from salestally.sources.tables import read_folders

#: Requests are decided in this many groups.
GROUPS = 512

_UPDATES_SCHEMA = "client STRING, endpoint STRING, window_start TIMESTAMP, n_requests BIGINT, batch_id BIGINT"


def timely_requests(log: DataFrame, max_delay_minutes: int = 10) -> DataFrame:
    """The log's distinct requests that were shipped in time, as a stream with a watermark on ``ts``."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    timely = log.where(delay <= F.lit(max_delay_minutes * MICROS_PER_MINUTE))
    return timely.withWatermark("ts", f"{max_delay_minutes + 1} minutes").dropDuplicatesWithinWatermark(["request_id"])


def quota_counts(log: DataFrame, max_delay_minutes: int = 10) -> DataFrame:
    """Streaming counts of distinct, timely requests per (client, endpoint, minute)."""
    return timely_requests(log, max_delay_minutes).groupBy(
        client_key("client").alias("client"), "endpoint", F.window("ts", "1 minute").alias("w")
    ).agg(F.count(F.lit(1)).alias("n_requests"))


def _write_updates(batch: DataFrame, batch_id: int, updates_path: str) -> None:
    (
        batch.select(
            "client",
            "endpoint",
            F.col("w.start").alias("window_start"),
            "n_requests",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        .write.mode("append")
        .partitionBy("batch_id")
        .parquet(updates_path)
    )


def quota_decisions(log: DataFrame, limit: int = QUOTA_LIMIT, max_delay_minutes: int = 10) -> DataFrame:
    """``request_id, allowed`` for each distinct, timely request, decided in the batch that brings it.

    Of each client, route and UTC minute of ``ts``, the first ``limit`` requests in
    order of ``received_at`` and ``request_id`` are allowed. Only their number is
    kept, so a decision never changes. It is forgotten once no timely request of
    the minute can be shipped any more.

    Most minutes of a client have few requests, so many of them are decided
    together: clients, routes and minutes are dealt into ``GROUPS`` groups, each with one state.
    """
    minute = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_MINUTE))
    key = ["client", "endpoint", "minute"]

    def decide(_: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(["received", "request_id"])
        kept = pd.DataFrame(dict(zip([*key, "used"], state.get if state.exists else [[]] * 4, strict=True)))
        kept = kept.astype({"client": object, "endpoint": object, "minute": "int64", "used": "int64"})
        # Earlier requests stand before the new ones as one row each; a null client is a client like any other.
        both = pd.concat([kept.assign(n=kept["used"]), rows[[*key, "request_id"]].assign(n=1)], ignore_index=True)
        both["n"] = both.groupby(key, dropna=False, sort=False)["n"].cumsum()
        allowed = both["n"].to_numpy()[len(kept) :] <= limit

        oldest = rows["received"].iloc[-1] // MICROS_PER_MINUTE - max_delay_minutes
        last = both[both["minute"] >= oldest].drop_duplicates(key, keep="last")
        clients = [None if pd.isna(c) else c for c in last["client"]]
        state.update((clients, last["endpoint"].tolist(), last["minute"].tolist(), last["n"].clip(upper=limit).tolist()))
        # The time-out must lie ahead of the watermark.
        state.setTimeoutTimestamp(max((int(both["minute"].max()) + 1) * 60_000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"request_id": rows["request_id"].to_numpy(), "allowed": allowed})

    rows = timely_requests(log, max_delay_minutes).select(
        client_key("client").alias("client"), "endpoint", minute.alias("minute"), "request_id", F.unix_micros("received_at").alias("received"), "ts"
    )
    group = F.pmod(F.xxhash64(*key), F.lit(GROUPS)).alias("group")
    return rows.select("*", group).groupBy("group").applyInPandasWithState(
        decide,
        "request_id BIGINT, allowed BOOLEAN",
        "client ARRAY<STRING>, endpoint ARRAY<STRING>, minute ARRAY<BIGINT>, used ARRAY<BIGINT>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _log_stream(spark: SparkSession, log_path: str, files_per_batch: int | None) -> DataFrame:
    return spark.readStream.schema(REQUEST_LOG).options(**files_limit(files_per_batch)).parquet(log_path)


def run_quota_enforcement(
    spark: SparkSession,
    log_path: str,
    decisions_path: str,
    checkpoint_path: str,
    limit: int = QUOTA_LIMIT,
    max_delay_minutes: int = 10,
    files_per_batch: int | None = 1,
) -> None:
    """Decide every shipped request not yet seen, then stop. Files must arrive in order of ``received_at``."""
    decisions = quota_decisions(_log_stream(spark, log_path, files_per_batch), limit, max_delay_minutes)
    # The file sink lists each batch once, so a batch that runs again leaves no second decision.
    query = decisions.writeStream.format("parquet").option("path", decisions_path).option("checkpointLocation", checkpoint_path)
    _finish(query.trigger(availableNow=True).start())


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_quota_stream(
    spark: SparkSession,
    log_path: str,
    updates_path: str,
    checkpoint_path: str,
    max_delay_minutes: int = 10,
    files_per_batch: int | None = 1,
) -> None:
    """Process every shipped log file not yet seen, then stop."""
    query = (
        quota_counts(_log_stream(spark, log_path, files_per_batch), max_delay_minutes)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_updates(df, batch_id, updates_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def current_quota_counts(spark: SparkSession, updates_path: str, limit: int = QUOTA_LIMIT) -> DataFrame:
    """The latest count per (client, endpoint, window_start) with the excess over ``limit``."""
    updates = read_folders(spark, _UPDATES_SCHEMA, updates_path)
    return (
        updates.groupBy("client", "endpoint", "window_start")
        .agg(F.max("n_requests").alias("n_requests"))
        .withColumn("n_over", F.greatest(F.col("n_requests") - F.lit(limit), F.lit(0)).cast("bigint"))
    )
