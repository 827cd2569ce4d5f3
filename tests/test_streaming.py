"""Streaming jobs: same result as the batch jobs, including after a failure and restart."""

from datetime import date, timedelta

import pytest

import salestally.streaming.loader as loader
from helpers import utc
from salestally.operators import requests
from salestally.streaming import quota

LINES = "source_file STRING, value STRING, landed_at TIMESTAMP"
POINTS = "measurement STRING, item STRING, time TIMESTAMP, quantity BIGINT"


def deliveries():
    # Made up for the tests: a late second feed for 2019-03-14, a bad line and a file without a date.
    return [
        [("n/20190314_transactions.json", '{"id":1,"products":[902,17,902,902]}', utc(2019, 3, 15, 4)), ("n/20190314_transactions.json", '{"products":[]}', utc(2019, 3, 15, 4))],
        [("n/20190315_transactions.json", '{"products":[17]}', utc(2019, 3, 16, 4)), ("n/20190315_transactions.json", "{bad", utc(2019, 3, 16, 4))],
        [("s/20190314_transactions.json", '{"products":[5,902]}', utc(2019, 3, 29, 4))],
        [("s/2019031_transactions.json", '{"products":[1]}', utc(2019, 3, 30, 4))],
    ]


def start_store(spark):
    return spark.createDataFrame([("sales_api", "902", utc(2019, 3, 14), 40), ("sales_api", "17", utc(2019, 3, 13), 1)], POINTS)


def deliver(spark, landing, batch):
    spark.createDataFrame(batch, LINES).coalesce(1).write.mode("append").parquet(landing)


LOG = "request_id BIGINT, ts TIMESTAMP, client STRING, endpoint STRING, path STRING, received_at TIMESTAMP"


def test_quota_stream_counts_timely_distinct_requests(spark, scratch):
    base = utc(2024, 3, 1, 12)
    rows = [(i, base + timedelta(seconds=i), " 1.2.3.4" if i % 2 else "1.2.3.4", "item", "/item/1", base + timedelta(seconds=i + 1)) for i in range(70)]
    rows.append((70, base + timedelta(seconds=5), "1.2.3.4", "item", "/item/1", base + timedelta(minutes=20)))  # too late
    rows.append((3, base + timedelta(seconds=3), "1.2.3.4", "item", "/item/1", base + timedelta(seconds=4)))  # shipped twice
    rows.append((71, base + timedelta(minutes=3), None, "itemlist", "/itemlist", base + timedelta(minutes=3, seconds=1)))
    shipped, updates, ckpt = f"{scratch}/log", f"{scratch}/updates", f"{scratch}/ckpt"
    ordered = sorted(rows, key=lambda r: r[5])
    spark.createDataFrame(ordered[:40], LOG).coalesce(1).write.mode("append").parquet(shipped)
    quota.run_quota_stream(spark, shipped, updates, ckpt)
    spark.createDataFrame(ordered[40:], LOG).coalesce(1).write.mode("append").parquet(shipped)
    quota.run_quota_stream(spark, shipped, updates, ckpt)
    got = {(r["client"], r["endpoint"], r["window_start"].minute): (r["n_requests"], r["n_over"]) for r in quota.current_quota_counts(spark, updates).collect()}
    assert got == {("1.2.3.4", "item", 0): (60, 0), ("1.2.3.4", "item", 1): (10, 0), (None, "itemlist", 3): (1, 0)}
    late = [r["request_id"] for r in requests.late_log_rows(requests.distinct_requests(spark.createDataFrame(rows, LOG))).collect()]
    assert late == [70]


def test_quota_decisions_do_not_depend_on_deliveries_or_restarts(spark, scratch):
    # Made-up requests: one client over its quota, with a late one, copies and one that comes out of order.
    base = utc(2024, 3, 1, 12)
    rows = [(i, base + timedelta(milliseconds=700 * i), "c" if i % 2 else " C", "item", "/item/1", base + timedelta(milliseconds=700 * i + 5)) for i in range(80)]
    rows += [rows[4], (100, base, "c", "item", "/item/1", base + timedelta(minutes=5)), (101, base, "c", "item", "/item/1", base + timedelta(minutes=30)), (102, base, None, "item", "/x", base)]
    rows.sort(key=lambda r: (r[5], r[0]))
    expected = {i: i < 60 for i in range(80)} | {100: False, 102: True}
    for cuts in ([len(rows)], [5, 61, len(rows)]):
        log, decided, ckpt = (f"{scratch}/{n}{len(cuts)}" for n in ("log", "decided", "ckpt"))
        start = 0
        for end in cuts:
            spark.createDataFrame(rows[start:end], LOG).coalesce(1).write.mode("append").parquet(log)
            quota.run_quota_enforcement(spark, log, decided, ckpt)
            start = end
        got = spark.read.schema("request_id BIGINT, allowed BOOLEAN").parquet(decided).collect()
        assert len(got) == len(expected) and {r["request_id"]: r["allowed"] for r in got} == expected


def test_quota_state_is_shared_by_many_clients(spark, scratch):
    # Made-up requests of 1,500 clients, two each, in two deliveries.
    base = utc(2024, 3, 1, 12)
    log, decided, ckpt = (f"{scratch}/{n}" for n in ("log", "decided", "ckpt"))
    for part in range(2):
        at = base + timedelta(seconds=part)
        rows = [(2 * i + part, at, f"c{i}" if i else None, "item", "/item/1", at) for i in range(1500)]
        spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{log}/{part}")
        quota.run_quota_enforcement(spark, f"{log}/*", decided, ckpt, limit=1)
    got = spark.read.schema("request_id BIGINT, allowed BOOLEAN").parquet(decided).collect()
    assert {r["request_id"]: r["allowed"] for r in got} == {i: i % 2 == 0 for i in range(3000)}
    kept = [spark.read.format("statestore").option("operatorId", i).load(ckpt).count() for i in (0, 1)]
    assert min(kept) <= quota.GROUPS
