"""Request-log audits checked against plain-Python versions on made-up logs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from helpers import utc
from salestally.operators import requests

LOG = "request_id BIGINT, ts TIMESTAMP, client STRING, endpoint STRING, path STRING, received_at TIMESTAMP"


def made_up_log(spark, n=600, seed=11):
    # Invented traffic: a few clients with bursts, mixed case and blanks, copies and late rows.
    rng = random.Random(seed)
    clients = ["10.0.0.1", " 10.0.0.1 ", "2001:DB8::A", "2001:db8::a", None, "192.0.2.10"]
    rows = []
    t = utc(2024, 5, 1, 10)
    for i in range(n):
        t += timedelta(seconds=rng.choice([0.2, 0.5, 1, 30, 600, 2400]))
        client = rng.choice(clients)
        endpoint = rng.choice(["item", "itemlist"])
        path = f"/item/{rng.randint(1, 9)}" if endpoint == "item" else "/itemlist"
        received = t + timedelta(seconds=rng.choice([1, 2, 700, 3600]))
        rows.append((i, t, client, endpoint, path, received))
        if rng.random() < 0.05:
            rows.append((i, t, client, endpoint, path, received))
    return rows


def key(c):
    return None if c is None else c.strip().lower()


def test_quota_marks_the_sixty_first_request(spark):
    # One client sends requests 0..60 half a second apart, then one a minute later.
    rows = [(i, utc(2024, 1, 1, 10) + timedelta(seconds=0.5 * i), "1.2.3.4", "item", "/item/58", utc(2024, 1, 1, 11)) for i in range(61)]
    rows.append((61, utc(2024, 1, 1, 10, 1), "1.2.3.4", "item", "/item/58", utc(2024, 1, 1, 11)))
    log = spark.createDataFrame(rows, LOG)
    got = {r["request_id"]: r["allowed"] for r in requests.request_quota(requests.distinct_requests(log)).collect()}
    assert [i for i, ok in got.items() if not ok] == [60]


@pytest.mark.parametrize("salt_buckets", [1, 4, 64])
def test_quota_breaks_ties_at_one_instant_by_request_id(spark, salt_buckets):
    # Seventy requests at the same instant, logged in shuffled order, plus a NULL client.
    ids = list(range(100, 170))
    random.Random(3).shuffle(ids)
    at = utc(2024, 1, 1, 10, 0, 30)
    rows = [(i, at, "5.6.7.8", "item", "/item/1", at) for i in ids] + [(7, at, None, "item", "/item/1", at)]
    log = spark.createDataFrame(rows, LOG)
    got = {r["request_id"]: r["allowed"] for r in requests.request_quota(requests.distinct_requests(log), salt_buckets=salt_buckets).collect()}
    assert sorted(i for i, ok in got.items() if not ok) == list(range(160, 170))
    assert got[7] is True


@pytest.mark.parametrize("salt_buckets", [1, 2, 64])
def test_quota_and_throttling_match_plain_python(spark, salt_buckets):
    rows = made_up_log(spark, 900)
    log = spark.createDataFrame(rows, LOG)
    reqs = requests.distinct_requests(log)
    got = {r["request_id"]: r["allowed"] for r in requests.request_quota(reqs, limit=3, salt_buckets=salt_buckets).collect()}
    unique = {r[0]: r for r in rows}
    groups = defaultdict(list)
    for r in unique.values():
        minute = r[1].replace(second=0, microsecond=0)
        groups[(key(r[2]), r[3], minute)].append(r)
    expected = {}
    for members in groups.values():
        for pos, r in enumerate(sorted(members, key=lambda r: (r[1], r[0]))):
            expected[r[0]] = pos < 3
    assert got == expected
    throttled = {(r["client"], r["endpoint"]): tuple(r)[2:] for r in requests.throttled_clients(reqs, limit=3).collect()}
    want = {}
    for (client, endpoint, _), members in groups.items():
        n, rej, over = want.get((client, endpoint), (0, 0, 0))
        want[(client, endpoint)] = (n + len(members), rej + max(len(members) - 3, 0), over + (len(members) > 3))
    assert throttled == {k: v for k, v in want.items() if v[1] > 0}


@pytest.mark.parametrize("gap", [7, 30])
def test_sessions_match_plain_python(spark, gap):
    rows = made_up_log(spark, 700, seed=5)
    log = spark.createDataFrame(rows, LOG)
    got = Counter(tuple(r) for r in requests.client_sessions(requests.distinct_requests(log), gap).collect())
    per_client = defaultdict(list)
    for r in {r[0]: r for r in rows}.values():
        if r[2] is not None:
            per_client[key(r[2])].append(r[1])
    expected = Counter()
    for client, times in per_client.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > timedelta(minutes=gap):
                expected[(client, start, prev, n)] += 1
                start, n = t, 0
            n += 1
            prev = t
        expected[(client, start, prev, n)] += 1
    normalised = Counter({(c, s.replace(tzinfo=None), e.replace(tzinfo=None), n): k for (c, s, e, n), k in expected.items()})
    assert got == normalised


def test_peak_minute_prefers_the_earliest_tie(spark):
    rows = [
        (1, utc(2024, 1, 1, 9, 0, 1), "a", "item", "/item/1", utc(2024, 1, 1, 9, 1)),
        (2, utc(2024, 1, 1, 9, 0, 2), "b", "item", "/item/1", utc(2024, 1, 1, 9, 1)),
        (3, utc(2024, 1, 1, 8, 0, 1), "a", "item", "/item/1", utc(2024, 1, 1, 9, 1)),
        (4, utc(2024, 1, 1, 8, 0, 3), "a", "item", "/item/x", utc(2024, 1, 1, 9, 1)),
        (4, utc(2024, 1, 1, 8, 0, 3), "a", "item", "/item/x", utc(2024, 1, 1, 9, 1)),
    ]
    reqs = requests.distinct_requests(spark.createDataFrame(rows, LOG))
    (row,) = requests.peak_minute_per_endpoint(reqs).collect()
    assert (row["minute_start"].hour, row["n_requests"]) == (8, 2)
    items = {r["item_id"]: (r["n_requests"], r["n_days"]) for r in requests.requested_items_from_paths(reqs).collect()}
    assert items == {1: (3, 1)}


def test_late_rows(spark):
    rows = [
        (1, utc(2024, 1, 1, 9), "a", "item", "/item/1", utc(2024, 1, 1, 9, 10)),
        (2, utc(2024, 1, 1, 9), "a", "item", "/item/1", utc(2024, 1, 1, 9, 10, 0, 1000)),
    ]
    got = [(r["request_id"], r["delay_seconds"]) for r in requests.late_log_rows(requests.distinct_requests(spark.createDataFrame(rows, LOG))).collect()]
    assert got == [(2, 600)]


def test_session_gap_edges(spark):
    # Exactly the gap keeps a session; one microsecond more starts a new one.
    base = utc(2024, 1, 1, 10)
    times = [base, base + timedelta(minutes=30), base + timedelta(minutes=60, microseconds=1), base + timedelta(minutes=90) - timedelta(microseconds=1)]
    rows = [(i, t, "A ", "item", "/item/1", t) for i, t in enumerate(times)]
    got = requests.client_sessions(requests.distinct_requests(spark.createDataFrame(rows, LOG)), 30)
    out = sorted((r["n_requests"], r["session_end"] - r["session_start"]) for r in got.collect())
    assert out == [(2, timedelta(minutes=30, microseconds=-2)), (2, timedelta(minutes=30))]
    assert {r["client"] for r in got.collect()} == {"a"}
