"""Co-purchase counts, frequent itemsets and approximate aggregates against exact answers."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

from salestally.operators import itemsets, sketches

TX = "source_file STRING, sale_date DATE, customer_id BIGINT, products ARRAY<BIGINT>"


def made_up_baskets(n=3000, seed=1):
    rng = random.Random(seed)
    popular = list(range(1, 9))
    rows = []
    for i in range(n):
        size = rng.choice([0, 1, 2, 3, 4, 6, 9])
        items = [rng.choice(popular) if rng.random() < 0.7 else rng.randint(10, 400) for _ in range(size)]
        if rng.random() < 0.1 and items:
            items.append(items[0])
        rows.append(("f/x", date(2024, 1, 1) + timedelta(days=i % 40), rng.randint(1, 250) if rng.random() > 0.1 else None, items))
    return rows


def test_pair_counts_match_brute_force(spark):
    rows = made_up_baskets()
    got = {(r["item_a"], r["item_b"]): r["n_baskets"] for r in itemsets.item_pair_counts(spark.createDataFrame(rows, TX), 20).collect()}
    counts = Counter()
    for *_, items in rows:
        for a, b in combinations(sorted(set(items)), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= 20}


def test_pairs_of_large_baskets_are_counted_where_they_arise(spark, monkeypatch):
    # Small bounds make the made-up baskets fill many blocks, each added up several times.
    monkeypatch.setattr(itemsets, "PAIRS", 2000)
    monkeypatch.setattr(itemsets, "ENTRIES", 300)
    rng = random.Random(3)
    rows = [("f/x", date(2024, 1, 1), None, rng.sample(range(-30, 60), rng.choice([2, 3, 40, 70]))) for _ in range(120)]
    found = itemsets.item_pair_counts(spark.createDataFrame(rows, TX), 25)
    counts = Counter(pair for *_, items in rows for pair in combinations(sorted(items), 2))
    assert {(r["item_a"], r["item_b"]): r["n_baskets"] for r in found.collect()} == {k: v for k, v in counts.items() if v >= 25}
    # Pairs are not sent to other tasks to be counted there.
    assert "hashpartitioning(item_a" not in found._jdf.queryExecution().executedPlan().toString()


def test_frequent_itemsets_match_brute_force(spark):
    rows = made_up_baskets(1500, seed=4)
    got = {tuple(r["items"]): (r["size"], r["n_baskets"]) for r in itemsets.frequent_itemsets(spark.createDataFrame(rows, TX), 0.05).collect()}
    baskets = [set(items) for *_, items in rows if items]
    threshold = 0.05 * len(baskets)
    universe = sorted({i for b in baskets for i in b})
    expected = {}
    level = [(i,) for i in universe]
    while level:
        keep = []
        for s in level:
            support = sum(1 for b in baskets if set(s) <= b)
            if support >= threshold:
                expected[s] = (len(s), support)
                keep.append(s)
        level = sorted({tuple(sorted(set(a) | set(b))) for a, b in combinations(keep, 2) if len(set(a) | set(b)) == len(a) + 1})
    assert got == expected


def test_distinct_estimates_are_exact_when_small_and_close_when_large(spark):
    rows = [("f/x", date(2024, 1, 1), c, [1]) for c in range(100)]
    rows += [("f/x", date(2024, 1, 2), c % 40000, [1]) for c in range(60000)]
    rows += [("f/x", date(2024, 1, 3), None, [1])]
    got = {r["sale_date"]: r["n_customers"] for r in sketches.approx_distinct_customers_per_day(spark.createDataFrame(rows, TX)).collect()}
    assert got[date(2024, 1, 1)] == 100
    assert abs(got[date(2024, 1, 2)] - 40000) <= 0.05 * 40000
    assert got[date(2024, 1, 3)] == 0


def test_heavy_items(spark):
    units = spark.createDataFrame([(1,)] * 50 + [(2,)] * 9 + [(i,) for i in range(3, 944)], "item_id BIGINT")
    got = {r["item_id"]: r["est"] for r in sketches.heavy_items(units, 0.01).collect()}
    assert got == {1: 50}


def test_quantile_ranks_within_bound(spark):
    rng = random.Random(8)
    rows = [("f/x", date(2024, 1 + i % 3, 5), 1, [1] * rng.choice([0, 1, 1, 2, 3, 5, 8, 13, 40])) for i in range(5000)]
    got = {r["month"]: (r["p50"], r["p90"], r["p99"]) for r in sketches.approx_basket_size_quantiles(spark.createDataFrame(rows, TX)).collect()}
    for month, qs in got.items():
        sizes = sorted(len(p) for _, d, _, p in rows if d.replace(day=1) == month)
        n = len(sizes)
        for q, value in zip([0.5, 0.9, 0.99], qs):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_itemsets_are_mined_in_baskets_with_two_frequent_items_only(spark, monkeypatch):
    from pyspark.ml.fpm import FPGrowth

    mined = []
    fit = FPGrowth.fit
    monkeypatch.setattr(FPGrowth, "fit", lambda self, baskets: mined.extend(sorted(r["items"]) for r in baskets.collect()) or fit(self, baskets))
    # Made-up baskets: items 1 and 2 are in half of them, all others in one each.
    rows = [("f/x", date(2024, 1, 1), None, [1, 2, 100 + i] if i % 4 == 0 else [1 + i % 2, 100 + i] if i % 4 < 3 else [100 + i]) for i in range(40)]
    got = {tuple(r["items"]): r["n_baskets"] for r in itemsets.frequent_itemsets(spark.createDataFrame(rows, TX), 0.25).collect()}
    assert got == {(1,): 20, (2,): 20, (1, 2): 10}
    assert mined == [[1, 2]] * 10
