"""Customer values, scores with many ties, recommendations and active customers. All baskets are made up."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from salestally.operators import customers, sketches

BASKETS = "customer_id BIGINT, sale_date DATE, products ARRAY<BIGINT>"


def test_values_count_units_at_the_price_of_the_day(spark):
    d = date(2024, 3, 5)
    baskets = [(1, d, [7, 7, 8]), (1, d, [7, 7, 8]), (1, d + timedelta(1), [7]), (2, d, [9]), (3, d, []), (None, d, [7])]
    prices = [(7, d, 10), (7, d + timedelta(1), 25), (8, d + timedelta(1), 1)]
    got = customers.customer_values(spark.createDataFrame(baskets, BASKETS), spark.createDataFrame(prices, "item_id BIGINT, valid_from DATE, price_cents BIGINT"))
    assert {tuple(r) for r in got.collect()} == {(1, d + timedelta(1), 3, 65), (2, d, 1, 0)}


def test_scores_match_ranks_with_many_ties(spark):
    rng = random.Random(9)
    rows = [(i, date(2024, 1, 1) + timedelta(rng.randrange(40)), 1 if i % 3 else rng.randrange(1, 30), rng.choice([0, 0, rng.randrange(10**12)])) for i in range(3000)]
    got = customers.rfm_scores(spark.createDataFrame(rows, "customer_id BIGINT, last_sale DATE, n_baskets BIGINT, spend_cents BIGINT"))

    def score(column, value):
        return 1 + 5 * sum(r[column] < value for r in rows) // len(rows)

    scores = [{v: score(c, v) for v in {r[c] for r in rows}} for c in (1, 2, 3)]
    assert {r["customer_id"]: tuple(r)[-3:] for r in got.collect()} == {r[0]: tuple(s[v] for s, v in zip(scores, r[1:])) for r in rows}
    assert customers.rfm_scores(got.limit(0).select(*got.columns[:4])).count() == 0


def made_up_shoppers():
    """Two kinds of shoppers with their own items, and one customer who bought all items but three."""
    rng = random.Random(1)
    rows = [(c, date(2024, 1, 1), [rng.randrange(30) + 30 * (c % 2) for _ in range(8)]) for c in range(200)]
    return [*rows, (900, date(2024, 1, 1), list(range(57))), (901, date(2024, 1, 1), []), (None, date(2024, 1, 1), [5, 6000])]


def test_recommendations_are_new_items_and_nobody_goes_short(spark):
    rows = made_up_shoppers()
    got = customers.recommend_items(spark.createDataFrame(rows, BASKETS)).collect()
    found = defaultdict(dict)
    for r in got:
        found[r["customer_id"]][r["rank"]] = r["item_id"]
    items = {i for c, _, products in rows if c is not None for i in products}
    assert set(found) == {c for c, _, products in rows if c is not None and products}
    for c, _, products in rows:
        if c in found:
            assert sorted(found[c]) == list(range(1, min(10, len(items - set(products))) + 1))
            assert len(set(found[c].values())) == len(found[c]) and not set(found[c].values()) & set(products)
    own = sum(i // 30 == c % 2 for c, best in found.items() if c < 200 for i in best.values())
    assert own > 0.6 * 2000


def test_recommendations_do_not_depend_on_how_many_items_are_at_hand(spark, monkeypatch):
    monkeypatch.setattr(customers, "customer_groups", lambda bought, groups: bought.select("customer_id", F.lit(0).alias("segment")).distinct())
    baskets = spark.createDataFrame(made_up_shoppers(), BASKETS)
    all_at_hand, some, none = ({tuple(r) for r in customers.recommend_items(baskets, groups=1, best=best).collect()} for best in (1000, 17, 0))
    assert all_at_hand == some == none
    assert len(none) == 200 * 10 + 3


def test_active_customers_from_daily_summaries(spark, scratch):
    rng = random.Random(2)
    first = date(2023, 12, 20)
    visits = [(int(rng.random() ** 2 * 6000), first + timedelta(rng.choice([0, 1, 5, 6, 70, 71, 200, 380])), []) for _ in range(20_000)]
    path = f"{scratch}/daily"
    for part in (visits[:12_000], visits[8_000:]):  # some rows arrive twice
        sketches.store_daily_customers(spark.createDataFrame(part + [(None, date(2020, 1, 1), [1])], BASKETS), path)
    sketches.store_daily_customers(spark.createDataFrame([(1, first - timedelta(300), [])], BASKETS), path)
    visits.append((1, first - timedelta(300), []))
    got = sketches.active_customers(spark.read.parquet(path), (1, 7, 365)).collect()
    assert len(got) == 9 * 3
    for r in got:
        exact = len({c for c, d, _ in visits if r["sale_date"] - timedelta(r["n_days"]) < d <= r["sale_date"]})
        assert abs(r["n_customers"] - exact) <= (0 if exact <= 100 else 0.05 * exact)


def test_blocks_cover_each_day_once():
    for first, last in [(0, 0), (5, 4), (3, 900), (-70, 71), (64, 127)]:
        days = Counter(d for size, number in sketches._cover(first, last) for d in range(size * number, size * (number + 1)))
        assert days == Counter(range(first, last + 1))
    assert max(len(sketches._cover(a, a + 364)) for a in range(64)) < 30
