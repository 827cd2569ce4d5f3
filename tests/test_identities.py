"""Removing expired customers from basket files. All baskets are made up, some of them broken on purpose."""

from datetime import date

from helpers import spark_rows
from salestally.operators import baskets
from salestally.plans import identities

OLD, NEW, UNDATED = "f/20230105_transactions.json", "f/20240105_transactions.json", "f/2023-01-05.json"
LINES = [
    (OLD, '{"id": 11, "products": [3, 3, 1], "note": "lives at 5 Elm Road"}', '{"products":[3,3,1]}'),
    (UNDATED, ' {"Id": 11, "products": []} ', '{"products":[]}'),
    (OLD, '{"id": 22, "products": [1]}', None),  # buys again later
    (NEW, '{"id": 22, "products": [1]}', None),
    (UNDATED, '{"id": 33, "products": [2]}', None),  # never had an accepted basket
    (OLD, '{"id": "11", "products": [2]}', None),  # text is no customer id
    (OLD, '{"id": -5, "products": [-9223372036854775808]}', '{"products":[-9223372036854775808]}'),
    (OLD, '{"id": 5, "products": [1]}', None),
    (NEW, '{"id": 5, "products": [1]}', None),
    (NEW, '{"id": 11, "products": [3', ""),
    (NEW, '{"id": 11, "products": [3', ""),
    (NEW, '{"id": 011, "products": [3]}', None),
    (NEW, "customer 5?", ""),  # the digits of -5
    (NEW, "-5", ""),
    (NEW, "22", None),
    (NEW, "", None),
]


def test_expired_customers_leave_no_trace_and_figures_stay(spark, scratch):
    lines = spark.createDataFrame([x[:2] for x in LINES], "source_file STRING, value STRING")
    quarantined = baskets.reject_transactions(spark, lines)
    identities.expire_customers(spark, lines, quarantined, f"{scratch}/clean", date(2024, 1, 1))
    clean = spark.read.parquet(f"{scratch}/clean/lines")
    kept = spark.read.parquet(f"{scratch}/clean/quarantine")
    expected = [(file, value if new is None else new) for file, value, new in LINES]
    assert sorted(tuple(r) for r in clean.collect()) == sorted(expected)
    assert spark_rows(kept.drop("reason")) == spark_rows(baskets.reject_transactions(spark, clean).drop("reason"))
    before, after = (baskets.daily_item_counts(baskets.extract_transactions(spark, x)) for x in (lines, clean))
    assert spark_rows(before) == spark_rows(after)
    identities.expire_customers(spark, clean, kept, f"{scratch}/again", date(2024, 1, 1))
    assert spark_rows(spark.read.parquet(f"{scratch}/again/lines")) == spark_rows(clean)
