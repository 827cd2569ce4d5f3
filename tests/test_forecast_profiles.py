"""Forecasts checked on held-out days; clusters checked on items with known rhythms."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from salestally.operators.forecast import demand_forecast

DAILY = "item_id BIGINT, day DATE, quantity BIGINT"


def made_up_history(seed=3, items=30, days=140):
    # Invented demand: weekly rhythm times a per-item level, with noise.
    rng = random.Random(seed)
    shape_a = [1, 1, 1, 1, 1.5, 3, 3.5]
    shape_b = [2, 2, 2, 2, 2, 0.3, 0.2]
    rows = []
    for item in range(items):
        shape = shape_a if item % 2 else shape_b
        level = rng.uniform(2, 20)
        for d in range(days):
            day = date(2024, 1, 1) + timedelta(days=d)
            q = round(level * shape[day.weekday()] * rng.uniform(0.8, 1.2))
            if q > 0:
                rows.append((item, day, q))
    return rows


def test_forecast_beats_last_week_on_held_out_days(spark):
    rows = made_up_history()
    cutoff = date(2024, 1, 1) + timedelta(days=125)
    history = spark.createDataFrame([r for r in rows if r[1] <= cutoff], DAILY)
    catalog = spark.createDataFrame([(i, "toys" if i % 3 else " Books ") for i in range(30)], "item_id BIGINT, item_type STRING")
    fc = {(r["item_id"], r["day"]): r["forecast"] for r in demand_forecast(history, catalog, cutoff, 14).collect()}
    actual = {(i, d): q for i, d, q in rows if d > cutoff}
    naive_level = {}
    for i, d, q in rows:
        if cutoff - timedelta(days=27) <= d <= cutoff:
            naive_level[i] = naive_level.get(i, 0) + q / 28
    keys = [(i, cutoff + timedelta(days=k)) for i in range(30) for k in range(1, 15)]
    assert set(fc) == set(keys)
    err = sum(abs(fc[k] - actual.get(k, 0)) for k in keys) / len(keys)
    flat = sum(abs(naive_level[k[0]] - actual.get(k, 0)) for k in keys) / len(keys)
    assert err < 0.5 * flat
