"""Prices that hold from a day on, with cases worked out by hand. All items and prices are made up."""

from datetime import date

import pytest

from salestally.operators import prices

DAILY = "item_id BIGINT, day DATE, quantity BIGINT"
PRICES = "item_id BIGINT, valid_from DATE, price_cents BIGINT"


def day(n, month=1):
    return date(2024, month, n)


def test_revenue_takes_the_latest_price_row(spark):
    daily = spark.createDataFrame([(1, day(4), 2), (1, day(5), 2), (1, day(9), 3), (1, day(10), 1), (2, day(5), 7), (3, day(5), 1)], DAILY)
    rows = [(1, day(5), 100), (1, day(10), None), (1, day(1, 2), 300), (3, day(6), 50), (9, day(1), 1)]
    got = prices.item_price_revenue(daily, spark.createDataFrame(rows + rows[:1], PRICES))
    assert {tuple(r) for r in got.collect()} == {
        (1, day(4), 2, None, None),  # before the first price
        (1, day(5), 2, 100, 200),  # on its first day
        (1, day(9), 3, 100, 300),
        (1, day(10), 1, None, None),  # a withdrawn price doesn't carry on
        (2, day(5), 7, None, None),  # no price at all
        (3, day(5), 1, None, None),
    }
    assert got.count() == 6


@pytest.fixture(scope="module")
def effect(spark):
    daily = spark.createDataFrame([(1, day(1), 10), (1, day(3), 2), (1, day(5), 9), (1, day(8), 4), (1, day(20), 99), (2, day(2), 1), (4, day(3), 6)], DAILY)
    rows = [
        (1, date(2023, 12, 1), 100), (1, day(3), 100), (1, day(5), 80), (1, day(9), None), (1, day(10), 70),
        (2, day(2), None), (2, day(4), 5), (3, day(3), 1), (3, day(7), 2), (4, date(2023, 1, 1), 1), (4, date(2023, 2, 1), 2), (4, day(6), 3), (4, day(1, 5), 4),
    ]
    return {tuple(r) for r in prices.price_change_effect(daily, spark.createDataFrame(rows, PRICES), day(1), day(10)).collect()}


def test_equal_neighbours_are_one_period(effect):
    # Days 1 to 4 at 100 sold 12 units, days 5 to 8 at 80 sold 13.
    assert {r for r in effect if r[0] == 1} == {(1, day(5), 100, 80, 3.0, 3.25)}


def test_changes_from_or_to_no_price_are_left_out(effect):
    assert not {r for r in effect if r[0] == 2}


def test_items_without_sales_have_zero_units(effect):
    assert (3, day(7), 1, 2, 0.0, 0.0) in effect


def test_periods_outside_the_calendar_are_left_out(effect):
    assert {r for r in effect if r[0] == 4} == {(4, day(6), 2, 3, 1.2, 0.0)}
