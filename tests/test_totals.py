"""Totals per day, month and year beside a store. All points are made up."""

import random
from datetime import date, timedelta

import pytest

from helpers import utc
from salestally.operators import points
from salestally.plans import totals
from salestally.schemas import POINTS


def test_fewest_periods_cover_each_day_once():
    assert totals.fewest_periods(date(2022, 1, 1), date(2024, 1, 1)) == [("year", date(2022, 1, 1)), ("year", date(2023, 1, 1))]
    assert totals.fewest_periods(date(2024, 1, 31), date(2024, 3, 2)) == [("day", date(2024, 1, 31)), ("month", date(2024, 2, 1)), ("day", date(2024, 3, 1))]
    assert totals.fewest_periods(date(2024, 5, 1), date(2024, 5, 1)) == []
    assert len(totals.fewest_periods(date(2014, 1, 2), date(2024, 12, 31))) <= 91


@pytest.fixture(scope="module")
def made_up_points():
    rng = random.Random(4)
    days = [date(2022, 11, 20) + timedelta(rng.randrange(500)) for _ in range(60)]
    return [("sales_api", f"{' ' * (i % 2)}{i % 7}", utc(d.year, d.month, d.day, i % 3), i + 1) for i, d in enumerate(days)] + [("other", "1", utc(2023, 1, 1), 500), ("sales_api", "None", utc(2023, 1, 1), 9)]
