"""Store queries on small made-up points: window edges, not-found answers, lookups."""

from datetime import date

from helpers import utc
from salestally import schemas
from salestally.operators import lookups as item_lookups
from salestally.operators import points
from salestally.plans import reports

SCHEMA = "measurement STRING, item STRING, time TIMESTAMP, quantity BIGINT"


def store(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def edge_store(spark):
    # Item 58 sold 3 on 2019-02-07 and 4 on 2019-02-08; 87 sold 2 on the first day.
    return points.live_points(
        store(
            spark,
            [
                ("sales_api", "58", utc(2019, 2, 7), 3),
                ("sales_api", "58", utc(2019, 2, 8), 4),
                ("sales_api", "87", utc(2019, 2, 7), 2),
                ("sales_api_test", "58", utc(2019, 2, 8), 100),
                ("sales_api", "None", utc(2019, 2, 8), 5),
            ],
        )
    )


def quantity(spark, live, item, as_of):
    rows = points.item_quantity(live, item, as_of).collect()
    return rows[0]["quantity"] if rows else None


def test_reference_item_answers(spark):
    live = edge_store(spark)
    as_of = utc(2019, 2, 8)
    assert quantity(spark, live, 87, as_of) == 2
    status = points.item_status(live, 309999, as_of).collect()
    assert [tuple(r) for r in status] == [(309999, None, False)]


def test_window_edges(spark):
    live = edge_store(spark)
    assert quantity(spark, live, 58, utc(2019, 1, 1)) == 7  # future points count
    assert quantity(spark, live, 58, utc(2019, 3, 9)) == 7  # lower bound is inclusive
    assert quantity(spark, live, 58, utc(2019, 3, 9, 0, 0, 1)) == 4  # first day left the window
    assert quantity(spark, live, 58, utc(2019, 3, 10, 0, 0, 1)) is None  # old sales alone: no row
    status = points.item_status(live, 58, utc(2019, 3, 10, 0, 0, 1)).first()
    assert (status["quantity"], status["found"]) == (None, False)


def test_item_list_keeps_one_row_per_point(spark):
    live = edge_store(spark)
    assert sorted(r["item_id"] for r in points.item_list(live).collect()) == [58, 58, 87]
    assert sorted(r["item_id"] for r in points.distinct_items(live).collect()) == [58, 87]


def test_blank_padded_tags_are_one_item(spark):
    live = points.live_points(
        store(spark, [("sales_api", " 7", utc(2024, 1, 1), 1), ("sales_api", "7", utc(2024, 1, 1), 2), ("sales_api", "7.0", utc(2024, 1, 1), 9)])
    )
    rows = points.item_first_last_sale(live).collect()
    assert [(r["item_id"], r["n_points"], r["quantity"]) for r in rows] == [(7, 2, 3)]


def test_sixty_parallel_lookups_get_the_same_answer(spark):
    live = edge_store(spark)
    lookups = spark.createDataFrame([(i, 58) for i in range(60)] + [(60, 309999)], "lookup_id BIGINT, item_id BIGINT")
    totals = points.quantity_last_n_days(live, utc(2019, 2, 8), 30)
    rows = points.item_lookup_batch(lookups, totals).collect()
    assert len(rows) == 61
    assert {(r["quantity"], r["found"]) for r in rows if r["item_id"] == 58} == {(7, True)}
    assert [(r["quantity"], r["found"]) for r in rows if r["item_id"] == 309999] == [(None, False)]


def test_request_time_lookup_bounds(spark):
    live = points.live_points(
        store(spark, [("sales_api", "1", utc(2024, 1, 1), 5), ("sales_api", "1", utc(2024, 1, 31), 7), ("sales_api", "1", utc(2024, 2, 1), 11)])
    )
    lookups = spark.createDataFrame(
        [(1, 1, utc(2024, 1, 31)), (2, 1, utc(2024, 1, 31, 0, 0, 1)), (3, 1, utc(2023, 12, 31)), (4, 2, utc(2024, 1, 31))],
        "lookup_id BIGINT, item_id BIGINT, requested_at TIMESTAMP",
    )
    got = {r["lookup_id"]: (r["quantity"], r["found"]) for r in item_lookups.quantity_at_request_time(lookups, live).collect()}
    # 30 x 24 h before 2024-01-31 00:00 is 2024-01-01 00:00, inclusive.
    assert got == {1: (12, True), 2: (7, True), 3: (None, False), 4: (None, False)}


def test_calendar_month_bounds_clamp():
    from salestally.functions.time import minus_calendar_months

    assert minus_calendar_months(utc(2024, 5, 31, 8), 3) == utc(2024, 2, 29, 8)
    assert minus_calendar_months(utc(2024, 2, 29, 12), 12) == utc(2023, 2, 28, 12)
    assert minus_calendar_months(utc(2024, 12, 24, 12), 3) == utc(2024, 9, 24, 12)


def test_top_k_keeps_ties_and_matches_global_rank(spark):
    import random

    rng = random.Random(3)
    rows = [(i, rng.randint(1, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "item_id BIGINT, quantity BIGINT")
    got = {(r["item_id"], r["rank"]) for r in points.top_k_with_ties(df, 10, "quantity", salt_buckets=16).collect()}
    expected = set()
    for item, q in rows:
        rank = 1 + sum(1 for _, other in rows if other > q)
        if rank <= 10:
            expected.add((item, rank))
    assert got == expected


def test_share_adds_up_to_one(spark):
    groups = spark.createDataFrame([("a", 1), ("b", 3), (None, 4)], "item_type STRING, quantity BIGINT")
    shares = {r["item_type"]: r["share"] for r in points.with_share(groups).collect()}
    assert shares == {"a": 0.125, "b": 0.375, None: 0.5}


def test_invalid_point_reasons(spark):
    df = store(
        spark,
        [
            ("sales_api", "None", utc(2024, 1, 1), 1),
            ("sales_api", " 12", utc(2024, 1, 1), 1),
            ("sales_api", "12", utc(2024, 1, 1, 8), 1),
            ("sales_api", "13", utc(2024, 1, 1), 0),
            ("sales_api", "99999999999999999999", utc(2024, 1, 1), 1),
            ("sales_api", "14", utc(2024, 1, 1), 1),
        ],
    )
    got = sorted((r["item"], r["reason"]) for r in points.invalid_points(df).collect())
    assert got == [
        (" 12", "untrimmed_item"),
        ("12", "not_midnight"),
        ("13", "bad_quantity"),
        ("99999999999999999999", "bad_item"),
        ("None", "bad_item"),
    ]


def test_days_follow_utc_not_the_session_zone(spark):
    live = points.live_points(store(spark, [("sales_api", "1", utc(2024, 3, 1, 2), 1)]))
    day = points.item_day_totals(live).select("day").first()["day"]
    assert day == date(2024, 3, 1)
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_store_differences_of_two_days(spark, scratch):
    # Made-up sales: item 7 agrees, 8 was stored too high, 9 was never sold; the last point lies after the range.
    tables = f"{scratch}/differences"
    lines = [("in/20240105_transactions.json", '{"id": 1, "products": [7, 7, 8]}', utc(2024, 1, 6))]
    stored = [
        ("sales_api", "7", utc(2024, 1, 5), 2),
        ("sales_api", "8", utc(2024, 1, 5), 3),
        ("sales_api", "9", utc(2024, 1, 6), 1),
        ("sales_api", "9", utc(2024, 1, 7), 5),
    ]
    spark.createDataFrame(lines, schemas.BASKET_LINES).write.parquet(f"{tables}/basket_lines.parquet")
    spark.createDataFrame(stored, schemas.POINTS).write.parquet(f"{tables}/stored_points.parquet")
    found = reports.load_vs_store_diff(spark, tables, date(2024, 1, 5), date(2024, 1, 6)).collect()
    assert {tuple(r) for r in found} == {(8, date(2024, 1, 5), 1, 3), (9, date(2024, 1, 6), 0, 1)}
