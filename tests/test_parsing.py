"""Strict parsing of basket lines and file names."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from salestally.functions import parsing
from salestally.functions.parsing import (
    BAD_FILE_DATE,
    INVALID_PRODUCTS,
    MALFORMED_JSON,
    client_key,
    item_tag_id,
    item_type_key,
    read_basket_lines,
)
from salestally.operators import baskets

GOOD_FILE = "landing/feed-0001/20190207_transactions.json"


def classify(spark, rows):
    lines = spark.createDataFrame(rows, "source_file STRING, value STRING")
    return {r["value"]: r for r in baskets.classify(spark, lines).collect()}


def test_reference_lines_keep_their_products(spark):
    # The four sample lines of the original loader test, including an empty basket.
    values = [
        '{"id": 28, "products": [58, 48, 870]}',
        '{"id": 29, "products": [228, 90, 13]}',
        '{"id": 30, "products": [204, 90]}',
        '{"id": 31, "products": []}',
    ]
    got = classify(spark, [(GOOD_FILE, v) for v in values])
    assert [got[v]["products"] for v in values] == [[58, 48, 870], [228, 90, 13], [204, 90], []]
    assert [got[v]["customer_id"] for v in values] == [28, 29, 30, 31]
    assert all(got[v]["reason"] is None and got[v]["sale_date"] == date(2019, 2, 7) for v in values)


@pytest.mark.parametrize(
    "value, products, customer",
    [
        ('{"Id":2,"products":[1]}', [1], 2),
        ('{"id":"c9","products":[7]}', [7], None),
        ('{"id":null,"Id":5,"products":[7]}', [7], None),
        ('{"products":[7]}', [7], None),
        ('  {"products" : [1, 1, 2]}\t', [1, 1, 2], None),
        ('{"products":[9223372036854775807,-9223372036854775808]}', [9223372036854775807, -9223372036854775808], None),
        ('{"id":1,"id":2,"products":[3],"products":[4,5]}', [4, 5], 2),
        ('{"note":"café \\"x\\"","products":[0],"channel":"web"}', [0], None),
        ('{"id":1.5,"products":[3]}', [3], None),
        ('{"id":12345678901234567890,"products":[3]}', [3], None),
        ('{"products": [3, 4], "Id": 6, "channel": "app"}', [3, 4], 6),
        ('{"id": 1, "products": [3], "Id": 6}', [3], 1),
        ('{"id": "products", "products": [3], "paid": 8}', [3], None),
        ('{"id": 7, "products": [3], "products": [4]}', [4], 7),
    ],
)
def test_accepted_lines(spark, value, products, customer):
    row = classify(spark, [(GOOD_FILE, value)])[value]
    assert row["reason"] is None
    assert row["products"] == products
    assert row["customer_id"] == customer


@pytest.mark.parametrize(
    "value, reason",
    [
        ("{bad", MALFORMED_JSON),
        ("", MALFORMED_JSON),
        ("   ", MALFORMED_JSON),
        ("{'id':12,'products':[1]}", MALFORMED_JSON),
        ('{"id":11,"products":[1]} junk', MALFORMED_JSON),
        ('{"products":[1]} {"products":[2]}', MALFORMED_JSON),
        ('{"products":[1]}]', MALFORMED_JSON),
        ('{"products":[1]},0]', MALFORMED_JSON),
        ('{"products":[1]},0] ,0]', MALFORMED_JSON),
        ('{"products":[1,]}', MALFORMED_JSON),
        ('{"products":[NaN]}', MALFORMED_JSON),
        ('{"products":[01]}', MALFORMED_JSON),
        ('{"id":4}', INVALID_PRODUCTS),
        ('{"id":5,"products":null}', INVALID_PRODUCTS),
        ('[{"id":13,"products":[1]}]', INVALID_PRODUCTS),
        ('{"Products":[1]}', INVALID_PRODUCTS),
        ('{"items":[1]}', INVALID_PRODUCTS),
        ('{"products":["58"]}', INVALID_PRODUCTS),
        ('{"products":[1.5]}', INVALID_PRODUCTS),
        ('{"products":[1.0]}', INVALID_PRODUCTS),
        ('{"products":[1e2]}', INVALID_PRODUCTS),
        ('{"products":[1,null]}', INVALID_PRODUCTS),
        ('{"products":"58"}', INVALID_PRODUCTS),
        ('{"products":[99999999999999999999]}', INVALID_PRODUCTS),
        ('{"products":[9223372036854775808]}', INVALID_PRODUCTS),
        ('{"products":[[1]]}', INVALID_PRODUCTS),
        ('{"products":[true]}', INVALID_PRODUCTS),
        ('"products"', INVALID_PRODUCTS),
        ("5", INVALID_PRODUCTS),
    ],
)
def test_rejected_lines(spark, value, reason):
    row = classify(spark, [(GOOD_FILE, value)])[value]
    assert row["reason"] == reason
    assert row["products"] is None


def test_sentinel_like_text_inside_a_valid_line_is_accepted(spark):
    value = '{"products":[5, 0],"note":",0]"}'
    row = classify(spark, [(GOOD_FILE, value)])[value]
    assert row["reason"] is None and row["products"] == [5, 0]


@pytest.mark.parametrize(
    "path, expected",
    [
        ("in_a/20190207_transactions.json", date(2019, 2, 7)),
        ("20190207_transactions.json", date(2019, 2, 7)),
        ("landing/feed-0002/20240229_transactions.json", date(2024, 2, 29)),
        ("landing/feed-0002/20230229_transactions.json", None),
        ("20190230_transactions.json", None),
        ("201927_transactions.json", None),
        ("2019027_transactions.json", None),
        ("transactions.json", None),
        ("2019-02-07_transactions.json", None),
        ("20190207transactions.json", None),
        ("20191302_transactions.json", None),
        ("20190207_x/other.json", None),
    ],
)
def test_file_dates(spark, path, expected):
    value = '{"products":[1]}'
    row = baskets.classify(spark, spark.createDataFrame([(path, value)], "source_file STRING, value STRING")).first()
    assert row["sale_date"] == expected
    assert (row["reason"] == BAD_FILE_DATE) == (expected is None)


def test_bad_file_date_wins_over_line_reasons(spark):
    row = classify(spark, [("transactions.json", "{bad")])["{bad"]
    assert row["reason"] == BAD_FILE_DATE


def test_classification_survives_non_utc_session_and_repeats(spark):
    rows = [(GOOD_FILE, '{"products":[1]}')] * 3 + [(GOOD_FILE, "{bad")] * 2
    lines = spark.createDataFrame(rows, "source_file STRING, value STRING")
    assert baskets.extract_transactions(spark, lines).count() == 3
    assert baskets.reject_transactions(spark, lines).count() == 2


def test_reference_transform_counts_occurrences(spark):
    # Two baskets from the original loader test: repeats inside a basket are units.
    lines = spark.createDataFrame(
        [("20190207_transactions.json", '{"products":[58, 58, 87]}'), ("20190207_transactions.json", '{"products":[58, 87, 13]}')],
        "source_file STRING, value STRING",
    )
    records = baskets.to_records(baskets.daily_item_counts(baskets.extract_transactions(spark, lines)))
    got = {(r["tags"]["item"], r["time"], r["fields"]["quantity"], r["measurement"]) for r in records.collect()}
    assert got == {("58", "2019-02-07", 3, "sales_api"), ("87", "2019-02-07", 2, "sales_api"), ("13", "2019-02-07", 1, "sales_api")}


def test_tag_type_and_client_keys(spark):
    df = spark.createDataFrame(
        [(" 123", " Toys  ", " 2001:DB8::1 "), ("123.0", "", None), ("None", None, "10.0.0.1"), ("-7", "CAFÉ", "X")],
        "item STRING, item_type STRING, client STRING",
    )
    got = df.select(item_tag_id("item"), item_type_key("item_type"), client_key("client")).collect()
    assert [tuple(r) for r in got] == [
        (123, "toys", "2001:db8::1"),
        (None, None, None),
        (None, None, "10.0.0.1"),
        (-7, "café", "x"),
    ]


def test_parse_runs_once_per_line(spark):
    lines = spark.createDataFrame([(GOOD_FILE, '{"products":[1]}')], "source_file STRING, value STRING")
    plan = baskets.daily_item_counts(baskets.extract_transactions(spark, lines))._jdf.queryExecution().executedPlan().toString()
    # One wrapped parse, plus the guarded second parse for sentinel-like lines.
    assert plan.count("parseJson") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_duplicate_key_setting_is_restored(spark):
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    baskets.classify(spark, spark.createDataFrame([(GOOD_FILE, "{}")], "source_file STRING, value STRING"))
    assert spark.conf.get(key, None) == before


def test_very_long_numbers_in_other_keys_do_not_reject_a_line(spark):
    long = "7" * 1100
    values = [f'{{"ref": {long}, "products": [5]}}', f'{{"ref": -0.{long}, "id": 3, "products": []}}', f'{{"products": [{long}]}}', f'{{"products": [5]}} {long}', f'{{"ref": 0{long}, "products": [5]}}']
    lines = spark.createDataFrame([("f/20240105_transactions.json", v) for v in values], "source_file STRING, value STRING")
    got = {r["value"]: r["reason"] for r in baskets.classify(spark, lines).collect()}
    assert [got[v] for v in values] == [None, None, "invalid_products", "malformed_json", "malformed_json"]


def test_plain_and_odd_lines_are_read_alike(spark):
    # Lines made up for this test: (text, customer, products, fault).
    cases = [
        ('{"id":5,"products":[1,2,1]}', 5, [1, 2, 1], None),
        (' {"products": [], "Id": 6} \n', 6, [], None),
        ('{"products":[1]}', None, [1], None),
        ('{"id":null,"Id":5,"products":[1]}', None, [1], None),
        ('{"\\u0069d":null,"Id":5,"products":[1]}', None, [1], None),
        ('{"Id":5,"products":[1],"x":{"id":7}}', 5, [1], None),
        ('{"id":5,"id":6,"products":[1],"products":[2,2]}', 6, [2, 2], None),
        ('{"id":5,"id":null,"products":[3]}', None, [3], None),
        ('{"products":["a"],"products":[2]}', None, [2], None),
        ('{"id":5.0,"products":[3]}', None, [3], None),
        ('{"products":[1],"#end":1}', None, [1], None),
        ('{"products":[1,null]}', None, None, INVALID_PRODUCTS),
        ('{"products":["1"]}', None, None, INVALID_PRODUCTS),
        ('{"products":[9223372036854775808]}', None, None, INVALID_PRODUCTS),
        ('[{"products":[1]}]', None, None, INVALID_PRODUCTS),
        ('{"products":[1,x],"products":[2]}', None, None, MALFORMED_JSON),
        ('{"products":[1]},{"products":[2]}', None, None, MALFORMED_JSON),
        ('{"products":[1]}],"#line":[{"products":[2]}', None, None, MALFORMED_JSON),
        ('{"products":[1]}],"\\u0023line":[{"products":[2]}', None, None, MALFORMED_JSON),
        ('{"products":[1]} x', None, None, MALFORMED_JSON),
        ("{'products':[1]}", None, None, MALFORMED_JSON),
        ('{"products":[1],"a":NaN}', None, None, MALFORMED_JSON),
    ]
    lines = spark.createDataFrame([("f/20240102_x", text) for text, *_ in cases], "source_file STRING, value STRING")
    got = {r["value"]: (r["customer_id"], r["products"], r["fault"]) for r in read_basket_lines(spark, lines).collect()}
    assert got == {text: tuple(rest) for text, *rest in cases}


def test_ordinary_lines_are_read_in_one_pass(spark):
    # Lines made up for this test.
    ordinary = ['{"id": 28, "products": [58, 48]}', '{"Id":29,"products":[],"channel":"app","place":{"shop":3}}', '{"products":[1]}']
    lines = spark.createDataFrame([(text,) for text in ordinary], "value STRING").withColumn("plain", parsing._plain_basket(F.col("value")))
    assert [r[0] for r in lines.select(parsing._is_settled(F.col("value"), F.col("plain"))).collect()] == [True] * 3


@pytest.mark.parametrize(
    "value, flat",
    [
        ('{"id": 7, "products": [3, 40]}', True),
        ('{"Id":7,"products":[],"channel":"app"}', True),
        ('{"products":[3],"id":null}', True),
        ('{"id": 7, "products": [3, 040]}', False),
        ('{"id": 7, "products": [3,]}', False),
        ('{"id": 7, "products": [3]}\u2028', False),
        ('{"id": 7, "products": [3], "products": [4]}', False),
        ('{"id": 7, "products": [3], "Id": 8}', False),
    ],
)
def test_only_flat_baskets_are_read_without_a_json_parser(spark, value, flat):
    row = spark.createDataFrame([(value,)], "value STRING").select(parsing._flat_basket(F.col("value")).alias("b")).first()
    assert (row["b"] is not None) == flat
