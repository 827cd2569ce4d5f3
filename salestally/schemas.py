"""Fixed schemas of every table the jobs read or write.

Reading with an explicit schema skips inference, keeps types stable across
files, and lets the Parquet reader prune columns from the first scan.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per text line of a landed basket file.
BASKET_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("value", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

# One row per point of the time-series store.
POINTS = StructType(
    [
        StructField("measurement", StringType()),
        StructField("item", StringType()),
        StructField("time", TimestampType()),
        StructField("quantity", LongType()),
    ]
)

ITEM_CATALOG = StructType(
    [
        StructField("item_id", LongType()),
        StructField("item_type", StringType()),
        StructField("item_name", StringType()),
        StructField("added_on", DateType()),
    ]
)

ITEM_PRICES = StructType(
    [
        StructField("item_id", LongType()),
        StructField("valid_from", DateType()),
        StructField("price_cents", LongType()),
    ]
)

ITEM_LOOKUPS = StructType(
    [
        StructField("lookup_id", LongType()),
        StructField("item_id", LongType()),
        StructField("client", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

REQUEST_LOG = StructType(
    [
        StructField("request_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("client", StringType()),
        StructField("endpoint", StringType()),
        StructField("path", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("sale_date", DateType()),
        StructField("customer_id", LongType()),
        StructField("products", ArrayType(LongType())),
    ]
)

REJECTS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("value", StringType()),
        StructField("reason", StringType()),
    ]
)

DAILY = StructType(
    [
        StructField("sale_date", DateType()),
        StructField("item_id", LongType()),
        StructField("quantity", LongType()),
    ]
)

ITEM_STATUS = StructType(
    [
        StructField("item_id", LongType()),
        StructField("quantity", LongType()),
        StructField("found", BooleanType()),
    ]
)

TABLES = {
    "basket_lines": BASKET_LINES,
    "stored_points": POINTS,
    "item_catalog": ITEM_CATALOG,
    "item_prices": ITEM_PRICES,
    "item_lookups": ITEM_LOOKUPS,
    "request_log": REQUEST_LOG,
}
