"""Column expressions that read the raw inputs strictly.

Basket files are JSON lines named ``YYYYMMDD_transactions.json``; the name is
the only source of the sales date. A line is accepted only when it is exactly
one strict JSON value, that value is an object, and its ``products`` key holds
an array of 64-bit integers. Everything here is a built-in Spark expression,
so parsing runs in the JVM next to the scan with no Python rows.

Strictness notes, each checked against Spark 4.1:

* ``try_parse_json`` rejects single quotes, ``NaN``, leading zeros and
  trailing commas, but stops after the first complete value and ignores any
  text after it. :func:`_careful_basket` therefore parses the line wrapped as
  ``[line,0]``: the wrapper is an array of exactly two elements ending in our
  ``0`` only when the line holds one value and nothing else. The one way to
  imitate the sentinel from inside the line (``...,0]`` followed by more
  text) is caught by a second parse with a different sentinel, run only for
  lines that contain such text.
* Most lines are plain baskets: one flat object of short integers and simple
  texts. One pattern proves that, and their products are then cut out as text,
  in a fraction of the time that a JSON parser takes. ``from_json`` reads most
  others. Only what it can't settle is parsed as a variant, with the tests above.
* Derived values are produced through one-element generators (:func:`_once`)
  so that the optimizer cannot copy the parse into several operators. The tests
  on variants bind their values in lambdas (:func:`_with`), so that they run for
  those lines alone.
* Numbers keep their JSON type inside a variant: integers within 64 bits are
  ``BIGINT``, larger ones ``DECIMAL``, fractions ``DECIMAL`` and exponents
  ``DOUBLE``. ``schema_of_variant`` tells them apart, where a cast would
  silently turn ``1.0`` or ``"5"`` into an integer.
* Duplicate keys make ``parse_json`` fail unless
  ``spark.sql.variant.allowDuplicateKeys`` is on, in which case the last
  occurrence wins. The setting is read when the expression is analysed, so
  :func:`duplicate_keys_allowed` turns it on only while a plan is built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reasons a basket line is rejected, in the order they are tested.
BAD_FILE_DATE = "bad_file_date"
MALFORMED_JSON = "malformed_json"
INVALID_PRODUCTS = "invalid_products"

# JSON's own white space: space, tab, line feed, carriage return.
_JSON_WS = "[ \\t\\n\\r]*"
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def duplicate_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let ``parse_json`` keep the last of repeated keys while a plan is built."""
    previous = spark.conf.get(_DUPLICATE_KEYS_CONF, None)
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(_DUPLICATE_KEYS_CONF, previous)


def directory_name(path: Column | str) -> Column:
    """The text before the last '/' of a path; empty when there is none."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"^(.*)/[^/]*$", 1)


def file_sale_date(path: Column | str) -> Column:
    """Sales date from a file name ``YYYYMMDD_...``; NULL when the name has none.

    The base name must start with eight ASCII digits and an underscore, and
    the digits must form a real calendar date.
    """
    name = F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)
    # A cast reads dates with dashes several times faster than a pattern reads the digits.
    dashed = F.concat_ws("-", name.substr(1, 4), name.substr(5, 2), name.substr(7, 2))
    return F.when(name.rlike("^[0-9]{8}_"), dashed.try_cast("date"))


def _wrapped(value: Column, sentinel: int) -> Column:
    # The parser refuses numbers of over 1,000 digits, even in keys that nobody reads. Cut to
    # 100 digits they are still numbers, and still too large for an item or a customer.
    long_numbers = F.length(value) > 1000
    short = F.when(long_numbers, F.regexp_replace(value, "([0-9]{100})[0-9]+", "$1")).otherwise(value)
    return F.try_parse_json(F.concat(F.lit("["), short, F.lit(f",{sentinel}]")))


def _closes_at_sentinel(wrapped: Column, sentinel: int) -> Column:
    """The wrapper parsed as exactly ``[value, sentinel]``."""
    return (
        wrapped.isNotNull()
        & (F.to_json(F.variant_get(wrapped, "$[1]", "variant")) == F.lit(str(sentinel)))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )


def _strict_integer(v: Column) -> Column:
    """The BIGINT held by a variant when it is a JSON integer within 64 bits."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The optimizer may copy an aliased expression into every place that uses
    it, including a filter pushed below the projection. Producing the
    columns from a one-element generator makes them a materialised input for
    everything above, so an expensive parse runs once per line.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _with(value: Column, read: Callable[[Column], Column]) -> Column:
    """``read(value)`` with the value computed once, however often ``read`` uses it."""
    return F.transform(F.array(value), read)[0]


def _flat_pattern() -> str:
    """Matches a line that is one strict JSON object with positive integers as its products and at most one customer.

    Its texts hold no quotes, brackets or escapes, so a key in quotes before a colon, and the only brackets, are what they seem.
    """
    scalar = '(?:[1-9][0-9]{0,17}+|null|"[A-Za-z0-9 _.-]*+")'
    customer = f'"[iI]d": ?{scalar}'
    products = '"products": ?\\[(?:[1-9][0-9]{0,17}+(?:, ?[1-9][0-9]{0,17}+)*+)?\\]'
    other = f'"(?!id"|Id"|products")[A-Za-z0-9_]++": ?{scalar}'
    return f"^\\{{(?:(?:{customer}, ?)?{products}|{products}, ?{customer})(?:, ?{other})*+\\}}\\z"


_FLAT = _flat_pattern()


def _flat_basket(value: Column) -> Column:
    """The basket of a line that :func:`_flat_pattern` matches, NULL for other lines."""
    listed = F.substring_index(F.substring_index(value, "[", -1), "]", 1)
    products = F.when(listed == "", F.array().cast("array<bigint>")).otherwise(F.split(listed, ",").try_cast("array<bigint>"))
    customer = F.regexp_extract(value, '"[iI]d": ?([0-9]+)', 1).try_cast("bigint")
    return F.when(value.rlike(_FLAT), _basket(customer, products, F.lit(None).cast("string")))


def _plain_basket(value: Column) -> Column:
    """The line read as a basket in one pass, with proof that nothing follows it.

    The line stands in an array before a mark. The array holds exactly the
    basket and the mark only if the line is one JSON value.
    """
    schema = "`#line` ARRAY<STRUCT<id: BIGINT, Id: BIGINT, products: ARRAY<BIGINT>, `#end`: INT>>, `#bad` STRING"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "#bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit('{"#line":['), value, F.lit(',{"#end":1}]}')), schema, options)
    # By place, as names that differ only in case are the same to Spark.
    return read.cast("STRUCT<line: ARRAY<STRUCT<id: BIGINT, other_id: BIGINT, products: ARRAY<BIGINT>, mark: INT>>, bad: STRING>")


def _is_settled(value: Column, plain: Column) -> Column:
    """Whether :func:`_plain_basket` has read all there is to know; other lines need :func:`_careful_basket`.

    A missing value may be absent, null or of another type. Only a line without
    the key in its text, escaped or not, is sure not to have it.
    """
    basket, mark = F.get(plain["line"], F.lit(0)), F.get(plain["line"], F.lit(1))
    no_id = ~value.contains('"id"') & (basket["other_id"].isNotNull() | ~value.contains('"Id"'))
    settled = (
        plain["bad"].isNull()
        & (F.size(plain["line"]) == 2)
        & (mark["mark"] == 1)
        & (basket["id"].isNotNull() | no_id)
        & ~value.contains('"#')
        & ~value.contains("\\u")
        & ~F.exists(basket["products"], lambda x: x.isNull())
    )
    return F.coalesce(settled, F.lit(False))


def _careful_basket(value: Column) -> Column:
    """``customer_id``, ``products`` and ``fault`` of any line, by the types that its JSON values have."""
    # A line holding ",0]" (with optional blanks or a minus) could close
    # the wrapper early and fake the sentinel; a second parse with
    # another sentinel, made for those lines only, settles it.
    ambiguous = value.rlike(f",{_JSON_WS}-?0{_JSON_WS}\\]")

    def read(parsed: Column) -> Column:
        single = _closes_at_sentinel(parsed["first"], 0) & (parsed["second"].isNull() & ~ambiguous | _closes_at_sentinel(parsed["second"], 1))
        doc = F.variant_get(parsed["first"], "$[0]", "variant")
        # "id" wins whenever the key is present, even with a null or a
        # string; "Id" is read only when "id" is absent.
        customer = F.coalesce(F.variant_get(doc, "$.id", "variant"), F.variant_get(doc, "$.Id", "variant"))
        fields = F.struct(F.coalesce(single, F.lit(False)).alias("json_ok"), F.variant_get(doc, "$.products", "variant").alias("raw"), customer.alias("customer"))
        return _with(fields, typed)

    def typed(fields: Column) -> Column:
        array = F.when(F.schema_of_variant(fields["raw"]).isin("ARRAY<BIGINT>", "ARRAY<VOID>"), F.try_variant_get(fields["raw"], "$", "array<bigint>"))
        return _with(F.struct(fields["json_ok"].alias("json_ok"), array.alias("array"), fields["customer"].alias("customer")), judged)

    def judged(fields: Column) -> Column:
        products_ok = fields["array"].isNotNull() & ~F.exists(fields["array"], lambda x: x.isNull())
        fault = F.when(~fields["json_ok"], F.lit(MALFORMED_JSON)).when(~products_ok, F.lit(INVALID_PRODUCTS))
        readable = fault.isNull()
        return _basket(F.when(readable, _strict_integer(fields["customer"])), F.when(readable, fields["array"]), fault)

    return _with(F.struct(_wrapped(value, 0).alias("first"), F.when(ambiguous, _wrapped(value, 1)).alias("second")), read)


def _basket(customer_id: Column, products: Column, fault: Column) -> Column:
    return F.struct(customer_id.alias("customer_id"), products.alias("products"), fault.alias("fault"))


def read_basket_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Add ``sale_date``, ``customer_id``, ``products`` and ``fault`` to lines.

    ``lines`` needs ``source_file`` and ``value``; other columns pass through.
    ``fault`` is NULL for a line whose text holds a basket, whatever its file's
    name, and otherwise the first failed test: malformed JSON, then invalid
    products. Only lines without a fault have ``customer_id`` and ``products``.
    """
    value = F.col("value")

    def other_basket(plain: Column) -> Column:
        basket = F.get(plain["line"], F.lit(0))
        settled = _basket(F.coalesce(basket["id"], basket["other_id"]), basket["products"], F.lit(None).cast("string"))
        return F.when(_is_settled(value, plain), settled).otherwise(_careful_basket(value))

    with duplicate_keys_allowed(spark):
        # In two steps, as Spark compiles the first but not one that binds values in lambdas.
        flat = _once(lines, sale_date=file_sale_date("source_file"), _flat=_flat_basket(value))
        read = _once(flat, _basket=F.coalesce("_flat", _with(_plain_basket(value), other_basket)))
        return read.select(*lines.columns, "sale_date", "_basket.customer_id", "_basket.products", "_basket.fault")


def classify_basket_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Add ``sale_date``, ``customer_id``, ``products`` and ``reason`` to lines.

    As :func:`read_basket_lines`, but ``reason`` also rejects lines of files
    without a date in their name, and before any other test. Only accepted
    lines keep ``customer_id`` and ``products``.
    """
    dated = F.col("sale_date").isNotNull()
    return read_basket_lines(spark, lines).select(
        *lines.columns,
        "sale_date",
        F.when(dated, F.col("customer_id")).alias("customer_id"),
        F.when(dated, F.col("products")).alias("products"),
        F.when(~dated, F.lit(BAD_FILE_DATE)).otherwise(F.col("fault")).alias("reason"),
    )


def item_tag_id(tag: Column | str) -> Column:
    """Item id of a store tag: a base-10 integer with optional sign, blanks around it ignored.

    NULL for tags such as ``None`` or ``12.0`` and for values beyond 64 bits.
    """
    col = F.col(tag) if isinstance(tag, str) else tag
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def plain_item_tag(tag: Column | str) -> Column:
    """The tag as a plain decimal integer: without blanks, plus sign, leading zeros or a fraction of zeros.

    NULL for tags that are no such integer within 64 bits, such as ``None`` or ``12.5``.
    """
    col = F.col(tag) if isinstance(tag, str) else tag
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)(?:\.0+)?\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint").cast("string"))


def strip_blanks(text: Column | str) -> Column:
    """Remove surrounding white space (Spark's ``trim`` only removes spaces)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def item_type_key(item_type: Column | str) -> Column:
    """Catalog type trimmed and lower-cased; NULL for NULL or empty types."""
    cleaned = F.lower(strip_blanks(item_type))
    return F.when(cleaned != "", cleaned)


def client_key(client: Column | str) -> Column:
    """Caller address trimmed and lower-cased, so ``' 2001:DB8::1 '`` equals ``2001:db8::1``."""
    return F.lower(strip_blanks(client))


def item_path_id(path: Column | str) -> Column:
    """Item id from a request path that is exactly ``/item/<digits>``, within 64 bits."""
    digits = F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"^/item/([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
