"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form. Taking them out doesn't hide whom
they belong to if a name or a nickname stands beside them everywhere. So the
corpus is asked what each word tells: from how often a word stands near an entity
(an address or number) and how often it occurs at all follows how much of the
information that identifies the entity the word reveals. Words above a threshold
are replaced by a general placeholder, like the entities.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.tables import read
from salestally.sources.tables import new_work_dir

# A match may start inside a run of the same characters only where the last match ended (\G): the
# first start in a run fails or takes it all. So the patterns take linear time on any text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word of letters that is no part of an address or a code.
WORD = r"(?<![\p{L}\p{N}_.@%+-])\p{L}{2,}+(?![\p{L}\p{N}_@%+-]|\.[\p{L}\p{N}_])"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words within this many characters of an entity stand near it.
NEAR = 100
#: A word gives an entity away if it reveals this share of its information, in this many different surroundings.
REVEALED, SURROUNDINGS = 0.9, 3

_BLOCK = 512
_SPAN = "struct<start: int, kind: int, end: int, value: string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: Kinds of entities in their order, with their pattern and a further test of each match.
KINDS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("email", EMAIL, lambda value: F.lit(True)),
    ("ip", IP, lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    ("card", CARD, lambda value: F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))),
    ("phone", PHONE, lambda value: F.length(_digits(value)).between(10, 15)),
]
NAMES = [name for name, _, _ in KINDS] + ["term"]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each value and all values before it; values aren't negative.

    Arrays are built in blocks, as adding to one long array would copy it each time.
    """

    def within(block: Column, start: Column) -> Column:
        first = F.struct(start.alias("last"), F.array().cast("array<int>").alias("all"))

        def add(so_far: Column, value: Column) -> Column:
            last = combine(so_far["last"], value)
            return F.struct(last.alias("last"), F.concat(so_far["all"], F.array(last)).alias("all"))

        return F.aggregate(block, first, add, lambda done: done["all"])

    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))
    whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
    starts = F.concat(F.array(F.lit(0)), within(whole, F.lit(0)))
    result = F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), within))
    return F.when(F.size(values) > 0, result).otherwise(F.array().cast("array<int>"))


def _add_matches(rows: DataFrame, name: str, text: str, pattern: str) -> DataFrame:
    """Add the matches of a pattern in ``text``, the pieces of text around them and where each match ends."""
    rows = rows.withColumn(f"{name}_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    pieces = F.when(F.size(f"{name}_found") > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
    rows = rows.withColumn(f"{name}_pieces", pieces)
    lengths = F.zip_with(F.slice(f"{name}_pieces", F.lit(1), F.size(f"{name}_found")), f"{name}_found", lambda piece, match: F.length(piece) + F.length(match))
    return rows.withColumn(f"{name}_ends", _running(lengths, lambda a, b: a + b))


def _spans(name: str, kind: int, good: Callable[[Column], Column]) -> Column:
    pairs = F.zip_with(f"{name}_found", f"{name}_ends", lambda value, end: F.struct(end - F.length(value), F.lit(kind), end, value).cast(_SPAN))
    return F.filter(pairs, lambda span: good(span["value"]))


def _with_entities(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, its ``text`` (never null), the text's ``key`` and all entities as ``base``, in order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.md5(text.cast("binary")).alias("key"))
    for name, pattern, _ in KINDS:
        rows = _add_matches(rows, name, "text", pattern)
    found = F.concat(*[_spans(name, kind, good) for kind, (name, _, good) in enumerate(KINDS)])
    return rows.withColumn("base", F.array_sort(found))


def _words_near(rows: DataFrame) -> DataFrame:
    """``key, kind, value, words`` of every entity: the words on both sides of it, in order."""
    sides = []
    for kind, (name, _, good) in enumerate(KINDS):
        before = F.transform(f"{name}_pieces", lambda piece: F.when(F.length(piece) <= NEAR, piece).otherwise(F.regexp_replace(F.substring(piece, -NEAR, NEAR), r"^\S+", "")))
        after = F.transform(f"{name}_pieces", lambda piece: F.when(F.length(piece) <= NEAR, piece).otherwise(F.regexp_replace(F.substring(piece, 1, NEAR), r"\S+$", "")))
        near = F.arrays_zip(F.col(f"{name}_found").alias("value"), before.alias("before"), F.slice(after, F.lit(2), F.size(after)).alias("after"))
        near = F.filter(near, lambda x: x["value"].isNotNull() & good(x["value"]))
        sides.append(F.transform(near, lambda x: F.struct(F.lit(kind).alias("kind"), F.lower(x["value"]).alias("value"), F.concat_ws(" ", x["before"], x["after"]).alias("near"))))
    near = rows.where(F.size("base") > 0).select("key", F.inline(F.concat(*sides)))
    return near.select("key", "kind", "value", F.regexp_extract_all(F.lower("near"), F.lit(WORD), F.lit(0)).alias("words"))


def revealing_terms(docs: DataFrame, revealed: float = REVEALED, surroundings: int = SURROUNDINGS) -> DataFrame:
    """``(key, terms)``: for texts, named by their md5, the lower-case words that give one of their entities away.

    A word reveals an entity by the pointwise mutual information of the two, as
    a share of the entity's own information. A word must have been seen near
    the entity between ``surroundings`` different pairs of neighbours, so that
    copies of one passage are no evidence.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "personal-data")
    _words_near(_with_entities(docs)).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    entity = ["kind", "value"]
    around = F.transform("words", lambda word, i: F.struct(word.alias("term"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("around")))
    seen = near.select("key", *entity, F.inline(around))
    together = seen.groupBy(*entity, "term", "around").agg(F.count("*").alias("n")).groupBy(*entity, "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("places"))
    together = together.where(F.col("places") >= surroundings)
    entities = near.groupBy(*entity).agg(F.count("*").alias("n_entity"))
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(WORD), F.lit(0))).alias("term"))
    words.groupBy("term").agg(F.count("*").alias("n_term")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total = words.agg(F.sum("n_term")).first()[0] or 0

    known = together.join(words, "term").join(entities, entity)
    information = F.log2(F.lit(float(total)) / F.col("n_entity"))
    mutual = information + F.log2(F.least("n_both", "n_term") / F.col("n_term"))
    known.where((information > 0) & (mutual >= information * revealed)).select(*entity, "term").write.parquet(f"{folder}/revealing")
    revealing = spark.read.parquet(f"{folder}/revealing")
    terms = seen.join(revealing, [*entity, "term"]).groupBy("key").agg(F.collect_set("term").alias("terms"))
    terms.write.parquet(f"{folder}/terms")
    return spark.read.parquet(f"{folder}/terms")


def find_personal_data(docs: DataFrame, revealed: float = REVEALED, surroundings: int = SURROUNDINGS) -> DataFrame:
    """Every row as ``row``, with its ``text``, its entities ``base`` and with the revealing words too in ``spans``.

    Takes ``text``; a null text is empty and has no spans. Spans are ``(start, kind,
    end, value)``, in code points and without the end, in order of start and
    kind; ``kind`` counts through ``NAMES``. Repeated rows all stay, and each
    occurrence counts.
    """
    terms = revealing_terms(docs, revealed, surroundings)
    rows = _with_entities(docs).select("row", "text", "key", "base").join(terms, "key", "left")
    words = F.when(F.col("terms").isNotNull(), F.col("text")).otherwise(F.lit(""))
    rows = _add_matches(rows.withColumn("wordy", words), "term", "wordy", WORD)
    found = _spans("term", len(KINDS), lambda value: F.array_contains("terms", F.lower(value)))
    return rows.select("row", "text", "base", F.array_sort(F.concat("base", found)).alias("spans"))


def without_personal_data(docs: DataFrame, revealed: float = REVEALED, surroundings: int = SURROUNDINGS) -> DataFrame:
    """The rows with all columns, where each span of the text is replaced by its kind in brackets, such as ``[email]``.

    Of overlapping spans the first one names the kind, and all of them go.
    """
    rows = find_personal_data(docs, revealed, surroundings)
    rows = rows.withColumn("blocks", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)))
    rows = rows.withColumn("reached", F.concat(F.array(F.lit(0)), _running(F.transform("spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b))))

    def cut(start: Column, end: Column) -> Column:
        first, last = F.floor(start / _BLOCK).cast("int"), F.floor((end - 1) / _BLOCK).cast("int")
        held = F.array_join(F.slice("blocks", first + 1, last - first + 1), "")
        return F.when(end > start, F.substring(held, start % _BLOCK + 1, end - start)).otherwise(F.lit(""))

    def part(span: Column, reached: Column) -> Column:
        kind = F.element_at(F.array(*map(F.lit, NAMES)), span["kind"] + 1)
        return F.when(span["start"] >= reached, F.concat(cut(reached, span["start"]), F.lit("["), kind, F.lit("]"))).otherwise(F.lit(""))

    parts = F.zip_with("spans", F.slice("reached", F.lit(1), F.size("spans")), part)
    clean = F.concat(F.array_join(parts, ""), cut(F.element_at("reached", -1), F.length("text")))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    return rows.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    name = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every document: counts per kind, a digest of the entities and all spans."""
    found = find_personal_data(read(spark, tables_dir, "documents"))
    # A second parameter of the function would be the position in the array.
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}") for kind, (name, _, _) in enumerate(KINDS)]
    return found.select(F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
