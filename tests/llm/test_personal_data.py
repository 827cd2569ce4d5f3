"""Personal data in texts against Python's patterns. All people, addresses and numbers are made up for the tests."""

import random
import re

import pytest

from salestally.llm import personal_data


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(value):
    return re.sub("[^0-9]", "", value)


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits_of(v)) <= 19 and luhn(digits_of(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits_of(v)) <= 15),
]


def expected(text):
    found = [(m.start(), k, m.end(), m.group()) for k, (_, p, good) in enumerate(KINDS) for m in re.finditer(p, text or "") if good(m.group())]
    return sorted(found)


def made_up_texts():
    rng = random.Random(2)
    bits = ["a@b.c", "_d@e.f", "x@y", "@", ".", "1.2.3.4", "5.6.7.8", "999.1.1.1", "0255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (499) 555-6503", "+", "12", " ", "\n", "é", "😀", "word", "-", "+44 20 7946 0958", "%", "("]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(500)]
    return [*texts, None, "", "ana@mail.test 10.0.0.1\n" * 5_000, "1.1." * 2_000]


def test_entities_match_python_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k", "b") for i, t in enumerate(texts)], "doc_id int, text string, key string, base string").repartition(4)
    got = {r["i"]: [tuple(s) for s in r["base"]] for r in personal_data.find_personal_data(docs).selectExpr("row.doc_id i", "base").collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_long_runs_without_entities(spark):
    texts = ["a" * 500_000, "1" * 500_000 + ".", "+1 " * 100_000, "a." * 200_000 + "@"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert personal_data.find_personal_data(docs).where("size(spans) > 0").count() == 0


@pytest.fixture(scope="module")
def letters(spark):
    """Letters in which Quirinia always stands beside her own address, and Tom beside anyone's."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("bar", "lem", "sto", "win") for b in ("ag", "el", "in", "os", "ut")]

    def some(n):
        return " ".join(rng.choice(words) for _ in range(n))

    rows = [(f"{some(30)} Quirinia {some(1)} q.v@mail.test {some(2)} Tom. {some(20)}", i) for i in range(6)]
    rows += [(f"{some(9)} Tom {some(2)} other{i}@mail.test, {some(9)}", i) for i in range(20)]
    rows += [("Zebedee wrote from z@mail.test today.", i) for i in range(50)]
    rows += [(f"{some(40)}", None), (None, None), ("", None)]
    return spark.createDataFrame(rows, "text string, spans int")


def test_words_that_give_an_entity_away_are_found(letters):
    spans = [s for r in personal_data.find_personal_data(letters).collect() for s in r["spans"] if s["kind"] == 4]
    assert [s["value"] for s in spans] == ["Quirinia"] * 6


def test_text_without_personal_data(letters, spark):
    clean = personal_data.without_personal_data(letters)
    assert clean.columns == letters.columns and clean.count() == letters.count()
    texts = [r["text"] for r in clean.collect()]
    assert sum("[term]" in (t or "") for t in texts) == 6 and not any("@" in (t or "") for t in texts)
    assert texts.count(None) == 1 and texts.count("Zebedee wrote from [email] today.") == 50
    rows = [("é" * 600 + " +1 (499) 555-6503, 10.0.0.1" + "é" * 600 + "a@1.2.3.4!",)]
    clean = personal_data.without_personal_data(spark.createDataFrame(rows, "text string")).first()["text"]
    assert clean == "é" * 600 + " [phone], [ip]" + "é" * 600 + "[email]!"
    assert personal_data.without_personal_data(letters.limit(0)).count() == 0


def test_document_counts_are_those_of_each_kind(spark, scratch):
    texts = [*made_up_texts()[:200], "a@b.c d@e.f", "1.2.3.4 a@b.c 5.6.7.8 +1 (499) 555-6503", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = personal_data.document_personal_data(spark, scratch).collect()
    got = {r["doc_id"]: [r[f"n_{name}"] for name, _, _ in KINDS] for r in rows}
    assert got == {i: [sum(s[1] == k for s in expected(t)) for k in range(4)] for i, t in enumerate(texts)}


def test_words_near_an_entity_keep_its_kind(spark):
    docs = spark.createDataFrame([("Ana a@b.c Ben 1.2.3.4 Cleo d@e.f",)], "text string")
    near = personal_data._words_near(personal_data._with_entities(docs)).select("kind", "value").collect()
    assert sorted(map(tuple, near)) == [(0, "a@b.c"), (0, "d@e.f"), (1, "1.2.3.4")]
