"""Phrase counts and collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salestally.llm import collocations


def brute_force(rows, least, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                f.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    rows = []
    for (lang, p), a in found.items():
        if any(len(q) > len(p) and other == lang and p in (q[:-1], q[1:]) and 2 * b >= a for (other, q), b in found.items()):
            continue
        score, _, left, right = min((1_000_000 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
        rows.append((lang, " ".join(p), a, left, right, n[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    out, rank = [], Counter()
    for lang, *rest in rows:
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], *rest))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    common = ["the", "red", "Sea", "über", "of", "naïve", "cat", "sat"]
    out = []
    for i in range(400):
        words = [rng.choice(common) if rng.random() < 0.6 else f"w{rng.randrange(300)}" for _ in range(rng.randrange(40))]
        out.append(("".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for w in words) + rng.choice(["", "new york city hall"]), rng.choice(["en", "de", None, "", "und"])))
    return [*out, *[("Copy of one text. New york", "en")] * 60, (None, "en"), ("", "fr"), ("...", "fr"), ("x" * 200_000, "en"), ("to be or not " * 30_000, "en"), ("a\x00b " * 12, "xx")]


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_collocations_match_brute_force(spark, rows, shards):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string").repartition(5)
    got = [tuple(r) for r in collocations.collocations(docs, 5, 30, shards).orderBy("lang", "rank").collect()]
    assert got == brute_force(rows, 5, 30)


def test_scores_pass_64_bits(spark):
    big = 3_000_000_000_000
    row = spark.range(1).select(collocations._score(*(collocations.F.lit(x) for x in (big, big, big + 1))).alias("s")).first()
    assert row["s"] == 1_000_000 * big * big // (big * (big + 1)) == 999_999


def test_empty_table_has_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_shared_entries_start_no_phrase_early():
    """The entry of "no no" is active from scan 1, through another phrase, but "no" itself only from scan 2."""
    active = np.zeros(collocations.ENTRIES, np.uint8)
    one, two = collocations._entries(pa.record_batch({"lang": ["en", "en"], "phrase": ["no", "no no"]}))
    active[one], active[two] = 2, 1
    batch = pa.record_batch({"lang": ["en"], "text": ["no no no no"]})

    def count(scan):
        parts = collocations._count_phrases(batch, np.where(active <= scan, active, 0), scan, 2)
        return [r for part in parts for r in part.to_pylist() if r["phrase"] == "no no no"]

    whole = [{"lang": "en", "phrase": "no no no", "since": 2, "n": 2}]
    assert [count(scan) for scan in range(5)] == [[], [], whole, whole, []]
