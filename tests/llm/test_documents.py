"""The document operators on small made-up tables with odd rows, against brute force or an exact round trip."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salestally.llm import decontamination, exact_copies, grammar, language, mixing, near_duplicates, sharding, token_counts, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, rest string, bucket string"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sot", "vil") for c in ("a", "en", "ig")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def made_up_documents():
    """Copies, near copies, null, empty and very short texts, one long text and a document without id."""
    rng = random.Random(4)
    base = prose(rng, 80).split(" ")
    rows = []
    for i in range(120):
        if i % 4 == 0:
            text = list(base)
            for _ in range(i % 9):
                text[rng.randrange(80)] = f"edit{i}"
            rows.append(" ".join(text))
        else:
            rows.append(prose(rng, rng.randint(1, 60)))
    rows += [None, None, "", " \t\n", "one", "ONE", "one two", "...", "x" * 300_000, prose(rng, 30_000), rows[1], rows[1]]
    out = [(i, text, ("aa", "bb", None)[i % 3], (None, "s1", "s2", "é")[i % 4], "r", "b") for i, text in enumerate(rows)]
    return [*out, (None, "no id here at all", None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_near_duplicates_match_brute_force(docs, no_docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) for i in ids} == {i: (len(sets[i]), group[i], group[i] == i) for i in ids}
    assert got[None]["kept"]
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_superminhash_estimates_similarity():
    rng = np.random.RandomState(0)
    pool = rng.randint(1, 1 << 62, 3000).astype(np.uint64)
    a, b = pool[:2000], pool[1000:]
    signature = near_duplicates.superminhash(np.concatenate([a, b]), np.repeat([0, 1], 2000), 2, 512)
    assert abs((signature[0] == signature[1]).mean() - 1 / 3) < 0.08


def test_parity_maps_never_hide_a_link():
    rng = random.Random(8)
    base = prose(rng, 200).split(" ")
    texts = [" ".join(rng.choice(WORDS) if rng.random() < i / 100 else w for w in base) for i in range(30)] + ["", None]
    column = pa.array(texts, pa.string())
    sets = near_duplicates.shingle_sets(column)
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": column})
    maps = [sum((x % 2**64) << 64 * k for k, x in enumerate(m)) for b in near_duplicates._parities(iter([batch])) for m in b["parity"].to_pylist()]
    for a, b in zip(range(len(texts)), range(1, len(texts))):
        flipped, differ = (maps[a] ^ maps[b]).bit_count(), len(np.setxor1d(sets[a], sets[b]))
        assert differ / 2 <= flipped <= differ and (differ - flipped) % 2 == 0


def test_pairs_are_ruled_out_by_their_shingles_alone(spark):
    base = [0] * (near_duplicates.PARITY_BITS // 64)
    rows = [(i, 100, base, 100, [(1 << flipped) - 1, *base[1:]]) for i, flipped in enumerate((0, 28, 29))]
    pairs = spark.createDataFrame(rows, "id int, a_n long, a_parity array<long>, b_n long, b_parity array<long>")
    assert [r["id"] for r in pairs.where(near_duplicates._near_enough("a_", "b_")).orderBy("id").collect()] == [0, 1]


def test_exact_copies_keep_the_largest_id_even_if_hashes_collide(docs, no_docs, rows):
    same = defaultdict(list)
    for doc_id, text, *_ in rows:
        same[text or ""].append(doc_id)
    expected = set()
    for text, ids in same.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_copies.exact_copies(docs).collect()} == expected
    assert {tuple(r) for r in exact_copies.exact_copies(docs, lambda text: F.length(text) % 3).collect()} == expected
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_mix_meets_its_targets_and_repeats_itself(docs, no_docs, rows):
    mixed = mixing.mix_sources(docs).collect()
    assert Counter((r["doc_id"], r["_copies"]) for r in mixed) == Counter((r["doc_id"], r["_copies"]) for r in mixing.mix_sources(docs.repartition(5)).collect())
    assert {r["doc_id"]: r["_size"] for r in mixed} == {r[0]: len(words_of(r[1])) for r in rows}
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in mixed:
        sizes[r["source"]] += r["_size"]
        taken[r["source"]] += r["_size"] * r["_copies"]
        target[r["source"]] = r["_target"]
        largest[r["source"]] = max(largest[r["source"]], r["_size"])
        assert 0 <= r["_copies"] <= 2
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    assert mixing.take_mix(docs).count() == sum(r["_copies"] for r in mixed)
    assert mixing.take_mix(no_docs).count() == 0


def test_shards_hold_equal_texts_together(docs, no_docs, rows):
    placed = sharding.shard_slots(sharding.with_shards(docs.where("length(text) < 1000 or text is null"), 4)).collect()
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in placed:
        size[r["shard"]] += len((r["text"] or "").encode()) + 16
        slots[r["shard"]].append(r["slot"])
        shards[r["text"]].add(r["shard"])
    assert set(size) == {0, 1, 2, 3} and max(size.values()) - min(size.values()) < 0.1 * max(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert sharding.with_shards(no_docs).count() == 0


def test_packing_fills_the_tightest_bin():
    assert sharding.pack([7, 5, 3, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert sharding.pack([7, 5], 10, most=1) is None
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 100) for _ in range(2000)), reverse=True)
    free, expected = [], []
    for s in sizes:  # the same rule by looking at all bins
        fits = [(space, b) for b, space in enumerate(free) if space >= s]
        b = min(fits)[1] if fits else len(free)
        if not fits:
            free.append(500)
        free[b] -= s
        expected.append(b)
    assert sharding.pack(sizes, 500) == expected


@pytest.fixture(scope="module")
def tokenizers_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(docs, no_docs, rows, tokenizers_dir):
    import sentencepiece

    file = f"{tokenizers_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, file).collect()}
    assert got == {r[0]: (len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows}
    words, rng = token_counts.WordTokens(file), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice([" ", "  ", "the", "▁", "\n", "é", "</s>", "　", "xyzq", "\x00", "1."]) for _ in range(rng.randint(0, 9)))
        assert words.count(text) == len(model.encode(text))
    assert token_counts.token_counts(no_docs, file).count() == 0


def test_token_files_round_trip(spark, docs, no_docs, rows, tokenizers_dir, scratch):
    from tokenizers import Tokenizer

    file = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer, start = Tokenizer.from_file(file), 0
    token_files.write_token_files(docs, file, f"{scratch}/ids")
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[doc_id]["start"], np.frombuffer(got[doc_id]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = sorted(doc_id for doc_id in got if doc_id is not None)[::3]
    single = {r["doc_id"]: (r["n_tokens"], r["ids"]) for r in token_files.read_documents(spark, f"{scratch}/ids", [*some, -99]).collect()}
    assert single == {doc_id: (got[doc_id]["n_tokens"], got[doc_id]["ids"]) for doc_id in some}
    token_files.write_token_files(no_docs, file, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_word_ids_equal_the_tokenizer(tokenizers_dir):
    from tokenizers import Tokenizer

    file, rng = f"{tokenizers_dir}/word_bpe_49k.json", random.Random(2)
    pieces = [*"abcdeAB .,!?<|>%$*-_\t\n'’²½éßİΣς中\u0301\u0338\u200d", "  ", "'s", "'LL", "word", "<|endoftext|>"]
    texts = ["", "x" * 100_000, *("".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(5000))]
    got = token_files.WordIds(file).encode(pa.array(["other", *texts, None]).slice(1))
    assert [ids.tolist() for ids in got] == [e.ids for e in Tokenizer.from_file(file).encode_batch([*texts, ""], add_special_tokens=False)]


def test_grammar_replaces_until_no_pair_is_frequent():
    ids = np.tile(np.random.RandomState(3).permutation(900), 400)
    symbols, rules, lengths = grammar.compress(ids)
    assert np.unique(symbols[:-1] << 32 | symbols[1:], return_counts=True)[1].max() < grammar.LEAST_PAIRS
    assert lengths.max() > 100 and (grammar.expand(symbols, rules, 900) == ids).all()


def test_grammar_expands_to_its_input():
    ids = np.array(([1, 2, 3, 1, 2] * 400) + [7] * 333 + list(range(50)), np.uint32)
    symbols, rules, lengths = grammar.compress(ids)
    base = int(ids.max()) + 1
    assert len(symbols) < len(ids) / 4 and (grammar.expand(symbols, rules, base) == ids).all()
    assert (grammar.expand_range(symbols, rules, lengths, base, 100, 2100) == ids[100:2100]).all()


def test_contaminated_documents_are_found_by_template(spark, docs, no_docs):
    # Made-up benchmark questions and texts that repeat, alter or only resemble them.
    question = "A train with 40 wagons leaves the town where Anna lives and needs 3 hours for the way to her old school"
    items = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    texts = {
        1: f"before this. {question} and more",
        2: "so it goes. " + question.replace("40", "55").replace("Anna", "Berta"),
        3: "A train with wagons leaves the town and someone needs hours for the way to school",
        4: question.upper(),
        5: None,
    }
    found = decontamination.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]): r["verbatim"] for r in found} == {(1, 1): True, (2, 1): False, (4, 1): True}
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_benchmark_items_are_found_with_changed_added_and_missing_words(spark):
    # Made-up questions and altered copies of them.
    long = "A train with 40 wagons leaves the town where our friend Anna lives and then needs 3 hours for the steep way up to her old school beside the quiet green lake"
    short = "which of these old stones would sink first if all of them were thrown into that deep well"
    texts = {
        1: long.replace("Anna", "Mary Jones"),
        2: long.replace(" steep", ""),
        3: long.replace("for the", "for all the"),
        4: "so. " + short.replace("first", "last") + " and more",
        5: " ".join(short.split()[:9]),
        6: " ".join(reversed(short.split())),
    }
    items = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 2)}
    assert all(r["covered"] > 0.9 for r in found)


def test_benchmark_items_are_found_whatever_the_case_and_place_of_names(spark):
    # A made-up question and copies of it.
    question = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. Then how many does Tom have?"
    texts = {1: question.replace("Tom", "Bob"), 2: question.lower(), 3: question.upper(), 4: question.replace("Tom", "Mary Jones").replace("5", "7")}
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), items).collect()
    assert {r["doc_id"]: (r["covered"], r["verbatim"]) for r in found} == {1: (1, False), 2: (1, True), 3: (1, True), 4: (1, False)}


def test_very_short_benchmark_items_are_found_only_word_for_word(spark):
    # Made-up items, of which the first three say too little.
    items = spark.createDataFrame([(1, "42"), (2, "What is 7?"), (3, "5 km"), (4, "Define osmotic pressure 3")], "item_id long, text string")
    texts = [(1, "There are 17 ways, and what is 9 to one who walks 8 km?"), (2, "Now define osmotic pressure 3."), (3, "Now define osmotic pressure 4."), (4, "42")]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [tuple(r) for r in found] == [(2, 4, 1.0, True)]


def test_languages_are_told_apart(spark, no_docs):
    # Made-up languages: each has syllables of its own.
    rng = random.Random(3)
    words = {"aa": ["kalo", "mirena", "tusova", "lokami"], "bb": ["straff", "grumpf", "kwertz", "blonk"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(9)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(learned)
    new = [(1, "mirena kalo!"), (2, "GRUMPF blonk"), (3, None), (4, ""), (5, "12 + 34")]
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert language.keep_known_languages(learned).count() == 200
    assert language.keep_known_languages(no_docs).count() == 0


def test_toxicity_is_learned_from_labels(spark, no_docs):
    # Made-up insults: words that start with "zorg" occur in toxic documents alone.
    rng = random.Random(6)
    rows = [(i, prose(rng, 30) + (f" zorg{rng.choice('aeiou')}k " if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = [(1, "you ZORGUX"), (2, prose(rng, 50)), (3, None), (4, "")]
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got[1] >= toxicity.TOXIC and max(got[2], got[3], got[4]) < 0.3
    unlabelled = toxicity.fit_toxicity(no_docs, table.limit(0))
    assert toxicity.score_toxicity(no_docs, unlabelled).count() == 0


def test_items_with_a_quarter_of_their_words_changed_are_found_at_every_spacing(spark):
    """All words are made up; each document changes every fourth word of one item, from another start on."""
    items, docs, expected = [], [], set()
    for own, n in zip("qrstuvw", (5, 8, 9, 12, 16, 22, 41), strict=True):
        words = [f"{'abcdefghijkl'[i % 12]}{'uvwxyz'[i // 12]}{own}ol" for i in range(n)]
        items.append((n, " ".join(words)))
        for first in range(4):
            changed = set(list(range(first, n, 4))[: n // 4])
            text = " ".join(f"other{'abcdefghij'[i % 10]}" if i in changed else w for i, w in enumerate(words))
            docs.append((100 * n + first, f"some words before {text} and some after"))
            expected.add((100 * n + first, n))
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
