"""Benchmark decontamination by templates, which also finds questions with other numbers, names or units."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.tables import id_and_text, read
from salestally.llm.wordhash import hash_spans, mix, text_bytes, windows, word_spans

#: Words of the windows that find the items to align, and items of so many words or fewer that need windows of two.
WINDOW, BRIEF = 3, 8
#: Items with fewer words are only found word for word.
ALIGNED = 5
#: Share of a benchmark item's words, in per cent, that a document must hold in order and in one place.
COVERED = 75
#: An item with fewer words besides numbers, names and units says too little to be found.
PLAIN_WORDS = 3
#: Bits of the filter that keeps documents without a benchmark item's window from leaving the scan.
_FILTER_BITS = 25
#: Longer items are aligned in pieces of so many words.
_PIECE = 1000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds lb lbs ml l liter liters litre litres gallon gallons "
    "s sec second seconds min minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees mph kmh"
)
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".,;:!?\"'()[]{}<>*_`"]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?:\n"]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
#: Templates' placeholders.
NUMBER, NAME, UNIT = np.uint64(11), np.uint64(12), np.uint64(13)


def _unit_hashes() -> np.ndarray:
    raw, at = text_bytes(pa.array([UNITS]))
    return np.sort(hash_spans(raw, *word_spans(raw, at)[:2]))


class Words(NamedTuple):
    """The words of many texts: hash, placeholder (0 for a plain word) and whether it may be a name, and each text's first word."""

    hashes: np.ndarray
    kind: np.ndarray
    capital: np.ndarray
    first: np.ndarray

    def of(self, text: int) -> Words:
        return self.part(slice(self.first[text], self.first[text + 1]))

    def part(self, part: slice) -> Words:
        hashes = self.hashes[part]
        return Words(hashes, self.kind[part], self.capital[part], np.array([0, len(hashes)]))

    def runs(self) -> np.ndarray:
        """A number for each word, which neighbouring names share, and neighbouring numbers."""
        new = np.ones(len(self.kind), bool)
        new[1:] = (self.kind[1:] != self.kind[:-1]) | ((self.kind[1:] != NAME) & (self.kind[1:] != NUMBER))
        new[self.first[self.first < len(new)]] = True
        return np.cumsum(new) - 1

    def forms(self) -> tuple[Words, Words]:
        """The words with names as placeholders, and with names as plain words, which also fit a copy in other case."""
        return self, self._replace(kind=np.where(self.kind == NAME, np.uint64(0), self.kind))


def split_words(texts: pa.Array) -> Words:
    """The words of each text, with placeholders for numbers, names and units.

    Marks around a word are dropped, and so are words of marks alone. A word with
    a digit is a number; a capitalised word inside a sentence is a name, unless
    all of it is in capitals, and then it is also one at the start of the text's
    sentences. Case is ignored for A-Z and Latin letters with accents.
    """
    raw, at = text_bytes(texts)
    accented = np.zeros(len(raw), bool)
    accented[1:] = (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E)
    capitals = accented | ((raw >= 65) & (raw <= 90))
    raw = raw + np.where(accented, 32, 0).astype(np.uint8)
    starts, ends, _ = word_spans(raw, at)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(len(at), np.int64))
    stop_before = np.ones(len(starts), bool)
    stop_before[1:] = _STOPS[raw[ends[:-1] - 1]] | _STOPS[raw[starts[1:] - 1]] | (np.searchsorted(at, starts[1:], side="right") != np.searchsorted(at, starts[:-1], side="right"))
    for _ in range(3):
        starts = starts + ((starts < ends) & _MARKS[raw[np.minimum(starts, len(raw) - 1)]])
        ends = ends - ((starts < ends) & _MARKS[raw[ends - 1]])
    held = starts < ends
    starts, ends, stop_before = starts[held], ends[held], stop_before[held]
    words = hash_spans(raw, starts, ends)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[raw])])
    capital = (capitals[starts] | (accented[np.minimum(starts + 1, len(raw) - 1)])) & ~capitals[ends - 1]
    name = capital & ~stop_before
    in_text = words ^ mix(np.searchsorted(at, starts, side="right").astype(np.uint64))
    name[capital] |= np.isin(in_text[capital], in_text[name])
    kind = np.where(digits[ends] > digits[starts], NUMBER, np.where(np.isin(words, _unit_hashes()), UNIT, np.where(name, NAME, np.uint64(0))))
    return Words(words, kind, capital, np.searchsorted(starts, at))


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(template, start, end)`` of all windows of ``size`` placeholders and plain words; windows may span two texts.

    Names in a row are one placeholder, and so are numbers.
    """
    run = words.runs()
    heads = np.flatnonzero(np.diff(run, prepend=-1))
    template = np.where(words.kind > 0, words.kind, words.hashes)[heads]
    hashes = windows(template, size) + np.uint64(size)
    return hashes, heads[: len(hashes)], np.append(heads, len(run))[size:]


def _inside(words: Words, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each window, and whether the window ends in it."""
    owner = np.searchsorted(words.first, start, side="right") - 1
    return owner, end <= words.first[owner + 1]


def _window_size(item: Words) -> int:
    """The size of an item's windows, given its words with names as plain words."""
    n = len(np.unique(item.runs()))
    return min(WINDOW if n > BRIEF else 2, n)


def _windows_left(n_windows: np.ndarray, size: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """How many of an item's windows are intact at least after the most changes it may have; each change breaks ``size`` of them."""
    return np.maximum(n_windows - size * (n_words * (100 - COVERED) // 100), 1)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of each item with enough plain words, and how many of them a document must hold."""
    for batch in batches:
        with_names, literal = split_words(batch["text"]).forms()
        n_words = np.diff(with_names.first)
        enough = np.array([(with_names.of(i).kind == 0).sum() >= PLAIN_WORDS for i in range(batch.num_rows)], bool)
        whole = np.array([_window_size(literal.of(i)) for i in range(batch.num_rows)], np.int64)
        runs = np.array([len(np.unique(with_names.of(i).runs())) for i in range(batch.num_rows)], np.int64)
        least = _windows_left(runs - whole + 1, whole, n_words)
        for words in (with_names, literal):
            for size in sorted(set(whole[enough].tolist())):
                hashes, start, end = _windows(words, size)
                owner, fits = _inside(words, start, end)
                fits &= enough[owner] & (whole[owner] == size)
                owner, start = owner[fits], start[fits]
                yield pa.record_batch(
                    {
                        "item": batch["item"].take(pa.array(owner)),
                        "least": pa.array(least[owner].astype(np.int32)),
                        "size": pa.array(np.full(len(owner), size, np.int32)),
                        "start": pa.array((start - words.first[owner]).astype(np.int32)),
                        "template": pa.array(hashes[fits].view(np.int64)),
                    }
                )


def _probes(hashes: np.ndarray) -> list[np.ndarray]:
    """The two bits of the filter that stand for each window."""
    return [(hashes >> np.uint64(k)) & np.uint64((1 << _FILTER_BITS) - 1) for k in (0, 64 - _FILTER_BITS)]


def _seeded(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """The documents with windows that the filter lets pass, and these windows."""
    for batch in batches:
        for low in range(0, batch.num_rows, 1024):
            part = batch.slice(low, 1024)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for words, size in product(split_words(part["text"]).forms(), sizes):
                hashes, start, end = _windows(words, size)
                at = np.arange(len(hashes))
                for k in range(2):
                    bits = _probes(hashes[at])[k]
                    at = at[(wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                owner, fits = _inside(words, start[at], end[at])
                found.append((owner[fits], hashes[at][fits]))
            owner, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
            held = np.unique(owner)
            lists = [np.unique(hashes[owner == i]).view(np.int64) for i in held]
            yield pa.record_batch(
                {"doc_id": part["doc_id"].take(pa.array(held)), "text": part["text"].take(pa.array(held)), "templates": pa.array(lists, pa.list_(pa.int64()))}
            )


def _best_place(item: Words, doc: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of the best local alignment that match, by their numbers in the item and in the document."""
    equal = item.hashes[:, None] == doc.hashes
    for kind in (NUMBER, UNIT):
        equal |= (item.kind == kind)[:, None] & (doc.kind == kind)
    equal |= (item.kind == NAME)[:, None] & doc.capital
    # A match adds 2; a changed, missing or added word takes 1.
    gain, along = np.where(equal, 2, -1), np.arange(len(doc.hashes) + 1)
    score = np.zeros((len(item.hashes) + 1, len(along)), np.int32)
    for i, row in enumerate(gain):
        best = np.maximum(score[i] - 1, 0)
        np.maximum(best[1:], score[i, :-1] + row, out=best[1:])
        score[i + 1] = np.maximum.accumulate(best + along) - along
    i, j = (int(x) for x in np.unravel_index(score.argmax(), score.shape))
    pairs = []
    while score[i, j] > 0:
        if score[i, j] == score[i - 1, j - 1] + gain[i - 1, j - 1]:
            i, j = i - 1, j - 1
            if equal[i, j]:
                pairs.append((i, j))
        elif score[i, j] == score[i - 1, j] - 1:
            i -= 1
        else:
            j -= 1
    return tuple(np.array(pairs[::-1], np.int64).reshape(-1, 2).T)


def _covered(item: Words, doc: Words, at: np.ndarray, to: np.ndarray) -> tuple[int, bool]:
    """How many of the item's words the matches cover, 0 if a value has several replacements; and whether all values are the item's own.

    Where a value stays in some places, the others are changed words. A name of
    another number of words covers the whole name.
    """
    run, doc_run = item.runs(), doc.runs()
    own, kept, values = item.hashes[at] == doc.hashes[to], np.ones(len(at), bool), defaultdict(list)
    for k in np.flatnonzero(item.kind[at] > 0).tolist():
        values[int(item.hashes[at[k]])].append(k)
    for places in values.values():
        if own[places].any():
            kept[places] = own[places]
        elif len(places) > 1 and not set.intersection(*[set(doc.hashes[np.searchsorted(doc_run, r) : np.searchsorted(doc_run, r, side="right")].tolist()) for r in doc_run[to[places]]]):
            return 0, False
    return int(np.isin(run, run[at[kept]]).sum()), bool(own.all())


def _find(item: Words, doc: Words, starts: np.ndarray) -> tuple[int, bool]:
    """The most words of the item that the document holds in one place, and whether the values there are the item's own.

    Only stretches with one of ``starts``, where windows of the item start, are aligned.
    """
    n, found = len(item.hashes), (0, False)
    for low in range(0, len(doc.hashes), 2 * n):
        todo = [(low, min(low + 4 * n, len(doc.hashes)))]
        while todo:
            a, b = todo.pop()
            if np.searchsorted(starts, a) == np.searchsorted(starts, b):
                continue
            part = doc.part(slice(a, b))
            at, to = _best_place(item, part)
            found = max(found, _covered(item, part, at, to))
            if found == (n, True):
                return found
            if len(to):
                todo += [(a, a + int(to[0])), (a + int(to[-1]) + 1, b)]
    return found


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The items that each document holds, of those listed with it."""
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            doc = split_words(batch["text"].slice(row, 1))
            listed = batch["items"][row].as_py()
            items = split_words(pa.array([x["item_text"] for x in listed], pa.string()))
            for i, x in enumerate(listed):
                item = items.of(i)
                n = len(item.hashes)
                size = _window_size(item.forms()[1])
                if len(np.unique(item.forms()[1].runs())) < ALIGNED:
                    if np.isin(windows(item.hashes, n), windows(doc.hashes, n)).any():
                        out.append((batch["doc_id"][row].as_py(), x["item_id"], 1.0, True))
                    continue
                starts = [np.zeros(0, np.int64)]
                for item_form, doc_form in zip(item.forms(), doc.forms(), strict=True):
                    hashes, start, _ = _windows(doc_form, size)
                    starts.append(start[np.isin(hashes, _windows(item_form, size)[0])])
                starts = np.unique(np.concatenate(starts))
                places = [_find(item.part(slice(low, low + _PIECE)), doc, starts) for low in range(0, n, _PIECE)]
                covered = sum(p[0] for p in places)
                if 100 * covered >= COVERED * n:
                    out.append((batch["doc_id"][row].as_py(), x["item_id"], covered / n, all(p[1] for p in places)))
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = {"doc_id": pa.int64(), "item_id": pa.int64(), "covered": pa.float64(), "verbatim": pa.bool_()}
        yield pa.record_batch({name: pa.array(c, t) for (name, t), c in zip(types.items(), columns, strict=True)})


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents that hold an item of a benchmark, word for word or with other numbers, names and units.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``. Returns
    ``doc_id, item_id, covered, verbatim`` for each document that holds at least
    75 % of the item's words in order and in one place, if each value in the
    item's slots was replaced by one value throughout. Words may be changed, added
    or left out, case may differ, and a name may have another number of words. ``covered`` is that
    share, and ``verbatim`` tells whether the values are the item's own.

    Windows of three words, or two for items of up to eight, find the pairs to
    align. Each changed, missing or added word breaks only the windows around it, so
    a document with changes to at most a quarter of the words always keeps enough of
    them; with more added words between, it may be missed. A filter of fixed size, set
    from all benchmark windows, first drops documents without one. Null and empty
    texts match nothing. An item of fewer than five words is only found word for word, and
    one with fewer than three words besides numbers, names and units is not found at all.
    Repeated items are reported once by id.
    """
    texts = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("item_text")).distinct()
    texts = texts.withColumn("item", F.monotonically_increasing_id()).checkpoint()
    schema = "item long, least int, size int, start int, template long"
    items = texts.select("item", F.col("item_text").alias("text")).mapInArrow(_item_windows, schema).checkpoint()
    wanted = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
    low = F.col("template").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    high = F.shiftrightunsigned("template", 64 - _FILTER_BITS)
    bits = items.select(F.explode(F.array(low, high)).alias("bit")).distinct().toPandas()["bit"].to_numpy()
    np.bitwise_or.at(wanted, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    sizes = [r[0] for r in items.select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _seeded(batches, shared.value, sizes)

    found = id_and_text(docs).mapInArrow(seeded, "doc_id long, text string, templates array<long>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pairs = found.select("row", F.explode("templates").alias("template")).join(items, "template").groupBy("row", "item", "least").agg(F.count_distinct("start").alias("intact"))
    pairs = pairs.where("intact >= least").join(texts, "item")
    listed = pairs.groupBy("row").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items"))
    held = found.drop("templates").join(listed, "row").select("doc_id", "text", "items")
    held = held.mapInArrow(_aligned, "doc_id long, item_id long, covered double, verbatim boolean")
    return held.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.max("verbatim").alias("verbatim"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold items of the ``benchmark`` table."""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
