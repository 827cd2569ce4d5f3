"""Language identification with n-gram filters that hold a set of languages in each slot."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.llm.tables import bounded_sample, held_out, id_and_text, read
from salestally.llm.wordhash import mix, text_bytes

NGRAM = 4
#: Documents of each language that a filter is fitted on, and n-grams that a language puts into it.
DOCS_PER_LANGUAGE, NGRAMS_PER_LANGUAGE = 2000, 8000
SLOTS, HASHES = 1 << 18, 2
#: A document is of no known language if fewer of its n-grams than this belong to the best one.
KNOWN_SHARE = 0.2
UNKNOWN = "und"
_PASS = 1 << 20


def _letters() -> np.ndarray:
    """The lower-case form of every letter below U+10000, 1 for other letters, 0 for all else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_TABLE: list[np.ndarray] = []


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams inside words with one edge mark on each side, the text of each, and which texts have letters."""
    if not _TABLE:
        _TABLE.append(_letters())
    raw, at = text_bytes(texts)
    codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    # A character starts at every byte that doesn't continue one.
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[at]
    letters = _TABLE[0][codes]
    owner = np.repeat(np.arange(len(at) - 1), np.diff(chars))
    lettered = np.zeros(len(at) - 1, bool)
    lettered[owner[letters > 0]] = True
    n = max(0, len(letters) - NGRAM + 1)
    grams, inner = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(NGRAM):
        grams = grams * np.uint64(0x1FFFFF) + letters[k : k + n]
        if 0 < k < NGRAM - 1:  # white space or marks may only stand at an edge
            inner &= letters[k : k + n] > 0
    inner &= owner[:n] == owner[NGRAM - 1 :]
    return mix(grams[inner]), owner[:n][inner], lettered


class LanguageFilter:
    """A Bloom filter whose slots are bit masks of languages.

    Looking up an n-gram ANDs the masks in its slots and so returns all languages
    that may contain it. ``false_share`` is how often a random n-gram passes for
    each language; counts are corrected by it.
    """

    def __init__(self, languages: list[str], grams: list[np.ndarray]) -> None:
        self.languages = languages
        self.slots = np.zeros((SLOTS, (len(languages) + 63) // 64), np.uint64)
        for i, own in enumerate(grams):
            for h in range(HASHES):
                at = self._slot(own, h)
                self.slots[at, i // 64] |= np.uint64(1 << i % 64)
        filled = [((self.slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
        self.false_share = np.array(filled) ** HASHES

    @staticmethod
    def _slot(grams: np.ndarray, h: int) -> np.ndarray:
        return ((grams >> np.uint64(20 * h)) & np.uint64(SLOTS - 1)).astype(np.int64)

    def shares(self, grams: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language contains."""
        masks = self.slots[self._slot(grams, 0)]
        for h in range(1, HASHES):
            masks &= self.slots[self._slot(grams, h)]
        total = np.maximum(1, np.bincount(owner, minlength=n_texts))
        out = np.zeros((n_texts, len(self.languages)))
        for i in range(len(self.languages)):
            hit = (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            out[:, i] = np.bincount(owner[hit > 0], minlength=n_texts) / total
        return np.clip((out - self.false_share) / (1 - self.false_share), 0, 1)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded amount of text, or one text."""
    _, at = text_bytes(batch["text"])
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(at, at[i] + _PASS, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _parts(batch):
            grams, owner, _ = ngrams(part["text"])
            langs = part["lang"].dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False)[owner]
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                found, n = np.unique(grams[code == i], return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "gram": pa.array(found.view(np.int64)), "n": pa.array(n)})


def fit_languages(docs: DataFrame) -> LanguageFilter:
    """Fit a filter on ``text`` and non-null ``lang`` of ``docs``.

    About ``DOCS_PER_LANGUAGE`` whole documents of each language are read. A
    language puts its most frequent n-grams into the filter, at most
    ``NGRAMS_PER_LANGUAGE``, so the model's size depends on the number of
    languages alone.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = bounded_sample(labelled, "lang", DOCS_PER_LANGUAGE)
    counts = rows.select("text", "lang").mapInArrow(_gram_counts, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= NGRAMS_PER_LANGUAGE).groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    found = {r["lang"]: np.array(r["grams"], np.int64).view(np.uint64) for r in best.collect()}
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    return LanguageFilter([r["lang"] for r in common if r["lang"] in found], [found[r["lang"]] for r in common if r["lang"] in found])


def predict_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs``' columns ``doc_id, text`` to ``doc_id, lang_pred, score``; only the text is looked at.

    ``score`` is the share of the text's n-grams that the predicted language
    contains, corrected for the filter's false positives. A null text, one
    without letters, or any text if no language was learned, is ``und`` with
    score 0. Ties go to the language with the most learned documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for part in _parts(batch):
                grams, owner, lettered = ngrams(part["text"])
                n = part.num_rows
                if len(names) == 1:
                    best, score = np.zeros(n, int), np.zeros(n)
                else:
                    shares = shared.value.shares(grams, owner, n)
                    best, score = np.where(lettered, shares.argmax(axis=1), len(names) - 1), np.where(lettered, shares.max(axis=1), 0.0)
                yield pa.record_batch({"doc_id": part["doc_id"], "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score, pa.float64())})

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters or are in none of the languages of their ``lang`` column.

    Without any labelled document nothing can be rejected but texts without letters.
    """
    model = fit_languages(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                grams, owner, keep = ngrams(part["text"])
                if shared.value.languages:
                    counted = np.bincount(owner, minlength=part.num_rows) > 0
                    keep = keep & (~counted | (shared.value.shares(grams, owner, part.num_rows).max(axis=1) >= KNOWN_SHARE))
                yield part.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
