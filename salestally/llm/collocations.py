"""Collocations: word sequences that occur together more often than their parts explain.

Phrases are counted by dynamic itemset counting. The corpus is dealt into shards
that are scanned in a cycle. A longer phrase is activated as soon as both phrases
it consists of have reached the threshold, in the middle of a cycle, and is then
counted for one full cycle, so that its count is exact. Short and long phrases
are thus counted in the same scans, and no phrase is counted that can't be frequent.

Which phrases have reached the threshold is kept in a table of fixed size, by
hash: an entry holds the first scan after one of its phrases got there. Phrases
that share an entry are activated together, which costs work but no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.llm.tables import read
from salestally.llm.wordhash import hash_spans, mix, text_bytes, word_spans
from salestally.sources.tables import new_work_dir

LEAST_COUNT, MOST_WORDS, TOP, SHARDS = 10, 3, 2000, 2
#: A candidate is dropped if a longer one around it has this share of its count, in percent.
SWALLOWED = 50
#: Entries of the activation table, one byte each.
ENTRIES = 1 << 25
#: Texts are counted in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK = 1 << 23

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[[ord(c) for c in ".,;:!?\n\v\f\r"]] = ord("\n")
_GAP = np.isin(np.arange(256), [ord(c) for c in " \t\n"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    """A 64-bit hash of each row's language."""
    coded = langs.dictionary_encode()
    known = np.array([zlib.crc32(lang.encode()) for lang in coded.dictionary.to_pylist()], np.uint64)
    return mix(known[coded.indices.to_numpy(zero_copy_only=False)])


def _join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _entries(phrases: pa.RecordBatch) -> np.ndarray:
    """The entry of each of ``phrases(lang, phrase)`` in the activation table."""
    raw, at = text_bytes(phrases["phrase"])
    starts, ends, first = word_spans(raw, at)
    lengths = np.diff(first)
    words = hash_spans(raw, starts, ends) ^ np.repeat(_lang_hashes(phrases["lang"]), lengths)
    out = words[first[:-1]]
    for k in range(1, int(lengths.max(initial=1))):
        longer = lengths > k
        out[longer] = _join_hashes(out[longer], words[first[:-1][longer] + k])
    return out & np.uint64(ENTRIES - 1)


def _count_phrases(batch: pa.RecordBatch, active: np.ndarray, scan: int, shards: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase that is in its cycle occurs in ``batch(lang, text)``; ``since`` is its first scan."""
    raw, at = text_bytes(batch["text"])
    raw = _PLAIN[raw]
    starts, ends, first = word_spans(raw, at)
    if not len(starts):
        return
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(letters), pa.py_buffer(raw[~_GAP[raw]])).dictionary_encode()
    doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
    breaks = np.cumsum(raw == ord("\n"))[starts]
    goes_on = (doc[1:] == doc[:-1]) & (breaks[1:] == breaks[:-1])

    langs = batch["lang"].dictionary_encode()
    lang = langs.indices.to_numpy(zero_copy_only=False)[doc]
    names = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    size = len(words.dictionary)
    hashes = hash_spans(raw, starts, ends) ^ _lang_hashes(batch["lang"])[doc]
    since = np.zeros(len(starts), np.int64)
    joined = np.ones(len(starts), bool)
    for length in range(1, MOST_WORDS + 1):
        if length > 1:
            ready = active[hashes & np.uint64(ENTRIES - 1)].astype(np.int64)
            # A phrase that shares its entry may find it active before its own count began.
            ready = np.where(joined & (ready > 0), np.maximum(ready, since), 0)
            both = (ready[:-1] > 0) & (ready[1:] > 0) & goes_on[: len(ready) - 1]
            since, joined = np.maximum(ready[:-1], ready[1:]), both
            hashes = _join_hashes(hashes[:-1], hashes_of_words[length - 1 :])
        else:
            hashes_of_words = hashes
        here = np.flatnonzero(joined & (scan < since + shards))
        if not len(here):
            continue
        code = lang[here].astype(np.int64)
        for k in range(length):
            code = np.unique(code, return_inverse=True)[1] * size + names[here + k]
        _, one, n = np.unique(code, return_index=True, return_counts=True)
        one = here[one]
        parts = [words.dictionary.take(pa.array(names[one + k])) for k in range(length)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if length > 1 else parts[0]
        yield pa.record_batch(
            {"lang": langs.dictionary.take(pa.array(lang[one])).cast(pa.string()), "phrase": phrase.cast(pa.string()), "since": pa.array(since[one], pa.int32()), "n": pa.array(n, pa.int64())}
        )


def _newly_active(reached: DataFrame) -> np.ndarray:
    """The activation entries of ``reached(lang, phrase)``, brought here as a bitmap of at most ``ENTRIES`` bits."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"entry": pa.array(_entries(batch).astype(np.int64))})

    bits = F.bit_or(F.expr("shiftleft(1L, cast(entry & 31 as int))")).alias("bits")
    rows = reached.mapInArrow(entries, "entry long").groupBy(F.shiftright("entry", 5).alias("at")).agg(bits).toArrow()
    out = np.zeros(ENTRIES // 32, np.uint32)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all phrases of 1 to 3 words that occur ``least`` times, and ``(lang, n)`` of all words.

    Takes ``text`` and ``lang``; a null text is empty, a null language is ``und``.
    Counts are exact. Repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    shard = F.pmod(F.xxhash64("text", F.length("text")), F.lit(shards))
    active = np.zeros(ENTRIES, np.uint8)
    n_words = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    state = None
    # Words start in scan 0; each further length starts at most one cycle later.
    for scan in range(MOST_WORDS * shards):
        shared = spark.sparkContext.broadcast(zlib.compress(active.tobytes(), 1))

        def count(batches: Iterator[pa.RecordBatch], scan: int = scan, shared=shared) -> Iterator[pa.RecordBatch]:
            table = np.frombuffer(zlib.decompress(shared.value), np.uint8)
            for batch in _chunks(batches):
                yield from _count_phrases(batch, table, scan, shards)

        counted = texts.where(F.col("text") != "").where(shard == scan % shards).mapInArrow(count, "lang string, phrase string, since int, n long")
        if state is not None:
            counted = counted.unionByName(state.where(F.col("since") + shards > scan))
        totals = counted.groupBy("lang", "phrase").agg(F.min("since").alias("since"), F.sum("n").alias("n"))
        goes_on = F.col("since") + shards > scan + 1
        # Rare words stay too: all words together are the size of a language.
        totals.where(goes_on | (F.col("n") >= least) | (n_words == 1)).write.parquet(f"{folder}/scan={scan}")
        state = spark.read.parquet(f"{folder}/scan={scan}")
        new = _newly_active(state.where((F.col("n") >= least) & (n_words < MOST_WORDS)).select("lang", "phrase"))
        active[new & (active == 0)] = scan + 1
    ended = spark.read.parquet(folder).where(F.col("since") + shards == F.col("scan") + 1)
    sizes = ended.where(n_words == 1).groupBy("lang").agg(F.sum("n").alias("n"))
    return ended.where(F.col("n") >= least).select("lang", "phrase", "n"), sizes


def _score(together: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * together^2 / (left * right)), computed in whole numbers of up to 38 digits."""
    a, b, c = (x.cast("decimal(15,0)") for x in (together, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), b * c)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The best phrases of 2 and 3 words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and ``r``
    are the counts of its parts at the cut that scores lowest, ``n`` is the
    number of words in the language. A phrase is left out if a longer one around
    it occurs at least half as often. ``top`` phrases of each language are
    returned, by score, count and bytes. Tables without phrases give no rows.
    """
    frequent, sizes = phrase_counts(docs, least, shards)
    candidates = frequent.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    first, rest = F.slice("words", F.lit(1), F.col("cut")), F.slice("words", F.col("cut") + 1, F.size("words"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(first, " ").alias("first"), F.array_join(rest, " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        counts = frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
        cuts = cuts.join(counts, ["lang", part])
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    inner = F.array_distinct(F.array(F.array_join(F.slice("words", 1, F.size("words") - 1), " "), F.array_join(F.slice("words", 2, F.size("words")), " ")))
    around = candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("outer"))
    around = around.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    left = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"outer is null or 100 * outer < {SWALLOWED} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language of the ``documents`` table."""
    return collocations(read(spark, tables_dir, "documents"))
