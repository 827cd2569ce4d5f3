"""Near-duplicate documents: SuperMinHash signatures, banding, verification and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.components import connected_components
from salestally.llm.tables import id_and_text, read, written
from salestally.llm.wordhash import mix, windows, word_hashes

SHINGLE_WORDS = 5
#: Documents are linked when 100 * shared shingles >= SIMILARITY * shingles of both.
SIMILARITY = 75
SIGNATURE = 128
BANDS, BAND_ROWS = 48, 6
#: Bits of a document's parity map.
PARITY_BITS = 1024
#: Shingles that one NumPy pass handles.
_PASS = 1 << 16

#: Each band hashes its own random choice of signature rows, so that many bands need no longer signature.
_BAND_ROWS = np.array([np.random.RandomState(b).permutation(SIGNATURE)[:BAND_ROWS] for b in range(BANDS)])


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, an empty one none."""
    words, first = word_hashes(column)
    runs, sets = windows(words, size), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            sets.append(windows(words[a:b], b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def superminhash(items: np.ndarray, owner: np.ndarray, n_sets: int, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signatures (n_sets x size) of sets given as distinct hashes and the set that owns each.

    Each item draws a random permutation of the signature's rows, one row per
    round; in round j it offers j plus a random fraction to its row, which keeps
    the least offer. A set is final once all its rows hold offers of past
    rounds, so a large set stops after the first round.
    """
    signature = np.full(n_sets * size, np.iinfo(np.uint64).max, np.uint64)
    owner, order = owner.astype(np.int64), None
    for j in range(size):
        draw = mix(items + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        k = (j + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - j)) >> np.uint64(32)).astype(np.int64))
        if order is None:
            row = k
        else:
            each = np.arange(len(items))
            row = order[each, k].astype(np.int64)
            order[each, k] = order[each, j]
        np.minimum.at(signature, owner * size + row, (draw >> np.uint64(32)) | np.uint64(j << 32))
        active = (signature.reshape(n_sets, size).max(axis=1) >= np.uint64((j + 1) << 32))[owner]
        if not active.any():
            break
        items, owner = items[active], owner[active]
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (len(items), 1))
            order[np.arange(len(items)), k[active]] = 0
        elif not active.all():
            order = order[active]
    return signature.reshape(n_sets, size)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of many sets, in passes of a bounded number of shingles."""
    out, i = np.empty((len(sets), SIGNATURE), np.uint64), 0
    while i < len(sets):
        j, total = i, 0
        while j < len(sets) and (j == i or total + len(sets[j]) <= _PASS):
            total += len(sets[j])
            j += 1
        sizes = [len(s) for s in sets[i:j]]
        out[i:j] = superminhash(np.concatenate(sets[i:j]), np.repeat(np.arange(j - i), sizes), j - i)
        i = j
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = shingle_sets(part["text"])
            signature = _signatures(sets)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for b, rows in enumerate(_BAND_ROWS):
                bands[:, b] = windows(signature[:, rows].ravel(), BAND_ROWS)[::BAND_ROWS] + np.uint64(b)
            keys = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64) for salt in (1, 2)]
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_1": pa.array(keys[0].view(np.int64)),
                    "set_2": pa.array(keys[1].view(np.int64)),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(mix(bands).view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                }
            )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = shingle_sets(part["text"])
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            yield pa.record_batch({"doc_id": part["doc_id"].take(pa.array(owner)), "shingle": pa.array(np.concatenate(sets).view(np.int64))})


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles thrown into a map of bits, where every shingle flips one bit.

    Two maps differ in at most as many bits as the sets differ in shingles, so
    they can rule out a link but never hide one.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = shingle_sets(part["text"])
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * PARITY_BITS
            places = owner + (np.concatenate(sets) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = (np.bincount(places, minlength=len(sets) * PARITY_BITS) & 1).astype(np.uint8)
            maps = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(odd).view(np.int64)), PARITY_BITS // 64)
            yield pa.record_batch({"doc_id": part["doc_id"], "parity": maps.cast(pa.list_(pa.int64()))})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the similarity."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            left, right = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
            keep = []
            for a, b in zip(left, right, strict=True):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that are similar on their full sets."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _with_common(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``common``, how many shingles each document of ``placed`` shares with any other of them.

    No two documents can share more than the smaller of their counts, which
    rules out most pairs of heavily edited copies before they are compared.
    """
    wanted = texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi")
    shingles = wanted.mapInArrow(_shingles, "doc_id long, shingle long").groupBy("shingle").agg(F.count("*").alias("docs"), F.min("doc_id").alias("doc_id"))
    own = shingles.where("docs = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    return placed.join(own, "doc_id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")


def _may_link(a: str, b: str) -> Column:
    """Whether two documents' common shingles would do for a link."""
    most = F.least(f"{a}common", f"{b}common")
    return 100 * most >= SIMILARITY * (F.col(f"{a}n") + F.col(f"{b}n") - most)


def _near_enough(a: str, b: str) -> Column:
    """Whether two documents' parity maps leave room for a link."""
    flipped = F.lit(0)
    for i in range(PARITY_BITS // 64):
        flipped = flipped + F.bit_count(F.col(f"{a}parity")[i].bitwiseXOR(F.col(f"{b}parity")[i]))
    return (100 + SIMILARITY) * flipped <= (100 - SIMILARITY) * (F.col(f"{a}n") + F.col(f"{b}n"))


def _mixed_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of buckets that hold several components, with each row's ``component`` and its bucket's ``largest``."""
    placed = buckets.join(found, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"))
    return placed.join(mixed.where("parts > 1").drop("parts"), "bucket")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    row: ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the
    smallest doc_id that can be reached over links, and ``kept`` marks that
    document.

    Documents with equal shingle sets are merged first, whatever their number.
    The rest meet in bands of their SuperMinHash signatures. Each bucket first
    links its documents to its smallest one, then to its most typical one; only
    buckets that still hold several components compare documents across these. So
    a large group of near copies costs a few comparisons per document, and no link
    within a bucket is skipped. At a similarity of 0.75 about 1 pair in 700 shares
    no bucket and is linked only through other documents; closer pairs are missed
    less often.

    Null and empty texts have no shingles, are linked with nothing and are kept.
    Rows that repeat a doc_id are one document. A row without doc_id is kept if
    nothing else is in its group. An empty table gives an empty result.
    """
    docs = id_and_text(docs)
    features = written(docs.mapInArrow(_features, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"))
    key = ["n_shingles", "set_1", "set_2"]
    filled = features.where("n_shingles > 0")
    first = filled.groupBy(key).agg(F.min("doc_id").alias("first_id"))
    members = features.drop("bands").join(first, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")
    )
    heads = filled.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    buckets = heads.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("center"), F.count("*").alias("size")).where("size > 1")
    buckets = written(buckets.join(shared.drop("size"), "bucket"))

    wanted = buckets.select("doc_id").distinct()
    texts = written(docs.join(wanted, "doc_id", "left_semi"))
    stars = buckets.where("doc_id != center").select(F.col("doc_id").alias("a"), F.col("center").alias("b")).distinct()
    found = connected_components(_verified(stars, texts))

    # The document that shares most with the others is the likeliest original; copies of it may be too far from the smallest.
    # Each document is compared with the best one of all its buckets.
    mixed = written(_with_common(_mixed_buckets(buckets, found), texts))
    typical = mixed.groupBy("bucket").agg(F.max_by(F.struct("doc_id", "n", "common", "component"), F.struct(F.col("common") / F.col("n"), "doc_id")).alias("best"))
    near = mixed.join(typical.select("bucket", *[F.col(f"best.{c}").alias(f"best_{c}") for c in ("doc_id", "n", "common", "component")]), "bucket")
    near = near.where((F.col("component") != F.col("best_component")) & _may_link("", "best_"))
    rank = F.struct(F.col("best_common") / F.col("best_n"), "best_doc_id")
    near = near.groupBy(F.col("doc_id").alias("a")).agg(F.max_by("best_doc_id", rank).alias("b"))
    found = _joined(found, _verified(near, texts))

    mixed = written(_mixed_buckets(mixed.drop("component", "largest"), found))
    parities = texts.join(mixed.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_parities, "doc_id long, parity array<long>")
    mixed = mixed.join(parities.dropDuplicates(["doc_id"]), "doc_id")
    columns = ("doc_id", "n", "common", "component", "parity")
    fewer = mixed.where("component != largest").select("bucket", *[F.col(c).alias(f"a_{c}") for c in columns])
    every = mixed.select("bucket", "largest", *[F.col(c).alias(f"b_{c}") for c in columns])
    across = (
        fewer.join(every, "bucket")
        .where((F.col("a_component") != F.col("b_component")) & ((F.col("b_component") == F.col("largest")) | (F.col("a_doc_id") < F.col("b_doc_id"))))
        .where(_may_link("a_", "b_") & _near_enough("a_", "b_"))
        .select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))
        .distinct()
    )
    found = _joined(found, _verified(across, texts))
    return members.join(found, F.col("first_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "first_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "first_id")).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
