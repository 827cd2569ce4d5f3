"""Sharding by best-fit-decreasing bin packing of groups of equal texts."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.llm.tables import read

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Groups above 1/GRAIN of a shard are packed one by one, the others in GRAIN bundles per shard.
GRAIN = 250


class FreeSpace:
    """Bins in a balanced search tree (a treap) ordered by the space left in them."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(0)

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[3] > b[3]:
            a[2] = self._merge(a[2], b)
            return a
        b[1] = self._merge(a, b[1])
        return b

    def put(self, space: int, bin_no: int) -> None:
        left, right = self._split(self._root, (space, bin_no))
        node = [(space, bin_no), None, None, self._random.random()]
        self._root = self._merge(self._merge(left, node), right)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(space, bin)`` with the least space that holds ``need``."""
        best, node = None, self._root
        while node is not None:
            if node[0][0] >= need:
                best, node = node[0], node[1]
            else:
                node = node[2]
        if best is not None:
            left, right = self._split(self._root, best)
            _, right = self._split(right, (best[0], best[1] + 1))
            self._root = self._merge(left, right)
        return best


def pack(sizes: Iterable[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Best-fit decreasing: the bin of each of the descending ``sizes``, or None if they need over ``most`` bins.

    An item goes to the fullest bin that still holds it; if none does, a new bin
    is opened. An item larger than ``capacity`` fills a bin of its own.
    """
    free, bins, n = FreeSpace(), [], 0
    for size in sizes:
        found = free.take_tightest(size)
        if found is None:
            if n == most:
                return None
            found, n = (max(capacity, size), n), n + 1
        free.put(found[0] - size, found[1])
        bins.append(found[1])
    return bins


def pack_evenly(sizes: list[int], n_bins: int) -> list[int]:
    """Pack descending ``sizes`` into ``n_bins`` bins of the smallest capacity that holds them, to 1 in 100,000.

    Items above a fair share of what is left get a bin of their own first, so
    that they don't widen the other bins.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), n_bins - 1) and sizes[alone] * (n_bins - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, slack = sizes[alone:], 1e-5
    while True:
        capacity = int(left / (n_bins - alone) * (1 + slack)) + 1
        bins = pack(rest, capacity, n_bins - alone)
        if bins is not None:
            return [*range(alone), *[b + alone for b in bins]]
        slack *= 2


def text_group(text: Column) -> Column:
    """Equal texts share a group; null is a text of its own."""
    return F.xxhash64(text)


def plan_shards(groups: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """``(group_or_bundle, is_group, shard)`` from ``groups(group, size)``, which may repeat a group.

    The driver packs at most ``GRAIN * n_shards`` large groups, since no more can
    be that large, and as many bundles of small groups, whatever the input.
    """
    groups = groups.groupBy("group").agg(F.sum("size").alias("size")).checkpoint()
    total = groups.agg(F.sum("size")).first()[0] or 0
    grains = GRAIN * n_shards
    large = F.col("size") * grains > total
    key = F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(grains)))
    items = groups.groupBy(key.alias("key"), large.alias("is_group")).agg(F.sum("size").alias("size")).collect()
    items.sort(key=lambda r: (-r["size"], r["is_group"], r["key"]))
    shards = pack_evenly([r["size"] for r in items], n_shards)
    rows = [(r["key"], r["is_group"], s) for r, s in zip(items, shards, strict=True)]
    return groups.sparkSession.createDataFrame(rows, "key long, is_group boolean, shard int")


def with_shards(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """``docs`` with an int column ``shard`` from 0, equal texts together and shards of near equal bytes.

    A row's size is its text's UTF-8 bytes plus 16; a null text has none. Groups
    of equal texts are indivisible, so one larger than a fair share fills a
    shard of its own. With fewer groups than shards some shards stay empty. An
    empty table stays empty.
    """
    docs = docs.withColumn("_group", text_group(F.col("text")))
    sizes = docs.select(F.col("_group").alias("group"), (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"))
    return _placed(docs, plan_shards(sizes, n_shards), n_shards).drop("_group")


def _placed(rows: DataFrame, plan: DataFrame, n_shards: int) -> DataFrame:
    """Look up each row's shard; both halves of the plan have at most ``GRAIN * n_shards`` rows, so they are broadcast."""
    groups = plan.where("is_group").select(F.col("key").alias("_group"), F.col("shard").alias("_own"))
    bundles = plan.where("not is_group").select(F.col("key").alias("_bundle"), F.col("shard").alias("_shared"))
    rows = rows.withColumn("_bundle", F.pmod("_group", F.lit(GRAIN * n_shards)))
    rows = rows.join(F.broadcast(groups), "_group", "left").join(F.broadcast(bundles), "_bundle", "left")
    return rows.withColumn("shard", F.coalesce("_own", "_shared")).drop("_own", "_shared", "_bundle")


def shard_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, in an added column ``slot``.

    Shards are cut into parts by doc_id; the parts are numbered at the same time
    and shifted by the rows of the parts before, so no task sorts a whole shard.
    """
    parts = 8 + rows.count() // 1_000_000
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    counts = rows.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    counts = counts.select("shard", "_part", before.alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id")) - 1
    rows = rows.withColumn("_number", number).join(counts, ["shard", "_part"])
    return rows.withColumn("slot", (F.col("_before") + F.col("_number")).cast("long")).drop("_part", "_number", "_before")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document of the ``documents`` table, in 40 shards of near equal bytes."""
    text = F.col("text")
    rows = read(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        text_group(text).alias("_group"),
    ).checkpoint()
    plan = plan_shards(rows.select(F.col("_group").alias("group"), "size"))
    return shard_slots(_placed(rows, plan, SHARDS)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
