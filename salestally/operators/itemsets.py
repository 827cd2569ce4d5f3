"""Items bought together: pair counts and frequent itemsets over baskets.

Baskets are taken as sets of distinct items. Both jobs prune by support
before generating combinations (the A-Priori property: a set is frequent
only if each of its items is), so rare items never enter the pair or
pattern generation, which is where the work grows with basket size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pairs that a task holds before it adds them up, and items that it pairs at a time.
PAIRS, ENTRIES = 4_000_000, 1_000_000


def basket_sets(transactions: DataFrame) -> DataFrame:
    """Each accepted basket as a sorted array of distinct items, one row per basket."""
    return transactions.select(F.array_sort(F.array_distinct("products")).alias("items"))


def _numbered(items: DataFrame) -> DataFrame:
    """Add ``number`` to rows, from 0 on without gaps: a row's place in its partition after the rows of the earlier ones."""
    placed = items.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_part", part).join(F.broadcast(parts), "_part").select(*items.columns, (F.col("earlier") + place).cast("int").alias("number"))


def _lists(column: pa.ListArray, most: int, weights: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, slice]]:
    """The lengths of a column's lists and where their values stand, in runs of lists that together weigh about ``most``."""
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)
    sizes = np.diff(ends)
    run = np.cumsum(sizes if weights is None else weights) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(sizes)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield sizes[first:last], slice(ends[first], ends[last])


def _deal_to_blocks(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each item of a basket to the blocks where it meets the basket's other items.

    Items fall into groups, and a block is a pair of groups. So an item is
    copied once per group in its basket, not once per item.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            length = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
            values = column.flatten().to_numpy()
            for sizes, where in _lists(column, ENTRIES, length * np.minimum(length, groups)):
                item = values[where]
                basket = np.repeat(np.arange(len(sizes)), sizes)
                present = np.unique(basket * groups + item % groups)
                n_groups = np.bincount(present // groups, minlength=len(sizes))
                copies = n_groups[basket]
                row = np.repeat(np.arange(len(item)), copies)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                other = present[(np.cumsum(n_groups) - n_groups)[basket[row]] + nth] % groups
                own = item[row] % groups
                block = np.minimum(own, other) * groups + np.maximum(own, other)
                order = np.lexsort((basket[row], block))
                block, basket, item = block[order], basket[row][order], item[row][order]
                starts = np.flatnonzero(np.diff(block, prepend=-1))
                offsets = pa.array(np.append(starts, len(block)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (basket, item)]
                yield pa.RecordBatch.from_arrays([pa.array(block[starts], pa.int64()), *lists], ["block", "baskets", "items"])

    return deal


def _count_in_blocks(groups: int, min_baskets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs of each block, whose rows come one after the other, and keep those in enough baskets."""

    def block_of(codes: np.ndarray) -> np.ndarray:
        a, b = (codes >> 32) % groups, (codes & 0xFFFFFFFF) % groups
        return np.minimum(a, b) * groups + np.maximum(a, b)

    def found(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        enough = counts >= min_baskets
        codes = codes[enough]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (codes >> 32, codes & 0xFFFFFFFF, counts[enough])], ["a", "b", "n_baskets"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        new: list[np.ndarray] = []

        def add_up() -> None:
            nonlocal codes, counts
            more, n = np.unique(np.concatenate([*new, np.empty(0, np.int64)]), return_counts=True)
            new.clear()
            both, n = np.concatenate([codes, more]), np.concatenate([counts, n])
            order = np.argsort(both, kind="stable")
            both, n = both[order], n[order]
            starts = np.flatnonzero(np.diff(both, prepend=-1))
            codes, counts = both[starts], np.add.reduceat(n, starts) if len(starts) else n

        for batch in batches:
            blocks, baskets, items = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            row = 0
            for sizes, where in _lists(batch.column(2), ENTRIES):
                item, basket = items[where], np.repeat(np.arange(len(sizes)), sizes) << 32 | baskets[where]
                within = np.repeat(blocks[row : row + len(sizes)] // groups == blocks[row : row + len(sizes)] % groups, sizes)
                row += len(sizes)
                first, step = np.arange(len(item)), 1
                while len(first := first[first < len(item) - step]):
                    first = first[basket[first] == basket[first + step]]
                    a, b = item[first], item[first + step]
                    meet = within[first] | (a % groups != b % groups)
                    new.append((np.minimum(a, b) << 32 | np.maximum(a, b))[meet])
                    step += 1
                    if sum(map(len, new)) > PAIRS:
                        add_up()
                if len(codes) + sum(map(len, new)) > PAIRS:
                    add_up()
                    done = block_of(codes) != blocks[row - 1]
                    yield found(codes[done], counts[done])
                    codes, counts = codes[~done], counts[~done]
        add_up()
        yield found(codes, counts)

    return count


def item_pair_counts(transactions: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Unordered pairs of distinct items with the number of baskets holding both.

    Only items that are themselves in at least ``min_baskets`` baskets can
    form such a pair, so baskets are first reduced to those items. Large baskets
    hold far more pairs than items. So items are sent to where their pairs are
    counted, and of the pairs only the frequent ones leave their task.
    """
    # Several passes read the basket sets; they are checkpointed to the shared
    # folder once so the baskets are parsed once, and the basket ids stay fixed
    # if a task is retried.
    sets = basket_sets(transactions).where(F.size("items") >= 2).withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    units = sets.select("basket", F.explode("items").alias("item"))
    support = units.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets).select("item")
    numbers = _numbered(support).checkpoint()
    frequent = units.join(numbers, "item").groupBy("basket").agg(F.collect_list("number").alias("items")).where(F.size("items") >= 2).select("items").checkpoint()
    size = F.size("items").cast("bigint")
    n_pairs = frequent.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    groups = math.ceil(math.sqrt(2 * n_pairs / PAIRS)) + 4
    dealt = frequent.mapInArrow(_deal_to_blocks(groups), "block BIGINT, baskets ARRAY<INT>, items ARRAY<INT>")
    pairs = dealt.repartition("block").sortWithinPartitions("block").mapInArrow(_count_in_blocks(groups, min_baskets), "a BIGINT, b BIGINT, n_baskets BIGINT")
    named = pairs.join(numbers.select(F.col("number").alias("a"), F.col("item").alias("_a")), "a").join(numbers.select(F.col("number").alias("b"), F.col("item").alias("_b")), "b")
    return named.select(F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b"), "n_baskets")


def frequent_itemsets(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Every itemset contained in at least ``min_share`` of the non-empty baskets.

    Single items are counted first. There are at most 1 / ``min_share`` times as
    many frequent ones as a mean basket has items, however many baskets there
    are. Only baskets with two or more of them, reduced to them, can
    hold larger sets. Spark ML's parallel FP-growth finds those.
    """
    from pyspark.ml.fpm import FPGrowth

    sets = basket_sets(transactions.where(F.size("products") > 0)).withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    least = math.ceil(min_share * sets.count())
    units = sets.select("basket", F.explode("items").alias("item"))
    single = units.groupBy("item").agg(F.count(F.lit(1)).alias("n_baskets")).where(F.col("n_baskets") >= least).checkpoint()
    found = single.select(F.array("item").alias("items"), F.lit(1).alias("size"), "n_baskets")
    frequent = units.join(F.broadcast(single.select("item")), "item").groupBy("basket").agg(F.collect_list("item").alias("items"))
    reduced = frequent.where(F.size("items") >= 2).select("items").checkpoint()
    n_reduced = reduced.count()
    if n_reduced < least or not n_reduced:
        return found
    partitions = int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # FP-growth rounds the share of its own baskets up to a whole number, which is then ``least``.
    share = max(least - 0.5, 0) / n_reduced
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0, numPartitions=partitions).fit(reduced)
    larger = model.freqItemsets.where(F.size("items") >= 2)
    return found.unionByName(larger.select(F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").alias("n_baskets")))
