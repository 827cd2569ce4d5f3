"""Hard negatives for contrastive training: rows of another label that score almost like an anchor's positives.

Inner-product search with cover trees. All vectors get one more component that
brings them to the same norm; the distance to an anchor then tells the inner
product, so the covering radius of a tree node bounds the scores below it. The
search descends into the most promising node first, skips nodes outside the
wanted range of scores and computes the scores in a leaf exactly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A tree holds about this many rows; a task searches it for at most about this many anchors.
TREE_ROWS, TASK_ANCHORS = 2048, 16384
#: A node splits if it has more rows than LEAF and its half-sized balls hold SHARE rows on average.
LEAF, SHARE = 64, 8
#: Vectors are scaled and rounded down, so that scores are whole numbers and exact.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares of the positive, in percent.
LEAST_SHARE, MOST_SHARE = 50, 95

_RANGE = "struct<positive_id: long, positive_score: long, low: long, high: long>"
_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


class CoverTree:
    """Rows in nested balls. ``nodes`` holds either a leaf's rows or its children with their centers and radii."""

    def __init__(self, points: np.ndarray) -> None:
        square = (points**2).sum(axis=1)
        self.square = float(square.max())
        self.lifted = np.column_stack([points, np.sqrt(self.square - square)])
        self.points, self.nodes = points, []
        self._grow(np.arange(len(points)), 0)

    def _distance(self, rows: np.ndarray, center: int) -> np.ndarray:
        return np.sqrt(((self.lifted[rows] - self.lifted[center]) ** 2).sum(axis=1))

    def _grow(self, rows: np.ndarray, center: int) -> tuple[int, float]:
        """Add a node with ``rows``; returns its number and covering radius."""
        nearest = self._distance(rows, center)
        radius, number = float(nearest.max()), len(self.nodes)
        self.nodes.append((rows, None))
        if len(rows) <= LEAF or not radius:
            return number, radius
        centers, owner = [center], np.zeros(len(rows), int)
        while nearest.max() > radius / 2:
            if len(centers) * SHARE > len(rows):
                return number, radius
            centers.append(int(rows[nearest.argmax()]))
            distance = self._distance(rows, centers[-1])
            closer = distance < nearest
            nearest[closer], owner[closer] = distance[closer], len(centers) - 1
        below = [self._grow(rows[owner == i], c) for i, c in enumerate(centers)]
        self.nodes[number] = ([n for n, _ in below], (self.lifted[centers], np.array([r for _, r in below])))
        return number, radius

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """For each range from ``low`` to ``high`` the ``k`` best ``(-score, id)`` of the allowed rows."""
        found: list[list[tuple[int, int]]] = [[] for _ in low]
        least = low.astype(float)
        total = float(anchor @ anchor) + self.square
        slack = 1 + 1e-9 * total
        lifted = np.append(anchor, 0.0)
        queue = [(-math.inf, math.inf, 0)]
        while queue:
            upper, lower, number = heapq.heappop(queue)
            if not ((-upper >= least) & (lower <= high)).any() and number:
                continue
            rows, balls = self.nodes[number]
            if balls is not None:
                distance = np.sqrt(((balls[0] - lifted) ** 2).sum(axis=1))
                uppers = (total - np.maximum(distance - balls[1], 0) ** 2) / 2 + slack
                lowers = (total - (distance + balls[1]) ** 2) / 2 - slack
                for child, up, down in zip(rows, uppers, lowers, strict=True):
                    heapq.heappush(queue, (-up, down, child))
                continue
            rows = rows[allowed[rows]]
            scores = (self.points[rows] @ anchor).astype(np.int64)
            for i, top in enumerate(found):
                fits = np.flatnonzero((scores >= least[i]) & (scores <= high[i]))
                if len(fits):
                    order = fits[np.lexsort((ids[rows[fits]], -scores[fits]))[:k]]
                    top[:] = sorted(top + [(-int(scores[j]), int(ids[rows[j]])) for j in order])[:k]
                    if len(top) == k:
                        least[i] = -top[-1][0]
        return found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, sizes: tuple[int, int, int]) -> DataFrame:
    """The best ``k`` rows of the same or of another label within each of an anchor's ``ranges``.

    Rows are dealt into trees and anchors into parts, both of limited size, and
    each pair of a tree and a part is one group. Each group finds its best ``k``;
    the best of those are the result.
    """
    trees, parts, width = sizes

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int, int]] = []
        if left.num_rows and right.num_rows:
            tree, ids = CoverTree(_matrix(right["vector"], width)), right["vec_id"].to_numpy()
            labels = right["label"].to_numpy()
            for anchor, anchor_id, label, ranges in zip(_matrix(left["vector"], width), left["vec_id"].to_pylist(), left["label"].to_pylist(), left["ranges"].to_pylist(), strict=True):
                allowed = ((labels == label) == same_label) & (ids != anchor_id)
                low, high = (np.array([r[x] for r in ranges], np.int64) for x in ("low", "high"))
                for r, best in zip(ranges, tree.best(anchor, allowed, ids, low, high, k), strict=True):
                    out += [(anchor_id, r["positive_id"], r["positive_score"], other, -score) for score, other in best]
        columns = zip(*out, strict=True) if out else [[]] * 5
        names = ["anchor_id", "positive_id", "positive_score", "other_id", "score"]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tree, part = F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int"), F.pmod(F.hash("vec_id"), F.lit(parts)).cast("int")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = anchors.select("*", every(trees).alias("tree")).withColumn("part", part).repartition(tasks, "tree", "part")
    # New names keep the two sides apart, which come from the same table.
    right = rows.toDF(*(f"{c}_" for c in rows.columns)).toDF(*rows.columns).select("*", every(parts).alias("part")).withColumn("tree", tree).repartition(tasks, "tree", "part")
    found = left.groupBy("tree", "part").cogroup(right.groupBy("tree", "part")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can be compared, with whole-numbered vectors.

    Left out are rows without id, label or vector, and rows with a null, infinite
    or missing component or one too large for exact scores (about 10^5 for vectors of 64 components). If a
    ``vec_id`` repeats, its smallest label and vector count.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale * F.sqrt(F.size("embedding")) < float(1 << 26)))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fits, F.lit(False)))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row")
    return good.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives the best rows of another label that score a little less.

    Takes ``vec_id``, ``label`` and ``embedding``; see :func:`usable_vectors` for
    odd rows. Scores are inner products of the scaled vectors, ties go to the
    smaller ``vec_id``. An anchor's positives are the 5 best other rows of its
    label. A negative scores 50 to 95 percent of the positive; the best 3 are
    returned: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Anchors without positives or negatives give no rows. A
    vector shorter than others counts as filled up with zeros.
    """
    vectors = usable_vectors(rows, scale).checkpoint()
    anchors = vectors.where(is_anchor)
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sizes = (max(1, math.ceil(n / TREE_ROWS)), max(1, math.ceil(anchors.count() / TASK_ANCHORS)), max(1, width or 0))
    everything = F.array(F.struct(F.lit(None), F.lit(None), F.lit(-(1 << 60)), F.lit(1 << 60))).cast(f"array<{_RANGE}>")
    positives = _search(anchors.withColumn("ranges", everything), vectors, True, POSITIVES, sizes)
    score = F.col("score")
    # Whole numbers s with LEAST_SHARE * score <= 100 * s <= MOST_SHARE * score.
    low, high = F.expr(f"(score * {LEAST_SHARE} + 99) div 100"), F.expr(f"score * {MOST_SHARE} div 100")
    ranges = F.collect_list(F.struct("other_id", "score", low, high).cast(_RANGE)).alias("ranges")
    wanted = positives.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(ranges)
    found = _search(anchors.join(wanted, "vec_id"), vectors, False, NEGATIVES, sizes)
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
