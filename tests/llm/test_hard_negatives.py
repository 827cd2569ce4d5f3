"""Hard negatives against scores of all pairs. All vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestally.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def brute_force(rows):
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in good:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in good if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
            out |= {(i, j, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fits, 1)}
    return out


def made_up_vectors(clusters, n):
    rng = random.Random(5)
    centers = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(clusters)]
    near = [(centers[i % clusters], rng.randrange(4)) for i in range(n)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.05))) for x in c], label, "r", "s") for i, (c, label) in enumerate(near)]
    copies = [(n + i, rows[3][1], i % 3, None, None) for i in range(40)]
    odd = [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [0.5, 0.5]]
    return rows + copies + [(n + 100 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(None, [1.0] * 8, 1, None, None), (n + 200, [1.0] * 8, None, None, None)]


@pytest.mark.parametrize("clusters", [6, 400])
def test_negatives_match_all_pairs(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", 50)
    rows = made_up_vectors(clusters, 700)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_tree_splits_clusters_and_covers_all_rows():
    rows = np.array([r[1] for r in made_up_vectors(6, 700)[:700]])
    tree = hard_negatives.CoverTree(np.floor(rows * 256))
    leaves = [rows for rows, balls in tree.nodes if balls is None]
    assert len(leaves) >= 6 and sorted(np.concatenate(leaves)) == list(range(700))


def test_empty_table_has_no_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
