"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxlake.llm import hard_negatives
from wxlake.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>"


def brute_force(rows, anchors, positives=5, negatives=3):
    def usable(x):
        return x is not None and math.isfinite(x)

    rows = [r for r in rows if None not in r and all(map(usable, r[2]))]
    found = set()
    for anchor, own, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in rows)
        near = [(-s, i) for s, i, label in scored if label == own and i != anchor][:positives]
        for score, positive in near:
            fits = [(-s, i) for s, i, label in scored if label != own and 50 * score <= -100 * s <= 95 * score]
            for rank, (negative_score, negative) in enumerate(fits[:negatives], 1):
                found.add((anchor, positive, rank, negative, score, negative_score))
    return found


def made_up_rows():
    """Vectors around a few points, many of them equal, and unusable ones."""
    pick = np.random.default_rng(5)
    points = pick.integers(-60, 60, (6, 7))
    rows = []
    for k in range(700):
        noise = pick.integers(-25, 25, 7) if k % 3 else 0
        rows.append((k, int(pick.integers(0, 4)), (points[k % 6] + noise).astype(float).tolist()))
    odd = [(800, None, [1.0]), (801, 1, None), (802, 1, [1.0, None]), (803, 1, [math.nan]), (804, 1, [math.inf])]
    return rows + odd + [(805, 1, [50.0, 3.0]), (806, 1, []), (807, 9, [1.0] * 7)]


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:
        for name, value in (("BLOCK", 50), ("ANCHORS", 20), ("STEP", 4), ("CENTROIDS", 5)):
            monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_rows()
    anchors = {k for k in range(0, 810, 13)} | {805, 806, 807}
    df = spark.createDataFrame([(*row, 1) for row in rows], f"{VECTORS}, vector int")
    got = mine_hard_negatives(df, F.col("vec_id").isin(list(anchors)))
    got = [tuple(row) for row in got.collect()]
    expected = brute_force(rows, anchors)
    assert set(got) == expected and len(got) == len(expected) > 500


def test_hard_negatives_without_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, 1, [2.0])], VECTORS)
    assert mine_hard_negatives(one, F.lit(True)).collect() == []
    assert mine_hard_negatives(one, F.lit(False)).collect() == []
