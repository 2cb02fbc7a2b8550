"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from laurel.llm import hard_negatives
from laurel.llm.hard_negatives import Index, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def clusters(count, dims=20, labels=4, seed=3):
    """Made-up vectors around a centre per label; every fifth lies near another label's centre."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels, dims)) * np.linspace(2, 0.2, dims)
    at = rng.integers(labels, size=count)
    vectors = centres[at] + rng.normal(size=(count, dims))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, int(at[i] + (i % 5 == 0)) % labels, vectors[i].astype(np.float32).tolist(), "x") for i in range(count)]


def all_pairs(rows, is_anchor, count=5):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for i, label, vector in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), j, own) for j, own, other in rows if j != i)
        for positive, p, _ in [s for s in scored if s[2] == label][:count]:
            fits = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive][:count]
            expected |= {(i, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits, 1)}
    return expected


def mined(spark, rows, every):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % every == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    return set(map(tuple, found))


@pytest.mark.parametrize("block", [64, 1 << 14])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = clusters(700)
    # Copies tie, and vectors that are null, broken, short, empty or zero have a say of their own.
    rows += [(1000 + i, i % 4, rows[i % 3][2], "x") for i in range(30)]
    rows += [(2000, None, rows[0][2], "x"), (2004, 1, None, "x"), (2008, 1, [None] * 20, "x"), (2012, 1, [float("nan")] * 20, "x")]
    rows += [(2016, 2, [float("inf")] * 20, "x"), (2020, 1, rows[0][2][:5], None), (2024, 1, [], "x"), (2028, 9, rows[1][2], "x"), (2032, 3, [0.0] * 20, "x")]
    found = mined(spark, rows, 4)
    assert found == all_pairs(rows, lambda i: i % 4 == 0) and len(found) > 1000


def test_no_vectors_and_no_anchors(spark):
    assert mined(spark, [], 4) == set()
    assert mined(spark, [(1, 1, [1.0], "x"), (2, 2, [1.0], "x")], 4) == set()
    assert mined(spark, [(4, 1, [1.0], "x")], 4) == set()


def test_of_repeated_ids_one_counts(spark):
    rows = [(4, 1, [1.0, 0.0], "x"), (1, 1, [1.0, 0.5], "x"), (2, 2, [1.0, 0.0], "x")]
    assert mined(spark, rows * 2, 4) == {(4, 1, 1, 2, 65536, 65536)}


def test_index_finds_all_pairs_over_any_threshold():
    vectors = np.floor(256 * np.array([r[2] for r in clusters(300)]))
    anchors, scores = vectors[:20], vectors[:20] @ vectors.T
    for threshold in (-1e5, 0, 2e4, 4e4, 6e4):
        anchor, other, score = Index(vectors).pairs(anchors, np.full(20, float(threshold)))
        assert set(zip(anchor, other)) == set(zip(*np.nonzero(scores >= threshold)))
        assert (score == scores[anchor, other]).all()
