"""Hard negatives, held against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteload.llm import hard_negatives


def mined(rows, anchors, positives=5, negatives=10):
    """The same results from every score; ``rows`` are (id, label, vector)."""
    whole = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows]
    found = []
    for i, label, v in whole:
        if not anchors(i):
            continue
        scored = sorted((-int(w @ v), j, other) for j, other, w in whole)
        near = [(j, -s) for s, j, other in scored if other == label and j != i][:positives]
        for j, p in near:
            hard = [(k, -s) for s, k, other in scored if other != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            found += [(i, j, n + 1, k, p, s) for n, (k, s) in enumerate(hard)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, label, None if v is None else [float(x) for x in v]) for i, label, v in rows], "vec_id long, label int, embedding array<double>")


@pytest.mark.parametrize("width, scale, spread", [(16, 0.3, 0.2), (5, 0.02, 1.0), (1, 1.0, 1.0), (8, 1e6, 0.5)])
def test_all_scores_agree(spark, monkeypatch, width, scale, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    random = np.random.default_rng(width)
    centres = random.normal(size=(12, width))
    rows = [(i, int(random.integers(4)), scale * (centres[i % 12] + spread * random.normal(size=width))) for i in range(400)]
    found = hard_negatives.hard_negatives(table(spark, rows), F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda i: i % 7 == 0)


def test_cells_far_below_the_result_are_not_visited():
    random = np.random.default_rng(2)
    vectors = np.floor(256 * np.repeat(random.normal(size=(20, 8)), 50, axis=0) + random.normal(size=(1000, 8)))
    books = [hard_negatives.codebook(half, 20) for half in np.split(vectors, 2, axis=1)]
    cells = hard_negatives.Cells(np.arange(1000), np.zeros(1000), vectors, books)
    bounds = [bound for bound, _, _ in cells.visit(vectors[0])]
    assert bounds == sorted(bounds, reverse=True)
    _, scores = cells.positives(0, 0, vectors[0], 5)
    assert scores.tolist() == np.sort(vectors[1:] @ vectors[0])[::-1][:5].astype(int).tolist()
    assert np.mean(np.array(bounds) >= scores[-1]) < 0.5


def test_odd_rows(spark):
    a, b = [1.0, 0.5], [0.5, 0.4]
    rows = [(0, 1, a), (0, 1, a), (1, 1, a), (2, 2, b), (3, 2, b), (4, None, b), (None, 2, b), (5, 2, None), (6, 2, [0.5]), (7, 2, [0.5, float("inf")]), (8, 3, [0.0, 0.0])]
    found = hard_negatives.hard_negatives(table(spark, rows).withColumn("row", F.lit("own")), F.col("vec_id") <= 1)
    assert sorted(map(tuple, found.collect())) == mined([rows[0], *rows[2:5], rows[-1]], lambda i: i <= 1)
    assert hard_negatives.hard_negatives(table(spark, rows[:0]), F.col("vec_id") <= 1).count() == 0
    assert hard_negatives.hard_negatives(table(spark, rows), F.lit(False)).count() == 0
