"""Nearest vectors over several blocks, held against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from siteload.llm import neighbours


def test_blocks_together_find_the_nearest(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 24))
    vectors[500:540] = vectors[7]  # copies that tie
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 25 == 0, block_rows=700).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    assert found.keys() == set(range(0, 3000, 25))
    for query, rows in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert [r[0] for r in sorted(rows)] == list(range(1, 21))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in rows)
        hits += len({i for _, i, _ in rows} & set(np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20].tolist()))
    assert hits >= 0.95 * 20 * len(found)


def test_few_vectors_are_left_to_verify_once_the_score_wanted_is_known():
    vectors = np.random.default_rng(7).normal(size=(8000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    scores = np.sort(vectors[:40] @ vectors.T)[:, ::-1]
    met = neighbours.Lines(vectors, 1.0).colliding(vectors[:40], scores[:, 20])
    near = vectors[:40] @ vectors.T >= scores[:, 20:21]
    assert met[near].mean() >= 0.95
    assert met.mean() <= 0.15
