"""Near-duplicate vectors, held against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteload.llm import vector_dedup


def compared(vectors):
    """Links of every row and the least id that it reaches, from all pairs."""
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    least = np.arange(len(units))
    while True:
        lower = np.array([least[row].min() for row in linked])
        if (lower == least).all():
            return linked.sum(axis=1) - 1, least
        least = lower


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


@pytest.mark.parametrize("noise, width", [(0.15, 64), (0.33, 64), (0.33, 20), (0.6, 2)])
def test_links_and_groups(spark, noise, width):
    random = np.random.default_rng(9)
    centres = random.normal(size=(60, width)) / np.sqrt(width)
    groups = np.repeat(np.arange(60), [300, 40, *[5] * 38, *[1] * 20])
    vectors = centres[groups] + noise * random.normal(size=(len(groups), width)) / np.sqrt(width) * random.random((len(groups), 1))
    found = sorted(vector_dedup.link_near_duplicates(table(spark, vectors)).select("vec_id", "n_links", "component_id").collect())
    links, least = compared(vectors)
    assert [r.vec_id for r in found] == list(range(len(vectors)))
    n = np.array([r.n_links for r in found])
    assert (n <= links).all()
    assert n.sum() >= 0.99 * links.sum() > 0
    assert np.mean([r.component_id for r in found] == least) > 0.98


def test_odd_rows(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 3.0, 0.0]
    vectors = [b, a, a, None, [0.0, 0.0, 0.0], [float("nan"), 1.0, 0.0], [1.0, 0.0], [1e200, 0.0, 0.0], [-1.0, 0.0, 0.0]]
    rows = table(spark, vectors).withColumns({name: F.lit("own") for name in ("uid", "ball", "v", "key", "n_links")})
    found = vector_dedup.link_near_duplicates(rows)
    assert set(found.columns) == {*rows.columns, "component_id"}
    assert found.where("uid = 'own' and ball = 'own' and v = 'own' and key = 'own'").count() == len(vectors)
    result = sorted(tuple(r) for r in found.select("vec_id", "n_links", "component_id").collect())
    assert result == [(0, 0, 0), (1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 2, 1), (8, 0, 8)]
    assert vector_dedup.link_near_duplicates(rows.limit(0)).count() == 0
