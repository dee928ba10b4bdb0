"""Lookalike sites, held against every pair of names."""

import os
import random

import pytest

from siteload import jobs
from siteload.plans import lookalikes
from tests.compare import duck, rows_of, same_multiset


def one_slip(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abcdef", "aä\N{GRINNING FACE}."])
def test_all_pairs_agree(spark, letters):
    rng = random.Random(len(letters))
    names = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 8))) for _ in range(250)}
    ranks = {name: rng.randrange(1, 40) for name in names}
    expected = []
    for name, rank in ranks.items():
        near = min(((r, other) for other, r in ranks.items() if r < rank and one_slip(name, other)), default=None)
        if near:
            expected.append((name, rank, near[1], near[0]))
    found = lookalikes.lookalikes(spark.createDataFrame(list(ranks.items()), "site string, best_rank long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_names_of_many_characters(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "PIECE", 1000)
    long = "".join(random.Random(1).choices("abc", k=30_000))
    k = next(i for i in range(20_000, 30_000) if long[i] != long[i + 1])
    names = [long, long[:100] + long[101:], long[:k] + long[k + 1] + long[k] + long[k + 2 :], long + "c", "x" + long + "x", "short"]
    found = lookalikes.lookalikes(spark.createDataFrame([(n, i) for i, n in enumerate(names)], "site string, best_rank long"))
    pairs = sorted((r.best_rank, r.target_rank) for r in found.collect())
    assert pairs == [(1, 0), (2, 0), (3, 0)]
    assert lookalikes.lookalikes(spark.createDataFrame([], "site string, best_rank long")).count() == 0


def test_landed_sites(spark, data_root):
    tables = os.path.join(data_root, "odd")
    found = jobs.lookalike_sites(spark, tables)
    names, expected = duck(tables, lookalikes.LOOKALIKE_SITES_SQL)
    assert found.columns == names and len(expected)
    assert same_multiset(rows_of(found), expected) == (True, "")
