"""Differences between two versions of a table."""

import random
from collections import Counter

import pytest

from siteload.plans.changes import table_changes

SCHEMA = "a long, b string, `c d` double"


def versions(seed, changed):
    rng = random.Random(seed)
    old = [(rng.choice([None, 1, 2]), rng.choice([None, "", "x", "1"]), rng.choice([None, 0.5])) for _ in range(60)] + [(i, str(i), None) for i in range(200)]
    new = list(old)
    for _ in range(changed):
        new[rng.randrange(len(new))] = rng.choice([(None, "1", None), (1, None, None), (999, "new", 1.5), rng.choice(old)])
    rng.shuffle(new)
    return old, new[changed // 3 :]


@pytest.mark.parametrize("changed, parts", [(0, 65_536), (1, 65_536), (40, 65_536), (40, 4)])
def test_changes_turn_one_version_into_the_other(spark, changed, parts):
    old, new = versions(changed, changed)
    one, other = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA).select("c d", "b", "a")
    found = {tuple(r)[:3]: (r.before, r.after) for r in table_changes(one, other, parts).collect()}
    before, after = Counter(old), Counter(new)
    assert found == {row: (before[row], after[row]) for row in before | after if before[row] != after[row]}
    assert {tuple(r)[:3]: (r.after, r.before) for r in table_changes(other, one, parts).select("a", "b", "c d", "before", "after").collect()} == found


def test_equal_parts_are_not_compared_by_row(spark):
    from siteload.plans import changes

    kept, store = [], changes.stored
    old, new = spark.range(10_000), spark.range(1, 10_001)
    try:
        changes.stored = lambda rows, label: kept.append(store(rows, label)) or kept[-1]
        assert sorted(map(tuple, table_changes(old, new).collect())) == [(0, 1, 0), (10_000, 0, 1)]
    finally:
        changes.stored = store
    assert kept[0].count() == 2


def test_other_columns_are_refused(spark):
    with pytest.raises(ValueError):
        table_changes(spark.range(3), spark.range(3).toDF("n"))
