"""Periodic runs, held against a search that compares all words at every distance."""

import random

import numpy as np
import pyarrow as pa
import pytest

from siteload.llm import periodic


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a " * 3000, " ".join("ab" * 100), "x " * 11, "x " * 12, "\tä  ö\x0b" * 9, "a\xa0a " * 20]
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [" ".join(fibonacci[-1]), " ".join(bin(i).count("1") % 2 * "1" or "0" for i in range(300))]
    for _ in range(300):
        different, n = rng.choice([1, 2, 3, 5, 30]), rng.randrange(150)
        words = [str(rng.randrange(different)) for _ in range(n)]
        at, period = rng.randrange(n + 1), 1 + n // rng.randrange(2, 9)
        texts.append(rng.choice(" \n").join(words[:at] + [words[at + (i - at) % period if at + period < n else i] for i in range(at, n)]))
    return texts


@pytest.mark.parametrize("largest", [periodic.LARGEST_BLOCK, 4])
def test_runs_of_odd_texts(spark, monkeypatch, largest):
    monkeypatch.setattr(periodic, "LARGEST_BLOCK", largest)
    texts = odd_texts()
    found = periodic._search(pa.array(texts)).to_pylist()
    for text, row in zip(texts, found):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == runs, text
        assert row["collapsed"] == without_repeats(words, runs)


def test_long_loop_is_found_over_its_whole_length():
    words = np.arange(400_000) % 70_001
    assert periodic.find_runs(words, np.zeros(len(words), np.int64)).tolist() == [[0, 400_000, 70_001]]


def test_transform_multiplies_exactly():
    values = np.random.default_rng(1).integers(0, periodic.PRIME, (2, 4096)).astype(float)
    back = periodic.transform_back(periodic.transform(values))
    assert ((back - values * 4096) % periodic.PRIME == 0).all()


def test_rows_and_columns_stay(spark):
    rows = [(1, "a b " * 8, "x"), (1, "a b " * 8, "x"), (None, None, None), (2, "", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, periodic string")
    found = periodic.find_periodic_runs(documents)
    assert found.columns == documents.columns
    result = sorted((r.doc_id or 0, len(r.periodic.runs), r.periodic.collapsed) for r in found.collect())
    assert result == [(0, 0, ""), (1, 1, "a b"), (1, 1, "a b"), (2, 0, "")]
    assert periodic.find_periodic_runs(documents.limit(0)).count() == 0
