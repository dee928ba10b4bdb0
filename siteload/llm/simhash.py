"""Find near copies exactly: SimHash fingerprints of word shingles, searched by vantage-point trees.

The upper levels of one tree, built from a bounded sample, deal all distinct fingerprints into shards. By the triangle
inequality a neighbour can lie across a boundary only for fingerprints near it, and those are sent to both sides to
ask. Each shard then goes on with a tree of its own down to small leaves, where distances are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .components import component_roots
from .labelled import STEPS
from .scratch import keep

LEAF = 128
BLOCK = 1 << 22
SAMPLE = 16_384
CHUNK = 1 << 16


class Node(NamedTuple):
    """Fingerprints within ``radius`` of ``vantage`` belong inside, all others outside."""

    vantage: int
    radius: int
    inside: Node | int
    outside: Node | int


def fingerprint(text: bytes | None, words: int) -> int:
    """Each bit is set if over half of the hashes of all shingles have it. A text without words has none set."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, size = b" ".join(tokens), min(words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    first, last = np.concatenate([[0], ends])[: len(tokens) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist()
    ones, take = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(first), CHUNK):
        hashes = np.array([take(joined[a:b], 42) for a, b in zip(first[at : at + CHUNK], last[at : at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words: int) -> Column:
    """The fingerprint of a text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(value.as_py(), words) for value in batch], np.uint64).view(np.int64))

    return find(text.cast("binary"))


def _distance(points: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray, spare: np.random.Generator) -> tuple[int, int] | None:
    """A vantage point and the radius that halves the points best; none if no radius parts them."""
    best = None
    for vantage in points[spare.integers(len(points), size=3)]:
        sizes = np.bincount(_distance(points, vantage), minlength=65)
        within = np.cumsum(sizes)
        radius = int(np.abs(within - len(points) / 2).argmin())
        least = min(within[radius], len(points) - within[radius])
        if least and (best is None or least > best[0]):
            best = least, int(vantage), radius
    return best and best[1:]


def _upper_tree(points: np.ndarray, depth: int, shard: Iterator[int], spare: np.random.Generator) -> Node | int:
    found = _split(points, spare) if depth and len(points) > 1 else None
    if not found:
        return next(shard)
    near = _distance(points, np.uint64(found[0])) <= found[1]
    return Node(*found, *(_upper_tree(points[side], depth - 1, shard, spare) for side in (near, ~near)))


def _deal(tree: Node | int, points: np.ndarray, at: np.ndarray, home: np.ndarray, bits: int) -> Iterator[tuple]:
    """Shards that the points belong to (``home``) or must ask, with their positions."""
    if not len(at):
        return
    if isinstance(tree, int):
        yield tree, at, home
        return
    far = _distance(points[at], np.uint64(tree.vantage)).astype(int)
    for side, inside, asks in ((tree.inside, far <= tree.radius, far <= tree.radius + bits), (tree.outside, far > tree.radius, far > tree.radius - bits)):
        yield from _deal(side, points, at[asks], (home & inside)[asks], bits)


class _Union:
    """Which points are linked so far; every point leads to the least one of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            low, high = np.minimum(a, b), np.maximum(a, b)
            apart = low != high
            if not apart.any():
                return
            a, b = low[apart], high[apart]
            np.minimum.at(self.root, b, a)
            while not np.array_equal(after := self.root[self.root], self.root):
                self.root = after


def _search(points: np.ndarray, asked: np.ndarray, asking: np.ndarray, bits: int, union: _Union, spare: np.random.Generator) -> None:
    """Link each asking point to all asked ones within ``bits`` of it; both are positions among the points."""
    if not len(asked) or not len(asking):
        return
    found = _split(points[asked], spare) if len(asked) > LEAF else None
    if not found:
        step = max(1, BLOCK // len(asked))
        for i in range(0, len(asking), step):
            a, b = np.nonzero(_distance(points[asking[i : i + step], None], points[asked]) <= bits)
            union.link(asking[i + a], asked[b])
        return
    vantage, radius = np.uint64(found[0]), found[1]
    of, far = _distance(points[asked], vantage), _distance(points[asking], vantage).astype(int)
    _search(points, asked[of <= radius], asking[far <= radius + bits], bits, union, spare)
    _search(points, asked[of > radius], asking[far > radius - bits], bits, union, spare)


def near_links(prints: DataFrame, bits: int, shard_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``fingerprint`` within ``bits`` bits of each other.

    Within a shard, a set of linked fingerprints is returned as links to its least one, so that a dense group gives
    as many rows as it has fingerprints. The upper tree is built from at most 16,384 of them; all are dealt out.
    """
    total = prints.count()
    depth = max(0, (total // shard_rows).bit_length())
    # Chosen by hash first, so that what is sorted for the sample stays small at any size.
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(STEPS)) < F.lit(int(min(1.0, 2 * SAMPLE / max(1, total)) * STEPS))
    sample = prints.where(chosen).orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    tree = _upper_tree(sample.view(np.uint64), depth, iter(range(1 << 60)), np.random.default_rng(1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for shard, at, home in _deal(tree, points, np.arange(len(points)), np.ones(len(points), bool), bits):
                yield pa.record_batch({"shard": pa.array(np.full(len(at), shard)), "point": pa.array(points[at].view(np.int64)), "home": pa.array(home)})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        points = group["point"].to_numpy().view(np.uint64)
        union = _Union(len(points))
        home = np.flatnonzero(group["home"].to_numpy())
        _search(points, home, np.arange(len(points)), bits, union, np.random.default_rng(1))
        linked = np.flatnonzero(union.root != np.arange(len(points)))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[union.root[linked]].view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "shard long, point long, home boolean")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every row, with its ``key``.

    Rows are linked if their fingerprints differ in at most ``bits`` bits; a component is named by its least key.
    A null or empty text has fingerprint 0 and is linked like any other, repeated rows come back each, a null key is
    never a component's name unless the component has no other, an empty table gives an empty one.
    """
    own = F.col(f"`{key}`")
    prints = keep(documents.select(own.alias(key), fingerprints(F.col(f"`{text}`"), words).alias("fingerprint")), "fingerprints")
    distinct = keep(prints.groupBy("fingerprint").agg(F.min(own).alias("least")), "fingerprints")
    roots = component_roots(near_links(distinct, bits))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    named = named.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    members = keep(named.join(names, "root").select("fingerprint", "component_id"), "components")
    return prints.join(members, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, text: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """One row of each group of near copies, with all its columns: the first as the rows were read.

    A null or empty text is a copy of every other without words, repeated rows are copies, keys play no part.
    """
    rows = keep(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    copies = near_duplicates(rows, "_row", text, words, bits).where(F.col("_row") != F.col("component_id"))
    return rows.join(copies.select("_row"), "_row", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))
