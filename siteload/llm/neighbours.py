"""Find nearest vectors by collision counting.

Every vector is projected on many random lines. Around a query, each line has a window as wide as the nearest vectors
wanted are far; a vector that lies in the windows of enough lines collides often enough to be verified. How far they
are is bounded by the nearest in a small part of the vectors, so one window a line is enough. Projections are kept as
bytes, and whole lines are compared at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from .scratch import keep

LINES = 128
#: Half a window's width in radii, and the share of lines on which a vector must lie in the window to be verified.
HALF_WIDTH, COLLISIONS = 1.36, 0.78
#: The share of a block's vectors that are all verified, to bound how far the others may be.
FIRST = 1 / 8
#: Queries whose collisions are counted together.
TOGETHER = 8


def finite(vector: Column) -> Column:
    """Whether there is a vector and all of its numbers are known and finite."""
    fine = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & fine


def usable(vector: Column) -> Column:
    return finite(vector) & F.exists(vector.cast("array<double>"), lambda x: x != 0)


class Lines:
    """Vectors of one block and their projections on random lines.

    Equal vectors have one place there, so that all of them are found together. A matrix product may give equal rows
    results that differ in the last bits.
    """

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 5):
        self.place, different = pd.factorize(np.array([v.tobytes() for v in vectors + 0.0], object))  # -0.0 becomes 0.0
        self.copies = np.bincount(self.place)
        self.rows = np.split(np.argsort(self.place, kind="stable"), np.cumsum(self.copies)[:-1])
        self.vectors = vectors = np.frombuffer(b"".join(different)).reshape(len(different), -1)
        self.longest = longest
        # One more coordinate gives all vectors the same length: the largest inner product is then the least distance.
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.lines = right_angled(LINES, vectors.shape[1] + 1, seed)
        shadows = self.lines @ np.column_stack([vectors, rest]).T
        self.low, self.step = shadows.min(), max(np.ptp(shadows), 1e-300) / 255
        self.codes = self.code(shadows)

    def code(self, shadows: np.ndarray) -> np.ndarray:
        return np.clip((shadows - self.low) / self.step, 0, 255).astype(np.uint8)

    def colliding(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query, a row, which vectors lie in its windows on enough lines; those are as wide as a score of ``least`` is far."""
        lengths = np.linalg.norm(queries, axis=1)
        shadows = self.lines[:, :-1] @ (queries * (self.longest / lengths)[:, None]).T
        reach = HALF_WIDTH * np.sqrt(np.maximum(0, 2 * (self.longest**2 - least / lengths * self.longest)))
        start = self.code(shadows - reach)
        width = self.code(shadows + reach) - start
        hits, apart = np.zeros((2, len(queries), len(self.vectors)), np.uint8)
        inside = np.empty(hits.shape, bool)
        for codes, a, b in zip(self.codes, start[:, :, None], width[:, :, None]):
            np.subtract(codes, a, out=apart)  # below the window it wraps round to a large number
            np.less_equal(apart, b, out=inside)
            np.add(hits, inside.view(np.uint8), out=hits)
        return hits >= math.ceil(COLLISIONS * LINES)

    def bound(self, query: np.ndarray, own: np.ndarray, most: int) -> float:
        """A score that the ``most`` nearest reach at least: that of the last one among the first vectors."""
        first = np.arange(math.ceil(FIRST * len(self.vectors)))
        each = np.repeat(self.vectors[: len(first)] @ query, self.others(first, own, most))
        return np.partition(each, -most)[-most] if len(each) >= most else -np.inf

    def others(self, places: np.ndarray, own: np.ndarray, most: int) -> np.ndarray:
        """How many vectors have each place, ``most`` at most, without the positions ``own``."""
        taken = sum((places == p).astype(int) for p in self.place[own])
        return np.minimum(self.copies[places] - taken, most)

    def nearest(self, query: np.ndarray, own: np.ndarray, most: int, least: float, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of the ``most`` nearest at ``places``, and all that equal the last.

        The positions ``own`` are left out, and so are scores below ``least``.
        """
        slack = 1e-12 * np.linalg.norm(query) * self.longest  # a matrix product's last bits
        found = places[self.vectors[places] @ query >= least - slack]
        # Added up in order, a score depends on the two vectors alone and compares with those of other blocks.
        scores = np.cumsum(self.vectors[found] * query, axis=1)[:, -1]
        each = np.repeat(scores, self.others(found, own, most))
        near = scores >= (np.partition(each, -most)[-most] if len(each) >= most else -np.inf)
        rows = np.concatenate([np.empty(0, np.int64), *(self.rows[i] for i in found[near])])
        others = ~np.isin(rows, own)
        return rows[others], np.repeat(scores[near], self.copies[found[near]])[others]

    def search(self, queries: np.ndarray, owns: list[np.ndarray], most: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What `nearest` finds for each query among the vectors that collide with it."""
        for i in range(0, len(queries), TOGETHER):
            some = slice(i, i + TOGETHER)
            bounds = [b if b > -np.inf else self.bound(q, own, most) for q, own, b in zip(queries[some], owns[some], least[some])]
            for q, own, b, near in zip(queries[some], owns[some], bounds, self.colliding(queries[some], np.array(bounds))):
                yield self.nearest(q, own, most, b, np.flatnonzero(near))


def right_angled(lines: int, width: int, seed: int) -> np.ndarray:
    """Random lines, as many as possible at right angles: they tell distances apart better than independent ones do."""
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.normal(size=(width, min(width, lines))))[0].T for _ in range(-(-lines // width))]
    return np.concatenate(turns)[:lines] * math.sqrt(width)


def nearest_vectors(
    vectors: DataFrame, queries: Column, most: int = 20, key: str = "vec_id", vector: str = "embedding", block_rows: int = 16_384
) -> DataFrame:
    """The ``most`` vectors with the largest inner product for each row that ``queries`` chooses.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the inner product of the original vectors in
    double precision; equal scores go to the smaller key. Vectors that are null, zero, of another length than most,
    or that hold a null or a non-finite number take no part, nor do rows without a key. Rows of a query's own
    key are no candidates; a row that is repeated exactly counts once. All rows are dealt into blocks, and a query
    searches its own block first. The last score found there bounds what it looks for in the others, where few vectors
    are left to verify. Each pair of a block and a large group of queries is a task of its own. A block with too few
    vectors to bound the search is verified whole.
    """
    own = F.col(f"`{vector}`").cast("array<double>")
    clean = keep(
        vectors.where(F.col(f"`{key}`").isNotNull() & usable(F.col(f"`{vector}`")))
        .select(F.col(f"`{key}`").alias("id"), own.alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")).distinct(),
        "vectors",
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    by_size = clean.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("rows"), F.sum(F.col("asks").cast("int")), F.max(length))
    size, known, asking, longest = by_size.orderBy(F.desc("rows"), "size").first() or (0, 0, 0, 0.0)
    rows, asks, longest = max(1, -(-known // block_rows)), max(1, -(-asking // 16_384)), longest or 1.0
    # Both sides of the meeting need keys of one type: equal numbers of two types are hashed to different partitions.
    place = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<int>"))
    kept = clean.where(F.size("v") == size)
    held = kept.select("id", "v", place(rows).alias("x"))
    asked = kept.where("asks").select(F.col("id").alias("query_id"), F.col("v").alias("query"), place(asks).alias("y"), place(rows).alias("home"))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asking.empty:
            return pd.DataFrame(columns=["query_id", "id", "score"], dtype=object)
        ids, lines = block["id"].to_numpy(), Lines(np.stack(block["v"].to_numpy()), longest)
        places = pd.Series(np.arange(len(ids))).groupby(ids).indices
        owns = [places.get(query, np.empty(0, np.int64)) for query in asking["query_id"]]
        best, scored = [], []
        for found, scores in lines.search(np.stack(asking["query"].to_numpy()), owns, most, asking["last"].to_numpy()):
            order = np.lexsort((ids[found], -scores))[:most]
            best.append(found[order])
            scored.append(scores[order])
        asked_by = asking["query_id"].to_numpy().repeat([len(x) for x in best])
        return pd.DataFrame({"query_id": asked_by, "id": ids[np.concatenate(best)], "score": np.concatenate(scored)})

    kind = dict(vectors.dtypes)[key]

    def met(asking: DataFrame) -> DataFrame:
        """What the queries find in the blocks ``x`` that they are sent to."""
        blocks = held.withColumn("y", each(asks)).groupBy("x", "y")
        return blocks.cogroup(asking.groupBy("x", "y")).applyInPandas(search, f"query_id {kind}, id {kind}, score double")

    lowest = F.lit(float("-inf"))
    scored = met(asked.withColumn("x", F.col("home")).withColumn("last", lowest))
    if rows > 1:
        scored = keep(scored, "home-neighbours")
        # A key with several vectors asks for all of them; fewer than ``most`` found at home bound nothing.
        several = asked.groupBy("query_id").count().where("count > 1").select("query_id", F.lit(True).alias("several"))
        bounds = scored.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).join(several, "query_id", "left")
        bounds = bounds.select("query_id", F.when((F.col("n") >= most) & F.col("several").isNull(), F.col("least")).alias("least"))
        others = asked.join(bounds, "query_id", "left").withColumn("last", F.coalesce("least", lowest)).drop("least")
        scored = scored.unionByName(met(others.withColumn("x", each(rows)).where("x != home")))
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", nth).where(F.col("rank") <= most).select("query_id", "rank", F.col("id").alias(key), "score")
