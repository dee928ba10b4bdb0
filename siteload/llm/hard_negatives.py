"""Mine hard negatives: vectors of another label that score high, but not too high, against an anchor.

An inverted multi-index splits each vector into two halves. A codebook for each half cuts its space into regions, and
two regions form a cell. No vector of a cell scores more than the sum of what its halves can reach: the score of each
region's centre and the length of the anchor's half times the region's radius. A heap walks both lists of such half
scores at once and yields the cells in falling order of their sums, until no later cell can change the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from .labelled import STEPS
from .neighbours import finite
from .scratch import keep

REGIONS = 8  #: in each half
SAMPLE = 4096  #: vectors that the codebooks are fitted to
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 8192


def codebook(points: np.ndarray, regions: int = REGIONS) -> np.ndarray:
    """Centres of up to ``regions`` groups of points, by ten rounds of k-means."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(11).permutation(len(centres))[:regions]]
    for _ in range(10):
        near = _nearest(points, centres)
        centres = np.array([points[near == k].mean(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class Cells:
    """Vectors of one block, by the cells of an inverted multi-index."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        halves = np.split(vectors.astype(float), [books[0].shape[1]], axis=1)
        near = [_nearest(half, book) for half, book in zip(halves, books)]
        self.books, self.radii = books, []
        for half, book, own in zip(halves, books, near):
            radius = np.full(len(book), -np.inf)  # a region without vectors is never visited
            np.maximum.at(radius, own, np.linalg.norm(half - book[own], axis=1))
            self.radii.append(radius)
        cell = near[0] * len(books[1]) + near[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, float, slice]]:
        """Cells with the most that a vector there can score, highest first, and the least; then the rows there."""
        ranked = []
        for half, book, radius in zip(np.split(anchor.astype(float), [self.books[0].shape[1]]), self.books, self.radii):
            middle, spread = book @ half, np.linalg.norm(half) * radius
            # Rounding must not make a bound too tight.
            slack = 1e-9 * (np.abs(middle) + np.abs(spread)) + 1e-6
            most = np.where(radius >= 0, middle + spread + slack, -np.inf)
            order = np.argsort(-most, kind="stable")
            order = order[: np.count_nonzero(radius >= 0)]
            ranked.append((order.tolist(), most[order].tolist(), (middle - spread - slack)[order].tolist()))
        (one, high, low), (other, high_other, low_other) = ranked
        if not one or not other:
            return
        heap = [(-high[0] - high_other[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = one[i] * len(self.books[1]) + other[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, low[i] + low_other[j], slice(self.starts[cell], self.starts[cell + 1])
            if j + 1 < len(other):
                heapq.heappush(heap, (-high[i] - high_other[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-high[i + 1] - high_other[0], i + 1, 0))

    def positives(self, key, label, anchor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` highest rows of the anchor's label, without its own key."""
        best = Best(most)
        for bound, _, rows in self.visit(anchor):
            if best.last > bound:
                break
            fit = (self.labels[rows] == label) & (self.ids[rows] != key)
            best.add(self.ids[rows][fit], (self.vectors[rows] @ anchor)[fit].astype(np.int64))
        return best.ids, best.scores

    def negatives(self, label, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> list[Best]:
        """For each window of scores from ``low`` to ``high``, its ``most`` highest rows of other labels."""
        windows = [Best(most) for _ in low]
        for bound, least, rows in self.visit(anchor):
            open_windows = [k for k, best in enumerate(windows) if low[k] <= bound and best.last <= bound]
            if not open_windows:
                break
            if least > high.max():
                continue
            scores = (self.vectors[rows] @ anchor).astype(np.int64)
            fit = np.flatnonzero((self.labels[rows] != label) & (scores >= low.min()) & (scores <= high.max()))
            ids, scores = self.ids[rows][fit], scores[fit]
            for k in open_windows:
                inside = (scores >= low[k]) & (scores <= high[k]) & (scores >= windows[k].last)
                if inside.any():
                    windows[k].add(ids[inside], scores[inside])
        return windows


class Best:
    """The ``most`` rows with the highest scores so far, ties by the smaller id, and the score that a new one must reach."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores, self.last = most, np.empty(0, np.int64), np.empty(0, np.int64), -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.most:
            self.last = self.scores[-1]


def _percent(share: int, scores: np.ndarray) -> np.ndarray:
    """``share`` percent of whole numbers, rounded down, without leaving 64 bits on the way."""
    return share * (scores // 100) + share * (scores % 100) // 100


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """The hardest rows of another label for each row that ``anchors`` chooses and each of its nearest positives.

    Components become ``floor(scale * x)``, so that scores, inner products with the anchor, are integers without
    rounding. An anchor's positives are the ``positives`` highest rows of its label, without its own key. For each, the
    ``negatives`` highest rows of other labels whose score lies between ``low`` and ``high`` percent of the positive's
    are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller key, fewer rows give fewer results. Rows with a null key, label or
    vector, a null or non-finite number, or another length than most take no part; exactly repeated rows count once.
    Keys are integers, and scores must fit 64 bits. The codebooks are fitted to about `SAMPLE` rows, chosen by hash; all
    rows are searched. Rows and anchors are dealt into blocks that meet pairwise, each pair in a task of its own.
    """
    given = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: F.floor(F.lit(float(scale)) * x))
    sound = vectors.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & finite(F.col(f"`{vector}`")))
    own = F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), given.alias("v")
    clean = sound.select(*own, F.coalesce(anchors, F.lit(False)).alias("asks")).distinct()
    # The number tells rows apart whose key comes with several vectors.
    clean = keep(clean.withColumn("row", F.xxhash64("id", "label", "v")), "vectors")
    length = F.aggregate(F.col("v").cast("array<double>"), F.lit(0.0), lambda a, x: a + x * x)
    by_size = clean.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("rows"), F.sum(F.col("asks").cast("int")), F.max(length))
    size, known, asking, longest = by_size.orderBy(F.desc("rows"), "size").first() or (0, 0, 0, 0.0)
    kept = clean.where(F.size("v") == size)
    # Products of doubles are exact and fast as long as all sums stay below 2 to the 53.
    number = np.float64 if longest < 2**53 else np.int64
    matrix = lambda column: np.stack(column.to_numpy()).astype(number) if len(column) else np.empty((0, size), number)
    chosen = F.pmod(F.col("row"), F.lit(STEPS)) < F.lit(int(min(1.0, SAMPLE / max(1, known)) * STEPS))
    sample = matrix(kept.where(chosen).select("v").toPandas()["v"]).astype(float)
    books = [codebook(half) if len(half) else np.zeros((1, half.shape[1])) for half in np.split(sample, [size // 2], axis=1)]

    blocks, groups = max(1, -(-known // BLOCK_ROWS)), max(1, -(-asking // BLOCK_ANCHORS))
    place = lambda n: F.pmod(F.col("row"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<int>"))
    held = kept.select("id", "label", "v", place(blocks).alias("x"), each(groups).alias("y")).groupBy("x", "y")

    def met(asked: DataFrame, search, kind: str) -> DataFrame:
        """What ``search`` gives for the cells of each block and every anchor."""

        def meet(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(rows) and len(asking):
                cells = Cells(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["v"]), books)
                found = [row for one in asking.itertuples(index=False) for row in search(cells, one, np.asarray(one.v, number))]
            return pd.DataFrame(found, columns=[field.split()[0] for field in kind.split(", ")])

        sent = asked.select("*", place(groups).alias("y"), each(blocks).alias("x"))
        return held.cogroup(sent.groupBy("x", "y")).applyInPandas(meet, kind)

    def near(cells: Cells, one, v: np.ndarray) -> Iterator[tuple]:
        for other, score in zip(*cells.positives(one.id, one.label, v, positives)):
            yield one.row, other, score

    def hard(cells: Cells, one, v: np.ndarray) -> Iterator[tuple]:
        scores = np.array([p["score"] for p in one.near])
        windows = cells.negatives(one.label, v, -_percent(low, -scores), _percent(high, scores), negatives)
        for positive, best in zip(one.near, windows):
            for other, score in zip(best.ids, best.scores):
                yield one.id, one.row, positive["other"], positive["score"], other, score

    def first(rows: DataFrame, most: int, score: str, other: str, *of: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), other))
        return rows.withColumn("rank", nth).where(F.col("rank") <= most)

    asked = kept.where("asks").select("row", "id", "label", "v")
    best = first(met(asked, near, "row long, other long, score long"), positives, "score", "other", "row")
    wanted = keep(asked.join(best.groupBy("row").agg(F.collect_list(F.struct("other", "score")).alias("near")), "row"), "anchors")
    kind = "anchor_id long, row long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = first(met(wanted, hard, kind), negatives, "negative_score", "negative_id", "row", "positive_id", "positive_score")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
