"""Score the quality of documents: random-indexing word vectors, pooled, and a small neural network over them.

Random indexing gives each word a fixed sparse random vector. What a word means is the sum of those of its
neighbours, so vectors are learned in one pass and in bounded memory. Each word also counts by its shape, such as a
capital followed by small letters; a word that training never saw still has a shape.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .labelled import labelled_rows
from .recent import Recent

WORDS, SHAPES, SIDE = 1 << 14, 1 << 12, 64
UNITS = WORDS + SHAPES + 1  # the last: a word that repeats the one before it
CHUNK = 200_000
SHAPE_STEPS = ((re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"))


def _unit(word: bytes) -> int:
    """Numbers of a word and of its shape, as one integer."""
    shape = word
    for pattern, sign in SHAPE_STEPS:
        shape = pattern.sub(sign, shape)
    return (zlib.crc32(word.lower()) % WORDS) * SHAPES + zlib.crc32(shape[:40]) % SHAPES


UNITS_OF = Recent(_unit)


def _units(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's words and of their shapes; a word that repeats its forerunner has a shape of its own."""
    words = text.split()
    both = np.fromiter(map(UNITS_OF.__getitem__, words), np.int64, len(words))
    shapes = WORDS + both % SHAPES
    shapes[1:][both[1:] == both[:-1]] = UNITS - 1
    return both // SHAPES, shapes


def _signs(seed: int) -> np.ndarray:
    """The fixed random vector of every unit: -1, 0 or 1, mostly 0."""
    return np.random.default_rng(seed).choice(np.array([-1, 0, 1], np.float32), (UNITS, SIDE), p=(0.05, 0.9, 0.05))


class QualityModel(NamedTuple):
    """Vectors of all units, and the layers of the network; ``temperature`` calibrates its probabilities."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def pooled(self, text: bytes) -> np.ndarray:
        words, shapes = _units(text)
        if not len(words):
            return np.zeros(2 * SIDE + 1, np.float32)
        means = [
            sum(self.vectors[ids[i : i + CHUNK]].sum(axis=0) for i in range(0, len(ids), CHUNK)) / len(ids) for ids in (words, shapes)
        ]
        return np.concatenate([*means, [np.log1p(len(words))]]).astype(np.float32)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        logit = _forward(self.layers, (pooled - self.centre) / self.spread)[1]
        return 1 / (1 + np.exp(-logit.astype(np.float64) / self.temperature))


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, shift, outer, last = layers
    hidden = np.maximum(x @ inner + shift, 0)
    return hidden, hidden @ outer + last


def _fit(x: np.ndarray, y: np.ndarray, seed: int, hidden: int = 32, epochs: int = 40) -> tuple[np.ndarray, ...]:
    """Both layers, by Adam on the log loss with weight decay."""
    draw = np.random.default_rng(seed)
    layers = [
        draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32),
        draw.normal(0, (2 / hidden) ** 0.5, hidden).astype(np.float32), np.zeros(1, np.float32),
    ]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            active, logit = _forward(layers, x[rows])
            error = (1 / (1 + np.exp(-logit)) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (active > 0)
            for i, slope in enumerate((x[rows].T @ back, back.sum(axis=0), active.T @ error, error.sum(keepdims=True))):
                slope = slope + 1e-4 * layers[i]
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def train(
    documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    rows: int = 10_000, seed: int = 7,
) -> QualityModel:
    """Learn from about ``rows`` labelled documents at most; only their texts are read.

    Of 16 random parts, three calibrate the temperature and the rest train the network. Without labelled documents
    of both kinds, every text scores the share of good ones, or 0.5 if there are none.
    """
    chosen = labelled_rows(documents, labels, rows, text, key, label)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs, sums = _signs(seed), np.zeros((UNITS, SIDE))
        for batch in batches:
            for value in batch.column(0).to_pylist():
                words, shapes = _units(value)
                for at in range(0, len(words), CHUNK):
                    w, s = words[at : at + CHUNK], shapes[at : at + CHUNK]
                    own = np.pad(signs[w] + signs[s], ((2, 2), (0, 0)))
                    near = own[:-4] + own[1:-3] + own[3:-1] + own[4:]
                    for ids in (w, s):
                        order = np.argsort(ids, kind="stable")
                        seen, first = np.unique(ids[order], return_index=True)
                        sums[seen] += np.add.reduceat(near[order], first, axis=0)
        UNITS_OF.clear()  # the process lives on and serves other operators
        yield pa.record_batch({"sums": pa.array([sums.astype(np.float32).tobytes()])})

    # A fixed number of parts, so that the driver adds up as many fixed-size tables at any size of the input.
    texts = chosen.select(F.col("text").cast("binary").alias("text")).repartition(16)
    sums = np.zeros((UNITS, SIDE), np.float32)
    for row in texts.mapInArrow(contexts, "sums binary").toLocalIterator():
        sums += np.frombuffer(row.sums, np.float32).reshape(UNITS, SIDE)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    wide = 2 * SIDE + 1
    model = QualityModel(vectors, np.zeros(wide, np.float32), np.ones(wide, np.float32), (), 1.0)

    @F.pandas_udf("binary")
    def pooled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: model.pooled(value).tobytes())

    seen = chosen.select("part", "label", pooled(F.col("text").cast("binary")).alias("x")).toPandas()
    seen = seen.sort_values(["part", "x"])
    y, tests = seen["label"].to_numpy(np.float32), seen["part"].to_numpy() < 3
    if len(set(y[~tests])) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        flat = np.zeros((wide, 1), np.float32), np.zeros(1, np.float32), np.zeros(1, np.float32), np.log(share / (1 - share))
        return model._replace(layers=flat)
    x = np.frombuffer(b"".join(seen["x"]), np.float32).reshape(len(seen), wide)
    centre, spread = x[~tests].mean(axis=0), x[~tests].std(axis=0) + 1e-3
    layers = _fit((x[~tests] - centre) / spread, y[~tests], seed)
    logit = _forward(layers, (x - centre) / spread)[1]
    held, truth = (logit[tests], y[tests]) if tests.any() else (logit, y)
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -held, held) / t).mean()
    return QualityModel(vectors, centre, spread, layers, float(min(np.geomspace(0.25, 16, 49), key=loss)))


def score_documents(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality_score``, the probability that a document is good, to every row.

    Whole texts are read. A null or empty text is scored as one without words; repeated rows score alike, an empty
    table gives an empty one, a column named ``quality_score`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pooled = [model.pooled(value.as_py() or b"") for value in batch]
            yield pa.array(model.probability(np.array(pooled)) if pooled else [], pa.float64())
        UNITS_OF.clear()  # the process lives on and serves other operators

    return documents.withColumn("quality_score", score(F.col(f"`{text}`").cast("binary")))
