"""Keep documents that resemble a trusted target more than the raw corpus does, and that pass plain text rules.

Both the target and the raw corpus are multinomials over hashed character n-grams. A document's score is the mean
log-likelihood ratio of its n-grams, so long and short texts compare; a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

GRAM, BITS = 3, 16
CHUNK = 1 << 20
ADDERS = 64  #: tasks that add up the counts of all others
WINDOW = 8
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that begin a code point and are not white space.
IS_LETTER = ((np.arange(256) & 0xC0) != 0x80) & ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text's bytes, piece by piece."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - GRAM + 1, CHUNK):
        part = data[at : at + CHUNK + GRAM - 1].astype(np.uint32)
        joined = part[: len(part) - GRAM + 1].copy()
        for k in range(1, GRAM):
            joined |= part[k : len(part) - GRAM + 1 + k] << np.uint32(8 * k)
        yield (joined * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def gram_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts. The driver gets one number for each of the fixed buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for grams in _grams(value.as_py() or b""):
                    sums += np.bincount(grams, minlength=1 << BITS)
        yield pa.record_batch({"counts": pa.array([sums.tobytes()])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                sums += np.frombuffer(value.as_py(), np.int64)
        yield pa.record_batch({"counts": pa.array([sums.tobytes()])})

    # One row of all counts from each task; they are added up in two levels, so that no task reads them all.
    found = documents.select(F.col(f"`{text}`").cast("binary")).mapInArrow(count, "counts binary")
    for parts in (ADDERS, 1):
        found = found.repartition(parts).mapInArrow(add, "counts binary")
    total = found.first()
    return np.frombuffer(total.counts, np.int64).astype(float) if total else np.zeros(1 << BITS)


def likelihood_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share of the target to that of the raw corpus."""
    share = lambda counts: np.log((counts + 1) / (counts.sum() + len(counts)))
    return share(target) - share(raw)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of 8 words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = len(ids) - WINDOW + 1
    windows = np.zeros(size, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + size]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    starts = np.zeros(len(ids) + 1, np.int64)
    starts[order[1:][same]] = starts[order[:-1][same]] = 1
    starts[WINDOW:] -= starts[:-WINDOW].copy()
    return int(np.count_nonzero(np.cumsum(starts)))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def judge_documents(
    documents: DataFrame, ratios: np.ndarray, text: str = "text", threshold: float = -0.3, least_words: int = 20,
    most_repeated: int = 30,
) -> DataFrame:
    """Add ``rules`` to every row: the counts that the rules use, ``base_failed``, ``target_score`` and ``kept``.

    A text fails plainly with under ``least_words`` words, or if over ``most_repeated`` in 100 words lie in repeated
    windows of 8 words. Otherwise it is kept if its mean log-likelihood ratio is at least ``threshold``. A null or
    empty text has no words and fails; repeated rows are judged alike, an empty table gives an empty one, a column
    named ``rules`` is replaced.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def one(value: bytes) -> tuple:
        words, kinds = value.split(), np.bincount(np.frombuffer(value, np.uint8), minlength=256)
        score = sum(float(ratios[grams].sum()) for grams in _grams(value)) / max(1, len(value) - GRAM + 1)
        repeated = _repeated_words(words)
        failed = len(words) < least_words or 100 * repeated > most_repeated * len(words)
        found = len(words), int(kinds[IS_LETTER].sum()), int(kinds[IS_SYMBOL].sum()), _repeated_lines(value), repeated
        return *found, failed, score, not failed and score >= threshold

    fields = [*((name, pa.int64()) for name in counts), ("base_failed", pa.bool_()), ("target_score", pa.float64()), ("kept", pa.bool_())]
    kind = ", ".join([*(f"{name} long" for name in counts), "base_failed boolean, target_score double, kept boolean"])

    @F.arrow_udf(kind)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = list(zip(*(one(value.as_py() or b"") for value in batch))) or [()] * len(fields)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])

    return documents.withColumn("rules", judge(F.col(f"`{text}`").cast("binary")))
