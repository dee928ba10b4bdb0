"""Score texts with an interpolated modified Kneser-Ney bigram model that is counted in Spark.

Words and pairs of neighbouring words are counted by hash. Each bucket of hashes is stored as one file of sorted
arrays below the shared folder, which workers map into memory: a lookup is a binary search, and a worker holds no
copy of the model.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from .scratch import shared_folder

FLUSH = 2_000_000
END = np.uint64(xxhash.xxh64_intdigest(b""))  # no word is empty, so this hash is free for the end of a text
#: An odd multiplier spreads pairs over the buckets; its inverse gives the pair back.
SPREAD = 0x9E3779B97F4A7C15
BACK = pow(SPREAD, -1, 1 << 64)
HALF = np.uint64(32)

WORD = np.dtype([("word", "<u8"), ("count", "<i8")])
PAIR = np.dtype([("pair", "<u8"), ("count", "<u4")])
#: What a word's 32-bit half says about the pairs it begins (sum of counts; pairs seen once, twice, more often) and ends.
PLACE = np.dtype([("half", "<u4"), ("sum", "<i8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("ends", "<u4")])


class LanguageModel(NamedTuple):
    """Where the arrays are, and the few numbers that hold for all words."""

    folder: str
    bits: int
    tokens: int
    words: int
    pairs: int
    discounts: tuple[float, float, float]
    end_discounts: tuple[float, float, float]
    end_spare: float  # the share of all pairs that the discounts of their second words set free


def _tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a text's lower-cased words, and of its end."""
    words = (text or b"").lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), END)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token of a text after the one before it; the first follows an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return ((before >> HALF << HALF) | (tokens >> HALF)) * np.uint64(SPREAD)


def _summed(rows: np.ndarray) -> np.ndarray:
    """Rows of an equal first field as one, with the other fields added up; sorted."""
    key, *rest = rows.dtype.names
    if not len(rows):
        return rows
    rows = rows[np.argsort(rows[key], kind="stable")]
    starts = np.flatnonzero(np.concatenate([[True], rows[key][1:] != rows[key][:-1]]))
    out = np.zeros(len(starts), rows.dtype)
    out[key] = rows[key][starts]
    for name in rest:
        out[name] = np.add.reduceat(rows[name], starts)
    return out


def _pack(rows: np.ndarray) -> bytes:
    """Byte planes of each field: the high bytes of sorted hashes and of small counts then compress well."""
    return b"".join(np.ascontiguousarray(rows[n]).view(np.uint8).reshape(len(rows), -1).T.tobytes() for n in rows.dtype.names)


def _unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    n, at = len(data) // kind.itemsize, 0
    rows = np.empty(n, kind)
    for name in kind.names:
        wide = kind[name].itemsize
        planes = np.frombuffer(data, np.uint8, n * wide, at).reshape(wide, n)
        rows[name] = np.ascontiguousarray(planes.T).view(kind[name]).ravel()
        at += n * wide
    return rows


def _by_bucket(rows: np.ndarray, kind: str, width: int, bits: int) -> Iterator[dict]:
    """One packed row for each bucket, which is the first ``bits`` bits of the sorted keys."""
    bucket = rows[rows.dtype.names[0]] >> rows.dtype[0].type(width - bits)
    edges = np.searchsorted(bucket, np.arange((1 << bits) + 1))
    for b in np.flatnonzero(np.diff(edges)):
        yield {"kind": kind, "bucket": int(b), "rows": _pack(rows[edges[b] : edges[b + 1]])}


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(counts == k)) for k in range(1, 5)]


def _store(folder: str, name: str, rows: np.ndarray) -> None:
    """Write one array. It gets its name when it is whole, so an attempt that is lost or repeated does no harm."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_output_stream(part := f"{path}/{name}.{uuid.uuid4().hex}") as out:
        out.write(memoryview(np.ascontiguousarray(rows)).cast("B") if len(rows) else b"")
    store.move(part, f"{path}/{name}")


def _discounts(seen: list[int]) -> tuple[float, float, float]:
    """The three discounts of the modified method from how many things were seen once to four times."""
    one, two, three, four = (max(1, n) for n in seen)
    share = one / (one + 2 * two)
    found = 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three
    return tuple(float(min(max(d, 0.05), k - 0.05)) for k, d in enumerate(found, 1))


def train(documents: DataFrame, text: str = "text") -> LanguageModel:
    """Count every whole text of ``documents`` and store the model in the shared folder.

    A null or empty text counts as an end only, repeated rows count each time, an empty table gives a model under
    which all tokens are equally likely. As many buckets are used as Spark has shuffle partitions, rounded up to a
    power of two. Lost tasks are safe to repeat.
    """
    spark = documents.sparkSession
    folder = shared_folder(spark, "language-model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())

    def flushed(words: list[np.ndarray], pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = []
        for kind, parts, dtype in (("word", words, WORD), ("pair", pairs, PAIR)):
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            found = np.empty(len(keys), dtype)
            found[dtype.names[0]], found["count"] = keys, counts
            rows += _by_bucket(found, kind, 64, bits)
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"kind": pa.string(), "bucket": pa.int32(), "rows": pa.binary()}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for value in batch.column(0):
                words.append(_tokens(value.as_py()))
                pairs.append(_pairs(words[-1]))
                held += len(words[-1])
                if held >= FLUSH:
                    yield from flushed(words, pairs)
                    words, pairs, held = [], [], 0
        if held:
            yield from flushed(words, pairs)

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """All counts of one bucket. Pairs are stored; what they say about their words goes on to those buckets."""
        kind, bucket = key
        if kind == "word":
            rows = _summed(np.concatenate([_unpack(data, WORD) for data in group["rows"]]))
            return pd.DataFrame({"kind": [kind], "bucket": [bucket], "rows": [_pack(rows)], "seen": [[0] * 4]})
        rows = _summed(np.concatenate([_unpack(data, PAIR) for data in group["rows"]]))
        _store(folder, f"pair-{bucket}", rows)
        both, n = rows["pair"] * np.uint64(BACK), rows["count"]
        begins, ends = np.zeros(len(rows), PLACE), np.zeros(len(rows), PLACE)
        begins["half"], begins["sum"] = both >> HALF, n
        begins["once"], begins["twice"], begins["more"] = n == 1, n == 2, n > 2
        ends["half"], ends["ends"] = both & np.uint64(0xFFFFFFFF), 1
        places = _summed(np.concatenate([_summed(begins), _summed(ends)]))
        out = pd.DataFrame(_by_bucket(places, "place", 32, bits))
        out["seen"] = [_counts_of_counts(n)] + [[0] * 4] * (len(out) - 1)
        return out

    def finish(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Store the words of one bucket and what is known about their places in pairs."""
        parts = {kind: [_unpack(d, dtype) for d in group["rows"][group["kind"] == kind]] for kind, dtype in (("word", WORD), ("place", PLACE))}
        words = _summed(np.concatenate([*parts["word"], np.empty(0, WORD)]))
        places = _summed(np.concatenate([*parts["place"], np.empty(0, PLACE)]))
        _store(folder, f"word-{key[0]}", words)
        _store(folder, f"place-{key[0]}", places)
        return pd.DataFrame({
            "tokens": [int(words["count"].sum())], "words": [len(words)], "pairs": [int(places["ends"].sum())],
            "seen": [np.sum(group["seen"].tolist(), axis=0).tolist()],
            "end_seen": [[*_counts_of_counts(places["ends"]), int(np.count_nonzero(places["ends"] > 2))]],
        })

    blocks = documents.select(F.col(f"`{text}`").cast("binary")).mapInArrow(count, "kind string, bucket int, rows binary")
    merged = blocks.groupBy("kind", "bucket").applyInPandas(merge, "kind string, bucket int, rows binary, seen array<long>")
    parts = merged.groupBy("bucket").applyInPandas(finish, "tokens long, words long, pairs long, seen array<long>, end_seen array<long>")
    found = parts.agg(
        *(F.coalesce(F.sum(n), F.lit(0)) for n in ("tokens", "words", "pairs")),
        *(F.coalesce(F.sum(F.get(n, F.lit(i))), F.lit(0)) for n, k in (("seen", 4), ("end_seen", 5)) for i in range(k)),
    ).first()
    tokens, words, pairs, *seen = found
    by_end = _discounts(seen[4:8])
    spare = sum(d * n for d, n in zip(by_end, (seen[4], seen[5], seen[8]))) / pairs if pairs else 1.0
    return LanguageModel(folder, bits, tokens, words, pairs, _discounts(seen[:4]), by_end, spare)


class _Arrays:
    """The stored arrays of a model, mapped into memory when a bucket is first asked for."""

    def __init__(self, model: LanguageModel):
        self.bits = model.bits
        self.store, self.path = fs.FileSystem.from_uri(model.folder)
        self.held: dict[str, np.ndarray] = {}

    def bucket(self, name: str, kind: np.dtype) -> np.ndarray:
        if name not in self.held:
            path = f"{self.path}/{name}"
            size = self.store.get_file_info(path).size
            if not size:
                self.held[name] = np.empty(0, kind)
            elif isinstance(self.store, fs.LocalFileSystem):
                self.held[name] = np.memmap(path, kind, "r")
            else:  # a store that can't be mapped: a nameless local copy, which goes with the worker
                with tempfile.TemporaryFile() as copy, self.store.open_input_stream(path) as data:
                    while part := data.read(1 << 24):
                        copy.write(part)
                    copy.flush()
                    self.held[name] = np.memmap(copy, kind, "r")
        return self.held[name]

    def find(self, what: str, kind: np.dtype, keys: np.ndarray) -> np.ndarray:
        """The stored row of each of the sorted keys, or zeros."""
        out, width = np.zeros(len(keys), kind), 8 * kind[0].itemsize
        edges = np.searchsorted(keys >> keys.dtype.type(width - self.bits), np.arange((1 << self.bits) + 1))
        for b in np.flatnonzero(np.diff(edges)):
            rows, asked = self.bucket(f"{what}-{b}", kind), keys[edges[b] : edges[b + 1]]
            if len(rows):
                at = np.minimum(np.searchsorted(rows[kind.names[0]], asked), len(rows) - 1)
                hit = rows[kind.names[0]][at] == asked
                out[edges[b] : edges[b + 1]][hit] = rows[at[hit]]
        return out


@lru_cache(maxsize=1)
def _arrays(model: LanguageModel) -> _Arrays:
    return _Arrays(model)


def _log10(model: LanguageModel, pairs: np.ndarray) -> np.ndarray:
    """Log probability of the second word of each of the sorted pairs after the first."""
    arrays = _arrays(model)
    counts = arrays.find("pair", PAIR, pairs)["count"].astype(float)
    both = pairs * np.uint64(BACK)
    halves, at = np.unique(np.concatenate([both >> HALF, both & np.uint64(0xFFFFFFFF)]).astype(np.uint32), return_inverse=True)
    places = arrays.find("place", PLACE, halves)
    before, word = places[at[: len(pairs)]], places[at[len(pairs) :]]

    cut = lambda n, by: np.maximum(n - np.array([0, *by])[np.minimum(n, 3).astype(int)], 0)
    # How many different words a word follows, smoothed with an equal share for each word and one for all unknown.
    ends = word["ends"].astype(float)
    low = cut(ends, model.end_discounts) / max(1, model.pairs) + model.end_spare / (model.words + 1)
    total = before["sum"].astype(float)
    spare = sum(d * before[n] for d, n in zip(model.discounts, ("once", "twice", "more")))
    known = total > 0
    total[~known] = 1
    return np.log10(np.where(known, (cut(counts, model.discounts) + spare * low) / total, low))


def score_documents(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lm``: a text's tokens, those known, and its log10 probability by single words and by the model.

    ``n_tokens`` counts the words and one end; ``n_known`` those seen in training; ``base_score`` takes each token
    alone with one added to every count; ``score`` is the model's, so 10 ** (-score / n_tokens) is the perplexity.
    A null or empty text is an end only; repeated rows score alike; a column named ``lm`` is replaced.
    """

    def scored(texts: list[np.ndarray]) -> pa.StructArray:
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts[:-1]])]).astype(int)
        words, at = np.unique(np.concatenate(texts), return_inverse=True)
        seen = _arrays(model).find("word", WORD, words)["count"]
        single = np.log10((seen + 1) / (model.tokens + model.words + 1))
        known, base = (seen > 0)[at], single[at]
        pairs, at = np.unique(np.concatenate([_pairs(t) for t in texts]), return_inverse=True)
        score = _log10(model, pairs)[at]
        return pa.StructArray.from_arrays(
            [
                pa.array([len(t) for t in texts], pa.int64()), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts)),
            ],
            ["n_tokens", "n_known", "base_score", "score"],
        )

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done, texts, held = [], [], 0
            for value in batch:
                texts.append(_tokens(value.as_py()))
                held += len(texts[-1])
                if held >= FLUSH:
                    done.append(scored(texts))
                    texts, held = [], 0
            if texts:
                done.append(scored(texts))
            yield pa.concat_arrays(done) if done else scored([np.array([END])])[:0]

    return documents.withColumn("lm", score(F.col(f"`{text}`").cast("binary")))
