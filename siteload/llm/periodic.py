"""Find stretches of words that repeat with a fixed period, such as looping output of a crawler or a model.

A run of period q equals itself q words further on. At each scale, the words are cut into blocks, and a number-theoretic
transform sums the squared differences between every block and all places in the window after it. A sum of zero is a
repeat of the block; its distance is a period to try. Periods from twice a block's length on are found by that scale,
since any repeated stretch of that length holds a whole block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

PRIME, GENERATOR = 7 * 2**20 + 1, 3  #: transforms of up to 2**20 numbers
RADIX = 64  #: sums of so many products of centred residues stay exact in double precision
LARGEST_BLOCK = 2**18
AT_ONCE = 2**18  #: numbers in one group of transforms
LEAST_LENGTH = 12
PIECE = 4 << 20  #: bytes of short texts that are searched together
HASH_PRIME = np.uint64(2**31 - 1)


def _centred(values: np.ndarray) -> np.ndarray:
    return values - np.rint(values * (1 / PRIME)) * PRIME


def _powers(base: int, n: int, prime: int = PRIME) -> np.ndarray:
    """``base`` to the powers 0 to n - 1."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.append(out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime))
    return out[:n]


@lru_cache(maxsize=None)
def _matrix(rows: int, columns: int, size: int, back: bool) -> np.ndarray:
    """Powers row * column of a root of unity of the order ``size``; for the way back, of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = _powers(pow(root, -1, PRIME) if back else root, size)
    return _centred(powers[np.outer(np.arange(rows), np.arange(columns)) % size].astype(float))


def transform(values: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in an order that only `transform_back` needs to know."""
    size = values.shape[1]
    if size <= RADIX:
        return _centred(values @ _matrix(size, size, size, False))
    parts = _centred(_matrix(RADIX, RADIX, RADIX, False) @ values.reshape(-1, RADIX, size // RADIX))
    parts = _centred(parts * _matrix(RADIX, size // RADIX, size, False))
    return transform(parts.reshape(-1, size // RADIX)).reshape(-1, size)


def transform_back(values: np.ndarray) -> np.ndarray:
    """The rows that `transform` was given, times their length."""
    size = values.shape[1]
    if size <= RADIX:
        return _centred(values @ _matrix(size, size, size, True))
    parts = transform_back(values.reshape(-1, size // RADIX)).reshape(-1, RADIX, size // RADIX)
    parts = _centred(parts * _matrix(RADIX, size // RADIX, size, True))
    return _centred(_matrix(RADIX, RADIX, RADIX, True) @ parts).reshape(-1, size)


def block_repeats(ids: np.ndarray, block: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks, and distances from ``first`` on at which they occur again, 3 * block distances in all.

    The squared differences are summed modulo a prime: a repeat is never missed, a different stretch may rarely pass.
    """
    size, blocks = 4 * block, len(ids) // block
    values = np.zeros(blocks * block + first + size)
    values[: len(ids)] = ids % PRIME
    squares = np.append(0, np.cumsum(values.astype(np.int64) ** 2 % PRIME))
    windows = np.lib.stride_tricks.sliding_window_view(values, size)
    starts, distances = [], []
    step = max(1, AT_ONCE // size)
    for low in range(0, blocks, step):
        at = np.arange(low, min(blocks, low + step)) * block
        backward = np.zeros((len(at), size))
        backward[:, -np.arange(block) % size] = windows[at, :block]
        products = transform_back(_centred(transform(backward) * transform(_centred(windows[at + first]))))
        products = _centred(products * pow(size, -1, PRIME))[:, : 3 * block]
        there = at[:, None] + first + np.arange(3 * block)
        sums = (squares[at + block] - squares[at])[:, None] + squares[np.minimum(there + block, len(squares) - 1)] - squares[there]
        found, lag = np.nonzero(((sums - 2 * products.astype(np.int64)) % PRIME == 0) & (there + block <= len(ids)))
        starts.append(at[found])
        distances.append(first + lag)
    return np.concatenate([np.empty(0, np.int64), *starts]), np.concatenate([np.empty(0, np.int64), *distances])


class Stretches:
    """Compares stretches of a sequence in constant time by two polynomial hashes, 62 bits together."""

    def __init__(self, ids: np.ndarray):
        self.size, self.hashes = len(ids), []
        for base in (1_000_003, 998_244_353):
            powers = _powers(base, len(ids) + 1, int(HASH_PRIME))
            terms = (ids.astype(np.uint64) + np.uint64(1)) * powers[:-1] % HASH_PRIME
            self.hashes.append((powers, np.append(np.uint64(0), np.cumsum(terms)) % HASH_PRIME))

    def same(self, at: np.ndarray, distance: np.ndarray, length) -> np.ndarray:
        """Whether the stretches from ``at`` on are found again at ``distance``."""
        equal = np.ones(len(at), bool)
        for powers, sums in self.hashes:
            part = lambda i: (sums[i + length] + HASH_PRIME - sums[i]) % HASH_PRIME
            equal &= part(at) * powers[distance] % HASH_PRIME == part(at + distance)
        return equal

    def reach(self, at: np.ndarray, distance: np.ndarray, forward: bool) -> np.ndarray:
        """How far the words before or from ``at`` on equal those at ``distance``."""
        done = np.zeros(len(at), np.int64)
        room = self.size - distance - at if forward else at
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            fits = np.flatnonzero(done + (1 << bit) <= room)
            start = at[fits] + done[fits] if forward else at[fits] - done[fits] - (1 << bit)
            done[fits[self.same(start, distance[fits], 1 << bit)]] += 1 << bit
        return done


def _may_repeat(ids: np.ndarray, text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches, longest first, whose words all occur twice or more in their text."""
    order = np.argsort(text * words + ids, kind="stable")
    again = (ids[order][1:] == ids[order][:-1]) & (text[order][1:] == text[order][:-1])
    common = np.zeros(len(ids), bool)
    common[order[1:][again]] = common[order[:-1][again]] = True
    new = np.append(True, (common[1:] != common[:-1]) | (text[1:] != text[:-1]))
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(ids)))
    fit = np.flatnonzero(common[starts] & (lengths >= LEAST_LENGTH))
    fit = fit[np.argsort(-lengths[fit], kind="stable")]
    return starts[fit], lengths[fit]


def find_runs(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start and period.

    ``text`` numbers the text of each word; no run crosses texts. A run has at least 12 words and two periods, no
    smaller period, and ends where a further word would break it.
    """
    none = np.empty((0, 3), np.int64)
    if not len(ids):
        return none
    words = int(ids.max()) + 1
    starts, lengths = _may_repeat(ids, text, words)
    if not len(starts):
        return none
    # The stretches follow each other here, each with a number of its own behind it that nothing equals.
    ends = np.cumsum(lengths + 1)
    place = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths - 1), lengths + 1)
    joined = ids[np.minimum(place, len(ids) - 1)]
    joined[ends - 1] = words + np.arange(len(ends))
    stretches, found = Stretches(joined), [none]
    block, first = 2, 1
    while 2 * first <= lengths[0]:
        long = ends[np.searchsorted(-lengths, -2 * first, "right") - 1]
        at, distance = block_repeats(joined[:long], block, first)
        real = stretches.same(at, distance, block)
        at, distance = at[real], distance[real]
        # Of successive blocks that repeat at one distance, the first finds the whole run.
        key = distance * (len(joined) // block + 2) + at // block
        lead = ~np.isin(key - 1, key) | (at == 0)
        at, distance = at[lead], distance[lead]
        start = at - stretches.reach(at, distance, False)
        equal = at + stretches.reach(at, distance, True) - start
        run = (equal >= distance) & (equal + distance >= LEAST_LENGTH)
        found.append(np.column_stack([start, equal + distance, distance])[run])
        if block < LARGEST_BLOCK:
            block, first = 2 * block, 4 * block - 1
        else:
            first += 3 * block
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a run's period give the same stretch; the smallest is its period.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs[:, 0] = place[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _search(texts: pa.Array) -> pa.Array:
    """The runs of each text, and its words without what repeats."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, count = parts.flatten(), pc.list_value_length(parts).to_numpy()
    text = np.repeat(np.arange(len(texts)), count)
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    words, text = words.filter(pa.array(full)), text[full]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(ids, text)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    offsets = np.append(0, np.cumsum(kept))[first]
    left = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), words.filter(pa.array(kept)))
    own = text[runs[:, 0]] if len(runs) else np.empty(0, np.int64)
    columns = [pa.array(c, pa.int64()) for c in (runs[:, 0] - first[own], runs[:, 1], runs[:, 2])]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(own, np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN))
    )
    return pa.StructArray.from_arrays([listed, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["runs", "collapsed"])


def find_periodic_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``periodic``: all ``runs`` of a text by start and period, and the text ``collapsed`` to their first periods.

    Words are what lies between ASCII white space, numbered from 0. A run is a stretch of at least 12 words and two
    periods in which words a period apart are equal; ``period`` is the smallest such number, and no neighbouring word
    continues the run. Collapsed text leaves out each run's words after its first period and has one space between
    words. A null or empty text has no runs and an empty collapsed text; repeated rows are treated alike, an empty
    table gives an empty one, a column named ``periodic`` is replaced. Texts are never cut, however long.
    """

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            group = np.cumsum(sizes) // PIECE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                yield _search(batch.slice(a, b - a))

    return documents.withColumn("periodic", search(F.col(f"`{text}`")))
