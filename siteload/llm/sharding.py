"""Deal rows into shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their group (such as equal texts) and a row number. The boundaries between shards
are found before any row moves: each pass counts the exact bytes and rows below candidate boundaries, and the next
one refines only the gaps that still hold a target. Then every row is exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from .scratch import keep

PROBES = 64
LOW = (1 << 64) - 1
END = 1 << 128


class Cut(NamedTuple):
    """A boundary between keys, and the exact bytes and rows below it."""

    key: int
    size: int
    rows: int


def _bytes(keys: list[int]) -> np.ndarray:
    return np.frombuffer(b"".join(k.to_bytes(16, "big") for k in keys), "S16")


def _below(keyed: DataFrame, probes: list[int]) -> list[tuple[int, int, int, int]]:
    """Bytes, rows, least and greatest key of the rows in each gap between neighbouring probes."""
    edges = _bytes(probes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gap = np.searchsorted(edges, np.array(batch["_key"].tolist(), "S16"), side="right")
            yield batch.assign(gap=gap).groupby("gap", as_index=False).agg(
                size=("_size", "sum"), rows=("_size", "size"), least=("_key", "min"), most=("_key", "max")
            )

    parts = keyed.select("_key", "_size").mapInPandas(count, "gap long, size long, rows long, least binary, most binary")
    sums = parts.groupBy("gap").agg(F.sum("size"), F.sum("rows"), F.min("least"), F.max("most")).collect()
    found = {gap: (size, rows, int.from_bytes(least, "big"), int.from_bytes(most, "big")) for gap, size, rows, least, most in sums}
    return [found.get(gap, (0, 0, 0, 0)) for gap in range(len(probes) + 1)]


def _probes(low: int, high: int) -> list[int]:
    """Keys that split a gap evenly; between groups, as long as the gap spans several."""
    step = max(1, (high - low) // PROBES)
    keys = range(low + step, high, step)
    return sorted({k & ~LOW if low >> 64 != high >> 64 and k & ~LOW > low else k for k in keys} | {high})


def find_cuts(keyed: DataFrame, parts: int, tolerance: float) -> list[Cut]:
    """The boundaries that split rows with columns ``_key`` and ``_size`` into ``parts`` of nearly equal bytes.

    A boundary is as near to its target as the rows allow, or within ``tolerance`` of a part's bytes. The first
    and the last one enclose all rows.
    """
    ((size, rows, least, most),) = _below(keyed, [])
    first, last = Cut(0, 0, 0), Cut(END, size, rows)
    if not rows:
        return [first] * parts + [last]
    targets = [size * i / parts for i in range(1, parts)]
    gaps = {t: (Cut(least, 0, 0), Cut(most + 1, size, rows)) for t in targets}
    spans = {(least, most + 1): (least, most)}
    done: dict[float, Cut] = {}
    while len(done) < len(targets):
        probes = sorted({k for t, (a, b) in gaps.items() if t not in done for k in (a.key, b.key, *_probes(*spans[a.key, b.key]))} - {END})
        counted = _below(keyed, probes)
        cuts, total, seen = [], 0, 0
        for (part, n, low, high), key in zip(counted, [*probes, END]):
            total, seen = total + part, seen + n
            cuts.append((Cut(key, total, seen), n, low, high))
        reached = [cut.size for cut, *_ in cuts]
        for t in targets:
            if t in done:
                continue
            at = bisect_left(reached, t)
            above, n, low, high = cuts[at]
            under = cuts[at - 1][0] if at else first
            near = min(under, above, key=lambda cut: abs(cut.size - t))
            if n <= 1 or abs(near.size - t) <= tolerance * size / parts:
                done[t] = near
            gaps[t], spans[under.key, above.key] = (under, above), (low, high)
    return [first, *(done[t] for t in targets), last]


def shard_rows(
    documents: DataFrame, shards: int, size: Column, group: Column, tolerance: float = 0.005, block_bytes: int = 128 << 20
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (a row's place in its shard, without gaps) to every row.

    Shards differ in bytes by ``tolerance`` or by single rows. Rows of an equal ``group`` stay together, unless a
    boundary that is close enough can only lie within them: then the group is split, so that one huge group can't
    overfill a shard. A null size counts as 0, a null group is a group; repeated rows are kept and counted each, an
    empty table gives an empty one, columns named ``shard`` and ``slot`` are replaced. Within a shard, blocks of
    about ``block_bytes`` are numbered on their own, so no task ever holds a whole shard.
    """
    number = F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")
    keyed = keep(
        documents.drop("shard", "slot").withColumns({
            "_key": F.unhex(F.concat(F.lpad(F.hex(F.xxhash64(group)), 16, "0"), number)),
            "_size": F.coalesce(size, F.lit(0)).cast("long"),
        }),
        "shards",
    )
    total = keyed.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    blocks = max(8, -(-total // (shards * block_bytes)))
    cuts = find_cuts(keyed, shards, tolerance)
    inner = find_cuts(keyed, shards * blocks, 0.5)
    starts = sorted({*cuts[:-1], *(cut for cut in inner[1:-1])})
    edges = _bytes([cut.key for cut in starts])
    keys = np.array([cut.key for cut in cuts[1:-1]], object)
    shard_of = np.searchsorted(keys, np.array([cut.key for cut in starts], object), side="right")
    before = np.array([cut.rows for cut in starts]) - np.array([cut.rows for cut in cuts])[shard_of]

    @F.pandas_udf("block long, shard int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        block = np.searchsorted(edges, np.array(key.tolist(), "S16"), side="right") - 1
        return pd.DataFrame({"block": block, "shard": shard_of[block], "before": before[block]})

    placed = keyed.withColumn("_at", place("_key"))
    nth = F.row_number().over(Window.partitionBy("_at.block").orderBy("_key"))
    return placed.withColumns({"slot": F.col("_at.before") + nth - 1, "shard": F.col("_at.shard")}).drop("_at", "_key", "_size")
