"""Pack documents into as few token sequences as possible by minimum bin slack.

Only how many pieces there are of each length matters for the plan, so it is made from one number for each length. For
each bin, subset sums over the available lengths, held as bits of one integer, find the fullest combination. It is used
as often as the pieces last, then the next is sought: the plan stays small however many pieces there are.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from .bpe import PIECE, LibraryBpe
from .scratch import keep


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The combination of available lengths that fills ``room`` best, with the longest piece in it."""
    first = max(counts)
    chosen, room = Counter({first: 1}), room - first
    goal, sums, steps = 1 << room, 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == first), room // length)
        take = 1
        while left > 0:  # one, two, four ... pieces at once reach every number of them
            take = min(take, left)
            steps.append((length, take, sums))
            sums = (sums | sums << length * take) & (2 * goal - 1)
            left, take = left - take, 2 * take
        if sums & goal:
            break
    total = sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], room: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths and how many bins each fills, until no piece is left."""
    counts, plan = {length: n for length, n in counts.items() if n}, []
    while counts:
        chosen = fullest(counts, room)
        times = min(counts[length] // n for length, n in chosen.items())
        plan.append((chosen, times))
        for length, n in chosen.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return plan


def _places(plan: list[tuple[Counter, int]]) -> pd.DataFrame:
    """For each length, runs of pieces: the first one's number, its bin and offset, and how many share a bin."""
    used, rows, bins = Counter(), [], 0
    for chosen, times in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], bins, offset, n))
            used[length] += n * times
            offset += length * n
        bins += times
    return pd.DataFrame(rows, columns=["length", "first", "bin", "offset", "each"]).sort_values(["length", "first"])


def pack_documents(
    documents: DataFrame, tokenizer: str, room: int = 4096, end: int = 1, text: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most ``room`` tokens.

    A document is its token ids and the id ``end``; only longer ones are cut, into pieces of ``room`` tokens. Adds
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` to the document's other columns, and
    ``ids``, the piece's tokens as little-endian unsigned 32-bit integers, if ``with_ids`` is set: the pieces of a
    sequence, in order of their offsets, are what a model trains on. The text itself is left out and columns of these
    names are replaced. A null or empty text is one piece with the end alone, repeated rows are packed each, an empty
    table gives an empty one. Numbers of sequences have no gaps.
    """
    added = ["piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    fields = [("piece", pa.int32()), *((n, pa.int64()) for n in ("start", "length", "ids_crc32", "nth")), ("task", pa.int32())]
    kind = "piece:int,start:bigint,length:bigint,ids_crc32:bigint,nth:bigint,task:int"
    if with_ids:
        fields, kind = [*fields, ("ids", pa.binary())], f"{kind},ids:binary"

    @F.arrow_udf(f"array<struct<{kind}>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe, seen, task = LibraryBpe(tokenizer), Counter(), TaskContext.get().partitionId()
        last, arrow = np.array(end, "<u4").tobytes(), pa.list_(pa.struct(fields))
        for batch in batches:
            rows, held = [], 0
            for value in batch:
                ids, pieces = bpe.encode(value.as_py() or b"") + last, []
                for k, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at : at + 4 * room]
                    length = len(part) // 4
                    pieces.append({"piece": k, "start": at // 4, "length": length, "ids_crc32": zlib.crc32(part), "nth": seen[length], "task": task})
                    if with_ids:
                        pieces[-1]["ids"] = part
                    seen[length] += 1
                rows.append(pieces)
                held += len(ids)
                if held >= PIECE:
                    yield pa.array(rows, arrow)
                    rows, held = [], 0
            yield pa.array(rows, arrow)
        bpe.forget()

    rest = [c for c in documents.columns if c not in (*added, text, "sequence_id", "offset")]
    row = F.struct(*(F.col(f"`{c}`") for c in rest)) if rest else F.lit(None)
    # Kept, so that the numbers of the pieces within their task stay what the plan was made from. They depend on the
    # task, and Spark must know it: it would else cut every text twice, first to filter out those without pieces.
    cuts = documents.select(row.alias("row"), cut.asNondeterministic()(F.col(f"`{text}`").cast("binary")).alias("pieces"))
    pieces = keep(cuts.select("row", F.explode("pieces").alias("p")), "pieces")
    by_task = pieces.groupBy("p.task", "p.length").count()
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan_bins(counts, room))
    runs = {length: run.to_numpy() for length, run in places.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for own, at in length.groupby(length.to_numpy()).indices.items():
            run, nth = runs[own], number.to_numpy()[at]
            _, first, start, offset, each = run[np.searchsorted(run[:, 1], nth, side="right") - 1].T
            out[at] = np.column_stack([start + (nth - first) // each, offset + (nth - first) % each * own])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = by_task.select("task", "length", F.coalesce(earlier, F.lit(0)).alias("before"))
    numbered = pieces.join(before, (F.col("p.task") == F.col("task")) & (F.col("p.length") == F.col("length")))
    placed = numbered.withColumn("at", place("p.length", F.col("p.nth") + F.col("before")))
    own = [F.col("row").getField(c).alias(c) for c in rest]
    return placed.select(*own, *(F.col(f"p.{c}").alias(c) for c in added), "at.sequence_id", "at.offset")
