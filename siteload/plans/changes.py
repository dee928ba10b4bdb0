"""Differences between two versions of a table, for copies that should fetch only what changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteload.sinks import stored

PARTS = 65_536


def table_changes(old: DataFrame, new: DataFrame, parts: int = PARTS) -> DataFrame:
    """Every distinct row whose number of copies differs, with its copies ``before`` and ``after``.

    Both versions have the same columns, in any order; NULL equals only NULL. A hash deals the rows into ``parts``, and
    each part of a version is summed up in one digest. Only rows of parts with differing digests are shuffled and
    compared column by column, so two nearly equal versions cost little more than reading them.
    """
    columns = old.columns
    if sorted(columns) != sorted(new.columns):
        raise ValueError("the two versions have different columns")
    # Hashes skip nulls; the flags tell rows apart that hold one in different columns.
    values = [*(F.col(f"`{c}`") for c in columns), *(F.col(f"`{c}`").isNull() for c in columns)]
    marks = F.xxhash64(*values), F.xxhash64(F.lit(1), *values)
    part = F.pmod(marks[0], F.lit(parts))
    halves = [half for mark in marks for half in (F.shiftrightunsigned(mark, 32), mark.bitwiseAND(F.lit(0xFFFFFFFF)))]

    def digests(rows: DataFrame) -> DataFrame:
        # Sums count copies, which an exclusive or would cancel.
        sums = rows.select(part.alias("part"), *(h.alias(f"h{k}") for k, h in enumerate(halves))).groupBy("part")
        return sums.agg(F.struct(*(F.sum(f"h{k}") for k in range(len(halves)))).alias("digest"))

    both = digests(old).unionByName(digests(new)).groupBy("part", "digest").count()
    changed = stored(both.where("count = 1").select(F.col("part").alias("_part")).distinct(), "changed-parts")

    def copies(rows: DataFrame, before: int, after: int) -> DataFrame:
        kept = rows.join(changed, part == F.col("_part"), "left_semi").select(*(f"`{c}`" for c in columns))
        return kept.withColumns({"_before": F.lit(before), "_after": F.lit(after)})

    counted = copies(old, 1, 0).union(copies(new, 0, 1)).groupBy(*(f"`{c}`" for c in columns))
    return counted.agg(F.sum("_before").alias("before"), F.sum("_after").alias("after")).where("before <> after")
