"""Choose labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

STEPS = 1 << 40  #: fine enough to choose a few thousand rows out of any number


def labelled_rows(documents: DataFrame, labels: DataFrame, rows: int, text: str, key: str, label: str) -> DataFrame:
    """About ``rows`` labelled documents, or all if there are fewer, as columns ``part``, ``text``, ``label``.

    They are chosen by a hash of the key, which is applied before any text is moved. ``part`` deals them into 16
    parts at random. Rows without a key, a text or a label are left out; a key with differing labels counts once,
    with the smallest.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    known = known.groupBy("key").agg(F.min("label").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("key"), F.lit(STEPS))
    some = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).dropna()
    chosen = some.where(place < F.lit(int(share * STEPS)))
    return chosen.join(known, "key").select((place % 16).cast("int").alias("part"), "text", "label")
