"""Link vectors whose cosine reaches a threshold, by cross-polytope hashing with multiprobe buckets.

A fast Hadamard rotation turns a vector at random, and the axis that it then lies closest to is its hash. Similar vectors
share a hash, or one takes the axis that the other came close to, which a probe finds. Every pair found is verified.

Many near copies of one vector would give pairs in the square of their number. They are gathered into balls first: all
members of a ball lie so close to its centre that each two of them are linked, and two balls are compared as a whole
wherever the distance of their centres decides for all members.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from .components import component_roots
from .neighbours import usable
from .scratch import keep

LOAD = 2  #: vectors in a bucket, on average
PROBES = 6  #: further buckets that each vector asks
NEXT_AXES = 4  #: how many of the next closest axes a probe may take in the place of one hash
SKETCH_BITS = 128
BLOCK = 32  #: members of two balls that are compared at once
SLACK = 1e-7  #: angles so close to the threshold are decided by each pair's own cosine


def hadamard(values: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row, whose length is a power of two, kept at its old length."""
    rows, size = values.shape
    half = 1
    while half < size:
        pairs = values.reshape(rows, -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return values / math.sqrt(size)


def _room(width: int) -> int:
    """Numbers in a rotated vector: a power of two, and enough of them for rotations to differ."""
    return max(32, 1 << (width - 1).bit_length())


def _turned(units: np.ndarray, seed: int) -> np.ndarray:
    size = _room(units.shape[1])
    values = np.pad(units, ((0, 0), (0, size - units.shape[1])))
    random = np.random.default_rng(seed)
    for _ in range(3):
        values = hadamard(values * random.choice([-1.0, 1.0], size))
    return values


def axes_for(rows: int, width: int) -> list[int]:
    """How many axes each hash of a bucket's number chooses from, so that buckets hold about `LOAD` vectors."""
    size, axes, buckets = _room(width), [], 1
    while buckets * LOAD < rows or not axes:
        wanted = max(1, math.ceil(rows / LOAD / buckets / 2))
        axes.append(min(size, 1 << (wanted - 1).bit_length()))
        buckets *= 2 * axes[-1]
    return axes


def buckets(units: np.ndarray, axes: list[int], table: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's bucket in a hash table, and the `PROBES` buckets that it came closest to besides."""
    own, weight, others, losses = np.zeros(len(units), np.int64), 1, [], []
    for k, size in enumerate(axes):
        near = _turned(units, 1000 * table + k)[:, :size]
        near = np.column_stack([near, -near])
        order = np.argsort(-near, axis=1, kind="stable")[:, : NEXT_AXES + 1]
        height = np.take_along_axis(near, order, axis=1)
        own += order[:, 0] * weight
        others.append((order[:, 1:] - order[:, :1]) * weight)
        losses.append(height[:, :1] - height[:, 1:])
        weight *= 2 * size
    best = np.argsort(np.column_stack(losses), axis=1, kind="stable")[:, :PROBES]
    return own, own[:, None] + np.take_along_axis(np.column_stack(others), best, axis=1)


def tables_for(axes: list[int], width: int, threshold: float, missed: float) -> int:
    """How many hash tables find all but the share ``missed`` of pairs right at the threshold, tried on random pairs."""
    if width == 1:
        return 1
    random = np.random.default_rng(3)
    one, other = random.normal(size=(2, 1000, width))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = threshold * one + math.sqrt(1 - threshold**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    found = 0
    for table in range(4):
        (a, near_a), (b, near_b) = buckets(one, axes, table), buckets(other, axes, table)
        found += ((a == b) | (a[:, None] == near_b).any(axis=1) | (near_a == b[:, None]).any(axis=1)).mean() / 4
    return max(1, math.ceil(math.log(missed) / math.log(1 - min(found, 1 - 1e-9))))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lists(values: np.ndarray) -> pa.Array:
    values = np.ascontiguousarray(values)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def _hashed(vectors: DataFrame, width: int, axes: list[int], tables: int) -> DataFrame:
    """Columns ``uid``, ``unit`` (length 1), ``sketch`` (signs on random lines), ``own`` and ``probes`` (buckets)."""
    lines = np.random.default_rng(7).normal(size=(width, SKETCH_BITS))
    size = math.prod(2 * a for a in axes)

    @F.arrow_udf("unit array<double>, sketch array<bigint>, own array<bigint>, probes array<bigint>")
    def hashes(batch: pa.Array) -> pa.Array:
        units = _matrix(batch).astype(float)
        units = units / np.abs(units).max(axis=1, keepdims=True, initial=0)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        sketch = np.packbits(units @ lines > 0, axis=1).view(np.int64)
        found = [(own + t * size, near + t * size) for t in range(tables) for own, near in [buckets(units, axes, t)]]
        own, near = np.column_stack([f[0] for f in found]), np.column_stack([np.column_stack(f) for f in found])
        return pa.StructArray.from_arrays([_lists(c) for c in (units, sketch, own, near)], ["unit", "sketch", "own", "probes"])

    return vectors.select("uid", hashes("v").alias("h")).select("uid", "h.*")


def _differ(a: str, b: str) -> Column:
    """Number of differing bits of two sketches."""
    return sum(F.bit_count(F.get(a, k).bitwiseXOR(F.get(b, k))) for k in range(SKETCH_BITS // 64))


def _most_bits(angle) -> Column:
    """Sketches of vectors at this angle differ in fewer bits, but for about one pair in 100,000."""
    return F.lit(SKETCH_BITS / math.pi) * angle + F.lit(4.5 * math.sqrt(SKETCH_BITS) / 2)


@F.arrow_udf(DoubleType())
def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.einsum("ij,ij->i", _matrix(a), _matrix(b)) if len(a) else np.empty(0))


def _in_balls(hashed: DataFrame, tables: int, widest: float) -> DataFrame:
    """Add ``ball``, the uid of the centre that a vector gathers around (its own if none is near), and ``away``, the angle."""
    # Two tables together: few vectors that aren't near copies share both buckets.
    pairs = F.array(*(F.xxhash64(F.lit(t), F.get("own", t), F.get("own", (t + 1) % tables)) for t in range(min(3, tables))))
    places = hashed.select("uid", "sketch", F.explode(pairs).alias("place"))
    first = places.groupBy("place").agg(F.min(F.struct("uid", "sketch")).alias("first"), F.count("*").alias("n")).where("n > 1")
    close = _differ("sketch", "first.sketch") <= _most_bits(F.lit(widest))
    centre = places.join(first, "place").where(close).groupBy("uid").agg(F.min("first.uid").alias("centre")).where("centre != uid")
    centres = hashed.select(F.col("uid").alias("centre"), F.col("unit").alias("middle"))
    angle = F.acos(F.least(F.lit(1.0), _cosine("unit", "middle")))
    near = hashed.select("uid", "unit").join(centre, "uid").join(centres, "centre").select("uid", "centre", angle.alias("angle"))
    near = near.where(F.col("angle") <= widest)
    return hashed.join(near, "uid", "left").select(
        *hashed.columns, F.coalesce("centre", "uid").alias("ball"), F.coalesce("angle", F.lit(0.0)).alias("away")
    )


def _member_links(open_pairs: DataFrame, dealt: DataFrame, balls: DataFrame, threshold: float) -> DataFrame:
    """Links between the members of two balls where the balls as a whole decide nothing: ``a``, ``b``, ``uid`` and ``n``."""
    wanted = open_pairs.select("a").union(open_pairs.select("b")).distinct().join(balls.select("ball", "size"), F.col("a") == F.col("ball"))
    part = F.pmod(F.xxhash64("uid"), F.ceil(F.col("size") / BLOCK))
    blocks = dealt.select("ball", "uid", "unit").join(wanted.select("ball", "size"), "ball").groupBy("ball", part.alias("part")).agg(
        F.collect_list(F.struct("uid", "unit")).alias("members")
    )

    @F.arrow_udf("array<struct<uid:bigint,n:bigint>>")
    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = []
        for one, other in zip(left, right):
            (ids, units), (others, far) = ((m.values.field("uid").to_numpy(), _matrix(m.values.field("unit"))) for m in (one, other))
            linked = units @ far.T >= threshold
            found = np.append(ids, others), np.append(linked.sum(axis=1), linked.sum(axis=0))
            rows.append([{"uid": int(u), "n": int(n)} for u, n in zip(*found) if n])
        return pa.array(rows, pa.list_(pa.struct([("uid", pa.int64()), ("n", pa.int64())])))

    side = lambda name: blocks.select(F.col("ball").alias(name), F.col("members").alias(f"members_{name}"))
    met = open_pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return met.select("a", "b", F.explode_outer(count("members_a", "members_b")).alias("m")).select("a", "b", "m.uid", "m.n").where("uid is not null")


def link_near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, missed: float = 0.005, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Add ``n_links``, the number of other rows whose cosine is ``threshold`` or more, and ``component_id`` to every row.

    ``component_id`` is the smallest ``key`` that a row reaches by such links, itself included. No pair below the threshold
    is linked; of those right at it, about the share ``missed`` stays unseen, and fewer above it. A vector that is null,
    zero, of another length than most or holds a null or a non-finite number is linked with nothing. Repeated rows are
    linked like any two equal vectors, a null key names no component unless it stands alone, an empty table gives an
    empty one, and columns of the two names are replaced. The threshold lies above 0.
    """
    rest = [c for c in vectors.columns if c not in ("n_links", "component_id")]
    rows = keep(vectors.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("row"), F.monotonically_increasing_id().alias("uid")), "vectors")
    own = F.col("row").getField(vector)
    sound = rows.where(usable(own)).select("uid", own.cast("array<double>").alias("v"))
    width, number = sound.groupBy(F.size("v").alias("w")).count().orderBy(F.desc("count"), "w").first() or (1, 0)
    axes, widest = axes_for(number, width), math.acos(threshold)
    tables = tables_for(axes, width, threshold, missed)
    hashed = keep(_hashed(sound.where(F.size("v") == width), width, axes, tables), "hashed")
    dealt = keep(_in_balls(hashed, tables, widest / 2 - SLACK), "balls")
    keys = rows.select("uid", F.col("row").getField(key).alias("key"))
    balls = keep(
        dealt.select("ball", "uid", "away").join(keys, "uid").groupBy("ball").agg(
            F.count("*").alias("size"), F.max("away").alias("reach"), F.min("key").alias("key")
        ).join(hashed.select(F.col("uid").alias("ball"), "sketch"), "ball"),
        "ball-sizes",
    )

    def placed(codes: str, side: str) -> DataFrame:
        found = dealt.select("ball", F.explode(codes).alias("code")).distinct().join(balls, "ball")
        return found.select("code", F.struct("ball", "sketch", "reach").alias(side))

    close = _differ("x.sketch", "y.sketch") <= _most_bits(F.lit(widest) + F.col("x.reach") + F.col("y.reach"))
    met = placed("own", "x").join(placed("probes", "y"), "code").where((F.col("x.ball") != F.col("y.ball")) & close)
    pairs = met.select(F.least("x.ball", "y.ball").alias("a"), F.greatest("x.ball", "y.ball").alias("b")).distinct()
    centre = lambda name: hashed.select(F.col("uid").alias(name), F.col("unit").alias(f"unit_{name}"))
    about = lambda name: balls.select(F.col("ball").alias(name), F.col("size").alias(f"size_{name}"), F.col("reach").alias(f"reach_{name}"))
    measured = pairs.join(centre("a"), "a").join(centre("b"), "b").select("a", "b", _cosine("unit_a", "unit_b").alias("cosine"))
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cosine"))))
    reach = F.col("reach_a") + F.col("reach_b")
    alone = (F.col("size_a") == 1) & (F.col("size_b") == 1) & (reach == 0)
    verdict = (
        F.when(alone, F.when(F.col("cosine") >= threshold, "all"))
        .when(angle + reach <= widest - SLACK, "all").when(angle - reach <= widest + SLACK, "some")
    )
    judged = keep(measured.join(about("a"), "a").join(about("b"), "b").withColumn("linked", verdict).where("linked is not null"), "ball-pairs")

    whole = judged.where("linked = 'all'")
    by_ball = whole.select(F.col("a").alias("ball"), F.col("size_b").alias("n")).union(whole.select("b", "size_a"))
    single = keep(_member_links(judged.where("linked = 'some'"), dealt, balls, threshold), "member-links")
    roots = component_roots(whole.select("a", "b").union(single.select("a", "b")))
    reached = balls.join(roots.withColumnRenamed("node", "ball"), "ball", "left").withColumn("root", F.coalesce("root", "ball"))
    least = reached.groupBy("root").agg(F.min("key").alias("least"))
    summed = by_ball.groupBy("ball").agg(F.sum("n").alias("outside"))
    of_ball = reached.join(least, "root").join(summed, "ball", "left").select(
        "ball", "least", (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("links")
    )
    of_row = single.groupBy("uid").agg(F.sum("n").alias("more"))
    found = dealt.select("uid", "ball").join(of_ball, "ball").join(of_row, "uid", "left").select(
        "uid", "least", (F.col("links") + F.coalesce("more", F.lit(0))).alias("links")
    )
    return rows.join(found, "uid", "left").select(
        "row.*", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least", F.col("row").getField(key)).alias("component_id")
    )
