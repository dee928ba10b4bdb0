"""Sites whose name is one typing slip away from a better-ranked site, the usual sign of typosquatting.

No two names are compared. Each name is filed under the hashes of itself, of its forms with one character taken out and
of those with two neighbours swapped. Names that differ by one slip then meet under one hash:

- taking one character out of a name gives the other name itself, or swapping two of its neighbours does;
- taking the character at the same place out of both gives the same rest.

A hash gathers few names, as they differ in one character only, so the best-ranked one there is found by a window. The
hashes of all forms follow from running sums, so that a name of any length takes linear time and room.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteload.operators.relational import in_ranges
from siteload.plans.sites import LISTINGS_SQL, listings
from siteload.sinks import stored

PRIME = 2**31 - 1
BASES = (1_000_003, 19_260_817, 433_494_437, 998_244_353)  #: four hashes of 31 bits, 124 together
PIECE = 1 << 20  #: characters whose forms a worker holds at once
WHOLE, REMOVED, SWAPPED = range(3)
ROWS_IN_RANGE = 1 << 40  #: more than a range of the ranking ever holds


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.append(out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME))
    return out[:n]


def name_forms(names: list[str]) -> pa.Array:
    """For each name, its forms as ``kind``, ``at`` (the place of the change) and the hash in ``h1`` and ``h2``."""
    prime, sizes = np.uint64(PRIME), np.array([len(n) for n in names], np.int64)
    letters = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(names)), sizes)
    place = np.arange(len(letters)) - starts[owner]
    follows = np.flatnonzero((place[1:] > 0) & (letters[1:] != letters[:-1]))  # each with a different neighbour behind it
    hashes = []
    for base in BASES:
        powers = _powers(base, int(sizes.max(initial=0)) + 1)
        sums = np.append(np.uint64(0), np.cumsum(letters * powers[place] % prime))
        part = lambda a, b: (sums[b] - sums[a]) % prime
        whole, first, last = part(starts, starts + sizes), starts[owner], (starts + sizes)[owner]
        here = np.arange(len(letters))
        # What stands behind a removed character moves forward by one place.
        removed = (part(first, here) + part(here + 1, last) * np.uint64(pow(base, -1, PRIME))) % prime
        one, other, weight = letters[follows], letters[follows + 1], powers[place[follows]]
        change = (other + prime - one) % prime * weight % prime
        swapped = (whole[owner[follows]] + change + prime - change * np.uint64(base) % prime) % prime
        hashes.append(np.concatenate([whole, removed, swapped]).astype(np.int64))
    owners = np.concatenate([np.arange(len(names)), owner, owner[follows]])
    order = np.argsort(owners, kind="stable")
    kinds = np.repeat([WHOLE, REMOVED, SWAPPED], [len(names), len(letters), len(follows)])
    at = np.concatenate([np.zeros(len(names), np.int64), place, place[follows]])
    columns = kinds.astype(np.int32), at.astype(np.int32), hashes[0] << 31 | hashes[1], hashes[2] << 31 | hashes[3]
    forms = pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], ["kind", "at", "h1", "h2"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners[order], np.arange(len(names) + 1)), pa.int32()), forms)


def lookalikes(ranked: DataFrame) -> DataFrame:
    """For each of the distinct ``site`` names, the best one a single slip away if its ``best_rank`` is smaller.

    A slip inserts, deletes or replaces one character or swaps two neighbours. Returns ``site, best_rank, target,
    target_rank``; of targets with equal ranks, the first in code-point order.
    """

    @F.arrow_udf("array<struct<kind:int,at:int,h1:bigint,h2:bigint>>")
    def forms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            piece = np.cumsum(pc.utf8_length(batch).to_numpy(zero_copy_only=False).astype(np.int64)) // PIECE
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                yield name_forms(batch.slice(a, b - a).to_pylist())

    # A number that grows with the rank stands for each site, so that long names aren't copied with their forms.
    dealt = in_ranges(ranked.select("site", "best_rank"), "best_rank", "site")
    nth = F.row_number().over(Window.partitionBy("_range").orderBy("best_rank", "site"))
    sites = stored(dealt.select("site", "best_rank", (F.col("_range").cast("long") * ROWS_IN_RANGE + nth).alias("nth")), "ranked-sites")
    filed = sites.select("nth", F.explode_outer(forms("site")).alias("f")).select("nth", "f.*")
    best = lambda kind, *of: F.min(F.when(F.col("kind") == kind, F.col("nth"))).over(Window.partitionBy("h1", "h2", *of))
    found = F.when(F.col("kind") == WHOLE, best(REMOVED)).when(F.col("kind") == SWAPPED, best(WHOLE))
    found = found.otherwise(F.least(best(WHOLE), best(REMOVED, "at")))
    slips = filed.select("nth", found.alias("target_nth")).where("target_nth < nth").groupBy("nth").agg(F.min("target_nth").alias("target_nth"))
    targets = sites.select(F.col("nth").alias("target_nth"), F.col("site").alias("target"), F.col("best_rank").alias("target_rank"))
    pairs = slips.join(sites, "nth").join(targets, "target_nth")
    return pairs.where("target_rank < best_rank").select("site", "best_rank", "target", "target_rank")


def lookalike_sites(lines: DataFrame) -> DataFrame:
    """Lookalikes among the sites of all landed files, each with its best rank in any of them."""
    return lookalikes(listings(lines).groupBy("site").agg(F.min("GlobalRank").alias("best_rank")))


LOOKALIKE_SITES_SQL = f"""
WITH s AS MATERIALIZED (SELECT site, min(GlobalRank) AS best_rank, length(site) AS n FROM ({LISTINGS_SQL}) GROUP BY site)
SELECT a.site, a.best_rank, b.site AS target, b.best_rank AS target_rank
FROM s a JOIN s b ON b.n BETWEEN a.n - 1 AND a.n + 1 AND b.best_rank < a.best_rank AND damerau_levenshtein(a.site, b.site) = 1
QUALIFY row_number() OVER (PARTITION BY a.site ORDER BY b.best_rank, b.site) = 1
"""
