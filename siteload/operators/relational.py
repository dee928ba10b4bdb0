"""Relational operators: lookup merge and enrichment, exclusion and counts.

The side inputs of a load (the lookup and the deny list) are joined without a
hint: Spark broadcasts a side whose size in bytes is small enough and shuffles
a larger one. Counts use Spark's two-phase aggregation, so a hot key is
combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteload.operators.parsing import (
    CHECKED_RECORDS_SQL,
    FLATTEN_TOKENS_SQL,
    PARSE_LOOKUP_SQL,
    flatten_tokens,
)
from siteload.schema import DEFAULT_DESCRIPTION, DESCRIPTION_FIELD, KEY_FIELD
from siteload.sinks import stored

# One description per key, from the line with the largest line_no.
MERGE_LOOKUP_SQL = f"""
SELECT key, arg_max(value, line_no) AS value FROM ({PARSE_LOOKUP_SQL}) GROUP BY key
"""


def in_ranges(rows: DataFrame, *order: str, ranges: int = None) -> DataFrame:
    """``rows`` dealt into ranges of the columns ``order``, with ``_range``, a number that grows with them.

    Rows that are equal in all of ``order`` share a range. The result is
    stored, so every reader sees the same ranges. There are ``ranges`` of them,
    or as many as the session has shuffle partitions.
    """
    dealt = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    return stored(dealt.withColumn("_range", F.spark_partition_id()), "ranges")


def merge_lookup(pairs: DataFrame) -> DataFrame:
    """Reduce ``line_no, key, value`` pairs to one value per key; the later line wins."""
    return pairs.groupBy("key").agg(F.max_by("value", "line_no").alias("value"))


def deny_tokens(deny_lines: DataFrame) -> DataFrame:
    """The distinct excluded keys: every token of every deny line, untrimmed."""
    return flatten_tokens(deny_lines).select("token").distinct()


def enrich_lookup(
    records: DataFrame,
    lookup: DataFrame,
    key: str = KEY_FIELD,
    default: str = DEFAULT_DESCRIPTION,
    out: str = DESCRIPTION_FIELD,
) -> DataFrame:
    """Attach ``lookup.value`` of the exactly equal key; ``default`` on a miss or NULL key.

    ``lookup`` must hold one row per key (see ``merge_lookup``), so the row
    count of ``records`` is unchanged. Column order of ``records`` is kept.
    """
    side = lookup.select(F.col("key").alias("_lk"), F.col("value").alias("_lv"))
    joined = records.join(side, records[key] == F.col("_lk"), "left")
    return joined.select(
        *[records[c] for c in records.columns], F.coalesce(F.col("_lv"), F.lit(default)).alias(out)
    )


def exclude_keys(records: DataFrame, tokens: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Keep records whose key equals no token (exact match); a NULL key is kept."""
    side = tokens.select(F.col("token").alias("_tok"))
    return records.join(side, records[key] == F.col("_tok"), "left_anti")


def count_by_key(records: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Rows per distinct key value (NULL is a group) as ``key, Count``."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias("Count"))


def count_records(records: DataFrame) -> DataFrame:
    """One row, ``RecordCount``: the number of records (0 on empty input)."""
    return records.agg(F.count(F.lit(1)).alias("RecordCount"))


def filtered_key_counts(records: DataFrame, tokens: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Count records per key that is on no deny token: ``key, Count``."""
    return count_by_key(exclude_keys(records, tokens, key), key)


def enriched_key_counts(counts: DataFrame, lookup: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Key counts with the key's description; the counts are aggregated before the join."""
    return enrich_lookup(counts, lookup, key)


# --- reference SQL of the record-level operators (DuckDB) ------------------

_TOKENS_SQL = f"SELECT DISTINCT token FROM ({FLATTEN_TOKENS_SQL})"

# Counts per key over good records, leaving out deny tokens.
FILTERED_KEY_COUNTS_SQL = f"""
WITH r AS ({CHECKED_RECORDS_SQL})
SELECT TLD, count(*) AS "Count" FROM r
WHERE NOT is_bad AND TLD NOT IN ({_TOKENS_SQL})
GROUP BY TLD
"""

# Counts per key over all records, NULL a group of its own.
COUNT_BY_KEY_SQL = f"""
WITH r AS ({CHECKED_RECORDS_SQL})
SELECT TLD, count(*) AS "Count" FROM r GROUP BY TLD
"""

# Number of records: each file's line count minus one, summed.
COUNT_RECORDS_SQL = f"""
SELECT count(*) AS RecordCount FROM ({CHECKED_RECORDS_SQL})
"""

# Records whose key is on no deny token; NULL keys kept.
EXCLUDE_KEYS_SQL = f"""
WITH r AS ({CHECKED_RECORDS_SQL})
SELECT uri, line_no, TLD FROM r
WHERE TLD IS NULL OR TLD NOT IN ({_TOKENS_SQL})
"""

# Description of each record's key, the fixed default on a miss.
ENRICH_LOOKUP_SQL = f"""
WITH r AS ({CHECKED_RECORDS_SQL}), m AS ({MERGE_LOOKUP_SQL})
SELECT r.uri, r.line_no, r.TLD, coalesce(m.value, '{DEFAULT_DESCRIPTION}') AS TLD_DESC
FROM r LEFT JOIN m ON r.TLD = m.key
"""

# Filtered counts joined to the merged lookup.
ENRICHED_KEY_COUNTS_SQL = f"""
WITH c AS ({FILTERED_KEY_COUNTS_SQL}), m AS ({MERGE_LOOKUP_SQL})
SELECT c.TLD, c."Count", coalesce(m.value, '{DEFAULT_DESCRIPTION}') AS TLD_DESC
FROM c LEFT JOIN m ON c.TLD = m.key
"""
