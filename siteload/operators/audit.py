"""Audit operators: describe a load, key its audit row, render rows canonically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteload.functions import canonical_text
from siteload.operators.parsing import LINES_TO_ROWS_SQL
from siteload.schema import SITE_FIELDS


def load_metadata(records: DataFrame, file_name: str) -> DataFrame:
    """One row describing a load: ``FileName`` (verbatim), ``RecordCount``, ``LoadTimeStamp``.

    ``LoadTimeStamp`` is the query's start time, so it falls within the load.
    """
    return records.agg(F.count(F.lit(1)).alias("RecordCount")).select(
        F.lit(file_name).alias("FileName"),
        "RecordCount",
        F.current_timestamp().alias("LoadTimeStamp"),
    )


def key_audit_rows(rows: DataFrame) -> DataFrame:
    """Prefix every audit row with ``id``, a random version-4 UUID (lower case, hyphens)."""
    return rows.select(F.expr("uuid()").alias("id"), *rows.columns)


def load_history_latest(history: DataFrame) -> DataFrame:
    """Per file name of an audit history: how often it was loaded, when last, and the last load's count.

    The last load is the one with the latest ``LoadTimeStamp``, ties broken by
    ``id``. A partial aggregation per file name runs before the shuffle, so
    a file loaded very often is combined map-side.
    """
    return history.groupBy("FileName").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max("LoadTimeStamp").alias("last_loaded"),
        F.max_by("RecordCount", F.struct("LoadTimeStamp", "id")).alias("last_records"),
    )


def canonical_rows(rows: DataFrame, names=SITE_FIELDS) -> DataFrame:
    """Render each row as sorted ``name:value`` entries joined by commas; NULL fields are left out."""
    keep = [c for c in rows.columns if c not in names]
    return rows.select(*keep, canonical_text(names).alias("row_text"))


_ENTRIES = ", ".join(f"'{n}:' || {n}" for n in SITE_FIELDS)

# Sorted name:value entries of each second-parser row (DuckDB).
CANONICAL_ROWS_SQL = f"""
SELECT uri, line_no,
       array_to_string(list_sort(list_filter([{_ENTRIES}], lambda x: x IS NOT NULL)), ',') AS row_text
FROM ({LINES_TO_ROWS_SQL})
"""
