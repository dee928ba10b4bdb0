"""Parsing operators: from raw lines to named, typed and checked records.

Two parsers exist because files are loaded two ways. The main (enriched) load
splits at every comma and keeps every field, trailing empty ones included, and
drops each file's first line whatever it holds. The plain load removes trailing
empty fields, builds a name-to-value map, and drops header rows by value
wherever they stand. Both are pure column expressions: one narrow stage, no
shuffle, no Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteload.functions import (
    computed_once,
    integer_check,
    positional_fields,
    split_fields,
    split_fields_trailing_trimmed,
    strip_one_cr,
)
from siteload.schema import (
    MAIN_INTEGER_FIELDS,
    MIN_FIELDS,
    PLAIN_INTEGER_FIELDS,
    SENTINEL_FIELD,
    SITE_FIELDS,
)

# DuckDB text of the lines view: values less one trailing CR.
LANDED_LINES_SQL = """
SELECT uri, line_no,
       CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
FROM rank_lines
"""

_FIELD_LIST = ", ".join(f"a[{i + 1}] AS {n}" for i, n in enumerate(SITE_FIELDS))

# Twelve text fields by position per line, line 1 included.
PARSE_POSITIONAL_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL})
SELECT uri, line_no, {_FIELD_LIST}
FROM (SELECT uri, line_no, string_split(value, ',') AS a FROM lines)
"""

_TRAILING_TRIMMED_SQL = """
CASE WHEN value <> '' AND regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(value, ',+$', ''), ',') END
"""

# Second parser, expanded to twelve columns; absent names are NULL.
MAP_TO_COLUMNS_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL})
SELECT uri, line_no, {_FIELD_LIST}
FROM (SELECT uri, line_no, {_TRAILING_TRIMMED_SQL} AS a FROM lines)
"""

# Second parser with header rows dropped by value.
LINES_TO_ROWS_SQL = f"""
SELECT * FROM ({MAP_TO_COLUMNS_SQL}) WHERE GlobalRank IS DISTINCT FROM 'GlobalRank'
"""

# Every line as the second parser's name-to-value map.
PARSE_TO_MAP_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL}),
m AS (SELECT uri, line_no, {_TRAILING_TRIMMED_SQL} AS a FROM lines)
SELECT uri, line_no,
       map_from_entries(list_transform(range(1, least(len(a), {len(SITE_FIELDS)}) + 1),
                                       lambda i: {{'k': {[n for n in SITE_FIELDS]}[i], 'v': a[i]}})) AS fields
FROM m
"""

# Lines whose first comma field is not exactly the header name.
DROP_HEADER_ROWS_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL})
SELECT uri, line_no, value FROM lines WHERE split_part(value, ',', 1) <> 'GlobalRank'
"""


def landed_lines(rank_lines: DataFrame) -> DataFrame:
    """Lines of landed files as ``uri, line_no, value`` with one trailing CR removed."""
    return rank_lines.select("uri", "line_no", strip_one_cr(F.col("value")).alias("value"))


def file_records(lines: DataFrame) -> DataFrame:
    """The records of the main load: every line but each file's line 1."""
    return lines.where(F.col("line_no") != F.lit(1))


def parse_positional(lines: DataFrame, names=SITE_FIELDS) -> DataFrame:
    """Split each line at every comma and bind the fields to ``names`` by position.

    Surplus fields are dropped, missing ones are NULL, empty ones are ''.
    Extra columns of ``lines`` other than ``value`` are kept in front.
    """
    keep = [c for c in lines.columns if c != "value"]
    split = lines.select(*keep, split_fields(F.col("value")).alias("_f"))
    return split.select(*keep, *positional_fields(F.col("_f"), names))


def parse_to_map(lines: DataFrame, names=SITE_FIELDS) -> DataFrame:
    """Map field name to text as the second loader does.

    Trailing commas are removed, the rest split at every comma, and the i-th
    field is paired with the i-th name up to the shorter of the two lists.
    """
    keep = [c for c in lines.columns if c != "value"]
    split = lines.select(*keep, split_fields_trailing_trimmed(F.col("value")).alias("_f"))
    n = F.least(F.size("_f"), F.lit(len(names)))
    name_array = F.array(*[F.lit(x) for x in names])
    return split.select(
        *keep,
        F.map_from_arrays(F.slice(name_array, 1, n), F.slice(F.col("_f"), 1, n)).alias("fields"),
    )


def map_to_columns(mapped: DataFrame, names=SITE_FIELDS) -> DataFrame:
    """Expand the ``fields`` map into one string column per name, NULL when absent."""
    keep = [c for c in mapped.columns if c != "fields"]
    return mapped.select(*keep, *[F.try_element_at("fields", F.lit(n)).alias(n) for n in names])


def drop_header_rows(df: DataFrame, sentinel: str = SENTINEL_FIELD, column: str = None) -> DataFrame:
    """Drop rows whose sentinel field is exactly its own name, wherever they stand.

    With ``column`` set, the check is on that parsed column; otherwise on the
    first comma-separated field of ``value``. NULL never matches.
    """
    if column is not None:
        field = F.col(column)
    else:
        field = F.substring_index(F.col("value"), ",", 1)
    return df.where(~field.eqNullSafe(F.lit(sentinel)))


def lines_to_rows(lines: DataFrame, names=SITE_FIELDS) -> DataFrame:
    """Second loader: header rows dropped by value, map parse, twelve columns.

    The header test runs on the raw line's first comma field, which equals the
    parsed ``GlobalRank`` whenever that is the sentinel (removing trailing
    commas never changes a non-empty first field), so no map is built for a
    dropped line.

    The map of ``parse_to_map`` pairs the i-th name with the i-th field of
    the trailing-trimmed split, and the names are distinct, so looking a name
    up in it gives that field by position. The columns are bound by position
    directly: the same values, without building a map and probing it twelve
    times per line.
    """
    kept = drop_header_rows(lines)
    keep = [c for c in kept.columns if c != "value"]
    split = kept.select(*keep, split_fields_trailing_trimmed(F.col("value")).alias("_f"))
    return split.select(*keep, *positional_fields(F.col("_f"), names))


def record_fault(fields: Column, names=SITE_FIELDS, integer_fields=MAIN_INTEGER_FIELDS, min_fields: int = MIN_FIELDS):
    """Why a split record does not fit the schema, or NULL when it fits.

    Bad: fewer than ``min_fields`` fields, or a non-empty integer field that
    is not an optional sign and ASCII digits within signed 64 bits once
    trimmed of characters up to U+0020. The first cause found is named.
    """
    reasons = [F.when(F.size(fields) < F.lit(min_fields), F.lit(f"fewer than {min_fields} fields"))]
    for i, n in enumerate(names):
        if n in integer_fields:
            _, valid = integer_check(F.get(fields, i))
            reasons.append(F.when(~valid, F.lit(f"{n} is not a 64-bit integer")))
    return F.coalesce(*reasons)


def check_records(
    lines: DataFrame,
    integer_fields=MAIN_INTEGER_FIELDS,
    names=SITE_FIELDS,
    min_fields: int = MIN_FIELDS,
) -> DataFrame:
    """Parse by position, convert integer columns and flag records that do not fit.

    Bad records are defined by ``record_fault``. Returns the input's other
    columns, ``value``, the typed fields, ``is_bad`` and ``reason`` (NULL for
    good records). The split line and the reason are each bound once through
    a one-row generator (``computed_once``), so a filter on ``is_bad`` splits
    each line once and reads the reason as a column: the checks are generated
    once per line, and the filter's code stays small enough to be compiled.
    """
    keep = [c for c in lines.columns if c != "value"]
    split = lines.select(*keep, "value", computed_once(split_fields(F.col("value"))).alias("_f"))
    fault = record_fault(F.col("_f"), names, integer_fields, min_fields)
    with_reason = split.select("*", computed_once(fault).alias("reason"))
    typed = []
    for i, n in enumerate(names):
        raw = F.get(F.col("_f"), i)
        typed.append(integer_check(raw)[0].alias(n) if n in integer_fields else raw.alias(n))
    is_bad = F.col("reason").isNotNull()
    return with_reason.select(*keep, "value", *typed, is_bad.alias("is_bad"), "reason")


def apply_schema(lines: DataFrame, integer_fields=MAIN_INTEGER_FIELDS) -> DataFrame:
    """Typed records of the main load with ``is_bad`` and ``reason``; none left out."""
    checked = check_records(file_records(lines), integer_fields)
    return checked.drop("value")


def good_records(lines: DataFrame) -> DataFrame:
    """Records of the main load that fit the schema, typed."""
    return check_records(file_records(lines)).where(~F.col("is_bad")).drop("value", "is_bad", "reason")


def bad_records(lines: DataFrame) -> DataFrame:
    """Records of the main load that do not fit, with the line and the reason."""
    return (
        check_records(file_records(lines))
        .where(F.col("is_bad"))
        .select(*[c for c in lines.columns if c != "value"], "value", "reason")
    )


# --- reference SQL of the record check (DuckDB) ------------------------------

_TRIMMED_SQL = "regexp_replace({v}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int_ok_sql(v: str) -> str:
    t = _TRIMMED_SQL.format(v=v)
    return f"({v} IS NULL OR {v} = '' OR (regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL))"


def _int_value_sql(v: str) -> str:
    t = _TRIMMED_SQL.format(v=v)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _typed_columns_sql(integer_fields) -> str:
    return ", ".join(
        (_int_value_sql(f"a[{i + 1}]") if n in integer_fields else f"a[{i + 1}]") + f" AS {n}"
        for i, n in enumerate(SITE_FIELDS)
    )


def _fault_sql(integer_fields, first: str) -> str:
    causes = [first] + [
        f"CASE WHEN NOT {_int_ok_sql(f'a[{i + 1}]')} THEN '{n} is not a 64-bit integer' END"
        for i, n in enumerate(SITE_FIELDS)
        if n in integer_fields
    ]
    return "coalesce(" + ", ".join(causes) + ")"


# Records of the main load (line 1 of each file dropped), typed, with the first fault.
TYPED_RECORDS_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL}),
p AS (SELECT uri, line_no, value, string_split(value, ',') AS a FROM lines WHERE line_no <> 1),
f AS (SELECT *, {_fault_sql(MAIN_INTEGER_FIELDS, f"CASE WHEN len(a) < {MIN_FIELDS} THEN 'fewer than {MIN_FIELDS} fields' END")} AS reason
      FROM p)
SELECT uri, line_no, value, {_typed_columns_sql(MAIN_INTEGER_FIELDS)}, reason IS NOT NULL AS is_bad, reason FROM f
"""

# Key and validity of every record of the main load.
CHECKED_RECORDS_SQL = f"SELECT uri, line_no, value, TLD, is_bad FROM ({TYPED_RECORDS_SQL})"

# Every record typed and flagged.
APPLY_SCHEMA_SQL = f"SELECT uri, line_no, {', '.join(SITE_FIELDS)}, is_bad, reason FROM ({TYPED_RECORDS_SQL})"

# Every bad record with its line and first fault.
QUARANTINE_REPORT_SQL = f"SELECT uri, line_no, value, reason FROM ({TYPED_RECORDS_SQL}) WHERE is_bad"

# Rows of the plain load over a set of lines given as a view or subquery named {lines}.
PLAIN_ROWS_SQL = f"""
WITH p AS (SELECT uri, line_no, value, {_TRAILING_TRIMMED_SQL} AS a FROM {{lines}}
           WHERE split_part(value, ',', 1) <> '{SENTINEL_FIELD}'),
f AS (SELECT *, {_fault_sql(PLAIN_INTEGER_FIELDS, "CASE WHEN len(a) = 0 THEN 'line holds only commas' END")} AS reason FROM p)
SELECT uri, line_no, {_typed_columns_sql(PLAIN_INTEGER_FIELDS)}, reason IS NOT NULL AS is_bad FROM f
"""


# --- lookup and deny-list files -------------------------------------------

# Lookup lines with a comma as key (before the first comma) and value (up to the second).
PARSE_LOOKUP_SQL = """
WITH l AS (SELECT line_no,
                  CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
           FROM tld_lines)
SELECT line_no, split_part(v, ',', 1) AS key, split_part(v, ',', 2) AS value
FROM l WHERE contains(v, ',')
"""

# Lookup lines that cannot be read as key and description.
LOOKUP_REJECTS_SQL = """
SELECT line_no, value FROM tld_lines
WHERE NOT contains(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',')
"""

# Deny-list tokens, one row per comma-separated token.
FLATTEN_TOKENS_SQL = """
SELECT line_no, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT line_no, unnest(string_split(value, ',')) AS token,
             unnest(range(1, len(string_split(value, ',')) + 1)) AS pos
      FROM deny_lines)
"""


def parse_lookup(lookup_lines: DataFrame) -> DataFrame:
    """Key and description per lookup line that holds a comma.

    The key is the text before the first comma, the value the text between the
    first and second comma (or to the end). A trailing CR is removed first;
    nothing is trimmed and no header is skipped.
    """
    v = strip_one_cr(F.col("value"))
    return (
        lookup_lines.select("line_no", v.alias("v"))
        .where(F.col("v").contains(","))
        .select(
            "line_no",
            F.split_part("v", F.lit(","), F.lit(1)).alias("key"),
            F.split_part("v", F.lit(","), F.lit(2)).alias("value"),
        )
    )


def lookup_rejects(lookup_lines: DataFrame) -> DataFrame:
    """Lookup lines without a comma (blank included), verbatim."""
    return lookup_lines.where(~strip_one_cr(F.col("value")).contains(",")).select("line_no", "value")


def flatten_tokens(deny_lines: DataFrame) -> DataFrame:
    """One row per comma-separated token of each deny-list line, untrimmed, duplicates kept."""
    return deny_lines.select(
        "line_no", F.posexplode(split_fields(F.col("value"))).alias("pos", "token")
    ).select("line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token")
