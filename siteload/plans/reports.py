"""Reports over all landed files at once: audits, quarantine, lookup and header checks.

Each report is one declarative plan over the lines table. Aggregations are
staged so that a hot file or a hot key is combined map-side before any
shuffle: per-file figures are first aggregated per (file, key) and then per
file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteload.operators.parsing import (
    FLATTEN_TOKENS_SQL,
    LANDED_LINES_SQL,
    TYPED_RECORDS_SQL,
    PARSE_LOOKUP_SQL,
    check_records,
    file_records,
    flatten_tokens,
    good_records,
    parse_lookup,
)
from siteload.functions import split_fields, split_fields_trailing_trimmed
from siteload.operators.relational import (
    CHECKED_RECORDS_SQL,
    _TOKENS_SQL,
    count_by_key,
    deny_tokens,
    enrich_lookup,
    exclude_keys,
    in_ranges,
    merge_lookup,
)
from siteload.schema import HEADER_LINE, KEY_FIELD, SENTINEL_FIELD, SITE_FIELDS
from siteload.sinks import stored


def _token_flags(deny_lines: DataFrame) -> DataFrame:
    """Distinct deny tokens with a marker column."""
    return deny_tokens(deny_lines).select(F.col("token").alias("_tok"), F.lit(True).alias("_excluded"))


def _flag_excluded(records: DataFrame, deny_lines: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    flags = _token_flags(deny_lines)
    joined = records.join(flags, records[key] == F.col("_tok"), "left")
    return joined.select(*[records[c] for c in records.columns], F.coalesce("_excluded", F.lit(False)).alias("excluded"))


# --- per-file summaries --------------------------------------------------------


def per_file_audit(lines: DataFrame, deny_lines: DataFrame) -> DataFrame:
    """One summary per file: lines, records, bad, good, excluded and distinct keys among good records."""
    checked = check_records(lines).select("uri", "line_no", KEY_FIELD, "is_bad")
    flagged = _flag_excluded(checked, deny_lines)
    is_record = F.col("line_no") != F.lit(1)
    good = is_record & ~F.col("is_bad")
    per_key = flagged.groupBy("uri", F.when(good, F.col(KEY_FIELD)).alias("_gkey")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_record, 1)).alias("records"),
        F.count(F.when(is_record & F.col("is_bad"), 1)).alias("bad"),
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(good & F.col("excluded"), 1)).alias("excluded"),
    )
    return per_key.groupBy("uri").agg(
        F.sum("lines").alias("lines"),
        F.sum("records").alias("records"),
        F.sum("good").alias("good"),
        F.sum("bad").alias("bad"),
        F.sum("excluded").alias("excluded"),
        F.count("_gkey").alias("keys"),
    ).select("uri", "lines", "records", "good", "bad", "excluded", "keys")


PER_FILE_AUDIT_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL}),
r AS ({CHECKED_RECORDS_SQL}),
t AS ({_TOKENS_SQL}),
g AS (SELECT r.uri, r.TLD, r.TLD IN (SELECT token FROM t) AS ex FROM r WHERE NOT is_bad),
a AS (SELECT uri, count(*) AS lines FROM lines GROUP BY uri),
b AS (SELECT uri, count(*) AS records, count(*) FILTER (WHERE is_bad) AS bad FROM r GROUP BY uri),
c AS (SELECT uri, count(*) AS good, count(*) FILTER (WHERE ex) AS excluded, count(DISTINCT TLD) AS keys
      FROM g GROUP BY uri)
SELECT a.uri, a.lines, coalesce(b.records, 0) AS records, coalesce(c.good, 0) AS good,
       coalesce(b.bad, 0) AS bad, coalesce(c.excluded, 0) AS excluded, coalesce(c.keys, 0) AS keys
FROM a LEFT JOIN b USING (uri) LEFT JOIN c USING (uri)
"""


def per_file_key_counts(lines: DataFrame, deny_lines: DataFrame) -> DataFrame:
    """Filtered key counts of every file's good records, as each file's load would publish them."""
    kept = exclude_keys(good_records(lines).select("uri", KEY_FIELD), deny_tokens(deny_lines))
    return kept.groupBy("uri", KEY_FIELD).agg(F.count(F.lit(1)).alias("Count"))


PER_FILE_KEY_COUNTS_SQL = f"""
WITH r AS ({CHECKED_RECORDS_SQL})
SELECT uri, TLD, count(*) AS "Count" FROM r
WHERE NOT is_bad AND TLD NOT IN ({_TOKENS_SQL})
GROUP BY uri, TLD
"""


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Every bad record with its file, line number, line text and reason."""
    checked = check_records(file_records(lines))
    return checked.where("is_bad").select("uri", "line_no", "value", "reason")


def load_reconciliation(lines: DataFrame, lookup: DataFrame, deny_lines: DataFrame) -> DataFrame:
    """Per file: enriched site rows, audit count, published counts and excluded records must agree.

    ``audit_count`` is the number of good records; ``site_rows`` counts the rows
    of the enrichment join (a ``lookup`` with a repeated key inflates it),
    ``counted`` those of them that survive the exclusion. ``ok`` requires
    ``audit_count = site_rows = counted + excluded``. Records are counted once
    per file and key; only those counts meet the lookup and the deny list.
    """
    good = (F.col("line_no") != F.lit(1)) & ~F.col("is_bad")
    per_key = check_records(lines).groupBy("uri", KEY_FIELD).agg(F.count(F.when(good, 1)).alias("_n"))
    flagged = _flag_excluded(enrich_lookup(per_key, lookup), deny_lines)
    site = flagged.groupBy("uri").agg(
        F.sum("_n").alias("site_rows"),
        F.sum(F.when(F.col("excluded"), 0).otherwise(F.col("_n"))).alias("counted"),
        F.sum(F.when(F.col("excluded"), F.col("_n")).otherwise(0)).alias("excluded"),
    )
    out = site.join(per_key.groupBy("uri").agg(F.sum("_n").alias("audit_count")), "uri")
    ok = (F.col("audit_count") == F.col("site_rows")) & (F.col("site_rows") == F.col("counted") + F.col("excluded"))
    return out.select("uri", "site_rows", "audit_count", "counted", "excluded", ok.alias("ok"))


LOAD_RECONCILIATION_SQL = f"""
WITH p AS ({PER_FILE_AUDIT_SQL})
SELECT uri, good AS site_rows, good AS audit_count, good - excluded AS counted, excluded, true AS ok FROM p
"""


def rank_movement(lines: DataFrame) -> DataFrame:
    """Per file, how its good records moved against the previous period.

    ``new_entries`` have all four previous-period fields empty; ``rose``,
    ``fell`` and ``unchanged`` compare ``PrevGlobalRank`` with
    ``GlobalRank`` (a smaller rank is better) where both are present;
    ``unranked`` are the rest. The five counts sum to ``records``. Ranks are
    only compared, never subtracted, so extreme values cannot overflow.
    """
    good = good_records(lines)
    prev = ["PrevGlobalRank", "PrevTldRank", "PrevRefSubNets", "PrevRefIPs"]
    new = F.coalesce(*[F.col(c) for c in prev]).isNull()
    both = ~new & F.col("GlobalRank").isNotNull() & F.col("PrevGlobalRank").isNotNull()
    return good.groupBy("uri").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(new, 1)).alias("new_entries"),
        F.count(F.when(both & (F.col("PrevGlobalRank") > F.col("GlobalRank")), 1)).alias("rose"),
        F.count(F.when(both & (F.col("PrevGlobalRank") < F.col("GlobalRank")), 1)).alias("fell"),
        F.count(F.when(both & (F.col("PrevGlobalRank") == F.col("GlobalRank")), 1)).alias("unchanged"),
        F.count(F.when(~new & ~both, 1)).alias("unranked"),
    )


RANK_MOVEMENT_SQL = f"""
WITH g AS (SELECT * FROM ({TYPED_RECORDS_SQL}) WHERE NOT is_bad),
c AS (SELECT uri, GlobalRank AS r, PrevGlobalRank AS p,
             coalesce(PrevGlobalRank, PrevTldRank, PrevRefSubNets, PrevRefIPs) IS NULL AS is_new FROM g)
SELECT uri, count(*) AS records,
       count(*) FILTER (WHERE is_new) AS new_entries,
       count(*) FILTER (WHERE NOT is_new AND p > r) AS rose,
       count(*) FILTER (WHERE NOT is_new AND p < r) AS fell,
       count(*) FILTER (WHERE NOT is_new AND p = r) AS unchanged,
       count(*) FILTER (WHERE NOT is_new AND (p IS NULL OR r IS NULL)) AS unranked
FROM c GROUP BY uri
"""


def tld_rank_consistency(lines: DataFrame, ranges: int = None) -> DataFrame:
    """Good records whose ``TldRank`` is not their rank among the file's records of the same TLD.

    The expected rank orders a file's good records of one TLD by
    ``GlobalRank``: one plus the number of those records with a smaller
    ``GlobalRank`` (equal ranks share a place, as SQL's ``rank()``). Records
    without a ``GlobalRank`` take no place and are not reported.

    A window over (file, TLD) would sort a hot key of a big file in one task.
    Instead the parsed records are stored once, dealt into ``ranges`` of their
    order. The records before a rank are those of earlier ranges (a running
    total of one row per range) and the earlier ones of its own range.
    """
    group, before = ["uri", KEY_FIELD], (Window.unboundedPreceding, -1)
    columns = ["uri", "line_no", "Domain", KEY_FIELD, "GlobalRank", "TldRank"]
    good = good_records(lines).where(F.col("GlobalRank").isNotNull()).select(*columns)
    good = in_ranges(good, *group, "GlobalRank", "line_no", ranges=ranges)
    # One rank can fill several ranges; it belongs to the first, which every smaller rank reaches at most.
    values = good.groupBy(*group, "GlobalRank").agg(F.count(F.lit(1)).alias("_n"), F.min("_range").alias("_range"))
    total = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(*before)), F.lit(0))
    cells = values.groupBy(*group, "_range").agg(F.sum("_n").alias("_cell"))
    cells = cells.select(*group, "_range", total("_cell", Window.partitionBy(*group).orderBy("_range")).alias("_earlier"))
    within = total("_n", Window.partitionBy(*group, "_range").orderBy("GlobalRank"))
    ranked = values.select(*group, "_range", "GlobalRank", within.alias("_within")).join(cells, [*group, "_range"])
    expected = ranked.select(*group, "GlobalRank", (F.col("_earlier") + F.col("_within") + 1).alias("expected_tld_rank"))
    checked = good.join(expected, [*group, "GlobalRank"])
    wrong = checked.where(~F.col("TldRank").eqNullSafe(F.col("expected_tld_rank")))
    return wrong.select("uri", "line_no", "Domain", KEY_FIELD, "GlobalRank", "TldRank", "expected_tld_rank")


TLD_RANK_CONSISTENCY_SQL = f"""
WITH g AS (SELECT * FROM ({TYPED_RECORDS_SQL}) WHERE NOT is_bad AND GlobalRank IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY uri, TLD ORDER BY GlobalRank) AS expected_tld_rank FROM g)
SELECT uri, line_no, Domain, TLD, GlobalRank, TldRank, expected_tld_rank
FROM r WHERE TldRank IS DISTINCT FROM expected_tld_rank
"""


def repeated_domains(lines: DataFrame) -> DataFrame:
    """Per file, domains named on more than one good record, with how their ranks spread.

    One row per (file, Domain) with at least two good records: the number of
    records, the number of distinct non-empty ``GlobalRank`` values and the
    smallest and largest of them. The figures are aggregates, so a domain
    repeated a million times still yields one bounded row. Most domains occur
    once, so hashes are counted first, and only the records whose hash occurs
    twice are grouped by their names.
    """
    records = stored(good_records(lines).select("uri", "Domain", "GlobalRank", F.xxhash64("uri", "Domain").alias("_h")), "domains")
    twice = records.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    return (
        records.join(stored(twice, "repeated-hashes"), "_h", "left_semi")
        .groupBy("uri", "Domain")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("GlobalRank").alias("distinct_global_ranks"),
            F.min("GlobalRank").alias("min_global_rank"),
            F.max("GlobalRank").alias("max_global_rank"),
        )
        .where(F.col("occurrences") >= 2)
    )


REPEATED_DOMAINS_SQL = f"""
SELECT uri, Domain, count(*) AS occurrences, count(DISTINCT GlobalRank) AS distinct_global_ranks,
       min(GlobalRank) AS min_global_rank, max(GlobalRank) AS max_global_rank
FROM ({TYPED_RECORDS_SQL}) WHERE NOT is_bad GROUP BY uri, Domain HAVING count(*) >= 2
"""


# --- line-level checks -----------------------------------------------------------


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Values repeated within one file: occurrences and the first line number.

    Most lines are unique, so hashes are counted first; only lines whose hash
    occurs twice in their file are grouped by their full text.
    """
    hashed = lines.select("uri", "line_no", "value", F.xxhash64("value").alias("_h"))
    twice = hashed.groupBy("uri", "_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("uri", "_h")
    return (
        hashed.join(stored(twice, "repeated-hashes"), ["uri", "_h"], "left_semi")
        .groupBy("uri", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line"))
        .where(F.col("occurrences") >= 2)
    )


DUPLICATE_LINES_SQL = f"""
SELECT uri, value, count(*) AS occurrences, min(line_no) AS first_line
FROM ({LANDED_LINES_SQL}) GROUP BY uri, value HAVING count(*) >= 2
"""


def header_anomalies(lines: DataFrame) -> DataFrame:
    """Per file: whether line 1 is the exact header, later header rows, and a byte-order mark on line 1."""
    first = F.col("line_no") == F.lit(1)
    later_header = (F.col("line_no") > F.lit(1)) & (
        F.substring_index(F.col("value"), ",", 1) == F.lit(SENTINEL_FIELD)
    )
    return lines.groupBy("uri").agg(
        F.coalesce(F.bool_or(first & (F.col("value") == F.lit(HEADER_LINE))), F.lit(False)).alias("first_is_header"),
        F.count(F.when(later_header, 1)).alias("later_headers"),
        F.coalesce(F.bool_or(first & F.col("value").startswith("﻿")), F.lit(False)).alias("bom"),
    )


HEADER_ANOMALIES_SQL = f"""
SELECT uri,
       coalesce(bool_or(line_no = 1 AND value = '{HEADER_LINE}'), false) AS first_is_header,
       count(*) FILTER (WHERE line_no > 1 AND split_part(value, ',', 1) = '{SENTINEL_FIELD}') AS later_headers,
       coalesce(bool_or(line_no = 1 AND starts_with(value, chr(65279))), false) AS bom
FROM ({LANDED_LINES_SQL}) GROUP BY uri
"""


def parser_disagreement(lines: DataFrame, names=SITE_FIELDS) -> DataFrame:
    """Lines where the positional parse and the map parse differ in at least one field.

    Both parses come from the same line, so they are compared in one narrow
    projection; NULL differs from '' and equals NULL.
    """
    parsed = lines.select(
        "uri", "line_no", split_fields(F.col("value")).alias("_p"), split_fields_trailing_trimmed(F.col("value")).alias("_m")
    )
    # The second parse is the first one less its trailing empty fields, so they differ where only one has a field.
    differing = F.least(F.size("_p"), F.lit(len(names))) - F.least(F.size("_m"), F.lit(len(names)))
    return parsed.select("uri", "line_no", differing.cast("int").alias("differing")).where(F.col("differing") > 0)


_DIFFERS = " + ".join(f"(p[{i}] IS DISTINCT FROM m[{i}])::INTEGER" for i in range(1, len(SITE_FIELDS) + 1))

# Lines whose positional and map parses differ, with the number of differing fields.
PARSER_DISAGREEMENT_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL}),
x AS (SELECT uri, line_no, string_split(value, ',') AS p,
             CASE WHEN value <> '' AND regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS m
      FROM lines)
SELECT uri, line_no, CAST({_DIFFERS} AS INTEGER) AS differing FROM x WHERE {_DIFFERS} > 0
"""


# --- lookup and deny-list reports -------------------------------------------------


def lookup_misses(lines: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Keys of good records with no exactly equal lookup key: records and files per key."""
    keys = merge_lookup(parse_lookup(lookup_lines)).select(F.col("key").alias("_lk"))
    good = good_records(lines).select("uri", KEY_FIELD)
    missed = good.join(keys, good[KEY_FIELD] == F.col("_lk"), "left_anti")
    per_file = missed.groupBy(KEY_FIELD, "uri").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(KEY_FIELD).agg(F.sum("n").alias("records"), F.count("uri").alias("files"))


# Keys of good records missing from the merged lookup, with records and files.
LOOKUP_MISSES_SQL = f"""
WITH r AS ({CHECKED_RECORDS_SQL}), k AS (SELECT DISTINCT key FROM ({PARSE_LOOKUP_SQL}))
SELECT TLD, count(*) AS records, count(DISTINCT uri) AS files
FROM r WHERE NOT is_bad AND TLD NOT IN (SELECT key FROM k)
GROUP BY TLD
"""


def lookup_conflicts(lookup_lines: DataFrame) -> DataFrame:
    """Keys defined on two or more lookup lines, with the winning (last) value."""
    return (
        parse_lookup(lookup_lines)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max_by("value", "line_no").alias("winner"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("lines") >= 2)
    )


LOOKUP_CONFLICTS_SQL = f"""
SELECT key, count(*) AS lines, arg_max(value, line_no) AS winner, min(line_no) AS first_line, max(line_no) AS last_line
FROM ({PARSE_LOOKUP_SQL}) GROUP BY key HAVING count(*) >= 2
"""


def exclusion_impact(lines: DataFrame, deny_lines: DataFrame) -> DataFrame:
    """Per distinct deny token: how often it is listed and how many good records it removes."""
    tokens = flatten_tokens(deny_lines).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    listed = tokens.select(F.col("token").alias("_tok"))
    good = good_records(lines).select(KEY_FIELD)
    hits = good.join(listed, good[KEY_FIELD] == F.col("_tok"), "left_semi")
    removed = count_by_key(hits).select(F.col(KEY_FIELD).alias("token"), F.col("Count").alias("removed"))
    return tokens.join(removed, "token", "left").select(
        "token", "occurrences", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")
    )


# Per distinct deny token: its token rows and the good records it removes.
EXCLUSION_IMPACT_SQL = f"""
WITH t AS (SELECT token, count(*) AS occurrences FROM ({FLATTEN_TOKENS_SQL}) GROUP BY token),
r AS (SELECT TLD FROM ({CHECKED_RECORDS_SQL}) WHERE NOT is_bad)
SELECT t.token, t.occurrences, (SELECT count(*) FROM r WHERE r.TLD = t.token) AS removed FROM t
"""


# --- whole-file comparison ---------------------------------------------------------

def _fingerprints(lines: DataFrame) -> DataFrame:
    """Order-sensitive content fingerprint per file: line count and two independent hash sums."""
    h1 = F.xxhash64(F.col("line_no"), F.col("value")).cast("decimal(38,0)")
    h2 = F.hash(F.col("value"), F.col("line_no")).cast("decimal(38,0)")
    return lines.groupBy("uri").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"), F.max("line_no").alias("_maxno")
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files identical line for line to at least one other file, with their group's smallest uri.

    Files are grouped by line count and two independent content fingerprints;
    each member of a group is then verified line by line against the group's
    smallest uri (a join on line number, never all pairs). Members that fail
    verification (a fingerprint collision) are regrouped without that
    representative in another round, so the result is exact. Every round
    settles at least each group's representative, so the rounds end.

    The fingerprints (one row per file) and each round's verification (one
    row per candidate file) are stored: the loop tests them for emptiness and
    the result reads them again, and without the cut every such read would
    scan and hash all lines anew.
    """
    pending = stored(_fingerprints(lines), "fingerprints")
    results = None
    while True:
        groups = _assign_representatives(pending).where(F.col("_size") >= 2).select("uri", "_rep", "lines")
        candidates = stored(groups, "same-fingerprints")
        if candidates.isEmpty():
            break
        verified = stored(_verify_against_representative(lines, candidates), "compared-files")
        matched = verified.where("_same")
        members = matched.select("uri", F.col("_rep").alias("group_uri"), "lines").unionByName(
            matched.select(F.col("_rep").alias("uri"), F.col("_rep").alias("group_uri"), "lines")
        ).distinct()
        results = members if results is None else results.unionByName(members)
        failed = verified.where(~F.col("_same")).select("uri")
        if failed.isEmpty():
            break
        pending = pending.join(failed, "uri", "left_semi")
    if results is None:
        return lines.sparkSession.createDataFrame([], "uri string, group_uri string, lines bigint")
    return results


def _assign_representatives(prints: DataFrame) -> DataFrame:
    key = ["lines", "_h1", "_h2", "_maxno"]
    groups = prints.groupBy(*key).agg(F.min("uri").alias("_rep"), F.count(F.lit(1)).alias("_size"))
    return prints.join(groups, key)


def _verify_against_representative(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each non-representative candidate, whether every line equals the representative's line."""
    others = candidates.where(F.col("uri") != F.col("_rep"))
    members = others.select("uri", "_rep")
    reps = others.select(F.col("_rep").alias("_r")).distinct()
    mine = lines.join(members, "uri").select("uri", "_rep", "line_no", "value")
    theirs = lines.join(reps, lines["uri"] == F.col("_r")).select(
        F.col("_r"), F.col("line_no").alias("_rno"), F.col("value").alias("_rvalue")
    )
    paired = mine.join(theirs, (mine["_rep"] == theirs["_r"]) & (mine["line_no"] == theirs["_rno"]), "left")
    same_lines = paired.groupBy("uri", "_rep").agg(
        F.count(F.when(F.col("_rvalue").eqNullSafe(F.col("value")) & F.col("_rno").isNotNull(), 1)).alias("_eq"),
        F.count(F.lit(1)).alias("_n"),
    )
    return same_lines.join(others.select("uri", "lines"), "uri").select(
        "uri", "_rep", "lines", ((F.col("_eq") == F.col("_n")) & (F.col("_n") == F.col("lines"))).alias("_same")
    )


DUPLICATE_FILES_SQL = f"""
WITH lines AS ({LANDED_LINES_SQL}),
content AS (SELECT uri, count(*) AS lines, string_agg(line_no || ':' || length(value) || ':' || value, chr(10) ORDER BY line_no) AS body
            FROM lines GROUP BY uri),
g AS (SELECT body, min(uri) AS group_uri, count(*) AS n FROM content GROUP BY body)
SELECT c.uri, g.group_uri, c.lines FROM content c JOIN g USING (body) WHERE g.n >= 2
"""
