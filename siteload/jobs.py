"""Jobs over a tables folder: read the named tables, run one plan, return its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``NAME.parquet`` per table:

- ``rank_lines`` (``uri, line_no, value``): lines of landed ranking files;
- ``tld_lines`` and ``deny_lines`` (``line_no, value``): the lookup file and
  the deny-list file;
- ``arrivals``: storage notifications.

Jobs that publish tables, append history or run a stream work in a fresh
folder below the session's shared working root (``spark.checkpoint.dir``)
under fresh catalog table names, so runs never disturb each other. A job that
loads "a file" picks the largest landed file (most lines, ties by uri); that
choice is made by Spark over the whole table.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteload.operators import audit as audit_ops
from siteload.operators import parsing as parse_ops
from siteload.operators import relational as rel_ops
from siteload.plans import changes as change_ops
from siteload.plans import history as history_ops
from siteload.plans import ingest as ingest_ops
from siteload.plans import lookalikes as lookalike_ops
from siteload.plans import notifications as note_ops
from siteload.plans import reports as report_ops
from siteload.plans import sites as site_ops
from siteload.schema import (
    DEFAULT_DESCRIPTION,
    DESCRIPTION_FIELD,
    KEY_FIELD,
    LANDING_BUCKET,
    SITE_FIELDS,
    URI_SCHEME,
)
from siteload.sinks import fresh_folder, read_history
from siteload.sources import read_table, stream_table
from siteload.streaming import arrivals as stream_ops

# Pattern matching every file of the landing bucket's dated folders.
LANDING_PATTERN = f"{URI_SCHEME}{LANDING_BUCKET}/incoming/*/*/*/*"


# --- inputs ------------------------------------------------------------------------


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines, one trailing CR removed."""
    return parse_ops.landed_lines(read_table(spark, tables_dir, "rank_lines"))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the main load (each file's line 1 dropped), parsed by position."""
    return parse_ops.parse_positional(parse_ops.file_records(lines(spark, tables_dir)))


def lookup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tld_lines")


def deny_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deny_lines")


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arrivals")


def files_by_size(spark: SparkSession, tables_dir: str, n: int = 2) -> list:
    """The ``n`` largest landed files (most lines, ties by uri)."""
    sizes = read_table(spark, tables_dir, "rank_lines").groupBy("uri").agg(F.count(F.lit(1)).alias("n"))
    return [r["uri"] for r in sizes.orderBy(F.col("n").desc(), "uri").limit(n).collect()]


def new_targets(spark: SparkSession, label: str) -> ingest_ops.LoadTargets:
    """A fresh folder and fresh table names for one run's loads."""
    suffix = uuid.uuid4().hex[:12]
    return ingest_ops.LoadTargets(
        fresh_folder(spark, label), site_table=f"TopSites_{suffix}", counts_table=f"TLDCounts_{suffix}"
    )


# --- parsing -----------------------------------------------------------------------


def parse_positional(spark, tables_dir):
    return parse_ops.parse_positional(lines(spark, tables_dir))


def parse_to_map(spark, tables_dir):
    return parse_ops.parse_to_map(lines(spark, tables_dir))


def drop_header_rows(spark, tables_dir):
    return parse_ops.drop_header_rows(lines(spark, tables_dir))


def map_to_columns(spark, tables_dir):
    return parse_ops.map_to_columns(parse_ops.parse_to_map(lines(spark, tables_dir)))


def lines_to_rows(spark, tables_dir):
    return parse_ops.lines_to_rows(lines(spark, tables_dir))


def apply_schema(spark, tables_dir):
    return parse_ops.apply_schema(lines(spark, tables_dir))


def parse_lookup(spark, tables_dir):
    return parse_ops.parse_lookup(lookup_lines(spark, tables_dir))


def lookup_rejects(spark, tables_dir):
    return parse_ops.lookup_rejects(lookup_lines(spark, tables_dir))


def flatten_tokens(spark, tables_dir):
    return parse_ops.flatten_tokens(deny_lines(spark, tables_dir))


def canonical_rows(spark, tables_dir):
    return audit_ops.canonical_rows(parse_ops.lines_to_rows(lines(spark, tables_dir)))


# --- lookup, exclusion, counts ----------------------------------------------------------


def merge_lookup(spark, tables_dir):
    return rel_ops.merge_lookup(parse_ops.parse_lookup(lookup_lines(spark, tables_dir)))


def enrich_lookup(spark, tables_dir):
    recs = records(spark, tables_dir).select("uri", "line_no", KEY_FIELD)
    return rel_ops.enrich_lookup(recs, merge_lookup(spark, tables_dir))


def exclude_keys(spark, tables_dir):
    recs = records(spark, tables_dir).select("uri", "line_no", KEY_FIELD)
    return rel_ops.exclude_keys(recs, rel_ops.deny_tokens(deny_lines(spark, tables_dir)))


def count_by_key(spark, tables_dir):
    return rel_ops.count_by_key(records(spark, tables_dir).select(KEY_FIELD))


def count_records(spark, tables_dir):
    return rel_ops.count_records(parse_ops.file_records(lines(spark, tables_dir)).select("uri"))


def filtered_key_counts(spark, tables_dir):
    """The flagship report: good records per key, deny-listed keys left out."""
    good = parse_ops.good_records(lines(spark, tables_dir)).select(KEY_FIELD)
    return rel_ops.filtered_key_counts(good, rel_ops.deny_tokens(deny_lines(spark, tables_dir)))


def enriched_key_counts(spark, tables_dir):
    return rel_ops.enriched_key_counts(filtered_key_counts(spark, tables_dir), merge_lookup(spark, tables_dir))


# --- audit rows ---------------------------------------------------------------------------


def load_metadata(spark, tables_dir):
    uri = files_by_size(spark, tables_dir, 1)[0]
    good = parse_ops.good_records(ingest_ops.lines_of(lines(spark, tables_dir), uri))
    return audit_ops.load_metadata(good.select("uri"), uri)


def key_audit_rows(spark, tables_dir):
    """One audit row per landed file, as its load would describe it, each with a fresh UUID."""
    per_file = note_ops.good_bad_per_file(lines(spark, tables_dir))
    rows = per_file.select(
        F.col("uri").alias("FileName"),
        F.col("good").cast("bigint").alias("RecordCount"),
        F.current_timestamp().alias("LoadTimeStamp"),
    )
    return audit_ops.key_audit_rows(rows)


# --- reference SQL of the loads (DuckDB) ----------------------------------------------

# The landed file a load job picks: most lines, ties by uri; and the runner-up.
LARGEST_FILE_SQL = "SELECT uri FROM rank_lines GROUP BY uri ORDER BY count(*) DESC, uri LIMIT 1"
SECOND_FILE_SQL = "SELECT uri FROM rank_lines GROUP BY uri ORDER BY count(*) DESC, uri LIMIT 1 OFFSET 1"

_SITE_COLUMNS = ", ".join(f"r.{n}" for n in SITE_FIELDS)


def _enriched_rows_sql(uri_condition: str) -> str:
    """Site rows an enriched load publishes for the files meeting ``uri_condition`` (on ``r.uri``)."""
    return f"""
WITH r AS ({parse_ops.TYPED_RECORDS_SQL}), m AS ({rel_ops.MERGE_LOOKUP_SQL})
SELECT {_SITE_COLUMNS}, coalesce(m.value, '{DEFAULT_DESCRIPTION}') AS {DESCRIPTION_FIELD}
FROM r LEFT JOIN m ON r.TLD = m.key
WHERE NOT r.is_bad AND {uri_condition}
"""


# Site table after loading the largest file.
INGEST_ENRICHED_SQL = _enriched_rows_sql(f"r.uri = ({LARGEST_FILE_SQL})")

# Site table after loading the runner-up, then the largest file replacing it.
SINK_REPLACE_TABLE_SQL = INGEST_ENRICHED_SQL

# Site table after the runner-up's load and a strict load of the largest file,
# which is rejected when the lookup or that file holds a bad line.
INGEST_STRICT_SQL = _enriched_rows_sql(
    f"""r.uri = (SELECT CASE WHEN EXISTS ({parse_ops.LOOKUP_REJECTS_SQL})
                            OR EXISTS (SELECT 1 FROM ({parse_ops.TYPED_RECORDS_SQL}) t
                                       WHERE t.is_bad AND t.uri = ({LARGEST_FILE_SQL}))
                       THEN ({SECOND_FILE_SQL}) ELSE ({LARGEST_FILE_SQL}) END)"""
)

# Site table after loading every file of the landing bucket's dated folders as one batch.
INGEST_PATTERN_SQL = _enriched_rows_sql(f"regexp_full_match(r.uri, '{ingest_ops.pattern_regex(LANDING_PATTERN)}')")

_PLAIN_ROWS_OF_LARGEST = parse_ops.PLAIN_ROWS_SQL.format(
    lines=f"(SELECT * FROM ({parse_ops.LANDED_LINES_SQL}) WHERE uri = ({LARGEST_FILE_SQL}))"
)

# Table of a plain load of the largest file.
INGEST_PLAIN_SQL = f"SELECT {', '.join(SITE_FIELDS)} FROM ({_PLAIN_ROWS_OF_LARGEST}) WHERE NOT is_bad"

# Row count of that table.
QUERY_LOADED_TABLE_SQL = f"SELECT count(*) AS n FROM ({INGEST_PLAIN_SQL})"

# Files a load stream must process.
STREAM_FILE_ARRIVALS_SQL = note_ops.ANNOUNCED_FILES_SQL

# Rows that the largest file's load has more or fewer copies of than the runner-up's.
TABLE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT * EXCLUDE (v), count(*) FILTER (v = 0) AS before, count(*) FILTER (v = 1) AS after
  FROM (SELECT *, 0 AS v FROM ({_enriched_rows_sql(f"r.uri = ({SECOND_FILE_SQL})")})
        UNION ALL SELECT *, 1 AS v FROM ({INGEST_ENRICHED_SQL})) GROUP BY ALL)
WHERE before <> after
"""

# Key counts left by the load stream: those of the last announced file that is not a folder.
STREAM_FINAL_KEY_COUNTS_SQL = f"""
WITH last AS (SELECT uri FROM ({note_ops.FINALIZES_SQL}) WHERE NOT suffix(uri, '/')
              ORDER BY received_at DESC, event_id DESC LIMIT 1),
r AS ({parse_ops.CHECKED_RECORDS_SQL})
SELECT TLD, count(*) AS "Count" FROM r
WHERE NOT is_bad AND uri = (SELECT uri FROM last)
  AND TLD NOT IN (SELECT DISTINCT token FROM ({parse_ops.FLATTEN_TOKENS_SQL}))
GROUP BY TLD
"""


# --- loads and sinks --------------------------------------------------------------------------


def ingest_enriched(spark, tables_dir):
    uri = files_by_size(spark, tables_dir, 1)[0]
    targets = new_targets(spark, "ingest-enriched")
    return ingest_ops.ingest_enriched(
        spark, lines(spark, tables_dir), lookup_lines(spark, tables_dir), deny_lines(spark, tables_dir), uri, targets
    )


def ingest_strict(spark, tables_dir):
    """Load the second largest file, then the largest in strict mode; a rejected load keeps the first."""
    largest, second = (files_by_size(spark, tables_dir, 2) * 2)[:2]
    targets = new_targets(spark, "ingest-strict")
    args = (lines(spark, tables_dir), lookup_lines(spark, tables_dir), deny_lines(spark, tables_dir))
    site = ingest_ops.ingest_enriched(spark, *args, second, targets)
    try:
        site = ingest_ops.ingest_strict(spark, *args, largest, targets)
    except ingest_ops.LoadError:
        pass
    return site


def ingest_pattern(spark, tables_dir):
    targets = new_targets(spark, "ingest-pattern")
    return ingest_ops.ingest_pattern(
        spark,
        lines(spark, tables_dir),
        lookup_lines(spark, tables_dir),
        deny_lines(spark, tables_dir),
        LANDING_PATTERN,
        targets,
    )


def ingest_plain(spark, tables_dir):
    uri = files_by_size(spark, tables_dir, 1)[0]
    root = fresh_folder(spark, "ingest-plain")
    table = f"Sites_{uuid.uuid4().hex[:12]}"
    return ingest_ops.ingest_plain(spark, lines(spark, tables_dir), uri, table, root)


def query_loaded_table(spark, tables_dir):
    uri = files_by_size(spark, tables_dir, 1)[0]
    root = fresh_folder(spark, "query-loaded")
    table = f"Sites_{uuid.uuid4().hex[:12]}"
    ingest_ops.ingest_plain(spark, lines(spark, tables_dir), uri, table, root)
    return ingest_ops.query_loaded_table(spark, table)


def sink_replace_table(spark, tables_dir):
    """Load the second largest file, then replace the site table with the largest one's load."""
    largest, second = (files_by_size(spark, tables_dir, 2) * 2)[:2]
    targets = new_targets(spark, "replace")
    args = (lines(spark, tables_dir), lookup_lines(spark, tables_dir), deny_lines(spark, tables_dir))
    ingest_ops.ingest_enriched(spark, *args, second, targets)
    ingest_ops.ingest_enriched(spark, *args, largest, targets)
    return spark.table(targets.site_table)


def sink_append_audit(spark, tables_dir):
    """Load the two largest files and then the first of them again; one audit row per load."""
    targets = new_targets(spark, "append-audit")
    uris = files_by_size(spark, tables_dir, 2)
    for uri in [*uris, *uris[:1]]:
        ingest_ops.ingest_enriched(
            spark, lines(spark, tables_dir), lookup_lines(spark, tables_dir), deny_lines(spark, tables_dir), uri, targets
        )
    return ingest_ops.audit_history(spark, targets)


# --- streams ------------------------------------------------------------------------------------


def stream_file_arrivals(spark, tables_dir):
    root = fresh_folder(spark, "announced")
    query = stream_ops.write_announced_files(
        stream_table(spark, tables_dir, "arrivals"), f"{root}/out", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out").select("event_id", "uri", "received_at")


def _run_load_stream(spark, tables_dir):
    targets = new_targets(spark, "stream-loads")
    query = stream_ops.load_per_file(
        spark,
        stream_table(spark, tables_dir, "arrivals"),
        lines(spark, tables_dir),
        lookup_lines(spark, tables_dir),
        deny_lines(spark, tables_dir),
        targets,
        f"{targets.root}/checkpoint",
    )
    query.awaitTermination()
    return targets


def stream_load_per_file(spark, tables_dir):
    targets = _run_load_stream(spark, tables_dir)
    return ingest_ops.audit_history(spark, targets).select("FileName", "RecordCount", "id", "LoadTimeStamp")


def load_history_latest(spark, tables_dir):
    """Run the load stream to the end of the notifications, then summarise its audit history per file."""
    targets = _run_load_stream(spark, tables_dir)
    return audit_ops.load_history_latest(ingest_ops.audit_history(spark, targets))


def stream_final_key_counts(spark, tables_dir):
    targets = _run_load_stream(spark, tables_dir)
    if not spark.catalog.tableExists(targets.counts_table):
        return spark.createDataFrame([], "TLD string, Count bigint")
    return spark.table(targets.counts_table)


# --- reports over all landed files -----------------------------------------------------------------


def per_file_audit(spark, tables_dir):
    return report_ops.per_file_audit(lines(spark, tables_dir), deny_lines(spark, tables_dir))


def per_file_key_counts(spark, tables_dir):
    return report_ops.per_file_key_counts(lines(spark, tables_dir), deny_lines(spark, tables_dir))


def quarantine_report(spark, tables_dir):
    return report_ops.quarantine_report(lines(spark, tables_dir))


def load_reconciliation(spark, tables_dir):
    return report_ops.load_reconciliation(
        lines(spark, tables_dir), merge_lookup(spark, tables_dir), deny_lines(spark, tables_dir)
    )


def duplicate_lines(spark, tables_dir):
    return report_ops.duplicate_lines(lines(spark, tables_dir))


def header_anomalies(spark, tables_dir):
    return report_ops.header_anomalies(lines(spark, tables_dir))


def parser_disagreement(spark, tables_dir):
    return report_ops.parser_disagreement(lines(spark, tables_dir))


def lookup_misses(spark, tables_dir):
    return report_ops.lookup_misses(lines(spark, tables_dir), lookup_lines(spark, tables_dir))


def lookup_conflicts(spark, tables_dir):
    return report_ops.lookup_conflicts(lookup_lines(spark, tables_dir))


def exclusion_impact(spark, tables_dir):
    return report_ops.exclusion_impact(lines(spark, tables_dir), deny_lines(spark, tables_dir))


def rank_movement(spark, tables_dir):
    return report_ops.rank_movement(lines(spark, tables_dir))


def tld_rank_consistency(spark, tables_dir):
    return report_ops.tld_rank_consistency(lines(spark, tables_dir))


def repeated_domains(spark, tables_dir):
    return report_ops.repeated_domains(lines(spark, tables_dir))


def duplicate_files(spark, tables_dir):
    return report_ops.duplicate_files(read_table(spark, tables_dir, "rank_lines"))


# --- sites across exports ----------------------------------------------------------------------------


def export_changes(spark, tables_dir):
    return site_ops.export_changes(arrivals(spark, tables_dir), lines(spark, tables_dir))


def listing_periods(spark, tables_dir):
    return site_ops.listing_periods(arrivals(spark, tables_dir), lines(spark, tables_dir))


def stable_ranking(spark, tables_dir):
    return site_ops.stable_ranking(read_table(spark, tables_dir, "rank_lines"), lines(spark, tables_dir))


def lookalike_sites(spark, tables_dir):
    return lookalike_ops.lookalike_sites(lines(spark, tables_dir))


def suffix_descriptions(spark, tables_dir):
    return site_ops.suffix_descriptions(lines(spark, tables_dir), merge_lookup(spark, tables_dir))


def table_changes(spark, tables_dir):
    """What changed in the site table between the loads of the second largest file and the largest."""
    largest, second = (files_by_size(spark, tables_dir, 2) * 2)[:2]
    versions = []
    for uri in (second, largest):
        good = parse_ops.good_records(ingest_ops.lines_of(lines(spark, tables_dir), uri)).select(*SITE_FIELDS)
        versions.append(rel_ops.enrich_lookup(good, merge_lookup(spark, tables_dir)))
    return change_ops.table_changes(*versions)


# --- site tables over all exports --------------------------------------------------------------------


def _load_all_exports(spark, tables_dir, label, with_lookup=False):
    """Load every announced export into new site tables; returns their folder."""
    root = fresh_folder(spark, label)
    exports = site_ops.landed_exports(arrivals(spark, tables_dir))
    lookup = lookup_lines(spark, tables_dir) if with_lookup else None
    history_ops.load_exports(spark, lines(spark, tables_dir), exports, root, lookup)
    return root


def site_history(spark, tables_dir):
    """All good records of all announced exports, by landing day."""
    return history_ops.site_history(spark, _load_all_exports(spark, tables_dir, "site-history", with_lookup=True))


def current_sites(spark, tables_dir):
    """Each site's newest values over all announced exports."""
    return history_ops.current_sites(spark, _load_all_exports(spark, tables_dir, "current-sites"))


def withdraw_export(spark, tables_dir):
    """The current sites after the largest announced export was loaded with all others and withdrawn again."""
    root = _load_all_exports(spark, tables_dir, "withdraw-export", with_lookup=True)
    largest = history_ops.loaded_files(spark, root).orderBy(F.desc(F.col("good") + F.col("bad")), "uri").first()
    if largest:
        history_ops.withdraw_export(spark, largest["uri"], root)
    return history_ops.current_sites(spark, root)


def distinct_sites_by_period(spark, tables_dir):
    """For each day and TLD, about how many different sites were listed in the 28 days up to it."""
    return history_ops.distinct_sites(spark, _load_all_exports(spark, tables_dir, "distinct-sites"))


# --- reports over notifications ---------------------------------------------------------------------


def _streamed_notifications(spark, tables_dir):
    """All notifications as delivered, read as a stream to its end and stored."""
    root = fresh_folder(spark, "notifications")
    query = stream_ops.land_notifications(
        stream_table(spark, tables_dir, "arrivals"), f"{root}/log", f"{root}/checkpoint"
    )
    query.awaitTermination()
    schema = arrivals(spark, tables_dir).schema
    return read_history(spark, f"{root}/log", schema)


def redelivered_notifications(spark, tables_dir):
    return note_ops.redelivered_notifications(_streamed_notifications(spark, tables_dir))


def landing_inventory(spark, tables_dir):
    """The state of every object of the landing bucket, kept by a stream of its notifications."""
    root = fresh_folder(spark, "inventory")
    stream_ops.keep_inventory(stream_table(spark, tables_dir, "arrivals"), f"{root}/log", f"{root}/checkpoint").awaitTermination()
    return stream_ops.kept_inventory(spark, f"{root}/log")


def overwritten_objects(spark, tables_dir):
    return note_ops.overwritten_objects(arrivals(spark, tables_dir))


def ignored_notifications(spark, tables_dir):
    return note_ops.ignored_notifications(arrivals(spark, tables_dir))


def notification_delays(spark, tables_dir):
    return note_ops.notification_delays(arrivals(spark, tables_dir))


def announcement_gaps(spark, tables_dir):
    return note_ops.announcement_gaps(arrivals(spark, tables_dir), read_table(spark, tables_dir, "rank_lines"))


def daily_load_volume(spark, tables_dir):
    return note_ops.daily_load_volume(arrivals(spark, tables_dir), lines(spark, tables_dir))


def notified_size_check(spark, tables_dir):
    return note_ops.notified_size_check(arrivals(spark, tables_dir), read_table(spark, tables_dir, "rank_lines"))


def key_share_by_day(spark, tables_dir):
    return note_ops.key_share_by_day(arrivals(spark, tables_dir), lines(spark, tables_dir))
