"""Each report equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from siteload import jobs
from siteload.operators import audit, parsing, relational
from siteload.plans import notifications, reports, sites
from tests.compare import duck, rows_of, same_multiset

CASES = {
    "parse_positional": (jobs.parse_positional, parsing.PARSE_POSITIONAL_SQL),
    "map_to_columns": (jobs.map_to_columns, parsing.MAP_TO_COLUMNS_SQL),
    "lines_to_rows": (jobs.lines_to_rows, parsing.LINES_TO_ROWS_SQL),
    "drop_header_rows": (jobs.drop_header_rows, parsing.DROP_HEADER_ROWS_SQL),
    "parse_lookup": (jobs.parse_lookup, parsing.PARSE_LOOKUP_SQL),
    "lookup_rejects": (jobs.lookup_rejects, parsing.LOOKUP_REJECTS_SQL),
    "flatten_tokens": (jobs.flatten_tokens, parsing.FLATTEN_TOKENS_SQL),
    "merge_lookup": (jobs.merge_lookup, relational.MERGE_LOOKUP_SQL),
    "filtered_key_counts": (jobs.filtered_key_counts, relational.FILTERED_KEY_COUNTS_SQL),
    "count_by_key": (jobs.count_by_key, relational.COUNT_BY_KEY_SQL),
    "count_records": (jobs.count_records, relational.COUNT_RECORDS_SQL),
    "exclude_keys": (jobs.exclude_keys, relational.EXCLUDE_KEYS_SQL),
    "enrich_lookup": (jobs.enrich_lookup, relational.ENRICH_LOOKUP_SQL),
    "enriched_key_counts": (jobs.enriched_key_counts, relational.ENRICHED_KEY_COUNTS_SQL),
    "canonical_rows": (jobs.canonical_rows, audit.CANONICAL_ROWS_SQL),
    "per_file_audit": (jobs.per_file_audit, reports.PER_FILE_AUDIT_SQL),
    "per_file_key_counts": (jobs.per_file_key_counts, reports.PER_FILE_KEY_COUNTS_SQL),
    "load_reconciliation": (jobs.load_reconciliation, reports.LOAD_RECONCILIATION_SQL),
    "duplicate_lines": (jobs.duplicate_lines, reports.DUPLICATE_LINES_SQL),
    "header_anomalies": (jobs.header_anomalies, reports.HEADER_ANOMALIES_SQL),
    "lookup_conflicts": (jobs.lookup_conflicts, reports.LOOKUP_CONFLICTS_SQL),
    "duplicate_files": (jobs.duplicate_files, reports.DUPLICATE_FILES_SQL),
    "parse_to_map": (jobs.parse_to_map, parsing.PARSE_TO_MAP_SQL),
    "apply_schema": (jobs.apply_schema, parsing.APPLY_SCHEMA_SQL),
    "quarantine_report": (jobs.quarantine_report, parsing.QUARANTINE_REPORT_SQL),
    "parser_disagreement": (jobs.parser_disagreement, reports.PARSER_DISAGREEMENT_SQL),
    "lookup_misses": (jobs.lookup_misses, reports.LOOKUP_MISSES_SQL),
    "exclusion_impact": (jobs.exclusion_impact, reports.EXCLUSION_IMPACT_SQL),
    "redelivered_notifications": (jobs.redelivered_notifications, notifications.REDELIVERED_NOTIFICATIONS_SQL),
    "overwritten_objects": (jobs.overwritten_objects, notifications.OVERWRITTEN_OBJECTS_SQL),
    "ignored_notifications": (jobs.ignored_notifications, notifications.IGNORED_NOTIFICATIONS_SQL),
    "notification_delays": (jobs.notification_delays, notifications.NOTIFICATION_DELAYS_SQL),
    "announcement_gaps": (jobs.announcement_gaps, notifications.ANNOUNCEMENT_GAPS_SQL),
    "daily_load_volume": (jobs.daily_load_volume, notifications.DAILY_LOAD_VOLUME_SQL),
    "ingest_enriched": (jobs.ingest_enriched, jobs.INGEST_ENRICHED_SQL),
    "ingest_strict": (jobs.ingest_strict, jobs.INGEST_STRICT_SQL),
    "ingest_pattern": (jobs.ingest_pattern, jobs.INGEST_PATTERN_SQL),
    "ingest_plain": (jobs.ingest_plain, jobs.INGEST_PLAIN_SQL),
    "query_loaded_table": (jobs.query_loaded_table, jobs.QUERY_LOADED_TABLE_SQL),
    "sink_replace_table": (jobs.sink_replace_table, jobs.SINK_REPLACE_TABLE_SQL),
    "stream_file_arrivals": (jobs.stream_file_arrivals, jobs.STREAM_FILE_ARRIVALS_SQL),
    "stream_final_key_counts": (jobs.stream_final_key_counts, jobs.STREAM_FINAL_KEY_COUNTS_SQL),
    "rank_movement": (jobs.rank_movement, reports.RANK_MOVEMENT_SQL),
    "notified_size_check": (jobs.notified_size_check, notifications.NOTIFIED_SIZE_CHECK_SQL),
    "key_share_by_day": (jobs.key_share_by_day, notifications.KEY_SHARE_BY_DAY_SQL),
    "tld_rank_consistency": (jobs.tld_rank_consistency, reports.TLD_RANK_CONSISTENCY_SQL),
    "repeated_domains": (jobs.repeated_domains, reports.REPEATED_DOMAINS_SQL),
    "suffix_descriptions": (jobs.suffix_descriptions, sites.SUFFIX_DESCRIPTIONS_SQL),
    "table_changes": (jobs.table_changes, jobs.TABLE_CHANGES_SQL),
    "landing_inventory": (jobs.landing_inventory, notifications.LANDING_INVENTORY_SQL),
    "export_changes": (jobs.export_changes, sites.EXPORT_CHANGES_SQL),
    "listing_periods": (jobs.listing_periods, sites.LISTING_PERIODS_SQL),
    "stable_ranking": (jobs.stable_ranking, sites.STABLE_RANKING_SQL),
}

SCALES = [s for s in os.environ.get("TEST_SCALES", "odd,sf0.01").split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_root, scale)
    df = job(spark, tables_dir)
    names, expected = duck(tables_dir, sql)
    assert [f.name for f in df.schema.fields] == names
    ok, why = same_multiset(rows_of(df), expected)
    assert ok, why
