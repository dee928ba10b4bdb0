"""Laws that tie the queries together, on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest
from pyspark.sql import functions as F

from siteload import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


def test_enrichment_keeps_the_record_count(spark, tables):
    assert jobs.enrich_lookup(spark, tables).count() == jobs.count_records(spark, tables).first()["RecordCount"]


def test_count_by_key_sums_to_the_record_count(spark, tables):
    assert total(jobs.count_by_key(spark, tables), "Count") == jobs.count_records(spark, tables).first()["RecordCount"]


def test_counts_plus_excluded_equal_good_records(spark, tables):
    audit = jobs.per_file_audit(spark, tables)
    good, excluded = total(audit, "good"), total(audit, "excluded")
    assert total(jobs.filtered_key_counts(spark, tables), "Count") + excluded == good
    assert total(jobs.exclusion_impact(spark, tables), "removed") == excluded
    assert total(audit, "records") == total(audit, "good") + total(audit, "bad")


def test_quarantine_rows_per_file_equal_bad_records(spark, tables):
    bad = {r["uri"]: r["bad"] for r in jobs.per_file_audit(spark, tables).collect()}
    listed = {r["uri"]: r["n"] for r in jobs.quarantine_report(spark, tables).groupBy("uri").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert listed == {u: n for u, n in bad.items() if n}


def test_per_file_counts_add_up_to_the_filtered_counts(spark, tables):
    per_file = jobs.per_file_key_counts(spark, tables).groupBy("TLD").agg(F.sum("Count").alias("Count"))
    overall = jobs.filtered_key_counts(spark, tables)
    assert sorted(per_file.collect(), key=repr) == sorted(overall.collect(), key=repr)


def test_reconciliation_holds_for_every_file(spark, tables):
    assert jobs.load_reconciliation(spark, tables).where(~F.col("ok")).count() == 0


def test_loaded_site_rows_equal_the_audit_count(spark, tables):
    site = jobs.ingest_enriched(spark, tables)
    largest = jobs.files_by_size(spark, tables, 1)[0]
    good = {r["uri"]: r["good"] for r in jobs.per_file_audit(spark, tables).collect()}
    assert site.count() == good[largest]


def test_key_shares_sum_to_one_per_day_and_match_daily_volume(spark, tables):
    shares = jobs.key_share_by_day(spark, tables)
    per_day = shares.groupBy("day").agg(F.sum("share").alias("s"), F.sum("records").alias("r"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in per_day.collect())
    volume = {r["day"]: r["good"] for r in jobs.daily_load_volume(spark, tables).collect()}
    assert {r["day"]: r["r"] for r in per_day.collect()} == {d: g for d, g in volume.items() if g}


def test_load_history_counts_every_announced_load(spark, tables):
    history = {r["FileName"]: r for r in jobs.load_history_latest(spark, tables).collect()}
    announced = {}
    for r in jobs.stream_file_arrivals(spark, tables).collect():
        if not r["uri"].endswith("/"):
            announced[r["uri"]] = announced.get(r["uri"], 0) + 1
    assert {u: r["loads"] for u, r in history.items()} == announced
    good = {r["uri"]: r["good"] for r in jobs.per_file_audit(spark, tables).collect()}
    assert all(r["last_records"] == good.get(u, 0) and r["last_loaded"] is not None for u, r in history.items())
