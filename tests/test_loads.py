"""Loads, sinks and the load stream on small files built here.

The ranking lines, domains and descriptions below are made up for the tests.
"""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from siteload import jobs
from siteload.plans import ingest
from siteload.schema import HEADER_LINE
from siteload.sinks import fresh_folder, replace_table

LINES = "uri string, line_no bigint, value string"
SMALL = "line_no bigint, value string"


def numbered(uri, values):
    return [(uri, i + 1, v) for i, v in enumerate(values)]


@pytest.fixture()
def side_inputs(spark):
    lookup = spark.createDataFrame([(1, "com,Commercial"), (2, "au,Australia")], SMALL)
    deny = spark.createDataFrame([(1, "net")], SMALL)
    return lookup, deny


def targets(spark, label):
    suffix = uuid.uuid4().hex[:8]
    return ingest.LoadTargets(fresh_folder(spark, label), site_table=f"Sites_{suffix}", counts_table=f"Counts_{suffix}")


FILE_A = "objstore://b/a.csv"
FILE_B = "objstore://b/b.csv"
FILE_H = "objstore://b/header-only.csv"
FILE_BAD = "objstore://b/bad.csv"


@pytest.fixture()
def landed(spark):
    rows = (
        numbered(FILE_A, [HEADER_LINE, "1,1,a.com,com,5,6,a.com,com,,,,", "2,1,b.au,au,5,6,b.au,au,1,1,4,4", "3,2,c.net,net,1,1,c.net,net,,,,"])
        + numbered(FILE_B, ["9,9,first.com,com", "10,3,z.com,com,1,1"])
        + numbered(FILE_H, [HEADER_LINE])
        + numbered(FILE_BAD, [HEADER_LINE, "1,1,a.com,com", "x12,1,b.com,com"])
    )
    return spark.createDataFrame(rows, LINES)


def test_enriched_load_publishes_site_counts_and_audit(spark, landed, side_inputs):
    t = targets(spark, "t-enriched")
    site = ingest.ingest_enriched(spark, landed, *side_inputs, FILE_A, t)
    rows = {r["Domain"]: r for r in site.collect()}
    assert set(rows) == {"a.com", "b.au", "c.net"}
    assert rows["b.au"]["TLD_DESC"] == "Australia" and rows["b.au"]["PrevRefIPs"] == 4
    assert rows["c.net"]["TLD_DESC"] == "No Description Found" and rows["a.com"]["PrevGlobalRank"] is None
    counts = {r["TLD"]: r["Count"] for r in spark.table(t.counts_table).collect()}
    assert counts == {"com": 1, "au": 1}
    audit = ingest.audit_history(spark, t).collect()
    assert [(r["FileName"], r["RecordCount"]) for r in audit] == [(FILE_A, 3)]


def test_first_line_is_dropped_whatever_it_holds(spark, landed, side_inputs):
    t = targets(spark, "t-first-line")
    site = ingest.ingest_enriched(spark, landed, *side_inputs, FILE_B, t)
    assert [r["Domain"] for r in site.collect()] == ["z.com"]


def test_header_only_file_empties_both_tables(spark, landed, side_inputs):
    t = targets(spark, "t-header-only")
    ingest.ingest_enriched(spark, landed, *side_inputs, FILE_A, t)
    site = ingest.ingest_enriched(spark, landed, *side_inputs, FILE_H, t)
    assert site.count() == 0 and spark.table(t.counts_table).count() == 0
    assert sorted(r["RecordCount"] for r in ingest.audit_history(spark, t).collect()) == [0, 3]


def test_quarantine_keeps_good_rows_and_stores_bad_ones(spark, landed, side_inputs):
    t = targets(spark, "t-quarantine")
    site = ingest.ingest_enriched(spark, landed, *side_inputs, FILE_BAD, t)
    assert site.count() == 1
    bad = spark.read.parquet(t.quarantine_path).collect()
    assert [(r["uri"], r["line_no"], r["value"]) for r in bad] == [(FILE_BAD, 3, "x12,1,b.com,com")]
    assert "GlobalRank" in bad[0]["reason"]


def test_strict_load_fails_and_leaves_everything_unchanged(spark, landed, side_inputs):
    t = targets(spark, "t-strict")
    ingest.ingest_enriched(spark, landed, *side_inputs, FILE_A, t)
    with pytest.raises(ingest.LoadError, match="x12"):
        ingest.ingest_strict(spark, landed, *side_inputs, FILE_BAD, t)
    assert spark.table(t.site_table).count() == 3
    assert spark.table(t.counts_table).count() == 2
    assert ingest.audit_history(spark, t).count() == 1


def test_strict_load_of_a_clean_file_publishes_it(spark, landed, side_inputs):
    t = targets(spark, "t-strict-clean")
    assert ingest.ingest_strict(spark, landed, *side_inputs, FILE_A, t).count() == 3
    assert [(r["FileName"], r["RecordCount"]) for r in ingest.audit_history(spark, t).collect()] == [(FILE_A, 3)]


def test_lookup_lines_without_a_comma_are_quarantined(spark, landed, side_inputs):
    t = targets(spark, "t-lookup-rejects")
    lookup = spark.createDataFrame([(1, "com,Commercial"), (2, "broken"), (3, "")], SMALL)
    ingest.ingest_enriched(spark, landed, lookup, side_inputs[1], FILE_A, t)
    bad = spark.read.parquet(t.quarantine_path).collect()
    assert sorted((r["uri"], r["line_no"], r["value"]) for r in bad) == [("lookup", 2, "broken"), ("lookup", 3, "")]


@pytest.mark.parametrize("step", ["write_counts", "quarantine_rows", "publish_version", "append_audit"])
def test_a_step_that_fails_leaves_tables_and_history_unchanged(spark, landed, side_inputs, monkeypatch, step):
    t = targets(spark, "t-late-failure")
    ingest.ingest_enriched(spark, landed, *side_inputs, FILE_A, t)
    whole = getattr(ingest, step)

    def fail(*args):
        if step == "publish_version" and args[1] == t.site_table:  # the first table is repointed, the second one fails
            return whole(*args)
        raise OSError("disk gone")

    monkeypatch.setattr(ingest, step, fail)
    with pytest.raises(OSError):
        ingest.ingest_enriched(spark, landed, *side_inputs, FILE_BAD, t)
    assert spark.table(t.site_table).count() == 3
    assert {r["TLD"]: r["Count"] for r in spark.table(t.counts_table).collect()} == {"com": 1, "au": 1}
    assert ingest.audit_history(spark, t).count() == 1


def test_strict_load_fails_on_a_lookup_line_without_comma(spark, landed, side_inputs):
    t = targets(spark, "t-strict-lookup")
    lookup = spark.createDataFrame([(1, "com,Commercial"), (2, "broken")], SMALL)
    with pytest.raises(ingest.LoadError, match="lookup line 2"):
        ingest.ingest_strict(spark, landed, lookup, side_inputs[1], FILE_A, t)
    assert not spark.catalog.tableExists(t.site_table)


def test_pattern_load_drops_one_first_line_per_file_and_audits_once(spark, landed, side_inputs):
    t = targets(spark, "t-pattern")
    site = ingest.ingest_pattern(spark, landed, *side_inputs, "objstore://b/*.csv", t)
    assert site.count() == 3 + 1 + 0 + 1
    assert [(r["FileName"], r["RecordCount"]) for r in ingest.audit_history(spark, t).collect()] == [("objstore://b/*.csv", 5)]
    with pytest.raises(ingest.LoadError):
        ingest.ingest_pattern(spark, landed, *side_inputs, "objstore://b/none-*.csv", t)
    assert ingest.audit_history(spark, t).count() == 1


def test_a_rerun_adds_a_second_audit_row(spark, landed, side_inputs):
    t = targets(spark, "t-rerun")
    ingest.ingest_enriched(spark, landed, *side_inputs, FILE_A, t)
    ingest.ingest_enriched(spark, landed, *side_inputs, FILE_A, t)
    ids = [r["id"] for r in ingest.audit_history(spark, t).collect()]
    assert len(ids) == 2 and len(set(ids)) == 2


def test_failed_replace_keeps_the_old_rows(spark):
    root = fresh_folder(spark, "t-replace")
    table = f"Replaced_{uuid.uuid4().hex[:8]}"
    replace_table(spark, spark.range(5).select(F.col("id").alias("n")), table, root)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("disk gone"))).otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception):
        replace_table(spark, failing, table, root)
    assert sorted(r["n"] for r in spark.table(table).collect()) == [0, 1, 2, 3, 4]
    replace_table(spark, spark.range(2).select(F.col("id").alias("n")), table, root)
    assert spark.table(table).count() == 2


def test_plain_load_of_a_generated_thousand_row_file(spark):
    uri = "objstore://b/generated.csv"
    body = spark.range(1000).select(
        F.lit(uri).alias("uri"),
        (F.col("id") + 2).alias("line_no"),
        F.concat_ws(",", F.col("id") + 1, F.lit(1), F.concat(F.lit("site"), F.col("id"), F.lit(".com")), F.lit("com")).alias("value"),
    )
    lines = spark.createDataFrame([(uri, 1, HEADER_LINE)], LINES).unionByName(body)
    root = fresh_folder(spark, "t-plain")
    table = f"Plain_{uuid.uuid4().hex[:8]}"
    loaded = ingest.ingest_plain(spark, lines, uri, table, root)
    assert loaded.count() == 1000
    assert ingest.query_loaded_table(spark, table).first()["n"] == 1000


def test_plain_load_drops_headers_types_ranks_and_quarantines(spark):
    uri = "objstore://b/plain.csv"
    lines = spark.createDataFrame(
        numbered(uri, [HEADER_LINE, "1,1,a.com,com,x,y,,,,,,", "", ",,,", "2,2,b.com,com", HEADER_LINE, "3,1e3,c.com,com"]), LINES
    )
    root = fresh_folder(spark, "t-plain-odd")
    table = f"Plain_{uuid.uuid4().hex[:8]}"
    rows = ingest.ingest_plain(spark, lines, uri, table, root).collect()
    assert len(rows) == 3
    by_rank = {r["GlobalRank"]: r for r in rows}
    assert by_rank[1]["RefSubNets"] == "x" and by_rank[1]["PrevRefIPs"] is None
    assert all(v is None for v in by_rank[None].asDict().values())
    bad = {r["line_no"] for r in spark.read.parquet(f"{root}/Quarantine").collect()}
    assert bad == {4, 7}


ARRIVALS = (
    "event_id string, received_at timestamp, "
    "context struct<event_type:string,timestamp:timestamp,resource:string>, "
    "data struct<bucket:string,name:string,size:bigint,content_type:string,generation:bigint,time_created:timestamp>"
)


def notification(event_id, minute, name, event_type="object.finalize", bucket="rank-landing-01"):
    at = datetime.datetime(2026, 3, 1, 12, minute)
    return (event_id, at, (event_type, at, None), (bucket, name, 10, "text/csv", 1, at))


# --- laws of the jobs whose ids and load times no SQL can state ---------------------


def test_audit_keys_are_distinct_uuids(spark, data_root):
    import re

    tables = os.path.join(data_root, "odd")
    rows = jobs.key_audit_rows(spark, tables).collect()
    assert len(rows) == jobs.lines(spark, tables).select("uri").distinct().count()
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) > 0
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)


def test_load_metadata_counts_good_records_of_the_loaded_file(spark, data_root):
    tables = os.path.join(data_root, "odd")
    row = jobs.load_metadata(spark, tables).first()
    audit = {r["uri"]: r["good"] for r in jobs.per_file_audit(spark, tables).collect()}
    assert row["RecordCount"] == audit[row["FileName"]]
    assert row["LoadTimeStamp"] is not None


def test_append_audit_job_adds_one_row_per_load(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = jobs.sink_append_audit(spark, tables).collect()
    first, second = jobs.files_by_size(spark, tables, 2)
    assert [r["FileName"] for r in sorted(rows, key=lambda r: r["LoadTimeStamp"])] == [first, second, first]
    assert len({r["id"] for r in rows}) == 3
    good = {r["uri"]: r["good"] for r in jobs.per_file_audit(spark, tables).collect()}
    assert all(r["RecordCount"] == good[r["FileName"]] for r in rows)


def test_load_stream_job_audits_each_announced_file(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = jobs.stream_load_per_file(spark, tables).collect()
    announced = [r for r in jobs.stream_file_arrivals(spark, tables).collect() if not r["uri"].endswith("/")]
    assert sorted(r["FileName"] for r in rows) == sorted(r["uri"] for r in announced)
    assert len({r["id"] for r in rows}) == len(rows)
