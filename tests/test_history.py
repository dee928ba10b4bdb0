"""The site tables over all exports: merges in any order, rewritten files, withdrawals and failures."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from siteload import jobs
from siteload.plans import history
from siteload.sinks import fresh_folder
from siteload.plans.sites import landed_exports
from tests.compare import duck, rows_of, same_multiset

DAY = datetime.datetime(2026, 3, 1, 12)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def given(spark, tables):
    lines, exports = jobs.lines(spark, tables), landed_exports(jobs.arrivals(spark, tables))
    uris = [r.uri for r in exports.join(lines.select("uri").distinct(), "uri").orderBy("uri").collect()]
    return lines, exports, uris


def both(spark, root):
    return sorted(rows_of(history.site_history(spark, root)), key=repr), sorted(rows_of(history.current_sites(spark, root)), key=repr)


def test_tables_match_their_sql(spark, tables):
    for job, sql in ((jobs.site_history, history.SITE_HISTORY_SQL), (jobs.current_sites, history.CURRENT_SITES_SQL)):
        found = job(spark, tables)
        names, expected = duck(tables, sql)
        assert found.columns == names
        assert same_multiset(rows_of(found), expected) == (True, "")


def test_withdrawn_export_leaves_no_trace_and_can_return(spark, tables, given):
    lines, exports, uris = given
    root = fresh_folder(spark, "history")
    history.load_exports(spark, lines, exports, root)
    before = both(spark, root)
    gone = max(uris, key=lambda u: history.site_history(spark, root).where(F.col("uri") == u).count())
    for _ in range(2):
        history.withdraw_export(spark, gone, root)
        rows, sites = both(spark, root)
        assert rows == [r for r in before[0] if r[0] != gone]
        assert same_multiset(sites, duck(tables, history.current_sites_sql(f"uri <> '{gone}'"))[1]) == (True, "")
    history.load_exports(spark, lines, exports, root)
    assert both(spark, root)[0] == rows  # a further run leaves it out
    history.load_exports(spark, lines, exports.where(F.col("uri") == gone), root, again=True)
    assert both(spark, root) == before


def test_order_and_repetition_of_merges_do_not_matter(spark, given):
    lines, exports, uris = given
    root, other = fresh_folder(spark, "history"), fresh_folder(spark, "history")
    history.load_exports(spark, lines, exports, root)
    random.Random(3).shuffle(uris)
    for part in (uris[:3], uris[3:], uris[:2]):
        history.load_exports(spark, lines, exports.where(F.col("uri").isin(part)), other, again=part == uris[:2])
    assert both(spark, other) == both(spark, root)
    log = history.loaded_files(spark, other)
    good = {r.uri: r["count"] for r in history.site_history(spark, other).groupBy("uri").count().collect()}
    assert {r.uri: r.good for r in log.collect() if r.good} == good


def export(spark, *files):
    """Made-up exports: (uri, days after the first, sites in the order of their ranks)."""
    lines = [(uri, 1, "header") for uri, _, _ in files]
    lines += [(uri, n + 2, site if "," in site else f"{n + 1},1,{site},com") for uri, _, sites in files for n, site in enumerate(sites)]
    landed = [(uri, DAY + datetime.timedelta(days=days)) for uri, days, _ in files]
    return spark.createDataFrame(lines, "uri string, line_no long, value string"), spark.createDataFrame(landed, "uri string, landed timestamp")


def test_rewritten_file_replaces_its_own_rows_on_another_day(spark):
    root = fresh_folder(spark, "history")
    sites = lambda: {r.site: (r.GlobalRank, r.uri, r.files, (r.first_landed - DAY).days) for r in history.current_sites(spark, root).collect()}
    history.load_exports(spark, *export(spark, ("a", 0, ["one", "Two ", "bad,"]), ("b", 1, ["two", "three"])), root)
    assert sites() == {"one": (1, "a", 1, 0), "two": (1, "b", 2, 0), "three": (2, "b", 1, 1)}
    assert [r.line_no for r in history.quarantined_records(spark, root).collect()] == [4]
    history.load_exports(spark, *export(spark, ("a", 3, ["four", "three"])), root)
    assert sites() == {"four": (1, "a", 1, 3), "two": (1, "b", 1, 1), "three": (2, "a", 2, 1)}
    rows = {(r.uri, r.day.day, r.Domain) for r in history.site_history(spark, root).collect()}
    assert rows == {("a", 4, "four"), ("a", 4, "three"), ("b", 2, "two"), ("b", 2, "three")}
    assert history.quarantined_records(spark, root).count() == 0


def test_failed_step_leaves_both_tables(spark, monkeypatch):
    root = fresh_folder(spark, "history")
    history.load_exports(spark, *export(spark, ("a", 0, ["one"])), root)
    before = both(spark, root)

    def fail(*_):
        raise OSError("disk full")

    for step in ("append_rows", "_write_sites"):
        with monkeypatch.context() as patch:
            patch.setattr(history, step, fail)
            with pytest.raises(OSError):
                history.withdraw_export(spark, "a", root)
            with pytest.raises(OSError):
                history.load_exports(spark, *export(spark, ("b", 1, ["one"])), root)
        assert both(spark, root) == before


def test_merge_does_not_shuffle_the_sites_already_there(spark):
    root = fresh_folder(spark, "history")
    history.load_exports(spark, *export(spark, ("a", 0, ["one", "two"])), root)
    last, table = history._version(spark, root), "sites_already_there"
    spark.sql(f"CREATE TABLE {table} ({history._SITE_DDL}) USING parquet CLUSTERED BY (site) SORTED BY (site) INTO {last.buckets} BUCKETS LOCATION '{last.version}'")
    change = spark.range(5).select(F.col("id").cast("string").alias("site"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark.table(table).join(change, "site", "full")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP TABLE {table}")
    assert plan.count("Exchange hashpartitioning") == 1


def test_no_exports(spark):
    root = fresh_folder(spark, "history")
    history.load_exports(spark, *(t.limit(0) for t in export(spark, ("a", 0, ["one"]))), root)
    history.withdraw_export(spark, "a", root)
    assert both(spark, root) == ([], [])


def test_distinct_sites_over_spans_of_days(spark, tables, given):
    lines, exports, uris = given
    found = jobs.distinct_sites_by_period(spark, tables)
    names, expected = duck(tables, history.DISTINCT_SITES_SQL)
    assert found.columns == names
    exact, estimated = ({(day, tld): n for day, tld, n in rows} for rows in (expected, rows_of(found)))
    assert exact.keys() == estimated.keys()
    assert all(abs(estimated[k] - n) <= 0.05 * n for k, n in exact.items())


def test_further_spans_read_no_rows_again(spark, monkeypatch):
    root, many = fresh_folder(spark, "history"), [f"site{i}" for i in range(3000)]
    history.load_exports(spark, *export(spark, ("a", 0, many), ("b", 2, [*many[:1500], "new"]), ("c", 5, ["new"])), root)
    sites = lambda days: {r.day.day: round(r.sites / 1000, 1) for r in history.distinct_sites(spark, root, days).where("TLD = 'com'").collect()}
    assert sites(2) == {1: 3.0, 2: 3.0, 3: 1.5, 4: 1.5, 6: 0.0}
    monkeypatch.setattr(history, "_rows", None)
    assert sites(1) == {1: 3.0, 3: 1.5, 6: 0.0}
    assert sites(100) == dict.fromkeys(range(1, 7), 3.0)
