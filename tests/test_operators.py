"""Operators on small rows built here, odd rows included.

The ranking lines, domains and descriptions below are made up for the tests.
"""

from pyspark.sql import functions as F

from siteload.functions import integer_check
from siteload.operators import audit, parsing, relational
from siteload.schema import HEADER_LINE, SITE_FIELDS

LINES = "uri string, line_no bigint, value string"
LOOKUP = "line_no bigint, value string"


def lines_of(spark, *values, uri="objstore://b/f.csv"):
    return spark.createDataFrame([(uri, i + 1, v) for i, v in enumerate(values)], LINES)


def test_positional_parse_gives_twelve_named_strings(spark):
    line = "1,1,first-site.zon,zon,4100,52000,first-site.zon,zon,2,1,4050,51000"
    row = parsing.parse_positional(lines_of(spark, line)).first()
    assert [row[n] for n in SITE_FIELDS] == line.split(",")
    assert all(isinstance(row[n], str) for n in SITE_FIELDS)


def test_positional_parse_keeps_empty_and_drops_surplus_fields(spark):
    rows = parsing.parse_positional(lines_of(spark, "1,2,,zon,,,,,,,,,extra,more", "1,2")).orderBy("line_no").collect()
    assert rows[0]["Domain"] == "" and rows[0]["TLD"] == "zon" and rows[0]["PrevRefIPs"] == ""
    assert rows[1]["TldRank"] == "2" and rows[1]["Domain"] is None


def test_filtered_counts_leave_out_excluded_keys(spark):
    records = spark.createDataFrame([("au",), ("com",), ("au",)], "TLD string")
    tokens = relational.deny_tokens(spark.createDataFrame([(1, "com,net")], LOOKUP))
    assert [tuple(r) for r in relational.filtered_key_counts(records, tokens).collect()] == [("au", 2)]


def test_exclusion_is_exact_and_keeps_null_keys(spark):
    records = spark.createDataFrame([("zon",), ("ZON",), (" zon",), (None,), ("",)], "TLD string")
    deny = spark.createDataFrame([(1, "zon,"), (2, "zon")], LOOKUP)
    kept = relational.exclude_keys(records, relational.deny_tokens(deny))
    assert sorted(kept.collect(), key=repr) == sorted([("ZON",), (" zon",), (None,)], key=repr)


def test_enrichment_attaches_description_or_default(spark):
    lookup = relational.merge_lookup(
        parsing.parse_lookup(spark.createDataFrame([(1, "au,Australia"), (2, "nz,New Zealand\r"), (3, "au,Later")], LOOKUP))
    )
    records = spark.createDataFrame([("au",), ("nz",), ("xx",), (None,)], "TLD string")
    out = {r["TLD"]: r["TLD_DESC"] for r in relational.enrich_lookup(records, lookup).collect()}
    assert out == {"au": "Later", "nz": "New Zealand", "xx": "No Description Found", None: "No Description Found"}


def test_lookup_parse_cuts_at_second_comma_and_rejects_lines_without_comma(spark):
    lines = spark.createDataFrame([(1, "tld,description"), (2, "ab,one, two"), (3, "nocomma"), (4, ""), (5, "cd,")], LOOKUP)
    pairs = {(r["key"], r["value"]) for r in parsing.parse_lookup(lines).collect()}
    assert pairs == {("tld", "description"), ("ab", "one"), ("cd", "")}
    assert {r["line_no"] for r in parsing.lookup_rejects(lines).collect()} == {3, 4}


def test_flatten_tokens_keeps_empty_and_repeated_tokens(spark):
    deny = spark.createDataFrame([(1, " zon,zon,"), (2, "")], LOOKUP)
    tokens = [(r["line_no"], r["pos"], r["token"]) for r in parsing.flatten_tokens(deny).orderBy("line_no", "pos").collect()]
    assert tokens == [(1, 1, " zon"), (1, 2, "zon"), (1, 3, ""), (2, 1, "")]


def test_second_parser_drops_trailing_empty_fields(spark):
    lines = lines_of(spark, "1,2,,zon,,", ",,,", "", "a,b")
    maps = {r["line_no"]: r["fields"] for r in parsing.parse_to_map(lines).collect()}
    assert maps[1] == {"GlobalRank": "1", "TldRank": "2", "Domain": "", "TLD": "zon"}
    assert maps[2] == {}
    assert maps[3] == {"GlobalRank": ""}
    assert maps[4] == {"GlobalRank": "a", "TldRank": "b"}


def test_header_rows_are_dropped_by_value_wherever_they_stand(spark):
    lines = lines_of(spark, HEADER_LINE, "1,1,a.com,com", HEADER_LINE, "﻿" + HEADER_LINE, "GlobalRank,,,")
    rows = parsing.lines_to_rows(lines).collect()
    assert sorted(r["line_no"] for r in rows) == [2, 4]


def test_integer_rule(spark):
    cases = {
        "12": 12, " 12": 12, "-5": -5, "+7": 7, "\t12\r": 12, "3000000000": 3000000000,
        "9223372036854775807": 9223372036854775807, "": None, None: None,
    }
    bad = ["12.0", "1e3", "x12", "#N/A", "-", "+", "   ", "１２", "9223372036854775808", "0x1F", "12\x7f", "1 2"]
    df = spark.createDataFrame([(k,) for k in list(cases) + bad], "v string")
    value, valid = integer_check(F.col("v"))
    got = {r["v"]: (r["value"], r["valid"]) for r in df.select("v", value.alias("value"), valid.alias("valid")).collect()}
    for k, v in cases.items():
        assert got[k] == (v, True), k
    for k in bad:
        assert got[k] == (None, False), repr(k)


def test_record_check_flags_and_names_the_first_fault(spark):
    lines = lines_of(spark, HEADER_LINE, "1,2,a.com,com", "x,2,a.com,com", "1,2,a.com", "", "1,2,a.com,com,5,#N/A", "1,2,a.com,com,,,,,,,,,junk")
    checked = {r["line_no"]: r for r in parsing.apply_schema(lines).collect()}
    assert 1 not in checked
    assert not checked[2]["is_bad"] and checked[2]["reason"] is None and checked[2]["GlobalRank"] == 1
    assert checked[3]["reason"] == "GlobalRank is not a 64-bit integer"
    assert checked[4]["reason"] == "fewer than 4 fields"
    assert checked[5]["is_bad"]
    assert checked[6]["reason"] == "RefIPs is not a 64-bit integer"
    assert not checked[7]["is_bad"]
    good = parsing.good_records(lines).select("line_no").collect()
    assert sorted(r[0] for r in good) == [2, 7]


def test_count_records_of_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], LINES)
    assert relational.count_records(parsing.file_records(empty)).first()["RecordCount"] == 0


def test_canonical_rows_sort_whole_entries_and_skip_nulls(spark):
    rows = spark.createDataFrame([("1", "", None)], "GlobalRank string, Domain string, TLD string")
    out = audit.canonical_rows(rows, ["GlobalRank", "Domain", "TLD"]).first()["row_text"]
    assert out == "Domain:,GlobalRank:1"


def test_filtered_key_count_plan_shuffles_no_full_records(spark, data_root):
    import os

    from siteload import jobs

    plan = jobs.filtered_key_counts(spark, os.path.join(data_root, "odd"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
