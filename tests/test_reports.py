"""File reports on small ranking lines built here; the domains are made up for the tests."""

import random

from siteload.plans import reports
from siteload.schema import HEADER_LINE

LINES = "uri string, line_no bigint, value string"


def record(global_rank, tld_rank, domain, tld):
    g = "" if global_rank is None else str(global_rank)
    return f"{g},{tld_rank},{domain},{tld},1,1,{domain},{tld},1,1,1,1"


def test_tld_rank_consistency_matches_brute_force_across_buckets(spark):
    rng = random.Random(11)
    rows = []
    for uri in ("objstore://b/a.csv", "objstore://b/b.csv"):
        recs = []
        for i in range(400):
            tld = "com" if rng.random() < 0.6 else rng.choice(["au", "net", "org"])
            g = rng.randrange(300) if i % 37 else None
            recs.append((g, tld, f"site{i}.{tld}"))
        place = {}
        for g, tld, domain in recs:
            if g is None:
                place[domain] = 1
                continue
            true_rank = 1 + sum(1 for h, t, _ in recs if t == tld and h is not None and h < g)
            place[domain] = true_rank if rng.random() < 0.8 else true_rank + 1
        lines = [HEADER_LINE]
        lines += [record(g, place[d], d, t) for g, t, d in recs]
        lines.append("not,a,record")
        rows += [(uri, n + 1, v) for n, v in enumerate(lines)]
    df = spark.createDataFrame(rows, LINES)
    got = {(r["uri"], r["Domain"]): (r["TldRank"], r["expected_tld_rank"]) for r in reports.tld_rank_consistency(df, ranges=90).collect()}

    expected = {}
    for uri in ("objstore://b/a.csv", "objstore://b/b.csv"):
        recs = []
        for uri2, _, v in rows:
            f = v.split(",")
            if uri2 == uri and len(f) == 12 and f[0] != "GlobalRank" and f[0] != "":
                recs.append((int(f[0]), int(f[1]), f[2], f[3]))
        for g, t, d, tld in recs:
            want = 1 + sum(1 for h, _, _, k in recs if k == tld and h < g)
            if t != want:
                expected[(uri, d)] = (t, want)
    assert got == expected
    assert 0 < len(expected) < len(rows) / 2


def test_repeated_domains_summarise_ranks_of_a_domain(spark):
    lines = [
        HEADER_LINE,
        record(3, 1, "dup.com", "com"),
        record(9, 2, "dup.com", "com"),
        record(3, 1, "dup.com", "com"),
        record(4, 1, "once.au", "au"),
        record(None, 1, "norank.org", "org"),
        record(None, 1, "norank.org", "org"),
    ]
    df = spark.createDataFrame([("objstore://b/a.csv", i + 1, v) for i, v in enumerate(lines)], LINES)
    got = {r["Domain"]: tuple(r)[2:] for r in reports.repeated_domains(df).collect()}
    assert got == {"dup.com": (3, 2, 3, 9), "norank.org": (2, 0, None, None)}


def test_duplicate_files_stay_exact_when_fingerprints_collide(spark, monkeypatch):
    from pyspark.sql import functions as F

    files = {
        "objstore://b/a.csv": ["x", "y", "z"],
        "objstore://b/b.csv": ["x", "y", "z"],
        "objstore://b/c.csv": ["x", "z", "y"],
        "objstore://b/d.csv": ["x", "z", "y"],
        "objstore://b/e.csv": ["z", "y", "x"],
        "objstore://b/f.csv": ["x", "y"],
    }
    rows = [(uri, n + 1, v) for uri, values in files.items() for n, v in enumerate(values)]
    df = spark.createDataFrame(rows, LINES)

    def colliding(lines):
        return lines.groupBy("uri").agg(
            F.count(F.lit(1)).alias("lines"), F.lit(0).alias("_h1"), F.lit(0).alias("_h2"), F.max("line_no").alias("_maxno")
        )

    monkeypatch.setattr(reports, "_fingerprints", colliding)
    got = sorted(tuple(r) for r in reports.duplicate_files(df).collect())
    assert got == [
        ("objstore://b/a.csv", "objstore://b/a.csv", 3),
        ("objstore://b/b.csv", "objstore://b/a.csv", 3),
        ("objstore://b/c.csv", "objstore://b/c.csv", 3),
        ("objstore://b/d.csv", "objstore://b/c.csv", 3),
    ]


def test_reconciliation_notices_a_lookup_that_multiplies_rows(spark):
    lines = [HEADER_LINE, record(1, 1, "a.com", "com"), record(2, 2, "b.com", "com"), record(3, 1, "c.au", "au")]
    df = spark.createDataFrame([("objstore://b/a.csv", i + 1, v) for i, v in enumerate(lines)], LINES)
    deny = spark.createDataFrame([(1, "au")], "line_no bigint, value string")
    once = spark.createDataFrame([("com", "Commercial")], "key string, value string")
    row = reports.load_reconciliation(df, once, deny).first()
    assert tuple(row)[1:] == (3, 3, 2, 1, True)
    row = reports.load_reconciliation(df, once.union(once), deny).first()
    assert tuple(row)[1:] == (5, 3, 4, 1, False)


def test_only_domains_named_again_are_grouped_by_name(spark, capsys):
    values = ["header", "1,1,a.com,com", "2,2,b.com,com", "7,3,a.com,com", "7,3,a.com,com"]
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)] + [("g", 2, values[1])], "uri string, line_no long, value string")
    found = reports.repeated_domains(lines)
    assert [tuple(r) for r in found.collect()] == [("f", "a.com", 3, 2, 1, 7)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
