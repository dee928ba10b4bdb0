"""Sites across exports: how one export differs from the last, when a site was listed, and a steady ranking.

A *listing* is a site's place in one file: of its good records there with a
``GlobalRank`` of at least 1, the one with the smallest. Exports are ordered by
their landed time, the latest event time among their finalize notifications,
ties by uri; a file without one counts as never announced.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteload.operators.parsing import TYPED_RECORDS_SQL, good_records
from siteload.operators.relational import MERGE_LOOKUP_SQL, in_ranges
from siteload.plans.notifications import FINALIZES_SQL, finalize_events
from siteload.plans.reports import DUPLICATE_FILES_SQL, duplicate_files
from siteload.schema import DEFAULT_DESCRIPTION, KEY_FIELD
from siteload.sinks import stored

SCORE_OF_FIRST = 1_000_000_000_000


def site_listings(records: DataFrame, *values: str) -> DataFrame:
    """One row per file and site that the good ``records`` list: ``uri, site, GlobalRank`` and the record's ``values``.

    A site is the domain without surrounding spaces, A-Z in lower case.
    """
    site = F.translate(F.trim("Domain"), ascii_uppercase, ascii_lowercase)
    listed = records.withColumn("site", site).where((F.col("GlobalRank") >= 1) & (F.col("site") != ""))
    best = listed.groupBy("uri", "site").agg(F.min(F.struct("GlobalRank", "line_no", *values)).alias("_best"))
    return best.select("uri", "site", "_best.GlobalRank", *(f"_best.{v}" for v in values))


def listings(lines: DataFrame) -> DataFrame:
    """The listings of all landed files: ``uri, site, GlobalRank, TLD``."""
    return site_listings(good_records(lines), KEY_FIELD)


LISTINGS_SQL = f"""
SELECT uri, site, GlobalRank, TLD
FROM (SELECT *, translate(trim(Domain, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS site FROM ({TYPED_RECORDS_SQL}))
WHERE NOT is_bad AND GlobalRank >= 1 AND site <> ''
QUALIFY row_number() OVER (PARTITION BY uri, site ORDER BY GlobalRank, line_no) = 1
"""


def landed_exports(arrivals: DataFrame) -> DataFrame:
    """Announced files with their landed time: ``uri, landed``."""
    landed = finalize_events(arrivals).groupBy("uri").agg(F.max("event_time").alias("landed"))
    return landed.where(F.col("landed").isNotNull())


LANDED_EXPORTS_SQL = f"""
SELECT uri, max(event_time) AS landed FROM ({FINALIZES_SQL}) GROUP BY uri HAVING max(event_time) IS NOT NULL
"""


def export_changes(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Each announced export against the last one before it that lists any site.

    ``entered`` and ``dropped`` count the sites in only one of the two,
    ``mean_move`` is the mean change of rank of those in both, and
    ``key_shift`` how far the mix of TLDs moved: 0 for equal mixes, 1 for
    disjoint ones. A truncated or wrong file stands out in these figures.
    """
    listed = stored(listings(lines), "listings")
    sites = listed.groupBy("uri").agg(F.count(F.lit(1)).alias("sites"))
    files = landed_exports(arrivals).join(lines.select("uri").distinct(), "uri").join(sites, "uri", "left")
    # One row per file, so this order fits one task.
    earlier = Window.orderBy("landed", "uri").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(F.col("sites") > 0, F.col("uri")), ignorenulls=True).over(earlier)
    pairs = stored(files.select("uri", previous.alias("previous_uri")).where("previous_uri is not null"), "successive-exports")

    now = listed.join(pairs, "uri").select("uri", "previous_uri", "site", KEY_FIELD, F.col("GlobalRank").alias("now"), F.lit(None).cast("long").alias("then"))
    old = listed.withColumnRenamed("uri", "previous_uri").join(pairs, "previous_uri")
    old = old.select("uri", "previous_uri", "site", KEY_FIELD, F.lit(None).cast("long").alias("now"), F.col("GlobalRank").alias("then"))
    both = now.unionByName(old)
    changes = both.groupBy("uri", "previous_uri", "site").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    changes = changes.groupBy("uri", "previous_uri").agg(
        F.count("now").alias("sites"),
        F.count("then").alias("previous_sites"),
        F.count(F.when(F.col("then").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("now").isNull(), 1)).alias("dropped"),
        F.avg(F.abs(F.col("now") - F.col("then"))).alias("mean_move"),
    )
    keys = both.groupBy("uri", KEY_FIELD).agg(F.count("now").alias("_now"), F.count("then").alias("_then"))
    # Both shares over one denominator: the sum is then exact.
    apart = F.abs(F.col("_now") * F.col("previous_sites") - F.col("_then") * F.col("sites"))
    shift = keys.join(changes.select("uri", "sites", "previous_sites"), "uri").groupBy("uri").agg(F.sum(apart).alias("_apart"))
    share = F.when(F.col("sites") > 0, F.col("_apart") / (F.lit(2.0) * F.col("sites") * F.col("previous_sites")))
    return changes.join(shift, "uri").select(*changes.columns, share.alias("key_shift"))


EXPORT_CHANGES_SQL = f"""
WITH l AS MATERIALIZED ({LISTINGS_SQL}),
n AS (SELECT uri, count(*) AS sites FROM l GROUP BY uri),
f AS (SELECT a.uri, a.landed, coalesce(n.sites, 0) AS sites FROM ({LANDED_EXPORTS_SQL}) a LEFT JOIN n USING (uri)
      WHERE a.uri IN (SELECT uri FROM rank_lines)),
o AS (SELECT uri, sites, last_value(CASE WHEN sites > 0 THEN uri END IGNORE NULLS)
             OVER (ORDER BY landed, uri ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_uri FROM f),
p AS (SELECT o.*, f.sites AS previous_sites FROM o JOIN f ON f.uri = o.previous_uri),
b AS (SELECT p.uri, count(*) AS n, avg(abs(x.GlobalRank - y.GlobalRank)) AS mean_move
      FROM p JOIN l x ON x.uri = p.uri JOIN l y ON y.uri = p.previous_uri AND y.site = x.site GROUP BY p.uri),
c AS (SELECT uri, TLD, count(*) AS n FROM l GROUP BY uri, TLD),
k AS (SELECT p.uri, sum(abs(coalesce(x.n, 0) * p.previous_sites - coalesce(y.n, 0) * p.sites)) AS apart
      FROM p CROSS JOIN (SELECT DISTINCT TLD FROM l) d
      LEFT JOIN c x ON x.uri = p.uri AND x.TLD = d.TLD LEFT JOIN c y ON y.uri = p.previous_uri AND y.TLD = d.TLD GROUP BY p.uri)
SELECT p.uri, p.previous_uri, p.sites, p.previous_sites, p.sites - coalesce(b.n, 0) AS entered,
       p.previous_sites - coalesce(b.n, 0) AS dropped, b.mean_move,
       CASE WHEN p.sites > 0 THEN k.apart::DOUBLE / (2.0::DOUBLE * p.sites * p.previous_sites) END AS key_shift
FROM p LEFT JOIN b USING (uri) JOIN k USING (uri)
"""


def listing_periods(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """For each site, the unbroken runs of exports that list it.

    Exports without any listing are skipped. ``ended`` tells whether a later
    export lacks the site.
    """
    listed = stored(listings(lines).join(landed_exports(arrivals), "uri"), "listings")
    # One row per file, so this order fits one task.
    nth = F.row_number().over(Window.orderBy("landed", "uri"))
    files = stored(listed.select("uri", "landed").distinct().select("uri", nth.alias("nth")), "export-order")
    newest = files.agg(F.max("nth")).first()[0]
    placed = listed.join(files, "uri")
    # Within a run of successive files, the file's number and the site's count of files grow alike.
    run = F.col("nth") - F.row_number().over(Window.partitionBy("site").orderBy("nth"))
    at = F.struct("nth", "uri", "landed")
    periods = placed.withColumn("_run", run).groupBy("site", "_run").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("files"), F.min("GlobalRank").alias("best_rank")
    )
    return periods.select(
        "site", F.col("_first.uri").alias("first_uri"), F.col("_last.uri").alias("last_uri"), F.col("_first.landed").alias("entered"),
        F.col("_last.landed").alias("last_seen"), "files", "best_rank", (F.col("_last.nth") < F.lit(newest)).alias("ended"),
    )


LISTING_PERIODS_SQL = f"""
WITH l AS MATERIALIZED (SELECT * FROM ({LISTINGS_SQL}) JOIN ({LANDED_EXPORTS_SQL}) USING (uri)),
f AS (SELECT uri, row_number() OVER (ORDER BY landed, uri) AS nth FROM (SELECT DISTINCT uri, landed FROM l)),
s AS (SELECT l.*, f.nth, f.nth - row_number() OVER (PARTITION BY site ORDER BY f.nth) AS run FROM l JOIN f USING (uri))
SELECT site, arg_min(uri, nth) AS first_uri, arg_max(uri, nth) AS last_uri, min(landed) AS entered, max(landed) AS last_seen,
       count(*) AS files, min(GlobalRank) AS best_rank, max(nth) < (SELECT max(nth) FROM f) AS ended
FROM s GROUP BY site, run
"""


def stable_ranking(rank_lines: DataFrame, lines: DataFrame, ranges: int = None) -> DataFrame:
    """One ranking of all sites over all exports, which no single export can distort.

    Each listing adds a share that falls with its rank; an export that was
    delivered again under another name counts once. Positions are counted
    within ranges of the order and start after those of earlier ranges.
    """
    copies = duplicate_files(rank_lines).where(F.col("uri") != F.col("group_uri")).select("uri")
    share = F.floor(F.expr(f"{SCORE_OF_FIRST}L div GlobalRank"))
    scores = listings(lines.join(copies, "uri", "left_anti")).groupBy("site").agg(
        (-F.sum(share)).alias("_order"), F.count(F.lit(1)).alias("files"), F.min("GlobalRank").alias("best_rank")
    )
    dealt = in_ranges(scores, "_order", "site", ranges=ranges)
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_range").orderBy("_order", "site"))
    placed = dealt.withColumn("_nth", nth).join(starts, "_range")
    return placed.select((F.col("_before") + F.col("_nth")).alias("position"), "site", (-F.col("_order")).alias("score"), "files", "best_rank")


STABLE_RANKING_SQL = f"""
WITH l AS ({LISTINGS_SQL}), d AS ({DUPLICATE_FILES_SQL}),
s AS (SELECT site, sum({SCORE_OF_FIRST} // GlobalRank)::BIGINT AS score, count(*) AS files, min(GlobalRank) AS best_rank
      FROM l WHERE uri NOT IN (SELECT uri FROM d WHERE uri <> group_uri) GROUP BY site)
SELECT row_number() OVER (ORDER BY score DESC, site) AS position, site, score, files, best_rank FROM s
"""


def suffix_descriptions(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each listed site with the longest suffix of its name that is a key of ``lookup`` (``key, value``).

    A suffix is the whole site or what follows one of its dots, so a key fits whole labels only. No suffix has more labels
    than the longest key, which bounds those that are tried, however long a site's name is.
    """
    labels = lambda name: F.size(F.split(name, r"\.", -1))
    sites = listings(lines).select("site").distinct()
    most = lookup.agg(F.max(labels(F.col("key")))).first()[0] or 1
    numbers = F.explode(F.sequence(F.lit(1), F.least(F.lit(most), labels(F.col("site")))))
    tried = sites.select("site", numbers.alias("_n")).selectExpr("site", "substring_index(site, '.', -_n) AS suffix")
    found = tried.where("suffix <> ''").join(lookup.select(F.col("key").alias("suffix"), "value"), "suffix")
    longest = found.groupBy("site").agg(F.max(F.struct(F.length("suffix").alias("n"), "suffix", "value")).alias("_best"))
    description = F.when(F.col("_best").isNull(), F.lit(DEFAULT_DESCRIPTION)).otherwise(F.col("_best.value"))
    return sites.join(longest, "site", "left").select("site", "_best.suffix", description.alias("description"))


SUFFIX_DESCRIPTIONS_SQL = f"""
WITH s AS (SELECT DISTINCT site FROM ({LISTINGS_SQL})), m AS ({MERGE_LOOKUP_SQL})
SELECT s.site, arg_max(m.key, length(m.key)) AS suffix,
       CASE WHEN count(m.key) = 0 THEN '{DEFAULT_DESCRIPTION}' ELSE arg_max(m.value, length(m.key)) END AS description
FROM s LEFT JOIN m ON m.key <> '' AND (s.site = m.key OR suffix(s.site, '.' || m.key)) GROUP BY s.site
"""
