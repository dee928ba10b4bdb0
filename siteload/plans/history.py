"""Site tables that grow with every export, where a plain load keeps only the latest file.

Two tables live below one root folder. The *history* holds every good record of every loaded export, by landing day.
The *current sites* hold one row per site with its newest values; further exports are merged into the rows already
there. A log with one audit row per file and load says which load of a file counts, and which version of the current
sites belongs to it. It is written last and in one file, so both tables change together or not at all.

Loading an export again, because it was rewritten, replaces exactly its own rows: the log names the new load, and
readers leave the old one's rows out, on whatever day they stand. A withdrawn export is left out in the same way. Sites
that a replaced or withdrawn file listed are settled anew from the history, never from the landed files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteload.operators.parsing import TYPED_RECORDS_SQL, check_records, file_records, parse_lookup
from siteload.operators.relational import MERGE_LOOKUP_SQL, enrich_lookup, merge_lookup
from siteload.plans.notifications import utc_date
from siteload.plans.sites import LANDED_EXPORTS_SQL, LISTINGS_SQL, site_listings
from siteload.schema import DEFAULT_DESCRIPTION, DESCRIPTION_FIELD, SITE_FIELDS, site_table_schema
from siteload.sinks import append_rows, path_exists, read_history, stored

LOG_SCHEMA = (
    "nth bigint, uri string, landed timestamp, load_id string, good bigint, bad bigint, version string, buckets int, "
    "loaded_at timestamp"
)
#: Values of a site's newest listing, in the order in which the current sites show them.
NEWEST = ["TldRank", "TLD", "RefSubNets", "RefIPs"]
SITE_COLUMNS = ["site", "GlobalRank", *NEWEST, "uri", "landed", "first_landed", "files"]
_SITE_DDL = (
    "site string, GlobalRank bigint, TldRank bigint, TLD string, RefSubNets bigint, RefIPs bigint, uri string, landed timestamp, "
    "first_landed timestamp, files bigint"
)
_ROW_DDL = ", ".join(
    ["uri string, line_no bigint, landed timestamp", *(f"{f.name} {f.dataType.simpleString()}" for f in site_table_schema().fields),
     "value string, reason string, is_bad boolean, day date, load_id string"]
)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_history(spark, f"{root}/files", LOG_SCHEMA)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The last audit row of every file that was ever loaded; ``load_id`` is null for a withdrawn one."""
    last = F.max(F.struct("nth", "landed", "load_id", "good", "bad", "loaded_at")).alias("last")
    return _log(spark, root).groupBy("uri").agg(last).select("uri", "last.*")


def _rows(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Stored rows, good and bad, of the loads that ``files`` names."""
    if not path_exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], _ROW_DDL)
    rows = spark.read.schema(_ROW_DDL).parquet(f"{root}/rows")
    return rows.join(files.select("uri", "load_id"), ["uri", "load_id"], "left_semi")


def site_history(spark: SparkSession, root: str) -> DataFrame:
    """Every good record of every loaded export, enriched, with its file's landed time and day."""
    good = _rows(spark, root, loaded_files(spark, root)).where("not is_bad")
    return good.select("uri", "line_no", "landed", "day", *SITE_FIELDS, DESCRIPTION_FIELD)


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """The bad records of the loaded exports: ``uri, line_no, value, reason``."""
    return _rows(spark, root, loaded_files(spark, root)).where("is_bad").select("uri", "line_no", "value", "reason")


def _version(spark: SparkSession, root: str):
    """Where the current sites lie, and in how many buckets; None before the first load."""
    return _log(spark, root).orderBy(F.desc("nth")).select("version", "buckets", "nth").first()


def current_sites(spark: SparkSession, root: str) -> DataFrame:
    """One row per site: the values of its last listing, that file, when it was first listed and by how many files."""
    last = _version(spark, root)
    return spark.read.schema(_SITE_DDL).parquet(last.version) if last else spark.createDataFrame([], _SITE_DDL)


def summarise_sites(records: DataFrame) -> DataFrame:
    """The current sites as the good ``records`` (with ``landed``) give them."""
    listed = site_listings(records, *NEWEST, "landed")
    newest = F.max(F.struct("landed", "uri", "GlobalRank", *NEWEST)).alias("last")
    sites = listed.groupBy("site").agg(newest, F.min("landed").alias("first_landed"), F.count(F.lit(1)).alias("files"))
    return sites.select("site", "last.GlobalRank", *(f"last.{v}" for v in NEWEST), "last.uri", "last.landed", "first_landed", "files")


def _write_sites(spark: SparkSession, root: str, change: DataFrame, before) -> tuple[str, int]:
    """Merge ``change`` into the current sites and write the next version; returns its folder and number of buckets.

    Rows of ``change`` with ``anew`` replace a site's row, others are added to it. The table is stored in buckets by
    site: only the change is shuffled, and each task merges and writes one bucket.
    """
    buckets = before.buckets if before else int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder, name = f"{root}/sites/{uuid.uuid4().hex}", f"sites_{uuid.uuid4().hex}"
    names = [name]
    if before:
        names.append(f"{name}_before")
        spark.sql(
            f"CREATE TABLE {names[1]} ({_SITE_DDL}) USING parquet CLUSTERED BY (site) SORTED BY (site) INTO {buckets} BUCKETS "
            f"LOCATION '{before.version}'"
        )
        old, new = spark.table(names[1]).alias("old"), change.alias("new")
        row = lambda side: F.when(F.col(f"{side}.site").isNotNull(), F.struct(*(f"{side}.{c}" for c in ("landed", "uri", "GlobalRank", *NEWEST))))
        last = F.when(F.col("new.anew"), row("new")).otherwise(F.greatest(row("old"), row("new")))
        first = F.when(F.col("new.anew"), F.col("new.first_landed")).otherwise(F.least("old.first_landed", "new.first_landed"))
        kept = F.when(F.col("new.anew"), 0).otherwise(F.coalesce("old.files", F.lit(0)))
        merged = old.join(new, F.col("old.site") == F.col("new.site"), "full").select(
            F.coalesce("old.site", "new.site").alias("site"), last.alias("last"), first.alias("first_landed"),
            (kept + F.coalesce("new.files", F.lit(0))).alias("files"),
        ).where("files > 0")
        sites = merged.select("site", "last.GlobalRank", *(f"last.{v}" for v in NEWEST), "last.uri", "last.landed", "first_landed", "files")
    else:
        sites = change.where("files > 0").select(*SITE_COLUMNS).repartition(buckets, "site")
    try:
        sites.write.bucketBy(buckets, "site").sortBy("site").option("path", folder).saveAsTable(name)
    finally:
        for table in names:  # external: the folders stay
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return folder, buckets


def _commit(spark: SparkSession, root: str, files: DataFrame) -> None:
    """Settle the current sites for changed ``files`` (``uri, landed, load_id, good, bad``) and log them, which publishes both."""
    log, before = loaded_files(spark, root), _version(spark, root)
    gone = log.where("load_id is not null").join(files.select("uri"), "uri", "left_semi")
    added = summarise_sites(_rows(spark, root, files).where("not is_bad")).withColumn("anew", F.lit(False))
    change = added
    if not gone.isEmpty():
        # What a replaced load listed is settled from all loads that count from now on.
        touched = stored(site_listings(_rows(spark, root, gone).where("not is_bad")).select("site").distinct(), "touched-sites")
        counted = log.join(files, "uri", "left_anti").select("uri", "load_id").union(files.select("uri", "load_id")).where("load_id is not null")
        site = F.lower(F.trim("Domain"))  # finds all spellings of a site; the listings then compare exactly
        near = _rows(spark, root, counted).where("not is_bad").join(touched.select(F.lower("site").alias("_site")).distinct(), site == F.col("_site"), "left_semi")
        anew = touched.join(summarise_sites(near), "site", "left").withColumn("anew", F.lit(True))
        change = added.join(touched, "site", "left_anti").unionByName(anew)
    version, buckets = _write_sites(spark, root, change, before)
    nth = F.lit(before.nth + 1 if before else 1).cast("long")
    entry = files.select(
        nth.alias("nth"), "uri", "landed", "load_id", "good", "bad", F.lit(version).alias("version"), F.lit(buckets).alias("buckets"),
        F.current_timestamp().alias("loaded_at"),
    )
    append_rows(entry.coalesce(1), f"{root}/files")


def load_exports(
    spark: SparkSession, lines: DataFrame, exports: DataFrame, root: str, lookup_lines: DataFrame = None, again: bool = False
) -> None:
    """Load the ``exports`` (``uri, landed``) that have ``lines`` into the site tables below ``root``.

    A file that was loaded with the same landed time is skipped, so a further run loads only what is new or was
    rewritten; ``again`` loads all of ``exports``, withdrawn ones too. Exports may come in any order. Bad records go to
    the quarantine. All new files are read in one pass. One process loads at a time.
    """
    root = root.rstrip("/")
    wanted = exports.select("uri", "landed").join(lines.select("uri").distinct(), "uri", "left_semi")
    if not again:
        wanted = wanted.join(loaded_files(spark, root).select("uri", "landed"), ["uri", "landed"], "left_anti")
    wanted = stored(wanted.withColumn("load_id", F.lit(f"load-{uuid.uuid4().hex}")), "exports-to-load")
    if wanted.isEmpty():
        return
    checked = check_records(file_records(lines.join(wanted.select("uri"), "uri", "left_semi")))
    if lookup_lines is None:
        described = checked.withColumn(DESCRIPTION_FIELD, F.lit(DEFAULT_DESCRIPTION))
    else:
        described = enrich_lookup(checked, merge_lookup(parse_lookup(lookup_lines)))
    kept = lambda c: F.when(F.col("is_bad"), F.col(c)).alias(c)
    rows = described.join(wanted, "uri").select(
        "uri", "line_no", "landed", *SITE_FIELDS, DESCRIPTION_FIELD, kept("value"), kept("reason"), "is_bad", utc_date(F.col("landed")).alias("day"), "load_id"
    )
    rows.write.mode("append").partitionBy("is_bad", "day", "load_id").parquet(f"{root}/rows")
    number = lambda bad: F.count(F.when(F.col("is_bad") == bad, 1))
    counts = _rows(spark, root, wanted).groupBy("uri").agg(number(False).alias("good"), number(True).alias("bad"))
    _commit(spark, root, stored(wanted.join(counts, "uri", "left").fillna(0, ["good", "bad"]), "loaded-exports"))


def withdraw_export(spark: SparkSession, uri: str, root: str) -> None:
    """Take one export back out of both site tables, as if it had never been loaded; it stays out until loaded ``again``.

    Withdrawing it twice, or a file that was never loaded, changes nothing.
    """
    root = root.rstrip("/")
    loaded = loaded_files(spark, root).where((F.col("uri") == F.lit(uri)) & F.col("load_id").isNotNull())
    gone = stored(loaded.select("uri", "landed", F.lit(None).cast("string").alias("load_id"), "good", "bad"), "withdrawn-export")
    if not gone.isEmpty():
        _commit(spark, root, gone)


# --- distinct sites over any span of days --------------------------------------

SKETCH_SIZE = 14  #: log2 of a full sketch's registers; estimates are off by 0.8% on average
_SUMMARY_DDL = "uri string, load_id string, day date, TLD string, sketch binary"


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    """A sketch of the listed sites for each loaded file and TLD; those of new loads are made from the history and kept."""
    loads = loaded_files(spark, root).where("load_id is not null").select("uri", "load_id")
    known = read_history(spark, f"{root}/summaries", _SUMMARY_DDL)
    new = stored(loads.join(known.select("uri", "load_id").distinct(), ["uri", "load_id"], "left_anti"), "new-loads")
    if not new.isEmpty():
        rows = _rows(spark, root, new).where("not is_bad")
        sites = site_listings(rows, "TLD", "load_id", "day").groupBy("uri", "load_id", "day", "TLD")
        # A load without listings is noted too, so that it isn't read again.
        made = new.join(sites.agg(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE)).alias("sketch")), ["uri", "load_id"], "left")
        append_rows(made, f"{root}/summaries")
    kept = read_history(spark, f"{root}/summaries", _SUMMARY_DDL).join(loads, ["uri", "load_id"], "left_semi")
    return kept.where("sketch is not null")


def distinct_sites(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """For each day and TLD, about how many different sites the exports of the ``days`` days up to it list.

    Sketches of single files are merged, so no line is read again for another number of days, and a site that many
    exports list counts once. Every day from the first to the last export with listings has its rows.
    """
    daily = _summaries(spark, root).groupBy("day", "TLD").agg(F.hll_union_agg("sketch").alias("sketch"))
    daily = stored(daily, "daily-sketches")
    last = daily.agg(F.max("day")).first()[0]
    until = F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))
    spread = daily.select(F.explode(F.sequence("day", until)).alias("day"), "TLD", "sketch")
    return spread.groupBy("day", "TLD").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("sites"))


# --- reference SQL (DuckDB) ---------------------------------------------------

# The history table after all announced exports were loaded.
SITE_HISTORY_SQL = f"""
WITH r AS ({TYPED_RECORDS_SQL}), m AS ({MERGE_LOOKUP_SQL}), e AS ({LANDED_EXPORTS_SQL})
SELECT r.uri, r.line_no, e.landed, CAST(timezone('UTC', e.landed) AS DATE) AS day, {', '.join(f'r.{n}' for n in SITE_FIELDS)},
       coalesce(m.value, '{DEFAULT_DESCRIPTION}') AS {DESCRIPTION_FIELD}
FROM r JOIN e USING (uri) LEFT JOIN m ON r.TLD = m.key WHERE NOT r.is_bad
"""


def current_sites_sql(condition: str = "true") -> str:
    """The current sites after the exports that meet ``condition`` were merged."""
    return f"""
WITH l AS (SELECT l.uri, l.site, r.GlobalRank, r.TldRank, r.TLD, r.RefSubNets, r.RefIPs, e.landed
           FROM ({LISTINGS_SQL.replace('SELECT uri, site, GlobalRank, TLD', 'SELECT uri, site, line_no', 1)}) l
           JOIN ({TYPED_RECORDS_SQL}) r USING (uri, line_no) JOIN ({LANDED_EXPORTS_SQL}) e USING (uri) WHERE {condition})
SELECT site, GlobalRank, TldRank, TLD, RefSubNets, RefIPs, uri, landed,
       min(landed) OVER (PARTITION BY site) AS first_landed, count(*) OVER (PARTITION BY site) AS files
FROM l QUALIFY row_number() OVER (PARTITION BY site ORDER BY landed DESC, uri DESC) = 1
"""


CURRENT_SITES_SQL = current_sites_sql()

# The exact numbers of distinct sites that the estimates stand for.
DISTINCT_SITES_SQL = f"""
WITH l AS (SELECT l.site, l.TLD, CAST(timezone('UTC', e.landed) AS DATE) AS day FROM ({LISTINGS_SQL}) l JOIN ({LANDED_EXPORTS_SQL}) e USING (uri)),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT d.day, l.TLD, count(DISTINCT l.site)::DOUBLE AS sites FROM d JOIN l ON l.day BETWEEN d.day - 27 AND d.day GROUP BY d.day, l.TLD
"""
