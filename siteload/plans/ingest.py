"""The loads: enriched (main), strict, by pattern, and plain (single table).

A load makes one pass over its input lines. Every record is parsed, checked
and enriched in one narrow stage and written once, partitioned by validity:
good records go to the new site-table version, bad ones, with their reason, to
the quarantine part of the same folder. The rows written there decide
whether the load may be published. The key counts are computed from the
written site version (one column read back), so the input is never scanned a
second time and the lineage is cut at the write.

Publishing repoints the catalog tables only after every output is complete;
the audit row is appended last, so an audit row always marks a published load.
"""

import re
import uuid
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteload.functions import computed_once, integer_check, split_fields_trailing_trimmed
from siteload.operators.parsing import (
    check_records,
    drop_header_rows,
    file_records,
    landed_lines,
    lookup_rejects,
    parse_lookup,
)
from siteload.operators.relational import (
    count_by_key,
    deny_tokens,
    enrich_lookup,
    exclude_keys,
    filtered_key_counts,
    merge_lookup,
)
from siteload.schema import (
    AUDIT_SCHEMA,
    DESCRIPTION_FIELD,
    KEY_COUNT_SCHEMA,
    KEY_FIELD,
    PLAIN_INTEGER_FIELDS,
    SITE_FIELDS,
    site_table_schema,
    typed_site_schema,
)
from siteload.sinks import (
    all_or_none,
    append_rows,
    make_folder,
    path_exists_or_empty,
    publish_version,
    remove_own_folder,
    read_history,
    replace_table,
    set_location,
)
from siteload.sources import read_text_file

QUARANTINE_FIELDS = ["uri", "line_no", "value", "reason"]


class LoadError(Exception):
    """A load was rejected; nothing was published and no audit row was added."""


@dataclass
class LoadTargets:
    """Where a load publishes.

    ``root`` is a shared folder for table versions and history; the site and
    key-count tables are catalog names; ``audit_path`` and ``quarantine_path``
    are append-only Parquet folders.
    """

    root: str
    site_table: str = "TopSites"
    counts_table: str = "TLDCounts"
    audit_path: str = None
    quarantine_path: str = None

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        if self.audit_path is None:
            self.audit_path = f"{self.root}/FileMetaData"
        if self.quarantine_path is None:
            self.quarantine_path = f"{self.root}/Quarantine"


def _good_and_bad(checked: DataFrame, good_cols, *kept: str) -> DataFrame:
    """Rows that hold ``good_cols``, and for a bad record the quarantine fields too; all hold ``kept``.

    Bad records are written apart and read by their quarantine fields only, so
    what they hold in ``good_cols`` is left as it is. Emptying it would take a
    condition for each column, and with these the code that Spark generates for
    a line grows past what the JVM compiles.
    """
    bad = F.col("is_bad")
    return checked.select(
        *kept,
        *good_cols,
        *[F.when(bad, F.col(c)).alias(c) for c in QUARANTINE_FIELDS],
        bad.alias("is_bad"),
    )


def _split_write(spark: SparkSession, checked: DataFrame, good_cols, good_schema, folder: str):
    """Write good rows (``good_cols``) and bad rows (quarantine fields) in one pass.

    Returns the folders of the two parts; an empty part is written with its schema.
    """
    out = _good_and_bad(checked, good_cols)
    out.write.partitionBy("is_bad").parquet(folder)
    good_dir, bad_dir = f"{folder}/is_bad=false", f"{folder}/is_bad=true"
    path_exists_or_empty(spark, good_dir, good_schema)
    quarantine_schema = out.select(*QUARANTINE_FIELDS).schema
    path_exists_or_empty(spark, bad_dir, quarantine_schema)
    return good_dir, bad_dir, quarantine_schema


def _first_bad(spark: SparkSession, bad_dir: str, schema) -> str:
    row = spark.read.schema(schema).parquet(bad_dir).orderBy("uri", "line_no").first()
    if row is None:
        return "unknown record"
    return f"{row['uri']} line {row['line_no']} ({row['reason']}): {row['value']!r}"


@dataclass
class WrittenLoad:
    """A load written to its own folder but not yet published."""

    folder: str
    good_dir: str
    bad_dir: str
    quarantine_schema: object
    good: int
    bad: int
    counts_dir: str = None


def write_load(spark: SparkSession, lines: DataFrame, lookup_lines: DataFrame, targets: LoadTargets) -> WrittenLoad:
    """Check and enrich the records of ``lines`` and write them, good and bad apart, in one pass.

    Each file's line 1 is dropped. The input is read once; both kinds are
    counted from what was written, which reads no column.
    """
    folder = f"{targets.root}/loads/{uuid.uuid4().hex}"
    checked = check_records(file_records(lines))
    enriched = enrich_lookup(checked, merge_lookup(parse_lookup(lookup_lines)))
    site_cols = SITE_FIELDS + [DESCRIPTION_FIELD]
    good_dir, bad_dir, q_schema = _split_write(spark, enriched, site_cols, site_table_schema(), folder)
    # Only the name of each row's folder is read.
    written = spark.read.schema("is_bad boolean").parquet(folder)
    good, bad = written.agg(F.count(F.when(~F.col("is_bad"), 1)), F.count(F.when(F.col("is_bad"), 1))).first()
    return WrittenLoad(folder, good_dir, bad_dir, q_schema, good, bad)


def write_counts(spark: SparkSession, written: WrittenLoad, deny_lines: DataFrame) -> str:
    """Write the key counts of a written load beside it; returns their folder.

    The counts are computed from the written site version (one column read
    back), not from the input, so the lineage is cut at the first write.
    """
    written_site = spark.read.schema(site_table_schema()).parquet(written.good_dir)
    counts = filtered_key_counts(written_site.select("TLD"), deny_tokens(deny_lines))
    counts_dir = f"{written.folder}/counts"
    counts.write.parquet(counts_dir)
    return counts_dir


def write_loads(
    spark: SparkSession, lines: DataFrame, lookup_lines: DataFrame, deny_lines: DataFrame, loads: DataFrame, targets: LoadTargets
) -> DataFrame:
    """Write many loads (``load_id, uri``) as ``write_load`` and ``write_counts`` do one, in one pass over ``lines``.

    Each load gets its own site version, key counts and quarantined records. Returns ``loads`` with ``site`` and
    ``counts``, the folders to publish, and ``good``, the number of good records. A load without good records has two
    empty folders.
    """
    folder = f"{targets.root}/loads/{uuid.uuid4().hex}"
    part = F.sha1("load_id").alias("part")  # a folder's name, whatever the id holds
    # In ranges, a long file is many tasks' work and a short one stays in one piece.
    of_load = file_records(lines).join(loads.select("uri", part), "uri").repartitionByRange("part", "line_no")
    checked = enrich_lookup(check_records(of_load), merge_lookup(parse_lookup(lookup_lines)))
    rows = _good_and_bad(checked, SITE_FIELDS + [DESCRIPTION_FIELD], "part")
    rows.write.partitionBy("is_bad", "part").parquet(f"{folder}/rows")
    written = spark.read.schema(rows.schema).parquet(f"{folder}/rows")

    good = written.where(~F.col("is_bad"))
    counts = count_by_key(exclude_keys(good.select("part", KEY_FIELD), deny_tokens(deny_lines)), ["part", KEY_FIELD])
    # Each load has a folder of its own to make: the time goes by folders, not by bytes, so the number of tasks is set here.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts.repartition(tasks, "part").write.partitionBy("part").parquet(f"{folder}/counts")

    named = loads.select("load_id", F.col("uri").alias("FileName"), part)
    bad = written.where("is_bad").select("part", *QUARANTINE_FIELDS).join(named, "part").drop("part")
    rejected = _rejected_lookup(lookup_lines).crossJoin(named.drop("part")).repartition(tasks, "load_id")
    quarantine_rows(bad.unionByName(rejected), targets)

    numbers = good.groupBy("part").agg(F.count("*").alias("good"))
    site, count = (F.concat(F.lit(f"{folder}/{kind}/part="), "part") for kind in ("rows/is_bad=false", "counts"))
    known = loads.withColumn("part", part).join(numbers, "part", "left")
    return known.select(*loads.columns, site.alias("site"), count.alias("counts"), F.coalesce("good", F.lit(0)).alias("good"))


def _rejected_lookup(lookup_lines: DataFrame) -> DataFrame:
    """Lookup lines without a comma, as quarantined records."""
    return lookup_rejects(lookup_lines).select(
        F.lit("lookup").alias("uri"), "line_no", "value", F.lit("lookup line without a comma").alias("reason")
    )


def publish_load(spark: SparkSession, site_dir: str, counts_dir: str, targets: LoadTargets) -> DataFrame:
    """Repoint the site and key-count tables at a complete load; returns the site table."""
    site = publish_version(spark, targets.site_table, site_dir, site_table_schema())
    publish_version(spark, targets.counts_table, counts_dir, KEY_COUNT_SCHEMA)
    return site


def publish_next(spark: SparkSession, load, targets: LoadTargets, shown=None) -> None:
    """Let both tables show ``load``, a row with its folders ``site`` and ``counts``, in place of ``shown``.

    Both tables move or none. Without ``shown`` they may not exist yet.
    """
    for folder in (load.site, load.counts):
        make_folder(spark, folder)  # a load without rows wrote none
    if shown is None:
        with all_or_none(spark, targets.site_table, targets.counts_table):
            publish_load(spark, load.site, load.counts, targets)
        return
    set_location(spark, targets.site_table, load.site)
    try:
        set_location(spark, targets.counts_table, load.counts)
    except BaseException:
        set_location(spark, targets.site_table, shown.site)
        raise


def quarantine_rows(rows: DataFrame, targets: LoadTargets) -> None:
    """Store bad records (``load_id, FileName`` and the quarantine fields) by load.

    Each load's rows replace that load's partition only, so writing a load's
    rows again (a replayed batch) leaves one copy.
    """
    (
        rows.select("FileName", *QUARANTINE_FIELDS, "load_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(targets.quarantine_path)
    )


def append_audit(spark: SparkSession, load_id: str, file_name: str, records: int, targets: LoadTargets, new: bool = False) -> None:
    """Append one load's audit row, stamped now, unless the history holds its id; a ``new`` id isn't looked up."""
    if new or audit_history(spark, targets).where(F.col("id") == load_id).isEmpty():
        row = spark.createDataFrame([(load_id, file_name, records)], "id string, FileName string, RecordCount bigint")
        append_rows(row.withColumn("LoadTimeStamp", F.current_timestamp()), targets.audit_path)


def load_lines(
    spark: SparkSession,
    lines: DataFrame,
    lookup_lines: DataFrame,
    deny_lines: DataFrame,
    file_name: str,
    targets: LoadTargets,
    on_error: str = "fail",
    audit_id: str = None,
    require_lines: bool = False,
    publish: bool = True,
    written=None,
    shown=None,
) -> WrittenLoad:
    """Run the enriched load over ``lines`` (``uri, line_no, value``, CR already removed).

    Each file's line 1 is dropped; records are checked, enriched with the
    merged lookup and written as the new site table; the key-count table gets
    the filtered counts; one audit row (``FileName`` = ``file_name``) is
    appended after both tables are published. A step that fails leaves both
    tables on their old versions and adds no audit row.

    ``on_error='fail'`` (default) rejects the load on any bad record or lookup
    line without a comma, publishing nothing. ``on_error='quarantine'`` keeps
    the good records and stores the bad ones and the lookup lines without a
    comma, with their reason, under ``targets.quarantine_path``. ``audit_id`` makes the audit append
    idempotent (a replay with the same id adds nothing); by default a random
    UUID is used, so every load adds a row. ``require_lines`` fails a load
    whose input holds no line at all. Without ``publish``, both tables stay as
    they are. A load that ``write_loads`` has ``written`` is only published, in
    place of the load ``shown``; the caller audits it with the others.
    """
    if written is not None:
        if publish:
            publish_next(spark, written, targets, shown)
        return written
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    rejects = lookup_rejects(lookup_lines)
    reject = rejects.orderBy("line_no").first()
    if on_error == "fail" and reject is not None:
        raise LoadError(f"lookup line {reject['line_no']} has no comma: {reject['value']!r}")

    load_id = audit_id or str(uuid.uuid4())
    written = write_load(spark, lines, lookup_lines, targets)
    if require_lines and not written.good and not written.bad and lines.isEmpty():
        remove_own_folder(spark, written.folder)
        raise LoadError(f"no landed file matches {file_name!r}")
    if on_error == "fail" and written.bad:
        first = _first_bad(spark, written.bad_dir, written.quarantine_schema)
        remove_own_folder(spark, written.folder)
        raise LoadError(f"{written.bad} bad record(s) in {file_name}; first: {first}")

    written.counts_dir = write_counts(spark, written, deny_lines)
    if written.bad or reject is not None:
        bad_rows = spark.read.schema(written.quarantine_schema).parquet(written.bad_dir).select(*QUARANTINE_FIELDS)
        bad_lookup = _rejected_lookup(lookup_lines)
        quarantine_rows(
            bad_rows.unionByName(bad_lookup).select(F.lit(load_id).alias("load_id"), F.lit(file_name).alias("FileName"), *QUARANTINE_FIELDS),
            targets,
        )
    with all_or_none(spark, targets.site_table, targets.counts_table) if publish else nullcontext():
        if publish:
            publish_load(spark, written.good_dir, written.counts_dir, targets)
        append_audit(spark, load_id, file_name, written.good, targets, audit_id is None)
    return written


def ingest_lines(spark: SparkSession, lines: DataFrame, lookup_lines: DataFrame, deny_lines: DataFrame, file_name: str, targets: LoadTargets, *rules, **more):
    """As ``load_lines``, published; returns the site table."""
    load_lines(spark, lines, lookup_lines, deny_lines, file_name, targets, *rules, **more)
    return spark.table(targets.site_table)


def append_audits(spark: SparkSession, rows: list, targets: LoadTargets) -> None:
    """Append the audit rows of many loads, as the history holds them, but for those whose id it has."""
    known = audit_history(spark, targets).select("id")
    append_rows(spark.createDataFrame(rows, AUDIT_SCHEMA).join(known, "id", "left_anti"), targets.audit_path)


def lines_of(lines: DataFrame, uri: str) -> DataFrame:
    """Lines of one landed file."""
    return lines.where(F.col("uri") == F.lit(uri))


def pattern_regex(pattern: str) -> str:
    """Regex of an object path pattern: ``*`` is any run of non-``/`` characters, the rest literal."""
    return r"\A" + "[^/]*".join(re.escape(part) for part in pattern.split("*")) + r"\z"


def lines_matching(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of every landed file whose uri matches ``pattern``; its fixed start is pushed down to the scan."""
    return lines.where(F.col("uri").startswith(pattern.partition("*")[0]) & F.col("uri").rlike(pattern_regex(pattern)))


def ingest_enriched(spark, lines, lookup_lines, deny_lines, uri, targets, on_error="quarantine", audit_id=None):
    """Load one landed file, quarantining bad records; returns the site table."""
    return ingest_lines(spark, lines_of(lines, uri), lookup_lines, deny_lines, uri, targets, on_error, audit_id)


def ingest_strict(spark, lines, lookup_lines, deny_lines, uri, targets, audit_id=None):
    """Load one landed file in the default mode: any bad record rejects it."""
    return ingest_lines(spark, lines_of(lines, uri), lookup_lines, deny_lines, uri, targets, "fail", audit_id)


def ingest_pattern(spark, lines, lookup_lines, deny_lines, pattern, targets, on_error="quarantine"):
    """Load every file matching ``pattern`` as one batch under one audit row (``FileName`` = pattern)."""
    return ingest_lines(
        spark, lines_matching(lines, pattern), lookup_lines, deny_lines, pattern, targets, on_error,
        require_lines=True,
    )


def ingest_text_file(
    spark: SparkSession, path: str, lookup_path: str, deny_path: str, targets: LoadTargets, on_error: str = "quarantine"
) -> DataFrame:
    """Load the landed text file at ``path``, with the lookup and the deny list read from text files too.

    The audit row's ``FileName`` is the path, verbatim, and a bad record is
    quarantined under it with its line number in the file. A missing file fails
    the load; an empty one loads as no records.
    """
    try:
        lines, lookup, deny = (read_text_file(spark, p) for p in (path, lookup_path, deny_path))
    except FileNotFoundError as missing:
        raise LoadError(f"no such file: {missing}") from missing
    return ingest_lines(
        spark, landed_lines(lines), lookup.select("line_no", "value"), deny.select("line_no", "value"), path, targets, on_error
    )


# --- the plain load ----------------------------------------------------------


def plain_fault(fields, names=SITE_FIELDS, integer_fields=PLAIN_INTEGER_FIELDS):
    """Why a second-parser line does not fit, or NULL: only commas, or a bad integer field."""
    reasons = [F.when(F.size(fields) == F.lit(0), F.lit("line holds only commas"))]
    for i, n in enumerate(names):
        if n in integer_fields:
            _, valid = integer_check(F.get(fields, i))
            reasons.append(F.when(~valid, F.lit(f"{n} is not a 64-bit integer")))
    return F.coalesce(*reasons)


def check_plain_rows(lines: DataFrame, integer_fields=PLAIN_INTEGER_FIELDS) -> DataFrame:
    """Second-parser rows with header rows dropped, typed, and flagged.

    Every line counts, line 1 included. A header row is a line whose first
    comma field is exactly the sentinel name; removing trailing commas never
    changes a non-empty first field, so the test runs on the raw line before
    any parsing. Fields are the trailing-trimmed split bound by position,
    which is what the name-to-value map holds. A line of only commas is bad;
    a non-empty integer field that is not a signed 64-bit integer is bad.
    """
    kept = drop_header_rows(lines.select("uri", "line_no", "value"))
    split = kept.select("uri", "line_no", "value", computed_once(split_fields_trailing_trimmed(F.col("value"))).alias("_f"))
    with_reason = split.select("*", computed_once(plain_fault(F.col("_f"), SITE_FIELDS, integer_fields)).alias("reason"))
    typed = []
    for i, n in enumerate(SITE_FIELDS):
        raw = F.get(F.col("_f"), i)
        typed.append(integer_check(raw)[0].alias(n) if n in integer_fields else raw.alias(n))
    is_bad = F.col("reason").isNotNull()
    return with_reason.select("uri", "line_no", "value", *typed, is_bad.alias("is_bad"), "reason")


def ingest_plain(
    spark: SparkSession, lines: DataFrame, uri: str, table: str, root: str, quarantine_path: str = None
) -> DataFrame:
    """Load one file into caller-named ``table`` with the second parser.

    Header rows are dropped by value, four rank columns typed, bad lines
    quarantined with a reason; the table is created if missing and replaced
    only once the new version is complete. Returns the table.
    """
    root = root.rstrip("/")
    folder = f"{root}/loads/{uuid.uuid4().hex}"
    schema = typed_site_schema(PLAIN_INTEGER_FIELDS)
    checked = check_plain_rows(lines_of(lines, uri))
    good_dir, bad_dir, q_schema = _split_write(spark, checked, SITE_FIELDS, schema, folder)
    quarantined = spark.read.schema(q_schema).parquet(bad_dir)
    if quarantined.limit(1).count():
        targets = LoadTargets(root, quarantine_path=quarantine_path)
        load_id = str(uuid.uuid4())
        quarantine_rows(
            quarantined.select(F.lit(load_id).alias("load_id"), F.lit(uri).alias("FileName"), *QUARANTINE_FIELDS),
            targets,
        )
    return publish_version(spark, table, good_dir, schema)


def query_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a loaded table back through SQL: one row, ``n``, its row count."""
    return spark.sql(f"SELECT count(*) AS n FROM `{table}`")


def audit_history(spark: SparkSession, targets: LoadTargets) -> DataFrame:
    return read_history(spark, targets.audit_path, AUDIT_SCHEMA)


__all__ = [
    "LoadError",
    "LoadTargets",
    "audit_history",
    "check_plain_rows",
    "ingest_enriched",
    "ingest_lines",
    "ingest_pattern",
    "ingest_plain",
    "ingest_strict",
    "ingest_text_file",
    "load_lines",
    "lines_matching",
    "lines_of",
    "pattern_regex",
    "query_loaded_table",
    "replace_table",
]
