"""Reports over storage notifications: which ones start loads, and how they behave.

A *finalize* is a notification that an object of the landing bucket was
completely written: event type ``object.finalize``, the landing bucket and a
non-NULL object name. Notifications may be delivered more than once (identical
rows sharing ``event_id``), so every report first keeps one row per
``event_id``; that is a partial aggregation, so repeated deliveries are
combined before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteload.operators.parsing import CHECKED_RECORDS_SQL, check_records
from siteload.operators.relational import in_ranges
from siteload.schema import FINALIZE_EVENT, LANDING_BUCKET, URI_SCHEME


def object_uri(bucket, name):
    """``objstore://BUCKET/NAME`` of an object, verbatim (never percent-encoded)."""
    return F.concat(F.lit(URI_SCHEME), bucket, F.lit("/"), name)


def is_finalize(bucket: str = LANDING_BUCKET):
    """Whether a notification row announces a completely written object of ``bucket``."""
    return (
        (F.col("context.event_type") == F.lit(FINALIZE_EVENT))
        & (F.col("data.bucket") == F.lit(bucket))
        & F.col("data.name").isNotNull()
    )


def distinct_events(arrivals: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies of a notification are identical rows."""
    return arrivals.dropDuplicates(["event_id"])


def finalize_events(arrivals: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Distinct finalize notifications as ``event_id, uri, event_time, received_at, generation``."""
    return distinct_events(arrivals.where(is_finalize(bucket))).select(
        "event_id",
        object_uri(F.col("data.bucket"), F.col("data.name")).alias("uri"),
        F.col("context.timestamp").alias("event_time"),
        "received_at",
        F.col("data.generation").alias("generation"),
    )


# Distinct finalize notifications of the landing bucket (DuckDB).
FINALIZES_SQL = f"""
SELECT DISTINCT event_id, '{URI_SCHEME}' || data.bucket || '/' || data.name AS uri,
       context.timestamp AS event_time, received_at, data.generation AS generation
FROM arrivals
WHERE context.event_type = '{FINALIZE_EVENT}' AND data.bucket = '{LANDING_BUCKET}' AND data.name IS NOT NULL
"""

# The announced files, one row per finalize event.
ANNOUNCED_FILES_SQL = f"SELECT event_id, uri, received_at FROM ({FINALIZES_SQL})"


def redelivered_notifications(arrivals: DataFrame) -> DataFrame:
    """Event ids delivered two or more times, with their delivery count and receive times."""
    return (
        arrivals.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.first("context.event_type").alias("event_type"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") >= 2)
    )


REDELIVERED_NOTIFICATIONS_SQL = """
SELECT event_id, count(*) AS deliveries, any_value(context.event_type) AS event_type,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM arrivals GROUP BY event_id HAVING count(*) >= 2
"""


def overwritten_objects(arrivals: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Landing objects finalized by two or more distinct events (rewritten in place)."""
    return (
        finalize_events(arrivals, bucket)
        .groupBy("uri")
        .agg(
            F.count(F.lit(1)).alias("finalizations"),
            F.count_distinct("generation").alias("generations"),
            F.max("generation").alias("last_generation"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("finalizations") >= 2)
    )


OVERWRITTEN_OBJECTS_SQL = f"""
SELECT uri, count(*) AS finalizations, count(DISTINCT generation) AS generations,
       max(generation) AS last_generation, max(received_at) AS last_received
FROM ({FINALIZES_SQL}) GROUP BY uri HAVING count(*) >= 2
"""


def ignored_notifications(arrivals: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Distinct notifications that start no load, counted by event type, bucket and missing name."""
    return (
        distinct_events(arrivals.where(~F.coalesce(is_finalize(bucket), F.lit(False))))
        .groupBy(
            F.col("context.event_type").alias("event_type"),
            F.col("data.bucket").alias("bucket"),
            F.col("data.name").isNull().alias("name_missing"),
        )
        .agg(F.count(F.lit(1)).alias("events"))
    )


IGNORED_NOTIFICATIONS_SQL = f"""
SELECT context.event_type AS event_type, data.bucket AS bucket, data.name IS NULL AS name_missing,
       count(DISTINCT event_id) AS events
FROM arrivals
WHERE NOT coalesce(context.event_type = '{FINALIZE_EVENT}' AND data.bucket = '{LANDING_BUCKET}'
                   AND data.name IS NOT NULL, false)
GROUP BY ALL
"""


def notification_delays(arrivals: DataFrame, bucket: str = LANDING_BUCKET, ranges: int = None) -> DataFrame:
    """Per finalize: its delay and whether an earlier-received finalize has a later event time.

    The latest event time received before a moment is a running maximum in
    receive order. Notifications are first reduced to one row per receive
    time, and these are dealt into ``ranges`` of it: the maximum of all earlier
    ranges comes from one row per range, the rest from within the range. So
    neither the whole stream nor a burst of notifications lands in one task.
    """
    events = finalize_events(arrivals, bucket)
    times = in_ranges(events.groupBy("received_at").agg(F.max("event_time").alias("_latest")), "received_at", ranges=ranges)
    latest = lambda column, window: F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    earlier = times.groupBy("_range").agg(F.max("_latest").alias("_most"))
    earlier = earlier.select("_range", latest("_most", Window.orderBy("_range")).alias("_prior"))
    within = latest("_latest", Window.partitionBy("_range").orderBy("received_at"))
    before = times.withColumn("_within", within).join(earlier, "_range")
    before = before.select("received_at", F.greatest("_prior", "_within").alias("_before"))
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)
    # A notification without a receive time has no place in the order; it stays in the report.
    return events.join(before, "received_at", "left").select(
        "event_id",
        "uri",
        "event_time",
        "received_at",
        delay.alias("delay_seconds"),
        F.coalesce(F.col("_before") > F.col("event_time"), F.lit(False)).alias("out_of_order"),
    )


NOTIFICATION_DELAYS_SQL = f"""
WITH f AS ({FINALIZES_SQL}),
per_time AS (SELECT received_at, max(event_time) AS latest FROM f GROUP BY received_at),
prior AS (SELECT received_at,
                 max(latest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM per_time)
SELECT f.event_id, f.uri, f.event_time, f.received_at,
       (epoch_us(f.received_at) - epoch_us(f.event_time)) / 1e6 AS delay_seconds,
       coalesce(prior.before > f.event_time, false) AS out_of_order
FROM f JOIN prior USING (received_at)
"""


def announcement_gaps(arrivals: DataFrame, lines: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Every uri with lines or a finalize: whether it has lines and how many finalizes announce it."""
    landed = lines.groupBy("uri").agg(F.lit(True).alias("has_lines"))
    announced = finalize_events(arrivals, bucket).groupBy("uri").agg(F.count(F.lit(1)).alias("finalizes"))
    return landed.join(announced, "uri", "full").select(
        "uri",
        F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
        F.coalesce("finalizes", F.lit(0)).cast("bigint").alias("finalizes"),
    )


ANNOUNCEMENT_GAPS_SQL = f"""
WITH l AS (SELECT DISTINCT uri FROM rank_lines),
a AS (SELECT uri, count(*) AS finalizes FROM ({FINALIZES_SQL}) GROUP BY uri)
SELECT coalesce(l.uri, a.uri) AS uri, l.uri IS NOT NULL AS has_lines, coalesce(a.finalizes, 0) AS finalizes
FROM l FULL JOIN a ON l.uri = a.uri
"""


def landing_inventory(arrivals: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """The state of every object of ``bucket``: ``live``, ``archived`` or ``deleted``, with its size and last change.

    Only notifications of an object's largest generation decide, so deleting an
    older version leaves a rewritten object live. Every figure is a maximum:
    order, delays and repeated deliveries play no part. ``arrivals`` may be a
    stream; its state then is one row per object.
    """
    known = (F.col("data.bucket") == F.lit(bucket)) & F.col("data.name").isNotNull() & F.col("data.generation").isNotNull()
    # The later a state stands in this order, the more it outweighs the others.
    names, kind = ("live", "archived", "deleted"), F.col("context.event_type")
    state = F.when(kind == "object.delete", 2).when(kind == "object.archive", 1).otherwise(0)
    # With the generation in front, the largest of each pair belongs to the largest generation.
    newest = lambda value: F.max(F.struct(F.col("data.generation").alias("generation"), value.alias("value")))
    objects = arrivals.where(known).groupBy(object_uri(F.col("data.bucket"), F.col("data.name")).alias("uri")).agg(
        newest(state).alias("_state"), newest(F.col("data.size")).alias("_size"), newest(F.col("context.timestamp")).alias("_changed")
    )
    return objects.select(
        "uri", "_state.generation", F.get(F.array(*map(F.lit, names)), F.col("_state.value")).alias("state"),
        F.col("_size.value").alias("size"), F.col("_changed.value").alias("changed"),
    )


LANDING_INVENTORY_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, '{URI_SCHEME}' || data.bucket || '/' || data.name AS uri, data.generation AS generation,
                  context.event_type AS kind, data.size AS size, context.timestamp AS event_time
           FROM arrivals WHERE data.bucket = '{LANDING_BUCKET}' AND data.name IS NOT NULL AND data.generation IS NOT NULL),
n AS (SELECT * FROM e WHERE generation = (SELECT max(generation) FROM e o WHERE o.uri = e.uri))
SELECT uri, generation,
       CASE WHEN coalesce(bool_or(kind = 'object.delete'), false) THEN 'deleted'
            WHEN coalesce(bool_or(kind = 'object.archive'), false) THEN 'archived' ELSE 'live' END AS state,
       max(size) AS size, max(event_time) AS changed
FROM n GROUP BY uri, generation
"""


def notified_size_check(arrivals: DataFrame, rank_lines: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Per finalize, the object size it announced against the bytes of the file's landed lines.

    ``landed_bytes`` is the UTF-8 length of every line of the uri, as stored
    (a Windows line end included), plus one line feed per line; 0 when the
    uri has no lines. ``matches`` is false for a rewritten object's earlier
    version, a truncated delivery or an announced object that never landed.
    Sizes are aggregated per file first, so one small row per file meets one
    row per event.
    """
    sizes = rank_lines.groupBy("uri").agg(F.sum(F.octet_length("value") + F.lit(1)).alias("landed_bytes"))
    events = distinct_events(arrivals.where(is_finalize(bucket))).select(
        "event_id",
        object_uri(F.col("data.bucket"), F.col("data.name")).alias("uri"),
        F.col("data.generation").alias("generation"),
        F.col("data.size").alias("notified_bytes"),
    )
    joined = events.join(sizes, "uri", "left")
    landed = F.coalesce(F.col("landed_bytes"), F.lit(0)).cast("bigint")
    return joined.select(
        "event_id", "uri", "generation", "notified_bytes", landed.alias("landed_bytes"),
        F.coalesce(F.col("notified_bytes") == landed, F.lit(False)).alias("matches"),
    )


NOTIFIED_SIZE_CHECK_SQL = f"""
WITH f AS (SELECT DISTINCT event_id, '{URI_SCHEME}' || data.bucket || '/' || data.name AS uri,
                  data.generation AS generation, data.size AS notified_bytes
           FROM arrivals
           WHERE context.event_type = '{FINALIZE_EVENT}' AND data.bucket = '{LANDING_BUCKET}' AND data.name IS NOT NULL),
s AS (SELECT uri, sum(strlen(value) + 1) AS landed_bytes FROM rank_lines GROUP BY uri)
SELECT f.event_id, f.uri, f.generation, f.notified_bytes, coalesce(s.landed_bytes, 0)::BIGINT AS landed_bytes,
       coalesce(f.notified_bytes = coalesce(s.landed_bytes, 0), false) AS matches
FROM f LEFT JOIN s USING (uri)
"""


def good_bad_per_file(lines: DataFrame) -> DataFrame:
    """Good and bad record counts of every uri with lines (each file's line 1 is not a record).

    One pass over all lines: a header-only file gives a row of zeros.
    """
    checked = check_records(lines).select("uri", "line_no", "is_bad")
    record = F.col("line_no") != F.lit(1)
    return checked.groupBy("uri").agg(
        F.count(F.when(record & ~F.col("is_bad"), 1)).alias("good"),
        F.count(F.when(record & F.col("is_bad"), 1)).alias("bad"),
    )


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def daily_load_volume(arrivals: DataFrame, lines: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Per UTC event date: finalizes, and the good and bad records of the files they announce.

    Per-file counts are aggregated first (one row per file), so the join with
    the events moves one small row per file, never the lines.
    """
    per_file = good_bad_per_file(lines)
    events = finalize_events(arrivals, bucket)
    joined = events.join(per_file, "uri", "left")
    return joined.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("good"), F.lit(0)).cast("bigint").alias("good"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad"),
    )


DAILY_LOAD_VOLUME_SQL = f"""
WITH f AS ({FINALIZES_SQL}),
g AS (SELECT uri, count(*) FILTER (WHERE NOT is_bad) AS good, count(*) FILTER (WHERE is_bad) AS bad
      FROM ({CHECKED_RECORDS_SQL}) GROUP BY uri)
SELECT CAST(timezone('UTC', f.event_time) AS DATE) AS day, count(*) AS files,
       coalesce(sum(g.good), 0)::BIGINT AS good, coalesce(sum(g.bad), 0)::BIGINT AS bad
FROM f LEFT JOIN g USING (uri) GROUP BY day
"""


def key_share_by_day(arrivals: DataFrame, lines: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Per UTC event date and TLD: good records of the files announced that day, and their share.

    Counted as ``daily_load_volume`` counts files: every distinct finalize
    event counts its file's good records once, so a rewritten object counts
    again on its new date. ``share`` is ``records`` over all good records of
    that day. Good records are aggregated per (file, key) first, so the join
    with the events moves one row per file and key.
    """
    good = check_records(lines.where(F.col("line_no") != F.lit(1))).where(~F.col("is_bad"))
    per_key = good.groupBy("uri", "TLD").agg(F.count(F.lit(1)).alias("n"))
    events = finalize_events(arrivals, bucket).select("uri", utc_date(F.col("event_time")).alias("day"))
    daily = events.join(per_key, "uri").groupBy("day", "TLD").agg(F.sum("n").alias("records"))
    totals = daily.groupBy("day").agg(F.sum("records").alias("_total"))
    return daily.join(totals, "day").select(
        "day", "TLD", F.col("records").cast("bigint").alias("records"),
        (F.col("records") / F.col("_total")).cast("double").alias("share"),
    )


KEY_SHARE_BY_DAY_SQL = f"""
WITH f AS ({FINALIZES_SQL}),
k AS (SELECT uri, TLD, count(*) AS n FROM ({CHECKED_RECORDS_SQL}) WHERE NOT is_bad GROUP BY uri, TLD),
d AS (SELECT CAST(timezone('UTC', f.event_time) AS DATE) AS day, k.TLD, sum(k.n) AS records
      FROM f JOIN k USING (uri) GROUP BY ALL)
SELECT day, TLD, records::BIGINT AS records, (records / sum(records) OVER (PARTITION BY day))::DOUBLE AS share FROM d
"""
