"""Notification reports on small notification rows built here (bucket and object names are made up)."""

import datetime
import random

from siteload.plans import notifications

ARRIVALS = (
    "event_id string, received_at timestamp, "
    "context struct<event_type:string,timestamp:timestamp,resource:string>, "
    "data struct<bucket:string,name:string,size:bigint,content_type:string,generation:bigint,time_created:timestamp>"
)


def finalize(event_id, received, event_time, name="f.csv"):
    return (event_id, received, ("object.finalize", event_time, None), ("rank-landing-01", name, 1, None, 1, event_time))


def test_out_of_order_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    base = datetime.datetime(2026, 2, 1)
    rows = []
    for i in range(300):
        received = base + datetime.timedelta(seconds=rng.randrange(120))
        rows.append(finalize(str(i), received, received - datetime.timedelta(seconds=rng.randrange(600))))
    rows += rows[:20]
    df = spark.createDataFrame(rows, ARRIVALS)
    delays = notifications.notification_delays(df, ranges=40)
    got = {r["event_id"]: r["out_of_order"] for r in delays.collect()}
    distinct = {r[0]: r for r in rows}.values()
    expected = {
        r[0]: any(o[1] < r[1] and o[2][1] > r[2][1] for o in distinct) for r in distinct
    }
    assert got == expected
    assert any(expected.values()) and not all(expected.values())


def test_ranges_grow_with_the_values_and_keep_equal_ones_together(spark):
    from siteload.operators.relational import in_ranges

    rng = random.Random(3)
    values = [rng.randrange(50) for _ in range(500)] + [7] * 200
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    ranges = {}
    for r in in_ranges(df, "v", ranges=30).collect():
        ranges.setdefault(r["v"], []).append(r["_range"])
    assert sum(map(len, ranges.values())) == len(values)
    assert all(len(set(b)) == 1 for b in ranges.values())
    ordered = [ranges[v][0] for v in sorted(ranges)]
    assert ordered == sorted(ordered) and len(set(ordered)) > 10


def test_redelivered_and_ignored_notifications(spark):
    at = datetime.datetime(2026, 2, 1, 9)
    rows = [
        finalize("1", at, at),
        finalize("1", at, at),
        ("2", at, ("object.delete", at, None), ("rank-landing-01", "f.csv", 1, None, 1, at)),
        ("3", at, ("object.finalize", at, None), ("rank-landing-qa", "f.csv", 1, None, 1, at)),
        ("4", at, ("object.finalize", at, None), ("rank-landing-01", None, None, None, None, None)),
    ]
    df = spark.createDataFrame(rows, ARRIVALS)
    again = notifications.redelivered_notifications(df).collect()
    assert [(r["event_id"], r["deliveries"]) for r in again] == [("1", 2)]
    ignored = {(r["event_type"], r["bucket"], r["name_missing"]): r["events"] for r in notifications.ignored_notifications(df).collect()}
    assert ignored == {
        ("object.delete", "rank-landing-01", False): 1,
        ("object.finalize", "rank-landing-qa", False): 1,
        ("object.finalize", "rank-landing-01", True): 1,
    }
