"""siteload: ingest and summarise landed ranking files with Spark.

The library turns lines of delimited text files into typed, validated and
enriched records, counts them per key while leaving out a deny list, replaces
the published tables atomically and keeps an audit row per load, either as a
batch job or as a Structured Streaming job driven by storage notifications.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own column expressions, so Catalyst can prune, push down and fuse the work.
"""

__version__ = "0.1.0"
