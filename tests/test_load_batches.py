"""A stream batch that announces many files, drained once."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from test_loads import  LINES, numbered

from siteload.operators.parsing import check_records
from siteload.operators.relational import enrich_lookup
from siteload.plans import ingest
from siteload.schema import DESCRIPTION_FIELD, SITE_FIELDS

BUCKET = "objstore://rank-landing-01/"
NAMES = [f"f{i:02}.csv" for i in range(12)]


def writing_tasks(rows):
    """The numbers of the tasks that wrote the files of ``rows``, as Spark names them."""
    files = rows.select(F.regexp_extract(F.input_file_name(), r"/part-(\d+)-[^/]*$", 1).alias("task"))
    return {r["task"] for r in files.distinct().collect()}


def test_the_code_generated_for_a_written_line_is_small_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes for good, which takes several times as long."""
    lines = spark.createDataFrame(numbered(BUCKET + "f.csv", ["1,1,a.com,com"]), LINES).withColumn("part", F.col("uri"))
    lookup = F.broadcast(spark.createDataFrame([("com", "Commercial")], "key string, value string"))
    rows = ingest._good_and_bad(enrich_lookup(check_records(lines), lookup), SITE_FIELDS + [DESCRIPTION_FIELD], "part")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            rows.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) < 8000
