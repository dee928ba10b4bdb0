"""Turn raw documents into packed training sequences, one stage after another.

Each stage is written as Parquet before the next one reads it, so a failed run can be taken up at the last stage that
ended, and no stage computes an earlier one again.
"""

from pyspark.sql import DataFrame, SparkSession

from siteload.llm import queries
from siteload.llm.scratch import keep

STAGES = [
    ("quality classifier", queries.keep_good),
    ("quality rules", queries.keep_by_rules),
    ("near duplicates", queries.keep_one_of_each),
    ("secret scan", queries.hide_secrets),
    ("best-fit packing", queries.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
