"""Tables that an operator keeps between its steps, in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder that the driver and every executor reach."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder there that all executors share")
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once and read them back: later steps survive lost executors and see the same rows."""
    path = shared_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
