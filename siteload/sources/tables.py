"""Readers for the Parquet tables of a tables folder (one ``NAME.parquet`` per table)."""

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = None) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream.

    The table may be one file or a folder of part files; the braces let the
    same path pattern name either, and new part files are picked up.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}}}.parquet")
