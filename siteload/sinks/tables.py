"""Table sinks.

A replaced table never shows a half-written state: each load writes a new
version folder and only then repoints the catalog table at it. A write that
fails leaves the table on its previous version. History tables (audit rows,
quarantined records) are append-only Parquet folders; appends that must be
idempotent skip ids the folder already holds.

Old versions are kept: the library removes only folders it made in the same
run (an unpublished version after a rejected load).
"""

import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def working_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the session's shared working root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{working_root(spark)}/siteload/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    What follows neither computes it again nor depends on the executors that
    did, and Spark knows its size in bytes when it plans a join with it.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` unless there is one; an empty one reads as a table without rows."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (an unpublished version)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(df_schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.fields)


def set_location(spark: SparkSession, table: str, location: str) -> None:
    """Let an existing table read the folder ``location``, whose rows have its schema."""
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION {_text(location)}")


def publish_version(spark: SparkSession, table: str, location: str, schema) -> DataFrame:
    """Point catalog table ``table`` at the complete folder ``location``.

    Creates the table when missing. With a changed schema, the new table is
    complete under another name before it takes the old one's place. The table
    is declared with ``schema``, so extra columns in the files are not read.
    """
    name = _quote(table)
    create = f"({_ddl(schema)}) USING parquet LOCATION {_text(location)}"
    if spark.catalog.tableExists(table):
        current = spark.table(table).schema
        if [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]:
            set_location(spark, table, location)
            spark.catalog.refreshTable(table)
            return spark.table(table)
        new = _quote(f"{table}_{uuid.uuid4().hex}")
        spark.sql(f"CREATE TABLE {new} {create}")
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        return spark.table(table)
    spark.sql(f"CREATE TABLE {name} {create}")
    return spark.table(table)


def version_location(spark: SparkSession, table: str) -> str | None:
    """The folder that ``table`` points at, or None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").first()["data_type"]


@contextmanager
def all_or_none(spark: SparkSession, *tables: str):
    """Put ``tables`` back on the versions they had before if anything in the block fails."""
    before = [(t, version_location(spark, t)) for t in tables]
    schemas = {t: spark.table(t).schema for t, location in before if location}
    try:
        yield
    except BaseException:
        for table, location in before:
            if location:
                publish_version(spark, table, location, schemas[table])
            else:
                spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
        raise


def replace_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace all rows of ``table`` by ``df``, creating the table when missing.

    ``df`` is written to a new version folder under ``root``; the table is
    repointed only after the write completed, so a failed write keeps the old
    rows readable and complete.
    """
    location = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    df.write.parquet(location)
    return publish_version(spark, table, location, df.schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a history folder; earlier rows are never changed."""
    df.write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a history folder, or an empty frame of ``schema`` when nothing was appended yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def path_exists_or_empty(spark: SparkSession, path: str, schema) -> None:
    """Make sure ``path`` holds a readable Parquet folder; write an empty one of ``schema`` if missing."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
