"""Parquet table loading for a folder of tables.

A dataset folder holds one ``<name>.parquet`` per table.  Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown available to
every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` from the dataset folder ``base_dir``.

    With ``schema`` (a DDL string) the named columns are read with fixed types
    instead of the types stored in the files; other columns are not read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def register_tables(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose tables as temporary views, for jobs written in SQL."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading table ``name`` as a file stream.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is streamed from the dataset folder with a
    filter on its file name (a file stream needs a folder to watch).
    """
    path = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return base_dir.rstrip("/"), f"{name}.parquet"
