"""Table changes (INSERT, UPDATE, DELETE, CREATE TABLE AS) on Parquet tables.

Parquet tables have no transactions, so a change never touches stored files.
It writes new ones, and only then points the table's catalog view at them.  An
insert writes just its new rows.  Readers of the old version are unaffected,
and a failed write leaves the old version current.  One writer per table is
assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.ordering import global_row_number


def with_next_ids(existing: DataFrame, new_rows: DataFrame, id_col: str,
                  order: list[Column]) -> DataFrame:
    """Give ``new_rows`` ids ``m+1, m+2, ...`` in ``order``, ``m`` the largest existing id.

    Row numbers come from a distributed global numbering, so a large insert
    does not pass through one task.
    """
    m = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("m")).scalar()
    numbered = global_row_number(new_rows, order, name="_rn")
    return numbered.withColumn(id_col, m + F.col("_rn")).drop("_rn")


def with_literal_ids(existing: DataFrame, new_rows: DataFrame, id_col: str,
                     seq_col: str) -> DataFrame:
    """Ids for a handful of literal rows: ``m + seq`` where ``seq`` is 1, 2, 3, ..."""
    m = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("m")).scalar()
    return new_rows.withColumn(id_col, m + F.col(seq_col).cast("long")).drop(seq_col)


def update_where(table: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE t SET c = v WHERE p``: every SET sees the old row; NULL conditions change nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return table.select(*[
        (F.when(hit, assignments[c].cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
         if c in assignments else F.col(c))
        for c in table.columns])


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows where ``p`` is true go; NULL keeps the row."""
    return table.filter(~F.coalesce(condition, F.lit(False)))


class VersionedTable:
    """A table whose versions are lists of Parquet folders, with a catalog view on the current one.

    ``append`` writes the new rows alone and adds their folder to the list;
    ``replace`` writes the whole table to a single new folder.  The list of each
    version is stored below ``root``, so a later session can :meth:`open` the table.
    Folders are never changed, and readers of an older version keep it.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, folders: list[str], version: int = 0):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self.version = version
        self._show(folders, spark.read.parquet(*folders).schema)

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str) -> VersionedTable:
        """The latest version stored below ``root``."""
        lists = spark.read.json(f"{root.rstrip('/')}/versions/*")
        version = lists.agg(F.max("version")).first()[0]
        rows = lists.where(F.col("version") == version).orderBy("place").collect()
        return cls(spark, name, root, [row.folder for row in rows], version)

    def _show(self, folders: list[str], schema: StructType) -> None:
        self.folders = folders
        self.current = self.spark.read.schema(schema).parquet(*folders)
        self.current.createOrReplaceTempView(self.name)

    def read(self) -> DataFrame:
        """The current version (held directly, so another job re-pointing the view cannot swap it)."""
        return self.current

    def _store(self, rows: DataFrame, kept: list[str]) -> DataFrame:
        version, schema = self.version + 1, self.current.schema
        folder = f"{self.root}/rows/{version:06d}"
        rows.write.mode("errorifexists").parquet(folder)
        folders = [*kept, folder]
        names = self.spark.createDataFrame([(version, i, f) for i, f in enumerate(folders)], "version int, place int, folder string")
        names.coalesce(1).write.json(f"{self.root}/versions/{version:06d}")
        self.version = version
        self._show(folders, schema)
        return self.current

    def append(self, new_rows: DataFrame) -> DataFrame:
        """``INSERT``: add rows by column name; columns that they lack are NULL.  Nothing stored is written again."""
        known = set(new_rows.columns)
        return self._store(new_rows.select(*[
            (F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.current.schema]), self.folders)

    def replace(self, new_table: DataFrame) -> DataFrame:
        """``UPDATE`` or ``DELETE``: store the whole changed table."""
        return self._store(new_table, [])


def create_table_as(spark: SparkSession, database: str, location: str, table: str,
                    source: DataFrame) -> DataFrame:
    """``CREATE TABLE db.table AS SELECT``; fails, changing nothing, if the table exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    source.createOrReplaceTempView("_create_table_source")
    spark.sql(f"CREATE TABLE {database}.{table} USING parquet AS SELECT * FROM _create_table_source")
    return spark.table(f"{database}.{table}")
