"""CSV and JSON readers and writers with round-trip-safe options.

Defaults of Spark's text formats lose information: the CSV writer trims
spaces and the JSON writer drops NULL fields.  These helpers set the options
that keep a write followed by a read equal to the input: quotes doubled
(``escape='"'``), spaces kept, NULL distinct from empty text, NULL fields
written as ``null``.  Writes replace the target folder; output is split into
part files, one per task.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# On read, an unquoted empty field is NULL and a quoted "" is the empty string.
# The reader maps both to its nullValue when that is "", so nullValue is set to
# a control character that text never holds; unquoted empty fields still
# come back as NULL.
NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, header: bool = True, encoding: str = "UTF-8",
              mode: str = "overwrite", date_format: str = "yyyy-MM-dd",
              partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV part files under ``path``, replacing its content by default.

    ``partition_by`` columns become ``name=value`` sub-folders (one per device, say).
    """
    writer = (df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
              .option("header", str(header).lower()).option("encoding", encoding)
              .option("dateFormat", date_format))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             header: bool = True, encoding: str = "UTF-8", multi_line: bool = False,
             infer_schema: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any RFC-4180 CSV) with a fixed schema.

    ``encoding`` takes Java charset names (``ISO-8859-1`` for Latin-1).  With
    ``multi_line`` quoted fields may hold line breaks; a UTF-8 byte-order mark
    at the start of a file is skipped by the reader.
    """
    reader = (spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower())
              .option("encoding", encoding).option("multiLine", str(multi_line).lower()))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All files below ``path``, sub-folders included."""
    return spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()


def csv_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in a file's first line, without a byte-order mark; none for an empty file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()


def read_csv_by_name(spark: SparkSession, files: list[str], schema: str) -> DataFrame:
    """Read CSV files, each by its own header, into the columns of ``schema`` (DDL).

    Spark itself matches columns by position and looks at one header only.
    Here files with the same header are read together.  A column that a file
    lacks is NULL for its rows, and columns outside ``schema`` are ignored.
    """
    wanted = StructType.fromDDL(schema)
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in files:
        if header := csv_header(spark, file):
            groups[header].append(file)
    frames = [spark.createDataFrame([], wanted)]
    for header, same in groups.items():
        texts = read_csv(spark, same, StructType([StructField(name, StringType()) for name in header]), multi_line=True)
        frames.append(texts.select(*[(F.col(f"`{f.name}`") if f.name in header else F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in wanted]))
    return reduce(DataFrame.unionByName, frames)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines records, NULL fields kept as ``null``, non-ASCII text unescaped."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str,
              multi_line: bool = False) -> DataFrame:
    """Read JSON Lines (or, with ``multi_line``, JSON arrays of records) with a fixed schema."""
    return (spark.read.schema(schema).option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").json(path))
