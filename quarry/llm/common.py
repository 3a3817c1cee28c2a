"""Small pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.operators.partitioning import ensure_parallelism

SLICE_BYTES = 4_000_000
RESULT_ROWS = 4_096


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the rows that models never learn from (by CRC-32 of the id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype="int64") // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, column: str, added: str,
              prepare: Callable[[], Callable[[list[str]], tuple]]) -> DataFrame:
    """Replace a text column by the columns ``added`` (DDL) that Python computes from it.

    ``prepare`` runs once in a task and returns a function from a list of
    texts (nulls as empty ones) to one list or array for each added column.
    The other columns pass through as they are, nulls and large ids included.
    """
    kept = [c for c in df.columns if c != column]
    new = StructType.fromDDL(added)
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    arrow = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for rows in slices(batches, column):
            values = compute([t or "" for t in rows.column(column).to_pylist()])
            arrays = [rows.column(c).cast(arrow.field(c).type) for c in kept]
            arrays += [pa.array(v, arrow.field(f.name).type) for v, f in zip(values, new.fields)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return ensure_parallelism(df).mapInArrow(work, schema)


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, drawn by the hash of ``key``: the same rows each time, from all of the table."""
    total = rows.count()
    if total > max_rows:
        cut = int(-(2**63) + max_rows / total * 2**64)
        rows = rows.where(F.xxhash64(key) < F.lit(cut))
    return rows.limit(max_rows)


def map_runs(df: DataFrame, key: list[str], order: list[str], result: str,
             work: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Give the rows of each key, in order, to ``work`` and return the rows (DDL ``result``) that it yields.

    Rows come from Spark's sort one after another, as tuples of all columns, so
    a task holds no more of a key than ``work`` keeps.
    """
    arrow = to_arrow_schema(StructType.fromDDL(result))
    width = len(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = (new for _, group in groupby(rows, lambda row: row[:width]) for new in work(group))
        while part := list(islice(found, RESULT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*part), arrow)], schema=arrow)

    keyed = df.select(*key, *(c for c in df.columns if c not in key))
    return keyed.repartition(*key).sortWithinPartitions(*key, *order).mapInArrow(run, result)
