"""Deleting rows together with everything that refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

Reference = tuple[str, str, str]  # child table, referring column, parent table


def cascading_keys(tables: dict[str, DataFrame], references: list[Reference], first: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys (column ``id``) of all rows that go when the ``first`` ones go, for each table that loses any.

    A table's key is its first column, and a reference names that key.  Keys
    found in one step are looked up in the referring tables in the next, until
    a step finds none, so chains and circles of references of any length end.
    A NULL reference, or one to a row that wasn't there, deletes nothing.
    """
    if first:
        checkpoint_root(next(iter(first.values())).sparkSession)
    latest = {name: keys.toDF("id").dropna().distinct().checkpoint() for name, keys in first.items()}
    gone = latest
    while latest:
        steps: dict[str, list[DataFrame]] = {}
        for child, column, parent in references:
            if parent in latest:
                rows = tables[child]
                hit = rows.join(latest[parent], F.col(column) == F.col("id"), "left_semi")
                steps.setdefault(child, []).append(hit.select(F.col(rows.columns[0]).alias("id")))
        latest = {}
        for child, hits in steps.items():
            new = reduce(DataFrame.union, hits).distinct()
            if child in gone:
                new = new.join(gone[child], "id", "left_anti")
            new = new.checkpoint()
            if not new.isEmpty():
                latest[child] = new
        gone = {**gone, **{child: gone[child].union(new) if child in gone else new for child, new in latest.items()}}
    return {name: keys for name, keys in gone.items() if not keys.isEmpty()}


def without_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The table less the rows whose first column is among ``keys``."""
    return table.join(keys, F.col(table.columns[0]) == F.col("id"), "left_anti")
