"""Functional dependencies and candidate keys of a table.

A set of columns determines another column exactly when adding that column to
the set gives no more different combinations.  So only numbers of distinct
combinations are needed.  The search goes up level by level, from the empty set
to larger ones, and counts all sets of a level in one pass over the table.
What follows from a smaller set is never looked at: neither supersets of a
determinant nor, in the counts, supersets of a key.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


class Dependency(NamedTuple):
    determinant: tuple[str, ...]
    dependent: str
    is_key: bool


def distinct_combinations(rows: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """Number of different combinations for each set of columns; NULLs agree with each other, and so do NaNs."""
    if not sets:
        return {}
    numbered = list(enumerate(sets))
    columns = [F.when(F.col("set").isin([i for i, s in numbered if c in s] or [-1]), F.col(f"`{c}`")).alias(f"c{k}")
               for k, c in enumerate(rows.columns)]
    each = rows.withColumn("set", F.explode(F.array(*[F.lit(i) for i, _ in numbered]))).select("set", *columns).distinct()
    found = {r["set"]: r["count"] for r in each.groupBy("set").count().collect()}
    return {s: found.get(i, 0) for i, s in numbered}


def minimal_dependencies(table: DataFrame) -> tuple[list[Dependency], list[tuple[str, ...]]]:
    """All minimal dependencies of a table, and its candidate keys; columns stand in table order.

    Repeated rows change nothing.  In an empty table the empty set determines
    every column.  Results are at most as many as sets of columns, so they are lists.
    """
    checkpoint_root(table.sparkSession)
    names = tuple(table.columns)
    rows = table.distinct().checkpoint()
    total = rows.count()
    sizes = {(): min(total, 1), names: total}
    determinants: dict[str, list[set[str]]] = {c: [] for c in names}
    keys: list[tuple[str, ...]] = []
    found = []
    for length in range(len(names) + 1):
        level = [s for s in combinations(names, length) if not any(set(k) <= set(s) for k in keys)]
        open_pairs = [(s, c) for s in level for c in names if c not in s and not any(d <= set(s) for d in determinants[c])]
        larger = {(s, c): tuple(n for n in names if n in s or n == c) for s, c in open_pairs}
        sizes |= distinct_combinations(rows, sorted({*level, *larger.values()} - sizes.keys()))
        level_keys = [s for s in level if sizes[s] == total]
        for s, c in open_pairs:
            if sizes[s] == sizes[larger[s, c]]:
                determinants[c].append(set(s))
                found.append(Dependency(s, c, s in level_keys))
        keys += level_keys
    return found, keys
