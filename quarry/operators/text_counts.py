"""Term counting, per-group top terms and word-cloud weights over token arrays.

Counting is ``explode`` plus a partial aggregation on ``(group, term)``, so a
very frequent term (``the``) is pre-summed in every task before the shuffle.
Top-k per group is ``row_number`` with a literal limit, which Spark executes
with a per-partition group limit ahead of the shuffle, so no task sorts a
whole group's vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def term_counts(df: DataFrame, groups: list[str], tokens: str, term: str = "term",
                count: str = "n") -> DataFrame:
    """Occurrences of every term per group; repeated rows and tokens all count."""
    exploded = df.select(*groups, F.explode(F.col(tokens)).alias(term))
    return exploded.groupBy(*groups, term).agg(F.count(F.lit(1)).alias(count))


def top_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                  rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (which must be a total order)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k).withColumn(
        rank, F.col(rank).cast("int"))


def top_terms(counts: DataFrame, groups: list[str], k: int, term: str = "term",
              count: str = "n", rank: str = "rank") -> DataFrame:
    """Most frequent ``k`` terms per group, ties by term in binary order."""
    return top_per_group(counts, groups, [F.col(count).desc(), F.col(term).asc()], k, rank)


def scaled_weights(top: DataFrame, groups: list[str], value: str, weight: str = "weight") -> DataFrame:
    """``value / max(value)`` within each group, so the largest weighs one.

    Applied to an already limited top-k table, so each group holds at most k rows.
    """
    w = Window.partitionBy(*groups)
    return top.withColumn(weight, F.col(value).cast("double") / F.max(value).over(w))
