"""Ordered operators that stay distributed: global row numbers and leading fractions.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row into one
task.  These operators reach the same results with a range-partitioned sort
plus per-partition counts (a few numbers per partition reach the driver), or
with quantile cut-offs refined by exact counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Number all rows from 1 in ``order`` without collecting them into one task.

    The rows are range-partitioned and sorted; ``monotonically_increasing_id``
    then holds (partition, index in partition).  Partition sizes are counted
    (one small row per partition), turned into offsets and joined back.  The
    sorted data is checkpointed to the shared folder so both passes see the
    same partitioning.  ``order`` must be a total order for repeatable numbers.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sorted((r["_part"], r["_n"]) for r in counts.collect())
    offsets, running = [], 0
    for p, n in sizes:
        offsets.append((p, running))
        running += n
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _off long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1).cast("long"))
    numbered = (ordered.withColumn("_part", part)
                .join(F.broadcast(off_df), "_part")
                .withColumn(name, local + F.col("_off") + F.lit(1)))
    return numbered.drop("_mid", "_part", "_off")


def smallest_by_key(df: DataFrame, key: str, k: Column | int, accuracy: int = 100_000,
                    n: int | None = None) -> DataFrame:
    """Rows whose unique ``key`` is among the ``k`` smallest, as ``ORDER BY key LIMIT k``.

    ``LIMIT k`` with a large ``k`` gathers ``k`` rows in one task.  Instead an
    approximate quantile gives a cut-off near rank ``k``; an exact count below
    it tells how far off it is, and only that gap (about ``n / accuracy`` rows)
    is resolved with a small ordered limit.  The result is a filter, so the
    returned rows stay spread over the input's partitions.  ``key`` must be
    unique and non-NULL; ``n``, its row count, may be passed when known.
    """
    keys = df.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
    if n is None:
        n = keys.count()
    k = int(k)
    if k <= 0:
        return df.limit(0)
    if k >= n:
        return df
    q = min(1.0, k / n)
    guess = keys.agg(F.percentile_approx("_k", q, accuracy).alias("c")).collect()[0]["c"]
    below = keys.filter(F.col("_k") <= F.lit(guess)).count()
    if below > k:
        gap = below - k
        drop = (keys.filter(F.col("_k") <= F.lit(guess)).orderBy(F.col("_k").desc())
                .limit(gap).agg(F.min("_k").alias("m")).collect()[0]["m"])
        return df.filter(F.col(key) < F.lit(drop))
    if below < k:
        gap = k - below
        cutoff = (keys.filter(F.col("_k") > F.lit(guess)).orderBy("_k")
                  .limit(gap).agg(F.max("_k").alias("m")).collect()[0]["m"])
        return df.filter(F.col(key) <= F.lit(cutoff))
    return df.filter(F.col(key) <= F.lit(guess))


def leading_percent(df: DataFrame, key: str, percent: float) -> DataFrame:
    """``TOP p PERCENT`` by unique ``key``: the ``ceil(n * p / 100)`` smallest keys."""
    n = df.count()
    if isinstance(percent, int):
        k = (n * percent + 99) // 100
    else:
        k = math.ceil(n * percent / 100)
    return smallest_by_key(df, key, k, n=n)
