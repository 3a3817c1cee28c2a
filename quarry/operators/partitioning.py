"""Parallelism guard for CPU-heavy per-row stages.

Large inputs arrive in many file splits, so a per-row stage (HTML parsing,
regex cleaning) already runs in many tasks.  A small file with a single row
group arrives as one split, and the whole stage would run in one task.  This
guard spreads such inputs round-robin over the session's default parallelism;
inputs that already have that many partitions pass through untouched, so
nothing is shuffled at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
