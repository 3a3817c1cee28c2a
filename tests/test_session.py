"""Shared work folders and the parallelism guard."""

from __future__ import annotations

from quarry.operators.partitioning import ensure_parallelism
from quarry.session import checkpoint_root, work_dir


def test_work_dirs_are_unique_and_below_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_small_inputs_are_spread_and_wide_ones_untouched(spark):
    one = spark.range(100).coalesce(1)
    spread = ensure_parallelism(one, 4)
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 100
    wide = spark.range(100).repartition(6)
    assert ensure_parallelism(wide, 4) is wide
