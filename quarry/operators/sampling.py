"""Exact-size, repeatable sampling without replacement, per group.

Each row gets a pseudo-random key ``u`` in [0, 1) from a seeded hash of a
unique row identity; the sample of a group is its ``n`` rows with the smallest
keys, which is a uniform draw without replacement, and the same seed always
gives the same rows however the input is partitioned.

Ranking a whole group would sort it in one task.  Instead the group sizes
``N`` are counted first, rows are pre-filtered with ``u < (n + margin) / N``
(about ``n`` plus a few standard deviations survive), and only the survivors
are ranked.  If a group ever keeps fewer than ``n`` survivors the margin is
widened and that draw repeated, so the size is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def hash_unit(seed: int, ids: list[Column]) -> Column:
    """A repeatable pseudo-random double in [0, 1) from the seed and row identity."""
    h = F.xxhash64(F.lit(seed).cast("long"), *ids)
    return h.bitwiseAND(F.lit(_MANTISSA).cast("long")).cast("double") / F.lit(float(1 << 53))


def exact_sample(df: DataFrame, group: str, ids: list[str], n: int, seed: int = 42,
                 sigmas: float = 8.0, sizes: DataFrame | None = None) -> DataFrame:
    """``min(n, N)`` rows of every group, uniformly without replacement.

    ``ids`` must identify a row uniquely within the input.  Group sizes (one
    row per group, ``group, _N``) may be passed in when already known, saving
    a pass.  Sizes and the sample (at most ``n`` rows per group) are
    checkpointed to the shared folder, so the size check reads them back
    instead of recomputing the draw.
    """
    keyed = df.withColumn("_u", hash_unit(seed, [F.col(c) for c in ids]))
    if sizes is None:
        sizes = keyed.groupBy(group).agg(F.count(F.lit(1)).alias("_N"))
    sizes = sizes.select(group, F.col("_N").cast("long").alias("_N")).checkpoint(eager=True)
    factor = 1.0
    while True:
        margin = factor * (sigmas * math.sqrt(n) + 64)
        cut = F.least(F.lit(1.0), (F.lit(float(n)) + F.lit(margin)) / F.col("_N").cast("double"))
        survivors = keyed.join(F.broadcast(sizes), group).filter(F.col("_u") < cut)
        w = Window.partitionBy(group).orderBy(F.col("_u"), *[F.col(c) for c in ids])
        sample = (survivors.withColumn("_rn", F.row_number().over(w))
                  .filter(F.col("_rn") <= n)
                  .checkpoint(eager=True))
        got = sample.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
        short = (sizes.join(got, group, "left")
                 .filter(F.coalesce(F.col("_k"), F.lit(0)) < F.least(F.col("_N"), F.lit(n)))
                 .limit(1).count())
        if short == 0:
            return sample.drop("_u", "_N", "_rn")
        factor *= 4.0
