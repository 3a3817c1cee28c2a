"""Distinctive terms of each group against the rest: log-odds with an informative Dirichlet prior.

For a term with count ``y_i`` in group ``i`` and ``y_j`` in all other rows,
and group totals ``n_i`` and ``n_j``::

    a = alpha0 * (y_i + y_j) / (n_i + n_j)
    d = ln((y_i + a) / (n_i + alpha0 - y_i - a)) - ln((y_j + a) / (n_j + alpha0 - y_j - a))
    z = d / sqrt(1 / (y_i + a) + 1 / (y_j + a))

(Monroe, Colaresi and Quinn, 2008.)  Only one ``(group, term)`` count table is
built; "the rest" is the term's total minus the group's count, so the corpus
is counted once however many groups there are.  A term absent from a group
has ``z <= 0``, so observed pairs suffice for any ``z_min >= 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.text_counts import scaled_weights, top_per_group


def _safe_ln(v):
    """Natural log, NULL for non-positive or NULL input (never an error)."""
    return F.when(v > 0, F.log(v))


def log_odds_scores(counts: DataFrame, groups: list[str], term: str = "term", count: str = "n",
                    alpha0: float = 200.0) -> DataFrame:
    """``z`` for every observed ``(group, term)``; NULL where the formula is undefined.

    Output: ``*groups, term, count_group, count_rest, z``.  The term and group
    total tables are small aggregates of the count table.
    """
    term_totals = counts.groupBy(term).agg(F.sum(count).alias("_y"))
    # One row per group; the grand total is a window over that small table,
    # which keeps the whole computation in one plan.
    group_totals = (counts.groupBy(*groups).agg(F.sum(count).alias("_ni"))
                    .withColumn("_grand", F.sum("_ni").over(Window.partitionBy())))
    grand = F.col("_grand")
    x = counts.join(term_totals, term).join(group_totals, groups)
    y_i = F.col(count).cast("double")
    y_j = (F.col("_y") - F.col(count)).cast("double")
    n_i = F.col("_ni").cast("double")
    n_j = (grand - F.col("_ni")).cast("double")
    a = F.try_divide(F.lit(alpha0) * F.col("_y").cast("double"), grand.cast("double"))
    rate_i = F.try_divide(y_i + a, n_i + F.lit(alpha0) - y_i - a)
    rate_j = F.try_divide(y_j + a, n_j + F.lit(alpha0) - y_j - a)
    d = _safe_ln(rate_i) - _safe_ln(rate_j)
    var = F.try_divide(F.lit(1.0), y_i + a) + F.try_divide(F.lit(1.0), y_j + a)
    z = F.when(var > 0, F.try_divide(d, F.sqrt(var)))
    return x.select(*groups, term, F.col(count).cast("long").alias("count_group"),
                    (F.col("_y") - F.col(count)).cast("long").alias("count_rest"), z.alias("z"))


def top_keywords(scores: DataFrame, groups: list[str], z_min: float = 1.96, top: int = 100,
                 term: str = "term") -> DataFrame:
    """Terms with ``z > z_min`` (strict, one-sided), the ``top`` largest per group, ranked from 1."""
    kept = scores.filter(F.col("z").isNotNull() & (F.col("z") > z_min))
    return top_per_group(kept, groups, [F.col("z").desc(), F.col(term).asc()], top)


def keyword_weights(keywords: DataFrame, groups: list[str]) -> DataFrame:
    """Relative cloud weights: each group's scores divided by its largest score."""
    return scaled_weights(keywords, groups, "z")
