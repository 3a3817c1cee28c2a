"""Naive Bayes over word counts, cross-validated from one set of counts.

The words of each fold are counted once.  A fold's model is the total less the
fold's own counts, so fifteen folds cost no more passes than one.  Models stay
distributed tables of (fold, word); rows meet them by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 2**32  # logarithms are summed as integers, so the order of words can't change a result


def fold_of(key: Column, folds: int, seed: int) -> Column:
    """A random fold from 0 for every key; equal keys share one."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int")


def scaled_log(value: Column) -> Column:
    return F.round(F.ln(value) * SCALE).cast("bigint")


def fold_models(rows: DataFrame, labels: list[int]) -> tuple[DataFrame, DataFrame]:
    """Per (fold, word) and per fold: scaled logarithms ``w0, w1, ...`` and ``p0, p1, ...``, one for each label.

    A word adds ``log(count + 1)``, every word of a text takes away
    ``log(words + distinct words)``, the label's own share comes on top.
    """
    places = range(len(labels))
    words = (rows.select("fold", "label", F.explode("tokens").alias("word")).groupBy("fold", "word")
             .agg(*[F.count_if(F.col("label") == label).alias(f"c{i}") for i, label in enumerate(labels)]))
    totals = words.groupBy("word").agg(*[F.sum(f"c{i}").alias(f"t{i}") for i in places], F.count("*").alias("folds"))
    both = words.join(totals, "word")
    weights = both.select("fold", "word", *[scaled_log(F.col(f"t{i}") - F.col(f"c{i}") + 1).alias(f"w{i}") for i in places])

    own = both.groupBy("fold").agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in places], F.count_if(F.col("folds") == 1).alias("alone"))
    texts = rows.groupBy("fold").agg(*[F.count_if(F.col("label") == label).alias(f"d{i}") for i, label in enumerate(labels)])
    every = totals.agg(*[F.coalesce(F.sum(f"t{i}"), F.lit(0)).alias(f"t{i}") for i in places], F.count("*").alias("distinct"))
    sizes = texts.agg(*[F.sum(f"d{i}").alias(f"e{i}") for i in places])
    known = texts.join(own, "fold", "left").crossJoin(F.broadcast(every)).crossJoin(F.broadcast(sizes))  # one row each
    distinct = F.col("distinct") - F.coalesce("alone", F.lit(0))
    priors = []
    for i in places:
        outside = F.col(f"e{i}") - F.col(f"d{i}")
        tokens = F.col(f"t{i}") - F.coalesce(f"c{i}", F.lit(0)) + distinct
        priors += [scaled_log(F.when(outside > 0, outside)).alias(f"p{i}"), scaled_log(F.greatest(tokens, F.lit(1))).alias(f"n{i}")]
    return weights, known.select("fold", *priors)


def cross_validated(rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``fold, label, tokens``: the label that a model of the other folds gives.

    It is NULL where the other folds have no rows.  Labels are few (sentiments,
    say) and reach the driver; rows without words get the most frequent label.
    ``rows`` is read several times and should be stored.
    """
    labels = sorted(r[0] for r in rows.select("label").distinct().collect() if r[0] is not None)
    if not labels:
        return rows.withColumn("prediction", F.lit(None).cast("int"))
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    weights, priors = fold_models(numbered, labels)
    places = range(len(labels))
    found = (numbered.select("_row", "fold", F.explode("tokens").alias("word")).join(weights, ["fold", "word"])
             .groupBy("_row").agg(F.count("*").alias("_words"), *[F.sum(f"w{i}").alias(f"w{i}") for i in places]))
    scores = [F.struct((F.col(f"p{i}") + F.coalesce(f"w{i}", F.lit(0)) - F.coalesce("_words", F.lit(0)) * F.col(f"n{i}")).alias("score"),
                       F.lit(label).alias("label")) for i, label in enumerate(labels)]
    best = F.array_max(F.array(*scores))  # a null score is the smallest
    joined = numbered.join(found, "_row", "left").join(F.broadcast(priors), "fold")  # one row for each fold
    return joined.select(*rows.columns, F.when(best.score.isNotNull(), best.label).alias("prediction"))
