"""Grouping short texts into topics by their words."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16  # places for terms; so many keep different terms apart, and bound the topics' size


def with_topics(texts: DataFrame, terms: str, topics: int = 10, seed: int = 42, attempts: int = 3) -> DataFrame:
    """Add ``topic`` to texts with an array of ``terms``: k-means by cosine over weighted term counts.

    Terms weigh more the fewer texts have them.  A term that every text has
    weighs nothing, and a text without any other has a NULL topic.  Of several
    runs from different starts the tightest is taken.  ``texts`` is read many
    times and should be stored.
    """
    total = texts.count()
    # No more terms than one text holds can stand in all texts.
    found = texts.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").count().where(F.col("count") == total)
    everywhere = F.array(*[F.lit(r.term) for r in found.collect()]).cast("array<string>")
    telling = texts.withColumn("_terms", F.filter(terms, lambda t: ~F.array_contains(everywhere, t)))
    some = telling.where(F.size("_terms") > 0)
    none = telling.where(F.coalesce(F.size("_terms"), F.lit(0)) <= 0).withColumn("topic", F.lit(None).cast("int")).drop("_terms")
    if some.isEmpty():
        return none
    weigh = Pipeline(stages=[HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=FEATURES), IDF(inputCol="_tf", outputCol="_idf"),
                             Normalizer(inputCol="_idf", outputCol="_vector")])
    vectors = weigh.fit(some).transform(some)
    runs = [KMeans(k=topics, distanceMeasure="cosine", featuresCol="_vector", predictionCol="topic", maxIter=40, seed=seed + i).fit(vectors)
            for i in range(attempts)]
    best = min(runs, key=lambda run: run.summary.trainingCost)
    return best.transform(vectors).drop("_terms", "_tf", "_idf", "_vector").unionByName(none)
