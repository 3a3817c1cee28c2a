"""Distributed ordering operators against plain sorting, across many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number, leading_percent, smallest_by_key


def test_global_row_number_matches_sort(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None, "c"]), rng.randint(0, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(7)
    order = [F.col("g").asc_nulls_first(), F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["pos"] for r in global_row_number(df, order).collect()}
    want_order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", -r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want_order)}


def test_global_row_number_empty(spark):
    df = spark.createDataFrame([], "id int")
    assert global_row_number(df, [F.col("id")]).count() == 0


def test_smallest_by_key_exact_for_many_k(spark):
    rng = random.Random(9)
    ids = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(5)
    ordered = sorted(ids)
    for k in (0, 1, 17, 2500, 4999, 5000, 7000):
        got = sorted(r[0] for r in smallest_by_key(df, "k", k, accuracy=50).collect())
        assert got == ordered[:k]


def test_leading_percent_float(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "k")
    assert leading_percent(df, "k", 33.3).count() == 4
