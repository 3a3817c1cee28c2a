"""Car profiling jobs against DuckDB, plus the laws of the approximate statistics."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.regression import least_squares
from quarry.plans import cars
from tests.compare import assert_same, duckdb_rows

CASES = [
    (cars.car_describe_grouped, cars.CAR_DESCRIBE_GROUPED_SQL),
    (cars.car_shape, cars.CAR_SHAPE_SQL),
    (cars.car_columns, cars.CAR_COLUMNS_SQL),
    (cars.car_distinct_counts, cars.CAR_DISTINCT_COUNTS_SQL),
    (cars.car_describe, cars.CAR_DESCRIBE_SQL),
    (cars.car_group_size, cars.CAR_GROUP_SIZE_SQL),
    (cars.car_crosstab, cars.CAR_CROSSTAB_SQL),
    (cars.car_pivot_size, cars.CAR_PIVOT_SIZE_SQL),
    (cars.car_correlation, cars.CAR_CORRELATION_SQL),
    (cars.car_histogram, cars.CAR_HISTOGRAM_SQL),
    (cars.car_scatter, cars.CAR_SCATTER_SQL),
    (cars.car_stats_by_transmission, cars.CAR_STATS_BY_TRANSMISSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data), data, sql)


def test_describe_approx_laws(spark, sf001):
    exact = {r["column"]: r for r in cars.car_describe(spark, sf001).collect()}
    approx = {r["column"]: r for r in cars.car_describe_approx(spark, sf001).collect()}
    for col in cars.NUMERIC:
        e, a = exact[col], approx[col]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)
        _, vals = duckdb_rows(sf001, f"SELECT {cars._present_sql(col)} AS v FROM cars "
                                     f"WHERE {cars._present_sql(col)} IS NOT NULL ORDER BY v")
        values = [v[0] for v in vals]
        n = len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            target = q * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == a[name]]
            assert ranks, (col, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_describe_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    from quarry.operators.profiling import describe
    r = describe(df, ["v"]).collect()[0]
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_constant_and_empty_columns(spark):
    from quarry.operators.profiling import correlation, describe, histogram
    df = spark.createDataFrame([(1.0, None, 2.0), (1.0, None, 3.0), (float("nan"), None, 4.0)],
                               "c double, e double, x double")
    d = {r["column"]: r for r in describe(df).collect()}
    assert d["c"]["count"] == 2 and d["c"]["std"] == 0.0
    assert d["e"]["count"] == 0 and d["e"]["mean"] is None
    r = {(x["x"], x["y"]): x["r"] for x in correlation(df).collect()}
    assert r[("c", "x")] is None and r[("e", "e")] is None and r[("x", "x")] == 1.0
    h = histogram(df).collect()
    c_bins = sorted((x for x in h if x["column"] == "c"), key=lambda x: x["bin"])
    assert len(c_bins) == 10 and c_bins[0]["edge_lo"] == 0.5 and c_bins[-1]["edge_hi"] == 1.5
    assert sum(x["n"] for x in c_bins) == 2
    assert not [x for x in h if x["column"] == "e"]


def test_csv_inferred(spark, sf001):
    rows = cars.cars_csv_inferred(spark, sf001).collect()
    assert [r["inferred_type"] for r in rows] == [
        "string", "double", "int", "double", "int", "double", "double", "double", "int", "int",
        "int", "int"]
    assert rows[0]["name"] and all(r["rows"] == 402 for r in rows)


def test_profile_matches_parts(spark, sf001):
    prof = {r["column"]: r for r in cars.car_profile(spark, sf001).collect()}
    desc = {r["column"]: r for r in cars.car_describe(spark, sf001).collect()}
    dist = {r["column"]: r["n_distinct"] for r in cars.car_distinct_counts(spark, sf001).collect()}
    assert len(prof) == 12 and prof["model"]["mean"] is None
    for c in cars.NUMERIC:
        assert prof[c]["p50"] == desc[c]["p50"] and prof[c]["n_distinct"] == dist[c]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sorted_selection_equals_percentile(spark, folder):
    import os
    from quarry.operators.profiling import describe
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = spark.read.parquet(os.path.join(data, "cars.parquet"))
    got = {r["column"]: r for r in describe(df, cars.NUMERIC).collect()}
    for c in cars.NUMERIC:
        want = df.select(F.percentile(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.array(
            F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
        assert [got[c][q] for q in ("p25", "p50", "p75")] == pytest.approx(want, rel=1e-12, abs=1e-12), c


def test_sorted_selection_small_cases(spark):
    from quarry.operators.profiling import describe
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, 5.0), (10.0, None)], "v double, w double")
    r = {x["column"]: x for x in describe(df).collect()}
    assert (r["v"]["p25"], r["v"]["p50"], r["v"]["p75"]) == (1.75, 2.5, 4.75)
    assert (r["w"]["p25"], r["w"]["p75"]) == (5.0, 5.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuel_economy_model_matches_a_direct_solution(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    names = ["cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]
    rows = spark.read.parquet(f"{data}/cars.parquet").select("mpg", *names).toPandas().astype(float).dropna().to_numpy()
    x, y = np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0]
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ want) ** 2).sum() / (len(rows) - 11))
    got = {r.term: r for r in cars.car_fuel_economy_model(spark, data).collect()}
    assert list(got) == ["intercept", *names]
    for term, c, e in zip(got, want, error):
        assert (got[term].coefficient, got[term].std_error, got[term].n_rows) == (pytest.approx(c, rel=1e-6), pytest.approx(e, rel=1e-6), len(rows))
        assert got[term].t_value == pytest.approx(c / e, rel=1e-5)


def test_undetermined_models_have_no_coefficients(spark):
    rows = [(float(i), float(i * i), 2.0 * i * i + 1, 5.0, 3.0 * i + i * i) for i in range(9)]
    table = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    for columns in (["a", "b", "c"], ["a", "d"]):
        assert {tuple(r)[1:] for r in least_squares(table, "y", columns).collect()} == {(None, None, None, 9)}
    exact = {r.term: r.coefficient for r in least_squares(table, "y", ["a", "b"]).collect()}
    assert exact == {"intercept": pytest.approx(0, abs=1e-9), "a": pytest.approx(3), "b": pytest.approx(1)}
    three = least_squares(table.where("a < 3"), "y", ["a", "b"]).collect()
    assert all(r.std_error is None and r.t_value is None and r.coefficient is not None for r in three)
    assert {tuple(r)[1:] for r in least_squares(table.where("false"), "y", ["a"]).collect()} == {(None, None, None, 0)}
