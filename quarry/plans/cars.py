"""Car specification profiling jobs.

The car table (model plus eleven numeric columns) is profiled the way an
analyst inspects a new dataset: shape, column types and counts, summary
statistics, distinct counts, group sizes, a gear-by-transmission table,
histograms, scatter points and correlations.  ``car_profile`` runs all of
them as one job, returning the per-column profile and writing the other
reports as Parquet side outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling
from quarry.operators.outputs import write_reports
from quarry.operators.regression import least_squares
from quarry.session import work_dir
from quarry.sources.files import read_csv, write_csv
from quarry.sources.tables import read_table

NUMERIC = ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]
SCATTER_PAIRS = {"cyl_hp": ("cyl", "hp"), "mpg_hp": ("mpg", "hp")}


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars")


def car_shape(spark, data_dir):
    """Number of rows (repeats included) and of columns."""
    return profiling.shape(_cars(spark, data_dir))


CAR_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(12 AS INTEGER) AS n_columns FROM cars"


def car_columns(spark, data_dir):
    """Every column with its type and number of non-missing values (NaN is missing)."""
    return profiling.column_summary(_cars(spark, data_dir))


def car_describe(spark, data_dir):
    """Exact count, mean, sample deviation, min, interpolated quartiles and max."""
    return profiling.describe(_cars(spark, data_dir), NUMERIC, exact=True)


def car_describe_approx(spark, data_dir, accuracy: int = 10_000):
    """The same statistics with sketch-based quartiles, for very large tables."""
    return profiling.describe(_cars(spark, data_dir), NUMERIC, exact=False, accuracy=accuracy)


def car_distinct_counts(spark, data_dir):
    """Exact distinct non-missing values per column."""
    return profiling.distinct_counts(_cars(spark, data_dir))


def car_group_size(spark, data_dir):
    """Cars per observed (gear, am) pair."""
    return profiling.group_size(_cars(spark, data_dir), ["gear", "am"])


CAR_GROUP_SIZE_SQL = """
SELECT gear, am, count(*) AS n FROM cars
WHERE gear IS NOT NULL AND am IS NOT NULL GROUP BY gear, am
"""


def car_crosstab(spark, data_dir):
    """Gear by transmission counts, every cell present, in long form."""
    return profiling.crosstab_long(_cars(spark, data_dir), "gear", "am")


CAR_CROSSTAB_SQL = """
WITH kept AS (SELECT gear, am FROM cars WHERE gear IS NOT NULL AND am IS NOT NULL),
     g AS (SELECT DISTINCT gear FROM kept), a AS (SELECT DISTINCT am FROM kept)
SELECT g.gear, a.am, (SELECT count(*) FROM kept k WHERE k.gear = g.gear AND k.am = a.am) AS n
FROM g, a
"""


def car_pivot_size(spark, data_dir, values=(0, 1)):
    """One row per gear with a count column per transmission value, gaps as zero."""
    return profiling.pivot_counts(_cars(spark, data_dir), "gear", "am", list(values), "am_")


CAR_PIVOT_SIZE_SQL = """
SELECT gear, count(*) FILTER (WHERE am = 0) AS am_0, count(*) FILTER (WHERE am = 1) AS am_1
FROM cars WHERE gear IS NOT NULL AND am IN (0, 1) GROUP BY gear
"""


def car_correlation(spark, data_dir):
    """Pearson correlation of every ordered pair of numeric columns."""
    return profiling.correlation(_cars(spark, data_dir), NUMERIC)


def car_histogram(spark, data_dir, bins: int = 10):
    """Ten equal-width bins per numeric column: edges and counts."""
    return profiling.histogram(_cars(spark, data_dir), NUMERIC, bins)


def car_scatter(spark, data_dir):
    """Weighted scatter points for cylinders and fuel economy against horsepower."""
    return profiling.scatter_points(_cars(spark, data_dir), SCATTER_PAIRS)


CAR_SCATTER_SQL = """
SELECT 'cyl_hp' AS pair, CAST(cyl AS DOUBLE) AS x, CAST(hp AS DOUBLE) AS y, count(*) AS n
FROM cars WHERE cyl IS NOT NULL AND hp IS NOT NULL GROUP BY cyl, hp
UNION ALL
SELECT 'mpg_hp', mpg, CAST(hp AS DOUBLE), count(*)
FROM cars WHERE mpg IS NOT NULL AND lower(CAST(mpg AS VARCHAR)) <> 'nan' AND hp IS NOT NULL
GROUP BY mpg, hp
"""


def car_describe_grouped(spark, data_dir):
    """Count, mean, deviation, extremes and exact quartiles of every numeric column per transmission type."""
    cars, names = _cars(spark, data_dir), [n for n in NUMERIC if n != "am"]
    values = cars.select("am", F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), profiling.present(cars, n).cast("double").alias("value")) for n in names]))
        .alias("v")).select("am", "v.column", "v.value")
    group = F.concat_ws(" ", "column", "am").alias("column")
    quartiles = profiling.exact_quantiles(values.where("value is not null").select(group, "value"), profiling.QUARTILES)
    stats = values.groupBy("am", "column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return stats.join(quartiles.withColumnRenamed("column", "group"), group == F.col("group"), "left").select(
        "am", "column", "count", "mean", "std", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"), "max")


CAR_DESCRIBE_GROUPED_SQL = """
SELECT am, name AS "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT am, name, CASE WHEN NOT isnan(value) THEN value END AS v
      FROM (SELECT am, CAST(COLUMNS(* EXCLUDE (model, am)) AS DOUBLE) FROM cars)
      UNPIVOT INCLUDE NULLS (value FOR name IN (mpg, cyl, disp, hp, drat, wt, qsec, vs, gear, carb)))
GROUP BY am, name
"""


def _inferred_name(dtype: str) -> str:
    return {"int": "int", "double": "double"}.get(dtype, "string")


def cars_csv_inferred(spark, data_dir):
    """Write the car table as CSV with a blank first header, then read it inferring types.

    A blank header is read back under a generated name (``_c0``).  The
    inferred Spark type is reported as ``int``, ``double`` or ``string``.
    """
    cars = _cars(spark, data_dir)
    path = work_dir(spark, "cars-csv") + "/cars_csv"
    header = [""] + NUMERIC
    write_csv(cars.select("model", *NUMERIC).toDF(*header), path, header=True)
    back = read_csv(spark, path, header=True, infer_schema=True)
    rows = back.count()
    meta = [(i, f.name, _inferred_name(f.dataType.simpleString()), rows)
            for i, f in enumerate(back.schema.fields)]
    return spark.createDataFrame(meta, "position int, name string, inferred_type string, rows long")


def car_profile(spark, data_dir, output_dir: str | None = None):
    """Whole profiling job: the per-column profile, plus every other report written out.

    Side outputs (Parquet folders under ``output_dir``, by default a new folder
    below the shared work folder): ``shape``, ``group_size``, ``crosstab``,
    ``pivot``, ``histogram``, ``scatter``, ``correlation``.
    """
    cars = _cars(spark, data_dir)
    out = output_dir or work_dir(spark, "car-profile")
    side = {
        "shape": profiling.shape(cars),
        "group_size": profiling.group_size(cars, ["gear", "am"]),
        "crosstab": profiling.crosstab_long(cars, "gear", "am"),
        "pivot": profiling.pivot_counts(cars, "gear", "am", [0, 1], "am_"),
        "histogram": profiling.histogram(cars, NUMERIC),
        "scatter": profiling.scatter_points(cars, SCATTER_PAIRS),
        "correlation": profiling.correlation(cars, NUMERIC),
    }
    write_reports(side, out)
    columns = profiling.column_summary(cars)
    distinct = profiling.distinct_counts(cars)
    stats = profiling.describe(cars, NUMERIC, exact=True).drop("count")
    return (columns.join(distinct, "column").join(stats, "column", "left")
            .select("position", "column", "type", "non_missing", "n_distinct",
                    *profiling.STAT_COLUMNS))


def car_stats_by_transmission(spark, data_dir):
    """Count, mean, deviation, min and max of every numeric column per transmission type.

    The profile compares automatic and manual cars column by column; this is
    that comparison as one grouped table (rows with unknown transmission are left out).
    """
    return profiling.grouped_summary(_cars(spark, data_dir), "am", NUMERIC)


def _present_sql(c: str) -> str:
    # NaN is tested through its text form: DuckDB's isnan trusts Parquet
    # statistics, which leave NaN out.
    return (f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL "
            f"ELSE CAST({c} AS DOUBLE) END")


ALL_COLUMNS = ["model"] + NUMERIC
_TYPES = {"model": "string", "cyl": "int", "hp": "int", "vs": "int", "am": "int", "gear": "int",
          "carb": "int"}

CAR_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column, "
    f"'{_TYPES.get(c, 'double')}' AS type, "
    f"count({c if c == 'model' else _present_sql(c)}) AS non_missing FROM cars"
    for i, c in enumerate(ALL_COLUMNS))

CAR_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c if c == 'model' else _present_sql(c)}) AS n_distinct "
    f"FROM cars" for c in ALL_COLUMNS)

CAR_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
    f"quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT {_present_sql(c)} AS v FROM cars)"
    for c in NUMERIC)


def _correlation_sql() -> str:
    parts = []
    for x in NUMERIC:
        for y in NUMERIC:
            both = (f"(SELECT {_present_sql(x)} AS a, {_present_sql(y)} AS b FROM cars) "
                    f"WHERE a IS NOT NULL AND b IS NOT NULL")
            r = ("CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN "
                 + ("1.0" if x == y else "covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b))")
                 + " END")
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r FROM {both}")
    return " UNION ALL ".join(parts)


CAR_CORRELATION_SQL = _correlation_sql()

CAR_HISTOGRAM_SQL = "WITH vals AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_present_sql(c)} AS v FROM cars" for c in NUMERIC) + """
), present AS (SELECT * FROM vals WHERE v IS NOT NULL),
b0 AS (SELECT "column", min(v) AS mn, max(v) AS mx FROM present GROUP BY "column"),
b AS (SELECT "column",
             CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
grid AS (SELECT "column", lo, hi, (hi - lo) / 10 AS w, CAST(i AS INTEGER) AS bin
         FROM b, range(10) t(i))
SELECT g."column", g.bin, g.lo + g.bin * g.w AS edge_lo, g.lo + (g.bin + 1) * g.w AS edge_hi,
       (SELECT count(*) FROM present p WHERE p."column" = g."column"
          AND p.v >= g.lo + g.bin * g.w
          AND (p.v < g.lo + (g.bin + 1) * g.w OR (g.bin = 9 AND p.v <= g.hi))) AS n
FROM grid g
"""

CAR_STATS_BY_TRANSMISSION_SQL = " UNION ALL ".join(
    f"SELECT am, '{c}' AS \"column\", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
    f"min(v) AS min, max(v) AS max FROM (SELECT am, {_present_sql(c)} AS v FROM cars "
    f"WHERE am IS NOT NULL) GROUP BY am"
    for c in NUMERIC if c != "am")


def car_fuel_economy_model(spark, data_dir):
    """How much each car property changes fuel economy, all others held equal, and how certain that is."""
    return least_squares(_cars(spark, data_dir), "mpg", [c for c in NUMERIC if c != "mpg"])
