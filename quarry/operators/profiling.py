"""Dataset profiling: shape, column summaries, statistics, histograms, correlations.

Each report is one pass of partial aggregation over the table (one row per
column or per column pair reaches the final stage), so the work spreads over
all input partitions however large the table is.  Missing means NULL or, for
floating-point columns, NaN; NaN is turned into NULL on entry so that Spark's
aggregates skip it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from quarry.session import checkpoint_root

STAT_COLUMNS = ["mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so that every aggregate skips it."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def type_name(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _long_from_wide(wide: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn one aggregated row with ``<field>__<i>`` columns into one row per column."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(n).alias("column"),
                 *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, n in enumerate(names)]))
    return wide.select(rows.alias("r")).select("r.*")


def column_summary(df: DataFrame) -> DataFrame:
    """Position, name, declared type and non-missing count of every column."""
    names = df.columns
    wide = df.agg(*[F.count(present(df, n)).alias(f"non_missing__{i}") for i, n in enumerate(names)])
    long = _long_from_wide(wide, names, ["non_missing"])
    types = {n: type_name(df, n) for n in names}
    type_col = F.element_at(F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))]),
                            F.col("column"))
    return long.select("position", "column", type_col.alias("type"), "non_missing")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-missing values of every column."""
    names = df.columns
    wide = df.agg(*[F.count_distinct(present(df, n)).alias(f"n_distinct__{i}")
                    for i, n in enumerate(names)])
    return _long_from_wide(wide, names, ["n_distinct"]).select("column", "n_distinct")


QUARTILES = [0.25, 0.5, 0.75]


def describe(df: DataFrame, columns: list[str] | None = None, exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    ``exact`` quartiles interpolate linearly between neighbours (position
    ``(n-1)q``) and come from :func:`exact_quantiles`, a distributed sort.
    Otherwise ``percentile_approx`` returns actual values within
    ``1/accuracy`` of the right rank from a bounded sketch.
    """
    names = columns or numeric_columns(df)
    aggs = []
    for i, n in enumerate(names):
        v = present(df, n).cast("double")
        qs = F.lit(None).cast("array<double>") if exact else F.percentile_approx(v, QUARTILES, accuracy)
        aggs += [F.count(v).alias(f"count__{i}"), F.avg(v).alias(f"mean__{i}"),
                 F.stddev_samp(v).alias(f"std__{i}"), F.min(v).alias(f"min__{i}"),
                 qs.alias(f"q__{i}"), F.max(v).alias(f"max__{i}")]
    wide = df.agg(*aggs)
    long = _long_from_wide(wide, names, ["count", "mean", "std", "min", "q", "max"])
    if exact:
        qs = exact_quantiles(_unpivot_numeric(df, names), QUARTILES)
        long = long.drop("q").join(qs, "column", "left")
    return long.select(
        "column", F.col("count").cast("long").alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def exact_quantiles(long: DataFrame, quantiles: list[float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``column``, without a per-column buffer.

    Values are first counted per distinct ``(column, value)`` (a partial
    aggregation).  Those counts are range-partitioned and sorted; running
    counts within each partition plus per-partition offsets (one small row
    per partition and column) give every distinct value's rank range.  The
    values at the ranks ``floor((n-1)q)`` and the next one are then picked out
    with a broadcast join against the small table of wanted ranks, so no task
    holds more than one sorted partition.  Output: ``column, q`` with ``q``
    the array of quantiles in the order asked.
    """
    spark = long.sparkSession
    checkpoint_root(spark)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ordered = (counts.orderBy("column", "value").withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_mid"), 33))
               .checkpoint(eager=True))
    sums = ordered.groupBy("column", "_part").agg(F.sum("cnt").alias("_s"))
    w_off = Window.partitionBy("column").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_s").over(w_off), F.lit(0))).select(
        "column", "_part", "_off")
    w_run = Window.partitionBy("_part", "column").orderBy("_mid")
    ranked = (ordered.join(F.broadcast(offsets), ["column", "_part"])
              .withColumn("_end", F.col("_off") + F.sum("cnt").over(w_run))
              .withColumn("_start", F.col("_end") - F.col("cnt")))
    n = sums.groupBy("column").agg(F.sum("_s").alias("n"))
    wanted = n.select("column", "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"), F.lit(q).alias("q")) for i, q in enumerate(quantiles)])).alias("t"))
    pos = (F.col("n") - 1).cast("double") * F.col("t.q")
    wanted = wanted.select("column", F.col("t.qi").alias("qi"), pos.alias("pos")).select(
        "column", "qi", "pos", F.floor("pos").cast("long").alias("k_lo"),
        F.ceil("pos").cast("long").alias("k_hi"))
    ranks = wanted.select(F.col("column").alias("_c"), "qi", F.col("k_lo").alias("k")).union(
        wanted.select(F.col("column").alias("_c"), "qi", F.col("k_hi").alias("k"))).distinct()
    # One row per (column, quantile, rank): small and bounded, so broadcast.
    hits = ranked.join(F.broadcast(ranks),
                       (F.col("column") == F.col("_c")) & (F.col("k") >= F.col("_start"))
                       & (F.col("k") < F.col("_end"))).select(F.col("_c").alias("column"), "qi", "k",
                                                              "value")
    picked = wanted.join(hits.withColumnRenamed("k", "k_lo").withColumnRenamed("value", "v_lo"),
                         ["column", "qi", "k_lo"]).join(
        hits.withColumnRenamed("k", "k_hi").withColumnRenamed("value", "v_hi"), ["column", "qi", "k_hi"])
    frac = F.col("pos") - F.col("k_lo").cast("double")
    value = F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))
    return (picked.groupBy("column").agg(F.sort_array(F.collect_list(F.struct("qi", value.alias("v"))))
                                         .alias("_qs"))
            .select("column", F.transform("_qs", lambda x: x["v"]).alias("q")))


PAIR_SUMS = "i int, j int, n double, x double, y double, xx double, yy double, xy double"


def correlation(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise complete rows.

    Tasks multiply whole batches: with missing values as zeros and a mask of the
    present ones, four matrix products hold the sums of all pairs.  Values are
    taken from their column's mean, so the sums lose no digits, and each task
    sends one small row per pair.  ``r`` is NULL when fewer than two complete
    rows remain or a column is constant on them; the diagonal is 1 wherever defined.
    """
    names = columns or numeric_columns(df)
    values = df.select(*[present(df, n).cast("double").alias(f"c{i}") for i, n in enumerate(names)])
    means = np.array([m or 0.0 for m in values.agg(*[F.avg(c) for c in values.columns]).first()])
    schema = to_arrow_schema(StructType.fromDDL(PAIR_SUMS))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, len(names), len(names)))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype("float64") for c in batch.columns], 1) - means
            known = ~np.isnan(x)
            x, known = np.where(known, x, 0.0), known.astype("float64")
            total += known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x
        n, one, square, both = total
        yield pa.RecordBatch.from_pylist([
            {"i": i, "j": j, "n": n[i, j], "x": one[i, j], "y": one[j, i], "xx": square[i, j], "yy": square[j, i], "xy": both[i, j]}
            for i, j in pairs], schema)

    parts = ["n", "x", "y", "xx", "yy", "xy"]
    stats = values.mapInArrow(sums, PAIR_SUMS).groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in parts])
    n, x, y, xx, yy, xy = (F.col(c) for c in parts)
    spread_x, spread_y = xx - F.try_divide(x * x, n), yy - F.try_divide(y * y, n)
    # What is left of a constant column's spread is a rounding error.
    ok = (n > 1) & (spread_x > 1e-12 * xx) & (spread_y > 1e-12 * yy)
    r = (F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0))
         .when(ok, (xy - F.try_divide(x * y, n)) / F.sqrt(spread_x) / F.sqrt(spread_y)))
    name_of = F.array(*[F.lit(n) for n in names])
    scored = stats.select("i", "j", r.alias("r"))
    grid = (df.sparkSession.range(len(names)).select(F.col("id").cast("int").alias("i"))
            .select("i", F.explode(F.sequence(F.col("i"), F.lit(len(names) - 1))).alias("j")))
    full = grid.join(scored, ["i", "j"], "left")
    both = full.select(F.col("i").alias("a"), F.col("j").alias("b"), "r").union(
        full.filter(F.col("i") != F.col("j")).select(F.col("j").alias("a"), F.col("i").alias("b"), "r"))
    return both.select(name_of[F.col("a")].alias("x"), name_of[F.col("b")].alias("y"), "r")


def _unpivot_numeric(df: DataFrame, names: list[str]) -> DataFrame:
    """One ``(column, value)`` row per present numeric value."""
    long = df.select(*[present(df, n).cast("double").alias(n) for n in names]).unpivot(
        [], names, "column", "value")
    return long.filter(F.col("value").isNotNull())


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width bin edges and counts per numeric column; empty bins included.

    Bin ``i`` spans ``lo + i*w`` to ``lo + (i+1)*w`` with ``w = (hi - lo)/bins``
    (a constant column widens to ``lo - 0.5 .. hi + 0.5``); the last bin also
    holds the maximum.  The bounds table has one row per column, so it is
    broadcast; the counting is a partial aggregation over ``(column, bin)``.
    """
    names = columns or numeric_columns(df)
    long = _unpivot_numeric(df, names)
    bounds = long.groupBy("column").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    bounds = bounds.select(
        "column",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def edge(b: Column) -> Column:
        return F.col("lo") + b.cast("double") * F.col("w")

    raw = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")))
    # Floating-point division can land one bin off the stated edges; correct it.
    fixed = (F.when((raw > 0) & (F.col("value") < edge(raw)), raw - 1)
             .when((raw < bins - 1) & (F.col("value") >= edge(raw + 1)), raw + 1)
             .otherwise(raw))
    counts = (long.join(F.broadcast(bounds), "column")
              .select("column", fixed.alias("bin"))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.select("column", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int").alias("bin"),
                    edge(F.col("bin")).alias("edge_lo"), edge(F.col("bin") + 1).alias("edge_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def scatter_points(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Distinct ``(x, y)`` points with their row counts, for each named column pair."""
    parts = []
    for label, (x, y) in pairs.items():
        xv, yv = present(df, x).cast("double"), present(df, y).cast("double")
        parts.append(df.select(xv.alias("x"), yv.alias("y"))
                     .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
                     .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(label).alias("pair"), "x", "y", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_size(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per observed key combination; rows with a NULL key are dropped."""
    kept = df.na.drop(subset=keys)
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def crosstab_long(df: DataFrame, row_key: str, col_key: str, max_columns: int = 10_000) -> DataFrame:
    """Every (row value, column value) cell, zero included, in long form.

    The column values reach the driver, so more than ``max_columns`` of them are
    an error; put the key with fewer values there.  The counts are a pivot, so
    no cross join of the two key sets is needed.
    """
    kept = df.na.drop(subset=[row_key, col_key]).select(row_key, col_key)
    values = sorted(r[0] for r in kept.select(col_key).distinct().limit(max_columns + 1).collect())
    if len(values) > max_columns:
        raise ValueError(f"{col_key} has more than {max_columns} values; use it as the row key")
    if not values:
        return kept.select(row_key, col_key, F.lit(0).cast("long").alias("n")).limit(0)
    wide = kept.groupBy(row_key).pivot(col_key, values).count()
    cells = F.explode(F.array(*[
        F.struct(F.lit(v).cast(df.schema[col_key].dataType).alias(col_key),
                 F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias("n"))
        for v in values]))
    return wide.select(row_key, cells.alias("c")).select(row_key, f"c.{col_key}", "c.n")


def pivot_counts(df: DataFrame, row_key: str, col_key: str, values: list,
                 prefix: str) -> DataFrame:
    """One row per row value with a count column per listed pivot value, gaps as zero."""
    kept = df.na.drop(subset=[row_key, col_key]).filter(F.col(col_key).isin(*values))
    wide = kept.groupBy(row_key).pivot(col_key, values).count()
    return wide.select(row_key, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long")
                                  .alias(f"{prefix}{v}") for v in values])


def grouped_summary(df: DataFrame, group: str, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column per group value.

    One aggregation pass grouped by ``group`` (partial aggregation, so a group
    holding most rows is pre-summed in every task); rows with a NULL group are
    dropped, as grouped profile views do.  Output:
    ``group value, column, count, mean, std, min, max``.
    """
    names = [c for c in (columns or numeric_columns(df)) if c != group]
    aggs = []
    for i, n in enumerate(names):
        v = present(df, n).cast("double")
        aggs += [F.count(v).alias(f"count__{i}"), F.avg(v).alias(f"mean__{i}"),
                 F.stddev_samp(v).alias(f"std__{i}"), F.min(v).alias(f"min__{i}"),
                 F.max(v).alias(f"max__{i}")]
    wide = df.filter(F.col(group).isNotNull()).groupBy(group).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), *[F.col(f"{f}__{i}").alias(f)
                                             for f in ("count", "mean", "std", "min", "max")])
        for i, n in enumerate(names)]))
    return wide.select(group, rows.alias("r")).select(group, "r.column", F.col("r.count").cast("long")
                                                      .alias("count"), "r.mean", "r.std", "r.min", "r.max")
