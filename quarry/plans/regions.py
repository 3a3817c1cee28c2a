"""Regional rankings over the order tables: the GDP report's top-N mean, applied to revenue.

Each nation's "economy" is the total value of the orders its customers
placed.  Nations are ranked within their region and the region's figure is
the mean of its ``n`` largest nations, as the GDP job does for countries and
continents.  Money is summed as decimals, so the result does not depend on
the order in which partitions are added.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.numbers import round_half_even
from quarry.operators.text_counts import top_per_group
from quarry.sources.tables import read_table


def nation_revenue(spark, data_dir):
    """Order value per nation in millions, rounded to 2 decimals, with its region."""
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_totalprice")
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    nations = read_table(spark, data_dir, "nation").select(
        "n_nationkey", "n_name", "n_regionkey")
    regions = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    per_customer = (orders.groupBy("o_custkey")
                    .agg(F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("v")))
    per_nation = (per_customer.join(customers, per_customer["o_custkey"] == customers["c_custkey"])
                  .groupBy("c_nationkey").agg(F.sum("v").alias("v")))
    return (per_nation.join(nations, per_nation["c_nationkey"] == nations["n_nationkey"])
            .join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
            .select(F.col("r_name").alias("region"), F.col("n_name").alias("nation"),
                    round_half_even(F.col("v").cast("double") / F.lit(1e6), 2).alias("revenue_million")))


def region_top_nation_mean(spark, data_dir, n: int = 5):
    """Mean of each region's ``n`` largest nation revenues (millions), rounded half to even."""
    ranked = top_per_group(nation_revenue(spark, data_dir), ["region"],
                           [F.col("revenue_million").desc(), F.col("nation").asc()], n)
    return (ranked.groupBy("region").agg(F.avg("revenue_million").alias("m"),
                                         F.count(F.lit(1)).alias("nations"))
            .select("region", round_half_even(F.col("m"), 2).alias("top_mean_revenue_million"),
                    "nations"))


REGION_TOP_NATION_MEAN_SQL = """
WITH nation_value AS (
    SELECT r.r_name AS region, n.n_name AS nation,
           round_even(CAST(sum(CAST(o.o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) / 1e6 * 100, 0) / 100
               AS revenue_million
    FROM orders o
    JOIN customer c ON o.o_custkey = c.c_custkey
    JOIN nation n ON c.c_nationkey = n.n_nationkey
    JOIN region r ON n.n_regionkey = r.r_regionkey
    GROUP BY r.r_name, n.n_name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue_million DESC, nation) AS rn
    FROM nation_value
)
SELECT region, round_even(avg(revenue_million) * 100, 0) / 100 AS top_mean_revenue_million,
       count(*) AS nations
FROM ranked WHERE rn <= 5 GROUP BY region
"""
