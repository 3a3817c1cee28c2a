"""How the shop's tables hang together: what determines what, and what goes when a parent goes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.cascade import cascading_keys, without_keys
from quarry.operators.dependencies import minimal_dependencies
from quarry.operators.outputs import write_reports
from quarry.operators.table_changes import VersionedTable
from quarry.plans.sales import REFERENCES
from quarry.session import checkpoint_root, work_dir
from quarry.sources.tables import read_table, table_path

SHOP_TABLES = ["shop_customers", "shop_suppliers", "shop_employees", "shop_shippers", "shop_products", "shop_orders",
               "shop_order_details"]


def shop_dependencies(spark, data_dir, output_dir: str | None = None):
    """Every minimal dependency between columns of a shop table; those without a key break its normal form.

    ``candidate_keys`` below ``output_dir`` lists the candidate keys of each table.
    """
    checkpoint_root(spark)
    with ThreadPoolExecutor(len(SHOP_TABLES)) as pool:  # the tables' searches run side by side
        found = dict(zip(SHOP_TABLES, pool.map(lambda name: minimal_dependencies(read_table(spark, data_dir, name)), SHOP_TABLES)))
    keys = [(name, ",".join(key)) for name, (_, table_keys) in found.items() for key in table_keys]
    write_reports({"candidate_keys": spark.createDataFrame(keys, "table_name string, key string")},
                  output_dir or work_dir(spark, "shop-dependencies"))
    rows = [(name, ",".join(d.determinant), d.dependent, d.is_key) for name, (table, _) in found.items() for d in table]
    return spark.createDataFrame(rows, "table_name string, determinant string, dependent string, is_key boolean")


def shop_cascade_delete(spark, data_dir, country: str = "Rinuth", output_dir: str | None = None):
    """Delete a country's customers and suppliers with all rows that refer to them; returns the deleted keys.

    Each changed table gets a new version below ``output_dir``, which later
    readers open there or through the catalog view of its name.
    """
    root = (output_dir or work_dir(spark, "shop-cascade")).rstrip("/")
    tables = {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}
    first = {name: tables[name].where(F.col("country") == country).select(tables[name].columns[0])
             for name in ("shop_customers", "shop_suppliers")}
    gone = cascading_keys(tables, REFERENCES, first)
    for name, keys in gone.items():
        VersionedTable(spark, name, f"{root}/{name}", [table_path(data_dir, name)]).replace(without_keys(tables[name], keys))
    nothing = spark.createDataFrame([], "table_name string, row_id bigint")
    return reduce(DataFrame.union, [keys.select(F.lit(name), F.col("id").cast("bigint")) for name, keys in gone.items()], nothing)


SHOP_CASCADE_DELETE_SQL = """
WITH c AS (SELECT customer_id FROM shop_customers WHERE country = 'Rinuth'),
     s AS (SELECT supplier_id FROM shop_suppliers WHERE country = 'Rinuth'),
     o AS (SELECT order_id FROM shop_orders WHERE customer_id IN (FROM c)),
     p AS (SELECT product_id FROM shop_products WHERE supplier_id IN (FROM s))
SELECT 'shop_customers' AS table_name, customer_id AS row_id FROM c
UNION ALL SELECT 'shop_suppliers', supplier_id FROM s
UNION ALL SELECT 'shop_orders', order_id FROM o
UNION ALL SELECT 'shop_products', product_id FROM p
UNION ALL SELECT DISTINCT 'shop_order_details', order_detail_id FROM shop_order_details
          WHERE order_id IN (FROM o) OR product_id IN (FROM p)
"""
