"""Shop analyses that span several tables: monthly sales, products bought together, key integrity.

Order lines are stored at least once; lines equal in ``order_detail_id`` are
copies and count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.outputs import write_reports
from quarry.session import work_dir
from quarry.sources.tables import read_table

# Child table, referring column and parent table; a parent's key is named like the column.
REFERENCES = [
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_orders", "employee_id", "shop_employees"),
    ("shop_orders", "shipper_id", "shop_shippers"),
    ("shop_products", "supplier_id", "shop_suppliers"),
    ("shop_order_details", "order_id", "shop_orders"),
    ("shop_order_details", "product_id", "shop_products"),
]


def shop_table(spark, data_dir, name: str) -> DataFrame:
    """A table of the shop, without copies of order lines."""
    table = read_table(spark, data_dir, name)
    return table.dropDuplicates(["order_detail_id"]) if name == "shop_order_details" else table


def order_lines(spark, data_dir) -> DataFrame:
    """Every order line with its order's date and country, its product's price and category, and why it is unusable.

    ``reason`` is NULL for usable lines.
    """
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", F.trim("country").alias("country"))
    orders = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "customer_id", "order_date", F.lit(True).alias("has_order"))
    products = read_table(spark, data_dir, "shop_products").select(
        "product_id", "category_id", "price", F.lit(True).alias("has_product"))
    reason = (F.when(F.col("has_order").isNull(), "no such order").when(F.col("order_date").isNull(), "order without date")
              .when(F.col("has_product").isNull(), "no such product").when(F.col("price").isNull(), "product without price")
              .when(F.col("quantity").isNull(), "no quantity"))
    return (shop_table(spark, data_dir, "shop_order_details").join(orders, "order_id", "left")
            .join(products, "product_id", "left").join(customers, "customer_id", "left")
            .select("order_detail_id", "order_id", "product_id", "quantity", "order_date", "country", "category_id",
                    "price", reason.alias("reason")))


def shop_monthly_sales(spark, data_dir, output_dir: str | None = None):
    """Orders, quantity and revenue per month, country and category.

    Lines without an order date, price or quantity are written to
    ``unusable_lines`` below ``output_dir``, each with its reason.
    """
    lines = order_lines(spark, data_dir)
    write_reports({"unusable_lines": lines.where("reason is not null")},
                  output_dir or work_dir(spark, "monthly-sales"))
    return (lines.where("reason is null")
            .groupBy(F.trunc("order_date", "month").alias("month"), "country", "category_id")
            .agg(F.count_distinct("order_id").alias("n_orders"), F.sum("quantity").alias("quantity"),
                 F.sum(F.col("price") * F.col("quantity")).alias("revenue")))


SHOP_MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, trim(c.country) AS country, p.category_id,
       count(DISTINCT d.order_id) AS n_orders, CAST(sum(d.quantity) AS BIGINT) AS quantity,
       sum(p.price * d.quantity) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_details) d
JOIN shop_orders o USING (order_id) JOIN shop_products p USING (product_id)
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.order_date IS NOT NULL AND p.price IS NOT NULL AND d.quantity IS NOT NULL
GROUP BY ALL
"""


def products_bought_together(spark, data_dir):
    """Pairs of products that share an order, how often, and how much more often than by chance (lift)."""
    held = read_table(spark, data_dir, "shop_order_details").select("order_id", "product_id").where("order_id is not null").distinct()
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders")))
    sizes = held.groupBy("product_id").agg(F.count("*").alias("n"))
    total = held.agg(F.count_distinct("order_id")).scalar()
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return (pairs.join(sizes.toDF("product_a", "n_a"), "product_a").join(sizes.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "n_orders", (F.col("n_orders") * total / chance).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_details),
     sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM held)
           / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def reference_audit(children: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """One row that says how well ``children[column]`` refers to ``parents[column]``.

    Children and parents are counted per key before the join, so very many children
    of one parent are one row there, and a key that is stored twice doubles nothing.
    """
    counts = children.groupBy(F.col(column).alias("ref")).agg(F.count("*").alias("n"))
    keys = parents.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n_parents"))
    known, named = F.col("key").isNotNull(), F.col("ref").isNotNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return counts.join(keys, F.col("ref") == F.col("key"), "full").agg(
        total(F.lit(True)).alias("n_rows"), total(~named).alias("n_null"), total(named & ~known).alias("n_orphan"),
        F.coalesce(F.sum(F.when(F.col("n_parents").isNotNull() & F.col("n").isNull(), F.col("n_parents"))), F.lit(0))
        .alias("n_childless"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("max_children"))


def shop_integrity_audit(spark, data_dir, output_dir: str | None = None):
    """Per reference between shop tables: rows, missing and dangling references, childless parents, largest family.

    Below ``output_dir``, ``repeated_keys`` lists the keys that a table holds
    more than once, and ``orphan_rows`` the rows whose parent doesn't exist.
    """
    names = sorted({t for child, _, parent in REFERENCES for t in (child, parent)})
    tables = {name: shop_table(spark, data_dir, name) for name in names}
    repeated, orphans, audits = [], [], []
    for name in names:
        stored = read_table(spark, data_dir, name)
        repeated.append(stored.groupBy(F.col(stored.columns[0]).alias("key")).agg(F.count("*").alias("n"))
                        .where("n > 1").select(F.lit(name).alias("table"), "key", "n"))
    for child, column, parent in REFERENCES:
        label = [F.lit(child).alias("child"), F.lit(column).alias("child_column")]
        orphans.append(tables[child].where(F.col(column).isNotNull())
                       .join(tables[parent].select(column), column, "left_anti")
                       .select(*label, F.to_json(F.struct(*tables[child].columns)).alias("row")))
        audits.append(reference_audit(tables[child], tables[parent], column).select(
            *label, F.lit(parent).alias("parent"), "*"))
    write_reports({"repeated_keys": reduce(DataFrame.union, repeated), "orphan_rows": reduce(DataFrame.union, orphans)},
                  output_dir or work_dir(spark, "shop-audit"))
    return reduce(DataFrame.union, audits)


SHOP_INTEGRITY_AUDIT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM shop_order_details),
listed(child, child_column, parent) AS (VALUES
    ('shop_orders', 'customer_id', 'shop_customers'), ('shop_orders', 'employee_id', 'shop_employees'),
    ('shop_orders', 'shipper_id', 'shop_shippers'), ('shop_products', 'supplier_id', 'shop_suppliers'),
    ('shop_order_details', 'order_id', 'shop_orders'), ('shop_order_details', 'product_id', 'shop_products')),
refs(child, child_column, id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'employee_id', employee_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'shipper_id', shipper_id FROM shop_orders
    UNION ALL SELECT 'shop_products', 'supplier_id', supplier_id FROM shop_products
    UNION ALL SELECT 'shop_order_details', 'order_id', order_id FROM lines
    UNION ALL SELECT 'shop_order_details', 'product_id', product_id FROM lines),
parents(parent, id) AS (
    SELECT 'shop_customers', customer_id FROM shop_customers
    UNION ALL SELECT 'shop_employees', employee_id FROM shop_employees
    UNION ALL SELECT 'shop_shippers', shipper_id FROM shop_shippers
    UNION ALL SELECT 'shop_suppliers', supplier_id FROM shop_suppliers
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
    UNION ALL SELECT 'shop_products', product_id FROM shop_products),
families AS (
    SELECT l.child, l.child_column, p.id, count(r.id) AS n
    FROM listed l JOIN parents p USING (parent)
    LEFT JOIN refs r ON r.child = l.child AND r.child_column = l.child_column AND r.id = p.id
    GROUP BY ALL)
SELECT l.child, l.child_column, l.parent,
    (SELECT count(*) FROM refs r WHERE r.child = l.child AND r.child_column = l.child_column) AS n_rows,
    (SELECT count(*) FROM refs r WHERE r.child = l.child AND r.child_column = l.child_column AND r.id IS NULL) AS n_null,
    (SELECT count(r.id) FROM refs r WHERE r.child = l.child AND r.child_column = l.child_column)
        - (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM families f
           WHERE f.child = l.child AND f.child_column = l.child_column) AS n_orphan,
    (SELECT count(*) FROM families f WHERE f.child = l.child AND f.child_column = l.child_column AND n = 0) AS n_childless,
    (SELECT coalesce(max(n), 0) FROM families f WHERE f.child = l.child AND f.child_column = l.child_column) AS max_children
FROM listed l
"""


def shop_customer_retention(spark, data_dir):
    """Of the customers who first ordered in a month, how many order again in each later month.

    Orders become one row per customer and month, then one per cohort and month.
    """
    month = F.trunc("order_date", "month")
    active = (read_table(spark, data_dir, "shop_orders").where("customer_id is not null and order_date is not null")
              .select("customer_id", month.alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    number = F.months_between("month", "cohort").cast("int")
    counts = active.join(first, "customer_id").groupBy("cohort", number.alias("month_number")).agg(F.count("*").alias("n_customers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    last = F.months_between(active.agg(F.max("month")).scalar(), "cohort").cast("int")
    months = sizes.select("*", F.explode(F.sequence(F.lit(0), last)).alias("month_number"))
    n = F.coalesce("n_customers", F.lit(0))
    return months.join(counts, ["cohort", "month_number"], "left").select(
        "cohort", "month_number", "cohort_size", n.alias("n_customers"), (n / F.col("cohort_size")).alias("retention"))


SHOP_CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders
                WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     first AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
     sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
     months AS (SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM active)) + 1)) AS k FROM sizes)
SELECT m.cohort, CAST(m.k AS INTEGER) AS month_number, m.cohort_size, count(a.customer_id) AS n_customers,
       count(a.customer_id) / m.cohort_size AS retention
FROM months m JOIN first f USING (cohort)
LEFT JOIN active a ON a.customer_id = f.customer_id AND date_diff('month', m.cohort, a.month) = m.k
GROUP BY m.cohort, m.k, m.cohort_size
"""
