"""Shop database jobs: filters, aggregates, joins, subqueries, unions and table changes.

Every job takes ``(spark, data_dir)``, reads the ``shop_*`` tables from that
folder and returns a DataFrame.  Parameters (countries, names, bounds) are
keyword arguments.  The ``*_SQL`` constants state each result in DuckDB's SQL
over the same tables; the test suite compares the two.

Scale notes: dimension tables (shippers, employees, suppliers, products) are
joined without hints; adaptive execution measures them at run time and
broadcasts them when small, otherwise it sort-merges.  Order-dependent
results avoid single-task windows (see ``quarry.operators.ordering``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.patterns import glob_match, like_ascii_ci
from quarry.operators import joins
from quarry.operators.ordering import global_row_number, leading_percent
from quarry.operators.table_changes import (VersionedTable, create_table_as, delete_where, update_where,
                                             with_literal_ids, with_next_ids)
from quarry.session import work_dir
from quarry.sources.tables import read_table, table_path

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "contact_name", "address", "city",
                    "postal_code", "country"]
PRODUCT_COLUMNS = ["product_id", "product_name", "supplier_id", "category_id", "unit", "price"]
ORDER_COLUMNS = ["order_id", "customer_id", "employee_id", "shipper_id", "order_date"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --------------------------------------------------------------------------- aggregates

def product_price_by_category(spark, data_dir):
    """Row count and min, max and mean price per category; NULL category is a group."""
    p = _t(spark, data_dir, "shop_products")
    return p.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.avg("price").alias("avg_price"))


PRODUCT_PRICE_BY_CATEGORY_SQL = """
SELECT category_id, count(*) AS n, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price
FROM shop_products GROUP BY category_id
"""


def product_price_totals(spark, data_dir):
    """Whole-table counts and price aggregates in one row."""
    p = _t(spark, data_dir, "shop_products")
    return p.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("product_name").alias("n_named"),
        F.count_distinct("price").alias("n_distinct_price"),
        F.count_if(F.col("price") > 20).alias("n_over_20"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.avg(F.when(F.col("category_id") == 1, F.col("price"))).alias("avg_price_cat1"))


PRODUCT_PRICE_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(product_name) AS n_named,
       count(DISTINCT price) AS n_distinct_price,
       count(*) FILTER (WHERE price > 20) AS n_over_20,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       avg(price) FILTER (WHERE category_id = 1) AS avg_price_cat1
FROM shop_products
"""


def order_quantity_per_order(spark, data_dir):
    """Total ordered quantity per order; every stored line counts, repeats included."""
    d = _t(spark, data_dir, "shop_order_details")
    return d.groupBy("order_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))


ORDER_QUANTITY_PER_ORDER_SQL = """
SELECT order_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM shop_order_details GROUP BY order_id
"""


def order_detail_totals(spark, data_dir):
    """Whole-table quantity sums (plain and times ten) and line counts."""
    d = _t(spark, data_dir, "shop_order_details")
    q = F.col("quantity").cast("long")
    return d.agg(F.sum(q).alias("total_quantity"),
                 F.sum(q * 10).alias("total_quantity_x10"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count("quantity").alias("n_quantity"))


ORDER_DETAIL_TOTALS_SQL = """
SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(quantity * 10) AS BIGINT) AS total_quantity_x10,
       count(*) AS n_lines, count(quantity) AS n_quantity
FROM shop_order_details
"""


def order_revenue(spark, data_dir):
    """Sum of price times quantity over a left join of order lines to products.

    Quantities are summed per product first, so few rows reach the join.
    """
    d = _t(spark, data_dir, "shop_order_details").groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    p = _t(spark, data_dir, "shop_products").select("product_id", "price")
    joined = d.join(p, "product_id", "left")
    return joined.agg(F.sum(F.col("price") * F.col("quantity")).alias("revenue"))


ORDER_REVENUE_SQL = """
SELECT sum(p.price * d.quantity) AS revenue
FROM shop_order_details d LEFT JOIN shop_products p ON d.product_id = p.product_id
"""


def employee_birth_extremes(spark, data_dir):
    """Earliest and latest employee birth dates."""
    e = _t(spark, data_dir, "shop_employees")
    return e.agg(F.min("birth_date").alias("earliest_birthdate"),
                 F.max("birth_date").alias("latest_birthdate"))


EMPLOYEE_BIRTH_EXTREMES_SQL = """
SELECT min(birth_date) AS earliest_birthdate, max(birth_date) AS latest_birthdate
FROM shop_employees
"""


def orders_per_shipper(spark, data_dir):
    """Orders per shipper name over a left join; unknown shippers form the NULL group."""
    o = _t(spark, data_dir, "shop_orders").select("order_id", "shipper_id")
    s = _t(spark, data_dir, "shop_shippers").select("shipper_id", "shipper_name")
    return (o.join(s, "shipper_id", "left").groupBy("shipper_name")
            .agg(F.count("order_id").alias("n_orders")))


ORDERS_PER_SHIPPER_SQL = """
SELECT s.shipper_name, count(o.order_id) AS n_orders
FROM shop_orders o LEFT JOIN shop_shippers s ON o.shipper_id = s.shipper_id
GROUP BY s.shipper_name
"""


def employees_with_many_orders(spark, data_dir, min_orders: int = 10):
    """Orders per employee last name, keeping names with more than ``min_orders``.

    Orders are counted per employee before the join.
    """
    o = _t(spark, data_dir, "shop_orders").groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    e = _t(spark, data_dir, "shop_employees").select("employee_id", "last_name")
    return (o.join(e, "employee_id").groupBy("last_name")
            .agg(F.sum("n").alias("n_orders"))
            .filter(F.col("n_orders") > min_orders))


EMPLOYEES_WITH_MANY_ORDERS_SQL = """
SELECT e.last_name, count(*) AS n_orders
FROM shop_orders o JOIN shop_employees e ON o.employee_id = e.employee_id
GROUP BY e.last_name HAVING count(*) > 10
"""


def customers_per_country(spark, data_dir, min_customers: int = 5):
    """Customers per country (NULL is a group), kept above ``min_customers``, ranked."""
    c = _t(spark, data_dir, "shop_customers")
    groups = (c.groupBy("country").agg(F.count("customer_id").alias("n_customers"))
              .filter(F.col("n_customers") > min_customers))
    order = [F.col("n_customers").desc(), F.col("country").asc_nulls_first()]
    return global_row_number(groups, order, "rank").withColumn("rank", F.col("rank").cast("int"))


CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, n_customers,
       CAST(row_number() OVER (ORDER BY n_customers DESC, country ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT country, count(customer_id) AS n_customers FROM shop_customers GROUP BY country)
WHERE n_customers > 5
"""


# --------------------------------------------------------------------------- sorts and limits

def products_price_top(spark, data_dir, n: int = 3):
    """The ``n`` most expensive products (NULL prices last, ties by id) with their rank."""
    p = _t(spark, data_dir, "shop_products")
    order = [F.col("price").desc_nulls_last(), F.col("product_id").asc()]
    top = p.orderBy(*order).limit(n)
    # Numbering happens after the limit, over at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_id", "product_name", "price")


PRODUCTS_PRICE_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, price
FROM shop_products ORDER BY price DESC NULLS LAST, product_id LIMIT 3
"""


def orders_last(spark, data_dir, n: int = 5):
    """The ``n`` orders with the largest order id, as a tail of an id-ordered table."""
    o = _t(spark, data_dir, "shop_orders")
    return o.orderBy(F.col("order_id").desc()).limit(n).select(*ORDER_COLUMNS)


ORDERS_LAST_SQL = """
SELECT * FROM shop_orders ORDER BY order_id DESC LIMIT 5
"""


def customers_top_percent(spark, data_dir, percent: int = 50):
    """``TOP p PERCENT`` by customer id: the ``ceil(n * p / 100)`` smallest ids."""
    c = _t(spark, data_dir, "shop_customers")
    return leading_percent(c, "customer_id", percent).select(*CUSTOMER_COLUMNS)


CUSTOMERS_TOP_PERCENT_SQL = """
SELECT * FROM shop_customers
ORDER BY customer_id
LIMIT (SELECT CAST(ceil(count(*) * 50 / 100.0) AS BIGINT) FROM shop_customers)
"""


def customers_sorted(spark, data_dir):
    """Position of every customer by country (NULL first), then name descending, then id."""
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "country", "customer_name")
    order = [F.col("country").asc_nulls_first(), F.col("customer_name").desc(),
             F.col("customer_id").asc()]
    return global_row_number(c, order, "pos").select("pos", "customer_id", "country",
                                                      "customer_name")


CUSTOMERS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY country ASC NULLS FIRST, customer_name DESC, customer_id) AS pos,
       customer_id, country, customer_name
FROM shop_customers
"""


# --------------------------------------------------------------------------- table changes

NEW_CUSTOMER_ROWS = [
    # (customer_name, contact_name, address, city, postal_code, country)
    ("Tallowby Provisions", "Ines Marrow", "Kettle Lane 4", "Erlton", "4006", "Erland"),
    ("Quenby Grill", "Orrin Vale", "Dock Road 15", "Erlburg", "4306", "Erland"),
    ("Mossy Tea", "Petra Lune", "Hill Street 19B", "Umdford", None, "Umdoene"),
]


def _customers_table(spark, data_dir, label):
    return VersionedTable(spark, "customers", work_dir(spark, label), [table_path(data_dir, "shop_customers")])


def customer_insert_rows(spark, data_dir, rows=None):
    """INSERT literal rows into named columns; ids continue from the largest one."""
    rows = NEW_CUSTOMER_ROWS if rows is None else rows
    table = _customers_table(spark, data_dir, "customer-insert")
    current = table.read()
    new = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)],
        "seq int, customer_name string, contact_name string, address string, city string, "
        "postal_code string, country string")
    new = with_literal_ids(current, new, "customer_id", "seq")
    return table.append(new)


CUSTOMER_INSERT_ROWS_SQL = """
SELECT * FROM shop_customers
UNION ALL
SELECT m + seq, customer_name, contact_name, address, city, postal_code, country
FROM (VALUES (1, 'Tallowby Provisions', 'Ines Marrow', 'Kettle Lane 4', 'Erlton', '4006', 'Erland'),
             (2, 'Quenby Grill', 'Orrin Vale', 'Dock Road 15', 'Erlburg', '4306', 'Erland'),
             (3, 'Mossy Tea', 'Petra Lune', 'Hill Street 19B', 'Umdford', NULL, 'Umdoene'))
     AS v(seq, customer_name, contact_name, address, city, postal_code, country),
     (SELECT max(customer_id) AS m FROM shop_customers)
"""


def customer_insert_from_suppliers(spark, data_dir, country: str = "Erland"):
    """INSERT ... SELECT: one country's suppliers become customers (name, city, country)."""
    table = _customers_table(spark, data_dir, "customer-insert-select")
    current = table.read()
    s = _t(spark, data_dir, "shop_suppliers").filter(F.col("country") == F.lit(country))
    new = s.select("supplier_id", F.col("supplier_name").alias("customer_name"), "city", "country")
    new = with_next_ids(current, new, "customer_id", [F.col("supplier_id")]).drop("supplier_id")
    return table.append(new)


CUSTOMER_INSERT_FROM_SUPPLIERS_SQL = """
SELECT * FROM shop_customers
UNION ALL
SELECT (SELECT max(customer_id) FROM shop_customers) + row_number() OVER (ORDER BY supplier_id),
       supplier_name, NULL, NULL, city, NULL, country
FROM shop_suppliers WHERE country = 'Erland'
"""


def customer_update_where(spark, data_dir, country: str = "Rinuth",
                          contact_name: str = "Ines Marrow"):
    """UPDATE: set the contact name of one country's customers; others unchanged."""
    table = _customers_table(spark, data_dir, "customer-update")
    current = table.read()
    changed = update_where(current, F.col("country") == F.lit(country),
                           {"contact_name": F.lit(contact_name)})
    return table.replace(changed)


CUSTOMER_UPDATE_WHERE_SQL = """
SELECT customer_id, customer_name,
       CASE WHEN country = 'Rinuth' THEN 'Ines Marrow' ELSE contact_name END AS contact_name,
       address, city, postal_code, country
FROM shop_customers
"""


def customer_delete_where(spark, data_dir, name: str = "Garrow Foods"):
    """DELETE: remove customers with an exact name; NULL conditions keep the row."""
    table = _customers_table(spark, data_dir, "customer-delete")
    current = table.read()
    return table.replace(delete_where(current, F.col("customer_name") == F.lit(name)))


CUSTOMER_DELETE_WHERE_SQL = """
SELECT * FROM shop_customers WHERE NOT coalesce(customer_name = 'Garrow Foods', false)
"""


def customers_backup_copy(spark, data_dir, database: str | None = None):
    """CREATE TABLE customers_backup AS SELECT * (a SELECT INTO); fails if it exists.

    The table lives in a database of its own below the shared work folder, so
    each run creates it once; a second create in the same database fails.
    """
    location = work_dir(spark, "backup")
    db = database or "quarry_" + location.rstrip("/").rsplit("-", 1)[-1]
    source = _t(spark, data_dir, "shop_customers")
    return create_table_as(spark, db, location, "customers_backup", source)


CUSTOMERS_BACKUP_COPY_SQL = "SELECT * FROM shop_customers"


# --------------------------------------------------------------------------- filters

def customers_by_name_param(spark, data_dir, name: str = "O'Brannagh Trading"):
    """SQL with the customer name bound as a parameter, never spliced into the text."""
    c = _t(spark, data_dir, "shop_customers")
    return spark.sql("SELECT * FROM {customers} WHERE customer_name = :name",
                     args={"name": name}, customers=c)


CUSTOMERS_BY_NAME_PARAM_SQL = """
SELECT * FROM shop_customers WHERE customer_name = 'O''Brannagh Trading'
"""


def customers_by_country(spark, data_dir, country: str = "Erland"):
    """Customers whose country equals the parameter exactly."""
    c = _t(spark, data_dir, "shop_customers")
    return c.filter(F.col("country") == F.lit(country))


CUSTOMERS_BY_COUNTRY_SQL = "SELECT * FROM shop_customers WHERE country = 'Erland'"


def customers_and_or(spark, data_dir):
    """``country = 'Rinuth' AND name LIKE 'G%' OR name LIKE 'R%'`` (AND binds tighter)."""
    c = _t(spark, data_dir, "shop_customers")
    name = F.col("customer_name")
    cond = ((F.col("country") == "Rinuth") & like_ascii_ci(name, "G%")) | like_ascii_ci(name, "R%")
    return c.filter(cond)


_FOLD = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CUSTOMERS_AND_OR_SQL = f"""
SELECT * FROM shop_customers
WHERE country = 'Rinuth' AND {_FOLD.format(c='customer_name')} LIKE 'g%'
   OR {_FOLD.format(c='customer_name')} LIKE 'r%'
"""


def customers_not_in_countries(spark, data_dir, countries=("Umdoene", "Erland", "Rinuth")):
    """``NOT (country IN (...))``: NULL countries give NULL and are not returned."""
    c = _t(spark, data_dir, "shop_customers")
    return c.filter(~F.col("country").isin(*countries))


CUSTOMERS_NOT_IN_COUNTRIES_SQL = """
SELECT * FROM shop_customers WHERE NOT (country IN ('Umdoene', 'Erland', 'Rinuth'))
"""


def products_price_between(spark, data_dir, lo: float = 10, hi: float = 20):
    """Products with ``lo <= price <= hi``."""
    p = _t(spark, data_dir, "shop_products")
    return p.filter(F.col("price").between(lo, hi))


PRODUCTS_PRICE_BETWEEN_SQL = "SELECT * FROM shop_products WHERE price BETWEEN 10 AND 20"


def products_outside_price_band(spark, data_dir):
    """``price NOT BETWEEN 10 AND 20 AND category_id IN (1, 2, 3)``."""
    p = _t(spark, data_dir, "shop_products")
    return p.filter(~F.col("price").between(10, 20) & F.col("category_id").isin(1, 2, 3))


PRODUCTS_OUTSIDE_PRICE_BAND_SQL = """
SELECT * FROM shop_products WHERE price NOT BETWEEN 10 AND 20 AND category_id IN (1, 2, 3)
"""


def products_name_between_text(spark, data_dir, lo: str = "Gra", hi: str = "Lis"):
    """Binary-order text range test per named product, with its position by name."""
    p = _t(spark, data_dir, "shop_products").filter(F.col("product_name").isNotNull())
    flagged = p.select("product_id", "product_name",
                       F.col("product_name").between(lo, hi).alias("inside"))
    return global_row_number(flagged, [F.col("product_name"), F.col("product_id")], "pos")


PRODUCTS_NAME_BETWEEN_TEXT_SQL = """
SELECT product_id, product_name, product_name BETWEEN 'Gra' AND 'Lis' AS inside,
       row_number() OVER (ORDER BY product_name, product_id) AS pos
FROM shop_products WHERE product_name IS NOT NULL
"""


def orders_date_between(spark, data_dir, start: str = "2020-07-01", end: str = "2020-07-31"):
    """Orders placed between two dates, both included."""
    o = _t(spark, data_dir, "shop_orders")
    return o.filter(F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


ORDERS_DATE_BETWEEN_SQL = """
SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2020-07-01' AND DATE '2020-07-31'
"""


LIKE_FLAGS = [
    # (output column, tested column, LIKE pattern)
    ("name_a", "customer_name", "a%"),
    ("name_ends_a", "customer_name", "%a"),
    ("name_b_s", "customer_name", "b%s"),
    ("name_or", "customer_name", "%or%"),
    ("name_a3", "customer_name", "a__%"),
    ("name_2nd_r", "customer_name", "_r%"),
    ("name_la", "customer_name", "La%"),
    ("city_on", "city", "%on%"),
    ("city_l_nd", "city", "l_nd__"),
]


def customers_name_like(spark, data_dir):
    """One flag per LIKE pattern, with A-Z matching either case."""
    c = _t(spark, data_dir, "shop_customers")
    return c.select("customer_id", *[like_ascii_ci(F.col(src), pat).alias(out)
                                     for out, src, pat in LIKE_FLAGS])


CUSTOMERS_NAME_LIKE_SQL = "SELECT customer_id, " + ", ".join(
    f"{_FOLD.format(c=src)} LIKE '{pat.lower()}' AS {out}" for out, src, pat in LIKE_FLAGS
) + " FROM shop_customers"


def customers_name_glob(spark, data_dir):
    """Case-sensitive GLOB tests of the customer name."""
    c = _t(spark, data_dir, "shop_customers")
    name = F.col("customer_name")
    return c.select("customer_id", glob_match(name, "[bspBSP]*").alias("glob_bsp"),
                    glob_match(name, "[a-fA-F]*").alias("glob_a_f"))


CUSTOMERS_NAME_GLOB_SQL = """
SELECT customer_id, customer_name GLOB '[bspBSP]*' AS glob_bsp,
       customer_name GLOB '[a-fA-F]*' AS glob_a_f
FROM shop_customers
"""


def customers_missing_postal(spark, data_dir):
    """Customers whose postal code IS NULL (empty text is a value)."""
    return _t(spark, data_dir, "shop_customers").filter(F.col("postal_code").isNull())


CUSTOMERS_MISSING_POSTAL_SQL = "SELECT * FROM shop_customers WHERE postal_code IS NULL"


def products_above_average(spark, data_dir):
    """Products priced above the mean price, as a scalar subquery."""
    p = _t(spark, data_dir, "shop_products")
    return p.filter(F.col("price") > p.agg(F.avg("price")).scalar())


PRODUCTS_ABOVE_AVERAGE_SQL = """
SELECT * FROM shop_products WHERE price > (SELECT avg(price) FROM shop_products)
"""


def customer_countries_distinct(spark, data_dir):
    """Distinct countries (NULL is one row) and the count of non-NULL ones."""
    c = _t(spark, data_dir, "shop_customers").select("country")
    distinct = c.distinct()
    n = distinct.agg(F.count("country")).scalar()
    return distinct.select("country", n.alias("n_distinct"))


CUSTOMER_COUNTRIES_DISTINCT_SQL = """
SELECT DISTINCT country, (SELECT count(DISTINCT country) FROM shop_customers) AS n_distinct
FROM shop_customers
"""


# --------------------------------------------------------------------------- joins

def order_customer_join(spark, data_dir):
    """Orders with their customer's name (inner join)."""
    o = _t(spark, data_dir, "shop_orders").select("order_id", "customer_id", "order_date")
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    return o.join(c, "customer_id").select("order_id", "customer_name", "order_date")


ORDER_CUSTOMER_JOIN_SQL = """
SELECT o.order_id, c.customer_name, o.order_date
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def product_supplier_join(spark, data_dir):
    """Products with their supplier's name (inner join)."""
    p = _t(spark, data_dir, "shop_products").select("product_id", "product_name", "supplier_id")
    s = _t(spark, data_dir, "shop_suppliers").select("supplier_id", "supplier_name")
    return p.join(s, "supplier_id").select("product_id", "product_name", "supplier_name")


PRODUCT_SUPPLIER_JOIN_SQL = """
SELECT p.product_id, p.product_name, s.supplier_name
FROM shop_products p JOIN shop_suppliers s ON p.supplier_id = s.supplier_id
"""


def _with_unmatched(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left outer join as an inner and an anti join: a hot parent's children can then be split over tasks."""
    alone = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(alone, allowMissingColumns=True)


def customer_order_left(spark, data_dir):
    """Every customer with each of its orders; customers without orders get NULL."""
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    o = _t(spark, data_dir, "shop_orders").select("customer_id", "order_id")
    return _with_unmatched(c, o, "customer_id").select("customer_id", "customer_name", "order_id")


CUSTOMER_ORDER_LEFT_SQL = """
SELECT c.customer_id, c.customer_name, o.order_id
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def employee_order_right(spark, data_dir):
    """Orders RIGHT JOIN employees: every employee, with NULL order when it has none."""
    o = _t(spark, data_dir, "shop_orders").select("order_id", "employee_id")
    e = _t(spark, data_dir, "shop_employees").select("employee_id", "last_name", "first_name")
    return _with_unmatched(e, o, "employee_id").select("employee_id", "order_id", "last_name", "first_name")


EMPLOYEE_ORDER_RIGHT_SQL = """
SELECT e.employee_id, o.order_id, e.last_name, e.first_name
FROM shop_orders o RIGHT JOIN shop_employees e ON o.employee_id = e.employee_id
"""


def customer_order_full(spark, data_dir):
    """Full outer join of customers and orders; unmatched rows of both sides stay."""
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    o = _t(spark, data_dir, "shop_orders").select("customer_id", "order_id")
    strangers = o.join(c.select("customer_id"), "customer_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("string").alias("customer_name"), "order_id")
    known = _with_unmatched(c, o, "customer_id").select("customer_id", "customer_name", "order_id")
    return known.unionByName(strangers)


CUSTOMER_ORDER_FULL_SQL = """
SELECT c.customer_id, c.customer_name, o.order_id
FROM shop_customers c FULL JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customer_same_city_pairs(spark, data_dir, rows_per_task: int = 2_000):
    """Ordered pairs of different customers in the same city (a self join).

    The result is quadratic in a city's size; hot cities are salted so that
    their pairs are produced by several tasks.
    """
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name", "city")
    pairs = joins.salted_self_pairs(c, "city", "customer_id", ["customer_name"], rows_per_task)
    return pairs.select("customer_id_1", "customer_id_2", "customer_name_1", "customer_name_2",
                        "city")


CUSTOMER_SAME_CITY_PAIRS_SQL = """
SELECT a.customer_id AS customer_id_1, b.customer_id AS customer_id_2,
       a.customer_name AS customer_name_1, b.customer_name AS customer_name_2, a.city
FROM shop_customers a, shop_customers b
WHERE a.customer_id <> b.customer_id AND a.city = b.city
"""


def customers_without_orders(spark, data_dir):
    """Customers no order refers to (an anti join)."""
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    o = _t(spark, data_dir, "shop_orders").select("customer_id").distinct()
    return c.join(o, "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.customer_id, c.customer_name
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.customer_id IS NULL
"""


def customers_in_orders(spark, data_dir):
    """``customer_id IN (SELECT customer_id FROM orders)``, as a semi join."""
    c = _t(spark, data_dir, "shop_customers")
    o = _t(spark, data_dir, "shop_orders").select("customer_id").distinct()
    return c.join(o, "customer_id", "left_semi")


CUSTOMERS_IN_ORDERS_SQL = """
SELECT * FROM shop_customers WHERE customer_id IN (SELECT customer_id FROM shop_orders)
"""


def customers_not_in_orders(spark, data_dir):
    """``customer_id NOT IN (SELECT customer_id FROM orders)`` with NULL-aware semantics."""
    c = _t(spark, data_dir, "shop_customers")
    o = _t(spark, data_dir, "shop_orders")
    return joins.not_in(c, "customer_id", o, "customer_id").select(*CUSTOMER_COLUMNS)


CUSTOMERS_NOT_IN_ORDERS_SQL = """
SELECT * FROM shop_customers WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders)
"""


def suppliers_with_cheap_products(spark, data_dir, max_price: float = 10):
    """``EXISTS (product of this supplier with price < max_price)``."""
    s = _t(spark, data_dir, "shop_suppliers").select("supplier_id", "supplier_name")
    p = _t(spark, data_dir, "shop_products").filter(F.col("price") < max_price).select("supplier_id").distinct()
    return s.join(p, "supplier_id", "left_semi")


SUPPLIERS_WITH_CHEAP_PRODUCTS_SQL = """
SELECT supplier_id, supplier_name FROM shop_suppliers s
WHERE EXISTS (SELECT 1 FROM shop_products p WHERE p.supplier_id = s.supplier_id AND p.price < 10)
"""


def products_ordered_in_bulk(spark, data_dir, quantity: int = 10):
    """``product_id = ANY (lines with quantity = q)``, as a semi join."""
    p = _t(spark, data_dir, "shop_products").select("product_id", "product_name")
    d = (_t(spark, data_dir, "shop_order_details").filter(F.col("quantity") == quantity)
         .select("product_id").distinct())
    return p.join(d, "product_id", "left_semi")


PRODUCTS_ORDERED_IN_BULK_SQL = """
SELECT product_id, product_name FROM shop_products
WHERE product_id IN (SELECT product_id FROM shop_order_details WHERE quantity = 10)
"""


def products_all_quantity(spark, data_dir, quantity: int = 10):
    """``product_id = ALL (lines with quantity = q)`` with correct empty and NULL cases."""
    p = _t(spark, data_dir, "shop_products").select("product_id", "product_name")
    d = _t(spark, data_dir, "shop_order_details").filter(F.col("quantity") == quantity)
    return joins.equals_all(p, "product_id", d, "product_id")


PRODUCTS_ALL_QUANTITY_SQL = """
SELECT product_id, product_name FROM shop_products
WHERE product_id = ALL (SELECT product_id FROM shop_order_details WHERE quantity = 10)
"""


def products_none_different(spark, data_dir, quantity: int = 10):
    """Products for which no order line of another quantity names a different product."""
    p = _t(spark, data_dir, "shop_products").select("product_id", "product_name")
    d = _t(spark, data_dir, "shop_order_details").filter(F.col("quantity") != quantity)
    return joins.none_different(p, "product_id", d, "product_id")


PRODUCTS_NONE_DIFFERENT_SQL = """
SELECT product_id, product_name FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_details d
                  WHERE d.quantity <> 10 AND d.product_id <> p.product_id)
"""


# --------------------------------------------------------------------------- unions

def customer_supplier_countries(spark, data_dir):
    """UNION of customer and supplier countries (duplicates removed, NULL once)."""
    c = _t(spark, data_dir, "shop_customers").select("country")
    s = _t(spark, data_dir, "shop_suppliers").select("country")
    return c.union(s).distinct()


CUSTOMER_SUPPLIER_COUNTRIES_SQL = """
SELECT country FROM shop_customers UNION SELECT country FROM shop_suppliers
"""


def customer_supplier_cities(spark, data_dir, country: str = "Umdoene"):
    """UNION of one country's customer and supplier cities, each branch filtered first."""
    cond = F.col("country") == F.lit(country)
    c = _t(spark, data_dir, "shop_customers").filter(cond).select("city", "country")
    s = _t(spark, data_dir, "shop_suppliers").filter(cond).select("city", "country")
    return c.union(s).distinct()


CUSTOMER_SUPPLIER_CITIES_SQL = """
SELECT city, country FROM shop_customers WHERE country = 'Umdoene'
UNION
SELECT city, country FROM shop_suppliers WHERE country = 'Umdoene'
"""


def cities_union_all(spark, data_dir, country: str = "Umdoene"):
    """UNION ALL of one country's customer and supplier cities, duplicates kept."""
    cond = F.col("country") == F.lit(country)
    c = _t(spark, data_dir, "shop_customers").filter(cond).select("city", "country")
    s = _t(spark, data_dir, "shop_suppliers").filter(cond).select("city", "country")
    return c.union(s)


CITIES_UNION_ALL_SQL = """
SELECT city, country FROM shop_customers WHERE country = 'Umdoene'
UNION ALL
SELECT city, country FROM shop_suppliers WHERE country = 'Umdoene'
"""


def contacts_tagged_union(spark, data_dir):
    """Customer and supplier contacts with a literal type column, duplicates removed."""
    cols = ["contact_name", "city", "country"]
    c = _t(spark, data_dir, "shop_customers").select(F.lit("Customer").alias("type"), *cols)
    s = _t(spark, data_dir, "shop_suppliers").select(F.lit("Supplier").alias("type"), *cols)
    return c.union(s).distinct()


CONTACTS_TAGGED_UNION_SQL = """
SELECT 'Customer' AS type, contact_name, city, country FROM shop_customers
UNION
SELECT 'Supplier', contact_name, city, country FROM shop_suppliers
"""


# --------------------------------------------------------------------------- scalar functions

def customer_address_line(spark, data_dir):
    """Address, postal code, city and country joined by ', '; NULL parts count as empty."""
    c = _t(spark, data_dir, "shop_customers")
    sep = F.lit(", ")
    parts = [F.coalesce(F.col(x), F.lit("")) for x in ("address", "postal_code", "city", "country")]
    line = F.concat(parts[0], sep, parts[1], sep, parts[2], sep, parts[3])
    return c.select("customer_id", "customer_name", line.alias("address_line"))


CUSTOMER_ADDRESS_LINE_SQL = """
SELECT customer_id, customer_name,
       coalesce(address, '') || ', ' || coalesce(postal_code, '') || ', ' ||
       coalesce(city, '') || ', ' || coalesce(country, '') AS address_line
FROM shop_customers
"""


def product_price_band(spark, data_dir):
    """Low (under 20), medium (20 to 50) or high cost; NULL price falls to high."""
    p = _t(spark, data_dir, "shop_products")
    band = (F.when(F.col("price") < 20, "Low Cost")
            .when((F.col("price") >= 20) & (F.col("price") <= 50), "Medium Cost")
            .otherwise("High Cost"))
    return p.select("product_id", "product_name", "price", band.alias("price_category"))


PRODUCT_PRICE_BAND_SQL = """
SELECT product_id, product_name, price,
       CASE WHEN price < 20 THEN 'Low Cost'
            WHEN price >= 20 AND price <= 50 THEN 'Medium Cost'
            ELSE 'High Cost' END AS price_category
FROM shop_products
"""


def order_line_value(spark, data_dir):
    """Value of every order line; a missing price, quantity or product counts as zero."""
    d = _t(spark, data_dir, "shop_order_details").select("order_detail_id", "order_id",
                                                         "product_id", "quantity")
    p = _t(spark, data_dir, "shop_products").select("product_id", "price")
    value = F.coalesce(F.col("price"), F.lit(0.0)) * F.coalesce(F.col("quantity"), F.lit(0)).cast("double")
    return d.join(p, "product_id", "left").select("order_detail_id", "order_id",
                                                  value.alias("line_value"))


ORDER_LINE_VALUE_SQL = """
SELECT d.order_detail_id, d.order_id,
       coalesce(p.price, 0) * CAST(coalesce(d.quantity, 0) AS DOUBLE) AS line_value
FROM shop_order_details d LEFT JOIN shop_products p ON d.product_id = p.product_id
"""


def category_revenue_share(spark, data_dir):
    """Revenue per product category, its share of all revenue, and its rank.

    Quantities per product join the products (lines with unknown products, or
    NULL price or quantity, add nothing); revenue is summed per category as
    decimals, so the result does not depend on summation order.  The share
    and rank are computed over the per-category table, which is checkpointed
    once so the total and the ranking do not repeat the join.
    """
    d = _t(spark, data_dir, "shop_order_details").groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    p = _t(spark, data_dir, "shop_products").select("product_id", "category_id", "price")
    value = (F.col("price").cast("decimal(20,4)") * F.col("quantity").cast("decimal(20,0)"))
    per_cat = (d.join(p, "product_id").filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())
               .groupBy("category_id").agg(F.sum(value).alias("_rev")))
    per_cat = per_cat.checkpoint(eager=True)
    total = per_cat.agg(F.sum(F.col("_rev").cast("double"))).scalar()
    shares = per_cat.select("category_id", F.col("_rev"),
                            F.col("_rev").cast("double").alias("revenue"),
                            F.try_divide(F.col("_rev").cast("double"), total).alias("share"))
    order = [F.col("_rev").desc(), F.col("category_id").asc_nulls_first()]
    return global_row_number(shares, order, "rank").select(
        "category_id", "revenue", "share", F.col("rank").cast("int").alias("rank"))


CATEGORY_REVENUE_SHARE_SQL = """
WITH per_cat AS (
    SELECT p.category_id,
           sum(CAST(p.price AS DECIMAL(20, 4)) * CAST(d.quantity AS DECIMAL(20, 0))) AS rev
    FROM shop_order_details d JOIN shop_products p ON d.product_id = p.product_id
    WHERE p.price IS NOT NULL AND d.quantity IS NOT NULL
    GROUP BY p.category_id
)
SELECT category_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / sum(CAST(rev AS DOUBLE)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY rev DESC, category_id ASC NULLS FIRST) AS INTEGER) AS rank
FROM per_cat
"""
