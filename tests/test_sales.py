"""Shop analyses over several tables: results against DuckDB, and what they set aside."""

from __future__ import annotations

import os

import pytest

from quarry.plans import sales
from tests.compare import assert_same

CASES = [
    (sales.shop_monthly_sales, sales.SHOP_MONTHLY_SALES_SQL),
    (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sales.shop_integrity_audit, sales.SHOP_INTEGRITY_AUDIT_SQL),
    (sales.shop_customer_retention, sales.SHOP_CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data), data, sql)


def test_rows_set_aside(spark, tmp_path):
    # A made-up shop: line 1 is fine and stored twice, every other line lacks something.
    tables = {
        "shop_customers": ("customer_id long, country string", [(1, " Norway ")]),
        "shop_employees": ("employee_id long", [(1,)]),
        "shop_shippers": ("shipper_id long", [(1,)]),
        "shop_suppliers": ("supplier_id long", [(1,), (2,)]),
        "shop_products": ("product_id long, supplier_id long, category_id int, price double",
                          [(1, 1, 3, 2.5), (2, None, 3, None)]),
        "shop_orders": ("order_id long, customer_id long, employee_id long, shipper_id long, order_date string",
                        [(1, 1, 1, 1, "2024-02-09"), (2, 8, 1, None, None)]),
        "shop_order_details": ("order_detail_id long, order_id long, product_id long, quantity int",
                               [(1, 1, 1, 4), (1, 1, 1, 4), (2, 9, 1, 1), (3, 2, 1, 1), (4, 1, 9, 1), (5, 1, 2, 1),
                                (6, 1, 1, None)]),
    }
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for name, (schema, rows) in tables.items():
        df = spark.createDataFrame(rows, schema)
        df = df.withColumn("order_date", df.order_date.cast("date")) if name == "shop_orders" else df
        df.write.parquet(f"{data}/{name}.parquet")
    found = [tuple(r)[1:] for r in sales.shop_monthly_sales(spark, data, out).collect()]
    assert found == [("Norway", 3, 1, 4, 10.0)]
    reasons = {r.order_detail_id: r.reason for r in spark.read.parquet(f"{out}/unusable_lines").collect()}
    assert reasons == {2: "no such order", 3: "order without date", 4: "no such product", 5: "product without price",
                       6: "no quantity"}
    audit = {r.child_column: tuple(r)[3:] for r in sales.shop_integrity_audit(spark, data, out).collect()}
    assert audit == {"customer_id": (2, 0, 1, 0, 1), "employee_id": (2, 0, 0, 0, 2), "shipper_id": (2, 1, 0, 0, 1),
                     "supplier_id": (2, 1, 0, 1, 1), "order_id": (6, 0, 1, 0, 4), "product_id": (6, 0, 1, 0, 4)}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/repeated_keys").collect()] == [("shop_order_details", 1, 2)]
    assert {(r.child, r.child_column) for r in spark.read.parquet(f"{out}/orphan_rows").collect()} == {
        ("shop_orders", "customer_id"), ("shop_order_details", "order_id"), ("shop_order_details", "product_id")}


def test_repeated_parents_double_no_children(spark):
    children = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None), (5, 1)], "id long, parent long")
    parents = spark.createDataFrame([(7,), (7,), (8,), (9,), (9,)], "parent long")
    assert tuple(sales.reference_audit(children, parents, "parent").first()) == (5, 1, 1, 2, 2)


def test_lines_without_an_order_share_none(spark, tmp_path):
    lines = [(1, 1, 10), (2, 1, 11), (3, 2, 10), (4, None, 10), (5, None, 11), (6, 3, 12)]
    spark.createDataFrame(lines, "order_detail_id long, order_id long, product_id long").write.parquet(f"{tmp_path}/shop_order_details.parquet")
    assert [tuple(r) for r in sales.products_bought_together(spark, str(tmp_path)).collect()] == [(10, 11, 1, 1 * 3 / (2 * 1))]
