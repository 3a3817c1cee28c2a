"""Shop jobs against DuckDB statements of the same results, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from quarry.plans import shop
from tests.compare import assert_same

CASES = [
    (shop.product_price_by_category, shop.PRODUCT_PRICE_BY_CATEGORY_SQL),
    (shop.product_price_totals, shop.PRODUCT_PRICE_TOTALS_SQL),
    (shop.order_quantity_per_order, shop.ORDER_QUANTITY_PER_ORDER_SQL),
    (shop.order_detail_totals, shop.ORDER_DETAIL_TOTALS_SQL),
    (shop.order_revenue, shop.ORDER_REVENUE_SQL),
    (shop.employee_birth_extremes, shop.EMPLOYEE_BIRTH_EXTREMES_SQL),
    (shop.orders_per_shipper, shop.ORDERS_PER_SHIPPER_SQL),
    (shop.employees_with_many_orders, shop.EMPLOYEES_WITH_MANY_ORDERS_SQL),
    (shop.customers_per_country, shop.CUSTOMERS_PER_COUNTRY_SQL),
    (shop.products_price_top, shop.PRODUCTS_PRICE_TOP_SQL),
    (shop.orders_last, shop.ORDERS_LAST_SQL),
    (shop.customers_top_percent, shop.CUSTOMERS_TOP_PERCENT_SQL),
    (shop.customers_sorted, shop.CUSTOMERS_SORTED_SQL),
    (shop.customer_insert_rows, shop.CUSTOMER_INSERT_ROWS_SQL),
    (shop.customer_insert_from_suppliers, shop.CUSTOMER_INSERT_FROM_SUPPLIERS_SQL),
    (shop.customer_update_where, shop.CUSTOMER_UPDATE_WHERE_SQL),
    (shop.customer_delete_where, shop.CUSTOMER_DELETE_WHERE_SQL),
    (shop.customers_backup_copy, shop.CUSTOMERS_BACKUP_COPY_SQL),
    (shop.customers_by_name_param, shop.CUSTOMERS_BY_NAME_PARAM_SQL),
    (shop.customers_by_country, shop.CUSTOMERS_BY_COUNTRY_SQL),
    (shop.customers_and_or, shop.CUSTOMERS_AND_OR_SQL),
    (shop.customers_not_in_countries, shop.CUSTOMERS_NOT_IN_COUNTRIES_SQL),
    (shop.products_price_between, shop.PRODUCTS_PRICE_BETWEEN_SQL),
    (shop.products_outside_price_band, shop.PRODUCTS_OUTSIDE_PRICE_BAND_SQL),
    (shop.products_name_between_text, shop.PRODUCTS_NAME_BETWEEN_TEXT_SQL),
    (shop.orders_date_between, shop.ORDERS_DATE_BETWEEN_SQL),
    (shop.customers_name_like, shop.CUSTOMERS_NAME_LIKE_SQL),
    (shop.customers_name_glob, shop.CUSTOMERS_NAME_GLOB_SQL),
    (shop.customers_missing_postal, shop.CUSTOMERS_MISSING_POSTAL_SQL),
    (shop.products_above_average, shop.PRODUCTS_ABOVE_AVERAGE_SQL),
    (shop.customer_countries_distinct, shop.CUSTOMER_COUNTRIES_DISTINCT_SQL),
    (shop.order_customer_join, shop.ORDER_CUSTOMER_JOIN_SQL),
    (shop.product_supplier_join, shop.PRODUCT_SUPPLIER_JOIN_SQL),
    (shop.customer_order_left, shop.CUSTOMER_ORDER_LEFT_SQL),
    (shop.employee_order_right, shop.EMPLOYEE_ORDER_RIGHT_SQL),
    (shop.customer_order_full, shop.CUSTOMER_ORDER_FULL_SQL),
    (shop.customer_same_city_pairs, shop.CUSTOMER_SAME_CITY_PAIRS_SQL),
    (shop.customers_without_orders, shop.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (shop.customers_in_orders, shop.CUSTOMERS_IN_ORDERS_SQL),
    (shop.customers_not_in_orders, shop.CUSTOMERS_NOT_IN_ORDERS_SQL),
    (shop.suppliers_with_cheap_products, shop.SUPPLIERS_WITH_CHEAP_PRODUCTS_SQL),
    (shop.products_ordered_in_bulk, shop.PRODUCTS_ORDERED_IN_BULK_SQL),
    (shop.products_all_quantity, shop.PRODUCTS_ALL_QUANTITY_SQL),
    (shop.products_none_different, shop.PRODUCTS_NONE_DIFFERENT_SQL),
    (shop.customer_supplier_countries, shop.CUSTOMER_SUPPLIER_COUNTRIES_SQL),
    (shop.customer_supplier_cities, shop.CUSTOMER_SUPPLIER_CITIES_SQL),
    (shop.cities_union_all, shop.CITIES_UNION_ALL_SQL),
    (shop.contacts_tagged_union, shop.CONTACTS_TAGGED_UNION_SQL),
    (shop.customer_address_line, shop.CUSTOMER_ADDRESS_LINE_SQL),
    (shop.product_price_band, shop.PRODUCT_PRICE_BAND_SQL),
    (shop.order_line_value, shop.ORDER_LINE_VALUE_SQL),
    (shop.category_revenue_share, shop.CATEGORY_REVENUE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_backup_copy_fails_when_present(spark, sf001):
    first = shop.customers_backup_copy(spark, sf001, database="quarry_backup_test")
    n = first.count()
    with pytest.raises(Exception):
        shop.customers_backup_copy(spark, sf001, database="quarry_backup_test")
    assert spark.table("quarry_backup_test.customers_backup").count() == n


def test_changes_are_seen_by_later_reads(spark, sf001):
    changed = shop.customer_delete_where(spark, sf001)
    assert spark.table("customers").count() == changed.count()
    assert spark.table("customers").filter("customer_name = 'Garrow Foods'").count() == 0


def test_like_and_glob_semantics(spark):
    from pyspark.sql import functions as F
    from quarry.functions.patterns import glob_match, like_ascii_ci
    df = spark.createDataFrame([("Alfred",), ("Émile",), ("émile",), ("a_b\\c",), (None,)], "s string")
    got = df.select(like_ascii_ci(F.col("s"), "a%").alias("a"), like_ascii_ci(F.col("s"), "é%").alias("e"),
                    like_ascii_ci(F.col("s"), "a\\b%").alias("bs"),
                    glob_match(F.col("s"), "[a-fA-F]*").alias("g")).collect()
    assert [tuple(r) for r in got] == [(True, False, False, True), (False, False, False, False),
                                       (False, True, False, False), (True, False, False, True),
                                       (None, None, None, None)]


def test_top_percent_rounds_up(spark):
    from quarry.operators.ordering import leading_percent
    df = spark.range(1, 8).withColumnRenamed("id", "k")
    assert sorted(r[0] for r in leading_percent(df, "k", 50).collect()) == [1, 2, 3, 4]
    big = spark.range(0, 5003).withColumnRenamed("id", "k")
    assert leading_percent(big, "k", 37).count() == 1852
