"""Physical plans: no Cartesian products, filters and columns pushed into the scans."""

from __future__ import annotations

import pytest

from quarry.plans import cars, gdp, reviews, shop, tweets


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [getattr(shop, n) for n in [
    "order_customer_join", "product_supplier_join", "customer_order_left", "employee_order_right",
    "customer_order_full", "customer_same_city_pairs", "customers_without_orders",
    "customers_in_orders", "customers_not_in_orders", "suppliers_with_cheap_products",
    "products_ordered_in_bulk", "products_all_quantity", "products_above_average",
    "order_revenue", "orders_per_shipper", "order_line_value"]] + [
    cars.car_crosstab, cars.car_correlation, cars.car_histogram, gdp.gdp_transform,
    tweets.tweet_term_frequency]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_nested_loop(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filter_reaches_scan(spark, sf001):
    plan = plan_of(shop.customers_by_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Erland)]" in plan


def test_date_range_reaches_scan(spark, sf001):
    plan = plan_of(shop.orders_date_between(spark, sf001))
    assert "GreaterThanOrEqual(order_date,2020-07-01)" in plan
    assert "LessThanOrEqual(order_date,2020-07-31)" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_of(shop.customer_order_left(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,customer_name:string>" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint>" in plan


def test_top_terms_use_group_limit(spark, sf001):
    plan = plan_of(tweets.tweet_vocabulary(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_row_numbers_need_no_single_partition_window(spark, sf001):
    plan = plan_of(shop.customers_sorted(spark, sf001))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_group_limits_run_before_the_shuffle(spark, sf001):
    for df in (reviews.review_quota_batch(spark, sf001), gdp.gdp_region_rank(spark, sf001)):
        assert "WindowGroupLimit" in plan_of(df)


def test_html_parsed_once_per_plan(spark, sf001):
    assert plan_of(reviews.parsed_reviews(spark, sf001)).count("MapInPandas") == 1
    # The job stores the parsed blocks, and its result and report read them from there.
    assert "MapInPandas" not in plan_of(reviews.review_block_parse(spark, sf001))
