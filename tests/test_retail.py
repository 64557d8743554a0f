"""Retail queries against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest
from helpers import compare_with_sql

from quarry.operators.relational import not_in
from quarry.plans import retail as R

CASES = [
    (R.order_line_size_class, R.ORDER_LINE_SIZE_CLASS_SQL),
    (R.products_price_any_all, R.PRODUCTS_PRICE_ANY_ALL_SQL),
    (R.customers_postal_above, R.CUSTOMERS_POSTAL_ABOVE_SQL),
    (R.products_name_like, R.PRODUCTS_NAME_LIKE_SQL),
    (R.products_filter_mix, R.PRODUCTS_FILTER_MIX_SQL),
    (R.customers_missing_address, R.CUSTOMERS_MISSING_ADDRESS_SQL),
    (R.orders_in_date_range, R.ORDERS_IN_DATE_RANGE_SQL),
    (R.customer_contact_line, R.CUSTOMER_CONTACT_LINE_SQL),
    (R.orders_with_customers, R.ORDERS_WITH_CUSTOMERS_SQL),
    (R.order_lines_enriched, R.ORDER_LINES_ENRICHED_SQL),
    (R.customers_left_orders, R.CUSTOMERS_LEFT_ORDERS_SQL),
    (R.order_lines_right_products, R.ORDER_LINES_RIGHT_PRODUCTS_SQL),
    (R.orders_full_customers, R.ORDERS_FULL_CUSTOMERS_SQL),
    (R.supplier_pairs_same_country, R.SUPPLIER_PAIRS_SAME_COUNTRY_SQL),
    (R.customers_ordered_in_month, R.CUSTOMERS_ORDERED_IN_MONTH_SQL),
    (R.customers_not_in_orders, R.CUSTOMERS_NOT_IN_ORDERS_SQL),
    (R.suppliers_with_expensive_products, R.SUPPLIERS_WITH_EXPENSIVE_PRODUCTS_SQL),
    (R.products_above_average_price, R.PRODUCTS_ABOVE_AVERAGE_PRICE_SQL),
    (R.customer_countries_distinct, R.CUSTOMER_COUNTRIES_DISTINCT_SQL),
    (R.product_price_stats, R.PRODUCT_PRICE_STATS_SQL),
    (R.countries_with_many_customers, R.COUNTRIES_WITH_MANY_CUSTOMERS_SQL),
    (R.products_per_supplier, R.PRODUCTS_PER_SUPPLIER_SQL),
    (R.product_order_summary, R.PRODUCT_ORDER_SUMMARY_SQL),
    (R.order_revenue, R.ORDER_REVENUE_SQL),
    (R.product_name_buckets, R.PRODUCT_NAME_BUCKETS_SQL),
    (R.top_expensive_products, R.TOP_EXPENSIVE_PRODUCTS_SQL),
    (R.customers_sorted_by_expression, R.CUSTOMERS_SORTED_BY_EXPRESSION_SQL),
    (R.orders_slice, R.ORDERS_SLICE_SQL),
    (R.shop_cities_union, R.SHOP_CITIES_UNION_SQL),
    (R.shop_cities_union_all, R.SHOP_CITIES_UNION_ALL_SQL),
    (R.shop_cities_tagged, R.SHOP_CITIES_TAGGED_SQL),
    (R.retail_customer_changes, R.RETAIL_CUSTOMER_CHANGES_SQL),
    (R.order_archive_insert, R.ORDER_ARCHIVE_INSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_retail_query_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    compare_with_sql(query(spark, data_dir), data_dir, sql)


def test_not_in_three_valued(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    no_null = spark.createDataFrame([(1,)], "k bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "k bigint")
    empty = spark.createDataFrame([], "k bigint")
    assert sorted(r.k for r in not_in(left, "k", no_null, "k").collect()) == [2]
    assert not_in(left, "k", with_null, "k").count() == 0
    assert not_in(left, "k", empty, "k").count() == 3


def test_assign_keys_respects_high_water(spark):
    from pyspark.sql import functions as F

    from quarry.operators.changes import assign_keys

    table = spark.createDataFrame([(1,), (10,)], "id bigint")
    rows = spark.createDataFrame([("b",), ("a",)], "name string")
    keyed, _ = assign_keys(table, rows, "id", [F.col("name")], high_water=15)
    assert sorted((r.name, r.id) for r in keyed.collect()) == [("a", 16), ("b", 17)]


def test_customer_changes_chain(spark, small_dir, tmp_path):
    from quarry.sources.tables import read_table

    customers = read_table(spark, small_dir, "shop_customers")
    top = customers.agg({"customer_id": "max"}).first()[0]
    root = str(tmp_path / "chain")
    first = R.customer_changes(spark, customers, root, "chain_customers")
    assert first.filter("city = 'Newtown'").agg({"customer_id": "min"}).first()[0] == top + 1
    second = R.customer_changes(spark, customers, root, "chain_customers")
    new_ids = sorted(r.customer_id for r in second.filter("city = 'Newtown'").collect())
    assert new_ids == list(range(top + 1, top + 11))
    assert first.count() + 5 == second.count()


def test_outer_joins_keep_every_row(spark, tmp_path):
    customers = [(1, "Ada", "10"), (2, "Bo", "11"), (3, "Cy", "20"), (None, "Di", "12")]
    spark.createDataFrame(customers, "customer_id bigint, customer_name string, postal_code string").write.parquet(f"{tmp_path}/shop_customers.parquet")
    orders = [(7, 1, "2024-03-05"), (8, 1, "2024-03-05"), (9, None, "2024-03-05"), (10, 1, "2024-06-02"), (11, None, "2024-06-02"), (12, 3, "2024-06-02")]
    orders = spark.createDataFrame(orders, "order_id bigint, customer_id bigint, day string")
    orders.selectExpr("order_id", "customer_id", "date(day) AS order_date").write.parquet(f"{tmp_path}/shop_orders.parquet")
    left = {(r.customer_name, r.order_label) for r in R.customers_left_orders(spark, str(tmp_path)).collect()}
    assert left == {("Ada", "7"), ("Ada", "8"), ("Bo", "no order"), ("Cy", "no order"), ("Di", "no order")}
    full = [(r.order_id, r.customer_id, r.customer_name) for r in R.orders_full_customers(spark, str(tmp_path)).collect()]
    assert sorted(full, key=str) == sorted([(10, 1, "Ada"), (11, None, None), (12, 3, None), (None, 2, "Bo"), (None, None, "Di")], key=str)
