"""Broken references and retention against SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import compare_with_sql

from quarry.plans import customers as C


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(C.shop_foreign_keys, C.SHOP_FOREIGN_KEYS_SQL), (C.customer_retention, C.CUSTOMER_RETENTION_SQL)])
def test_reports_equal_sql(spark, data_root, folder, query, sql):
    compare_with_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_rows_with_broken_keys_are_set_apart(spark, tmp_path):
    tables = {
        "shop_customers": spark.createDataFrame([(1,)], "customer_id bigint"),
        "shop_suppliers": spark.createDataFrame([(5,)], "supplier_id bigint"),
        "shop_products": spark.createDataFrame([(7, 5), (8, 6)], "product_id bigint, supplier_id bigint"),
        "shop_orders": spark.createDataFrame([(10, 1), (11, 2), (12, None)], "order_id bigint, customer_id bigint"),
        "shop_order_lines": spark.createDataFrame(
            [(100, 11, 8), (101, 99, 98), (101, 99, 98), (102, 10, 98)], "order_line_id bigint, order_id bigint, product_id bigint"
        ),
    }
    found = sorted(map(tuple, C.check_foreign_keys(tables, str(tmp_path)).collect()))
    assert found == [
        ("shop_order_lines", "order_id", 101, 99), ("shop_order_lines", "product_id", 101, 98), ("shop_order_lines", "product_id", 102, 98),
        ("shop_orders", "customer_id", 11, 2), ("shop_products", "supplier_id", 8, 6),
    ]
    lines = spark.read.parquet(f"{tmp_path}/shop_order_lines")
    assert [r.order_line_id for r in lines.filter("valid = 'true'").collect()] == [100]
    assert {r.order_line_id: r.broken_keys for r in lines.filter("valid = 'false'").collect()} == {101: ["order_id", "product_id"], 102: ["product_id"]}


def test_retention_by_hand(spark):
    day = dt.date
    orders = [(1, 1, day(2023, 12, 31)), (2, 1, day(2024, 2, 1)), (3, 1, day(2024, 2, 29)), (4, 2, day(2023, 12, 1)), (5, 9, day(2023, 1, 1)), (6, None, day(2023, 1, 1))]
    lines = [(1, 1, 7, 2), (1, 1, 7, 2), (2, 2, 7, None), (3, 3, 8, 4), (4, 4, 7, 1)]
    found = C.retention(
        spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_date date"),
        spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint"),
        spark.createDataFrame(lines, "order_line_id bigint, order_id bigint, product_id bigint, quantity bigint"),
        spark.createDataFrame([(7, Decimal("1.10"))], "product_id bigint, price decimal(18,2)"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (day(2023, 12, 1), 0, 2, 2, 1.0, Decimal("3.30")), (day(2023, 12, 1), 2, 2, 1, 0.5, Decimal("0.00")),
    ]
