"""Baskets, category sales and product sheets against SQL and hand-made cases."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from helpers import compare_with_sql

from quarry.plans import sales


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [(sales.products_ordered_together, sales.PRODUCTS_ORDERED_TOGETHER_SQL), (sales.category_sales_report, sales.CATEGORY_SALES_REPORT_SQL)],
)
def test_reports_equal_sql(spark, data_root, folder, query, sql):
    compare_with_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_baskets_of_all_sizes_give_each_pair_once(spark):
    pick = random.Random(1)
    baskets = [(i, sorted(pick.sample(range(40), n))) for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 40])]
    expected = Counter(pair for _, products in baskets for pair in combinations(products, 2))
    found = sales.basket_pairs(spark.createDataFrame(baskets, "order_id bigint, products array<bigint>"), block=4)
    assert Counter(map(tuple, found.collect())) == expected


def test_lift_by_hand(spark):
    products = spark.createDataFrame([(1, "tea"), (2, "tea"), (3, "milk"), (4, "salt")], "product_id bigint, product_name string")
    lines = spark.createDataFrame([(10, 1), (10, 2), (10, 2), (10, 99), (11, 1), (11, 2), (12, 3), (13, 1), (14, 99)], "order_id bigint, product_id bigint")
    rows = list(map(tuple, sales.ordered_together(lines.unionByName(lines), products).collect()))
    assert rows == [(1, 2, "tea", "tea", 2, 3, 2, pytest.approx(2 * 4 / 6))]


def write_sheet(path, header: str) -> str:
    path.mkdir()
    # Made up for the test: cells with separators, quotes, line breaks, spaces and nothing in them.
    lines = [header, '1,"a,""b""\nc",7," é ","",1.50', '2,"",8,"x\r\ny",box,', "3,tab\tin,9,,crate,12345678901234.99"]
    (path / "sheet.csv").write_bytes("\n".join(lines).encode())
    return str(path)


def test_sheet_is_loaded_by_position_and_loading_again_changes_nothing(spark, tmp_path):
    expected = [
        (1, 'a,"b"\nc', 7, " é ", "", Decimal("1.50")),
        (2, "", 8, "x\r\ny", "box", Decimal("0.00")),
        (3, "tab\tin", 9, None, "crate", Decimal("12345678901234.99")),
    ]
    for i, header in enumerate([",b,c,d,e,f", "list_price,title,title,,pack,product_no"]):
        table = sales.reload_products(spark, write_sheet(tmp_path / str(i), header), "sheet_of_test", str(tmp_path / "table"))
        assert sorted(map(tuple, table.collect())) == expected
        assert table.schema.simpleString() == sales.PRODUCT_SHEET.simpleString()
    spark.sql("DROP TABLE sheet_of_test")
