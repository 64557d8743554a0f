"""Sales reports and product import of the shop: baskets, monthly sales per category, and reloading a product sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import format_amount
from quarry.operators.changes import delete_all_rows, insert_columns, recreate_table
from quarry.session import written_once
from quarry.sources.files import query_tables, scan_csv_by_position
from quarry.sources.tables import read_table

#: Products of a basket that one task pairs with each other; larger baskets are dealt out in blocks.
BLOCK = 200


def _pairs(left: Column, right: Column) -> Column:
    """All pairs ``(product_a, product_b)`` of two sorted lists with the smaller product first."""
    with_larger = F.transform(left, lambda a: F.transform(F.filter(right, lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    return F.explode(F.flatten(with_larger))


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row ``product_a, product_b`` for each pair in each basket (``order_id``, sorted ``products``).

    A basket of up to ``block`` products is paired where it lies. A larger one
    is cut into blocks, and each pair of blocks goes to a task of its own
    choice, so no task lists all pairs of a very large basket.
    """
    small = baskets.filter(F.size("products") <= block).select(_pairs(F.col("products"), F.col("products")).alias("pair"))
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    blocks = baskets.filter(F.size("products") > block).select("order_id", "products", F.explode(starts).alias("i"))
    blocks = blocks.select("*", F.explode(F.sequence("i", F.size("products"), F.lit(block))).alias("j"))
    blocks = blocks.select("order_id", "i", "j", F.slice("products", F.col("i"), block).alias("left"), F.slice("products", F.col("j"), block).alias("right"))
    large = blocks.repartition("order_id", "i", "j").select(
        _pairs(F.col("left"), F.when(F.col("i") == F.col("j"), F.col("left")).otherwise(F.col("right"))).alias("pair")
    )
    return small.unionByName(large).select("pair.*")


def ordered_together(lines: DataFrame, products: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share an order, in how many orders, and how much more often than chance (``lift``).

    Pairs are counted within each task before they are shuffled.
    """
    known = lines.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi").distinct()
    baskets = written_once(known.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products")), "baskets")
    both = basket_pairs(baskets, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    single = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    single = single.join(products.select("product_id", "product_name"), "product_id")
    for side in ("a", "b"):
        own = single.select(F.col("product_id").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"), F.col("orders").alias(f"orders_{side}"))
        both = both.join(own, f"product_{side}")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders_both") * total / (F.col("orders_a") * F.col("orders_b"))
    return both.select("product_a", "product_b", "name_a", "name_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, product_name FROM shop_order_lines JOIN shop_products USING (product_id)),
single AS (SELECT product_id, count(*) AS orders FROM items GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.product_name AS name_a, b.product_name AS name_b,
       count(*) AS orders_both, any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (any_value(sa.orders) * any_value(sb.orders)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
GROUP BY 1, 2, 3, 4
"""


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are ordered together, and how much more often than chance."""
    return ordered_together(read_table(spark, data_dir, "shop_order_lines"), read_table(spark, data_dir, "shop_products"))


# ---------------------------------------------------------------------------
# Sales per category and month

#: Asked over tables by name; Spark finds a table in any letter case.
CATEGORY_SALES_QUERY = """
SELECT trunc(o.order_date, 'month') AS month, p.category_name, count(DISTINCT o.order_id) AS orders,
       sum(coalesce(l.quantity, 0)) AS quantity, CAST(sum(p.price * coalesce(l.quantity, 0)) AS DECIMAL(38, 2)) AS revenue
FROM (SELECT DISTINCT order_line_id, order_id, product_id, quantity FROM Shop_Order_Lines) l
JOIN SHOP_ORDERS o ON l.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN Shop_Products p ON l.product_id = p.product_id
WHERE c.customer_name NOT LIKE 'A%' AND c.customer_name NOT LIKE 'a%' AND p.price NOT BETWEEN 10 AND 20
GROUP BY 1, 2
"""

CATEGORY_SALES_REPORT_SQL = """
WITH sales AS (
  SELECT date_trunc('month', order_date)::DATE AS month, category_name, count(DISTINCT order_id) AS orders,
         sum(coalesce(quantity, 0))::BIGINT AS quantity, sum(price * coalesce(quantity, 0))::DECIMAL(38, 2) AS revenue
  FROM (SELECT DISTINCT * FROM shop_order_lines) JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
  JOIN shop_products USING (product_id)
  WHERE customer_name NOT ILIKE 'a%' AND (price < 10 OR price > 20) GROUP BY ALL)
SELECT *, '$' || revenue::VARCHAR AS revenue_text FROM sales
"""


def category_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, quantity and revenue per category, without customers under A and products from 10 to 20 dollars."""
    names = ["shop_order_lines", "shop_orders", "shop_customers", "shop_products"]
    sales = query_tables(spark, CATEGORY_SALES_QUERY, {name: read_table(spark, data_dir, name) for name in names})
    return sales.withColumn("revenue_text", format_amount("revenue"))


# ---------------------------------------------------------------------------
# Import of a product sheet

PRODUCT_SHEET = T.StructType(
    [
        T.StructField("product_no", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("supplier_no", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("pack", T.StringType()),
        T.StructField("list_price", T.DecimalType(18, 2)),
    ]
)


def reload_products(spark: SparkSession, sheet: str, table: str, location: str) -> DataFrame:
    """Load the CSV sheet at ``sheet`` into catalog table ``table``, made anew at ``location``, and return the table.

    Columns are named by position, whatever the header says. A product without
    a price is inserted without that column, so the table's default of 0
    applies. All rows of the table go before loading, so another run over the
    same location gives the same rows.
    """
    recreate_table(spark, table, PRODUCT_SHEET, location, defaults={"list_price": "0"})
    delete_all_rows(spark, table)
    rows = scan_csv_by_position(spark, sheet, PRODUCT_SHEET)
    priced = F.col("list_price").isNotNull()
    insert_columns(spark, table, rows.filter(priced))
    insert_columns(spark, table, rows.filter(~priced).drop("list_price"))
    return spark.table(table)
