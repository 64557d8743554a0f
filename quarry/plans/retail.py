"""Retail queries over the shop tables (customers, orders, order lines, products, suppliers).

Each query is a function ``(spark, data_dir) -> DataFrame``.  Beside most of
them sits a ``*_SQL`` constant: the same result stated in plain SQL over the
tables as views, used by the tests as an independent statement of what the
query returns.

Scale notes: products and suppliers are fixed-size dimensions and are joined
by broadcast if small enough; customers, orders and order lines grow with the
data and are joined by shuffle (adaptive execution may still broadcast a side
it measures as small).  Grouped counts use partial aggregation, so a hot city
or product is combined map-side before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.conditional import case_when
from quarry.functions.text import concat_text, like_ascii_ci
from quarry.operators.changes import (
    assign_keys,
    delete_where,
    insert_from_query,
    insert_rows,
    read_high_water,
    recreate_table,
    update_where,
    write_high_water,
)
from quarry.operators.relational import (
    not_in,
    semi_join_exists,
    semi_join_in,
    with_any_all,
    with_position,
)
from quarry.session import run_dir
from quarry.sources.tables import SHOP_CUSTOMERS, SHOP_ORDERS, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _date(s: str):
    return F.lit(dt.date.fromisoformat(s))


# ---------------------------------------------------------------------------
# Conditionals, filters and predicates

ORDER_LINE_SIZE_CLASS_SQL = """
SELECT order_line_id, quantity,
       CASE WHEN quantity > 30 THEN 'large' WHEN quantity = 30 THEN 'medium'
            WHEN quantity < 30 THEN 'small' ELSE 'unknown' END AS size_class
FROM shop_order_lines
"""


def order_line_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order line large / medium / small by quantity; null quantity is unknown."""
    q = F.col("quantity")
    lines = _t(spark, data_dir, "shop_order_lines")
    return lines.select(
        "order_line_id",
        "quantity",
        case_when([(q > 30, "large"), (q == 30, "medium"), (q < 30, "small")], "unknown").alias("size_class"),
    )


PRODUCTS_PRICE_ANY_ALL_SQL = """
SELECT * FROM (
  SELECT product_id, price,
         price > ALL (SELECT price FROM shop_products WHERE category_name = 'Seafood') AS above_all_seafood,
         price > ANY (SELECT price FROM shop_products WHERE category_name = 'Beverages') AS above_any_beverage
  FROM shop_products)
WHERE above_all_seafood OR above_any_beverage
"""


def products_price_any_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced above ALL Seafood prices or above ANY Beverages price."""
    products = _t(spark, data_dir, "shop_products").select("product_id", "price", "category_name")
    seafood = products.filter(F.col("category_name") == "Seafood")
    beverages = products.filter(F.col("category_name") == "Beverages")
    flagged = with_any_all(products, "price", seafood, "price", [("above_all_seafood", ">", "all")])
    flagged = with_any_all(flagged, "price", beverages, "price", [("above_any_beverage", ">", "any")])
    return flagged.filter(F.col("above_all_seafood") | F.col("above_any_beverage")).select(
        "product_id", "price", "above_all_seafood", "above_any_beverage"
    )


CUSTOMERS_POSTAL_ABOVE_SQL = """
SELECT customer_id, customer_name, postal_code FROM shop_customers WHERE postal_code > '12000'
"""


def customers_postal_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes compared with '12000' as text (binary order), never cast to a number."""
    c = _t(spark, data_dir, "shop_customers")
    return c.filter(F.col("postal_code") > F.lit("12000")).select("customer_id", "customer_name", "postal_code")


PRODUCTS_NAME_LIKE_SQL = """
SELECT product_id, product_name FROM shop_products
WHERE translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'b%s'
"""


def products_name_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names matching LIKE 'b%s' with only A-Z folded to lower case."""
    p = _t(spark, data_dir, "shop_products")
    return p.filter(like_ascii_ci("product_name", "b%s")).select("product_id", "product_name")


PRODUCTS_FILTER_MIX_SQL = """
SELECT product_id, product_name, category_name, price FROM shop_products
WHERE category_name IN ('Beverages', 'Seafood', 'Condiments') AND price BETWEEN 10 AND 20
   OR (category_name NOT IN ('Produce') AND NOT price < 50)
"""


def products_filter_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _t(spark, data_dir, "shop_products")
    cat, price = F.col("category_name"), F.col("price")
    cond = (cat.isin("Beverages", "Seafood", "Condiments") & price.between(10, 20)) | (
        ~cat.isin("Produce") & ~(price < 50)
    )
    return p.filter(cond).select("product_id", "product_name", "category_name", "price")


CUSTOMERS_MISSING_ADDRESS_SQL = """
SELECT customer_id, customer_name, (SELECT count(address) FROM shop_customers) AS with_address
FROM shop_customers WHERE address IS NULL
"""


def customers_missing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers")
    with_address = c.agg(F.count("address")).scalar()  # evaluated once, as a scalar subquery
    return c.filter(F.col("address").isNull()).select(
        "customer_id", "customer_name", with_address.alias("with_address")
    )


ORDERS_IN_DATE_RANGE_SQL = """
SELECT order_id, customer_id, order_date FROM shop_orders
WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def orders_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _t(spark, data_dir, "shop_orders")
    return o.filter(F.col("order_date").between(_date("2024-03-01"), _date("2024-03-31"))).select(
        "order_id", "customer_id", "order_date"
    )


CUSTOMER_CONTACT_LINE_SQL = """
SELECT customer_id, contact_name || ', ' || address || ', ' || city AS contact_line FROM shop_customers
"""


def customer_contact_line(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers")
    return c.select(
        "customer_id",
        concat_text("contact_name", F.lit(", "), "address", F.lit(", "), "city").alias("contact_line"),
    )


# ---------------------------------------------------------------------------
# Joins and subqueries

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, c.customer_name, o.order_date
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _t(spark, data_dir, "shop_orders").select("order_id", "customer_id", "order_date")
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    return o.join(c, "customer_id", "inner").select("order_id", "customer_id", "customer_name", "order_date")


ORDER_LINES_ENRICHED_SQL = """
SELECT l.order_line_id, l.order_id, p.product_name, s.supplier_name, l.quantity
FROM shop_order_lines l
JOIN shop_products p ON l.product_id = p.product_id
JOIN shop_suppliers s ON p.supplier_id = s.supplier_id
"""


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "shop_order_lines")
    products = _t(spark, data_dir, "shop_products").select("product_id", "product_name", "supplier_id")
    suppliers = _t(spark, data_dir, "shop_suppliers").select("supplier_id", "supplier_name")
    dims = products.join(suppliers, "supplier_id", "inner")
    return lines.join(dims, "product_id", "inner").select(
        "order_line_id", "order_id", "product_name", "supplier_name", "quantity"
    )


CUSTOMERS_LEFT_ORDERS_SQL = """
SELECT c.customer_id, c.customer_name, o.order_id, o.order_date,
       coalesce(CAST(o.order_id AS VARCHAR), 'no order') AS order_label
FROM shop_customers c
LEFT JOIN (SELECT * FROM shop_orders
           WHERE order_date >= DATE '2024-03-01' AND order_date < DATE '2024-04-01') o
  ON c.customer_id = o.customer_id
"""


def _without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The customers that none of the orders names."""
    named = orders.select(F.col("customer_id").alias("_named")).filter("_named IS NOT NULL").distinct()
    return customers.join(named, F.col("customer_id") == F.col("_named"), "left_anti")


def customers_left_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the orders of a month (LEFT JOIN), keeping customers without any.

    Planned as an inner join plus the customers without orders: adaptive
    execution can split the orders of one busy customer only in an inner join.
    """
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    o = _t(spark, data_dir, "shop_orders").filter(
        (F.col("order_date") >= _date("2024-03-01")) & (F.col("order_date") < _date("2024-04-01"))
    ).select("customer_id", "order_id", "order_date")
    return o.join(c, "customer_id").unionByName(_without_orders(c, o), allowMissingColumns=True).select(
        "customer_id",
        "customer_name",
        "order_id",
        "order_date",
        F.coalesce(F.col("order_id").cast("string"), F.lit("no order")).alias("order_label"),
    )


ORDER_LINES_RIGHT_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, l.order_line_id, l.quantity
FROM shop_order_lines l RIGHT JOIN shop_products p ON l.product_id = p.product_id
"""


def order_lines_right_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its order lines (RIGHT JOIN), keeping products never ordered.

    Planned as the inner join of lines with the broadcast product table plus
    the products whose id is absent from the distinct ordered ids: the same
    rows as the outer join, without shuffling the order lines by product
    (where one popular product would load a single task).
    """
    lines = _t(spark, data_dir, "shop_order_lines").select("product_id", "order_line_id", "quantity")
    products = _t(spark, data_dir, "shop_products").select("product_id", "product_name")
    matched = lines.join(products, "product_id", "inner")
    ordered_ids = lines.select(F.col("product_id").alias("_pid")).filter(F.col("_pid").isNotNull()).distinct()
    never = products.join(ordered_ids, F.col("product_id") == F.col("_pid"), "left_anti").select(
        "product_id",
        "product_name",
        F.lit(None).cast("bigint").alias("order_line_id"),
        F.lit(None).cast("bigint").alias("quantity"),
    )
    return matched.select("product_id", "product_name", "order_line_id", "quantity").unionByName(never)


ORDERS_FULL_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_date, coalesce(o.customer_id, c.customer_id) AS customer_id, c.customer_name
FROM (SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-07') o
FULL OUTER JOIN (SELECT * FROM shop_customers WHERE starts_with(postal_code, '1')) c
  ON o.customer_id = c.customer_id
"""


def orders_full_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A week's orders and the customers of one postal area, matched where possible (FULL JOIN).

    Planned as a left join from the orders plus the customers without orders,
    so that the orders of a busy customer, or of none, can be split.
    """
    o = _t(spark, data_dir, "shop_orders").filter(
        F.col("order_date").between(_date("2024-06-01"), _date("2024-06-07"))
    ).select("order_id", "order_date", "customer_id")
    c = _t(spark, data_dir, "shop_customers").filter(F.col("postal_code").startswith("1")).select(
        "customer_id", "customer_name"
    )
    return o.join(c, "customer_id", "left").unionByName(_without_orders(c, o), allowMissingColumns=True).select(
        "order_id", "order_date", "customer_id", "customer_name"
    )


SUPPLIER_PAIRS_SAME_COUNTRY_SQL = """
SELECT a.supplier_id AS supplier_a, b.supplier_id AS supplier_b, a.country
FROM shop_suppliers a JOIN shop_suppliers b ON a.country = b.country AND a.supplier_id <> b.supplier_id
"""


def supplier_pairs_same_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of different suppliers in one country (an equi-join on country).

    The output grows with the square of a country's supplier count; it is
    meant for the fixed-size supplier dimension, not for fact tables.
    """
    s = _t(spark, data_dir, "shop_suppliers").select("supplier_id", "country")
    a, b = s.alias("a"), s.alias("b")
    pairs = a.join(
        b, (F.col("a.country") == F.col("b.country")) & (F.col("a.supplier_id") != F.col("b.supplier_id")), "inner"
    )
    return pairs.select(
        F.col("a.supplier_id").alias("supplier_a"), F.col("b.supplier_id").alias("supplier_b"), F.col("a.country")
    )


CUSTOMERS_ORDERED_IN_MONTH_SQL = """
SELECT customer_id, customer_name FROM shop_customers
WHERE customer_id IN (SELECT customer_id FROM shop_orders
                      WHERE order_date >= DATE '2024-11-01' AND order_date < DATE '2024-12-01')
"""


def customers_ordered_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    o = _t(spark, data_dir, "shop_orders").filter(
        (F.col("order_date") >= _date("2024-11-01")) & (F.col("order_date") < _date("2024-12-01"))
    )
    return semi_join_in(c, "customer_id", o, "customer_id")


CUSTOMERS_NOT_IN_ORDERS_SQL = """
SELECT customer_id, customer_name FROM shop_customers
WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders)
"""


def customers_not_in_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    o = _t(spark, data_dir, "shop_orders")
    return not_in(c, "customer_id", o, "customer_id")


SUPPLIERS_WITH_EXPENSIVE_PRODUCTS_SQL = """
SELECT s.supplier_id, s.supplier_name FROM shop_suppliers s
WHERE EXISTS (SELECT 1 FROM shop_products p WHERE p.supplier_id = s.supplier_id AND p.price > 50)
"""


def suppliers_with_expensive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "shop_suppliers").select("supplier_id", "supplier_name")
    p = _t(spark, data_dir, "shop_products").filter(F.col("price") > 50).select(
        F.col("supplier_id").alias("_sid")
    ).distinct()
    return semi_join_exists(s, p, F.col("supplier_id") == F.col("_sid"))


PRODUCTS_ABOVE_AVERAGE_PRICE_SQL = """
SELECT product_id, product_name, price, (SELECT avg(price) FROM shop_products)::DOUBLE AS avg_price
FROM shop_products WHERE price > (SELECT avg(price) FROM shop_products)
"""


def products_above_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products above the exact (decimal) average price; the average is shown as a double."""
    p = _t(spark, data_dir, "shop_products")
    avg = p.agg(F.avg("price")).scalar()  # exact decimal average (6 places), a scalar subquery
    return p.filter(F.col("price") > avg).select(
        "product_id", "product_name", "price", avg.cast("double").alias("avg_price")
    )


# ---------------------------------------------------------------------------
# Aggregates

CUSTOMER_COUNTRIES_DISTINCT_SQL = "SELECT DISTINCT country FROM shop_customers"


def customer_countries_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "shop_customers").select("country").distinct()


PRODUCT_PRICE_STATS_SQL = """
SELECT (SELECT count(*) FROM shop_products) AS products,
       (SELECT count(DISTINCT category_name) FROM shop_products) AS categories,
       (SELECT count(*) FROM (SELECT DISTINCT category_name FROM shop_products)) AS categories_with_null,
       (SELECT min(price) FROM shop_products) AS min_price,
       (SELECT max(price) FROM shop_products) AS max_price,
       (SELECT avg(price) FROM shop_products)::DOUBLE AS avg_price,
       (SELECT sum(quantity) FROM shop_order_lines)::BIGINT AS line_quantity
"""


def product_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts (with and without null as a value), min, max and mean price; total line quantity."""
    p = _t(spark, data_dir, "shop_products")
    lines = _t(spark, data_dir, "shop_order_lines")
    stats = p.agg(
        F.count(F.lit(1)).alias("products"),
        F.countDistinct("category_name").alias("categories"),
        (
            F.countDistinct("category_name")
            + F.max(F.col("category_name").isNull().cast("int"))
        ).alias("categories_with_null"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"),
    )
    qty = lines.agg(F.sum("quantity").cast("bigint")).scalar()  # a scalar subquery over the lines
    return stats.select(
        "products",
        "categories",
        F.coalesce(F.col("categories_with_null"), F.lit(0)).cast("bigint").alias("categories_with_null"),
        "min_price",
        "max_price",
        "avg_price",
        qty.alias("line_quantity"),
    )


COUNTRIES_WITH_MANY_CUSTOMERS_SQL = """
SELECT country, count(*) AS customers FROM shop_customers GROUP BY country HAVING count(*) > 5
"""


def countries_with_many_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers")
    return c.groupBy("country").agg(F.count(F.lit(1)).alias("customers")).filter(F.col("customers") > 5)


PRODUCTS_PER_SUPPLIER_SQL = """
SELECT s.supplier_id, s.supplier_name, count(*) AS products
FROM shop_products p JOIN shop_suppliers s ON p.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name HAVING count(*) > 5
"""


def products_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per supplier id (equal names stay apart), keeping suppliers with more than five."""
    p = _t(spark, data_dir, "shop_products").select("supplier_id")
    s = _t(spark, data_dir, "shop_suppliers").select("supplier_id", "supplier_name")
    return (
        p.join(s, "supplier_id", "inner")
        .groupBy("supplier_id", "supplier_name")
        .agg(F.count(F.lit(1)).alias("products"))
        .filter(F.col("products") > 5)
    )


PRODUCT_ORDER_SUMMARY_SQL = """
SELECT l.product_id, p.product_name, count(*) AS lines, avg(l.quantity) AS avg_quantity
FROM shop_order_lines l LEFT JOIN shop_products p ON l.product_id = p.product_id
GROUP BY l.product_id, p.product_name
"""


def product_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered product: line count and mean quantity (a per-item rating summary)."""
    lines = _t(spark, data_dir, "shop_order_lines")
    products = _t(spark, data_dir, "shop_products").select("product_id", "product_name")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("quantity").alias("avg_quantity")
    )
    return per_product.join(products, "product_id", "left").select(
        "product_id", "product_name", "lines", "avg_quantity"
    )


ORDER_REVENUE_SQL = """
SELECT l.order_id, count(*) AS lines, CAST(sum(p.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM shop_order_lines l LEFT JOIN shop_products p ON l.product_id = p.product_id
GROUP BY ROLLUP (l.order_id)
"""


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count per order, plus a grand-total row with a null order_id."""
    lines = _t(spark, data_dir, "shop_order_lines").select("order_id", "product_id", "quantity")
    products = _t(spark, data_dir, "shop_products").select("product_id", "price")
    joined = lines.join(products, "product_id", "left")
    amount = (F.col("price") * F.col("quantity")).cast("decimal(38,2)")
    orders = joined.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).cast("decimal(38,2)").alias("revenue"))
    # An aggregate without keys has its row even if there are no lines.
    total = orders.agg(
        F.lit(None).cast("bigint").alias("order_id"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    # Lines without an order_id count in the total but are not an order.
    return orders.filter(F.col("order_id").isNotNull()).unionByName(total)


PRODUCT_NAME_BUCKETS_SQL = """
SELECT bucket, count(product_name) AS products FROM (
  SELECT product_name,
         CASE WHEN product_name BETWEEN 'A' AND 'F' THEN 'A-F'
              WHEN product_name BETWEEN 'G' AND 'M' THEN 'G-M'
              WHEN product_name BETWEEN 'N' AND 'Z' THEN 'N-Z' ELSE 'other' END AS bucket
  FROM shop_products) GROUP BY bucket
"""


def product_name_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _t(spark, data_dir, "shop_products")
    name = F.col("product_name")
    bucket = case_when(
        [(name.between("A", "F"), "A-F"), (name.between("G", "M"), "G-M"), (name.between("N", "Z"), "N-Z")],
        "other",
    )
    return p.groupBy(bucket.alias("bucket")).agg(F.count("product_name").alias("products"))


# ---------------------------------------------------------------------------
# Sorts, limits and slices

TOP_EXPENSIVE_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, price
FROM shop_products ORDER BY price DESC, product_id LIMIT 10
"""


def top_expensive_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive products, numbered from 1 (ties by product_id)."""
    p = _t(spark, data_dir, "shop_products").select("product_id", "product_name", "price")
    order = [F.col("price").desc(), F.col("product_id").asc()]
    top = p.orderBy(*order).limit(k)  # per-task top-k, then a final merge of k rows per task
    w = Window.orderBy(*order)  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("position"), "product_id", "product_name", "price")


CUSTOMERS_SORTED_BY_EXPRESSION_SQL = """
SELECT row_number() OVER (ORDER BY coalesce(postal_code, country) ASC NULLS FIRST, customer_id) AS position,
       customer_id, coalesce(postal_code, country) AS sort_key
FROM shop_customers
"""


def customers_sorted_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in order of postal code, or country when the code is missing."""
    c = _t(spark, data_dir, "shop_customers")
    keyed = c.select("customer_id", F.coalesce("postal_code", "country").alias("sort_key"))
    placed = with_position(keyed, [F.col("sort_key").asc_nulls_first(), F.col("customer_id").asc()], "_p")
    return placed.select((F.col("_p") + 1).alias("position"), "customer_id", "sort_key")


ORDERS_SLICE_SQL = """
WITH o AS (SELECT row_number() OVER (ORDER BY order_date ASC NULLS FIRST, order_id) - 1 AS position,
                  order_id, order_date FROM shop_orders),
     n AS (SELECT count(*) AS n FROM shop_orders)
SELECT 'head' AS part, position, order_id, order_date FROM o WHERE position < 5
UNION ALL
SELECT 'page', position, order_id, order_date FROM o WHERE position >= 100 AND position < 200
UNION ALL
SELECT 'tail', position, order_id, order_date FROM o, n WHERE position >= n.n - 5
"""


def orders_slice(spark: SparkSession, data_dir: str, head: int = 5, page: tuple[int, int] = (100, 200),
                 tail: int = 5) -> DataFrame:
    """Head, a positional page and tail of the orders by (date nulls first, id).

    Head and page are ``ORDER BY .. LIMIT`` (per-task top-k); the tail is
    the top-k of the reversed order, placed with the table's row count.
    """
    o = _t(spark, data_dir, "shop_orders").select("order_id", "order_date")
    asc = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc()]
    desc = [F.col("order_date").desc_nulls_last(), F.col("order_id").desc()]
    w_asc = Window.orderBy(*asc)
    w_desc = Window.orderBy(*desc)
    head_df = o.orderBy(*asc).limit(head).select(
        F.lit("head").alias("part"), (F.row_number().over(w_asc) - 1).cast("bigint").alias("position"),
        "order_id", "order_date",
    )
    start, stop = page
    page_df = o.orderBy(*asc).offset(start).limit(stop - start).select(
        F.lit("page").alias("part"), (F.row_number().over(w_asc) - 1 + start).cast("bigint").alias("position"),
        "order_id", "order_date",
    )
    n = o.agg(F.count(F.lit(1))).scalar()  # evaluated once, as a scalar subquery
    tail_df = o.orderBy(*desc).limit(tail).select(
        F.lit("tail").alias("part"),
        (n - F.row_number().over(w_desc)).cast("bigint").alias("position"),
        "order_id", "order_date",
    )
    return head_df.unionByName(page_df).unionByName(tail_df)


# ---------------------------------------------------------------------------
# Set operations

SHOP_CITIES_UNION_SQL = "SELECT city FROM shop_customers UNION SELECT city FROM shop_suppliers"


def shop_cities_union(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers").select("city")
    s = _t(spark, data_dir, "shop_suppliers").select("city")
    return c.union(s).distinct()


SHOP_CITIES_UNION_ALL_SQL = """
SELECT city, country FROM shop_customers WHERE starts_with(postal_code, '0')
UNION ALL SELECT city, country FROM shop_suppliers
"""


def shop_cities_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers").filter(F.col("postal_code").startswith("0")).select("city", "country")
    s = _t(spark, data_dir, "shop_suppliers").select("city", "country")
    return c.unionByName(s)


SHOP_CITIES_TAGGED_SQL = """
SELECT 'customer' AS source, city FROM shop_customers UNION SELECT 'supplier', city FROM shop_suppliers
"""


def shop_cities_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _t(spark, data_dir, "shop_customers").select(F.lit("customer").alias("source"), "city")
    s = _t(spark, data_dir, "shop_suppliers").select(F.lit("supplier").alias("source"), "city")
    return c.unionByName(s).distinct()


# ---------------------------------------------------------------------------
# Table changes

RETAIL_CUSTOMER_CHANGES_SQL = """
WITH m AS (SELECT max(customer_id) AS m FROM shop_customers),
ins AS (
  SELECT customer_id, customer_name, contact_name, address, city, postal_code, country FROM shop_customers
  UNION ALL
  SELECT m.m + i, 'New Customer ' || i, NULL, NULL, 'Newtown', NULL, NULL FROM m, range(1, 6) t(i)),
upd AS (
  SELECT customer_id, customer_name, contact_name, address,
         CASE WHEN postal_code = '' THEN 'Unknown' ELSE city END AS city,
         CASE WHEN postal_code = '' THEN NULL ELSE postal_code END AS postal_code, country
  FROM ins)
SELECT * FROM upd WHERE NOT coalesce(ends_with(customer_name, ' Markt'), false)
"""


def customer_changes(spark: SparkSession, customers: DataFrame, root: str,
                     table_name: str | None = None) -> DataFrame:
    """Insert five stand-in customers, blank postal codes to 'Unknown', delete '* Markt' names.

    The snapshot chain lives under ``root``: one ``root/v-<id>`` folder per run and a
    stored high-water mark of issued ids.  The catalog table ``table_name``
    is created with declared types if absent and pointed at each new
    snapshot; the folder being read is never written.
    """
    name = table_name or f"shop_customers_{uuid.uuid4().hex[:12]}"
    known = spark.catalog.tableExists(name)
    recreate_table(spark, name, SHOP_CUSTOMERS, f"{root}/v0", if_absent=True)
    current = spark.table(name)
    if not known:
        current = customers.select(*[f.name for f in SHOP_CUSTOMERS.fields])
    mark_path = f"{root}/_high_water"
    high_water = read_high_water(spark, mark_path)

    new_rows = spark.range(1, 6).select(
        F.col("id").alias("_order"),
        F.concat(F.lit("New Customer "), F.col("id").cast("string")).alias("customer_name"),
        F.lit("Newtown").alias("city"),
    )
    keyed, _ = assign_keys(current, new_rows, "customer_id", [F.col("_order")], high_water)
    table = insert_rows(current, keyed.drop("_order"))
    blank = F.col("postal_code") == ""
    table = update_where(table, blank, {"city": "Unknown", "postal_code": F.lit(None).cast("string")})
    table = delete_where(table, F.col("customer_name").endswith(" Markt"))

    version = f"{root}/v-{uuid.uuid4().hex}"
    table.write.mode("overwrite").parquet(version)
    snapshot = spark.read.schema(SHOP_CUSTOMERS).parquet(version)
    # The mark comes first: a run that breaks off in between skips ids but never issues one twice.
    write_high_water(spark, mark_path, keyed.agg(F.max("customer_id").alias("high_water")))
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
    return snapshot


def retail_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _t(spark, data_dir, "shop_customers")
    return customer_changes(spark, customers, run_dir(spark, "customer-changes"))


ORDER_ARCHIVE_INSERT_SQL = """
SELECT order_id, customer_id, employee_id, order_date, shipper_id FROM shop_orders
WHERE order_date < DATE '2024-01-01'
"""


def archive_orders(spark: SparkSession, orders: DataFrame, table_name: str, location: str,
                   before: str = "2024-01-01") -> DataFrame:
    """Append orders dated before ``before`` to an archive table, created with the orders schema if absent."""
    recreate_table(spark, table_name, SHOP_ORDERS, location, if_absent=True)
    old = orders.filter(F.col("order_date") < _date(before)).select(*[f.name for f in SHOP_ORDERS.fields])
    insert_from_query(spark, table_name, old)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def order_archive_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _t(spark, data_dir, "shop_orders")
    name = f"order_archive_{uuid.uuid4().hex[:12]}"
    return archive_orders(spark, orders, name, run_dir(spark, "order-archive"))
