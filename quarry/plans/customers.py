"""Checks and reports over the shop's linked tables: broken references, and how long new customers stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.files import write_split
from quarry.sources.tables import read_table

#: Per referring table, its key and the columns that refer to another table's column of the same name.
FOREIGN_KEYS = {
    "shop_orders": ("order_id", {"customer_id": "shop_customers"}),
    "shop_order_lines": ("order_line_id", {"order_id": "shop_orders", "product_id": "shop_products"}),
    "shop_products": ("product_id", {"supplier_id": "shop_suppliers"}),
}


def with_broken_keys(rows: DataFrame, referred: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``broken_keys``: the columns whose value is not null and missing from the table referred to."""
    found = rows
    for column, table in referred.items():
        known = table.select(F.col(column).alias(f"known_{column}")).distinct()
        found = found.join(known, F.col(column) == F.col(f"known_{column}"), "left")
    broken = [F.when(F.col(column).isNotNull() & F.col(f"known_{column}").isNull(), column) for column in referred]
    return found.select(*rows.columns, F.array_compact(F.array(*broken)).alias("broken_keys"))


def check_foreign_keys(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each referring table without its violations and those as a quarantine table; return one row per violation.

    Keys are checked against whole tables as delivered, so a row that is
    itself set apart can still be referred to. Copies of a row are one row.
    """
    reports = []
    for name, (key, references) in FOREIGN_KEYS.items():
        checked = with_broken_keys(tables[name].dropDuplicates([key]), {column: tables[to] for column, to in references.items()})
        _, violations = write_split(checked.withColumn("valid", F.size("broken_keys") == 0), f"{out_dir}/{name}", "valid")
        for column in references:
            own = violations.filter(F.array_contains("broken_keys", column))
            reports.append(own.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).alias("row_id"), F.col(column).alias("missing_id")))
    return reduce(DataFrame.unionByName, reports)


SHOP_FOREIGN_KEYS_SQL = """
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, order_id AS row_id, customer_id AS missing_id
FROM shop_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT DISTINCT 'shop_order_lines', 'order_id', order_line_id, order_id
FROM shop_order_lines l WHERE order_id IS NOT NULL AND NOT EXISTS (FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL SELECT DISTINCT 'shop_order_lines', 'product_id', order_line_id, product_id
FROM shop_order_lines l WHERE product_id IS NOT NULL AND NOT EXISTS (FROM shop_products p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'shop_products', 'supplier_id', product_id, supplier_id
FROM shop_products p WHERE supplier_id IS NOT NULL AND NOT EXISTS (FROM shop_suppliers s WHERE s.supplier_id = p.supplier_id)
"""


def shop_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the shop tables that refer to something that doesn't exist."""
    names = [*FOREIGN_KEYS, "shop_customers", "shop_suppliers"]
    return check_foreign_keys({name: read_table(spark, data_dir, name) for name in names}, run_dir(spark, "foreign-keys"))


# ---------------------------------------------------------------------------
# Retention


def retention(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per cohort (month of a customer's first order) and later month: how many ordered again, and for how much.

    Orders are summed up per customer and month first, so a customer with very
    many orders is a few rows when the cohorts are formed.
    """
    sold = lines.dropDuplicates(["order_line_id"]).join(products.select("product_id", "price"), "product_id")
    spent = sold.groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("spent"))
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi").join(spent, "order_id", "left")
    monthly = known.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("spent").alias("spent"))
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.months_between("month", "cohort")).cast("int")
    active = placed.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    first = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("customers", first).select(
        "cohort", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "revenue"
    )


CUSTOMER_RETENTION_SQL = """
WITH spent AS (SELECT order_id, sum(price * coalesce(quantity, 0)) AS spent
               FROM (SELECT DISTINCT * FROM shop_order_lines) JOIN shop_products USING (product_id) GROUP BY 1),
known AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, coalesce(spent, 0) AS spent
          FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN spent USING (order_id)),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM known GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, any_value(customers) AS customers,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / any_value(customers) AS retention,
       sum(spent)::DECIMAL(38, 2) AS revenue
FROM known JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers won in a month order again later, and what they spend."""
    names = ["shop_orders", "shop_customers", "shop_order_lines", "shop_products"]
    return retention(*[read_table(spark, data_dir, name) for name in names])
