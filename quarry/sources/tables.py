"""Declared schemas of the input tables and a reader for a folder of them.

Jobs read their inputs with a declared schema instead of trusting whatever a
file happens to contain: a column that changes type between deliveries fails
at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAXI_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_at", T.TimestampNTZType()),
        T.StructField("dropoff_at", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
)

HIRE_TRIPS = T.StructType(
    [
        T.StructField("license_num", T.StringType()),
        T.StructField("dispatch_base", T.StringType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("trip_duration", T.LongType()),
        T.StructField("base_fare", T.DoubleType()),
    ]
)

TAXI_ZONES = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

WEATHER_HOURLY = T.StructType(
    [
        T.StructField("obs_time", T.TimestampNTZType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("condition", T.StringType()),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

TWEETS = T.StructType(
    [
        T.StructField("target", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

COUNTRY_LOOKUP = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("alpha2", T.StringType()),
        T.StructField("continent_code", T.StringType()),
        T.StructField("continent_name", T.StringType()),
    ]
)

SHOP_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipper_id", T.LongType()),
    ]
)

SHOP_ORDER_LINES = T.StructType(
    [
        T.StructField("order_line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)

SHOP_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)

SHOP_SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "taxi_trips": TAXI_TRIPS,
    "hire_trips": HIRE_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "weather_hourly": WEATHER_HOURLY,
    "web_pages": WEB_PAGES,
    "tweets": TWEETS,
    "country_lookup": COUNTRY_LOOKUP,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_lines": SHOP_ORDER_LINES,
    "shop_products": SHOP_PRODUCTS,
    "shop_suppliers": SHOP_SUPPLIERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when one exists."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
