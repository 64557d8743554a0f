"""Yellow, green and for-hire trips brought into one table and compared month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.trips import MAX_TRIP_SECONDS, clean_for_hire, duration_sec
from quarry.session import run_dir
from quarry.sources.files import write_csv, write_parquet
from quarry.sources.tables import read_table
from quarry.streaming.trips import clean_any_service


def combined_trips(taxi: DataFrame, hire: DataFrame) -> DataFrame:
    """``service, pickup_at, duration, distance, fare`` of all clean trips, ``duration`` in whole seconds.

    Copies of a taxi trip are one trip. For-hire records have no id, so
    repeated ones count each time; those without a readable pickup time are
    left out, like trips without duration or of five hours and more.
    """
    taxi = clean_any_service(taxi).dropDuplicates(["trip_id"]).select(
        "service", "pickup_at", duration_sec().alias("duration"), F.col("trip_distance").alias("distance"), F.col("fare_amount").alias("fare")
    )
    hire = clean_for_hire(hire).filter(F.col("pickup_datetime").isNotNull()).select(
        F.lit("hire").alias("service"), F.col("pickup_datetime").alias("pickup_at"), F.col("trip_duration").alias("duration"),
        F.col("trip_distance").alias("distance"), F.col("base_fare").alias("fare"),
    )
    return taxi.unionByName(hire).filter((F.col("duration") > 0) & (F.col("duration") < MAX_TRIP_SECONDS))


def monthly_comparison(trips: DataFrame) -> DataFrame:
    """Trips, share of the month, means and busiest pickup hour of each service and month.

    Trips are first added up by hour of day, so a service with most of all
    trips meets the second step as 24 rows a month.
    """
    month = F.trunc(F.to_date("pickup_at"), "month").alias("month")
    hours = trips.groupBy("service", month, F.hour("pickup_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(name).alias(name) for name in ("duration", "distance", "fare")],
        F.count("fare").alias("fares"),
    )
    months = hours.groupBy("service", "month").agg(
        F.sum("trips").alias("trips"),
        (F.sum("duration") / 60.0).alias("minutes"),
        F.sum("distance").alias("distance"),
        F.sum("fare").alias("fare"),
        F.sum("fares").alias("fares"),
        F.min(F.struct((-F.col("trips")).alias("fewest"), "hour")).alias("busiest"),
    )
    return months.select(
        "service",
        "month",
        "trips",
        (F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))).alias("share"),
        (F.col("minutes") / F.col("trips")).alias("avg_duration_min"),
        (F.col("distance") / F.col("trips")).alias("avg_distance"),
        F.try_divide("fare", "fares").alias("avg_fare"),
        F.col("busiest.hour").cast("int").alias("busiest_hour"),
    )


SERVICE_MONTH_COMPARISON_SQL = r"""
WITH taxi AS (
  SELECT DISTINCT trip_id, service, pickup_at, trunc((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1000000) AS duration,
         trip_distance AS distance, fare_amount AS fare
  FROM taxi_trips
  WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND total_amount > 0 AND passenger_count > 0 AND trip_distance > 0
    AND (service = 'green' AND trip_distance < 200 OR service = 'yellow' AND trip_distance < 300 AND fare_amount IS NOT NULL)),
trips AS (
  SELECT service, pickup_at, duration, distance, fare FROM taxi UNION ALL
  SELECT 'hire', try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), trip_duration, trip_distance, base_fare FROM hire_trips
  WHERE regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND trip_distance > 0),
kept AS (SELECT *, date_trunc('month', pickup_at)::DATE AS month FROM trips WHERE duration > 0 AND duration < 18000 AND pickup_at IS NOT NULL),
hours AS (SELECT service, month, hour(pickup_at) AS h, count(*) AS n FROM kept GROUP BY ALL),
busiest AS (SELECT service, month, h FROM hours QUALIFY row_number() OVER (PARTITION BY service, month ORDER BY n DESC, h) = 1)
SELECT service, month, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       avg(duration) / 60 AS avg_duration_min, avg(distance) AS avg_distance, avg(fare) AS avg_fare, any_value(h)::INTEGER AS busiest_hour
FROM kept JOIN busiest USING (service, month) GROUP BY service, month
"""


def compare_services(taxi: DataFrame, hire: DataFrame, out_dir: str) -> DataFrame:
    """Write the combined trips as one table and the monthly metrics as CSV, and return the metrics."""
    trips = combined_trips(taxi, hire)
    table = write_parquet(trips, f"{out_dir}/trips")
    metrics = monthly_comparison(taxi.sparkSession.read.schema(trips.schema).parquet(table))
    write_csv(metrics, f"{out_dir}/metrics_csv")
    return metrics


def service_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, means and busiest hour of yellow, green and for-hire services."""
    taxi, hire = read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "hire_trips")
    return compare_services(taxi, hire, run_dir(spark, "service-months"))
