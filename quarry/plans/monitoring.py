"""Daily watch over the trip feed, and the vehicles that each zone needs.

Both reports reduce trips to small counts per day or minute before any window
looks at them, so a service or zone with most of the trips fits anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.validation import with_reasons
from quarry.session import run_dir, written_once
from quarry.sources.files import write_parquet
from quarry.sources.tables import read_table

#: Days that a day's volume is compared with, and how many standard deviations are an alarm.
DAYS_BEFORE, DEVIATIONS = 28, 3
FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2024, 11, 30)
MAX_TRIP = "INTERVAL '5' HOUR"


def _whole(number: Column) -> Column:
    return number.cast("decimal(18,0)")


def monitor_feed(trips: DataFrame, first_day: dt.date, last_day: dt.date, out_dir: str) -> DataFrame:
    """Records, share of bad ones and volume alarm per service and day, also for days without records.

    Writes the alarms, and the number of records outside the period per
    service, as tables of their own. A day's volume is compared in whole
    numbers, so after equal days any other number gives an alarm.
    """
    spark = trips.sparkSession
    checked = with_reasons(trips.dropDuplicates(["trip_id"])).select("service", F.to_date("pickup_at").alias("day"), (F.size("reasons") > 0).alias("bad"))
    daily = written_once(checked.groupBy("service", "day").agg(F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("bad")), "feed-days")
    inside = F.col("day").between(F.lit(first_day), F.lit(last_day))
    outside = daily.groupBy("service").agg(F.coalesce(F.sum(F.when(~inside, F.col("records"))), F.lit(0)).alias("records_outside"))
    write_parquet(outside, f"{out_dir}/outside_period")

    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    grid = daily.select("service").distinct().select("service", days).join(daily, ["service", "day"], "left")
    grid = grid.withColumn("records", F.coalesce("records", F.lit(0).cast("bigint")))
    order = Window.partitionBy("service").orderBy("day")
    before = order.rowsBetween(-DAYS_BEFORE, -1)
    records, n = _whole(F.col("records")), DAYS_BEFORE
    total, squares = _whole(F.sum("records").over(before)), F.sum(records * records).over(before)
    distance = _whole(F.col("records") * n - total)
    unusual = distance * distance * (n - 1) > (squares * n - total * total) * (DEVIATIONS**2 * n)
    full = F.row_number().over(order) > n
    report = grid.select(
        "service", "day", "records", F.try_divide("bad", "records").alias("bad_share"),
        F.when(full, F.avg("records").over(before)).alias("expected"), F.when(full, unusual).alias("alarm"),
    )
    path = write_parquet(report, f"{out_dir}/days")
    report = spark.read.schema(report.schema).parquet(path)
    write_parquet(report.filter("alarm"), f"{out_dir}/alarms")
    return report


TRIP_FEED_MONITOR_SQL = """
WITH trips AS (SELECT DISTINCT * FROM taxi_trips),
checked AS (
  SELECT service, pickup_at::DATE AS day,
         CASE WHEN service NOT IN ('green', 'yellow') THEN 1
              WHEN pu_location_id IS NULL OR do_location_id IS NULL OR total_amount IS NULL OR total_amount <= 0 THEN 1
              WHEN service = 'yellow' AND fare_amount IS NULL OR passenger_count IS NULL OR passenger_count <= 0 THEN 1
              WHEN trip_distance <= 0 OR trip_distance >= CASE service WHEN 'green' THEN 200 ELSE 300 END THEN 1 ELSE 0 END AS bad
  FROM trips),
grid AS (SELECT service, unnest(range(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 DAY))::DATE AS day FROM (SELECT DISTINCT service FROM trips)),
days AS (SELECT service, day, count(bad) AS records, avg(bad) AS bad_share FROM grid LEFT JOIN checked USING (service, day) GROUP BY 1, 2),
compared AS (SELECT *, row_number() OVER o > 28 AS full_window, avg(records) OVER b AS mean, sum(records) OVER b AS s, sum(records * records) OVER b AS q
             FROM days WINDOW o AS (PARTITION BY service ORDER BY day), b AS (PARTITION BY service ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT service, day, records, bad_share, CASE WHEN full_window THEN mean END AS expected,
       CASE WHEN full_window THEN (28 * records - s) * (28 * records - s) * 27 > 252 * (28 * q - s * s) END AS alarm
FROM compared
"""


def trip_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and quality of the trip feed per service and day of 2024 up to November."""
    return monitor_feed(read_table(spark, data_dir, "taxi_trips"), FIRST_DAY, LAST_DAY, run_dir(spark, "feed-monitor"))


# ---------------------------------------------------------------------------
# Vehicles per zone


def fleet_need(trips: DataFrame) -> DataFrame:
    """Vehicles that must stand in each zone when a day begins so that no pickup waits, and those there at its end.

    A zone's day is followed minute by minute: first the lowest level within
    each minute, then over the minutes of the day. At equal times arrivals
    come first.
    """
    usable = trips.filter(f"dropoff_at > pickup_at AND dropoff_at < pickup_at + {MAX_TRIP}")
    moves = F.explode(
        F.array(
            F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_at").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("in")),
            F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_at").alias("at"), F.lit(0).alias("out"), F.lit(1).alias("in")),
        )
    )
    minute = F.hour("at") * 60 + F.minute("at")
    moments = usable.select(moves.alias("move")).select("move.*").groupBy("location_id", F.to_date("at").alias("day"), minute.alias("minute"), "at")
    moments = moments.agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
    zone_day = ["location_id", "day"]
    level = F.sum(F.col("in") - F.col("out")).over(Window.partitionBy(*zone_day, "minute").orderBy("at"))
    minutes = moments.withColumn("level", level).groupBy(*zone_day, "minute").agg(
        F.sum("out").alias("out"), F.sum("in").alias("in"), F.min("level").alias("lowest")
    )
    earlier = Window.partitionBy(*zone_day).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("in") - F.col("out")).over(earlier), F.lit(0))
    days = minutes.withColumn("lowest", start + F.col("lowest")).groupBy(*zone_day).agg(
        F.sum("out").alias("departures"), F.sum("in").alias("arrivals"), F.greatest(-F.min("lowest"), F.lit(0).cast("bigint")).alias("vehicles_needed")
    )
    return days.withColumn("vehicles_left", F.col("vehicles_needed") + F.col("arrivals") - F.col("departures"))
