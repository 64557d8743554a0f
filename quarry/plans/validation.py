"""Validation of raw taxi trips: accepted and rejected ones, with every rule that a rejected trip breaks.

The rules are the cleaning rules of each service, named one by one and
evaluated in a single pass over the trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.files import write_parquet, write_split
from quarry.sources.tables import read_table

#: Trips of a service must be shorter than this many miles.
DISTANCE_LIMITS = {"green": 200, "yellow": 300}


def trip_rules() -> list[tuple[str, Column]]:
    """``(code, is broken)`` for trips of a known service; a null counts as broken where the value is required."""
    c = F.col
    limit = F.when(c("service") == "green", DISTANCE_LIMITS["green"]).otherwise(DISTANCE_LIMITS["yellow"])
    return [
        ("missing_location", c("pu_location_id").isNull() | c("do_location_id").isNull()),
        ("missing_amount", c("total_amount").isNull() | ((c("service") == "yellow") & c("fare_amount").isNull())),
        ("bad_distance", ~F.coalesce((c("trip_distance") > 0) & (c("trip_distance") < limit), F.lit(False))),
        ("bad_total", c("total_amount") <= 0),
        ("bad_passengers", ~F.coalesce(c("passenger_count") > 0, F.lit(False))),
    ]


def with_reasons(trips: DataFrame) -> DataFrame:
    """``trips`` with ``reasons``, the codes of all broken rules in the order of the rules."""
    broken = F.array_compact(F.array(*[F.when(is_broken, code) for code, is_broken in trip_rules()]))
    known = F.coalesce(F.col("service").isin(*DISTANCE_LIMITS), F.lit(False))
    return trips.withColumn("reasons", F.when(known, broken).otherwise(F.array(F.lit("unknown_service"))))


@dataclass
class ValidationRun:
    """The tables that one validation wrote."""

    accepted: DataFrame
    rejected: DataFrame
    report: DataFrame


def validate_trips(trips: DataFrame, out_dir: str) -> ValidationRun:
    """Write accepted trips, rejected trips with their reasons, and ``service, trips_read, accepted, rejected``.

    Copies of a trip_id are one trip. The trips are read, compared and written
    once; the report reads one column of what was written.
    """
    checked = with_reasons(trips.dropDuplicates(["trip_id"])).withColumn("accepted", F.size("reasons") == 0)
    accepted, rejected = write_split(checked, f"{out_dir}/trips", "accepted")
    counted = accepted.select("service", F.lit(1).alias("ok")).unionByName(rejected.select("service", F.lit(0).alias("ok")))
    report = counted.groupBy("service").agg(
        F.count(F.lit(1)).alias("trips_read"), F.sum("ok").alias("accepted"), F.sum(1 - F.col("ok")).alias("rejected")
    )
    report_path = write_parquet(report, f"{out_dir}/report")
    return ValidationRun(accepted.drop("reasons"), rejected, trips.sparkSession.read.schema(report.schema).parquet(report_path))


TRIP_VALIDATION_SQL = """
WITH trips AS (SELECT DISTINCT * FROM taxi_trips),
checked AS (
  SELECT trip_id, service, CASE WHEN service IN ('green', 'yellow') THEN list_filter([
    CASE WHEN pu_location_id IS NULL OR do_location_id IS NULL THEN 'missing_location' END,
    CASE WHEN total_amount IS NULL OR service = 'yellow' AND fare_amount IS NULL THEN 'missing_amount' END,
    CASE WHEN trip_distance <= 0 OR trip_distance >= CASE service WHEN 'green' THEN 200 ELSE 300 END THEN 'bad_distance' END,
    CASE WHEN total_amount <= 0 THEN 'bad_total' END,
    CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'bad_passengers' END], lambda x: x IS NOT NULL)
    ELSE ['unknown_service'] END AS reasons
  FROM trips)
SELECT trip_id, service, reasons FROM checked WHERE len(reasons) > 0
"""


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected taxi trip with the rules that it breaks."""
    run = validate_trips(read_table(spark, data_dir, "taxi_trips"), run_dir(spark, "trip-validation"))
    return run.rejected.select("trip_id", "service", "reasons")
