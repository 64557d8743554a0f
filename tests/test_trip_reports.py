"""Trip validation and the comparison of services against SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import compare_with_sql
from pyspark.sql import functions as F

from quarry.plans import services, validation
from quarry.sources.tables import TAXI_TRIPS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [(validation.trip_validation, validation.TRIP_VALIDATION_SQL), (services.service_month_comparison, services.SERVICE_MONTH_COMPARISON_SQL)],
)
def test_reports_equal_sql(spark, data_root, folder, query, sql):
    compare_with_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def some_trips(spark, changes: list[dict]):
    good = {f.name: None for f in TAXI_TRIPS.fields} | {
        "service": "yellow", "pickup_at": dt.datetime(2024, 3, 1), "dropoff_at": dt.datetime(2024, 3, 1, 0, 10), "pu_location_id": 1,
        "do_location_id": 2, "passenger_count": 1, "trip_distance": 250.0, "fare_amount": -1.0, "tip_amount": 0.0, "total_amount": 5.0,
    }
    return spark.createDataFrame([tuple({**good, "trip_id": i, **change}.values()) for i, change in enumerate(changes)], TAXI_TRIPS)


def test_every_broken_rule_is_named(spark, tmp_path):
    cases = [
        ({}, None),
        ({"service": "green"}, ["bad_distance"]),
        ({"service": "Green", "total_amount": None}, ["unknown_service"]),
        ({"service": None}, ["unknown_service"]),
        ({"fare_amount": None}, ["missing_amount"]),
        ({"service": "green", "fare_amount": None, "trip_distance": 1.0}, None),
        ({"do_location_id": None, "total_amount": None, "trip_distance": 0.0, "passenger_count": None},
         ["missing_location", "missing_amount", "bad_distance", "bad_passengers"]),
        ({"total_amount": 0.0, "trip_distance": float("nan"), "passenger_count": 0}, ["bad_distance", "bad_total", "bad_passengers"]),
    ]
    trips = some_trips(spark, [change for change, _ in cases])
    run = validation.validate_trips(trips.unionByName(trips), str(tmp_path))
    assert {r.trip_id: r.reasons for r in run.rejected.collect()} == {i: reasons for i, (_, reasons) in enumerate(cases) if reasons}
    assert sorted(r.trip_id for r in run.accepted.collect()) == [0, 5]
    assert run.accepted.columns == trips.columns and run.rejected.columns == [*trips.columns, "reasons"]
    assert sorted(map(tuple, run.report.collect()), key=str) == [("Green", 1, 0, 1), ("green", 2, 1, 1), ("yellow", 4, 1, 3), (None, 1, 0, 1)]


def test_validation_without_rejected_trips(spark, tmp_path):
    run = validation.validate_trips(some_trips(spark, [{}]), str(tmp_path))
    assert run.rejected.count() == 0 and run.accepted.count() == 1


def test_busiest_hour_and_shares(spark):
    rows = [("a", 7, 60), ("a", 5, 120), ("a", 5, 60), ("a", 7, 60), ("b", 9, 600)]
    trips = spark.createDataFrame(rows, "service string, hour int, duration bigint").select(
        "service", F.make_timestamp_ntz(F.lit(2024), F.lit(5), F.lit(31), "hour", F.lit(0), F.lit(0)).alias("pickup_at"), "duration",
        F.lit(2.0).alias("distance"), F.lit(None).cast("double").alias("fare"),
    )
    found = {r.service: tuple(r)[1:] for r in services.monthly_comparison(trips).collect()}
    assert found == {"a": (dt.date(2024, 5, 1), 4, 0.8, 1.25, 2.0, None, 5), "b": (dt.date(2024, 5, 1), 1, 0.2, 10.0, 2.0, None, 9)}
