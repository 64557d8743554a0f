"""Trip cleaning, metrics, weather and profiling queries against SQL and brute force."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, compare_with_sql, duck_rows, spark_rows

from quarry.plans import trips as TR
from quarry.sources.tables import read_table

YELLOW = TR.YELLOW_MONTH_SQL

CASES = [
    (TR.trip_summary, TR.TRIP_SUMMARY_SQL),
    (TR.daily_trip_metrics, TR.DAILY_TRIP_METRICS_SQL),
    (TR.fare_rule_trip_metrics, TR.FARE_RULE_TRIP_METRICS_SQL),
    (TR.trip_duration_metrics, TR.TRIP_DURATION_METRICS_SQL),
    (TR.trip_averages, TR.TRIP_AVERAGES_SQL),
    (TR.peak_hours, TR.PEAK_HOURS_SQL),
    (TR.demand_by_weather, TR.DEMAND_BY_WEATHER_SQL),
    (TR.weather_correlation, TR.WEATHER_CORRELATION_SQL),
    (TR.impute_missing_trip_values, TR.IMPUTE_MISSING_TRIP_VALUES_SQL),
    (TR.trips_by_pickup_borough, TR.TRIPS_BY_PICKUP_BOROUGH_SQL),
    (TR.zone_lookup_misses, TR.ZONE_LOOKUP_MISSES_SQL),
    (TR.trips_describe, TR.TRIPS_DESCRIBE_SQL),
    (TR.trips_scatter_counts, TR.TRIPS_SCATTER_COUNTS_SQL),
    (TR.trips_non_null_by_service, TR.TRIPS_NON_NULL_BY_SERVICE_SQL),
    (TR.trips_crosstab, TR.TRIPS_CROSSTAB_SQL),
    (TR.service_mean_by_vendor, TR.SERVICE_MEAN_BY_VENDOR_SQL),
    (TR.clean_green_trips, TR.CLEAN_GREEN_TRIPS_SQL),
    (TR.clean_yellow_trips, TR.CLEAN_YELLOW_TRIPS_SQL),
    (TR.clean_trips_by_fare, TR.CLEAN_TRIPS_BY_FARE_SQL),
    (TR.clean_for_hire_trips, TR.CLEAN_FOR_HIRE_TRIPS_SQL),
    (TR.cleaned_trips_csv_readback, TR.CLEAN_GREEN_TRIPS_SQL),
    (TR.trips_histogram, TR.TRIPS_HISTOGRAM_SQL),
    (TR.trips_correlation_matrix, TR.TRIPS_CORRELATION_MATRIX_SQL),
    (TR.fare_distance_fit, TR.FARE_DISTANCE_FIT_SQL),
    (TR.trips_profile_schema, TR.TRIPS_PROFILE_SCHEMA_SQL),
    (TR.trip_zone_flows, TR.TRIP_ZONE_FLOWS_SQL),
    (TR.hire_base_daily, TR.HIRE_BASE_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_trip_query_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    compare_with_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distance_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = {(r.service, r.p): r.value for r in TR.trip_distance_quantiles_approx(spark, data_dir).collect()}
    _, rows = duck_rows(data_dir, TR.CLEANED_BOTH_SERVICES_SQL)
    by_service: dict[str, list[float]] = {}
    for service, dist in rows:
        by_service.setdefault(service, []).append(dist)
    for service, values in by_service.items():
        values.sort()
        n = len(values)
        for p in (0.5, 0.9, 0.99):
            v = got[(service, p)]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "value must be an actual distance"
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_zone_pairs_within_five_percent(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    _, exact = duck_rows(data_dir, TR.DAILY_ZONE_PAIRS_EXACT_SQL)
    exact_map = {d: (n, p) for d, n, p in exact}
    got = TR.daily_zone_pairs_approx(spark, data_dir).collect()
    assert len(got) == len(exact_map)
    for r in got:
        n, pairs = exact_map[r.trip_date]
        assert r.trips == n
        assert abs(r.pairs_estimate - pairs) <= 0.05 * pairs


def test_cleaning_rules_each_reject_a_row(spark):
    import datetime as dt

    from quarry.sources.tables import TAXI_TRIPS

    base = dict(trip_id=1, service="green", vendor_id=1, pickup_at=dt.datetime(2024, 1, 5, 10),
                dropoff_at=dt.datetime(2024, 1, 5, 10, 20), store_and_fwd_flag="Y", pu_location_id=1,
                do_location_id=2, passenger_count=1, trip_distance=3.0, fare_amount=10.0, tip_amount=1.0,
                total_amount=12.0, payment_type=1)
    variants = [
        {}, {"pu_location_id": None}, {"do_location_id": None}, {"trip_distance": 0.0},
        {"trip_distance": 200.0}, {"total_amount": 0.0}, {"passenger_count": 0}, {"passenger_count": None},
        {"total_amount": None}, {"store_and_fwd_flag": None},
    ]
    rows = [tuple({**base, **v, "trip_id": i}[f.name] for f in TAXI_TRIPS.fields) for i, v in enumerate(variants)]
    df = spark.createDataFrame(rows, TAXI_TRIPS)
    kept = {(r.trip_id, r.store_and_fwd_flag) for r in TR.clean_green(df).collect()}
    assert kept == {(0, 1), (9, 0)}


def test_cleaning_writes_its_row_counts(spark, small_dir, tmp_path):
    trips = read_table(spark, small_dir, "taxi_trips")
    cleaned, counts = TR.run_cleaning(spark, trips, TR.clean_green, str(tmp_path / "green"), parquet_files=2)
    written = {r.stage: r.rows for r in spark.read.parquet(str(tmp_path / "green" / "counts")).collect()}
    assert written == counts == {"input_rows": trips.count(), "output_rows": cleaned.count()}
    _, none = TR.run_cleaning(spark, trips.limit(0), TR.clean_green, str(tmp_path / "none"))
    assert none == {"input_rows": 0, "output_rows": 0}
