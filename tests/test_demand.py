"""Demand forecast: its guesses, its errors against the baseline, and what it may not see."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from quarry.plans import demand as D
from quarry.sources.tables import read_table


def test_only_training_months_matter(spark, small_dir):
    counts = D.hourly_pickups(read_table(spark, small_dir, "taxi_trips"))
    zones = read_table(spark, small_dir, "taxi_zones")
    later = counts.selectExpr("location_id", "hour + INTERVAL 305 DAYS AS hour", "100 * trips AS trips").filter("hour >= TIMESTAMP_NTZ '2024-11-01'")
    known = counts.filter("hour < TIMESTAMP_NTZ '2024-11-01'")
    columns = ["location_id", "hour", "predicted"]
    assert D.forecast_pickups(known.unionByName(later), zones).select(columns).exceptAll(D.forecast_pickups(counts, zones).select(columns)).isEmpty()


def test_no_training_trips_give_zero(spark):
    counts = spark.createDataFrame([(1, dt.datetime(2024, 11, 1, 5), 3)], "location_id int, hour timestamp_ntz, trips bigint")
    rows = D.forecast_pickups(counts, counts.select("location_id")).collect()
    assert len(rows) == 720 and {r.predicted for r in rows} == {0.0} and sum(r.actual for r in rows) == 3


def test_a_weekly_pattern_is_learnt(spark):
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(335 * 24)]
    rows = [(zone, hour, 2 + 5 * (hour.weekday() == 5)) for hour in hours for zone in (1, 2)]
    counts = spark.createDataFrame(rows, "location_id int, hour timestamp_ntz, trips bigint")
    errors = D.forecast_errors(D.forecast_pickups(counts, counts.select("location_id"))).first()
    assert errors.hourly < 0.05 * errors.hourly_baseline


def test_weights_beat_all_others_of_a_grid():
    numbers = np.random.default_rng(3)
    for _ in range(20):
        guesses, truth = numbers.random((50, 3)), numbers.random(50)
        weights = D.best_weights(guesses.T @ guesses, guesses.T @ truth)
        others = [np.array([a, b, 10 - a - b]) / 10 for a, b in itertools.product(range(11), repeat=2) if a + b <= 10]
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert ((guesses @ weights - truth) ** 2).sum() <= min(((guesses @ w - truth) ** 2).sum() for w in others) + 1e-9
