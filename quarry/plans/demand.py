"""Taxi demand forecast: expected pickups per zone and hour of the coming month.

Pickups of one zone and hour are few, so their own mean is a noisy guess. The
forecast blends three guesses made from the training months:

* own      - the zone's mean in that hour of the day
* level    - the zone's mean in any hour, shaped by the whole city's week
* recent   - the same with the zone's mean of the last eight weeks

Their weights are fitted in a rehearsal: the last training month is forecast
from the months before it, and the weights that would have been best there
are used. Only sums over the dense grid of zones and hours leave Spark.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import hour_start, wall_clock
from quarry.session import written_once
from quarry.sources.tables import read_table
from quarry.streaming.trips import clean_any_service

TRAINING_START, TARGET_MONTH = dt.datetime(2024, 1, 1), dt.datetime(2024, 11, 1)
RECENT_DAYS = 56
GUESSES = ("own", "level", "recent")


def next_month(month: dt.datetime) -> dt.datetime:
    return (month + dt.timedelta(days=31)).replace(day=1)


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """``location_id, hour, trips`` over distinct clean trips; hours without trips have no row."""
    pickups = clean_any_service(trips).select("trip_id", "pu_location_id", "pickup_at").dropDuplicates(["trip_id"])
    return pickups.groupBy(F.col("pu_location_id").alias("location_id"), hour_start("pickup_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def hour_grid(zones: DataFrame, month: dt.datetime) -> DataFrame:
    """One row per zone and hour of ``month``."""
    last = wall_clock(next_month(month) - dt.timedelta(hours=1))
    hours = F.sequence(wall_clock(month), last, F.expr("INTERVAL 1 HOUR"))
    return zones.select("location_id").distinct().withColumn("hour", F.explode(hours))


def _clock(hour: Column) -> tuple[Column, Column]:
    return F.dayofweek(hour).alias("weekday"), F.hour(hour).alias("clock")


def with_guesses(grid: DataFrame, counts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``grid`` with the three guesses of :data:`GUESSES`, made from the pickups between ``start`` and ``end``."""
    days = (end - start).days
    known = counts.filter((F.col("hour") >= wall_clock(start)) & (F.col("hour") < wall_clock(end)))
    weekday, clock = _clock(F.col("hour"))

    own = known.groupBy("location_id", clock).agg((F.sum("trips") / days).alias("own"))
    recent_days = min(RECENT_DAYS, days)
    late = F.when(F.col("hour") >= wall_clock(end - dt.timedelta(days=recent_days)), F.col("trips"))
    levels = known.groupBy("location_id").agg(
        (F.sum("trips") / (24 * days)).alias("_level"), (F.coalesce(F.sum(late), F.lit(0)) / (24 * recent_days)).alias("_recent")
    )
    # How often each weekday occurs, Sunday first as in dayofweek().
    occurs = [sum((start + dt.timedelta(days=d)).isoweekday() % 7 == day for d in range(days)) for day in range(7)]
    mean = (known.agg(F.sum("trips")).scalar() / (24 * days))
    city = known.groupBy(weekday, clock).agg(F.sum("trips").alias("_city"))
    week = city.select(
        "weekday", "clock", (F.col("_city") / F.element_at(F.array(*map(F.lit, occurs)), F.col("weekday")) / mean).alias("_shape")
    )

    guessed = (
        grid.select("*", weekday, clock)
        .join(own, ["location_id", "clock"], "left")
        .join(levels, "location_id", "left")
        .join(week, ["weekday", "clock"], "left")
    )
    zero = F.lit(0.0)
    return guessed.select(
        *grid.columns,
        F.coalesce("own", zero).alias("own"),
        F.coalesce(F.col("_level") * F.col("_shape"), zero).alias("level"),
        F.coalesce(F.col("_recent") * F.col("_shape"), zero).alias("recent"),
    )


def with_actual(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """``grid`` with the pickups that took place, 0 where there were none."""
    return grid.join(counts, ["location_id", "hour"], "left").withColumn("actual", F.coalesce("trips", F.lit(0))).drop("trips")


def best_weights(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that sum to 1 with the least squared error.

    ``products`` holds the sums of products of two guesses, ``targets`` those
    of a guess and the truth. For each choice of guesses the optimum is a small
    linear system; the best one without negative weights wins.
    """
    best, least = np.eye(len(targets))[0], np.inf
    for size in range(1, len(targets) + 1):
        for chosen in map(list, combinations(range(len(targets)), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = products[np.ix_(chosen, chosen)], 0
            weights = np.zeros(len(targets))
            weights[chosen] = np.linalg.lstsq(system, np.append(targets[chosen], 1), rcond=None)[0][:size]
            error = weights @ products @ weights - 2 * weights @ targets
            if weights.min() >= 0 and abs(weights.sum() - 1) < 1e-6 and error < least - 1e-12:
                best, least = weights, error
    return best


def fitted_weights(rehearsal: DataFrame) -> np.ndarray:
    """The best weights for a grid that has guesses and ``actual``."""
    pairs = {f"{a}_{b}": F.sum(F.col(a) * F.col(b)) for a in GUESSES for b in (*GUESSES, "actual")}
    sums: Row = rehearsal.agg(*[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in pairs.items()]).first()
    products = np.array([[sums[f"{a}_{b}"] for b in GUESSES] for a in GUESSES])
    return best_weights(products, np.array([sums[f"{a}_actual"] for a in GUESSES]))


def forecast_pickups(counts: DataFrame, zones: DataFrame, start: dt.datetime = TRAINING_START,
                     month: dt.datetime = TARGET_MONTH) -> DataFrame:
    """``location_id, hour, actual, predicted, baseline`` for every zone and hour of ``month``.

    ``counts`` are hourly pickups. Only those from ``start`` up to ``month``
    enter ``predicted`` and ``baseline`` (the zone's mean in that hour of the
    day); those of the month itself are only shown as ``actual``.
    """
    rehearsed = (month - dt.timedelta(days=1)).replace(day=1)
    past = with_actual(with_guesses(hour_grid(zones, rehearsed), counts, start, rehearsed), counts)
    weights = fitted_weights(past)
    grid = with_actual(with_guesses(hour_grid(zones, month), counts, start, month), counts)
    predicted = sum(F.lit(float(weight)) * F.col(name) for name, weight in zip(GUESSES, weights))
    return grid.select("location_id", "hour", "actual", predicted.alias("predicted"), F.col("own").alias("baseline"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: squared errors of forecast and baseline, by hour and by the month total of each zone."""
    def squared(guess: str) -> Column:
        return F.sum((F.col(guess) - F.col("actual")) ** 2)

    hours = forecast.agg(squared("predicted").alias("hourly"), squared("baseline").alias("hourly_baseline"))
    months = forecast.groupBy("location_id").agg(*[F.sum(c).alias(c) for c in ("actual", "predicted", "baseline")])
    months = months.agg(squared("predicted").alias("monthly"), squared("baseline").alias("monthly_baseline"))
    return hours.select("*", *[months.select(c).scalar().alias(c) for c in months.columns])


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of each zone in every hour of November 2024, forecast from January to October."""
    counts = written_once(hourly_pickups(read_table(spark, data_dir, "taxi_trips")), "hourly-pickups")
    return forecast_pickups(counts, read_table(spark, data_dir, "taxi_zones")).drop("baseline")
