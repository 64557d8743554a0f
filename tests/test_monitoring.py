"""The watch over the trip feed and the vehicles per zone, against SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from helpers import compare_with_sql

from quarry.plans import monitoring as M
from quarry.sources.tables import TAXI_TRIPS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(M.trip_feed_monitor, M.TRIP_FEED_MONITOR_SQL)])
def test_reports_equal_sql(spark, data_root, folder, query, sql):
    compare_with_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_any_change_after_equal_days_gives_an_alarm(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, 12)
    counts = [3] * 28 + [3, 4]
    days = [start + dt.timedelta(days=i) for i, n in enumerate(counts) for _ in range(n)] + [start - dt.timedelta(days=1)]
    rows = [(i, "green", 1, day, day, "N", 1, 2, 1, 1.0, 5.0, 0.0, 5.0 if i else -5.0, 1) for i, day in enumerate(days)]
    trips = spark.createDataFrame(rows + rows[:5], TAXI_TRIPS)
    report = M.monitor_feed(trips, start.date(), start.date() + dt.timedelta(days=30), str(tmp_path)).orderBy("day").collect()
    assert [r.alarm for r in report] == [None] * 28 + [False, True, True]
    assert (report[0].bad_share, report[0].expected, report[28].expected) == (pytest.approx(1 / 3), None, 3.0)
    assert (report[30].records, report[30].bad_share) == (0, None)
    assert [r.day.day for r in spark.read.parquet(f"{tmp_path}/alarms").orderBy("day").collect()] == [30, 31]
    assert list(map(tuple, spark.read.parquet(f"{tmp_path}/outside_period").collect())) == [("green", 1)]


def test_vehicles_follow_every_departure(spark):
    pick = random.Random(3)
    midnight = dt.datetime(2024, 5, 1)
    trips = []
    for _ in range(400):
        at = midnight + dt.timedelta(minutes=pick.randrange(2880), seconds=pick.choice([0, 30]))
        trips.append((pick.randrange(3), pick.randrange(3), at, at + dt.timedelta(minutes=pick.choice([0, 1, 7, 299, 300]))))
    moves = defaultdict(list)
    for start, end, out, back in trips:
        if 0 < (back - out).total_seconds() < 5 * 3600:
            moves[start, out.date()].append((out, 1))
            moves[end, back.date()].append((back, 0))
    expected = {}
    for key, own in moves.items():
        standing = needed = 0
        for _, leaves in sorted(own):
            standing += -1 if leaves else 1
            needed = max(needed, -standing)
        departures = sum(leaves for _, leaves in own)
        expected[key] = (departures, len(own) - departures, needed, needed + standing)
    table = spark.createDataFrame(trips, "pu_location_id int, do_location_id int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz")
    assert {(r[0], r[1]): tuple(r)[2:] for r in M.fleet_need(table).collect()} == expected
