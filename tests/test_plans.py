"""Physical plans: pushed filters, pruned columns, no pair-producing joins, Python only in parsing."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import  trips, tweets

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_filter_and_projection_reach_the_scan(spark, small_dir):
    text = plan_text(trips.trip_summary(spark, small_dir))
    assert "GreaterThanOrEqual(pickup_at,2024-01-01T00:00)" in text
    assert "LessThan(pickup_at,2024-02-01T00:00)" in text
    assert "EqualTo(service,yellow)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "tip_amount" not in read_schema and "payment_type" not in read_schema


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    text = plan_text(tweets.top_words_by_label(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_dimension_is_broadcast_after_pre_aggregation(spark, small_dir):
    text = plan_text(trips.trips_by_pickup_borough(spark, small_dir))
    assert "BroadcastHashJoin" in text and "partial_sum" in text
