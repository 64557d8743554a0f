"""Fact history and replacements of made-up players against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from quarry.plans import players as P


def test_facts_hold_until_a_page_shows_another_value(spark):
    clubs = ["A", "A", "B", None, "B", "A"]
    day = dt.datetime(2024, 1, 1)
    profiles = [("u", 10 + i, {"Club:": club} if club else {}) for i, club in enumerate(clubs)]
    pages = [(10 + i, day + dt.timedelta(days=i)) for i in range(6)] * 2 + [(99, day)]
    found = P.fact_history(
        spark.createDataFrame(profiles[::-1], "url string, page_id bigint, facts map<string,string>"),
        spark.createDataFrame(pages, "page_id bigint, fetched_at timestamp_ntz"),
    )
    at = [day + dt.timedelta(days=i) for i in range(6)]
    assert sorted(map(tuple, found.collect())) == [
        ("u", "Club:", 10, "A", at[0], at[2], 2), ("u", "Club:", 12, "B", at[2], at[3], 1),
        ("u", "Club:", 14, "B", at[4], at[5], 1), ("u", "Club:", 15, "A", at[5], None, 1),
    ]


def test_replacements_equal_a_comparison_of_all_players(spark):
    pick = random.Random(2)
    players = [
        (f"u{i:03}", f"n{i}", pick.choice(["Back", "Wing", None]), [pick.choice("abcde") for _ in range(pick.randrange(4))], pick.choice([None, 6.5, 7.0, 7.0 + 1e-12, 8.25]))
        for i in range(150)
    ]
    expected = set()
    for url, _, position, strengths, _ in players:
        others = [p for p in players if p[0] != url and position and p[2] == position and p[4] is not None and set(strengths) <= set(p[3])]
        others.sort(key=lambda p: (-round(p[4], 9), p[0]))
        expected |= {(url, rank, position, p[0], p[1], p[4]) for rank, p in enumerate(others[:3], 1)}
    schema = "url string, name string, main_position string, strengths array<string>, avg_rating double"
    found = list(map(tuple, P.replacements(spark.createDataFrame(players, schema)).collect()))
    assert len(found) == len(expected) and set(found) == expected


def test_scraped_players(spark, small_dir):
    history = P.player_fact_history(spark, small_dir).toPandas()
    assert len(history) and not history.duplicated(["url", "attribute", "first_page_id"]).any()
    assert history[history.valid_to.isna()].groupby(["url", "attribute"]).size().max() == 1
    found = P.player_replacements(spark, small_dir).toPandas()
    assert found["rank"].between(1, 3).all() and (found.url != found.replacement_url).all()
