"""Season records and player form against hand-made pages and a plain count."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from quarry.plans import seasons as S
from quarry.plans.scraping import html_records, html_table_ragged, player_profile_scrape
from quarry.sources.tables import read_table

NAMES = ["team", "apps", "goals", "assists", "yellow_cards", "red_cards", "rating"]


def plain_records(rows) -> dict:
    """The same records by one dictionary per table row."""
    cells = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.col):
        cells[r.page_id, r.row].setdefault(r.header, r.value)
    out = {}
    for key, own in cells.items():
        counts = [own.get(h) for h in ("Apps", "Goals", "Assists", "Yel", "Red")]
        rating = own.get("Rating")
        values = [own.get("Team") or None, *[int(v) if v and re.fullmatch("[0-9]{1,18}", v) else None for v in counts]]
        values.append(float(rating) if rating and re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating) else None)
        out[key] = (*values, [n for n, v in zip(NAMES, values) if v is None])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_season_records_equal_a_plain_count(spark, data_root, folder, tmp_path):
    cells = html_table_ragged(spark, f"{data_root}/{folder}").cache()
    complete, quarantined = S.load_season_records(cells, str(tmp_path))
    found = {(r.page_id, r.row): tuple(r)[2:] for r in complete.unionByName(quarantined).collect()}
    assert found == plain_records(cells.collect()) and found
    assert complete.filter("size(problems) > 0").isEmpty() and quarantined.filter("size(problems) = 0").isEmpty()


def test_season_records_by_hand(spark):
    table = [("Team", " x "), ("Apps", "12"), ("Goals", "1,000"), ("Assists", "7\n"), ("Goals", "5"), ("Yel", "1" * 19), ("Rating", "7.")]
    cells = spark.createDataFrame([(1, 0, i, h, v) for i, (h, v) in enumerate(table)], "page_id bigint, row int, col int, header string, value string")
    (row,) = S.season_records(cells).collect()
    assert tuple(row) == (1, 0, " x ", 12, None, None, None, None, None, ["goals", "assists", "yellow_cards", "red_cards", "rating"])


def player_page(name: str, matches: list[tuple[str, str, str]]) -> str:
    """A made-up profile page."""
    rows = "".join(f"<div class='match-row'><i class=m-date>{d}</i><b class=m-minutes>{m}</b><p class=m-rating>{r}</p></div>" for d, m, r in matches)
    facts = f"<div class=info-table><span class=info-table__label>Name:</span><span class=info-table__content>{name}</span></div>"
    return f"{facts}<div id=player-matches>{rows}</div>"


def test_player_form_by_hand(spark, tmp_path):
    matches = [("01-03-24", "90'", "6"), ("05-03-24", "10", "9.5"), ("31-02-24", "80", "10"), ("05-03-24", "N/A", "7"), ("02-03-24", "0", "8"),
               ("03-03-24", "1000", "5"), ("04-03-24", "5", "100"), ("06-03-24", "45", "7.0")]
    day = dt.datetime(2024, 4, 1)
    pages = [
        (1, "u", day, player_page("Old", [("01-01-24", "90", "1")])),
        (2, "u", day + dt.timedelta(days=1), player_page("New", matches)),
        (2, "u", day + dt.timedelta(days=1), player_page("New", matches)),
        (3, "u", day + dt.timedelta(days=2), "<p>gone</p>"),
        (4, "v", day, "<div id=player-matches></div>"),
        (5, "w", day, "<div>nothing</div>"),
    ]
    form = S.report_season_form(spark.createDataFrame(pages, "page_id bigint, url string, fetched_at timestamp_ntz, html string"), str(tmp_path))
    weighted = (90 * 6 + 10 * 9.5 + 80 * 10 + 45 * 7) / (90 + 10 + 80 + 45)
    recent = (7.0 + 9.5 + 7 + 5 + 8) / 5
    assert sorted(map(tuple, form.collect())) == [
        ("u", 2, "New", 8, 230, pytest.approx(weighted), pytest.approx(recent)), ("v", 4, None, 0, 0, None, None),
    ]
    unreadable = {r.idx: r.unreadable for r in spark.read.parquet(str(tmp_path / "unreadable_matches")).collect()}
    assert unreadable == {2: ["date"], 3: ["minutes"], 5: ["minutes"], 6: ["rating"]}


def test_player_form_covers_the_latest_profile_pages(spark, small_dir):
    pages = {p.page_id: p for p in read_table(spark, small_dir, "web_pages").collect()}
    latest = {}
    for p in pages.values():
        if re.search("id=[\"']?player-matches", p.html):
            latest[p.url] = max(latest.get(p.url, (dt.datetime.min, 0)), (p.fetched_at, p.page_id))
    counts = defaultdict(int)
    for r in html_records(spark, small_dir).collect():
        counts[r.page_id] += 1
    names = {r.page_id: r.name for r in player_profile_scrape(spark, small_dir).collect()}
    found = {r.url: (r.page_id, r.name, r.matches) for r in S.player_season_form(spark, small_dir).collect()}
    assert found == {url: (page, names.get(page), counts[page]) for url, (_, page) in latest.items()}
