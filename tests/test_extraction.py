"""Page extraction jobs against a tree-walking statement of each rule."""

from __future__ import annotations

import os
import random
import tracemalloc
import numpy as np
import pytest

from quarry.operators import extraction as X
from quarry.operators.html import page_elements, parse_elements, unique_pages
from quarry.plans import scraping as S
from quarry.sources.tables import read_table

# Made-up pages exercising edge cases of every rule.
EDGE_PAGES = [
    (1, """<div class="box"><table><tr><th>A</th><th> B </th><th>C</th></tr>
<tbody><tr><td>1</td><td colspan="2">wide</td><td>extra</td></tr><tr></tr><tr><th>h</th><td> x <b>y</b> </td></tr>
<tr><td colspan="abc">z</td><td colspan="0">q</td></tr></tbody></table></div>"""),
    (2, """<div class="info-table"><span class="info-table__label">Name:</span><span class="info-table__content">
<a href="#"></a><img alt="pic"></span><span class="info-table__content">orphan</span>
<span class="info-table__label"> </span><span class="info-table__content">dropped</span>
<span class="info-table__label">Agent:</span><span class="info-table__label">Club:</span>
<span class="info-table__content"><span>Inner</span></span><span class="info-table__content">&nbsp;</span></div>"""),
    (3, """<dl><dt>Other position:</dt><dd>A</dd><dd>B</dd></dl><dl><dt>Main position:</dt></dl><p><dd>late</dd></p>"""),
    (4, """<div id="player-matches"><div class="match-row"><span class="m-date"> d </span></div>
<div class="match-row x"><i class="m-score">1:1</i><i class="m-score">2:2</i></div></div>"""),
    (5, """<section><a class="qf-link"><h3 class="qf-headline">H</h3></a><a class="qf-link other">
<span class="qf-value--large">#1</span><p class="qf-footnote">a <b>b</b></p><h3 class="qf-headline">K</h3></a></section>"""),
    (6, """<table class="data-table"><tr><th>x</th></tr><tr><td>skip</td></tr><tr><td>skip</td></tr>
<tr><th>only th</th></tr><tr><td> Alpha </td><td> 1,234 </td></tr><tr><td>Beta</td></tr>
<tr><td>Gamma<table><tr><td>in</td><td>ner</td></tr></table></td><td>0</td></tr></table>
<table class="data-table"><tr><td>second</td></tr></table>"""),
    (7, """<div class="character"><h3> Strengths </h3><ul><li><span class="attr">Pace</span></li>
<li><b class="lvl">High</b><b class="attr">Shot</b></li></ul></div>
<div class="character"><h3>Style of Play</h3><ul><li> Quick <i>one</i> </li></ul></div>
<div class="character"><h3>Other</h3><ul><li>no</li></ul></div>"""),
    (8, "<div class='ad x'>first &amp; <script>var s='</div>';</script>only</div><div class=ad>second</div>"),
    (9, ""),
]


def _pages_from(spark, which, small_dir, odd_dir):
    if which == "edge":
        return spark.createDataFrame(EDGE_PAGES, "page_id bigint, html string")
    data_dir = small_dir if which == "small" else odd_dir
    return unique_pages(read_table(spark, data_dir, "web_pages"))


def test_text_fallback_and_key_values(spark):
    """Expected rows written out by hand for the facts box of the second page."""
    elements = page_elements(spark.createDataFrame([EDGE_PAGES[1]], "page_id bigint, html string"))
    values = sorted((r.idx, r.value) for r in X.text_fallback(elements).collect())
    assert values == [(0, ""), (1, "orphan"), (2, "dropped"), (3, "Inner"), (4, "N/A")]
    pairs = sorted((r.pos, r.attribute, r.value) for r in X.key_values(elements).collect())
    assert pairs == [(0, "Name:", ""), (1, "N/A", "dropped"), (2, "Club:", "Inner")]


def test_broken_page_is_reported_not_fatal(spark):
    from quarry.operators import html as H

    # Made-up broken page: an unknown marked section makes the standard parser raise.
    pages = spark.createDataFrame([(1, "<div><![foo[ bar ]]></div>"), (2, "<div>ok</div>")], "page_id bigint, html string")
    rows = [tuple(r) for r in page_elements(pages).select("page_id", "tag").collect()]
    assert (1, H.ERROR_TAG) in rows and (2, "div") in rows


def test_golden_rounding(spark):
    from quarry.functions.text import clean_number, scale_round

    raw = ["30,337,162", "587,225", "374,595", "305", "66", "—", "0", "n/a"]
    df = spark.createDataFrame([(x,) for x in raw], "raw string")
    got = [r[0] for r in df.select(scale_round(clean_number("raw"), 0.001, 2)).collect()]
    assert got == [30337.16, 587.22, 374.6, 0.3, 0.07, None, None, None]


def test_refetch_changes_matches_sql(spark, small_dir, odd_dir):
    from helpers import compare_with_sql

    for d in (small_dir, odd_dir, os.path.join(os.path.dirname(small_dir), "sf0.01")):
        compare_with_sql(S.page_refetch_changes(spark, d), d, S.PAGE_REFETCH_CHANGES_SQL)


def test_very_wide_cell_is_cut_at_the_header(spark):
    html = "<div class=box><table><tr><th>A</th><th>B</th></tr><tbody><tr><td colspan=2147483647>x</td><td colspan=99999999999999>y</td></tr></tbody></table></div>"
    elements = page_elements(spark.createDataFrame([(1, html)], "page_id bigint, html string"))
    rows = X.table_ragged(elements, colspan=True).collect()
    assert [r.value for r in sorted(rows, key=lambda r: r.col)] == ["x", "x"]


def test_many_unclosed_tags_need_little_memory():
    # Corrupted on purpose: no <p> is ever closed, and as many stray end tags follow.
    html = "<div class=box>" + "<p>word" * 50_000 + "</b>" * 50_000 + "</div>"
    tracemalloc.start()
    rows = list(parse_elements(html, tags=frozenset(["div"]), without_text=frozenset(["div"])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(row["pos"], row["end"]) for row in rows] == [(0, 50_000)]
    assert peak < 200_000_000


def test_blocks_find_exactly_the_elements_inside(spark):
    pick = random.Random(6)
    spans = [(page, a, a + pick.choice([0, 1, 2, 3, 7, 8, 30, 100])) for page in (1, 2) for a in pick.sample(range(200), 40)]
    outer = spark.createDataFrame(spans, "page_id bigint, o_pos int, o_end int")
    inner = spark.createDataFrame([(page, pos) for page in (1, 2, 3) for pos in range(0, 320)], "page_id bigint, pos int")
    found = sorted(map(tuple, X._descendants(outer, "o_", inner, ["pos"]).collect()))
    assert found == sorted((page, a, b, pos) for page, a, b in spans for pos in range(a + 1, min(b, 319) + 1))

