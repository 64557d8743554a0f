"""The scraping jobs parse only the elements they need; their results equal the full parse."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from quarry.operators import extraction as X
from quarry.operators.html import page_elements, unique_pages
from quarry.plans import scraping as S
from quarry.sources.tables import read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_filtered_parse_gives_same_results(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    pages = unique_pages(read_table(spark, data_dir, "web_pages"))
    full = page_elements(pages).cache()
    pairs = [
        (S.html_records, X.records(full, "player-matches", "match-row", S.MATCH_FIELDS)),
        (S.html_cards, X.cards(full, "a", "qf-link", S.CARD_FIELDS)),
        (S.html_key_values, X.key_values(full)),
        (S.html_text_fallback, X.text_fallback(full)),
        (S.html_definition_list, X.definition_list(full)),
        (S.html_section_items, X.section_items(full).select("page_id", "section", "idx", "attribute", "level")),
        (S.html_table_ragged, X.table_ragged(full, "box")),
        (S.html_table_colspan, X.table_ragged(full, "box", colspan=True)),
        (S.html_table_with_header, X.table_with_header(full, "box")),
        (S.html_element_census, X.element_census(full, "div")),
    ]
    for job, expected in pairs:
        got = job(spark, data_dir)
        assert got.columns == expected.columns, job.__name__
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    full.unpersist()
