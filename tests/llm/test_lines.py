"""Removal of shared lines, on small tables with known results and against SQL."""

from __future__ import annotations

from helpers import compare_with_sql

from quarry.llm.lines import LINE_DEDUP_SQL, drop_repeated_lines, line_dedup_digest

SHARED = "This line stands in several documents"


def test_digest_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        compare_with_sql(line_dedup_digest(spark, folder), folder, LINE_DEDUP_SQL)


def test_shared_lines_stay_in_the_largest_document(spark):
    rows = [
        (1, f"first\n{SHARED}\n", "x"),
        (2, f"\t{SHARED.upper()} \n{SHARED}", "x"),
        (3, f"{SHARED}\nlast", "x"),
        (4, None, None),
        (5, "", "x"),
        (None, SHARED, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert found == {
        1: ("first\n", 3, 1), 2: ("", 2, 2), 3: (f"{SHARED}\nlast", 2, 0),
        4: ("", 1, 0), 5: ("", 1, 0), None: (SHARED, 1, 0),
    }


def test_copies_of_one_row_count_once_and_no_rows(spark):
    docs = spark.createDataFrame([(1, SHARED)] * 3 + [(2, SHARED)], "doc_id bigint, text string")
    assert [r.n_dropped for r in drop_repeated_lines(docs).collect()] == [0] * 4
    assert drop_repeated_lines(docs.limit(0)).count() == 0
