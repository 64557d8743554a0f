"""Post queries against SQL, brute force and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import pytest
import regex
from helpers import compare_with_sql, duck_rows

from quarry.functions.dates import post_date
from quarry.operators.text import sum_kv_lines, word_count
from quarry.plans import tweets as TW
from quarry.sources.tables import read_table

CASES = [
    (TW.word_count_query, TW.WORD_COUNT_SQL),
    (TW.head_tail_subset, TW.HEAD_TAIL_SUBSET_SQL),
    (TW.top_words_by_label, TW.TOP_WORDS_BY_LABEL_SQL),
    (TW.sentiment_counts, TW.SENTIMENT_COUNTS_SQL),
    (TW.lexicon_sentiment_score, TW.LEXICON_SENTIMENT_SCORE_SQL),
    (TW.tweets_per_day, TW.TWEETS_PER_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_post_query_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    compare_with_sql(query(spark, data_dir), data_dir, sql)


def test_tokens_match_python_split(spark):
    # Made-up texts covering every whitespace kind the tokenizer must honour.
    texts = ["a\tb  c", "x y z", " lead trail ", "", "   ", "sep\x1cone\x1ftwo", "é  É", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    expected: dict[str, int] = {}
    for t in texts:
        for w in (t or "").split():
            expected[w] = expected.get(w, 0) + 1
    assert got == expected


def test_kv_lines_rules(spark):
    # Made-up count lines: good, padded, signed, bad count, no tab, two tabs.
    lines = ["river\t1", "  stone\t 2 ", "river\t+1", "stone\tx", "cloud\t1", "notab", "moss\t3\t4", "\tlead"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r["count"] for r in sum_kv_lines(df).collect()}
    assert got == {"river": 2, "stone": 2, "cloud": 1, "moss": 0}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_users_within_five_percent(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    _, exact = duck_rows(data_dir, 'SELECT target, count(*), count(DISTINCT "user") FROM tweets GROUP BY 1')
    got = {r.target: (r.posts, r.users_estimate) for r in TW.distinct_users_approx(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for target, posts, users in exact:
        assert got[target][0] == posts
        assert abs(got[target][1] - users) <= 0.05 * users


def test_sentiment_model_held_out_accuracy(spark, data_root):
    import os

    data_dir = os.path.join(data_root, "sf0.01")
    scored = TW.tweet_sentiment_model(spark, data_dir)
    rows = scored.collect()
    _, held = duck_rows(data_dir, "SELECT count(*) FROM tweets WHERE id % 5 = 0")
    assert len(rows) == held[0][0]
    assert all(0.0 <= r.prob_positive <= 1.0 for r in rows)
    assert all((r.predicted == 4) == (r.prob_positive >= 0.5) for r in rows)
    accuracy = sum(r.predicted == r.target for r in rows) / len(rows)
    assert accuracy >= 0.70


def test_hashtag_trend(spark):
    first, later, broken = "Mon Jan 08 10:00:00 PDT 2024", "Fri Mar 01 10:00:00 PDT 2024", "2024-01-08"
    # Posts made up for the test.
    rows = [
        (0, 1, first, "#Été is #été, not #ete"),
        (4, 2, first, "so #ÉTÉ!#no x#no #"),
        (4, 2, first, "so #ÉTÉ!#no x#no #"),
        (4, 3, later, "#été_2 #été-3\n#été"),
        (2, 4, later, "#été"), (4, 5, broken, "#été"), (4, 6, first, ""),
    ]
    found = TW.hashtag_trend(spark.createDataFrame(rows, "target int, id bigint, date string, text string")).collect()
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, found), key=str) == sorted(
        [("été", january, 2, 0.5, None), ("ete", january, 1, 0.0, None), ("été", march, 1, 1.0, 0.5), ("été_2", march, 1, 1.0, None)], key=str
    )


def test_hashtag_trend_equals_a_plain_count(spark, odd_dir):
    posts = read_table(spark, odd_dir, "tweets")
    counts = {}
    for row in posts.distinct().withColumn("day", post_date("date")).filter("target IN (0, 4) AND day IS NOT NULL").collect():
        tags = {m.lower() for word in (row.text or "").split() for m in regex.findall(r"^#([\p{L}\p{M}\p{Nd}_]+)", word)}
        for tag in tags:
            counts.setdefault((tag, row.day.replace(day=1)), []).append(row.target == 4)
    found = {(r.tag, r.month): (r.posts, r.positive_share) for r in TW.hashtag_trend(posts).collect()}
    assert found == {key: (len(own), sum(own) / len(own)) for key, own in counts.items()} and found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql", [(TW.emerging_complaints, TW.EMERGING_COMPLAINTS_SQL), (TW.sentiment_prompt_batches, TW.SENTIMENT_PROMPT_BATCHES_SQL)]
)
def test_complaints_and_prompts_equal_sql(spark, data_root, folder, query, sql):
    compare_with_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_prompts_by_hand(spark):
    posts = [(2, " b\n\tc\u00a0"), (2, "b c"), (1, "z"), (1, "a"), (3, " "), (None, None)]
    found = TW.prompt_batches(spark.createDataFrame(posts, "id bigint, text string"), size=2)
    assert sorted(map(tuple, found.collect())) == [(1, 2, [1, 1], "1. a\n2. z"), (2, 1, [2], "1. b c")]


def test_samples_keep_all_copies_of_a_post(spark):
    posts = spark.range(1000).union(spark.range(1000))
    counts = {r["count"] for r in TW.sample_posts(posts, 0.3).groupBy("id").count().collect()}
    assert counts == {2} and 400 < TW.sample_posts(posts, 0.3).count() < 800
