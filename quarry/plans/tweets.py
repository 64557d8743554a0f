"""Labelled short posts: word counts, samples, sentiment counts, scoring and a model.

Labels follow the source layout: ``target`` 0 is negative, 4 positive.
Tokens are maximal runs of non-whitespace (Unicode White_Space plus
U+001C..U+001F), exactly what Python's ``str.split()`` returns, computed in
the JVM with one regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.arrays import join_list
from quarry.functions.dates import post_date
from quarry.functions.text import TOKEN_PATTERN, WHITESPACE_CLASS, tokenize
from quarry.operators.ranking import top_n_per_group
from quarry.operators.relational import with_position
from quarry.operators.text import sum_kv_lines, word_count
from quarry.session import run_dir
from quarry.sources.files import scan_json, scan_text, write_csv, write_json, write_kv_text
from quarry.sources.tables import read_table

# Words left out of the frequent-word report (compared after lower-casing).
STOP_WORDS = (
    "i the to a and my is it in for of me on so that have you but just with be at not was this now all out up"
).split()

# Word lists of the lexicon score, matched whole against lower-cased tokens.
POSITIVE_WORDS = "love great happy thanks awesome good fun nice best glad yay excited".split()
NEGATIVE_WORDS = "sad hate miss sick bad tired sorry ugh hurts worst bored lost".split()


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def count_words_job(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Count tokens of every post, write ``word<TAB>count`` lines, return the counts read back."""
    counts = word_count(posts, "text")
    path = write_kv_text(counts, "word", "count", f"{out_dir}/word_counts")
    return sum_kv_lines(scan_text(spark, path))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(text, '{TOKEN_PATTERN}')) AS word FROM tweets)
GROUP BY word
"""


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole word-count job over all posts (repeated rows counted each time)."""
    return count_words_job(spark, _tweets(spark, data_dir), run_dir(spark, "word-count"))


def text_lines_word_count(spark: SparkSession, text_path: str) -> DataFrame:
    """Word count over plain UTF-8 text files read one row per line."""
    return word_count(scan_text(spark, text_path), "value")


def merge_count_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One total per key over several files of ``key<TAB>count`` lines."""
    return sum_kv_lines(scan_text(spark, paths))


def read_latin1_posts(spark: SparkSession, path: str) -> DataFrame:
    """Posts from headerless ISO-8859-1 CSV with the declared names and types."""
    from quarry.sources.files import scan_csv_headerless
    from quarry.sources.tables import TWEETS

    return scan_csv_headerless(spark, path, TWEETS, encoding="ISO-8859-1")


HEAD_TAIL_ORDER = ["target", "id", "text", "user", "date"]


def head_tail(df: DataFrame, order: list[str], n: int, keep: list[str]) -> DataFrame:
    """The first and last ``n`` rows of ``df`` in ``order`` with their 0-based positions.

    Both ends are ``ORDER BY .. LIMIT n`` (each task forwards at most ``n``
    rows); tail positions come from the table's row count.  With fewer than
    ``2n`` rows a row may appear in both parts.
    """
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]
    head = df.orderBy(*asc).limit(n).select(
        F.lit("head").alias("part"), (F.row_number().over(Window.orderBy(*asc)) - 1).cast("bigint").alias("position"),
        *keep,
    )
    total = df.agg(F.count(F.lit(1))).scalar()  # evaluated once, as a scalar subquery
    tail = df.orderBy(*desc).limit(n).select(
        F.lit("tail").alias("part"),
        (total - F.row_number().over(Window.orderBy(*desc))).cast("bigint").alias("position"),
        *keep,
    )
    return head.unionByName(tail)


HEAD_TAIL_SUBSET_SQL = """
WITH o AS (SELECT row_number() OVER (ORDER BY target, id, text, "user", date) - 1 AS position, target, text
           FROM tweets), n AS (SELECT count(*) AS n FROM tweets)
SELECT 'head' AS part, position, target, text FROM o WHERE position < 1000
UNION ALL SELECT 'tail', position, target, text FROM o, n WHERE position >= n.n - 1000
"""


def head_tail_subset(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Label and text of the first and last ``n`` posts in stored order, also written as CSV."""
    subset = head_tail(_tweets(spark, data_dir), HEAD_TAIL_ORDER, n, ["target", "text"])
    write_csv(subset, f"{run_dir(spark, 'head-tail')}/subset")
    return subset


TOP_WORDS_BY_LABEL_SQL = r"""
WITH t AS (SELECT target, lower(unnest(regexp_extract_all(text, '__TOKEN__'))) AS word FROM tweets),
c AS (SELECT target, word, count(*) AS count FROM t WHERE word NOT IN (__STOP__) GROUP BY 1, 2),
r AS (SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY count DESC, word) AS INTEGER) AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 200
""".replace("__TOKEN__", TOKEN_PATTERN).replace("__STOP__", ", ".join(f"'{w}'" for w in STOP_WORDS))


def sample_posts(posts: DataFrame, fraction: float) -> DataFrame:
    """About this part of the posts, chosen by a hash of the id: always the same ones, and all copies of a post alike."""
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    return posts if fraction >= 1 else posts.filter(share < fraction)


def top_words_by_label(spark: SparkSession, data_dir: str, k: int = 200, fraction: float = 1.0) -> DataFrame:
    """The ``k`` most frequent lower-cased non-stop words of each label, in all posts or a sample of them.

    Counting is a partial aggregate per (label, word); the rank keeps at most
    ``k`` rows per label on each side of the shuffle.
    """
    posts = sample_posts(_tweets(spark, data_dir), fraction)
    words = posts.select("target", F.explode(F.transform(tokenize("text"), lambda t: F.lower(t))).alias("word"))
    counts = words.filter(~F.col("word").isin(*STOP_WORDS)).groupBy("target", "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    top = top_n_per_group(counts, ["target"], "count", k, ["word"], "rank")
    return top.select("target", F.col("rank").cast("int").alias("rank"), "word", "count")


SENTIMENT_COUNTS_SQL = "SELECT target, count(*) AS posts, count(DISTINCT id) AS distinct_ids FROM tweets GROUP BY 1"


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tweets(spark, data_dir).groupBy("target").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("id").alias("distinct_ids")
    )


LEXICON_SENTIMENT_SCORE_SQL = r"""
WITH t AS (SELECT id, target, list_transform(regexp_extract_all(text, '__TOKEN__'), lambda x: lower(x)) AS toks
           FROM tweets),
s AS (SELECT id, target,
             CAST(len(list_filter(toks, lambda x: x IN (__POS__))) - len(list_filter(toks, lambda x: x IN (__NEG__)))
                  AS INTEGER) AS score FROM t)
SELECT id, target, score,
       CAST(CASE WHEN score > 0 THEN 4 WHEN score < 0 THEN 0 END AS INTEGER) AS verdict,
       CASE WHEN score > 0 THEN target = 4 WHEN score < 0 THEN target = 0 END AS agrees
FROM s
""".replace("__TOKEN__", TOKEN_PATTERN).replace(
    "__POS__", ", ".join(f"'{w}'" for w in POSITIVE_WORDS)
).replace("__NEG__", ", ".join(f"'{w}'" for w in NEGATIVE_WORDS))


def lexicon_score(posts: DataFrame) -> DataFrame:
    """Positive minus negative word matches per post, its verdict and agreement with the label."""
    toks = F.transform(tokenize("text"), lambda t: F.lower(t))
    pos = F.size(F.filter(toks, lambda t: t.isin(*POSITIVE_WORDS)))
    neg = F.size(F.filter(toks, lambda t: t.isin(*NEGATIVE_WORDS)))
    scored = posts.select("id", "target", (pos - neg).cast("int").alias("score"))
    verdict = F.when(F.col("score") > 0, F.lit(4)).when(F.col("score") < 0, F.lit(0)).cast("int")
    return scored.withColumn("verdict", verdict).withColumn("agrees", F.col("verdict") == F.col("target"))


def lexicon_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_score(_tweets(spark, data_dir))


def distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact post count and approximate distinct authors per label (HyperLogLog++)."""
    return _tweets(spark, data_dir).groupBy("target").agg(
        F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("user", rsd).alias("users_estimate")
    )


TWEETS_PER_DAY_SQL = r"""
SELECT CASE WHEN regexp_full_match(date, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} [A-Z]{2,5} \d{4}')
            THEN try_strptime(substr(date, 5, 6) || ' ' || right(date, 4), '%b %d %Y')::DATE END AS day,
       count(*) FILTER (WHERE target = 0) AS negatives, count(*) FILTER (WHERE target = 4) AS positives
FROM tweets GROUP BY 1
"""


def tweets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per calendar day written in the date text, split by label."""
    posts = _tweets(spark, data_dir)
    return posts.groupBy(post_date("date").alias("day")).agg(
        F.count(F.when(F.col("target") == 0, F.lit(1))).alias("negatives"),
        F.count(F.when(F.col("target") == 4, F.lit(1))).alias("positives"),
    )


#: A hashtag starts the text or follows white space, and ends before the first other character.
HASHTAG_PATTERN = rf"(?<![^{WHITESPACE_CLASS}])#([\p{{L}}\p{{M}}\p{{Nd}}_]+)"


def hashtags(text: Column | str) -> Column:
    """The different hashtags of a text in lower case, without ``#``."""
    found = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, F.lower))


def hashtag_trend(posts: DataFrame) -> DataFrame:
    """Posts, share of positive ones and its change, per hashtag and month with posts.

    Repeated rows count once; posts without a readable date or a label are left
    out. The change is against the tag's latest earlier month with posts, so
    months without any are skipped.
    """
    dated = posts.filter(F.col("target").isin(0, 4)).distinct().select("target", "text", post_date("date").alias("day"))
    tagged = dated.filter(F.col("day").isNotNull()).select("target", F.trunc("day", "month").alias("month"), F.explode(hashtags("text")).alias("tag"))
    months = tagged.groupBy("tag", "month").agg(
        F.count(F.lit(1)).alias("posts"), F.avg((F.col("target") == 4).cast("double")).alias("positive_share")
    )
    before = F.lag("positive_share").over(Window.partitionBy("tag").orderBy("month"))
    return months.select("tag", "month", "posts", "positive_share", (F.col("positive_share") - before).alias("change"))


def hashtag_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion on each hashtag month by month."""
    return hashtag_trend(_tweets(spark, data_dir))


def emerging_words(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each month whose share of negative posts grew most surely since the month before.

    A word's score is the difference of both shares over its standard error.
    A post counts once per word; repeated rows count once. Months whose
    preceding month has no posts are left out.
    """
    dated = posts.filter(F.col("target") == 0).distinct().select("text", F.trunc(post_date("date"), "month").alias("month")).filter("month IS NOT NULL")
    totals = dated.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    after = F.add_months("month", 1).alias("month")
    months = totals.join(totals.select(after, F.col("n").alias("m")), "month")
    lowered = F.array_distinct(F.transform(tokenize("text"), F.lower))
    kept = F.filter(lowered, lambda w: ~(w.isin(*STOP_WORDS) | w.startswith("@") | w.startswith("http")))
    words = dated.select("month", F.explode(kept).alias("word")).groupBy("month", "word").agg(F.count(F.lit(1)).alias("a"))
    both = words.join(words.select(after, "word", F.col("a").alias("b")), ["month", "word"], "left").join(months, "month")
    a, b, n, m = F.col("a"), F.coalesce("b", F.lit(0)), F.col("n"), F.col("m")
    grown = both.filter(a * m > b * n).withColumns({"share": a / n, "earlier_share": b / m, "p": (a + b) / (n + m)})
    score = (F.col("share") - F.col("earlier_share")) / F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / n + 1 / m))
    scored = grown.withColumn("score", score).withColumn("rounded", F.round("score", 9))
    top = top_n_per_group(scored, ["month"], "rounded", k, ["word"], "rank")
    return top.select("month", F.col("rank").cast("int").alias("rank"), "word", "share", "earlier_share", "score")


EMERGING_COMPLAINTS_SQL = r"""
WITH posts AS (
  SELECT text, date_trunc('month', try_strptime(substr(date, 5, 6) || ' ' || right(date, 4), '%b %d %Y'))::DATE AS month
  FROM (SELECT DISTINCT * FROM tweets) WHERE target = 0
    AND regexp_full_match(date, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} [A-Z]{2,5} \d{4}')),
totals AS (SELECT month, count(*) AS n FROM posts WHERE month IS NOT NULL GROUP BY 1),
found AS (SELECT month, unnest(list_distinct(list_transform(regexp_extract_all(text, '__TOKEN__'), lambda x: lower(x)))) AS word FROM posts),
words AS (SELECT month, word, count(*) AS a FROM found
          WHERE word NOT IN (__STOP__) AND NOT starts_with(word, '@') AND NOT starts_with(word, 'http') GROUP BY 1, 2),
both_months AS (
  SELECT w.month, w.word, w.a, coalesce(e.a, 0) AS b, t.n, s.n AS m FROM words w JOIN totals t ON t.month = w.month
  JOIN totals s ON s.month = w.month - INTERVAL 1 MONTH LEFT JOIN words e ON e.month = s.month AND e.word = w.word),
scored AS (SELECT month, word, a / n AS share, b / m AS earlier_share,
                  (a / n - b / m) / sqrt((a + b) / (n + m) * (1 - (a + b) / (n + m)) * (1 / n + 1 / m)) AS score
           FROM both_months WHERE a * m > b * n),
ranked AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, word)::INT AS rank, word, share, earlier_share, score FROM scored)
SELECT * FROM ranked WHERE rank <= 20
""".replace("__TOKEN__", TOKEN_PATTERN).replace("__STOP__", ", ".join(f"'{w}'" for w in STOP_WORDS))


def emerging_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that negative posts use far more often in a month than in the month before."""
    return emerging_words(_tweets(spark, data_dir))


def prompt_batches(posts: DataFrame, size: int = 50) -> DataFrame:
    """Posts in batches of ``size``, each with one prompt text that lists them by number.

    White space within a text becomes single spaces; posts without other text
    are left out, and equal ones with the same id count once. Positions come
    from a distributed sort, and no task holds more than single batches.
    """
    cleaned = posts.select("id", join_list(tokenize("text"), " ").alias("text")).filter("text != ''").distinct()
    placed = with_position(cleaned, [F.col("id"), F.col("text")])
    batches = placed.groupBy((F.floor(F.col("position") / size) + 1).alias("batch")).agg(F.array_sort(F.collect_list(F.struct("position", "id", "text"))).alias("own"))
    lines = F.transform("own", lambda post, i: F.concat((i + 1).cast("string"), F.lit(". "), post["text"]))
    return batches.select("batch", F.size("own").alias("posts"), F.col("own.id").alias("ids"), join_list(lines, "\n").alias("prompt"))


SENTIMENT_PROMPT_BATCHES_SQL = r"""
WITH posts AS (SELECT DISTINCT id, array_to_string(regexp_extract_all(text, '__TOKEN__'), ' ') AS text FROM tweets),
placed AS (SELECT *, row_number() OVER (ORDER BY id, text) - 1 AS position FROM posts WHERE text != '')
SELECT position // 50 + 1 AS batch, count(*)::INT AS posts, list(id ORDER BY position) AS ids,
       string_agg((position % 50 + 1) || '. ' || text, chr(10) ORDER BY position) AS prompt
FROM placed GROUP BY 1
""".replace("__TOKEN__", TOKEN_PATTERN)


def sentiment_prompt_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts as prompts for a language model that judges sentiment, written as JSON and read back."""
    batches = prompt_batches(_tweets(spark, data_dir))
    return scan_json(spark, write_json(batches, f"{run_dir(spark, 'prompts')}/batches"), batches.schema)


def sentiment_model(posts: DataFrame, num_features: int = 1 << 18):
    """Train a label model on post words: hashed term counts and multinomial Naive Bayes.

    Training is a single distributed pass that sums term counts per label,
    so its cost grows linearly with the corpus; ``score_posts`` applies the
    fitted pipeline.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF

    prepared = posts.select(
        F.transform(tokenize("text"), lambda t: F.lower(t)).alias("words"),
        (F.col("target") == 4).cast("double").alias("label"),
    )
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])
    return pipeline.fit(prepared)


def score_posts(model, posts: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    prepared = posts.select("id", "target", F.transform(tokenize("text"), lambda t: F.lower(t)).alias("words"))
    scored = model.transform(prepared)
    prob = vector_to_array("probability")[1]
    return scored.select(
        "id", "target",
        F.when(prob >= 0.5, F.lit(4)).otherwise(F.lit(0)).cast("int").alias("predicted"),
        prob.alias("prob_positive"),
    )


def tweet_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on posts with ``id % 5 != 0`` and score the held-out fifth."""
    posts = _tweets(spark, data_dir)
    held_out = F.col("id") % 5 == 0
    model = sentiment_model(posts.filter(~held_out))
    return score_posts(model, posts.filter(held_out))
