"""Column functions, readers/writers and generic operators on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import (
    case_when,
    cells_to_record,
    concat_text,
    date_parts,
    fill_null,
    flag_to_int,
    format_amount,
    join_list,
    like_ascii_ci,
    normalize_timestamp,
    post_date,
    tokenize,
    trim_ws,
)
from quarry.operators.profiling import correlation_matrix, describe, exact_quantiles, histogram, linear_fit, to_long
from quarry.operators.relational import positional_slice, with_position
from quarry.sources import files as IO


def test_like_folds_ascii_only(spark):
    names = ["Boston Crabs", "bass", "Bs", "ÉBs", "ébs", "b[x]s", "Basket", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.name for r in df.filter(like_ascii_ci("name", "b%s")).collect()]
    assert sorted(got) == sorted(["Boston Crabs", "bass", "Bs", "b[x]s"])
    got2 = [r.name for r in df.filter(like_ascii_ci("name", "É%")).collect()]
    assert got2 == ["ÉBs"]


def test_format_join_cells_fill_flag(spark):
    df = spark.createDataFrame([(12.5, ["a", "b"], None, "Y"), (0.1, [], "x", None)],
                               "v double, arr array<string>, s string, f string")
    rows = df.select(
        format_amount("v").alias("amt"),
        join_list("arr").alias("joined"),
        cells_to_record("arr", ["first", "second", "third"]).alias("rec"),
        fill_null("s", "none").alias("filled"),
        flag_to_int("f").alias("flag"),
        concat_text(F.col("s"), F.lit("!")).alias("cat"),
    ).collect()
    assert rows[0].amt == "$12.50" and rows[1].amt == "$0.10"
    assert rows[0].joined == "a, b" and rows[1].joined == ""
    assert rows[0].rec == {"first": "a", "second": "b", "third": None}
    assert [r.filled for r in rows] == ["none", "x"]
    assert [r.flag for r in rows] == [1, 0]
    assert [r.cat for r in rows] == [None, "x!"]


def test_case_when_null_falls_to_else(spark):
    df = spark.createDataFrame([(40,), (30,), (2,), (None,)], "q bigint")
    q = F.col("q")
    got = [r[0] for r in df.select(case_when([(q > 30, "large"), (q == 30, "medium"), (q < 30, "small")],
                                             "unknown")).collect()]
    assert got == ["large", "medium", "small", "unknown"]


def test_timestamps_and_dates(spark):
    texts = ["2024-03-01 10:11:12", "", "N/A", "2024/03/01 10:11:12", "2024-03-01T10:11:12",
             " 2024-03-01 10:11:12", None, "2024-02-30 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_timestamp("t", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10, 11, 12)] + [None] * 7
    parts = df.select(normalize_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("ts")).select(
        *[v.alias(k) for k, v in date_parts("ts").items()]
    ).first()
    assert (parts.year, parts.month, parts.date) == (2024, 3, dt.date(2024, 3, 1))
    posts = spark.createDataFrame([("Mon Jan 01 10:00:00 PDT 2024",), ("garbage",), ("Sun Dec 31 23:59:59 UTC 2023",)],
                                  "d string")
    assert [r[0] for r in posts.select(post_date("d")).collect()] == [dt.date(2024, 1, 1), None, dt.date(2023, 12, 31)]


# Made-up text covering Unicode whitespace kinds.
@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab é\t\n  　\x1c\x1f.!")), max_size=12),
                min_size=1, max_size=6))
def test_tokenize_and_trim_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(tokenize("t").alias("tok"), trim_ws("t").alias("trim")).collect()
    assert [r.tok for r in rows] == [t.split() for t in texts]
    assert [r.trim for r in rows] == [t.strip() for t in texts]


def test_with_position_matches_sorted_order(spark):
    data = [(i % 37, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(data, "a int, b int").repartition(7)
    order = [F.col("a").asc(), F.col("b").desc()]
    got = sorted((r.position, r.a, r.b) for r in with_position(df, order).collect())
    expected = sorted(data, key=lambda x: (x[0], -x[1]))
    assert [(a, b) for _, a, b in got] == expected
    assert [p for p, _, _ in got] == list(range(len(data)))
    sliced = positional_slice(df, order, 1000, 1010).collect()
    assert sorted((r.a, r.b) for r in sliced) == sorted(expected[1000:1010])


def test_exact_quantiles_and_describe(spark):
    rng = np.random.default_rng(7)
    xs = [float(v) for v in rng.normal(size=501)]
    ys = [float(v) for v in rng.integers(0, 5, size=501)]
    df = spark.createDataFrame([(x, y, None) for x, y in zip(xs, ys)], "x double, y double, z double")
    q = {(r.column_name, r.p): r.q for r in exact_quantiles(to_long(df, ["x", "y"]), [0.25, 0.5, 0.75]).collect()}
    for col, vals in (("x", xs), ("y", ys)):
        for p in (0.25, 0.5, 0.75):
            assert math.isclose(q[(col, p)], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)
    d = {r.column_name: r for r in describe(df, ["x", "y", "z"]).collect()}
    assert d["z"]["count"] == 0 and d["z"].mean is None and d["z"].q50 is None
    assert math.isclose(d["x"].std, float(np.std(xs, ddof=1)), rel_tol=1e-9)


def test_histogram_bins_cover_all_values(spark):
    df = spark.createDataFrame([(float(i), 5.0, None) for i in range(23)], "a double, c double, n double")
    rows = histogram(df, ["a", "c", "n"]).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column_name, []).append(r)
    assert {k: len(v) for k, v in by_col.items()} == {"a": 10, "c": 10, "n": 10}
    assert sum(r["count"] for r in by_col["a"]) == 23
    assert sum(r["count"] for r in by_col["c"]) == 23
    assert [r["count"] for r in sorted(by_col["a"], key=lambda r: r.bin)][-1] == 3  # 20, 21, 22 with max
    c = sorted(by_col["c"], key=lambda r: r.bin)
    assert math.isclose(c[0].bin_lo, 4.5) and math.isclose(c[-1].bin_hi, 5.5)
    assert sum(r["count"] for r in by_col["n"]) == 0


def test_correlation_and_fit_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, 5.9, 7.0), (None, 1.0, 7.0)],
                               "x double, y double, k double")
    m = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert m[("x", "x")] == 1.0 and m[("k", "k")] is None and m[("x", "k")] is None
    assert math.isclose(m[("x", "y")], m[("y", "x")])
    assert math.isclose(m[("x", "y")], float(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]), rel_tol=1e-9)
    fit = linear_fit(df, "x", "y").first()
    slope, intercept = np.polyfit([1, 2, 3], [2, 4.1, 5.9], 1)
    assert math.isclose(fit.slope, slope, rel_tol=1e-9) and math.isclose(fit.intercept, intercept, rel_tol=1e-9)
    flat = linear_fit(df, "k", "y").first()
    assert flat.slope is None and flat.intercept is None and flat.fitted is None


def test_file_round_trips(spark, tmp_path):
    # Made-up rows with accents, quotes, tabs, padded ends and nulls.
    rows = [(1, 'Café "Sol"', " pad ", dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, None, "a\tb", None), (3, "x,y", "", dt.datetime(2024, 1, 2))]
    schema = "id bigint, name string, note string, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    csv_path = IO.write_csv(df, str(tmp_path / "csv"), partitions=2)
    back = IO.scan_csv(spark, csv_path, df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back][0] == rows[0]
    assert back[1].name is None and back[1].note == "a\tb"
    json_path = IO.write_json(df, str(tmp_path / "json"))
    assert sorted(tuple(r) for r in IO.scan_json(spark, json_path, df.schema).collect()) == sorted(rows)
    pq = IO.write_parquet(df, str(tmp_path / "pq"), partitions=3)
    assert sorted(tuple(r) for r in IO.scan_parquet(spark, pq).collect()) == sorted(rows)
    kv = IO.write_kv_text(df.filter("name IS NOT NULL"), "name", "id", str(tmp_path / "kv"))
    assert sorted(r.value for r in IO.scan_text(spark, kv).collect()) == sorted(['Café "Sol"\t1', "x,y\t3"])
    IO.replace_table(df, "round_trip_table", str(tmp_path / "table"))
    IO.replace_table(df.limit(1), "round_trip_table", str(tmp_path / "table"))
    assert spark.table("round_trip_table").count() == 1
    got = IO.query_tables(spark, "SELECT count(*) AS n FROM t WHERE name IS NOT NULL -- comment", {"t": df}).first()
    assert got.n == 2


@pytest.mark.parametrize("encoding", ["ISO-8859-1"])
def test_headerless_latin1(spark, tmp_path, encoding):
    path = tmp_path / "latin1.csv"
    # Made-up Latin-1 rows with a quoted field holding a doubled quote.
    path.write_bytes('0,"1","naïve ""quote""\t "\n4,"2",""\n'.encode(encoding))
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("target", T.IntegerType()), T.StructField("id", T.LongType()),
                           T.StructField("text", T.StringType())])
    got = [tuple(r) for r in IO.scan_csv_headerless(spark, str(path), schema, encoding).collect()]
    assert got[0] == (0, 1, 'naïve "quote"\t ')
    assert got[1][2] in ("", None)


def test_wall_clock_functions_ignore_session_zone(spark):
    from quarry.functions import hour_start, in_month

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30, 15), "2024-03-10 02:30:15", "Sun Mar 10 02:30:15 EDT 2024"),
             (dt.datetime(2024, 1, 31, 23, 59), "2024-01-31 23:59:00", "Wed Jan 31 23:59:00 EST 2024")],
            "ts timestamp_ntz, t string, d string",
        )
        rows = df.select(
            hour_start("ts").alias("h"),
            normalize_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("parsed"),
            post_date("d").alias("day"),
            in_month("ts", 2024, 1).alias("jan"),
        ).collect()
        assert rows[0].h == dt.datetime(2024, 3, 10, 2, 0) and rows[0].parsed == dt.datetime(2024, 3, 10, 2, 30, 15)
        assert rows[0].day == dt.date(2024, 3, 10) and rows[0].jan is False
        assert rows[1].jan is True and rows[1].day == dt.date(2024, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_positions_stay_unique_on_many_rows_with_other_columns(spark):
    rows = spark.range(2_000_000).select((F.col("id") * 7919 % 2_000_003).alias("a"), F.col("id").alias("other"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            found = with_position(rows, [F.col("a")]).agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert tuple(found) == (2_000_000, 0, 1_999_999)


def test_text_after_a_timestamp_gives_null(spark):
    texts = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05\n",)], "t string")
    found = [r[0] is None for r in texts.select(normalize_timestamp("t", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert found == [False, True]
