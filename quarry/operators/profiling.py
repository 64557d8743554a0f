"""Dataset profiling: schema, summary statistics, histograms, correlations, fits.

Every operator reads its input once per pass and computes all columns in
that pass (one aggregate with an expression per column, or one long-form
table keyed by column name), so the number of scans does not grow with the
number of columns.  Quantiles are exact without holding a column in one
task's memory: rows are counted per distinct value, the distinct values are
range-sorted across the cluster with a running total, and only the values
at the needed ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import with_running_total
from quarry.session import written_once


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson r over rows where both are non-null; null for a constant side.

    Built from ``regr_sxy / sqrt(regr_sxx * regr_syy)`` with ``try_divide``,
    so a zero variance gives null instead of a division-by-zero failure.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    denom = F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    r = F.try_divide(F.regr_sxy(yc, xc), denom)
    return F.when(denom > 0, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: name, 0-based position, simple type, table rows, non-null count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def to_long(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to double) into ``(column_name, value)`` rows."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), name_col, value_col
    )


def exact_quantiles(long: DataFrame, probs: Sequence[float], name_col: str = "column_name",
                    value_col: str = "value") -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks, per column.

    For ``n`` non-null values the quantile ``p`` sits at 0-based rank
    ``p * (n - 1)`` of the sorted values.  Rows are first counted per
    distinct value (a partial aggregate, so a value repeated in a third of
    all rows becomes one row), then a distributed running total over the
    distinct values gives each value its range of ranks; the few wanted
    ranks are broadcast and matched against those ranges.  No task ever
    holds a whole column.  Output: ``column_name, p, q``.
    """
    counts = (
        long.filter(F.col(value_col).isNotNull())
        .groupBy(name_col, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranged = with_running_total(counts, [F.col(name_col).asc(), F.col(value_col).asc()], "_c", "_upto")
    totals = counts.groupBy(name_col).agg(F.sum("_c").alias("_n"))
    w_cum = Window.orderBy(name_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(name_col, "_n", F.coalesce(F.sum("_n").over(w_cum), F.lit(0)).alias("_start"))
    wanted = starts.select(
        name_col,
        "_start",
        F.explode(
            F.array(*[
                F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("_at"))
                for p in probs
            ])
        ).alias("_w"),
    ).select(
        name_col,
        F.col("_w.p").alias("p"),
        F.col("_w._at").alias("_at"),
        (F.col("_start") + F.floor(F.col("_w._at"))).cast("bigint").alias("_lo"),
        (F.col("_start") + F.ceil(F.col("_w._at"))).cast("bigint").alias("_hi"),
    )
    ranks = wanted.select(F.col(name_col).alias("_rn"), F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    ranged = ranged.select(F.col(name_col).alias("_vn"), F.col(value_col).alias("_v"), "_c", "_upto")
    # A distinct value covers global ranks [_upto - _c, _upto - 1].
    hits = ranged.join(
        F.broadcast(ranks),  # columns x probabilities x 2 rows
        (F.col("_vn") == F.col("_rn"))
        & (F.col("_rank") >= F.col("_upto") - F.col("_c"))
        & (F.col("_rank") < F.col("_upto")),
    ).select("_rn", "_rank", "_v")
    lo = hits.select(F.col("_rn").alias("_ln"), F.col("_rank").alias("_lr"), F.col("_v").alias("_vlo"))
    hi = hits.select(F.col("_rn").alias("_hn"), F.col("_rank").alias("_hr"), F.col("_v").alias("_vhi"))
    frac = F.col("_at") - F.floor(F.col("_at"))
    return (
        wanted.join(lo, (F.col(name_col) == F.col("_ln")) & (F.col("_lo") == F.col("_lr")))
        .join(hi, (F.col(name_col) == F.col("_hn")) & (F.col("_hi") == F.col("_hr")))
        .select(name_col, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("q"))
    )


def describe(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Nulls are skipped; an all-null column gives count 0 and nulls.
    """
    long = to_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quant = exact_quantiles(long, probs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    wide = quant.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(n) for p, n in zip(probs, names)]
    )
    all_cols = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        all_cols.join(stats, "column_name", "left")
        .join(wide, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean", "std", "min", *names, "max",
        )
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per column between its min and max; the maximum falls in the last bin.

    A constant column is widened to ``[v - 0.5, v + 0.5]``.  Every column
    yields exactly ``bins`` rows, empty bins counting 0.
    """
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    all_cols = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    bounds = all_cols.join(bounds, "column_name", "left").select(
        "column_name",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    bounds = F.broadcast(bounds)  # one row per profiled column
    idx = F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int")
    binned = long.join(bounds, "column_name").select(
        "column_name", F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def scatter_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct (x, y) points with their multiplicity; rows with a null in either are left out."""
    return (
        df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y)
        .agg(F.count(F.lit(1)).alias("points"))
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns (diagonal included) on pairwise-complete rows.

    The diagonal is 1.0 for a column with at least two values and non-zero
    variance, null otherwise; a constant side gives null.
    """
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            exprs.append(pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}"))
        diag = F.when(F.var_samp(F.col(a).cast("double")) > 0, F.lit(1.0))
        exprs.append(F.when(F.count(a) >= 2, diag).alias(f"{a}|{a}"))
    one = df.agg(*exprs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{key}`").alias("r")))
    return one.select(F.inline(F.array(*entries)))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over rows with both non-null.

    Adds ``fitted, slope, intercept, r, n`` to each such row; the one-row fit
    is broadcast back.  Equal x everywhere gives null slope, intercept, r and
    fitted.
    """
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    fit = rows.agg(
        F.try_divide(F.regr_sxy(yc, xc), F.regr_sxx(yc, xc)).alias("slope"),
        F.regr_avgx(yc, xc).alias("_ax"),
        F.regr_avgy(yc, xc).alias("_ay"),
        pearson(xc, yc).alias("r"),
        F.regr_count(yc, xc).alias("n"),
    )
    fit = fit.select(
        F.when(F.col("slope").isNotNull() & ~F.isnan("slope"), F.col("slope")).alias("slope"),
        "_ax", "_ay", "r", "n",
    ).select("slope", (F.col("_ay") - F.col("slope") * F.col("_ax")).alias("intercept"), "r", "n")
    # Scalar subqueries over the one-row fit; Spark merges them and evaluates the fit once.
    fitted = {c: fit.select(c).scalar() for c in ("slope", "intercept", "r", "n")}
    return rows.select(
        "*", *[v.alias(c) for c, v in fitted.items()]
    ).withColumn("fitted", F.col("intercept") + F.col("slope") * xc)


def group_non_null_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group (null keys dropped), the non-null count of every other column."""
    others = [c for c in df.columns if c not in keys]
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*[F.count(F.col(c)).alias(c) for c in others])


def crosstab(df: DataFrame, row: str, col: str, count_col: str = "count") -> DataFrame:
    """Two-way frequency table in long form with zeros in empty cells.

    Over rows with both values non-null.  The wide step uses ``pivot``, whose
    distinct column values Spark bounds (``spark.sql.pivotMaxValues``); the
    result is unpivoted back, so every (row value, column value) pair
    present in either margin appears once.
    """
    pairs = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = written_once(pairs.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_col)), "pair-counts")
    # The grid of both margins is the result itself, so the margins are crossed.
    grid = counts.select(row).distinct().crossJoin(counts.select(col).distinct())
    return grid.join(counts, [row, col], "left").fillna(0, [count_col])
