"""Relational operators that add semantics beyond a single DataFrame call.

Plain projections, filters and joins are written directly with the DataFrame
API in the jobs; the functions here cover the cases where SQL semantics are
easy to get wrong in Spark (three-valued NOT IN, ANY/ALL, ASCII-only case
folding, comparisons of text with numbers, lookups, positional slices).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import written_once

def lookup_enrich(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    values: Sequence[str],
) -> DataFrame:
    """Add ``values`` of the ``dim`` row whose ``dim_key`` equals ``key``; no match gives nulls.

    ``dim`` must be unique on ``dim_key``. Spark broadcasts it if its size in
    bytes allows, so the large side is then not shuffled for the lookup.
    """
    right = dim.select(F.col(dim_key).alias("_lookup_key"), *values)
    return df.join(right, df[key] == right["_lookup_key"], "left").drop("_lookup_key")


def lookup_misses(df: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` has no equal ``dim_key`` (a null key is a miss)."""
    right = dim.select(F.col(dim_key).alias("_lookup_key")).distinct()
    return df.join(right, df[key] == right["_lookup_key"], "left_anti")


def not_in(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """``key NOT IN (SELECT other_key FROM other)`` with SQL's three-valued logic.

    A hash anti join on the non-null keys plus one broadcast row of subquery
    statistics: a null in the subquery empties the result, an empty subquery
    keeps every row (null keys included), and otherwise a null key is dropped.
    Unlike Spark's null-aware anti join this needs no broadcast of the
    subquery itself, so it scales with both sides.
    """
    sub = other.select(F.col(other_key).alias("_k"))
    n = sub.agg(F.count(F.lit(1))).scalar()  # scalar subqueries, merged and evaluated once
    nn = sub.agg(F.count("_k")).scalar()
    anti = df.join(sub.filter(F.col("_k").isNotNull()).distinct(), df[key] == F.col("_k"), "left_anti")
    return anti.filter((n == 0) | ((nn == n) & F.col(key).isNotNull()))


def semi_join_in(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """SQL ``key IN (subquery)``: each left row at most once.

    The subquery keys are made distinct first (a partial aggregate), so a key
    repeated in many rows is collapsed before it is shuffled.
    """
    right = other.select(F.col(other_key).alias("_k")).distinct()
    return df.join(right, df[key] == right["_k"], "left_semi")


def semi_join_exists(df: DataFrame, other: DataFrame, on: Column) -> DataFrame:
    """Correlated EXISTS: left rows with at least one matching right row."""
    return df.join(other, on, "left_semi")


def with_any_all(
    df: DataFrame,
    value: str,
    other: DataFrame,
    other_value: str,
    specs: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Add boolean columns for ``value > ANY/ALL (other_value)`` comparisons.

    ``specs`` holds ``(out_col, op, quantifier)`` with ``op`` one of ``>``,
    ``>=``, ``<``, ``<=`` and quantifier ``any`` or ``all``.  ``other`` is
    reduced to four scalars (min, max, row count, non-null count), which
    Spark merges into one aggregate evaluated once; no row of ``df`` meets
    a row of ``other``.  SQL semantics: ALL over no rows is true, ANY over
    no rows is false, and a null in the subquery makes an otherwise-true ALL
    unknown.
    """
    mn = other.agg(F.min(other_value)).scalar()
    mx = other.agg(F.max(other_value)).scalar()
    n = other.agg(F.count(F.lit(1))).scalar()
    nn = other.agg(F.count(other_value)).scalar()
    v = F.col(value)
    out = df
    for out_col, op, quantifier in specs:
        if op in (">", ">="):
            bound_all, bound_any = mx, mn
        else:
            bound_all, bound_any = mn, mx
        cmp = {">": v.__gt__, ">=": v.__ge__, "<": v.__lt__, "<=": v.__le__}[op]
        if quantifier == "all":
            expr = (
                F.when(n == 0, F.lit(True))
                .when(~cmp(bound_all), F.lit(False))
                .when(nn < n, F.lit(None).cast("boolean"))
                .otherwise(cmp(bound_all))
            )
        else:
            expr = (
                F.when(n == 0, F.lit(False))
                .when(cmp(bound_any), F.lit(True))
                .when(nn < n, F.lit(None).cast("boolean"))
                .otherwise(F.lit(False))
            )
        out = out.withColumn(out_col, expr)
    return out


def filter_above_average(df: DataFrame, col: str, avg_col: str = "avg_value") -> DataFrame:
    """Rows whose ``col`` is strictly above the average of ``col`` over all rows."""
    avg = df.agg(F.avg(col)).scalar()  # an uncorrelated scalar subquery, evaluated once
    return df.withColumn(avg_col, avg).filter(F.col(col) > F.col(avg_col))


def positional_slice(df: DataFrame, order: Sequence[Column], start: int, stop: int | None,
                     pos_col: str = "position") -> DataFrame:
    """Rows at 0-based positions ``[start, stop)`` of ``df`` sorted by ``order``.

    ``order`` must be total.  Positions come from :func:`with_position`, so
    no single task sees the whole table.
    """
    indexed = with_position(df, order, pos_col)
    cond = F.col(pos_col) >= start
    if stop is not None:
        cond = cond & (F.col(pos_col) < stop)
    return indexed.filter(cond)


def _ordered_once(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted over partitions ``_part``, with each row's index ``_rn`` in its partition, written once.

    Spark samples the bounds of a range partitioning anew whenever it plans
    one, so the rows and the totals per partition must come from one copy.
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rn", F.monotonically_increasing_id() - (F.col("_part").cast("bigint") * F.lit(1 << 33)))
    )
    return written_once(ordered, "ordered-rows")


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    A row's position is its index inside its sorted partition plus the number
    of rows in all earlier partitions. Only one count per partition reaches
    the small offset table; the rows themselves are never gathered.
    """
    ordered = _ordered_once(df, order)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"))
    placed = ordered.join(F.broadcast(offsets), "_part")
    return placed.withColumn(pos_col, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_part", "_rn", "_off")


def with_running_total(df: DataFrame, order: Sequence[Column], weight: str, out_col: str = "running_total") -> DataFrame:
    """Add the inclusive running total of ``weight`` over the total order ``order``.

    Like :func:`with_position` but weighted: each sorted partition computes its
    own running sums, and one total per partition supplies the offsets.
    """
    ordered = _ordered_once(df, order)
    within = Window.partitionBy("_part").orderBy("_rn").rowsBetween(Window.unboundedPreceding, 0)
    totals = ordered.groupBy("_part").agg(F.sum(weight).alias("_pt"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_pt").over(earlier), F.lit(0)).alias("_off"))
    summed = ordered.withColumn("_cum", F.sum(weight).over(within)).join(F.broadcast(offsets), "_part")
    return summed.withColumn(out_col, F.col("_off") + F.col("_cum")).drop("_part", "_rn", "_cum", "_off")
