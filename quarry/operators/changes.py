"""Table changes as batch transformations that produce the next snapshot.

Parquet tables are immutable, so inserts, updates and deletes are expressed
as DataFrame transformations of the current snapshot, and the result is
written to a new location; the folder being read is never overwritten.  Ids
handed out by :func:`assign_keys` never go below a stored high-water mark,
so an id freed by a delete is not reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import with_position


def ddl(schema: T.StructType, defaults: Mapping[str, str] | None = None) -> str:
    """Column list of a CREATE TABLE statement for ``schema``; ``defaults`` maps columns to SQL values."""
    defaults = defaults or {}
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "") for f in schema.fields
    )


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
                   if_absent: bool = False, defaults: Mapping[str, str] | None = None) -> str:
    """Create catalog table ``name`` with declared types (dropping it first unless ``if_absent``).

    Rows inserted without a column get its value in ``defaults``, else null.
    Files that already lie at ``location`` are rows of the new table.
    """
    if not if_absent:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    exists = "IF NOT EXISTS " if if_absent else ""
    spark.sql(f"CREATE TABLE {exists}{name} ({ddl(schema, defaults)}) USING parquet{where}")
    return name


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``; columns they omit are null."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True).select(*table.columns)


def assign_keys(
    table: DataFrame,
    rows: DataFrame,
    key: str,
    order: Sequence[Column],
    high_water: int | None = None,
) -> tuple[DataFrame, Column]:
    """Give ``rows`` the next ids after ``max(key)`` (or a larger stored high-water mark).

    New ids follow ``order`` over the new rows only; the positions are
    computed without gathering the batch in one task.  Returns the rows with
    ``key`` filled and the column expression of the new high-water mark.
    """
    base = table.agg(
        F.greatest(F.coalesce(F.max(key), F.lit(0)), F.lit(high_water or 0))
    ).scalar()  # a scalar subquery, evaluated once
    positioned = with_position(rows.drop(key) if key in rows.columns else rows, list(order), "_pos")
    keyed = positioned.withColumn(key, (base + F.col("_pos") + 1).cast("bigint"))
    return keyed.drop("_pos"), F.col(key)


def update_where(df: DataFrame, where: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on rows where ``where`` is true; a null condition leaves the row as is."""
    cols = []
    for name in df.columns:
        if name in assignments:
            value = assignments[name]
            value = value if isinstance(value, Column) else F.lit(value)
            cols.append(F.when(where, value.cast(df.schema[name].dataType)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Delete rows where ``where`` is true (all rows without a condition); null keeps the row."""
    if where is None:
        return df.limit(0)
    return df.filter(~F.coalesce(where, F.lit(False)))


def insert_from_query(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """INSERT INTO ``name`` SELECT ...: append to an existing table by column position."""
    rows.write.insertInto(name, overwrite=False)


def insert_columns(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """INSERT INTO ``name`` by column name; columns that ``rows`` lacks get the table's default."""
    columns = ", ".join(f"`{column}`" for column in rows.columns)
    spark.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)


def delete_all_rows(spark: SparkSession, name: str) -> None:
    """DELETE FROM ``name`` without a condition: the table stays, without rows."""
    spark.createDataFrame([], spark.table(name).schema).write.insertInto(name, overwrite=True)


def read_high_water(spark: SparkSession, path: str) -> int | None:
    """The stored high-water mark at ``path`` (a one-row Parquet file), or None if there is no such path yet."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = stored.agg(F.max("high_water")).first()
    return None if row is None or row[0] is None else int(row[0])


def write_high_water(spark: SparkSession, path: str, value_df: DataFrame) -> None:
    """Store the high-water mark computed by ``value_df`` (one column ``high_water``)."""
    value_df.coalesce(1).write.mode("overwrite").parquet(path)
