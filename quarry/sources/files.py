"""Readers and writers for the file formats the jobs exchange.

All writers overwrite their target and return the path, so a job can chain a
write into a read-back.  Writers never delete anything else: each run gets a
fresh folder from :func:`quarry.session.run_dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Timestamps without a zone are written and read with full microsecond precision.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header row and double-quote quoting.

    With a schema the header only skips the first line; without one the types
    are inferred (an extra pass over the data, so declare a schema for big
    inputs).  A blank header cell becomes ``_c<N>``.
    """
    reader = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV whose header is skipped unread: columns take their names and types from ``schema`` by position.

    Quoted cells may hold line breaks and keep their spaces; a quoted empty
    cell is an empty text and a bare one is null.
    """
    return (
        spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("nullValue", "\0").option("emptyValue", "")  # a null mark that isn't the empty text keeps both apart
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def scan_csv_headerless(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Headerless CSV with supplied column names and types, e.g. Latin-1 exports."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False
) -> DataFrame:
    """JSON Lines, or (``multiline=True``) files holding one JSON array of records."""
    reader = spark.read.option("multiLine", multiline).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(
    spark: SparkSession, path: str, schema: T.StructType | None = None, merge_schema: bool = False
) -> DataFrame:
    """One Parquet file, a folder, or a glob of files read as one table."""
    reader = spark.read.option("mergeSchema", merge_schema)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def query_tables(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run Spark SQL over DataFrames registered under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_json(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with UTF-8 JSON Lines (splittable, unlike one array)."""
    (
        df.write.mode("overwrite")
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )
    return path


def write_csv(df: DataFrame, path: str, partitions: int | None = None, encoding: str = "UTF-8",
              header: bool = True) -> str:
    """Overwrite ``path`` with CSV files; nulls are written as empty unquoted cells."""
    if partitions is not None:
        df = df.repartition(partitions)
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .csv(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, partitions: int | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with Parquet, optionally spread over ``partitions`` files."""
    if partitions is not None:
        df = df.repartition(partitions)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, name: str, path: str | None = None) -> str:
    """Load ``df`` as catalog table ``name``, replacing an existing one."""
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def kv_line(key: Column, value: Column) -> Column:
    """A ``key<TAB>value`` text line."""
    return F.concat_ws("\t", key.cast("string"), value.cast("string"))


def write_kv_text(df: DataFrame, key: str, value: str, path: str) -> str:
    """Overwrite ``path`` with ``key<TAB>value`` text lines, one per row."""
    df.select(kv_line(F.col(key), F.col(value)).alias("value")).write.mode("overwrite").text(path)
    return path


def write_split(df: DataFrame, path: str, flag: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once as two tables, and return the rows whose boolean column ``flag`` is true, and the others.

    Each table is a folder of ``path``, such as ``accepted=true``; a table
    without rows reads as empty.
    """
    df.write.mode("overwrite").partitionBy(flag).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.filter(F.col(flag)).drop(flag), written.filter(~F.col(flag)).drop(flag)
