"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, tables)`` and works on all that the stage
before it kept. ``run`` applies them in order, writing every result to shared
storage, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_benchmark
from quarry.llm.lines import drop_repeated_lines
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality import good_documents
from quarry.session import written_once


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that importance resampling draws."""
    return good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that many share; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates(docs).filter("NOT kept").select(F.col("doc_id").alias("copy"))
    return docs.join(dropped, docs["doc_id"] == dropped["copy"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written_once(stage(spark, docs, tables), f"corpus-{name}")
    return docs
