"""Removal of lines that many documents share (boilerplate, menus, footers).

Only DataFrame functions run here: lines are exploded and hashed, distinct
documents are counted per hash, and each text is put together again from the
positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import written_once

LINE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(LINE_SPACE)), UPPER, LOWER)


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Positions of the lines to drop: ``line_doc``, ``line_positions`` (array).

    A key of at least ``min_chars`` code points that occurs in at least
    ``min_docs`` distinct documents stays only in the largest doc_id holding
    it. Keys are compared by 128 bits of hash, so no line text is shuffled; a
    line that a third of all documents hold is combined before it meets
    other tasks. The shared lines are written before they are joined back, as
    adaptive execution splits a hot key only between two plain shuffles.
    """
    lines = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode_outer(F.split(F.col("text"), "\n", -1)).alias("pos", "line")
    )
    keys = (
        lines.filter(F.length("line") >= min_chars)
        .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
        .filter(F.length("key") >= min_chars)
        .select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    keys = written_once(keys, "line-keys")
    shared = (
        keys.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
    )
    return (
        keys.join(written_once(shared, "shared-lines"), ["h1", "h2"])
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("line_doc"))
        .agg(F.collect_set("pos").alias("line_positions"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Needs ``doc_id`` and ``text``; other columns pass through (columns already
    called ``n_lines`` or ``n_dropped`` are replaced). A null or empty text is
    one empty line and comes back empty. Rows with the same doc_id count as
    one document; a row without doc_id is not counted and keeps its lines.
    An empty table gives an empty table.
    """
    dropped = repeated_lines(docs, min_chars, min_docs)
    split = docs.drop("n_lines", "n_dropped").withColumn("text", F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1))
    lines, gone = split["text"], F.coalesce(dropped["line_positions"], F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = F.array_join(F.transform(kept, lambda pos: lines[pos]), "\n").alias("text")
    return split.join(dropped, split["doc_id"] == dropped["line_doc"], "left").select(
        *[text if name == "text" else split[name] for name in split.columns],
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(gone).cast("bigint").alias("n_dropped"),
    )


def line_dedup_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of the text that remains, for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


#: The same result as one SQL statement over a view ``documents``.
LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS pos
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS gone FROM keyed k LEFT JOIN shared s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
