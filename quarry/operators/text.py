"""Text table operators: word counts and merging of ``key<TAB>count`` lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokenize, trim_ws

# A decimal integer with optional surrounding spaces and sign, as int() accepts it.
COUNT_PATTERN = r"^[\t\n\x{0B}\x{0C}\r ]*[+-]?[0-9]+[\t\n\x{0B}\x{0C}\r ]*$"


def word_count(df: DataFrame, text: str | Column = "text", lower: bool = False) -> DataFrame:
    """Occurrences of each whitespace-separated token over all rows.

    Tokenizing, exploding and the partial count all run in the JVM; the
    shuffle carries one row per distinct word and map task, so even a word
    making up a third of the corpus is combined before it moves.
    """
    tokens = tokenize(text)
    if lower:
        tokens = F.transform(tokens, lambda t: F.lower(t))
    return (
        df.select(F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def parse_kv_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``key<TAB>count`` lines: ``(word, n)`` with n null for a bad count.

    Each line is trimmed and split at its first tab; a line with no tab is
    skipped; a count that is not a decimal integer keeps its key with a null
    (counted as 0 by :func:`sum_kv_lines`).
    """
    line = trim_ws(F.col(value))
    tab = F.instr(line, "\t")
    key = F.substr(line, F.lit(1), tab - 1)
    raw = F.substr(line, tab + 1, F.length(line))
    digits = F.regexp_replace(raw, r"[\t\n\x{0B}\x{0C}\r ]", "")
    n = F.when(raw.rlike(COUNT_PATTERN), digits.try_cast("bigint"))
    return lines.filter(tab > 0).select(key.alias("word"), n.alias("n"))


def sum_kv_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Sum counts per key over ``key<TAB>count`` lines (a reducer over partial counts)."""
    parsed = parse_kv_lines(lines, value)
    return parsed.groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"))
