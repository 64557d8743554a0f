"""Documents that contain passages of a benchmark, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders. Windows of template words are hash-joined with those of the
benchmark, and matches count only if the values behind the placeholders map
consistently. Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import written_once

#: Words that count as units of measurement.
UNITS = (
    "mm cm km ft mi inches feet yards miles meters metres kilometers kilometres kg mg lb lbs oz grams kilograms pounds "
    "ounces ml liters litres gallons seconds minutes hours days weeks months years percent dollars euros cents"
).split()
NUMBER, NAME, UNIT = "0", "@", "%"
PUNCTUATION = ".,;:!?\"'()[]{}"
#: What may stand before a number: signs and currencies.
SIGNS = "+-−$€£¥"
#: A capitalised word and the spaces up to the next one.
NAME_RUN = r"(?<![^ ])([\"'(\[{]*[A-ZÀ-Þ][^ ]*+) +(?=[A-ZÀ-Þ])"
#: Bytes of the filter that a window passes before the join; the size doesn't depend on the benchmark.
FILTER_SIZE = 1 << 19


def text_forms(text: Column) -> Column:
    """A text with each name word on its own, and, if that differs, with names of several words joined into one.

    The first form keeps all words of a passage full of names, the second one
    lets a name stand for another of any length.
    """
    spaced = F.coalesce(text, F.lit(""))
    for space in "\n\t\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_distinct(F.array(spaced, F.regexp_replace(spaced, NAME_RUN, "$1_")))


def plain_words(text: Column) -> Column:
    """The words between the spaces of a text, without punctuation at their ends."""
    return F.filter(F.transform(F.split(text, " "), lambda w: F.btrim(w, F.lit(PUNCTUATION))), lambda w: w != "")


def template_mark(word: Column) -> Column:
    """Hash of a word, where all numbers, all names and all units are alike."""
    first = F.substring(F.ltrim(word, F.lit(SIGNS)), 1, 1)
    kind = (
        F.when(first.between("0", "9"), NUMBER)
        .when(first.between("A", "Z") | first.between("À", "Þ"), NAME)
        .when(word.isin(UNITS), UNIT)
    )
    return F.xxhash64(F.coalesce(kind, word))


def with_windows(texts: DataFrame, width: int) -> DataFrame:
    """One row per form of each text, with ``form``, ``words`` and ``windows``: position and hash of each run of ``width`` template words."""
    forms = texts.select("*", F.posexplode_outer(text_forms(F.col("text"))).alias("form", "spaced")).drop("text")
    words = forms.withColumn("words", plain_words(F.col("spaced"))).drop("spaced")
    hashed = words.withColumn("hashed", F.transform("words", template_mark))
    starts = F.when(F.size("hashed") >= width, F.sequence(F.lit(1), F.size("hashed") - width + 1))
    window = F.transform(starts, lambda i: F.struct(i.alias("pos"), F.xxhash64(F.slice("hashed", i, width)).alias("mark")))
    return hashed.withColumn("windows", window).drop("hashed")


def with_values(windows: DataFrame, width: int, *keys: str) -> DataFrame:
    """One row per window, with its own words only.

    The outer form of explode keeps Spark from adding a filter that would
    compute the windows a second time, word by word.
    """
    valued = F.transform("windows", lambda w: F.struct(w["pos"].alias("pos"), w["mark"].alias("mark"), F.slice("words", w["pos"], width).alias("words")))
    return windows.select(*keys, F.explode_outer(valued).alias("w")).filter("w IS NOT NULL").select(*keys, "w.pos", "w.mark", "w.words")


def found_items(docs: DataFrame, benchmark: DataFrame, width: int = 8, least: int = 5) -> DataFrame:
    """``doc_id, item_id, n_windows``: benchmark items found in documents, with the matching windows of the best alignment.

    An item counts as found when at least ``least`` windows of ``width``
    template words match at one alignment (by default 12 words in a row, or
    more with single words changed), or all windows of a shorter item. A name
    may be replaced by one of more or fewer words. Items
    of fewer than ``width`` words can't be told from chance and are not
    searched. At one alignment a value of the benchmark must always stand for
    the same value of the document; windows that break this don't count.
    Rows without doc_id or item_id are left out, repeated rows change nothing,
    and an empty table on either side gives an empty result.
    """
    items = with_windows(benchmark.select("item_id", "text").filter("item_id IS NOT NULL").distinct(), width)
    items = with_values(items.withColumn("item_windows", F.size("windows")), width, "item_id", "form", "item_windows")
    items = written_once(items.withColumnsRenamed({"form": "item_form", "pos": "item_pos", "words": "item_words"}), "benchmark-windows")

    slot = F.pmod("mark", F.lit(FILTER_SIZE))
    taken = {row.slot for row in items.select(slot.alias("slot")).distinct().collect()}  # at most FILTER_SIZE numbers
    passes = F.lit(bytes(i in taken for i in range(FILTER_SIZE)))

    def possible(window: Column) -> Column:
        return F.substring(passes, (F.pmod(window["mark"], F.lit(FILTER_SIZE)) + 1).cast("int"), 1) == F.lit(b"\x01")

    windows = with_windows(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"), width)
    hits = with_values(windows.withColumn("windows", F.filter("windows", possible)), width, "doc_id", "form")
    pairs = hits.join(items, "mark").withColumn("shift", F.col("pos") - F.col("item_pos"))

    alignment = ["doc_id", "item_id", "form", "item_form", "shift"]
    slots = pairs.select(*alignment, "pos", "item_windows", F.explode(F.arrays_zip("item_words", "words")).alias("slot"))
    values = slots.groupBy(*alignment, F.col("slot.item_words").alias("value")).agg(
        F.min("slot.words").alias("low"), F.max("slot.words").alias("high"), F.collect_set("pos").alias("at"), F.first("item_windows").alias("item_windows")
    )
    spoilt = F.when(F.col("low") != F.col("high"), F.col("at"))
    counted = values.groupBy(*alignment).agg(
        F.first("item_windows").alias("item_windows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("all"),
        F.size(F.array_distinct(F.flatten(F.collect_list(spoilt)))).alias("spoilt"),
    )
    return (
        counted.withColumn("n", F.col("all") - F.col("spoilt"))
        .filter(F.col("n") >= F.least(F.lit(least), "item_windows"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n").cast("bigint").alias("n_windows"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; all columns stay."""
    found = found_items(docs, benchmark).select(F.col("doc_id").alias("found_in")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_in"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return found_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
