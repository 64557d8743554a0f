"""Near-duplicate documents by min-max hashing of word shingles.

A permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so a signature takes half the hash evaluations of plain
MinHash. Bands of such pairs propose candidates; every link is then confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import written_once
from quarry.llm.words import ODD, list_array, mixed, shingle_sets, text_slices

#: 40 bands of three permutations (six values): two sets of similarity 0.8 share no band in 5 of a million cases.
BANDS, PER_BAND = 40, 3


def permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``count`` fixed permutations of the 64-bit numbers."""
    values = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64) * ODD)
    return values[:count] | np.uint64(1), values[count:]


def min_max_bands(sets: list[np.ndarray], bands: int = BANDS, per_band: int = PER_BAND) -> np.ndarray:
    """One hash for each non-empty set and band, over the minima and maxima of the band's permutations."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    multipliers, offsets = permutations(bands * per_band)
    out = np.zeros((len(sets), bands), np.uint64)
    for k in range(bands * per_band):
        values = flat * multipliers[k] + offsets[k]
        band = k // per_band
        for extreme in (np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)):
            out[:, band] = out[:, band] * ODD + extreme
    return mixed(out + np.arange(bands, dtype=np.uint64))


def _signatures(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts, width)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands = [np.zeros(0, np.uint64)] * len(sets)
            classes: list[int | None] = [None] * len(sets)
            if full:
                chosen = [sets[i] for i in full]
                starts = np.cumsum([0, *map(len, chosen[:-1])])
                flat = np.concatenate(chosen)
                marks = mixed(np.add.reduceat(flat, starts)) * ODD + mixed(np.bitwise_xor.reduceat(flat, starts))
                for i, row, mark in zip(full, min_max_bands(chosen), marks.view(np.int64).tolist()):
                    bands[i], classes[i] = row, mark
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(classes, pa.int64()), list_array(bands)],
                ["doc_id", "n_shingles", "class", "bands"],
            )

    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("class"), list_array(shingle_sets(texts, width))], ["class", "shingles"])

    return run


def similar(a: str, b: str, both: str, percent: int) -> str:
    """SQL: the intersection is at least ``percent`` of the union, in whole numbers."""
    return f"100 * {both} >= {percent} * ({a} + {b} - {both})"


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb"))
    common = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"), F.size(F.array_intersect("sa", "sb")).alias("both")
    )
    return common.filter(similar("na", "nb", "both", percent)).select("a", "b")


def rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of classes in different components that may be similar, found by their rarest shingles.

    ``sets`` holds ``class, component, shingles``. If two sets of n and m
    shingles share ``percent`` percent of their union, they also share one of the
    first ``n - percent * n / 100 + 1`` shingles of each, in any order that is
    the same for all. With rare ones first, sets that only have common
    shingles in common don't meet. The first shingle that two sets share also
    bounds how many can follow it, which rules out sets with different edits of
    one text. Of the components that share a shingle, the largest isn't paired
    with itself.
    """
    shingles = sets.select("class", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequent = written_once(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")), "shingle-uses")
    place = F.row_number().over(Window.partitionBy("class").orderBy("uses", "shingle"))
    first = shingles.join(frequent, "shingle").withColumn("place", place)
    first = written_once(first.filter(f"uses > 1 AND place <= n - ({percent} * n + 99) div 100 + 1").select("class", "component", "n", "shingle", "place"), "rare-shingles")
    shares = first.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("members"))
    largest = shares.groupBy("shingle").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
    several = written_once(first.join(largest.filter("components > 1"), "shingle"), "shared-rare-shingles")
    others = several.filter("component <> largest").select("shingle", F.col("class").alias("other"), F.col("n").alias("m"), F.col("component").alias("to"), F.col("place").alias("at"))
    enough = f"{100 + percent} * (1 + least(n - place, m - at)) >= {percent} * (n + m)"
    pairs = several.join(others, "shingle").filter(f"component <> to AND {enough}")
    return pairs.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()


def linked_classes(docs: DataFrame, signatures: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` over classes of equal shingle sets that a chain of links connects.

    A bucket (equal band hash) may hold very many classes, so its pairs are
    not listed. First every class is compared with the bucket's smallest one,
    then with its largest among those not yet connected to it. Classes of
    buckets that still hold different components are then compared where they
    share a rare shingle. What is known of each bucket is written before a
    join, so that adaptive execution can split large buckets.
    """
    classes = signatures.filter("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    rows = written_once(classes.select("class", "doc_id", "n", F.explode("bands").alias("bucket")), "near-buckets")
    shared = rows.groupBy("bucket").agg(F.min("class").alias("hub"), F.max("class").alias("other")).filter("hub < other")
    members = written_once(rows.join(written_once(shared.select("bucket"), "near-shared"), "bucket"), "near-members")

    chosen = members.groupBy("class").agg(F.min("doc_id").alias("chosen"))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen")).select("class", "text")
    sets = written_once(texts.mapInArrow(_sets(width), "class bigint, shingles array<bigint>").dropDuplicates(["class"]), "near-sets")

    components = None
    members = members.select("bucket", "class", "n", F.col("class").alias("component"))
    sized = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    for extreme in (F.min, F.max, None):
        if extreme is None:
            open_classes = members.select("class", "component").distinct()
            pairs = rare_pairs(written_once(sets.join(open_classes, "class"), "near-open-sets"), percent)
        else:
            hubs = members.groupBy("bucket").agg(extreme(F.struct("class", "n", "component")).alias("h"))
            hubs = hubs.select("bucket", F.expr("h.class AS hub"), F.expr("h.n AS m"), F.expr("h.component AS to"))
            pairs = members.join(written_once(hubs, "near-hubs"), "bucket").filter("component <> to")
            pairs = pairs.filter(sized).select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct()
        found = written_once(confirmed(pairs, sets, percent), "near-links")
        # What earlier links connect is a star by now, which takes far fewer rounds than the links themselves.
        known = found if components is None else found.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
        components = connected_components(known)
        if extreme is None:
            return components
        joined = members.drop("component").join(components, F.col("class") == F.col("node"), "left")
        joined = joined.select("bucket", "class", "n", F.coalesce("component", "class").alias("component"))
        open_ = joined.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        members = written_once(joined.join(written_once(open_.select("bucket"), "near-open"), "bucket"), "near-members")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` percent of their union; ``component_id`` is the smallest
    doc_id that a chain of links reaches, and only that document is kept.
    Exact copies form one class first, so thousands of copies cost one
    comparison. A text without words (or null) is linked with nothing. Rows
    that repeat a doc_id are one document and are kept or dropped together; a
    row without doc_id has no component and is kept. An empty table gives an
    empty table.
    """
    signatures = written_once(
        docs.select("doc_id", "text").mapInArrow(
            _signatures(width), "doc_id bigint, n_shingles bigint, class bigint, bands array<bigint>"
        ),
        "near-signatures",
    )
    known = signatures.filter("doc_id IS NOT NULL")
    components = linked_classes(docs, known, width, percent)
    firsts = known.filter("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first"))
    named = firsts.join(components, F.col("class") == F.col("node"), "left").select(
        "class", "first", F.coalesce("component", "class").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_class = named.join(lowest, "component").select(F.col("class").alias("of"), "component_id")
    found = signatures.join(by_class, F.col("class") == F.col("of"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=2)
