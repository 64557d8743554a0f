"""Selection of good documents by importance resampling.

Two generative models over hashed features, one of labelled good text and one
of all text, give every document a log importance weight. A second
pair of models, of harmless and of all well-written text, sees only the words
that mark toxic text, so a few of them count in a long text too. Gumbel top-k
then draws as many documents as the weights call for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import written_once
from quarry.llm.words import mixed, span_hashes, text_slices, windows, word_spans

#: Hash buckets for words, and for runs of three word shapes after them.
WORD_BUCKETS, SHAPE_BUCKETS = 1 << 17, 1 << 12
FEATURES = WORD_BUCKETS + SHAPE_BUCKETS
#: Bytes of text handled at once; the numbers made of them take some 50 times as much.
SLICE = 1_000_000
#: Labelled documents used for fitting, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Log ratio below which a word marks toxic text; weaker differences are chance.
MARKED = -2.0


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and the number of words of each text.

    Each word gives two features: its hash, in lower case and without a mark at
    its end, and the shapes of it and the two words before it (length, last
    byte, and whether it repeats the word before), which describe markup,
    symbols and repetition that no word list can.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_spans(data)
    kinds = np.where(np.isin(data, LETTERS), 0, data)[ends - 1].astype(np.uint64) if len(ends) else np.zeros(0, np.uint64)
    lower = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    hashes = span_hashes(lower, starts, ends - ((kinds > 0) & (ends - starts > 1)))
    repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    shapes = mixed(kinds * np.uint64(64) + np.minimum(ends - starts, 20).astype(np.uint64) * np.uint64(2) + repeats)
    shapes = windows(np.concatenate([np.zeros(2, np.uint64), shapes]), 3) if len(shapes) else shapes
    borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
    found = np.stack([hashes % np.uint64(WORD_BUCKETS), np.uint64(WORD_BUCKETS) + shapes % np.uint64(SHAPE_BUCKETS)], 1)
    return found.astype(np.int64), np.diff(np.searchsorted(starts, borders))


LETTERS = np.array([i for i in range(256) if i >= 128 or chr(i).isalnum()])


def _feature_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each feature in the corpus (``n``) and in ``good`` text, and well-written documents with each word: all and ``harmless``.

    Rows of the ``corpus`` count for the first, labelled rows for the others.
    The number after the last feature stands for the documents themselves.
    """
    counts = np.zeros((4, FEATURES + 1), np.int64)
    for rows, texts in text_slices(batches, SLICE):
        found, words = features(texts)
        corpus, good, written = (np.array(rows.column(name).to_pylist(), bool) for name in ("corpus", "good", "written"))
        doc = np.repeat(np.arange(len(texts)), words)
        of, word = np.divmod(np.unique((doc * WORD_BUCKETS + found[:, 0])[written[doc]]), WORD_BUCKETS)
        used = (found[corpus[doc]], found[good[doc]], word, word[good[of]])
        counts += [np.bincount(numbers.ravel(), minlength=FEATURES + 1) for numbers in used]
        counts[2:, FEATURES] += written.sum(), good.sum()
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], ["feature", "n", "good", "docs", "harmless"])


def fit_log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratios of both pairs of models, one number per feature: good over all text, and harmless over all well-written text.

    The model of all text counts every document. The others are fitted on at
    most ``MAX_LABELLED`` labelled documents, where exact copies count once. A
    document is good if ``quality`` is 1 and it isn't ``toxic``. The second
    ratio is 0 for all but the words that mark toxic text, and without good
    text both are 0.
    """
    written = F.col("quality") == 1
    good = written & (F.coalesce("toxic", F.lit(0)) == 0)
    chosen = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("id"))
    chosen = chosen.agg(F.min(good).alias("good"), F.min(written).alias("written")).orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    sample = sample.withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy", "good", "written"]).select("text", F.lit(False).alias("corpus"), "good", "written")
    corpus = docs.select("text", F.lit(True).alias("corpus"), F.lit(False).alias("good"), F.lit(False).alias("written"))
    counts = corpus.union(sample).mapInArrow(_feature_counts, "feature bigint, n bigint, good bigint, docs bigint, harmless bigint")
    sums = [F.sum(name).alias(name) for name in ("n", "good", "docs", "harmless")]
    table = counts.groupBy("feature").agg(*sums).toPandas()  # one row per feature
    found = np.zeros((4, FEATURES + 1))
    found[:, table["feature"].to_numpy(np.int64)] = table[["n", "good", "docs", "harmless"]].to_numpy(float).T
    seen, (with_word, harmless) = found[:2, :FEATURES], found[2:, :FEATURES]
    if not seen[1].any():
        return np.zeros((FEATURES, 2), np.float32)
    ratio = np.zeros(FEATURES)
    for part in (slice(0, WORD_BUCKETS), slice(WORD_BUCKETS, None)):
        uses = seen[1, part].sum()
        least = max(1, uses * 1e-6)
        expected = seen[0, part] / seen[0, part].sum() * uses + least
        ratio[part] = np.log((seen[1, part] + least) / expected)
        chance = 1 / np.sqrt(expected)  # what a good sample smaller than the corpus misses by chance isn't held against a text
        ratio[part] = np.where(ratio[part] < 0, np.minimum(ratio[part] + chance, 0), ratio[part])
    share = (found[3, FEATURES] + 1) / (found[2, FEATURES] + 1)
    marks = np.log((harmless + share) / ((with_word + 1) * share))
    return np.stack([ratio, np.where(marks < MARKED, marks, 0)], 1).astype(np.float32)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The log importance weight of a text, at most 0: the sums of its features' log ratios under both pairs of models."""

    @F.arrow_udf("double")
    def weight(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sums = []
            for _, texts in text_slices([pa.RecordBatch.from_arrays([batch], ["text"])], SLICE):
                found, words = features(texts)
                upto = np.concatenate([np.zeros((1, 2)), np.cumsum(ratios[found].sum(1, dtype=np.float64), 0)])
                sums.append(np.minimum(np.diff(upto[np.concatenate([[0], np.cumsum(words)])], axis=0), 0).sum(1))
            yield pa.array(np.concatenate([*sums, np.zeros(0)]))

    return weight(text)


def selection_key(weight: Column, seed: int = 7) -> Column:
    """Log weight (0: as good as good text) plus Gumbel noise that depends only on the doc_id."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weight - F.log(-F.log(uniform))


def selection_threshold(scored: DataFrame, bins_per_unit: int = 1000) -> float:
    """The key from which on documents are drawn.

    As many are drawn as the weights add up to. The
    place of the last one is read off counts per thousandth of a key unit,
    between -100 and 100.
    """
    size = scored.agg(F.sum(F.exp("log_weight"))).first()[0] or 0.0
    place = F.floor(F.greatest(F.lit(-100.0), F.least(F.lit(100.0), "selection_key")) * bins_per_unit)
    counts = scored.groupBy(place.alias("bin")).count().toPandas().sort_values("bin", ascending=False)
    drawn = counts["bin"][counts["count"].cumsum() <= round(size)]
    return float(drawn.min()) / bins_per_unit if len(drawn) else float("inf")


def score_documents(docs: DataFrame, labels: DataFrame, keep: list[str]) -> tuple[DataFrame, float]:
    """``keep`` columns of ``docs`` (with doc_id), ``log_weight`` and ``selection_key``, and the threshold for the latter.

    Each text is scored once, where it lies; Python gets the texts and gives back one number each.
    """
    weight = log_weight(F.coalesce("text", F.lit("")), fit_log_ratios(docs, labels))
    scored = docs.select(*keep, weight.alias("log_weight"))
    scored = written_once(scored.withColumn("selection_key", selection_key(F.col("log_weight"))), "scored-documents")
    return scored, selection_threshold(scored)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents with all their columns, without moving any text between tasks.

    A null or empty text has weight 0 and is treated like good text. Without
    labels every document has weight 0, so all are drawn. Rows that repeat a
    doc_id and text are drawn or left together. Columns already called
    ``log_weight`` or ``selection_key`` are dropped.
    """
    own = docs.drop("log_weight", "selection_key")
    scored, threshold = score_documents(own, labels, own.columns)
    return scored.filter(F.col("selection_key") >= threshold).select(*own.columns)


def quality_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Log importance weight of every document, and whether it was drawn."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scored, threshold = score_documents(docs, labels, ["doc_id"])
    return scored.select("doc_id", "log_weight", (F.col("selection_key") >= threshold).alias("kept"))
