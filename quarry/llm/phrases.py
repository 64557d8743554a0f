"""Phrases whose words stand together more often than chance, mined from whole texts.

Short marks of all pairs of words are counted first, then runs of three words
in arrays of small counters, which rules out most phrases. Each task counts the others in a trie of word ids whose lower parts
are hash tables, and hands over whole subtrees as sorted runs when the trie is
full. The runs are merged in partitions that hold one range of the trie each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bits import bit_table, may_be_listed
from quarry.llm.words import mixed, span_hashes, text_slices, windows
from quarry.session import written_once

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BLANKS = np.isin(np.arange(256), list(b" \t")) | BREAKS
#: Entries of a trie before subtrees are handed over, and of one hash table before it bursts.
TRIE_ENTRIES, TABLE_ENTRIES = 400_000, 20_000
#: Bytes of text counted at once before the trie takes the result.
SLICE = 2_000_000
#: Pairs of words whose marks a task counts together.
PAIRS = 4_000_000
#: Counters in one row, and the most that a task holds for runs of three words (64 MB where ``least`` fits a byte).
BLOCK, COUNTERS = 1 << 16, 1 << 26
#: Words of all texts for each counter.
WORDS_PER_COUNTER = 16
#: A bit table in which everything is listed.
ALL_LISTED = np.full(1, 255, np.uint8)
#: Bytes of a word id.
ID = 8
#: Groups in which phrases are ranked before those of one language meet.
RANK_GROUPS = 32


class PhraseTrie:
    """Counts of phrases; a phrase is the row of its word ids, eight bytes each.

    Tables are found by their path of word ids: the first word, or the first
    two where the first word's table has burst.
    """

    def __init__(self, entries: int = TRIE_ENTRIES, table_entries: int = TABLE_ENTRIES):
        self.entries, self.table_entries = entries, table_entries
        self.tables: dict[bytes, dict[bytes, int]] = {}
        self.burst: set[bytes] = set()
        self.size = 0

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        tables, burst = self.tables, self.burst
        for phrase, n in zip(phrases, counts):
            path = phrase[:ID]
            if path in burst:
                path = phrase[: 2 * ID]
            rest = phrase[len(path) :]
            table = tables.get(path)
            if table is None:
                table = tables[path] = {}
            if rest in table:
                table[rest] += n
            else:
                table[rest] = n
                self.size += 1
                if len(table) > self.table_entries and len(path) == ID and len(rest) > ID:
                    self._burst(path)

    def _burst(self, path: bytes) -> None:
        """Deal the table of one word to tables of two words."""
        self.burst.add(path)
        for rest, n in self.tables.pop(path).items():
            self.tables.setdefault(path + rest[:ID], {})[rest[ID:]] = n

    def largest(self, room: int) -> Iterator[pa.RecordBatch]:
        """Take the largest subtrees out as one sorted run, so that at most ``room`` entries stay."""
        taken = []
        for path in sorted(self.tables, key=lambda path: len(self.tables[path]), reverse=True):
            if self.size <= room:
                break
            self.size -= len(self.tables[path])
            taken.append(path)
        phrases, counts = [], []
        for path in sorted(taken):
            table = self.tables.pop(path)
            rests = sorted(table)
            phrases += [path + rest for rest in rests]
            counts += [table[rest] for rest in rests]
        yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())], ["phrase", "n"])


class Words:
    """The words of a slice of texts: 64-bit ids of language and word, and whether the next word follows in the same piece."""

    def __init__(self, rows: pa.RecordBatch, texts: list[bytes]):
        self.raw = b"\n".join(texts).lower()
        data = np.frombuffer(self.raw, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ~BLANKS[data], [False]])))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.langs = rows.column("lang").to_pylist()
        numbers = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(self.langs)}
        self.row = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), self.starts, "right")
        self.ids = mixed(span_hashes(data, self.starts, self.ends) ^ np.array([numbers[lang] for lang in self.langs], np.uint64)[self.row])
        piece = np.cumsum(BREAKS[data], dtype=np.int64)[self.starts]
        self.follows = np.append(piece[1:] == piece[:-1], False)[: len(piece)]


def id_bytes(ids: np.ndarray) -> list[bytes]:
    """Each row of word ids as one key; keys sort like the rows."""
    raw, size = ids.astype(">u8").tobytes(), ID * ids.shape[1]
    return [raw[i : i + size] for i in range(0, len(raw), size)]


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, SLICE):
        words = Words(rows, texts)
        codes, first = coded(words.ids)
        own = [words.raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        langs = [words.langs[i] for i in words.row[first].tolist()]
        columns = [pa.array(langs, pa.string()), pa.array(own, pa.string()), pa.array(id_bytes(words.ids[first, None]), pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.bincount(codes, minlength=len(first)))], ["lang", "word", "phrase", "n"])


def coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 for equal values, and where each of them occurs first."""
    codes, distinct = pd.factorize(values)
    first = np.zeros(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, first


def high_bits(ids: np.ndarray) -> np.ndarray:
    """The upper half of each word id, under which the bit table lists frequent words."""
    return (ids >> np.uint64(32)).astype(np.int64)


def pair_marks(ids: np.ndarray) -> np.ndarray:
    """A 32-bit number for each word and the one after it; few pairs share one."""
    high = high_bits(ids)
    return (31 * high + np.append(high[1:], 0)[: len(high)]).astype(np.uint32)


def _pair_counts(frequent_words: np.ndarray):
    """Uses of each mark of two words in a row that may both be frequent."""

    def counted_marks(marks: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([*marks, np.zeros(0, np.uint32)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], ["mark", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, size = [], 0
        for rows, texts in text_slices(batches, SLICE):
            words = Words(rows, texts)
            frequent = may_be_listed(frequent_words, high_bits(words.ids))
            linked = words.follows & frequent
            linked[:-1] &= frequent[1:]
            marks.append(pair_marks(words.ids)[linked])
            size += len(marks[-1])
            if size >= PAIRS:
                yield counted_marks(marks)
                marks, size = [], 0
        yield counted_marks(marks)

    return run


def triple_marks(ids: np.ndarray) -> np.ndarray:
    """A number for each word and the two after it."""
    marks = np.zeros(len(ids), np.int64)
    if len(ids) > 2:
        marks[:-2] = (windows(ids, 3) >> np.uint64(1)).astype(np.int64)
    return marks


def linked_words(words: Words, frequent_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word starts a pair that may be frequent, and whether the next word does so too."""
    pairs = words.follows & may_be_listed(frequent_pairs, pair_marks(words.ids))
    return pairs, pairs & np.append(pairs[1:], False)[: len(pairs)]


def _triple_counts(frequent_pairs: np.ndarray, counters: int, least: int):
    """Blocks of counters for runs of three words whose pairs may be frequent; each stops at ``least``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.min_scalar_type(least))
        for rows, texts in text_slices(batches, SLICE):
            words = Words(rows, texts)
            places, n = np.unique(triple_marks(words.ids)[linked_words(words, frequent_pairs)[1]] % counters, return_counts=True)
            counts[places] = np.minimum(counts[places] + n, least)
        for part, block in enumerate(counts.reshape(-1, BLOCK)):
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([block.tobytes()], pa.binary())], ["part", "counts"])

    return run


def _frequent_bits(least: int):
    """One bit for each counter of a block that reaches ``least`` over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.min_scalar_type(least))
            part = batch.column("part")[:1]
        bits = np.packbits(total >= least, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([part, pa.array([bits], pa.binary())], ["part", "bits"])

    return run


def triple_table(docs: DataFrame, frequent_pairs: np.ndarray, total: int, least: int) -> np.ndarray:
    """A bit table of the runs of three words that may occur ``least`` times.

    Runs that share a counter with a frequent one pass too and are counted in
    vain. Tasks send counters, not the runs, most of which occur only once.
    """
    counters = min(COUNTERS, max(BLOCK, 1 << (total // WORDS_PER_COUNTER).bit_length()))
    blocks = docs.mapInArrow(_triple_counts(frequent_pairs, counters, least), "part bigint, counts binary")
    table = np.zeros((counters // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks.groupBy("part").applyInArrow(_frequent_bits(least), "part bigint, bits binary").collect():  # at most COUNTERS bits
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _phrase_counts(longest: int, frequent_pairs: np.ndarray, frequent_triples: np.ndarray = ALL_LISTED):
    """Counts of phrases of 2 to ``longest`` words whose runs of two and three words may all be frequent."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for rows, texts in text_slices(batches, SLICE):
            words = Words(rows, texts)
            pairs, triples = linked_words(words, frequent_pairs)
            triples &= may_be_listed(frequent_triples, triple_marks(words.ids))
            # A phrase is numbered by its first words' number and its last word, as a node below its parent.
            number = coded(words.ids)[0]
            nodes, at = number, np.arange(len(number))
            for width in range(2, longest + 1):
                stay = pairs[at] if width == 2 else triples[at + width - 3]
                at, nodes = at[stay], nodes[stay]
                if not len(at):
                    break
                nodes, first = coded(nodes << 32 | number[at + width - 1])
                phrases = words.ids[at[first][:, None] + np.arange(width)]
                trie.add(id_bytes(phrases), np.bincount(nodes).tolist())
                if trie.size > trie.entries:
                    yield from trie.largest(trie.entries // 2)
        yield from trie.largest(0)

    return run


def merged(runs: DataFrame, least: int) -> DataFrame:
    """Phrases counted at least ``least`` times over all runs.

    They meet in ranges of the trie with borders taken from the runs, so those
    below a very common pair spread over several tasks.
    """
    dealt = written_once(runs, "phrase-runs").repartitionByRange("phrase")
    return dealt.groupBy("phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def cut_score(whole: Column, total: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * whole * total / (left * right))`` in whole numbers of up to 38 digits."""
    a, n, l, r = (x.cast("decimal(19,0)") for x in (1000 * whole, total, left, right))
    return F.call_function("div", a * n, l * r)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, share: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language.

    Phrases of 2 to ``longest`` words that occur at least ``least`` times count.
    They are scored at their weakest cut: how much more often both parts stand
    together than they would by chance, in thousandths (``a`` uses of the
    phrase, ``l`` and ``r`` of the parts, ``n`` words in the language). A phrase
    gives way to a longer one around it that has at least ``share`` percent of
    its uses. Words are runs without white space or the marks ``.,;:!?``, which
    no phrase crosses; A-Z is lower-cased. A null text is empty, a missing
    language is ``und``, repeated rows count each time, and an empty table
    gives an empty table.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = docs.mapInArrow(_word_counts, "lang string, word string, phrase binary, n bigint")
    counted = written_once(counted.groupBy("lang", "word", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    words = written_once(counted.filter(F.col("n") >= least), "frequent-words")
    totals = written_once(counted.groupBy("lang").agg(F.sum("n").alias("total")), "language-totals")

    high = F.conv(F.hex(F.substring("phrase", 1, ID // 2)), 16, 10).cast("bigint")
    pairs = docs.mapInArrow(_pair_counts(bit_table(words, high)), "mark bigint, n bigint")
    # Tasks have counted their marks already, so they are dealt without another count before the shuffle.
    pairs = pairs.repartition("mark").groupBy("mark").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    frequent_pairs = bit_table(pairs, F.col("mark"))
    words_in_all = totals.agg(F.sum("total")).first()[0] or 0
    # Each task writes its counters, and every frequent phrase it meets, once; with a task for each core, more text adds no copies.
    dealt = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    triples = triple_table(dealt, frequent_pairs, words_in_all, least) if longest > 2 else ALL_LISTED
    runs = dealt.mapInArrow(_phrase_counts(longest, frequent_pairs, triples), "phrase binary, n bigint")
    phrases = written_once(merged(runs, least), "frequent-phrases")

    inner = F.array(F.expr(f"substring(phrase, 1, length(phrase) - {ID})"), F.expr(f"substring(phrase, {ID + 1})"))
    around = phrases.filter(F.length("phrase") > 2 * ID).select(F.explode(inner).alias("part"), "n")
    around = written_once(around.groupBy("part").agg(F.max("n").alias("around")), "longer-phrases")
    kept = phrases.withColumnRenamed("n", "a").join(around, F.col("phrase") == F.col("part"), "left")
    kept = kept.filter(F.coalesce(100 * F.col("around") < share * F.col("a"), F.lit(True))).select("phrase", "a")

    word = F.expr(f"transform(sequence(1, length(phrase), {ID}), at -> substring(phrase, at, {ID}))")
    spelt = kept.select("phrase", "a", F.posexplode(word).alias("at", "id")).join(words.select(F.col("phrase").alias("id"), "lang", "word"), "id")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    spelt = spelt.groupBy("phrase", "a").agg(F.first("lang").alias("lang"), text.alias("text")).join(totals, "lang")

    parts = words.select("phrase", "n").unionByName(phrases)
    cuts = spelt.withColumn("cut", F.explode(F.expr(f"sequence({ID}, length(phrase) - {ID}, {ID})")))
    cuts = cuts.withColumns({"first": F.expr("substring(phrase, 1, cut)"), "rest": F.expr("substring(phrase, cut + 1)")})
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select(F.col("phrase").alias(side), F.col("n").alias(count)), side)
    score = cut_score(F.col("a"), F.col("total"), F.col("l"), F.col("r"))
    weakest = cuts.groupBy("lang", "text", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    scored = weakest.select("lang", F.col("text").alias("phrase"), "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).filter(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
