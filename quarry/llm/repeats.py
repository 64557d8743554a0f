"""Periodic runs of words in texts, such as a phrase that a page repeats over and over.

A suffix array with its common-prefix lengths and its inverse finds every
square (a stretch said twice in a row): the suffixes on the smaller side of
each interval look up whether the suffix one period away lies on the other
side. Squares grow to the left as long as the period lasts, and those of one
run merge. All steps are numpy operations over many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import ODD, mixed, span_hashes, text_slices, windows, word_spans

#: Suffixes looked up at once.
LOOKUPS = 2_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_ranks(words: np.ndarray, rows: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from each position, up to whole suffixes.

    Two positions of one text have equal ranks exactly if these stretches are
    equal and lie within the text. The last ranks are the inverse suffix array.
    """
    at = np.arange(len(words))
    ranks = [np.unique((rows << 32) + words, return_inverse=True)[1]]
    width = 1
    while ranks[-1].max() < len(words) - 1:
        last = ranks[-1]
        follows = np.where(at + width < ends, last[np.minimum(at + width, len(words) - 1)] + 1, 0)
        ranks[-1] = last.astype(np.int32)
        ranks.append(np.unique(last * (len(words) + 1) + follows, return_inverse=True)[1])
        width *= 2
    return ranks


def common_length(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """Number of equal words from ``a`` and ``b`` on (``step`` 1), or before both (``step`` -1)."""
    size, total = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        x, y = (a + total, b + total) if step > 0 else (a - total - (1 << level), b - total - (1 << level))
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < size)
        same = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)]) & (a != b)
        total += same.astype(np.int64) << level
    return total


def sides(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border of the suffix array, the first rank of its left side and the last rank of its right side.

    Both sides together are all neighbours that share at least ``depths`` words;
    of equal borders the last one takes all others to its left.
    """
    lows, size = [depths], 1
    while 2 * size <= len(depths) and lows[-1].any():
        lows.append(np.minimum(lows[-1][:-size], lows[-1][size:]))
        size *= 2
    at = np.flatnonzero(depths)
    left, right, own = at.copy(), at + 1, depths[at]
    for level in range(len(lows) - 1, -1, -1):
        low, jump = lows[level], 1 << level
        fits = left >= jump
        left -= jump * (fits & (low[np.where(fits, left - jump, 0)] >= own))
        fits = right + jump <= len(depths)
        right += jump * (fits & (low[np.where(fits, right, 0)] > own))
    return left, right


def squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose period ends with it, one for each run and multiple of its period."""
    inverse = ranks[-1].astype(np.int64)
    order = np.argsort(inverse)
    depths = common_length(ranks, order[:-1], order[1:], 1)
    borders = np.flatnonzero(depths)
    left, right = sides(depths)
    small_left = borders - left < right - borders
    first = np.where(small_left, left, borders + 1)
    count = np.where(small_left, borders + 1 - left, right - borders)
    low, high = np.where(small_left, borders + 1, left), np.where(small_left, right, borders)
    starts, periods, upto = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.cumsum(count)
    begin = 0
    while begin < len(count):
        done = upto[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto, done + LOOKUPS, "right")))
        own = np.repeat(np.arange(begin, end), count[begin:end])
        rank = first[own] + np.arange(len(own)) - (upto[own] - count[own] - done)
        at, period = order[rank], depths[borders[own]]
        for other in (at + period, at - period):
            inside = (other >= 0) & (other < len(inverse))
            there = inverse[np.where(inside, other, 0)]
            found = inside & (there >= low[own]) & (there <= high[own])
            starts.append(np.minimum(at, other)[found])
            periods.append(period[found])
        begin = end
    return np.concatenate(starts), np.concatenate(periods)


def periodic_runs(words: np.ndarray, rows: np.ndarray, least: int = 12) -> np.ndarray:
    """``start, length, period`` of all runs, by start and period.

    ``words`` are the numbers of the words of all texts in a row, and ``rows``
    (rising) says which text each belongs to.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    ranks = suffix_ranks(words, rows, np.searchsorted(rows, rows, "right"))
    start, period = squares(ranks)
    before = common_length(ranks, start, start + period, -1)
    found = pd.DataFrame({"start": start - before, "length": before + 2 * period, "period": period})
    found = found[found.length >= least].sort_values(["start", "length", "period"])
    found = found.drop_duplicates(["start", "length"])  # multiples of a period give the same run
    return found.sort_values(["start", "period"]).to_numpy(np.int64)


def may_repeat(hashes: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """The texts in which some ``width`` words occur twice; others can't hold a run of ``2 * width`` words."""
    grams = windows(hashes, width) if len(hashes) >= width else hashes[:0]
    whole = rows[: len(grams)] == rows[width - 1 :] if len(grams) else np.zeros(0, bool)
    keys = mixed(grams[whole] + rows[: len(grams)][whole].astype(np.uint64) * ODD)
    return np.unique(rows[: len(grams)][whole][pd.Series(keys).duplicated().to_numpy()])


def _runs(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_, texts in text_slices(batches):
            data = np.frombuffer(b"\n".join(texts), np.uint8)
            starts, ends = word_spans(data)
            hashes = span_hashes(data, starts, ends)
            borders = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
            rows = np.repeat(np.arange(len(texts)), np.diff(borders))
            chosen = np.flatnonzero(np.isin(rows, may_repeat(hashes, rows, (least + 1) // 2)))
            found = periodic_runs(pd.factorize(hashes[chosen])[0], rows[chosen], least)
            runs, clean = [[] for _ in texts], [b" ".join(text.split()) for text in texts]
            found[:, 0] = chosen[found[:, 0]]
            for (start, length, period), row in zip(found.tolist(), rows[found[:, 0]].tolist()):
                runs[row].append({"start": start - int(borders[row]), "length": length, "period": period})
            for row, own in enumerate(runs):
                if own:
                    change = np.zeros(borders[row + 1] - borders[row] + 1, np.int64)
                    np.add.at(change, [r["start"] + r["period"] for r in own], 1)
                    np.add.at(change, [r["start"] + r["length"] for r in own], -1)
                    clean[row] = b" ".join(word for word, over in zip(texts[row].split(), np.cumsum(change).tolist()) if not over)
            columns = [slice_.column("doc_id"), pa.array(runs, pa.list_(RUN)), pa.array(clean, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    return run


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id, runs, text``: the periodic runs of every row of ``docs``, and its words without the repetitions.

    A run is a stretch of at least ``least`` words that repeats its first
    ``period`` words at least once in full, with the smallest such period, and
    that no neighbouring word continues. ``start`` counts words from 0. A word
    stays unless some run holds it after its first period; words that stay are
    joined by one space. Words are runs outside ASCII white space and compared
    exactly as written. A null or empty text has no runs and comes back empty;
    repeated rows are handled one by one. Memory grows with the length of the
    longest text, by some 150 bytes a word.
    """
    return docs.select("doc_id", "text").mapInArrow(_runs(least), "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for every document."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        (-F.col("longest.length")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
