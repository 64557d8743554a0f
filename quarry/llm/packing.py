"""Packing of tokenized documents into training sequences of fixed length.

Documents are tokenized once, in Spark tasks. Only the histogram of piece
lengths, which has at most one entry per length, reaches the driver; there a
configuration linear program decides which combinations of lengths fill
sequences, and Spark assigns every piece its place.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import written_once
from quarry.llm.words import span_hashes, text_slices

END_OF_TEXT = "<|endoftext|>"
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts encoded together; the more, the fewer distinct parts recur.
TOKEN_SLICE_BYTES = 12_000_000
#: First bytes of UTF-8 characters that may be white space outside ASCII.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The public 50k byte-level vocabulary in ``folder``, with its one special token."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_texts(texts: list[bytes], encoding: tiktoken.Encoding, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of tokens of each.

    No token crosses a single space between two visible characters, so the
    texts are cut there, every distinct part is encoded once, and the ids are
    put together by position. ``sizes`` holds the bytes of each token.
    """
    raw = b"".join(texts)
    data = np.frombuffer(raw, np.uint8)
    borders = np.cumsum([0, *map(len, texts)])
    visible = data > 32
    padded = np.concatenate([[0, 0], WIDE_SPACE[data]]).astype(bool)
    before = visible & ~padded[1:-1] & ~padded[:-2]
    after = visible & ~WIDE_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1 : len(data) - 1] = (data[1:-1] == 32) & before[:-2] & after[2:]
    cut[borders] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(data))
    codes, distinct = pd.factorize(span_hashes(data, starts, ends))
    firsts = np.zeros(len(distinct), np.int64)
    firsts[codes[::-1]] = np.arange(len(codes))[::-1]

    begin, end = starts[firsts], ends[firsts]
    joined = (data[begin] == 32) & (end - begin > 1) & after[np.minimum(begin + 1, len(data) - 1)]
    pool, counts = [], np.zeros(len(distinct), np.int64)
    order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
    if joined.any():
        parts = b"".join([raw[a:b] for a, b in zip(begin[joined].tolist(), end[joined].tolist())])
        ids = _encoded(parts, encoding)
        counts[joined] = np.diff(np.searchsorted(np.cumsum(sizes[ids]), np.cumsum((end - begin)[joined])) + 1, prepend=0)
        pool.append(ids)
    for k in np.flatnonzero(~joined):
        pool.append(_encoded(raw[begin[k] : end[k]], encoding))
        counts[k] = len(pool[-1])
    at = np.zeros(len(distinct), np.int64)
    at[order] = np.cumsum(counts[order]) - counts[order]

    n = counts[codes]
    upto = np.cumsum(n)
    places = np.arange(upto[-1] if len(upto) else 0, dtype=np.int32) - np.repeat((upto - n - at[codes]).astype(np.int32), n)
    ids = np.concatenate([*pool, np.zeros(0, np.uint32)])[places]
    return ids, np.diff(np.concatenate([[0], upto])[np.searchsorted(starts, borders)])


def _encoded(part: bytes, encoding: tiktoken.Encoding) -> np.ndarray:
    text = part.decode()
    ids = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
    return np.array(ids, np.uint32)


def _pieces(folder: str, capacity: int, end_id: int):
    """Tokenize documents and cut them; ``nth`` numbers the pieces of one length within a task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(folder)
        sizes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        seen: Counter[int] = Counter()
        for rows, texts in text_slices(batches, size=TOKEN_SLICE_BYTES):
            ids, counts = encode_texts(texts, encoding, sizes)
            names, out, at = rows.column("doc_id").to_pylist(), [], 0
            for doc_id, n in zip(names, counts.tolist()):
                tokens = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                at += n
                start, stop = 0, len(tokens) % capacity or capacity
                piece = 0
                while start < len(tokens):
                    out.append((doc_id, piece, start, stop - start, seen[stop - start], tokens[start:stop].tobytes()))
                    seen[stop - start] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), PIECE_TYPES.values())], list(PIECE_TYPES)
            )

    return run


PIECE_TYPES = {
    "doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "nth": pa.int64(), "ids": pa.binary(),
}


def best_fills(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: the best total value for every space, and the last length taken (0: none)."""
    best, last = np.zeros(len(values)), np.zeros(len(values), np.int64)
    for space in range(1, len(values)):
        gains = values[space:0:-1] + best[:space]
        k = int(gains.argmax())
        best[space], last[space] = (gains[k], space - k) if gains[k] > best[space - 1] else (best[space - 1], 0)
    return best, last


def pattern_through(length: int, last: np.ndarray) -> Counter[int]:
    """The best combination of lengths that contains ``length``."""
    pattern, space = Counter([length]), len(last) - 1 - length
    while space:
        if last[space]:
            pattern[int(last[space])] += 1
        space -= int(last[space]) or 1
    return pattern


def solve_configurations(counts: np.ndarray, rounds: int = 60, step: float = 4.0) -> list[tuple[Counter[int], int]]:
    """Patterns of lengths and how often to use each, so that all pieces are used exactly once.

    ``counts[l]`` pieces have length l; a sequence holds ``len(counts) - 1``
    tokens. The linear program (as few patterns as possible, every length
    covered) is solved by multiplicative weights: in each round a length costs
    more the further its coverage lags, dynamic programming prices the best
    pattern through every lagging length, and these patterns serve one round's
    share. Rounding down leaves few pieces; each further pattern takes the
    longest one left and fills up with the longest that fit.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    wanted = np.flatnonzero(counts)
    served, uses = np.zeros(capacity + 1), {}
    for t in range(1, rounds + 1) if len(wanted) else ():
        lag = np.where(counts > 0, t / rounds - served / np.maximum(counts, 1), 0)
        values = np.where(counts > 0, lengths * np.exp(step * np.clip(lag, -1, 1)), 0)
        _, last = best_fills(values)
        for length in wanted[::-1].tolist():
            missing = counts[length] * t / rounds - served[length]
            if missing > 0:
                pattern = pattern_through(length, last)
                times = min(max(counts[k] * t / rounds - served[k], counts[k] / rounds) / n for k, n in pattern.items())
                times = min(times, missing / pattern[length])
                key = tuple(sorted(pattern.items(), reverse=True))
                uses[key] = uses.get(key, 0) + times
                for k, n in pattern.items():
                    served[k] += n * times
    left, out = counts.copy(), []
    for key, times in sorted(uses.items(), key=lambda use: (-sum(k * n for k, n in use[0]), -use[1])):
        times = min([int(times), *(int(left[k]) // n for k, n in key)])
        if times:
            out.append((Counter(dict(key)), times))
            for k, n in key:
                left[k] -= n * times
    longest = capacity
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        pattern, space = Counter([longest]), capacity - longest
        for k in np.flatnonzero(left[: space + 1])[::-1].tolist():
            n = min(space // k, int(left[k]) - pattern[k])
            if n > 0:
                pattern[k] += n
                space -= n * k
        times = min(int(left[k]) // n for k, n in pattern.items())
        out.append((pattern, times))
        for k, n in pattern.items():
            left[k] -= n * times
    return out


def slots(patterns: list[tuple[Counter[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``length, from, to, sequence, offset``: pieces number from..to-1 of a length go to consecutive sequences."""
    used: Counter[int] = Counter()
    out, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in sorted(pattern.elements(), reverse=True):
            out.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return out


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document (``doc_id``, ``text``) as token pieces placed in sequences of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``;
    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, and sorting a sequence's pieces by ``offset`` gives its tokens.
    Each document ends with ``end_id``. Only documents longer than a sequence
    are cut, and the first piece takes the remainder. A null text is empty, so
    it is the end token alone. Rows that repeat a doc_id, or have none, are
    packed like any other. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    kinds = "doc_id bigint, piece int, start bigint, length bigint, nth bigint, ids binary"
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_dir, capacity, end_id), kinds)
    pieces = written_once(pieces.withColumn("part", F.spark_partition_id()), "token-pieces")

    tasks = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = written_once(tasks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "token-piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in tasks.groupBy("length").agg(F.sum("n")).collect():  # one row per length at most
        counts[length] = n
    places = spark.createDataFrame(
        slots(solve_configurations(counts)), "of bigint, low bigint, high bigint, first bigint, offset bigint"
    )
    number = F.col("nth") + F.col("before")
    # The table of places is bounded by the number of lengths, not by the data.
    return (
        pieces.join(tasks.drop("n"), ["part", "length"])
        .join(F.broadcast(places), (F.col("length") == F.col("of")) & (number >= F.col("low")) & (number < F.col("high")))
        .select("doc_id", "piece", "start", "length", "ids", (F.col("first") + number - F.col("low")).alias("sequence_id"), "offset")
    )


def packed_piece_digest(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its token ids."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
