"""Hashed words and word shingles of whole texts, computed batch by batch with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so a batch of long documents needs little memory.
SLICE_BYTES = 4_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes (null: empty); at least one row each."""
    for batch in batches:
        start, read, texts = 0, 0, []
        for i, value in enumerate(batch.column("text").cast(pa.binary())):
            texts.append(value.as_py() or b"")
            read += len(texts[-1])
            if read >= size:
                yield batch.slice(start, i + 1 - start), texts
                start, read, texts = i + 1, 0, []
        if texts:
            yield batch.slice(start), texts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``, given in order and without overlap.

    A polynomial over one random number per byte value, read off running sums,
    so the cost is a few vector operations per byte whatever the runs are.
    The sums restart about every ``SLICE_BYTES``.
    """
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        part = BYTE_VALUES[data[low : ends[last - 1]]]
        up, down = _powers(len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])])
        begin = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[begin]) * down[begin]
        first = last
    return mixed(out)


def _powers(size: int, known: list = []) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept for the next call.

    They grow with the texts seen, as what is kept when a job starts is sent to its tasks.
    """
    if not known or len(known[0]) < size:
        inverse = np.uint64(pow(int(ODD), -1, 2**64))
        known[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(1 << size.bit_length(), x)])) for x in (ODD, inverse)]
    return known[0], known[1]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs outside ASCII white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~SPACE[data], [False]])))
    return edges[::2], edges[1::2]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, text after text, and the number of words of each text.

    Words are maximal runs outside ASCII white space; A-Z is lower-cased and
    other letters stay as they are.
    """
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    starts, ends = word_spans(data)
    borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, borders))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` hashes, in order."""
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * ODD + hashes[k : n + k]
    return mixed(out)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text.

    A shorter text has its whole word sequence as its only shingle; a text
    without words has none.
    """
    hashes, counts = word_hashes(texts)
    grams = windows(hashes, width) if len(hashes) >= width else hashes[:0]
    sets, start = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(grams[start : start + n - width + 1]))
        else:
            sets.append(windows(hashes[start : start + n], n) if n else hashes[:0])
        start += n
    return sets


def list_array(parts: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of bigint lists."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate([*parts, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(ends, values)
