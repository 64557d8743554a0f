"""Personal data in texts, and the terms near it that give it away.

Addresses and numbers are found by pattern. How strongly a term reveals a
protected value is then estimated from the whole corpus: the share of the
documents with the term in which it stands near that value. Terms above a
disclosure threshold are replaced by a general type wherever they occur, like
the values themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bits import bit_table, may_be_listed
from quarry.session import written_once
from quarry.llm.words import shingle_sets, text_slices, windows, word_hashes

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone", "term")
LETTER = re.compile(r"[^\W\d_]")
WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]{4,}")
#: Characters on each side of a value in which terms are considered, documents that must show a pair, and the disclosure threshold.
REACH, LEAST_DOCS, DISCLOSURE = 60, 3, 0.5
#: Different terms that a task counts before it hands the counts on.
COUNTED_TERMS = 500_000


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind number, start, end`` of all values found by pattern, in order."""
    spans = [(0, start, end) for start, end in email_spans(text)]
    spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    return spans + [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]


def joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def without_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with blanks in place of all spans."""
    parts, done = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1:]):
        parts += [text[done:start], " " * (end - max(done, start))]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitised(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with the kind of each span in its place, as in ``[email]``; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def term_hashes(terms: list[str]) -> np.ndarray:
    """One hash per term, the same as in the sets of terms of whole texts."""
    return windows(word_hashes([" ".join(terms).encode()])[0], 1)


def _nearby_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of a term and hash of the value that it stands near, once for each text."""
    for _, texts in text_slices(batches):
        values, terms, ends = [], [], [0]
        for text in (raw.decode() for raw in texts):
            spans = pattern_spans(text)
            bare = without_spans(text, spans) if spans else text
            for _, start, end in spans:
                high = end + REACH
                near = [m[0] for m in WORD.finditer(bare, max(0, start - REACH), high) if m.end() < high or not LETTER.match(bare, high)]
                values += [int.from_bytes(hashlib.blake2b(text[start:end].lower().encode(), digest_size=8).digest(), "little", signed=True)] * len(near)
                terms += near
            ends.append(len(terms))
        row = np.repeat(np.arange(len(texts)), np.diff(ends))
        found = np.unique(np.stack([row, term_hashes(terms).view(np.int64), np.array(values, np.int64)], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 1]), pa.array(found[:, 2])], ["term", "value"])


def term_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted hashes of the distinct terms of each text."""
    return shingle_sets([" ".join(WORD.findall(text.decode())).encode() for text in texts], 1)


def _term_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term`` (hash) and in how many texts it occurs, one row for each term that the task has read."""
    terms, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for _, texts in text_slices(batches):
        found = np.concatenate(term_sets(texts))
        terms, places = np.unique(np.concatenate([terms, found]), return_inverse=True)
        counts = np.bincount(places, np.concatenate([counts, np.ones(len(found), np.int64)]), len(terms)).astype(np.int64)
        if len(terms) > COUNTED_TERMS:
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])
            terms, counts = terms[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])


def _terms_among(table: np.ndarray):
    """``copy`` and hash of each distinct term of a text that may be in the bit table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = [terms[may_be_listed(table, terms.view(np.int64))] for terms in term_sets(texts)]
            row = pa.array(np.repeat(np.arange(len(sets)), [len(terms) for terms in sets]))
            yield pa.RecordBatch.from_arrays([rows.column("copy").take(row), pa.array(np.concatenate(sets).view(np.int64))], ["copy", "term"])

    return run


def _sanitise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        out = []
        for raw, revealing, given in zip(texts, rows.column("terms").to_pylist(), rows.column("text").is_valid().to_pylist()):
            text = raw.decode()
            spans = pattern_spans(text)
            kinds = [kind for kind, _, _ in spans]
            base, extra = joined(spans), []
            if revealing:
                words = list(WORD.finditer(without_spans(text, spans)))
                marked = np.isin(term_hashes([m[0] for m in words]).view(np.int64), revealing)
                extra = [(4, m.start(), m.end()) for m, hit in zip(words, marked) if hit]
            digest = hashlib.sha256(base.encode()).hexdigest()
            out.append((*(kinds.count(k) for k in range(4)), digest, joined(spans + extra), sanitised(text, spans + extra) if given else None))
        *plain, clean = zip(*out)
        names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "text"]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, plain), pa.array(clean, pa.string())], names)


def revealing_terms(docs: DataFrame) -> DataFrame:
    """``copy, terms``: hash of each text that holds revealing terms, and the hashes of these terms.

    A term reveals a value if it stands near it in at least ``LEAST_DOCS``
    texts, and in at least the share ``DISCLOSURE`` of all texts with the term.
    Repeated rows count each time. Frequencies are added up within each task
    first; texts are searched only for terms that passed.
    """
    near = docs.select("text").mapInArrow(_nearby_terms, "term bigint, value bigint")
    pairs = near.groupBy("term", "value").agg(F.count(F.lit(1)).alias("both")).filter(F.col("both") >= LEAST_DOCS)
    most = written_once(pairs.groupBy("term").agg(F.max("both").alias("both")), "terms-near-values")
    frequencies = docs.select("text").mapInArrow(_term_frequencies, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    revealing = most.join(frequencies, "term").filter(F.col("both") >= DISCLOSURE * F.col("n")).select("term")
    revealing = written_once(revealing, "revealing-terms")
    hashed = docs.select(F.xxhash64("text").alias("copy"), "text")
    places = hashed.mapInArrow(_terms_among(bit_table(revealing, F.col("term"))), "copy bigint, term bigint")
    return written_once(places.join(revealing, "term").groupBy("copy").agg(F.collect_set("term").alias("terms")), "texts-with-terms")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id``, ``text``), and its text without them.

    ``spans`` lists ``kind:start:end`` in code points, by kind and start; kind
    ``term`` marks each use of a revealing term in any text, near a value or
    not. In ``text`` the kind stands in place of each value and term. A null or
    empty text has no spans and stays as it is.
    """
    kinds = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, text string"
    found = revealing_terms(docs).withColumnRenamed("copy", "of")
    return docs.select("doc_id", "text").join(found, F.xxhash64("text") == F.col("of"), "left").select("doc_id", "text", "terms").mapInArrow(_sanitise, kinds)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents, and a digest of each text without them."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
