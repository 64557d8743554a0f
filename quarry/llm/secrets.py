"""Secrets in texts: known forms by pattern, others by character Markov models.

Two first-order character models are trained, one from random strings and one
from the identifiers of all texts; a string that the first
explains much better than the second is reported as well.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import text_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")
#: Strings long enough to be judged by the models.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9_-]{6,}")
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
#: The mean log-likelihood ratio per character from which a string counts as random.
#: It must also have a few different characters, unlike a ruled line.
RATIO, DIFFERENT = 3.0, 8


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of the known forms, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return sorted(spans)


def codes(text: str) -> np.ndarray:
    """Characters as numbers into ``ALPHABET``; others are -1."""
    table = np.full(128, -1)
    table[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))
    return table[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


def pair_counts(samples: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one."""
    chain = codes("\n".join(samples))
    inside = (chain[:-1] >= 0) & (chain[1:] >= 0)
    pairs = np.bincount(chain[:-1][inside] * len(ALPHABET) + chain[1:][inside], minlength=len(ALPHABET) ** 2)
    return pairs.reshape(len(ALPHABET), len(ALPHABET))


def transition_model(counts: np.ndarray) -> np.ndarray:
    """Log probabilities of each character after each other one; rare ones lean on how common the character is at all."""
    common = (counts.sum(0) + 1) / (counts.sum() + len(ALPHABET))
    return np.log((counts + 10 * common) / (counts.sum(1, keepdims=True) + 10))


def log_ratio(candidate: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio of random string against identifier."""
    chain = codes(candidate)
    return float(ratios[chain[:-1], chain[1:]].mean()) if len(chain) > 1 else 0.0


def random_strings() -> list[str]:
    """Strings drawn from the usual alphabets of keys."""
    rng = np.random.default_rng(5)
    alphabets = [string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, ALPHABET]
    return ["".join(rng.choice(list(alphabets[i % 4]), 40)) for i in range(4000)]


def _identifier_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character pairs of words, also joined as programmers do."""
    counts = np.zeros(len(ALPHABET) ** 2, np.int64)
    for batch in batches:
        counts += pair_counts(f"{word}_{word}{word.title()}" for word in batch.column("word").to_pylist()).ravel()
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])


def identifier_pairs(docs: DataFrame) -> np.ndarray:
    """Character pairs of all words that recur in whole texts, outside the known secrets; each word counts once."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER.pattern), F.lit(0)))
    recurring = docs.select(F.explode(words).alias("word")).groupBy("word").count().filter("count > 1").select("word")
    recurring = recurring.filter(~F.col("word").rlike(f"{HEX.pattern}|{ACCESS.pattern}"))
    table = recurring.mapInArrow(_identifier_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(ALPHABET) ** 2)
    counts[table["pair"].to_numpy(np.int64)] = table["n"]
    return counts.reshape(len(ALPHABET), len(ALPHABET))


def fit_ratios(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character pairs."""
    return transition_model(pair_counts(random_strings())) - transition_model(identifier_pairs(docs))


def joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(ratios: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out = []
            for raw in texts:
                text = raw.decode()
                base = known_spans(text)
                extra = [
                    (m.start(), 3, m.end()) for m in CANDIDATE.finditer(text)
                    if len(set(m[0])) >= DIFFERENT and log_ratio(m[0], ratios) >= RATIO
                    and not any(start < m.end() and m.start() < end for start, _, end in base)
                ]
                found = [kind for _, kind, _ in base]
                digest = hashlib.sha256(joined(base).encode()).hexdigest()
                out.append((found.count(0), found.count(1), found.count(2), digest, joined(sorted(base + extra))))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, zip(*out))], ["doc_id", *names])

    return run


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists ``kind:start:end`` in code points by start; ``random`` ones
    come from the models and never overlap a known form. ``base_sha256`` is the
    digest of the known forms' list. A null or empty text has none; repeated
    rows and rows without doc_id are scanned like others.
    """
    kinds = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_scan(fit_ratios(docs)), kinds)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
