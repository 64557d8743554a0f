"""Licence notices in texts, by a trained paragraph classifier.

Passages of a paragraph that use the words of licence notices are classified
by a logistic regression over word pairs: it names the licence family or says
"unknown". Its thresholds are calibrated on held-out ordinary passages, and a
comparison with the usual notices confirms each finding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import shingle_sets, span_hashes, text_slices, windows, word_spans

#: Usual notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
#: Sentences that use the same words without being a notice.
ORDINARY = [
    "She has been a licensed driver since the version of the rules changed.",
    "The general public was granted permission to use the library free of charge.",
    "The terms of the contract are under review and subject to change.",
    "This program is part of the work on source and binary stars.",
]
FAMILIES = ["unknown", *NOTICES]
#: A passage must share this part of a notice's word pairs, and its known pairs lie at most so many words apart.
CONFIRMED, GAP = 0.5, 6
#: Only letters, digits and line feeds count, so comment marks and punctuation don't matter.
PLAIN = bytes(c if c >= 128 or c == 10 or chr(c).isalnum() else 32 for c in range(256))


class Notices(NamedTuple):
    """Word pairs of all notices, sorted; which notice has which; and each notice's number of pairs and family."""

    pairs: np.ndarray
    has: np.ndarray
    sizes: np.ndarray
    family: np.ndarray


def known_notices() -> Notices:
    texts = [(family, notice) for family, notices in enumerate(NOTICES.values(), 1) for notice in notices]
    own = shingle_sets([notice.encode().translate(PLAIN) for _, notice in texts], 2)
    pairs = np.unique(np.concatenate(own))
    return Notices(pairs, np.stack([np.isin(pairs, one) for one in own], 1), np.array([len(one) for one in own]), np.array([family for family, _ in texts]))


class Passages(NamedTuple):
    """Known word pairs of some texts in order, grouped into passages.

    ``found`` numbers the pairs; passage i has those from ``first[i]`` on.
    ``row`` and ``line`` say where it starts, ``words`` how long it is, and
    ``alike`` whether it could share enough pairs with any notice.
    """

    found: np.ndarray
    first: np.ndarray
    row: np.ndarray
    line: np.ndarray
    words: np.ndarray
    alike: np.ndarray


def find_passages(texts: list[bytes], notices: Notices) -> Passages:
    """Passages of notice words, each within one paragraph; lines without words separate paragraphs."""
    data = np.frombuffer(b"\n\n".join(texts).translate(PLAIN).lower(), np.uint8)
    starts, ends = word_spans(data)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    paragraph = np.concatenate([[0], np.cumsum(np.diff(line) > 1)])[: len(starts)]
    hashes = span_hashes(data, starts, ends)
    pairs = windows(hashes, 2) if len(hashes) > 1 else hashes[:0]
    place = np.minimum(np.searchsorted(notices.pairs, pairs), len(notices.pairs) - 1)
    at = np.flatnonzero((notices.pairs[place] == pairs) & (paragraph[1:] == paragraph[:-1])[: len(pairs)])
    if not len(at):
        return Passages(*[np.zeros(0, np.int64)] * 5, np.zeros(0, bool))
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > GAP) | (np.diff(paragraph[at]) > 0)]))
    begin, end = at[first], at[np.append(first[1:], len(at)) - 1] + 2
    shared = np.add.reduceat(notices.has[place[at]], first, axis=0, dtype=np.int32)  # repeated pairs count each time, so none is missed
    borders = np.cumsum([0, *(len(text) + 2 for text in texts)])[:-1]
    row = np.searchsorted(borders, starts[begin], "right") - 1
    return Passages(place[at], first, row, line[begin] - np.searchsorted(breaks, borders)[row], end - begin, (shared >= CONFIRMED * notices.sizes).any(1))


def _ordinary_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word pair of the notices occurs outside passages like a notice."""
    notices = known_notices()
    counts = np.zeros(len(notices.pairs), np.int64)
    for _, texts in text_slices(batches, 2_000_000):
        passages = find_passages(texts, notices)
        alike = np.repeat(passages.alike, np.diff(np.append(passages.first, len(passages.found))))
        counts += np.bincount(passages.found[~alike], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])


def features(passages: list[np.ndarray], words: list[int], size: int) -> np.ndarray:
    """One row per passage: how often it has each known pair, over the square root of its length in words."""
    table = np.zeros((len(passages), size), np.float32)
    for row, found, n in zip(table, passages, words):
        np.add.at(row, found, 1 / np.sqrt(n))
    return table


def probabilities(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of each family for rows of features; the last row of ``weights`` is the bias."""
    logits = table @ weights[:-1] + weights[-1]
    raised = np.exp(logits - logits.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def train(ordinary: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Weights, and for each family the calibrated probability above which it is believed.

    ``ordinary`` counts each known word pair in ordinary text. Ordinary
    passages are drawn by these counts; notices are varied by leaving out and
    adding words. A fifth of the ordinary passages is held out, and a family's
    threshold is the highest probability of it that one of these reaches, at
    least one half.
    """
    rng = np.random.default_rng(seed)
    notices = known_notices()
    sentences = find_passages([text.encode() for text in ORDINARY], notices)
    counts = ordinary + 20 * np.bincount(sentences.found, minlength=len(ordinary))
    lengths = rng.integers(1, 40, 2_000)
    found, words, labels = [rng.choice(len(counts), n, p=counts / counts.sum()) for n in lengths], (lengths + rng.integers(1, 20, 2_000)).tolist(), [0] * 2_000
    for family, texts in enumerate(NOTICES.values(), 1):
        for i in range(200):
            notice = texts[i % len(texts)].encode().translate(PLAIN).split()
            kept = [word for word in notice if i < len(texts) or rng.random() > 0.05]
            own = np.searchsorted(notices.pairs, np.intersect1d(shingle_sets([b" ".join(kept)], 2)[0], notices.pairs))
            found.append(own)
            words.append(len(kept) + int(rng.integers(0, 6)))
            labels.append(family)
    table, wanted = features(found, words, len(counts)), np.eye(len(FAMILIES), dtype=np.float32)[labels]
    held = (rng.random(len(labels)) < 0.2) & (np.array(labels) == 0)
    weights = np.zeros((len(counts) + 1, len(FAMILIES)), np.float32)
    used, goal = np.column_stack([table, np.ones(len(table), np.float32)])[~held], wanted[~held]
    for _ in range(300):
        weights += 8 * (used.T @ (goal - probabilities(used[:, :-1], weights)) / len(used) - 1e-5 * weights)
    return weights, probabilities(table[held], weights)[:, 1:].max(0, initial=0.5)


def _scan(weights: np.ndarray, thresholds: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = known_notices()
        for rows, texts in text_slices(batches, 2_000_000):
            passages = find_passages(texts, notices)
            ends, out = np.append(passages.first[1:], len(passages.found)), []
            for i in np.flatnonzero(passages.alike):
                found = passages.found[passages.first[i] : ends[i]]
                sure = probabilities(features([found], [passages.words[i]], len(notices.pairs)), weights)[0]
                best = int(sure.argmax())
                shared = notices.has[np.unique(found)].sum(0) / notices.sizes
                closest = shared[notices.family == best].max(initial=0)
                if best and sure[best] > thresholds[best - 1] and closest >= max(CONFIRMED, shared.max()):
                    out.append((rows.column("doc_id")[int(passages.row[i])].as_py(), int(passages.line[i]), FAMILIES[best], float(sure[best]), float(closest)))
            if out:
                columns = zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], ["doc_id", "line", "licence", "probability", "shared"])

    return run


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, line, licence, probability, shared``: one row per licence notice.

    ``line`` is where the notice starts, from 0; it may be wrapped over several
    lines and stand in a comment. ``shared`` is the part of the closest usual
    notice's word pairs found in it. Ordinary text is counted over all
    documents, one number per word pair of the notices. A null or empty text
    has no notice; repeated rows are scanned like others.
    """
    texts = docs.select("doc_id", "text")
    table = texts.mapInArrow(_ordinary_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    ordinary = np.zeros(len(known_notices().pairs))
    ordinary[table["pair"].to_numpy(np.int64)] = table["n"]
    kinds = "doc_id bigint, line bigint, licence string, probability double, shared double"
    return texts.mapInArrow(_scan(*train(ordinary)), kinds)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"))
