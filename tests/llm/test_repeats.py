"""Periodic runs against a search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from quarry.llm.repeats import collapse_runs, periodic_runs, run_digests


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period; of equal stretches the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def some_words(pick: random.Random) -> list[int]:
    words = [pick.randrange(pick.choice([1, 2, 3, 30])) for _ in range(pick.randrange(25))]
    for _ in range(pick.randrange(4)):
        at = pick.randrange(len(words) + 1)
        part = words[at : at + pick.randrange(1, 9)]
        words[at:at] = part * pick.randrange(5)
    return words


def test_runs_equal_a_search_over_all_periods():
    pick = random.Random(8)
    for least in (2, 5, 12):
        texts = [some_words(pick) for _ in range(400)] + [[1] * 300, [1, 2] * 100 + [1], []]
        words = np.array([w for text in texts for w in text])
        rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        begins = np.cumsum([0, *map(len, texts)])
        found = [[] for _ in texts]
        for start, length, period in periodic_runs(words, rows, least).tolist():
            found[rows[start]].append((start - begins[rows[start]], length, period))
        assert found == [plain_runs(text, least) for text in texts]


def test_collapsed_texts(spark):
    pick = random.Random(2)
    texts = [" ".join("aAbé"[w % 4] * (1 + w // 4) for w in some_words(pick)) for _ in range(150)]
    texts += [None, "", " \n", "\x0bone\ttwo " * 9, "x y " * 12, "z " * 30_000, "no run in here " * 2]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (None, "b " * 12)], "doc_id bigint, text string").repartition(3)
    found = {row.doc_id: row for row in collapse_runs(docs).collect()}
    digests = {row.doc_id: row for row in run_digests(docs).collect()}
    for doc_id, text in enumerate(texts[:155] + texts[156:], 0):
        doc_id += doc_id >= 155
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert [(r.start, r.length, r.period) for r in found[doc_id].runs] == runs
        assert found[doc_id].text == collapsed
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        best = min(((-b, a, c) for a, b, c in runs), default=None)
        longest = (best[1], -best[0], best[2], -1000 * best[0] // best[2]) if best else (None,) * 4
        assert tuple(digests[doc_id])[1:] == (len(runs), *longest, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed)))
    assert [(r.start, r.length, r.period) for r in found[155].runs] == [(0, 30_000, 1)] and found[155].text == "z"
    assert found[None].text == "b"
    assert run_digests(docs.limit(0)).count() == 0
