"""Collocations against a plain count over all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.bits import PLACES
from quarry.llm.phrases import PhraseTrie, _pair_counts, _phrase_counts, collocations, cut_score, triple_table


def plain_collocations(rows, least, longest, best, share=100):
    """The same result by counting every phrase of every text in one dictionary."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    hidden = {
        (lang, *words[i:j])
        for (lang, *words), a in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * a >= share * counts[(lang, *words[i:j])]
    }
    scored = []
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in hidden:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored.append((lang, -score, -a, " ".join(words).encode(), cuts[k]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, (l, r) in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= best:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def test_collocations_equal_a_plain_count(spark):
    pick = random.Random(4)
    words = ["Rot", "blau", "é", "É", "grün,", "x.", "\tder", "die\n", "und\x0b", "so!", "a b", "c"]
    rows = [(" ".join(pick.choices(words, range(1, 13), k=pick.randrange(40))), pick.choice(["de", "fr", "", None])) for _ in range(400)]
    rows += [("der rote Hut", "de")] * 30 + [(None, "de"), ("", None), ("c c c c c c c c c", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit(1)).repartition(5)
    for least, longest, best in ((20, 5, 15), (8, 3, 1000), (3, 2, 1000)):
        found = [tuple(r) for r in collocations(docs, least, longest, best).collect()]
        assert sorted(found) == sorted(plain_collocations(rows, least, longest, best))
    assert len(found) > 30
    assert collocations(docs.limit(0)).count() == 0


def test_trie_bursts_and_hands_over_sorted_runs():
    pick = random.Random(1)
    trie, expected, runs = PhraseTrie(entries=500, table_entries=20), Counter(), []
    for _ in range(4000):
        phrase = b"".join(pick.choice("abcdefg").encode() * 8 for _ in range(pick.choice([3, 4, 5])))
        expected[phrase] += 1
        trie.add([phrase], [1])
        if trie.size > trie.entries:
            runs += trie.largest(250)
            assert trie.size <= 250
    assert trie.burst
    runs += trie.largest(0)
    assert trie.size == 0 and not trie.tables
    found = Counter()
    for run in runs:
        phrases = run.column("phrase").to_pylist()
        assert phrases == sorted(set(phrases))
        found.update(dict(zip(phrases, run.column("n").to_pylist())))
    assert found == expected


def test_only_phrases_of_frequent_pairs_leave_a_task():
    texts = ["a b c"] * 9 + ["c a", "b a", "c b", "a c"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["de"] * len(texts))], ["text", "lang"])
    (marks,) = _pair_counts(np.full(PLACES // 8, 255, np.uint8))([batch])
    assert sorted(marks.column("n").to_pylist()) == [1, 1, 1, 1, 9, 9]
    listed = np.zeros(PLACES // 8, np.uint8)
    for mark, n in zip(*(column.to_pylist() for column in marks.columns)):
        if n == 9:
            listed[mark % PLACES >> 3] |= 1 << (mark & 7)
    (run,) = _phrase_counts(5, listed)([batch])
    assert sorted((len(phrase) // 8, n) for phrase, n in zip(*(column.to_pylist() for column in run.columns))) == [(2, 9), (2, 9), (3, 9)]


def test_rare_runs_of_frequent_pairs_stay_in_their_task(spark):
    # Each pair of neighbours occurs 30 times or more, but only "x y z" does so with a third word.
    texts = [f"a{i} b c{j}" for i in range(30) for j in range(30)] + ["x y z"] * 30 + ["x y. z"]
    docs = spark.createDataFrame([(text, "de") for text in texts], "text string, lang string").repartition(4)
    every_pair = np.full(PLACES // 8, 255, np.uint8)
    for least, expected in ((30, [(3, 30)]), (31, []), (300, [])):
        triples = triple_table(docs, every_pair, 3 * len(texts), least)
        batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["de"] * len(texts))], ["text", "lang"])
        (run,) = _phrase_counts(5, every_pair, triples)([batch])
        found = [(len(phrase) // 8, n) for phrase, n in zip(*(column.to_pylist() for column in run.columns))]
        assert [row for row in found if row[0] > 2] == expected
        assert len([row for row in found if row[0] == 2]) == 62


def test_scores_of_very_large_counts_are_exact(spark):
    a, n, l, r = 9_007_199_254_741, 9_223_372_036_854_775_807, 9_007_199_254_993, 90_071_992_547_409_931
    row = spark.createDataFrame([(a, n, l, r)], "a bigint, n bigint, l bigint, r bigint").select(cut_score(*map(F.col, "anlr"))).first()
    assert row[0] == 1000 * a * n // (l * r)
